"""Activity events: canonical columns, validation, de-duplication and noise removal.

Landing rows carry the workbook's names (``event_time``, ``event_id``,
``marquee_text*``); operators downstream use ``ts``, ``sensor_id`` and
``text1..text3``. Copies of one source row share ``(home_id, seq)`` and are exact,
so any column derived from a row is equal across its copies; that lets filters run
before the de-duplicating shuffle and lets ``distinct`` on a few projected columns
stand for de-duplication of whole rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homelens.functions.noise import is_noise

# Landing column -> canonical column.
EVENT_COLUMNS: dict[str, str] = {
    "home_id": "home_id",
    "seq": "seq",
    "event_time": "ts",
    "event_id": "sensor_id",
    "marquee_text": "text1",
    "marquee_text_2": "text2",
    "marquee_text_3": "text3",
    "received_at": "received_at",
}

# Events that a task gets, about, when they are dealt by home and day.
DAY_TASK_ROWS = 1 << 18

# Export columns that no job reads.
UNUSED_EVENT_COLUMNS: tuple[str, ...] = ("event_source_type", "icon_src", "extra_column")

# Columns checked for being empty in every row of a home.
CANDIDATE_EVENT_COLUMNS: tuple[str, ...] = (
    "event_time",
    "event_id",
    "marquee_text",
    "marquee_text_2",
    "marquee_text_3",
    "event_source_type",
    "icon_src",
    "extra_column",
)


def canonical_events(raw: DataFrame) -> DataFrame:
    """Select and rename the used columns; a missing text column reads as null."""
    present = set(raw.columns)
    cols = []
    for source, target in EVENT_COLUMNS.items():
        if source in present:
            c = F.col(source)
            if target == "sensor_id":
                c = c.cast("int")
            cols.append(c.alias(target))
        else:
            cols.append(F.lit(None).cast("string").alias(target))
    return raw.select(*cols)


def usable(events: DataFrame) -> DataFrame:
    """Rows that have both an event time and a sensor id."""
    return events.filter(F.col("ts").isNotNull() & F.col("sensor_id").isNotNull())


def without_noise(events: DataFrame) -> DataFrame:
    return events.filter(~is_noise("text1", "text2", "text3"))


def distinct_rows(events: DataFrame, *columns: str) -> DataFrame:
    """One row per ``(home_id, seq)`` keeping the given columns."""
    cols = ["home_id", "seq", *[c for c in columns if c not in ("home_id", "seq")]]
    return events.select(*cols).dropDuplicates(["home_id", "seq"])


def noise_filtered(raw: DataFrame) -> DataFrame:
    """Distinct events that match no noise rule; rows without time or id stay."""
    events = canonical_events(raw)
    return distinct_rows(without_noise(events), "ts", "sensor_id", "text1", "text2", "text3")


def clean_events(raw: DataFrame) -> DataFrame:
    """Usable, non-noise events with their day, one row per ``(home_id, seq)``."""
    events = without_noise(usable(canonical_events(raw)))
    return events.select("home_id", "seq", "ts", F.to_date("ts").alias("day"), "sensor_id").dropDuplicates(
        ["home_id", "seq"]
    )


def clean_events_by_day(raw: DataFrame) -> DataFrame:
    """The events of :func:`clean_events`, without their sensor, each home's day in one task.

    Copies of an event share its day, so they meet there too and later steps by home and day
    need no exchange. The number of tasks follows the table's rows, so that the memory of a
    task does not grow with the table.
    """
    events = without_noise(usable(canonical_events(raw))).select("home_id", "seq", "ts", F.to_date("ts").alias("day"))
    tasks = raw.count() // DAY_TASK_ROWS + 2  # never a single one
    return events.repartition(tasks, "home_id", "day").dropDuplicates(["home_id", "day", "seq"])


def grid_events(raw: DataFrame) -> DataFrame:
    """Usable events without the noise filter, one row per ``(home_id, seq)``.

    This is the anomaly path's input: it keeps every device event.
    """
    return usable(canonical_events(raw)).select("home_id", "seq", "ts", "sensor_id").dropDuplicates(
        ["home_id", "seq"]
    )


def empty_columns_per_home(raw: DataFrame, candidates: tuple[str, ...] = CANDIDATE_EVENT_COLUMNS) -> DataFrame:
    """Per home, the candidate columns that are null in every row.

    One aggregation pass counts the non-null values of each column per home; an empty
    string is a value.
    """
    present = [c for c in candidates if c in raw.columns]
    counts = raw.groupBy("home_id").agg(*[F.count(F.col(c)).alias(c) for c in present])
    long = counts.unpivot("home_id", present, "column_name", "n")
    missing = [c for c in candidates if c not in raw.columns]
    result = long.filter(F.col("n") == 0).select("home_id", "column_name")
    if missing:
        absent = (
            raw.select("home_id")
            .distinct()
            .select("home_id", F.explode(F.array(*[F.lit(c) for c in missing])).alias("column_name"))
        )
        result = result.unionByName(absent)
    return result


def drop_empty_columns(df: DataFrame, candidates: tuple[str, ...] | None = None) -> DataFrame:
    """Drop the columns (of ``candidates``, default all) that are null in every row.

    A column is searched only as far as its first value.
    """
    names = [c for c in (candidates or tuple(df.columns)) if c in df.columns]
    return df.drop(*[c for c in names if df.select(c).filter(F.col(c).isNotNull()).isEmpty()])


def drop_unused_columns(df: DataFrame, names: tuple[str, ...] = UNUSED_EVENT_COLUMNS) -> DataFrame:
    return df.drop(*[n for n in names if n in df.columns])


def events_newest_first(raw: DataFrame) -> DataFrame:
    """Usable events ranked newest first per home (ties by ``seq``), ranks 1..n.

    Rows are dealt into ranges of home, time and ``seq`` and ranked inside each range, so
    neither a busy home nor a busy instant is ordered in a single task.
    """
    from homelens.operators.ordering import rank_within
    from homelens.session import materialize

    order = [F.col("ts").desc(), F.col("seq").asc()]
    ranges = grid_events(raw).repartitionByRange(F.col("home_id"), *order).withColumn("_range", F.spark_partition_id())
    ranked = rank_within(materialize(ranges), ["home_id"], order, F.col("_range"), materialize_input=False)
    return ranked.select("home_id", "seq", "ts", "sensor_id", "rank")
