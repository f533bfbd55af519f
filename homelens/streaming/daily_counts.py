"""Daily counts maintained from activity events arriving as a stream.

Every micro-batch lands its events in a table partitioned by day, skipping rows that are
landed already, then counts the days it touched again from the landed rows and replaces
the totals of those days. A totals table so holds one row per key and few files per day,
however many batches have come. Nothing depends on the order or the age of the arriving
files: a row counts however late it comes, and a batch replayed after a stop between or
during any two writes ends in the same totals. The stream keeps no state beyond the list
of files it has read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from homelens.functions.noise import is_noise
from homelens.operators.events import canonical_events
from homelens.sources.landing import typed_events
from homelens.sources.writers import stored_table, write_partitioned

ACTIVITY_EVENT_SCHEMA = (
    "home_id string, seq bigint, event_time timestamp_ntz, event_id int, marquee_text string, "
    "marquee_text_2 string, marquee_text_3 string, event_source_type string, icon_src string, "
    "extra_column string, received_at timestamp_ntz"
)

#: Totals tables: the keys, then the total.
DAILY_ACTIVITY = "home_id string, day date, activity bigint"
DAILY_SENSOR_COUNTS = "home_id string, day date, sensor_id int, n bigint"

# Events of one day, about, that a task lands.
LANDING_TASK_ROWS = 1 << 19

# Spark's file source skips files that are a week older than the newest one unless told
# otherwise; a file may arrive with any modification time.
ANY_FILE_AGE = "36500d"


def activity_stream(spark: SparkSession, source_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Activity rows as a stream of Parquet files landing under ``source_path``."""
    reader = (
        spark.readStream.schema(ACTIVITY_EVENT_SCHEMA)
        .option("recursiveFileLookup", "true")
        .option("maxFileAge", ANY_FILE_AGE)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source_path)


def daily_activity(events: DataFrame) -> DataFrame:
    """``(home_id, day, activity)``: non-noise events of landed rows."""
    return (
        events.filter(~is_noise("text1", "text2", "text3"))
        .groupBy("home_id", "day")
        .agg(F.count(F.lit(1)).alias("activity"))
    )


def daily_sensor_counts(events: DataFrame) -> DataFrame:
    """``(home_id, day, sensor_id, n)``: all landed rows, without the noise filter."""
    return events.groupBy("home_id", "day", "sensor_id").agg(F.count(F.lit(1)).alias("n"))


def land_batch(good: DataFrame, events_path: str) -> DataFrame:
    """Land a batch's typed events; return all landed events, of any home, of the days it touches.

    Copies of an event share its day. So the batch is dealt by day once, together with the
    keys landed before: there copies meet, known events drop out and the rest is written.
    """
    spark, keys = good.sparkSession, ["home_id", "seq"]
    sizes = dict(good.groupBy("day").count().collect())
    touched = F.col("day").isin(list(sizes))
    rows = good.withColumn("known", F.lit(False))
    stored = stored_table(spark, events_path, good.schema)
    if stored is not None:
        known = stored.filter(touched).select("day", *keys, F.lit(True).alias("known"))
        rows = rows.unionByName(known, allowMissingColumns=True)
    slices = max(sizes.values(), default=0) // LANDING_TASK_ROWS + 1  # of a day too large for one task
    rest = [c for c in good.columns if c not in ("day", *keys)]
    (
        rows.withColumn("slice", F.pmod(F.xxhash64(*keys), F.lit(slices)))
        .repartition("day", "slice")
        .groupBy("day", "slice", *keys)
        .agg(F.max("known").alias("known"), *[F.first(c).alias(c) for c in rest])
        .filter(~F.col("known"))
        .select(good.columns)
        .write.mode("append")
        .partitionBy("day")
        .parquet(events_path)
    )
    return spark.read.schema(good.schema).parquet(events_path).filter(touched)


def replace_days(totals: DataFrame, totals_path: str) -> None:
    """Replace the days of a totals table that ``totals`` holds; it must hold them whole."""
    write_partitioned(totals, totals_path, ["day"])


def read_totals(spark: SparkSession, totals_path: str, schema: str) -> DataFrame:
    """The current total of every key; ``schema`` names the keys, then the total."""
    return spark.read.schema(schema).parquet(totals_path).select(*StructType.fromDDL(schema).fieldNames())


def for_each_batch(stream: DataFrame, handle: Callable[[DataFrame], None], checkpoint_path: str,
                   available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start a stream that hands the typed events of each micro-batch, copies included, to ``handle``."""

    def run(batch: DataFrame, batch_id: int) -> None:
        good = typed_events(canonical_events(batch)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            handle(good)
        finally:
            good.unpersist()

    writer = stream.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(run)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_counts(
    stream: DataFrame,
    count: Callable[[DataFrame], DataFrame],
    events_path: str,
    totals_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start a stream that keeps the totals of ``count`` up to date; see :func:`read_totals`."""

    def handle(good: DataFrame) -> None:
        replace_days(count(land_batch(good, events_path)), totals_path)

    return for_each_batch(stream, handle, checkpoint_path, available_now, processing_time)
