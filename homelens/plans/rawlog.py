"""Raw-log jobs: number days, date the log, report dropped rows, bucket the events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homelens.operators import intervals as iv
from homelens.operators import rawlog as rl
from homelens.session import materialize, scratch_path
from homelens.sources.event_csv import changed_rows, read_event_csv, write_event_csv
from homelens.sources.tables import read_table
from homelens.sources.writers import append_new, write_and_read


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "raw_logs"), read_table(spark, tables_dir, "dataset_catalog")


def raw_log_day_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day number of each valid clock row, counted from the newest day."""
    raw = read_table(spark, tables_dir, "raw_logs")
    return rl.day_segments(rl.classify_rows(raw)).select("home_id", "seq", "clock_sec", "sensor_id", "day_index")


def raw_log_dating(
    spark: SparkSession,
    tables_dir: str,
    output_path: str | None = None,
    quarantine_path: str | None = None,
    write: bool = True,
) -> DataFrame:
    """Full timestamps for raw-log rows, written as a dated log partitioned by home.

    Each home's partition of the dated log is overwritten and the dropped rows are
    written with their reason (at the given paths, or in fresh folders below the
    checkpoint root); the written log is returned. ``write=False`` returns the plan.
    """
    raw, catalog = _inputs(spark, tables_dir)
    dated = rl.date_log(raw, catalog)
    if not write:
        return dated
    append_new(rl.rejected_rows(raw, catalog), quarantine_path or scratch_path(spark, "raw-log-quarantine"), ["home_id", "seq"])
    return write_and_read(dated, output_path or scratch_path(spark, "dated-log"), ["home_id"])


def raw_log_invalid_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows the dating job drops, with ``bad_time``, ``bad_id`` or ``no_anchor``."""
    return rl.rejected_rows(*_inputs(spark, tables_dir))


def raw_log_interval_summary(
    spark: SparkSession,
    tables_dir: str,
    width_sec: int = 86400,
    dated_path: str | None = None,
    output_path: str | None = None,
    write: bool = True,
) -> DataFrame:
    """Dense per-sensor bucket counts of the dated log (the training bucketing stage).

    The dated log and the counts are written (at the given paths, or in fresh
    folders below the checkpoint root) and the written counts are returned.
    """
    dated = raw_log_dating(spark, tables_dir, dated_path, write=write)
    counts = iv.interval_summary(dated, width_sec)
    if not write:
        return counts
    return write_and_read(counts, output_path or scratch_path(spark, "raw-log-interval-counts"), ["home_id"])


def dated_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dated rows of ``raw_logs`` and ``clock_logs`` with their texts; ``log`` names the table."""
    raw, catalog = _inputs(spark, tables_dir)
    clock = read_table(spark, tables_dir, "clock_logs")
    newest = clock.groupBy("home_id").agg(F.max("as_of").alias("anchor"))
    return (
        rl.date_rows(raw, rl.log_anchors(catalog), ["marquee_text"])
        .withColumn("log", F.lit("raw_logs"))
        .unionByName(rl.date_rows(clock, newest, ["marquee_text"]).withColumn("log", F.lit("clock_logs")))
        .select("log", "home_id", "seq", "ts", "sensor_id", "event_time", "marquee_text")
    )


def dated_event_csv_roundtrip(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Export every home's dated log as CSV files and return the log as read back from them.

    The files (in a folder per log and home, below the given path or a fresh folder of the
    checkpoint root) carry the column names of the original event exports, with the dated
    time as ``full-date``. The rows read back are compared with those written, in both
    directions; any difference is an error.
    """
    dated = materialize(dated_logs(spark, tables_dir))
    path = output_path or scratch_path(spark, "dated-log-csv")
    names = {"ts": "full-date", "sensor_id": "event-id", "event_time": "event-time", "marquee_text": "marquee-text"}
    exported = dated.withColumn("ts", F.date_format("ts", "yyyy-MM-dd HH:mm:ss"))
    write_event_csv(exported.withColumnsRenamed(names), path, ("log", "home_id"))
    back = read_event_csv(spark, path).withColumnsRenamed({new: old for old, new in names.items()})
    returned = materialize(back.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in dated.schema.fields]))
    changed = changed_rows(dated, returned).limit(3).collect()
    if changed:
        raise ValueError(f"the CSV files under {path} do not hold the log as written, for example: {changed}")
    return returned
