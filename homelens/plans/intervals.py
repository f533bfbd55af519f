"""Interval jobs: the bucketing, feature and baseline-scoring stages of anomaly detection.

They read every usable activity event (no noise filter, one row per
``(home_id, seq)``), because unusual days are judged on all device traffic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homelens.operators import anomaly as an
from homelens.operators import events as ev
from homelens.operators import features as fe
from homelens.operators import intervals as iv
from homelens.operators import routines as ro
from homelens.session import materialize, scratch_path
from homelens.sources.count_files import write_count_files
from homelens.sources.tables import read_table
from homelens.sources.writers import write_and_read

# Widths the sparse-count report runs: a day, six hours, and seven hours (which does
# not divide a day).
SPARSE_WIDTHS: tuple[int, ...] = (86400, 21600, 25200)


def grid_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable activity events, one row per ``(home_id, seq)``, without the noise filter."""
    return ev.grid_events(read_table(spark, tables_dir, "activity_events"))


def home_time_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest and latest usable event per home and their dates."""
    events = ev.usable(ev.canonical_events(read_table(spark, tables_dir, "activity_events")))
    return iv.time_bounds(events).select("home_id", "first_ts", "last_ts", "first_day", "last_day")


def sensor_recency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each home's sensor ids, most recently seen first."""
    events = ev.usable(ev.canonical_events(read_table(spark, tables_dir, "activity_events")))
    return iv.sensor_recency(events).select("home_id", "sensor_id", "last_seen", "rank")


def interval_grid(spark: SparkSession, tables_dir: str, width_sec: int = 86400) -> DataFrame:
    """Bucket start times per home, stepping back from the newest midnight."""
    events = ev.usable(ev.canonical_events(read_table(spark, tables_dir, "activity_events")))
    return iv.interval_grid(iv.time_bounds(events), width_sec)


def interval_summary(
    spark: SparkSession,
    tables_dir: str,
    width_sec: int = 86400,
    output_path: str | None = None,
    write: bool = True,
) -> DataFrame:
    """Dense counts per home, bucket and sensor, written partitioned by home.

    The long counts go to ``output_path`` or a fresh folder below the checkpoint root
    and the written table is returned; ``write=False`` returns the plan only.
    """
    counts = iv.interval_summary(grid_events(spark, tables_dir), width_sec)
    if not write:
        return counts
    return write_and_read(counts, output_path or scratch_path(spark, "interval-counts"), ["home_id"])


def interval_counts_sparse(
    spark: SparkSession, tables_dir: str, widths: tuple[int, ...] = SPARSE_WIDTHS
) -> DataFrame:
    """Non-zero bucket counts for several widths, ``width_sec`` naming each run."""
    return iv.sparse_counts_for_widths(grid_events(spark, tables_dir), widths)


def interval_features(spark: SparkSession, tables_dir: str, width_sec: int = 86400) -> DataFrame:
    """Clock and count features per home and bucket."""
    return fe.feature_rows(iv.bucket_rows(grid_events(spark, tables_dir), width_sec))


def standardized_features(spark: SparkSession, tables_dir: str, width_sec: int = 86400) -> DataFrame:
    """Per-home population z-scores of every feature."""
    return fe.standardize(interval_features(spark, tables_dir, width_sec))


def day_tensors(spark: SparkSession, tables_dir: str, width_sec: int = 86400) -> DataFrame:
    """One matrix per home and day: steps newest first, features in fixed order."""
    if 86400 % int(width_sec) != 0:
        raise ValueError("day tensors need a width that divides 86400 seconds")
    return fe.day_tensors(standardized_features(spark, tables_dir, width_sec))


def baseline_anomaly_scores(spark: SparkSession, tables_dir: str, width_sec: int = 86400) -> DataFrame:
    """Mean absolute z-score per home-day, flagged above the home's 90th percentile."""
    return an.baseline_scores(standardized_features(spark, tables_dir, width_sec)).select(
        "home_id", "day", "error", "threshold", "is_anomaly"
    )


def anomaly_magnitudes(spark: SparkSession, tables_dir: str, width_sec: int = 86400) -> DataFrame:
    """Event total of each grid day's newest step and the dashboard magnitude (total - 1)."""
    return iv.bucket_totals(iv.bucket_rows(grid_events(spark, tables_dir), width_sec)).select(
        "home_id", "day", "event_total", "magnitude"
    )


def interval_count_export(
    spark: SparkSession, tables_dir: str, output_path: str | None = None, write: bool = True
) -> DataFrame:
    """Daily dense counts as wide CSV lines per home, written as one CSV file per home.

    Files go to ``output_path`` or a fresh folder below the checkpoint root; the lines
    are returned either way (``write=False`` skips the files).
    """
    events = grid_events(spark, tables_dir)
    lines = iv.interval_lines(iv.bucket_rows(events, 86400), iv.sensor_recency(events))
    if write:
        lines = materialize(lines)
        write_count_files(lines, output_path or scratch_path(spark, "count-files"))
    return lines


def anomaly_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sensors behind each home's unusual days, by how far their counts are from the usual day."""
    rows = materialize(iv.bucket_rows(grid_events(spark, tables_dir)))
    scores = an.baseline_scores(fe.standardize(fe.feature_rows(rows)))
    return an.anomaly_drivers(rows, scores)


def sensor_outages(spark: SparkSession, tables_dir: str, least_days: int = 7) -> DataFrame:
    """Sensors that report nothing for at least ``least_days`` logged days of their home."""
    daily = iv.slot_counts(grid_events(spark, tables_dir), 86400)
    return ro.sensor_outages(daily.withColumn("day", F.to_date("interval_start")), least_days)
