"""Consumption jobs over the power workbook rows of every home.

Common preparation: parse ``fecha`` strictly, quarantine rows whose time does not
parse, read NaN as null, keep the first row in source order per home and instant,
and optionally keep one inclusive time range (an inverted range keeps everything).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homelens.operators import consumption as co
from homelens.session import scratch_path
from homelens.sources.tables import read_table
from homelens.sources.writers import append_new, write_and_read


def _wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "power_readings")


def readings(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """Parsed, de-duplicated (and optionally range-limited) wide readings."""
    return co.clean_readings(_wide(spark, tables_dir), start, end)


def power_readings_ingest(
    spark: SparkSession,
    tables_dir: str,
    output_path: str | None = None,
    quarantine_path: str | None = None,
    write: bool = True,
) -> DataFrame:
    """Long typed readings ``(home_id, seq, ts, sensor, watts)``; repeated instants kept.

    The readings are written partitioned by home and the rows whose time does not
    parse to a quarantine table (at the given paths, or in fresh folders below the
    checkpoint root); the written readings are returned. ``write=False`` returns the
    plan without writing.
    """
    good, quarantine = co.parse_readings(_wide(spark, tables_dir))
    long = co.unpivot_readings(good, ["home_id", "seq", "ts"])
    if not write:
        return long
    append_new(quarantine, quarantine_path or scratch_path(spark, "readings-quarantine"), ["home_id", "seq"])
    return write_and_read(long, output_path or scratch_path(spark, "readings"), ["home_id"])


def deduplicated_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One reading row per home and instant with its position by ``seq``."""
    return co.with_positions(readings(spark, tables_dir).select("home_id", "seq", "ts")).select("home_id", "seq", "ts", "pos")


def readings_in_range(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """De-duplicated readings inside ``[start, end]`` (all of them by default)."""
    return readings(spark, tables_dir, start, end).select("home_id", "seq", "ts")


def sensor_peaks(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """Largest reading per home and known sensor (null when the sensor has none)."""
    return co.sensor_peaks(readings(spark, tables_dir, start, end))


def sensor_totals(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """Sum of watt samples per home and sensor column, known or not (0 when empty)."""
    return co.sensor_totals(readings(spark, tables_dir, start, end))


def sensor_code_totals(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """Sensor totals with the dictionary's two-digit code (null for unknown sensors)."""
    codes = read_table(spark, tables_dir, "sensor_codes")
    return co.encode_sensor_names(sensor_totals(spark, tables_dir, start, end), codes).select(
        "home_id", "sensor", "code", "total"
    )


def consumption_kpis(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """Peak known-sensor power per home and the span of the selected dates in days.

    The span defaults to the home's first and last reading dates and is reported even
    when an inverted range leaves the data unfiltered. One aggregation computes both.
    """
    deduped = readings(spark, tables_dir)
    known = co.sensor_columns(deduped, co.KNOWN_SENSORS)
    in_range = co.in_time_range(start, end)
    first = F.min("ts") if start is None else F.lit(str(start)).cast("timestamp_ntz")
    last = F.max("ts") if end is None else F.lit(str(end)).cast("timestamp_ntz")
    span = F.datediff(F.to_date(last), F.to_date(first))
    return deduped.groupBy("home_id").agg(
        F.greatest(*[F.max(F.when(in_range, F.col(c))) for c in known]).alias("peak_power"),
        span.cast("int").alias("selected_span_days"),
    )


def interpolated_series(spark: SparkSession, tables_dir: str, start=None, end=None, output_path: str | None = None) -> DataFrame:
    """Gap-filled series per home and sensor; optionally written partitioned by home."""
    series = co.interpolated_series(readings(spark, tables_dir, start, end))
    if output_path is None:
        return series
    return write_and_read(series, output_path, ["home_id"], gather=False)


def sensor_box_stats(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """Quartiles, whiskers and outlier counts of each home's gap-filled sensor series."""
    at_most = _wide(spark, tables_dir).count() * len(co.ALL_SENSORS)
    return co.box_stats(interpolated_series(spark, tables_dir, start, end), n_values=at_most)


def sensor_energy_joules(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """Time-weighted energy per home and sensor: watts times seconds to the next reading."""
    return co.energy_joules(readings(spark, tables_dir, start, end))


def sensor_active_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each known sensor's total and longest uninterrupted active time per home."""
    return co.active_times(readings(spark, tables_dir))


def approx_sensor_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of raw readings per home and sensor, in one sketch pass."""
    return co.approx_quantiles(readings(spark, tables_dir), accuracy=accuracy)


def report_head_rows(spark: SparkSession, tables_dir: str, limit: int = 5000) -> DataFrame:
    """Each home's first ``limit`` workbook rows, before parsing or de-duplication."""
    return co.head_rows(_wide(spark, tables_dir), limit).select("home_id", "seq", "pos")


def consumption_report(
    spark: SparkSession,
    tables_dir: str,
    start=None,
    end=None,
    output_path: str | None = None,
    series_path: str | None = None,
    quarantine_path: str | None = None,
    write: bool = True,
) -> DataFrame:
    """Per home and sensor: total, peak, box statistics and the home's peak power.

    Rows whose time does not parse are quarantined, the gap-filled series and the
    per-sensor summary are written partitioned by home (at the given paths, or in
    fresh folders below the checkpoint root), and the written summary is returned.
    ``write=False`` returns the plan without writing.
    """
    good, quarantine = co.parse_readings(_wide(spark, tables_dir))
    if write:
        append_new(quarantine, quarantine_path or scratch_path(spark, "readings-quarantine"), ["home_id", "seq"])
    series = co.filled_long(co.filter_time_range(co.dedup_readings(good), start, end))
    if write:
        # The gap fill leaves the rows by home and range of positions in tasks of bounded size.
        series = write_and_read(series, series_path or scratch_path(spark, "filled-series"), ["home_id"], gather=False)
    report = co.report_from_series(series, n_values=series.count() if write else None).select(
        "home_id",
        "sensor",
        "total",
        "peak",
        "q1",
        "median",
        "q3",
        "lower_whisker",
        "upper_whisker",
        "n_outliers",
        "peak_power",
    )
    if not write:
        return report
    return write_and_read(report, output_path or scratch_path(spark, "consumption-report"), ["home_id"])
