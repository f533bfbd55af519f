"""End-anchored interval counts per series (a home, or a saved count file).

For a series whose first and last events fall on dates ``lo`` and ``hi`` (taken at
midnight) and a width of ``w`` seconds there are ``K = floor((hi - lo) / w)``
buckets; bucket ``k = 1..K`` covers ``[hi - k*w, hi - (k-1)*w)``. The newest day
and any remainder older than ``hi - K*w`` fall outside, which is why this is not
Spark's epoch-anchored ``window()``.

When the width divides a day (the daily anomaly grid, six-hour buckets) buckets
start at fixed offsets after midnight, so events are counted once per
``(series, slot, sensor)`` and the bounds, sensor lists and grid are all derived
from that small aggregate. Other widths use arithmetic: an event at ``ts < hi`` is
in bucket ``(hi - ts - 1us) div w + 1``, so events meet their series' bounds through
an equi-join on the series key (a per-series table the adaptive planner broadcasts
when it is small) instead of a range join.
"""

from __future__ import annotations

from functools import reduce
from math import gcd

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from homelens.functions.timeparse import midnight
from homelens.session import materialize

DAY_SECONDS = 86400


def _check_width(width_sec: int) -> int:
    width_sec = int(width_sec)
    if width_sec <= 0:
        raise ValueError(f"interval width must be positive, got {width_sec}")
    return width_sec


def time_bounds(events: DataFrame, key: str = "home_id") -> DataFrame:
    """Earliest and latest event time per series, and their dates."""
    return (
        events.groupBy(key)
        .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
        .withColumn("first_day", F.to_date("first_ts"))
        .withColumn("last_day", F.to_date("last_ts"))
    )


def grid_bounds(
    bounds: DataFrame, width_sec: int = DAY_SECONDS, key: str = "home_id", include_last_day: bool = False
) -> DataFrame:
    """``(key, hi, n_buckets)``: the grid's end and the number of whole buckets.

    The grid ends at the newest day's midnight, leaving that (possibly partial) day
    out; with ``include_last_day`` it ends a day later and keeps it.
    """
    w = _check_width(width_sec)
    lo = midnight("first_ts")
    hi = midnight("last_ts")
    if include_last_day:
        hi = F.timestamp_add("SECOND", F.lit(DAY_SECONDS), hi)
    return bounds.select(
        key,
        hi.alias("hi"),
        F.floor(F.timestamp_diff("SECOND", lo, hi) / F.lit(w)).cast("int").alias("n_buckets"),
    )


def interval_grid(
    bounds: DataFrame, width_sec: int = DAY_SECONDS, key: str = "home_id", include_last_day: bool = False
) -> DataFrame:
    """``(key, bucket, interval_start)`` for buckets ``1..K``; series with ``K = 0`` vanish."""
    w = _check_width(width_sec)
    g = grid_bounds(bounds, w, key, include_last_day).filter(F.col("n_buckets") >= 1)
    return g.select(key, "hi", F.explode(F.sequence(F.lit(1), F.col("n_buckets"))).alias("bucket")).select(
        key,
        F.col("bucket").cast("int").alias("bucket"),
        F.timestamp_add("SECOND", -F.col("bucket").cast("long") * F.lit(w), F.col("hi")).alias("interval_start"),
    )


def assign_intervals(
    events: DataFrame,
    bounds: DataFrame,
    width_sec: int = DAY_SECONDS,
    key: str = "home_id",
    include_last_day: bool = False,
) -> DataFrame:
    """Events inside the grid with their ``interval_start``; the rest are dropped."""
    w = _check_width(width_sec)
    g = grid_bounds(bounds, w, key, include_last_day)
    before_hi = F.timestamp_diff("MICROSECOND", F.col("ts"), F.col("hi"))
    k = F.floor((before_hi - F.lit(1)) / F.lit(w * 1_000_000)) + F.lit(1)
    return (
        events.join(g, key)
        .withColumn("_k", F.when(before_hi > 0, k))
        .filter(F.col("_k") <= F.col("n_buckets"))
        .withColumn("interval_start", F.timestamp_add("SECOND", -F.col("_k") * F.lit(w), F.col("hi")))
        .drop("hi", "n_buckets", "_k")
    )


def count_by_interval(assigned: DataFrame, key: str = "home_id") -> DataFrame:
    return assigned.groupBy(key, "interval_start", "sensor_id").agg(F.count(F.lit(1)).alias("n"))


def sensor_lists(events: DataFrame, key: str = "home_id") -> DataFrame:
    """Every sensor id of a series, ascending (ids seen only on the newest day included)."""
    return events.groupBy(key).agg(F.array_sort(F.collect_set("sensor_id")).alias("sensors"))


def slot_counts(events: DataFrame, width_sec: int, key: str = "home_id") -> DataFrame:
    """Counts per ``(key, slot, sensor_id)`` for a width that divides a day.

    Such buckets never straddle midnight and start at multiples of the width after
    it, so an event's bucket does not depend on its series' bounds: events are
    counted once, before anything is known about the grid.
    """
    w_us = _check_width(width_sec) * 1_000_000
    since_midnight = F.timestamp_diff("MICROSECOND", midnight("ts"), F.col("ts"))
    slot = F.timestamp_add("SECOND", F.floor(since_midnight / F.lit(w_us)) * F.lit(width_sec), midnight("ts"))
    return events.groupBy(key, slot.alias("interval_start"), "sensor_id").agg(F.count(F.lit(1)).alias("n"))


def _slot_bounds(slots: DataFrame, key: str) -> DataFrame:
    return slots.groupBy(key).agg(F.min("interval_start").alias("first_ts"), F.max("interval_start").alias("last_ts"))


def _inside_grid(slots: DataFrame, bounds: DataFrame, key: str, include_last_day: bool = False) -> DataFrame:
    """Slots on dates before the grid's end (the oldest day is whole)."""
    end = F.date_add(F.to_date("last_ts"), 1) if include_last_day else F.to_date("last_ts")
    last = bounds.select(key, end.alias("_end_day"))
    return slots.join(last, key).filter(F.to_date("interval_start") < F.col("_end_day")).drop("_end_day")


def _roll_up(slots: DataFrame, bounds: DataFrame, width_sec: int, key: str, include_last_day: bool = False) -> DataFrame:
    """Counts per grid bucket from slots whose width divides both the bucket's and a day."""
    starts = slots.withColumnRenamed("interval_start", "ts")
    assigned = assign_intervals(starts, bounds, width_sec, key, include_last_day)
    return assigned.groupBy(key, "interval_start", "sensor_id").agg(F.sum("n").alias("n"))


def _grid_counts(
    events: DataFrame, width_sec: int, key: str, include_last_day: bool = False
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(bounds, inside_counts, sensors)`` for one width.

    Events are scanned and counted once, in slots that divide the width and a day; that
    small aggregate is written once and everything else comes from it.
    """
    base = gcd(_check_width(width_sec), DAY_SECONDS)
    slots = materialize(slot_counts(events, base, key))
    bounds = _slot_bounds(slots, key)
    sensors = slots.groupBy(key).agg(F.array_sort(F.collect_set("sensor_id")).alias("sensors"))
    if base == width_sec:
        return bounds, _inside_grid(slots, bounds, key, include_last_day), sensors
    return bounds, _roll_up(slots, bounds, width_sec, key, include_last_day), sensors


def sparse_counts(events: DataFrame, width_sec: int = DAY_SECONDS, key: str = "home_id") -> DataFrame:
    """Non-zero ``(key, interval_start, sensor_id, n)`` for one width."""
    _, counts, _ = _grid_counts(events, width_sec, key)
    return counts.select(key, "interval_start", "sensor_id", "n")


def sparse_counts_for_widths(events: DataFrame, widths, key: str = "home_id") -> DataFrame:
    """Non-zero counts for several widths at once, with ``width_sec`` naming each.

    All widths are rolled up from one slot aggregate at their greatest common divisor
    with a day, which also gives every series' bounds.
    """
    widths = [_check_width(w) for w in widths]
    slots = materialize(slot_counts(events, gcd(DAY_SECONDS, *widths), key))
    bounds = _slot_bounds(slots, key)
    runs = [
        _roll_up(slots, bounds, w, key).select(F.lit(w).cast("int").alias("width_sec"), key, "interval_start", "sensor_id", "n")
        for w in widths
    ]
    return reduce(lambda a, b: a.unionByName(b), runs)


def bucket_rows(
    events: DataFrame, width_sec: int = DAY_SECONDS, key: str = "home_id", include_last_day: bool = False
) -> DataFrame:
    """One row per grid bucket: ``(key, interval_start, counts MAP<INT,BIGINT>, sensors)``.

    ``counts`` holds the non-zero cells only (an empty map for an empty bucket) and
    ``sensors`` the series' sensor ids; zero cells are produced on expansion.
    """
    bounds, counts, sensors = _grid_counts(events, width_sec, key, include_last_day)
    maps = counts.groupBy(key, "interval_start").agg(
        F.map_from_entries(F.collect_list(F.struct("sensor_id", "n"))).alias("counts")
    )
    grid = interval_grid(bounds, width_sec, key, include_last_day)
    empty = F.create_map().cast("map<int,bigint>")
    return (
        grid.join(maps, [key, "interval_start"], "left")
        .join(sensors, key)
        .select(key, "interval_start", F.coalesce("counts", empty).alias("counts"), "sensors")
    )


def dense_counts(rows: DataFrame, key: str = "home_id") -> DataFrame:
    """Expand bucket rows to ``(key, interval_start, sensor_id, n)`` with zeros."""
    return rows.select(key, "interval_start", "counts", F.explode("sensors").alias("sensor_id")).select(
        key,
        "interval_start",
        "sensor_id",
        F.coalesce(F.col("counts")[F.col("sensor_id")], F.lit(0)).cast("long").alias("n"),
    )


def interval_summary(
    events: DataFrame, width_sec: int = DAY_SECONDS, key: str = "home_id", include_last_day: bool = False
) -> DataFrame:
    """Dense counts per bucket and sensor; the anomaly model's input."""
    return dense_counts(bucket_rows(events, width_sec, key, include_last_day), key)


def sensor_recency(events: DataFrame, key: str = "home_id") -> DataFrame:
    """Distinct sensor ids per series, most recently seen first (smaller id on ties)."""
    last = events.groupBy(key, "sensor_id").agg(F.max("ts").alias("last_seen"))
    order = Window.partitionBy(key).orderBy(F.col("last_seen").desc(), F.col("sensor_id").asc())
    return last.withColumn("rank", F.row_number().over(order).cast("int"))


def bucket_totals(rows: DataFrame, key: str = "home_id") -> DataFrame:
    """Per grid day: the event total of its newest bucket and ``magnitude = total - 1``."""
    total = F.aggregate(F.map_values("counts"), F.lit(0).cast("long"), lambda acc, x: acc + x)
    per_bucket = rows.select(key, "interval_start", total.alias("total"))
    return (
        per_bucket.groupBy(key, F.to_date("interval_start").alias("day"))
        .agg(F.max_by("total", "interval_start").alias("event_total"))
        .withColumn("magnitude", F.col("event_total") - F.lit(1))
    )


def interval_lines(rows: DataFrame, recency: DataFrame, key: str = "home_id") -> DataFrame:
    """Wide CSV text of dense counts: a header, then one line per bucket, newest first.

    Columns follow ``recency`` (latest seen first). Returns ``(key, line_no, line)``.
    """
    order = recency.groupBy(key).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "sensor_id"))), lambda s: s["sensor_id"]).alias("ids")
    )
    header = order.select(
        key,
        F.lit(1).alias("line_no"),
        F.concat_ws(",", F.lit("intervalo"), F.lit("fecha_completa"), F.array_join(F.col("ids").cast("array<string>"), ",")).alias("line"),
        "ids",
    )
    newest_first = Window.partitionBy(key).orderBy(F.col("interval_start").desc())
    data = (
        rows.join(order, key)
        .select(
            key,
            (F.row_number().over(newest_first) + F.lit(1)).alias("line_no"),
            F.concat_ws(
                ",",
                F.date_format("interval_start", "yyyy-MM-dd HH:mm:ss"),
                F.date_format("interval_start", "yyyy-MM-dd"),
                F.array_join(
                    F.transform("ids", lambda s: F.coalesce(F.col("counts")[s], F.lit(0)).cast("string")), ","
                ),
            ).alias("line"),
        )
    )
    with_data = data.select(key).distinct()
    return (
        header.join(with_data, key, "left_semi")
        .select(key, "line_no", "line")
        .unionByName(data)
        .select(key, F.col("line_no").cast("int").alias("line_no"), "line")
    )
