"""Model features: bucket clock plus per-sensor counts, z-scored per series.

Feature ``-1`` is the bucket start's seconds since midnight; feature ``s >= 0`` is
the count of sensor ``s``. The fixed feature order is the clock first, then sensor
ids ascending, so a stored model keeps its inputs aligned when new sensors appear.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from homelens.functions.timeparse import seconds_since_midnight

CLOCK_FEATURE = -1


def feature_rows(rows: DataFrame, key: str = "home_id", sensors_col: str = "sensors") -> DataFrame:
    """``(key, interval_start, feature, value)`` from bucket rows.

    ``sensors_col`` names the sensor list to expand: the series' own sensors when
    training, a stored model's list when scoring (missing sensors then count 0 and
    sensors the model never saw are ignored).
    """
    clock = F.struct(F.lit(CLOCK_FEATURE).alias("feature"), seconds_since_midnight("interval_start").cast("double").alias("value"))
    cells = F.transform(
        sensors_col,
        lambda s: F.struct(s.cast("int").alias("feature"), F.coalesce(F.col("counts")[s], F.lit(0)).cast("double").alias("value")),
    )
    return rows.select(key, "interval_start", F.inline(F.concat(F.array(clock), cells)))


def feature_stats(features: DataFrame, key: str = "home_id") -> DataFrame:
    """Mean and population standard deviation per series and feature."""
    return features.groupBy(key, "feature").agg(F.avg("value").alias("mean"), F.stddev_pop("value").alias("sd"))


def _z(value, mean, sd):
    return F.when((sd.isNull()) | (sd == 0), F.lit(0.0)).otherwise((value - mean) / sd)


def standardize(features: DataFrame, key: str = "home_id") -> DataFrame:
    """``z`` per series and feature over all of the series' buckets; 0 when sd is 0."""
    per_feature = Window.partitionBy(key, "feature")
    mean = F.avg("value").over(per_feature)
    sd = F.stddev_pop("value").over(per_feature)
    return features.select(key, "interval_start", "feature", _z(F.col("value"), mean, sd).alias("z"))


def standardize_with(features: DataFrame, stats: DataFrame, key: str = "home_id") -> DataFrame:
    """``z`` using stored per-feature means and deviations (no refit)."""
    return features.join(stats.select(key, "feature", "mean", "sd"), [key, "feature"], "left").select(
        key, "interval_start", "feature", _z(F.col("value"), F.coalesce("mean", F.lit(0.0)), F.col("sd")).alias("z")
    )


def day_tensors(z_rows: DataFrame, key: str = "home_id") -> DataFrame:
    """``(key, day, x)``: per date, steps newest first, each step ordered by feature."""
    steps = z_rows.groupBy(key, "interval_start").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("feature", "z"))), lambda c: c["z"]).alias("step")
    )
    return steps.groupBy(key, F.to_date("interval_start").alias("day")).agg(
        F.transform(
            F.sort_array(F.collect_list(F.struct("interval_start", "step")), asc=False), lambda s: s["step"]
        ).alias("x")
    )


def standardized_steps(steps: DataFrame, key: str) -> DataFrame:
    """Replace each step's ``counts`` by ``features``: its clock and counts by sensor id, z-scored per series.

    All steps of a series must count the same sensors; a missing count is 0. Means and deviations are sums over all steps of a series,
    so no series is gathered in one task.
    """
    sensors = F.array_sort(F.map_keys("counts"))
    values = F.concat(
        F.array(seconds_since_midnight("interval_start").cast("double")),
        F.transform(sensors, lambda s: F.coalesce(F.col("counts")[s], F.lit(0)).cast("double")),
    )
    raw = steps.withColumn("features", values).drop("counts")
    stats = (
        raw.select(key, F.posexplode("features").alias("feature", "value"))
        .groupBy(key, "feature")
        .agg(F.avg("value").alias("mean"), F.stddev_pop("value").alias("sd"))
        .groupBy(key)
        .agg(F.array_sort(F.collect_list(F.struct("feature", "mean", "sd"))).alias("_stats"))
    )
    return raw.join(stats, key).withColumn("features", F.zip_with("features", "_stats", lambda v, s: _z(v, s["mean"], s["sd"]))).drop("_stats")
