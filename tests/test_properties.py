"""Laws that hold between queries, and results that do not depend on partitioning."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from homelens.plans import activity, consumption, intervals

from .conftest import tables


def test_day_tensors_hold_the_z_scores_in_feature_order(spark):
    folder = tables("sf0.01")
    z = intervals.standardized_features(spark, folder).toPandas()
    tensors = intervals.day_tensors(spark, folder).toPandas()
    for row in tensors.sample(20, random_state=0).itertuples():
        assert len(row.x) == 1
        day = z[(z.home_id == row.home_id) & (pd.to_datetime(z.interval_start).dt.date == row.day)]
        expected = day.sort_values("feature").z.to_numpy()
        assert np.allclose(np.asarray(row.x[0]), expected)
        assert row.x[0][0] == 0.0


def test_interval_counts_add_up_to_the_events_inside_the_grid(spark):
    folder = tables("odd")
    summary = intervals.interval_summary(spark, folder)
    sparse = intervals.interval_counts_sparse(spark, folder).filter(F.col("width_sec") == 86400)
    assert summary.agg(F.sum("n")).first()[0] == sparse.agg(F.sum("n")).first()[0]
    assert sparse.filter(F.col("n") < 1).count() == 0


def test_daily_matrix_rows_sum_to_daily_activity(spark):
    folder = tables("odd")
    matrix = activity.daily_sensor_matrix(spark, folder).groupBy("home_id", "day").agg(F.sum("n").alias("s"))
    daily = activity.daily_activity(spark, folder)
    joined = daily.join(matrix, ["home_id", "day"], "full")
    assert joined.filter(F.col("s").isNull() | F.col("activity").isNull() | (F.col("s") != F.col("activity"))).count() == 0


def test_approximate_quartiles_are_within_one_percent_of_rank(spark):
    folder = tables("sf0.01")
    approx = consumption.approx_sensor_quantiles(spark, folder).toPandas()
    readings = consumption.readings(spark, folder).toPandas()
    assert len(approx) > 0
    for row in approx.itertuples():
        values = np.sort(readings[row.sensor][(readings.home_id == row.home_id) & readings[row.sensor].notna()].to_numpy())
        assert len(values) == row.n
        tolerance = max(1, 0.01 * row.n)
        for p, got in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
            target = math.ceil(p * row.n)
            ranks = np.nonzero(values == got)[0] + 1
            assert any(abs(r - target) <= tolerance for r in ranks), (row.home_id, row.sensor, p)


def test_kpis_with_an_explicit_and_an_inverted_range(spark):
    folder = tables("sf0.01")
    full = consumption.consumption_kpis(spark, folder).collect()[0]
    bounded = consumption.consumption_kpis(spark, folder, "2025-01-01 00:00:00", "2030-01-03 12:00:00").collect()[0]
    inverted = consumption.consumption_kpis(spark, folder, "2030-01-03 12:00:00", "2025-01-01 00:00:00").collect()[0]
    assert bounded["peak_power"] == full["peak_power"] == inverted["peak_power"]
    span = (pd.Timestamp("2030-01-03") - pd.Timestamp("2025-01-01")).days
    assert (bounded["selected_span_days"], inverted["selected_span_days"]) == (span, -span)


def test_results_do_not_depend_on_the_number_of_partitions(spark):
    folder = tables("odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(sorted(tuple(r) for r in activity.activity_report(spark, folder).collect()))
            results.append(sorted(tuple(r) for r in activity.events_newest_first(spark, folder).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[2]
    assert results[1] == results[3]
