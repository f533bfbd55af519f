"""Spellings that a plain cast would accept, and time ranges with one bound."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from homelens.functions import timeparse
from homelens.operators.consumption import filter_time_range
from homelens.plans.consumption import consumption_kpis
from tests.conftest import tables


def test_numbers_and_times_are_read_strictly(spark):
    ids = spark.createDataFrame([("53",), ("53.0",), ("5d",), ("5f",), ("5.5",), (None,)], "v string")
    assert [r[0] for r in ids.select(timeparse.whole_number("v")).collect()] == [53, 53, None, None, None, None]
    times = spark.createDataFrame([("2025-03-03 10:00:00\n", "10:00:00\n"), ("2025-03-03 10:00:00", "10:00:00")], "t string, c string")
    parsed = times.select(timeparse.reading_timestamp("t"), timeparse.full_timestamp("t"), timeparse.clock_seconds("c")).collect()
    assert tuple(parsed[0]) == (None, None, None)
    assert tuple(parsed[1]) == (datetime.datetime(2025, 3, 3, 10), datetime.datetime(2025, 3, 3, 10), 36000)


def test_one_bound_limits_its_own_side(spark):
    rows = spark.range(1, 4).select(F.expr("make_timestamp_ntz(2025, 3, int(id), 0, 0, 0)").alias("ts"))
    assert filter_time_range(rows, start="2025-03-03").count() == 1
    assert filter_time_range(rows, end="2025-03-02").count() == 2
    assert filter_time_range(rows, "2025-03-03", "2025-03-01").count() == 3


def test_span_takes_a_missing_bound_from_the_home(spark):
    whole = {r.home_id: r.selected_span_days for r in consumption_kpis(spark, tables("sf0.001")).collect()}
    later = {r.home_id: r.selected_span_days for r in consumption_kpis(spark, tables("sf0.001"), start="2025-01-01").collect()}
    assert whole.keys() == later.keys()
    assert all(later[home] > whole[home] for home in whole)
