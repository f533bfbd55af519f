"""Views of days on small invented inputs: silences, drivers, profiles and saved count files."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from homelens.operators import consumption as co
from homelens.operators.routines import attention_periods, sensor_outages
from homelens.operators.silences import daily_silences
from homelens.plans import activity

from .conftest import tables

D = dt.datetime
DAY = dt.date(2025, 3, 3)


def test_silences_are_cut_at_midnight_and_cover_empty_days(spark):
    times = [D(2025, 3, 3, 6), D(2025, 3, 3, 20), D(2025, 3, 3, 20), D(2025, 3, 5, 0), D(2025, 3, 5, 12), D(2025, 3, 6, 23, 59, 59, 500_000)]
    events = spark.createDataFrame([("a", t) for t in times], "home_id string, ts timestamp_ntz").withColumn("day", F.to_date("ts"))
    assert [tuple(r)[1:] for r in daily_silences(events).orderBy("day").collect()] == [
        (DAY, 3, D(2025, 3, 3, 6), 50400.0),
        (dt.date(2025, 3, 4), 0, D(2025, 3, 4), 86400.0),
        (dt.date(2025, 3, 5), 2, D(2025, 3, 5), 43200.0),  # as long as the rest of the day, but earlier
        (dt.date(2025, 3, 6), 1, D(2025, 3, 6), 86399.5),
    ]


@pytest.fixture(scope="module")
def count_lines(spark):
    """A made-up count file in which one interval start stands on two lines."""
    lines = ["intervalo,fecha_completa,7.0,3.0", "2025-03-04 06:00:00,2025-03-04,1,0", "2025-03-03 12:00:00,2025-03-03,2,9",
             "2025-03-03 00:00:00,2025-03-03,3,9", "2025-03-03 12:00:00,2025-03-03,4,9"]
    rows = [("YH-00000001.csv", i, line) for i, line in enumerate(lines, 1)]
    return spark.createDataFrame(rows, "path string, line_no long, line string")


def test_household_power_takes_the_first_reading_of_an_instant(spark):
    rows = [(1, "2025-03-03 10:00:00", None), (2, "2025-03-03T10:00:00", 50.0), (3, "2025-03-03 11:00:00", float("nan")),
            (4, "2025-03-03 12:00:00", 30.0), (5, "2025-03-03 13:00:00", 10.0), (6, "sin fecha", 99.0), (7, "2025-03-04 00:00:00", None)]
    wide = spark.createDataFrame([("a", *r) for r in rows], "home_id string, seq long, fecha string, consumo_total double")
    found = co.daily_household_power(wide).orderBy("day").collect()
    assert [tuple(r)[1:] for r in found] == [(DAY, 4, 20.0, 30.0), (dt.date(2025, 3, 4), 1, None, None)]


def test_profile_keeps_every_day_of_either_side(spark):
    folder = tables("odd")
    profile = activity.home_day_profile(spark, folder).toPandas()
    assert list(profile.columns) == ["home_id", "day", "activity", "level", "n_readings", "mean_watts", "peak_watts"]
    assert not profile.duplicated(["home_id", "day"]).any()
    levels = activity.activity_report(spark, folder, write=False).toPandas()
    both = profile.dropna(subset="level").merge(levels, on=["home_id", "day", "activity", "level"])
    assert len(both) == len(levels) == profile.level.notna().sum()
    power = co.daily_household_power(spark.read.parquet(f"{folder}/power_readings.parquet")).toPandas()
    assert profile.n_readings.sum() == power.n_readings.sum() and (profile.n_readings > 0).sum() == len(power)
    assert (profile.level.isna() & (profile.n_readings == 0)).sum() == 0


def test_outages_count_logged_days_only(spark):
    counts = [(1, 1, 2), (1, 2, 1), (2, 2, 1), (4, 2, 1), (5, 2, 1), (6, 1, 1), (6, 2, 1)]  # (day of May, sensor, events)
    daily = spark.createDataFrame([("a", dt.date(2025, 5, d), s, n) for d, s, n in counts], "home_id string, day date, sensor_id int, n long")
    assert [tuple(r) for r in sensor_outages(daily, 3).collect()] == [
        ("a", 1, dt.date(2025, 5, 2), dt.date(2025, 5, 5), 3, dt.date(2025, 5, 6), 2.0)
    ]
    lasting = sensor_outages(daily.filter("day < '2025-05-06'"), 3).collect()
    assert [(r.last_day, r.back_day) for r in lasting] == [(dt.date(2025, 5, 5), None)]


def test_attention_periods_join_neighbouring_dates(spark):
    date = lambda d: dt.date(2025, 5, d)
    levels = spark.createDataFrame([("a", date(1), "bajo"), ("a", date(3), "alto"), ("a", date(4), "medio")], "home_id string, day date, level string")
    scores = spark.createDataFrame([("a", date(4), True), ("a", date(3), False), ("b", date(9), True)], "home_id string, day date, is_anomaly boolean")
    assert [tuple(r) for r in attention_periods(levels, scores).orderBy("home_id", "first_day").collect()] == [
        ("a", date(1), date(2), 2, 1, 1, 0), ("a", date(4), date(4), 1, 0, 0, 1), ("b", date(9), date(9), 1, 0, 0, 1),
    ]


def test_every_low_empty_or_unusual_date_lies_in_one_period(spark):
    folder = tables("sf0.001")
    periods = activity.attention_periods(spark, folder).toPandas()
    levels = activity.activity_report(spark, folder, write=False).toPandas()
    assert periods.low_days.sum() == (levels.level == "bajo").sum()
    spans = levels.groupby("home_id").day.agg(["min", "max", "count"])
    assert periods.empty_days.sum() == sum((r["max"] - r["min"]).days + 1 - r["count"] for _, r in spans.iterrows())
    assert ((periods.last_day - periods.first_day).map(lambda d: d.days + 1) == periods.n_days).all()
