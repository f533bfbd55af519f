"""Tasks and disk of long jobs: what one task holds and what a written copy leaves behind."""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import time

from pyspark.sql import functions as F

from homelens.operators import consumption, events, ordering
from homelens.plans import consumption as reports
from homelens.session import materialize


def _tasks(df):
    return df.select(F.spark_partition_id().alias("task")).distinct().count()


def test_a_gap_fill_has_more_tasks_for_more_values(spark, monkeypatch):
    monkeypatch.setattr(ordering, "FILL_TASK_VALUES", 20, raising=False)
    rows = spark.range(400).select(F.lit("a").alias("home_id"), F.col("id").alias("pos"), F.expr("if(id % 3 = 0, double(id), null)").alias("watts"))
    filled = ordering.fill_linear(rows, ["home_id"], "pos", "watts", bucket_rows=10)
    assert _tasks(filled) > 10
    assert filled.filter("abs(watts - pos) < 1e-9").count() == 400


def test_events_dealt_by_day_have_more_tasks_for_more_rows(spark, monkeypatch):
    monkeypatch.setattr(events, "DAY_TASK_ROWS", 10)
    start = dt.datetime(2024, 1, 1, 12)
    rows = [("a", i, start + dt.timedelta(days=i % 60), 5, "On") for i in range(200)]
    raw = spark.createDataFrame(rows + rows[:50], "home_id string, seq long, event_time timestamp_ntz, event_id int, marquee_text string")
    dealt = events.clean_events_by_day(raw)
    assert _tasks(dealt) > 10
    assert dealt.count() == dealt.select("seq").distinct().count() == 200


def test_readings_are_sorted_in_more_tasks_for_more_rows(spark, monkeypatch):
    monkeypatch.setattr(consumption, "READING_TASK_ROWS", 20, raising=False)
    rows = spark.range(400).selectExpr("string(id div 2 % 3) as home_id", "id as seq", "timestamp_seconds(id div 2) as ts", "double(id) as tv")
    first = consumption.dedup_readings(rows)
    assert _tasks(first) > 10
    assert first.count() == first.filter("seq % 2 = 0").count() == 200


def _kept_copies(monkeypatch, module):
    """The written copies that a module's functions make from now on."""
    copies = []
    monkeypatch.setattr(module, "materialize", lambda *a, **k: copies.append(materialize(*a, **k)) or copies[-1])
    return copies


def test_positions_are_found_in_more_tasks_for_more_rows(spark, monkeypatch):
    monkeypatch.setattr(consumption, "READING_TASK_ROWS", 20)
    copies = _kept_copies(monkeypatch, ordering)
    rows = spark.range(400).selectExpr("string(id % 2) as home_id", "id div 2 * 65536 as seq")
    placed = consumption.with_positions(rows)
    assert _tasks(copies[0]) > 10
    assert placed.filter("pos = seq div 65536 + 1").count() == 400


def test_values_are_counted_in_more_tasks_for_more_values(spark, monkeypatch):
    monkeypatch.setattr(consumption, "VALUE_TASK_ROWS", 20)
    copies = _kept_copies(monkeypatch, consumption)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    series = spark.range(400).selectExpr("'a' as home_id", "'tv' as sensor", "double(id) as watts")
    stats = consumption.box_stats(series, n_values=400).first()
    assert _tasks(copies[0]) > 10
    assert (stats["n"], stats["median"]) == (400, 199.5)
    assert spark.conf.get("spark.sql.shuffle.partitions") == before


def test_a_filled_series_is_written_by_more_tasks_for_more_values(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(ordering, "FILL_TASK_VALUES", 20)
    rows = spark.range(400).selectExpr("concat('h', id % 40) as home_id", "id as seq", "concat('2024-01-01 00:00:', lpad(id div 40, 2, '0')) as fecha", "double(id) as temperatura")
    rows.write.parquet(f"{tmp_path}/power_readings.parquet")
    series = reports.interpolated_series(spark, str(tmp_path), output_path=f"{tmp_path}/series")
    assert series.count() == 400
    files = [f for _, _, names in os.walk(tmp_path / "series") for f in names if f.endswith(".parquet")]
    assert len(files) == 40
    assert len({f.split("-")[1] for f in files}) > 10


def test_a_written_copy_leaves_no_shuffle_files(spark):
    blocks = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffle_files():
        return {name for name in blocks.getAllFiles().mkString(",").split(",") if "/shuffle_" in name}

    before = shuffle_files()
    groups = spark.range(1000).groupBy(F.col("id") % 100).count()
    assert materialize(groups).count() == 100
    # The last count has files of its own, of one stage; removal runs in the background.
    left = before
    for _ in range(50):
        left = {name.split("/shuffle_")[1].split("_")[0] for name in shuffle_files() - before}
        if len(left) <= 1:
            break
        time.sleep(0.1)
    assert len(left) <= 1
    assert groups.count() == 100
