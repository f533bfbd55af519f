"""Batch upserts of daily levels: copies across batches, noise-only days and replays."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from homelens.streaming import daily_counts as dc
from homelens.streaming import upsert
from homelens.streaming.upsert import read_levels, upsert_daily_activity

SCHEMA = (
    "home_id string, seq long, event_time timestamp_ntz, event_id int, marquee_text string, "
    "marquee_text_2 string, marquee_text_3 string, received_at timestamp_ntz"
)


def _row(home, seq, day, text="On", received=None):
    ts = dt.datetime(2024, 1, day, 10, seq % 60)
    return (home, seq, ts, 5, text, "Puerta", "Entrada", received or ts)


def test_batches_merge_to_the_whole_report(spark):
    root = tempfile.mkdtemp(prefix="upsert-")
    paths = [os.path.join(root, p) for p in ("events", "counts", "levels")]
    first = [_row("A", i, 1 + i % 4) for i in range(12)] + [_row("B", 100 + i, 2) for i in range(3)]
    # A later batch re-delivers seq 3 of home A and brings a day whose only event is noise.
    second = [_row("A", 3, 4), _row("A", 50, 6, text="State changed"), _row("A", 51, 5), _row("A", 52, 5)]
    upsert_daily_activity(spark, spark.createDataFrame(first, SCHEMA), *paths)
    b_levels = sorted(tuple(r) for r in read_levels(spark, paths[2]).filter("home_id = 'B'").collect())
    upsert_daily_activity(spark, spark.createDataFrame(second, SCHEMA), *paths)
    upsert_daily_activity(spark, spark.createDataFrame(second, SCHEMA), *paths)
    levels = {(r["home_id"], r["day"].day): r["activity"] for r in read_levels(spark, paths[2]).collect()}
    assert levels == {("A", 1): 3, ("A", 2): 3, ("A", 3): 3, ("A", 4): 3, ("A", 5): 2, ("B", 2): 3}
    assert sorted(tuple(r) for r in read_levels(spark, paths[2]).filter("home_id = 'B'").collect()) == b_levels
    landed = spark.read.parquet(paths[0])
    assert landed.count() == landed.select("home_id", "seq").distinct().count() == 18


def test_stream_counts_take_late_rows_and_survive_a_restart(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    landing, events, table, checkpoint = (os.path.join(root, p) for p in ("landing", "events", "table", "checkpoint"))
    first = [_row("A", 1, 1, received=dt.datetime(2024, 1, 1, 12)), _row("A", 2, 1, received=dt.datetime(2024, 1, 1, 12)),
             _row("A", 3, 2, text="5 W", received=dt.datetime(2024, 1, 2, 12))]
    # The second file brings a row for day 1 two days late and a copy of seq 2.
    second = [_row("A", 4, 1, received=dt.datetime(2024, 1, 3, 12)), _row("A", 5, 3, received=dt.datetime(2024, 1, 3, 12)),
              _row("A", 2, 1, received=dt.datetime(2024, 1, 1, 12))]

    def run():
        stream = dc.activity_stream(spark, landing, max_files_per_trigger=1)
        dc.run_counts(stream, dc.daily_activity, events, table, checkpoint).awaitTermination()

    def counts():
        return {(r["day"].day): r["activity"] for r in dc.read_totals(spark, table, dc.DAILY_ACTIVITY).collect()}

    def land(rows, name):
        # One file per arrival time, written in arrival order, as a landing zone receives them.
        for i, received in enumerate(sorted({r[-1] for r in rows})):
            part = [r for r in rows if r[-1] == received]
            spark.createDataFrame(part, SCHEMA).coalesce(1).write.parquet(os.path.join(landing, f"{name}-{i}"))

    land(first, "a")
    run()
    assert counts() == {1: 2}
    land(second, "b")
    run()
    run()
    assert counts() == {1: 3, 3: 1}


def test_files_count_whatever_their_order_and_age(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    landing, events, table, checkpoint = (os.path.join(root, p) for p in ("landing", "events", "table", "checkpoint"))

    def land(row, name, days_old=0):
        folder = os.path.join(landing, name)
        spark.createDataFrame([row], SCHEMA).coalesce(1).write.parquet(folder)
        for file in os.listdir(folder):
            stamp = os.stat(os.path.join(folder, file)).st_mtime - days_old * 86400
            os.utime(os.path.join(folder, file), (stamp, stamp))

    def run():
        stream = dc.activity_stream(spark, landing, max_files_per_trigger=1)
        dc.run_counts(stream, dc.daily_sensor_counts, events, table, checkpoint).awaitTermination()

    land(_row("A", 1, 25), "newest")
    run()
    land(_row("A", 2, 5), "twenty-days-late")
    land(_row("A", 3, 5), "old-file", days_old=40)
    run()
    totals = dc.read_totals(spark, table, dc.DAILY_SENSOR_COUNTS)
    assert sorted((r["day"].day, r["sensor_id"], r["n"]) for r in totals.collect()) == [(5, 5, 2), (25, 5, 1)]


def test_totals_keep_one_row_per_key_and_other_homes_of_a_touched_day(spark):
    root = tempfile.mkdtemp(prefix="upsert-")
    paths = [os.path.join(root, p) for p in ("events", "counts", "levels")]
    for seq, home in enumerate("ABABA"):
        upsert_daily_activity(spark, spark.createDataFrame([_row(home, seq, 1)], SCHEMA), *paths)
    stored = spark.read.parquet(paths[1])
    assert sorted((r["home_id"], r["activity"]) for r in stored.collect()) == [("A", 3), ("B", 2)]
    assert len(stored.inputFiles()) == 1


def test_levels_of_many_homes_take_few_files_and_lost_ones_come_back(spark, monkeypatch):
    monkeypatch.setattr(upsert, "HOME_GROUPS", 2, raising=False)
    root = tempfile.mkdtemp(prefix="upsert-")
    paths = [os.path.join(root, p) for p in ("events", "counts", "levels")]
    homes = [f"home {i}" for i in range(40)]
    upsert_daily_activity(spark, spark.createDataFrame([_row(h, i, 1 + i % 3) for i, h in enumerate(homes)], SCHEMA), *paths)
    assert len(spark.read.parquet(paths[2]).inputFiles()) <= 2
    before = {(r["home_id"], r["day"].day): r["activity"] for r in read_levels(spark, paths[2]).collect()}
    assert {home for home, _ in before} == set(homes)
    # As after a stop while the levels were written: rows of homes that the next batch does not touch are lost.
    cut = os.path.join(root, "cut")
    spark.read.parquet(paths[2]).filter("home_id < 'home 3'").write.partitionBy("home_group").parquet(cut)
    paths[2] = cut
    late = spark.createDataFrame([_row(h, 100 + i, 4) for i, h in enumerate(homes[:8])], SCHEMA)
    upsert_daily_activity(spark, late, *paths)
    after = {(r["home_id"], r["day"].day): r["activity"] for r in read_levels(spark, paths[2]).collect()}
    assert after == before | {(h, 4): 1 for h in homes[:8]}


@pytest.mark.parametrize("broken", ["replace_days", "write_partitioned"])
def test_a_replay_repairs_a_batch_stopped_between_two_writes(spark, monkeypatch, broken):
    root = tempfile.mkdtemp(prefix="upsert-")
    paths = [os.path.join(root, p) for p in ("events", "counts", "levels")]
    first = spark.createDataFrame([_row("A", i, 1 + i % 3) for i in range(9)], SCHEMA)
    second = spark.createDataFrame([_row("A", 20, 3), _row("A", 21, 4)], SCHEMA)
    upsert_daily_activity(spark, first, *paths)

    def stop(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(upsert, broken, stop)
        with pytest.raises(RuntimeError, match="stopped"):
            upsert_daily_activity(spark, second, *paths)
    upsert_daily_activity(spark, second, *paths)
    assert {r["day"].day: r["activity"] for r in read_levels(spark, paths[2]).collect()} == {1: 3, 2: 3, 3: 4, 4: 1}
