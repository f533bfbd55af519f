"""Incremental daily activity: merge each arriving batch and relabel only touched homes.

A batch of activity rows is handled in three steps, none of which rereads a home's whole
event history:

1. rows not landed yet are appended to the landed events, partitioned by day;
2. the days of the batch are counted again from the landed events and replaced in the
   daily counts;
3. the levels of the batch's homes are recomputed from their daily counts (one row per
   day), since a home's band depends on all of its days, and replace these homes' rows in
   the levels table.

The levels table is partitioned by groups of homes, so a batch writes a bounded number of
files however many homes it touches. Homes the batch does not touch keep their rows, which
are copied when their group is written. Every step starts from what is stored, not from what
the step before it found new, so replaying a batch changes nothing and repairs whatever a
stop between or during two steps left undone: a home whose levels were lost or lag behind
its daily counts is labelled again with the next batch of its group.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homelens.operators import activity as act
from homelens.operators.events import canonical_events
from homelens.session import materialize
from homelens.sources.landing import typed_events
from homelens.sources.writers import distinct_values, stored_table, write_partitioned
from homelens.streaming.daily_counts import DAILY_ACTIVITY, daily_activity, land_batch, read_totals, replace_days

LEVELS = f"{DAILY_ACTIVITY}, level string"

# Partitions of the levels table; each holds the homes of one hash value.
HOME_GROUPS = 64


def _with_group(rows: DataFrame) -> DataFrame:
    return rows.withColumn("home_group", F.pmod(F.xxhash64("home_id"), F.lit(HOME_GROUPS)).cast("int"))


def refreshed_levels(
    touched: DataFrame, counts: DataFrame, levels_path: str, fraction: float, seed: int, margin: float
) -> DataFrame:
    """All levels of the groups that the ``touched`` homes belong to; only stale homes are labelled.

    A home is stale when it is touched or has a counted day without a stored level.
    """
    in_groups = F.col("home_group").isin(distinct_values(_with_group(touched), "home_group"))
    daily = _with_group(counts).filter(in_groups).drop("home_group")
    stored = stored_table(counts.sparkSession, levels_path, f"{LEVELS}, home_group int")
    if stored is None:
        return _with_group(act.activity_report(daily, fraction, seed, margin))
    stored = stored.filter(in_groups)
    current = stored.join(touched, "home_id", "left_anti").select("home_id", "day")
    stale = materialize(daily.join(current, ["home_id", "day"], "left_anti").select("home_id").distinct())
    labelled = act.activity_report(daily.join(stale, "home_id", "left_semi"), fraction, seed, margin)
    return _with_group(labelled).unionByName(stored.join(stale, "home_id", "left_anti"))


def upsert_daily_activity(
    spark: SparkSession,
    batch: DataFrame,
    events_path: str,
    counts_path: str,
    levels_path: str,
    fraction: float = act.DEFAULT_FRACTION,
    seed: int = act.DEFAULT_SEED,
    margin: float = act.DEFAULT_MARGIN,
) -> None:
    """Merge one batch of raw activity rows and refresh the touched homes' levels."""
    good = typed_events(canonical_events(batch)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        replace_days(daily_activity(land_batch(good, events_path)), counts_path)
        counts = read_totals(spark, counts_path, DAILY_ACTIVITY)
        levels = refreshed_levels(good.select("home_id").distinct(), counts, levels_path, fraction, seed, margin)
        write_partitioned(levels, levels_path, ["home_group"])
    finally:
        good.unpersist()


def read_levels(spark: SparkSession, levels_path: str) -> DataFrame:
    """The stored levels: one row per home and active day."""
    levels = spark.read.schema(LEVELS).parquet(levels_path)
    return levels.select("home_id", "day", "activity", "level")
