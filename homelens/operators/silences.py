"""Stretches without events, per home and calendar day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from homelens.functions.timeparse import midnight

DAY_SECONDS = 86400


def _seconds_between(start, end):
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(1e6)


def daily_silences(events: DataFrame, key: str = "home_id") -> DataFrame:
    """Per series and date: ``activity`` (its events) and the longest time without one.

    ``events`` holds ``(key, day, ts)``. A stretch is cut at midnight: it begins at 00:00 or
    at an event and ends at the next event or at 24:00; of equally long ones the earliest
    counts. The calendar runs from a series' first to its last event, and a date without
    events is silent throughout. Events are ordered within their date only.
    """
    times = events.groupBy(key, "day", "ts").agg(F.count("*").alias("n"))
    before = F.lag("ts").over(Window.partitionBy(key, "day").orderBy("ts"))
    start = F.coalesce(before, midnight("ts"))
    gap = F.struct(_seconds_between(start, F.col("ts")).alias("sec"), (-_seconds_between(midnight("ts"), start)).alias("earlier"), start.alias("start"))
    last = F.max("ts")
    active = (
        times.withColumn("gap", gap)
        .groupBy(key, "day")
        .agg(F.sum("n").alias("activity"), F.max("gap").alias("gap"), last.alias("last"))
        .withColumn("rest", DAY_SECONDS - _seconds_between(midnight("last"), F.col("last")))
        .select(
            key,
            "day",
            "activity",
            F.when(F.col("rest") > F.col("gap.sec"), F.col("last")).otherwise(F.col("gap.start")).alias("silence_start"),
            F.greatest("rest", "gap.sec").alias("silence_sec"),
        )
    )
    calendar = active.groupBy(key).agg(F.explode(F.sequence(F.min("day"), F.max("day"))).alias("day"))
    return calendar.join(active, [key, "day"], "left").select(
        key,
        "day",
        F.coalesce("activity", F.lit(0)).cast("long").alias("activity"),
        F.coalesce("silence_start", F.col("day").cast("timestamp_ntz")).alias("silence_start"),
        F.coalesce("silence_sec", F.lit(float(DAY_SECONDS))).alias("silence_sec"),
    )
