"""Changes over weeks and months: silent devices, shifted daily rhythms and days that need attention."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOURS = range(24)


def sensor_outages(daily: DataFrame, least_days: int = 7, key: str = "home_id") -> DataFrame:
    """Runs of at least ``least_days`` logged days on which a known sensor reports nothing.

    ``daily`` holds ``(key, day, sensor_id, n)`` without empty cells. Only a series' logged days
    count: a date on which nothing reports is no sign of a dead sensor. ``usual`` is the
    sensor's mean count per logged day before the outage; ``back_day`` is null while it lasts.
    """
    days = daily.groupBy(key).agg(F.sort_array(F.collect_set("day")).alias("days"))
    numbered = daily.join(days, key).withColumn("at", F.array_position("days", F.col("day")).cast("int"))
    in_order = Window.partitionBy(key, "sensor_id").orderBy("at")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    runs = numbered.select(
        key, "sensor_id", "days", "at",
        F.lead("at").over(in_order).alias("back"),
        (F.sum("n").over(so_far) / (F.col("at") - F.min("at").over(so_far) + 1)).alias("usual"),
    )
    last = F.coalesce(F.col("back") - 1, F.size("days"))
    return runs.withColumn("silent_days", (last - F.col("at")).cast("long")).filter(F.col("silent_days") >= least_days).select(
        key,
        "sensor_id",
        F.get("days", F.col("at")).alias("first_day"),
        F.get("days", last - 1).alias("last_day"),
        "silent_days",
        F.get("days", F.col("back") - 1).alias("back_day"),
        "usual",
    )


def weekly_changes(events: DataFrame, key: str = "home_id") -> DataFrame:
    """How far each week's spread of events over the hours of the day is from all earlier weeks.

    Changes are differences of shares, rounded to 9 decimals. ``shift`` is half their summed
    size, from 0 (same rhythm) to 1; ``up_hour`` and ``down_hour`` gained and lost most. All three
    are null in the first week of a series.
    """
    hour = F.hour("ts")
    weeks = events.groupBy(key, F.trunc("ts", "week").alias("week")).agg(
        F.count("*").alias("activity"), *[F.count(F.when(hour == h, 1)).alias(f"h{h}") for h in HOURS]
    )
    earlier = Window.partitionBy(key).orderBy("week").rowsBetween(Window.unboundedPreceding, -1)
    past = weeks.select(
        "*", F.sum("activity").over(earlier).alias("past"), *[F.sum(f"h{h}").over(earlier).alias(f"p{h}") for h in HOURS]
    )
    changes = F.array(
        *[
            F.struct(F.round(F.col(f"h{h}") / F.col("activity") - F.col(f"p{h}") / F.col("past"), 9).alias("by"), F.lit(-h).alias("hour"))
            for h in HOURS
        ]
    )
    known = F.col("past").isNotNull()
    largest = F.array_max("changes")["hour"]
    smallest = F.array_max(F.transform("changes", lambda c: F.struct((-c["by"]).alias("by"), c["hour"].alias("hour"))))["hour"]
    total = F.aggregate("changes", F.lit(0.0), lambda acc, c: acc + F.abs(c["by"]))
    return past.withColumn("changes", changes).select(
        key,
        "week",
        "activity",
        F.when(known, total / 2).alias("shift"),
        F.when(known, -largest).alias("up_hour"),
        F.when(known, -smallest).alias("down_hour"),
    )


def attention_periods(levels: DataFrame, scores: DataFrame, key: str = "home_id") -> DataFrame:
    """Runs of consecutive dates that are low, empty or unusual, with how many are each.

    Low dates have the level ``bajo``; empty ones lie between a series' first and last row of
    ``levels`` without having one; unusual ones are flagged in ``scores``.
    """
    calendar = levels.groupBy(key).agg(F.explode(F.sequence(F.min("day"), F.max("day"))).alias("day"))
    kinds = {
        "low": levels.filter("level = 'bajo'").select(key, "day"),
        "empty": calendar.join(levels, [key, "day"], "left_anti"),
        "unusual": scores.filter("is_anomaly").select(key, "day"),
    }
    marked = reduce(DataFrame.union, [days.withColumn("kind", F.lit(kind)) for kind, days in kinds.items()])
    dates = marked.groupBy(key, "day").agg(*[F.count(F.when(F.col("kind") == kind, 1)).alias(f"{kind}_days") for kind in kinds])
    place = F.row_number().over(Window.partitionBy(key).orderBy("day"))
    runs = dates.withColumn("run", F.date_sub("day", place))
    return runs.groupBy(key, "run").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count("*").alias("n_days"),
        *[F.sum(f"{kind}_days").alias(f"{kind}_days") for kind in kinds],
    ).drop("run")
