"""Daily resident activity and its high / medium / low classification.

Per home: count the non-noise events of each active day, draw a seeded sample of
``round(0.3 * n)`` of the ``n`` active days, take the sample's mean and sample
standard deviation, and label a day ``alto`` above ``mean + 0.5 sd``, ``bajo`` below
``mean - 0.5 sd`` and ``medio`` otherwise (also whenever the sample has fewer than
two days). All steps work on per-home-day rows, which are far fewer than events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from homelens.functions.sampling import sample_positions
from homelens.session import materialize

# Activity levels, from most to least active.
LEVELS: tuple[str, ...] = ("alto", "medio", "bajo")

DEFAULT_FRACTION = 0.3
DEFAULT_SEED = 1
DEFAULT_MARGIN = 0.5


def daily_activity(clean: DataFrame) -> DataFrame:
    """``(home_id, day, activity)`` from de-duplicated, non-noise events."""
    return clean.groupBy("home_id", "day").agg(F.count(F.lit(1)).alias("activity"))


def daily_sensor_matrix(clean: DataFrame) -> DataFrame:
    """Events per home, active day and sensor, zero-filled over the home's sensors.

    Counts are folded into one map per home-day and expanded against the home's
    sensor list, so the zero cells are produced by ``explode`` rather than by a join
    of every day with every sensor. The small count table is written once because
    both the maps and the sensor lists read it.
    """
    counts = materialize(clean.groupBy("home_id", "day", "sensor_id").agg(F.count(F.lit(1)).alias("n")))
    day_maps = counts.groupBy("home_id", "day").agg(
        F.map_from_entries(F.collect_list(F.struct("sensor_id", "n"))).alias("counts")
    )
    sensors = counts.groupBy("home_id").agg(F.array_sort(F.collect_set("sensor_id")).alias("sensors"))
    return (
        day_maps.join(sensors, "home_id")
        .select("home_id", "day", "counts", F.explode("sensors").alias("sensor_id"))
        .select("home_id", "day", "sensor_id", F.coalesce(F.col("counts")[F.col("sensor_id")], F.lit(0)).cast("long").alias("n"))
    )


def positioned_days(daily: DataFrame) -> DataFrame:
    """Adds ``pos`` (0-based, by date) and ``n_days`` per home."""
    by_date = Window.partitionBy("home_id").orderBy("day")
    whole = Window.partitionBy("home_id")
    return daily.withColumn("pos", (F.row_number().over(by_date) - 1).cast("int")).withColumn(
        "n_days", F.count(F.lit(1)).over(whole)
    )


def _with_draws(daily: DataFrame, fraction: float, seed: int, method: str = "permutation") -> DataFrame:
    """Adds ``draw``: the day's 1-based place in its home's sample, null if not drawn.

    ``permutation`` (the default) reproduces the seeded NumPy permutation exactly.
    The sample depends only on the home's day count, so the positions are computed
    per row from ``n_days`` (cached per distinct count inside each Python worker) and
    no join back to the days is needed. ``hash`` draws a sample of the same size
    entirely in the JVM, ranking days by a seeded hash of home and date; it is
    reproducible but picks other days.
    """
    positioned = positioned_days(daily)
    if method == "permutation":
        place = F.array_position(sample_positions("n_days", fraction, seed), F.col("pos"))
        return positioned.withColumn("draw", F.when(place > 0, place.cast("int")))
    if method != "hash":
        raise ValueError(f"unknown sampling method {method!r}")
    size = F.bround(F.lit(fraction) * F.col("n_days"), 0)
    by_hash = Window.partitionBy("home_id").orderBy(F.xxhash64(F.lit(seed), "home_id", "day"), "day")
    place = F.row_number().over(by_hash)
    return positioned.withColumn("draw", F.when(place <= size, place.cast("int")))


def _banded(daily: DataFrame, fraction: float, seed: int, margin: float, method: str = "permutation") -> DataFrame:
    """Every day with its home's sample statistics and band, in one per-home window."""
    whole = Window.partitionBy("home_id")
    drawn = F.when(F.col("draw").isNotNull(), F.col("activity"))
    return (
        _with_draws(daily, fraction, seed, method)
        .withColumn("sample_size", F.count(drawn).over(whole).cast("int"))
        .withColumn("mean", F.avg(drawn).over(whole))
        .withColumn("sd", F.stddev_samp(drawn).over(whole))
        .withColumn("lower", F.col("mean") - margin * F.col("sd"))
        .withColumn("upper", F.col("mean") + margin * F.col("sd"))
    )


def sampled_days(
    daily: DataFrame, fraction: float = DEFAULT_FRACTION, seed: int = DEFAULT_SEED, method: str = "permutation"
) -> DataFrame:
    """``(home_id, day, draw, activity)`` for the seeded sample of each home's days."""
    return _with_draws(daily, fraction, seed, method).filter(F.col("draw").isNotNull()).select("home_id", "day", "draw", "activity")


def activity_bands(
    daily: DataFrame,
    fraction: float = DEFAULT_FRACTION,
    seed: int = DEFAULT_SEED,
    margin: float = DEFAULT_MARGIN,
    method: str = "permutation",
) -> DataFrame:
    """Per home: active days, sample size, sample mean and sd, and the band around it."""
    return (
        _banded(daily, fraction, seed, margin, method)
        .filter(F.col("pos") == 0)
        .select("home_id", "n_days", "sample_size", "mean", "sd", "lower", "upper")
    )


def classify(banded: DataFrame) -> DataFrame:
    """Label each day against its home's band; strict comparisons, null band is medio."""
    level = (
        F.when(F.col("activity") > F.col("upper"), F.lit("alto"))
        .when(F.col("activity") < F.col("lower"), F.lit("bajo"))
        .otherwise(F.lit("medio"))
    )
    return banded.select("home_id", "day", "activity", level.alias("level"))


def classify_days(daily: DataFrame, bands: DataFrame) -> DataFrame:
    """Label days against a separately computed band table."""
    return classify(daily.join(bands.select("home_id", "lower", "upper"), "home_id", "left"))


def activity_report(
    daily: DataFrame,
    fraction: float = DEFAULT_FRACTION,
    seed: int = DEFAULT_SEED,
    margin: float = DEFAULT_MARGIN,
    method: str = "permutation",
) -> DataFrame:
    """Daily levels from one pass over the daily counts (no self-join)."""
    return classify(_banded(daily, fraction, seed, margin, method))


def level_rank(level: str = "level"):
    """1 for alto, 2 for medio, 3 for bajo."""
    return F.array_position(F.array(*[F.lit(v) for v in LEVELS]), F.col(level)).cast("int")


def activity_level_shares(levels: DataFrame) -> DataFrame:
    """Per home, days and percentage at each level; always three rows per home."""
    per_home = levels.groupBy("home_id").agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.count_if(F.col("level") == F.lit(v)).alias(v) for v in LEVELS],
    )
    rows = F.array(
        *[F.struct(F.lit(v).alias("level"), F.lit(i + 1).alias("level_rank"), F.col(v).alias("days")) for i, v in enumerate(LEVELS)]
    )
    return per_home.select("home_id", "_total", F.inline(rows)).select(
        "home_id",
        "level",
        F.col("level_rank").cast("int").alias("level_rank"),
        F.col("days").cast("long").alias("days"),
        (F.lit(100.0) * F.col("days") / F.col("_total")).alias("pct"),
    )
