"""Power consumption: parse, de-duplicate, filter, unpivot, fill and summarise.

Workbook rows are wide (one watt column per sensor). Aggregates that need no row
order (totals, peaks, energy, approximate quantiles) are computed on the wide rows
per home and unpivoted afterwards, so the shuffle carries one partial row per home
instead of one row per reading and sensor. Order-dependent steps (positions,
interpolation, the ranks behind box statistics) run on the long table keyed by
``(home_id, sensor)`` with sub-buckets, so a busy home is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from homelens.functions.sensors import ALL_SENSORS, KNOWN_SENSORS
from homelens.functions.timeparse import hour_index, reading_timestamp
from homelens.operators.ordering import fill_linear, next_in_order, rank_within, seq_bucket
from homelens.session import materialize

# Whiskers reach the most extreme values within this many IQRs of the quartiles.
WHISKER_IQR = 1.5
# Readings, and distinct values of box statistics, that a task sorts, about.
READING_TASK_ROWS = 1 << 17
VALUE_TASK_ROWS = 1 << 19

BOX_QUANTILES: tuple[tuple[str, float], ...] = (("q1", 0.25), ("median", 0.5), ("q3", 0.75))


def sensor_columns(df: DataFrame, sensors: Sequence[str] = ALL_SENSORS) -> list[str]:
    return [s for s in sensors if s in df.columns]


def parse_readings(wide: DataFrame, sensors: Sequence[str] = ALL_SENSORS) -> tuple[DataFrame, DataFrame]:
    """Split rows into good ones (with ``ts``; NaN read as null) and a quarantine.

    A reading time must be `yyyy-MM-dd HH:mm:ss`, or the same with `T` between date
    and time.
    """
    cols = sensor_columns(wide, sensors)
    parsed = wide.withColumn("ts", reading_timestamp("fecha"))
    good = parsed.filter(F.col("ts").isNotNull()).select(
        "home_id", "seq", "ts", *[F.nanvl(F.col(c), F.lit(None).cast("double")).alias(c) for c in cols]
    )
    quarantine = parsed.filter(F.col("ts").isNull()).select(
        "home_id", "seq", "fecha", F.lit("unparsable_fecha").alias("reason")
    )
    return good, quarantine


def dedup_readings(good: DataFrame) -> DataFrame:
    """Keep the first row in source order for each home and parsed instant.

    Instants compare after parsing, so two spellings of one time are duplicates, and
    a kept row keeps its own nulls. The rows are sorted after they are dealt into a number of
    tasks that follows their count, so that the memory of a task does not grow with the table.
    """
    first = Window.partitionBy("home_id", "ts").orderBy("seq")
    tasks = good.count() // READING_TASK_ROWS + 2  # never a single one
    return good.repartition(tasks, "home_id", "ts").withColumn("_rn", F.row_number().over(first)).filter(F.col("_rn") == 1).drop("_rn")


def daily_household_power(wide: DataFrame) -> DataFrame:
    """Per home and date: number of readings, and mean and peak of the logger's household total.

    Of readings of one instant only the first in source order counts; NaN is no value.
    """
    total = F.nanvl("consumo_total", F.lit(None).cast("double"))
    readings = wide.select("home_id", "seq", reading_timestamp("fecha").alias("ts"), total.alias("watts")).filter("ts IS NOT NULL")
    first = readings.groupBy("home_id", "ts").agg(F.min_by(F.struct("watts"), "seq").alias("first"))
    return first.groupBy("home_id", F.to_date("ts").alias("day")).agg(
        F.count("*").alias("n_readings"), F.avg("first.watts").alias("mean_watts"), F.max("first.watts").alias("peak_watts")
    )


def with_positions(readings: DataFrame, col: str = "pos") -> DataFrame:
    """1-based position by ``seq`` within each home, found in tasks whose number follows the rows."""
    tasks = readings.count() // READING_TASK_ROWS + 2  # never a single one
    return rank_within(readings, ["home_id"], [F.col("seq").asc()], seq_bucket("seq"), rank_col=col, tasks=tasks)


def in_time_range(start: str | datetime | None = None, end: str | datetime | None = None) -> Column:
    """``start <= ts <= end``; a missing bound limits nothing, an inverted range keeps everything."""
    inside = F.lit(True)
    if start is not None and end is not None and datetime.fromisoformat(str(start)) > datetime.fromisoformat(str(end)):
        return inside
    if start is not None:
        inside &= F.col("ts") >= F.lit(str(start)).cast("timestamp_ntz")
    if end is not None:
        inside &= F.col("ts") <= F.lit(str(end)).cast("timestamp_ntz")
    return inside


def filter_time_range(readings: DataFrame, start: str | datetime | None = None, end: str | datetime | None = None) -> DataFrame:
    """Readings within the range (see ``in_time_range``)."""
    return readings.filter(in_time_range(start, end))


def clean_readings(wide: DataFrame, start=None, end=None, sensors: Sequence[str] = ALL_SENSORS) -> DataFrame:
    """Good rows, first per home and instant, optionally limited to ``[start, end]``."""
    good, _ = parse_readings(wide, sensors)
    return filter_time_range(dedup_readings(good), start, end)


def unpivot_readings(readings: DataFrame, id_cols: Sequence[str], sensors: Sequence[str] = ALL_SENSORS) -> DataFrame:
    """Long ``(ids..., sensor, watts)``; nulls are kept, one row per sensor column."""
    cols = sensor_columns(readings, sensors)
    return readings.unpivot(list(id_cols), cols, "sensor", "watts")


def _per_home_unpivot(readings: DataFrame, aggregates: dict[str, Column], value_name: str) -> DataFrame:
    wide = readings.groupBy("home_id").agg(*[expr.alias(name) for name, expr in aggregates.items()])
    return wide.unpivot("home_id", list(aggregates), "sensor", value_name)


def sensor_totals(readings: DataFrame, sensors: Sequence[str] = ALL_SENSORS) -> DataFrame:
    """Sum of watt samples per home and sensor column, 0 when all are null."""
    cols = sensor_columns(readings, sensors)
    return _per_home_unpivot(readings, {c: F.coalesce(F.sum(c), F.lit(0.0)) for c in cols}, "total")


def sensor_peaks(readings: DataFrame, sensors: Sequence[str] = KNOWN_SENSORS) -> DataFrame:
    """Largest reading per home and known sensor column; null when all are null."""
    cols = sensor_columns(readings, sensors)
    return _per_home_unpivot(readings, {c: F.max(c) for c in cols}, "peak")


def peak_power(readings: DataFrame, sensors: Sequence[str] = KNOWN_SENSORS) -> DataFrame:
    """The largest single known-sensor reading per home (not a household total)."""
    cols = sensor_columns(readings, sensors)
    return readings.groupBy("home_id").agg(F.greatest(*[F.max(c) for c in cols]).alias("peak_power"))


def energy_joules(readings: DataFrame, sensors: Sequence[str] = ALL_SENSORS) -> DataFrame:
    """Time-weighted energy: each value times the seconds to the home's next reading."""
    cols = sensor_columns(readings, sensors)
    nxt = next_in_order(readings, ["home_id"], "ts", hour_index("ts"), "_next_ts")
    dt = F.timestamp_diff("MICROSECOND", F.col("ts"), F.col("_next_ts")) / F.lit(1e6)
    return _per_home_unpivot(nxt, {c: F.coalesce(F.sum(F.col(c) * dt), F.lit(0.0)) for c in cols}, "energy_j")


def active_times(readings: DataFrame, sensors: Sequence[str] = KNOWN_SENSORS) -> DataFrame:
    """Per home and sensor: time with a reading above 0, in all and in the longest stretch.

    A reading holds until the home's next one, whatever the gap; the last adds no time. Of
    equally long stretches the earliest counts. Only active readings are spread over rows,
    and stretches are found in ranges of positions, so a busy home is ordered in many tasks.
    """
    cols = sensor_columns(readings, sensors)
    timed = next_in_order(readings, ["home_id"], "ts", hour_index("ts"), "until")
    placed = rank_within(timed, ["home_id"], [F.col("ts")], hour_index("ts"), rank_col="pos").filter("until IS NOT NULL")
    active = F.filter(F.array(*[F.when(F.col(c) > 0, F.lit(c)) for c in cols]), lambda c: c.isNotNull())
    long = placed.select("home_id", "pos", "ts", "until", F.explode(active).alias("sensor"))
    keys = ["home_id", "sensor"]
    stretches = (
        rank_within(long, keys, [F.col("pos")], seq_bucket("pos"), rank_col="place")
        .groupBy(*keys, F.col("pos") - F.col("place"))
        .agg(F.min("ts").alias("start"), F.max("until").alias("end"))
        .withColumn("sec", F.timestamp_diff("SECOND", F.col("start"), F.col("end")))
    )
    found = stretches.groupBy(*keys).agg(
        F.sum("sec").alias("active_sec"),
        F.max("sec").alias("longest_sec"),
        F.min_by("start", F.struct(-F.col("sec"), "start")).alias("longest_start"),
    )
    every = readings.select("home_id").distinct().select("home_id", F.explode(F.array(*map(F.lit, cols))).alias("sensor"))
    return every.join(found, keys, "left").na.fill(0, ["active_sec", "longest_sec"])


def approx_quantiles(readings: DataFrame, sensors: Sequence[str] = ALL_SENSORS, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles per home and sensor in one mergeable-sketch pass."""
    cols = sensor_columns(readings, sensors)
    probs = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
    wide = readings.groupBy("home_id").agg(
        *[F.struct(F.count(c).alias("n"), F.percentile_approx(c, probs, accuracy).alias("q")).alias(c) for c in cols]
    )
    long = wide.unpivot("home_id", cols, "sensor", "s")
    return long.filter(F.col("s.n") > 0).select(
        "home_id",
        "sensor",
        F.col("s.n").cast("long").alias("n"),
        F.col("s.q")[0].alias("q1"),
        F.col("s.q")[1].alias("median"),
        F.col("s.q")[2].alias("q3"),
    )


def filled_long(readings: DataFrame, sensors: Sequence[str] = ALL_SENSORS) -> DataFrame:
    """``(home_id, sensor, pos, ts, raw, watts)``: each reading's own value and the gap fill.

    Gaps are filled on the wide rows, all sensors at once; only the result has one row for
    each sensor.
    """
    cols = sensor_columns(readings, sensors)
    filled = fill_linear(with_positions(readings), ["home_id"], "pos", cols, prefix="filled_")
    cells = F.array(
        *[F.struct(F.lit(c).alias("sensor"), F.col(c).alias("raw"), F.col(f"filled_{c}").alias("watts")) for c in cols]
    )
    return filled.select("home_id", "pos", "ts", F.inline(cells)).select("home_id", "sensor", "pos", "ts", "raw", "watts")


def interpolated_series(readings: DataFrame, sensors: Sequence[str] = ALL_SENSORS) -> DataFrame:
    """Linear gap fill by row position per home and sensor.

    Positions are renumbered 1..n by ``seq`` after de-duplication and filtering.
    Returns ``(home_id, sensor, pos, ts, watts)``.
    """
    return filled_long(readings, sensors).select("home_id", "sensor", "pos", "ts", "watts")


def report_from_series(series: DataFrame, known: Sequence[str] = KNOWN_SENSORS, n_values: int | None = None) -> DataFrame:
    """Totals and peaks of the raw values and box statistics of the filled ones.

    ``series`` is :func:`filled_long` output; the home's peak power (largest known
    sensor reading) is a window maximum over its per-sensor peaks. For ``n_values`` see
    :func:`box_stats`.
    """
    is_known = F.col("sensor").isin(list(known))
    sums = series.groupBy("home_id", "sensor").agg(
        F.coalesce(F.sum("raw"), F.lit(0.0)).alias("total"),
        F.max(F.when(is_known, F.col("raw"))).alias("peak"),
    )
    box = box_stats(series.select("home_id", "sensor", "watts"), n_values=n_values).drop("n")
    per_home = Window.partitionBy("home_id")
    return sums.join(box, ["home_id", "sensor"], "left").withColumn("peak_power", F.max("peak").over(per_home))


def box_stats(series: DataFrame, value_buckets: int = 1024, range_values: int = 1 << 16, n_values: int | None = None) -> DataFrame:
    """Box-plot statistics per home and sensor over the non-null values.

    Quantile ``p`` is the value at zero-based position ``n p - 0.5``, linearly
    interpolated and clamped to ``[0, n - 1]``; whiskers are the most extreme values
    within 1.5 IQR of the quartiles.

    Values are folded into a ``(value, count)`` histogram first. Ranks come from a
    running count that is split into value ranges of about ``range_values`` distinct values
    (at most ``value_buckets`` ranges), cut at approximate quantiles of each series, so
    even a series with very many distinct values is ordered in many tasks; the quantiles and whiskers are then plain grouped aggregates.
    With ``n_values``, the number of values or a bound of it, the histogram is counted in
    tasks whose number follows it, so that their memory does not grow with the table.
    """
    keys = ["home_id", "sensor"]
    hist = materialize(
        series.filter(F.col("watts").isNotNull()).groupBy(*keys, "watts").agg(F.count(F.lit(1)).alias("c")),
        tasks=None if n_values is None else n_values // VALUE_TASK_ROWS + 2,
    )
    cuts = hist.groupBy(*keys).agg(F.count("*").alias("_values"), F.sum("c").alias("n"))
    if value_buckets > 1 and not cuts.filter(F.col("_values") > range_values).isEmpty():
        probs = F.array(*[F.lit(i / value_buckets) for i in range(1, value_buckets)])
        fine = hist.groupBy(*keys).agg(F.percentile_approx("watts", probs, 10 * value_buckets).alias("_cuts"))
        # Of the fine cuts, every so many that a range holds about range_values values.
        step = F.greatest(F.floor(F.lit(value_buckets * range_values) / F.col("_values")), F.lit(1))
        cuts = cuts.join(fine, keys).withColumn("_cuts", F.filter("_cuts", lambda _, i: (i + 1) % step == 0))
    else:
        cuts = cuts.withColumn("_cuts", F.array().cast("array<double>"))
    cuts = cuts.drop("_values")
    ranged = hist.join(cuts, keys).withColumn("_bucket", F.size(F.filter("_cuts", lambda x: x < F.col("watts")))).drop("_cuts")
    ranged = ranged.repartition(hist.count() // VALUE_TASK_ROWS + 2, *keys, "_bucket")
    inner = Window.partitionBy(*keys, "_bucket").orderBy("watts").rowsBetween(Window.unboundedPreceding, 0)
    ranged = ranged.withColumn("_local", F.sum("c").over(inner))
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ranged.groupBy(*keys, "_bucket")
        .agg(F.sum("c").alias("_bn"))
        .select(*keys, "_bucket", F.coalesce(F.sum("_bn").over(earlier), F.lit(0)).alias("_offset"))
    )
    ranked = (
        ranged.join(offsets, [*keys, "_bucket"])
        .withColumn("_hi", F.col("_offset") + F.col("_local"))
        .withColumn("_lo", F.col("_hi") - F.col("c"))
    )

    def position(p: float) -> Column:
        return F.least(F.greatest(F.col("n") * F.lit(p) - F.lit(0.5), F.lit(0.0)), F.col("n") - F.lit(1))

    def value_at(rank: Column) -> Column:
        return F.max(F.when((F.col("_lo") <= rank) & (rank < F.col("_hi")), F.col("watts")))

    picks = []
    for name, p in BOX_QUANTILES:
        picks += [value_at(F.floor(position(p))).alias(f"{name}_a"), value_at(F.ceil(position(p))).alias(f"{name}_b")]
    picked = ranked.groupBy(*keys, "n").agg(*picks)
    quartiles = picked.select(
        *keys,
        "n",
        *[
            (F.col(f"{name}_a") + (F.col(f"{name}_b") - F.col(f"{name}_a")) * (position(p) - F.floor(position(p)))).alias(name)
            for name, p in BOX_QUANTILES
        ],
    )
    iqr = F.col("q3") - F.col("q1")
    inside = (F.col("watts") >= F.col("q1") - F.lit(WHISKER_IQR) * iqr) & (F.col("watts") <= F.col("q3") + F.lit(WHISKER_IQR) * iqr)
    whiskers = (
        hist.join(quartiles.select(*keys, "q1", "q3"), keys)
        .groupBy(*keys)
        .agg(
            F.min(F.when(inside, F.col("watts"))).alias("lower_whisker"),
            F.max(F.when(inside, F.col("watts"))).alias("upper_whisker"),
            F.sum(F.when(~inside, F.col("c")).otherwise(F.lit(0))).alias("n_outliers"),
        )
    )
    return quartiles.join(whiskers, keys).select(
        *keys,
        F.col("n").cast("long").alias("n"),
        "q1",
        "median",
        "q3",
        "lower_whisker",
        "upper_whisker",
        F.col("n_outliers").cast("long").alias("n_outliers"),
    )


def head_rows(wide: DataFrame, limit: int = 5000, bucket_rows: int = 1 << 16) -> DataFrame:
    """The first ``limit`` rows of each home by ``seq``, before any parsing.

    Rows are counted per ``seq`` range first; only ranges that start before the
    limit are ranked, so a long history is not sorted to keep its first rows.
    """
    keyed = wide.select("home_id", "seq", seq_bucket("seq", bucket_rows).alias("_bucket"))
    earlier = Window.partitionBy("home_id").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        keyed.groupBy("home_id", "_bucket")
        .agg(F.count(F.lit(1)).alias("_n"))
        .select("home_id", "_bucket", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
        .filter(F.col("_offset") < limit)
    )
    inner = Window.partitionBy("home_id", "_bucket").orderBy("seq")
    return (
        keyed.join(offsets, ["home_id", "_bucket"])
        .withColumn("pos", (F.row_number().over(inner) + F.col("_offset")).cast("long"))
        .filter(F.col("pos") <= limit)
        .select("home_id", "seq", "pos")
    )


def encode_sensor_names(values: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Attach the dictionary's two-digit code to each sensor name (null if unknown)."""
    return values.join(dictionary.select("sensor", "code"), "sensor", "left")
