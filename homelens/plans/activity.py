"""Activity jobs: read the activity landing table and return per-home results.

Each function takes the session and the folder that holds the landing tables and
returns a lazy DataFrame; the caller runs the action (or passes an output path where
the job also writes a table).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homelens.operators import activity as act
from homelens.operators import consumption as co
from homelens.operators import events as ev
from homelens.operators import routines as ro
from homelens.operators import silences as si
from homelens.plans import intervals
from homelens.session import materialize, scratch_path
from homelens.sources.tables import read_table
from homelens.sources.writers import write_and_read


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "activity_events")


def noise_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct activity events that pass the noise rules (time and id may be null)."""
    return ev.noise_filtered(_raw(spark, tables_dir))


def empty_columns_per_home(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity columns that hold no value in any row of a home."""
    return ev.empty_columns_per_home(_raw(spark, tables_dir))


def daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-noise events per home and day."""
    return act.daily_activity(ev.clean_events(_raw(spark, tables_dir)))


def daily_sensor_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-noise events per home, day and sensor, zero-filled."""
    return act.daily_sensor_matrix(ev.clean_events(_raw(spark, tables_dir)))


def sampled_days(
    spark: SparkSession, tables_dir: str, fraction: float = 0.3, seed: int = 1, method: str = "permutation"
) -> DataFrame:
    """The seeded sample of active days that sets each home's band."""
    return act.sampled_days(daily_activity(spark, tables_dir), fraction, seed, method)


def activity_bands(
    spark: SparkSession,
    tables_dir: str,
    fraction: float = 0.3,
    seed: int = 1,
    margin: float = 0.5,
    method: str = "permutation",
) -> DataFrame:
    """Each home's band: sample mean plus and minus ``margin`` sample deviations."""
    return act.activity_bands(daily_activity(spark, tables_dir), fraction, seed, margin, method)


def activity_report(
    spark: SparkSession,
    tables_dir: str,
    output_path: str | None = None,
    fraction: float = 0.3,
    seed: int = 1,
    margin: float = 0.5,
    write: bool = True,
    method: str = "permutation",
) -> DataFrame:
    """Daily activity level (``alto``/``medio``/``bajo``) of every home and active day.

    Unused export columns and text columns empty in every row are dropped first (a
    missing text column reads as null, which no noise rule matches). The levels are
    written as a table partitioned by home (only the homes present are replaced) at
    ``output_path``, or in a fresh folder below the checkpoint root, and the written
    table is returned; ``write=False`` returns the plan without writing.
    """
    raw = ev.drop_empty_columns(
        ev.drop_unused_columns(_raw(spark, tables_dir)), ("marquee_text", "marquee_text_2", "marquee_text_3")
    )
    report = act.activity_report(act.daily_activity(ev.clean_events(raw)), fraction, seed, margin, method)
    if not write:
        return report
    return write_and_read(report, output_path or scratch_path(spark, "daily-levels"), ["home_id"])


def activity_level_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days and percentage per activity level, three rows per home."""
    return act.activity_level_shares(activity_report(spark, tables_dir, write=False))


def events_newest_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable events ranked newest first within each home."""
    return ev.events_newest_first(_raw(spark, tables_dir))


def daily_silences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each home's longest stretch without resident activity per day, days without any included."""
    return si.daily_silences(ev.clean_events_by_day(_raw(spark, tables_dir)))


def home_day_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resident activity and household power of every home and day, side by side.

    Days with only one of the two stay, the other's columns being null (``n_readings`` 0).
    """
    levels = activity_report(spark, tables_dir, write=False).select("home_id", "day", "activity", "level")
    power = co.daily_household_power(read_table(spark, tables_dir, "power_readings"))
    return levels.join(power, ["home_id", "day"], "full").withColumn("n_readings", F.coalesce("n_readings", F.lit(0)))


def routine_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each home's weekly rhythm of resident activity moves from its own past."""
    return ro.weekly_changes(ev.clean_events(_raw(spark, tables_dir)))


def attention_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods of low, empty or unusual days in each home, where someone should look."""
    levels = materialize(activity_report(spark, tables_dir, write=False))
    return ro.attention_periods(levels, intervals.baseline_anomaly_scores(spark, tables_dir))
