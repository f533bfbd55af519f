"""Score each home's days with stored models as the event stream closes them.

Every micro-batch lands its events and counts the days it touched again from the landed
rows. Those days become one-step tensors with the stored sensor order and the
stored feature scaling (no refit, so a day's score does not change as other days arrive),
are reconstructed with the home's model, and their error is compared with the model's
stored threshold. A day that gets more rows later, however late, is scored again and its
scores are replaced. The newest day of the stream is still open and is left out when
scores are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from homelens.operators import features as fe
from homelens.operators import models as mo
from homelens.streaming.daily_counts import daily_sensor_counts, for_each_batch, land_batch, read_totals, replace_days

SCORES = "home_id string, day date, error double, threshold double, is_anomaly boolean"


def score_days(counts: DataFrame, models: DataFrame) -> DataFrame:
    """Scores of the modelled homes' days in ``(home_id, day, sensor_id, n)``."""
    days = counts.groupBy("home_id", F.col("day").cast("timestamp_ntz").alias("interval_start")).agg(
        F.map_from_entries(F.collect_list(F.struct("sensor_id", "n"))).alias("counts")
    )
    aligned = days.join(models.select("home_id", "sensor_ids"), "home_id")
    feats = fe.feature_rows(aligned, sensors_col="sensor_ids")
    tensors = fe.day_tensors(fe.standardize_with(feats, mo.stored_scaling(models)))
    return (
        mo.reconstruction_errors(tensors, models)
        .join(models.select("home_id", "threshold"), "home_id")
        .select("home_id", "day", "error", "threshold", (F.col("error") > F.col("threshold")).alias("is_anomaly"))
    )


def run_scoring(
    stream: DataFrame,
    model_path: str,
    events_path: str,
    scores_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the stream that scores every day it touches; see :func:`read_scores`."""

    def handle(good: DataFrame) -> None:
        models = mo.load_models(good.sparkSession, model_path)
        replace_days(score_days(daily_sensor_counts(land_batch(good, events_path)), models), scores_path)

    return for_each_batch(stream, handle, checkpoint_path, available_now, processing_time)


def read_scores(spark: SparkSession, scores_path: str) -> DataFrame:
    """The current score of every closed day."""
    scores = read_totals(spark, scores_path, SCORES)
    newest = scores.agg(F.max("day")).first()[0]
    return scores.filter(F.col("day") < F.lit(newest))
