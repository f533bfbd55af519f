"""Raw device logs whose times carry no date.

A log lists events newest first with a bare clock (`H:m:s`). Walking it in source
order, a new (older) day starts whenever the clock is strictly greater than on the
previous valid row; equal clocks stay on the same day and an empty day is invisible.
Dates are then rebuilt by counting back from the log's newest date, taken from the
dataset catalog. Rows that already hold a full timestamp keep it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homelens.functions.ids import home_id_from
from homelens.functions.timeparse import clock_seconds, full_timestamp, whole_number
from homelens.operators.ordering import count_rises, seq_bucket


def classify_rows(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """``clock_sec``, ``full_ts`` and ``sensor_id`` parsed from the text columns, next to those in ``keep``."""
    return raw.select(
        "home_id",
        "seq",
        "event_time",
        "event_id",
        clock_seconds("event_time").alias("clock_sec"),
        full_timestamp("event_time").alias("full_ts"),
        whole_number("event_id").alias("sensor_id"),
        *keep,
    )


def day_segments(classified: DataFrame) -> DataFrame:
    """``day_index`` for clock rows with a valid id: 0 for the newest day, +1 per rise."""
    valid = classified.filter(F.col("clock_sec").isNotNull() & F.col("sensor_id").isNotNull())
    return count_rises(valid, ["home_id"], "seq", "clock_sec", seq_bucket("seq"), "day_index")


def log_anchors(catalog: DataFrame) -> DataFrame:
    """``(home_id, anchor)``: the latest ``as_of`` of the catalog's log entries per home."""
    return (
        catalog.filter(F.col("kind") == "log")
        .select(home_id_from("path").alias("home_id"), "as_of")
        .filter(F.col("home_id").isNotNull() & F.col("as_of").isNotNull())
        .groupBy("home_id")
        .agg(F.max("as_of").alias("anchor"))
    )


def date_log(raw: DataFrame, catalog: DataFrame) -> DataFrame:
    """Give every usable row a full timestamp: ``(home_id, seq, ts, sensor_id, event_time)``."""
    return date_rows(raw, log_anchors(catalog))


def date_rows(raw: DataFrame, anchors: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """:func:`date_log` for logs whose newest days are in ``anchors(home_id, anchor)``, with the columns ``keep``."""
    classified = classify_rows(raw, keep)
    segments = day_segments(classified).join(anchors, "home_id", "left")
    rebuilt = F.timestamp_add(
        "SECOND",
        F.col("clock_sec").cast("long"),
        F.date_sub(F.col("anchor"), F.col("day_index")).cast("timestamp_ntz"),
    )
    clock_rows = segments.filter(F.col("anchor").isNotNull()).select(
        "home_id", "seq", rebuilt.alias("ts"), "sensor_id", "event_time", *keep
    )
    full_rows = classified.filter(
        F.col("clock_sec").isNull() & F.col("full_ts").isNotNull() & F.col("sensor_id").isNotNull()
    ).select("home_id", "seq", F.col("full_ts").alias("ts"), "sensor_id", "event_time", *keep)
    return clock_rows.unionByName(full_rows)


def rejected_rows(raw: DataFrame, catalog: DataFrame) -> DataFrame:
    """The rows that get no timestamp, with ``reason`` ``bad_time``, ``bad_id`` or ``no_anchor``."""
    classified = classify_rows(raw)
    reason = (
        F.when(F.col("clock_sec").isNull() & F.col("full_ts").isNull(), F.lit("bad_time"))
        .when(F.col("sensor_id").isNull(), F.lit("bad_id"))
    )
    bad = classified.select("home_id", "seq", "event_time", "event_id", reason.alias("reason")).filter(
        F.col("reason").isNotNull()
    )
    unanchored = (
        classified.filter(F.col("clock_sec").isNotNull() & F.col("sensor_id").isNotNull())
        .join(log_anchors(catalog), "home_id", "left_anti")
        .select("home_id", "seq", "event_time", "event_id", F.lit("no_anchor").alias("reason"))
    )
    return bad.unionByName(unanchored)
