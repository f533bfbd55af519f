"""Shards of near-equal size by vector bin packing over bytes, tokens and rows.

Equal texts form a group that stays in one shard. Groups are far too many to place one
by one, so small groups first share parcels by digest; a group larger than a parcel gets
parcels of its own. The number of parcels depends only on the number of shards, which
bounds both the placing loop and the table sent to every task. Parcels are placed from
large to small, each into the shard where the dot product of its (bytes, tokens, rows)
with the shard's remaining capacity is highest. A group that exceeds a whole shard's
share cannot stay together: its parcels are placed one by one.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homelens.session import materialize

ROW_OVERHEAD = 16
PARCELS_PER_SHARD = 256
#: Weights of bytes, tokens and rows: bytes decide, the others settle what is left open.
WEIGHTS = (8.0, 1.0, 1.0)


def place_parcels(demands: np.ndarray, units: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each parcel. ``demands``: parcels x dimensions; equal ``units`` stay together.

    Units larger than a shard's fair share are taken apart. Ties go to the lower shard.
    """
    demands = np.asarray(demands, np.float64)
    placed = np.zeros(len(demands), np.int64)
    if not len(demands):
        return placed
    totals = demands.sum(axis=0)
    share = demands / np.where(totals > 0, totals, 1) * shards
    _, unit = np.unique(units, return_inverse=True)
    weight = np.bincount(unit, share[:, 0])
    apart = weight[unit] > 1
    unit = np.where(apart, len(weight) + np.arange(len(unit)), unit)
    _, unit = np.unique(unit, return_inverse=True)
    items = np.stack([np.bincount(unit, share[:, k]) for k in range(share.shape[1])], axis=1)
    items *= np.resize(WEIGHTS, share.shape[1])
    residual = np.ones((shards, share.shape[1])) * np.resize(WEIGHTS, share.shape[1])
    chosen = np.zeros(len(items), np.int64)
    for item in np.argsort(-items[:, 0], kind="stable"):
        chosen[item] = np.argmax(residual @ items[item])
        residual[chosen[item]] -= items[item]
    return chosen[unit]


def assign_shards(
    documents: DataFrame,
    shards: int,
    id_column: str = "doc_id",
    text_column: str = "text",
    parcels_per_shard: int = PARCELS_PER_SHARD,
) -> DataFrame:
    """Put every row into a shard, balancing bytes first and tokens and rows with them.

    Returns the id, ``size`` (UTF-8 bytes and a fixed overhead per row), ``text_crc32``,
    ``shard`` and ``slot``, the row's place in its shard, without gaps from 0. A null text
    counts as empty. Rows with equal or null ids get slots of their own. An empty table
    gives no rows.
    """
    spark = documents.sparkSession
    parcels = shards * parcels_per_shard
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = materialize(
        documents.select(
            F.col(id_column).alias("row_id"),
            F.xxhash64(text).alias("group"),
            (F.octet_length(text) + ROW_OVERHEAD).cast("long").alias("size"),
            F.regexp_count(text, F.lit(r"[^ \t-\r]+")).alias("tokens"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
        )
    )
    quantum = max(1.0, (rows.agg(F.sum("size")).first()[0] or 0) / parcels)
    # At most ``parcels`` groups can exceed the quantum, so this table has a fixed bound.
    large = (
        rows.groupBy("group")
        .agg(F.sum("size").alias("group_size"))
        .filter(F.col("group_size") > quantum)
        .select("group", F.ceil(F.col("group_size") / quantum).cast("int").alias("parts"))
    )
    parted = rows.join(F.broadcast(large), "group", "left").select(
        "row_id",
        "size",
        "tokens",
        "text_crc32",
        F.when(F.col("parts").isNull(), F.pmod("group", F.lit(parcels))).otherwise(F.col("group")).alias("unit"),
        F.when(F.col("parts").isNull(), F.lit(-1))
        .otherwise(F.pmod(F.xxhash64("row_id", F.lit(7)), F.col("parts")))
        .cast("int")
        .alias("part"),
    )
    totals = (
        parted.groupBy("unit", "part")
        .agg(F.sum("size").alias("size"), F.sum("tokens").alias("tokens"), F.count("*").alias("rows"))
        .orderBy("unit", "part")
        .toPandas()
    )
    totals["shard"] = place_parcels(totals[["size", "tokens", "rows"]].to_numpy(), totals["unit"].to_numpy(), shards)
    totals["first_slot"] = totals.groupby("shard")["rows"].cumsum() - totals["rows"]
    placement = spark.createDataFrame(
        totals[["unit", "part", "shard", "first_slot"]], "unit long, part int, shard int, first_slot long"
    )
    return (
        parted.join(F.broadcast(placement), ["unit", "part"])
        .withColumn("place", F.expr("row_number() over (partition by unit, part order by row_id)"))
        .select(
            F.col("row_id").alias(id_column),
            "size",
            "text_crc32",
            "shard",
            (F.col("first_slot") + F.col("place") - 1).alias("slot"),
        )
    )
