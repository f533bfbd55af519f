"""Near-duplicate vectors by quantised tile products with error bounds.

Equal vectors of a label are one class first, so a vector repeated by many rows is
compared once. The classes of a label are dealt into tiles; every pair of tiles is one
unit of work, so no label is gathered in one task. In a unit all products are taken
between 8-bit codes of the normalised vectors. With codes c, d of vectors x, y and
rounding errors e, f the true product lies within |e| + |f| + |e||f| of the product of the
decoded vectors; only pairs that may reach the threshold by this bound are computed again
in double precision. A unit returns, per vector, its number of links and the smallest
vector it reaches: never the pairs themselves.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homelens.llm.components import connected_components
from homelens.session import materialize

TILE = 2048


def quantise(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit codes, step sizes and rounding error norms of the rows."""
    step = np.abs(vectors).max(axis=1) / 127
    codes = np.rint(vectors / step[:, None]).astype(np.int8)
    return codes, step, np.linalg.norm(vectors - codes * step[:, None], axis=1)


def tile_links(left: np.ndarray, right: np.ndarray, threshold: float, same: bool) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers (left, right) of the pairs of unit vectors whose product reaches the threshold.

    With ``same`` the tiles are one and each pair is returned once.
    """
    codes, step, error = quantise(left)
    other_codes, other_step, other_error = quantise(right)
    # Products of 8-bit codes stay below 2^24 for up to 1040 dimensions and are exact in
    # single precision; beyond that double precision keeps them exact.
    exact = np.float32 if left.shape[1] <= 1040 else np.float64
    found_left, found_right = [], []
    for at in range(0, len(left), 256):
        block = slice(at, at + 256)
        about = (codes[block].astype(exact) @ other_codes.T.astype(exact)) * step[block, None] * other_step[None, :]
        slack = error[block, None] + other_error[None, :] + error[block, None] * other_error[None, :] + 1e-5
        i, j = np.nonzero(about + slack >= threshold)
        i += at
        if same:
            i, j = i[i < j], j[i < j]
        for part in range(0, len(i), 1 << 16):
            a, b = i[part : part + (1 << 16)], j[part : part + (1 << 16)]
            close = np.einsum("ij,ij->i", left[a], right[b]) >= threshold
            found_left.append(a[close])
            found_right.append(b[close])
    empty = np.zeros(0, np.int64)
    return np.concatenate([empty, *found_left]), np.concatenate([empty, *found_right])


def unit_summary(a: np.ndarray, b: np.ndarray, ids: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, ...]:
    """Per vector: linked rows behind its links, and the smallest vector reached within the unit."""
    links = np.bincount(a, sizes[b], len(ids)) + np.bincount(b, sizes[a], len(ids))
    least = ids.copy()
    while len(a):
        before = least.copy()
        low = np.minimum(least[a], least[b])
        np.minimum.at(least, a, low)
        np.minimum.at(least, b, low)
        if np.array_equal(before, least):
            break
    linked = np.flatnonzero(links)
    return ids[linked], links[linked].astype(np.int64), least[linked]


def embedding_duplicates(
    vectors: DataFrame,
    threshold: float = 0.98,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
    tile: int = TILE,
) -> DataFrame:
    """Link vectors of equal label whose cosine reaches the threshold.

    Returns one row per input row: the id, ``n_links`` (other rows linked directly),
    ``component_id`` (smallest id reachable by links, itself included) and ``kept`` (the
    row is its component's smallest). Rows with a null label, and vectors that are null,
    empty, zero or hold null or non-finite components, link with nothing; so do vectors of
    different lengths. Ids are whole numbers and should not repeat. An empty table gives no rows.
    """
    rows = vectors.select(
        F.col(id_column).alias("row_id"),
        F.col(label_column).alias("label"),
        F.col(vector_column).cast("array<double>").alias("vector"),
    )
    fine = F.exists("vector", lambda x: x != 0) & F.forall(
        "vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    )
    usable = materialize(
        rows.filter(F.col("label").isNotNull() & F.col("vector").isNotNull()).filter(fine).withColumn(
            "class", F.sha2(F.concat_ws(",", F.transform("vector", lambda x: (x + 0.0).cast("string"))), 256)
        )
    )
    classes = materialize(
        usable.groupBy("label", "class").agg(
            F.min("row_id").alias("class_id"), F.count("*").alias("size"), F.first("vector").alias("vector")
        )
    )
    counts = classes.groupBy("label", F.size("vector").alias("width")).agg(F.ceil(F.count("*") / tile).cast("int").alias("tiles"))
    dealt = (
        classes.withColumn("width", F.size("vector"))
        .join(counts, ["label", "width"])
        .withColumn("tile", F.pmod(F.xxhash64("class_id"), "tiles").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .select(
            "label", "width", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"),
            "tile", "class_id", "size", "vector",
        )
    )

    def compare(group: pa.Table) -> pa.Table:
        ids, sizes = group["class_id"].to_numpy(), group["size"].to_numpy()
        matrix = group["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
        matrix = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
        tiles = group["tile"].to_numpy()
        low, high = group["low"][0].as_py(), group["high"][0].as_py()
        first, second = np.flatnonzero(tiles == low), np.flatnonzero(tiles == high)
        a, b = tile_links(matrix[first], matrix[second], threshold, low == high)
        found, links, least = unit_summary(first[a], second[b], ids, sizes)
        return pa.table({"class_id": found, "links": links, "least": least})

    found = materialize(
        dealt.groupBy("label", "width", "low", "high").applyInArrow(compare, "class_id long, links long, least long")
    )
    components = connected_components(found, "class_id", "least")
    resolved = (
        classes.select("label", "class", "class_id", "size")
        .join(found.groupBy("class_id").agg(F.sum("links").alias("links")), "class_id", "left")
        .join(components.withColumnRenamed("node", "class_id"), "class_id", "left")
        .select("label", "class", "size", F.coalesce("links", F.lit(0)).alias("links"), F.coalesce("component", "class_id").alias("component"))
    )
    linked = usable.select("row_id", "label", "class").join(resolved, ["label", "class"]).select(
        "row_id", (F.col("links") + F.col("size") - 1).alias("n_links"), F.col("component").alias("component_id")
    )
    alone = rows.filter(~F.coalesce(F.col("label").isNotNull() & F.col("vector").isNotNull() & fine, F.lit(False))).select(
        "row_id", F.lit(0).cast("long"), F.col("row_id")
    )
    return linked.union(alone).select(
        F.col("row_id").alias(id_column), "n_links", "component_id", F.col("row_id").eqNullSafe(F.col("component_id")).alias("kept")
    )

