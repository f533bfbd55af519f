"""Whitened principal components of vectors, with each distinct vector handled once.

Entries are first put on a grid of 1/1024, as whole numbers. Vectors that are then equal
form one group, which takes part in the fit with its number of copies as weight (or with
weight one). Means come from exact sums; the covariance is a weighted product of centred
matrices, summed over all tasks. Each distinct vector is projected once and its result
joined back to the copies. Only sums of one vector's or one matrix's size reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homelens.llm.hot_groups import join_groups
from homelens.session import materialize

GRID = 1024
SHIFT = 100_000
#: Entries beyond this size count as this size, so that sums stay exact.
LARGEST_ENTRY = float(1 << 30)
#: A component with less than this part of the largest variance is rounding noise.
LEAST_VARIANCE = 1e-12


def on_grid(vector: Column) -> Column:
    """Entries as whole steps of the grid, shifted to be positive for usual embeddings."""
    return F.transform(
        vector, lambda c: F.floor(F.greatest(F.least(c.cast("double"), F.lit(LARGEST_ENTRY)), F.lit(-LARGEST_ENTRY)) * GRID) + SHIFT
    )


def all_finite(vector: Column) -> Column:
    """Whether a vector is given and all of its entries are finite numbers."""
    return vector.isNotNull() & F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _summed(
    groups: DataFrame, column: str, measure: Callable[[np.ndarray, np.ndarray], np.ndarray], kind: str
) -> np.ndarray:
    """The sum over all groups of what ``measure`` returns for a matrix of vectors and their weights."""

    def partial(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = measure(_matrix(batch.column(0)), batch.column(1).to_numpy())
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_pydict({"cell": np.arange(total.size, dtype=np.int32), "value": total.ravel()})

    cells = groups.select(column, "weight").mapInArrow(partial, f"cell int, value {kind}")
    return cells.groupBy("cell").agg(F.sum("value").alias("value")).toPandas().sort_values("cell")["value"].to_numpy()


def _covariance(groups: DataFrame, column: str, mean: np.ndarray, total: int) -> np.ndarray:
    def products(vectors: np.ndarray, weights: np.ndarray) -> np.ndarray:
        centred = vectors - mean
        return (centred * weights[:, None]).T @ centred

    return _summed(groups, column, products, "double").reshape(len(mean), -1) / total


def principal_components(covariance: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Variances, largest first, and unit components as columns; at most ``most`` with any variance.

    The largest entry of each component is positive.
    """
    variances, vectors = np.linalg.eigh(covariance)
    variances, vectors = variances[::-1][:most], vectors[:, ::-1][:, :most]
    real = variances > max(variances[0], 0) * LEAST_VARIANCE
    variances, vectors = variances[real], vectors[:, real]
    signs = np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(len(variances))])
    return variances, vectors * signs


def whiten(
    vectors: DataFrame,
    components: int = 8,
    weight_by_copies: bool = True,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Project every vector on the leading principal components, each scaled to variance one.

    Returns one row per usable input row: the id, ``n`` (weight of the fit), ``deviation``
    (the sum over dimensions of (n x - sum of x) squared, exact), ``whitened`` and
    ``explained`` (one entry per component, by falling variance) and ``identity_error``
    (how far the covariance of the whitened vectors is from the identity). With
    ``weight_by_copies`` false, equal vectors count once in the fit.

    Vectors that are null or empty, that hold null or non-finite entries or whose length is
    not the most frequent one (the longest of equally frequent ones) are left out. Null and
    repeated ids stay as they are; other columns are ignored. Components without variance
    are left out, so vectors that are all equal get empty lists. An empty table gives no rows.
    """
    rows = materialize(
        vectors.select(F.col(id_column).alias("row_id"), F.col(vector_column).alias("vector"))
        .filter(F.when(all_finite(F.col("vector")), F.size("vector") > 0).otherwise(False))
        .select("row_id", on_grid(F.col("vector")).alias("x"))
    )
    copies = materialize(rows.groupBy("x").agg(F.count("*").alias("copies")))
    size = copies.groupBy(F.size("x").alias("size")).agg(F.sum("copies").alias("n")).orderBy(F.desc("n"), F.desc("size")).first()
    groups = copies.filter(F.size("x") == (size["size"] if size else 0)).withColumn(
        "weight", F.col("copies") if weight_by_copies else F.lit(1).cast("long")
    )
    total = groups.agg(F.sum("weight")).first()[0] or 0
    sums = _summed(groups, "x", lambda x, weights: weights @ x, "long")
    mean = np.array([int(s) / total for s in sums])
    covariance = _covariance(groups, "x", mean, total) if total else np.zeros((1, 1))
    variances, axes = principal_components(covariance, components)
    explained = (variances / np.trace(covariance)).tolist()

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        exact_sums = np.array([int(s) for s in sums], object)
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch.column("x"))
            apart = x.astype(object) * total - exact_sums
            scores = (apart / total).astype(np.float64) @ axes / np.sqrt(variances)
            offsets = np.arange(len(x) + 1, dtype=np.int32) * len(variances)
            yield pa.RecordBatch.from_arrays(
                [
                    *batch.columns,
                    pa.array([Decimal(int(d)) for d in (apart * apart).sum(axis=1)], pa.decimal128(38, 0)),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(scores.ravel())),
                ],
                names=["x", "copies", "weight", "deviation", "whitened"],
            )

    schema = "x array<long>, copies long, weight long, deviation decimal(38,0), whitened array<double>"
    whitened = materialize(groups.mapInArrow(project, schema))
    error = None
    if len(variances):
        centre = _summed(whitened, "whitened", lambda y, weights: weights @ y, "double") / total
        error = float(np.abs(_covariance(whitened, "whitened", centre, total) - np.eye(len(variances))).max())
    return join_groups(rows, whitened, ["x"], "copies").select(
        F.col("row_id").alias(id_column),
        F.lit(total).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.lit(explained).cast("array<double>").alias("explained"),
        F.lit(error).cast("double").alias("identity_error"),
    )
