"""Order-dependent computations that stay parallel inside a hot group.

One home may hold a large share of all rows, so a window partitioned by ``home_id``
alone would sort that home in a single task. Each helper here cuts the group into
sub-buckets whose key is monotone in the sort order (an hour of the timestamp, a
range of ``seq``), runs the window inside ``(group, bucket)``, and stitches the
buckets together through a small per-bucket summary table that is one row per
bucket. Results equal the single-window computation.

The windowed pass is written once to the checkpoint folder before the summary is
taken from it, so the two reads of it do not recompute the plan upstream.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from homelens.session import materialize

# Rows per sub-bucket for dense integer orderings such as `seq` or `pos`.
DEFAULT_BUCKET_ROWS = 1 << 16
# A gap fill sorts wide rows: its sub-buckets are smaller, and a task gets about so many values.
FILL_BUCKET_ROWS = 1 << 13
FILL_TASK_VALUES = 1 << 19


def seq_bucket(col: str, rows: int = DEFAULT_BUCKET_ROWS) -> Column:
    """Sub-bucket of a dense integer ordering: consecutive ranges of ``rows`` values."""
    return F.floor(F.col(col) / F.lit(rows))


def rank_within(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    bucket: Column,
    bucket_descending: bool = False,
    rank_col: str = "rank",
    materialize_input: bool = True,
    tasks: int | None = None,
) -> DataFrame:
    """1-based ``row_number`` within ``keys`` by ``order``, computed per sub-bucket.

    ``bucket`` must be non-null and ordered like ``order`` (descending when
    ``bucket_descending``), so that every row of an earlier bucket sorts first.
    Pass ``materialize_input=False`` when ``df`` is already a written copy, and ``tasks`` to
    sort the sub-buckets in so many tasks instead of the session's number.
    """
    keys = list(keys)
    inner = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    b = df.withColumn("_bucket", bucket)
    if tasks is not None:
        b = b.repartition(tasks, *keys, "_bucket")
    b = b.withColumn("_r", F.row_number().over(inner))
    if materialize_input:
        b = materialize(b)
    bucket_order = F.col("_bucket").desc() if bucket_descending else F.col("_bucket").asc()
    earlier = Window.partitionBy(*keys).orderBy(bucket_order).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        b.groupBy(*keys, "_bucket")
        .agg(F.count(F.lit(1)).alias("_n"))
        .select(*keys, "_bucket", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    )
    return (
        b.join(offsets, [*keys, "_bucket"])
        .withColumn(rank_col, (F.col("_r") + F.col("_offset")).cast("long"))
        .drop("_bucket", "_r", "_offset")
    )


def count_rises(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_col: str,
    bucket: Column,
    out_col: str,
) -> DataFrame:
    """Running count of rows whose value is strictly greater than the previous row's.

    Rows are taken in ``order_col`` order within ``keys``; the first row counts 0.
    ``bucket`` must be non-decreasing in ``order_col``.
    """
    keys = list(keys)
    inner = Window.partitionBy(*keys, "_bucket").orderBy(order_col)
    b = materialize(
        df.withColumn("_bucket", bucket)
        .withColumn("_prev", F.lag(value_col).over(inner))
        .withColumn("_up", F.coalesce((F.col(value_col) > F.col("_prev")).cast("int"), F.lit(0)))
        .withColumn("_local", F.sum("_up").over(inner.rowsBetween(Window.unboundedPreceding, 0)))
    )
    across = Window.partitionBy(*keys).orderBy("_bucket")
    summary = (
        b.groupBy(*keys, "_bucket")
        .agg(
            F.min_by(value_col, order_col).alias("_first"),
            F.max_by(value_col, order_col).alias("_last"),
            F.sum("_up").alias("_ups"),
        )
        .withColumn(
            "_edge", F.coalesce((F.col("_first") > F.lag("_last").over(across)).cast("int"), F.lit(0))
        )
        .withColumn(
            "_offset",
            F.coalesce(
                F.sum(F.col("_ups") + F.col("_edge")).over(across.rowsBetween(Window.unboundedPreceding, -1)),
                F.lit(0),
            )
            + F.col("_edge"),
        )
        .select(*keys, "_bucket", "_offset")
    )
    return (
        b.join(summary, [*keys, "_bucket"])
        .withColumn(out_col, (F.col("_offset") + F.col("_local")).cast("int"))
        .drop("_bucket", "_prev", "_up", "_local", "_offset")
    )


def next_in_order(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    bucket: Column,
    out_col: str,
) -> DataFrame:
    """The following row's ``order_col`` within ``keys`` (null for the last row).

    ``order_col`` values must be unique within ``keys`` and ``bucket`` non-decreasing
    in them.
    """
    keys = list(keys)
    inner = Window.partitionBy(*keys, "_bucket").orderBy(order_col)
    b = materialize(df.withColumn("_bucket", bucket).withColumn("_lead", F.lead(order_col).over(inner)))
    across = Window.partitionBy(*keys).orderBy("_bucket")
    heads = (
        b.groupBy(*keys, "_bucket")
        .agg(F.min(order_col).alias("_head"))
        .withColumn("_next_head", F.lead("_head").over(across))
        .select(*keys, "_bucket", "_next_head")
    )
    return (
        b.join(heads, [*keys, "_bucket"])
        .withColumn(out_col, F.coalesce("_lead", "_next_head"))
        .drop("_bucket", "_lead", "_next_head")
    )


def fill_linear(
    df: DataFrame,
    keys: Sequence[str],
    pos_col: str,
    value_cols: str | Sequence[str],
    bucket_rows: int = FILL_BUCKET_ROWS,
    prefix: str = "",
) -> DataFrame:
    """Linear interpolation of nulls by row position within ``keys``, for one or many columns.

    A null between known values ``(p, vp)`` and ``(q, vq)`` becomes
    ``vp + (vq - vp) * (i - p) / (q - p)``; nulls after the last known value take it;
    nulls before the first stay null. Timestamps play no part. Filled columns replace their
    source, or are added under its name with a ``prefix``. All columns share one exchange of
    the rows, into a number of tasks that follows the number of values, so that the memory of
    a task does not grow with the table.
    """
    keys = list(keys)
    columns = [value_cols] if isinstance(value_cols, str) else list(value_cols)
    b = materialize(df.withColumn("_bucket", F.floor(F.col(pos_col) / F.lit(bucket_rows))))

    def known(c: str) -> Column:
        return F.when(F.col(c).isNotNull(), F.struct(F.col(pos_col).alias("p"), F.col(c).alias("v")))

    # The last known value before a bucket and the first one after it, for each column.
    up = Window.partitionBy(*keys).orderBy(F.col("_bucket").asc()).rowsBetween(Window.unboundedPreceding, -1)
    down = Window.partitionBy(*keys).orderBy(F.col("_bucket").desc()).rowsBetween(Window.unboundedPreceding, -1)
    edges = b.groupBy(*keys, "_bucket").agg(
        *[F.max(known(c)).alias(f"_last_{c}") for c in columns], *[F.min(known(c)).alias(f"_first_{c}") for c in columns]
    )
    carried = edges.select(
        *keys,
        "_bucket",
        *[F.last(f"_last_{c}", ignorenulls=True).over(up).alias(f"_before_{c}") for c in columns],
        *[F.last(f"_first_{c}", ignorenulls=True).over(down).alias(f"_after_{c}") for c in columns],
    )
    # Looking ahead is a running value in descending order: a frame that ends at the last row
    # would be evaluated anew for every row.
    within = Window.partitionBy(*keys, "_bucket")
    forward = within.orderBy(F.col(pos_col).desc()).rowsBetween(Window.unboundedPreceding, 0)
    backward = within.orderBy(F.col(pos_col).asc()).rowsBetween(Window.unboundedPreceding, 0)
    tasks = b.count() * len(columns) // FILL_TASK_VALUES + 2  # never a single one
    near = b.repartition(tasks, *keys, "_bucket").select(
        "*",
        *[F.last(known(c), ignorenulls=True).over(backward).alias(f"_prev_{c}") for c in columns],
        *[F.last(known(c), ignorenulls=True).over(forward).alias(f"_next_{c}") for c in columns],
    )

    def filled(c: str) -> Column:
        prev, nxt = F.coalesce(f"_prev_{c}", f"_before_{c}"), F.coalesce(f"_next_{c}", f"_after_{c}")
        between = prev["v"] + (nxt["v"] - prev["v"]) * (F.col(pos_col) - prev["p"]) / (nxt["p"] - prev["p"])
        return F.when(F.col(c).isNotNull(), F.col(c)).when(prev.isNotNull() & nxt.isNotNull(), between).when(prev.isNotNull(), prev["v"])

    kept = [c for c in df.columns if prefix or c not in columns]
    return near.join(carried, [*keys, "_bucket"]).select(*kept, *[filled(c).alias(prefix + c) for c in columns])
