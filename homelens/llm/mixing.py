"""Mixing sources to target weights: how often the mix takes each document.

A source whose target is 1.3 times its size needs 1.3 copies of every document. Whole
copies are taken as they are; the fraction left over is settled by pivotal rounding. Two
documents of a source with fractional copies pass words between them, in a random
direction that keeps every document's expected copies right, until one of them has a whole
number. It is done, and the other one goes on to meet the next document. The words taken
from a source therefore never move away from its target, except for the very last document,
which goes to the nearer side.

Documents are dealt into buckets that settle on their own, each from large to small, and
leave at most one open document. The open ones are dealt into fewer buckets, and so on
until every source has one bucket: a reduction tree over tasks. All random choices come
from hashes of the documents, so a repeated run takes the same copies.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homelens.llm.hot_groups import join_groups
from homelens.operators.ordering import rank_within
from homelens.session import materialize

#: Documents that one bucket settles, and open documents that one bucket of the next level settles.
BUCKET_ROWS = 1 << 14
_SPACES = " \t\n\x0b\f\r"


def word_count(text: Column) -> Column:
    """Number of maximal runs of characters other than space and tab to carriage return; null has none."""
    marks = F.translate(F.regexp_replace(text, r"[^ \t-\r]+", "x"), _SPACES, "")
    return F.coalesce(F.length(marks), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: Sequence[float], budget: float, most_copies: float) -> DataFrame:
    """Adds ``target`` to a table of one row per source with its ``source_size``.

    Sources by code point, null last, take the weights in turn and share ``budget`` times
    all sizes in proportion. A share stops at ``most_copies`` times the source's size, and
    the rest is shared again by weight, until no source is above.
    """
    ranges = sources.repartitionByRange("no_source", "source").withColumn("_range", F.spark_partition_id())
    ranked = rank_within(materialize(ranges), [], [F.col("no_source"), F.col("source")], F.col("_range"), materialize_input=False)
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod(F.col("rank") - 1, len(weights)) + 1).cast("int"))
    weighted = materialize(ranked.withColumn("weight", turn).drop("_range", "rank"))
    most = F.col("source_size") * float(most_copies)
    wanted = (sources.agg(F.sum("source_size")).first()[0] or 0) * float(budget)
    share = 0.0
    while True:
        full = F.col("weight") * share >= most
        capped, open_weight = weighted.agg(F.sum(F.when(full, most).otherwise(0.0)), F.sum(F.when(full, 0.0).otherwise(F.col("weight")))).first()
        if not open_weight:
            break
        raised = (wanted - capped) / open_weight
        if raised <= share * (1 + 1e-12):
            break
        share = raised
    return weighted.withColumn("target", F.least(F.col("weight") * share, most) if share else F.lit(0.0)).drop("weight")


def settle(sizes: np.ndarray, parts: np.ndarray, chances: np.ndarray) -> tuple[np.ndarray, int | None]:
    """Round the fractions ``parts`` to 0 or 1 in order, keeping the sum of sizes x parts.

    Returns the rounded fractions and the place of the one that stays open, if any.
    """
    parts = parts.tolist()
    sizes = sizes.tolist()
    held = None
    for i, chance in enumerate(chances.tolist()):
        if parts[i] <= 0.0 or parts[i] >= 1.0:
            continue
        if held is None:
            held = i
            continue
        size, other = sizes[held], sizes[i]
        have, comes = size * parts[held], other * parts[i]
        gain, loss = min(size - have, comes), min(have, other - comes)
        # Gaining with chance loss / (gain + loss) keeps the expected fractions.
        if chance * (gain + loss) < loss:
            held_full, other_done = size - have <= comes, comes <= size - have
            parts[held] = 1.0 if held_full else (have + gain) / size
            parts[i] = 0.0 if other_done else (comes - gain) / other
        else:
            held_full, other_done = have <= other - comes, other - comes <= have
            parts[held] = 0.0 if held_full else (have - loss) / size
            parts[i] = 1.0 if other_done else (comes + loss) / other
        if held_full:
            held = None if other_done else i
    return np.array(parts), held


def _round_in_buckets(rows: DataFrame) -> DataFrame:
    """Settle each bucket of each source from large to small documents; ``open`` marks what is left."""

    def rounded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, carried = None, None
        for batch in batches:
            for at, part in _same_buckets(batch):
                table = pa.Table.from_batches([part])
                if at != bucket and carried is not None:
                    yield from carried.to_batches()
                    carried = None
                bucket = at
                if carried is not None:
                    table = pa.concat_tables([carried, table])
                fractions, held = settle(
                    table["size"].to_numpy(), table["part"].to_numpy(), table["chance"].to_numpy()
                )
                is_open = np.zeros(len(fractions), bool)
                if held is not None:
                    is_open[held] = True
                for name, values in (("part", fractions), ("open", is_open)):
                    place = table.schema.get_field_index(name)
                    table = table.set_column(place, table.schema.field(place), pa.array(values))
                yield from table.filter(pa.array(~is_open)).to_batches()
                carried = table.filter(pa.array(is_open)) if held is not None else None
        if carried is not None:
            yield from carried.to_batches()

    dealt = rows.repartition("source_no", "bucket").sortWithinPartitions("source_no", "bucket", F.desc("size"), "chance", "row")
    return materialize(dealt.mapInArrow(rounded, rows.schema))


def _same_buckets(batch: pa.RecordBatch) -> Iterator[tuple[tuple[int, int], pa.RecordBatch]]:
    """Runs of rows of one source and bucket, with those two numbers."""
    if not batch.num_rows:
        return
    source, bucket = batch.column("source_no").to_numpy(), batch.column("bucket").to_numpy()
    cuts = np.flatnonzero((np.diff(source) != 0) | (np.diff(bucket) != 0)) + 1
    for start, stop in zip([0, *cuts], [*cuts, batch.num_rows]):
        yield (int(source[start]), int(bucket[start])), batch.slice(start, stop - start)


def mix_documents(
    documents: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    budget: float = 1.5,
    most_copies: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    seed: int = 0,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Choose how many copies of each document the mix takes.

    Returns one row per input row: the id, ``size`` (words of the whole text), ``source_size``
    and ``target`` (words the source holds and should give), ``copies`` and ``taken`` (size
    times copies). Rows without a source are one source. Texts without words have size 0 and
    are never copied. Null and repeated ids are rows of their own; of equal rows it may
    differ between runs which one is copied. Texts of any length count whole; other columns
    are ignored. An empty table gives no rows.
    """
    rows = materialize(
        documents.select(
            F.col(id_column).alias("row_id"),
            F.col(source_column).isNull().alias("no_source"),
            F.coalesce(F.col(source_column).cast("string"), F.lit("")).alias("source"),
            word_count(F.col(text_column)).alias("size"),
            F.xxhash64(id_column, text_column, F.lit(seed)).alias("mark"),
        )
    )
    by_source = materialize(rows.groupBy("no_source", "source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_rows")))
    sources = materialize(
        source_targets(by_source, weights, budget, most_copies).withColumn("source_no", F.monotonically_increasing_id())
    )
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    planned = join_groups(rows, sources, ["no_source", "source"], "n_rows").select(
        "row_id", "size", "source_size", "target", "source_no",
        F.monotonically_increasing_id().alias("row"),
        F.floor(rate).cast("int").alias("whole"),
        F.when(F.col("size") > 0, rate - F.floor(rate)).otherwise(0.0).alias("part"),
        (F.pmod(F.xxhash64("mark", F.lit(1)), 1 << 52) / float(1 << 52)).alias("chance"),
        F.pmod("mark", F.ceil(F.col("n_rows") / bucket_rows)).alias("bucket"),
        F.ceil(F.col("n_rows") / bucket_rows).alias("buckets"),
        F.lit(False).alias("open"),
    )
    buckets = sources.agg(F.max(F.ceil(F.col("n_rows") / bucket_rows))).first()[0] or 1
    rounded = _round_in_buckets(planned)
    done = rounded.filter("not open")
    while buckets > 1:
        buckets = -(-buckets // bucket_rows)
        rounded = _round_in_buckets(rounded.filter("open").withColumn("bucket", F.floor(F.col("bucket") / bucket_rows)))
        done = done.unionByName(rounded.filter("not open"))
    last = rounded.filter("open").withColumn("part", F.round("part"))
    copies = F.when(F.col("size") > 0, F.col("whole") + F.col("part").cast("int")).otherwise(0)
    return done.unionByName(last).select(
        F.col("row_id").alias(id_column), "size", "source_size", "target", copies.alias("copies"), (F.col("size") * copies).alias("taken")
    )
