"""Similarity join of documents on word shingles, filtered by several global token orders.

Under a random order of all shingles, two sets start with the same shingle with a
probability equal to their similarity t. A filter asks for the same first shingle under
``ORDERS_PER_FILTER`` different orders at once: documents that share boilerplate or a
passage agree in one order now and then, but hardly in all. A pair at the threshold passes
one filter with probability t^4 and misses all ``FILTERS`` of them with probability
(1 - t^4)^32, 5 in 100 million at t = 0.8; more similar pairs far more rarely still.

Documents that pass a filter together are tied to the smallest of them, without writing out
pairs, and tied documents form candidate groups. Within a group all pairs are verified
exactly, also those that no filter had named: distinct sets are dealt into tiles, and every
pair of tiles is one unit of work. A unit returns each document with the smallest one it
reaches. Equal sets are one entry throughout.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homelens.llm.buckets import bucket_count
from homelens.llm.components import connected_components
from homelens.llm.words import gram_hashes, gram_starts, hash_strings, mix, split_words, text_slices
from homelens.session import materialize

FILTERS = 32
ORDERS_PER_FILTER = 4
TILE = 256
_ORDERS = np.random.default_rng(99).integers(1 << 61, 1 << 62, FILTERS * ORDERS_PER_FILTER, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text (A-Z lowered), and the offsets of each text in them.

    A text with fewer words has its whole word sequence as one shingle; without words, none.
    """
    found = split_words(texts)
    hashes = hash_strings(found.vocabulary, fold_case=True)[found.ids]
    starts = gram_starts(found.rows, words)
    row = np.searchsorted(found.rows, starts, "right") - 1
    values = gram_hashes(hashes, words)[starts] if len(starts) else np.zeros(0, np.uint64)
    lengths = np.diff(found.rows)
    for size in range(1, words):
        short = np.flatnonzero(lengths == size)
        if len(short):
            whole = gram_hashes(hashes, size)[found.rows[short]] ^ np.uint64(size)
            row, values = np.concatenate([row, short]), np.concatenate([values, whole])
    order = np.lexsort((values, row))
    row, values = row[order], values[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (row[1:] != row[:-1])
    row, values = row[new], values[new]
    return values, np.searchsorted(row, np.arange(len(lengths) + 1))


def filter_keys(values: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, key) for every set that is not empty and every filter: its first shingles under the filter's orders."""
    full = np.flatnonzero(np.diff(rows))
    keys = np.zeros((FILTERS, len(full)), np.uint64)
    if len(full):
        with np.errstate(over="ignore"):
            for k, order in enumerate(_ORDERS):
                first = np.minimum.reduceat(values * order, rows[:-1][full])
                keys[k // ORDERS_PER_FILTER] = mix(keys[k // ORDERS_PER_FILTER] ^ first) + np.uint64(k)
    return np.tile(full, FILTERS), keys.ravel()


def hubs(documents: np.ndarray, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per entry: whether it is the first of its shingle; and the distinct (document, first document) pairs."""
    order = np.lexsort((documents, shingles))
    new = np.ones(len(order), bool)
    new[1:] = shingles[order][1:] != shingles[order][:-1]
    hub = documents[order][np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    a, b = documents[order], hub
    pairs = np.unique(np.stack([a[a != b], b[a != b]], axis=1), axis=0)
    return order[new], pairs[:, 0], pairs[:, 1]


def candidate_groups(documents: DataFrame, words: int, buckets: int) -> DataFrame:
    """(row_id, group) of documents that pass a filter together with another one."""

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            part = part.filter(pc.is_valid(part.column("row_id")))
            ids = part.column("row_id").to_numpy()
            row, keys = filter_keys(*shingle_sets(part.column("text"), words))
            # Documents that meet within this slice are tied here; only the first one is sent.
            first, a, b = hubs(ids[row], keys)
            owner, keys = ids[row][first], keys[first]
            bucket = (keys % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            owner, keys = owner[order], keys[order]
            cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
            sent = [
                (int(k), owner[cuts[k] : cuts[k + 1]].tobytes(), keys[cuts[k] : cuts[k + 1]].tobytes(), b"", b"")
                for k in np.flatnonzero(np.diff(cuts))
            ]
            if len(a):
                sent.append((int(a[0] % buckets), b"", b"", a.tobytes(), b.tobytes()))
            columns = list(zip(*sent, strict=True)) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], pa.int32()), *(pa.array(c, pa.binary()) for c in columns[1:])],
                names=["bucket", "documents", "keys", "a", "b"],
            )

    def meet(group: pa.Table) -> pa.Table:
        def read(name: str, kind: type = np.int64) -> np.ndarray:
            return np.frombuffer(b"".join(group[name].to_pylist()), kind)

        _, a, b = hubs(read("documents"), read("keys", np.uint64))
        return pa.table({"a": np.concatenate([a, read("a")]), "b": np.concatenate([b, read("b")])})

    packed = documents.mapInArrow(deal, "bucket int, documents binary, keys binary, a binary, b binary")
    tied = connected_components(packed.groupBy("bucket").applyInArrow(meet, "a long, b long"))
    return tied.select(F.col("node").alias("row_id"), F.col("component").alias("group"))


def links(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which pairs of sets reach the similarity, as a symmetric matrix."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    shingles, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = np.cumsum(times > 1) - 1
    keep = (times > 1)[column]
    owner, column = owner[keep], shared[column[keep]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    overlap = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, [first, first + 4096])
        block = np.zeros((len(sets), min(4096, int(column[-1]) + 1 - first)), np.float32)
        block[owner[a:b], column[a:b] - first] = 1
        overlap += block @ block.T
    overlap = overlap.astype(np.int64)
    return overlap * 100 >= percent * (sizes[:, None] + sizes[None, :] - overlap)


def smallest_reached(linked: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The smallest id each row reaches over the link matrix."""
    least = ids.copy()
    a, b = np.nonzero(linked)
    while True:
        before = least.copy()
        np.minimum.at(least, a, before[b])
        if np.array_equal(least, before):
            return least


def similar_documents(
    documents: DataFrame,
    words: int = 5,
    percent: int = 80,
    id_column: str = "doc_id",
    text_column: str = "text",
    tile: int = TILE,
    buckets: int | None = None,
) -> DataFrame:
    """Link documents whose shingle sets overlap in at least ``percent`` of their union.

    Returns one row per input row: the id, ``n_shingles`` (size of its set of distinct
    ``words``-word shingles, A-Z lowered) and ``component_id``, the smallest id reachable
    by links. A text with fewer words is one shingle; null texts and texts without words
    have none and link with nothing, nor do rows with a null id. Ids are whole numbers and
    should not repeat. An empty table gives no rows.
    """
    buckets = buckets or bucket_count(documents, 4, text_column)
    documents = documents.select(F.col(id_column).cast("long").alias("row_id"), F.col(text_column).alias("text"))
    groups = candidate_groups(documents, words, buckets)

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            values, rows = shingle_sets(part.column("text"), words)
            grouped = part.column("group").is_valid().to_pylist()
            sets = [values[a:b].tobytes() if g else None for a, b, g in zip(rows[:-1], rows[1:], grouped, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [part.column("row_id"), part.column("group"), pa.array(np.diff(rows)), pa.array(sets, pa.binary())],
                names=["row_id", "group", "n_shingles", "shingles"],
            )

    sized = materialize(
        documents.join(groups, "row_id", "left").mapInArrow(measure, "row_id long, group long, n_shingles long, shingles binary")
    )
    candidates = sized.filter("group is not null").withColumn("digest", F.sha2("shingles", 256))
    distinct = materialize(
        candidates.groupBy("group", "digest").agg(F.min("row_id").alias("row_id"), F.first("shingles").alias("shingles"))
    )
    copies = candidates.join(distinct.select("group", "digest", F.col("row_id").alias("b")), ["group", "digest"]).select(
        F.col("row_id").alias("a"), "b"
    )
    tiles = distinct.groupBy("group").agg(F.ceil(F.count("*") / tile).cast("int").alias("tiles"), F.count("*").alias("sets"))
    dealt = (
        distinct.join(tiles.filter("sets > 1"), "group")
        .withColumn("tile", F.pmod(F.xxhash64("row_id"), "tiles").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .select("group", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"), "row_id", "shingles")
    )

    def verify(group: pa.Table) -> pa.Table:
        ids = group["row_id"].to_numpy()
        least = smallest_reached(links([np.frombuffer(s, np.uint64) for s in group["shingles"].to_pylist()], percent), ids)
        return pa.table({"a": ids[least != ids], "b": least[least != ids]})

    verified = dealt.groupBy("group", "low", "high").applyInArrow(verify, "a long, b long")
    components = connected_components(reduce(DataFrame.union, [verified, copies]))
    return (
        sized.select("row_id", "n_shingles")
        .join(components.withColumnRenamed("node", "row_id"), "row_id", "left")
        .select(F.col("row_id").alias(id_column), "n_shingles", F.coalesce("component", "row_id").alias("component_id"))
    )
