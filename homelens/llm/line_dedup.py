"""Removing lines that repeat an earlier line of the corpus with at most one word edited.

Two lines within one word edit share a variant: the line without one of its words, or the
shorter line itself. Each line's deletion neighbourhood (all such variants) is emitted as
hashed keys; equal keys meet, the edit is verified on the words, and the earliest line
stays. All lines that meet on a key of one kind are within one edit of each other, so only
the earliest is kept per key: no pairs are formed and a line template used everywhere is
summed before it is exchanged.

Most lines have no partner at all. Lines within one edit agree in their first or in their
second half, so a first pass exchanges only packed hashes of halves and finds the lines
that agree with another one there; only those emit their neighbourhood.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from homelens.llm.buckets import bucket_count
from homelens.llm.hot_groups import join_groups
from homelens.llm.words import Words, hash_strings, mix, split_words, text_slices
from homelens.session import materialize

MIN_WORDS = 5
_BASE = np.uint64(0xD1342543DE82EF95)
_PACKED = "bucket int, found boolean, documents binary, lines binary, hashes binary"


def split_lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """All lines of the texts, with the text and the line number (from 0) of each."""
    lists = pc.split_pattern(pc.fill_null(texts, ""), "\n")
    offsets = lists.offsets.to_numpy().astype(np.int64)
    counts = np.diff(offsets)
    return lists.flatten(), np.repeat(np.arange(len(counts)), counts), np.arange(counts.sum()) - np.repeat(offsets[:-1] - offsets[0], counts)


class Spans:
    """Hashes of word spans of many lines in constant time each."""

    def __init__(self, words: Words):
        with np.errstate(over="ignore"):
            self.power = np.full(len(words.ids) + 2, _BASE, np.uint64)
            self.power[0] = 1
            self.power = np.cumprod(self.power, dtype=np.uint64)
            inverse = pow(int(_BASE), -1, 1 << 64)
            self.inverse = np.full(len(words.ids) + 2, inverse, np.uint64)
            self.inverse[0] = 1
            self.inverse = np.cumprod(self.inverse, dtype=np.uint64)
            codes = hash_strings(words.vocabulary)[words.ids] if len(words.ids) else np.zeros(0, np.uint64)
            self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * self.power[: len(codes)], dtype=np.uint64)])

    def raw(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        with np.errstate(over="ignore"):
            return (self.sums[stop] - self.sums[start]) * self.inverse[start]

    def joined(self, start: np.ndarray, middle: np.ndarray, after: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """The span start..middle followed by after..stop."""
        with np.errstate(over="ignore"):
            return self.raw(start, middle) + self.raw(after, stop) * self.power[middle - start]


def half_keys(words: Words, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """(line, key): the whole line, and for lines long enough to be edited both halves."""
    spans, start, stop = Spans(words), words.rows[:-1], words.rows[1:]
    count = stop - start
    every = np.arange(len(count))
    lines, keys = [every], [mix(spans.raw(start, stop) + count.astype(np.uint64) * np.uint64(4))]
    long = count >= min_words - 1
    for half, wanted in ((count // 2, long), ((count + 1) // 2, long & (count % 2 == 1))):
        # Half of the longer line without its edited word, rounded up, seen from either line.
        use = np.flatnonzero(wanted & (half > 0))
        size = half[use].astype(np.uint64) * np.uint64(4)
        lines += [use, use]
        keys.append(mix(spans.raw(start[use], start[use] + half[use]) + size + np.uint64(1)))
        keys.append(mix(spans.raw(stop[use] - half[use], stop[use]) + size + np.uint64(2)))
    return np.concatenate(lines), np.concatenate(keys)


def neighbourhood(words: Words, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(line, key, side) of all variants with one word less.

    Side 0: lines that differ in the word at one place. Side 1: the longer line of a pair
    in which the other lacks a word; side 2: the shorter one, under its own words.
    """
    spans, count = Spans(words), np.diff(words.rows)
    line = np.repeat(np.arange(len(count)), count)
    place = np.arange(len(line))
    long = (count >= min_words)[line]
    line, place = line[long], place[long]
    start, stop = words.rows[line], words.rows[line + 1]
    variant = spans.joined(start, place, place + 1, stop)
    with np.errstate(over="ignore"):
        replaced = mix(mix(variant) + (place - start).astype(np.uint64) * np.uint64(2) + np.uint64(1))
    short = np.flatnonzero(count >= min_words - 1)
    own = mix(spans.raw(words.rows[short], words.rows[short + 1]))
    sides = np.repeat(np.arange(3), [len(line), len(line), len(short)])
    return np.concatenate([line, line, short]), np.concatenate([replaced, mix(variant), own]), sides


def within_one_edit(a: list[str], b: list[str]) -> bool:
    """Whether two word lists differ by at most one inserted, removed or replaced word."""
    if abs(len(a) - len(b)) > 1:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
    return a[at + (len(a) >= len(b)) :] == b[at + (len(b) >= len(a)) :]


def _pack(bucket: np.ndarray, found: bool, documents: np.ndarray, lines: np.ndarray, hashes: np.ndarray | None) -> pa.RecordBatch:
    order = np.argsort(bucket, kind="stable")
    bucket, documents, lines = bucket[order], documents[order], lines[order].astype(np.int64)
    hashes = None if hashes is None else hashes[order]
    cuts = np.append(np.flatnonzero(np.diff(bucket, prepend=-1)), len(bucket)) if len(bucket) else np.zeros(1, int)
    rows = [
        (int(bucket[a]), found, documents[a:b].tobytes(), lines[a:b].tobytes(), b"" if hashes is None else hashes[a:b].tobytes())
        for a, b in zip(cuts[:-1], cuts[1:], strict=True)
    ]
    kinds = (pa.int32(), pa.bool_(), pa.binary(), pa.binary(), pa.binary())
    columns = list(zip(*rows, strict=True)) or [[]] * 5
    return pa.RecordBatch.from_arrays(
        [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["bucket", "found", "documents", "lines", "hashes"]
    )


def _read(column: pa.ChunkedArray, kind: type = np.int64) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def lines_with_partners(documents: DataFrame, min_words: int, buckets: int) -> DataFrame:
    """Packed (document, line) references, by document bucket, of lines that agree with another in a half."""

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            part = part.filter(pc.is_valid(part.column("row_id")))
            texts, row, number = split_lines(part.column("text"))
            owner = part.column("row_id").to_numpy()[row]
            line, key = half_keys(split_words(texts), min_words)
            keys, first, where, times = np.unique(key, return_index=True, return_inverse=True, return_counts=True)
            known = np.unique(line[times[where] > 1])  # agree within this slice
            yield _pack(owner[known] % buckets, True, owner[known], number[known], None)
            # One line speaks for all of this slice; its key is known to be shared if they were several.
            speaker = line[first]
            yield _pack((keys % np.uint64(buckets)).astype(np.int64), False, owner[speaker], number[speaker], keys)

    def meet(group: pa.Table) -> pa.Table:
        known = group.filter(group["found"])
        sent = group.filter(pc.invert(group["found"]))
        _, where, times = np.unique(_read(sent["hashes"], np.uint64), return_inverse=True, return_counts=True)
        shared = times[where] > 1
        owner, number = _read(sent["documents"])[shared], _read(sent["lines"])[shared]
        return pa.concat_tables([known, pa.Table.from_batches([_pack(owner % buckets, True, owner, number, None)])])

    packed = documents.mapInArrow(deal, _PACKED)
    return packed.groupBy("bucket").applyInArrow(meet, _PACKED).select("bucket", "documents", "lines")


def repeated_lines(documents: DataFrame, min_words: int, buckets: int) -> DataFrame:
    """(row_id, line) of every line that repeats an earlier one with at most one word edited."""

    def pick(texts: pa.Table, found: pa.Table) -> pa.Table:
        wanted = np.unique(np.stack([_read(found["documents"]), _read(found["lines"])], axis=1), axis=0)
        parts = []
        for part in text_slices(texts.to_batches()):
            lines, row, number = split_lines(part.column("text"))
            ids = pc.fill_null(part.column("row_id"), 0).to_numpy(zero_copy_only=False)
            known = part.column("row_id").is_valid().to_numpy(zero_copy_only=False)
            low, high = np.searchsorted(wanted[:, 0], ids, "left"), np.searchsorted(wanted[:, 0], ids, "right")
            begin = np.searchsorted(row, np.arange(len(ids)))
            place = [begin[i] + wanted[low[i] : high[i], 1] for i in np.flatnonzero(known & (high > low))]
            place = np.concatenate(place) if place else np.zeros(0, np.int64)
            parts.append(pa.table({"row_id": ids[row[place]], "line": number[place], "words": lines.take(pa.array(place))}))
        return pa.concat_tables(parts) if parts else pa.table({"row_id": pa.array([], pa.int64()), "line": pa.array([], pa.int64()), "words": pa.array([], pa.string())})

    found = lines_with_partners(documents, min_words, buckets)
    lines = materialize(
        # Lines of rows without an id are kept, so any bucket will do for them.
        documents.withColumn("bucket", F.pmod(F.coalesce("row_id", F.monotonically_increasing_id()), F.lit(buckets)).cast("int"))
        .groupBy("bucket")
        .cogroup(found.groupBy("bucket"))
        .applyInArrow(pick, "row_id long, line long, words string")
        .withColumn("digest", F.unhex(F.sha2(F.array_join(F.regexp_extract_all("words", F.lit(r"([^ \t-\r]+)")), " "), 256)))
    )
    distinct = materialize(lines.groupBy("digest").agg(F.min(F.struct("row_id", "line", "words")).alias("first"), F.count("*").alias("n_copies")))

    # Copies of a line are one by now: only lines that share a half with a different one go on.
    def halves(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "words"):
            line, key = half_keys(split_words(part.column("words")), min_words)
            yield pa.RecordBatch.from_arrays(
                [part.column("digest").take(pa.array(line)), pa.array(key.view(np.int64))], names=["digest", "half"]
            )

    half = distinct.select("digest", "first.words").mapInArrow(halves, "digest binary, half long")
    code = F.xxhash64("digest")
    shared = half.groupBy("half").agg(F.min(code).alias("low"), F.max(code).alias("high")).filter("low < high")
    edited = materialize(
        distinct.join(half.join(shared, "half", "left_semi").select("digest").distinct(), "digest", "left_semi").select("first.*")
    )

    def emit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "words"):
            line, key, side = neighbourhood(split_words(part.column("words")), min_words)
            place = [part.column(name).take(pa.array(line)) for name in ("row_id", "line")]
            yield pa.RecordBatch.from_arrays(
                [*place, pa.array(key.view(np.int64)), pa.array(side, pa.int32())], names=["row_id", "line", "key", "side"]
            )

    # A distinct line is known by its first place, which is far shorter than its digest.
    keys = edited.mapInArrow(emit, "row_id long, line long, key long, side int").select(
        F.struct("row_id", "line").alias("at"), "key", "side"
    )
    # A line meets those of its own side when a word is replaced, else those of the other side.
    earliest = keys.groupBy("key", F.when(F.col("side") == 0, 0).otherwise(3 - F.col("side")).alias("side")).agg(
        F.min("at").alias("other")
    )
    known = distinct.select(F.struct("first.row_id", "first.line").alias("at"), "digest", "first")
    pairs = (
        keys.join(earliest, ["key", "side"])
        .filter("other < at")
        .select("at", "other")
        .distinct()
        .join(known.select("at", "digest", F.col("first.words").alias("words")), "at")
        .join(known.select(F.col("at").alias("other"), F.col("first").alias("earlier")), "other")
    )

    def verify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            a, b = split_words(part.column("words")), split_words(part.column("earlier_words"))
            good = [
                within_one_edit(
                    a.flat[a.rows[i] : a.rows[i + 1]].to_pylist(), b.flat[b.rows[i] : b.rows[i + 1]].to_pylist()
                )
                for i in range(part.num_rows)
            ]
            yield part.filter(pa.array(good, pa.bool_())).select(["digest", "row_id", "line"])

    verified = pairs.select(
        "digest", "words", F.col("earlier.words").alias("earlier_words"), "earlier.row_id", "earlier.line"
    ).mapInArrow(verify, "digest binary, row_id long, line long")
    own = distinct.select("digest", "first.row_id", "first.line", "n_copies")
    places = own.union(verified.withColumn("n_copies", F.lit(0)))
    stays = materialize(
        places.groupBy("digest").agg(F.min(F.struct("row_id", "line")).alias("stays"), F.sum("n_copies").alias("n_copies"))
    )
    return join_groups(lines, stays, ["digest"], "n_copies").filter(F.struct("row_id", "line") > F.col("stays")).select("row_id", "line")


def remove_repeated_lines(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_words: int = MIN_WORDS,
    buckets: int | None = None,
) -> DataFrame:
    """Drop every line that repeats an earlier line with at most one word edited.

    Earlier means a smaller id, or a line further up in the same document. Lines are cut at
    newlines and compared by their words, so spacing does not matter; an edit inserts,
    removes or replaces one word, and only pairs whose longer line has ``min_words`` words
    may differ by one. Lines without words count as equal. A dropped line still makes later
    ones repeat it. Returns all columns with the shortened text, ``n_lines`` and
    ``n_removed`` (which replace columns of these names). Null texts stay null, with one
    empty line. Rows with a null id are returned unchanged; equal ids are told apart by
    line number only, so ids should not repeat. An empty table gives no rows.
    """
    buckets = buckets or bucket_count(documents, 4, text_column)
    documents = documents.drop("n_lines", "n_removed")
    rows = documents.select(F.col(id_column).cast("long").alias("row_id"), F.col(text_column).alias("text"))
    dropped = repeated_lines(rows, min_words, buckets).groupBy("row_id").agg(F.collect_list("line").alias("dropped"))
    columns = documents.columns
    name = "_" * (1 + max(map(len, columns)))
    lines = F.split(F.coalesce(F.col(text_column), F.lit("")), "\n", -1)
    gone = F.coalesce(F.col(f"{name}.dropped"), F.array().cast(T.ArrayType(T.LongType())))
    kept = F.array_join(
        F.transform(F.array_except(F.sequence(F.lit(0).cast("long"), F.size(lines) - 1), gone), lambda i: F.element_at(lines, (i + 1).cast("int"))), "\n"
    )
    return (
        documents.join(dropped.select(F.struct("row_id", "dropped").alias(name)), F.col(id_column) == F.col(f"{name}.row_id"), "left")
        .withColumn("n_lines", F.size(lines).cast("long"))
        .withColumn("n_removed", F.size(gone).cast("long"))
        .withColumn(text_column, F.when(F.col("n_removed") > 0, kept).otherwise(F.col(text_column)))
        .select(*columns, "n_lines", "n_removed")
    )
