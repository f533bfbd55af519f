"""Removing passages that an earlier document already holds, by super-k-mers.

A window is a fixed number of consecutive words of one document. Its minimiser is the
short word run with the smallest hash inside it. Consecutive windows mostly share their
minimiser: such a stretch (a super-k-mer) travels as one packed string to the bucket of
that minimiser, so all copies of a window meet in one bucket while a word is sent about
three times and not once per window. The bucket sorts its windows and finds, for each
distinct one, the smallest document that holds it; windows of other documents are covered.

Windows are compared word by word, not by hash alone. Runs that are very frequent in the
corpus are chosen as minimisers only where a window has no other, and windows repeated
within one slice of documents are sent for its smallest document only, so a passage found
in a third of all documents does not fill its bucket.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from homelens.llm.buckets import bucket_count
from homelens.llm.frequent import frequent_runs, is_member
from homelens.llm.words import gram_hashes, gram_starts, hash_strings, mix, ranges, split_words, text_slices

RUN_WORDS = 3
_PACKED = "bucket int, covers boolean, documents binary, starts binary, lengths binary, words binary"


def first_owners(ids: np.ndarray, starts: np.ndarray, size: int, owners: np.ndarray) -> np.ndarray:
    """For the windows of word ids at ``starts``: the smallest owner of an equal window.

    Sorts by a hash of the window and compares neighbours word by word. Should two
    different windows share a hash, all are sorted by their words instead.
    """
    if not len(starts):
        return owners
    codes = mix(np.arange(int(ids.max()) + 1, dtype=np.uint64) + np.uint64(1))
    order = np.argsort(gram_hashes(codes[ids], size)[starts], kind="stable")
    keys = gram_hashes(codes[ids], size)[starts][order]
    same = keys[1:] == keys[:-1]
    at = np.flatnonzero(same)
    place = starts[order]
    for k in range(size):
        if not np.array_equal(ids[place[at] + k], ids[place[at + 1] + k]):
            windows = np.lib.stride_tricks.sliding_window_view(ids, size)[starts]
            order = np.lexsort(windows.T)
            same = (windows[order[1:]] == windows[order[:-1]]).all(axis=1)
            break
    first = np.flatnonzero(np.concatenate([[True], ~same]))
    least = np.minimum.reduceat(owners[order], first)
    out = np.empty(len(starts), owners.dtype)
    out[order] = np.repeat(least, np.diff(np.append(first, len(starts))))
    return out


def minimisers(runs: np.ndarray, frequent: np.ndarray, starts: np.ndarray, span: int) -> np.ndarray:
    """Smallest run hash in each window of ``span`` runs; frequent runs come last."""
    order = (mix(runs) >> np.uint64(1)) | (is_member(frequent, runs).astype(np.uint64) << np.uint64(63))
    least = order[: len(order) - span + 1].copy()
    for k in range(1, span):
        np.minimum(least, order[k : k + len(least)], out=least)
    return least[starts]


def stretches(starts: np.ndarray, *keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First index and length of maximal stretches of consecutive starts with equal keys."""
    if not len(starts):
        return starts, starts
    new = np.diff(starts) != 1
    for key in keys:
        new |= key[1:] != key[:-1]
    first = np.flatnonzero(np.concatenate([[True], new]))
    return first, np.diff(np.append(first, len(starts)))


def _blobs(bucket: np.ndarray, covers: bool, documents: np.ndarray, starts: np.ndarray, lengths: np.ndarray, words=None) -> Iterator[dict]:
    """One packed row per bucket; the inputs are sorted by bucket."""
    cuts = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1], [True]])) if len(bucket) else []
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        yield {
            "bucket": int(bucket[a]),
            "covers": covers,
            "documents": documents[a:b].astype(np.int64).tobytes(),
            "starts": starts[a:b].astype(np.int64).tobytes(),
            "lengths": lengths[a:b].astype(np.int64).tobytes(),
            "words": words(a, b) if words else b"",
        }


def _batch(rows: list[dict]) -> pa.RecordBatch:
    schema = pa.schema(
        [("bucket", pa.int32()), ("covers", pa.bool_()), *((n, pa.binary()) for n in ("documents", "starts", "lengths", "words"))]
    )
    return pa.RecordBatch.from_pylist(rows, schema)


def _unpack(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.int64)


def _covered(starts: np.ndarray, owners: np.ndarray, least: np.ndarray, buckets: int) -> Iterator[dict]:
    """Packed stretches of windows that a smaller document also holds, by bucket of their document."""
    taken = np.flatnonzero(least < owners)
    first, length = stretches(starts[taken], owners[taken])
    owner, start = owners[taken][first], starts[taken][first]
    bucket = owner % buckets
    order = np.argsort(bucket, kind="stable")
    yield from _blobs(bucket[order], True, owner[order], start[order], length[order])


def repeated_windows(documents: DataFrame, window: int, buckets: int, id_column: str, text_column: str) -> DataFrame:
    """Packed (document, first window, number of windows) stretches to remove, by document bucket."""
    frequent = documents.sparkSession.sparkContext.broadcast(frequent_runs(documents, RUN_WORDS, text_column=text_column))

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, text_column):
            part = part.filter(pc.is_valid(part.column(id_column)))
            words = split_words(part.column(text_column))
            ids = part.column(id_column).to_numpy()
            starts = gram_starts(words.rows, window)
            if not len(starts):
                continue
            row = np.searchsorted(words.rows, starts, "right") - 1
            owners, inside = ids[row], starts - words.rows[row]
            least = first_owners(words.ids, starts, window, owners)
            yield _batch(list(_covered(inside, owners, least, buckets)))
            sent = least == owners
            runs = gram_hashes(hash_strings(words.vocabulary)[words.ids], RUN_WORDS)
            key = minimisers(runs, frequent.value, starts[sent], window - RUN_WORDS + 1)
            starts, owners, inside = starts[sent], owners[sent], inside[sent]
            first, length = stretches(starts, owners, key)
            bucket = (mix(key[first]) % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            first, length = first[order], length[order]
            spaced = pc.binary_join_element_wise(words.vocabulary.cast(pa.binary()), b"", b" ").cast(pa.large_binary())
            text = spaced.take(pa.array(words.ids[ranges(starts[first], length + window - 1)]))
            ends = np.concatenate([[0], np.cumsum(length + window - 1)])
            place, data = np.frombuffer(text.buffers()[1], np.int64), text.buffers()[2]

            def packed(a: int, b: int, place=place, data=data, ends=ends) -> bytes:
                low, high = int(place[ends[a]]), int(place[ends[b]])
                return (high - low).to_bytes(8, "little") + pa.compress(data.slice(low, high - low), "zstd", asbytes=True)

            yield _batch(list(_blobs(bucket[order], False, owners[first], inside[first], length, packed)))

    def count(group: pa.Table) -> pa.Table:
        done = group.filter(group["covers"])
        sent = group.filter(pc.invert(group["covers"]))
        if not sent.num_rows:
            return done
        texts = [
            pa.decompress(blob[8:], int.from_bytes(blob[:8], "little"), codec="zstd", asbytes=True)
            for blob in sent["words"].to_pylist()
        ]
        words = split_words(pa.array(texts, pa.binary()).cast(pa.string()))
        documents, inside, length = (_unpack(sent[name]) for name in ("documents", "starts", "lengths"))
        begins = np.cumsum(length + window - 1) - (length + window - 1)
        starts, owners = ranges(begins, length), np.repeat(documents, length)
        least = first_owners(words.ids, starts, window, owners)
        rows = list(_covered(ranges(inside, length), owners, least, buckets))
        return pa.concat_tables([done, pa.Table.from_batches([_batch(rows)], done.schema)])

    packed = documents.select(id_column, text_column).mapInArrow(deal, _PACKED)
    return packed.groupBy("bucket").applyInArrow(count, _PACKED).select("bucket", "documents", "starts", "lengths")


def remove_repeated_passages(
    documents: DataFrame,
    window: int = 13,
    id_column: str = "doc_id",
    text_column: str = "text",
    buckets: int | None = None,
) -> DataFrame:
    """Remove every word covered by a window that also starts in a document with a smaller id.

    Windows are judged on the input, not on what is left of it. Returns the input's id and
    other columns with the shortened text (kept words joined by one space, where words were
    removed; other texts unchanged), and ``n_words``, ``n_removed`` and ``kept_sha256``,
    which replace columns of these names. Null texts stay null and have no words. Ids are
    whole numbers; rows with a null id are returned unchanged. Equal ids count as one
    document for the comparison. An empty table gives no rows.
    """
    buckets = buckets or bucket_count(documents, 8, text_column)
    added = ("n_words", "n_removed", "kept_sha256")
    documents = documents.drop(*added)
    columns, position = documents.columns, documents.columns.index(text_column)
    key = "_" * (1 + max(len(name) for name in columns))
    result = T.StructType(
        [*documents.schema, *(T.StructField(n, T.LongType()) for n in added[:2]), T.StructField(added[2], T.StringType())]
    )

    def shorten(texts: pa.Table, covers: pa.Table) -> pa.Table:
        owner, first, length = (_unpack(covers[name]) for name in ("documents", "starts", "lengths"))
        order = np.argsort(owner, kind="stable")
        owner, first, length = owner[order], first[order], length[order]
        parts = []
        for part in text_slices(texts.select(columns).to_batches(), text_column):
            words = split_words(part.column(text_column))
            ids = pc.fill_null(part.column(id_column), 0).to_numpy(zero_copy_only=False)
            known = part.column(id_column).is_valid().to_numpy(zero_copy_only=False)
            low = np.searchsorted(owner, ids, "left")
            mine = (np.searchsorted(owner, ids, "right") - low) * known
            which = ranges(low, mine)
            edge = np.zeros(len(words.ids) + 1, np.int64)
            begin = np.repeat(words.rows[:-1], mine) + first[which]
            np.add.at(edge, begin, 1)
            np.add.at(edge, begin + length[which] + window - 1, -1)
            keep = np.cumsum(edge[:-1]) == 0
            rows = np.concatenate([[0], np.cumsum(keep)])[words.rows]
            kept = pa.ListArray.from_arrays(pa.array(rows, pa.int32()), words.flat.filter(pa.array(keep)))
            joined = pc.binary_join(kept, " ")
            n_words, n_kept = np.diff(words.rows), np.diff(rows)
            values = part.columns
            values[position] = pc.if_else(pa.array(n_kept < n_words), joined, part.column(text_column))
            digests = [hashlib.sha256(text.as_buffer()).hexdigest() for text in joined]
            values += [pa.array(n_words), pa.array(n_words - n_kept), pa.array(digests, pa.string())]
            parts.append(pa.RecordBatch.from_arrays(values, names=[*columns, *added]))
        return pa.Table.from_batches(parts)

    covers = repeated_windows(documents, window, buckets, id_column, text_column)
    # Rows without an id meet no repeated passage, so any bucket will do for them.
    bucket = F.pmod(F.coalesce(id_column, F.monotonically_increasing_id()), F.lit(buckets)).cast("int")
    return (
        documents.withColumn(key, bucket)
        .groupBy(key)
        .cogroup(covers.groupBy("bucket"))
        .applyInArrow(shorten, result)
    )
