"""Vectorised word handling inside tasks: splitting, hashing and bounded slices.

A word is a maximal run of bytes other than space and tab to carriage return. Texts
are handled in slices of bounded size, so memory follows the longest text and not the
size of an Arrow batch.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20

_RANDOM = np.random.default_rng(20240229)
_BYTE_CODES = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE_CODES_FOLDED = _BYTE_CODES.copy()
_BYTE_CODES_FOLDED[65:91] = _BYTE_CODES[97:123]
_POSITION_CODES = _RANDOM.integers(1, 1 << 62, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Words of several texts: ``ids`` index ``vocabulary``; text r owns ids[rows[r]:rows[r + 1]]."""

    ids: np.ndarray
    rows: np.ndarray
    vocabulary: pa.Array
    flat: pa.Array


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows holding about ``limit`` bytes of text; a longer text stands alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        ends = np.cumsum(sizes + 16)
        start = 0
        while start < batch.num_rows:
            base = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, base + limit, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def split_words(texts: pa.Array) -> Words:
    """Words of each text; a null text has none."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    flat, rows = lists.flatten(), lists.offsets.to_numpy().astype(np.int64)
    rows = rows - rows[0]
    full = pc.not_equal(pc.binary_length(flat), 0)
    if not pc.all(full, min_count=0).as_py():
        kept = np.concatenate([[0], np.cumsum(full.to_numpy(zero_copy_only=False))])
        flat, rows = flat.filter(full), kept[rows]
    encoded = flat.dictionary_encode()
    return Words(encoded.indices.to_numpy().astype(np.int64), rows, encoded.dictionary, flat)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    with np.errstate(over="ignore"):
        values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return values ^ (values >> np.uint64(31))


def hash_strings(strings: pa.Array, fold_case: bool = False) -> np.ndarray:
    """A 64-bit hash of each string, the same in every process; ``fold_case`` lowers A-Z."""
    if not len(strings):
        return np.zeros(0, np.uint64)
    binary = strings.cast(pa.large_binary())
    offsets = np.frombuffer(binary.buffers()[1], np.int64)[binary.offset : binary.offset + len(binary) + 1]
    data = np.frombuffer(binary.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    lengths = np.diff(offsets)
    place = np.arange(len(data)) - np.repeat(offsets[:-1], lengths)
    codes = (_BYTE_CODES_FOLDED if fold_case else _BYTE_CODES)[data]
    with np.errstate(over="ignore"):
        codes = mix(codes + _POSITION_CODES[place & 255] * (place >> 8).astype(np.uint64) + place.astype(np.uint64) * _STEP)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes, dtype=np.uint64)])
        return mix(sums[offsets[1:]] - sums[offsets[:-1]] + lengths.astype(np.uint64))


def gram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive values, by its first position."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(count, np.uint64)
    with np.errstate(over="ignore"):
        for k in range(size):
            out += hashes[k : k + count] * _POSITION_CODES[k]
        return mix(out)


def gram_starts(rows: np.ndarray, size: int) -> np.ndarray:
    """Positions at which a run of ``size`` words lies within one text."""
    total = int(rows[-1])
    if total < size:
        return np.zeros(0, np.int64)
    inside = np.ones(total, bool)
    for row_end in (rows[1:],):
        for k in range(1, size):
            at = row_end - k
            inside[at[at >= 0]] = False
    return np.flatnonzero(inside)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of the ranges, one after the other."""
    total = int(lengths.sum())
    if not total:
        return np.zeros(0, np.int64)
    before = np.cumsum(lengths) - lengths
    return np.arange(total) - np.repeat(before - starts, lengths)
