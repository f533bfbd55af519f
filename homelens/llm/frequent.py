"""The most frequent word runs of a corpus, as a table of fixed size.

Operators that deal documents out by word runs use it to keep very common runs (legal
lines, menus, passages copied everywhere) from gathering a large part of the corpus in one
place. Counts cover all documents: every task reports runs that hold more than its share
of the table, so a run frequent in the whole corpus is reported by at least one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homelens.llm.words import gram_hashes, gram_starts, hash_strings, split_words, text_slices

TABLE_SIZE = 1 << 17


def frequent_runs(
    documents: DataFrame, words: int, fold_case: bool = False, text_column: str = "text", size: int = TABLE_SIZE
) -> np.ndarray:
    """Sorted hashes of at most ``size`` runs of ``words`` words, the most frequent of the corpus."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs, times, read = np.zeros(0, np.uint64), np.zeros(0, np.int64), 0
        for part in text_slices(batches, text_column):
            found = split_words(part.column(text_column))
            hashes = hash_strings(found.vocabulary, fold_case)[found.ids]
            starts = gram_starts(found.rows, words)
            new, new_times = np.unique(gram_hashes(hashes, words)[starts] if len(starts) else runs[:0], return_counts=True)
            read += len(starts)
            repeated = new_times > 1  # a slice forgets what it saw once
            runs, where = np.unique(np.concatenate([runs, new[repeated]]), return_inverse=True)
            times = np.bincount(where, np.concatenate([times, new_times[repeated]]), len(runs)).astype(np.int64)
            if len(runs) > size:
                enough = times > np.partition(times, -size)[-size]
                runs, times = runs[enough], times[enough]
        keep = times * size >= read
        yield pa.RecordBatch.from_pydict({"run": runs[keep].view(np.int64), "times": times[keep]})

    top = (
        documents.select(text_column)
        .mapInArrow(count, "run long, times long")
        .groupBy("run")
        .agg(F.sum("times").alias("times"))
        .orderBy(F.desc("times"), "run")
        .limit(size)
        .select("run")
        .toPandas()
    )
    return np.sort(top["run"].to_numpy(np.int64).view(np.uint64))


def is_member(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Whether each value is in the sorted table."""
    if not len(table):
        return np.zeros(len(values), bool)
    return table[np.minimum(np.searchsorted(table, values), len(table) - 1)] == values
