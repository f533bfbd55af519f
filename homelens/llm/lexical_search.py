"""Ranked lexical search of query items over a corpus, by document FP-trees.

Only words that occur in an item matter, so every document becomes a short vector of such
terms with their counts, most frequent term first. Documents that begin with the same terms
share a path of a tree: sorted vectors lie in tree order, and a node is a run of documents.
A node knows, per term, the largest count below it, and the smallest length measure below
it; a score rises with the count and falls with the length, so both together bound the score
of every document below. Each item walks the tree depth first, best child first, and skips
nodes whose bound does not reach the scores it has already found.

Tasks build one tree after another from the documents they read and keep the best documents
of each item throughout; the best of all tasks are ranked at the end. Items are searched in
blocks of limited vocabulary, so neither trees nor what tasks receive grow with their number.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce
from heapq import heappush, heappushpop
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from homelens.llm.words import split_words, text_slices
from homelens.session import scratch_path

#: Documents in one tree, and in a leaf.
TREE_ROWS = 1024
LEAF_ROWS = 32
#: Words of items (with repeats) in one block.
BLOCK_WORDS = 1 << 13

# Every byte that is no ASCII letter or digit becomes a space, A-Z become a-z; letters beyond ASCII stay.
_FOLD = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 or 48 <= b <= 57 else 32 for b in range(256)
)


class Item(NamedTuple):
    """A query item: its row number, and its distinct terms with their repeats."""

    row: int
    terms: np.ndarray
    repeats: np.ndarray


def fold(texts: pa.Array) -> pa.Array:
    """Texts with everything but terms turned to spaces and A-Z lowered; null becomes empty."""
    binary = pc.fill_null(texts, "").cast(pa.large_binary())
    data = (binary.buffers()[2] or pa.py_buffer(b"")).to_pybytes().translate(_FOLD)
    return pa.Array.from_buffers(pa.large_string(), len(binary), [None, binary.buffers()[1], pa.py_buffer(data)], offset=binary.offset)


def contribution(weights: np.ndarray, counts: np.ndarray, measures: np.ndarray) -> np.ndarray:
    """What a term adds to a score: more for higher counts, less for higher length measures."""
    return weights * ((1_000_000_000 * counts) // (1000 * counts + 12 * measures))


def term_weight(with_term: int, documents: int) -> int:
    """Weight of a term that ``with_term`` of ``documents`` hold."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * with_term + 1)))


class Tree:
    """Documents in the order of their frequency-ordered term vectors, with nodes as runs of them.

    ``rows``, ``terms`` and ``counts`` are the entries of all vectors: document, term (0 is
    the most frequent) and occurrences.
    """

    def __init__(self, rows: np.ndarray, terms: np.ndarray, counts: np.ndarray, measures: np.ndarray, weights: np.ndarray):
        size = len(measures)
        order = np.lexsort((terms, rows))
        rows, terms, counts = rows[order], terms[order], counts[order]
        ends = np.searchsorted(rows, np.arange(size + 1))
        coded = (terms + 1).astype(">u4").tobytes()
        paths = [coded[4 * a : 4 * b] for a, b in zip(ends[:-1], ends[1:])]
        self.order = np.array(sorted(range(size), key=paths.__getitem__), np.int64)
        self.paths = [paths[i] for i in self.order]
        place = np.empty(size, np.int64)
        place[self.order] = np.arange(size)
        measures = measures[self.order]
        found = np.zeros((len(weights), size), np.int64)
        found[terms, place[rows]] = counts
        # Scores of single terms, one line per term, documents in tree order.
        self.scores = np.zeros_like(found)
        self.scores[terms, place[rows]] = contribution(weights[terms], counts, measures[place[rows]])
        self.runs: list[tuple[int, int]] = []
        self.children: list[list[int]] = []
        self._grow(size)
        most = np.empty((len(self.runs), len(weights)), np.int64)
        shortest = np.empty(len(self.runs), np.int64)
        for node in reversed(range(len(self.runs))):  # children come after their parents
            start, stop = self.runs[node]
            below = self.children[node]
            most[node] = most[below].max(axis=0) if below else found[:, start:stop].max(axis=1)
            shortest[node] = measures[start:stop].min()
        self.bounds = contribution(weights, most, shortest[:, None]).T.copy()

    def _grow(self, size: int) -> None:
        """Split runs of documents by their next term; small neighbouring branches share a leaf."""
        waiting = [(0, size, 0, -1)]
        while waiting:
            start, stop, depth, parent = waiting.pop()
            node = len(self.runs)
            self.runs.append((start, stop))
            self.children.append([])
            if parent >= 0:
                self.children[parent].append(node)
            if stop - start <= LEAF_ROWS or self.paths[start] == self.paths[stop - 1]:
                continue
            first, last = self.paths[start], self.paths[stop - 1]
            while first[4 * depth : 4 * depth + 4] == last[4 * depth : 4 * depth + 4]:
                depth += 1
            at = start
            for _, branch in groupby(range(start, stop), lambda i: self.paths[i][4 * depth : 4 * depth + 4]):
                begin, *rest = branch
                end = rest[-1] + 1 if rest else begin + 1
                if at < begin and end - at > LEAF_ROWS:
                    waiting.append((at, begin, depth, node))
                    at = begin
                if end - at > LEAF_ROWS:
                    waiting.append((at, end, depth + 1, node))
                    at = end
            if at < stop:
                waiting.append((at, stop, depth, node))

    def search(self, item: Item, names: list, best: list, most: int) -> None:
        """Add the item's best documents to the heap ``best`` of at most ``most`` (score, name)."""
        bounds = item.repeats @ self.bounds[item.terms]
        stack = [0]
        while stack:
            node = stack.pop()
            least = best[0][0] if len(best) == most else 1
            if bounds[node] < least:
                continue
            if self.children[node]:
                stack += sorted(self.children[node], key=bounds.__getitem__)
                continue
            start, stop = self.runs[node]
            scores = item.repeats @ self.scores[item.terms, start:stop]
            for k in np.flatnonzero(scores >= least).tolist():
                entry = (int(scores[k]), names[self.order[start + k]])
                if len(best) < most:
                    heappush(best, entry)
                elif entry > best[0]:
                    heappushpop(best, entry)


def item_blocks(items: DataFrame, text_column: str, block_words: int) -> Iterator[tuple[list[str], list[Item]]]:
    """Items in blocks of about ``block_words`` words: their vocabulary and their terms in it."""
    vocabulary: dict[str, int] = {}
    block: list[Item] = []
    read = 0
    for row in items.select("item_row", text_column).toLocalIterator():
        terms = Counter(bytes((row[1] or "").encode().translate(_FOLD)).decode().split(" "))
        terms.pop("", None)
        if block and read + terms.total() > block_words:
            yield list(vocabulary), block
            vocabulary, block, read = {}, [], 0
        read += terms.total()
        ids = [vocabulary.setdefault(t, len(vocabulary)) for t in terms]
        block.append(Item(row[0], np.array(ids, np.int64), np.array(list(terms.values()), np.int64)))
    if block:
        yield list(vocabulary), block


def term_vectors(documents: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Per document: the number of all its terms, and those in the vocabulary with their counts."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pa.array(vocabulary, pa.large_string())
        for part in text_slices(batches):
            words = split_words(fold(part["text"]))
            place = pc.fill_null(pc.index_in(words.vocabulary, known), -1).to_numpy().astype(np.int64)[words.ids]
            row = np.repeat(np.arange(part.num_rows), np.diff(words.rows))[place >= 0]
            cells, counts = np.unique(row * len(vocabulary) + place[place >= 0], return_counts=True)
            ends = pa.array(np.searchsorted(cells, np.arange(part.num_rows + 1) * len(vocabulary)).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [
                    part["name"],
                    pa.array(np.diff(words.rows)),
                    pa.ListArray.from_arrays(ends, pa.array((cells % len(vocabulary)).astype(np.int32))),
                    pa.ListArray.from_arrays(ends, pa.array(counts)),
                ],
                names=["name", "n_terms", "terms", "counts"],
            )

    kind = documents.schema["name"].dataType.simpleString()
    return documents.mapInArrow(count, f"name {kind}, n_terms long, terms array<int>, counts array<long>")


def document_frequencies(vectors: DataFrame, size: int) -> np.ndarray:
    """Number of documents that hold each of ``size`` vocabulary terms."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(batch["terms"].flatten().to_numpy(), minlength=size)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"term": held, "n": total[held]})

    found = vectors.select("terms").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(size, np.int64)
    out[found["term"].to_numpy(np.int64)] = found["n"].to_numpy(np.int64)
    return out


def _search_block(documents: DataFrame, vocabulary: list[str], items: list[Item], most: int) -> DataFrame:
    """The best documents that each task finds for each item: (item_row, name, score)."""
    spark = documents.sparkSession
    path = scratch_path(spark, "term-vectors")
    planned = term_vectors(documents, vocabulary)
    planned.write.parquet(path)
    vectors = spark.read.schema(planned.schema).parquet(path)
    n_documents, n_terms = vectors.agg(F.count(F.when(F.col("n_terms") > 0, 1)), F.sum("n_terms")).first()
    held = document_frequencies(vectors, len(vocabulary))
    by_frequency = np.argsort(-held, kind="stable")
    rank = np.empty(len(vocabulary), np.int64)
    rank[by_frequency] = np.arange(len(vocabulary))
    weights = np.array([term_weight(int(n), n_documents) for n in held[by_frequency]], np.int64)
    ranked = [Item(i.row, rank[i.terms], i.repeats) for i in items]

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list] = [[] for _ in ranked]
        for batch in batches:
            for at in range(0, batch.num_rows, TREE_ROWS):
                part = batch.slice(at, TREE_ROWS)
                lengths = pc.list_value_length(part["terms"]).to_numpy()
                measures = 75 + (25 * part["n_terms"].to_numpy() * n_documents) // max(n_terms, 1)
                tree = Tree(
                    np.repeat(np.arange(part.num_rows), lengths),
                    rank[part["terms"].flatten().to_numpy()],
                    part["counts"].flatten().to_numpy(),
                    measures,
                    weights,
                )
                # Of equal scores the smaller name ranks first, and a null name last.
                names = [(n is not None, -n if n is not None else 0) for n in part["name"].to_pylist()]
                for item, found in zip(ranked, best):
                    if len(item.terms):
                        tree.search(item, names, found, most)
        rows = [(item.row, -name if given else None, score) for item, found in zip(ranked, best) for score, (given, name) in found]
        columns = list(zip(*rows)) or [(), (), ()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, pa.int64()) for c in columns], names=["item_row", "name", "score"]
        )

    return vectors.filter(F.size("terms") > 0).mapInArrow(search, "item_row long, name long, score long")


def search_documents(
    documents: DataFrame,
    items: DataFrame,
    most: int = 20,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """The ``most`` best documents of each item: (item, ``rank`` from 1, document, ``score``).

    Terms are runs of ASCII letters, digits and all characters beyond ASCII, in whole texts
    of any length; only A-Z are lowered. Only scores above 0 count, so an item without terms,
    or with terms that no document holds, has no rows. Documents of equal score rank by id,
    null ids last; ids are whole numbers, and rows of equal ids are documents of their own.
    Items with equal or null ids are searched each on its own. Null texts have no terms;
    other columns are ignored. Empty tables give no rows.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col(id_column).cast("long").alias("name"), F.col(text_column).alias("text"))
    kind = items.schema[item_column].dataType.simpleString()
    named = items.select(F.col(item_column).alias("item"), F.col(text_column).alias("text")).orderBy("item", "text")
    path = scratch_path(spark, "items")
    named.withColumn("item_row", F.monotonically_increasing_id()).write.parquet(path)
    numbered = spark.read.schema(f"item {kind}, text string, item_row long").parquet(path)
    found = [_search_block(rows, vocabulary, block, most) for vocabulary, block in item_blocks(numbered, "text", block_words) if vocabulary]
    if not found:
        return numbered.limit(0).selectExpr(
            f"item AS `{item_column}`", "0 AS rank", f"item_row AS `{id_column}`", "item_row AS score"
        )
    best_first = Window.partitionBy("item_row").orderBy(F.desc("score"), F.asc_nulls_last("name"))
    ranked = reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(best_first)).filter(F.col("rank") <= most)
    return ranked.join(numbered.select("item", "item_row"), "item_row").select(
        F.col("item").alias(item_column), "rank", F.col("name").alias(id_column), "score"
    )
