"""Scoring documents by masked pseudo-likelihood.

Each word of a document is predicted from the words on both sides of it; the logarithms of
these conditional probabilities sum to the document's score. A word's probability is that of
its class, given by a small network, times the word's share of its class. The most frequent
words are classes of their own; all others share hashed classes. Class probabilities have two
levels (a group, then a class within it), so a class costs the square root of their number.

The shares are exact: a table counts every word of the corpus, grows with it, and is joined
to the words of each document. A shared word holds less than 1 in ``FREQUENT`` of all
positions, so no key of that join is large.

Every task trains on its own documents from one starting point, predicting each position of
every document once; the mean of the networks, weighted by positions seen, scores
the corpus. The network's size is fixed, whatever the size of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homelens.llm.words import hash_strings, mix, split_words, text_slices
from homelens.session import scratch_path

GROUPS = 32
FREQUENT = 768
WINDOW = 3
WIDTH = 16
HIDDEN = 32
CLASSES = GROUPS * GROUPS
SHAPES = {
    "left": (CLASSES + 1, WIDTH), "right": (CLASSES + 1, WIDTH), "mixing": (2 * WIDTH, HIDDEN), "shift": (HIDDEN,),
    "group": (HIDDEN, GROUPS), "group_bias": (GROUPS,), "member": (HIDDEN, GROUPS), "member_bias": (GROUPS, GROUPS),
}

Network = dict[str, np.ndarray]


def starting_point(seed: int = 5) -> Network:
    random = np.random.default_rng(seed)
    return {name: random.normal(0, 0.1, shape).astype(np.float32) for name, shape in SHAPES.items()}


def flatten(network: Network) -> np.ndarray:
    return np.concatenate([network[name].ravel() for name in SHAPES])


def unflatten(values: np.ndarray) -> Network:
    out, at = {}, 0
    for name, shape in SHAPES.items():
        size = int(np.prod(shape))
        out[name] = values[at : at + size].astype(np.float32).reshape(shape)
        at += size
    return out


def shared_classes(hashes: np.ndarray) -> np.ndarray:
    """The class that each word belongs to unless it is a frequent one."""
    return FREQUENT + (mix(hashes) % np.uint64(CLASSES - FREQUENT)).astype(np.int64)


def word_classes(texts: pa.Array, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Class and hash of each word (A-Z lowered) and the offsets of each text; ``frequent`` is sorted."""
    words = split_words(texts)
    hashes = hash_strings(words.vocabulary, fold_case=True)
    classes = shared_classes(hashes)
    if len(frequent):
        place = np.minimum(np.searchsorted(frequent, hashes), len(frequent) - 1)
        classes = np.where(frequent[place] == hashes, place, classes)
    return classes[words.ids], hashes[words.ids], words.rows


def surroundings(classes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Padded classes, and the place of each word in them; texts never see each other."""
    texts = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
    places = np.arange(len(classes)) + WINDOW * (texts + 1)
    padded = np.full(len(classes) + WINDOW * len(rows), CLASSES, np.int64)
    padded[places] = classes
    return padded, places


def _softmax(logits: np.ndarray) -> np.ndarray:
    logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return logits / logits.sum(axis=1, keepdims=True)


def predict(network: Network, padded: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, ...]:
    """Inputs, hidden layer and both levels of probabilities for the words at ``places``."""
    left = sum(network["left"][padded[places - k]] for k in range(1, WINDOW + 1)) / WINDOW
    right = sum(network["right"][padded[places + k]] for k in range(1, WINDOW + 1)) / WINDOW
    inputs = np.concatenate([left, right], axis=1)
    hidden = np.tanh(inputs @ network["mixing"] + network["shift"])
    groups = _softmax(hidden @ network["group"] + network["group_bias"])
    members = _softmax(hidden @ network["member"] + network["member_bias"][padded[places] // GROUPS])
    return inputs, hidden, groups, members


def log_probabilities(network: Network, padded: np.ndarray, places: np.ndarray, block: int = 1 << 15) -> np.ndarray:
    """Log-probability of each word at ``places`` given both sides."""
    out = np.empty(len(places))
    for at in range(0, len(places), block):
        here = places[at : at + block]
        _, _, groups, members = predict(network, padded, here)
        row, target = np.arange(len(here)), padded[here]
        out[at : at + block] = np.log(groups[row, target // GROUPS] + 1e-12) + np.log(members[row, target % GROUPS] + 1e-12)
    return out


def _sum_rows(ids: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Sums of the rows of ``values`` by id."""
    width = values.shape[1]
    cells = (ids[:, None] * width + np.arange(width)).ravel()
    return np.bincount(cells, values.ravel(), size * width).reshape(size, width).astype(np.float32)


def train_step(network: Network, seen: Network, padded: np.ndarray, places: np.ndarray, rate: float) -> None:
    """One gradient step (Adagrad) on the words at ``places``."""
    inputs, hidden, groups, members = predict(network, padded, places)
    row, target = np.arange(len(places)), padded[places]
    groups[row, target // GROUPS] -= 1
    members[row, target % GROUPS] -= 1
    groups /= len(places)
    members /= len(places)
    pulled = (groups @ network["group"].T + members @ network["member"].T) * (1 - hidden**2)
    back = pulled @ network["mixing"].T / WINDOW
    steps = np.repeat(np.arange(1, WINDOW + 1), len(places))
    around = np.tile(places, WINDOW)
    slopes = {
        "left": _sum_rows(padded[around - steps], np.tile(back[:, :WIDTH], (WINDOW, 1)), CLASSES + 1),
        "right": _sum_rows(padded[around + steps], np.tile(back[:, WIDTH:], (WINDOW, 1)), CLASSES + 1),
        "member_bias": _sum_rows(target // GROUPS, members, GROUPS),
        "mixing": inputs.T @ pulled, "shift": pulled.sum(axis=0),
        "group": hidden.T @ groups, "group_bias": groups.sum(axis=0), "member": hidden.T @ members,
    }
    for name, slope in slopes.items():
        seen[name] += slope**2
        network[name] -= rate * slope / np.sqrt(seen[name] + 1e-8)


def count_words(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """Every word of the corpus (its hash), the class it may share, and how often it occurs.

    The table is written once below the checkpoint root and read back.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, text_column, 16 << 20):
            words = split_words(part.column(text_column))
            hashes = hash_strings(words.vocabulary, fold_case=True)
            times = np.bincount(words.ids, minlength=len(hashes))
            yield pa.RecordBatch.from_pydict({"word": hashes.view(np.int64), "class": shared_classes(hashes), "times": times})

    counts = (
        documents.select(text_column)
        .mapInArrow(count, "word long, class long, times long")
        .groupBy("word")
        .agg(F.max("class").alias("class"), F.sum("times").alias("times"))
    )
    path = scratch_path(documents.sparkSession, "word-counts")
    counts.write.parquet(path)
    return documents.sparkSession.read.schema(counts.schema).parquet(path)


def frequent_words(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the most frequent words, and the number of positions of each class."""
    top = counts.orderBy(F.desc("times"), "word").limit(FREQUENT).toPandas()
    sums = counts.groupBy("class").agg(F.sum("times").alias("times")).toPandas()
    shared = np.zeros(CLASSES, np.int64)
    shared[sums["class"].to_numpy(np.int64)] = sums["times"].to_numpy(np.int64)
    np.subtract.at(shared, top["class"].to_numpy(np.int64), top["times"].to_numpy(np.int64))
    return np.sort(top["word"].to_numpy(np.int64).view(np.uint64)), shared


def train(documents: DataFrame, frequent: np.ndarray, text_column: str = "text", rate: float = 0.05) -> Network:
    """Train on every position of every document and average the tasks' networks."""

    def fit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        random = np.random.default_rng(17)
        network = starting_point()
        seen = {name: np.zeros(shape, np.float32) for name, shape in SHAPES.items()}
        positions = 0
        for part in text_slices(batches, text_column):
            classes, _, rows = word_classes(part.column(text_column), frequent)
            padded, places = surroundings(classes, rows)
            places = random.permutation(places)
            for at in range(0, len(places), 2048):
                train_step(network, seen, padded, places[at : at + 2048], rate)
            positions += len(places)
        if positions:
            values = flatten(network).astype(np.float64) * positions
            yield pa.RecordBatch.from_pydict({"at": np.arange(len(values)), "value": values, "weight": np.full(len(values), float(positions))})

    sums = (
        documents.select(text_column)
        .mapInArrow(fit, "at long, value double, weight double")
        .groupBy("at")
        .agg((F.sum("value") / F.sum("weight")).alias("value"))
        .toPandas()
        .sort_values("at")
    )
    return unflatten(sums["value"].to_numpy()) if len(sums) else starting_point()


def distinct_pairs(texts: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text with each of its distinct words, and how often the word occurs in it."""
    order = np.lexsort((words, texts))
    texts, words = texts[order], words[order]
    new = np.ones(len(texts), bool)
    new[1:] = (texts[1:] != texts[:-1]) | (words[1:] != words[:-1])
    starts = np.flatnonzero(new)
    return texts[starts], words[starts], np.diff(np.append(starts, len(texts)))


def score_documents(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Train on the corpus and score every document by how well its words follow from each other.

    Returns the id, ``n_words``, ``log_likelihood`` (sum over all words) and
    ``mean_log_likelihood`` (null for texts without words, null texts included, whose sum is
    0). Rows with equal or null ids are scored one by one. An empty table gives no rows.
    """
    counts = count_words(documents, text_column)
    frequent, shared = frequent_words(counts)
    context = documents.sparkSession.sparkContext
    model = context.broadcast((frequent, shared, train(documents, frequent, text_column)))

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each text and one for each shared word in it, tied by ``row``."""
        frequent, shared, network = model.value
        class_size = np.log(np.maximum(shared, 1))
        first = TaskContext.get().partitionId() << 40
        for part in text_slices(batches, text_column):
            classes, hashes, rows = word_classes(part.column(text_column), frequent)
            values = log_probabilities(network, *surroundings(classes, rows)) - np.where(classes >= FREQUENT, class_size[classes], 0)
            sums = np.concatenate([[0], np.cumsum(values)])
            length, total = np.diff(rows), sums[rows[1:]] - sums[rows[:-1]]
            keys = first + np.arange(part.num_rows)
            first += part.num_rows
            # The text's own row counts no word; its made-up word only spreads these rows evenly.
            spread = mix(keys.view(np.uint64)).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys), part.column(id_column), pa.array(length), pa.array(total), pa.array(spread), pa.array(np.zeros_like(keys))],
                names=names,
            )
            at = np.flatnonzero(classes >= FREQUENT)
            texts, words, times = distinct_pairs(np.repeat(np.arange(part.num_rows), length)[at], hashes[at])
            no_id, zeros = pa.nulls(len(texts), part.column(id_column).type), np.zeros(len(texts))
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[texts]), no_id, pa.array(zeros.astype(np.int64)), pa.array(zeros), pa.array(words.view(np.int64)), pa.array(times)],
                names=names,
            )

    kind = documents.schema[id_column].dataType.simpleString()
    names = ["row", "id", "n_words", "value", "word", "times"]
    parts = documents.select(id_column, text_column).mapInArrow(score, f"row long, id {kind}, n_words long, value double, word long, times long")
    # A word that occurs once adds log(1) = 0.
    repeated = counts.filter("times > 1").select("word", F.log("times").alias("log_count"))
    return (
        parts.join(repeated, "word", "left")
        .groupBy("row")
        .agg(
            F.first("id", ignorenulls=True).alias(id_column),
            F.sum("n_words").alias("n_words"),
            F.sum(F.col("value") + F.col("times") * F.coalesce("log_count", F.lit(0.0))).alias("log_likelihood"),
        )
        .select(
            id_column, "n_words", "log_likelihood",
            F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words")).alias("mean_log_likelihood"),
        )
    )
