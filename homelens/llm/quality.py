"""Document quality by a factorisation machine.

The model sees hashed words, structure statistics of the text and its declared length,
and learns low-rank interactions between all pairs of them. With the sum-of-squares
identity a document is scored in time linear in its words:

    score = w0 + sum w_i x_i + 1/2 * sum_f ((sum v_if x_i)^2 - sum v_if^2 x_i^2)

The model is fitted on a bounded, documented number of labelled rows in one task;
scoring covers whole texts in every task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homelens.llm.words import hash_strings, split_words, text_slices

BUCKETS = 1 << 13
FACTORS = 4
TRAINING_ROWS = 6000
STATISTICS = (
    "log_words", "log_bytes", "word_length", "distinct_words", "repeated_neighbours", "upper", "digits",
    "marks", "other_bytes", "lines_per_word", "top_word", "declared_length",
)

_UPPER, _DIGIT, _MARK = (np.zeros(256, bool) for _ in range(3))
_UPPER[65:91] = True
_DIGIT[48:58] = True
_MARK[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = True


class Features(NamedTuple):
    """Sparse word features of several texts (row offsets, bucket, value) and dense statistics."""

    rows: np.ndarray
    buckets: np.ndarray
    values: np.ndarray
    dense: np.ndarray


class Model(NamedTuple):
    bias: np.ndarray  # (1,)
    linear: np.ndarray  # one weight per word bucket and statistic
    factors: np.ndarray  # the same, by latent dimension
    centre: np.ndarray
    scale: np.ndarray

    def pack(self) -> list[bytes]:
        return [np.asarray(x, np.float64).tobytes() for x in self]

    @staticmethod
    def unpack(parts: list[bytes]) -> Model:
        arrays = [np.frombuffer(bytes(x), np.float64) for x in parts]
        arrays[2] = arrays[2].reshape(-1, FACTORS)
        return Model(*arrays)


def features(texts: pa.Array, declared: pa.Array | None = None) -> Features:
    """Features of each text; a null text is empty, a null declared length is the true one."""
    texts = pc.fill_null(texts, "")
    words = split_words(texts)
    count = len(texts)
    n_words = np.diff(words.rows)
    buckets = (hash_strings(words.vocabulary, fold_case=True) % np.uint64(BUCKETS)).astype(np.int64)[words.ids]
    row = np.repeat(np.arange(count), n_words)
    keys, times = np.unique(row * BUCKETS + buckets, return_counts=True)
    of_row, bucket = keys // BUCKETS, keys % BUCKETS
    values = np.sqrt(times)
    norm = np.sqrt(np.bincount(of_row, times, count))
    offsets = np.searchsorted(of_row, np.arange(count + 1))

    binary = texts.cast(pa.large_binary())
    ends = np.frombuffer(binary.buffers()[1], np.int64)[binary.offset : binary.offset + count + 1]
    data = np.frombuffer(binary.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
    ends = ends - ends[0]

    def share(flags: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(flags)])
        return (total[ends[1:]] - total[ends[:-1]]) / np.maximum(np.diff(ends), 1)

    same = np.zeros(len(words.ids), bool)
    same[1:] = words.ids[1:] == words.ids[:-1]
    per_word = np.maximum(n_words, 1)
    n_bytes = np.diff(ends)
    length = pc.utf8_length(texts).to_numpy().astype(np.float64)
    stated = length if declared is None else np.where(np.isfinite(d := declared.cast(pa.float64()).to_numpy(zero_copy_only=False)), d, length)
    dense = np.stack(
        [
            np.log1p(n_words), np.log1p(n_bytes), n_bytes / per_word, np.diff(offsets) / per_word,
            np.bincount(row, same, count) / per_word, share(_UPPER[data]), share(_DIGIT[data]), share(_MARK[data]),
            share(data >= 128), share(data == 10) * n_bytes / per_word,
            np.maximum.reduceat(np.append(times, 0), np.minimum(offsets[:-1], len(times))) / per_word * (n_words > 0),
            np.log1p(np.abs(stated - length)),
        ],
        axis=1,
    )
    return Features(offsets, bucket, values / np.maximum(norm, 1)[of_row], dense)


def _sums(model: Model, x: Features) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Linear part, factor sums and factor sums of squares of each row."""
    dense = np.clip((x.dense - model.centre) / model.scale, -5, 5)
    count = len(dense)
    row = np.repeat(np.arange(count), np.diff(x.rows))
    linear = np.bincount(row, model.linear[x.buckets] * x.values, count) + dense @ model.linear[BUCKETS:]
    first = np.empty((count, FACTORS))
    second = np.empty((count, FACTORS))
    for f in range(FACTORS):
        part = model.factors[x.buckets, f] * x.values
        first[:, f] = np.bincount(row, part, count)
        second[:, f] = np.bincount(row, part * part, count)
    own = model.factors[BUCKETS:]
    return linear, first + dense @ own, second + dense**2 @ own**2


def score(model: Model, x: Features) -> np.ndarray:
    """Probability of good quality of each row."""
    linear, first, second = _sums(model, x)
    z = model.bias[0] + linear + 0.5 * (first**2 - second).sum(axis=1)
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def fit(x: Features, labels: np.ndarray, epochs: int = 12, batch: int = 64, rate: float = 0.02, decay: float = 1e-4) -> Model:
    """Fit by seeded mini-batch gradient steps with per-weight step sizes (Adagrad)."""
    random = np.random.default_rng(11)
    size = BUCKETS + len(STATISTICS)
    model = Model(
        np.array([np.log((labels.mean() + 0.01) / (1.01 - labels.mean()))]),
        np.zeros(size),
        random.normal(0, 0.01, (size, FACTORS)),
        x.dense.mean(axis=0),
        x.dense.std(axis=0) + 1e-6,
    )
    dense = np.clip((x.dense - model.centre) / model.scale, -5, 5)
    seen_linear, seen_factors, seen_bias = np.full(size, 1e-4), np.full((size, FACTORS), 1e-4), 1e-4
    for _ in range(epochs):
        order = random.permutation(len(labels))
        for at in range(0, len(order), batch):
            chosen = order[at : at + batch]
            lengths = x.rows[chosen + 1] - x.rows[chosen]
            place = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths - x.rows[chosen], lengths)
            part = Features(np.concatenate([[0], np.cumsum(lengths)]), x.buckets[place], x.values[place], x.dense[chosen])
            linear, first, second = _sums(model, part)
            z = model.bias[0] + linear + 0.5 * (first**2 - second).sum(axis=1)
            error = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - labels[chosen]) / len(chosen)
            row = np.repeat(np.arange(len(chosen)), lengths)
            index, inverse = np.unique(part.buckets, return_inverse=True)
            index = np.concatenate([index, np.arange(BUCKETS, size)])
            weight = error[row] * part.values
            own = dense[chosen]
            slope = np.concatenate([np.bincount(inverse, weight, len(index) - own.shape[1]), error @ own])
            slope += decay * model.linear[index]
            square = np.concatenate([np.bincount(inverse, weight * part.values, len(index) - own.shape[1]), error @ own**2])
            slopes = np.empty((len(index), FACTORS))
            for f in range(FACTORS):
                pulled = np.bincount(inverse, weight * first[row, f], len(index) - own.shape[1])
                slopes[:, f] = np.concatenate([pulled, (error * first[:, f]) @ own])
            slopes += (decay - square[:, None]) * model.factors[index]
            seen_linear[index] += slope**2
            seen_factors[index] += slopes**2
            seen_bias += error.sum() ** 2
            model.linear[index] -= rate * slope / np.sqrt(seen_linear[index])
            model.factors[index] -= rate * slopes / np.sqrt(seen_factors[index])
            model.bias[0] -= rate * error.sum() / np.sqrt(seen_bias)
    return model


def _declared(batch: pa.RecordBatch) -> pa.Array | None:
    return batch.column("declared") if "declared" in batch.schema.names else None


def _rows(documents: DataFrame, text_column: str, length_column: str | None) -> list:
    declared = F.col(length_column).cast("double") if length_column else F.lit(None).cast("double")
    return [F.col(text_column).alias("text"), declared.alias("declared")]


def training_sample(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", max_rows: int = TRAINING_ROWS) -> DataFrame:
    """Documents with their labels, for the at most ``max_rows`` labels with the smallest id hashes.

    The labels are chosen before any text is read, so the sample is small enough to send to
    every task that scans the documents.
    """
    chosen = labels.orderBy(F.xxhash64(id_column), id_column).limit(max_rows)
    return documents.join(F.broadcast(chosen), id_column)


def train(
    labelled: DataFrame, text_column: str = "text", label_column: str = "quality", length_column: str | None = None
) -> Model:
    """Fit in one task on labelled rows, of which there should be a bounded number.

    Rows with a null label are left out. Without rows the model scores all texts 0.5.
    """
    sample = labelled.filter(F.col(label_column).isNotNull()).select(
        *_rows(labelled, text_column, length_column), F.col(label_column).cast("double").alias("label")
    )

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, labels = [], []
        for part in text_slices(batches):
            parts.append(features(part.column("text"), _declared(part)))
            labels.append(part.column("label").to_numpy())
        if not parts:
            return
        starts = np.cumsum([0, *(p.rows[-1] for p in parts)])
        rows = np.concatenate([*(p.rows[:-1] + s for p, s in zip(parts, starts, strict=False)), starts[-1:]])
        joined = Features(rows, *(np.concatenate([p[k] for p in parts]) for k in (1, 2, 3)))
        yield pa.RecordBatch.from_pydict({"part": [fit(joined, np.concatenate(labels)).pack()]})

    found = sample.repartition(1).mapInArrow(run, "part array<binary>").collect()
    if found:
        return Model.unpack(found[0]["part"])
    size = BUCKETS + len(STATISTICS)
    return Model(np.zeros(1), np.zeros(size), np.zeros((size, FACTORS)), np.zeros(len(STATISTICS)), np.ones(len(STATISTICS)))


def score_documents(
    documents: DataFrame, model: Model, text_column: str = "text", length_column: str | None = None, score_column: str = "score"
) -> DataFrame:
    """Every row with its quality score between 0 and 1 (higher is better) in ``score_column``.

    A null or empty text is scored like any other. A column already named ``score_column``
    is replaced. An empty table gives no rows.
    """
    parts = documents.sparkSession.sparkContext.broadcast(model.pack())

    @F.pandas_udf("double")
    def probability(texts: pd.Series, declared: pd.Series) -> pd.Series:
        fitted = Model.unpack(parts.value)
        batch = pa.RecordBatch.from_arrays(
            [pa.array(texts, pa.string()), pa.array(declared, pa.float64(), from_pandas=True)], names=["text", "declared"]
        )
        scores = [score(fitted, features(s.column("text"), s.column("declared"))) for s in text_slices([batch])]
        return pd.Series(np.concatenate(scores) if scores else np.zeros(0))

    return documents.withColumn(score_column, probability(*_rows(documents, text_column, length_column)))
