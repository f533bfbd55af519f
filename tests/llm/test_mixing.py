"""Mixing: targets against shares worked out by hand, copies against their laws."""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
import pytest

from homelens.llm import mixing

SCHEMA = "doc_id long, text string, source string, size string, target string"


def shares(sizes: dict, weights: list[float], budget: float, most: float) -> dict:
    """Targets by sharing the excess again until no source is above its limit."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target = dict.fromkeys(order, 0.0)
    left, open_sources = budget * sum(sizes.values()), [s for s in order if sizes[s]]
    while left > 1e-9 and open_sources:
        total = sum(weight[s] for s in open_sources)
        for s in open_sources:
            target[s] += left * weight[s] / total
        left = sum(max(0.0, target[s] - most * sizes[s]) for s in open_sources)
        for s in open_sources:
            target[s] = min(target[s], most * sizes[s])
        open_sources = [s for s in open_sources if target[s] < most * sizes[s]]
    return target


def made_up_documents() -> list[tuple]:
    random = np.random.default_rng(11)
    sources = ["b", "a", None, "é", "Z", "", "tiny"]
    rows = []
    for i in range(1500):
        source = "b" if i % 3 == 0 else sources[int(random.integers(6))]
        rows.append((i, "w " * int(random.pareto(1.5) * 20), source))
    return rows + [(1500, None, "b"), (1501, "", "tiny"), (None, "one two\x0bthree", "a"), (1502, "again", "a"), (1502, "again", "a")]


@pytest.mark.parametrize("bucket_rows", [mixing.BUCKET_ROWS, 8])
def test_sources_meet_their_targets_with_whole_copies(spark, bucket_rows):
    rows = made_up_documents()
    documents = spark.createDataFrame([(*r, "own", "own") for r in rows], SCHEMA).repartition(5)
    found = mixing.mix_documents(documents, bucket_rows=bucket_rows).collect()
    words = lambda text: len(re.findall("[^ \t-\r]+", text or ""))
    assert sorted((r.doc_id is None, r.doc_id or 0, r["size"]) for r in found) == sorted((i is None, i or 0, words(t)) for i, t, _ in rows)

    sizes, longest = defaultdict(int), defaultdict(int)
    for _, text, source in rows:
        sizes[source] += words(text)
        longest[source] = max(longest[source], words(text))
    targets = shares(sizes, [3, 1, 2], 1.5, 2)
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    source_of = {i: s for i, _, s in rows}
    taken = defaultdict(int)
    for r in found:
        source = source_of[r.doc_id]
        assert r.copies in (0, 1, 2) and r.taken == r.copies * r["size"]
        assert (r.source_size, r.target) == (sizes[source], pytest.approx(targets[source]))
        taken[source] += r.taken
    for source, target in targets.items():
        assert abs(taken[source] - target) <= longest[source] / 2 + 1e-6, source


def test_reruns_on_other_partitions_agree(spark):
    rows = [r for r in made_up_documents() if r[0] not in (None, 1502)]
    runs = []
    for parts in (2, 7):
        documents = spark.createDataFrame([(*r, "own", "own") for r in rows], SCHEMA).repartition(parts)
        runs.append(sorted(map(tuple, mixing.mix_documents(documents, bucket_rows=50).collect())))
    assert runs[0] == runs[1]


def test_every_document_is_copied_as_often_as_planned_on_average():
    random = np.random.default_rng(2)
    sizes, parts = np.array([50.0, 20, 20, 7, 3, 1]), np.full(6, 0.3)
    total = np.zeros(6)
    for _ in range(4000):
        rounded, held = mixing.settle(sizes, parts, random.random(6))
        assert (sizes @ rounded) == pytest.approx(sizes @ parts)
        assert all(p in (0, 1) for i, p in enumerate(rounded) if i != held)
        total += rounded
    np.testing.assert_allclose(total / 4000, 0.3, atol=0.04)


def test_empty_table(spark):
    assert mixing.mix_documents(spark.createDataFrame([], SCHEMA)).collect() == []
