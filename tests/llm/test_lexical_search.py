"""Ranked search against scores counted term by term, on texts made up for the test."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from homelens.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, score string, rank int"


def terms(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranking(documents: list[tuple], query: str | None, most: int) -> list[tuple]:
    """(rank, doc_id, score) of the best documents, scored one by one."""
    counts = [Counter(terms(text)) for _, text in documents]
    held = Counter(t for c in counts for t in c)
    n, total = sum(1 for c in counts if c), sum(c.total() for c in counts)
    found = []
    for (doc_id, _), c in zip(documents, counts):
        if not c:
            continue
        measure = 100 - 25 + (25 * c.total() * n) // total
        score = sum(
            math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * ((10**9 * c[t]) // (1000 * c[t] + 12 * measure))
            for t in terms(query)
            if t in c
        )
        if score > 0:
            found.append((-score, doc_id is None, doc_id))
    return [(i + 1, d, -s) for i, (s, _, d) in enumerate(sorted(found, key=lambda f: (f[0], f[1], f[2] or 0))[:most])]


def made_up_documents() -> list[tuple]:
    random = np.random.default_rng(7)
    vocabulary = [f"w{i}" for i in range(60)] + ["É", "naïve", "x_y", "UPPER", "_", "7"]
    chances = 1 / np.arange(1, len(vocabulary) + 1)
    make = lambda n: " ".join(random.choice(vocabulary, n, p=chances / chances.sum()))
    texts = [make(int(random.integers(1, 60))) for _ in range(400)]
    texts += [None, "", "?!", texts[0], texts[0], "w1 " * 5000 + "w59", "Upper\x00upper\x7fUPPER"]
    return [*enumerate(texts), (None, texts[3]), (5, texts[3])]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame([(i, t, "own", 1) for i, t in made_up_documents()], SCHEMA).repartition(3).cache()


@pytest.mark.parametrize("block_words", [lexical_search.BLOCK_WORDS, 5])
def test_ranking_equals_scores_counted_one_by_one(spark, documents, block_words, monkeypatch):
    monkeypatch.setattr(lexical_search, "LEAF_ROWS", 4)
    monkeypatch.setattr(lexical_search, "TREE_ROWS", 90)
    queries = {0: "w1 w2 w50 w59", 1: "É naïve w3 w3 w3", 2: "upper? UPPER w40", 3: "absent", 4: None, 5: "", 6: "x_y w0 7", 7: "w0"}
    items = spark.createDataFrame([(i, t, "own") for i, t in queries.items()], "item_id int, text string, doc_id string")
    found = lexical_search.search_documents(documents, items, most=9, block_words=block_words)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    rows = found.collect()
    for item, query in queries.items():
        got = sorted(tuple(r)[1:] for r in rows if r.item_id == item)
        assert got == ranking(made_up_documents(), query, 9), query


def test_bound_of_every_node_reaches_its_best_document():
    random = np.random.default_rng(3)
    rows = np.repeat(np.arange(300), 8)
    terms_of = np.concatenate([random.choice(50, 8, replace=False) for _ in range(300)])
    tree = lexical_search.Tree(
        rows, terms_of, random.integers(1, 9, len(rows)), random.integers(75, 500, 300), random.integers(0, 5000, 50)
    )
    assert len(tree.runs) > 5
    leaves = [run for run, below in zip(tree.runs, tree.children) if not below]
    assert sorted(i for start, stop in leaves for i in range(start, stop)) == list(range(300))
    for node, (start, stop) in enumerate(tree.runs):
        assert (tree.bounds[:, node] >= tree.scores[:, start:stop].max(axis=1)).all()


def test_empty_tables(spark, documents):
    items = spark.createDataFrame([(1, "w1")], "item_id int, text string")
    assert lexical_search.search_documents(documents.limit(0), items).collect() == []
    nothing = lexical_search.search_documents(documents, items.limit(0))
    assert nothing.collect() == [] and nothing.columns == ["item_id", "rank", "doc_id", "score"]
