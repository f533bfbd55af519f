"""Corpus operators against brute-force versions, on small invented texts with odd rows."""

from __future__ import annotations

import hashlib
import itertools
import math
import os
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from homelens.llm import (
    embedding_dedup,
    exact_dedup,
    jaccard,
    line_dedup,
    packing,
    piece_encoding,
    pseudo_likelihood,
    quality,
    sharding,
    substring_dedup,
)
from homelens.llm.components import connected_components
from homelens.llm.words import hash_strings

WORD = re.compile(r"[^ \t-\r]+")
SCHEMA = "doc_id long, text string, size string, shard string"


def words(text: str | None) -> list[str]:
    return WORD.findall(text or "")


def invented_texts() -> list[str | None]:
    """Texts made up for the tests: copies, edited copies, shared passages, odd white space."""
    random = np.random.default_rng(4)
    vocabulary = np.array([f"w{i}" for i in range(300)] + ["Éa", "ß", "x,", " y"])
    make = lambda n: " ".join(random.choice(vocabulary, n))
    passage = make(60)
    texts: list[str | None] = [None, "", "  \t\n ", "one", "ONE", "one two", "\n\n", "ab\x0bcd \r\n ef"]
    for _ in range(12):
        base = make(int(random.integers(20, 120)))
        edited = base.split(" ")
        edited[len(edited) // 2] = "changed"
        texts += [base, base.upper(), " ".join(edited), f"{make(9)}\n{passage}\n{make(7)}"]
    texts.append("\n".join(make(12) for _ in range(300)))
    texts += [" ".join(["again"] * 400)] * 3
    return texts


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    return dict(enumerate(invented_texts()))


@pytest.fixture(scope="module")
def documents(spark, texts):
    """The texts with extra columns whose names clash with result columns."""
    return spark.createDataFrame([(i, t, "own", None) for i, t in texts.items()], SCHEMA).repartition(3).cache()


def lowered(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def smallest_reachable(nodes, links) -> dict:
    least = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


def test_equal_texts(documents, texts):
    groups: dict[str, list[int]] = {}
    for i, t in texts.items():
        groups.setdefault(lowered(t), []).append(i)
    for largest in (True, False):
        rows = exact_dedup.exact_duplicates(documents, keep_largest=largest).collect()
        assert len(rows) == len(texts)
        for row in rows:
            text = lowered(texts[row.doc_id])
            keep = (max if largest else min)(groups[text])
            assert (row.keep_id, row.group_size, row.kept) == (keep, len(groups[text]), keep == row.doc_id)
            assert row.text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_pipeline_keeps_one_row_whatever_its_id(spark):
    long = " ".join(f"w{i}" for i in range(80))
    rows = [(None, "alone"), (5, "twice"), (5, "twice"), (None, "both"), (9, "both"), (8, long + " end"), (3, long), (None, long + " x")]
    docs = spark.createDataFrame([(i, t, k) for k, (i, t) in enumerate(rows)], "doc_id long, text string, row_key long")
    equal = corpus_pipeline.drop_equal_texts(spark, docs, "")
    assert sorted(r.row_key for r in equal.collect() if r.row_key not in (1, 2)) == [0, 4, 5, 6, 7] and equal.count() == 6
    similar = corpus_pipeline.drop_similar_texts(spark, docs, "")
    assert sorted(r.row_key for r in similar.collect()) == [0, 1, 4, 6]


def test_pipeline_runs_on_odd_rows_and_clashing_names(spark, tmp_path):
    """All steps on texts made up for the test: null and repeated ids, copies, and columns named like the operators' own."""
    random = np.random.default_rng(6)
    prose = lambda n: " ".join(random.choice([f"word{i}" for i in range(500)], n))
    passage = prose(60)
    good = [prose(120) for _ in range(40)]
    texts = [(i, t, 1) for i, t in enumerate(good)] + [(100 + i, "$$ !! ## " * 40 + str(i), 0) for i in range(40)]
    odd = [(None, good[0]), (3, good[3]), (None, f"{prose(30)} {passage} {prose(30)}"), (None, f"{prose(30)} {passage} {prose(30)}")]
    rows = [(i, t) for i, t, _ in texts] + odd + [(7, f"{prose(30)} {passage} {prose(30)}"), (7, f"{prose(30)} {passage} {prose(30)}"), (500, None), (501, "")]
    extra = "quality string, row_key string, score int, n_words string, component_id string"
    docs = spark.createDataFrame(
        [(i, t, len(t or ""), "own", "own", 1, "own", "own") for i, t in rows], f"doc_id long, text string, n_chars long, {extra}"
    )
    spark.createDataFrame([(i, q) for i, _, q in texts], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        kept.write.parquet(str(tmp_path / name))
        kept = spark.read.parquet(str(tmp_path / name))
        assert kept.columns[:-1] == docs.columns, name
    found = kept.collect()
    assert all((r.quality, r.row_key, r.score, r.n_words, r.component_id) == ("own", "own", 1, "own", "own") for r in found)
    assert not any(r.text and r.text.startswith("$$") for r in found)
    for text in good:
        assert [r.text for r in found].count(text) == 1
    assert sum(len(words(r.text)) in (60, 120) for r in found) == len(good) + 4
    assert sum(passage in (r.text or "") for r in found) == 1 and sum(r.text is not None and len(words(r.text)) == 60 for r in found) == 3
    assert all(r.n_chars == len(r.text or "") for r in found)
    assert corpus_pipeline.run(spark, str(tmp_path)).count() >= len(found)


def test_pipeline_on_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_runs_merge_in_pairs(spark):
    entries = spark.range(60).selectExpr("id % 7 digest", "1 n_bytes", "id keep_id", "1L group_size", "cast(id % 5 as int) run")
    merged = exact_dedup.merge_runs(entries, 5, keep_largest=False)
    assert sorted((r.digest, r.keep_id, r.group_size) for r in merged.collect()) == [(d, d, len(range(d, 60, 7))) for d in range(7)]
    plan = merged._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Aggregate [") == 3


def test_repeated_passages(documents, texts):
    first: dict[tuple, int] = {}
    rows = {r.doc_id: r for r in substring_dedup.remove_repeated_passages(documents, buckets=7).collect()}
    assert len(rows) == len(texts)
    for i, text in texts.items():
        own = words(text)
        gone = [False] * len(own)
        for at in range(len(own) - 12):
            if first.setdefault(tuple(own[at : at + 13]), i) < i:
                gone[at : at + 13] = [True] * 13
        kept = " ".join(w for w, g in zip(own, gone, strict=True) if not g)
        assert (rows[i].n_words, rows[i].n_removed) == (len(own), sum(gone))
        assert rows[i].kept_sha256 == hashlib.sha256(kept.encode()).hexdigest()
        assert rows[i].text == (kept if any(gone) else text)
        assert rows[i].size == "own"


def test_windows_with_equal_hashes_are_told_apart(monkeypatch):
    ids = np.array([1, 2, 3, 1, 2, 4, 1, 2, 3])
    starts, owners = np.array([0, 3, 6]), np.array([5, 6, 7])
    monkeypatch.setattr(substring_dedup, "gram_hashes", lambda values, size: np.zeros(len(values) - size + 1, np.uint64))
    assert substring_dedup.first_owners(ids, starts, 3, owners).tolist() == [5, 6, 5]


def edits(a: tuple, b: tuple) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, old = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, old[j] + 1, old[j - 1] + (x != y)))
    return row[-1]


def test_repeated_lines(spark):
    lines = ["a b c d e", "a b c d", "a b x d e", "a b c d e f", "q r", "q s", "a  b c d e", "", "e d c b a", "z a b c d e", "m n o p", "m n o"]
    texts = {i: "\n".join(np.random.default_rng(i).choice(lines, 4)) for i in range(25)} | {30: None, 31: ""}
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = {r.doc_id: r for r in line_dedup.remove_repeated_lines(frame, buckets=3).collect()}
    earlier: list[tuple] = []
    for i, text in texts.items():
        kept = []
        for line in (text or "").split("\n"):
            own = tuple(words(line))
            near = any(own == e or (max(len(own), len(e)) >= 5 and edits(own, e) <= 1) for e in earlier)
            earlier.append(own)
            kept += [] if near else [line]
        assert rows[i].n_removed == len((text or "").split("\n")) - len(kept)
        assert (rows[i].text or "") == "\n".join(kept)


def test_similar_documents(documents, texts):
    sets = {}
    for i, t in texts.items():
        own = words(lowered(t))
        sets[i] = {tuple(own[k : k + 5]) for k in range(len(own) - 4)} or ({tuple(own)} if own else set())
    linked = [(a, b) for a, b in itertools.combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    least = smallest_reachable(texts, linked)
    for tile in (256, 2):
        rows = jaccard.similar_documents(documents, tile=tile, buckets=5).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(sets[i]), least[i]) for i in texts}


def test_similar_vectors(spark):
    random = np.random.default_rng(8)
    centres = random.normal(size=(6, 8))
    vectors = {i: (centres[i % 6] + random.normal(size=8) * 0.12).tolist() for i in range(60)}
    vectors |= {60: vectors[0], 61: [0.0] * 8, 62: None, 63: [float("nan")] * 8, 64: [None] * 8, 65: vectors[1]}
    labels = {i: i % 2 for i in vectors} | {65: None}
    frame = spark.createDataFrame([(i, v, labels[i]) for i, v in vectors.items()], "vec_id long, embedding array<double>, label int")
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v in vectors.items() if i <= 60}
    linked = [(a, b) for a, b in itertools.combinations(unit, 2) if labels[a] == labels[b] and unit[a] @ unit[b] >= 0.98]
    least = smallest_reachable(vectors, linked)
    for row in embedding_dedup.embedding_duplicates(frame, tile=7).collect():
        assert row.n_links == sum(row.vec_id in pair for pair in linked)
        assert (row.component_id, row.kept) == (least[row.vec_id], least[row.vec_id] == row.vec_id)


def test_components_of_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    frame = spark.createDataFrame(edges, "a long, b long")
    assert {r.node: r.component for r in connected_components(frame).collect()} == smallest_reachable({n for e in edges for n in e}, edges)


def test_shards(documents, texts):
    rows = sharding.assign_shards(documents, 4).toPandas()
    assert sorted(rows.doc_id) == sorted(texts)
    assert rows.set_index("doc_id")["size"].to_dict() == {i: len((t or "").encode()) + 16 for i, t in texts.items()}
    assert rows.set_index("doc_id").text_crc32.to_dict() == {i: zlib.crc32((t or "").encode()) for i, t in texts.items()}
    for _, shard in rows.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))


def test_small_parcels_balance_all_dimensions():
    demands = np.random.default_rng(1).uniform(1, 2, (2000, 3))
    placed = sharding.place_parcels(demands, np.arange(2000), 8)
    sums = np.stack([np.bincount(placed, demands[:, k], 8) for k in range(3)])
    assert (sums.max(axis=1) / sums.mean(axis=1) < 1.02).all()


def test_packing_cuts_every_token_once(documents, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = packing.pack_documents(documents, path, capacity=64).toPandas().sort_values(["doc_id", "start"])
    for i, own in rows.groupby("doc_id"):
        expected = [*tokenizer.encode(texts[i] or "", add_special_tokens=False).ids, 1]
        assert list(itertools.chain.from_iterable(own.token_ids)) == expected
        assert own.start.tolist() == (own.length.cumsum() - own.length).tolist()
    assert rows.doc_id.nunique() == len(texts)
    rows = rows.sort_values(["sequence_id", "offset"])
    assert (rows.offset == rows.groupby("sequence_id").length.cumsum() - rows.length).all()
    filled = rows.groupby("sequence_id").length.sum()
    assert (filled.isin([2**k for k in range(7)])).all()


def test_words_tokenise_like_whole_texts():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = packing.WordTokenizer(path)
    odd = ["It's a test's Σας don't 123 4a5 ét ..'ll ,'s x--", "ÀÉÿ, ß! ½ (a)  b", "<|endoftext|>x a\x00b"]
    ids, rows = tokenizer.encode(pa.array(odd))
    for text, a, b in zip(odd, rows[:-1], rows[1:], strict=True):
        assert ids[a:b].tolist() == tokenizer.tokenizer.encode(text, add_special_tokens=False).ids


def test_fewest_pieces_and_round_trip_whatever_the_chunk(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    pieces = piece_encoding.pieces_of(path)
    library = SentencePieceProcessor(model_file=path)

    def fewest(data: bytes) -> int:
        best = [0] + [len(data)] * len(data)
        for stop in range(1, len(data) + 1):
            best[stop] = min(best[start] + 1 for start in range(stop) if stop == start + 1 or data[start:stop] in pieces.ids)
        return best[-1]

    texts = [None, "", " the  cat", "withoutanyspace" * 9, "a b " * 60, "日本 étre\n\tx", "a" * 400, "  " * 90 + "end ", "x▁y\x00\U0001f600"]
    texts += ["日本語の長い文章です。" * 12, "word " * 30 + "ababab" * 40 + " last"]
    frame = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)] + [(4, texts[4], "own")], "doc_id long, text string, token_ids string")
    runs = []
    for chunk in (1 << 16, 70, pieces.longest):
        encoded = piece_encoding.encode_documents(frame, path, chunk=chunk)
        rows = piece_encoding.decode_documents(encoded, path).collect()
        assert sorted((r.doc_id, r.text) for r in rows) == sorted([(i, t or "") for i, t in enumerate(texts)] + [(4, texts[4])])
        runs.append(sorted((r.doc_id, r.token_ids) for r in rows))
    assert runs[0] == runs[1] == runs[2]
    for i, ids in runs[0]:
        assert len(ids) == (fewest(f" {texts[i]}".encode()) if texts[i] else 0)
        if "▁" not in (texts[i] or ""):  # which the library takes for a space
            assert len(ids) <= len(library.encode(texts[i] or ""))


def test_pseudo_likelihood_prefers_the_learned_order(spark):
    random = np.random.default_rng(2)
    chain = [f"t{i}" for i in range(12)]
    text = lambda: " ".join(chain[(s + k) % 12] for s in [random.integers(12)] for k in range(200))
    ordered = [text() for _ in range(300)]
    mixed = [" ".join(random.permutation(t.split())) for t in ordered[:20]]
    frame = spark.createDataFrame([*enumerate(ordered), *((1000 + i, t) for i, t in enumerate(mixed)), (2000, None)], "doc_id long, text string")
    rows = {r.doc_id: r for r in pseudo_likelihood.score_documents(frame.coalesce(2)).collect()}
    assert max(rows[1000 + i].mean_log_likelihood for i in range(20)) < min(rows[i].mean_log_likelihood for i in range(20))
    assert (rows[2000].n_words, rows[2000].log_likelihood, rows[2000].mean_log_likelihood) == (0, 0.0, None)


def test_pseudo_likelihood_tells_words_of_one_class_apart(spark):
    frequent = [f"f{i}" for i in range(pseudo_likelihood.FREQUENT)]
    names = [f"r{i}" for i in range(2000)]
    classes = pseudo_likelihood.shared_classes(hash_strings(pa.array(names), fold_case=True))
    often, once = [n for n, c in zip(names, classes) if c == classes[0]][:2]
    texts = [" ".join(frequent * 30), " ".join([often] * 19), often, once, f"{once}x {often.upper()}"]
    frame = spark.createDataFrame([(7, t) for t in texts], "doc_id long, text string")
    rows = sorted((r.n_words, r.log_likelihood) for r in pseudo_likelihood.score_documents(frame).collect())
    assert [n for n, _ in rows] == [1, 1, 2, 19, 30 * len(frequent)]
    assert rows[1][1] - rows[0][1] == pytest.approx(math.log(21), abs=1e-6)


def test_pseudo_likelihood_learns_from_every_position(spark):
    names = [f"r{i}" for i in range(200)]
    classes = pseudo_likelihood.shared_classes(hash_strings(pa.array(names), fold_case=True))
    groups = {c // pseudo_likelihood.GROUPS: n for n, c in zip(names, classes)}
    frame = spark.createDataFrame([(" ".join(groups.values()),)], "text string")
    learned = pseudo_likelihood.train(frame, np.zeros(0, np.uint64))["member_bias"]
    changed = np.abs(learned - pseudo_likelihood.starting_point()["member_bias"]).max(axis=1) > 1e-4
    assert set(np.flatnonzero(changed)) == set(groups) and len(groups) == 8


def test_quality_on_held_out_texts(spark):
    random = np.random.default_rng(3)
    good = lambda: " ".join(random.choice([f"g{i}" for i in range(200)], 60))
    bad = lambda: " ".join(np.repeat(random.choice([f"g{i}" for i in range(200)], 6), 10))
    rows = [(i, (good if i % 2 else bad)(), i % 2) for i in range(400)] + [(400, None, None), (401, "", 1)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.train(frame.filter("doc_id < 300"))
    scored = {r.doc_id: r.score for r in quality.score_documents(frame, model).collect()}
    assert all((scored[i] >= 0.7) == bool(i % 2) for i in range(300, 400))
    assert 0 <= scored[400] <= 1


def test_empty_tables_give_no_rows(spark):
    documents = spark.createDataFrame([], "doc_id long, text string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    folder = os.environ["TOKENIZER_DIR"]
    results = [
        exact_dedup.exact_duplicates(documents),
        line_dedup.remove_repeated_lines(documents),
        substring_dedup.remove_repeated_passages(documents),
        jaccard.similar_documents(documents),
        sharding.assign_shards(documents, 3),
        packing.pack_documents(documents, os.path.join(folder, "word_bpe_49k.json")),
        piece_encoding.encode_documents(documents, os.path.join(folder, "piece_bpe_32k.model")),
        pseudo_likelihood.score_documents(documents),
        embedding_dedup.embedding_duplicates(vectors),
        quality.score_documents(documents, quality.train(documents.selectExpr("*", "1 quality"))),
    ]
    assert [r.count() for r in results] == [0] * len(results)
