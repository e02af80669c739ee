"""Lexical search, hard negatives and ranked BPE against brute force and the tiktoken library, on small rows with odd ones."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from math import floor, inf, log, nan

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from emporia.llm import hashed_bpe, lexical, negatives, queries
from emporia.llm.bpe import PIECES

DOCS = "doc_id long, text string, score double, n long, terms string, item string"


@pytest.fixture(scope="module")
def texts() -> list:
    """Made-up texts with nulls, repeats, odd white space, accents and one very long document."""
    chance = random.Random(4)
    words = ["".join(chance.choices("abcdeéßÉ9", k=chance.randint(1, 4))) for _ in range(150)]
    found = [" ".join(chance.choices(words, k=chance.choice([3, 10, 10, 10, 40, 200]))) for _ in range(300)]
    return [*found, None, "", " ", "...", found[3], found[3], found[4].upper(), " ".join(words * 60), "a_b-c d " * 9]


def test_ranked_documents_equal_brute_force(spark, texts, monkeypatch):
    monkeypatch.setattr(lexical, "SAMPLE_ROWS", 40)
    docs = spark.createDataFrame([(i, t, 0.5, 1, "x", "y") for i, t in enumerate(texts)] + [(None, texts[0], 0.5, 1, "x", "y")], DOCS).repartition(3)
    asked = {0: texts[1], 1: texts[2] + " " + texts[2], 2: "nowhere", 3: None, 4: "", 5: texts[-2], 6: "A"}
    items = spark.createDataFrame([*asked.items(), (0, texts[1])], "item_id long, text string")
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

    def counts(text):
        return Counter(pattern.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")))

    held = [counts(t) for t in [*texts, texts[0]]]
    n_docs, n_terms = sum(bool(c) for c in held), sum(c.total() for c in held)
    expected = {}
    for item, text in asked.items():
        weights = {t: r * floor(1000 * log((2 * n_docs + 2) / (2 * sum(t in c for c in held) + 1))) for t, r in counts(text).items()}
        scored = [(-sum(w * (10**9 * c[t] // (1000 * c[t] + 12 * (75 + 25 * c.total() * n_docs // n_terms))) for t, w in weights.items()), i)
                  for i, c in enumerate(held[:-1])]
        expected |= {(item, rank): (i, -s) for rank, (s, i) in enumerate(sorted(scored)[:20], 1) if s}
    found = lexical.rank_documents(docs, items)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert {(r["item_id"], r["rank"]): (r["doc_id"], r["score"]) for r in found.collect()} == expected
    assert found.count() == len(expected)


def test_search_in_empty_tables(spark):
    docs, items = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical.rank_documents(docs, items).count() == 0
    assert lexical.rank_documents(items.withColumnRenamed("item_id", "doc_id"), items.limit(0)).count() == 0


@pytest.fixture(scope="module")
def vectors(spark):
    """Vectors with ties, copies, large and missing values, and columns whose names clash with working ones."""
    chance = np.random.default_rng(3)
    rows = [(i, chance.normal(0, 0.3, 20).tolist(), int(chance.integers(0, 4))) for i in range(400)]
    rows += [(400 + i, rows[7][1], i % 3) for i in range(60)]
    rows += [(500, None, 1), (501, [nan] * 20, 1), (502, [inf] * 20, 1), (503, [None] * 20, 1), (504, rows[1][1], None), (None, rows[1][1], 1),
             (505, [0.1, 0.2], 1), (506, [], 2), (507, [900.0] * 20, 3), (10, rows[2][1], 2), (11, rows[3][1], 2), (600, [-0.2] * 20, 9)]
    return spark.createDataFrame([(*r, 1, "x") for r in rows], "vec_id long, embedding array<double>, label int, shard int, score string")


@pytest.mark.parametrize("shard_rows", [90, 100_000])
def test_hard_negatives_equal_brute_force(vectors, monkeypatch, shard_rows):
    monkeypatch.setattr(negatives, "SHARD_ROWS", shard_rows)
    rows = [(r["vec_id"], np.pad(np.floor(256 * np.array(r["embedding"])), (0, 20 - len(r["embedding"]))).astype(int), r["label"])
            for r in vectors.collect() if None not in (r["vec_id"], r["embedding"], r["label"]) and None not in r["embedding"] and np.isfinite(r["embedding"]).all()]
    expected = set()
    anchors = {i: (v, y) for i, v, y in sorted(rows, key=lambda r: (-r[0], -r[2])) if i % 10 == 0}
    for anchor, (vector, label) in anchors.items():
        scored = sorted((-int(v @ vector), i, y) for i, v, y in rows if i != anchor)
        for p, positive in [(-s, i) for s, i, y in scored if y == label][:5]:
            within = [(-s, i) for s, i, y in scored if y != label and 30 * p <= -100 * s <= 90 * p][:10]
            expected |= {(anchor, positive, rank, i, p, s) for rank, (s, i) in enumerate(within, 1)}
    found = negatives.mine_negatives(vectors, F.col("vec_id") % 10 == 0).collect()
    assert len(found) == len(expected) > 500 and {tuple(r) for r in found} == expected


def test_hard_negatives_of_an_empty_table(vectors):
    assert negatives.mine_negatives(vectors.limit(0), F.lit(True)).count() == 0


def test_ranked_bpe_equals_the_tiktoken_library(spark, texts):
    chance, path = random.Random(1), queries.ranks_path()
    odd = ["a   b ", "x<|endoftext|> y", "don't  we'll\n I'VE", "日本語 🙂🙂", "ab" * 3000, " " * 500, "   x\u0085\x1c y", "q" * 70]
    odd += ["".join(chance.choices("aabct 's\n\t.,1é日🙂l\x1d", k=chance.randint(1, 60))) for _ in range(500)]
    frame = spark.createDataFrame([(i, t, 0.5, 1, "x", "y") for i, t in enumerate([*texts, *odd])], DOCS)
    library = tiktoken.Encoding("own", pat_str=PIECES.pattern, mergeable_ranks=hashed_bpe.read_ranks(spark, path), special_tokens={})
    texts_of = {r["doc_id"]: r["text"] or "" for r in frame.collect()}
    decoded = hashed_bpe.decode(hashed_bpe.encode(frame, path), path)
    for row in decoded.collect():
        assert np.frombuffer(row["token_ids"], "<u4").tolist() == library.encode_ordinary(texts_of[row["doc_id"]])
        assert row["decoded"].decode() == texts_of[row["doc_id"]]
    assert decoded.columns == [*frame.columns, "token_ids", "decoded"]
    for row in hashed_bpe.round_trip_digests(frame, path).collect():
        ids = np.array(library.encode_ordinary(texts_of[row["doc_id"]]), "<u4")
        assert row["n_tokens"] == len(ids) and row["ids_sha256"] == hashlib.sha256(ids.tobytes()).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256(texts_of[row["doc_id"]].encode()).hexdigest()
    assert hashed_bpe.round_trip_digests(frame.limit(0), path).count() == 0


def test_perfect_hash_numbers_keys_without_gaps():
    for n in (1, 2, 9, 1000):
        keys = [b"%d" % i for i in range(n)]
        assert sorted(hashed_bpe.PerfectHash(keys).slots(keys).tolist()) == [*range(n)]
