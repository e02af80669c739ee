"""The corpus operators against brute force, exact round trips and held-out labels, on small rows with odd ones."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from emporia.llm import bpe, components, licenses, mixture, notices, outliers, pages, quality, queries, repeats, simhash, topk, toxicity
from emporia.llm.sample_pages import MARK, labelled_pages

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, kept string"


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents with nulls, empty and long texts, copies, near copies and clashing column names."""
    chance = random.Random(3)
    words = ["".join(chance.choices("abcdeéß", k=chance.randint(1, 6))) for _ in range(300)]
    passage = " ".join(chance.choices(words, k=30))
    texts = [" ".join(chance.choices(words, k=chance.randint(1, 120))) for _ in range(80)]
    texts += [texts[3], texts[3], texts[4] + " end", passage + " x", "y " + passage, passage * 2, None, "", " ", "\n\n", " ".join(words * 20), "ab " * 500]
    rows = [(i, t, chance.choice(["en", None]), "s1", 0, 0.5, "k") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[5], (None, texts[6], "en", "s1", 0, 0.5, "k")], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_token_ids_equal_those_of_the_tokenizers_library(spark):
    chance, path = random.Random(1), queries.tokenizer_path()
    texts = ["", None, "a   b ", "x<|endoftext|> y", "don't  we'll\n I'VE", "日本語 🙂🙂", "a" * 300, " \u00a0 x\u0085"]
    texts += ["".join(chance.choices("aabct 's\n\t.,1é日🙂l", k=chance.randint(1, 60))) for _ in range(500)]
    frame = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    tokenizer = Tokenizer.from_file(path)
    for row in bpe.decode(bpe.encode(frame, path), path).collect():
        assert np.frombuffer(row["token_ids"], "<u4").tolist() == tokenizer.encode(row["text"] or "", add_special_tokens=False).ids
        assert row["decoded"] == (row["text"] or "")


def test_simhash_groups_equal_those_of_all_pairs(docs):
    prints = {r["doc_id"]: simhash.fingerprint(r["text"]) for r in docs.collect() if r["doc_id"] is not None}
    group = {i: i for i in prints}
    for _ in prints:
        for i, a in prints.items():
            for j, b in prints.items():
                if ((a ^ b) & (1 << 64) - 1).bit_count() <= 4:
                    group[i] = group[j] = min(group[i], group[j])
    found = {r["doc_id"]: r["component_id"] for r in simhash.document_groups(docs).collect() if r["doc_id"] is not None}
    assert found == group
    kept = simhash.keep_one_per_group(docs)
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(group.values())) and kept.columns == docs.columns


def test_components_of_a_long_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    found = components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r["node"]: r["component"] for r in found} == {i: 1 for i in range(2, 41)} | {i: 100 for i in range(101, 160)}


def test_removed_passages_equal_brute_force(docs):
    rows = {r["doc_id"]: (r["text"] or "").encode() for r in docs.collect() if r["doc_id"] is not None}
    first: dict[bytes, int] = {}
    for i, text in sorted(rows.items()):
        for p in range(len(text) - 49):
            first.setdefault(text[p:p + 50], i)
    for row in repeats.kept_digests(docs.repartition(5)).where("doc_id is not null").collect():
        text = rows[row["doc_id"]]
        gone = {q for p in range(len(text) - 49) if first[text[p:p + 50]] < row["doc_id"] for q in range(p, p + 50)}
        left = bytes(b for i, b in enumerate(text) if i not in gone)
        assert (row["n_bytes"], row["n_removed"], row["n_spans"], row["kept_sha256"]) == (
            len(text), len(gone), sum(i - 1 not in gone for i in gone), hashlib.sha256(left).hexdigest())


def test_shortages_go_to_siblings_before_ancestors(spark):
    leaves = spark.createDataFrame([("a", "x", 10.0), ("a", "y", 100.0), ("b", "x", 100.0)], "d string, l string, capacity double")
    budgets = {(r["d"], r["l"]): r["budget"] for r in mixture.leaf_budgets(leaves, ["d", "l"], {}, 100.0).collect()}
    assert budgets == {("a", "x"): 10.0, ("a", "y"): 40.0, ("b", "x"): 50.0}


def test_mixture_fills_each_leaf_up_to_the_next_document(spark):
    rows = [(i, "w " * (i % 5 + 1), "big" if i % 3 else "small") for i in range(300)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    total = sum(len(t.split()) for _, t, _ in rows)
    mixed = mixture.mix(frame, ["source"], {}, share=1.0, max_epochs=4).collect()
    assert Counter((r["doc_id"], r["epoch"]) for r in mixed).most_common(1)[0][1] == 1
    for source in ("big", "small"):
        assert total / 2 - 5 <= sum(r["n_tokens"] for r in mixed if r["source"] == source) <= total / 2


def test_licences_are_found_as_phrases_and_as_changed_notices(spark):
    texts = ["CC-BY, mit license", "xcc by", None, "Permission is hereby granted free of charge to any other person obtaining a copy of this software"]
    found = {r["doc_id"]: r for r in licenses.scan_licenses(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).collect()}
    assert (found[0]["n_base"], found[0]["first_word"], found[0]["last_word"], found[0]["base_labels"]) == (2, 0, 2, "cc-by,mit")
    assert found[1]["labels"] == found[2]["labels"] == "" and found[2]["n_words"] == 0
    assert (found[3]["base_labels"], found[3]["labels"]) == ("", "mit")


def test_close_variants_of_licences_are_told_apart(spark):
    gnu = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published "
           "by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.")
    library = gnu.replace("program", "library").replace("version 3", "version 2.1")
    texts = {
        gnu.format(""): "gpl", gnu.format("Lesser "): "lgpl", library.format("Lesser "): "lgpl", gnu.format("Affero "): "agpl",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.": "cc-by-nc-nd",
        "This work is licensed under a Creative Commons Attribution 3.0 United States License.": "cc-by",
        "This image is licensed under CC BY-SA 3.0": "cc-by,cc-by-sa",
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above "
        "copyright notice and this permission notice appear in all copies.": "isc",
        'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF '
        "MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.": "mit",
        "The software is free of charge, and any person may obtain a copy of the work from the public library.": "",
    }
    texts[" and ".join([*texts][1:5:2])] = "agpl,lgpl"
    found = licenses.scan_licenses(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["labels"] for r in found} == dict(enumerate(texts.values()))


def test_every_notice_is_found_as_its_own_licence(spark):
    shown = notices.notices()
    frame = spark.createDataFrame([(i, f"before it {text} after it") for i, (_, text) in enumerate(shown)], "doc_id long, text string")
    found = {r["doc_id"]: r for r in licenses.scan_licenses(frame).collect()}
    assert [(t, found[i]["labels"]) for i, (label, t) in enumerate(shown) if {label} != set(found[i]["labels"].split(",")) - ({"cc-by"} - {label})] == []


def test_outlier_statistics_and_verdicts(spark):
    chance = random.Random(5)
    texts = [" ".join("".join(chance.choices("abcdefgh", k=chance.randint(2, 8))) for _ in range(chance.randint(40, 90))) for _ in range(200)]
    texts += ["# $$ %% && ** || << >> " * 1 + texts[0].replace(" ", "$$$ "), "one two three four five six seven eight nine " * 9, None]
    frame = spark.createDataFrame([(i, t, None, "s") for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string")
    found = {r["doc_id"]: r for r in outliers.apply_rules(frame).collect()}
    assert all(found[i]["kept"] for i in range(200)) and not found[200]["kept"] and not found[200]["base_failed"]
    assert (found[201]["n_repeat_words"], found[201]["base_failed"], found[202]["n_words"]) == (81, True, 0)


def test_outliers_of_small_sources_and_languages_are_rejected(spark):
    chance = random.Random(6)
    texts = [" ".join("".join(chance.choices("abcdefgh", k=chance.randint(2, 8))) for _ in range(chance.randint(40, 90))) for _ in range(120)]
    junk = texts[0].replace(" ", "$$$ ")
    rows = [(i, t, "en", "large" if i < 100 else f"small{i % 5}") for i, t in enumerate(texts)]
    rows += [(200, junk, "en", "small1"), (201, junk, "fr", "small1"), (202, junk, None, None), (203, texts[1], "fr", "small1")]
    found = {r["doc_id"]: r["kept"] for r in outliers.apply_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert {i for i, kept in found.items() if not kept} == {200, 201, 202}


def test_nearest_vectors_equal_brute_force(spark):
    values = np.random.default_rng(2).integers(-3, 4, (500, 6)) / 4
    rows = [(i, v) for i, v in enumerate(values.tolist())] + [(900, None), (901, [float("nan")] * 6), (902, [None] * 6)]
    found = topk.top_k(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 100 == 0).orderBy("query_id", "rank").collect()
    whole = np.floor(values * 1024).astype(int)
    want = []
    for q in range(0, 500, 100):
        best = sorted((-int(s), i) for i, s in enumerate(whole @ whole[q]) if i != q)[:10]
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert [tuple(r) for r in found] == want


def test_rows_with_repeated_ids_are_all_found(spark):
    rows = [(0, [1.0, 0.0]), (0, [0.0, 1.0]), (1, [0.5, 2.0]), (1, [0.25, 0.5]), (2, [0.0, 1.0])]
    found = topk.top_k(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") == 0).collect()
    assert [(r["rank"], r["vec_id"], r["score"] >> 10) for r in sorted(found)] == [(1, 1, 2048), (2, 2, 1024), (3, 1, 512)]


def test_main_text_of_unseen_pages(spark):
    shown = labelled_pages(40, seed=77)
    want = [" ".join(t.lstrip(MARK) for _, t, _ in pages.blocks(p) if t.startswith(MARK)) for p in shown]
    html = [*[p.replace(MARK, "") for p in shown], None, "", "<p>unclosed <b>a &amp; b"]
    got = [r["text"] for r in pages.extract_text(spark.createDataFrame([*enumerate(html)], "page_id long, html string")).orderBy("page_id").collect()]
    assert sum(map(str.__eq__, got, want)) >= 37 and got[40:42] == ["", ""]


def test_unclosed_and_empty_elements_hide_no_other_text():
    def text(html: str) -> str:
        return "|".join(t for _, t, _ in pages.blocks(html))

    article = "<article><p>One two</p><p>three</p></article>"
    for before in ('<svg class="icon"/>', "<div><button>", "<select>", "<object data=x>", "<canvas>", "<textarea>", "<nav><button></nav>"):
        assert text(before + article) == "One two|three", before
        assert text(before + article + "<div><button>Share</button><svg><path/></svg></div><p>end") == "One two|three|end", before
    assert text("<p>a<button>Go <b>on</b></button>b<svg><g><text>x</text></g></svg>c<script>if (a<b) '<p>'</script>d") == "abcd"
    assert text("<p>so <math><mi>x</mi><mo>=</mo><mn>1</mn></math> holds") == "so x=1 holds"


def test_disguised_spellings_are_restored(spark, medium_dir):
    costs = toxicity.character_costs(toxicity.character_counts(spark.createDataFrame([("stupid moron idiot loser " * 5,)], "text string"))).tolist()
    assert [toxicity.restore(w, costs) for w in ("1d10t", "m0r0n", "l.o.s.e.r", "stuuupid")] == ["idiot", "moron", "loser", "stupid"]


def test_disguised_insults_are_weighed_like_plain_ones(spark, medium_dir):
    # The disguised spellings are made up for the test.
    documents = spark.read.parquet(os.path.join(medium_dir, "documents.parquet"))
    costs = toxicity.character_costs(toxicity.character_counts(documents)).tolist()
    reader = toxicity.Reader(costs, {w: 3.0 for w in ("ass", "shit", "idiot", "loser", "moron")})
    for text in ("a$$", "what an a$$!", "5h17", "!diot", "iidiioott", "(1d10t!)", "you are a l o s e r", "s t u p i d m o r o n"):
        assert reader.features(text)[1] == 3.0, text
    assert reader.features("as long as all will do, see 2019!")[1] == 0.0


def test_words_are_passed_over_only_if_no_reading_has_weight():
    # The disguised spellings are made up for the test.
    chance, costs = random.Random(2), np.random.default_rng(1).random((27, 27, 27)).tolist()
    weights = {"idiot": 2.0, "loser": 2.5, "lilly": 1.5, "idio~": 1.9, "wort~": 2.2, "é@é@~": 3.0}
    quick, thorough = toxicity.Reader(costs, weights), toxicity.Reader(costs, weights)
    thorough.may_weigh = lambda word: True
    found = set()
    for _ in range(2000):
        letters = [chance.choice([c, c * 2, c + chance.choice("-._é*!"), {"i": "1", "l": "|", "o": "0", "s": "$"}.get(c, c)]) for c in chance.choice(["idiot", "loser", "worth", "lilt"])]
        word = chance.choice(["", "$", "!", "(", "é@é@"]) + "".join(letters) + chance.choice(["", "!", ")"])
        assert quick.weigh(word) == thorough.weigh(word), word
        found.add(quick.weigh(word))
    assert len(found) > 3


def test_token_digests_are_those_of_the_encoded_and_decoded_texts(spark, docs, empty):
    path = queries.tokenizer_path()
    decoded = {r["doc_id"]: r for r in bpe.decode(bpe.encode(docs, path), path).collect()}
    for row in bpe.round_trip_digests(docs, path).collect():
        ids, text = decoded[row["doc_id"]]["token_ids"], decoded[row["doc_id"]]["decoded"].encode()
        assert (row["n_tokens"], row["ids_sha256"], row["decoded_sha256"]) == (len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(text).hexdigest())
    assert bpe.round_trip_digests(empty, path).count() == 0


def test_scores_of_held_out_documents(spark, medium_dir):
    labels = spark.read.parquet(os.path.join(medium_dir, "labels.parquet"))
    for scores, label, least in ((queries.quality_scores, "quality", 0.95), (queries.toxicity_scores, "toxic", 0.85)):
        held = scores(spark, medium_dir).where("held_out").join(labels, "doc_id").collect()
        assert sum(r["predicted"] == r[label] for r in held) >= least * len(held) > 0


def test_corpus_drops_every_document_that_counts_as_toxic(spark, medium_dir, monkeypatch):
    monkeypatch.setattr(toxicity, "fit", lambda docs, labels: None)
    monkeypatch.setattr(toxicity, "score", lambda docs, model: docs.withColumn("score", F.col("doc_id") / 10))
    kept = corpus_pipeline.drop_toxic(spark, spark.range(10).withColumnRenamed("id", "doc_id"), medium_dir)
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 1, 2]


def test_corpus_run_goes_on_from_the_last_finished_stage(spark, small_dir, scratch, monkeypatch):
    calls = []

    def stage(name: str, works: bool = True):
        def keep_half(spark, docs, base):
            calls.append(name)
            if not works:
                raise OSError("stopped")
            return docs.where(F.col("doc_id") % 2 ** len(set(calls)) == 0)

        return name, keep_half

    monkeypatch.setattr(corpus_pipeline, "STAGES", [stage("first stage"), stage("second", works=False)])
    with pytest.raises(RuntimeError, match="second"):
        corpus_pipeline.run(spark, small_dir, scratch)
    monkeypatch.setattr(corpus_pipeline, "STAGES", [stage("first stage"), stage("second")])
    kept = corpus_pipeline.run(spark, small_dir, scratch)
    assert calls == ["first stage", "second", "second"]
    assert kept.count() == spark.read.parquet(f"{small_dir}/documents.parquet").where("doc_id % 4 = 0").count()


def test_empty_tables_and_clashing_columns(spark, docs, empty):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    model, poor = toxicity.fit(docs, labels), quality.fit(docs, labels)
    for frame in (docs, empty):
        n = frame.count()
        assert toxicity.score(frame, model).count() == quality.score(frame, poor).count() == n
        assert repeats.remove_repeats(frame).count() == outliers.apply_rules(frame).count() == licenses.scan_licenses(frame).count() == n
        assert simhash.document_groups(frame).count() == n and mixture.mix(frame, ["lang", "source"], {}).count() == n


def test_quality_learns_from_every_labelled_document(spark, monkeypatch):
    monkeypatch.setattr(quality, "GROUP", 50)
    texts = spark.range(400).selectExpr("id AS doc_id", "IF(id % 4 = 0, repeat('## buy | now ', 9), concat('The river rose in year ', id, ' and fell again.')) AS text")
    labels = texts.selectExpr("doc_id", "int(doc_id % 4 > 0) AS quality")
    model = quality.fit(texts, labels)
    rows = [quality.features(r["text"]) for r in texts.collect()]
    assert np.allclose(model.center, np.mean(rows, axis=0)) and np.allclose(model.scale, np.std(rows, axis=0) + 1e-3)
    found = quality.score(texts, model).join(labels, "doc_id").selectExpr("int(score >= 0.5) = quality AS right").collect()
    assert all(r["right"] for r in found)
