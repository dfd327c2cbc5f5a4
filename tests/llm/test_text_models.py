"""Quality, language, token counts, licences and language-model scores."""

from __future__ import annotations

import math
import os
import textwrap

import numpy as np
import pytest
from pyspark.sql import functions as F

from dockflow.llm import jobs, language_id, licenses, lm_scoring, quality, token_counts

ODD = [(1, None), (2, ""), (3, " \n"), (4, "12 - 34 !"), (5, "word"), (5, "word")]


@pytest.fixture(scope="module")
def piece_model() -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def test_token_counts_equal_the_library(spark, mid_dir, piece_model):
    texts = [r.text for r in spark.read.parquet(f"{mid_dir}/documents.parquet").select("text").collect()]
    texts += ["", " ", "  ", " a", "a ", "a  b", "\ta\n\n b", "▁", "x▁y ▁ z", "<s> </s>", "a b", "🙂 é", "w" * 5000]
    cache = token_counts.LengthCache(piece_model, token_counts.frequent_lengths(piece_model), entries=1000)
    assert [cache.count(t) for t in texts] == [len(x) for x in cache.processor.encode(texts)]


def test_token_counts_of_odd_rows(spark, piece_model):
    docs = spark.createDataFrame([(i, t, 1) for i, t in ODD], "doc_id long, text string, n_tokens int")
    found = token_counts.count_tokens(docs, piece_model, limit=1).collect()
    assert [(r.n_bytes, r.n_tokens > 0) for r in found] == [(0, False), (0, False), (2, True), (9, True), (4, True), (4, True)]
    assert token_counts.count_tokens(docs.limit(0), piece_model).count() == 0


def test_quality_of_held_out_documents(spark, mid_dir):
    labels = spark.read.parquet(f"{mid_dir}/labels.parquet")
    found = jobs.document_quality(spark, mid_dir).where("held_out").join(labels, "doc_id").collect()
    good, bad = ([r.score for r in found if r.quality == q] for q in (1, 0))
    above = sum((g > b) + (g == b) / 2 for g in good for b in bad) / (len(good) * len(bad))
    assert above > 0.9
    assert sum(r.predicted == r.quality for r in found) / len(found) > 0.85


def test_quality_of_odd_rows(spark, invented_words):
    rows = [(i, invented_words(150, i) if i % 2 else "### $$$ &&& " * 40 + invented_words(9, i), i % 2) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows], "doc_id long, quality int")
    model = quality.fit_quality(docs, labels, dictionary_bytes=4096)
    found = quality.score_quality(docs.select("doc_id", "text").unionByName(spark.createDataFrame(ODD, "doc_id long, text string")), model).collect()
    assert all(0 <= r.score <= 1 for r in found)
    assert all(r.predicted == q for r, (_, _, q) in zip(found, rows))


def test_quality_without_text_of_both_labels_scores_all_alike(spark, invented_words):
    docs = spark.createDataFrame([(i, invented_words(50, i) if i < 4 else [None, ""][i % 2]) for i in range(8)], "doc_id long, text string")
    kinds = {"none": [], "good": [(i, 1) for i in range(4)], "no text": [(i, i % 2) for i in range(4, 8)], "both": [(1, 0), (1, 1)]}
    want = {"none": 0.5, "good": 5 / 6, "no text": 0.5, "both": 1 / 3}
    for name, rows in kinds.items():
        model = quality.fit_quality(docs, spark.createDataFrame(rows, "doc_id long, quality int"))
        found = quality.score_quality(docs, model).collect()
        assert len(found) == 8 and all(r.score == pytest.approx(want[name]) for r in found)
    assert quality.score_quality(docs.limit(0), quality.fit_quality(docs.limit(0), spark.createDataFrame([], "doc_id long, quality int"))).count() == 0


def test_language_of_held_out_documents(spark, mid_dir):
    truth = spark.read.parquet(f"{mid_dir}/documents.parquet").select("doc_id", "lang")
    found = jobs.document_languages(spark, mid_dir).where("held_out").join(truth, "doc_id").collect()
    assert sum(r.lang_pred == r.lang for r in found) / len(found) > 0.95


def test_language_of_odd_rows(spark, invented_words):
    texts = [(invented_words(60, i), "x") for i in range(60)] + [(invented_words(60, i, "ßü öt çé gh wq zz"), "y") for i in range(60)]
    network = language_id.train_network(*map(list, zip(*texts)))
    docs = spark.createDataFrame([*((i, t, 0) for i, t in ODD), (6, texts[0][0] * 300, 0)], "doc_id long, text string, score int")
    found = language_id.identify_languages(docs, network).collect()
    assert [r.lang_pred for r in found[:4]] == ["und"] * 4 and found[6].lang_pred == "x"
    assert all(r.score == 0 for r in found[:4]) and 0.5 <= found[6].score <= 1


def test_languages_without_any_to_learn(spark, invented_words):
    docs = spark.createDataFrame([(1, invented_words(9, 1), None), (2, None, "x"), (3, "12", "x")], "doc_id long, text string, lang string")
    for table in (docs, docs.limit(0)):
        found = language_id.identify_languages(table, language_id.fit_language_network(table)).collect()
        assert [(r.lang_pred, r.score) for r in found] == [("und", 0.0)] * table.count()


def test_a_rare_language_is_learned(spark, invented_words):
    rows = [(i, invented_words(60, i), "x") for i in range(3000)] + [(i, invented_words(60, i, "ßü öt çé gh wq zz"), "y") for i in range(3000, 3020)]
    network = language_id.fit_language_network(spark.createDataFrame(rows, "doc_id long, text string, lang string"), rows=200)
    assert network.languages == ["x", "y"]
    assert network.predict([invented_words(60, 9000, "ßü öt çé gh wq zz"), invented_words(60, 9001)])[0] == ["y", "x"]


def test_licences_need_their_sentences_in_order(spark):
    first, second = "Alpha may be copied.", "Beta must be kept."
    notices = {"both": [f"{first} {second}"], "second": [second]}
    rows = [f"Text. {first}\n{second} More.", f"{second} {first}", f"{first} Copyright someone. {second}", f"{first}", None, "", "ALPHA may, be copied! Beta must be kept"]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = [r.licenses for r in licenses.find_licenses(docs, notices).collect()]
    assert found == [["both", "second"], ["second"], ["both", "second"], [], [], [], ["both", "second"]]


def test_every_known_notice_is_recognised(spark):
    rows = [(i, f"Some words.\n{text}\nMore words.", name) for i, (name, text) in enumerate((n, t) for n, texts in licenses.NOTICES.items() for t in texts)]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string, licenses string")).collect()
    assert all(name in r.licenses for r, (_, _, name) in zip(found, rows))


@pytest.mark.parametrize("first, mark, last", [("", "", ""), ("", "# ", ""), ("", "// ", ""), ("/*", " * ", " */"), ("<!--", "  ", "-->"), ("", ";; ", "")])
def test_notices_are_recognised_in_comments_below_a_copyright_line(spark, first, mark, last):
    notices = [(name, text) for name, texts in licenses.NOTICES.items() for text in texts]
    rows = []
    for i, (name, text) in enumerate(notices):
        lines = ["Copyright (c) 2020 Someone and others", *textwrap.wrap(text, 60)]
        rows.append((i, "\n".join(["code()", first, *[(mark + line).rstrip() for line in lines], last, "more code"]), name))
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string, name string")).collect()
    assert {r.doc_id: r.licenses for r in found} == {i: [name] for i, _, name in rows}


def test_the_usual_apache_header(spark):
    header = """# Copyright 2020 Someone
#
# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at
#
#     http://www.apache.org/licenses/LICENSE-2.0
#
# See the License for the specific language governing permissions and
# limitations under the License.
import this"""
    docs = spark.createDataFrame([(1, header), (2, header.replace("# ", " * "))], "doc_id long, text string")
    assert [r.licenses for r in licenses.find_licenses(docs).collect()] == [["Apache-2.0"]] * 2


def test_longer_notice_is_not_taken_for_the_shorter_one(spark):
    notice = licenses.NOTICES["BSD-3-Clause"][0]
    without_names = licenses.NOTICES["BSD-2-Clause"][0]
    docs = spark.createDataFrame([(1, notice), (2, without_names)], "doc_id long, text string")
    assert [r.licenses for r in licenses.find_licenses(docs).collect()] == [["BSD-3-Clause"], ["BSD-2-Clause"]]


def test_language_model_prefers_the_target(spark, invented_words, piece_model):
    rows = [(i, invented_words(80, i)) for i in range(40)] + [(i, invented_words(80, i, "ba gu zo xi qe")) for i in range(40, 80)]
    docs = spark.createDataFrame([*rows, (-1, None), (-2, "")], "doc_id long, text string")
    found = {r.doc_id: r for r in lm_scoring.score_against_target(spark, docs, F.expr("doc_id BETWEEN 0 AND 19"), piece_model).collect()}
    assert max(found[i].difference for i in range(20, 40)) < min(found[i].difference for i in range(40, 80))
    assert found[-1].n_tokens == 0 and found[-2].difference is None
    assert all(found[i].n_tokens >= len(t.split()) for i, t in rows)
    assert lm_scoring.score_against_target(spark, docs.limit(0), F.lit(True), piece_model).count() == 0


def test_language_model_tells_held_out_labels_apart(spark, mid_dir, piece_model):
    labels = spark.read.parquet(f"{mid_dir}/labels.parquet").selectExpr("doc_id", "quality = 1 AND toxic = 0 AS good")
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet").join(labels, "doc_id", "left")
    found = lm_scoring.score_against_target(spark, docs, F.expr("good AND doc_id % 3 > 0"), piece_model)
    held_out = found.where("doc_id % 3 = 0 AND n_tokens > 0").join(labels, "doc_id").collect()
    good, bad = ([r.difference for r in held_out if r.good == g] for g in (True, False))
    assert sum(g < b for g in good for b in bad) / (len(good) * len(bad)) > 0.8


def test_pair_losses_are_those_of_a_distribution():
    counts = np.random.default_rng(1).integers(0, 3, (30, 30))
    model = lm_scoring.PairModel.of(counts.sum(), 1e3, 30)
    shares = model.likelihood(counts, counts.sum(axis=1)[:, None], counts.sum(axis=0))
    assert np.allclose(shares.sum(axis=1), 1)


def test_tokens_of_texts(spark, piece_model):
    texts = [None, "", " \n", "The red fox", "the  RED\tfox", "xqzzy \u00e9 \U0001f642"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = [r[0] for r in docs.sort("doc_id").select(lm_scoring.token_numbers(F.col("text"), piece_model)).collect()]
    processor = token_counts.load_processor(piece_model)
    assert found == [[0, *(i + 1 for word in (t or "").lower().split() for i in processor.encode(word))] for t in texts]


@pytest.mark.parametrize("frequent", [1, 20, 1_000_000])
def test_losses_equal_those_worked_out_pair_by_pair(spark, monkeypatch, frequent):
    """Whether a pair is sent to all tasks or looked up by a shuffle makes no difference."""
    monkeypatch.setattr(lm_scoring, "FREQUENT", frequent)
    lines = [[0, 1, 2, 1, 2, 3], [0, 1, 2, 9, 1], [0, 3, 3, 3, 4], [0, 2, 1], [0, 1], [0, 7, 8, 2, 1, 1], [0], [0, 1, 2, 9, 1]]
    unseen = [[0, 1, 3, 50, 8], [0, 7, 2, 9]]
    schema = "doc_id long, tokens array<int>, wanted boolean"
    docs = spark.createDataFrame([(i, line, i < 2) for i, line in enumerate(lines)], schema)
    new = spark.createDataFrame([(i, line, False) for i, line in enumerate(unseen, len(lines))], schema)
    found = lm_scoring.score_documents(docs.unionByName(new), lm_scoring.fit_models(spark, docs)).collect()
    total = sum(len(line) - 1 for line in lines[:2])
    known = {token for line in lines for token in line[1:]}

    def loss(part, line, without):
        pairs = [p for other in part for p in zip(other, other[1:])]
        scale, smooth = total / len(pairs), lm_scoring.SMOOTHING
        for pair in zip(without, without[1:]):
            pairs.remove(pair)
        losses = []
        for a, b in zip(line, line[1:]):
            share = (scale * sum(y == b for _, y in pairs) + smooth / (len(known) + 1)) / (total + smooth)
            losses.append(-math.log((scale * pairs.count((a, b)) + smooth * share) / (scale * sum(x == a for x, _ in pairs) + smooth)))
        return sum(losses) / len(losses)

    assert len(found) == len(lines) + len(unseen)
    for row in found:
        line = [*lines, *unseen][row.doc_id]
        if len(line) == 1:
            assert (row.n_tokens, row.difference) == (0, None)
        else:
            assert row.n_tokens == len(line) - 1
            assert row.target_loss == pytest.approx(loss(lines[:2], line, line if row.doc_id < 2 else []))
            assert row.background_loss == pytest.approx(loss(lines, line, []))
