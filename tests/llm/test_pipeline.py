"""The corpus pipeline over odd documents: each stage keeps the columns and takes effect."""

from __future__ import annotations

import os

import corpus_pipeline


def test_stages_clean_and_mix(spark, scratch, invented_words):
    long, passage = invented_words(300, 1), invented_words(40, 2)
    rows = [(i, invented_words(100 + i, i), "xx", f"s{i % 3}", 0) for i in range(10, 60)]
    rows += [(1, long, "xx", "s0", 0), (2, long + " ", None, None, 0), (3, long.upper(), "xx", "s1", 0)]
    rows += [(4, None, None, "s0", None), (5, "1 2 3", "xx", "s0", 5), (6, f"{passage} and more", "xx", "s0", 0)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(os.path.join(scratch, "documents.parquet"))
    spark.createDataFrame([(7, passage)], "item_id long, text string").write.parquet(os.path.join(scratch, "benchmark.parquet"))
    docs, ids = spark.read.parquet(os.path.join(scratch, "documents.parquet")), []
    for name, apply in corpus_pipeline.STAGES[:-1]:
        path = os.path.join(scratch, name)
        apply(spark, docs, scratch).write.parquet(path)
        docs = spark.read.parquet(path)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        ids.append({r.doc_id for r in docs.collect()} - set(range(10, 60)))
    assert ids == [{1, 2, 3, 6}, {2, 3, 6}, {2, 6}, {2}]
    assert {r.lang for r in docs.collect()} == {"xx"}, "document 2 has no language of its own"
    mixed = corpus_pipeline.run(spark, scratch)
    assert "copies" in mixed.columns and mixed.where("copies NOT BETWEEN 1 AND 3").count() == 0 and mixed.count() > 0
    assert corpus_pipeline.keep_known_languages(spark, docs.limit(0), scratch).count() == 0


def test_missing_languages_are_told_from_the_text(spark, scratch, invented_words):
    other = "ßü öt çé gh wq zz"
    rows = [(i, invented_words(80, i, *[other][: i % 2]), "yx"[i % 2 == 0] if i < 60 else None, i) for i in range(80)]
    docs = spark.createDataFrame([*rows, (99, "1 2", None, 0)], "doc_id long, text string, lang string, passages int")
    kept = corpus_pipeline.keep_known_languages(spark, docs, scratch)
    assert kept.columns == docs.columns
    assert {r.doc_id: r.lang for r in kept.collect()} == {i: "yx"[i % 2 == 0] for i in range(80)}
