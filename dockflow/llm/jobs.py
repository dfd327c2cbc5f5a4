"""Runnable corpus jobs: each takes a session and a data folder and returns its result.

A data folder holds ``documents`` (``doc_id``, ``text``, ``lang``, ``source``,
``n_chars``), ``labels`` (``doc_id``, ``quality``, ``toxic``) and ``benchmark``
(``item_id``, ``text``) as ``<name>.parquet``. Every job works on all rows and whole texts.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.llm import (
    decontamination,
    exact_dedup,
    language_id,
    licenses,
    lm_scoring,
    mixing,
    quality,
    repetition,
    simhash,
    token_counts,
)
from dockflow.sources.tables import read_table

#: Up to this many document ids (8 bytes each) are sent to every task; more are joined by a shuffle.
BROADCAST_IDS = 4_000_000


def fold(folds: int) -> Column:
    """A document's fold, from the checksum of its id written as text."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def piece_vocabulary(path: str | None = None) -> bytes:
    """A tokenizer's model file; by default the piece vocabulary in ``$TOKENIZER_DIR``."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).read_bytes()


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from labelled documents outside fold 0 of 5."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(fold(5) != 0)
    scored = quality.score_quality(docs, quality.fit_quality(docs, labels))
    return scored.select("doc_id", (fold(5) == 0).alias("held_out"), "score", "predicted")


def document_token_counts(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Tokens of every document under a piece vocabulary; by default the one in ``$TOKENIZER_DIR``."""
    return token_counts.count_tokens(read_table(spark, data_dir, "documents"), piece_vocabulary(model_path))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from documents outside fold 2 of 4."""
    docs = read_table(spark, data_dir, "documents")
    network = language_id.fit_language_network(docs.where(fold(4) != 2).select("doc_id", "text", "lang"))
    found = language_id.identify_languages(docs.select("doc_id", "text"), network)
    return found.select("doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score")


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the document of the same text that stays in its place."""
    found = exact_dedup.exact_duplicates(spark, read_table(spark, data_dir, "documents"))
    return found.withColumnRenamed("text_digest", "text_sha256")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint of 3-word shingles and its group of fingerprints linked within 2 bits."""
    return simhash.near_duplicates(spark, read_table(spark, data_dir, "documents"), shingle=3, distance=2)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix with source weights 5, 2, 1 in turn takes."""
    mixed = mixing.mix_sources(spark, read_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per document and benchmark item found in it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    marked = decontamination.mark_contamination(docs, read_table(spark, data_dir, "benchmark"))
    return marked.select("doc_id", F.inline("passages"))


def document_repetition(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much every document repeats itself, and whether it is kept for that."""
    return repetition.judge_repetition(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences whose notices each document holds."""
    return licenses.find_licenses(read_table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """How much more every document resembles the good, non-toxic labelled documents than the whole corpus."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    wanted = read_table(spark, data_dir, "labels").where("quality = 1 AND toxic = 0").select("doc_id", F.lit(True).alias("wanted")).distinct()
    if wanted.count() <= BROADCAST_IDS:
        wanted = F.broadcast(wanted)
    return lm_scoring.score_against_target(spark, docs.join(wanted, "doc_id", "left"), F.col("wanted"), piece_vocabulary(model_path))
