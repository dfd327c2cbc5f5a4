"""Clean a corpus and mix it for training.

``STAGES`` lists the steps in order. Each takes the session, the documents its
predecessor kept and the data folder, and returns the documents it keeps with
all of their columns; the last one adds ``copies``, how often the mix takes a
document. ``run`` stores every stage's result under the shared working folder
and reads it again for the next, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.llm.decontamination import mark_contamination
from dockflow.llm.exact_dedup import drop_exact_duplicates
from dockflow.llm.language_id import UNDETERMINED, fit_language_network, language_of
from dockflow.llm.locators import LOCATOR, rows_at
from dockflow.llm.mixing import mix_sources
from dockflow.llm.simhash import near_duplicates
from dockflow.sinks.tables import stage
from dockflow.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose language can't be told, and write the predicted one where ``lang`` is null.

    That goes for null texts and texts without a letter. The network learns
    from the documents that have a ``lang``. If none has one, there is nothing
    to judge by but letters.
    """
    network = fit_language_network(docs)
    if not network.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    judged = docs.select(F.struct(*docs.columns).alias("doc"), language_of(F.col("text"), network).alias("found"))
    told = judged.where(F.col("found.lang_pred") != UNDETERMINED)
    lang = F.coalesce("doc.lang", "found.lang_pred").alias("lang")
    return told.select(*[lang if c == "lang" else F.col("doc")[c].alias(c) for c in docs.columns])


def keep_one_of_each_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose text, white space aside, another one has."""
    return drop_exact_duplicates(spark, docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group linked by fingerprints of 3-word shingles within 2 bits."""
    return rows_at(docs, near_duplicates(spark, docs, shingle=3, distance=2).where("kept").select(*LOCATOR))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    judged = docs.select(F.struct(*docs.columns).alias("doc"), "text")
    marked = mark_contamination(judged, read_table(spark, data_dir, "benchmark"))
    return marked.where(F.size("passages") == 0).select("doc.*")


def mix_to_target_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take documents so that sources meet their weights; ``copies`` says how often each is repeated."""
    taken = mix_sources(spark, docs).where("copies > 0").select(*LOCATOR, "copies")
    return rows_at(docs.drop("copies"), taken)


STAGES = [
    ("language identification", keep_known_languages),
    ("exact deduplication", keep_one_of_each_text),
    ("near deduplication", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mixing", mix_to_target_weights),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = read_table(spark, data_dir, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, data_dir), spark, name.replace(" ", "-"))
    return docs
