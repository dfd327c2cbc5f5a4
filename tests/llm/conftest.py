from __future__ import annotations

import os
import random
import uuid

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture()
def stored(spark, scratch):
    """Write rows to files in two parts and read them back, as operators that locate documents need them."""

    def store(rows, schema):
        path = os.path.join(scratch, uuid.uuid4().hex)
        spark.createDataFrame(rows, schema).repartition(2).write.parquet(path)
        return spark.read.parquet(path)

    return store


@pytest.fixture(scope="session")
def invented_words():
    """Sentences of words made up for the tests; ``style`` picks the syllables."""

    def make(count: int, seed: int, style: str = "ka lo mi tu re sa vo ne di pa") -> str:
        rng = random.Random(seed)
        syllables = style.split()
        return " ".join("".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(count))

    return make
