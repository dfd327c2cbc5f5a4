"""Exact token counts of whole texts by a map-side lookup of pre-token lengths.

In a piece vocabulary whose pieces hold the space mark only at their start, no
merge crosses from a word into the space after it. A text's token count is
therefore the sum over its pre-tokens, each a run of spaces with the word that
follows. Lengths are looked up in two tiers: a broadcast table of frequent
pre-tokens (the words of the vocabulary itself, so its size is bounded by the
vocabulary), then a cache in each Python worker that encodes a pre-token once
and remembers its length. Texts are never shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
PRE_TOKEN = re.compile(f"[ {SPACE}]*[^ {SPACE}]+|[ {SPACE}]+")
IRREGULAR = re.compile(f"^ |  | $|{SPACE}")
CACHE_ENTRIES = 500_000


def load_processor(model: bytes):
    """A tokenizer from the bytes of its model file; refuses one whose pieces cross word ends."""
    import sentencepiece

    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = (processor.id_to_piece(i) for i in range(processor.get_piece_size()))
    if any(SPACE in piece.lstrip(SPACE) for piece in pieces):
        raise ValueError("the vocabulary has pieces that run over a word's end; pre-tokens can't be counted apart")
    return processor


def frequent_lengths(model: bytes) -> dict[str, int]:
    """Token counts of the words that the vocabulary lists."""
    processor = load_processor(model)
    pieces = [processor.id_to_piece(i) for i in range(processor.get_piece_size())]
    words = [p[1:] for p in pieces if p[0] == SPACE and p[1:].strip(SPACE)]
    return dict(zip(words, map(len, processor.encode(words, num_threads=1))))


class LengthCache(dict):
    """Pre-token lengths: the frequent ones, and those encoded since; starts over when full.

    A key is a pre-token without its first space, which the tokenizer adds.
    """

    def __init__(self, model: bytes, frequent: dict[str, int], entries: int = CACHE_ENTRIES):
        super().__init__(frequent)
        self.processor, self.frequent, self.entries = load_processor(model), frequent, entries

    def __missing__(self, word: str) -> int:
        length = len(self.processor.encode(word)) if word else 1
        if len(self) >= self.entries + len(self.frequent):
            self.clear()
            self.update(self.frequent)
        self[word] = length
        return length

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        if IRREGULAR.search(text):
            words = [word[1:] for word in PRE_TOKEN.findall(" " + text)]
        else:
            words = text.split(" ")
        return sum(map(self.__getitem__, words))


_worker_caches: dict[int, LengthCache] = {}


def token_count(text: Column, model: bytes) -> Column:
    """Tokens of a text, without begin, end or added special tokens; null and empty texts have 0."""
    from pyspark.sql import SparkSession

    context = SparkSession.active().sparkContext
    shared = context.broadcast((model, frequent_lengths(model)))
    identity = hash(model)

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cache = _worker_caches.get(identity)
        if cache is None:
            _worker_caches.clear()
            cache = _worker_caches[identity] = LengthCache(*shared.value)
        for texts in batches:
            yield pa.array((cache.count(t.as_py()) for t in texts), pa.int64(), size=len(texts))

    return count(text)


def count_tokens(docs: DataFrame, model: bytes, limit: int = 4096) -> DataFrame:
    """Per document: ``doc_id``, UTF-8 bytes, tokens, and whether the tokens exceed ``limit``.

    Null and empty texts have 0 bytes and 0 tokens. Repeated rows are counted
    each; an empty table gives no rows; other columns of ``docs`` are ignored.
    """
    counted = docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(F.col("text"), model).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
