"""Which fields the landed feeds carry, with which types of values, and since when."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.functions.json import is_valid_json

TYPES = {str: "string", bool: "boolean", type(None): "null", int: "integer", float: "decimal", dict: "object", list: "array"}


class Members(list):
    """An object's members in order, repeated names included."""


def count_fields(body: str) -> Counter:
    """How often each (path, type) occurs in a JSON text; list elements share the path ``<list>[]``."""
    # Numbers needn't be converted to be told apart; that would fail on very long ones.
    document = json.loads(body, object_pairs_hook=Members, parse_int=lambda _: 0, parse_float=lambda _: 0.0)
    found: Counter = Counter()
    left = [("", document)]
    while left:
        path, value = left.pop()
        if isinstance(value, Members):
            below = [(f"{path}.{name}" if path else name, member) for name, member in value]
        else:
            below = [(f"{path}[]", element) for element in value] if isinstance(value, list) else []
        found.update((at, "object" if isinstance(v, Members) else TYPES[type(v)]) for at, v in below)
        left += [(at, v) for at, v in below if isinstance(v, list)]
    return found


def feed_field_drift(docs: DataFrame) -> DataFrame:
    """Per feed, field path and value type: values, documents, and the first and last poll that had them.

    All members and elements at any depth of valid documents count. A number
    written with a point or exponent is ``decimal``, any other ``integer``. Each
    document is reduced to one row per path and type where it is read.
    """

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [
                (feed, poll_ts, path, kind, n)
                for feed, poll_ts, body in batch.itertuples(index=False)
                for (path, kind), n in count_fields(body).items()
            ]
            yield pd.DataFrame(rows, columns=["feed", "poll_ts", "field_path", "value_type", "n"])

    valid = docs.where(is_valid_json("body")).select("feed", "poll_ts", "body")
    fields = valid.mapInPandas(walk, "feed string, poll_ts timestamp, field_path string, value_type string, n long")
    return fields.groupBy("feed", "field_path", "value_type").agg(
        F.sum("n").alias("n_values"),
        F.count("*").alias("n_documents"),
        F.min("poll_ts").alias("first_poll_ts"),
        F.max("poll_ts").alias("last_poll_ts"),
    )
