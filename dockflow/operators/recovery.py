"""Station records of folder hours that a malformed document kept from being compacted."""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.functions.json import is_valid_json
from dockflow.operators.bronze import explode_records, failed_hours
from dockflow.schemas import FOLDER_COLUMNS, RECORD_KEYS
from dockflow.sources.documents import documents_of_feed

#: A string, which may lack its end, a mark, or a literal.
TOKEN = re.compile(r'"(?:[^"\\]|\\.)*(?P<unended>\\?\Z)?"?|[{}\[\]:,]|[^\s"{}\[\]:,]+', re.DOTALL)
#: What can make the last, unfinished token whole: a literal, a number, an escape or the end of a string.
TOKEN_ENDS = ["", "0", *("true"[i:] for i in (1, 2, 3)), *("false"[i:] for i in (1, 2, 3, 4)), *("null"[i:] for i in (1, 2, 3))]
STRING_ENDS = ['"', 'n"', *("0" * n + '"' for n in (1, 2, 3, 4))]
#: What can follow it before the open brackets are closed.
FOLLOWING = ["", "0", ":0", '"":0']


def cut_records(body: str, key: str) -> str | None:
    """A document with the whole elements of ``data.<key>`` that a cut-off ``body`` still holds.

    Null if no text added at the end could make ``body`` valid JSON: that is
    tried with what can end its last token and then closes all open brackets.
    """
    open_at: list[tuple[str, str | None]] = []
    name, expects_name, start, whole, ends = None, False, 0, [], TOKEN_ENDS
    for token in TOKEN.finditer(body):
        text = token[0]
        if token["unended"] is not None:
            ends = STRING_ENDS
        elif text in "{[":
            if [n for _, n in open_at] == [None, "data", key] and text == "{":
                start = token.start()
            open_at.append((text, name))
            name, expects_name = None, text == "{"
        elif text in "}]":
            if not open_at or open_at.pop()[0] != {"}": "{", "]": "["}[text]:
                return None
            if [n for _, n in open_at] == [None, "data", key] and text == "}":
                whole.append(body[start : token.end()])
        elif text == ",":
            name, expects_name = None, bool(open_at) and open_at[-1][0] == "{"
        elif text[0] == '"' and expects_name:
            name, expects_name = json.loads(text, strict=False), False
    closing = "".join({"{": "}", "[": "]"}[bracket] for bracket, _ in reversed(open_at))
    for last in ends:
        for following in FOLLOWING:
            try:
                json.loads(body + last + following + closing)
            except ValueError:
                continue
            return f'{{"data":{{"{key}":[{",".join(whole)}]}}}}'
    return None


def recover_failed_hours(docs: DataFrame, feed: str = "station_status") -> DataFrame:
    """Records of ``feed`` from the hours that compaction leaves out for a malformed document.

    Valid documents of such an hour yield all their records, and those that are
    cut off the ones they still hold whole (``was_cut``). Other malformed
    documents yield nothing. Fields and folder columns are those of the
    compacted table.
    """

    @F.pandas_udf("string")
    def repaired(bodies: pd.Series) -> pd.Series:
        return bodies.map(lambda body: cut_records(body, RECORD_KEYS[feed]))

    mine = documents_of_feed(docs, feed)
    lost = mine.join(failed_hours(mine).drop("feed"), FOLDER_COLUMNS, "left_semi").withColumn("was_cut", ~is_valid_json("body"))
    whole = lost.where("NOT was_cut")
    cut = lost.where("was_cut").withColumn("body", repaired("body")).where("body IS NOT NULL")
    return explode_records(whole.unionByName(cut), feed, keep=("object_name", "was_cut"))
