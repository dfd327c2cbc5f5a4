"""JSON text checks that stay inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

END_MARK = "end of document"
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_valid_json(body: Column | str) -> Column:
    """True when the text is one complete JSON value.

    The text is parsed as an array's first element, with a mark as its second,
    so a truncated document, text after the value and a second value all give
    false, as do single quotes. Pretty-printed text is valid.
    """
    b = F.col(body) if isinstance(body, str) else body
    marked = F.from_json(F.concat(F.lit("["), b, F.lit(f',"{END_MARK}"]')), "array<string>", STRICT)
    return F.coalesce((F.size(marked) == 2) & (F.get(marked, F.lit(1)) == END_MARK), F.lit(False))
