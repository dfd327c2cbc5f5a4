"""Where documents lie: the file and row they were read from.

A place tells apart documents that repeat an identifier, and is short enough
to send through a shuffle instead of the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LOCATOR = ("file", "row")


def with_locator(docs: DataFrame, names: tuple[str, str] = LOCATOR) -> DataFrame:
    """Add the place of each row of ``docs``, which is read from files, in place of columns of these names."""
    place = docs.metadataColumn("_metadata")
    return docs.withColumns({names[0]: place["file_path"], names[1]: place["row_index"]})


def rows_at(docs: DataFrame, places: DataFrame) -> DataFrame:
    """The rows of ``docs`` that lie at ``places``, with all columns of both but the places."""
    names = ("_place_file", "_place_row")
    found = places.withColumnsRenamed(dict(zip(LOCATOR, names)))
    return with_locator(docs, names).join(found, list(names)).drop(*names)
