"""Seeded row samples of a bounded expected size, for fitting small models on the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STEPS = 1 << 30


def seeded_sample(df: DataFrame, key: str, rows: int, seed: int, total: int | None = None) -> DataFrame:
    """About ``rows`` rows of ``df``, the same ones in every run; all rows if there are fewer.

    A row is in the sample if the seeded hash of its key falls below a share
    set by the row count, so no task sorts or gathers the table.
    """
    total = df.count() if total is None else total
    if total <= rows:
        return df
    return df.where(F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(_STEPS)) < int(_STEPS * rows / total))


def seeded_sample_of_each(df: DataFrame, key: str, group: str, rows: int, seed: int) -> DataFrame:
    """About ``rows`` rows of ``df`` in all, as many of each value of ``group`` as of any other; all of a rarer value."""
    totals = {r[0]: r[1] for r in df.where(F.col(group).isNotNull()).groupBy(group).count().collect()}
    if not totals:
        return df.limit(0)
    shares = [F.lit(x) for value, n in totals.items() for x in (value, int(_STEPS * min(1, rows / len(totals) / n)))]
    return df.where(F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(_STEPS)) < F.create_map(*shares)[F.col(group)])


def seeded_window(text: Column, key: Column, chars: int, seed: int) -> Column:
    """``chars`` characters of a text from a seeded place anywhere in it; the whole text if shorter."""
    places = F.greatest(F.length(text) - chars, F.lit(0)) + 1
    return F.substring(text, F.pmod(F.xxhash64(F.lit(seed), key), places).cast("int") + 1, F.lit(chars))
