"""Strict casts used by the silver layer."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_to_long(c: Column | str) -> Column:
    """Round half away from zero, then cast to long: 2.5 -> 3, -2.5 -> -3, null stays null.

    The fraction ``|x| - floor(|x|)`` is exact in double arithmetic, so the
    result equals decimal half-up rounding of the stored value while staying
    in cheap double operations.
    """
    x = F.col(c) if isinstance(c, str) else c
    magnitude = F.abs(x)
    whole = F.floor(magnitude)
    rounded = whole + F.when(magnitude - whole >= 0.5, F.lit(1)).otherwise(F.lit(0))
    return F.when(x < 0, -rounded).otherwise(rounded).cast("long")


def text_to_long(c: Column | str) -> Column:
    """Zero-padded folder text to a number: ``"02"`` -> 2."""
    return (F.col(c) if isinstance(c, str) else c).cast("long")


def zero_if_null(c: Column | str) -> Column:
    """Default a missing measure to 0 of its own type."""
    return F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit(0))


def flag_to_boolean(c: Column | str) -> Column:
    """Status flag text to boolean.

    ``true``/``false`` are taken by name; integer text is true when non-zero,
    so ``1`` is true and ``0`` false. Anything else, and null, gives null.
    """
    raw = F.col(c) if isinstance(c, str) else c
    text = F.lower(F.trim(raw))
    return (
        F.when(raw == "1", F.lit(True))
        .when(raw == "0", F.lit(False))
        .when(text == "true", F.lit(True))
        .when(text == "false", F.lit(False))
        .when(text.rlike(r"^[+-]?[0-9]+$"), text.rlike("[1-9]"))
    )
