"""Feed discovery documents (manifests)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.functions.json import is_valid_json
from dockflow.schemas import manifest_feeds


def _parsed(manifests: DataFrame, lang: str) -> DataFrame:
    feeds = F.from_json("body", manifest_feeds(lang)).getField("data").getField(lang).getField("feeds")
    return manifests.select(
        "system_id", "fetched_at", "url", "body", is_valid_json("body").alias("is_json"), feeds.alias("feeds")
    )


def feed_manifest_scan(manifests: DataFrame, lang: str = "en") -> DataFrame:
    """One row per feed advertised under ``data.<lang>.feeds`` of each manifest.

    Names and addresses are kept as given. A manifest that is not valid JSON or
    lacks the language yields no rows; see :func:`manifest_problems`.
    """
    p = _parsed(manifests, lang).where(F.col("is_json") & F.col("feeds").isNotNull())
    return p.select("system_id", "fetched_at", F.inline("feeds")).select(
        "system_id", "fetched_at", "name", "url"
    )


def manifest_problems(manifests: DataFrame, lang: str = "en") -> DataFrame:
    """Manifests that fail to parse or have no feed list in the language."""
    p = _parsed(manifests, lang)
    return p.where(~F.col("is_json") | F.col("feeds").isNull()).select(
        "system_id",
        "fetched_at",
        "url",
        F.when(~F.col("is_json"), F.lit("malformed")).otherwise(F.lit(f"no_{lang}_feeds")).alias("problem"),
    )
