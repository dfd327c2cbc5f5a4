"""Continuous ingest of landed documents into bronze tables.

The source is a file stream over landed-document rows, so each landed file is
taken once and the checkpoint records which. Each document is judged on its
own: a malformed document is quarantined with its object name while the
other documents of its hour still load. Valid rows and quarantined documents
go to two file sinks, each with its own checkpoint; the file sink commits
every micro-batch atomically through its log, so a restart after a stop
neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from dockflow.functions.json import is_valid_json
from dockflow.operators.bronze import compact_documents, load_weather_documents
from dockflow.schemas import FOLDER_COLUMNS
from dockflow.sources.documents import documents_of_feed


def _sink(df: DataFrame, path: str, checkpoint: str, partition_by: list[str], available_now: bool) -> StreamingQuery:
    writer = (
        df.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .partitionBy(*partition_by)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def quarantine(docs: DataFrame, feed: str) -> DataFrame:
    """Documents of a feed that are not valid JSON, kept whole with their object name."""
    return documents_of_feed(docs, feed).where(~is_valid_json("body"))


def start_document_ingest(
    stream: DataFrame,
    feed: str,
    table: str,
    quarantine_path: str,
    checkpoint_root: str,
    available_now: bool = True,
) -> list[StreamingQuery]:
    """Start the bronze and quarantine sinks for one feed of a landed-document stream.

    ``station_status`` and ``system_alerts`` rows are partitioned by folder
    hour; ``weather`` rows by load day.
    """
    if feed == "weather":
        rows, keys = load_weather_documents(stream), ["ingest_date"]
    else:
        rows, keys = compact_documents(stream, feed), FOLDER_COLUMNS
    bad = quarantine(stream, feed).select("object_name", "feed", "poll_ts", "body", *FOLDER_COLUMNS)
    return [
        _sink(rows, table, f"{checkpoint_root}/rows", keys, available_now),
        _sink(bad, quarantine_path, f"{checkpoint_root}/quarantine", ["feed"], available_now),
    ]


def await_all(queries: list[StreamingQuery]) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


