"""Continuous cleaning of station polls into the silver station table.

Cleaning is row by row, so the stream keeps no state: each micro-batch is
cleaned and appended under its report-folder day by the file sink, whose
commit log makes the result exactly once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from dockflow.operators.silver import clean_station_status
from dockflow.sinks.tables import PART_DAY, with_part_day


def start_silver_stream(polls: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    rows = with_part_day(clean_station_status(polls), "data_date")
    writer = (
        rows.writeStream.format("parquet")
        .option("path", table)
        .option("checkpointLocation", checkpoint)
        .partitionBy(PART_DAY)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
