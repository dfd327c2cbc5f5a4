"""The history of records that are landed again and again as whole lists."""

from __future__ import annotations

import json
from collections.abc import Iterator
from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockflow.functions.json import is_valid_json

#: The list of each static feed and the member that names its records.
STATIC_RECORDS = {
    "station_information": ("stations", "station_id"),
    "system_regions": ("regions", "region_id"),
    "vehicle_types": ("vehicle_types", "vehicle_type_id"),
    "system_pricing_plans": ("plans", "plan_id"),
}
LISTED = "feed string, poll_ts timestamp, object_name string, pos int, record_id string, record string, fields map<string,string>"


def plain_number(text: str) -> int | float | str:
    """The number without what doesn't change its value, so that 4, 4.0 and 4e0 are one."""
    number = Decimal(text)
    if number == number.to_integral_value() and number.adjusted() < 300:
        return int(number)
    return float(number) if number.adjusted() < 300 else text


def as_text(value: object) -> str:
    """JSON text that is equal for equal values."""
    return json.dumps(value, sort_keys=True, ensure_ascii=False)


def listed_records(body: str, key: str, id_field: str) -> list[tuple[int, str | None, str, dict[str, str]]]:
    """Place, id, text and the texts of all members of each record in ``data.<key>``."""
    document = json.loads(body, parse_float=plain_number, parse_int=plain_number)
    data = document.get("data") if isinstance(document, dict) else None
    records = data.get(key) if isinstance(data, dict) else None
    found = []
    for pos, record in enumerate(records if isinstance(records, list) else []):
        record = record if isinstance(record, dict) else {}
        name = record.get(id_field)
        members = {k: as_text(v) for k, v in record.items()}
        found.append((pos, name if name is None or isinstance(name, str) else members[id_field], as_text(record), members))
    return found


def static_record_history(docs: DataFrame, feeds: dict[str, tuple[str, str]] = STATIC_RECORDS) -> DataFrame:
    """One row per version of each record of the static feeds, with its time of validity and what changed.

    The valid documents of a feed that list records at one ``poll_ts`` are a
    snapshot. A version lasts as long as successive snapshots hold the id with
    equal values; the order of members, white space and ways to write a number
    don't count. ``valid_to`` is the next snapshot after it, null if there is
    none. Of records that share an id in a snapshot, the first of the smallest
    object name counts; records without an id are dropped.
    """

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [
                (feed, poll_ts, name, *record)
                for feed, poll_ts, name, body in batch.itertuples(index=False)
                for record in listed_records(body, *feeds[feed])
            ]
            yield pd.DataFrame(rows, columns=["feed", "poll_ts", "object_name", "pos", "record_id", "record", "fields"])

    static = docs.where(F.col("feed").isin(list(feeds)) & is_valid_json("body"))
    listed = static.select("feed", "poll_ts", "object_name", "body").mapInPandas(walk, LISTED)

    by_time = Window.partitionBy("feed").orderBy("poll_ts")
    snapshots = listed.select("feed", "poll_ts").distinct()
    snapshots = snapshots.select("*", F.row_number().over(by_time).alias("snapshot"), F.lead("poll_ts").over(by_time).alias("next_poll_ts"))
    first = F.min_by(F.struct("record", "fields"), F.struct("object_name", "pos")).alias("held")
    held = listed.where("record_id IS NOT NULL").groupBy("feed", "record_id", "poll_ts").agg(first).join(snapshots, ["feed", "poll_ts"])

    by_id = Window.partitionBy("feed", "record_id").orderBy("snapshot")
    goes_on = (F.lag("snapshot").over(by_id) == F.col("snapshot") - 1) & (F.lag("held.record").over(by_id) == F.col("held.record"))
    versions = (
        held.withColumn("starts", (~F.coalesce(goes_on, F.lit(False))).cast("int"))
        .withColumn("version", F.sum("starts").over(by_id))
        .groupBy("feed", "record_id", "version")
        .agg(
            F.min("poll_ts").alias("valid_from"),
            F.max_by("next_poll_ts", "snapshot").alias("valid_to"),
            F.any_value("held").alias("held"),
        )
    )
    before = F.lag("held.fields").over(Window.partitionBy("feed", "record_id").orderBy("version"))
    fields = versions.select("*", "held.record", "held.fields", before.alias("before"))
    names = F.array_sort(F.array_union(F.map_keys("fields"), F.map_keys("before")))
    changed = F.filter(names, lambda k: ~F.col("fields")[k].eqNullSafe(F.col("before")[k])).alias("changed_fields")
    return fields.select("feed", "record_id", "valid_from", "valid_to", "record", changed)
