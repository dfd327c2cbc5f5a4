"""Declared schemas of the landed documents and tables.

Station counts are read as doubles so that ``4`` and ``4.0`` agree, and flags
as text so that ``1`` and ``true`` both survive; the silver layer rounds and
casts them. Weather follows the fixed nested load schema.
"""

from __future__ import annotations

from pyspark.sql import types as T

FOLDER_COLUMNS = ["year", "month", "day", "hour"]

VEHICLE_TYPES = T.ArrayType(
    T.StructType(
        [
            T.StructField("vehicle_type_id", T.StringType()),
            T.StructField("count", T.LongType()),
        ]
    )
)

STATION_RECORD = T.StructType(
    [
        T.StructField("station_id", T.StringType()),
        T.StructField("last_reported", T.LongType()),
        T.StructField("num_docks_available", T.DoubleType()),
        T.StructField("num_docks_disabled", T.DoubleType()),
        T.StructField("num_bikes_available", T.DoubleType()),
        T.StructField("num_bikes_disabled", T.DoubleType()),
        T.StructField("num_ebikes_available", T.DoubleType()),
        T.StructField("num_scooters_available", T.DoubleType()),
        T.StructField("num_scooters_unavailable", T.DoubleType()),
        T.StructField("is_installed", T.StringType()),
        T.StructField("is_renting", T.StringType()),
        T.StructField("is_returning", T.StringType()),
        T.StructField("vehicle_types_available", VEHICLE_TYPES),
    ]
)

ALERT_RECORD = T.StructType(
    [
        T.StructField("alert_id", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("summary", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("station_ids", T.ArrayType(T.StringType())),
        T.StructField("last_updated", T.LongType()),
        T.StructField(
            "times",
            T.ArrayType(
                T.StructType(
                    [T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]
                )
            ),
        ),
    ]
)

# The envelope key that holds the records of each dynamic feed.
RECORD_KEYS = {"station_status": "stations", "system_alerts": "alerts"}
RECORD_SCHEMAS = {"station_status": STATION_RECORD, "system_alerts": ALERT_RECORD}
DYNAMIC_FEEDS = ["station_status", "system_alerts"]


def envelope(feed: str) -> T.StructType:
    """``{"data": {<key>: [record, ...]}}`` for one dynamic feed."""
    key = RECORD_KEYS[feed]
    return T.StructType(
        [
            T.StructField(
                "data",
                T.StructType([T.StructField(key, T.ArrayType(RECORD_SCHEMAS[feed]))]),
            )
        ]
    )


# Counts records without materialising any of their fields.
RECORD_COUNT_ENVELOPE = T.StructType(
    [
        T.StructField(
            "data",
            T.StructType(
                [
                    T.StructField("stations", T.ArrayType(T.StructType([]))),
                    T.StructField("alerts", T.ArrayType(T.StructType([]))),
                ]
            ),
        )
    ]
)

PRECIPITATION = T.StructType(
    [T.StructField("1h", T.DoubleType()), T.StructField("3h", T.DoubleType())]
)

WEATHER_DOCUMENT = T.StructType(
    [
        T.StructField("cod", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("dt", T.LongType()),
        T.StructField("base", T.StringType()),
        T.StructField("timezone", T.LongType()),
        T.StructField("visibility", T.LongType()),
        T.StructField("clouds", T.StructType([T.StructField("all", T.LongType())])),
        T.StructField(
            "wind",
            T.StructType(
                [
                    T.StructField("gust", T.DoubleType()),
                    T.StructField("deg", T.LongType()),
                    T.StructField("speed", T.DoubleType()),
                ]
            ),
        ),
        T.StructField(
            "sys",
            T.StructType(
                [
                    T.StructField("sunset", T.LongType()),
                    T.StructField("id", T.LongType()),
                    T.StructField("sunrise", T.LongType()),
                    T.StructField("country", T.StringType()),
                    T.StructField("type", T.LongType()),
                ]
            ),
        ),
        T.StructField(
            "main",
            T.StructType(
                [
                    T.StructField("grnd_level", T.LongType()),
                    T.StructField("pressure", T.LongType()),
                    T.StructField("sea_level", T.LongType()),
                    T.StructField("temp", T.DoubleType()),
                    T.StructField("temp_max", T.DoubleType()),
                    T.StructField("temp_min", T.DoubleType()),
                    T.StructField("humidity", T.LongType()),
                    T.StructField("feels_like", T.DoubleType()),
                ]
            ),
        ),
        T.StructField(
            "coord",
            T.StructType([T.StructField("lat", T.DoubleType()), T.StructField("lon", T.DoubleType())]),
        ),
        T.StructField("rain", PRECIPITATION),
        T.StructField("snow", PRECIPITATION),
        T.StructField(
            "weather",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("description", T.StringType()),
                        T.StructField("icon", T.StringType()),
                        T.StructField("main", T.StringType()),
                        T.StructField("id", T.LongType()),
                    ]
                )
            ),
        ),
    ]
)

FOLDER_FIELDS = [T.StructField(c, T.StringType()) for c in FOLDER_COLUMNS]

BRONZE_STATION_STATUS = T.StructType(STATION_RECORD.fields + FOLDER_FIELDS)
BRONZE_SYSTEM_ALERTS = T.StructType(ALERT_RECORD.fields + FOLDER_FIELDS)
BRONZE_WEATHER = T.StructType(
    WEATHER_DOCUMENT.fields + FOLDER_FIELDS + [T.StructField("ingest_date", T.DateType())]
)

FEED_DOCUMENTS = T.StructType(
    [
        T.StructField("object_name", T.StringType()),
        T.StructField("feed", T.StringType()),
        T.StructField("poll_ts", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
    + FOLDER_FIELDS
)

FEED_MANIFESTS = T.StructType(
    [
        T.StructField("system_id", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("url", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)


def manifest_feeds(lang: str) -> T.StructType:
    """``{"data": {<lang>: {"feeds": [{name, url}, ...]}}}``."""
    feed = T.StructType([T.StructField("name", T.StringType()), T.StructField("url", T.StringType())])
    return T.StructType(
        [
            T.StructField(
                "data",
                T.StructType(
                    [
                        T.StructField(
                            lang, T.StructType([T.StructField("feeds", T.ArrayType(feed))])
                        )
                    ]
                ),
            )
        ]
    )
