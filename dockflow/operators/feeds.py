"""Feed discovery, fetch planning, fetching and landing.

A manifest advertises feeds by name and address. Two names are dynamic
(polled each minute and landed in hour folders); every other name, including
names never seen before, is static (polled daily and landed in day folders).
Payloads are landed verbatim as rows ``(feed, poll_ts, object_name, body)``
partitioned by their feed and folder values.
"""

from __future__ import annotations

import urllib.parse
import urllib.request
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockflow.functions.clock import parts_of
from dockflow.functions.json import is_valid_json
from dockflow.functions.paths import DYNAMIC_ROOT, STATIC_ROOT, WEATHER_ROOT, object_prefix, url_path, weather_request_path
from dockflow.schemas import DYNAMIC_FEEDS, manifest_feeds
from dockflow.sinks.tables import append_partitioned


def dynamic_feeds(feeds: DataFrame, names: list[str] = DYNAMIC_FEEDS) -> DataFrame:
    """Feeds polled each minute."""
    return feeds.where(F.col("name").isin(names))


def static_feeds(feeds: DataFrame, names: list[str] = DYNAMIC_FEEDS) -> DataFrame:
    """Every other feed, including names never seen before."""
    return feeds.where(~F.col("name").isin(names) | F.col("name").isNull())


def feed_endpoint_plan(feeds: DataFrame, dynamic: list[str] = DYNAMIC_FEEDS, with_host: bool = False) -> DataFrame:
    """What to poll for each advertised feed: grain, request path and landing file prefix.

    ``feeds`` holds ``system_id, fetched_at, name, url`` rows of the manifest
    scan. Folder and file times come from the fetch time truncated to the
    minute (UTC). ``with_host`` gives the full address in place of its path.
    """
    is_dynamic = F.col("name").isin(dynamic)
    t = F.date_trunc("minute", "fetched_at")
    prefix = F.when(is_dynamic, object_prefix(F.lit(DYNAMIC_ROOT), F.col("name"), t, True)).otherwise(
        object_prefix(F.lit(STATIC_ROOT), F.col("name"), t, False)
    )
    return feeds.select(
        "system_id",
        "fetched_at",
        "name",
        F.when(is_dynamic, F.lit("hour")).otherwise(F.lit("day")).alias("grain"),
        (F.col("url") if with_host else url_path("url")).alias("endpoint"),
        prefix.alias("object_prefix"),
    )


def manifest_feed_changes(manifests: DataFrame, lang: str = "en") -> DataFrame:
    """Feeds added to or removed from a system's manifest between consecutive readable fetches."""
    feeds = F.from_json("body", manifest_feeds(lang)).getField("data").getField(lang).getField("feeds")
    readable = manifests.select(
        "system_id",
        "fetched_at",
        "url",
        F.length("body").alias("body_length"),
        is_valid_json("body").alias("ok"),
        F.array_sort(F.array_distinct(F.transform(feeds, lambda f: f.getField("name")))).alias("names"),
    ).where(F.col("ok") & F.col("names").isNotNull())
    w = Window.partitionBy("system_id").orderBy("fetched_at", "url", "body_length")
    return (
        readable.select(
            "system_id",
            "fetched_at",
            "names",
            F.lag("fetched_at").over(w).alias("prev_fetched_at"),
            F.lag("names").over(w).alias("prev_names"),
        )
        .where(F.col("prev_names").isNotNull() & (F.col("names") != F.col("prev_names")))
        .select(
            "system_id",
            "fetched_at",
            "prev_fetched_at",
            F.array_sort(F.array_except("names", "prev_names")).alias("added"),
            F.array_sort(F.array_except("prev_names", "names")).alias("removed"),
        )
    )


def weather_request_build(sites: DataFrame) -> DataFrame:
    """The metric current-weather request path of every configured site."""
    return sites.select("city_id", weather_request_path("lat", "lon").alias("path"))


# ---- fetching ---------------------------------------------------------------------------


class HttpTransport:
    """GET an address and return the body as text.

    Full addresses go to the host they name, so one transport serves the feeds
    of many systems. With a ``base_url``, only their path is used, below it;
    ``file://`` base URLs read local or mounted files, which serves recorded
    payloads. ``params`` are appended to the query string by the transport, so
    values such as an API key never enter a table.
    """

    def __init__(self, base_url: str = "", params: dict[str, str] | None = None, timeout: float = 30.0):
        self.base_url = base_url.rstrip("/")
        self.params = dict(params or {})
        self.timeout = timeout

    def url(self, address: str) -> str:
        parts = urllib.parse.urlsplit(address)
        if self.base_url.startswith("file:"):
            return self.base_url + parts.path
        url = self.base_url + urllib.parse.urlunsplit(("", "", *parts[2:])) if self.base_url else address
        if self.params:
            sep = "&" if "?" in url else "?"
            url = url + sep + urllib.parse.urlencode(self.params)
        return url

    def __call__(self, address: str) -> str:
        with urllib.request.urlopen(self.url(address), timeout=self.timeout) as resp:
            return resp.read().decode("utf-8")


def endpoint_fetch(plan: DataFrame, transport, partitions: int | None = None) -> DataFrame:
    """Fetch every planned endpoint once and keep the body verbatim.

    Requests are spread over tasks by ``repartition`` and issued from each
    task's Python worker. A request that fails gives a null ``body`` and the
    kind of ``error`` with its status code, so one broken endpoint is reported
    instead of stopping the batch. The exception's text isn't kept, since it
    can hold the request with its key. ``plan`` needs ``endpoint``; its columns
    are kept.
    """
    plan = plan.repartition(partitions or plan.sparkSession.sparkContext.defaultParallelism)
    schema = T.StructType(
        plan.schema.fields + [T.StructField("body", T.StringType()), T.StructField("error", T.StringType())]
    )

    def call(path):
        try:
            return transport(path), None
        except Exception as exc:  # the failure is reported per endpoint
            return None, " ".join(str(x) for x in (type(exc).__name__, getattr(exc, "code", None)) if x)

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            results = [call(p) for p in pdf["endpoint"]]
            pdf = pdf.copy()
            pdf["body"] = [r[0] for r in results]
            pdf["error"] = [r[1] for r in results]
            yield pdf

    return plan.mapInPandas(fetch, schema)


def landed_rows(fetched: DataFrame, poll_ts: F.Column, with_hour: bool) -> DataFrame:
    """Shape fetched payloads as landed-document rows with a unique object name each."""
    parts = parts_of(poll_ts)
    name = F.concat(F.col("object_prefix"), F.expr("uuid()"), F.lit(".json"))
    return fetched.select(
        *(c for c in ("system_id",) if c in fetched.columns),
        name.alias("object_name"),
        F.col("name").alias("feed"),
        poll_ts.alias("poll_ts"),
        "body",
        "error",
        parts["year"].alias("year"),
        parts["month"].alias("month"),
        parts["day"].alias("day"),
        (parts["hour"] if with_hour else F.lit(None).cast("string")).alias("hour"),
    )


def land(payloads: DataFrame, root: str, grain: str) -> None:
    """Append payloads under ``system_id`` (if they have one), ``feed`` and zero-padded ``year/month/day[/hour]`` folders.

    Failed fetches (null body) are not landed.
    """
    keys = [*(c for c in ("system_id",) if c in payloads.columns), "feed", "year", "month", "day"] + (["hour"] if grain == "hour" else [])
    out = payloads.where(F.col("body").isNotNull())
    out = out if grain == "hour" else out.drop("hour")
    append_partitioned(out, root, keys)


def land_feeds(feeds: DataFrame, transport, root: str, dynamic: bool, staging: str) -> DataFrame:
    """Plan, fetch and land the dynamic (or static) feeds of the scanned manifests.

    Every request is issued once: fetched rows are written to ``staging``
    first, then landed under ``root`` from there. Returns the fetch outcome
    per endpoint (``error`` set where a request failed).
    """
    chosen = dynamic_feeds(feeds) if dynamic else static_feeds(feeds)
    plan = feed_endpoint_plan(chosen, with_host=True)
    fetched = endpoint_fetch(plan, transport)
    rows = landed_rows(fetched, F.date_trunc("minute", "fetched_at"), with_hour=dynamic)
    rows.write.mode("overwrite").parquet(staging)
    stored = rows.sparkSession.read.parquet(staging)
    land(stored, root, "hour" if dynamic else "day")
    return stored


def weather_landing_plan(sites: DataFrame, run_ts: F.Column) -> DataFrame:
    """One request per site for the hour of ``run_ts``, with its landing file prefix."""
    t = F.date_trunc("minute", run_ts)
    return sites.select(
        F.lit("weather").alias("name"),
        "city_id",
        weather_request_path("lat", "lon").alias("endpoint"),
        object_prefix(F.lit(WEATHER_ROOT), F.lit("weather"), t, True, name_folder=False).alias("object_prefix"),
        t.alias("fetched_at"),
    )


def land_weather(sites: DataFrame, transport, run_ts: F.Column, root: str, staging: str) -> DataFrame:
    """Fetch current weather for every site and land each payload under its hour folder."""
    fetched = endpoint_fetch(weather_landing_plan(sites, run_ts), transport)
    rows = landed_rows(fetched, F.col("fetched_at"), with_hour=True)
    rows.write.mode("overwrite").parquet(staging)
    stored = rows.sparkSession.read.parquet(staging)
    land(stored, root, "hour")
    return stored


# ---- recorded responses -----------------------------------------------------------------


def land_recorded(requests: DataFrame, recordings: DataFrame, keys: list[str], root: str, unanswered: str, grain: str) -> DataFrame:
    """Land recorded payloads as the answers to planned requests, and return the stored table.

    ``requests`` has ``keys`` (null-free, together one request), ``object_prefix``
    and any columns to keep; ``recordings`` has ``keys`` and ``body``. Requests
    without a recording are stored under ``unanswered`` instead.
    """
    spark = requests.sparkSession
    t = parts_of(F.col("poll_ts"))
    answered = requests.join(recordings, keys).select(
        F.concat("object_prefix", F.substring(F.sha2(F.concat_ws("/", *keys), 256), 1, 16), F.lit(".json")).alias("object_name"),
        *[c for c in requests.columns if c != "object_prefix"],
        "body",
        *[t[k].alias(k) for k in ("year", "month", "day", "hour")],
    )
    requests.join(recordings, keys, "left_anti").write.parquet(unanswered)
    land(answered, root, grain)
    return spark.read.option("basePath", root).schema(answered.schema if grain == "hour" else answered.drop("hour").schema).parquet(root)


def feed_requests(feeds: DataFrame, recordings: DataFrame) -> DataFrame:
    """One request per system, advertised feed and minute in which that feed was polled.

    A poll asks for the feeds of the manifests fetched on its day.
    ``recordings`` has ``feed`` and ``poll_ts``.
    """
    advertised = feeds.select("system_id", F.col("name").alias("feed"), "url", F.to_date("fetched_at").alias("on")).distinct()
    polls = recordings.select("feed", "poll_ts", F.to_date("poll_ts").alias("on")).distinct()
    planned = advertised.join(polls, ["feed", "on"]).drop("on")
    dynamic = F.col("feed").isin(DYNAMIC_FEEDS)
    prefix = F.when(dynamic, object_prefix(F.lit(DYNAMIC_ROOT), F.col("feed"), F.col("poll_ts"), True)).otherwise(
        object_prefix(F.lit(STATIC_ROOT), F.col("feed"), F.col("poll_ts"), False)
    )
    return planned.withColumn("object_prefix", prefix)


def first_recordings(documents: DataFrame, keys: list[str]) -> DataFrame:
    """One payload for each request: of copies landed in the same minute, the first by name."""
    first = documents.groupBy(*keys).agg(F.min("object_name").alias("object_name")).select("object_name")
    return documents.join(first, "object_name", "left_semi").select(*keys, "body")


def unlanded_recordings(documents: DataFrame, requests: DataFrame, keys: list[str]) -> DataFrame:
    """Recorded payloads that aren't landed, with the ``reason``.

    ``unassigned``: no request asks for them. ``repeated``: another copy answers
    the same request. Together with the landed ones these are all ``documents``.
    """
    asked = requests.select(*keys).distinct()
    answers = documents.join(asked, keys, "left_semi")
    first = answers.groupBy(*keys).agg(F.min("object_name").alias("object_name")).select("object_name")
    repeated = answers.join(first, "object_name", "left_anti").select("object_name", "poll_ts", "body", F.lit("repeated").alias("reason"))
    unassigned = documents.join(asked, keys, "left_anti").select("object_name", "poll_ts", "body", F.lit("unassigned").alias("reason"))
    return repeated.unionByName(unassigned)


def weather_position(body: str) -> F.Column:
    """``lat`` and ``lon`` of a weather payload, also of one that is cut off after them."""
    return F.from_json(F.regexp_extract(body, r'"coord"\s*:\s*(\{[^{}]*\})', 1), "lat double, lon double")
