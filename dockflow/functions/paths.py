"""Request paths and landing object names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Landing folders of each feed grain; the landed file name appends a random id and ".json".
DYNAMIC_ROOT = "raw-data/gbfs-data/dynamic"
STATIC_ROOT = "raw-data/gbfs-data/static"
WEATHER_ROOT = "raw-data/weather-data"


def url_path(url: Column | str) -> Column:
    """The path of a URL, without scheme, host or query string."""
    u = F.col(url) if isinstance(url, str) else url
    return F.try_parse_url(u, F.lit("PATH"))


def object_prefix(root: Column, name: Column, ts: Column, with_hour: bool, name_folder: bool = True) -> Column:
    """``<root>/<name>/year=YYYY/month=MM/day=DD[/hour=HH]/<name>_YYYYMMDD_HHMMSS_``.

    ``with_hour`` adds the hour folder (hourly feeds); ``name_folder=False``
    leaves out the ``<name>/`` folder level.
    """
    hour = F.concat(F.lit("/hour="), F.date_format(ts, "HH")) if with_hour else F.lit("")
    folder = F.concat(F.lit("/"), name) if name_folder else F.lit("")
    return F.concat(
        root,
        folder,
        F.lit("/year="),
        F.date_format(ts, "yyyy"),
        F.lit("/month="),
        F.date_format(ts, "MM"),
        F.lit("/day="),
        F.date_format(ts, "dd"),
        hour,
        F.lit("/"),
        name,
        F.lit("_"),
        F.date_format(ts, "yyyyMMdd_HHmmss"),
        F.lit("_"),
    )


def weather_request_path(lat: Column | str, lon: Column | str) -> Column:
    """The metric current-weather request for a position, four decimals each.

    The credential is added by the transport and never enters a table.
    """
    la = F.col(lat) if isinstance(lat, str) else lat
    lo = F.col(lon) if isinstance(lon, str) else lon
    return F.format_string("/data/2.5/weather?lat=%.4f&lon=%.4f&units=metric", la, lo)
