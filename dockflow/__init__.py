"""dockflow: bike-share station feeds and weather observations on Spark.

The package lands raw feed payloads, compacts them into bronze tables, cleans
them into typed silver tables, joins hourly station availability to the
weather in gold tables, and checks data quality on every layer. Everything is
written with DataFrames, Spark SQL and Structured Streaming.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
