"""Declared data-quality checks.

Each check returns the failing rows or keys and passes when it returns none:

* ``not_null``: rows where the column is null.
* ``unique``: non-null values seen more than once, with their count.
* ``accepted_range``: rows outside inclusive bounds; a bound may be omitted
  and a null value passes.
* ``unique_combination``: repeated combinations, nulls grouping together.

:func:`quality_report` runs a list of rules over named tables and returns one
row per rule. Row checks of one table share a single aggregation pass; each
key check is one grouped aggregation with map-side combining.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )


def _outside(column: str, min_value=None, max_value=None) -> Column:
    c = F.col(column)
    cond = F.lit(False)
    if min_value is not None:
        cond = cond | (c < F.lit(min_value))
    if max_value is not None:
        cond = cond | (c > F.lit(max_value))
    return cond


def check_accepted_range(df: DataFrame, column: str, min_value=None, max_value=None) -> DataFrame:
    return df.where(_outside(column, min_value, max_value))


def check_unique_combination(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)


@dataclass(frozen=True)
class Rule:
    table: str
    check: str
    column: str
    args: dict = field(default_factory=dict)


def _range(table: str, column: str, **bounds) -> Rule:
    return Rule(table, "accepted_range", column, bounds)


# The declared checks of the bronze, silver and gold tables (23 in all).
DECLARED_RULES: list[Rule] = [
    Rule("bronze_weather", "not_null", "dt"),
    Rule("bronze_station_status", "not_null", "station_id"),
    Rule("silver_weather", "not_null", "dt"),
    Rule("silver_weather", "unique", "dt"),
    _range("silver_weather", "temperature", min_value=-50, max_value=60),
    *[
        r
        for c in ("rain_1h", "rain_3h", "snow_1h", "snow_3h")
        for r in (Rule("silver_weather", "not_null", c), _range("silver_weather", c, min_value=0))
    ],
    Rule("silver_station_status", "not_null", "reported_at"),
    Rule("silver_station_status", "not_null", "station_id"),
    _range("silver_station_status", "bikes_available", min_value=0),
    Rule("gold_station_weather_hourly", "not_null", "data_hour"),
    Rule("gold_station_weather_hourly", "not_null", "station_id"),
    Rule("gold_station_weather_hourly", "unique_combination", "data_hour,station_id"),
    _range("gold_station_weather_hourly", "avg_bikes_available", min_value=0),
    Rule("gold_daily_station_summary", "not_null", "data_date"),
    Rule("gold_daily_station_summary", "not_null", "station_id"),
    Rule("gold_daily_station_summary", "unique_combination", "data_date,station_id"),
]

ROW_CHECKS = {"not_null", "accepted_range"}


def _label(rule: Rule, n: Column) -> Column:
    return F.struct(
        F.lit(rule.table).alias("table_name"),
        F.lit(rule.check).alias("check_name"),
        F.lit(rule.column).alias("column_name"),
        n.cast("long").alias("n_failures"),
    )


def _row_failures(rule: Rule) -> Column:
    if rule.check == "not_null":
        return F.count_if(F.col(rule.column).isNull())
    return F.count_if(_outside(rule.column, **rule.args))


def quality_report(tables: dict[str, DataFrame], rules: list[Rule] = DECLARED_RULES) -> DataFrame:
    """One row per rule: ``table_name, check_name, column_name, n_failures, passed``.

    Failed checks are reported, never raised.
    """
    parts: list[DataFrame] = []
    for table in dict.fromkeys(r.table for r in rules):
        df = tables[table]
        row_rules = [r for r in rules if r.table == table and r.check in ROW_CHECKS]
        if row_rules:
            agg = df.agg(*[_row_failures(r).alias(f"f{i}") for i, r in enumerate(row_rules)])
            parts.append(
                agg.select(
                    F.inline(F.array(*[_label(r, F.col(f"f{i}")) for i, r in enumerate(row_rules)]))
                )
            )
        for r in rules:
            if r.table != table or r.check in ROW_CHECKS:
                continue
            if r.check == "unique":
                keys = check_unique(df, r.column)
            elif r.check == "unique_combination":
                keys = check_unique_combination(df, r.column.split(","))
            else:
                raise ValueError(f"unknown check {r.check}")
            parts.append(keys.agg(F.count(F.lit(1)).alias("n")).select(F.inline(F.array(_label(r, F.col("n"))))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("n_failures") == 0)
