"""Access to nested arrays of records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def first_element_field(arr: Column | str, field: str) -> Column:
    """A field of the first element; null for a null or empty array."""
    a = F.col(arr) if isinstance(arr, str) else arr
    return F.get(a, 0).getField(field)


def vehicle_type_counts(arr: Column | str = "vehicle_types_available") -> Column:
    """Counts of each per-type record, in list order."""
    a = F.col(arr) if isinstance(arr, str) else arr
    return F.transform(a, lambda x: x.getField("count"))


def vehicle_type_ids(arr: Column | str = "vehicle_types_available") -> Column:
    """Vehicle type ids of each per-type record, in list order."""
    a = F.col(arr) if isinstance(arr, str) else arr
    return F.transform(a, lambda x: x.getField("vehicle_type_id"))


def flatten_columns(
    schema: T.StructType, sep: str = ".", prefix: str = "", parent: Column | None = None
) -> list[Column]:
    """One column per leaf of nested structs, named by its dotted path; arrays stay arrays."""
    cols: list[Column] = []
    for field in schema.fields:
        col = F.col(f"`{field.name}`") if parent is None else parent.getField(field.name)
        name = f"{prefix}{field.name}"
        if isinstance(field.dataType, T.StructType) and field.dataType.fields:
            cols.extend(flatten_columns(field.dataType, sep, f"{name}{sep}", col))
        else:
            cols.append(col.alias(name))
    return cols


def flatten(df: DataFrame, sep: str = ".") -> DataFrame:
    """Nested records as flat columns in one projection, e.g. ``main.temp``."""
    return df.select(*flatten_columns(df.schema, sep))
