"""Conform DataFrames to a declared schema, matching columns by name."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from scorebook.functions.parsing import quoted, safe_cast_sql


class MissingColumnsError(ValueError):
    """Raised when required columns are missing. Filling them with nulls would silently erase stored values."""

    def __init__(self, source: str, columns: Sequence[str]) -> None:
        super().__init__(f"{source} lacks the columns {', '.join(columns)}")
        self.columns = list(columns)


def require_columns(
    present: Iterable[str], required: Iterable[str], source: str = "the input"
) -> None:
    """Raise :class:`MissingColumnsError` if any required column is missing. Matching is case-insensitive."""
    present_lower = {name.lower() for name in present}
    missing = [name for name in required if name.lower() not in present_lower]
    if missing:
        raise MissingColumnsError(source, missing)


def conform_to_schema(
    df: DataFrame, schema: StructType, keep: Sequence[str] = ()
) -> DataFrame:
    """Select the schema's columns, matching its order, case and types, followed by the columns in ``keep``."""
    require_columns(df.columns, schema.names)
    return df.to(StructType([*schema, *(df.schema[name] for name in keep)]))


def cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast string columns to the schema's types, replacing invalid values with null.

    Non-string columns and columns outside the schema pass through unchanged.
    """
    require_columns(df.columns, schema.names)
    cast_exprs = {
        field.name: f"{safe_cast_sql(field.name, field.dataType)} AS {quoted(field.name)}"
        for field in schema
    }
    return df.selectExpr(
        *[
            (
                cast_exprs[name.lower()]
                if data_type == "string" and name.lower() in cast_exprs
                else quoted(name)
            )
            for name, data_type in df.dtypes
        ]
    )
