"""Safe casts for string columns: unparseable values become null regardless of ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, explode_outer, expr, substring, when
from pyspark.sql.types import DataType, DoubleType, IntegralType, StringType

INTEGER_PATTERN = r"^\s*+[+-]?\d++(?:\.\d*+)?\s*+\z"
DECIMAL_PATTERN = r"^\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"
ISO_DATE_PATTERN = r"^(?!0000)\d{4}-\d{2}-\d{2}\z"


def quoted(name: str) -> str:
    """Quote a name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def prevent_inlining(value: Column) -> Column:
    """Wrap an expensive expression in a generator so the optimizer cannot inline it into downstream filters."""
    return explode_outer(array(value))


def safe_cast_sql(name: str, data_type: DataType) -> str:
    """Build a SQL expression that safely casts the string column ``name`` to ``data_type``.

    Empty strings become null. Integer casts truncate the fraction, since some tools write 220 as '220.0' in columns
    with nulls, and never go through a double, so 64-bit IDs stay exact. Doubles must be finite decimal numbers;
    Spark's built-in cast would also accept 'NaN', 'inf', '1d' and hexadecimal.
    """
    column = quoted(name)
    if isinstance(data_type, StringType):
        return f"CASE WHEN {column} != '' THEN {column} END"
    if isinstance(data_type, IntegralType):
        cast_sql = (
            f"try_cast(substring_index({column}, '.', 1) AS {data_type.simpleString()})"
        )
        return f"CASE WHEN {column} RLIKE r'{INTEGER_PATTERN}' THEN {cast_sql} END"
    if isinstance(data_type, DoubleType):
        cast_sql = f"try_cast({column} AS double)"
        return f"CASE WHEN {column} RLIKE r'{DECIMAL_PATTERN}' AND abs({cast_sql}) < double('inf') THEN {cast_sql} END"
    raise TypeError(f"no lenient reading of {name} as {data_type.simpleString()}")


def safe_cast(name: str, data_type: DataType) -> Column:
    """Cast the string column ``name`` to ``data_type`` using the rules of :func:`safe_cast_sql`."""
    return expr(safe_cast_sql(name, data_type))


def parse_iso_date(value: Column) -> Column:
    """Parse a date in strict yyyy-MM-dd format, returning null if it is invalid."""
    return when(value.rlike(ISO_DATE_PATTERN), value.try_cast("date"))


def parse_date_prefix(value: Column | str) -> Column:
    """The date that a text such as '1990-02-03T00:00:00' starts with."""
    return parse_iso_date(substring(value, 1, 10))
