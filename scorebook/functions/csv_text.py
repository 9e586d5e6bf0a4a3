"""Expressions for parsing CSV stored in a string column.

``from_csv`` requires a single schema for all rows. These expressions support a different header per file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    concat,
    flatten,
    length,
    lit,
    lower,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)

# Possessive quantifiers ensure that matching long fields takes linear time and constant stack space.
FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+")?+[^,\r\n]*+'
RECORD_PATTERN = (
    rf"(?:\A\x{{FEFF}})?+[\r\n]*+(?=[^\r\n])({FIELD_PATTERN}(?:,{FIELD_PATTERN})*+)"
)


def split_records(csv_text: Column) -> Column:
    """Split CSV text into records, header first, skipping any byte-order mark and empty lines."""
    return regexp_extract_all(csv_text, lit(rf"\G{RECORD_PATTERN}"), 1)


def fields(record: Column) -> Column:
    """Split a record into fields, stripping enclosing quotes and unescaping doubled quotes."""
    raw_fields = regexp_extract_all(
        concat(record, lit(",")), lit(f"({FIELD_PATTERN}),"), 1
    )
    return when(record.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(record, ",")
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(substring(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.like('"%"'), unquoted).otherwise(field)


def parse_header(csv_text: Column) -> Column:
    """Return the lowercased column names from the first record, or an empty array for an empty file."""
    header = regexp_extract_all(csv_text, lit(rf"\A{RECORD_PATTERN}"), 1)
    return flatten(transform(header, lambda record: fields(lower(record))))


def find_field_indexes(header: Column, columns: Sequence[str]) -> Column:
    """Return the zero-based index of each column's first occurrence in the header, or -1 if it is missing."""
    return transform(
        lit(list(columns)), lambda name: (array_position(header, name) - 1).cast("int")
    )
