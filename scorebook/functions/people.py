"""Expressions for normalizing player profile attributes. Each public function takes a column name."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    regexp_replace,
    substring_index,
    translate,
    trim,
    when,
)

# Unit conversion factors.
INCHES_PER_FOOT = 12
CM_PER_INCH = 2.54
KG_PER_POUND = 0.453592

FEET_INCHES_PATTERN = r"^\s*+\+?\d++\s*+-\s*+\+?\d++\s*+\z"
POSITIONS = ("guard", "forward", "center")


def height_in_cm(height_col: str) -> Column:
    """Convert a feet-inches height such as '6-9' to centimetres, to one decimal place. Other formats return null."""
    feet, inches = (
        f"try_cast(substring_index({height_col}, '-', {index}) AS double)"
        for index in (1, -1)
    )
    cm = f"({feet} * {INCHES_PER_FOOT} + {inches}) * {CM_PER_INCH}D"
    return expr(
        f"CASE WHEN {height_col} RLIKE r'{FEET_INCHES_PATTERN}' AND {cm} < double('inf') THEN round({cm}, 1) END"
    )


def weight_in_kg(pounds_col: str) -> Column:
    """Convert pounds to kilograms, rounded to one decimal place."""
    return expr(f"round({pounds_col} * {KG_PER_POUND}D, 1)")


def _ascii_lower(value: Column) -> Column:
    return translate(value, string.ascii_uppercase, string.ascii_lowercase)


def parse_primary_position(position_col: str) -> Column:
    """The first position of a text such as 'Forward-Center', in lower case; null if it is not a known one."""
    primary_position = _ascii_lower(trim(substring_index(position_col, "-", 1)))
    return when(primary_position.isin(*POSITIONS), primary_position)


def name_key(name_col: str) -> Column:
    """Build a match key by normalizing a name's ASCII case and spacing. Accents are preserved."""
    return _ascii_lower(regexp_replace(trim(name_col), " {2,}", " "))
