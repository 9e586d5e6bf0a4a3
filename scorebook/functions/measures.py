"""Column expressions for box-score metrics."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit, regexp_substr

# Fantasy points per unit of each stat under standard scoring.
STANDARD_WEIGHTS = {
    "pts": 1.0,
    "reb": 1.5,
    "ast": 1.5,
    "stl": 2.0,
    "blk": 2.0,
    "tov": -1.0,
}

# The categories that count towards a double-double or a triple-double.
MILESTONE_CATEGORIES = ("pts", "reb", "ast", "stl", "blk")
DOUBLE_FIGURES = 10


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def total(name: str) -> Column:
    """Sum a column, keeping its name as the alias. Returns 0 if all values are null."""
    return expr(f"coalesce(sum(`{name}`), 0) AS `{name}`")


def safe_divide(
    numerator: str, denominator: str, decimals: int | None = None
) -> Column:
    """Divide two SQL expressions, returning null unless the denominator is positive. Rounding uses HALF_UP."""
    quotient = f"CASE WHEN ({denominator}) > 0 THEN ({numerator}) / ({denominator}) END"
    return expr(quotient if decimals is None else f"round({quotient}, {decimals})")


def fantasy_points(weights: Mapping[str, float | str] = STANDARD_WEIGHTS) -> Column:
    """Compute the weighted sum of stat columns. Each weight is a number or column name; null weights count as 0."""
    return expr(
        " + ".join(
            f"{stat_col} * coalesce(double({weight}), 0)"
            for stat_col, weight in weights.items()
        )
    )


def exact_fantasy_points(weight_cols: Mapping[str, str]) -> Column:
    """Compute :func:`fantasy_points` from weight columns using decimal arithmetic, so 6 * 1.2 equals 6 + 1.2.

    Falls back to double arithmetic if a weight has more than 11 decimal places or a value overflows its decimal type.
    """
    terms = []
    for stat_col, weight_col in weight_cols.items():
        weight = f"coalesce(double({weight_col}), 0)"
        decimal_weight = f"try_cast({weight} AS decimal(17, 11))"
        terms.append(
            f"try_cast({stat_col} AS decimal(15, 0)) * if(double({decimal_weight}) = {weight}, {decimal_weight}, NULL)"
        )
    return coalesce(expr(" + ".join(terms)).cast("double"), fantasy_points(weight_cols))


def count_double_figure_categories() -> Column:
    """Count the milestone categories in a stat line with a value of at least 10."""
    return expr(
        " + ".join(
            f"if({category} >= {DOUBLE_FIGURES}, 1, 0)"
            for category in MILESTONE_CATEGORIES
        )
    )


def season_year(season: Column | str = "season") -> Column:
    """Extract the start year from a season such as '2024-25'. Returns null unless it starts with four digits."""
    return regexp_substr(season, lit(r"^\d{4}")).cast("int")
