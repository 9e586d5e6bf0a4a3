"""Default season and report dates for the built-in queries. Every job also accepts its own values."""

from datetime import date

SEASON = "2024-25"
PREVIOUS_SEASON = "2023-24"
REGULAR_SEASON = "Regular Season"

SEASON_START = date(2024, 10, 1)
MARCH_REPORT = date(2025, 3, 1)
APRIL_REPORT = date(2025, 4, 30)
