"""Expressions for parsing JSON responses from the profile service."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, try_parse_json, try_variant_get, xxhash64

from scorebook.schemas import PROFILE_COLUMNS

# The key of the response's record array, and the mapping from profile columns to record fields.
RESULT_SET_NAME = "CommonPlayerInfo"
RECORD_FIELDS = {name: name.upper() for name in PROFILE_COLUMNS} | {
    "player_id": "PERSON_ID",
    "player_name": "DISPLAY_FIRST_LAST",
}


def parse_json_with_sentinel(payload: Column) -> Column:
    """Parse the payload as the JSON array ``[payload, hash]``, using its hash as a sentinel.

    Spark's JSON parsers stop after the first complete value and ignore trailing content. Finding the
    sentinel as the second element confirms that the payload was exactly one JSON value.
    """
    return try_parse_json(
        concat(lit("["), payload, lit(","), _sentinel_hash(payload), lit("]"))
    )


def _sentinel_hash(payload: Column) -> Column:
    return xxhash64(payload).cast("string")


def is_json_object(parsed_json: Column, payload: Column) -> Column:
    """Check whether the entire payload is a single valid JSON object. Never returns null."""
    sentinel_matches = try_variant_get(parsed_json, "$[1]", "string").eqNullSafe(
        _sentinel_hash(payload)
    )
    return (
        sentinel_matches
        & try_variant_get(parsed_json, "$[0]", "struct<any_field:string>").isNotNull()
    )


def extract_first_record(parsed_json: Column) -> Column:
    """Return the response's first record as a struct of string fields, or null if it is not a JSON object."""
    fields = ",".join(f"{field}:string" for field in RECORD_FIELDS.values())
    return try_variant_get(
        parsed_json, f"$[0].{RESULT_SET_NAME}[0]", f"struct<{fields}>"
    )
