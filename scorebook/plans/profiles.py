"""Parse profile service responses into profile records and clean them for the profile table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnotnull, isnull, max_by, struct, when

from scorebook.functions.measures import null_to_zero
from scorebook.functions.parsing import prevent_inlining, parse_date_prefix, safe_cast
from scorebook.functions.people import height_in_cm, weight_in_kg
from scorebook.functions.responses import (
    RECORD_FIELDS,
    extract_first_record,
    is_json_object,
    parse_json_with_sentinel,
)
from scorebook.operators.conform import cast_to_schema
from scorebook.schemas import INT, PROFILE_COLUMNS, PROFILE_EXTRACT, STRING


def decode_responses(responses: DataFrame) -> DataFrame:
    """Replace each response's ``payload`` with the twelve profile columns, as strings.

    The requested ``player_id`` is renamed to ``requested_id``. The new ``failure`` column is null for a valid
    response, 'bad_payload' if the payload is not a JSON object and 'no_record' if it contains no profile.
    """
    payload = col("payload")
    parsed = col("_sealed")
    record = col("_record")
    failure = when(~is_json_object(parsed, payload), "bad_payload").when(
        record.isNull(), "no_record"
    )
    return (
        responses.withColumnRenamed("player_id", "requested_id")
        .withColumn("_sealed", prevent_inlining(parse_json_with_sentinel(payload)))
        .withColumn("_record", extract_first_record(parsed))
        .withColumn("failure", failure)
        .withColumn("_record", when(isnull("failure"), record))
        .withColumns({name: record[field] for name, field in RECORD_FIELDS.items()})
        .drop("payload", "_sealed", "_record")
    )


def look_up_profiles(players: DataFrame, responses: DataFrame) -> DataFrame:
    """Decode each player's latest response and add their number of ``attempts``.

    Does not fall back to an older valid response. Players without any response fail with 'no_response'.
    """
    response = struct("response_id", "http_status", "payload")
    latest_responses = responses.groupBy("player_id").agg(
        max_by(response, struct("fetched_at", "response_id")).alias("answer"),
        count("*").alias("attempts"),
    )
    player_responses = players.join(latest_responses, "player_id", "left").select(
        "player_id", "answer.*", null_to_zero("attempts").alias("attempts")
    )
    failure = when(col("attempts") == 0, "no_response").otherwise(col("failure"))
    return decode_responses(player_responses).withColumn("failure", failure)


def extract_found_profiles(lookups: DataFrame) -> DataFrame:
    """Return the record of each successful lookup, converting empty strings to null to match CSV input."""
    successful = lookups.filter(isnull("failure")).select(
        "requested_id", *PROFILE_COLUMNS
    )
    return successful.withColumns(
        {name: safe_cast(name, STRING) for name in PROFILE_COLUMNS}
    )


def failed_lookups(lookups: DataFrame) -> DataFrame:
    """Return the players to retry, with the failure reason and response details."""
    return lookups.filter(isnotnull("failure")).selectExpr(
        "requested_id AS player_id",
        "failure AS reason",
        "response_id",
        "http_status",
        "attempts",
    )


def cast_profiles(records: DataFrame) -> DataFrame:
    """Cast the 12 profile columns. Height, birthdate and the draft columns remain strings until cleaning."""
    return cast_to_schema(records, PROFILE_EXTRACT)


def curate_profiles(records: DataFrame) -> DataFrame:
    """Build all 15 columns of the profile table. Non-numeric draft values, such as 'Undrafted', become null."""
    return cast_profiles(records).withColumns(
        {
            "birthdate": parse_date_prefix("birthdate"),
            "draft_year": safe_cast("draft_year", INT),
            "draft_number": safe_cast("draft_number", INT),
            "height_cm": height_in_cm("height"),
            "weight_kg": weight_in_kg("weight"),
            "ingestion_date": col("run_date"),
        }
    )
