"""Filter object-store notifications for new raw files and route them to datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, split_part, when

from scorebook.functions.parsing import parse_iso_date
from scorebook.sources.landing import RAW_PREFIXES

# Field values that identify an object-created notification.
EVENT_SOURCE = "object.store"
DETAIL_TYPE = "API Call"
EVENT_NAME = "PutObject"
DEFAULT_BUCKET = "example-lake"


def route_notifications(events: DataFrame, bucket: str = DEFAULT_BUCKET) -> DataFrame:
    """Return notifications for new files under a raw prefix of ``bucket``, without deduplicating them.

    Supports batch and streaming input. ``run_date`` is parsed from the folder directly below the prefix,
    and is null if the folder name is not a date.
    """
    key = col("detail.object_key")
    dataset = coalesce(
        *[when(key.startswith(prefix), name) for name, prefix in RAW_PREFIXES.items()]
    )
    is_new_object = (
        (col("event_source") == EVENT_SOURCE)
        & (col("detail_type") == DETAIL_TYPE)
        & (col("detail.event_name") == EVENT_NAME)
        & (col("detail.bucket_name") == bucket)
    )
    return events.filter(is_new_object & dataset.isNotNull()).select(
        "event_id",
        dataset.alias("dataset"),
        key,
        "event_time",
        parse_iso_date(split_part(key, lit("/"), lit(2))).alias("run_date"),
        "detail.size_bytes",
    )
