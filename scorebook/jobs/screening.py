"""Validation stage of a load: decide which records and extracts to accept, and track the rejected ones."""

from __future__ import annotations

import datetime
import logging
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from scorebook.functions.parsing import safe_cast_sql
from scorebook.jobs.datasets import Dataset
from scorebook.operators.lookup import Lookup
from scorebook.schemas import BIGINT, DATE, STRING, build_schema
from scorebook.sources.csv_files import SOURCE
from scorebook.sources.markers import MarkerLog
from scorebook.sources.scratch import Staging
from scorebook.sources.tables import Change, Partition, VersionedTable

logger = logging.getLogger(__name__)

# Record rejection reasons.
NULL_KEY_REASON = "null_player_id"
DUPLICATE_KEY_REASON = "repeated_player_id"

# Load outcomes for an extract.
LOADED = "loaded"
ALREADY_LOADED = "already_loaded"
REFUSED = "refused"

_ID = "_player_id"
_ORDER = "_order"
_HASH = "_hash"


@dataclass(frozen=True)
class LoadResult:
    """Validation metrics and load outcome for one extract."""

    run_date: datetime.date
    outcome: str
    raw_rows: int
    null_key_rows: int
    repeated_rows: int
    checksum: str
    partitions: tuple[Partition, ...]

    @property
    def kept_rows(self) -> int:
        """Number of records that passed validation."""
        return self.raw_rows - self.null_key_rows - self.repeated_rows


def flag_rejected_records(
    raw_df: DataFrame, dataset: Dataset, staging: Staging
) -> DataFrame:
    """Add a rejection ``reason`` column, which is null for each player's last record in an extract.

    Duplicates are detected on the key columns alone and joined back, which avoids shuffling the wide
    records and prevents task skew from heavily duplicated keys.
    """
    keyed_df = _add_record_identifiers(raw_df, dataset, staging)
    keys = [_ID, "run_date", *dataset.partition_by]
    duplicate_keys_df = (
        keyed_df.groupBy(*keys)
        .agg(F.max(_ORDER).alias("_last"), count("*").alias("_copies"))
        .filter("_copies > 1")
        .drop("_copies")
    )
    reason_sql = f"CASE WHEN {_ID} IS NULL THEN '{NULL_KEY_REASON}' WHEN {_ORDER} < _last THEN '{DUPLICATE_KEY_REASON}' END"
    return (
        Lookup.computed(duplicate_keys_df, keys)
        .attach(keyed_df, spread_by=[_ORDER])
        .selectExpr("*", f"{reason_sql} AS reason")
    )


def _add_record_identifiers(
    df: DataFrame, dataset: Dataset, staging: Staging
) -> DataFrame:
    """Add a typed player id, a content hash, ``row_id`` and ``file`` where available, and a stable sort key.

    Archive records are ordered by their unique ``row_id``. Other records are ordered by that column if
    present, then by input position. They are staged once, which makes that position stable and allows
    column pruning in later passes.
    """
    column_types = {name.lower(): data_type for name, data_type in df.dtypes}
    if dataset.partition_by:
        df = df.fillna("", subset=list(dataset.partition_by))
    row_id_sql = (
        "try_cast(row_id AS bigint)" if "row_id" in column_types else "bigint(NULL)"
    )
    file_sql = f"{SOURCE}.file" if SOURCE in column_types else "string(NULL)"
    hash_sql = f"xxhash64(array_join(array({', '.join(dataset.columns)}), '|', ''))"
    select_exprs = [
        "run_date",
        *dataset.columns,
        f"{row_id_sql} AS row_id",
        f"{file_sql} AS file",
        f"{hash_sql} AS {_HASH}",
    ]
    select_exprs.append(f"{safe_cast_sql('player_id', BIGINT)} AS {_ID}")
    if column_types.get("row_id") == "bigint":
        return df.selectExpr(*select_exprs, f"row_id AS {_ORDER}")
    position_sql = (
        f"{SOURCE}.offset"
        if SOURCE in column_types
        else "monotonically_increasing_id()"
    )
    staged_df = staging.stage(df.selectExpr(*select_exprs, f"{position_sql} AS _place"))
    return staged_df.selectExpr("*", f"struct(row_id, file, _place) AS {_ORDER}")


def get_valid_records(flagged_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Return the records that passed validation, with their ``run_date`` and typed player id."""
    select_exprs = [
        f"{_ID} AS {name}" if name == "player_id" else name for name in dataset.columns
    ]
    return flagged_df.filter("reason IS NULL").selectExpr("run_date", *select_exprs)


def summarize_extracts(
    flagged_df: DataFrame, dataset: Dataset, checksums: Mapping[str, str], strict: bool
) -> list[LoadResult]:
    """Return one load result per extract, oldest first. ``checksums`` covers the previously loaded run dates."""
    metrics_df = flagged_df.groupBy("run_date", *dataset.partition_by).agg(
        count("*").alias("raw_rows"),
        expr(f"count_if(reason = '{NULL_KEY_REASON}') AS null_key_rows"),
        expr(f"count_if(reason = '{DUPLICATE_KEY_REASON}') AS repeated_rows"),
        expr(f"bit_xor(if(reason IS NULL, {_HASH}, 0)) AS content"),
    )
    metrics_by_date: dict[datetime.date, list[Row]] = defaultdict(list)
    for metrics in metrics_df.collect():
        metrics_by_date[metrics.run_date].append(metrics)

    results = []
    for run_date, partition_metrics in sorted(metrics_by_date.items()):
        raw_count, null_key_count, duplicate_count, digest = (
            sum(row[name] for row in partition_metrics)
            for name in ("raw_rows", "null_key_rows", "repeated_rows", "content")
        )
        checksum = f"{raw_count}:{digest}"
        if checksums.get(str(run_date)) == checksum:
            outcome = ALREADY_LOADED
        else:
            outcome = REFUSED if strict and null_key_count + duplicate_count else LOADED
        partitions = tuple(
            tuple(row[name] for name in dataset.partition_by)
            for row in partition_metrics
        )
        results.append(
            LoadResult(
                run_date,
                outcome,
                raw_count,
                null_key_count,
                duplicate_count,
                checksum,
                partitions,
            )
        )
    return results


def report(table: VersionedTable, results: Sequence[LoadResult]) -> None:
    """Log every load outcome and record each rejected extract once in the table's ``refusals`` log."""
    for result in results:
        logger.log(
            logging.WARNING if result.outcome == REFUSED else logging.INFO,
            "extract of %(run_date)s %(outcome)s: %(raw_rows)d rows, %(null_key_rows)d without a player id, "
            "%(repeated_rows)d repeated",
            vars(result),
        )
        if result.outcome == REFUSED:
            recorded = {
                (rejection["run_date"], rejection["checksum"])
                for rejection in read_rejected_loads(table)
            }
            if (str(result.run_date), result.checksum) not in recorded:
                MarkerLog(table.spark, f"{table.path}/refusals").add(vars(result))


def quarantine_records(
    table: VersionedTable,
    dataset: Dataset,
    flagged_df: DataFrame,
    results: Sequence[LoadResult],
) -> None:
    """Quarantine rejected records, overwriting the results' run date partitions so that reruns are idempotent."""
    rejected_df = flagged_df.filter("reason IS NOT NULL").hint("rebalance", "run_date")
    if all(result.kept_rows == result.raw_rows for result in results):
        rejected_df = rejected_df.limit(0)
    quarantine_table = quarantine(table, dataset)
    quarantine_table.commit(
        quarantine_table.version(),
        rejected_df,
        Change([(result.run_date,) for result in results]),
    )


def quarantine(table: VersionedTable, dataset: Dataset) -> VersionedTable:
    """Get or create the quarantine table, which holds raw rejected records and their rejection reasons."""
    raw_column_types = dict.fromkeys(dataset.columns, STRING)
    quarantine_table = VersionedTable(table.spark, f"{table.path}/quarantine")
    quarantine_table.create(
        build_schema(
            run_date=DATE, reason=STRING, row_id=BIGINT, file=STRING, **raw_column_types
        ),
        ["run_date"],
    )
    return quarantine_table


def read_rejected_loads(table: VersionedTable) -> list[dict]:
    """Return the recorded load results of extracts rejected in strict mode."""
    return list(MarkerLog(table.spark, f"{table.path}/refusals"))
