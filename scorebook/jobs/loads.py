"""Load jobs that validate, curate and upsert raw extracts into a versioned table.

Each extract becomes one version. Pending extracts are processed as a batch, so a backlog takes the
same few Spark jobs as a single extract. A small extract writes only its own rows.
"""

from __future__ import annotations

import datetime
from collections.abc import Collection, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, lit, struct

from scorebook.jobs import screening
from scorebook.jobs.datasets import Dataset
from scorebook.jobs.screening import LoadResult
from scorebook.operators.concurrency import run_concurrently
from scorebook.operators.conform import require_columns
from scorebook.operators.merge import count_new_keys, successive_upserts, upsert
from scorebook.schemas import BIGINT, DATE, build_schema
from scorebook.sources.catalog import CatalogTable
from scorebook.sources.csv_files import read_csv
from scorebook.sources.landing import Extract, LandingZone
from scorebook.sources.markers import MarkerLog
from scorebook.sources.scratch import Staging
from scorebook.sources.tables import STEP, Change, Version, VersionedTable

# Maximum pending extracts per batch. Limits the work lost to a failure while catching up after a long outage.
EXTRACTS_PER_BATCH = 32

# Extracts are stored as overlays up to this count or this fraction of the table's rows; then the table is compacted.
MAX_OVERLAYS, MAX_OVERLAID_SHARE = 8, 0.25

LOAD_LOG_SCHEMA = build_schema(
    version=BIGINT,
    run_date=DATE,
    **dict.fromkeys(
        "raw_rows null_key_rows repeated_rows inserted updated untouched table_rows".split(),
        BIGINT,
    ),
)


def load_folder(
    spark: SparkSession,
    dataset: Dataset,
    input_folder: str,
    catalog: str,
    database: str,
    table: str,
    run_date: datetime.date | None = None,
    strict: bool = False,
    renames: Mapping[str, str] | None = None,
) -> list[LoadResult]:
    """Recursively load all CSV files under a folder as the extract for ``run_date`` (default: today).

    Each file's columns are resolved from its own header. A missing column fails the load before anything is written.
    """
    records_df = read_csv(
        spark, input_folder, dataset.columns, optional=["row_id"], renames=renames
    )
    dated_df = records_df.withColumn("run_date", lit(run_date or datetime.date.today()))
    return load_records(
        CatalogTable(spark, catalog, database, table), dataset, dated_df, strict
    )


def load_landed(
    table: VersionedTable,
    dataset: Dataset,
    zone: LandingZone,
    extracts: Iterable[Extract] | None = None,
    strict: bool = False,
) -> list[LoadResult]:
    """Load the given extracts (default: all) from a landing zone, skipping those already processed."""
    loaded_folders = (
        table.create(dataset.schema, dataset.partition_by)
        .notes.get("sources", {})
        .values()
    )
    # An extract republished without changes creates no version, so it is tracked in a separate marker log.
    duplicate_log = MarkerLog(table.spark, f"{table.path}/repeats")
    processed_folders = {
        *loaded_folders,
        *(marker["folder"] for marker in duplicate_log),
    }
    candidates = (
        zone.extracts()
        if extracts is None
        else sorted(extracts, key=lambda extract: extract.run_date)
    )
    pending = [
        extract for extract in candidates if extract.folder not in processed_folders
    ]
    for extract in pending:
        require_columns(extract.header, dataset.columns, extract.folder)

    results = []
    for start in range(0, len(pending), EXTRACTS_PER_BATCH):
        batch = pending[start : start + EXTRACTS_PER_BATCH]
        sources = {extract.run_date: extract.folder for extract in batch}
        for result in load_records(
            table, dataset, zone.read(*batch, required=dataset.columns), strict, sources
        ):
            results.append(result)
            if result.outcome == screening.ALREADY_LOADED:
                duplicate_log.add({"folder": sources[result.run_date]})
    return results


def load_records(
    table: VersionedTable,
    dataset: Dataset,
    records: DataFrame,
    strict: bool = False,
    sources: Mapping[datetime.date, str] | None = None,
) -> list[LoadResult]:
    """Load raw string records, one extract per ``run_date``, in date order.

    Records without a player id, and all but a player's last record in an extract, are quarantined. With
    ``strict``, any such record rejects the whole extract instead. Extracts whose content is already loaded
    are skipped, so the load is idempotent and can be resumed at any point. ``sources`` maps each run date
    to its source folder, so that :func:`load_landed` does not read it again.
    """
    require_columns(records.columns, [*dataset.columns, "run_date"])
    base = table.create(dataset.schema, dataset.partition_by)
    with Staging() as staging:
        flagged_df = screening.flag_rejected_records(records, dataset, staging)
        results = screening.summarize_extracts(
            flagged_df, dataset, base.notes.get("checksums", {}), strict
        )
        screening.report(table, results)
        if accepted := [
            result for result in results if result.outcome == screening.LOADED
        ]:
            _commit_extracts(table, base, dataset, flagged_df, accepted, sources or {})
    return results


def _commit_extracts(
    table: VersionedTable,
    base: Version,
    dataset: Dataset,
    flagged_df: DataFrame,
    accepted: Sequence[LoadResult],
    sources: Mapping[datetime.date, str],
) -> None:
    run_dates = [result.run_date for result in accepted]
    flagged_df = flagged_df.filter(col("run_date").isin(run_dates))
    step = array_position(lit(run_dates), col("run_date")).cast("int")
    valid_df = screening.get_valid_records(flagged_df, dataset).withColumn(STEP, step)
    partitions = {partition for result in accepted for partition in result.partitions}
    existing_df = table.read(base, partitions if dataset.partition_by else None)
    overlay_steps = _plan_overlays(base, accepted)
    versions_df, insert_counts, _ = run_concurrently(
        table.spark,
        [
            lambda: _build_version_rows(
                base,
                existing_df,
                dataset.curate(valid_df),
                dataset,
                accepted,
                overlay_steps,
            ),
            lambda: dict(
                count_new_keys(existing_df, valid_df, dataset.keys, STEP).collect()
            ),
            lambda: screening.quarantine_records(table, dataset, flagged_df, accepted),
        ],
    )
    table.commit(
        base,
        versions_df,
        *_build_changes(base, dataset, accepted, insert_counts, overlay_steps, sources),
    )


def _plan_overlays(base: Version, results: Sequence[LoadResult]) -> dict[int, int]:
    """Map each step small enough to be written as an overlay to the cumulative overlay row count after it."""
    table_rows = base.notes.get("load", {}).get("table_rows", 0)
    overlay_count = len(base.overlays)
    overlay_rows = base.notes.get("overlaid_rows", 0)
    overlay_steps = {}
    for step, result in enumerate(results, 1):
        overlay_rows = overlay_rows + result.kept_rows
        overlay_count = overlay_count + 1
        if (
            not base.partition_by
            and overlay_count <= MAX_OVERLAYS
            and overlay_rows < MAX_OVERLAID_SHARE * table_rows
        ):
            overlay_steps[step] = overlay_rows
        else:
            overlay_rows = 0
            overlay_count = 0
            table_rows = max(table_rows, result.kept_rows)
    return overlay_steps


def _build_version_rows(
    base: Version,
    existing_df: DataFrame,
    curated_df: DataFrame,
    dataset: Dataset,
    results: Sequence[LoadResult],
    overlay_steps: Collection[int],
) -> DataFrame:
    """Build the rows to write for each extract: its affected partitions after the upsert, or just its overlay."""
    incoming_df = curated_df.selectExpr(*dataset.schema.names, STEP)
    if len(results) == 1:
        if results[0].run_date < base.as_of:
            newer_keys_df = existing_df.filter(
                col("ingestion_date") > results[0].run_date
            ).select(*dataset.keys)
            incoming_df = incoming_df.join(newer_keys_df, dataset.keys, "left_anti")
        return (
            incoming_df
            if overlay_steps
            else upsert(existing_df, incoming_df.drop(STEP), dataset.keys)
        )

    existing_df = existing_df.withColumn("_loaded_in", lit(0))
    incoming_df = incoming_df.withColumn("_loaded_in", col(STEP))
    versions_df = successive_upserts(
        existing_df, incoming_df, dataset.keys, "ingestion_date", STEP, len(results)
    )
    if not dataset.partition_by:
        return versions_df.filter(
            ~col(STEP).isin(list(overlay_steps)) | (col("_loaded_in") == col(STEP))
        )
    rewritten_partitions = [
        struct(*map(lit, (step, *partition)))
        for step, result in enumerate(results, 1)
        for partition in result.partitions
    ]
    return versions_df.filter(
        struct(STEP, *dataset.partition_by).isin(rewritten_partitions)
    )


def _build_changes(
    base: Version,
    dataset: Dataset,
    results: Sequence[LoadResult],
    insert_counts: Mapping[int, int],
    overlay_steps: Mapping[int, int],
    sources: Mapping[datetime.date, str],
) -> list[Change]:
    """Build one change per extract, with its load log entry and the checksum and source that mark it as loaded."""
    changes, metadata = [], base.notes
    for step, result in enumerate(results, 1):
        run_date = str(result.run_date)
        inserted = insert_counts.get(step, 0)
        rows_before = metadata.get("load", {}).get("table_rows", 0)
        updated = result.kept_rows - inserted
        metadata = {
            "as_of": str(max(base.as_of, result.run_date)),
            "checksums": metadata.get("checksums", {}) | {run_date: result.checksum},
            "sources": metadata.get("sources", {})
            | {run_date: sources.get(result.run_date)},
            "overlaid_rows": overlay_steps.get(step, 0),
            "load": {
                "version": base.number + step,
                "run_date": run_date,
                "raw_rows": result.raw_rows,
                "null_key_rows": result.null_key_rows,
                "repeated_rows": result.repeated_rows,
                "inserted": inserted,
                "updated": updated,
                "untouched": rows_before - updated,
                "table_rows": rows_before + inserted,
            },
        }
        replaced_partitions = result.partitions if base.partition_by else None
        changes.append(
            Change(
                replaced_partitions,
                metadata,
                upsert_on=dataset.keys if step in overlay_steps else (),
            )
        )
    return changes


def read_load_log(table: VersionedTable) -> DataFrame:
    """Return one row per load with the number of rows read, quarantined, inserted, updated and left untouched.

    Each entry is stored in its version's commit marker, so the log is always consistent with the table.
    """
    marker_schema = build_schema(
        number=BIGINT, notes=build_schema(load=LOAD_LOG_SCHEMA)
    )
    markers_df = table.spark.read.json(table.markers.folder.path, schema=marker_schema)
    return markers_df.filter("notes.load.version = number").select("notes.load.*")
