"""Roll back a load."""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, when

from scorebook.sources.tables import LoadOrderError, VersionedTable


def roll_back_last_load(
    table: VersionedTable,
    compare: Sequence[str] = (),
    run_date: datetime.date | None = None,
) -> DataFrame:
    """Restore the version before the latest load and return the outcome for each row that load wrote.

    The ``outcome`` is 'restored', or 'removed' for a player the load inserted. The ``compare`` columns are
    shown before and after the rollback. The rolled-back version stays readable, and its extract stays
    marked as loaded so that a duplicate notification does not reload it; a corrected extract still loads.

    ``run_date`` identifies the extract and defaults to the latest date. Raises :class:`LoadOrderError` if
    another extract was loaded after it, because no version then excludes only that extract.
    """
    current = table.version()
    last_load = current.notes.get("load")
    if last_load and last_load["run_date"] != str(run_date or current.as_of):
        raise LoadOrderError(
            f"cannot withdraw the extract of {run_date or current.as_of}: the last load was that of "
            f"{last_load['run_date']}, which must be withdrawn first, by its date"
        )
    previous = table.version(last_load["version"] - 1) if last_load else current
    if last_load:
        table.restore(
            current,
            previous,
            checksums=current.notes["checksums"],
            sources=current.notes["sources"],
        )

    keys = [*current.partition_by, "player_id"]
    loaded_df = table.read(current).filter(
        col("ingestion_date") == lit(last_load and last_load["run_date"]).cast("date")
    )
    rolled_back_columns = [f"withdrawn_{name}" for name in compare]
    restored_df = table.read(previous).select(*keys, *compare, "ingestion_date")
    outcome = when(isnull("ingestion_date"), "removed").otherwise("restored")
    return (
        loaded_df.select(*keys, *compare)
        .toDF(*keys, *rolled_back_columns)
        .join(restored_df, keys, "left")
        .select(
            *keys,
            outcome.alias("outcome"),
            *rolled_back_columns,
            *compare,
            "ingestion_date",
        )
    )
