"""Entry points that run each batch job on a folder of feeds and return its stored output.

Every call uses a new folder under ``spark.checkpoint.dir``, so it starts from empty tables. Jobs that
need a catalog register that folder as a new database with the prefix ``scorebook_``.
"""

from __future__ import annotations

import uuid
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, expr, lit

from scorebook.functions.measures import total
from scorebook.jobs import extracts, history, profile_changes, revisions, setup, uploads
from scorebook.jobs.dashboard import DashboardEdition
from scorebook.jobs.datasets import PROFILES, STATS, STATS_BY_SEASON, Dataset
from scorebook.jobs.injuries import store_injury_spells
from scorebook.jobs.loads import load_landed, read_load_log, load_records
from scorebook.jobs.rollback import roll_back_last_load
from scorebook.jobs.screening import quarantine
from scorebook.operators.concurrency import run_concurrently
from scorebook.plans.archive import current_profiles, profiles_by_load
from scorebook.plans.folder import FeedFolder
from scorebook.plans.lines import Scope
from scorebook.plans.possessions import possessions, compute_team_efficiency
from scorebook.plans.queries import MARCH_SCOPE
from scorebook.plans.stats import SUMMARY_COLUMNS
from scorebook.reports.versions import points_added
from scorebook.schemas import PLAYER_DETAILS
from scorebook.season import (
    APRIL_REPORT,
    MARCH_REPORT,
    PREVIOUS_SEASON,
    REGULAR_SEASON,
    SEASON,
    SEASON_START,
)
from scorebook.sources.catalog import (
    DEFAULT_CATALOG,
    CatalogTable,
    create_database,
    register_version_views,
)
from scorebook.sources.csv_files import export_csv, read_export
from scorebook.sources.feeds import read_feed
from scorebook.sources.landing import LandingZone
from scorebook.sources.scratch import new_folder
from scorebook.sources.tables import Change, VersionedTable

POINTS_ADDED_BY_COUNTRY_SQL = """
SELECT profile.country, count(*) AS player_count, sum(march.pts) AS pts_march, sum(april.pts) AS pts_april,
       sum(april.pts) - sum(march.pts) AS new_pts_scored
FROM march_stats AS march
JOIN april_stats AS april USING (player_id)
LEFT JOIN march_profiles AS profile USING (player_id)
WHERE march.gp >= :min_games AND march.pts IS NOT NULL AND april.pts IS NOT NULL
GROUP BY profile.country
"""


def _land_archive(spark: SparkSession, data_dir: str, dataset: Dataset) -> LandingZone:
    return extracts.land_archive(
        spark, data_dir, dataset.name, new_folder(spark, "raw")
    )


def _new_database_name() -> str:
    return f"scorebook_{uuid.uuid4().hex}"


def _land_and_load_archive(
    spark: SparkSession, data_dir: str, dataset: Dataset, table_name: str
) -> DataFrame:
    database = _new_database_name()
    create_database(spark, DEFAULT_CATALOG, database, new_folder(spark, "database"))
    table = CatalogTable(spark, DEFAULT_CATALOG, database, table_name)
    load_landed(table, dataset, _land_archive(spark, data_dir, dataset))
    return spark.table(table.name)


def _load_archive(
    spark: SparkSession, data_dir: str, dataset: Dataset, strict: bool = False
) -> VersionedTable:
    table = VersionedTable(
        spark, f"{new_folder(spark, 'tables')}/player_{dataset.name}"
    )
    load_records(
        table, dataset, read_feed(spark, data_dir, f"raw_{dataset.name}"), strict
    )
    return table


def stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every archived stats extract as CSV, load the files and return the stats table."""
    return _land_and_load_archive(spark, data_dir, STATS, setup.STATS_TABLE).select(
        *SUMMARY_COLUMNS
    )


def metadata_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every archived profile extract as CSV, load the files and return the profile table."""
    return _land_and_load_archive(spark, data_dir, PROFILES, setup.PROFILE_TABLE)


def create_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both tables' columns and sizes after running setup, loading the profiles and rerunning setup."""
    database = _new_database_name()
    location = new_folder(spark, "database")
    _, profile_table = setup.create_tables(spark, database, location)
    load_records(profile_table, PROFILES, read_feed(spark, data_dir, "raw_metadata"))
    stats_table, profile_table = setup.create_tables(spark, database, location)
    return setup.describe_table(stats_table).union(setup.describe_table(profile_table))


def totals_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the stats extract for the March report and return its main columns."""
    game_log = read_feed(spark, data_dir, "game_log")
    result = extracts.extract_stats(
        game_log, new_folder(spark, "raw"), MARCH_SCOPE, MARCH_REPORT
    )
    measure_columns = "gp w l w_pct min fg_pct fg3_pct ft_pct reb ast tov stl blk blka pf pts fantasy_pts dd2 td3".split()
    rank_columns = [
        f"{name}_rank"
        for name in "gp l min fg3_pct tov blka pf pts fantasy_pts dd2".split()
    ]
    return result.rows.select(
        "player_id", *PLAYER_DETAILS, *measure_columns, *rank_columns
    )


def metadata_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the profile extract for the March report and return its records with their requested ids."""
    game_log, responses = (
        read_feed(spark, data_dir, feed) for feed in ("game_log", "profile_responses")
    )
    return extracts.extract_profiles(
        game_log, responses, new_folder(spark, "raw"), MARCH_SCOPE, MARCH_REPORT
    ).rows


def daily_stats_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stats table after two daily runs: one at the end of last season, one for the March report."""
    folder = new_folder(spark, "refresh")
    table = VersionedTable(spark, f"{folder}/{setup.STATS_TABLE}")
    run_dates = {PREVIOUS_SEASON: date(2024, 4, 15), SEASON: MARCH_REPORT}
    scopes_by_date = {
        run_date: Scope(season, REGULAR_SEASON, run_date)
        for season, run_date in run_dates.items()
    }
    extracts.refresh_stats(
        read_feed(spark, data_dir, "game_log"), folder, table, scopes_by_date
    )
    return table.read().select(*SUMMARY_COLUMNS)


def weekly_metadata_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profile table after two weekly runs, on a Monday in March and one in April."""
    folder = new_folder(spark, "refresh")
    table = VersionedTable(spark, f"{folder}/{setup.PROFILE_TABLE}")
    game_log, responses = (
        read_feed(spark, data_dir, feed) for feed in ("game_log", "profile_responses")
    )
    scopes_by_date = {
        run_date: Scope(SEASON, REGULAR_SEASON, run_date)
        for run_date in (date(2025, 3, 3), date(2025, 4, 14))
    }
    extracts.refresh_profiles(game_log, responses, folder, table, scopes_by_date)
    return table.read()


def land_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every archived extract of both datasets and return the raw layer's inventory."""
    stats_zone, profile_zone = run_concurrently(
        spark, [partial(_land_archive, spark, data_dir, ds) for ds in (STATS, PROFILES)]
    )
    return stats_zone.inventory().union(profile_zone.inventory())


def csv_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the profile table as CSV and read it back."""
    folder = new_folder(spark, "export")
    export_csv(current_profiles(read_feed(spark, data_dir, "raw_metadata")), folder)
    return read_export(spark, folder)


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a subset of columns from the current version of the stats table."""
    columns = "player_id player_name team_abbreviation gp pts pts_per_game ingestion_date".split()
    return _load_archive(spark, data_dir, STATS).read().select(*columns)


def read_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all extracts, then use time travel to read the stats table as of the March report."""
    table = _load_archive(spark, data_dir, STATS)
    return table.read(table.version_as_of(MARCH_REPORT)).select(*SUMMARY_COLUMNS)


def snapshot_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points each player added between the March and April snapshots of the stats table."""
    table = _load_archive(spark, data_dir, STATS)
    march_df, april_df = (
        table.read(table.version_as_of(as_of)) for as_of in (MARCH_REPORT, APRIL_REPORT)
    )
    return points_added(march_df, april_df).withColumnsRenamed(
        {"pts_before": "pts_march", "pts_after": "pts_april"}
    )


def time_travel_sql(
    spark: SparkSession, data_dir: str, min_games: int = 10
) -> DataFrame:
    """Use time travel SQL to sum March-to-April points by country, for players with at least ``min_games`` by March."""
    stats, profiles = run_concurrently(
        spark, [partial(_load_archive, spark, data_dir, ds) for ds in (STATS, PROFILES)]
    )
    march_views = {
        "march_stats": (stats, MARCH_REPORT),
        "march_profiles": (profiles, MARCH_REPORT),
    }
    register_version_views(march_views | {"april_stats": (stats, APRIL_REPORT)})
    return spark.sql(POINTS_ADDED_BY_COUNTRY_SQL, args={"min_games": min_games})


def upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest profile extract into a table built from the earlier ones and return the result."""
    records_df = read_feed(spark, data_dir, "raw_metadata")
    table = VersionedTable(spark, new_folder(spark, "profiles"))
    is_latest = col("run_date") == records_df.agg(F.max("run_date")).scalar()
    base = table.overwrite(current_profiles(records_df.filter(~is_latest)))
    table.commit(
        base,
        current_profiles(records_df.filter(is_latest)),
        Change(upsert_on=PROFILES.keys),
    )
    return table.read()


def upsert_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stats table's load log."""
    return read_load_log(_load_archive(spark, data_dir, STATS)).drop("version")


def quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined profile records and their rejection reasons, for follow-up with the supplier."""
    quarantined_df = quarantine(
        _load_archive(spark, data_dir, PROFILES), PROFILES
    ).read()
    return quarantined_df.select(
        "run_date", "row_id", "reason", "player_id", "player_name"
    )


def strict_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stats table loaded in strict mode, which rejects any extract with a missing or duplicate player id."""
    columns = "player_id player_name gp pts pts_per_game pts_per_game_rank ingestion_date".split()
    return _load_archive(spark, data_dir, STATS, strict=True).read().select(*columns)


def season_partitioned_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the season-partitioned stats table, with one row per season and player."""
    return (
        _load_archive(spark, data_dir, STATS_BY_SEASON)
        .read()
        .select("season", *SUMMARY_COLUMNS)
    )


def rollback_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back the latest stats load and return the outcome for each player it wrote."""
    return roll_back_last_load(
        _load_archive(spark, data_dir, STATS), compare=["gp", "pts"]
    )


def changed_only_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert only new or changed profiles and return the table with each player's change count."""
    profiles = profiles_by_load(read_feed(spark, data_dir, "raw_metadata"))
    return profile_changes.upsert_changed_profiles(
        profiles, new_folder(spark, "changed_profiles")
    ).read()


def profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each player's team, position, weight and country."""
    profiles = profiles_by_load(read_feed(spark, data_dir, "raw_metadata"))
    table = profile_changes.update_profile_history(
        profiles, new_folder(spark, "profile_history")
    )
    return table.read().drop("seen_on")


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the records from accepted profile uploads and return each uploaded file's validation result."""
    return uploads.conform_uploads(
        read_feed(spark, data_dir, "raw_files"), new_folder(spark, "conformed")
    )


def schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's latest uploaded record. Jersey and school are null unless schema evolution added them."""
    files_df = read_feed(spark, data_dir, "raw_files")
    merged_df = uploads.merge_uploads(
        files_df, new_folder(spark, "uploaded_profiles")
    ).read()
    optional_columns = [
        name if name in merged_df.columns else f"string(NULL) AS {name}"
        for name in ("jersey", "school")
    ]
    return merged_df.selectExpr(
        *PROFILES.columns, *optional_columns, f"{uploads.ORIGIN}.object_key"
    )


def game_log_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the game log in two batches, split at the March report, and summarize it by season and month."""
    game_log = read_feed(spark, data_dir, "game_log")
    path = new_folder(spark, "game_log")
    is_before_cutoff = expr(f"published_at < TIMESTAMP_NTZ '{MARCH_REPORT}'")
    revisions.load_game_log(game_log.filter(is_before_cutoff), path)
    lines_df = revisions.load_game_log(game_log.filter(~is_before_cutoff), path).read()
    return lines_df.groupBy(*revisions.PARTITION_COLUMNS).agg(
        count("*").alias("line_count"),
        count_if(col("revision") > 1).alias("corrected_lines"),
        count_distinct("player_id").alias("player_count"),
        total("pts"),
    )


def play_by_play_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the table of current plays and compute each team's possessions and ratings per game."""
    table = revisions.load_plays(
        read_feed(spark, data_dir, "plays"), new_folder(spark, "plays")
    )
    return compute_team_efficiency(possessions(table.read()))


def injury_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the injury spells, with each player's return delay and number of missed games."""
    feeds = FeedFolder(spark, data_dir)
    path = new_folder(spark, "injury_spells")
    return store_injury_spells(
        feeds.feed("injury_reports"), feeds.feed("games"), feeds.lines, path
    ).read()


def season_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return every player's totals by season and season type."""
    game_log = read_feed(spark, data_dir, "game_log")
    return history.store_season_totals(
        game_log, new_folder(spark, "season_totals")
    ).read()


def totals_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored scoring standings for every day of the regular season."""
    game_log = read_feed(spark, data_dir, "game_log")
    path = new_folder(spark, "standings")
    scope = Scope(SEASON, REGULAR_SEASON)
    return (
        history.backfill_standings(game_log, path, scope, SEASON_START, APRIL_REPORT)
        .read()
        .drop("month")
    )


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the datasets for the March and April reports and list them with their table versions and sizes."""
    tables = run_concurrently(
        spark, [partial(_load_archive, spark, data_dir, ds) for ds in (STATS, PROFILES)]
    )
    folder = new_folder(spark, "dashboard")

    def publish_edition(name: str, as_of: date) -> DataFrame:
        edition = DashboardEdition(spark, f"{folder}/{name}")
        edition.refresh(*tables, as_of=as_of)
        return edition.contents().select(
            lit(name).alias("edition"), lit(as_of).alias("as_of"), "*"
        )

    tasks = [
        partial(publish_edition, "march", MARCH_REPORT),
        partial(publish_edition, "april", APRIL_REPORT),
    ]
    return reduce(DataFrame.union, run_concurrently(spark, tasks))
