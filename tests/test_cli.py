"""End-to-end tests for the CLI commands, following typical workflows."""

import csv
import shlex
import uuid
from datetime import date

import pytest

from scorebook.cli import choices, main
from scorebook.jobs.dashboard import DashboardEdition
from scorebook.jobs.extracts import land_archive
from scorebook.schemas import PROFILE_COLUMNS
from scorebook.sources.csv_files import read_export
from scorebook.sources.tables import VersionedTable
from scorebook.statements import statement
from scorebook.streaming.arrivals import NotificationRouter
from tests.support import assert_matches_sql, feed, collect_sorted_rows


def run(command):
    return main(shlex.split(command))


@pytest.fixture
def database():
    return f"test_{uuid.uuid4().hex}"


@pytest.fixture
def tables(spark, database, tmp_path):
    return f"--database {database} --location {tmp_path}/tables"


def write_profiles(base_dir, *records, header=PROFILE_COLUMNS):
    (base_dir / "nested").mkdir(parents=True)
    with (base_dir / "nested" / "profiles.csv").open("w", newline="") as file:
        writer = csv.DictWriter(file, list(reversed(header)))
        writer.writeheader()
        writer.writerows(records)
    return base_dir


def test_pipeline_from_game_log_to_dashboard(
    spark, tiny_data, tables, database, tmp_path
):
    scope_args = "--season 2024-25 --season-type 'Regular Season' --date-to 2025-03-01 --run-date 2025-04-14"
    source_args = f"--data {tiny_data} --raw {tmp_path}/raw {scope_args}"
    assert run(f"setup {tables}") == 0
    assert run(f"extract metadata {source_args}") == 0
    assert run(f"load metadata --raw {tmp_path}/raw {tables}") == 0
    assert (
        run(f"refresh stats {source_args} {tables} --dashboard {tmp_path}/dashboard")
        == 0
    )

    players_df = DashboardEdition(spark, tmp_path / "dashboard").read("players")
    assert_matches_sql(
        players_df.select("player_id"), tiny_data, statement("distinct_players")
    )
    assert not players_df.filter("has_profile").isEmpty()
    assert run(f"export stats {tables} --output {tmp_path}/export") == 0
    assert collect_sorted_rows(
        read_export(spark, tmp_path / "export")
    ) == collect_sorted_rows(spark.table(f"{database}.player_stats"))
    for name in choices.REPORTS:
        assert run(f"report {name} {tables}") == 0
    assert run(f"dashboard {tables} --as-of 2025-04-13 --output {tmp_path}/before") == 0
    assert DashboardEdition(spark, tmp_path / "before").read("players").isEmpty()


def test_load_snapshot_comparison_and_rollback(
    spark, tables, database, tmp_path, capsys
):
    def run_and_collect(command, *columns):
        output_dir = tmp_path / uuid.uuid4().hex
        assert run(f"{command} {tables} --output {output_dir}") == 0
        return collect_sorted_rows(spark.read.parquet(str(output_dir)), *columns)

    supplier_header = [name.replace("weight", "POUNDS") for name in PROFILE_COLUMNS]
    march_dir = write_profiles(
        tmp_path / "march", {"player_id": 1, "POUNDS": 200}, header=supplier_header
    )
    april_dir = write_profiles(
        tmp_path / "april",
        {"player_id": 1, "weight": 0},
        {"player_id": 1, "weight": 210},
    )
    assert run(f"load metadata --input {march_dir} {tables}") == 1
    assert (
        run(
            f"load metadata --input {march_dir} --run-date 2025-03-03 --rename POUNDS=weight {tables}"
        )
        == 0
    )
    assert (
        run(
            f"load metadata --input {april_dir} --run-date 2025-04-07 --strict {tables}"
        )
        == 1
    )
    assert run(f"load metadata --input {april_dir} --run-date 2025-04-07 {tables}") == 0

    gain_sql = "SELECT now.weight - march.weight AS gain FROM player_metadata now JOIN march USING (player_id)"
    for as_of in ("1", "2025-03-31"):
        assert run_and_collect(
            f"sql '{gain_sql} WHERE player_id = :id' --param id=1 --snapshot march=metadata@{as_of}"
        ) == [(10,)]
    assert run_and_collect("history metadata", "version", "repeated_rows") == [
        (1, 0),
        (2, 1),
    ]
    assert run_and_collect("quarantine metadata", "weight", "reason") == [
        ("0", "repeated_player_id")
    ]
    assert run_and_collect("rollback metadata", "outcome") == [("restored",)]
    assert collect_sorted_rows(
        spark.table(f"{database}.player_metadata"), "weight"
    ) == [(200,)]

    capsys.readouterr()
    assert run(f"expired metadata --keep 1 {tables}") == 0
    assert len(capsys.readouterr().out.splitlines()) == 1


def test_land_preserves_supplier_file_and_row_order(spark, tables, database, tmp_path):
    for name, weights in {"a": range(300), "b": [7, 8]}.items():
        write_profiles(
            tmp_path / "in" / name,
            *[{"player_id": 1, "weight": weight} for weight in weights],
        )
    assert run(f"land metadata --input {tmp_path}/in --raw {tmp_path}/raw") == 0
    assert run(f"load metadata --raw {tmp_path}/raw {tables}") == 0
    assert collect_sorted_rows(
        spark.table(f"{database}.player_metadata"), "weight"
    ) == [(8,)]


def test_watch_upserts_landed_files(spark, tiny_data, tables, database, tmp_path):
    land_archive(spark, tiny_data, "metadata", tmp_path / "raw")
    assert (
        run(
            f"watch metadata --data {tiny_data} --raw {tmp_path}/raw --folder {tmp_path}/watch {tables}"
        )
        == 0
    )
    assert_matches_sql(
        spark.table(f"{database}.player_metadata"),
        tiny_data,
        statement("stream_metadata_upsert"),
    )


def test_stream_accepts_job_specific_options(spark, tiny_data, tables, tmp_path):
    assert (
        run(
            f"stream notices --data {tiny_data} --folder {tmp_path}/notices --bucket elsewhere"
        )
        == 0
    )
    assert NotificationRouter(spark, tmp_path / "notices").read().isEmpty()
    assert (
        run(
            f"stream country-scoring --data {tiny_data} --folder {tmp_path}/countries {tables}"
        )
        == 0
    )
    assert not VersionedTable(spark, tmp_path / "countries" / "table").read().isEmpty()


@pytest.mark.parametrize("name", choices.STORES)
def test_store_writes_each_supported_table(spark, tiny_data, tmp_path, name):
    assert run(f"store {name} --data {tiny_data} --output {tmp_path}") == 0
    assert not VersionedTable(spark, tmp_path).read().isEmpty()


def test_store_merges_uploads_from_directory(spark, tmp_path):
    write_profiles(
        tmp_path / "in" / "raw_metadata",
        {"player_id": 1, "jersey": 23},
        header=["player_id", "jersey"],
    )
    assert (
        run(f"store merged-uploads --uploads {tmp_path}/in --output {tmp_path}/table")
        == 0
    )
    assert collect_sorted_rows(
        VersionedTable(spark, tmp_path / "table").read(), "player_id", "jersey"
    ) == [(1, "23")]
    assert run(f"store game-log --uploads {tmp_path}/in --output {tmp_path}/other") == 1


def test_backfill_from_stored_game_log(spark, tiny_data, empty_data, tmp_path):
    date_args = "--first-day 2025-02-28 --last-day 2025-03-01"
    assert run(f"store game-log --data {tiny_data} --output {tmp_path}/lines") == 0
    assert (
        run(
            f"backfill --data {empty_data} --lines {tmp_path}/lines --output {tmp_path}/days {date_args}"
        )
        == 0
    )
    assert (
        VersionedTable(spark, tmp_path / "days")
        .read()
        .select("date_to")
        .distinct()
        .count()
        == 2
    )


def test_plays_writes_offensive_rating(spark, tmp_path):
    play = {
        "game_id": 1,
        "play_number": 1,
        "revision": 1,
        "season": "2024-25",
        "game_date": date(2025, 3, 1),
    }
    play |= {"period": 1, "team_id": 5, "action": "three_pointer", "pts": 3}
    feed(spark, "plays", [play]).write.parquet(f"{tmp_path}/in")
    assert (
        run(
            f"plays --input {tmp_path}/in --folder {tmp_path}/table --output {tmp_path}/out"
        )
        == 0
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out"), "team_id", "offensive_rating"
    ) == [(5, 300.0)]


def test_injuries_writes_injury_spells(spark, tiny_data, tmp_path):
    assert run(f"injuries --data {tiny_data} --output {tmp_path}") == 0
    assert_matches_sql(
        VersionedTable(spark, tmp_path).read(), tiny_data, statement("injury_spells")
    )


def test_query_prints_result_and_help_lists_queries(spark, tiny_data, capsys):
    assert run(f"query top_scorer --data {tiny_data}") == 0
    assert "pts_per_game" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        run("query --help")
    assert "Who scores the most points per game" in capsys.readouterr().out


def test_query_accepts_and_validates_parameters(spark, empty_data, tmp_path):
    date_args = "--param first_day=2025-01-06 --param last_day=2025-01-06"
    assert (
        run(
            f"query missed_uploads --data {empty_data} {date_args} --output {tmp_path}/out"
        )
        == 0
    )
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/out"), "dataset") == [
        ("metadata",),
        ("stats",),
    ]
    assert run(f"query missed_uploads --data {empty_data} --param places=3") == 1
    assert run(f"query missed_uploads --data {empty_data} --param first_day=soon") == 1


def test_expect_none_fails_when_query_returns_rows(spark, empty_data):
    command = f"query missed_uploads --data {empty_data} --param first_day=2025-01-07 --param last_day=2025-01-07"
    assert run(f"{command} --expect-none") == 1
    assert run(f"""{command} --expect-none --where "dataset = 'metadata'" """) == 0


@pytest.mark.parametrize("snapshot", ["march", "march=teams@1", "march=stats@soon"])
def test_malformed_snapshot_exits_with_usage_error(snapshot):
    with pytest.raises(SystemExit, match="2"):
        run(f"sql 'SELECT 1' --snapshot {snapshot}")
