"""Tests for stats and profile loads: upserts, quarantine, idempotency, failure recovery and rollback."""

from datetime import date

import pytest

from scorebook.jobs import screening
from scorebook.jobs.datasets import PROFILES, STATS, STATS_BY_SEASON
from scorebook.jobs.loads import load_landed, read_load_log, load_records
from scorebook.jobs.rollback import roll_back_last_load
from scorebook.operators.conform import MissingColumnsError
from scorebook.schemas import PLAYER_STATS
from scorebook.sources.landing import LandingZone
from scorebook.sources.tables import LoadOrderError, VersionedTable
from tests.support import archive, collect_sorted_rows

JANUARY = date(2025, 1, 1)
MARCH = date(2025, 3, 1)
APRIL = date(2025, 4, 1)


def profiles(spark, *records):
    columns = ("run_date", "player_id", "weight")
    return archive(
        spark,
        "raw_metadata",
        *[dict(zip(columns, record, strict=True)) for record in records]
    )


def weights(table, version=None):
    return collect_sorted_rows(
        table.read(version), "player_id", "weight", "ingestion_date"
    )


def outcomes(load_results):
    return [result.outcome for result in load_results]


@pytest.fixture
def stored(spark, tmp_path):
    return VersionedTable(spark, tmp_path / "table")


def test_stats_load_upserts_whole_rows_and_preserves_ranks_of_absent_players(
    spark, stored
):
    extracts = {
        MARCH: {1: "100", 2: "80", 3: "60", 4: "40"},
        APRIL: {1: "130", 2: "80", 4: None, 5: "10"},
    }
    for run_date, points in extracts.items():
        records = [
            {"run_date": run_date, "player_id": str(player_id), "gp": "10", "pts": pts}
            for player_id, pts in points.items()
        ]
        load_records(stored, STATS, archive(spark, "raw_stats", *records))
    columns = ("player_id", "pts", "pts_per_game_rank", "ingestion_date")
    assert collect_sorted_rows(stored.read(), *columns) == [
        (1, 130, 1, APRIL),
        (2, 80, 2, APRIL),
        (3, 60, 3, MARCH),
        (4, None, 4, APRIL),
        (5, 10, 3, APRIL),
    ]
    assert collect_sorted_rows(stored.read(1), "player_id", "pts") == [
        (1, 100),
        (2, 80),
        (3, 60),
        (4, 40),
    ]
    parquet_df = spark.read.parquet(*stored.read().inputFiles())
    assert parquet_df.schema == PLAYER_STATS and len(parquet_df.columns) == 81


def test_invalid_and_duplicate_keys_are_quarantined_and_logged_once(
    spark, stored, either_size
):
    raw_df = profiles(
        spark,
        (MARCH, "7", "1"),
        (MARCH, "7.0", "2"),
        (MARCH, "unknown", "3"),
        (MARCH, None, "4"),
        (APRIL, "8", "5"),
    )
    assert outcomes(load_records(stored, PROFILES, raw_df)) == ["loaded", "loaded"]
    assert outcomes(load_records(stored, PROFILES, raw_df)) == [
        "already_loaded",
        "already_loaded",
    ]
    assert weights(stored) == [(7, 2, MARCH), (8, 5, APRIL)]
    assert collect_sorted_rows(
        screening.quarantine(stored, PROFILES).read(), "row_id", "player_id", "reason"
    ) == [
        (0, "7", "repeated_player_id"),
        (2, "unknown", "null_player_id"),
        (3, None, "null_player_id"),
    ]
    assert collect_sorted_rows(read_load_log(stored)) == [
        (1, MARCH, 4, 2, 1, 1, 0, 0, 1),
        (2, APRIL, 1, 0, 0, 1, 0, 1, 2),
    ]


def test_corrected_extract_is_reloaded_and_clears_its_quarantine(spark, stored):
    load_records(
        stored, PROFILES, profiles(spark, (MARCH, "1", "100"), (MARCH, "?", "200"))
    )
    load_records(
        stored, PROFILES, profiles(spark, (MARCH, "1", "101"), (MARCH, "2", "200"))
    )
    assert weights(stored) == [(1, 101, MARCH), (2, 200, MARCH)]
    assert screening.quarantine(stored, PROFILES).read().isEmpty()


def test_late_arriving_extract_only_inserts_new_players(spark, stored):
    load_records(stored, PROFILES, profiles(spark, (APRIL, "1", "200")))
    load_records(
        stored, PROFILES, profiles(spark, (MARCH, "1", "100"), (MARCH, "2", "100"))
    )
    assert weights(stored) == [(1, 200, APRIL), (2, 100, MARCH)]


def test_time_travel_and_rollback_raise_when_late_extract_leaves_no_matching_version(
    spark, stored
):
    load_records(stored, PROFILES, profiles(spark, (APRIL, "1", "200")))
    load_records(stored, PROFILES, profiles(spark, (MARCH, "2", "100")))
    assert [
        stored.version_as_of(as_of_date).number for as_of_date in (JANUARY, APRIL)
    ] == [0, 2]
    with pytest.raises(LoadOrderError, match="no version as of 2025-03-01"):
        stored.version_as_of(MARCH)
    with pytest.raises(
        LoadOrderError, match="cannot withdraw the extract of 2025-04-01"
    ):
        roll_back_last_load(stored)
    assert collect_sorted_rows(
        roll_back_last_load(stored, run_date=MARCH), "player_id", "outcome"
    ) == [(2, "removed")]
    assert stored.version_as_of(MARCH).number == 0


@pytest.mark.parametrize("together", [False, True])
def test_small_extract_is_written_incrementally(spark, stored, together):
    run_dates = [date(2025, 3, day) for day in (1, 2, 3, 4)]
    ids_by_date = dict(
        zip(run_dates, [range(40), [1, 2, 40], [2, 3], range(30, 36)], strict=True)
    )
    extracts = [
        [(run_date, str(player_id), str(run_date.day)) for player_id in ids]
        for run_date, ids in ids_by_date.items()
    ]
    for records in [sum(extracts, [])] if together else extracts:
        load_records(stored, PROFILES, profiles(spark, *records))

    expected, seen_files, rows_written = {}, set(), []
    for version, (run_date, ids) in enumerate(ids_by_date.items(), 1):
        expected |= {
            player_id: (player_id, run_date.day, run_date) for player_id in ids
        }
        assert weights(stored, version) == sorted(expected.values())
        new_files = set(stored.read(version).inputFiles()) - seen_files
        seen_files |= new_files
        rows_written.append(spark.read.parquet(*new_files).count())
    assert rows_written == [40, 3, 2, 41]


def test_strict_load_rejects_invalid_extracts_and_continues(spark, stored):
    raw_df = profiles(
        spark,
        (JANUARY, "1", "1"),
        (JANUARY, "1", "1"),
        (MARCH, "", "2"),
        (APRIL, "3", "3"),
    )
    assert outcomes(load_records(stored, PROFILES, raw_df, strict=True)) == [
        "refused",
        "refused",
        "loaded",
    ]
    load_records(stored, PROFILES, raw_df, strict=True)
    assert (weights(stored), stored.version().number) == ([(3, 3, APRIL)], 1)
    counts = [
        (entry["null_key_rows"], entry["repeated_rows"])
        for entry in screening.read_rejected_loads(stored)
    ]
    assert counts == [(0, 1), (1, 0)]


def test_load_resumes_after_interruption_between_versions(
    spark, stored, tmp_path, monkeypatch
):
    zone = LandingZone(spark, tmp_path / "raw", "metadata")
    zone.publish_all(
        profiles(
            spark,
            (MARCH, "1", "1"),
            (MARCH, "2", "1"),
            (APRIL, "1", "2"),
            (APRIL, "1", "3"),
        )
    )
    add_marker = stored.markers.add

    def fail_on_second_commit(content, number):
        if number == 2:
            raise InterruptedError
        add_marker(content, number)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(stored.markers, "add", fail_on_second_commit)
        load_landed(stored, PROFILES, zone)
    assert weights(stored) == [(1, 1, MARCH), (2, 1, MARCH)]

    assert [result.run_date for result in load_landed(stored, PROFILES, zone)] == [
        APRIL
    ]
    assert load_landed(stored, PROFILES, zone) == []
    assert weights(stored) == [(1, 3, APRIL), (2, 1, MARCH)]
    assert screening.quarantine(stored, PROFILES).read().count() == 1


def test_republished_unchanged_extract_is_reread_only_once(spark, stored, tmp_path):
    zone = LandingZone(spark, tmp_path / "raw", "metadata")
    run_outcomes = []
    for _ in range(2):
        zone.publish_all(profiles(spark, (MARCH, "1", "1")))
        run_outcomes += [
            outcomes(load_landed(stored, PROFILES, zone)) for _ in range(2)
        ]
    assert run_outcomes == [["loaded"], [], ["already_loaded"], []]
    assert stored.version().number == 1


def test_missing_column_fails_load_before_any_commit(spark, stored, tmp_path):
    zone = LandingZone(spark, tmp_path / "raw", "metadata")
    zone.publish_all(profiles(spark, (MARCH, "1", "1")))
    zone.publish_all(profiles(spark, (APRIL, "1", "2")).drop("country"))
    with pytest.raises(MissingColumnsError, match="country"):
        load_landed(stored, PROFILES, zone)
    assert stored.version().number == 0


def test_rollback_reverts_one_load_at_a_time_and_is_not_undone_by_replay(spark, stored):
    raw_df = profiles(
        spark,
        (MARCH, "1", "100"),
        (MARCH, "2", "100"),
        (APRIL, "1", "200"),
        (APRIL, "3", "200"),
    )
    load_records(stored, PROFILES, raw_df)
    assert collect_sorted_rows(roll_back_last_load(stored, ["weight"])) == [
        (1, "restored", 200, 100, MARCH),
        (3, "removed", 200, None, None),
    ]
    load_records(stored, PROFILES, raw_df)
    assert weights(stored) == weights(stored, 1)
    assert len(weights(stored, 2)) == 3

    assert (
        collect_sorted_rows(roll_back_last_load(stored), "outcome")
        == [("removed",)] * 2
    )
    assert roll_back_last_load(stored).isEmpty()
    assert weights(stored) == []


def test_season_load_rewrites_only_its_own_partition(spark, stored):
    def load_season(run_date, season, *points):
        records = [
            {"player_id": str(player_id), "gp": "1", "pts": pts}
            for player_id, pts in enumerate(points)
        ]
        dated_records = [
            record | {"run_date": run_date, "season": season} for record in records
        ]
        load_records(
            stored, STATS_BY_SEASON, archive(spark, "raw_stats", *dated_records)
        )
        return set(stored.version().folders)

    assert load_season(MARCH, "2023-24", "5", "9") < load_season(APRIL, "2024-25", "1")
    ranks = collect_sorted_rows(
        stored.read(), "season", "player_id", "pts_per_game_rank"
    )
    assert ranks == [("2023-24", 0, 2), ("2023-24", 1, 1), ("2024-25", 0, 1)]
