"""Tests for incremental, out-of-order and repeated runs of the write jobs not covered elsewhere."""

import json
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from scorebook.functions.responses import RESULT_SET_NAME
from scorebook.jobs import (
    extracts,
    history,
    profile_changes,
    queries,
    revisions,
    uploads,
)
from scorebook.jobs.dashboard import DashboardEdition
from scorebook.jobs.injuries import store_injury_spells
from scorebook.plans.archive import profiles_by_load
from scorebook.plans.lines import ALL_GAMES, Scope, lines_in_scope
from scorebook.plans.possessions import possessions, compute_team_efficiency
from scorebook.quality.values import quarantine_rule_breakers
from scorebook.schemas import (
    PLAYER_METADATA,
    PLAYER_STATS,
    PROFILE_COLUMNS,
    STATS_COLUMNS,
)
from scorebook.sources.feeds import read_feed
from scorebook.sources.landing import LandingZone
from scorebook.sources.literals import literal_table
from scorebook.sources.tables import Change, VersionedTable
from scorebook.statements import statement
from tests.support import (
    archive,
    assert_matches_sql,
    feed,
    game_log,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
)

FIRST, SECOND, THIRD = (date(2025, 3, day) for day in (1, 2, 3))


def test_scope_filter_applies_to_latest_revision(spark):
    log_df = game_log(
        spark,
        {"line_id": 1},
        {"line_id": 1, "revision": 2, "season": "2023-24"},
        {"line_id": 2, "season": "2023-24"},
        {"line_id": 2, "revision": 2},
        {"line_id": 3, "game_date": FIRST},
        {"line_id": 4, "game_date": SECOND},
    )
    assert collect_sorted_rows(
        lines_in_scope(log_df, Scope("2024-25", date_to=FIRST)), "line_id"
    ) == [(2,), (3,)]


def count_statement_rows(data_dir, statement_name):
    return len(run_sql(data_dir, statement(statement_name))[1])


def test_extract_stats_writes_all_columns_and_overwrites_on_rerun(spark, tmp_path):
    extracts.extract_stats(game_log(spark, {"pts": 1}), tmp_path, run_date=FIRST)
    result = extracts.extract_stats(
        game_log(spark, {"pts": 10, "reb": 10}, {}), tmp_path, run_date=FIRST
    )
    assert spark.read.csv(result.extract.folder, header=True).columns == [
        name.upper() for name in STATS_COLUMNS
    ]
    landed_df = LandingZone(spark, tmp_path, "stats").read()
    assert collect_sorted_rows(
        landed_df, "gp", "pts", "dd2", "fg_pct", "fantasy_pts"
    ) == [("2", "10", "1", None, "25.0")]


def test_profile_refresh_reports_failures_and_resumes_after_landing(
    spark, tmp_path, monkeypatch
):
    def make_response(response_id, requested_id, day, **record):
        # The payloads are synthetic test data.
        payload = json.dumps({RESULT_SET_NAME: [record]}) if record else "timed out"
        return {
            "response_id": response_id,
            "player_id": requested_id,
            "fetched_at": datetime(2025, 3, day, 23),
            "payload": payload,
        }

    responses = [
        make_response(1, 1, 1, PERSON_ID=1, COUNTRY="asked for as 1"),
        make_response(2, 10, 1, PERSON_ID=1, COUNTRY="asked for as 10"),
        make_response(3, 2, 1, PERSON_ID=2),
        make_response(4, 2, 1),
        make_response(5, 3, 2, PERSON_ID=3),
    ]
    table = VersionedTable(spark, tmp_path / "table")
    log_df = game_log(spark, *[{"player_id": player_id} for player_id in (1, 2, 3, 10)])
    refresh_args = (
        log_df,
        feed(spark, "profile_responses", responses),
        tmp_path,
        table,
        {FIRST: ALL_GAMES},
    )

    def interrupt_load(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(extracts, "load_landed", interrupt_load)
        extracts.refresh_profiles(*refresh_args)
    assert [extracts.refresh_profiles(*refresh_args)[0].outcome for _ in range(2)] == [
        "loaded",
        "already_loaded",
    ]
    assert collect_sorted_rows(table.read(), "player_id", "country") == [
        (1, "asked for as 10")
    ]
    failures_df = extracts.lookup_failures(spark, tmp_path, FIRST).read()
    assert collect_sorted_rows(failures_df, "player_id", "reason", "attempts") == [
        (2, "bad_payload", 2),
        (3, "no_response", 0),
    ]


def test_incremental_game_log_loads_match_full_load(
    spark, awkward_data, tmp_path, either_size
):
    log_df = read_feed(spark, awkward_data, "game_log")
    for predicate in ("revision = 3", "line_id > 400", "true"):
        table = revisions.load_game_log(log_df.filter(predicate), tmp_path)
    assert_matches_sql(
        table.read().drop("game_month"), awkward_data, statement("current_lines")
    )


def test_scoping_stored_lines_prunes_partitions_without_shuffle(
    spark, tiny_data, tmp_path
):
    log_df = read_feed(spark, tiny_data, "game_log")
    scope = Scope("2024-25", date_to=FIRST)
    revisions.load_game_log(log_df, tmp_path)
    lines_df = lines_in_scope(revisions.read_lines(spark, tmp_path), scope)
    assert "Exchange" not in get_physical_plan(
        lines_df
    ) and "PartitionFilters: [isnotnull(season" in get_physical_plan(lines_df)
    assert collect_sorted_rows(lines_df, "line_id", "pts") == collect_sorted_rows(
        lines_in_scope(log_df, scope), "line_id", "pts"
    )


def test_game_date_correction_rewrites_only_affected_month_partitions(spark, tmp_path):
    initial_df = game_log(
        spark, {"game_date": date(2024, 11, 5)}, {"game_date": date(2024, 12, 5)}
    )
    old_version = revisions.load_game_log(initial_df, tmp_path).version()
    table = revisions.load_game_log(
        game_log(spark, {"revision": 2, "game_date": FIRST}), tmp_path
    )
    new_version = table.version()
    assert collect_sorted_rows(table.read(), "line_id", "game_month") == [
        (1, FIRST),
        (2, date(2024, 12, 1)),
    ]
    assert [
        folder[-10:] for folder in set(old_version.folders) & set(new_version.folders)
    ] == ["2024-12-01"]
    assert revisions.load_game_log(initial_df, tmp_path).version() == new_version


def test_possessions_use_corrected_and_deduplicated_plays(spark, tmp_path, either_size):
    shot = "two_pointer"
    events = [
        *[
            (1, 1, shot, 0),
            (1, 1, "rebound", 0),
            (1, 2, "foul", 0),
            (1, 1, shot, 2),
            (1, 1, "free_throw", 1),
        ],
        *[
            (1, 2, shot, 0),
            (1, None, "timeout", None),
            (1, 1, "rebound", 0),
            (1, 1, "turnover", 0),
        ],
        *[
            (1, 2, shot, 0),
            (1, 2, "rebound", 0),
            (1, 2, shot, 0),
            (1, 2, "rebound", None),
            (1, 2, shot, 2),
        ],
        (2, 2, shot, 2),
    ]
    game = {"game_id": 1, "season": "2024-25", "game_date": FIRST, "revision": 1}
    fields = ("period", "team_id", "action", "pts")
    plays = [
        game | dict(zip(fields, event, strict=True), play_number=number)
        for number, event in enumerate(events)
    ]
    revisions.load_plays(
        feed(spark, "plays", [plays[-1] | {"revision": 2, "pts": 3}]), tmp_path
    )
    table = revisions.load_plays(feed(spark, "plays", plays * 2), tmp_path)

    assert collect_sorted_rows(compute_team_efficiency(possessions(table.read()))) == [
        (1, 1, 2, 3, 1, 1, 3, 150.0, 500 / 3, 0.5),
        (1, 2, 3, 5, 0, 2, 2, 500 / 3, 150.0, 0.0),
    ]


def test_store_season_totals_preserves_other_seasons(spark, tmp_path):
    history.store_season_totals(
        game_log(spark, {"season": "2023-24", "pts": 1}, {"pts": 2}), tmp_path
    )
    table = history.store_season_totals(game_log(spark, {"pts": 3}), tmp_path)
    assert collect_sorted_rows(table.read(), "season", "pts") == [
        ("2023-24", 1),
        ("2024-25", 3),
    ]


def test_backfill_overwrites_only_requested_dates(spark, tmp_path):
    history.backfill_standings(
        game_log(spark, {"pts": 10}), tmp_path, ALL_GAMES, FIRST, THIRD
    )
    table = history.backfill_standings(
        game_log(spark, {"pts": 20}), tmp_path, ALL_GAMES, SECOND, SECOND
    )
    assert collect_sorted_rows(table.read(), "date_to", "pts") == [
        (FIRST, 10),
        (SECOND, 20),
        (THIRD, 10),
    ]
    with pytest.raises(ValueError, match="after the last"):
        history.backfill_standings(game_log(spark), tmp_path, ALL_GAMES, THIRD, FIRST)


def test_upsert_writes_only_changed_profiles(spark, tmp_path):
    def upsert_profiles(run_date, *draft_years):
        records = [
            {"run_date": run_date, "player_id": str(n), "draft_year": year}
            for n, year in enumerate(draft_years)
        ]
        profiles_df = profiles_by_load(archive(spark, "raw_metadata", *records))
        return profile_changes.upsert_changed_profiles(profiles_df, tmp_path)

    initial_folders = upsert_profiles(FIRST, "2012", None).layers.version().folders
    assert (
        upsert_profiles(SECOND, "2012.0", "Undrafted").layers.version().folders
        == initial_folders
    )
    upsert_profiles(THIRD, "2012", "2020", None)
    table = upsert_profiles(THIRD, "2012", "2020", None)
    assert table.layers.read().count() == 4
    changes = collect_sorted_rows(
        table.read(), "player_id", "ingestion_date", "change_count"
    )
    assert changes == [(0, FIRST, 0), (1, THIRD, 1), (2, THIRD, 0)]


def test_late_extract_inserts_new_profiles_without_updating_existing(spark, tmp_path):
    for run_date, countries in [
        (THIRD, {"1": "new"}),
        (FIRST, {"1": "old", "2": "late"}),
        (SECOND, {"1": "older"}),
    ]:
        records = [
            {"run_date": run_date, "player_id": player, "country": name}
            for player, name in countries.items()
        ]
        profiles_df = profiles_by_load(archive(spark, "raw_metadata", *records))
        table = profile_changes.upsert_changed_profiles(profiles_df, tmp_path)
    assert collect_sorted_rows(
        table.read(), "player_id", "country", "change_count"
    ) == [(1, "new", 0), (2, "late", 0)]


def test_changed_profiles_can_be_upserted_incrementally(spark, awkward_data, tmp_path):
    profiles_df = profiles_by_load(read_feed(spark, awkward_data, "raw_metadata"))
    profile_changes.upsert_changed_profiles(
        profiles_df.filter(col("run_date") <= FIRST), tmp_path
    )
    table = profile_changes.upsert_changed_profiles(profiles_df, tmp_path)
    assert_matches_sql(table.read(), awkward_data, statement("changed_only_upsert"))


def test_profile_history_handles_late_and_replayed_extracts(
    spark, awkward_data, tmp_path
):
    profiles_df = profiles_by_load(read_feed(spark, awkward_data, "raw_metadata"))
    for predicate in (
        "month(run_date) != 3",
        "month(run_date) = 3",
        "year(run_date) = 2025",
    ):
        table = profile_changes.update_profile_history(
            profiles_df.filter(predicate), tmp_path
        )
    assert_matches_sql(
        table.read().drop("seen_on"), awkward_data, statement("profile_history")
    )


def upload(spark, day, csv_text):
    row = {
        "object_key": f"raw_metadata/{day}.csv",
        "uploaded_at": datetime(2025, 1, day),
        "csv_text": csv_text,
    }
    return feed(spark, "raw_files", [row])


def test_merge_uploads_evolves_schema_without_dropping_columns(spark, tmp_path):
    uploads.merge_uploads(upload(spark, 2, "PLAYER_ID,COUNTRY\n1,a\n2,b\n"), tmp_path)
    uploads.merge_uploads(upload(spark, 3, "PLAYER_ID,JERSEY\n2,23\n"), tmp_path)
    table = uploads.merge_uploads(
        upload(spark, 1, "PLAYER_ID,COUNTRY\n2,late\n3,c\n"), tmp_path
    )
    assert collect_sorted_rows(table.read(), "player_id", "country", "jersey") == [
        (1, "a", None),
        (2, None, "23"),
        (3, "c", None),
    ]
    assert "jersey" not in table.read(1).columns


def test_invalid_header_does_not_block_valid_uploads(spark, tmp_path):
    invalid_df = upload(
        spark, 1, ",".join(f"junk{number}" for number in range(5001)) + "\n1,2\n"
    )
    table = uploads.merge_uploads(
        invalid_df.union(upload(spark, 2, "PLAYER_ID,JERSEY\n2,23\n")), tmp_path
    )
    assert collect_sorted_rows(table.read(), "player_id", "jersey") == [(2, "23")]


def test_injury_spells_end_on_available_status_and_count_missed_games(spark, tmp_path):
    statuses = [
        (1, " OUT", None),
        (2, "doubtful", SECOND),
        (2, "sore", None),
        (4, "available", None),
        (5, "out", None),
    ]
    reports = [
        {
            "report_id": report_id,
            "player_id": 1,
            "team_id": 1,
            "reported_at": datetime(2025, 3, day, 9),
        }
        | {"status": status, "expected_return": expected_return}
        for report_id, (day, status, expected_return) in enumerate(statuses)
    ]
    games = [
        {
            "game_id": day,
            "game_date": date(2025, 3, day),
            "home_team_id": 1,
            "home_pts": 90,
            "away_pts": away_pts,
        }
        for day, away_pts in [(1, 80), (2, 80), (3, None), (4, 80), (6, 80)]
    ]
    inputs = (
        feed(spark, "injury_reports", reports * 2),
        feed(spark, "games", games),
        game_log(spark, {"game_id": 2}),
    )
    store_injury_spells(*inputs, tmp_path)
    spells_df = (
        store_injury_spells(*inputs, tmp_path)
        .read()
        .drop("player_id", "team_id", "injury")
    )
    assert collect_sorted_rows(spells_df) == [
        (0, FIRST, date(2025, 3, 4), 2, 2, 1),
        (4, date(2025, 3, 5), None, 1, None, 1),
    ]
    assert collect_sorted_rows(
        VersionedTable(spark, tmp_path / "quarantine").read(), "status"
    ) == [("sore",)]


def test_records_from_rejected_upload_are_not_stored(spark, tmp_path):
    valid_csv = ",".join(reversed(PROFILE_COLUMNS)) + "\n" + "," * 11 + "1\n"
    uploads.conform_uploads(
        upload(spark, 1, valid_csv).union(upload(spark, 2, "PLAYER_ID\n2\n")), tmp_path
    )
    stored_df = VersionedTable(spark, tmp_path).read()
    assert (stored_df.columns, collect_sorted_rows(stored_df, "player_id")) == (
        list(PROFILE_COLUMNS),
        [("1",)],
    )


def test_invalid_record_is_quarantined_once_with_raw_values(spark, tmp_path):
    raw_df = archive(
        spark,
        "raw_stats",
        {"run_date": FIRST, "gp": " -1 ", "w": "1", "l": "1"},
        {"run_date": FIRST, "gp": "2", "w": "1", "l": "1"},
    )
    quarantine_rule_breakers(raw_df, tmp_path)
    table = quarantine_rule_breakers(raw_df, tmp_path)
    assert collect_sorted_rows(table.read(), "raw.gp", "broken_rules") == [
        (" -1 ", ["record", "negative"])
    ]


def test_dashboard_edition_is_rebuilt_only_when_source_tables_change(spark, tmp_path):
    stats = VersionedTable(spark, tmp_path / "stats")
    profiles = VersionedTable(spark, tmp_path / "profiles")
    profiles.create(PLAYER_METADATA)
    live = DashboardEdition(spark, tmp_path / "live")
    snapshot = DashboardEdition(spark, tmp_path / "report")
    rebuilt = []
    for day, name in ((FIRST, "early leader"), (SECOND, "late leader")):
        stats_df = literal_table(
            spark,
            PLAYER_STATS,
            [{"player_id": 1, "player_name": name, "pts_per_game": 9.0}],
        )
        stats.commit(
            stats.create(PLAYER_STATS), stats_df, Change(notes={"as_of": str(day)})
        )
        rebuilt.append(
            (
                live.refresh(stats, profiles),
                snapshot.refresh(stats, profiles, as_of=FIRST),
            )
        )
    assert rebuilt == [(True, True), (True, False)]
    assert collect_sorted_rows(live.read("top_scorer")) == [("late leader", 9.0, None)]
    assert collect_sorted_rows(snapshot.read("top_scorer")) == [
        ("early leader", 9.0, None)
    ]


def test_monthly_editions_use_table_versions_as_of_report_date(spark, tiny_data):
    published = {
        (row.edition, row.dataset): row
        for row in queries.dashboard_refresh(spark, tiny_data).collect()
    }
    assert published["march", "players"].row_count == count_statement_rows(
        tiny_data, "read_as_of"
    )
    assert published["april", "efficiency"].row_count == count_statement_rows(
        tiny_data, "efficiency_report"
    )
    assert published["april", "leaderboard"].row_count == count_statement_rows(
        tiny_data, "leaderboard"
    )
    assert (
        len(
            {
                (row.edition, row.stats_version, row.profile_version)
                for row in published.values()
            }
        )
        == 2
    )
