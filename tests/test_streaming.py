"""Validate streaming jobs against batch SQL, with out-of-order input, restarts and a replayed micro-batch."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import pytest

from scorebook.jobs.datasets import PROFILES, STATS
from scorebook.jobs.extracts import land_archive
from scorebook.plans.folder import FeedFolder
from scorebook.plans.notices import (
    DEFAULT_BUCKET,
    DETAIL_TYPE,
    EVENT_NAME,
    EVENT_SOURCE,
)
from scorebook.sources.feeds import stream_feed
from scorebook.sources.landing import LandingZone
from scorebook.sources.parts import IDS_PER_PART
from scorebook.sources.tables import VersionedTable
from scorebook.statements import statement
from scorebook.streaming.arrivals import ArrivalLoader, NotificationRouter, UploadBursts
from scorebook.streaming.logs import LineLedger
from scorebook.streaming.lookups import LookupAlerts, ProfileCache
from scorebook.streaming.scoreboard import LiveScores
from scorebook.streaming.scoring import CountryScoring, DailyLeaders, SeasonTotals
from tests import awkward
from tests.support import (
    archive,
    assert_same_rows,
    game_log,
    collect_sorted_rows,
    run_sql,
    write_feed,
)


def make_loader_factory(dataset):
    def build_loader(spark, folder, data_dir):
        zone = LandingZone(spark, folder, dataset.name)
        if not zone.run_dates():
            land_archive(spark, data_dir, dataset.name, folder)
        return ArrivalLoader(
            folder, dataset, zone, VersionedTable(spark, folder / "table")
        )

    return build_loader


def plain(job_class):
    return lambda spark, folder, data_dir: job_class(spark, folder)


def country_scoring(spark, folder, data_dir):
    return CountryScoring(spark, folder, FeedFolder(spark, data_dir).profiles)


def live_scores(spark, folder, data_dir):
    return LiveScores(spark, folder, FeedFolder(spark, data_dir).feed("games"))


STREAMS = {
    "stream_upsert": ("arrival_events", make_loader_factory(STATS)),
    "stream_metadata_upsert": ("arrival_events", make_loader_factory(PROFILES)),
    "stream_arrivals": ("arrival_events", plain(NotificationRouter)),
    "stream_upload_bursts": ("arrival_events", plain(UploadBursts)),
    "stream_season_totals": ("game_log", plain(SeasonTotals)),
    "stream_daily_leaders": ("game_log", plain(DailyLeaders)),
    "stream_country_scoring": ("game_log", country_scoring),
    "stream_live_scores": ("plays", live_scores),
    "stream_profile_cache": ("profile_responses", plain(ProfileCache)),
    "stream_lookup_alerts": ("profile_responses", plain(LookupAlerts)),
}


def delete_last_commit(folder):
    """Simulate a crash after a micro-batch writes its output but before Spark commits it to the checkpoint."""
    last_commit = max(
        (folder / "checkpoint" / "commits").glob("[0-9]*"),
        key=lambda path: int(path.name),
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.fixture(scope="module")
def streamed(spark, awkward_data, tmp_path_factory):
    """Return a future for each stream's final result. Streams run concurrently because each leaves cores idle."""
    feeds = awkward.generate_feeds()
    root = tmp_path_factory.mktemp("streams")

    def run_stream(name):
        (feed_name, build_job), input_dir, job_dir = (
            STREAMS[name],
            root / name / "inbox",
            root / name / "job",
        )
        rows = feeds[feed_name]
        # The small first batch has events for only some extracts, so the others arrive late.
        for batch_index, batch_rows in enumerate([rows[:8], rows[8::2], rows[9::2]]):
            write_feed(input_dir, feed_name, batch_rows)
            result_df = build_job(spark, job_dir, awkward_data).catch_up(
                stream_feed(spark, input_dir, feed_name)
            )
            if batch_index == 1:
                delete_last_commit(job_dir)
        return result_df

    with ThreadPoolExecutor(len(STREAMS)) as pool:
        return {name: pool.submit(run_stream, name) for name in STREAMS}


@pytest.mark.parametrize("name", STREAMS)
def test_ordering_batching_and_restarts_do_not_change_results(
    streamed, awkward_data, name
):
    columns, expected = run_sql(awkward_data, statement(name))
    assert expected
    assert_same_rows(
        collect_sorted_rows(streamed[name].result(), *dict(columns)), expected
    )


def test_crash_between_ledger_and_table_writes_loses_no_data(spark, tmp_path):
    totals = SeasonTotals(spark, tmp_path)
    totals.apply(game_log(spark, {"pts": 10}), batch_id=0)
    correction_df = game_log(spark, {"revision": 2, "player_id": 2, "pts": 12})
    totals.ledger.record(correction_df, batch_id=1)
    SeasonTotals(spark, tmp_path).apply(correction_df, batch_id=1)
    assert collect_sorted_rows(totals.read(), "player_id", "gp", "pts") == [(2, 1, 12)]
    with pytest.raises(RuntimeError, match="checkpoint was lost"):
        totals.apply(correction_df, batch_id=0)


def test_downward_score_correction_updates_daily_leaders(spark, tmp_path, either_size):
    leaders = DailyLeaders(spark, tmp_path)
    leaders.apply(
        game_log(
            spark, {"pts": 30}, {"pts": 20}, {"pts": 20}, {"pts": 50, "is_guest": True}
        ),
        batch_id=0,
    )
    assert collect_sorted_rows(leaders.read(), "line_id") == [(1,)]
    leaders.apply(game_log(spark, {"revision": 2, "pts": 3}), batch_id=1)
    assert collect_sorted_rows(leaders.read(), "line_id") == [(2,), (3,)]


def test_ledger_compaction_preserves_net_totals(spark, tmp_path):
    ledger = LineLedger(spark, tmp_path, ["pts"])
    ledger.max_folders = 2
    for batch_id, revision in enumerate([1, 3, 2, 4]):
        ledger.record(
            game_log(spark, {"revision": revision, "pts": revision}), batch_id
        )
    assert collect_sorted_rows(ledger.read(), "pts", "sign") == [
        (3, -1),
        (3, 1),
        (4, 1),
    ]


def test_correction_reads_and_rewrites_only_affected_partitions(
    spark, tmp_path, monkeypatch
):
    leaders = DailyLeaders(spark, tmp_path)
    leaders.ledger.max_folders = leaders.entries.max_folders = (
        leaders.table.max_layers
    ) = 2
    lines = [
        {"line_id": month * IDS_PER_PART, "game_date": date(2025, month, 15), "pts": 9}
        for month in (1, 2, 3)
    ]
    leaders.apply(game_log(spark, *lines), batch_id=0)
    tables = [leaders.ledger.table, leaders.entries.table, leaders.table.layers]
    unaffected_files = {
        file for table in tables for file in sorted(table.read().inputFiles())[1:]
    }

    scanned_files = set()
    original_read = VersionedTable.read

    def spy_on_read(*args):
        df = original_read(*args)
        scanned_files.update(df.inputFiles())
        return df

    with monkeypatch.context() as patch:
        patch.setattr(VersionedTable, "read", spy_on_read)
        for batch_id in (1, 2):
            leaders.apply(
                game_log(spark, lines[0] | {"revision": batch_id + 1, "pts": batch_id}),
                batch_id,
            )
    assert (
        len(unaffected_files) == 6
        and scanned_files
        and not scanned_files & unaffected_files
    )
    assert unaffected_files < {
        file for table in tables for file in table.read().inputFiles()
    }
    assert [len(table.version().folders) for table in tables] == [4, 4, 4]
    assert collect_sorted_rows(leaders.read(), "pts") == [(2,), (9,), (9,)]


def make_arrival_event(event_id, object_key, offset_minutes=0, event_name=EVENT_NAME):
    event_time = datetime(2025, 3, 3, 12 + offset_minutes // 60, offset_minutes % 60)
    return {
        "event_id": event_id,
        "event_time": event_time,
        "received_at": event_time,
        "event_source": EVENT_SOURCE,
        "detail_type": DETAIL_TYPE,
        "detail": {
            "event_name": event_name,
            "bucket_name": DEFAULT_BUCKET,
            "object_key": object_key,
        },
    }


def process_arrival_events(job, input_dir, *events):
    write_feed(input_dir, "arrival_events", list(events))
    return job.catch_up(stream_feed(job.spark, input_dir, "arrival_events"))


def test_late_event_merges_two_upload_bursts(spark, tmp_path):
    bursts = UploadBursts(spark, tmp_path / "job")
    assert (
        process_arrival_events(
            bursts,
            tmp_path,
            make_arrival_event("a", "raw_stats/a", 0),
            make_arrival_event("c", "raw_stats/c", 60),
        ).count()
        == 2
    )
    assert collect_sorted_rows(
        process_arrival_events(
            bursts, tmp_path, make_arrival_event("b", "raw_stats/b", 30)
        ),
        "notice_count",
    ) == [(3,)]


def test_ready_marker_event_loads_extract(spark, tmp_path):
    zone = LandingZone(spark, tmp_path, "metadata")
    versions = []
    target_table = VersionedTable(spark, tmp_path / "table")
    job = ArrivalLoader(
        tmp_path / "job",
        PROFILES,
        zone,
        target_table,
        after_batch=lambda: versions.append(target_table.version()),
    )
    assert process_arrival_events(
        job,
        tmp_path,
        make_arrival_event("too early", "raw_metadata/2025-03-03/part.csv"),
    ).isEmpty()

    zone.publish_all(
        archive(spark, "raw_metadata", {"run_date": date(2025, 3, 3), "player_id": "1"})
    )
    [marker] = tmp_path.glob("raw_metadata/*/_ready/*.json")
    assert collect_sorted_rows(
        process_arrival_events(
            job,
            tmp_path,
            make_arrival_event("ready", str(marker.relative_to(tmp_path))),
        ),
        "player_id",
    ) == [(1,)]
    # Versions after the first batch, the load on restart, and the second batch, which has nothing left to load.
    assert [version.number for version in versions] == [0, 1, 1]


@pytest.mark.parametrize(
    "later_notices",
    [
        [],
        [
            make_arrival_event(
                "moved", "raw_metadata/2025-03-03/x", event_name="CopyObject"
            )
        ],
    ],
)
def test_extract_published_after_its_event_is_loaded_on_restart(
    spark, tmp_path, later_notices
):
    zone = LandingZone(spark, tmp_path, "metadata")

    def build_loader():
        return ArrivalLoader(
            tmp_path / "job", PROFILES, zone, VersionedTable(spark, tmp_path / "table")
        )

    assert process_arrival_events(
        build_loader(),
        tmp_path,
        make_arrival_event("early", "raw_metadata/2025-03-03/part.csv"),
    ).isEmpty()
    records = [
        {"run_date": date(2025, 3, day), "player_id": str(day)} for day in (3, 10)
    ]
    notified_extract, _ = zone.publish_all(archive(spark, "raw_metadata", *records))
    assert notified_extract.folder.startswith(f"{tmp_path}/raw_metadata/2025-03-03/")
    assert collect_sorted_rows(
        process_arrival_events(build_loader(), tmp_path, *later_notices), "player_id"
    ) == [(3,)]


def test_running_stream_ingests_new_files_and_compacts_log(spark, tmp_path):
    router = NotificationRouter(spark, tmp_path / "job")
    router.log.max_folders = 2
    initial_events = [
        make_arrival_event("a", "raw_stats/a"),
        make_arrival_event("b", "raw_metadata/b"),
    ]
    write_feed(tmp_path, "arrival_events", initial_events)
    query = router.start(
        stream_feed(spark, tmp_path, "arrival_events", files_per_batch=1),
        "100 milliseconds",
    )
    try:
        query.processAllAvailable()
        for event_id in "cd":
            write_feed(
                tmp_path,
                "arrival_events",
                [
                    *initial_events,
                    make_arrival_event(event_id, f"raw_stats/{event_id}"),
                ],
            )
        query.processAllAvailable()
    finally:
        query.stop()
    routed_events = collect_sorted_rows(router.read(), "event_id", "dataset")
    assert routed_events == [
        ("a", "stats"),
        ("b", "metadata"),
        ("c", "stats"),
        ("d", "stats"),
    ]
    partition_dirs = [
        folder.split("/")[2] for folder in router.log.table.version().folders
    ]
    assert partition_dirs == ["dataset=metadata", "dataset=stats", "dataset=stats"]
