"""Test versioned tables, the raw layer and CSV I/O."""

import csv
import uuid
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from scorebook.operators.conform import MissingColumnsError
from scorebook.plans.uploads import parse_records, filter_by_prefix
from scorebook.schemas import INT, STRING, build_schema
from scorebook.sources.catalog import (
    DEFAULT_CATALOG,
    CatalogTable,
    create_database,
    merge_into,
    register_version_views,
)
from scorebook.sources.csv_files import (
    export_csv,
    read_csv,
    read_export,
    read_whole_files,
)
from scorebook.sources.keyed import TOMBSTONE, KeyedTable
from scorebook.sources.landing import LandingZone
from scorebook.sources.markers import ConcurrentWriteError, MarkerLog
from scorebook.sources.scratch import Staging, materialize, shared_root, stage
from scorebook.sources.tables import Change, VersionedTable
from tests.support import sort_rows, collect_sorted_rows, table, using

SCHEMA = build_schema(id=INT, name=STRING)
MONDAY = date(2025, 3, 3)
TUESDAY = date(2025, 3, 4)

# Synthetic strings that exercise edge cases in CSV writers and readers.
EDGE_CASE_STRINGS = [
    " a ",
    "\t",
    'x "y", z',
    '"',
    '""',
    "end\\",
    '\\"',
    "a\nb",
    "a\r\nb",
    "a\rb",
    "\n",
    "#1",
    "null",
    "Zoë",
]


def people(spark, *rows):
    return table(spark, "id int, name string", rows)


def make_failing_df(spark):
    return spark.range(4).selectExpr(
        "int(id) AS id", "if(id < 3, 'fine', raise_error('disk full')) AS name"
    )


def write_files(folder, **contents):
    for name, text in contents.items():
        path = folder / f"{name.replace('__', '/')}.csv"
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
    return str(folder)


@pytest.fixture
def versioned(spark, tmp_path):
    return VersionedTable(spark, tmp_path / "a table")


def test_finds_latest_marker_for_any_log_length(spark, tmp_path):
    marker_log = MarkerLog(spark, tmp_path / "markers")
    assert marker_log.latest() is None
    for number in range(20):
        marker_log.add({"number": number})
        assert (marker_log.numbers(), marker_log.latest()) == (
            range(number + 1),
            {"number": number},
        )


def test_time_travel_by_version_number_and_date(spark, versioned):
    first_version = versioned.commit(
        versioned.create(SCHEMA),
        people(spark, (1, "a")),
        Change(notes={"as_of": str(MONDAY)}),
    )
    versioned.commit(
        first_version, people(spark, (2, "b")), Change(notes={"as_of": str(TUESDAY)})
    )
    assert [collect_sorted_rows(versioned.read(number)) for number in (0, 1, 2)] == [
        [],
        [(1, "a")],
        [(2, "b")],
    ]
    assert [
        versioned.version_as_of(day).number
        for day in (date(2020, 1, 1), MONDAY, date.max)
    ] == [0, 1, 2]
    assert versioned.create(SCHEMA).number == 2
    with pytest.raises(LookupError):
        versioned.read(3)


def test_failed_or_conflicting_write_is_not_visible(spark, versioned):
    base_version = versioned.create(SCHEMA)
    with pytest.raises(Exception, match="disk full"):
        versioned.commit(base_version, make_failing_df(spark))
    versioned.commit(base_version, people(spark, (1, "first")))
    with pytest.raises(ConcurrentWriteError):
        versioned.commit(base_version, people(spark, (1, "second")))
    assert collect_sorted_rows(versioned.read()) == [(1, "first")]


def test_partitions_preserve_arbitrary_strings_and_are_overwritten_independently(
    spark, versioned
):
    rows = list(
        enumerate(
            [
                "2024-25",
                "",
                " ",
                "007",
                "a/b=c",
                "*",
                "é" * 300,
                "__HIVE_DEFAULT_PARTITION__",
            ]
        )
    )
    base_version = versioned.create(SCHEMA, ["name"])
    first_version = versioned.commit(
        base_version, people(spark, *rows), Change([(name,) for _, name in rows])
    )
    second_version = versioned.commit(
        first_version, people(spark, (9, "")), Change([("",), ("2024-25",)])
    )
    assert collect_sorted_rows(versioned.read(first_version)) == rows
    assert collect_sorted_rows(versioned.read()) == [*rows[2:], (9, "")]
    assert (
        len(set(first_version.folders) & set(second_version.folders)) == len(rows) - 2
    )


def test_expired_folders_exclude_data_referenced_by_restored_version(spark, versioned):
    first_version, second_version = (
        versioned.overwrite(people(spark, (n, "a"))) for n in (1, 2)
    )
    versioned.restore(second_version, first_version)
    assert collect_sorted_rows(versioned.read()) == [(1, "a")]
    assert versioned.expired_folders(keep=1) == [
        f"{versioned.path}/{second_version.folders[0]}"
    ]
    assert versioned.expired_folders(keep=2) == []


def test_keyed_table_returns_latest_rows_before_and_after_compaction(spark, tmp_path):
    keyed_table = KeyedTable(spark, tmp_path, ["id"], max_layers=2)
    version = keyed_table.upsert(
        keyed_table.create(SCHEMA), people(spark, (1, "a"), (2, "b"), (None, "c"))
    )
    version = keyed_table.upsert(
        version,
        people(spark, (1, None), (2, "b")).withColumn(TOMBSTONE, col("id") == 2),
    )
    assert collect_sorted_rows(keyed_table.read()) == [(None, "c"), (1, None)]
    version = keyed_table.upsert(version, people(spark, (None, "d")))
    assert collect_sorted_rows(keyed_table.read()) == [(None, "d"), (1, None)]
    assert len(version.folders) == 2


@pytest.fixture
def catalogued(spark, tmp_path):
    database = f"test_{uuid.uuid4().hex}"
    create_database(spark, DEFAULT_CATALOG, database, tmp_path / "it's here")
    return CatalogTable(spark, DEFAULT_CATALOG, database, "people")


def test_catalog_tracks_current_version_and_resyncs_after_crash(spark, catalogued):
    catalogued.overwrite(people(spark, (1, "a")))
    assert collect_sorted_rows(spark.table(catalogued.name)) == [(1, "a")]
    VersionedTable(spark, catalogued.path).overwrite(people(spark, (2, "b")))
    catalogued.create(SCHEMA)
    assert collect_sorted_rows(spark.table(catalogued.name)) == [(2, "b")]


def test_upserts_are_consistent_across_catalog_and_version_views(spark, catalogued):
    version = catalogued.overwrite(people(spark, (1, "a"), (2, "a"), (3, "a")))
    for rows in ([(2, "b"), (3, "b")], [(3, None), (4, "c")]):
        version = catalogued.commit(
            version, people(spark, *rows), Change(upsert_on=["id"])
        )
    current_rows = [(1, "a"), (2, "b"), (3, None), (4, "c")]
    assert collect_sorted_rows(spark.table(catalogued.name)) == current_rows

    register_version_views(
        {
            "second": (catalogued, 2),
            "newest": (catalogued, None),
            "dated": (catalogued, MONDAY),
        }
    )
    catalogued.overwrite(people(spark))
    assert collect_sorted_rows(spark.table("second")) == [(1, "a"), (2, "b"), (3, "b")]
    assert (
        collect_sorted_rows(spark.table("newest"))
        == collect_sorted_rows(spark.table("dated"))
        == current_rows
    )
    assert (
        len(catalogued.expired_folders(keep=1)) == 3
        and catalogued.expired_folders(keep=2) == []
    )
    with pytest.raises(LookupError, match="has no version 9"):
        register_version_views({"unknown": (catalogued, 9)})


def test_create_and_merge_reject_existing_unversioned_table(spark, catalogued):
    people(spark, (1, "a")).write.saveAsTable(catalogued.name)
    with pytest.raises(ValueError, match="not versioned"):
        catalogued.create(SCHEMA)
    with pytest.raises(PySparkException, match="MERGE INTO"):
        merge_into(people(spark, (1, "b")), catalogued.name, ["id"])


def test_latest_complete_extract_is_current_and_republishing_overwrites(
    spark, tmp_path
):
    def make_extract_df(*player_ids):
        return table(
            spark,
            "player_id string, note string",
            [(player_id, None) for player_id in player_ids],
        )

    zone = LandingZone(spark, tmp_path / "raw layer", "stats")
    zone.publish(make_extract_df("1", "2"), TUESDAY)
    zone.publish(make_extract_df(), MONDAY)
    zone.publish(make_extract_df("3", "", None), TUESDAY)
    with pytest.raises(Exception, match="disk full"):
        zone.publish(make_failing_df(spark), date(2025, 3, 5))
    assert collect_sorted_rows(zone.read(), "player_id", "run_date") == [
        (None, TUESDAY),
        (None, TUESDAY),
        ("3", TUESDAY),
    ]
    assert collect_sorted_rows(zone.inventory()) == [
        ("stats", MONDAY, 0, 0, False),
        ("stats", TUESDAY, 3, 2, True),
    ]


def test_export_round_trips_through_spark_and_python_csv_readers(spark, tmp_path):
    rows = list(enumerate([None, *EDGE_CASE_STRINGS]))
    export_csv(
        spark.range(0, 9, 1, 9).selectExpr("id AS other", "'earlier export' AS name"),
        tmp_path,
    )
    export_csv(people(spark, *rows), tmp_path)
    with pytest.raises(Exception, match="disk full"):
        export_csv(make_failing_df(spark).coalesce(1), tmp_path)
    assert collect_sorted_rows(read_export(spark, tmp_path)) == rows
    records = []
    for path in tmp_path.rglob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            records += [
                (int(record["ID"]), record["NAME"] or None)
                for record in csv.DictReader(file)
            ]
    assert sort_rows(records) == rows


def test_export_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "part-000000.csv").write_text("someone else's")
    with pytest.raises(FileExistsError):
        export_csv(people(spark, (1, "a")), tmp_path)
    assert [path.read_text() for path in tmp_path.rglob("*.csv")] == ["someone else's"]


# Synthetic files covering the format variations found in uploads.
IRREGULAR_CSV_FILES = {
    "plain": 'ID,NAME\n1, a \n2,"x ""y"", z"\n\n3\n4,,surplus',
    "nested__deep": '\N{BYTE ORDER MARK}name,extra,Id,NAME\r\nback\\,e,5,second\r\n\r\n"",e,6,second\r\n',
    "header_only": "NAME,ID\n",
    "empty": "",
}
IRREGULAR_CSV_RECORDS = [
    ("1", " a "),
    ("2", 'x "y", z'),
    ("3", None),
    ("4", None),
    ("5", "back\\"),
    ("6", None),
]


@pytest.mark.parametrize("last_name", ["plain", "two\nlines"])
def test_each_file_is_parsed_with_its_own_header(spark, tmp_path, last_name):
    folder = write_files(
        tmp_path / "in", **IRREGULAR_CSV_FILES, last=f'ID,NAME\n7,"{last_name}"\n'
    )
    expected = [*IRREGULAR_CSV_RECORDS, ("7", last_name)]
    assert (
        collect_sorted_rows(read_csv(spark, folder, ["id", "name"]), "id", "name")
        == expected
    )
    uploads_df = filter_by_prefix(read_whole_files(spark, tmp_path), "in/")
    assert (
        collect_sorted_rows(parse_records(uploads_df, ["id", "name"]), "id", "name")
        == expected
    )


@pytest.mark.parametrize(("header_end", "record_end"), [("\r\n", "\n"), ("\n", "\r\n")])
def test_mixed_line_endings_with_multiline_field_preserve_all_records(
    spark, tmp_path, header_end, record_end
):
    plain_csv = f"ID,NAME{header_end}" + "".join(
        f"{n},a{record_end}" for n in range(100)
    )
    multiline_csv = f'ID,NAME{header_end}100,"two\r\nlines"{record_end}101,b{header_end}102,c{record_end}'
    records_df = read_csv(
        spark,
        write_files(tmp_path, plain=plain_csv, broken=multiline_csv),
        ["id", "name"],
    )
    expected = [
        *((n, "a") for n in range(100)),
        (100, "two\r\nlines"),
        (101, "b"),
        (102, "c"),
    ]
    assert collect_sorted_rows(records_df.selectExpr("int(id)", "name")) == expected


def test_reads_file_names_with_leading_underscores_or_special_characters(
    spark, tmp_path
):
    names = ["_b", "_late/c", "_late/_d", "a", "odd [1]+{2} 100%"]
    contents = {
        name: f"ID\n{name}\n" for name in [*names, "_temporary/unfinished", ".draft"]
    }
    folder = write_files(tmp_path, **contents, empty="")
    (tmp_path / "_SUCCESS").write_text("{}")
    records_df = read_csv(spark, folder, ["id"])
    assert collect_sorted_rows(records_df, "id", "source.file") == [
        (name, f"file:{folder}/{name}.csv") for name in sorted(names)
    ]
    files_df = read_whole_files(spark, folder)
    assert collect_sorted_rows(files_df, "object_key") == sorted(
        (f"{name}.csv",) for name in [*names, "empty"]
    )


def test_landing_zone_files_are_parsed_with_their_own_headers(spark, tmp_path):
    zone = LandingZone(spark, tmp_path, "stats")
    write_files(
        Path(zone.publish(people(spark, (1, "a")), MONDAY).folder),
        nested__more="NAME,ID\r\nb,2\r\n",
    )
    assert collect_sorted_rows(zone.read(), "id", "name", "run_date") == [
        ("1", "a", MONDAY),
        ("2", "b", MONDAY),
    ]


def test_large_file_is_split_across_tasks_when_another_file_is_multiline(
    spark, tmp_path
):
    large_csv = "THEIR_ID,NAME\n" + "".join(f'{n},"a, b"\n' for n in range(2000))
    folder = write_files(
        tmp_path, large=large_csv, other='THEIR_ID,NAME\n-1,"two\nlines"\n'
    )
    with using(spark, {"spark.sql.files.maxPartitionBytes": "5000"}):
        records_df = read_csv(
            spark, folder, ["id"], optional=["absent"], renames={"THEIR_ID": "id"}
        ).filter("id != -1")
        rows = collect_sorted_rows(
            records_df.selectExpr(
                "int(id)", "absent", "source.offset", "spark_partition_id()"
            )
        )
    assert [row[:2] for row in rows] == [(n, None) for n in range(2000)]
    assert rows == sorted(rows, key=lambda row: row[2])
    assert len({partition_id for *_, partition_id in rows}) > 3


@pytest.mark.parametrize(
    "texts", [{"good": "ID,NAME\n1,a\n", "bad": "ID, NAME\n"}, {"empty": ""}]
)
def test_missing_required_column_raises(spark, tmp_path, texts):
    with pytest.raises(MissingColumnsError, match="name"):
        read_csv(spark, write_files(tmp_path, **texts), ["id", "name"])


def test_intermediate_data_is_written_to_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert shared_root(spark) == checkpoint_dir
    assert all(checkpoint_dir in path for path in stage(spark.range(3)).inputFiles())
    assert materialize(spark.range(3)).count() == 3
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_staged_tables_are_deleted_on_context_exit(spark):
    with Staging() as staging:
        [path, *_] = (
            Path(file.removeprefix("file://"))
            for file in staging.stage(spark.range(3)).inputFiles()
        )
        assert path.exists()
    assert not path.parent.exists()


def test_cluster_requires_explicit_checkpoint_dir():
    def make_unconfigured_session(master):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(sparkContext=context, conf={})

    assert Path(shared_root(make_unconfigured_session("local[2]"))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(make_unconfigured_session("yarn"))
