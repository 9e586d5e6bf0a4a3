"""Helpers for building test inputs and comparing results."""

import contextlib
import io
import math
import uuid
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from scorebook.operators.lookup import SMALL_TABLE_SETTING
from scorebook.operators.skew import HOT_KEY_SETTING
from scorebook.schemas import FEEDS
from scorebook.sources.literals import literal_table
from scorebook.statements import complete

# Force large-table code paths on small inputs: disable broadcast joins and lower the hot key threshold.
LARGE_TABLE_CONF = {
    SMALL_TABLE_SETTING: "-1",
    HOT_KEY_SETTING: "10",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

SPARK_TYPE_NAMES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}

LINE_DEFAULTS = {
    "revision": 1,
    "published_at": datetime(2025, 1, 1),
    "game_id": 1,
    "game_date": date(2024, 11, 1),
    "season": "2024-25",
    "season_type": "Regular Season",
    "league_id": 1,
    "team_id": 1,
    "player_id": 1,
    "is_guest": False,
}


@contextlib.contextmanager
def using(spark, settings):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def table(spark, schema_ddl, rows):
    """Create a DataFrame from tuples and a DDL schema such as 'id bigint, name string'."""
    schema = spark.createDataFrame([], schema_ddl).schema
    return literal_table(
        spark, schema, [dict(zip(schema.names, row, strict=True)) for row in rows]
    )


def feed(spark, feed_name, rows):
    """Create a DataFrame with the named feed's schema. Omitted columns are null."""
    return literal_table(spark, FEEDS[feed_name], rows)


def write_feed(data_dir, feed_name, rows):
    """Add a Parquet file to a feed atomically, since a running stream may be reading the directory."""
    feed_dir = Path(data_dir) / f"{feed_name}.parquet"
    filename = f"{uuid.uuid4().hex}.parquet"
    feed_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(FEEDS[feed_name])),
        feed_dir / f".{filename}",
    )
    (feed_dir / f".{filename}").rename(feed_dir / filename)


def game_log(spark, *lines):
    """Create a game log DataFrame with line IDs numbered from 1 unless overridden."""
    return feed(
        spark,
        "game_log",
        [LINE_DEFAULTS | {"line_id": n} | line for n, line in enumerate(lines, 1)],
    )


def generate_play_logs(spark, games, plays_per_game=400):
    """Generate synthetic play-by-play logs: lineups for teams 0 and 1, followed by alternating shots."""
    return spark.range(games * plays_per_game).selectExpr(
        f"id DIV {plays_per_game} AS game_id",
        f"int(id % {plays_per_game}) AS play_number",
        *(
            "1 AS revision",
            "TIMESTAMP_NTZ '2025-04-01' AS published_at",
            "'2024-25' AS season",
        ),
        *(
            "DATE '2025-02-01' AS game_date",
            "1 AS period",
            "play_number AS elapsed_secs",
        ),
        *(
            "id % 2 AS team_id",
            "1L AS player_id",
            "if(play_number < 2, 'lineup', 'two_pointer') AS action",
        ),
        "if(play_number < 2, 0, 2) AS pts",
        "if(play_number < 2, sequence(5 * team_id, 5 * team_id + 4), NULL) AS on_court",
    )


def archive(spark, feed_name, *records):
    """Create a raw stats or profile archive DataFrame with sequential row IDs."""
    return feed(
        spark,
        feed_name,
        [
            {"row_id": n, "season": "2024-25"} | record
            for n, record in enumerate(records)
        ],
    )


def _sort_key(value):
    if value is None:
        return (0, 0)
    if isinstance(value, float):
        return (2, 0) if math.isnan(value) else (1, float(f"{value:.6g}"))
    return (1, value)


def sort_rows(rows):
    """Return rows as sorted tuples, nulls first."""
    return sorted(map(tuple, rows), key=lambda row: [_sort_key(value) for value in row])


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame as sorted tuples, optionally selecting only the given columns."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def get_physical_plan(df):
    """Return a DataFrame's formatted physical plan as a string."""
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def collect_stage_metrics(spark, action):
    """Run an action and return Spark's metrics for each executed stage."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    executed_stages = [
        info
        for info in map(tracker.getStageInfo, stage_ids)
        if info and info.numCompletedTasks
    ]
    return [
        sc._jsc.sc().statusStore().lastStageAttempt(info.stageId)
        for info in executed_stages
    ]


def count_shuffled_rows(spark, action):
    """Run an action and return the total number of shuffle records written."""
    return sum(
        stage.shuffleWriteRecords() for stage in collect_stage_metrics(spark, action)
    )


def _values_match(left, right, tolerance):
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=tolerance)
    return left == right


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that two collections of rows match, ignoring order and comparing floats within a tolerance."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for left, right in zip(actual, expected, strict=False):
        assert all(
            _values_match(*values, tolerance)
            for values in zip(left, right, strict=True)
        ), f"{left} != {right}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def run_sql(data_dir, sql):
    """Run a DuckDB query over the Parquet tables in a directory and return its dtypes and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        result = connection.sql(sql)
        spark_types = [
            SPARK_TYPE_NAMES.get(str(dtype), str(dtype).lower())
            for dtype in result.types
        ]
        return list(zip(result.columns, spark_types, strict=True)), result.fetchall()


def fetch_sql_rows(data_dir, dependencies, sql):
    """Return the rows of a DuckDB query that depends on the library's named statements."""
    return run_sql(data_dir, complete(f"-- needs: {dependencies}\n{sql}"))[1]


def assert_matches_sql(df, data_dir, sql):
    """Assert that a DataFrame's columns, types and rows match the result of a DuckDB query."""
    expected_dtypes, expected_rows = run_sql(data_dir, sql)
    assert df.dtypes == expected_dtypes, f"{df.dtypes} != {expected_dtypes}"
    assert_same_rows(df.collect(), expected_rows)
