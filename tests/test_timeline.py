"""Validate skew-aware windows against Python loops. The large-table config splits days and runs across segments."""

import itertools
import random
from datetime import date, timedelta
from typing import NamedTuple

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit

from scorebook.operators.timeline import SkewAwareWindow
from tests.support import (
    LARGE_TABLE_CONF,
    assert_same_rows,
    collect_sorted_rows,
    table,
    using,
)


class Line(NamedTuple):
    player: int
    day: date
    id: int
    pts: int | None


def generate_lines(player_ids):
    rng = random.Random(3)
    days = [
        date(2024, 2, 20) + timedelta(rng.choice([0, 0, 0, 1, 2, 3, 9, 10, 30]))
        for _ in player_ids
    ]
    points = itertools.chain.from_iterable(
        [rng.choice([None, -1, 5, 20])] * rng.choice([1, 2, 25]) for _ in player_ids
    )
    return [
        Line(*player_day, line_id, next(points))
        for line_id, player_day in enumerate(sorted(zip(player_ids, days, strict=True)))
    ]


LINES = generate_lines([1] * 70 + [2] * 3 + [3] * 14 + [4])


@pytest.fixture(
    scope="module",
    params=[None, 4, 40],
    ids=["whole", "long segments", "short segments"],
)
def timeline(request, spark):
    conf = (
        LARGE_TABLE_CONF | {"spark.sql.shuffle.partitions": str(request.param)}
        if request.param
        else {}
    )
    with using(spark, conf):
        return SkewAwareWindow(
            table(spark, "player int, day date, id int, pts int", LINES[::-1]),
            ["player"],
            ["day", "id"],
        )


def get_non_null_points(lines):
    return [line.pts for line in lines if line.pts is not None]


def career(line):
    return [other for other in LINES if other.player == line.player]


def test_aggregates_over_preceding_rows(timeline):
    expected = []
    for line in LINES:
        points = get_non_null_points(
            other for other in career(line) if other.id < line.id
        )
        expected.append(
            (line.id, sum(points) if points else None, max(points, default=None))
        )
    result_df = timeline.earlier(
        {"sum": (F.sum, col("pts")), "best": (F.max, col("pts"))}
    )
    assert collect_sorted_rows(result_df, "id", "sum", "best") == expected


@pytest.mark.parametrize("count", [1, 5])
def test_aggregates_over_trailing_row_and_day_windows(timeline, count):
    expected = []
    for line in LINES:
        trailing_points = get_non_null_points(
            [other for other in career(line) if other.id <= line.id][-count:]
        )
        recent_lines = [
            other for other in career(line) if 0 <= (line.day - other.day).days < 10
        ]
        expected.append(
            (
                line.id,
                (
                    sum(trailing_points) / len(trailing_points)
                    if trailing_points
                    else None
                ),
                len(recent_lines),
                sum(get_non_null_points(recent_lines)),
            )
        )
    result_df = timeline.trailing(
        count, {"mean": avg("pts")}, 10, {"games": lit(1), "sum": col("pts")}
    )
    assert_same_rows(
        collect_sorted_rows(result_df, "id", "mean", "games", "sum"), expected
    )


def test_groups_consecutive_equal_values_into_runs(timeline):
    expected = []
    for player, lines in itertools.groupby(LINES, lambda line: line.player):
        previous_label = None
        for run_number, (label, run) in enumerate(
            itertools.groupby(lines, lambda line: line.pts), 1
        ):
            ids = [line.id for line in run]
            expected.append(
                (
                    player,
                    run_number,
                    label,
                    previous_label,
                    ids[0],
                    ids[-1],
                    len(ids),
                    sum(ids),
                )
            )
            previous_label = label
    columns = "player run_number pts previous_label first.id last.id length id".split()
    assert collect_sorted_rows(timeline.runs("pts", ["id"]), *columns) == expected
