"""Small feeds covering a wide range of edge cases and malformed data.

All names, payloads and corrupted values are synthetic. The data is skewed: one player, one team and one league
each account for about a third of the rows.
"""

import csv
import io
import json
import random
from datetime import date, datetime, timedelta

from scorebook.functions.responses import RECORD_FIELDS, RESULT_SET_NAME
from scorebook.schemas import BOX_SCORE_COUNTS, PROFILE_COLUMNS, STATS_COLUMNS

INT_MAX = 2**31 - 1
PLAYERS = [7] * 14 + [-3, 0, 2**53 + 1, 2**63 - 1, *range(10, 34)]
TEAMS = [1, 1, 2, 3, 4, 2**40]
SEASONS = (
    ["2024-25"] * 6
    + ["2023-24"] * 4
    + ["2022-23"] * 2
    + ["2024-25 ", "", "next/year=?", "007", "é" * 200]
)
SEASON_TYPES = ["Regular Season"] * 8 + ["Playoffs", "regular season"]
NAMES = ["Tavi Orrendal"] * 3 + [
    *(
        None,
        "",
        " ",
        "tavi  ORRENDAL ",
        "Zoë Quill",
        "Zoe\N{COMBINING DIAERESIS} Quill",
        "ZOË QUILL",
        "\N{TROPHY}",
    ),
    *(
        "#1",
        "null",
        "n" * 400,
        'Bo "Tower" Lind',
        "Lind, Bo",
        "back\\slash\\",
        '"',
        "two\nlines",
        "two\r\nlines",
    ),
]
EDGE_CASE_NUMBERS = [
    *(
        None,
        "",
        " ",
        "N/A",
        "NaN",
        "inf",
        "1e999",
        "1,024",
        "0,5",
        "0x1F",
        "1d",
        "+",
        "1 2",
    ),
    *("\N{ARABIC-INDIC DIGIT THREE}", "\N{NO-BREAK SPACE}12"),
    *(
        "0",
        "-0",
        "-4",
        "+007",
        " 12 ",
        "\t3\n",
        "220.9",
        "5.",
        ".5",
        "1e2",
        str(INT_MAX),
        str(INT_MAX + 1),
    ),
]
PROFILE_VALUES = {
    "player_name": NAMES,
    "team_name": ["Owls"] * 6 + ["owls ", "Foxes", "", None],
    "position": ["Guard"] * 4
    + ["Center", "Forward-Center", " FORWARD -Guard", "Coach", "", None],
    "height": ["6-9"] * 4
    + ["7-0", " 6 - 7", "+6-+13", "6", "6-7-1", "6-7.5", "-6-7", "", None],
    "weight": ["250"] * 8 + ["220.9", "heavy", "-5", "", None],
    "country": ["Velmora"] * 5 + ["VELMORA", "Ost'rel", "", None],
    "birthdate": ["1990-02-03T00:00:00"] * 5
    + ["1990-02-03", "1990-02-30", "1990-2-3", "03/02/1990", "", None],
    "draft_year": ["2012", "2012.0", "2020", "Undrafted", "", None],
    "draft_number": ["1", "30", "31", "0", "Undrafted", None],
    "from_year": ["2012", None],
    "to_year": ["2024", "2024.0"],
}
RUN_DATES = [
    date(2024, 4, 15),
    date(2025, 2, 28),
    date(2025, 3, 1),
    date(2025, 3, 2),
    date(2025, 5, 1),
]


def generate_feeds(seed=1):
    """Return the generated rows for every feed, keyed by feed name."""
    dice = random.Random(seed)
    games = [_make_game(dice, game_id) for game_id in range(60)]
    return {
        "games": games[5:],
        "game_log": _make_game_log(dice, games),
        "raw_stats": _make_archive(dice, _make_stats_record),
        "raw_metadata": _make_archive(dice, _make_profile_record),
        "profile_responses": [
            _make_response(dice, response_id) for response_id in range(150)
        ],
        "raw_files": [_make_file(dice, index) for index in range(40)],
        "arrival_events": _make_notifications(dice),
        "award_votes": [
            {
                "vote_id": vote_id,
                "season": dice.choice(["2022-23", "2023-24"]),
                "league_id": 1,
                "player_id": dice.choice([7, 7, 10, 99, None]),
                "ballot_place": 1,
            }
            for vote_id in range(12)
        ],
        "scoring_rules": [
            {"scheme": ""},
            {"scheme": "it's", "pts_weight": 0.5, "tov_weight": -2.25},
        ],
        "plays": _make_plays(dice, games),
        "injury_reports": _make_injury_reports(dice),
    }


def _make_game(dice, game_id):
    start_date = dice.choice(
        [date(2024, 4, 1), date(2024, 9, 20), date(2025, 2, 15), date(2025, 2, 15)]
    )
    scores = [None, 0, *range(90, 100)]
    return {
        "game_id": game_id,
        "league_id": dice.choice([1, 1, 2, 3, 4]),
        "season": dice.choice(SEASONS),
        "season_type": dice.choice(SEASON_TYPES),
        "game_date": start_date + timedelta(dice.randrange(32)),
        "home_team_id": dice.choice(TEAMS),
        "away_team_id": dice.choice(TEAMS),
        "home_pts": dice.choice(scores),
        "away_pts": dice.choice(scores),
    }


def _make_game_log(dice, games):
    stat_values = [None, -2, 0, 0, 1, 3, 9, 10, 19, 20, 20, 25, 31, 40]
    rows = []
    for line_id in range(-5, 900):
        for revision in dice.sample(range(1, 5), dice.choice([1, 1, 1, 2, 3])):
            game = dice.choice(games)
            line = {
                name: dice.choice(stat_values) for name in ("secs", *BOX_SCORE_COUNTS)
            } | game
            line |= {
                "line_id": line_id,
                "revision": revision,
                "published_at": datetime(2025, 3, 1)
                + timedelta(hours=12 * dice.randrange(-5, 5)),
                "team_id": dice.choice(
                    [game["home_team_id"]] * 8 + [game["away_team_id"], 77]
                ),
                "player_id": dice.choice(PLAYERS),
                "is_guest": dice.random() < 0.1,
                "player_name": dice.choice(NAMES),
                "nickname": dice.choice(NAMES),
                "age": dice.choice([None, float("nan"), -1.0, 200.0, 21.5, 22.0, 30.9]),
                "won": dice.choice([True, True, False, None]),
            }
            if line_id % 200 == 0:
                line |= {"pts": INT_MAX, "reb": INT_MAX}
            rows += [line] * dice.choice([1, 1, 1, 1, 2, 5])
    dice.shuffle(rows)
    return rows


def _make_raw_id(dice):
    return dice.choice(["{}"] * 12 + ["{}.0", " {} ", "", "unknown", "{}0000"]).format(
        dice.choice(PLAYERS)
    )


def _make_stats_record(dice):
    numbers = EDGE_CASE_NUMBERS + ["0", "1", "10", "12", "23", "40"] * 12
    text_fields = {
        name: dice.choice(NAMES)
        for name in ("player_name", "nickname", "team_abbreviation")
    }
    return (
        {name: dice.choice(numbers) for name in STATS_COLUMNS}
        | text_fields
        | {"player_id": _make_raw_id(dice)}
    )


def _make_profile_record(dice):
    use_defaults = dice.random() < 0.5
    values = {
        name: choices[0] if use_defaults else dice.choice(choices)
        for name, choices in PROFILE_VALUES.items()
    }
    return values | {"player_id": _make_raw_id(dice)}


def _make_archive(dice, make_record):
    """Generate extracts with duplicate and missing ids, plus one with valid ids and one with only null ids."""
    valid_ids_date, null_ids_date, *other_dates = (
        dice.sample(RUN_DATES[:-1], len(RUN_DATES) - 1) + RUN_DATES[-1:]
    )
    records = [
        make_record(dice) | {"run_date": dice.choice(other_dates)} for _ in range(150)
    ]
    records += [
        make_record(dice) | {"run_date": valid_ids_date, "player_id": str(player_id)}
        for player_id in range(5, 40)
    ]
    records += [
        make_record(dice) | {"run_date": null_ids_date, "player_id": None}
        for _ in range(15)
    ]
    dice.shuffle(records)
    return [
        record | {"row_id": row_id, "season": dice.choice(SEASONS)}
        for row_id, record in enumerate(records, -9)
    ]


def _make_response(dice, response_id):
    player_id = dice.choice(PLAYERS)
    record = {
        RECORD_FIELDS[name]: value
        for name, value in _make_profile_record(dice).items()
        if dice.random() < 0.9
    }
    record |= {
        "PERSON_ID": dice.choice([player_id] * 5 + [str(player_id), 10, None]),
        "country": "lower case",
        "X": [{}],
    }
    payload = json.dumps(
        {RESULT_SET_NAME: [record, *dice.choice([[], [{"PERSON_ID": 1}], [5]])]},
        ensure_ascii=player_id > 20,
    )
    malformed_payloads = [
        None,
        "",
        "Bad Gateway",
        "null",
        "7",
        f"[{payload}]",
        payload[:-1],
        payload + "x",
        payload + payload,
        f"{payload},1]",
    ]
    no_record_payloads = [
        json.dumps({RESULT_SET_NAME: value})
        for value in ([], None, [None, record], [[record]], record, "x")
    ]
    return {
        "response_id": response_id,
        "player_id": player_id,
        "fetched_at": datetime(2025, 3, dice.choice([3, 3, 4, 20]))
        + timedelta(minutes=5 * dice.randrange(20)),
        "http_status": dice.choice([200] * 8 + [429, 500, None]),
        "payload": dice.choice(
            [payload] * 30
            + [
                f" {payload}\n",
                payload.lower(),
                "{}",
                *malformed_payloads,
                *no_record_payloads,
            ]
        ),
    }


def _make_file(dice, index):
    prefix = dice.choice(
        ["raw_metadata/"] * 5
        + ["raw_metadata/a/b/", "raw_stats/", "raw_metadata_old/", "rawXstats/"]
    )
    header = dice.choice(
        [list(PROFILE_COLUMNS), dice.sample(PROFILE_COLUMNS, dice.choice([12, 12, 9]))]
    )
    header += dice.choice(
        [
            [],
            [],
            ["jersey"],
            ["school", "jersey"],
            ["country", "", " weight"],
            ["a.b `c`", "x,y"],
        ]
    )
    buffer = io.StringIO()
    line_end = dice.choice(["\n", "\r\n"])
    quoting = dice.choice([csv.QUOTE_MINIMAL] * 3 + [csv.QUOTE_ALL])
    writer = csv.writer(buffer, lineterminator=line_end, quoting=quoting)
    buffer.write(dice.choice(["", "", "\N{BYTE ORDER MARK}", line_end]))
    if index % 13:
        writer.writerow(map(dice.choice([str.upper, str.lower]), header))
        for _ in range(dice.choice([0, 1, 4, 9])):
            record = _make_profile_record(dice)
            fields = [
                record.get(name, dice.choice(EDGE_CASE_NUMBERS)) for name in header
            ] + ["surplus"]
            writer.writerow(fields[: dice.choice([len(header)] * 4 + [3, 99])])
            buffer.write(dice.choice(["", "", "", line_end]))
    return {
        "object_key": f"{prefix}{index}.csv",
        "uploaded_at": datetime(2025, 1, dice.choice([1, 2, 3])),
        "csv_text": buffer.getvalue().removesuffix(dice.choice(["", line_end])),
    }


def _make_notifications(dice):
    folders = [
        *map(str, RUN_DATES[:-1]),
        "2025-02-30",
        "2025-5-1",
        "2025-05-01x",
        "2024-12-24",
        "",
    ]
    notifications = []
    for index in range(120):
        prefix = dice.choice(
            ["raw_stats/"] * 4
            + ["raw_metadata/"] * 3
            + ["raw_stats_old/", "RAW_STATS/"]
        )
        base_time = dice.choice(
            [
                datetime(2024, 3, 31, 22),
                datetime(2024, 10, 7, 22),
                datetime(2025, 3, 30, 0, 7),
            ]
        )
        detail = {
            "event_name": dice.choice(["PutObject"] * 9 + ["CopyObject", None]),
            "bucket_name": dice.choice(["example-lake"] * 9 + ["example-lake "]),
            "object_key": dice.choice(
                [f"{prefix}{dice.choice(folders)}/part.csv"] * 9 + [prefix, None]
            ),
            "size_bytes": dice.choice([None, 0, 2**40]),
        }
        notification = {
            "event_id": f"notice-{index}",
            "event_time": base_time
            + timedelta(
                minutes=30 * dice.randrange(12), microseconds=dice.choice([0, 0, 1])
            ),
            "received_at": base_time,
            "event_source": dice.choice(["object.store"] * 9 + ["objectXstore"]),
            "detail_type": "API Call",
            "detail": dice.choice([detail] * 19 + [None]),
        }
        notifications += [notification] * dice.choice([1, 1, 3])
    dice.shuffle(notifications)
    return notifications


def _make_plays(dice, games):
    actions = [
        "two_pointer",
        "three_pointer",
        "free_throw",
        "turnover",
        "rebound",
        "lineup",
    ] * 3
    actions += ["foul", "void", "LINEUP", None]
    rows = []
    for play_number in range(-3, 900):
        game = dice.choice(games[:24] + [games[9]] * 12)
        for revision in dice.sample(range(1, 4), dice.choice([1, 1, 1, 2])):
            lineup = dice.choices(PLAYERS[10:22], k=5)
            play = game | {
                "play_number": play_number,
                "revision": revision,
                "published_at": datetime(2025, 3, 1),
                "season": dice.choice([game["season"]] * 9 + ["2023-24"]),
                "period": dice.choice([1 + play_number // 250] * 9 + [2]),
                "elapsed_secs": dice.choice([3 * play_number] * 8 + [None, 9999]),
                "team_id": dice.choice(
                    [game["home_team_id"], game["away_team_id"]] * 9 + [77, None]
                ),
                "player_id": dice.choice(PLAYERS),
                "action": dice.choice(actions),
                "pts": dice.choice([0, 0, 0, 1, 2, 2, 3, -1, None]),
                "on_court": dice.choice(
                    [lineup] * 20
                    + [None, [], lineup[:4], [*lineup, 7], [*lineup[:4], None]]
                ),
            }
            rows += [play] * dice.choice([1, 1, 1, 2])
    dice.shuffle(rows)
    return rows


def _make_injury_reports(dice):
    statuses = [
        "out",
        "doubtful",
        "questionable",
        "probable",
        " OUT ",
        "available",
        "available",
        "Available ",
    ]
    rows = []
    for report_id in range(300):
        reported_at = datetime(2025, 2, 10, dice.choice([0, 23])) + timedelta(
            dice.randrange(40)
        )
        report = {
            "report_id": report_id,
            "player_id": dice.choice(PLAYERS),
            "team_id": dice.choice([*TEAMS, None]),
            "reported_at": reported_at,
            "status": dice.choice(statuses * 2 + ["", "day-to-day", "\tout", None]),
            "injury": dice.choice(["ankle", " Knee", None]),
            "expected_return": dice.choice(
                [None, reported_at.date() + timedelta(dice.randrange(-3, 9))]
            ),
        }
        rows += [report] * dice.choice([1, 1, 2])
    return rows
