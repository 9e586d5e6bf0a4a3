"""Tests for the casting, cleaning and arithmetic column functions."""

import json
from datetime import date

import pytest

from scorebook.functions.measures import safe_divide, season_year
from scorebook.functions.parsing import parse_date_prefix, safe_cast
from scorebook.functions.people import (
    height_in_cm,
    parse_primary_position,
    name_key,
    weight_in_kg,
)
from scorebook.functions.responses import RESULT_SET_NAME
from scorebook.plans.profiles import decode_responses
from scorebook.schemas import BIGINT, DATE, DOUBLE, INT, STRING
from tests.support import collect_sorted_rows, table, using


def expect_nulls(*values):
    return dict.fromkeys((None, *values))


# The malformed values are synthetic test data.
CASES = {
    "int": (
        lambda: safe_cast("value", INT),
        {
            "220": 220,
            "220.0": 220,
            "220.9": 220,
            "5.": 5,
            "+007": 7,
            "-3.9": -3,
            " 12 ": 12,
            "\t1\r\n": 1,
        }
        | {"2147483647": 2**31 - 1, "-2147483648.5": -(2**31), "0" * 40 + "1": 1}
        | expect_nulls(
            "",
            " ",
            "1e2",
            "1,024",
            ".5",
            "-",
            "1 2",
            "1.2.3",
            "2147483648",
            "N/A",
            "\x001",
            "٣",
            "\xa01",
        ),
    ),
    "bigint": (
        lambda: safe_cast("value", BIGINT),
        {"9007199254740993.0": 2**53 + 1, "9223372036854775807": 2**63 - 1}
        | expect_nulls("9223372036854775808"),
    ),
    "double": (
        lambda: safe_cast("value", DOUBLE),
        {".5": 0.5, "5.": 5.0, "1e2": 100.0, " -1.5E-1\n": -0.15}
        | expect_nulls(
            "", ".", "NaN", "inf", "Infinity", "1e999", "0,5", "1d", "1f", "0x1p3", "1e"
        ),
    ),
    "text": (
        lambda: safe_cast("value", STRING),
        {" ": " ", " Zoë ": " Zoë "} | expect_nulls(""),
    ),
    "date": (
        lambda: parse_date_prefix("value"),
        dict.fromkeys(
            ("1990-02-03T00:00:00", "1990-02-03", "1990-02-0399"), date(1990, 2, 3)
        )
        | {"2000-02-29": date(2000, 2, 29)}
        | expect_nulls(
            "",
            "1990-02-30",
            "1900-02-29",
            "1990-2-3",
            " 1990-02-03",
            "1990",
            "0000-01-01",
            "03/02/1990",
        ),
    ),
    "height": (
        lambda: height_in_cm("value"),
        {"6-9": 205.7, "7-0": 213.4, " 6 - 7 ": 200.7, "6-13": 215.9, "+6-+09": 205.7}
        | expect_nulls(
            "", "6", "6-", "6-7-1", "6-7.5", "-6-7", "6'7", "9" * 400 + "-1"
        ),
    ),
    "position": (
        lambda: parse_primary_position("value"),
        {"Guard": "guard", " FORWARD -Center": "forward"}
        | expect_nulls("", "-Guard", "Coach"),
    ),
    "name": (
        lambda: name_key("value"),
        {" Zoë   QUILL ": "zoë quill", "ZOË\tQ": "zoË\tq", "  ": ""} | expect_nulls(),
    ),
    "season": (
        lambda: season_year("value"),
        {"2024-25": 2024, "20245": 2024} | expect_nulls("", " 2024", "24-25"),
    ),
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("case", CASES)
def test_string_parsing_is_lenient_regardless_of_ansi_mode(spark, case, ansi):
    build_expr, expected = CASES[case]
    with using(spark, {"spark.sql.ansi.enabled": ansi}):
        # Force a shuffle so Spark runs generated code instead of evaluating the expression at planning time.
        input_df = table(
            spark, "value string", [(value,) for value in expected]
        ).repartition(2)
        assert dict(input_df.select("value", build_expr()).collect()) == expected


def test_safe_cast_rejects_unsupported_types():
    with pytest.raises(TypeError):
        safe_cast("value", DATE)


def test_weight_in_kg_rounds_to_one_decimal(spark):
    pounds_df = table(spark, "pounds int", [(250,), (220,), (0,), (None,)])
    assert dict(collect_sorted_rows(pounds_df, "pounds", weight_in_kg("pounds"))) == {
        250: 113.4,
        220: 99.8,
        0: 0.0,
        None: None,
    }


def test_safe_divide_requires_positive_divisor_and_rounds_half_away_from_zero(spark):
    expected = {
        (23, 40): 0.58,
        (-23, 40): -0.58,
        (1, 8): 0.13,
        (1, 0): None,
        (1, -2): None,
        (None, 2): None,
    }
    quotients = collect_sorted_rows(
        table(spark, "n int, d int", expected), "n", "d", safe_divide("n", "d", 2)
    )
    assert {(n, d): quotient for n, d, quotient in quotients} == expected


def test_decode_responses_requires_single_valid_json_object_with_record(spark):
    # The payloads are synthetic test data.
    record = {
        "PERSON_ID": 2**63 - 1,
        "DISPLAY_FIRST_LAST": 'Zoë "Z"',
        "TEAM_NAME": "",
        "country": "x",
        "HEIGHT": None,
    }
    valid = json.dumps({RESULT_SET_NAME: [record, {"PERSON_ID": 2}]})
    payloads = {
        None: [valid, f"\n {valid} ", valid.replace("{", '{"note": 1, "note": 2, ')],
        "bad_payload": [
            None,
            "",
            "Bad Gateway",
            valid[:-1],
            valid + "x",
            valid + valid,
            f"[{valid}]",
            f"{valid},1]",
            "null",
        ],
        "no_record": [
            "{}",
            valid.lower(),
            *(
                json.dumps({RESULT_SET_NAME: value})
                for value in ([], [1], None, record)
            ),
        ],
    }
    rows = [
        (1, payload, failure)
        for failure, examples in payloads.items()
        for payload in examples
    ]
    decoded = decode_responses(
        table(spark, "player_id bigint, payload string, expected string", rows)
    ).collect()
    assert [row.failure for row in decoded] == [row.expected for row in decoded]
    values = {
        (row.player_id, row.player_name, row.team_name, row.country, row.height)
        for row in decoded
    }
    assert values == {(str(2**63 - 1), 'Zoë "Z"', "", None, None), (None,) * 5}
