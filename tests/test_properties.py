"""Property-based tests comparing parsing and rounding of generated input with the Python standard library."""

import csv
import io
import itertools
import math
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, transform

from scorebook.functions.csv_text import fields, parse_header, split_records
from scorebook.functions.measures import safe_divide
from scorebook.functions.parsing import safe_cast
from scorebook.schemas import DOUBLE, INT
from scorebook.sources.csv_files import export_csv, read_export
from tests.support import collect_sorted_rows, table

CSV_ALPHABET = 'aÉ ,"\\\n\r'
CSV_ROWS_STRATEGY = st.lists(
    st.lists(st.text(CSV_ALPHABET, max_size=5), min_size=1, max_size=4), max_size=4
)


def generate_all_strings(alphabet, max_length):
    return [
        "".join(chars)
        for length in range(1, max_length + 1)
        for chars in itertools.product(alphabet, repeat=length)
    ]


def to_csv(rows, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(rows)
    return buffer.getvalue()


def parse_csv_texts(spark, texts):
    text_col = col("text")
    files_df = table(spark, "id int, text string", enumerate(texts)).repartition(2)
    return [
        row[1:]
        for row in collect_sorted_rows(
            files_df,
            "id",
            transform(split_records(text_col), fields),
            parse_header(text_col),
        )
    ]


@given(
    files=st.lists(CSV_ROWS_STRATEGY, min_size=60, max_size=60),
    quoting=st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_csv_text_round_trips(spark, files, quoting):
    expected = [
        (rows, [name.lower() for row in rows[:1] for name in row]) for rows in files
    ]
    assert parse_csv_texts(spark, [to_csv(rows, quoting) for rows in files]) == expected


def test_long_fields_and_records_are_not_truncated(spark):
    rows = [["name"], ['"\n' * 200_000], ["a,"] * 50_000]
    assert parse_csv_texts(spark, [to_csv(rows, csv.QUOTE_MINIMAL)]) == [
        (rows, ["name"])
    ]


def test_csv_export_round_trips_all_short_strings(spark, tmp_path):
    rows = [
        (text, row_id, text)
        for row_id, text in enumerate(generate_all_strings(CSV_ALPHABET + "#", 3))
    ]
    export_csv(table(spark, "first string, id int, last string", rows), tmp_path)
    assert collect_sorted_rows(read_export(spark, tmp_path)) == sorted(rows)


def parse_number_in_python(text):
    try:
        number = float(text)
    except ValueError:
        return None, None
    is_int_castable = "e" not in text and text.lstrip(" +-")[0] != "."
    return (int(number) if is_int_castable else None), (
        number if math.isfinite(number) else None
    )


def test_safe_cast_matches_python_parsing_for_all_short_strings(spark):
    texts = generate_all_strings("09+-. e,", 5)
    values_df = table(spark, "value string", [(text,) for text in texts]).repartition(2)
    cast_rows = values_df.select(
        "value", safe_cast("value", INT), safe_cast("value", DOUBLE)
    ).collect()
    assert {text: (as_int, as_double) for text, as_int, as_double in cast_rows} == {
        text: parse_number_in_python(text) for text in texts
    }


def test_safe_divide_matches_decimal_half_up_rounding(spark):
    operands_df = spark.range(40_000).selectExpr(
        "int(id div 100 - 50) AS n", "int(id % 100 + 1) AS d"
    )
    for n, d, *actual in operands_df.select(
        "*", *[safe_divide("n", "d", decimals) for decimals in (1, 2, 3)]
    ).collect():
        expected = [
            (Decimal(n) / d).quantize(Decimal(step), ROUND_HALF_UP)
            for step in ("0.1", "0.01", "0.001")
        ]
        assert actual == list(map(float, expected))
