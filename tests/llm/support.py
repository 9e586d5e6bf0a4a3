"""Synthetic corpora and helpers for the text operator tests."""

import random
import re
import string

from pyspark.sql.functions import lit

from tests.support import table

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Names that the operators use for their internal columns.
COLLIDING_COLUMNS = (
    "key",
    "count",
    "label",
    "node",
    "own",
    "words",
    "rules",
    "group",
    "fingerprint",
    "a.b",
)


def generate_text(
    seed, num_words, syllables=("ba", "ke", "li", "mo", "nu", "ra", "si", "to")
):
    """Generate a string of synthetic words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def spaced(text):
    """Tokenize on ASCII whitespace, lowercasing only ASCII letters."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER))


def make_edge_case_rows(first_id=9000):
    """Return rows with null, empty, blank, wordless and very long texts, a duplicate row, a duplicate id and null ids."""
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "123 ... !!!",
        "x" * 20_000,
        generate_text("long", 30_000),
        "Ünï çödé 😀 é\x00",
    ]
    duplicate_row = (first_id - 1, generate_text("twice", 40))
    invalid_id_rows = [
        (first_id - 2, generate_text("one", 40)),
        (first_id - 2, generate_text("other", 40)),
        (None, generate_text("no id", 40)),
    ]
    return [
        *enumerate(texts, first_id),
        duplicate_row,
        duplicate_row,
        *invalid_id_rows,
        (None, None),
    ]


def documents(spark, rows):
    """Create a multi-partition (doc_id, text) DataFrame with extra columns to test for name collisions."""
    docs = table(spark, "doc_id bigint, text string", rows)
    return docs.withColumns({name: lit("mine") for name in COLLIDING_COLUMNS})


def preserves_extra_columns(rows):
    """Return whether the extra columns added by :func:`documents` are unchanged."""
    return all(row[name] == "mine" for row in rows for name in COLLIDING_COLUMNS)


def capture_executed_plans(spark, action):
    """Run ``action`` and return its result and the concatenated physical plans of the queries it executed."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_recent_executions():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList(
            max(status_store.executionsCount() - 60, 0), 60
        )
        return [executions.apply(index) for index in range(executions.size())]

    last_execution_id = max(
        (execution.executionId() for execution in get_recent_executions()), default=-1
    )
    result = action()
    return result, "\n".join(
        execution.physicalPlanDescription()
        for execution in get_recent_executions()
        if execution.executionId() > last_execution_id
    )
