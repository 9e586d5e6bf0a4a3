"""Deduplication of repeated runs of lines using winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003).

A window is ``min_run`` lines, or fewer if they contain at least ``min_words`` words. Its fingerprint is its minimum
line hash, so duplicate runs always share a fingerprint. Each occurrence of a repeated fingerprint is expanded to the
windows containing it, and each window is compared with its earliest occurrence. This avoids an all-pairs comparison,
and only hashes are shuffled until the deletions are joined back to the documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_size,
    array_sort,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    flatten,
    lit,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from scorebook.llm.corpus import (
    attach,
    document_key,
    temp_column_name,
    with_struct_fields,
)
from scorebook.operators.lookup import materialize_for_joins
from scorebook.sources.scratch import Staging

MIN_RUN = 3
MIN_WORDS = 50

_WHITESPACE = " \t\r\x0b\x0c"
_WINDOW_HASHES_SQL = "slice(hashes, w.start, w.width)"


def dedup_lines(
    docs: DataFrame, min_run: int = MIN_RUN, min_words: int = MIN_WORDS
) -> DataFrame:
    """Remove duplicate runs of whole lines from ``text``, keeping the first occurrence.

    A run needs at least ``min_run`` lines or ``min_words`` words, so repeated paragraphs are removed but headings
    are kept. Adds ``n_lines`` and ``removed_lines`` (zero-based line numbers). Occurrences are ordered by doc_id
    (nulls first, ties broken by text hash), then by line, so duplicates within a document are also removed. Lines are
    trimmed before comparison. Blank lines are ignored, and are removed only inside a duplicate run. A null text stays
    null and has no lines. Duplicate rows count as one document and are not deduplicated against each other.
    """
    annotated, removed_col = _with_removed_lines(docs, min_run, min_words)
    result = struct(
        _remaining_text(col(removed_col)).alias("text"),
        coalesce(array_size(_split_lines()), lit(0)).cast("bigint").alias("n_lines"),
        coalesce(col(removed_col), array().cast("array<int>")).alias("removed_lines"),
    )
    return with_struct_fields(annotated, result).drop(removed_col)


def drop_repeated_lines(
    docs: DataFrame, min_run: int = MIN_RUN, min_words: int = MIN_WORDS
) -> DataFrame:
    """Deduplicate as in :func:`dedup_lines`, but add no columns and drop documents that become blank."""
    annotated, removed_col = _with_removed_lines(docs, min_run, min_words)
    deduplicated = annotated.withColumn("text", _remaining_text(col(removed_col)))
    return deduplicated.filter(
        col(removed_col).isNull() | col("text").rlike(r"\S")
    ).drop(removed_col)


def _split_lines() -> Column:
    return split("text", "\n")


def _remaining_text(removed_indices: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), removed_indices
        )
        return array_join(
            transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    # Passing the lines through a one-element array splits the text once, not once per line.
    return when(removed_indices.isNull(), col("text")).otherwise(
        transform(array(_split_lines()), join_remaining_lines)[0]
    )


def _with_removed_lines(
    docs: DataFrame, min_run: int, min_words: int
) -> tuple[DataFrame, str]:
    """Add a column of line numbers to remove (null if none). Return the DataFrame and the column name."""
    if min_run < 1 or min_words < 1:
        raise ValueError("a run has at least one line and one word")
    removed_col = temp_column_name()
    with Staging() as staging:
        positions = staging.stage(_winnow(docs, min_run, min_words))
        duplicate_fingerprints = materialize_for_joins(
            positions.groupBy("fingerprint").count().filter("count > 1"), staging.stage
        )
        windows = staging.stage(
            _extend_to_windows(
                positions.join(duplicate_fingerprints, "fingerprint", "left_semi"),
                min_run,
                min_words,
            )
        )

        join_keys = ["fingerprint", "stretch"]
        position = struct("key", "first")
        window_stats = windows.groupBy(*join_keys).agg(
            F.min(position).alias("earliest"), count("*").alias("places")
        )
        duplicate_windows = materialize_for_joins(
            window_stats.filter("places > 1"), staging.stage
        )
        later_occurrences = windows.join(duplicate_windows, join_keys).filter(
            position > col("earliest")
        )
        line_numbers = array_sort(
            array_distinct(flatten(collect_set(sequence("first", "last"))))
        )
        deletions = materialize_for_joins(
            later_occurrences.groupBy("key").agg(line_numbers.alias(removed_col))
        )
    return attach(docs, document_key(), deletions), removed_col


def _windows_sql(min_run: int, min_words: int) -> str:
    """Build SQL for the one-based ``start`` and the ``width`` of each qualifying window of up to ``min_run`` lines."""
    candidates_sql = f"""flatten(transform(words, (own, i) -> transform(
        sequence(1, least({min_run}, size(words) - i)), width -> named_struct('start', i + 1, 'width', width))))"""
    word_count_sql = (
        "aggregate(slice(words, w.start, w.width), 0L, (total, own) -> total + own)"
    )
    return f"filter({candidates_sql}, w -> w.width = {min_run} OR {word_count_sql} >= {min_words})"


def _winnow(docs: DataFrame, min_run: int, min_words: int) -> DataFrame:
    """Return one row per fingerprint line: its hash, the lines that may share its window, and its index in them."""
    trimmed = transform(
        _split_lines(),
        lambda line, number: struct(
            number.alias("number"), btrim(line, lit(_WHITESPACE)).alias("line")
        ),
    )
    non_blank = docs.select(
        document_key().alias("key"),
        F.filter(trimmed, lambda entry: entry.line != "").alias("lines"),
    )
    hashed = non_blank.select(
        "key",
        col("lines.number").alias("numbers"),
        transform("lines.line", lambda line: xxhash64(line)).alias("hashes"),
        # Cap the word count at min_words, which is enough for any window to qualify.
        transform(
            "lines.line", lambda line: size(split(line, r"\s+", min_words))
        ).alias("words"),
    )
    min_positions_sql = f"""array_distinct(transform({_windows_sql(min_run, min_words)},
        w -> int(w.start - 1 + array_position({_WINDOW_HASHES_SQL}, array_min({_WINDOW_HASHES_SQL})))))"""
    context_range_sql = (
        f"greatest(at - {min_run} + 1, 1), least(at, {min_run}) + {min_run} - 1"
    )
    return hashed.selectExpr(
        "key",
        f"""inline(transform({min_positions_sql}, at -> named_struct(
            'fingerprint', hashes[at - 1],
            'at', least(at, {min_run}),
            'hashes', slice(hashes, {context_range_sql}),
            'numbers', slice(numbers, {context_range_sql}),
            'words', slice(words, {context_range_sql}))))""",
    )


def _extend_to_windows(positions: DataFrame, min_run: int, min_words: int) -> DataFrame:
    """Expand each position to all windows containing it. Longer runs are covered by successive windows."""
    containing_windows_sql = f"filter({_windows_sql(min_run, min_words)}, w -> w.start <= at AND at < w.start + w.width)"
    return positions.selectExpr(
        "key",
        "fingerprint",
        f"""inline(transform({containing_windows_sql}, w -> named_struct(
            'stretch', xxhash64({_WINDOW_HASHES_SQL}),
            'first', numbers[w.start - 1],
            'last', numbers[w.start + w.width - 2])))""",
    )
