"""Detect benchmark contamination in documents, including items whose numbers, names or units were changed.

Both sides are normalised to templates that replace those tokens with typed placeholders (slots). They are joined
on n-gram hashes, and each hit aligns an item with a document position. The aligned tokens are then compared, and
slots must be filled consistently: each value in the item must map to a single value in the document, and distinct
names must remain distinct. Implemented entirely with Spark SQL expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_sort,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    flatten,
    lit,
    lower,
    ltrim,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    struct,
    when,
    xxhash64,
)

from scorebook.llm.corpus import attach, document_key, matching
from scorebook.operators.lookup import materialize_for_joins
from scorebook.sources.scratch import Staging

NUMBER, UNIT, NAME = "<num>", "<unit>", "<name>"

# Spelled-out numbers, and the units of length, mass, volume, time, money and ratio that may follow a number.
NUMBER_WORDS = "zero one two three four five six seven eight nine ten eleven twelve twenty hundred thousand".split()
UNITS = """
    mm cm m km millimet(?:er|re)s? centimet(?:er|re)s? met(?:er|re)s? kilomet(?:er|re)s? inch(?:es)? ft foot feet
    yards? miles? mg g kg grams? kilograms? tons? oz ounces? lbs? pounds? ml l lit(?:er|re)s? gallons? cups?
    seconds? minutes? hours? days? weeks? months? years? dollars? cents? euros? percent degrees? mph
""".split()

# A token is a number, a run of letters, or a single character from a script written without spaces.
_UNSPACED_SCRIPT_RANGES = r"\u3040-\u30ff\u4e00-\u9fff"
_TOKEN_PATTERN = rf"[\p{{L}}\p{{M}}&&[^{_UNSPACED_SCRIPT_RANGES}]]++|\p{{Nd}}++(?:[.,]\p{{Nd}}++){{0,8}}|[{_UNSPACED_SCRIPT_RANGES}]"
# Slot patterns and their placeholders. Each token must follow a space. Any capitalised word is a potential name.
_SLOT_REPLACEMENTS = (
    (rf" (?:\p{{Nd}}\S*+|(?i:{'|'.join(NUMBER_WORDS)})(?!\S))", f" {NUMBER}"),
    (rf"{NUMBER} (?i:{'|'.join(UNITS)})(?!\S)", f"{NUMBER} {UNIT}"),
    (r" \p{Lu}\p{Ll}\S*+", f" {NAME}"),
)

# N-gram windows use a stride of 1 on both sides, since each fragment of a leak split by an edit needs its own hit.
# Items of at most _SHORT_ITEM tokens use narrower windows.
_WIDTH, _SHORT_WIDTH, _SHORT_ITEM = 8, 5, 10
# Minimum non-placeholder words per template window; otherwise it would match any list of numbers or names.
_FIXED_WORDS = 3


@dataclass(frozen=True)
class LeakThresholds:
    """An item has leaked if ``share`` of its tokens match with consistent slots, or ``copied_tokens`` match verbatim."""

    share: float = 0.8
    copied_tokens: int = 13


def find_leaks(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    thresholds: LeakThresholds = LeakThresholds(),
) -> DataFrame:
    """Return one row per document ``key`` and leaked item from ``benchmark_df`` (item_id, text).

    ``kind`` is 'verbatim' or 'reparameterised', and ``coverage`` is the fraction of the item's tokens that match.
    Case, spacing and punctuation are ignored. Null texts never match, nor do items of fewer than five tokens, which
    can occur by chance. Duplicate rows count once on either side.
    """
    with Staging() as staging:
        items_df = _tokenise(
            benchmark_df.select("item_id", "text").distinct(),
            "item_id",
            xxhash64("item_id", "text"),
        )
        width = when(size("words") > _SHORT_ITEM, _WIDTH).otherwise(_SHORT_WIDTH)
        items_df = items_df.toDF("item_id", "item", "words", "template").withColumn(
            "width", width
        )
        items_df = (
            materialize_for_joins(items_df, staging.stage)
            .withColumn("size", size("words"))
            .filter("size >= width")
        )

        alignments_df = materialize_for_joins(
            _find_alignments(docs_df, items_df, staging), staging.stage
        )
        candidates_df = attach(
            docs_df.select("doc_id", "text"), document_key(), alignments_df, "inner"
        )
        excerpts_df = _tokenise(candidates_df, _key(), "places").selectExpr(
            "key",
            """inline(transform(places, place -> named_struct(
                'item', place.item,
                'doc_words', transform(sequence(place.first, place.last), i -> get(words, i)),
                'doc_template', transform(sequence(place.first, place.last), i -> get(template, i)))))""",
        )
        return materialize_for_joins(
            _classify_leaks(
                _compare_alignments(excerpts_df.join(items_df, "item")), thresholds
            )
        )


def flag_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    thresholds: LeakThresholds = LeakThresholds(),
) -> DataFrame:
    """Add a ``contaminated`` flag and ``leaks``, a sorted array of (item_id, kind, coverage) from :func:`find_leaks`."""
    sorted_leaks = array_sort(
        collect_list(struct("item_id", "kind", "coverage"))
    ).alias("leaks")
    doc_leaks_df = (
        find_leaks(docs_df, benchmark_df, thresholds).groupBy("key").agg(sorted_leaks)
    )
    joined_df = attach(docs_df, document_key(), materialize_for_joins(doc_leaks_df))
    return joined_df.withColumns(
        {"contaminated": col("leaks").isNotNull(), "leaks": coalesce("leaks", array())}
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    thresholds: LeakThresholds = LeakThresholds(),
) -> DataFrame:
    """Drop documents that contain a leaked benchmark item, leaving the rest unchanged."""
    return matching(
        docs_df,
        document_key(),
        find_leaks(docs_df, benchmark_df, thresholds),
        "left_anti",
    )


def _key() -> Column:
    return document_key().alias("key")


def _tokenise(df: DataFrame, *passthrough_cols: Column | str) -> DataFrame:
    """Select ``passthrough_cols`` and tokenise ``text`` into aligned, lower-case ``words`` and ``template`` arrays."""
    tokens = array_join(regexp_extract_all("text", lit(_TOKEN_PATTERN), 0), " ")
    spaced_df = df.select(*passthrough_cols, concat(lit(" "), tokens).alias("spaced"))
    template = col("spaced")
    for pattern, placeholder in _SLOT_REPLACEMENTS:
        template = regexp_replace(template, pattern, placeholder)
    text_exprs = {"words": col("spaced"), "template": template}
    token_arrays = {
        name: split(lower(ltrim(expr)), " ") for name, expr in text_exprs.items()
    }
    return spaced_df.withColumns(token_arrays).drop("spaced")


def _window_hashes_sql(
    array_col: str, width: int | str, condition: str = "true"
) -> str:
    """Build SQL for the position and hash of each n-gram in an array. ``condition`` can use the 1-based start ``i``."""
    starts_sql = f"if(size({array_col}) >= {width}, sequence(1, size({array_col}) - {width} + 1), array())"
    window_sql = f"named_struct('at', i, 'window', xxhash64('{array_col}', slice({array_col}, i, {width})))"
    return f"transform(filter({starts_sql}, i -> {condition}), i -> {window_sql})"


def _find_alignments(
    docs_df: DataFrame, items_df: DataFrame, staging: Staging
) -> DataFrame:
    """Collect, per document key, the alignments implied by shared n-grams as ``places`` (item, first and last token).

    Plain word n-grams are joined too, to catch copies with different casing and items that are nearly all slots.
    """
    is_distinctive_sql = f"size(filter(slice(template, i, width), token -> token NOT LIKE '<%')) >= {_FIXED_WORDS}"
    item_windows_sql = f"concat({_window_hashes_sql('template', 'width', is_distinctive_sql)}, {_window_hashes_sql('words', 'width')})"
    index_df = materialize_for_joins(
        items_df.selectExpr(
            "item", "size", f"inline({item_windows_sql}) AS (item_at, window)"
        ),
        staging.stage,
    )

    widths = [_WIDTH]
    if not items_df.filter(col("width") == _SHORT_WIDTH).isEmpty():
        widths.append(_SHORT_WIDTH)
    doc_windows_sql = ", ".join(
        _window_hashes_sql(array_col, width)
        for width in widths
        for array_col in ("template", "words")
    )
    hits_df = (
        _tokenise(docs_df, _key())
        .selectExpr("key", f"inline(concat({doc_windows_sql}))")
        .join(index_df, "window")
    )
    alignment_sql = "named_struct('item', item, 'first', at - item_at, 'last', at - item_at + size - 1)"
    return hits_df.groupBy("key").agg(
        F.expr(f"collect_set({alignment_sql})").alias("places")
    )


def _compare_alignments(aligned_df: DataFrame) -> DataFrame:
    """Compare the tokens of each alignment and check that its slots are ``consistent``.

    ``copied`` holds the item's token positions in verbatim windows; ``matched`` also allows template matches.
    """

    def get_covered_positions(mask_col: str) -> Column:
        starts_sql = f"filter(sequence(0, size - width), i -> NOT array_contains(slice({mask_col}, i + 1, width), false))"
        return F.expr(
            f"array_distinct(flatten(transform({starts_sql}, i -> sequence(i, i + width - 1))))"
        )

    def count_distinct_values(slot_condition: str, *columns: str) -> Column:
        values_sql = ", ".join(f"{column}[i]" for column in columns)
        return F.expr(
            f"size(array_distinct(transform(filter(matched, i -> {slot_condition}), i -> concat_ws(' ', {values_sql}))))"
        )

    match_masks_df = aligned_df.selectExpr(
        "*",
        "transform(words, (word, i) -> word <=> doc_words[i]) AS same",
        "transform(words, (word, i) -> word <=> doc_words[i] OR template[i] <=> doc_template[i]) AS alike",
    )
    coverage_df = match_masks_df.withColumns(
        {
            "copied": get_covered_positions("same"),
            "matched": get_covered_positions("alike"),
        }
    )
    is_slot_sql = "template[i] LIKE '<%'"
    is_name_sql = f"template[i] = '{NAME}'"
    has_consistent_values = count_distinct_values(
        is_slot_sql, "words", "doc_words"
    ) == count_distinct_values(is_slot_sql, "words")
    has_distinct_names = count_distinct_values(
        is_name_sql, "words", "doc_words"
    ) == count_distinct_values(is_name_sql, "doc_words")
    return coverage_df.withColumn(
        "consistent", has_consistent_values & has_distinct_names
    )


def _classify_leaks(compared_df: DataFrame, thresholds: LeakThresholds) -> DataFrame:
    """Merge alignments per document and item before classifying, since an insertion or deletion splits an alignment."""

    def count_covered_tokens(positions: Column) -> Column:
        return size(array_distinct(flatten(collect_set(positions))))

    token_counts_df = compared_df.groupBy("key", "item", "item_id", "size").agg(
        count_covered_tokens(col("copied")).alias("copied"),
        count_covered_tokens(F.expr("if(consistent, matched, copied)")).alias(
            "matched"
        ),
    )
    coverage = col("matched") / col("size")
    has_min_coverage = coverage >= thresholds.share
    kind = when(
        has_min_coverage & (col("matched") > col("copied")), "reparameterised"
    ).otherwise("verbatim")
    leaks_df = token_counts_df.filter(
        has_min_coverage | (col("copied") >= thresholds.copied_tokens)
    )
    return leaks_df.select(
        "key", "item_id", kind.alias("kind"), coverage.alias("coverage")
    )
