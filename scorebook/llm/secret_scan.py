"""Incremental secret scanning across every version of every file.

A text is identified by its SHA-256, and a rule by a hash of its definition. A cache records which rules each blob has
been scanned with and what they found. A run scans only the uncached (blob, rule) pairs, which come from new content
and new or changed rules, and joins the findings back to all paths. The scan uses only Spark SQL expressions.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_position,
    array_sort,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    expr,
    flatten,
    inline,
    inline_outer,
    length,
    lit,
    regexp_extract_all,
    rlike,
    sha2,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from scorebook.llm.corpus import attach, temp_column_name
from scorebook.operators.lookup import is_small, materialize_for_joins
from scorebook.sources.markers import MarkerLog
from scorebook.sources.scratch import Staging, stage

_FINDINGS_TYPE = "array<struct<rule: string, start: bigint, end: bigint>>"
_SCANS_SCHEMA = f"blob binary, rules array<string>, findings {_FINDINGS_TYPE}"
_HAS_PENDING_RULES = "size(rules) > 0"


@dataclass(frozen=True)
class Rule:
    """A secret detection rule, defined by a Java regular expression that must not produce empty matches.

    Capture group ``group`` holds the secret and must end the match. Matches are leftmost and non-overlapping, and
    secrets shorter than ``min_length`` are dropped. A finding spans the secret, or the full match if ``whole_match``.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False

    @property
    def version(self) -> str:
        """An identifier that changes whenever the rule's definition changes."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"


_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""

# Credential assignments, cloud access key ids, and long hexadecimal keys.
BASE_RULES = (
    Rule("assign", _ASSIGNMENT_PATTERN, 2, 6, whole_match=True),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# The base rules plus PEM private keys, JSON web tokens, passwords in URLs, and bearer tokens.
DEFAULT_RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]++-----END [A-Z ]{0,20}KEY-----",
    ),
    Rule("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}"),
    Rule("url_password", r"://[^\s/:@]++:([^\s/@]++)(?=@)", 1),
    Rule("bearer", r"Bearer ([\w.~+/-]{20,}=*)", 1),
)


class ScanCache:
    """A directory of cached scan results that supports one writer at a time. It stores offsets, never the secrets."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = str(path)
        self._runs = MarkerLog(spark, f"{path}/runs")

    def read(self) -> DataFrame:
        """Return one row per blob and run, with the versions of the ``rules`` applied and their ``findings``."""
        return self._spark.read.schema(_SCANS_SCHEMA).parquet(
            *(f"{self._path}/{run['folder']}" for run in self._runs)
        )

    def add(self, scans: DataFrame) -> None:
        """Commit scan results atomically. An interrupted run commits nothing, and the next run repeats its scans."""
        run_dir = f"scans/{uuid.uuid4().hex}"
        scans.write.parquet(f"{self._path}/{run_dir}")
        self._runs.add({"folder": run_dir})


def scan_history(
    versions: DataFrame,
    cache: ScanCache,
    rules: Sequence[Rule] = DEFAULT_RULES,
    keys: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Scan ``versions`` for secrets, replacing each row's ``text`` with ``blob`` (its SHA-256) and ``findings``.

    ``keys`` are the columns that identify a version, such as a path and a commit. A finding has a kind, and start and
    end offsets in code points (end exclusive). Findings are sorted by start, then by rule order. A null text is
    treated as empty. Findings from earlier rule versions stay in the cache but are not reported.
    """
    text = coalesce("text", lit(""))
    version_col = temp_column_name()
    hash_columns = {"blob": unhex(sha2(text, 256)), version_col: xxhash64(*keys)}
    hashed = stage(versions.withColumns(hash_columns).drop("text"))
    rule_versions = lit([rule.version for rule in rules])

    with Staging() as staging:
        # Scan one representative version per blob, so content shared by many paths does not become a hot key.
        blob_stats = hashed.groupBy("blob").agg(
            F.min(version_col).alias("carrier"), count("*").alias("holders")
        )
        cached = (
            cache.read()
            .groupBy("blob")
            .agg(flatten(collect_set("rules")).alias("seen"))
        )
        pending = coalesce(array_except(rule_versions, "seen"), rule_versions).alias(
            "rules"
        )
        blobs = staging.stage(
            blob_stats.join(cached, "blob", "left").select(
                "blob", "carrier", "holders", pending
            )
        )
        if not blobs.filter(_HAS_PENDING_RULES).isEmpty():
            texts = versions.select(text, *hash_columns.values()).toDF(
                "text", "blob", "version"
            )
            cache.add(_scan(_get_pending_texts(texts, blobs), rules))

    current = cache.read().select(col("blob").alias("key"), inline("findings"))
    current = current.withColumn(
        "rank", array_position(rule_versions, col("rule")).cast("int")
    ).filter("rank > 0")
    kinds = lit([rule.kind for rule in rules])
    findings = transform(
        array_sort(collect_set(struct("start", "rank", "end"))),
        lambda x: struct(
            kinds[x.rank - 1].alias("kind"), x.start.alias("start"), x.end.alias("end")
        ),
    )
    by_blob = materialize_for_joins(
        current.groupBy("key").agg(findings.alias("findings"))
    )
    joined = attach(hashed.drop(version_col), col("blob"), by_blob)
    return joined.withColumn("findings", coalesce("findings", array()))


def _get_pending_texts(texts: DataFrame, blobs: DataFrame) -> DataFrame:
    """Return the text of each blob with pending ``rules``, taken from its representative version.

    Most blobs have the same pending rules: all on a first run, one after a rule changes, none after a few commits.
    Only the other blobs, and those with duplicates to skip, need to be joined to the texts. As long as they are few
    enough to broadcast, no text is shuffled.
    """
    most_common = (
        blobs.groupBy("rules").count().orderBy(desc("count"), "rules").first()["rules"]
    )
    common_rules = lit(most_common).cast("array<string>")
    overrides = blobs.filter(
        (col("rules") != common_rules) | expr(f"holders > 1 AND {_HAS_PENDING_RULES}")
    )
    if not is_small(overrides):
        return texts.join(
            blobs.filter(_HAS_PENDING_RULES).withColumnRenamed("carrier", "version"),
            ["blob", "version"],
        )
    candidates = texts.join(broadcast(overrides), "blob", "left").filter(
        "carrier IS NULL OR carrier = version"
    )
    return candidates.withColumn("rules", coalesce("rules", common_rules)).filter(
        _HAS_PENDING_RULES
    )


def _scan(texts: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Scan each ``blob`` with its pending ``rules`` and return cache rows. Offsets are running sums of lengths."""
    matches = flatten(array_compact(array(*map(_find_matches, rules))))
    exploded = (
        texts.select("blob", "rules", inline_outer(matches))
        .distinct()
        .repartition("blob")
    )
    running_window = (
        Window.partitionBy("blob", "rule")
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = exploded.withColumn("end", F.sum("advance").over(running_window))
    finding = struct("rule", (col("end") - col("length")).alias("start"), "end")
    return with_offsets.groupBy("blob", "rules").agg(
        collect_list(when(col("counts"), finding)).alias("findings")
    )


def _find_matches(rule: Rule) -> Column:
    """Return each match's end offset relative to the end of the previous match, and the length of its finding.

    The result is null if the rule is not pending or does not match.
    """
    pattern = lit(rule.pattern)
    segments = arrays_zip(
        split("text", pattern).alias("gap"),
        regexp_extract_all("text", pattern, 0).alias("match"),
        regexp_extract_all("text", pattern, rule.group).alias("secret"),
    )

    def to_match_struct(segment: Column, index: Column) -> Column:
        return struct(
            lit(rule.version).alias("rule"),
            index.alias("number"),
            (length(segment.gap) + length(segment.match)).alias("advance"),
            length(segment.match if rule.whole_match else segment.secret).alias(
                "length"
            ),
            (length(segment.secret) >= rule.min_length).alias("counts"),
        )

    return when(
        array_contains("rules", rule.version) & rlike("text", pattern),
        transform(segments, to_match_struct),
    )
