"""Near-duplicate detection with MinHash LSH and odd sketches (Mitzenmacher, Pagh and Pham, WWW 2014).

1. One pass computes each text's band keys and odd sketch, a bitmap in which each MinHash sample flips one bit.
   Equal samples cancel in the XOR of two sketches, so its population count estimates how many samples differ.
2. Documents with identical shingle sets are collapsed into a single node.
3. Nodes that share a band are filtered by their sketches (64 bytes each). Those that pass form candidate clusters.
4. Only the candidates' texts are read again, and links within each cluster are verified on the full shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from statistics import NormalDist

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    isnull,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from scorebook.llm import arrays
from scorebook.llm.corpus import attach, document_key, matching, temp_column_name
from scorebook.llm.linking import link_within_groups
from scorebook.llm.words import hash_words
from scorebook.operators.lookup import materialize_for_joins
from scorebook.sources.scratch import Staging, stage


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Shingles are n-grams of ``shingle_words`` words, split on ASCII whitespace with A to Z lowercased. A shorter text
    is a single shingle, and a text without words has none and is never linked. ``miss_chance`` sets the number of
    bands and the sketch distance limit: it is each filter's false-negative probability at the threshold.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    band_rows: int = 6
    sketch_bits: int = 512
    miss_chance: float = 1e-6

    def __post_init__(self) -> None:
        if not 0 < self.threshold < 1 or self.sketch_bits % 64:
            raise ValueError(
                "the threshold must lie between 0 and 1, and the sketch must be whole 64-bit words"
            )

    @property
    def bands(self) -> int:
        """The number of LSH bands needed to miss a pair at the threshold with probability at most ``miss_chance``."""
        return math.ceil(
            math.log(self.miss_chance) / math.log1p(-(self.threshold**self.band_rows))
        )

    @property
    def samples(self) -> int:
        """The number of MinHash samples."""
        return self.bands * self.band_rows

    @property
    def max_odd_bits(self) -> float:
        """The probabilistic upper bound on the Hamming distance between the sketches of a pair at the threshold."""
        n_bits = self.sketch_bits
        flips = 2 * self.samples * (1 - self.threshold)
        parity_bias = math.exp(-2 * flips / n_bits)
        sampling_var = parity_bias**2 * 2 * flips * self.threshold
        collision_var = n_bits / 4 * (1 - parity_bias**2) - flips * parity_bias**2
        margin = -NormalDist().inv_cdf(self.miss_chance) * math.sqrt(
            sampling_var + collision_var
        )
        return n_bits / 2 * (1 - parity_bias) + margin + 4

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted 64-bit hashes of each text's distinct shingles, and their count per text."""
        words, counts = hash_words(texts)
        widths = np.minimum(counts, self.shingle_words)
        sizes = np.where(counts > 0, counts - widths + 1, 0)
        shingles = arrays.hash_spans(
            words,
            arrays.concat_ranges(arrays.start_offsets(counts), sizes),
            np.repeat(widths, sizes),
        )
        return arrays.deduplicate_segments(shingles, sizes)

    def sign(self, texts: pa.Array) -> pa.Array:
        """Compute each text's signature: ``n_shingles``, a 128-bit set ``digest``, LSH ``bands`` and odd ``sketch``."""
        shingles, sizes = self.shingle_sets(texts)
        digest = [
            arrays.reduce_segments(np.add, values, sizes)
            for values in (shingles, arrays.mix64(shingles))
        ]

        salts = arrays.deterministic_random(self.samples, seed=2)
        shingles32 = shingles.astype(np.uint32)
        nonempty = np.flatnonzero(sizes)
        permuted = np.empty_like(shingles32)
        starts = arrays.start_offsets(sizes)[nonempty]
        minhashes = np.zeros((self.samples, len(texts)), np.uint64)
        for minhash_row, (mask, factor) in zip(
            minhashes, salts.view(np.uint32).reshape(-1, 2), strict=True
        ):
            np.multiply(
                np.bitwise_xor(shingles32, mask, out=permuted),
                factor | np.uint32(1),
                out=permuted,
            )
            minhash_row[nonempty] = np.minimum.reduceat(permuted, starts)
        samples = arrays.mix64(np.ascontiguousarray(minhashes.T) + salts)

        bits = np.zeros((len(texts), self.sketch_bits), np.uint8)
        positions = (samples % np.uint64(self.sketch_bits)).astype(np.int64)
        np.add.at(
            bits.ravel(),
            (positions + self.sketch_bits * np.arange(len(texts))[:, None]).ravel(),
            np.uint8(1),
        )
        return arrays.to_struct_array(
            n_shingles=sizes,
            digest=_matrix_to_list_array(np.column_stack(digest)),
            bands=_matrix_to_list_array(
                samples.reshape(len(texts), self.bands, self.band_rows).sum(axis=2)
            ),
            sketch=_matrix_to_list_array(np.packbits(bits & 1, axis=1).view(np.uint64)),
        )

    def sketches_agree(
        self, values: np.ndarray, lengths: np.ndarray
    ) -> Callable[[int, np.ndarray], np.ndarray]:
        """Build a matcher that filters candidates by the Hamming distance between odd sketches."""
        sketches = values.view(np.uint64).reshape(len(lengths), -1)
        limit = self.max_odd_bits
        return lambda row, others: others[
            np.bitwise_count(sketches[others] ^ sketches[row]).sum(axis=1) <= limit
        ]

    def sets_agree(
        self, values: np.ndarray, sizes: np.ndarray
    ) -> Callable[[int, np.ndarray], np.ndarray]:
        """Build a matcher that filters candidates by exact Jaccard similarity, using integer arithmetic."""
        shingle_ids, uniques = pd.factorize(values)
        starts = arrays.start_offsets(sizes)
        last_seen_row = np.full(len(uniques), -1, np.int32)
        numerator, denominator = (
            Fraction(str(self.threshold)).limit_denominator(10**6).as_integer_ratio()
        )

        def find_similar(row: int, others: np.ndarray) -> np.ndarray:
            last_seen_row[shingle_ids[starts[row] : starts[row] + sizes[row]]] = row
            is_shared = (
                last_seen_row[
                    shingle_ids[arrays.concat_ranges(starts[others], sizes[others])]
                ]
                == row
            )
            n_shared = np.add.reduceat(
                is_shared, arrays.start_offsets(sizes[others]), dtype=np.int64
            )
            return others[
                denominator * n_shared
                >= numerator * (sizes[row] + sizes[others] - n_shared)
            ]

        return find_similar


def find_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    block_rows: int = 256,
) -> DataFrame:
    """Cluster near duplicates and return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the smallest id in the row's connected component, and ``kept`` is true if it equals ``doc_id``.
    Null ids sort last. Different texts with the same id are separate documents, and duplicate rows each get the
    same result. All other columns are dropped. ``block_rows`` limits the work per task and does not affect the result.
    """
    component_id = col("survivor.doc_id")
    return _with_survivors(docs, config, block_rows).select(
        "key.doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("key.doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    block_rows: int = 256,
) -> DataFrame:
    """Keep one unchanged row per near-duplicate cluster: the one with the smallest id, deduplicated if repeated.

    As long as the duplicate keys are few enough to broadcast, only the texts of repeated rows are shuffled.
    """
    clustered = _with_survivors(docs, config, block_rows)
    key_counts = clustered.groupBy(
        "key", expr("key = survivor").alias("survives")
    ).count()
    duplicates = materialize_for_joins(
        key_counts.where("count > 1 OR NOT survives").drop("count")
    )
    unique_docs = matching(docs, document_key(), duplicates, "left_anti")
    repeated_keys = duplicates.where("survives")
    if repeated_keys.isEmpty():
        return unique_docs
    key_col = temp_column_name()
    repeated_docs = matching(docs, document_key(), repeated_keys).withColumn(
        key_col, document_key()
    )
    return unique_docs.union(repeated_docs.dropDuplicates([key_col]).drop(key_col))


def _with_survivors(
    docs: DataFrame, config: SimilarityConfig, block_rows: int
) -> DataFrame:
    """Return each row's ``key``, ``n_shingles`` and ``survivor``, the key of the document kept for its cluster."""
    with Staging() as staging:
        signatures = staging.stage(_compute_signatures(docs, config, staging))
        nodes = signatures.where("represents")
        colliding = nodes.join(_find_band_collisions(nodes, staging), "node")
        sketches = colliding.selectExpr(
            "explode(groups) AS group", "node", "centrality", "sketch AS payload"
        )
        sketch_clusters = link_within_groups(
            sketches, config.sketches_agree, block_rows
        )

        candidates = colliding.join(sketch_clusters, "node").selectExpr(
            "key", "component AS group", "node", "centrality"
        )
        shingle_sets = _build_shingle_sets(
            docs, materialize_for_joins(candidates, staging.stage), config
        )
        components = link_within_groups(shingle_sets, config.sets_agree, block_rows)

        clustered = signatures.join(components, "node", "left").withColumn(
            "component", coalesce("component", "node")
        )
        min_key = F.min(struct(isnull("key.doc_id"), "key")).key.alias("survivor")
        clusters = clustered.groupBy("component").agg(min_key, count("*").alias("size"))
        joined = clustered.join(
            materialize_for_joins(clusters.where("size > 1"), staging.stage),
            "component",
            "left",
        )
        return stage(
            joined.select(
                "key", "n_shingles", coalesce("survivor", "key").alias("survivor")
            )
        )


def _compute_signatures(
    docs: DataFrame, config: SimilarityConfig, staging: Staging
) -> DataFrame:
    """Compute each row's signature and ``node``.

    Rows with identical non-empty shingle sets share a node, and ``represents`` flags its representative row.
    """
    schema = "n_shingles bigint, digest array<bigint>, bands array<bigint>, sketch array<bigint>"
    signatures = docs.select(
        document_key().alias("key"),
        arrays.make_text_udf(config.sign, schema)("text").alias("own"),
    )
    signatures = staging.stage(
        signatures.select("key", monotonically_increasing_id().alias("row"), "own.*")
    )
    by_digest = (
        signatures.where("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("row").alias("node"), count("*").alias("size"))
    )
    joined = signatures.join(
        materialize_for_joins(by_digest.where("size > 1"), staging.stage),
        "digest",
        "left",
    )
    return joined.withColumn("node", coalesce("node", "row")).selectExpr(
        "key",
        "n_shingles",
        "bands",
        "sketch",
        "node",
        "node = row AND n_shingles > 0 AS represents",
    )


def _find_band_collisions(nodes: DataFrame, staging: Staging) -> DataFrame:
    """Return each node that shares an LSH bucket, with its buckets (``groups``) and their total size.

    A group's id is a hash of its members, so buckets with the same members are compared only once across bands.
    """
    node_bands = nodes.select("node", explode("bands").alias("band"))
    buckets = node_bands.groupBy("band").agg(
        count("*").alias("size"), bit_xor(xxhash64("node")).alias("group")
    )
    collisions = node_bands.join(
        materialize_for_joins(buckets.where("size > 1"), staging.stage), "band"
    )
    by_node = collisions.groupBy("node").agg(
        collect_set("group").alias("groups"), F.sum("size").alias("centrality")
    )
    return materialize_for_joins(by_node, staging.stage)


def _build_shingle_sets(
    docs: DataFrame, candidates: DataFrame, config: SimilarityConfig
) -> DataFrame:
    def shingle_sets(texts: pa.Array) -> pa.Array:
        shingles, sizes = config.shingle_sets(texts)
        return arrays.to_list_array(shingles.view(np.int64), sizes)

    texts = attach(
        docs.select("doc_id", "text"), document_key(), candidates, "inner"
    ).dropDuplicates(["node"])
    payload = arrays.make_text_udf(shingle_sets, "array<bigint>")("text")
    return texts.select("group", "node", "centrality", payload.alias("payload"))


def _matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return arrays.to_list_array(
        matrix.ravel().view(np.int64), np.full(len(matrix), matrix.shape[1])
    )
