"""Connected components of matching members within groups of any size, without materialising all pairs.

A task compares the members of one tile, which is one or two blocks of bounded size. It skips pairs that are already
connected and returns at most one edge per member. A large group is hash-partitioned into blocks, with its most
central member replicated to each, which connects a cluster of near-duplicates in linear time. Only members still
outside the group's largest component are then compared, block by block, with all others, so no link is missed.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    sign,
    size,
    when,
    xxhash64,
)

from scorebook.llm.arrays import Batches, map_arrow_partitions
from scorebook.operators.components import connected_components
from scorebook.operators.lookup import is_small, materialize_for_joins
from scorebook.sources.scratch import Staging

# Takes a tile's payloads as flat values and lengths. Returns a function that selects the candidates matching a row.
Matcher = Callable[[np.ndarray, np.ndarray], Callable[[int, np.ndarray], np.ndarray]]

_BLOCK_VALUES = 2**20
# Each row in a tile is compared with later rows, except for left-left and right-right pairs.
_LEFT, _BOTH, _RIGHT = 0, 1, 2


def link_within_groups(
    members: DataFrame, matcher: Matcher, block_rows: int
) -> DataFrame:
    """Return the ``component`` of each ``node`` that has at least one link.

    ``members`` has columns ``group``, ``node``, ``centrality`` and ``payload``, the bigint array that the matcher
    compares. A block holds about ``block_rows`` members or a million values, whichever limit is reached first.
    """
    with Staging() as staging:
        load = greatest(size("payload") / _BLOCK_VALUES, lit(1 / block_rows))
        members = staging.stage(members.withColumn("load", load))
        hub = max_by("node", "centrality").alias("hub")
        groups = members.groupBy("group").agg(hub, ceil(F.sum("load")).alias("blocks"))
        large_groups = materialize_for_joins(groups.filter("blocks > 1"), staging.stage)

        all_blocks = sequence(lit(0), col("blocks") - 1)
        blocks = when(col("node") == col("hub"), all_blocks).otherwise(
            array(_assign_block("blocks"))
        )
        block_members = (
            members.join(large_groups, "group", "left")
            .fillna({"blocks": 1})
            .withColumn("block", explode(blocks))
        )
        initial_components = _find_components(
            _link_tiles(
                block_members, xxhash64("group", "block"), lit(_BOTH), "node", matcher
            )
        )
        if large_groups.isEmpty():
            return initial_components
        labelled = members.join(large_groups, "group", "left_semi").join(
            initial_components, "node", "left"
        )
        remaining_edges = _link_remaining_components(
            labelled.withColumn("component", coalesce("component", "node")),
            matcher,
            staging,
        )
        return (
            initial_components
            if remaining_edges is None
            else _find_components(remaining_edges.union(initial_components))
        )


def _find_components(edges: DataFrame) -> DataFrame:
    components = connected_components(edges)
    return broadcast(components) if is_small(components) else components


def _link_remaining_components(
    members: DataFrame, matcher: Matcher, staging: Staging
) -> DataFrame | None:
    """Return the edges between components within each group, or None if every group has a single component."""
    component_loads = members.groupBy("group", "component").agg(
        F.sum("load").alias("load")
    )
    layout = component_loads.groupBy("group").agg(
        count("*").alias("components"),
        max_by("component", "load").alias("core"),
        ceil(F.max("load")).alias("core_blocks"),
        ceil(F.sum("load") - F.max("load")).alias("outer_blocks"),
    )
    layout = materialize_for_joins(layout.filter("components > 1"), staging.stage)
    if layout.isEmpty():
        return None

    # Outer blocks are numbered first and paired with every block. Core blocks are paired only with outer blocks.
    in_core = col("component") == col("core")
    block = when(in_core, col("outer_blocks") + _assign_block("core_blocks")).otherwise(
        _assign_block("outer_blocks")
    )
    num_partners = col("outer_blocks") + when(in_core, 0).otherwise(col("core_blocks"))
    block_members = members.join(layout, "group").withColumn("block", block)
    block_members = block_members.withColumn(
        "partner", explode(sequence(lit(0), num_partners - 1))
    )
    tile = xxhash64("group", least("block", "partner"), greatest("block", "partner"))
    return _link_tiles(
        block_members,
        tile,
        (_BOTH + sign(col("block") - col("partner"))).cast("int"),
        "component",
        matcher,
    )


def _assign_block(num_blocks_col: str) -> Column:
    return pmod(xxhash64("node"), num_blocks_col)


def _link_tiles(
    members: DataFrame, tile: Column, side: Column, label_col: str, matcher: Matcher
) -> DataFrame:
    """Return edges (a, b) between the labels connected within each tile."""

    def link_partition(batches: Batches) -> Batches:
        forests = (
            _spanning_edges(*tile_arrays, matcher)
            for tile_arrays in _iter_tiles(batches)
        )
        while chunk := list(itertools.islice(forests, 1000)):
            yield pa.record_batch(list(np.concatenate(chunk, axis=1)), ["a", "b"])

    tiled = members.withColumns({"tile": tile, "side": side, "label": col(label_col)})
    tiled = tiled.select("tile", "side", "label", "payload", "centrality")
    ordered = tiled.repartition("tile").sortWithinPartitions(
        "tile", "side", desc("centrality")
    )
    return map_arrow_partitions(ordered, link_partition, "a bigint, b bigint")


def _iter_tiles(batches: Batches) -> Iterator[Iterator[np.ndarray]]:
    """Yield the labels, sides, payload values and payload lengths of each tile. A tile may span batches."""

    def iter_chunks() -> Iterator[tuple[int, tuple[np.ndarray, ...]]]:
        for batch in filter(len, batches):
            tiles, labels, sides = (
                batch[name].to_numpy() for name in ("tile", "label", "side")
            )
            values = batch["payload"].values.to_numpy()
            offsets = batch["payload"].offsets.to_numpy()
            lengths = np.diff(offsets).astype(np.int64)
            for start, end in itertools.pairwise(
                [0, *(np.flatnonzero(tiles[1:] != tiles[:-1]) + 1), len(batch)]
            ):
                rows = slice(start, end)
                yield tiles[start], (
                    labels[rows],
                    sides[rows],
                    values[offsets[start] : offsets[end]],
                    lengths[rows],
                )

    for _, tile_chunks in itertools.groupby(iter_chunks(), key=lambda chunk: chunk[0]):
        yield map(
            np.concatenate, zip(*(columns for _, columns in tile_chunks), strict=True)
        )


def _spanning_edges(
    labels: np.ndarray,
    sides: np.ndarray,
    values: np.ndarray,
    lengths: np.ndarray,
    matcher: Matcher,
) -> np.ndarray:
    find_matches = matcher(values, lengths)
    unique_labels, roots = np.unique(labels, return_inverse=True)
    candidate_start, probe_end = sides.searchsorted([_BOTH, _RIGHT])
    for row in range(min(probe_end, len(labels) - 1)):
        start = max(row + 1, candidate_start)
        candidates = start + np.flatnonzero(roots[start:] != roots[row])
        if len(candidates) and len(matches := find_matches(row, candidates)):
            should_merge = np.zeros(len(unique_labels), bool)
            should_merge[roots[matches]] = True
            roots[should_merge[roots]] = roots[row]
    return np.stack([labels, unique_labels[roots]])[:, labels != unique_labels[roots]]
