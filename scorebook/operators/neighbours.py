"""Exact k-nearest-neighbour search in low dimensions, implemented as a two-shuffle spatial join.

A k-d tree built from a sample partitions the points into cells of similar size. The first shuffle computes each
point's search radius, an upper bound on its neighbour distances, from its own cell. The second replicates the point
to every cell within that radius. No closer neighbour is missed, and each point is compared only with nearby points.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, posexplode, row_number, size, sort_array

from scorebook.operators.latest import latest_per_key
from scorebook.operators.lookup import Lookup
from scorebook.operators.skew import shuffle_partitions
from scorebook.sources.scratch import materialize

# Pickle this module's helpers by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

POINTS_PER_CELL = 50_000
# Within a cell, pairwise distances are computed for boxes of about this many points.
POINTS_PER_BOX = 128
# These cap the sample at about a million points. On larger inputs, cells grow and contain more boxes.
MAX_CELLS, SAMPLE_PER_CELL = 2**14, 64


class SpatialPartitioner:
    """A k-d tree that partitions space into about ``count`` boxes, each with at least ``min_points`` of ``points``."""

    def __init__(self, points: np.ndarray, count: float, min_points: int) -> None:
        self.depth = math.ceil(math.log2(max(count, 1)))
        # The tree is stored in arrays: node n has children 2n and 2n + 1.
        self.axes, self.cuts = np.zeros(2**self.depth, int), np.full(
            2**self.depth, np.inf
        )
        points_by_node = {1: points}
        for node in range(1, 2**self.depth):
            node_points = points_by_node.pop(node)
            if len(node_points) >= 2 * min_points:
                trimmed = np.sort(node_points, axis=0)[
                    min_points - 1 : len(node_points) - min_points + 1
                ]
                self.axes[node] = trimmed.std(axis=0).argmax()
                values = trimmed[:, self.axes[node]]
                if len(split_candidates := np.flatnonzero(np.diff(values))):
                    split_idx = split_candidates[
                        np.abs(2 * split_candidates + 2 - len(values)).argmin()
                    ]
                    self.cuts[node] = values[split_idx : split_idx + 2].mean()
            above_split = node_points[:, self.axes[node]] > self.cuts[node]
            points_by_node |= {
                2 * node: node_points[~above_split],
                2 * node + 1: node_points[above_split],
            }

    def near(
        self, points: np.ndarray, radius: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return paired point indices and box IDs for boxes closer than ``radius``, with containing boxes first."""
        point_idx = np.arange(len(points))
        node = np.ones(len(points), int)
        box_offsets = np.zeros(points.shape)
        for _ in range(self.depth):
            split_offset = points[point_idx, self.axes[node]] - self.cuts[node]
            far_offsets = box_offsets.copy()
            far_offsets[np.arange(len(node)), self.axes[node]] = split_offset
            crosses = np.linalg.norm(far_offsets, axis=1) < radius[point_idx]
            child = 2 * node + (split_offset > 0)
            point_idx = np.append(point_idx, point_idx[crosses])
            node = np.append(child, child[crosses] ^ 1)
            box_offsets = np.vstack([box_offsets, far_offsets[crosses]])
        return point_idx, node

    def of(self, points: np.ndarray) -> np.ndarray:
        """Return the ID of the box containing each point."""
        return self.near(points, np.zeros(len(points)))[1]


def nearest_neighbours(
    points: DataFrame,
    key: str,
    coordinates: Sequence[str],
    count: int,
    points_per_cell: int = POINTS_PER_CELL,
) -> DataFrame:
    """Return each point's ``count`` nearest neighbours as ``place`` (rank), ``neighbour_id`` and ``distance``.

    Distances are Euclidean. ``key`` must be a bigint ID and the coordinates finite doubles. Ties are broken
    arbitrarily. ``points`` is scanned twice.
    """
    # Search only a few representatives of points with identical coordinates; the rest use them as neighbours.
    representatives = materialize(
        latest_per_key(points.select(key, *coordinates), coordinates, [key], count + 1)
    )
    ids_by_location = representatives.groupBy(*coordinates).agg(
        sort_array(collect_list(key)).alias("ids")
    )
    duplicate_neighbours = (
        Lookup.computed(ids_by_location.where(size("ids") > count), coordinates)
        .attach(points, spread_by=[key], how="inner")
        .where(f"NOT array_contains(ids, {key})")
        .select(key, posexplode(F.slice("ids", 1, count)))
        .selectExpr(key, "pos + 1 AS place", "col AS neighbour_id", "0D AS distance")
    )
    rank = row_number().over(
        Window.partitionBy(key).orderBy("distance", "neighbour_id")
    )
    ranked = _find_candidates(
        representatives, key, list(coordinates), count, points_per_cell
    ).withColumn("place", rank)
    return duplicate_neighbours.unionByName(ranked.where(f"place <= {count}"))


def _find_candidates(
    points: DataFrame,
    key: str,
    coordinates: list[str],
    count: int,
    points_per_cell: int,
) -> DataFrame:
    """Return a small candidate set for each point that includes its ``count`` nearest neighbours."""
    num_points = points.count()
    min_cells = min(
        shuffle_partitions(points.sparkSession), num_points / POINTS_PER_BOX
    )
    target_cells = min(MAX_CELLS, max(num_points / points_per_cell, min_cells))
    sample = points.sample(
        min(1.0, SAMPLE_PER_CELL * target_cells / max(num_points, 1)), seed=0
    ).select(*coordinates)
    partitioner = SpatialPartitioner(
        sample.toArrow().to_pandas().to_numpy(), target_cells, count + 1
    )

    def assign_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(
                cell=partitioner.of(batch[coordinates].to_numpy()),
                at_home=True,
                reach=0.0,
            )

    def replicate_points(cell: pd.DataFrame) -> pd.DataFrame:
        positions = cell[coordinates].to_numpy()
        radius = np.full(len(cell), np.inf)
        for query_idx, _, distances in _distances_by_box(positions, cell, count):
            if len(query_idx) > count:
                radius[query_idx] = np.partition(distances, count, axis=1)[:, count]
        idx, cell_ids = partitioner.near(positions, radius)
        return cell.iloc[idx].assign(
            cell=cell_ids, at_home=np.arange(len(idx)) < len(cell), reach=radius[idx]
        )

    def search_cell(cell: pd.DataFrame) -> pd.DataFrame:
        ids = cell[key].to_numpy()
        radius = cell["reach"].to_numpy()
        candidates = []
        for query_idx, reference_idx, distances in _distances_by_box(
            cell[coordinates].to_numpy(), cell, count
        ):
            nearest = np.argpartition(
                distances, min(count, len(reference_idx) - 1), axis=1
            )[:, : count + 1]
            point_idx = query_idx.repeat(nearest.shape[1])
            neighbour_idx = reference_idx[nearest].ravel()
            distance = np.take_along_axis(distances, nearest, axis=1).ravel()
            is_candidate = (point_idx != neighbour_idx) & (
                distance <= radius[point_idx]
            )
            candidates.append(
                (
                    ids[point_idx[is_candidate]],
                    ids[neighbour_idx[is_candidate]],
                    distance[is_candidate],
                )
            )
        return pd.DataFrame(
            dict(enumerate(map(np.concatenate, zip(*candidates, strict=True))))
        )

    schema = points.selectExpr(
        "*", "0L AS cell", "true AS at_home", "0D AS reach"
    ).schema
    replicated = (
        points.mapInPandas(assign_cells, schema)
        .groupBy("cell")
        .applyInPandas(replicate_points, schema)
    )
    return replicated.groupBy("cell").applyInPandas(
        search_cell, f"{key} bigint, neighbour_id bigint, distance double"
    )


def _distances_by_box(
    positions: np.ndarray, cell: pd.DataFrame, count: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """For each box in a cell, yield the indices of in-range query points and of its own points, and their distances."""
    local_idx = np.flatnonzero(cell["at_home"])
    partitioner = SpatialPartitioner(
        positions[local_idx], len(local_idx) / POINTS_PER_BOX, count + 1
    )
    point_idx, box_ids = partitioner.near(positions, cell["reach"].to_numpy())
    queries_by_box = pd.Series(point_idx).groupby(box_ids).indices
    for box_id, member_idx in (
        pd.Series(local_idx)
        .groupby(partitioner.of(positions[local_idx]))
        .indices.items()
    ):
        query_idx, reference_idx = (
            point_idx[queries_by_box[box_id]],
            local_idx[member_idx],
        )
        yield query_idx, reference_idx, np.sqrt(
            sum(
                (axis[query_idx, None] - axis[reference_idx]) ** 2
                for axis in positions.T
            )
        )
