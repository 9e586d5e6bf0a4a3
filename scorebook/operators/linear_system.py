"""Distributed solver for large, sparse, symmetric positive definite linear systems.

Uses conjugate gradients (CG) with a block Jacobi preconditioner. Each area of tightly coupled unknowns forms one
block, or several if it exceeds the size limit, and each block is solved independently. The outer CG iteration
then corrects for cross-block couplings. Because these are rare, it converges in a few shuffles where
unpreconditioned CG would need dozens.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, expr, lit

from scorebook.operators.lookup import Lookup
from scorebook.sources.scratch import Staging, materialize

COUPLINGS_PER_BLOCK = 1_500_000
MAX_ITERATIONS = 1000

_COUPLINGS_PER_ROW = 1024


def solve(
    equations: DataFrame,
    couplings: DataFrame,
    max_error: float,
    least_eigenvalue: float,
    couplings_per_block: int = COUPLINGS_PER_BLOCK,
) -> DataFrame:
    """Return ``equations`` with the solution in a ``value`` column, each value accurate to within ``max_error``.

    ``equations`` has one row per ``unknown`` (a unique string) with its ``diagonal`` entry, right-hand side
    ``target`` and ``coupling_count``. ``couplings`` holds the off-diagonal entries as ``unknown``, ``other`` and
    ``weight``. Duplicate pairs are summed, and by symmetry only rows with ``unknown < other`` are needed or read.
    Each equation also has a ``system`` and an ``area`` within it. Couplings must not cross systems and should
    rarely cross areas. Areas affect performance only.

    ``least_eigenvalue`` is a lower bound on the matrix's eigenvalues. The error is at most the residual norm
    divided by this bound, which gives the stopping criterion.
    """
    equations = materialize(equations)
    with Staging() as staging:
        block_equations = staging.stage(_assign_blocks(equations, couplings_per_block))
        solution = materialize(
            _conjugate_gradients(
                block_equations, couplings, max_error * least_eigenvalue, staging
            )
        )
    return equations.join(solution, "unknown")


def _assign_blocks(equations: DataFrame, couplings_per_block: int) -> DataFrame:
    """Hash-partition each area's unknowns into blocks, with the block count set by the area's coupling count."""
    area_keys = ["system", "area"]
    block_counts = equations.groupBy(*area_keys).agg(
        ceil(F.sum("coupling_count") / couplings_per_block).alias("span")
    )
    with_counts = Lookup.computed(block_counts.filter("span > 1"), area_keys).attach(
        equations, spread_by=["unknown"]
    )
    block_expr = (
        "xxhash64(system, area, pmod(xxhash64(unknown), coalesce(span, 1))) AS block"
    )
    return with_counts.selectExpr(
        block_expr, "unknown", "double(diagonal)", "double(target)"
    )


def _pack_block_couplings(equations: DataFrame, intra_block: DataFrame) -> DataFrame:
    """Pack intra-block couplings into arrays, since every iteration shuffles them to their block again.

    ``left`` and ``right`` are indices into the block's unknowns, sorted by name.
    """

    def pack_block(rows: pa.Table, entries: pa.Table) -> pa.Table:
        unknowns = rows.sort_by("unknown")["unknown"].combine_chunks()
        left, right = (
            pc.index_in(entries[name], unknowns).to_numpy()
            for name in ("unknown", "other")
        )
        pairs, pair_indices = np.unique(
            left.astype(np.int64) * len(rows) + right, return_inverse=True
        )
        left, right = (
            indices.astype(np.int32) for indices in np.divmod(pairs, len(rows))
        )
        weight = np.bincount(pair_indices, entries["weight"].to_numpy()).astype(
            np.float64
        )
        offsets = pa.array(
            [*range(0, len(pairs), _COUPLINGS_PER_ROW), len(pairs)], pa.int32()
        )
        arrays = [
            pa.ListArray.from_arrays(offsets, values)
            for values in (left, right, weight)
        ]
        return pa.table(
            [pa.repeat(rows["block"][0], len(offsets) - 1), *arrays],
            ["block", "left", "right", "weight"],
        )

    by_block = equations.groupBy("block").cogroup(
        intra_block.select("block", "unknown", "other", "weight").groupBy("block")
    )
    return by_block.applyInArrow(
        pack_block,
        "block bigint, left array<int>, right array<int>, weight array<double>",
    )


def _solve_blocks(state: DataFrame, intra_block: DataFrame) -> DataFrame:
    """Apply the preconditioner: solve each block using only its own couplings and add the result as ``step``."""

    def solve_block(rows: pa.Table, entries: pa.Table) -> pa.Table:
        rows = rows.sort_by("unknown")
        left, right, weight = (
            pc.list_flatten(entries[name]).to_numpy()
            for name in ("left", "right", "weight")
        )
        left, right, weight = (
            np.concatenate([left, right]),
            np.concatenate([right, left]),
            np.tile(weight, 2),
        )
        diagonal = rows["diagonal"].to_numpy()
        residual = rows["target"].to_numpy()
        solution = np.zeros(len(rows))
        direction = residual / diagonal
        rho = initial_rho = residual @ direction
        for _ in range(MAX_ITERATIONS + len(rows)):
            # The outer iteration treats block solutions as exact, so converge to full double precision.
            if rho <= initial_rho * 1e-30:
                return rows.append_column("step", pa.array(solution))
            matvec = diagonal * direction + np.bincount(
                left, weight * direction[right], len(rows)
            )
            alpha = rho / (direction @ matvec)
            solution = solution + alpha * direction
            residual = residual - alpha * matvec
            prev_rho = rho
            rho = residual @ (residual / diagonal)
            direction = residual / diagonal + rho / prev_rho * direction
        raise ArithmeticError("a block of the equations is not positive definite")

    by_block = state.groupBy("block").cogroup(intra_block.groupBy("block"))
    return by_block.applyInArrow(
        solve_block, state.withColumn("step", lit(0.0)).schema.toNullable()
    )


def _conjugate_gradients(
    equations: DataFrame, couplings: DataFrame, max_residual: float, staging: Staging
) -> DataFrame:
    """Solve for the ``value`` of each unknown using block-preconditioned conjugate gradients.

    Uses the Chronopoulos and Gear (1989) variant: each iteration stages one state table and collects only three
    scalars to the driver. ``target`` holds the current residual.
    """
    blocks = Lookup.of(equations.select("unknown", "block"), ["unknown"])
    upper_triangle = couplings.filter("unknown < other").selectExpr(
        "unknown", "other", "double(weight)"
    )
    with_block = blocks.attach(upper_triangle, spread_by=["other"])
    if not blocks.small:
        with_block = staging.stage(with_block)
    entries = staging.stage(
        blocks.renamed(unknown="other", block="other_block").attach(
            with_block, spread_by=["unknown"]
        )
    )
    intra_block = staging.stage(
        _pack_block_couplings(equations, entries.filter("block = other_block"))
    )
    symmetrize_expr = "stack(2, unknown, other, other, unknown) AS (unknown, other)"
    cross_block = (
        entries.filter("block != other_block")
        .groupBy("unknown", "other")
        .agg(F.sum("weight").alias("weight"))
    )
    cross_block = staging.stage(cross_block.selectExpr(symmetrize_expr, "weight"))

    state = equations.selectExpr(
        "*", "0D AS value", "0D AS direction", "0D AS direction_product"
    )
    prev_rho = alpha = None
    for _ in range(MAX_ITERATIONS):
        state = staging.stage(_solve_blocks(state, intra_block))
        cross_block_sums = (
            Lookup(
                state.selectExpr("unknown AS other", "step"), ["other"], blocks.small
            )
            .attach(cross_block, spread_by=["unknown"])
            .groupBy("unknown")
            .agg(expr("sum(weight * step) AS outside"))
        )
        coupled = state.join(cross_block_sums, "unknown", "left").fillna(
            {"outside": 0.0}
        )
        residual_norm, rho, curvature = coupled.selectExpr(
            "sqrt(sum(target * target))",
            "sum(step * target)",
            "sum(step * (target + outside))",
        ).first()
        if (residual_norm or 0) <= max_residual:
            return state.select("unknown", "value")
        beta = rho / prev_rho if prev_rho else 0.0
        alpha = rho / (curvature - beta * rho / alpha if prev_rho else curvature)
        prev_rho = rho
        direction = f"(step + {beta}D * direction)"
        direction_product = f"(target + outside + {beta}D * direction_product)"
        state = coupled.selectExpr(
            *("block", "unknown", "diagonal"),
            f"target - {alpha}D * {direction_product} AS target",
            f"value + {alpha}D * {direction} AS value",
            f"{direction} AS direction",
            f"{direction_product} AS direction_product",
        )
    raise ArithmeticError(
        f"the equations are not solved to a residual of {max_residual} after {MAX_ITERATIONS} steps"
    )
