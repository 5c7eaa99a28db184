"""Join-based conjugate gradient (CG) solver for sparse, symmetric, diagonally dominant systems.

Each CG iteration needs inner products of full vectors, which would cost one Spark write per
iteration. Instead, each pass builds a Krylov basis by repeated matrix-vector multiplication and
collects its Gram matrix as an observed metric. The next iterates are linear combinations of the
basis vectors, with coefficients computed from that small matrix alone (s-step CG; Carson,
"Communication-avoiding Krylov subspace methods in theory and practice", 2015). Matrix entries are
shuffled once per pass, and each multiplication is one shuffle of two values and an integer key.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from numpy.polynomial.chebyshev import cheb2poly
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from yardbook.operators.joins import join_lookup
from yardbook.sources.scratch import IterationCheckpointer, materialize

# Convergence threshold for the residual norm, relative to the right-hand side.
TOLERANCE = 1e-12
ITERATIONS_PER_PASS = 6
MAX_PASSES = 500

# Below this fraction of a pass's initial squared residual, rounding error dominates inner products.
_RESOLUTION = 1e-11
_KEY = ["season", "unknown"]
_VECTORS = ("direction", "residual")
_BASIS = [
    f"{vector}_{degree}"
    for vector in _VECTORS
    for degree in range(ITERATIONS_PER_PASS + 1)
]


class ConvergenceError(ArithmeticError):
    """Raised when the system is not positive definite or is too ill-conditioned to solve."""


def solve_systems(terms: DataFrame) -> DataFrame:
    """Solve one system per ``season`` and return each ``unknown`` with its ``value``.

    Each row of ``terms`` adds ``weight`` times the value of ``other`` to the left-hand side of the
    equation for ``unknown``, and ``constant`` to its right-hand side. Unknowns have string IDs. All
    seasons are solved as one block-diagonal system, which is never collected to a single node.
    """
    totals = (
        F.sum(F.col(name).cast("double")).alias(name) for name in ("weight", "constant")
    )
    terms = materialize(terms.groupBy(*_KEY, "other").agg(*totals))
    diagonal = F.sum(F.when(F.col("unknown") == F.col("other"), F.col("weight")))
    equations = terms.groupBy(*_KEY).agg(
        diagonal.alias("diagonal"), F.sum("constant").alias("sum")
    )
    equations = materialize(
        equations.withColumn("number", F.monotonically_increasing_id())
    )
    off_diagonal = materialize(_scale_off_diagonal(terms, equations))
    state = equations.select(
        "number",
        "diagonal",
        F.lit(0.0).alias("value"),
        *(
            (F.col("sum") / F.col("diagonal")).alias(f"{vector}_0")
            for vector in _VECTORS
        ),
    )
    pairs = combinations_with_replacement(_BASIS, 2)
    gram_sql = ", ".join(f"coalesce(sum(diagonal * {a} * {b}), 0)" for a, b in pairs)
    checkpointer = IterationCheckpointer(terms.sparkSession)
    threshold = None
    for _ in range(MAX_PASSES):
        state = _with_basis(state, off_diagonal)
        observation = Observation()
        state = checkpointer.save(
            state.observe(observation, F.expr(f"array({gram_sql}) AS products"))
        )
        gram = np.zeros((len(_BASIS), len(_BASIS)))
        gram[np.triu_indices(len(_BASIS))] = observation.get["products"]
        gram += np.triu(gram, 1).T

        threshold = gram[0, 0] * TOLERANCE**2 if threshold is None else threshold
        update, direction, residual, converged = _run_iterations(gram, threshold)
        state = state.select(
            "number",
            "diagonal",
            (F.col("value") + _linear_combination(update)).alias("value"),
            _linear_combination(direction).alias("direction_0"),
            _linear_combination(residual).alias("residual_0"),
        )
        if converged:
            return equations.join(state.hint("merge"), "number").select(*_KEY, "value")
    raise ConvergenceError(
        f"no solution within {MAX_PASSES * ITERATIONS_PER_PASS} steps"
    )


def _scale_off_diagonal(terms: DataFrame, equations: DataFrame) -> DataFrame:
    """Divide off-diagonal entries by their row's diagonal, keyed by ``target``/``source`` IDs."""
    equations = equations.hint("merge")
    targets = equations.select(*_KEY, F.col("number").alias("target"), "diagonal")
    sources = equations.select(*_KEY, "number").toDF("season", "other", "source")
    off_diagonal = join_lookup(
        terms.filter(F.col("unknown") != F.col("other")), targets, _KEY, "inner"
    )
    return join_lookup(off_diagonal, sources, ["season", "other"], "inner").select(
        "target", "source", (F.col("weight") / F.col("diagonal")).alias("weight")
    )


def _with_basis(state: DataFrame, off_diagonal: DataFrame) -> DataFrame:
    """Add Chebyshev polynomials of the scaled off-diagonal matrix applied to both vectors.

    The polynomials are built from matrix powers, each computed from the previous one. Each power is
    already partitioned by unknown, so neither the next product nor the final join reshuffles it.
    """
    power, powers, basis = state, state, []
    for degree in range(1, ITERATIONS_PER_PASS + 1):
        products = (f"sum(weight * {v}_{degree - 1}) AS {v}_{degree}" for v in _VECTORS)
        power = (
            off_diagonal.join(
                power.withColumnRenamed("number", "source").hint("merge"), "source"
            )
            .groupBy(F.col("target").alias("number"))
            .agg(*map(F.expr, products))
        )
        powers = powers.join(power.hint("merge"), "number", "left")
        polynomial = cheb2poly([0] * degree + [1])
        for vector in _VECTORS:
            exprs = [
                f"coalesce({vector}_{exponent}, 0)" for exponent in range(degree + 1)
            ]
            basis.append(
                _linear_combination(polynomial, exprs).alias(f"{vector}_{degree}")
            )
    return powers.select(*state.columns, *basis)


def _linear_combination(
    coefficients: np.ndarray, exprs: Sequence[str] = _BASIS
) -> Column:
    return F.expr(
        " + ".join(f"{c:.17e}D * {expr}" for c, expr in zip(coefficients, exprs))
    )


def _run_iterations(
    gram: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray, bool]:
    """Run one pass of CG iterations in ``_BASIS`` coordinates and report whether it converged."""
    size = ITERATIONS_PER_PASS + 1
    recurrence = np.eye(size) + (np.eye(size, k=1) + np.eye(size, k=-1)) / 2
    recurrence[1, 0] = 1
    matrix = np.kron(np.eye(len(_VECTORS)), recurrence)

    update, (direction, residual) = (
        np.zeros(len(_BASIS)),
        np.eye(len(_BASIS))[[0, size]],
    )
    norm_sq = gram[size, size]
    noise_floor = norm_sq * _RESOLUTION
    for _ in range(ITERATIONS_PER_PASS):
        if norm_sq <= max(threshold, noise_floor):
            break
        curvature = direction @ gram @ matrix @ direction
        if not curvature > 0:
            raise ConvergenceError("the system is not positive definite")
        update = update + norm_sq / curvature * direction
        residual = residual - norm_sq / curvature * (matrix @ direction)
        prev_norm_sq = norm_sq
        norm_sq = residual @ gram @ residual
        direction = (
            residual + (norm_sq > noise_floor) * norm_sq / prev_norm_sq * direction
        )
    return update, direction, residual, max(norm_sq, noise_floor) <= threshold
