"""Solve many sparse ridge regressions in parallel with the conjugate gradient method.

MLlib fits one model at a time and holds its coefficients in one vector, but here there is a problem
per league and a coefficient per club or player. Problems that fit in one task are solved in memory.
Larger ones use the same method implemented with joins, keeping the coefficients in a DataFrame.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline import schemas
from touchline.models.blocks import ROWS_PER_TASK
from touchline.operators.sizes import split_by_group_size
from touchline.runtime import materialize, runs_in_tasks

MAX_ITERATIONS = 10_000


@dataclass(frozen=True)
class Ridge:
    """A ridge regression minimizing squared error plus ``penalty`` times the squared coefficients.

    ``problem`` lists the key columns of an independent problem. Within a problem, ``equation`` and
    ``unknown`` list the key columns of an observation and a coefficient. Every estimate is accurate
    to ``tolerance``, because the error is bounded by the residual norm divided by the penalty.
    """

    problem: Sequence[str]
    equation: Sequence[str]
    unknown: Sequence[str]
    penalty: float
    tolerance: float

    def is_solved(self, squared_residual: float) -> bool:
        """Return whether the residual is small enough to guarantee the tolerance."""
        return squared_residual <= (self.penalty * self.tolerance) ** 2


def solve(
    ridge: Ridge, terms: DataFrame, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Return each coefficient's ``estimate`` and the number of ``terms`` it appears in.

    ``terms`` is the sparse design matrix: one row per observation and coefficient, with a
    ``weight`` and the observation's ``target``.
    """
    terms = materialize(terms)
    small_problems, large_problems = split_by_group_size(
        terms, ridge.problem, rows_per_task
    )
    key_schema = terms.select(*ridge.problem, *ridge.unknown).schema
    schema = schemas.columns(key_schema, terms=schemas.LONG, estimate=schemas.DOUBLE)
    estimates = small_problems.groupBy(*ridge.problem).applyInPandas(
        lambda pdf: _solve_in_task(ridge, pdf), schema
    )
    return (
        estimates
        if large_problems is None
        else estimates.unionByName(
            _solve_distributed(ridge, materialize(large_problems))
        )
    )


@runs_in_tasks
def _solve_in_task(ridge: Ridge, terms: pd.DataFrame) -> pd.DataFrame:
    by_coefficient = terms.groupby([*ridge.problem, *ridge.unknown])
    col_idx = by_coefficient.ngroup().to_numpy()
    row_idx = terms.groupby([*ridge.equation]).ngroup().to_numpy()
    # Fix the summation order so the result is deterministic regardless of input row order.
    order = np.lexsort((col_idx, row_idx))
    row_idx, col_idx = row_idx[order], col_idx[order]
    weight = terms["weight"].to_numpy()[order]
    target = terms["target"].to_numpy()[order]

    direction = residual = np.bincount(col_idx, weight * target)
    estimate = np.zeros_like(residual)
    for _ in range(MAX_ITERATIONS):
        squared_residual = residual @ residual
        if ridge.is_solved(squared_residual):
            return (
                by_coefficient.size()
                .reset_index(name="terms")
                .assign(estimate=estimate)
            )
        fitted = np.bincount(row_idx, weight * direction[col_idx])
        matvec = (
            np.bincount(col_idx, weight * fitted[row_idx]) + ridge.penalty * direction
        )
        step = squared_residual / (direction @ matvec)
        estimate = estimate + step * direction
        residual = residual - step * matvec
        direction = residual + (residual @ residual) / squared_residual * direction
    raise ArithmeticError(
        f"ridge regression did not converge in {MAX_ITERATIONS} steps"
    )


def _apply_normal_matrix(ridge: Ridge, terms: DataFrame, state: DataFrame) -> DataFrame:
    """Add ``image``, the product of the regularized normal matrix and the search ``direction``."""
    coefficient_key = [*ridge.problem, *ridge.unknown]
    observation_key = [*ridge.problem, *ridge.equation]
    weight = F.col("weight")
    fitted = (
        terms.join(state, coefficient_key)
        .groupBy(observation_key)
        .agg(F.sum(weight * F.col("direction")).alias("fitted"))
    )
    gram_product = (
        terms.join(fitted, observation_key)
        .groupBy(coefficient_key)
        .agg(F.sum(weight * F.col("fitted")).alias("pull"))
    )
    matvec = F.col("pull") + ridge.penalty * F.col("direction")
    return (
        state.join(gram_product, coefficient_key)
        .withColumn("image", matvec)
        .drop("pull")
    )


def _solve_distributed(ridge: Ridge, terms: DataFrame) -> DataFrame:
    estimate = F.col("estimate")
    residual = F.col("residual")
    direction = F.col("direction")
    matvec = F.col("image")
    state = materialize(
        terms.groupBy(*ridge.problem, *ridge.unknown)
        .agg(
            F.count("*").alias("terms"),
            F.sum(F.col("weight") * F.col("target")).alias("residual"),
        )
        .withColumns({"estimate": F.lit(0.0), "direction": residual})
    )
    for _ in range(MAX_ITERATIONS):
        state = materialize(_apply_normal_matrix(ridge, terms, state))
        products = (
            residual * residual,
            direction * matvec,
            residual * matvec,
            matvec * matvec,
        )
        squared_residual, curvature, cross_term, squared_matvec = state.agg(
            *map(F.sum, products)
        ).first()
        if ridge.is_solved(squared_residual):
            return state.drop("residual", "direction", "image")
        step = squared_residual / curvature
        next_squared_residual = (
            squared_residual - 2 * step * cross_term + step**2 * squared_matvec
        )
        state = (
            state.withColumn("estimate", estimate + step * direction)
            .withColumn("residual", residual - step * matvec)
            .withColumn(
                "direction",
                residual + next_squared_residual / squared_residual * direction,
            )
        )
    raise ArithmeticError(
        f"ridge regression did not converge in {MAX_ITERATIONS} steps"
    )
