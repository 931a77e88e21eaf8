"""Estimate the effect of each region, employer and experience band on pay.

Fits a ridge regression of log pay with one effect per factor level, using conjugate gradients. The
matrix is stored as a co-occurrence table, and the vectors as columns of a table of factor levels.
Each iteration runs one join and one aggregation, and collects only three sums to the driver.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirevault.functions.expressions import literal, aliased_columns
from hirevault.functions.pay import salary_midpoint
from hirevault.operators.joins import (
    ROWS_PER_SALT,
    skew_safe_join,
    materialize_with_size,
)
from hirevault.session import checkpoint

FACTOR_KINDS = ("area", "employer", "experience")
# The ridge penalty keeps all eigenvalues >= 1, so this also bounds the error of the effects.
MAX_RESIDUAL = 1e-3


class ConvergenceError(RuntimeError):
    """The solver did not reach the required accuracy."""


def fit_pay_factors(
    snapshots_df: DataFrame, currency: str = "RUB", max_steps: int = 1000
) -> DataFrame:
    """Fit a pay multiplier per region, employer and experience band, controlling for the others."""
    cells_df = checkpoint(_aggregate_cells(snapshots_df, currency))
    mean_log_pay = cells_df.selectExpr("sum(log_sum) / sum(n)").first()[0] or 0
    levels = materialize_with_size(
        cells_df.selectExpr(
            f"explode(array({', '.join(FACTOR_KINDS)})) AS key", "n", "log_sum"
        )
        .groupBy("key")
        .agg(
            *aliased_columns(
                n="sum(n)",
                target=f"sum(log_sum) - sum(n) * {mean_log_pay}D",
                salts=f"ceil(count(*) / {ROWS_PER_SALT})",
            )
        )
    )
    cooccurrences_df = _count_cooccurrences(cells_df, levels.table)
    return _solve_conjugate_gradient(
        levels.table, cooccurrences_df, levels.is_small, max_steps
    ).selectExpr("key.*", "n AS observations", "exp(effect) AS factor")


def _aggregate_cells(snapshots_df: DataFrame, currency: str) -> DataFrame:
    observations_df = (
        snapshots_df.filter(f"salary_currency = {literal(currency)}")
        .selectExpr(
            "id",
            "area_id",
            "employer_id",
            "experience_id",
            f"{salary_midpoint()} AS amount",
        )
        .dropna()
        .distinct()
    )
    key_exprs = {
        kind: f"named_struct('kind', '{kind}', 'member', string({kind}_id))"
        for kind in FACTOR_KINDS
    }
    return observations_df.groupBy(*aliased_columns(**key_exprs)).agg(
        *aliased_columns(n="count(*)", log_sum="sum(ln(amount))")
    )


def _count_cooccurrences(cells_df: DataFrame, levels_df: DataFrame) -> DataFrame:
    """Count the observations shared by each ``(key, other)`` pair, salting hot keys."""
    pair_exprs = ", ".join(
        f"struct({a} AS key, {b} AS other)" for a, b in permutations(FACTOR_KINDS, 2)
    )
    pair_counts_df = (
        cells_df.selectExpr(f"inline(array({pair_exprs}))", "n")
        .groupBy("key", "other")
        .agg(*aliased_columns(shared="sum(n)"))
    )
    salted_df = skew_safe_join(
        pair_counts_df, levels_df.filter("salts > 1"), ["key"], "left"
    ).selectExpr(
        "key", "other", "shared", "pmod(xxhash64(other), coalesce(salts, 1)) AS salt"
    )
    return checkpoint(salted_df)


def _solve_conjugate_gradient(
    levels_df: DataFrame,
    cooccurrences_df: DataFrame,
    can_broadcast: bool,
    max_steps: int,
) -> DataFrame:
    """Solve for the effects by diagonally preconditioned conjugate gradients (Chronopoulos-Gear)."""
    static_columns = ["key", "n", "salts"]
    state_df = levels_df.selectExpr(
        *static_columns,
        "0D AS effect",
        "target AS residual",
        "0D AS direction",
        "0D AS image",
    )
    dot_product_exprs = (
        "sum(residual * residual)",
        "sum(residual * scaled)",
        "sum(product * scaled)",
    )
    prev_gamma = alpha = None
    for _ in range(max_steps):
        state_df = checkpoint(
            _with_matrix_product(state_df, cooccurrences_df, can_broadcast)
        )
        residual_norm_sq, gamma, delta = state_df.selectExpr(
            *dot_product_exprs
        ).collect()[0]
        if (residual_norm_sq or 0) <= MAX_RESIDUAL**2:
            return state_df
        beta = gamma / prev_gamma if prev_gamma else 0.0
        alpha = gamma / (delta - beta * gamma / (alpha or 1))
        prev_gamma = gamma
        direction_expr = f"(scaled + {beta}D * direction)"
        direction_product_expr = f"(product + {beta}D * image)"
        state_df = state_df.selectExpr(
            *static_columns,
            f"effect + {alpha}D * {direction_expr} AS effect",
            f"residual - {alpha}D * {direction_product_expr} AS residual",
            f"{direction_expr} AS direction",
            f"{direction_product_expr} AS image",
        )
    raise ConvergenceError(f"The pay factors have not settled after {max_steps} steps")


def _with_matrix_product(
    state_df: DataFrame, cooccurrences_df: DataFrame, can_broadcast: bool
) -> DataFrame:
    """Add the preconditioned residual, ``scaled``, and its matrix-vector ``product``."""
    state_df = state_df.selectExpr("*", "residual / (n + 1) AS scaled")
    vector_df = state_df.selectExpr(
        "key", "scaled", "explode(sequence(0L, salts - 1)) AS salt"
    )
    terms_df = cooccurrences_df.join(
        F.broadcast(vector_df) if can_broadcast else vector_df, ["key", "salt"]
    )
    passthrough_aggs = {column: f"max({column})" for column in state_df.columns[1:]}
    return (
        terms_df.selectExpr("other AS key", "shared * scaled AS term")
        .unionByName(
            state_df.selectExpr("*", "residual AS term"), allowMissingColumns=True
        )
        .groupBy("key")
        .agg(*aliased_columns(**passthrough_aggs, product="sum(term)"))
    )
