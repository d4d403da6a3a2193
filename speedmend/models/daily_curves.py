"""Smooth daily speed curves fitted by least-squares harmonic regression."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from speedmend.functions import week
from speedmend.functions.speeds import MPH_PER_KPH
from speedmend.keys import SEGMENT


def _fourier_terms(harmonics: int) -> dict[str, Column]:
    """Return the intercept and each harmonic's sine and cosine at the row's `epoch`, keyed by `term_<i>`."""
    angles = (
        np.outer(np.arange(1, harmonics + 1), np.arange(week.SLOTS_PER_DAY))
        * 2
        * np.pi
        / week.SLOTS_PER_DAY
    )
    basis = np.vstack(
        [np.ones(week.SLOTS_PER_DAY), np.sin(angles), np.cos(angles)]
    ).tolist()
    lookup_tables = [", ".join(f"{value!r}D" for value in values) for values in basis]
    return {
        f"term_{i}": F.expr(f"array({table})[epoch]")
        for i, table in enumerate(lookup_tables)
    }


def _solve_normal_equations(systems: DataFrame, size: int) -> DataFrame:
    """Solve each row's normal equations by Gaussian elimination and add the solution as `x_<i>` columns.

    `a_<i>_<j>` holds the upper triangle of the symmetric matrix, and `a_<i>_<size>` holds the right-hand side.
    These systems need no pivoting.
    """
    for k in range(size - 1):
        indices = [(i, j) for i in range(k + 1, size) for j in range(i, size + 1)]
        systems = systems.withColumns(
            {
                f"a_{i}_{j}": F.expr(f"a_{i}_{j} - a_{k}_{i} * a_{k}_{j} / a_{k}_{k}")
                for i, j in indices
            }
        )
    for i in reversed(range(size)):
        solved_terms = "".join(f" - a_{i}_{j} * x_{j}" for j in range(i + 1, size))
        systems = systems.withColumn(
            f"x_{i}", F.expr(f"(a_{i}_{size}{solved_terms}) / a_{i}_{i}")
        )
    return systems


def fit_curves(
    localized_df: DataFrame, harmonics: int = 4, min_hours: int = 20
) -> DataFrame:
    """Return fitted speeds for all 96 slots of each segment and day type with at least `min_hours` observed hours.

    Observations in a slot share the same Fourier terms, so the per-slot count and sum are sufficient statistics.
    Each curve reduces to one small linear system solved within a single row, regardless of the observation count.
    """
    if min_hours <= 2 * harmonics:
        raise ValueError(
            "a curve needs at least as many observed hours as it has terms"
        )
    terms = _fourier_terms(harmonics)
    size = len(terms)
    matrix_exprs = [
        f"sum(cnts * term_{i} * term_{j}) AS a_{i}_{j}"
        for i in range(size)
        for j in range(i, size)
    ]
    rhs_exprs = [f"sum(mph_sum * term_{i}) AS a_{i}_{size}" for i in range(size)]
    hours_expr = f"bit_count(bit_or(shiftleft(1, int(epoch div {week.SLOTS_PER_HOUR})))) AS hours"
    fitted_expr = " + ".join(f"x_{i} * term_{i}" for i in range(size))
    return (
        localized_df.groupBy(
            *SEGMENT, week.day_type().alias("dws"), week.slot().alias("epoch")
        )
        .agg(F.count("*").alias("cnts"), (F.sum("kph") * MPH_PER_KPH).alias("mph_sum"))
        .repartition(*SEGMENT, "dws")
        .withColumns(terms)
        .groupBy(*SEGMENT, "dws")
        .agg(
            F.sum("cnts").alias("observations"),
            *map(F.expr, [hours_expr, *matrix_exprs, *rhs_exprs]),
        )
        .where(F.col("hours") >= min_hours)
        .transform(_solve_normal_equations, size)
        .withColumn("epoch", F.expr(f"explode(sequence(0, {week.SLOTS_PER_DAY - 1}))"))
        .withColumns(terms)
        .selectExpr(
            *SEGMENT, "dws", "epoch", "observations", f"{fitted_expr} AS fitted_mph"
        )
    )
