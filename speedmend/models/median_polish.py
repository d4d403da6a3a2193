"""Tukey's median polish of each segment's table of five workdays by 96 times of day."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speedmend.functions import week
from speedmend.keys import SEGMENT
from speedmend.operators.weeks import dense_speeds

_DAY_AXIS, _SLOT_AXIS = 1, 2


def _nan_medians(tables: np.ndarray, axis: int) -> np.ndarray:
    """Compute medians ignoring NaNs, which sort last. Much faster than `np.nanmedian` on short axes."""
    ordered = np.sort(tables, axis=axis)
    num_valid = (~np.isnan(tables)).sum(axis=axis, keepdims=True)
    lower, upper = (
        np.take_along_axis(ordered, index, axis)
        for index in ((num_valid - 1) // 2, num_valid // 2)
    )
    return (lower + upper) / 2


def find_median_polish_outliers(
    profiles: DataFrame, threshold: float = 10.0, iterations: int = 10
) -> DataFrame:
    """Return workday bins more than `threshold` mph from the sum of their time-of-day and day effects.

    Variability screening only detects an unstable time of day; this also identifies the day. Using medians
    prevents a faulty bin from biasing the effects it is compared with.
    """

    @F.pandas_udf("array<double>")
    def compute_residuals(speeds: pd.Series) -> pd.Series:
        tables = (
            np.stack(speeds).astype(float).reshape(len(speeds), -1, week.SLOTS_PER_DAY)
        )
        for _ in range(iterations):
            tables -= _nan_medians(tables, _DAY_AXIS)
            tables -= _nan_medians(tables, _SLOT_AXIS)
        return pd.Series(list(np.nan_to_num(tables).reshape(len(speeds), -1)))

    return (
        profiles.where(week.in_bins(week.WORKDAYS))
        .groupBy(SEGMENT)
        .agg(dense_speeds(week.WORKDAYS).alias("speeds"))
        .withColumn("residuals", compute_residuals("speeds"))
        .select(*SEGMENT, "speeds", F.posexplode("residuals").alias("cell", "residual"))
        .where(F.abs("residual") > threshold)
        .selectExpr(
            *SEGMENT,
            f"cell + {week.WORKDAYS.start} AS binid",
            "speeds[cell] AS mph",
            "speeds[cell] - residual AS fitted_mph",
            "residual",
        )
    )
