"""The adaptive moving average: a harmonic mean over a window that widens until it holds enough data.

The width differs from row to row, which no window frame can express. Each segment therefore gets arrays
of running totals over its week. The sum of any window is then the difference of two elements, and the
radius is found by bisection, so a bin costs a handful of array reads however wide its window is.
"""

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from speedmend.functions.rows import prevent_inlining, explode_variants
from speedmend.functions.week import WEEK_BINS
from speedmend.keys import SEGMENT
from speedmend.settings import DEFAULTS, SmoothingWindow

# What a bin adds to each running total. The paces are split into whole ticks, whose sums are exact, and a tiny
# rest; otherwise one very busy bin would cost all later windows their precision.
_FIXED_POINT_SCALE = 2**16
_RUNNING_TOTAL_TERMS = {
    "points": "IF(speed > 0, bigint(cnts), 0)",
    "ticks": f"IF(speed > 0, bigint(rint(speed * {_FIXED_POINT_SCALE})), 0)",
    "rest": f"IF(speed > 0, speed - rint(speed * {_FIXED_POINT_SCALE}) / {_FIXED_POINT_SCALE}, 0)",
}


def _with_running_totals(sums: DataFrame, series: Sequence[str]) -> DataFrame:
    """Give each row its series' `<share>_before` arrays, whose element i totals the bins below i."""
    by_bin = Window.partitionBy(*series).orderBy("binid")
    so_far = by_bin.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    step = F.struct(
        "binid",
        (F.lead("binid", 1, WEEK_BINS).over(by_bin) - F.col("binid")).alias("width"),
        *[
            F.sum(F.expr(share)).over(so_far).alias(name)
            for name, share in _RUNNING_TOTAL_TERMS.items()
        ],
    )
    row = F.struct(*[column for column in sums.columns if column not in series])
    weeks = (
        sums.select(*series, row.alias("row"), step.alias("step"))
        .groupBy(*series)
        .agg(
            F.collect_list("row").alias("rows"),
            F.sort_array(F.collect_list("step")).alias("steps"),
        )
    )
    totals = [
        f"concat(array_repeat(0, steps[0].binid + 1),"
        f" flatten(transform(steps, step -> array_repeat(step.{name}, step.width)))) AS {name}_before"
        for name in _RUNNING_TOTAL_TERMS
    ]
    arrays = [f"{name}_before" for name in _RUNNING_TOTAL_TERMS]
    return weeks.selectExpr(*series, "rows", *totals).select(
        *series, *arrays, F.inline("rows")
    )


def compute_adaptive_speeds(
    sums: DataFrame,
    windows: Sequence[SmoothingWindow],
    *,
    series: Sequence[str] = tuple(SEGMENT),
    leave_out_own: bool = False,
) -> DataFrame:
    """Repeat each row of harmonic sums for each window, with the result of smoothing by that window.

    `sums` has one row per `series` and week bin, so at most 672 rows are ever gathered. Only bins with a
    positive sum of paces contribute. Besides the window's `min_points` and `max_radius`, a row gains the
    `radius` reached, the `window_cnts` within it and their mean `speed_sm`, null for an empty window.
    With `leave_out_own` a bin is estimated from its neighbours alone.
    """

    def total(name: str, radius: str) -> str:
        up_to_end = f"{name}_before[least(binid + {radius} + 1, {WEEK_BINS})]"
        before_start = f"{name}_before[greatest(binid - {radius}, 0)]"
        return f"({up_to_end} - {before_start} - {_RUNNING_TOTAL_TERMS[name] if leave_out_own else 0})"

    rows = _with_running_totals(sums, series).select(
        "*", explode_variants(map(asdict, windows))
    )
    rows = rows.withColumn("reach", F.lit(0))
    for bit in reversed(
        range(max(window.max_radius for window in windows).bit_length())
    ):
        too_few = f"{total('points', f'(reach + {2**bit - 1})')} < min_points"
        rows = rows.withColumn("reach", F.expr(f"reach + IF({too_few}, {2**bit}, 0)"))
    points, ticks, rest = (total(name, "radius") for name in _RUNNING_TOTAL_TERMS)
    return rows.withColumn(
        "radius", prevent_inlining(F.least("reach", "max_radius"))
    ).selectExpr(
        *sums.columns,
        "min_points",
        "max_radius",
        "radius",
        f"{points} AS window_cnts",
        f"IF({points} > 0, {points} / ({ticks} / {_FIXED_POINT_SCALE} + {rest}), NULL) AS speed_sm",
    )


def with_adaptive_speed(
    sums: DataFrame, window: SmoothingWindow = DEFAULTS.window
) -> DataFrame:
    """Add `radius`, `window_cnts` and `speed_sm` to the harmonic sums of each segment and week bin."""
    return compute_adaptive_speeds(sums, [window]).drop("min_points", "max_radius")
