"""Unit conversions, reference speeds and threshold checks."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MPH_PER_KPH = 0.621371
PACE_OFFSET = (
    0.1  # mph added before taking the reciprocal to keep the pace finite at zero speed
)
REFERENCE_QUANTILE = 0.85  # a segment's reference speed is its 85th percentile

DECIMALS = 9  # precision of threshold comparisons, so floating-point error does not affect results
ROUNDING_TOLERANCE = 0.5 * 10**-DECIMALS


def to_mph(kph_col: str = "kph") -> Column:
    """Convert a speed column from kph to mph."""
    return F.col(kph_col) * MPH_PER_KPH


def pace(kph_col: str = "kph") -> Column:
    """Return the pace in hours per mile. Dividing the count by the sum of paces gives the harmonic mean speed."""
    return 1.0 / (to_mph(kph_col) + PACE_OFFSET)


def reference_speed(speed: Column | str, weight_col: str | None = None) -> Column:
    """Aggregate speeds to the exact, interpolated 85th percentile, using `weight_col` as the row frequency.

    The aggregation buffer holds one counter per distinct speed, regardless of group size. It is expensive to
    serialize, so repartition by the grouping key first if the input is already aggregated to counts per speed.
    """
    return F.percentile(
        speed, REFERENCE_QUANTILE, F.col(weight_col) if weight_col else 1
    )


def exceeds(value: Column, threshold: Column | float) -> Column:
    """Whether the value, rounded to nine decimals, is above the limit; null for a null value.

    Moving the limit does the same as rounding, without a decimal conversion for every row.
    """
    return value >= threshold + ROUNDING_TOLERANCE


def ratio_exceeds(
    speed: Column | str, baseline: Column | str, threshold: Column | float
) -> Column:
    """Whether speed / base is above the limit. Null if either is null or the base is zero."""
    return exceeds(F.try_divide(speed, baseline), threshold)


def null_as_false(condition: Column) -> Column:
    """Return the condition, treating null as false."""
    return condition.eqNullSafe(True)


def is_positive_finite(col_name: str) -> Column:
    """Check whether a double is positive and finite. Spark orders NaN above infinity, so NaN is also rejected."""
    return (F.col(col_name) > 0) & (F.col(col_name) < float("inf"))


def round_mph(speed: Column | str) -> Column:
    """Round a speed to the integer stored in profiles, with ties away from zero. Returns null if the cast fails."""
    return F.round(F.round(speed, DECIMALS)).try_cast("int")
