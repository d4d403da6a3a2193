"""Convert profiles to feature vectors of hourly mean speeds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from speedmend.functions import week
from speedmend.keys import SEGMENT


def _mean_speeds(profiles: DataFrame, position: Column, length: int) -> DataFrame:
    return (
        profiles.where(week.in_bins(week.WEEK) & (F.col("mph") > 0))
        .groupBy(*SEGMENT, position.alias("position"))
        .agg(F.avg("mph").alias("mph"))
        .groupBy(SEGMENT)
        .agg(
            F.sort_array(F.collect_list(F.struct("position", "mph"))).mph.alias(
                "vector"
            )
        )
        .where(F.size("vector") == length)
    )


def daily_vectors(profiles: DataFrame) -> DataFrame:
    """Return the mean positive speed per weekday hour and weekend hour, for segments that have all 48."""
    return _mean_speeds(profiles, week.hour_of_day_type(), 2 * week.HOURS_PER_DAY)


def weekly_vectors(profiles: DataFrame) -> DataFrame:
    """Return the mean positive speed per hour of the week, for segments that have all 168."""
    return _mean_speeds(profiles, week.hour_of_week(), 7 * week.HOURS_PER_DAY)


def normalize_by_mean(vectors: DataFrame) -> DataFrame:
    """Divide each `vector` by its mean so that fast and slow roads can be compared by shape alone."""

    def normalize(total: Column) -> Column:
        return F.transform("vector", lambda speed: speed / (total / F.size("vector")))

    return vectors.withColumn(
        "vector", F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x, normalize)
    )


def distance(left: Column | str, right: Column | str) -> Column:
    """Return the Euclidean distance between two arrays."""
    squared_diffs = F.zip_with(left, right, lambda a, b: (a - b) * (a - b))
    return F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
