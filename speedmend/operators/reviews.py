"""Analyst reviews of individual profile bins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speedmend.keys import BIN


def get_latest_reviews(reviews: DataFrame) -> DataFrame:
    """Return `is_faulty` and `reviewed_at` from each bin's latest decided review, breaking ties by highest id."""
    latest = F.max(F.struct("reviewed_at", "review_id", "is_faulty"))
    decided_df = reviews.where("is_faulty IS NOT NULL")
    return decided_df.groupBy(BIN).agg(
        latest.is_faulty.alias("is_faulty"), latest.reviewed_at.alias("reviewed_at")
    )
