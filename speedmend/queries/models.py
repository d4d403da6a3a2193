"""Statistical and machine learning queries over profiles and observations."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speedmend.models import shapes
from speedmend.models.daily_curves import fit_curves
from speedmend.models.despiking import despike
from speedmend.models.donors import donors_for_candidates
from speedmend.models.faulty_bins import score_bins
from speedmend.models.median_polish import find_median_polish_outliers
from speedmend.models.replacement_speeds import predict_week
from speedmend.sources.tables import Tables


def despike_until_stable(spark: SparkSession, folder: str) -> DataFrame:
    """Smooth profile spikes by iteratively blending them with neighbouring bins."""
    return despike(Tables(spark, folder).profiles)


def day_slot_median_polish(spark: SparkSession, folder: str) -> DataFrame:
    """Find weekday bins that remain outliers after median polish removes day and time-of-day effects."""
    return find_median_polish_outliers(Tables(spark, folder).profiles)


def cluster_profile_shapes(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each segment to one of six clusters by the shape of its daily speed profile."""
    return shapes.cluster_shapes(Tables(spark, folder).profiles)


def low_rank_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each weekly profile by its reconstruction error from the network's top four principal components."""
    return shapes.pca_reconstruction_error(Tables(spark, folder).profiles)


def similar_donor_segments(spark: SparkSession, folder: str) -> DataFrame:
    """For each candidate segment, find the five non-candidates with the most similar daily speeds."""
    return donors_for_candidates(Tables(spark, folder).profiles)


def learn_faulty_bins(
    spark: SparkSession, folder: str, test_from: date = date(2024, 5, 13)
) -> DataFrame:
    """Predict each bin's probability of being faulty, training on reviews made before `test_from`."""
    tables = Tables(spark, folder)
    return score_bins(
        tables.profiles, tables.road_segments, tables.read("bin_reviews"), test_from
    )


def learn_replacement_speeds(
    spark: SparkSession, folder: str, test_from: date = date(2024, 3, 3)
) -> DataFrame:
    """Predict a speed for every bin of each observed segment, training on local dates before `test_from`."""
    return predict_week(
        Tables(spark, folder)
        .inputs()
        .ordinary_traffic()
        .where(F.col("local_date") < test_from)
    )


def fit_daily_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Fit smooth weekday and weekend speed curves for each segment with enough observations."""
    return fit_curves(Tables(spark, folder).inputs().ordinary_traffic())
