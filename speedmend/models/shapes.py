"""Find typical profile shapes with k-means and PCA, and measure how far each profile deviates from them."""

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speedmend.keys import SEGMENT
from speedmend.models.vectors import (
    normalize_by_mean,
    daily_vectors,
    distance,
    weekly_vectors,
)
from speedmend.workspace import materialize

NORM_EPSILON = 1e-6


def cluster_shapes(
    profiles: DataFrame, num_clusters: int = 6, seed: int = 1
) -> DataFrame:
    """Run k-means on daily shapes and return each segment's cluster, cluster size and distance to the centroid."""
    shapes = materialize(normalize_by_mean(daily_vectors(profiles))).withColumn(
        "features", array_to_vector("vector")
    )
    if shapes.isEmpty():
        assigned = shapes.withColumn("cluster_id", F.lit(0))
    else:
        # The block solver fails when all shapes are equal.
        kmeans = KMeans(
            k=num_clusters,
            seed=seed,
            maxIter=50,
            tol=0.002,
            solver="row",
            predictionCol="cluster_id",
        )
        assigned = kmeans.fit(shapes).transform(shapes)
    cluster_stats = assigned.groupBy("cluster_id").agg(
        F.count("*").alias("cluster_size"),
        vector_to_array(Summarizer.mean(F.col("features"))).alias("mean"),
    )
    return assigned.join(F.broadcast(cluster_stats), "cluster_id").select(
        *SEGMENT,
        "cluster_id",
        "cluster_size",
        distance("vector", "mean").alias("distance")
    )


def pca_reconstruction_error(profiles: DataFrame, num_components: int = 4) -> DataFrame:
    """Return each weekly shape's distance from the mean (`deviation`) and PCA reconstruction error (`score`).

    Reconstruction uses the leading principal components of all shapes. These explain common large deviations,
    such as a strong rush hour, but not spikes.
    """
    shapes = materialize(normalize_by_mean(weekly_vectors(profiles))).withColumn(
        "features", array_to_vector("vector")
    )
    count = shapes.count()
    if count < 2:
        return shapes.select(
            *SEGMENT, F.lit(0.0).alias("deviation"), F.lit(0.0).alias("score")
        )
    mean = shapes.select(Summarizer.mean(F.col("features"))).first()[0].toArray()
    components = PCA(k=num_components, inputCol="features").fit(shapes).pc.toArray()

    @F.pandas_udf("deviation double, score double")
    def compute_norms(vectors: pd.Series) -> pd.DataFrame:
        centred = np.stack(vectors) - mean
        residuals = {
            "deviation": centred,
            "score": centred - centred @ components @ components.T,
        }
        norms = pd.DataFrame(
            {
                name: np.linalg.norm(residual, axis=1)
                for name, residual in residuals.items()
            }
        )
        return norms.mask(norms < NORM_EPSILON, 0.0)

    return shapes.withColumn("lengths", compute_norms("vector")).select(
        *SEGMENT, "lengths.*"
    )
