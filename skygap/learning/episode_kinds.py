"""Unsupervised clustering of encounter episodes by duration and separation."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, coalesce, count, lit, stddev_pop, struct

from skygap.analysis.episodes import EPISODE_KEY
from skygap.functions.numbers import finite
from skygap.storage.folders import checkpoint

FEATURES = ("ln(1 + duration)", "min_distance", "double(min_alt_diff)")


def cluster(episodes: DataFrame, num_clusters: int = 4, seed: int = 1) -> DataFrame:
    """Cluster episodes with k-means on their standardised ``FEATURES``, assigning each a ``cluster_no``."""
    episodes_with_duration = episodes.selectExpr(
        *EPISODE_KEY,
        "end_time - start_time AS duration",
        "min_distance",
        "min_alt_diff",
    )
    episode_features = checkpoint(episodes_with_duration)
    feature_cols = [finite(feature) for feature in FEATURES]
    stats_exprs = [struct(avg(col), stddev_pop(col)) for col in feature_cols]
    row_count, *feature_stats = episode_features.agg(count("*"), *stats_exprs).first()
    if not row_count:
        return episode_features.withColumn("cluster_no", lit(0))

    scaled_cols = {
        f"_scaled{index}": (
            coalesce((col - mean) / stddev, lit(0.0)) if stddev else lit(0.0)
        )
        for index, (col, (mean, stddev)) in enumerate(zip(feature_cols, feature_stats))
    }
    vectors = VectorAssembler(
        inputCols=list(scaled_cols), outputCol="features"
    ).transform(episode_features.withColumns(scaled_cols))
    model = KMeans(
        k=num_clusters, seed=seed, maxIter=60, tol=0.005, predictionCol="cluster_no"
    ).fit(vectors)
    return model.transform(vectors).select(*episode_features.columns, "cluster_no")
