"""Cluster locations by their hourly activity profiles."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchbook.sources.checkpoints import MeasuredFrame, checkpoint


def activity_profiles(
    facts: DataFrame, keys: MeasuredFrame, min_rows: int
) -> DataFrame:
    """Return the hour-of-day distribution (``profile``) and peak hour of each key with at least ``min_rows`` facts."""
    hourly_counts_sql = ", ".join(
        f"sum(IF(hour_of_day = {hour}, count, 0))" for hour in range(24)
    )
    return (
        facts.groupBy("pk", F.expr("hour(event_time) AS hour_of_day"))
        .count()
        .groupBy("pk")
        .agg(
            F.expr("sum(count) AS n_rows"),
            F.expr(f"array({hourly_counts_sql}) AS counts"),
        )
        .where(f"n_rows >= {min_rows}")
        .join(keys.for_join(), "pk", "left_semi")
        .selectExpr(
            "pk",
            "n_rows",
            "int(array_position(counts, array_max(counts)) - 1) AS peak_hour",
            "transform(counts, count -> count / n_rows) AS profile",
        )
    )


def cluster_profiles(profiles: DataFrame, n_clusters: int, seed: int) -> DataFrame:
    """Cluster the profiles with k-means, replacing ``profile`` with ``cluster_id``."""
    checkpointed = checkpoint(profiles)
    if not checkpointed.figures["n_rows"]:
        return checkpointed.rows.drop("profile").withColumn("cluster_id", F.lit(0))
    vectors = checkpointed.rows.withColumn("profile", array_to_vector("profile"))
    # Unlike the block solver, the row solver handles fewer distinct profiles than clusters.
    k_means = KMeans(
        k=n_clusters,
        seed=seed,
        featuresCol="profile",
        predictionCol="cluster_id",
        tol=1e-3,
        solver="row",
    )
    return k_means.fit(vectors).transform(vectors).drop("profile")
