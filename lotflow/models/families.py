"""Clustering of lots by the time they spend in each stage."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    log1p,
    map_from_entries,
    struct,
    transform,
)

from lotflow.operators.grids import route_array
from lotflow.operators.visits import visits
from lotflow.reports.routes import with_step_no
from lotflow.sources.scratch import materialise


def lot_profiles(events: DataFrame, route: DataFrame) -> DataFrame:
    """Return each lot's total visit minutes on the route and a `profile` array of log(1 + minutes) per step."""
    step_minutes = (
        with_step_no(visits(events), route)
        .filter(col("step_no").isNotNull())
        .groupBy("lot_id", "step_no")
        .agg(F.sum("visit_minutes").alias("minutes"))
    )
    lots = step_minutes.groupBy("lot_id").agg(
        F.sum("minutes").alias("route_minutes"),
        map_from_entries(collect_list(struct("step_no", "minutes"))).alias("by_step"),
    )
    profile = transform(
        "route", lambda step: log1p(coalesce(col("by_step")[step["step_no"]], lit(0)))
    )
    return lots.withColumn("route", route_array(route)).select(
        "lot_id", "route_minutes", profile.alias("profile")
    )


def cluster_lots(
    events: DataFrame, route: DataFrame, num_clusters: int = 5, num_runs: int = 2
) -> DataFrame:
    """Cluster lots by profile with k-means, using the lowest-cost model from `num_runs` initialisations."""
    profiles = materialise(lot_profiles(events, route), "profiles")
    if profiles.isEmpty():
        return profiles.select("lot_id", "route_minutes", lit(0).alias("cluster_no"))
    features = profiles.withColumn("features", array_to_vector(col("profile")))
    models = (
        KMeans(k=num_clusters, seed=seed, tol=1e-2, predictionCol="cluster_no").fit(
            features
        )
        for seed in range(num_runs)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features).select(
        "lot_id", "route_minutes", "cluster_no"
    )
