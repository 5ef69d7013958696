"""K-means clustering of municipalities by industry mix."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.workspace import materialize

# K-means samples initial centroids per partition, so fixed partitioning makes it reproducible.
_PARTITIONS = 4


def industry_profiles(baseline: DataFrame, min_links: int) -> DataFrame:
    """Return `links` and section shares (`profile`) for municipalities with at least `min_links`."""
    counts = materialize(
        baseline.dropna(subset=["id_municipio", "secao"])
        .groupBy("id_municipio", "secao")
        .agg(F.sum("estoque").alias("links")),
        "section-links",
    )
    sections = counts.agg(F.array_sort(F.collect_set("secao"))).scalar()
    profile = F.transform(
        "sections",
        lambda section: F.coalesce(F.col("mix")[section], F.lit(0)) / F.col("links"),
    )
    return (
        counts.groupBy("id_municipio")
        .agg(
            F.sum("links").alias("links"),
            F.map_from_entries(F.collect_list(F.struct("secao", "links"))).alias("mix"),
        )
        .filter(F.col("links") >= min_links)
        .withColumn("sections", sections)
        .select("id_municipio", "links", profile.alias("profile"))
    )


def _fit_best_k_means(
    features: DataFrame, n_clusters: int, seed: int, n_init: int
) -> KMeansModel:
    def fit(init_idx: int) -> KMeansModel:
        return KMeans(
            k=n_clusters, seed=seed * n_init + init_idx, maxIter=100, tol=1e-6
        ).fit(features)

    with ThreadPoolExecutor(n_init) as pool:
        models = pool.map(
            inheritable_thread_target(features.sparkSession)(fit), range(n_init)
        )
        return min(models, key=lambda model: model.summary.trainingCost)


def _with_centroid_distance(assignments: DataFrame) -> DataFrame:
    """Label clusters by lowest municipality code and add the squared distance to the centroid."""
    cluster_window = Window.partitionBy("prediction", "section")
    return (
        assignments.select("*", F.posexplode("profile").alias("section", "share"))
        .withColumns(
            {
                "cluster": F.min("id_municipio").over(cluster_window),
                "gap": F.col("share") - F.avg("share").over(cluster_window),
            }
        )
        .groupBy("id_municipio", "links", "cluster")
        .agg(F.sum(F.col("gap") * F.col("gap")).alias("distance"))
    )


def _fill_empty_clusters(assignments: DataFrame, n_empty: int) -> DataFrame:
    """Fill empty clusters with the profiles farthest from their centroids.

    Stops early once no cluster contains more than one distinct profile.
    """
    for i in range(1, n_empty + 1):
        profile_counts = assignments.groupBy("prediction").agg(
            F.count_distinct("profile").alias("profiles")
        )
        outlier = (
            assignments.join(profile_counts.filter(F.col("profiles") > 1), "prediction")
            .join(_with_centroid_distance(assignments), "id_municipio")
            .orderBy(F.desc("distance"), "id_municipio")
            .first()
        )
        if outlier is None:
            break
        new_label = F.when(F.col("profile") == F.lit(outlier["profile"]), -i)
        assignments = assignments.withColumn(
            "prediction", new_label.otherwise(F.col("prediction"))
        )
    return assignments


def cluster_municipalities(
    baseline: DataFrame,
    n_clusters: int = 6,
    min_links: int = 20,
    seed: int = 0,
    n_init: int = 4,
) -> DataFrame:
    """Cluster municipalities, equally weighted, using the best of `n_init` k-means runs.

    `baseline` holds `estoque` by `id_municipio` and `secao`. Each `cluster` is labeled with its
    lowest municipality code, and `distance` is the squared distance to the cluster centroid.
    """
    profiles = materialize(industry_profiles(baseline, min_links), "profiles")
    if profiles.isEmpty():
        return _with_centroid_distance(profiles.withColumn("prediction", F.lit(0)))
    features = (
        profiles.repartition(_PARTITIONS, "id_municipio")
        .sortWithinPartitions("id_municipio")
        .withColumn("features", array_to_vector("profile"))
    )
    model = _fit_best_k_means(features, n_clusters, seed, n_init)
    n_empty = n_clusters - sum(size > 0 for size in model.summary.clusterSizes)
    return _with_centroid_distance(
        _fill_empty_clusters(model.transform(features).drop("features"), n_empty)
    )
