"""Cluster actors by film count, average price, average rating and career length."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import get, lit, log

from reelmart.functions.times import year_span
from reelmart.plans.actor_marts import actor_figures
from reelmart.plans.staging import FilmCatalog
from reelmart.sources.scratch import materialize

FEATURES = ["log_films", "avg_film_price", "avg_user_rating", "career_span_years"]


def actor_segments(
    spark: SparkSession, data_dir: str, num_segments: int = 6, seed: int = 1
) -> DataFrame:
    """Assign a k-means segment to every actor with at least one priced film and one rated film.

    The four features are standardized first. Segments are numbered in ascending order of centroid film count.
    """
    actor_stats = materialize(
        actor_figures(FilmCatalog.at(spark, data_dir))
        .filter("avg_film_price IS NOT NULL AND avg_user_rating IS NOT NULL")
        .select(
            "actor_id",
            "total_films",
            "avg_film_price",
            "avg_user_rating",
            year_span("first_film_date", "latest_film_date").alias("career_span_years"),
        )
    )
    num_segments = actor_stats.drop("actor_id").distinct().limit(num_segments).count()
    if num_segments < 2:
        return actor_stats.withColumn("segment", lit(0))
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="figures").transform(
        actor_stats.withColumn("log_films", log("total_films"))
    )
    scaled = (
        StandardScaler(inputCol="figures", outputCol="features", withMean=True)
        .fit(assembled)
        .transform(assembled)
    )
    model = KMeans(k=num_segments, seed=seed, maxIter=50, tol=0.02).fit(scaled)
    sort_keys = [
        (centroid[0], cluster_id)
        for cluster_id, centroid in enumerate(model.clusterCenters())
    ]
    segment_by_cluster = [sorted(sort_keys).index(key) for key in sort_keys]
    return model.transform(scaled).select(
        *actor_stats.columns,
        get(lit(segment_by_cluster), "prediction").alias("segment"),
    )
