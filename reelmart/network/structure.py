"""Graph analysis of the co-star network. Credits that reference a missing film or actor create no edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit

from reelmart.operators.centrality import influence
from reelmart.operators.communities import detect_communities
from reelmart.operators.graph import MembershipGraph, connected_components, distances
from reelmart.operators.joins import join_lookup
from reelmart.plans.staging import FilmCatalog
from reelmart.sources.scratch import materialize, self_cleaning


@self_cleaning
def costar_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each actor's connected component in the co-star graph, identified by its lowest actor id."""
    catalog = FilmCatalog.at(spark, data_dir)
    return _assign_actor_groups(
        catalog, connected_components(_memberships(catalog)), "component"
    )


@self_cleaning
def actor_communities(
    spark: SparkSession,
    data_dir: str,
    max_passes: int = 30,
    settled_share: float = 0.99,
) -> DataFrame:
    """Return each actor's community of frequent collaborators, identified by its lowest actor id.

    Label propagation converges once `settled_share` of the actors keep their label for an iteration. If that
    does not happen within `max_passes`, a warning is logged and `converged` is false on every row.
    """
    catalog = FilmCatalog.at(spark, data_dir)
    with MembershipGraph(_memberships(catalog)) as graph:
        labels, converged = detect_communities(graph, max_passes, settled_share)
    return _assign_actor_groups(catalog, labels, "community").withColumn(
        "converged", lit(converged)
    )


@self_cleaning
def actor_separation(
    spark: SparkSession, data_dir: str, origin: int | None = None
) -> DataFrame:
    """Return each actor's degrees of separation from `origin`, by default the actor with the most credits."""
    catalog = FilmCatalog.at(spark, data_dir)
    memberships = _memberships(catalog)
    actors = catalog.actors.selectExpr("actor_id AS member")
    origin_id = lit(
        _find_most_active_actor(actors, memberships) if origin is None else origin
    ).cast("long")
    actor_distances = distances(memberships, actors.filter(col("member") == origin_id))
    return actors.join(actor_distances, "member", "left").select(
        col("member").alias("actor_id"),
        origin_id.alias("origin_id"),
        col("distance").alias("degrees"),
    )


@self_cleaning
def actor_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each actor's PageRank in the co-star graph, normalised to a mean of 1."""
    with MembershipGraph(_memberships(FilmCatalog.at(spark, data_dir))) as graph:
        return influence(graph).toDF("actor_id", "total_films", "influence")


def _memberships(catalog: FilmCatalog) -> DataFrame:
    return materialize(
        catalog.known_credits().selectExpr("actor_id AS member", "film_id AS team")
    )


def _find_most_active_actor(actors: DataFrame, memberships: DataFrame) -> int | None:
    counts = actors.union(memberships.select("member")).groupBy("member").count()
    top_actor = counts.orderBy(desc("count"), "member").first()
    return top_actor.member if top_actor else None


def _assign_actor_groups(
    catalog: FilmCatalog, labels: DataFrame, prefix: str
) -> DataFrame:
    """Return every actor with the id and size of their group. Unlabelled actors form singleton groups."""
    actors = catalog.actors.join(
        labels.withColumnRenamed("member", "actor_id"), "actor_id", "left"
    )
    labelled = materialize(
        actors.selectExpr("actor_id", "coalesce(label, actor_id) AS label")
    )
    groups = labelled.groupBy("label").agg(
        F.min("actor_id").alias(f"{prefix}_id"), count("*").alias(f"{prefix}_size")
    )
    return join_lookup(labelled, groups, ["label"]).drop("label")
