"""Co-star reports. Credits that reference a missing film or actor are excluded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
)

from reelmart.functions.numbers import mean_rating
from reelmart.operators.cycles import find_member_pairs
from reelmart.operators.joins import join_lookup
from reelmart.plans.staging import FilmCatalog
from reelmart.session import partitions_for_row_count
from reelmart.sources.scratch import materialize, self_cleaning

# 2^13 HyperLogLog registers give a standard error of about 1.2 percent, and nearly exact counts for small casts.
SKETCH_BITS = 13


@self_cleaning
def costar_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actor pairs that share at least two films, with the date range and mean rating of those films."""
    catalog = FilmCatalog.at(spark, data_dir)
    credits = catalog.known_credits("release_date", "user_rating")
    memberships = credits.selectExpr(
        "actor_id AS member", "struct(film_id, release_date, user_rating) AS team"
    )
    memberships = memberships.repartition(
        partitions_for_row_count(spark, catalog.credits.count()), "member", "team"
    )
    return (
        find_member_pairs(materialize(memberships.distinct()))
        .selectExpr("member_a AS actor_a", "member_b AS actor_b", "team.*")
        .groupBy("actor_a", "actor_b")
        .agg(
            count("*").alias("shared_films"),
            F.min("release_date").alias("first_film_date"),
            F.max("release_date").alias("latest_film_date"),
            mean_rating().alias("avg_user_rating"),
        )
        .filter("shared_films > 1")
    )


def approx_costar_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each actor's distinct co-star count by merging one HyperLogLog sketch per cast."""
    catalog = FilmCatalog.at(spark, data_dir)
    credits = catalog.credits_of_known_actors
    sketches = credits.groupBy("film_id").agg(
        hll_sketch_agg("actor_id", SKETCH_BITS).alias("cast_sketch")
    )
    known_film_sketches = sketches.join(catalog.films, "film_id", "left_semi")
    reach = (
        join_lookup(credits, known_film_sketches, ["film_id"])
        .groupBy("actor_id")
        .agg(
            count("*").alias("total_films"),
            hll_sketch_estimate(hll_union_agg("cast_sketch")).alias("met"),
        )
    )
    return catalog.actors.join(reach, "actor_id", "left").selectExpr(
        "actor_id",
        "coalesce(total_films, 0) AS total_films",
        "greatest(met - 1, 0) AS approx_costars",
    )
