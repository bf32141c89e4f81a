"""Predict a genre for films that have none."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    desc,
    expr,
    isnotnull,
    lit,
    mode,
    row_number,
)

from reelmart.learning.traits import extract_film_features, is_held_out
from reelmart.operators.grouping import union_by_name
from reelmart.operators.joins import join_lookup, broadcast_if_small
from reelmart.plans.staging import FilmCatalog
from reelmart.session import partitions_for_row_count
from reelmart.sources.scratch import materialize, self_cleaning

FEATURE_KINDS = ["actor", "title_word", "certificate"]
# Smooth each feature's genre shares by adding this pseudo-count to its total link count.
PRIOR_LINKS = 2
VOTE_SCALE = 1_000_000
MAX_BROADCAST_BALLOTS = 32_768
MAX_BROADCAST_VOTES = 4_000_000
VOTES_PER_TASK = 4_000_000


@self_cleaning
def predict_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a genre for every film, training on the genre links of films outside the holdout set.

    Each actor, title word and certificate votes for the genres it co-occurs with, weighted by the squared
    genre share, so that one genre-specific feature outweighs several generic ones. Films without votes fall
    back to the most frequent genre in the training set.
    """
    catalog = FilmCatalog.at(spark, data_dir)
    films = catalog.films.select("film_id", is_held_out().alias("held_out"))
    training = catalog.film_genres.join(
        films.filter("NOT held_out"), "film_id", "left_semi"
    )
    features = extract_film_features(catalog, FEATURE_KINDS)

    # There are few genres, so an unpartitioned window is safe here.
    genre_index = row_number().over(Window.orderBy("category_name")) - 1
    genres = materialize(
        training.select("category_name").distinct().withColumn("genre", genre_index)
    )
    genre_count = max(genres.count(), 1)
    genres = broadcast_if_small(genres)
    links = join_lookup(training, genres, ["category_name"]).select("film_id", "genre")
    feature_votes = materialize(
        _compute_feature_votes(features, links, genre_count), compression="zstd"
    )
    top_genres = join_lookup(
        _select_top_genres(features, feature_votes, genre_count), genres, ["genre"]
    )
    fallback_genre = training.agg(mode("category_name", deterministic=True)).scalar()
    films_with_genre = (
        catalog.genre_links.select("film_id").distinct().withColumn("linked", lit(True))
    )
    return (
        films.join(films_with_genre, "film_id", "left")
        .join(top_genres, "film_id", "left")
        .select(
            "film_id",
            "held_out",
            isnotnull("linked").alias("has_category"),
            coalesce("category_name", fallback_genre).alias("predicted_category"),
        )
    )


def _compute_feature_votes(
    features: DataFrame, links: DataFrame, genre_count: int
) -> DataFrame:
    """Compute each feature's `ballot` (array of votes * genre_count + genre) and `load` (links * distinct genres).

    Votes are integers so that their sum does not depend on summation order.
    """
    cooccurrences = (
        join_lookup(features, links, ["film_id"]).groupBy("trait", "genre").count()
    )
    packed_counts = cooccurrences.groupBy("trait").agg(
        expr(f"collect_list(count * {genre_count} + genre) AS tallies")
    )
    packed_counts = packed_counts.withColumn(
        "links",
        expr(f"aggregate(tallies, 0L, (n, tally) -> n + tally DIV {genre_count})"),
    )
    share = f"((tally DIV {genre_count}) / (links + {PRIOR_LINKS}))"
    packed_vote = f"ceil({share} * {share} * {VOTE_SCALE}) * {genre_count} + tally % {genre_count}"
    return packed_counts.selectExpr(
        "trait",
        f"transform(tallies, tally -> {packed_vote}) AS ballot",
        "links * size(tallies) AS load",
    )


def _select_top_genres(
    features: DataFrame, feature_votes: DataFrame, genre_count: int
) -> DataFrame:
    """Return each film's top-voted `genre`, breaking ties by lowest index. `feature_votes` must be materialized.

    A frequent feature votes for nearly every genre on many films, so the vote arrays with the highest `load` are
    broadcast. The rest are shuffled packed, and all are exploded only in the task that sums their film's votes.
    """
    broadcast_limit = min(MAX_BROADCAST_VOTES // genre_count, MAX_BROADCAST_BALLOTS)
    top_by_load = feature_votes.orderBy(desc("load"), "trait").limit(broadcast_limit)
    hot_votes = materialize(
        feature_votes.join(broadcast(top_by_load.select("trait")), "trait", "left_semi")
    )
    hot_keys = broadcast(hot_votes.select("trait"))
    cold_votes = join_lookup(
        features.join(hot_keys, "trait", "left_anti"), feature_votes, ["trait"]
    )
    film_votes = union_by_name(
        [
            features.join(hot_keys, "trait", "left_semi").select("film_id", "trait"),
            cold_votes.select("film_id", "ballot"),
        ]
    )
    (total_load,) = feature_votes.selectExpr("nvl(sum(load), 0)").first()
    return (
        film_votes.repartition(
            partitions_for_row_count(features.sparkSession, total_load, VOTES_PER_TASK),
            "film_id",
        )
        .join(
            broadcast(hot_votes.selectExpr("trait", "ballot AS common_ballot")),
            "trait",
            "left",
        )
        .selectExpr("film_id", "explode(nvl(ballot, common_ballot)) AS entry")
        .groupBy("film_id", expr(f"entry % {genre_count} AS genre"))
        .agg(expr(f"sum(entry DIV {genre_count}) AS votes"))
        .groupBy("film_id")
        .agg(
            expr(
                f"int(pmod(min(genre - votes * {genre_count}), {genre_count})) AS genre"
            )
        )
    )
