"""Predict user ratings, so that unrated films need not be treated as low-rated."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr, lit

from reelmart.learning.traits import extract_film_features, is_held_out
from reelmart.operators.joins import KeySalter, join_lookup, hint_hash_join
from reelmart.plans.staging import FilmCatalog
from reelmart.session import partitions_for_row_count
from reelmart.sources.scratch import materialize, self_cleaning
from reelmart.sources.tables import USER_RATING

FEATURE_KINDS = ["actor", "genre", "title_word", "certificate", "decade", "price_band"]
# Smooth each feature's target encoding as if it had this many extra films with the global mean rating.
PRIOR_FILMS = 4
RIDGE_PENALTY = 1e-3


@self_cleaning
def predict_user_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a user rating for every film, training on the rated films outside the holdout set.

    Each feature is target-encoded as its training films' mean deviation from the global mean. A film's
    encodings are averaged by feature kind, and a ridge regression learns the weight of each kind.
    """
    catalog = FilmCatalog.at(spark, data_dir)
    films = catalog.films.select(
        "film_id", is_held_out().alias("held_out"), "user_rating"
    ).withColumn("label", expr("if(held_out, NULL, user_rating)"))
    min_rating, max_rating = USER_RATING.bounds
    global_mean, has_variance = films.agg(
        avg("label"), F.min("label") < F.max("label")
    ).first()
    if has_variance:
        encodings = _target_encode_by_kind(
            extract_film_features(catalog, FEATURE_KINDS), films, float(global_mean)
        )
        encoded_films = materialize(
            films.join(encodings, "film_id", "left").fillna(0.0, FEATURE_KINDS)
        )
        assembled = VectorAssembler(
            inputCols=FEATURE_KINDS, outputCol="features"
        ).transform(encoded_films)
        regression = LinearRegression(
            solver="normal", regParam=RIDGE_PENALTY, standardization=False
        )
        predictions = regression.fit(assembled.filter("label IS NOT NULL")).transform(
            assembled
        )
    else:
        predictions = films.withColumn(
            "prediction",
            lit(
                (min_rating + max_rating) / 2
                if global_mean is None
                else float(global_mean)
            ),
        )
    return predictions.selectExpr(
        "film_id",
        "held_out",
        "user_rating",
        f"round(least(greatest(prediction, {min_rating}), {max_rating}), 4) AS predicted_rating",
    )


def _target_encode_by_kind(
    features: DataFrame, films: DataFrame, global_mean: float
) -> DataFrame:
    """Return each film's mean target encoding, with one column per feature kind.

    Leave-one-out encoding excludes a training film's own rating, so that it is encoded like an unseen film.
    Features are the streamed side of both joins, and are averaged only after repartitioning bounds the films per task.
    """
    labelled = join_lookup(
        features, hint_hash_join(films.select("film_id", "label")), ["film_id"]
    )
    label_stats = labelled.groupBy("trait").agg(
        F.sum("label").alias("total"), count("label").alias("rated")
    )
    encodings = join_lookup(
        labelled,
        hint_hash_join(materialize(label_stats.filter("rated > 0"))),
        ["trait"],
        "left",
    ).selectExpr(
        "film_id",
        "kind",
        "trait",
        "rated - nvl2(label, 1, 0) AS others",
        f"nvl((double(total - nvl(label, 0)) - others * {global_mean}D) / (others + {PRIOR_FILMS}), 0) AS effect",
    )
    salter = KeySalter(features, "film_id")
    salted = salter.dealt(encodings).repartition(
        partitions_for_row_count(features.sparkSession, features.count()), *salter.key
    )
    return salted.groupBy("film_id").agg(
        *[
            expr(f"avg(effect) FILTER (WHERE kind = {kind_index})").alias(kind)
            for kind_index, kind in enumerate(FEATURE_KINDS)
        ]
    )
