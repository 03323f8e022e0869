"""Offline evaluation reports for the stored model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from reelrank.operators import evaluation, factors, lists
from reelrank.operators.factors import USER_LIST_LENGTH, FactorModel
from reelrank.operators.feeds import SHELF_LENGTH
from reelrank.operators.joins import semi_join
from reelrank.operators.live import LiveSettings
from reelrank.operators.ratings import RATING_KEY, filter_scored
from reelrank.plans.scoring import stored_model
from reelrank.sources.scratch import materialize
from reelrank.sources.site import DataDir, Site


def model_rmse(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compare the model's RMSE on incoming ratings with movie-mean and global-mean baselines."""
    site = Site(spark, data_dir)
    return evaluation.prediction_errors(
        stored_model(site), site.table("ratings"), site.table("rating_events")
    )


def recs_hit_rate(
    spark: SparkSession, data_dir: DataDir, k: int = USER_LIST_LENGTH
) -> DataFrame:
    """Compare hit rate, precision and recall at ``k`` for the factor model and a popularity baseline.

    A user's targets are the movies they had not rated before and then scored above 3. Both
    recommenders list unseen movies only.
    """
    site = Site(spark, data_dir)
    model = stored_model(site)
    ratings = site.table("ratings")
    positive_events = filter_scored(site.table("rating_events")).filter(
        col("score") > LiveSettings().like_above
    )
    positive_pairs = semi_join(positive_events.select(*RATING_KEY), model.users, "uid")
    seen = materialize(
        semi_join(ratings.select(*RATING_KEY), positive_pairs, "uid").distinct()
    )
    targets = materialize(positive_pairs.distinct().join(seen, RATING_KEY, "left_anti"))

    eval_model = FactorModel(semi_join(model.users, targets, "uid"), model.movies)
    recommendations = {
        "factors": lists.explode_lists(factors.user_lists(eval_model, k, seen)),
        "most_rated": evaluation.most_rated_hits(ratings, seen, targets, k),
    }
    model_metrics, baseline_metrics = (
        evaluation.hit_rates(targets, df, k).select(lit(name).alias("recommender"), "*")
        for name, df in recommendations.items()
    )
    return model_metrics.union(baseline_metrics)


def recs_catalog_exposure(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count each movie's appearances in user and similar-movie lists, and flag those never shown."""
    site = Site(spark, data_dir)
    count_sources = {
        "n_ratings": site.table("ratings"),
        "n_user_lists": lists.explode_lists(factors.user_lists(stored_model(site))),
        "n_similar_lists": lists.explode_lists(
            lists.truncate_lists(site.neighbor_lists(), SHELF_LENGTH)
        ),
    }
    report = site.table("movies").select("mid")
    for name, df in count_sources.items():
        report = report.join(
            df.groupBy("mid").agg(count("*").alias(name)), "mid", "left"
        )
    never_shown = col("n_user_lists") + col("n_similar_lists") == 0
    return report.fillna(0, list(count_sources)).withColumn("never_shown", never_shown)
