"""Prediction error and ranking metrics, evaluated on a temporal holdout of ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, desc, lit, sqrt, try_divide

from reelrank.operators import charts
from reelrank.operators.factors import FactorModel, predict
from reelrank.operators.joins import attach
from reelrank.operators.ranking import add_global_row_number
from reelrank.operators.ratings import RATING_KEY, filter_scored


def prediction_errors(
    model: FactorModel, ratings: DataFrame, events: DataFrame
) -> DataFrame:
    """Return ``(predictor, n_scored, n_skipped, rmse)`` for the model and two baselines.

    The ``movie_mean`` and ``global_mean`` baselines predict averages of the stored ratings. Only
    events that all three predictors can score are evaluated.
    """
    movie_stats = charts.tally(ratings)
    global_mean = movie_stats.select(
        try_divide(F.sum("score_sum"), F.sum("n_scored"))
    ).scalar()
    events = filter_scored(events).select(*RATING_KEY, "score")
    predictions = attach(
        predict(model, events), charts.average_scores(movie_stats), "mid"
    )
    predictors = {
        "factors": "predicted",
        "movie_mean": "avg_score",
        "global_mean": "overall",
    }
    errors = predictions.withColumn("overall", global_mean).agg(
        count("*").alias("n_scored"),
        *(
            sqrt(avg((col(prediction_column) - col("score")) ** 2)).alias(name)
            for name, prediction_column in predictors.items()
        ),
    )
    n_skipped = events.select(count("*")).scalar() - col("n_scored")
    unpivoted = errors.unpivot("n_scored", list(predictors), "predictor", "rmse")
    return unpivoted.select(
        "predictor", "n_scored", n_skipped.alias("n_skipped"), "rmse"
    )


def most_rated_hits(
    ratings: DataFrame, seen: DataFrame, targets: DataFrame, k: int
) -> DataFrame:
    """Return the unseen ``(uid, mid)`` targets among each user's ``k`` most rated unseen movies.

    Uses a rank cutoff per user instead of building the lists. The cutoff in the global popularity
    ranking is ``k`` plus the number of seen movies skipped to reach ``k`` unseen ones.
    """
    counts = charts.rating_counts(charts.tally(ratings))
    movie_ranks = add_global_row_number(
        counts, [desc("n_ratings"), "mid"], "place"
    ).select("mid", "place")
    numbered_seen = add_global_row_number(
        attach(seen, movie_ranks, "mid").drop("mid"), ["uid", "place"], "row_no"
    )
    user_offsets = numbered_seen.groupBy("uid").agg(F.min("row_no").alias("first_row"))
    n_unseen_before = col("place") - 1 - (col("row_no") - col("first_row"))
    skip_counts = (
        attach(numbered_seen, user_offsets, "uid")
        .filter(n_unseen_before < k)
        .groupBy("uid")
        .count()
    )
    ranked_targets = attach(
        attach(targets, movie_ranks, "mid"), skip_counts, "uid", "left"
    )
    return ranked_targets.filter(col("place") <= k + coalesce("count", lit(0))).select(
        *RATING_KEY
    )


def hit_rates(targets: DataFrame, recommended: DataFrame, k: int) -> DataFrame:
    """Return one row of precision, recall and hit rate at ``k`` for distinct ``(uid, mid)`` targets."""
    flagged = targets.join(
        recommended.select(*RATING_KEY, lit(True).alias("is_hit")), RATING_KEY, "left"
    )
    per_user = flagged.groupBy("uid").agg(
        count("*").alias("wanted"), count("is_hit").alias("hits")
    )
    hits = col("hits")
    return per_user.agg(
        count("*").alias("n_users"),
        coalesce(F.sum(hits), lit(0)).alias("n_hits"),
        (avg(hits) / k).alias("mean_precision"),
        avg(hits / col("wanted")).alias("mean_recall"),
        avg((hits > 0).cast("int")).alias("hit_rate"),
    )
