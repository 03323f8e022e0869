"""Rating predictions, user recommendations and movie similarity from a latent factor model."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from reelrank.functions.products import MatchRule
from reelrank.functions.scores import dot
from reelrank.operators.joins import attach
from reelrank.operators.matching import self_match_vectors, match_vectors

USER_LIST_LENGTH = 20

# Cosine similarity above which two movies are considered similar.
SIMILARITY_THRESHOLD = 0.6


@dataclass(frozen=True)
class FactorModel:
    """``(uid, features)`` and ``(mid, features)`` tables whose dot products predict scores."""

    users: DataFrame
    movies: DataFrame


def to_vector_table(df: DataFrame, id_column: str) -> DataFrame:
    """Convert a vector table to the ``(id, features)`` schema used for vector matching."""
    return df.select(col(id_column).cast("bigint").alias("id"), "features")


def predict(model: FactorModel, pairs: DataFrame) -> DataFrame:
    """Add the unclipped ``predicted`` score to each row. Rows with an unknown id are dropped."""
    users = model.users.select("uid", col("features").alias("user_vector"))
    movies = model.movies.select("mid", col("features").alias("movie_vector"))
    joined = attach(attach(pairs, users, "uid"), movies, "mid")
    return joined.select(
        *pairs.columns, dot("user_vector", "movie_vector").alias("predicted")
    )


def user_lists(
    model: FactorModel, k: int = USER_LIST_LENGTH, seen: DataFrame | None = None
) -> DataFrame:
    """Build packed lists by ``uid`` of the top ``k`` positive predictions over all movies.

    The ``(uid, mid)`` pairs in ``seen`` are excluded before the top ``k`` are selected.
    """
    excluded = (
        None
        if seen is None
        else seen.select("uid", "mid").distinct().toDF("id", "item_id")
    )
    users = to_vector_table(model.users, "uid")
    movies = to_vector_table(model.movies, "mid")
    return match_vectors(users, movies, MatchRule(0.0, k), excluded).withColumnRenamed(
        "id", "uid"
    )


def movie_lists(
    movie_vectors: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    k: int | None = None,
) -> DataFrame:
    """Build packed lists by ``src_mid`` of other movies with cosine similarity above ``threshold``."""
    return self_match_vectors(
        to_vector_table(movie_vectors, "mid"), threshold, k
    ).withColumnRenamed("id", "src_mid")
