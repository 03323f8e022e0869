"""Tests on small inputs with hand-calculated expected results."""

from __future__ import annotations

from reelrank import schemas
from reelrank.operators import catalog, charts, content, lists, ratings
from reelrank.plans import evaluation, feeds
from tests.comparison import assert_same_rows
from tests.made_up import write_site


def test_tags_are_distinct_sorted_and_case_sensitive(spark):
    tags_df = spark.createDataFrame(
        [(1, "noir"), (1, "noir"), (1, "Noir")], "mid bigint, tag string"
    )
    docs_df = catalog.movies_with_tags(spark.range(1, 3).toDF("mid"), tags_df)
    assert_same_rows(docs_df, [(1, "Noir|noir", 2), (2, None, 0)])


def test_appended_tags_are_not_deduplicated(spark):
    docs_df = spark.createDataFrame(
        [(1, "a"), (2, None), (3, None)], "mid bigint, tags string"
    )
    tags_df = spark.createDataFrame(
        [(1, 1, "a"), (2, 2, "b")], "request_id bigint, mid bigint, tag string"
    )
    assert_same_rows(
        catalog.append_document_tags(docs_df, tags_df),
        [(1, "a|a", 1), (2, "b", 1), (3, None, 0)],
    )


def test_genres_match_by_substring(spark):
    movies_df = spark.createDataFrame(
        enumerate(["Musical", "Science Fiction", "Sci-Fi"]), "mid long, genres string"
    )
    assert_same_rows(
        charts.genre_membership(movies_df, ["Music", "Science"]),
        [("Music", 0), ("Science", 1)],
    )


def test_five_star_ratings_fall_in_last_histogram_bin(spark):
    ratings_df = spark.createDataFrame(
        [(1, 1, score, 0) for score in (0.5, 3.0, 3.0, 5.0)], schemas.RATINGS
    )
    bins = ratings.compute_histogram(ratings_df).orderBy("slot").collect()
    assert [row.n_ratings for row in bins] == [1, 0, 0, 0, 0, 2, 0, 0, 0, 1]


def test_hot_movies_applies_limit_before_deduplicating_across_months(spark):
    counts = [(1, 201602, 1), (1, 201601, 9), (2, 201601, 5)]
    hot_df = charts.hot_movies(
        spark.createDataFrame(counts, "mid bigint, yearmonth int, n_ratings bigint"), 2
    )
    assert_same_rows(hot_df, [(1, 201602, 1, 1)])


def test_rmse_excludes_unknown_movies(spark, tmp_path):
    events = [(mid, 7, mid, score, 0) for mid, score in enumerate([4.0, 2.0, 5.0])]
    model = {"user_factors": [(7, [1.0])], "movie_factors": [(0, [3.5]), (1, [3.0])]}
    site = write_site(
        tmp_path,
        rating_events=events,
        ratings=[(8, mid, 1.0, 0) for mid in range(3)],
        **model,
    )
    assert 0.790569 in [
        round(row.rmse or 0, 6) for row in evaluation.model_rmse(spark, site).collect()
    ]


def test_genre_tfidf_weights_and_cosine_similarities(spark):
    genres = ["Action", "Action|Comedy", "Action|Comedy", "Drama", "Horror"]
    weights_df = content.tfidf(
        spark.createDataFrame(enumerate(genres, 1), "mid bigint, genres string")
    )
    movie_weights_df = weights_df.filter("mid = 2").select("term", "weight")
    assert_same_rows(
        movie_weights_df, [("action", 0.405465), ("comedy", 0.693147)], tolerance=1e-6
    )
    assert_same_rows(
        lists.explode_lists(content.content_lists(weights_df)),
        [(2, 3, 1.0, 1), (3, 2, 1.0, 1)],
    )
    recs_df = lists.explode_lists(
        content.content_lists(weights_df, threshold=0.5, k=1)
    ).filter("src_mid = 1")
    assert_same_rows(recs_df, [(1, 2, 0.504920, 1)], tolerance=1e-6)


def test_cold_start_uses_genre_chart_matching_first_word_of_preference(spark, tmp_path):
    site = write_site(
        tmp_path,
        movies=[(1, *[None] * 6, "Science Fiction")],
        ratings=[(9, 1, 4.0, 0)],
        chart_genres=[("Science",)],
        user_profiles=[
            ("ann", 1, False, 0, ["Science fiction"]),
            ("bo", 2, True, 0, []),
        ],
    )
    assert_same_rows(
        feeds.cold_start_recs(spark, site), [("ann", 1, "Science", 4.0, 1)]
    )
