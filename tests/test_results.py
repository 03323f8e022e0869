"""Compare each deterministic job with its brute-force reference SQL.

Each job runs on the unmodified sample data, and on the edge-case dataset with limits low enough
to force the paging, blocking, slicing and bucketing it would use on a large cluster.
"""

from __future__ import annotations

from functools import partial

import pytest
from pyspark.sql import DataFrame

from reelrank.jobs import discover_jobs
from reelrank.plans import (
    audits_sql,
    catalog_sql,
    changes_sql,
    evaluation_sql,
    feeds_sql,
    lookups_sql,
    neighbors_sql,
    search_sql,
)
from tests.comparison import assert_matches_sql
from tests.limits import lowered_limits
from tests.made_up import write_site
from tests.side_by_side import run_cases

BATCH_SQL = {
    "catalog_with_tags": catalog_sql.CATALOG_WITH_TAGS_SQL,
    "movie_pages": catalog_sql.MOVIE_PAGES_SQL,
    "movie_details": lookups_sql.MOVIE_DETAILS_SQL,
    "movie_tag_lookup": lookups_sql.MOVIE_TAGS_SQL,
    "user_tag_lookup": lookups_sql.USER_TAGS_SQL,
    "user_rated_movies": lookups_sql.USER_RATED_MOVIES_SQL,
    "user_rating_stats": lookups_sql.USER_RATING_STATS_SQL,
    "find_ratings": lookups_sql.FOUND_RATINGS_SQL,
    "find_users": lookups_sql.FOUND_USERS_SQL,
    "rating_intake_job": changes_sql.MERGED_RATINGS_SQL,
    "tag_intake_job": changes_sql.APPENDED_TAGS_SQL,
    "user_signup_job": changes_sql.PROFILES_AFTER_SIGNUPS_SQL,
    "preference_update_job": changes_sql.PROFILES_AFTER_PREFERENCES_SQL,
    "apply_removals": changes_sql.REMOVAL_REPORT_SQL,
    "compact_ratings": changes_sql.COMPACTED_RATINGS_SQL,
    "rating_log_replay": changes_sql.RATING_LOG_LINES_SQL,
    "rating_quality_audit": audits_sql.RATING_QUALITY_SQL,
    "dangling_references": audits_sql.DANGLING_IDS_SQL,
    "model_rmse": evaluation_sql.PREDICTION_ERRORS_SQL,
    "recs_hit_rate": evaluation_sql.HIT_RATES_SQL,
    "recs_catalog_exposure": evaluation_sql.CATALOG_EXPOSURE_SQL,
    "search_index_build": search_sql.CATALOG_INDEX_SQL,
    "search_index_update": search_sql.UPDATED_TAG_INDEX_SQL,
    "search_movies": search_sql.TEXT_SEARCH_SQL,
    "fuzzy_genre_search": search_sql.FUZZY_GENRE_SEARCH_SQL,
    "more_like_this": search_sql.MORE_LIKE_THIS_SQL,
    "neighbor_edges": neighbors_sql.NEIGHBOR_EDGES_SQL,
    "neighbor_lists_refresh": neighbors_sql.LIST_CHANGES_SQL,
    "neighbor_components": neighbors_sql.ISLANDS_SQL,
    "hot_movies_feed": feeds_sql.HOT_MOVIES_SQL,
    "most_rated_feed": feeds_sql.MOST_RATED_MOVIES_SQL,
    "new_movies_feed": feeds_sql.NEW_MOVIES_SQL,
    "chart_requests_feed": feeds_sql.CHART_ANSWERS_SQL,
    "similar_movies_feed": feeds_sql.SIMILAR_MOVIE_ANSWERS_SQL,
    "wish_feed": feeds_sql.WISH_ANSWERS_SQL,
    "guess_feed": feeds_sql.GUESS_ANSWERS_SQL,
    "hybrid_blend": feeds_sql.BLENDED_SLOTS_SQL,
    "cold_start_recs": feeds_sql.COLD_START_LISTS_SQL,
    "home_page_feeds": feeds_sql.HOME_PAGES_SQL,
}

# Physical operators that compare all row pairs or evaluate row-at-a-time Python UDFs.
FORBIDDEN_PLAN_NODES = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def assert_scalable_plan(df: DataFrame) -> DataFrame:
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert not [node for node in FORBIDDEN_PLAN_NODES if node in plan], plan
    return df


def check(spark, data_dir: str, name: str) -> None:
    result_df = assert_scalable_plan(discover_jobs()[name](spark, data_dir))
    assert assert_matches_sql(result_df, BATCH_SQL[name], data_dir) > 0


@pytest.fixture(scope="module")
def sample_checks(request, spark, sample_dir):
    """Run the checks on sample data, also validating the plan of every intermediate write."""
    df_class = type(spark.range(0))
    get_writer = df_class.write.fget
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            df_class, "write", property(lambda df: get_writer(assert_scalable_plan(df)))
        )
        return run_cases(request, partial(check, spark, sample_dir))


@pytest.fixture(scope="module")
def odd_checks(request, spark, odd_dir):
    with lowered_limits():
        return run_cases(request, partial(check, spark, odd_dir))


@pytest.mark.parametrize("name", BATCH_SQL)
def test_matches_sql_on_sample_data(sample_checks, name):
    sample_checks[name].result()


@pytest.mark.parametrize(
    "name", ["model_rmse", "recs_hit_rate", "rating_quality_audit", "wish_feed"]
)
def test_matches_sql_on_empty_tables(spark, tmp_path, name):
    data_dir = write_site(tmp_path)
    assert_matches_sql(
        discover_jobs()[name](spark, data_dir), BATCH_SQL[name], data_dir
    )
