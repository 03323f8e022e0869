"""Tests for job side outputs, reruns, resumption and chaining."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from reelrank import cli
from reelrank.jobs import discover_jobs
from reelrank.operators import lists
from reelrank.operators.live import HISTORY_SCHEMA
from reelrank.plans import changes, search
from reelrank.plans.search_sql import UPDATED_TAG_INDEX_SQL
from reelrank.plans.shared_sql import genre_charts_sql, registered_user_calls_sql
from reelrank.sources.site import Site
from reelrank.sources.store import Store
from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    to_sorted_rows,
    run_sql,
)
from tests.made_up import RATING_MARKER


@pytest.fixture
def delivery_dir(odd_dir, tmp_path) -> str:
    """Write the edge-case dataset's synthetic import lines to three text files and return their directory."""
    lines = sorted(to_sorted_rows(run_sql("FROM import_lines", odd_dir)))
    for kind in ("movies", "ratings", "tags"):
        text = "".join(f"{line}\n" for _, file_kind, line in lines if file_kind == kind)
        (tmp_path / f"{kind}.csv").write_bytes(text.encode())
    return str(tmp_path)


def test_rating_intake_records_each_request_exactly_once(spark, odd_dir, out_dir):
    first_run_df, rerun_df = (
        changes.rating_intake_job(spark, odd_dir, out_dir) for _ in range(2)
    )
    assert_same_rows(rerun_df, first_run_df)

    store = Store(spark, out_dir)
    accepted_sql = f"(FROM {registered_user_calls_sql('rate')} WHERE mid IS NOT NULL AND isfinite(score))"
    log_sql = f"SELECT '{RATING_MARKER}' || concat_ws('|', uid, mid, score, ts) AS log_line FROM {accepted_sql}"
    assert assert_matches_sql(
        store.read("rating_log", "log_line string", "text"), log_sql, odd_dir
    )

    recent_df = store.read("recent_ratings", HISTORY_SCHEMA).select(
        "uid", "recent.event_id"
    )
    recent_sql = f"SELECT uid, list_reverse_sort(list(request_id))[:40] AS event_id FROM {accepted_sql} GROUP BY uid"
    assert assert_matches_sql(recent_df, recent_sql, odd_dir)

    requests_sql = "SELECT request_id FROM api_requests WHERE endpoint = 'rate'"
    rejected_sql = f"{requests_sql} EXCEPT SELECT request_id FROM {accepted_sql}"
    assert assert_matches_sql(
        store.read("refused_ratings", "request_id bigint"), rejected_sql, odd_dir
    )


@pytest.mark.parametrize(
    ("name", "table", "reasons"),
    [
        (
            "tag_intake_job",
            "refused_tags",
            {"unknown_user", "missing_movie", "missing_tag"},
        ),
        ("user_signup_job", "refused_signups", {"name_taken"}),
        (
            "preference_update_job",
            "refused_preferences",
            {"unknown_user", "missing_genres"},
        ),
    ],
)
def test_jobs_record_rejection_reasons_and_are_idempotent(
    spark, odd_dir, out_dir, name, table, reasons
):
    first_run_df, rerun_df = (
        discover_jobs()[name](spark, odd_dir, out_dir) for _ in range(2)
    )
    assert_same_rows(rerun_df, first_run_df)
    rejected_df = Store(spark, out_dir).read(table, "reason string")
    assert {row.reason for row in rejected_df.collect()} == {
        "missing_username",
        *reasons,
    }
    with pytest.raises(ValueError, match="input folders"):
        discover_jobs()[name](spark, [f"{out_dir}/", odd_dir], out_dir)


def test_accepted_tags_are_appended_even_for_unknown_movies(spark, odd_dir, out_dir):
    changes.tag_intake_job(spark, odd_dir, out_dir)
    expected_sql = f"""
        FROM movie_tags UNION ALL
        SELECT uid, mid, arg, ts FROM {registered_user_calls_sql("newtag")} WHERE mid IS NOT NULL AND arg IS NOT NULL
    """
    assert_matches_sql(Site(spark, out_dir).table("movie_tags"), expected_sql, odd_dir)


def test_reapplying_removals_matches_no_rows(spark, odd_dir, out_dir):
    first_run_df = changes.apply_removals(spark, odd_dir, out_dir)
    rerun_df = changes.apply_removals(spark, [out_dir, odd_dir])
    assert_same_rows(rerun_df, first_run_df.withColumn("n_matched", lit(0)))


def test_new_tags_are_merged_into_published_index(spark, odd_dir, out_dir):
    index_df = search.search_index_build(spark, odd_dir, f"{out_dir}/built")
    tag_index_df = search.search_index_update(
        spark, [f"{out_dir}/built", odd_dir], f"{out_dir}/updated"
    )
    assert_matches_sql(tag_index_df, UPDATED_TAG_INDEX_SQL, odd_dir)
    title_index = search.load_index(Site(spark, f"{out_dir}/updated"), ["title"])
    assert_same_rows(title_index.entries(), index_df.filter(col("field") == "title"))


def test_cli_runs_job_with_options(spark, odd_dir, out_dir, capsys):
    cli.main(["most_rated_feed", "--data", odd_dir, "--out", out_dir, "--n", "1"])
    assert "avg_score" in capsys.readouterr().out
    assert_same_rows(
        Store(spark, out_dir).read("most_rated_feed", "mid bigint, rank int"), [(7, 1)]
    )


def test_every_job_is_listed_in_cli_help_and_readme():
    help_text = cli.build_parser().format_help()
    readme = Path(__file__).parents[1] / "README.md"
    assert not [
        name
        for name in discover_jobs()
        if name not in help_text or f"`{name}`" not in readme.read_text()
    ]
