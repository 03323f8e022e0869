"""Test live recommendations scored in blocks of triggers against row-wise scoring."""

from __future__ import annotations

import random

import pytest

from reelrank import schemas
from reelrank.operators import lists, live
from reelrank.operators.live import LiveSettings
from reelrank.sources.scratch import materialize
from tests.comparison import assert_same_rows, to_sorted_rows


@pytest.mark.parametrize("short_list", [12, 1_000])
def test_block_scoring_matches_row_scoring_without_shuffling_pairs(
    spark, monkeypatch, short_list
):
    rng, settings = random.Random(3), LiveSettings()
    # The synthetic lists deliberately include duplicate movies, null IDs and invalid similarities.
    mids = [*range(150), None]
    similarities = [0.5, 0.7, 0.75, 0.8, 0.9] * 20 + [None, float("nan")]
    neighbor_rows = [
        (mid, [(rng.choice(mids), rng.choice(similarities)) for _ in range(length)])
        for mid, length in enumerate([60] * 3 + [12] * 130 + [0] * 5)
    ]
    event_rows = [
        (i, rng.choice([0, rng.randrange(60)]), rng.randrange(150), 1.0 + i % 5, 0)
        for i in range(500)
    ]
    events = materialize(
        spark.createDataFrame(event_rows, schemas.INPUT_TABLES["rating_events"])
    )
    neighbors = lists.sort_neighbors(
        spark.createDataFrame(neighbor_rows, schemas.INPUT_TABLES["movie_neighbors"])
    )
    triggers = live.build_all_triggers(events, settings)
    seen = live.get_seen_movies(events.filter("mid < 9"), events)
    input_dfs = [materialize(df) for df in (triggers, neighbors, seen)]
    monkeypatch.setattr(live, "SHORT_LIST", 0)
    rowwise_recs = to_sorted_rows(live.recommend(*input_dfs, settings))

    monkeypatch.setattr(live, "SHORT_LIST", short_list)
    monkeypatch.setattr(live, "BLOCK_TRIGGERS", 3)
    blockwise_recs = live.recommend(*input_dfs, settings)
    assert len(rowwise_recs) > 500
    assert_same_rows(blockwise_recs, rowwise_recs)
    plan = blockwise_recs._jdf.queryExecution().optimizedPlan().toString()
    assert ("rated_mid" in plan) == (short_list == 12)


def test_grouping_triggers_of_similar_movies_limits_edge_replication(
    spark, monkeypatch
):
    # Twenty clusters of ten similar movies each, with interleaved IDs.
    neighbor_rows = [
        (mid, 1, [((mid + 20 * i) % 200, 0.9) for i in range(1, 10)])
        for mid in range(200)
    ]
    neighbors = spark.createDataFrame(neighbor_rows, schemas.MOVIE_LISTS)
    edge_counts = []
    original_attach = live.attach
    event_rows = [(mid, mid, mid, 4.0, 0) for mid in range(200)]
    events = spark.createDataFrame(event_rows, schemas.INPUT_TABLES["rating_events"])

    def spy_attach(df, *args):
        if "target" in df.columns:
            edge_counts.append(df.count())
        return original_attach(df, *args)

    monkeypatch.setattr(live, "attach", spy_attach)
    monkeypatch.setattr(live, "BLOCK_TRIGGERS", 20)
    actual_df = lists.explode_lists(
        live.compute_current_lists(events, events, neighbors)
    ).drop("rank")
    assert_same_rows(
        actual_df,
        [(uid, mid, 3.6) for uid, _, recs in neighbor_rows for mid, _ in recs],
    )
    assert 200 <= sum(edge_counts) < 3 * 200
