"""Tests for near-duplicate detection against an all-pairs comparison of full shingle sets."""

from __future__ import annotations

from itertools import combinations

import duckdb
import numpy as np
import pytest

from reelrank.llm import linking, near_dedup, queries
from reelrank.llm.kernels import forests, sketches
from reelrank.llm.queries_sql import NEAR_DUPLICATE_GROUPS_SQL
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
)


def shingles(text: str | None) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_near_dedup(rows: list[tuple]) -> list[tuple]:
    shingle_sets = [(doc_id, shingles(text)) for doc_id, text in rows]
    clusters = {doc_id: {doc_id} for doc_id, _ in rows}
    for (left_id, left), (right_id, right) in combinations(
        [row for row in shingle_sets if row[0] is not None and row[1]], 2
    ):
        if 100 * len(left & right) >= 75 * len(left | right):
            merged = clusters[left_id] | clusters[right_id]
            clusters |= dict.fromkeys(merged, merged)
    return [
        (
            doc_id,
            len(doc_shingles),
            min(clusters[doc_id]),
            doc_id == min(clusters[doc_id]),
        )
        for doc_id, doc_shingles in shingle_sets
    ]


@pytest.mark.parametrize(("size", "shared"), [(7, 6), (700, 600), (1_000, 975)])
def test_sketches_estimate_jaccard_and_similar_pairs_share_lsh_band(size, shared):
    hashes = np.random.default_rng(size).integers(
        2**64, size=(300, 2 * size - shared), dtype=np.uint64
    )
    left, right = (
        sketches.min_hashes(list(side))
        for side in (hashes[:, :size], hashes[:, -size:])
    )
    similarity = shared / hashes.shape[1]
    estimates = sketches.estimated_similarity(
        sketches.odd_sketches(left), sketches.odd_sketches(right)
    )
    lower_bound = sketches.similarity_lower_bound(similarity)
    assert (
        estimates.mean() == pytest.approx(similarity, abs=0.006)
        and estimates.min() > lower_bound
    )
    assert estimates.std() == pytest.approx(
        (similarity - lower_bound) / sketches.MARGIN, rel=0.15
    )
    width = sketches.band_width(0.75)
    assert (
        (sketches.band_keys(left, width) == sketches.band_keys(right, width))
        .any(axis=1)
        .all()
    )


def test_tile_of_near_duplicates_needs_one_comparison_per_row():
    compared = []

    def always_match(left, right):
        compared.extend(left)
        return np.ones(len(left), bool)

    roots = forests.link_within_tiles(np.repeat([7, 9], 500), always_match)
    assert roots.tolist() == [0] * 500 + [500] * 500 and len(compared) == 998


@pytest.mark.parametrize("tiny_tiles", [False, True])
def test_handles_edge_cases_transitive_matches_and_skewed_group(
    spark, monkeypatch, tiny_tiles
):
    if tiny_tiles:
        monkeypatch.setattr(near_dedup, "SKETCHES_PER_TILE", 16)
        monkeypatch.setattr(near_dedup, "TEXTS_PER_TILE", 8)
        monkeypatch.setattr(linking, "ROWS_PER_STEP", 50)
        monkeypatch.setattr(linking, "LINKS_PER_TASK", 100)
    words = [f"w{i}" for i in range(11)]
    template = generate_text(120, seed=1)
    footer = generate_text(60, seed=2)
    chain = [template]
    for seed in range(25):
        chain.append(replace_random_words(chain[-1], 2, seed))
    texts = [
        *chain,
        *(replace_random_words(template, seed % 7, seed + 100) for seed in range(140)),
        *(f"{generate_text(5 + seed, seed + 300)} {footer}" for seed in range(30)),
        # Pairs exactly at and just below the threshold, then short texts that differ in case or whitespace.
        *(" ".join(words[:n]) for n in (7, 8)),
        *(" ".join(words[::-1][:n]) for n in (9, 11)),
        *("Two  WORDS", "two\nwords ", "É", "é", "", None),
    ]
    rows = make_edge_case_rows(texts)
    actual = near_dedup.find_near_duplicates(
        documents(spark, rows, ["group", "sketch", "kept", "n_shingles"])
    )
    assert_same_rows(actual, brute_force_near_dedup(rows))


@pytest.fixture
def tile_rows(monkeypatch) -> list[int]:
    """Record the number of rows shuffled by each comparison pass."""
    counts = []
    original_link_tiles = linking._link_tiles

    def link_tiles_spy(left_df, right_df, *args, **kwargs):
        counts.append(left_df.count() + right_df.count())
        return original_link_tiles(left_df, right_df, *args, **kwargs)

    monkeypatch.setattr(linking, "_link_tiles", link_tiles_spy)
    return counts


def test_heavily_duplicated_row_is_compared_once(spark, tile_rows):
    text = generate_text(200, seed=3)
    rows = [*[(1, text)] * 300, (2, replace_random_words(text, 1, seed=4))]
    assert_same_rows(
        near_dedup.find_near_duplicates(documents(spark, rows)),
        brute_force_near_dedup(rows),
    )
    assert tile_rows[-1] == 2 and sum(tile_rows) < 100


def test_avoids_all_pairs_comparison_for_shared_passage(spark, monkeypatch, tile_rows):
    monkeypatch.setattr(near_dedup, "SKETCHES_PER_TILE", 4)
    passage = generate_text(100, seed=0)
    texts = [f"{generate_text(70, seed)} {passage}" for seed in range(1, 801)]
    # Add near duplicates, plus texts that match on the shared passage alone.
    texts += [
        *(replace_random_words(text, 3, seed=1) for text in texts[:20]),
        *(f"end{i} {passage}" for i in range(9)),
    ]
    rows = list(enumerate(texts))
    assert_same_rows(
        near_dedup.find_near_duplicates(documents(spark, rows)),
        brute_force_near_dedup(rows),
    )
    assert sum(tile_rows[1:]) < 2 * tile_rows[0]


def test_avoids_all_pairs_comparison_just_below_threshold(
    spark, monkeypatch, tile_rows
):
    monkeypatch.setattr(near_dedup, "TEXTS_PER_TILE", 8)
    template = generate_text(200, seed=0)
    texts = [
        f"{template} {generate_text(45 + i % 10 if i % 8 else 20 + i % 25, seed=i)}"
        for i in range(1, 401)
    ]
    # Add near-duplicate pairs, plus a large cluster that does not match the texts closest to the template.
    texts += [
        replace_random_words(text, 2, seed) for seed, text in enumerate(texts[:30])
    ]
    texts += [replace_random_words(texts[8], 1, seed) for seed in range(100, 160)]
    rows = make_edge_case_rows(texts)
    assert_same_rows(
        near_dedup.find_near_duplicates(documents(spark, rows)),
        brute_force_near_dedup(rows),
    )
    assert sum(tile_rows[1:]) < 3 * len(rows)


def test_shared_counts_include_only_elements_present_in_another_set():
    sets = [
        np.array(elements, np.uint64)
        for elements in ([1, 2, 9], [], [2, 3], [2, 4, 9], [10])
    ]
    assert sketches.shared_counts(sets).tolist() == [2, 0, 1, 2, 0]
    assert sketches.shared_counts(sets[:4]).tolist() == [2, 0, 1, 2]
    assert sketches.shared_counts(sets[1:2]).tolist() == [0]


def test_prefix_filter_retains_pairs_exactly_at_threshold(spark):
    lengths = [(n, n_words) for n in range(1, 9) for n_words in (3 * n + 4, 4 * n + 4)]
    texts = [" ".join(f"w{n}.{i}" for i in range(n_words)) for n, n_words in lengths]
    prefix_rows = near_dedup._prefix_filter_shingles(
        documents(spark, enumerate(texts)), 75, 5
    ).collect()
    groups = [
        {row.group for row in prefix_rows if row.doc_id == i} for i in range(len(texts))
    ]
    assert all(len(short & long) == 1 for short, long in zip(groups[::2], groups[1::2]))


def test_drop_near_duplicates_keeps_one_unmodified_row_per_group(spark):
    text = generate_text(200, seed=3)
    expected = [(1, text), (4, None), (5, None), (None, text)]
    docs = documents(
        spark,
        [*expected, (1, text), (2, replace_random_words(text, 1, seed=4))],
        ["kept", "turn", "text_hash"],
    )
    assert_same_rows(
        near_dedup.drop_near_duplicates(docs),
        [(*row, *["given"] * 3) for row in expected],
    )


def test_empty_input_returns_no_rows(spark):
    assert near_dedup.find_near_duplicates(documents(spark, [])).collect() == []


def test_near_duplicate_groups_query_on_sample_data(spark, sample_dir):
    table = duckdb.read_parquet(f"{sample_dir}/documents.parquet")
    expected = table.query("documents", NEAR_DUPLICATE_GROUPS_SQL).to_arrow_table()
    actual = queries.near_duplicate_groups(spark, sample_dir).toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(actual, expected)
