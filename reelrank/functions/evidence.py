"""Task-local scoring of candidate movies against recent events for a block of triggers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelrank.functions.arrays import positions_in_runs
from reelrank.functions.scores import SCORE_SCALE, MAX_ROUNDABLE_SCORE

RANKED_SCHEMA = "event_id bigint, uid bigint, mid bigint, score double, likes int, dislikes int, rank int"


def rank_block(
    triggers: pa.Table, neighbors: pa.Table, like_threshold: float
) -> pa.Table:
    """Rank each trigger's ``candidates`` that have a similar movie among its ``recent`` events.

    ``neighbors`` holds the ``(mid, recs)`` similarity lists of all those candidates. Ids must be non-null.
    """
    list_idx, entries = _flatten_with_row_indices(neighbors["recs"])
    trigger_idx, candidates = _flatten_with_row_indices(triggers["candidates"])
    event_trigger_idx, events = _flatten_with_row_indices(triggers["recent"])
    ids = [
        np.asarray(neighbors["mid"])[list_idx],
        entries.field("mid"),
        candidates,
        events.field("mid"),
    ]
    mids, codes = np.unique(np.concatenate(ids), return_inverse=True)
    src_codes, dst_codes, candidate_codes, rated_codes = np.split(
        codes, np.cumsum([len(part) for part in ids[:-1]])
    )

    join_keys = src_codes * len(mids) + dst_codes
    key_order = np.argsort(join_keys)
    candidate_idx, event_idx = _join_indices(trigger_idx, event_trigger_idx)
    match_idx, key_idx = _join_indices(
        candidate_codes[candidate_idx] * len(mids) + rated_codes[event_idx],
        join_keys[key_order],
    )
    ratings = np.asarray(events.field("score"))[event_idx[match_idx]]
    similarities = np.asarray(entries.field("score"))[key_order[key_idx]]

    group_keys, group_idx = np.unique(
        (trigger_idx * len(mids) + candidate_codes)[candidate_idx[match_idx]],
        return_inverse=True,
    )
    counts = np.bincount(group_idx)
    likes = np.bincount(group_idx[ratings > like_threshold], minlength=len(group_keys))
    with np.errstate(over="ignore", invalid="ignore"):
        means = np.bincount(group_idx, similarities * ratings) / counts
        scores = (
            means
            + np.log10(np.maximum(likes, 1))
            - np.log10(np.maximum(counts - likes, 1))
        )
        sort_keys = np.where(
            abs(scores) < MAX_ROUNDABLE_SCORE,
            np.rint(scores * SCORE_SCALE) / SCORE_SCALE,
            scores,
        )
    rows, movie_codes = np.divmod(group_keys, len(mids))
    # Match Spark's ordering, which ranks NaN above all numbers.
    order = np.lexsort((movie_codes, -sort_keys, ~np.isnan(sort_keys), rows))
    return pa.table(
        {
            "event_id": triggers["event_id"].take(rows[order]),
            "uid": triggers["uid"].take(rows[order]),
            "mid": mids[movie_codes[order]],
            "score": scores[order],
            "likes": likes[order].astype(np.int32),
            "dislikes": (counts - likes)[order].astype(np.int32),
            "rank": (positions_in_runs(rows[order]) + 1).astype(np.int32),
        }
    )


def _flatten_with_row_indices(column: pa.ChunkedArray) -> tuple[np.ndarray, pa.Array]:
    """Flatten a list column, returning the parent row indices and the elements."""
    rows = column.combine_chunks()
    return (
        np.repeat(np.arange(len(rows)), np.asarray(pc.list_value_length(rows))),
        rows.flatten(),
    )


def _join_indices(
    keys: np.ndarray, sorted_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Inner-join two key arrays, returning the left and right indices of each matching pair."""
    starts = np.searchsorted(sorted_keys, keys)
    left_idx = np.repeat(
        np.arange(len(keys)), np.searchsorted(sorted_keys, keys, "right") - starts
    )
    return left_idx, starts[left_idx] + positions_in_runs(left_idx)
