"""Join helpers for skewed keys.

Adaptive query execution (AQE) splits skewed partitions only if both sides of a join read directly
from a shuffle and no downstream step relies on its output partitioning. Common patterns, such as
joining counts back to their rows or grouping by the join key, break these conditions. These helpers
keep such joins eligible, and add no overhead when Spark broadcasts the lookup table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    greatest,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

Keys = str | Sequence[str]

# Maximum number of 64-bit words in a bitmap filter, regardless of the number of ids.
FILTER_WORDS = 2**18


def attach(
    rows: DataFrame, lookup: DataFrame, on: Keys, how: str = "inner"
) -> DataFrame:
    """Join potentially skewed rows to a lookup table with few rows per join key."""
    keys = _normalize_keys(on)
    return _mask_partitioning(
        rows.join(_mask_partitioning(lookup, keys), keys, how), keys
    )


def semi_join(rows: DataFrame, lookup: DataFrame, on: Keys) -> DataFrame:
    """Return rows whose key is in ``lookup``, which may contain duplicates. Null keys never match."""
    return attach(
        rows, lookup.select(*_normalize_keys(on)).distinct(), on, "left_semi"
    ).select(*rows.columns)


def anti_join(rows: DataFrame, lookup: DataFrame, on: Keys) -> DataFrame:
    """Return rows whose key is not in ``lookup``, which may contain duplicates."""
    return attach(
        rows, lookup.select(*_normalize_keys(on)).distinct(), on, "left_anti"
    ).select(*rows.columns)


def prefilter_by_bitmap(rows: DataFrame, lookup: DataFrame, on: str) -> DataFrame:
    """Drop most rows whose integer id is not in ``lookup`` to reduce the shuffle in a later join.

    Each lookup id sets one bit in a broadcast bitmap. Hash collisions can cause false positives.
    """
    hashed = xxhash64(col(on).cast("bigint"))
    word_index = pmod(shiftright(hashed, 6), lit(FILTER_WORDS))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), hashed.bitwiseAND(63).cast("int")
    )
    bitmap = lookup.groupBy(word_index.alias("word_no")).agg(
        bit_or(bit_mask).alias("word_bits")
    )
    is_set = (word_index == col("word_no")) & (
        bit_mask.bitwiseAND(col("word_bits")) != 0
    )
    return rows.join(broadcast(bitmap), is_set, "left_semi")


def _normalize_keys(on: Keys) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def _mask_partitioning(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Wrap the keys in a no-op expression to hide the existing partitioning from the planner."""
    return rows.withColumns({key: greatest(key, key) for key in keys})
