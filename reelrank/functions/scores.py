"""Column expressions for scores and vectors."""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    from_json,
    get,
    lit,
    pmod,
    rint,
    when,
    xxhash64,
    zip_with,
)

# Computed scores are compared at nine decimal places so that summation order cannot affect ties.
SCORE_SCALE = 1e9

# Scores that differ by more than this never compare as equal.
TIE_MARGIN = 2 / SCORE_SCALE

# Doubles of this magnitude have no fractional part, and scaling them could overflow.
MAX_ROUNDABLE_SCORE = 2.0**52


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def is_finite(score: Column | str = "score") -> Column:
    """Return true for finite values, false for NaN and infinities, and null for null."""
    score = as_column(score)
    return (score > float("-inf")) & (score < float("inf"))


def finite_or_null(score: Column | str = "score") -> Column:
    """Replace non-finite scores with null so that aggregations ignore them."""
    return when(is_finite(score), as_column(score))


def rounded(score: Column | str = "score") -> Column:
    """Round a score to nine decimal places, avoiding the per-row BigDecimal that ``F.round`` allocates."""
    score = as_column(score)
    rounded_score = rint(score * SCORE_SCALE) / SCORE_SCALE
    return when(F.abs(score) < MAX_ROUNDABLE_SCORE, rounded_score).otherwise(score)


def ranking_order(score: Column | str = "score") -> list[Column]:
    """Return the sort order for all computed rankings: score descending, then movie id ascending."""
    return [rounded(score).desc(), col("mid")]


def dot(left: Column | str, right: Column | str) -> Column:
    """Compute the dot product of two equal-length arrays."""
    products = zip_with(left, right, lambda a, b: a * b)
    return aggregate(products, lit(0.0), lambda acc, product: acc + product)


def lookup_literal(values: Iterable[int], index: Column) -> Column:
    """Look up a zero-based index in a list of integers embedded in the query plan as a single literal."""
    literal = lit(json.dumps([int(value) for value in values]))
    return get(from_json(literal, "array<bigint>"), index.cast("int"))


def hash_bucket(n_buckets: Column | int, *columns: Column | str) -> Column:
    """Hash rows uniformly and deterministically to a bucket in ``[0, n_buckets)``."""
    return pmod(xxhash64(*columns), lit(n_buckets))
