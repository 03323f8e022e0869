"""Ranking and row numbering."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from reelrank.functions.scores import ranking_order, lookup_literal
from reelrank.sources.scratch import materialize

SortOrder = Sequence[Column | str]

MAX_SHORT_LIST = 10_000


def top_k(
    df: DataFrame,
    keys: Sequence[str],
    k: Column | int | None,
    order: SortOrder | None = None,
    rank: str = "rank",
) -> DataFrame:
    """Rank rows per key, starting at 1, and keep the top ``k`` (all rows if ``k`` is None).

    For a constant ``k`` of up to 1,000, Spark limits each group to ``k`` rows per task before
    the shuffle, so no single task receives all the rows of a hot key.
    """
    window = Window.partitionBy(*keys).orderBy(*(order or ranking_order()))
    ranked = df.withColumn(rank, row_number().over(window))
    return ranked if k is None else ranked.filter(col(rank) <= k)


def global_top_n(df: DataFrame, n: int, order: SortOrder) -> DataFrame:
    """Return the top ``n`` rows of the whole DataFrame with a ``rank`` column.

    For small ``n``, each task emits its local top ``n``. For large ``n``, range partitioning is used.
    """
    if n > MAX_SHORT_LIST:
        numbered = add_global_row_number(df, order, "rank").filter(col("rank") <= n)
        return numbered.withColumn("rank", col("rank").cast("int"))
    top_rows = df.orderBy(*order).limit(n)
    return top_rows.withColumn("rank", row_number().over(Window.orderBy(*order)))


def add_global_row_number(
    df: DataFrame, order: SortOrder, output_col: str
) -> DataFrame:
    """Add a 1-based row number in the given order without moving all rows to a single partition.

    Rows are range-partitioned and sorted. Only the partition sizes are collected, to compute offsets.
    """
    partitioned = df.repartitionByRange(*order).sortWithinPartitions(*order)
    # The lower 33 bits of this ID hold the row index within the partition.
    row_index = monotonically_increasing_id() % 2**33
    indexed = materialize(
        partitioned.withColumns(
            {"range_no": spark_partition_id(), output_col: row_index}
        )
    )
    sizes = dict(indexed.groupBy("range_no").count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=1
    )
    return indexed.withColumn(
        output_col, col(output_col) + lookup_literal(offsets, col("range_no"))
    ).drop("range_no")
