"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, xxhash64
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from reelrank.llm.kernels.texts import batch_by_bytes
from reelrank.operators.ranking import top_k
from reelrank.session import get_parallelism
from reelrank.sources.scratch import materialize

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Spark's minimum input split size, which applies regardless of the processing cost per byte.
MIN_SPLIT_BYTES = 4 << 20


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition ``df`` if it is too small for its scan to use all cores. Larger inputs are not shuffled."""
    n_cores = get_parallelism(df.sparkSession)
    size_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return df.repartition(n_cores) if size_bytes < n_cores * MIN_SPLIT_BYTES else df


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing existing columns with the same names."""
    struct_col = unique_column_name(df, "fields")
    df = df.withColumn(struct_col, struct)
    fields = df.schema[struct_col].dataType.names
    return df.withColumns({field: col(struct_col)[field] for field in fields}).drop(
        struct_col
    )


def annotate(
    docs: DataFrame, annotator: Callable[[pa.Array], dict], schema: str
) -> DataFrame:
    """Add the columns that ``annotator`` computes from ``text``, in batches limited by byte size."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = pa.schema(to_arrow_type(spark_schema))

    @arrow_udf(spark_schema)
    def annotate_udf(texts: pa.Array) -> pa.Array:
        tables = [
            pa.table(annotator(texts[batch]), arrow_schema)
            for batch in batch_by_bytes(texts)
        ]
        return (
            pa.concat_tables([arrow_schema.empty_table(), *tables])
            .to_struct_array()
            .combine_chunks()
        )

    # Mark the UDF nondeterministic so a downstream filter on its output does not evaluate it twice.
    return with_struct_fields(
        repartition_if_small(docs), annotate_udf.asNondeterministic()(text_or_empty())
    )


def deduplicate_documents(df: DataFrame, content_col: str) -> DataFrame:
    """Deduplicate rows on ``doc_id`` and ``content_col``, treating nulls as equal.

    Only rows with a duplicated id are compared. Each task drops its duplicates before the
    shuffle, so heavily repeated rows do not cause skew.
    """
    key_col, hash_col, rank_col = (
        unique_column_name(df, name) for name in ("repeated_id", "digest", "turn")
    )
    id_counts = df.groupBy(col("doc_id").alias(key_col)).count()
    duplicate_ids = checkpoint_and_clean_shuffles(
        id_counts.where(col("count") > 1).select(key_col)
    )
    if duplicate_ids.isEmpty():
        return df
    join_cond = col("doc_id").eqNullSafe(col(key_col))
    candidates = df.join(duplicate_ids, join_cond, "left_semi").withColumn(
        hash_col, xxhash64(content_col)
    )
    deduplicated = top_k(
        candidates, ["doc_id", hash_col], 1, [hash_col], rank_col
    ).drop(hash_col, rank_col)
    return df.join(duplicate_ids, join_cond, "left_anti").union(deduplicated)


def checkpoint_and_clean_shuffles(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage and delete its upstream shuffle files.

    Spark would otherwise keep those files until a later garbage collection, so shuffle data from
    every step of an operator would accumulate on disk.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_CONF)
    conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(SHUFFLE_CLEANUP_CONF, previous_value)
