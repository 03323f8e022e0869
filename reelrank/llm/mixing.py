"""Source mixing to target weights by Poisson resampling, using only native Spark SQL expressions."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    ceil,
    coalesce,
    col,
    exp,
    explode,
    greatest,
    lit,
    map_from_arrays,
    octet_length,
    posexplode,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from reelrank.llm.frames import checkpoint_and_clean_shuffles, text_or_empty
from reelrank.session import get_parallelism

PARTITION_BYTES = 32 << 20

# Higher rates are sampled as a sum of several Poisson draws, so that exp(-rate) never underflows.
MAX_RATE_PER_DRAW = 32

# Higher rates are split into chunks, so that no single task generates all copies of a document.
MAX_RATE_PER_CHUNK = 1_024


def compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
) -> DataFrame:
    """Return ``(source, n_bytes, rate)``, where ``rate`` is the expected number of copies per document.

    Proportions are measured in text bytes, and the mix is ``epochs`` times the size of the input.
    ``weights`` are normalized to sum to 1 over the sources that have text, and omitted sources get
    rate 0. By default, a source's weight is its size to the power ``1 / temperature``, which upsamples
    small sources. Null is treated as a regular source. A source without any text gets rate 0.
    """
    if temperature <= 0 or not all(
        0 <= value < math.inf for value in (epochs, *(weights or {}).values())
    ):
        raise ValueError(
            "weights and epochs must be finite and not negative, and the temperature positive"
        )
    source = col("source").cast("string")
    n_bytes = col("n_bytes")
    sizes = docs.groupBy(source.alias("source")).agg(
        F.sum(octet_length(text_or_empty())).alias("n_bytes")
    )
    weight = (
        F.pow(n_bytes, 1 / temperature)
        if weights is None
        else _lookup_weight(weights, source)
    )
    sizes = checkpoint_and_clean_shuffles(
        sizes.withColumn("weight", when(n_bytes > 0, weight))
    )
    total_bytes, total_weight = sizes.agg(F.sum(n_bytes), F.sum("weight")).first()
    bytes_per_weight = epochs * total_bytes / total_weight if total_weight else 0.0
    rate = coalesce(try_divide(col("weight") * bytes_per_weight, n_bytes), lit(0.0))
    return sizes.select("source", "n_bytes", rate.alias("rate"))


def resample_sources(
    docs: DataFrame, rates: DataFrame, seed: int = 0, annotated: bool = True
) -> DataFrame:
    """Replicate each row by a Poisson count whose mean is its source's rate, and shuffle the result.

    ``rates`` comes from ``compute_sampling_rates``. If ``annotated``, this adds or replaces a ``copy``
    index and ``shuffle_key`` (from 0 to 1), the sort key across and within partitions.

    Counts and order depend only on the seed and ``doc_id``, so the result is deterministic under task
    retries and repartitioning. Duplicate rows each get the same count, and a row with a null id is
    seeded by its text.
    """
    expected_bytes, max_rate = rates.agg(
        F.sum(col("n_bytes") * col("rate")), F.max("rate")
    ).first()
    n_partitions = max(
        math.ceil((expected_bytes or 0) / PARTITION_BYTES),
        get_parallelism(docs.sparkSession),
    )

    doc_key = coalesce(col("doc_id").cast("long"), xxhash64("text"))
    seeded = docs.select(
        struct("*").alias("doc"),
        col("source").cast("string").alias("origin"),
        xxhash64(lit(seed), doc_key).alias("seed"),
    )
    # No broadcast hint: Spark knows the size of the checkpointed rates and broadcasts them only if small.
    with_rates = seeded.join(rates, col("origin").eqNullSafe(col("source")))
    n_chunks = greatest(ceil(col("rate") / MAX_RATE_PER_CHUNK), lit(1))
    chunks = with_rates.withColumn("lot", explode(sequence(lit(0), n_chunks - 1)))
    if (max_rate or 0) > MAX_RATE_PER_CHUNK:
        chunks = chunks.filter(n_chunks == 1).union(
            chunks.filter(n_chunks > 1).repartition(n_partitions, "seed", "lot")
        )
    n_copies = poisson(col("rate") / n_chunks, xxhash64("seed", "lot"))
    replicated = chunks.select(
        "*", posexplode(array_repeat("lot", n_copies)).alias("turn", "first_copy")
    )
    copies = replicated.select(
        "doc", "seed", (col("first_copy") + col("turn") * n_chunks).alias("copy")
    )
    keyed = copies.withColumn(
        "shuffle_key", _uniform(col("seed"), lit("order"), col("copy"))
    )
    # The keys are uniform, so equal-width ranges give balanced partitions without a sort's sampling pass.
    shuffled = keyed.repartitionById(
        n_partitions, (col("shuffle_key") * n_partitions).cast("int")
    )
    doc = col("doc")
    if annotated:
        doc = doc.withField("copy", col("copy")).withField(
            "shuffle_key", col("shuffle_key")
        )
    return (
        shuffled.sortWithinPartitions("shuffle_key")
        .select(doc.alias("doc"))
        .select("doc.*")
    )


def poisson(rate: Column, seed: Column) -> Column:
    """Sample a Poisson count with mean ``rate``, deterministically for a given seed."""
    n_draws = greatest(ceil(rate / MAX_RATE_PER_DRAW), lit(1))

    def add_draw(total: Column, draw_index: Column) -> Column:
        return total + _poisson_quantile(rate / n_draws, _uniform(seed, draw_index))

    return aggregate(sequence(lit(1), n_draws), lit(0), add_draw)


def _poisson_quantile(rate: Column, probability: Column) -> Column:
    """Return the smallest count whose cumulative probability exceeds ``probability`` (inverse CDF)."""

    def make_state(count: Column, mass: Column, remaining: Column) -> Column:
        return struct(count.alias("count"), mass.alias("mass"), remaining.alias("rest"))

    def update_state(state: Column, count: Column) -> Column:
        next_state = make_state(
            count, state["mass"] * rate / count, state["rest"] - state["mass"]
        )
        return when(state["rest"] >= state["mass"], next_state).otherwise(state)

    # The tail probability beyond this bound is below double precision.
    counts = sequence(lit(1), (rate + 9 * sqrt(rate) + 12).cast("int"))
    return aggregate(counts, make_state(lit(0), exp(-rate), probability), update_state)[
        "count"
    ]


def _uniform(*seeds: Column) -> Column:
    """Return a uniform value in [0, 1), derived from 53 bits of the seeds' hash."""
    return shiftrightunsigned(xxhash64(*seeds), 11) / float(2**53)


def _lookup_weight(weights: Mapping[str | None, float], source: Column) -> Column:
    names = [name for name in weights if name is not None]
    values = lit([float(weights[name]) for name in names]).cast("array<double>")
    source_weight = try_element_at(
        map_from_arrays(lit(names).cast("array<string>"), values), source
    )
    return when(source.isNull(), float(weights.get(None, 0))).otherwise(source_weight)
