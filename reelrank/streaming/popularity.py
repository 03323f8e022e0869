"""Streaming counts of the most rated movies. All events are counted, with or without a score."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from reelrank.operators import charts
from reelrank.operators.ranking import global_top_n, top_k
from reelrank.sources.scratch import materialize
from reelrank.sources.site import DataDir, Site
from reelrank.streaming.runner import StreamSettings, run_batches, stream_store

MONTHLY_CHART_SCHEMA = (
    "yearmonth int, chart array<struct<rank: int, mid: bigint, n_ratings: bigint>>"
)


def monthly_hot_stream(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    settings: StreamSettings = StreamSettings(),
    n: int = 100,
) -> DataFrame:
    """Maintain each month's ``n`` most rated movies in ``monthly_charts``, including late events.

    Spark's state store holds the counts, without a watermark. Counts only increase, so a month's
    new chart is the top ``n`` of its previous chart and the counts updated by the batch.
    """
    store = stream_store(spark, out_dir, "monthly_hot_stream")
    events = Site(spark, data_dir).stream("rating_events", settings.files_per_batch)
    table = store.keyed_table("monthly_charts", MONTHLY_CHART_SCHEMA, ["yearmonth"])

    def process_batch(batch_df: DataFrame, step: int) -> None:
        updates = materialize(batch_df)
        existing = _explode_monthly_charts(
            table.lookup(updates.select("yearmonth"), before=step)
        ).drop("rank")
        counts = (
            existing.union(updates)
            .groupBy("yearmonth", "mid")
            .agg(F.max("n_ratings").alias("n_ratings"))
        )
        ranked = top_k(counts, ["yearmonth"], n, [desc("n_ratings"), "mid"])
        chart = sort_array(collect_list(struct("rank", "mid", "n_ratings")))
        table.upsert(ranked.groupBy("yearmonth").agg(chart.alias("chart")), step)

    counts = charts.monthly_rating_counts(charts.monthly_tally(events))
    run_batches(counts, process_batch, "monthly_charts", store, settings)
    return _explode_monthly_charts(table.read())


def approx_most_rated_stream(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    settings: StreamSettings = StreamSettings(),
    share: float = 0.002,
    error: float = 0.0005,
) -> DataFrame:
    """Track heavy hitters, the movies with more than ``share`` of all events, using bounded state.

    The state is a Misra-Gries summary of at most ``1 / error`` counters. Merging summaries preserves
    their error bound (Agarwal et al., 2012): a count is never overestimated, and is underestimated by
    at most ``error`` times the number of events, regardless of batch boundaries.
    """
    store = stream_store(spark, out_dir, "approx_most_rated_stream")
    events = Site(spark, data_dir).stream("rating_events", settings.files_per_batch)
    counters = store.table("movie_counters", "mid bigint, approx_count bigint")
    totals = store.table("event_totals", "n_events bigint")

    def process_batch(batch_df: DataFrame, step: int) -> None:
        increments = batch_df.select("mid", lit(1))
        counters.replace(
            merge_counters(
                counters.read(before=step).union(increments), ceil(1 / error)
            ),
            step,
        )
        event_counts = totals.read(before=step).union(batch_df.select(F.count("*")))
        totals.replace(event_counts.select(F.sum("n_events").alias("n_events")), step)

    run_batches(events.select("mid"), process_batch, "movie_counters", store, settings)
    summary = counters.read().withColumn("n_events", totals.read().scalar())
    return summary.filter(col("approx_count") >= (share - error) * col("n_events"))


def merge_counters(counts: DataFrame, capacity: int) -> DataFrame:
    """Sum ``approx_count`` by ``mid``, subtract the count at rank ``capacity + 1`` and keep positive counts."""
    count = col("approx_count")
    summed = counts.groupBy("mid").agg(F.sum(count).alias("approx_count"))
    top_counts = global_top_n(summed, capacity + 1, [count.desc(), "mid"])
    decrement = F.max(when(col("rank") > capacity, count).otherwise(0)).over(
        Window.partitionBy()
    )
    return top_counts.select("mid", (count - decrement).alias("approx_count")).filter(
        count > 0
    )


def _explode_monthly_charts(monthly_charts: DataFrame) -> DataFrame:
    entries = monthly_charts.select("yearmonth", inline("chart"))
    return entries.select("yearmonth", "mid", "n_ratings", "rank")
