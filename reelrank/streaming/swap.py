"""Switch the live recommender to a new model without losing events or user history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, transform

from reelrank.functions.scores import rounded
from reelrank.operators import factors
from reelrank.operators.live import LiveSettings
from reelrank.sources.site import DataDir, Site
from reelrank.sources.store import Store
from reelrank.streaming.live import LiveRecommender, Similarities
from reelrank.streaming.ratings import scored_events
from reelrank.streaming.runner import (
    StreamSettings,
    run_batches,
    start_batches,
    stream_store,
    wait_for,
)

# 15 February 2024, 00:00 UTC.
DEFAULT_SWAP_TIME = 1_707_955_200


class ModelSwap:
    """Two streaming queries that share the live tables and split the events at the stored ``swap_point``.

    The cutover can fall inside a micro-batch, but checkpoints only fall on batch boundaries. So the
    second query has its own checkpoint, skips earlier events and continues the first one's step numbers.
    """

    def __init__(
        self, site: Site, store: Store, settings: StreamSettings, scoring: LiveSettings
    ):
        self.site = site
        self.store = store
        self.settings = settings
        self.recommender = LiveRecommender(store, site.table("ratings"), scoring)
        self.swap_point = store.table("swap_point", "event_id bigint, last_step bigint")
        self.events = scored_events(site, settings)

    def is_reached(self) -> bool:
        return self.swap_point.last_step() is not None

    def run_old(self, swap_time: int) -> None:
        """Serve from the stored neighbor lists until the first event with ``ts >= swap_time``."""
        old_model = Similarities("old", self.site.neighbor_lists())

        def process_batch(batch_df: DataFrame, step: int) -> None:
            if self.is_reached():
                return
            cutover_id = (
                batch_df.filter(col("ts") >= swap_time)
                .select(F.min("event_id"))
                .first()[0]
            )
            if cutover_id is None:
                self.recommender.apply(batch_df, step, old_model)
            else:
                self.recommender.apply(
                    batch_df.filter(col("event_id") < cutover_id), step, old_model
                )
                self.swap_point.record(cutover_id, step)

        query = start_batches(
            self.events, process_batch, "model_swap/old", self.store, self.settings
        )
        wait_for(query, until=self.is_reached)

    def run_new(self) -> None:
        """Publish neighbor lists from the stored movie factors and use them for all remaining events."""
        cutover_id, last_step = self.swap_point.read().first()
        # Candidates are selected by stored score, so round it to make equal vectors tie exactly.
        recs = transform(
            "recs", lambda rec: rec.withField("score", rounded(rec["score"]))
        )
        neighbors = factors.movie_lists(self.site.table("movie_factors")).withColumn(
            "recs", recs
        )
        new_model = Similarities("new", self.store.publish("movie_lists", neighbors))

        def process_batch(batch_df: DataFrame, step: int) -> None:
            self.recommender.apply(batch_df, last_step + step, new_model)

        remaining_events = self.events.filter(col("event_id") >= cutover_id)
        run_batches(
            remaining_events, process_batch, "model_swap/new", self.store, self.settings
        )


def live_recs_model_swap(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    settings: StreamSettings = StreamSettings(),
    scoring: LiveSettings = LiveSettings(),
    swap_time: int = DEFAULT_SWAP_TIME,
) -> DataFrame:
    """Run the live recommender, switching from the stored neighbor lists to a new model at ``swap_time``.

    Recent ratings and seen movies are preserved. Returns the current ``live_lists``, each with the
    ``model`` that produced it: users with no ratings after the cutover keep their ``old`` list.
    """
    site = Site(spark, data_dir)
    store = stream_store(spark, out_dir, "live_recs_model_swap")
    swap = ModelSwap(site, store, settings, scoring)
    if not swap.is_reached():
        swap.run_old(swap_time)
    if swap.is_reached():
        swap.run_new()
    return swap.recommender.current()
