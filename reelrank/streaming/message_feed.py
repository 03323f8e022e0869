"""The log filter and the live recommender as two streams, decoupled by a feed of raw messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, get, when

from reelrank import schemas
from reelrank.functions.scores import is_finite
from reelrank.operators.live import LiveSettings
from reelrank.operators.parsing import MESSAGE_FORMAT, validate_lines
from reelrank.sources.channels import message_channel
from reelrank.sources.formats import DataFormat
from reelrank.sources.site import DataDir, Site
from reelrank.sources.store import Store
from reelrank.streaming.live import prepare_live
from reelrank.streaming.logs import log_stream, start_filter
from reelrank.streaming.runner import (
    StreamSettings,
    start_batches,
    stream_store,
    wait_for,
)

HANDLED_SCHEMA = f"{schemas.REJECTED_MESSAGES}, {schemas.RATINGS}"


class MessageConsumer:
    """Feeds raw messages to the live recommender and records each one in ``handled_messages``.

    That table is also the quarantine: rejected messages are stored there with their ``reason``.
    """

    def __init__(self, site: Site, store: Store, scoring: LiveSettings):
        self.handled = store.keyed_table("handled_messages", HANDLED_SCHEMA, ["log_id"])
        self.recommender, self.similarities = prepare_live(site, store, scoring)

    def apply(self, messages: DataFrame, step: int) -> None:
        """Process a micro-batch, deduplicating redelivered messages by ``log_id``."""
        processed = self.handled.covering(messages.select("log_id"), before=step)
        # Some formats read an empty message back as null.
        new_messages = (
            messages.dropDuplicates(["log_id"])
            .join(processed, "log_id", "left_anti")
            .fillna({"message": ""})
        )
        validated = validate_lines(
            new_messages.withColumn("text", col("message")), "text", MESSAGE_FORMAT
        )
        reason = coalesce("reason", when(~is_finite(), "infinite_score"))
        upserted = self.handled.upsert(validated.withColumn("reason", reason), step)
        events = upserted.filter(col("reason").isNull()).withColumnRenamed(
            "log_id", "event_id"
        )
        self.recommender.apply(events, step, self.similarities)

    def account(self) -> DataFrame:
        """Return ``(log_id, message, status, uid, rec_mids, best_score)`` for every processed message."""
        histories = self.recommender.recent.table.read()
        latest_events = histories.select(
            "uid", col("recent")[0]["event_id"].alias("log_id")
        )
        current_recs = latest_events.join(self.recommender.lists.read(), "uid").select(
            "log_id", "recs"
        )
        is_valid = col("reason").isNull()
        recs = col("recs")
        status = (
            when(~is_valid, "refused")
            .when(recs.isNull(), "replaced")
            .otherwise("current")
        )
        return (
            self.handled.read()
            .join(current_recs, "log_id", "left")
            .select(
                "log_id",
                "message",
                status.alias("status"),
                when(is_valid, col("uid")).alias("uid"),
                recs["mid"].alias("rec_mids"),
                get(recs, 0)["score"].alias("best_score"),
            )
        )


def message_feed_job(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    settings: StreamSettings = StreamSettings(),
    scoring: LiveSettings = LiveSettings(),
    log: DataFrame | None = None,
    data_format: DataFormat = DataFormat(),
    streams: str = "both",
) -> DataFrame:
    """Forward the log's rating messages to a feed, and update live recommendations from that feed.

    The two streams have separate checkpoints, so ``streams`` may also be just ``filter`` or just
    ``consumer``. Returns each message's status: ``refused``, ``replaced`` by a later message from the
    same user, or ``current``, along with that user's live recommendations.
    """
    if streams not in ("both", "filter", "consumer"):
        raise ValueError("streams must be both, filter or consumer")
    site = Site(spark, data_dir)
    store = stream_store(spark, out_dir, "message_feed_job")
    feed = message_channel(store.folder, data_format)
    consumer = MessageConsumer(site, store, scoring)
    active_queries = []
    if streams != "consumer":
        active_queries.append(
            start_filter(log_stream(site, settings, log), feed, store, settings)
        )
        if not settings.follow:
            wait_for(active_queries.pop())
    if streams != "filter":
        messages = feed.stream(settings.files_per_batch)
        active_queries.append(
            start_batches(messages, consumer.apply, "live_lists", store, settings)
        )
    wait_for(*active_queries)
    return consumer.account()
