"""Append-only channels with one producer and multiple consumers, backed by a folder or a Kafka topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader

from reelrank import schemas
from reelrank.sources.files import Location, ManagedFolder
from reelrank.sources.formats import DataFormat


class FolderChannel:
    """A channel that commits each batch atomically and exactly once to the folder ``<name>.<format>``.

    Like Spark checkpoints, it requires a file system with atomic folder renames.
    """

    def __init__(
        self,
        parent: Location,
        name: str,
        schema: str,
        data_format: DataFormat = DataFormat(),
    ):
        self.folder = parent / f"{name}.{data_format.name}"
        self.schema = schema
        self.data_format = data_format

    def append(self, df: DataFrame, step: int) -> None:
        """Append the batch for ``step``, unless it has already been committed."""
        batch_folder = self.folder / f"batch={step}"
        staging_folder = ManagedFolder(self.folder, "_draft")
        if not batch_folder.exists():
            df.write.save(
                staging_folder.path, self.data_format.name, **self.data_format.options
            )
            staging_folder.rename_to(batch_folder)

    def read(self) -> DataFrame:
        return self._load(self.folder.spark.read)

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        reader = self.folder.spark.readStream
        return self._load(
            reader.option("maxFilesPerTrigger", files_per_batch)
            if files_per_batch
            else reader
        )

    def _load(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        self.folder.make_folder()
        options = {**self.data_format.options, "recursiveFileLookup": True}
        return reader.load(
            self.folder.path, self.data_format.name, self.schema, **options
        )


class TopicChannel:
    """A Kafka channel for ``(log_id, message)`` rows, keyed by ``log_id``. Requires Spark's Kafka connector.

    Delivery is at-least-once: a batch retried after a failure is resent, so consumers may see duplicate ids.
    """

    def __init__(self, parent: Location, name: str, data_format: DataFormat):
        self.spark = parent.spark
        self.format = data_format.name
        self.options = data_format.options_for(name)
        self.topic = self.options.pop("topic", name)

    def append(self, df: DataFrame, step: int) -> None:
        to_kafka_records(df).write.save(
            format=self.format, mode="append", topic=self.topic, **self.options
        )

    def read(self) -> DataFrame:
        return self._load(self.spark.read).distinct()

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        return self._load(self.spark.readStream)

    def _load(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        options = {
            "startingOffsets": "earliest",
            "subscribe": self.topic,
            **self.options,
        }
        return from_kafka_records(reader.load(format=self.format, **options))


def message_channel(
    parent: Location, data_format: DataFormat = DataFormat()
) -> FolderChannel | TopicChannel:
    """Return the channel for unparsed ``rating_messages``, where ``log_id`` is the position in the log."""
    if data_format.name == "text":
        raise ValueError(
            "plain text has no place for the ids of messages; use csv or json"
        )
    if data_format.is_files:
        return FolderChannel(parent, "rating_messages", schemas.MESSAGES, data_format)
    return TopicChannel(parent, "rating_messages", data_format)


def event_channel(parent: Location) -> FolderChannel:
    """Return the channel for parsed ``logged_ratings``."""
    return FolderChannel(parent, "logged_ratings", f"log_id bigint, {schemas.RATINGS}")


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to the ``(key, value)`` schema expected by the Kafka sink."""
    return messages.select(
        col("log_id").cast("string").alias("key"), col("message").alias("value")
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to ``(log_id, message)`` rows. Inverse of ``to_kafka_records``."""
    key, value = (col(name).cast("string") for name in ("key", "value"))
    return records.select(key.cast("bigint").alias("log_id"), value.alias("message"))
