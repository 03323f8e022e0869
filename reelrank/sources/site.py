"""Batch and streaming readers for the site's input tables."""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from reelrank import schemas
from reelrank.operators.lists import sort_neighbors
from reelrank.operators.parsing import parse_rating_messages
from reelrank.sources.channels import FolderChannel, event_channel, message_channel
from reelrank.sources.files import Location
from reelrank.sources.formats import DataFormat
from reelrank.sources.store import Store

Source = str | os.PathLike | Store | Mapping[str, DataFrame]
DataDir = Source | Sequence[Source]

# Maps input table names to the names upstream jobs publish them under, where they differ.
PUBLISHED_TABLE_ALIASES = {
    "movies": ("catalog", "documents"),
    "movie_tags": ("tags",),
    "user_factors": ("user_vectors",),
    "movie_factors": ("movie_vectors",),
}

# Chart genres are configuration and are embedded in query plans, so their number is capped.
MAX_CHART_GENRES = 1_000


class Site:
    """Resolves each table from the first input folder that contains it.

    A folder either contains ``<table>.parquet`` files or folders, or is an upstream job's output.
    To chain jobs, list the upstream output folder before the original data. The output of
    ``log_filter_job`` or ``parse_rating_log`` can be used as ``rating_events``. Pass non-Parquet
    output as a ``Store``.

    Pass tables from other sources, such as a database connector, as a mapping from table name to
    DataFrame. These take precedence over all folders.
    """

    def __init__(self, spark: SparkSession, data_dir: DataDir):
        self.spark = spark
        self.stores: list[Store] = []
        self._given: dict[str, DataFrame] = {}
        for source in (
            [data_dir]
            if isinstance(data_dir, (str, os.PathLike, Store, Mapping))
            else data_dir
        ):
            if isinstance(source, Mapping):
                self._given = {**source, **self._given}
            else:
                self.stores.append(
                    source
                    if isinstance(source, Store)
                    else Store(spark, os.fspath(source))
                )

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        schema = schemas.INPUT_TABLES[name]
        if name in self._given:
            fields = StructType.fromDDL(schema)
            return self._given[name].select(
                *(col(field.name).cast(field.dataType) for field in fields)
            )
        for store in self.stores:
            location = store.folder / f"{name}.parquet"
            if location.exists():
                return self.spark.read.schema(schema).parquet(location.path)
            for alias in PUBLISHED_TABLE_ALIASES.get(name, (name,)):
                if store.has(alias):
                    return store.read(alias, schema)
            if channel := _find_channel(name, store):
                return _to_rating_events(channel.read())
        raise self._missing(name)

    def delivered_file(self, file_kind: str) -> Location | None:
        """Return the import file ``<file_kind>.csv``, or None if the input is the ``import_lines`` table."""
        for store in [] if "import_lines" in self._given else self.stores:
            if (store.folder / f"{file_kind}.csv").exists():
                return store.folder / f"{file_kind}.csv"
            if (store.folder / "import_lines.parquet").exists():
                return None
        return None

    def published(self, name: str, schema: str) -> DataFrame | None:
        """Read a table published by an upstream job, or return None if no input folder contains it."""
        return next(
            (store.read(name, schema) for store in self.stores if store.has(name)), None
        )

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a stream, which picks up files as they are added to its folder."""
        if name in self._given:
            return self.table(name)
        reader = self.spark.readStream.schema(schemas.INPUT_TABLES[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        for store in self.stores:
            location = store.folder / f"{name}.parquet"
            if location.exists():
                # The streaming file source accepts a single file only as a glob pattern.
                return reader.parquet(
                    location.path
                    if location.is_folder()
                    else f"{location.path[:-1]}[t]"
                )
            if channel := _find_channel(name, store):
                return _to_rating_events(channel.stream(files_per_batch))
        raise self._missing(name)

    def requests(self, *endpoints: str) -> DataFrame:
        """Return the API requests for the given endpoints."""
        return self.table("api_requests").filter(col("endpoint").isin(*endpoints))

    def neighbor_lists(self) -> DataFrame:
        """Return ranked similar-movie lists from a published model, falling back to ``movie_neighbors``."""
        movie_lists = self.published("movie_lists", schemas.MOVIE_LISTS)
        return (
            sort_neighbors(self.table("movie_neighbors"))
            if movie_lists is None
            else movie_lists
        )

    def chart_genres(self) -> list[str]:
        """Return the genres to build charts for."""
        rows = self.table("chart_genres").take(MAX_CHART_GENRES + 1)
        if len(rows) > MAX_CHART_GENRES:
            raise ValueError(f"chart_genres lists more than {MAX_CHART_GENRES} genres")
        return [row.genre for row in rows]

    def separate_store(
        self, out_dir: str | None, data_format: DataFormat = DataFormat()
    ) -> Store:
        """Return an output store, validating that its folder is not one of the input folders.

        Jobs that apply changes derive their tables from the input alone, so reruns are idempotent.
        This holds only if a job never reads its own output.
        """
        store = Store(self.spark, out_dir, data_format)
        if any(store.folder.uri() == source.folder.uri() for source in self.stores):
            raise ValueError(
                "the output folder of this job must not be one of its input folders"
            )
        return store

    def _missing(self, name: str) -> FileNotFoundError:
        folders = ", ".join(store.folder.path for store in self.stores)
        return FileNotFoundError(f"{name} was not found in {folders}")


def _find_channel(name: str, store: Store) -> FolderChannel | None:
    channels = (
        (event_channel(store.folder), message_channel(store.folder))
        if name == "rating_events"
        else ()
    )
    return next((channel for channel in channels if channel.folder.exists()), None)


def _to_rating_events(log_records: DataFrame) -> DataFrame:
    parsed = (
        parse_rating_messages(log_records).good
        if "message" in log_records.columns
        else log_records
    )
    return parsed.withColumnRenamed("log_id", "event_id")
