"""Output store for the tables a job publishes."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelrank.session import run_concurrently
from reelrank.sources.files import Location
from reelrank.sources.formats import DataFormat
from reelrank.sources.keyed import KeyedTable, open_table
from reelrank.sources.scratch import create_scratch_folder
from reelrank.sources.tables import COMMIT_MARKER, Table

# Optional commit log table. Its latest step is the last one completed by all other tables.
FINISHED_STEPS = "finished_steps"


class Store:
    """Named output tables under one folder, or under a new scratch folder if none is given.

    Full tables are published in ``data_format``. For connector formats, each table is first committed
    to the folder as Parquet, then overwrites the external table of the same name.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        data_format: DataFormat = DataFormat(),
    ):
        self.spark = spark
        self.folder = (
            Location(spark, folder) if folder else create_scratch_folder(spark, "store")
        )
        self.data_format = data_format
        self._published: dict[tuple, Table] = {}

    def table(
        self, name: str, schema: StructType | str, file_format: str | None = None
    ) -> Table:
        return Table(self.folder / name, schema, self._file_format(file_format))

    def keyed_table(
        self, name: str, schema: str, key: Sequence[str], row_weight: int = 1
    ) -> KeyedTable:
        return KeyedTable(self.folder / name, schema, key, row_weight)

    @cached_property
    def finished_steps(self) -> Table:
        """The commit log. Recording a step after writing all tables makes their changes visible atomically."""
        return Table(self.folder / FINISHED_STEPS, "step bigint")

    def has(self, name: str = "*") -> bool:
        """Return whether the named table (by default, any table) has been published."""
        return bool(self.folder.folders_matching(f"{name}/*/{COMMIT_MARKER}"))

    def read(self, name: str, schema: str, file_format: str | None = None) -> DataFrame:
        """Read the latest committed version of a published table with the given schema."""
        if not self.has(name):
            raise FileNotFoundError(
                f"no table {name} has been published in {self.folder.path}"
            )
        committed_step = self.finished_steps.last_step()
        table = open_table(self.folder / name, schema, self._file_format(file_format))
        return table.read(before=None if committed_step is None else committed_step + 1)

    def publish(
        self, name: str, df: DataFrame, file_format: str | None = None
    ) -> DataFrame:
        """Atomically overwrite a table and return a DataFrame that reads the written data."""
        # Reusing the Table instance lets a long-running job clean up the versions it has superseded.
        cache_key = name, df.schema.simpleString(), file_format
        table = self._published.setdefault(
            cache_key, self.table(name, df.schema, file_format)
        )
        published = table.replace(df)
        if not self.data_format.is_files:
            options = self.data_format.options_for(name)
            published.write.save(
                format=self.data_format.name, mode="overwrite", **options
            )
        return published

    def publish_all(self, **tables: DataFrame) -> list[DataFrame]:
        """Publish independent tables concurrently and return the published DataFrames in argument order."""
        writes = (partial(self.publish, name, df) for name, df in tables.items())
        return run_concurrently(self.spark, *writes)

    def _file_format(self, name: str | None) -> DataFormat:
        if name:
            return DataFormat(name)
        return self.data_format if self.data_format.is_files else DataFormat()
