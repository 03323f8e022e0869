"""Output tables with atomic commits and idempotent writes, so replaying a batch is safe.

Every write goes to a new directory, a *part*, which is visible only once its commit marker exists.
Writes are numbered by *step* (a version or micro-batch), and a part's name encodes the step range
it covers. It supersedes all parts within that range, so nothing is ever overwritten in place.
"""

from __future__ import annotations

import time
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from reelrank.sources.files import Location, ManagedFolder
from reelrank.sources.formats import DataFormat

COMMIT_MARKER = "_COMMITTED"

# An incrementally written table compacts its newest parts once it has this many.
MAX_PARTS = 12

# How long a superseded part is retained on disk for in-flight readers.
RETENTION_SECONDS = 600

# Similar-movie lists are uncapped, and those of related movies compress extremely well. With default
# options, thousands of full pages would be decoded at once, and a huge table could look broadcastable.
# Snappy's window is smaller than a full page, so it would store the same list again for each movie.
LONG_LIST_OPTIONS = {
    "parquet.block.row.count.limit": "256",
    "parquet.enable.dictionary": "false",
    "parquet.compression": "zstd",
}


@dataclass(frozen=True)
class Part:
    """A committed directory named ``<first step>-<last step>-<buckets>-<random suffix>``."""

    name: str
    first: int
    last: int
    n_buckets: int

    @classmethod
    def named(cls, name: str) -> Part:
        first_step, last_step, n_buckets, _ = name.split("-")
        return cls(name, int(first_step), int(last_step), int(n_buckets))


class Table:
    """A single-writer table that supports full overwrites and appends."""

    def __init__(
        self,
        folder: Location,
        schema: StructType | str,
        data_format: DataFormat = DataFormat(),
    ):
        self.spark = folder.spark
        self.folder = folder
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.data_format = data_format
        self._loaded: dict[Part, DataFrame] = {}
        self._written: dict[str, ManagedFolder] = {}
        self._hidden_since: dict[str, float] = {}

    def last_step(self) -> int | None:
        """Return the latest committed step, or None if the table has never been written."""
        return max((part.last for part in self._parts()), default=None)

    def paths(self) -> list[str]:
        """Return the directories of the current snapshot, for external readers."""
        return [f"{self.folder.path}/{part.name}" for part in self._parts()]

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current snapshot, or the one preceding the in-progress step ``before``."""
        return self._combine([self._scan(part) for part in self._parts(before)])

    def replace(self, df: DataFrame, step: int | None = None) -> DataFrame:
        """Overwrite the table and return its stored rows. An already committed step is skipped."""
        last_step = self.last_step()
        if step is None:
            step = 0 if last_step is None else last_step + 1
        if last_step is None or last_step < step:
            self._commit(df, 0, step)
        return self.read()

    def record(self, *values: int | str, step: int | None = None) -> None:
        """Overwrite the table with a single row, such as a job's progress metadata."""
        fields = zip(self.schema, values, strict=True)
        columns = (
            lit(value).cast(field.dataType).alias(field.name) for field, value in fields
        )
        self.replace(self.spark.range(1, numPartitions=1).select(*columns), step)

    def append(self, df: DataFrame, step: int) -> DataFrame:
        """Append a step's rows unless it is already committed, and return that step's stored rows."""
        parts = self._parts()
        for part in parts:
            if part.first == part.last == step:
                return self._scan(part)
        if parts and parts[-1].last >= step:
            raise ValueError(f"{self.folder.path} is already past step {step}")
        if len(parts) >= MAX_PARTS:
            self._merge_newest(parts)
        return self._scan(self._commit(df, step, step))

    def _parts(self, before: int | None = None) -> list[Part]:
        """List the committed parts that have not been superseded, oldest first."""
        committed = map(Part.named, self.folder.folders_matching(f"*/{COMMIT_MARKER}"))
        active_parts: list[Part] = []
        for part in sorted(
            committed, key=lambda part: (-part.last, part.first, part.name)
        ):
            upper_bound = active_parts[0].first if active_parts else before
            if upper_bound is None or part.last < upper_bound:
                active_parts.insert(0, part)
        return active_parts

    def _load(self, part: Part) -> DataFrame:
        """Load a part. Parts are immutable, so the file listing is reused across batches."""
        if part not in self._loaded:
            reader = self.spark.read.schema(self.schema).format(self.data_format.name)
            self._loaded[part] = reader.load(
                f"{self.folder.path}/{part.name}", **self.data_format.options
            )
        return self._loaded[part]

    def _scan(self, part: Part) -> DataFrame:
        return self._load(part).select(*self.schema.names)

    def _combine(self, part_dfs: list[DataFrame]) -> DataFrame:
        """Combine the parts' DataFrames, given oldest first, into the table's contents."""
        if not part_dfs:
            return self.spark.createDataFrame([], self.schema).limit(0)
        return reduce(DataFrame.union, part_dfs)

    def _merge_newest(self, parts: list[Part]) -> None:
        """Compact the newest parts of similar size, so large parts are rarely rewritten."""
        sizes = [(self.folder / part.name).size() for part in parts]
        start = len(parts) - 2
        while start > 0 and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        self._merge(parts[start:], is_whole_table=start == 0)

    def _merge(self, parts: list[Part], is_whole_table: bool) -> None:
        merged_df = self._combine([self._scan(part) for part in parts])
        self._commit(merged_df.hint("rebalance"), parts[0].first, parts[-1].last)

    def _commit(
        self, df: DataFrame, first_step: int, last_step: int, n_buckets: int = 1
    ) -> Part:
        folder = ManagedFolder(self.folder, f"{first_step}-{last_step}-{n_buckets}")
        self._write(df.select(*self.schema.names), folder.path, n_buckets)
        (folder / COMMIT_MARKER).touch()
        self._discard_expired()
        self._written[folder.name] = folder
        return Part.named(folder.name)

    def _write(self, df: DataFrame, path: str, n_buckets: int) -> None:
        self._writer(df).save(path)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        has_long_lists = {"src_mid", "recs"} <= set(df.columns)
        options = {
            **(LONG_LIST_OPTIONS if has_long_lists else {}),
            **self.data_format.options,
        }
        return df.write.format(self.data_format.name).options(**options)

    def _discard_expired(self) -> None:
        """Delete superseded parts past the retention period, but only those this instance wrote."""
        if not self._written:
            return
        now = time.monotonic()
        active_parts = self._parts()
        self._loaded = {
            part: df for part, df in self._loaded.items() if part in active_parts
        }
        for name in self._written.keys() - {part.name for part in active_parts}:
            # Always retain a newly superseded part: a replay of this step may need it.
            if now - self._hidden_since.setdefault(name, now) > RETENTION_SECONDS:
                self._written.pop(name).discard()
                del self._hidden_since[name]
