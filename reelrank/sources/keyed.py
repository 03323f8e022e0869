"""Merge-on-read streaming upsert sinks backed by plain Parquet files.

Each batch writes only the changed keys and readers keep the latest row per key, so write cost
scales with batch size rather than table size. Large parts are hash-partitioned on the first key
column and sorted into small row groups. Lookups prune buckets that none of the requested keys hash
to, and push the keys down to the Parquet reader to skip non-matching row groups.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, collect_set, expr, lit, max_by, struct

from reelrank.functions.scores import hash_bucket
from reelrank.operators.joins import attach, semi_join
from reelrank.sources.files import Location
from reelrank.sources.formats import DataFormat
from reelrank.sources.scratch import materialize, create_scratch_folder
from reelrank.sources.tables import Part, Table

# Marker file that identifies a table as keyed. Its path encodes the key columns.
KEY_MARKER = "_key/{}/_DECLARED"

ROWS_PER_BUCKET = 4_000_000
MAX_BUCKETS = 2**14

# A lookup broadcasts up to this many keys; beyond that, both sides are shuffled.
MAX_BROADCAST_KEYS = 1_000_000

# Maximum number of keys for predicate pushdown. With more keys, few row groups could be skipped.
MAX_PUSHED_KEYS = 50_000
ROWS_PER_GROUP = 20_000


class KeyedTable(Table):
    """A table with upsert semantics: a new row replaces all earlier rows with the same key.

    ``row_weight`` is the size of a row relative to a narrow row, and is used to size buckets.
    """

    def __init__(
        self, folder: Location, schema: str, key: Sequence[str], row_weight: int = 1
    ):
        super().__init__(folder, f"{schema}, deleted boolean")
        self.key = list(key)
        self.row_weight = row_weight

    def seed(self, df: DataFrame, size_proxy: DataFrame | None = None) -> None:
        """Initialize the table from ``df``, which may contain duplicate keys. No-op if the table exists.

        ``size_proxy`` is a DataFrame of about the same size that is cheaper to count.
        """
        if self.last_step() is None:
            n_rows = (df if size_proxy is None else size_proxy).count()
            self._commit(
                df.withColumn("deleted", lit(False)), 0, 0, self._n_buckets(n_rows)
            )

    def upsert(self, df: DataFrame, step: int) -> DataFrame:
        """Upsert one row per changed key and return the stored rows. Idempotent per step.

        A row whose optional ``deleted`` column is true is a tombstone that deletes its key.
        """
        if "deleted" not in df.columns:
            df = df.withColumn("deleted", lit(False))
        return _drop_tombstones(self.append(df, step)).drop("deleted")

    def read(self, before: int | None = None) -> DataFrame:
        return _drop_tombstones(super().read(before)).drop("deleted")

    def lookup(self, keys: DataFrame, before: int | None = None) -> DataFrame:
        """Return the rows matching ``keys``, whose columns are a prefix of the table's key."""
        return semi_join(self.covering(keys, before), keys, keys.columns)

    def covering(self, keys: DataFrame, before: int | None = None) -> DataFrame:
        """Return a small superset of the rows matching ``keys``. Unbucketed tables are returned in full."""
        if not self.is_bucketed(before):
            return self.read(before)
        return materialize(
            self._matching(materialize(keys.distinct()), self._parts(before))
        )

    def is_bucketed(self, before: int | None = None) -> bool:
        """Return whether any part has multiple buckets, allowing lookups to prune them."""
        return any(part.n_buckets > 1 for part in self._parts(before))

    def _matching(self, keys: DataFrame, parts: list[Part]) -> DataFrame:
        bucket_counts = dict(
            keys.groupBy(hash_bucket(MAX_BUCKETS, self.key[0])).count().collect()
        )
        n_keys = sum(bucket_counts.values())
        pushdown_filter = (
            _build_pushdown_filter(keys) if n_keys <= MAX_PUSHED_KEYS else lit(True)
        )
        if n_keys <= MAX_BROADCAST_KEYS:
            keys = broadcast(keys)

        def scan_matching_rows(part: Part) -> DataFrame:
            df = self._load(part).filter(pushdown_filter)
            if "bucket" in df.columns:
                bucket_ids = ", ".join(
                    sorted({str(bucket % part.n_buckets) for bucket in bucket_counts})
                )
                df = df.filter(f"bucket IN ({bucket_ids or 'NULL'})")
            return attach(df, keys, keys.columns, "left_semi").select(
                *self.schema.names
            )

        return _drop_tombstones(
            self._combine([scan_matching_rows(part) for part in parts])
        ).drop("deleted")

    def _combine(self, parts: list[DataFrame]) -> DataFrame:
        """Deduplicate the delta parts to the latest row per key, then merge them into the large base part."""
        if len(parts) < 2:
            return super()._combine(parts)
        columns = self.schema.names
        base, updates = parts[0], parts[-1]
        if len(parts) > 2:
            deltas = (
                df.withColumn("part_no", lit(i)) for i, df in enumerate(parts[1:])
            )
            by_key = reduce(DataFrame.union, deltas).groupBy(*self.key)
            updates = by_key.agg(
                max_by(struct(*columns), "part_no").alias("row")
            ).select("row.*")
        return (
            attach(base, updates, self.key, "left_anti").select(*columns).union(updates)
        )

    def _merge(self, parts: list[Part], is_whole_table: bool) -> None:
        scans = [self._scan(part) for part in parts]
        merged = (
            _drop_tombstones(self._combine(scans))
            if is_whole_table
            else self._combine(scans)
        )
        n_buckets = self._n_buckets(reduce(DataFrame.union, scans).count())
        output = merged.hint("rebalance") if n_buckets == 1 else merged
        self._commit(output, parts[0].first, parts[-1].last, n_buckets)

    def _write(self, df: DataFrame, path: str, n_buckets: int) -> None:
        (self.folder / KEY_MARKER.format(",".join(self.key))).touch()
        if n_buckets == 1:
            self._writer(df).save(path)
            return
        # Unlike a repartition, a rebalance splits a hot key's skewed bucket across several tasks.
        bucketed = df.withColumn("bucket", hash_bucket(n_buckets, self.key[0]))
        sorted_df = bucketed.hint("rebalance", "bucket").sortWithinPartitions(
            "bucket", *self.key
        )
        rows_per_group = max(ROWS_PER_GROUP // self.row_weight, 1)
        options = {"parquet.block.row.count.limit": rows_per_group}
        for column in self.key:
            options[f"parquet.bloom.filter.enabled#{column}"] = True
            options[f"parquet.bloom.filter.expected.ndv#{column}"] = rows_per_group
            options[f"parquet.bloom.filter.fpp#{column}"] = 1 / MAX_PUSHED_KEYS
        self._writer(sorted_df).options(**options).partitionBy("bucket").save(path)

    def _n_buckets(self, n_rows: int) -> int:
        """Return a power of two, so a key's bucket in any part can be derived from its ``MAX_BUCKETS`` bucket."""
        return min(
            MAX_BUCKETS, 1 << (n_rows * self.row_weight // ROWS_PER_BUCKET).bit_length()
        )


class KeySet(KeyedTable):
    """An append-only table of keys. Reads skip deduplication, so they may return duplicate keys."""

    def _combine(self, parts: list[DataFrame]) -> DataFrame:
        return Table._combine(self, parts)


def snapshot(df: DataFrame, key: str) -> KeyedTable:
    """Copy ``df`` to a keyed scratch table so batches can look up keys without a full scan."""
    table = KeyedTable(
        create_scratch_folder(df.sparkSession, "snapshot"), df.schema.toDDL(), [key]
    )
    table.seed(df)
    return table


def open_table(
    folder: Location, schema: str, data_format: DataFormat = DataFormat()
) -> Table:
    """Open a folder as a ``KeyedTable`` if it has a key marker, otherwise as a plain ``Table``."""
    for key in folder.folders_matching(KEY_MARKER.format("*")):
        return KeyedTable(folder, schema, key.split(","))
    return Table(folder, schema, data_format)


def _build_pushdown_filter(keys: DataFrame) -> Column:
    """Build a pushdown filter with an ``IN`` predicate per bigint column of ``keys``, which must be small."""
    columns = [name for name, dtype in keys.dtypes if dtype == "bigint"]
    value_sets = keys.select(*map(collect_set, columns)).first() if columns else []
    predicates = (
        f"{name} IN ({', '.join(map(str, values)) or 'NULL'})"
        for name, values in zip(columns, value_sets)
    )
    return expr(" AND ".join(predicates) or "true")


def _drop_tombstones(df: DataFrame) -> DataFrame:
    return df.filter(~col("deleted").eqNullSafe(True))
