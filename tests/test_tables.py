"""Tests for published tables, upserts and scratch storage."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import array, col, lit, raise_error, when

from reelrank.sources import keyed, scratch, tables
from reelrank.sources.formats import DataFormat
from reelrank.sources.site import Site
from reelrank.sources.store import Store
from tests.comparison import assert_same_rows

SCHEMA = "id bigint, value bigint"


def rows(spark, ids: range, value: int):
    return spark.range(ids.start, ids.stop, ids.step, 1).withColumn(
        "value", lit(value).cast("bigint")
    )


def test_failed_write_preserves_existing_table(spark, out_dir):
    store = Store(spark, out_dir)
    original_df = store.publish("numbers", rows(spark, range(1), 1))
    fail_on_last_row = when(col("id") == 8, raise_error("made-up")).otherwise(2)
    with pytest.raises(Exception, match="made-up"):
        store.publish("numbers", spark.range(9).withColumn("value", fail_on_last_row))
    assert_same_rows(store.read("numbers", SCHEMA), [(0, 1)])

    store.publish("numbers", rows(spark, range(1), 3))
    assert_same_rows(store.read("numbers", SCHEMA), [(0, 3)])
    assert_same_rows(original_df, [(0, 1)])


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json"])
def test_tables_round_trip_in_each_format(spark, out_dir, file_format):
    Store(spark, out_dir).publish("numbers", rows(spark, range(2), 5), file_format)
    assert_same_rows(
        Store(spark, out_dir).read("numbers", SCHEMA, file_format), [(0, 5), (1, 5)]
    )


def test_similar_movie_lists_are_written_in_small_row_groups(spark, out_dir):
    recs_df = rows(spark, range(1_000), 0).select(
        col("id").alias("src_mid"), array("id").alias("recs")
    )
    (file_path,) = Store(spark, out_dir).publish("lists", recs_df).inputFiles()
    assert pq.read_metadata(file_path).num_row_groups == 4


def test_small_lookup_scans_few_rows_despite_key_skew(
    spark, out_dir, monkeypatch, session_settings
):
    monkeypatch.setattr(keyed, "ROWS_PER_BUCKET", 200_000)
    monkeypatch.setattr(keyed, "ROWS_PER_GROUP", 500)
    table = Store(spark, out_dir).keyed_table(
        "seen", "uid bigint, mid bigint", ["uid", "mid"]
    )
    skewed_uid = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    table.seed(
        spark.range(300_000).select(skewed_uid.alias("uid"), col("id").alias("mid"))
    )

    lookup_keys = [
        (0, 3),
        (0, 299_997),
        *((key, key) for key in range(1, 300_000, 9_000)),
    ]
    session_settings({"spark.sql.adaptive.enabled": "false"})
    matched_df = table._matching(
        spark.createDataFrame(lookup_keys, "uid bigint, mid bigint"), table._parts()
    )
    assert_same_rows(matched_df.collect(), lookup_keys)
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert (
        len(lookup_keys)
        <= scan.metrics().apply("numOutputRows").value()
        <= 2 * 500 * len(lookup_keys)
    )


def test_connector_receives_options_without_path(spark, out_dir, monkeypatch):
    calls, original_save = [], DataFrameWriter.save

    def spy_save(writer, *args, **kwargs):
        calls.append((args, kwargs))
        original_save(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "save", spy_save)
    store = Store(spark, out_dir, DataFormat("noop", {"collection": "site_{table}"}))
    assert_same_rows(store.publish("numbers", rows(spark, range(1), 5)), [(0, 5)])
    assert calls[-1] == (
        (),
        {"format": "noop", "mode": "overwrite", "collection": "site_numbers"},
    )
    with pytest.raises(ValueError, match="path option"):
        DataFormat("delta", {"Path": out_dir})


def test_writer_deletes_only_its_own_superseded_parts(spark, out_dir, monkeypatch):
    monkeypatch.setattr(tables, "RETENTION_SECONDS", 0)
    store = Store(spark, out_dir)
    store.publish("numbers", rows(spark, range(1), 0))
    table = store.table("numbers", SCHEMA)
    part_dirs = table.paths()
    for value in range(1, 5):
        table.replace(rows(spark, range(1), value))
        part_dirs += table.paths()
    assert [Path(part_dir).exists() for part_dir in part_dirs] == [
        True,
        False,
        False,
        True,
        True,
    ]


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_discard(spark):
    with scratch.scratch_scope(spark, "test") as scratch_dir:
        (file_path,) = scratch.materialize(rows(spark, range(3), 1)).inputFiles()
    assert scratch_dir.path in file_path
    assert scratch_dir.path.startswith(
        spark.conf.get(scratch.CHECKPOINT_SETTING, "/").rstrip("/")
    )
    scratch_dir.discard()
    assert not scratch_dir.exists()


def test_cluster_without_checkpoint_dir_raises(spark, monkeypatch):
    monkeypatch.setattr(scratch, "_roots", {})
    monkeypatch.setattr(scratch, "CHECKPOINT_SETTING", "spark.unset.setting")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="all executors"):
        scratch.create_scratch_folder(spark, "test")


def test_dataframe_can_override_source_table(spark, odd_dir):
    schema = "_id string, score double, mid int, uid int, ts int"
    ratings_df = spark.createDataFrame([("x", 4.5, 2, 1, 9)], schema)
    site = Site(spark, [odd_dir, {"ratings": ratings_df}])
    assert site.table("ratings").dtypes == Site(spark, odd_dir).table("ratings").dtypes
    assert_same_rows(site.table("ratings"), [(1, 2, 4.5, 9)])
    assert not site.table("movies").isEmpty()


def test_missing_table_error_includes_table_name(spark, out_dir):
    with pytest.raises(FileNotFoundError, match="ratings"):
        Site(spark, out_dir).table("ratings")
    with pytest.raises(FileNotFoundError, match="counts"):
        Store(spark, out_dir).read("counts", SCHEMA)
