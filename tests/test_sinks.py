"""Tests that writes to reports and stored tables are atomic."""

import csv
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import hypothesis
import pyarrow.parquet as pq
import pytest
from pyarrow.csv import read_csv
from pyspark.sql import functions as F
from hourbook.functions.chance import SHUFFLE_HASH
from hourbook.sinks import table as table_module
from hourbook.sinks.table import KeyedTable, StoredTable
from hourbook.sinks.versions import VersionedDestination
from hourbook.workspace import materialize, scratch_scope, shared_folder

# Synthetic strings that CSV writers and readers are known to alter in a round trip.
EDGE_CASE_STRINGS = [
    " padded ",
    "a,b",
    'say "hi"',
    '"',
    '""',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "cr\r",
]
EDGE_CASE_STRINGS += [
    "\r\n",
    "\n",
    "#note",
    "\\N",
    "null",
    "",
    None,
    "﻿mark",
    "é東京🙂",
    "\0",
]
EDGE_CASE_STRINGS += ["x" * 70_000]


def make_range_df(spark, num_rows):
    return spark.range(num_rows).select(
        "id", (F.col("id") % 3).cast("string").alias("part")
    )


def make_failing_df(spark):
    """Return a DataFrame that fails a task after some rows have been written."""
    return spark.range(0, 100, 1, 4).selectExpr(
        "if(id = 99, raise_error('lost'), id) AS id", "'0' AS part"
    )


def ids(df):
    return sorted(int(row.id) for row in df.collect())


def read_csv_files(report):
    for path in sorted(Path(report.csv_path).glob("*.csv")):
        with path.open(encoding="utf-8", newline="") as file:
            yield list(csv.reader(file))


def read_stored_ids(folder):
    """Return two sorted lists: the IDs in all Parquet files and in all CSV files under a folder."""
    parquet_tables = [pq.read_table(path) for path in Path(folder).rglob("*.parquet")]
    csv_tables = [read_csv(path) for path in Path(folder).rglob("*.csv")]
    return [
        sorted(n for table in tables for n in table["id"].to_pylist())
        for tables in (parquet_tables, csv_tables)
    ]


def test_latest_version_lookup_handles_rollover_and_ignores_temp_files(spark, output):
    destination = VersionedDestination(spark, output)
    destination.version = 998
    for _ in range(2):
        destination.publish(lambda folder: {"folders": [folder]})
    destination.folder.create_text("_versions/00002/000.json.unfinished.tmp", "{")
    reopened = VersionedDestination(spark, output)
    assert (reopened.version, reopened.manifest) == (1000, destination.manifest)


def test_replace_partitions_overwrites_or_clears_only_target_partitions(spark, output):
    table = StoredTable(spark, output, partition_by="part")
    table.replace(make_range_df(spark, 9))
    table.replace_partitions(make_range_df(spark, 1), {"0", "1"})
    assert ids(table.read()) == [0, 2, 5, 8]
    assert table.partitions(written_after=1) == {"0"}
    assert (
        table.read().dtypes
        == table.read({"absent"}).dtypes
        == make_range_df(spark, 0).dtypes
    )


def test_failed_writes_leave_table_unchanged(spark, output):
    table = StoredTable(spark, output, partition_by="part")
    table.replace(make_range_df(spark, 3), step=1)
    with pytest.raises(ValueError, match="outside the partitions"):
        table.replace_partitions(make_range_df(spark, 2), {"0"}, step=2)
    with pytest.raises(ValueError, match="has the columns"):
        table.append(make_range_df(spark, 2).withColumn("id", F.lit("text")), step=2)
    with pytest.raises(Exception, match="lost"):
        table.append(make_failing_df(spark), step=2)
    reopened = StoredTable(spark, output, partition_by="part")
    assert (ids(reopened.read()), reopened.notes) == ([0, 1, 2], {"step": 1})


def test_fragmented_partitions_are_compacted(spark, output, monkeypatch):
    monkeypatch.setattr(table_module, "MAX_PIECES", 2)
    table = StoredTable(spark, output, partition_by="part")
    for num_rows in (3, 1, 1):
        table.append(make_range_df(spark, num_rows))
    table.compact_partitions()
    assert (len(table.folders), ids(table.read())) == (3, [0, 0, 0, 1, 2])


def test_upserts_and_deletes_match_dict_semantics(spark, output, monkeypatch):
    monkeypatch.setattr(table_module, "MAX_PIECES", 3)
    expected = {}
    for batch in (
        {1: 1, 2: 2, 3: 3},
        {1: None, 2: -1},
        {},
        {3: -1, 4: -1},
        {2: 5},
        {3: 6, 1: 7},
    ):
        table = KeyedTable(spark, output, ["key"])
        batch_df = spark.createDataFrame(list(batch.items()), "key long, value long")
        table.upsert(batch_df, delete_if=F.col("value") < 0)
        expected = {
            key: value for key, value in (expected | batch).items() if value != -1
        }
        assert sorted(table.read().collect()) == sorted(expected.items())
    assert table.read(matching=spark.sql("SELECT 2L AS key")).collect() == [(2, 5)]


def test_keyed_table_reads_and_compacts_only_affected_partitions(
    spark, output, monkeypatch
):
    monkeypatch.setattr(table_module, "MAX_PIECES", 2)
    table = KeyedTable(spark, output, ["id"], part=F.col("id") % 3)
    for num_rows in (9, 1, 1):
        table.upsert(make_range_df(spark, num_rows))
    assert ids(table.read()) == list(range(9))
    assert all(
        "key_part=0" in file
        for file in table.read(make_range_df(spark, 1)).inputFiles()
    )
    assert StoredTable(spark, output).partitions(written_after=1) == {"0"}
    assert len(VersionedDestination(spark, output).unused_folders()) == 1


def test_bucket_assignment_is_stable_when_reopened_with_different_hash(spark, output):
    KeyedTable(spark, output, ["id"], bucket_hash=SHUFFLE_HASH).upsert(
        make_range_df(spark, 20)
    )
    KeyedTable(spark, output, ["id"]).upsert(make_range_df(spark, 20))
    assert (
        StoredTable(spark, output).read().select("id", "key_part").distinct().count()
        == 20
    )


def test_table_without_hash_metadata_uses_default_hash(spark, output):
    KeyedTable(spark, output, ["id"]).upsert(make_range_df(spark, 20))
    destination = VersionedDestination(spark, output)
    destination.publish(
        lambda _: destination.manifest | {"notes": {"upserts": 1, "buckets": 4}}
    )
    KeyedTable(spark, output, ["id"], bucket_hash=SHUFFLE_HASH).upsert(
        make_range_df(spark, 20)
    )
    assert (
        StoredTable(spark, output)
        .read()
        .filter("key_part = pmod(xxhash64(id), 4)")
        .count()
        == 40
    )


def test_materialize_writes_to_shared_folder(spark):
    files = materialize(make_range_df(spark, 3)).inputFiles()
    assert files and all(
        shared_folder(spark).removeprefix("file:") in path for path in files
    )


def test_scratch_scope_deletes_only_files_created_in_scope(spark):
    existing_df = materialize(make_range_df(spark, 2))
    with scratch_scope(spark):
        scratch_uri = materialize(make_range_df(spark, 2)).inputFiles()[0]
        assert Path(urlparse(scratch_uri).path).exists()
    assert not Path(urlparse(scratch_uri).path).exists()
    assert ids(existing_df) == ids(materialize(existing_df)) == [0, 1]


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))
