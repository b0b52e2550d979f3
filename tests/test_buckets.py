"""Keyed tables: a change writes its own buckets only, and every version stays readable."""

from __future__ import annotations

import tempfile
from dataclasses import replace

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from rookery.operators.players import change_sums, player_stats_from_games, player_sums, stats_from_sums
from rookery.sources.buckets import KeyedTable, buckets_for
from rookery.sources.tables import read_table
from tests.conftest import rows_of


@pytest.fixture
def table(spark):
    rows = spark.range(1000).select(F.col("id").cast("string").alias("k"), F.lit(0).alias("v"))
    rows = rows.unionByName(spark.createDataFrame([(None, 0)], "k string, v int"))
    table = KeyedTable(spark, tempfile.mkdtemp(prefix="rookery-buckets-"), ("k",), rows.schema, 100)
    table.start(rows)
    return table


def test_a_change_writes_only_its_buckets(spark, table):
    before = table._folders(None)
    change = spark.createDataFrame([("7", 1), ("new", 2)], "k string, v int")
    gone = spark.createDataFrame([("8",), (None,)], "k string")
    touched = table.touch(change.select("k").unionByName(gone))
    table.replace(1, touched, change)
    after = table._folders(None)
    written = {bucket for bucket in after if after[bucket] != before.get(bucket)}
    assert written <= touched.buckets and len(touched.buckets) <= 4
    found = {r.k: r.v for r in table.read().collect()}
    assert found == {str(k): int(k == 7) for k in range(1000) if k != 8} | {"new": 2}
    assert {r.k for r in table.read(touched).collect()} == {"7", "new"}
    # The version before is still there, missing key included.
    assert table.read(before=1).count() == 1001
    assert {r.k for r in table.read(touched, before=1).collect()} == {"7", "8", None}


def test_a_repeated_write_gives_the_same_version(spark, table):
    change = spark.createDataFrame([("7", 1)], "k string, v int")
    touched = table.touch(change)
    table.replace(1, touched, change)
    table.replace(1, touched, change)
    assert table.read().groupBy("v").count().orderBy("v").collect() == [(0, 1000), (1, 1)]


def test_a_change_stores_only_the_replaced_keys(spark):
    rows = spark.range(1000).select(F.col("id").cast("string").alias("k"), F.lit(0).alias("v"))
    table = KeyedTable(spark, tempfile.mkdtemp(prefix="rookery-buckets-"), ("k",), rows.schema, 2)
    table.start(rows)
    before = table._folders(None)
    change = rows.where("k < 10").withColumn("v", F.lit(1))
    table.replace(1, table.touch(rows.where("k < 20")), change)
    new = [path for bucket, paths in table._folders(None).items() for path in paths if path not in before[bucket]]
    # Ten new rows, and a mark for each of the twenty keys.
    assert spark.read.parquet(*new).count() == 30
    assert table.read().groupBy("v").count().orderBy("v").collect() == [(0, 980), (1, 10)]


def test_a_bucket_with_many_changes_is_written_anew(spark, table, monkeypatch):
    monkeypatch.setattr("rookery.sources.buckets.MOST_FOLDERS", 3)
    expected = {str(k): 0 for k in range(1000)} | {None: 0}
    table = replace(table, root=tempfile.mkdtemp(prefix="rookery-buckets-"), buckets=2)
    table.start(spark.createDataFrame(list(expected.items()), table.schema))
    for version in range(1, 6):
        gone = [None, "5"] if version == 3 else [str(version)]
        change = {"7": version, f"new{version}": version}
        touched = table.touch(spark.createDataFrame([(k,) for k in [*gone, *change]], "k string"))
        table.replace(version, touched, spark.createDataFrame(list(change.items()), table.schema))
        expected = {k: v for k, v in expected.items() if k not in gone} | change
        assert max(map(len, table._folders(None).values())) <= 3
        assert sorted(table.read().collect(), key=str) == sorted(expected.items(), key=lambda kv: str(Row(k=kv[0], v=kv[1])))


def test_empty_tables(spark):
    table = KeyedTable(spark, tempfile.mkdtemp(prefix="rookery-buckets-"), ("k",), spark.range(1).toDF("k").schema, 8)
    assert table.read().count() == 0
    nothing = spark.range(0).toDF("k")
    table.start(nothing)
    table.replace(1, table.touch(nothing), nothing)
    assert table.read().count() == 0


def test_the_number_of_buckets_follows_the_size():
    assert buckets_for(0) == 8 and buckets_for(10**9) == 20_000


def test_statistics_follow_signed_changes(spark, data_dir):
    games = read_table(spark, f"{data_dir}/odd", "games")
    old = games.where("pmod(hash(game_id), 3) = 0")
    new = old.withColumn("white_username", F.col("black_username")).withColumn("outcome", F.lit("draw"))
    kept = games.where("pmod(hash(game_id), 3) != 0")
    changed = change_sums(player_sums(games), old, new)
    expected = player_stats_from_games(kept.unionByName(new))
    assert rows_of(stats_from_sums(changed).collect()) == rows_of(expected.collect())
