"""Shards of exact sizes, and draws that follow the distribution of a uniform shuffle."""

from __future__ import annotations

from math import comb

import numpy as np
import pytest
from pyspark.sql import functions as F

from rookery.llm import sharding


@pytest.mark.parametrize("shards", [1, 3, 24])
def test_every_row_gets_one_place(odd_docs, shards):
    docs = odd_docs.unionByName(odd_docs).withColumn("slot", F.lit("old"))
    placed = sharding.shuffle_into_shards(docs, shards, seed=4)
    assert placed.columns == [c for c in docs.columns if c != "slot"] + ["shard", "slot"]
    rows = placed.collect()
    assert sorted((r.doc_id, r.text or "") for r in rows) == sorted((r.doc_id, r.text or "") for r in docs.collect())
    total = len(rows)
    for shard in range(shards):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(total // shards + (shard < total % shards)))
    again = sharding.shuffle_into_shards(docs, shards, seed=4).collect()
    assert sorted(map(str, again)) == sorted(map(str, rows))


def test_empty_table(no_docs):
    assert sharding.shuffle_into_shards(no_docs).count() == 0


def test_rows_are_mixed(spark, monkeypatch):
    monkeypatch.setattr(sharding, "ORDERED_TOGETHER", 500)
    placed = sharding.shuffle_into_shards(spark.range(0, 40_000, 1, 7), 8, seed=1, stored=True).toPandas()
    for shard, part in placed.groupby("shard"):
        assert sorted(part.slot) == list(range(5000))
        # A uniform order has no correlation with the input: 5 standard deviations are 0.07.
        assert abs(np.corrcoef(part.slot, part.id)[0, 1]) < 0.07
        # Each seventh of the input sends about a seventh of the shard; the counts vary by about 25.
        assert np.abs(np.bincount(part.id * 7 // 40_000) - 5000 / 7).max() < 130


def test_counts_add_up_and_vary_as_they_should():
    sizes = np.array([5, 0, 9, 1, 6])
    starts, shards = np.cumsum([0, *sizes]), np.array([7, 7, 7])
    seen = []
    for seed in range(4000):
        matrix = np.array([sharding.partition_counts(starts, k, shards, seed) for k in range(5)])
        assert (matrix.sum(axis=1) == sizes).all() and (matrix.sum(axis=0) == shards).all()
        seen.append(matrix[2, 1])
    # Of 21 rows, 9 come from this partition and 7 go to the shard.
    expected = [comb(9, k) * comb(12, 7 - k) / comb(21, 7) for k in range(8)]
    assert np.abs(np.bincount(seen, minlength=8) / 4000 - expected).max() < 0.035


def test_large_populations_follow_the_same_distribution(monkeypatch):
    rng = np.random.default_rng(2)
    plain = [sharding.draw_good(rng, 900, 1500, 700) for _ in range(20_000)]
    monkeypatch.setattr(sharding, "_NUMPY_LIMIT", 0)
    inverted = [sharding.draw_good(rng, 900, 1500, 700) for _ in range(20_000)]
    assert abs(np.mean(plain) - np.mean(inverted)) < 0.5
    assert abs(np.std(plain) / np.std(inverted) - 1) < 0.03
    assert [sharding.draw_good(rng, *case) for case in [(5, 0, 3), (0, 5, 3), (5, 5, 10), (5, 5, 0)]] == [3, 0, 5, 0]
    monkeypatch.undo()
    huge = [sharding.draw_good(rng, 10**11, 3 * 10**11, 10**10) for _ in range(50)]
    assert abs(np.mean(huge) / 2.5e9 - 1) < 1e-4


def test_a_table_that_changes_between_readings_stops_the_job():
    with pytest.raises(ValueError):
        sharding.draw_counts(np.random.default_rng(0), np.array([1, 1]), 3)
