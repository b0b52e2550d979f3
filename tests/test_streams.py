"""Streams over split input, stopped and restarted, end equal to the batch queries."""

from __future__ import annotations

import json
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rookery.operators.players import player_stats_from_games
from rookery.operators.validate import check_games, reject_reason_summary, typed_valid
from rookery.sources.tables import read_table
from rookery.streaming import monitors, refresh
from tests.conftest import rows_of


def split_table(source: str, target: str, parts: int) -> list[str]:
    """Write a Parquet table as ``parts`` files in a fresh folder, rows in reverse order."""
    table = pq.read_table(source)
    table = table.take(list(range(table.num_rows - 1, -1, -1)))
    os.makedirs(target)
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = f"{target}/part-{i}.parquet"
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return paths


@pytest.fixture(scope="module")
def work():
    return tempfile.mkdtemp(prefix="rookery-stream-test-")


def staged(folder: str, names: list[str]):
    """Move the listed split files into a watched folder (a new arrival)."""
    os.makedirs(folder, exist_ok=True)
    for path in names:
        os.rename(path, f"{folder}/{os.path.basename(path)}")


def test_raw_monitors_equal_batch(spark, data_dir, work):
    source = f"{data_dir}/odd/raw_games.parquet"
    parts = split_table(source, f"{work}/raw_parts", 3)
    watched = f"{work}/raw_in"
    staged(watched, parts[:2])
    args = dict(max_files_per_trigger=1)
    monitors.run_reject_monitor(spark, watched, f"{work}/rej", f"{work}/rej_ck", **args)
    staged(watched, parts[2:])
    got = monitors.run_reject_monitor(spark, watched, f"{work}/rej", f"{work}/rej_ck", **args)
    raw = read_table(spark, f"{data_dir}/odd", "raw_games")
    assert rows_of(got.collect()) == rows_of(reject_reason_summary(raw).collect())

    hourly = monitors.run_hourly_counts(spark, watched, f"{work}/hr", f"{work}/hr_ck", **args)
    valid = typed_valid(check_games(raw))
    want = valid.groupBy(F.date_trunc("hour", "end_time").alias("w"), "time_class").count()
    assert rows_of(hourly.collect()) == rows_of(want.collect())

    stats = monitors.run_player_stats(spark, watched, f"{work}/ps", f"{work}/ps_ck", **args)
    best = valid.groupBy("game_id").agg(
        F.max_by(F.struct(*valid.columns), F.struct("extraction_timestamp", "url")).alias("r")
    ).select("r.*")
    expected = player_stats_from_games(best)
    assert rows_of(stats.collect()) == rows_of(expected.collect())


def test_replayed_batches_change_nothing(spark, data_dir, work):
    from rookery.sources.tables import committed_snapshots
    from rookery.streaming.common import snapshot_sink

    rows = spark.createDataFrame([("a", 1)], "k string, n long")
    sink = snapshot_sink(f"{work}/replay_sink")
    sink(rows, 0)
    sink(spark.createDataFrame([("changed", 2)], "k string, n long"), 0)
    snapshots = committed_snapshots(spark, f"{work}/replay_sink")
    assert len(snapshots) == 1
    assert [tuple(r) for r in spark.read.parquet(snapshots[0][1]).collect()] == [("a", 1)]

    root = f"{data_dir}/sf0.001"
    t = lambda name: read_table(spark, root, name)
    out = f"{work}/replay_refresh"
    batch = t("archive_responses")
    refresh.refresh_batch(spark, batch, 0, t("fetch_requests"), t("raw_games"), None, None, out)
    first = committed_snapshots(spark, f"{out}/raw_games")
    refresh.refresh_batch(spark, batch, 0, t("fetch_requests"), t("raw_games"), None, None, out)
    assert committed_snapshots(spark, f"{out}/raw_games") == first
    assert len(committed_snapshots(spark, f"{out}/landed_responses")) == 1


def test_a_micro_batch_writes_only_the_documents_it_changes(spark, data_dir, work):
    from rookery.sources.archives import incoming_documents

    t = lambda name: read_table(spark, f"{data_dir}/sf0.001", name)
    found = incoming_documents(t("archive_responses"), t("fetch_requests")).where("url IS NOT NULL")
    seq, urls = found.groupBy("request_seq").agg(F.count_distinct("url")).orderBy("request_seq").first()
    out = f"{work}/one_reply"
    batch = t("archive_responses").where(F.col("request_seq") == seq)
    refresh.refresh_batch(spark, batch, 0, t("fetch_requests"), t("raw_games"), None, None, out)
    # The merged document of each url, and the mark that it replaces the stored one.
    assert spark.read.parquet(f"{out}/raw_games/rows/v=000000000001-*").count() == 2 * urls


def test_monitor_keeps_running_and_picks_up_new_files(spark, data_dir, work):
    import time

    from rookery.sources.tables import latest_snapshot

    parts = split_table(f"{data_dir}/odd/raw_games.parquet", f"{work}/live_parts", 2)
    watched = f"{work}/live_in"
    staged(watched, parts[:1])
    query = monitors.start_monitor(spark, "rejects", watched, f"{work}/live_out", f"{work}/live_ck", "1 second")
    try:
        query.processAllAvailable()
        staged(watched, parts[1:])
        time.sleep(2)
        query.processAllAvailable()
    finally:
        query.stop()
    got = spark.read.parquet(latest_snapshot(spark, f"{work}/live_out")[1])
    raw = read_table(spark, f"{data_dir}/odd", "raw_games")
    assert rows_of(got.collect()) == rows_of(reject_reason_summary(raw).collect())


def test_best_wins_follow_new_games(spark, data_dir, work):
    from rookery.operators.reports import best_wins_all

    parts = split_table(f"{data_dir}/odd/games.parquet", f"{work}/games_parts", 3)
    watched = f"{work}/games_in"
    staged(watched, parts[:1])
    monitors.run_best_wins(spark, watched, f"{work}/bw", f"{work}/bw_ck", 1)
    staged(watched, parts[1:])
    got = monitors.run_best_wins(spark, watched, f"{work}/bw", f"{work}/bw_ck", 1)
    games = read_table(spark, f"{data_dir}/odd", "games")
    want = rows_of(best_wins_all(games).collect())
    assert rows_of(got.collect()) == want
    monitors.refresh_best_wins(games, 2, f"{work}/bw")  # a replayed batch
    assert rows_of(monitors.run_best_wins(spark, watched, f"{work}/bw", f"{work}/bw_ck", 1).collect()) == want
