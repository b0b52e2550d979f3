"""Field-level raw merge, whole-row games upsert and statistics upsert."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F
from rookery.operators.players import load_player_stats, player_stats_from_games
from rookery.operators.validate import check_games, typed_valid
from rookery.plans import catalog
from rookery.sources.tables import read_table

RAW_SCHEMA = (
    "url string, game_id string, payload string, source_username string, source_period string, "
    "extraction_timestamp timestamp_ntz"
)
T0 = dt.datetime(2024, 1, 1)


def incoming(spark, rows):
    frame = spark.createDataFrame(
        [(u, g, json.dumps(d), s, p, seq, pos) for u, g, d, s, p, seq, pos in rows],
        "url string, game_id string, doc string, source_username string, source_period string, "
        "request_seq bigint, position int",
    )
    return frame.withColumn("document", F.parse_json("doc")).drop("doc")


def test_stats_upsert_keeps_players_not_in_games(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    games = read_table(spark, root, "games")
    stored = read_table(spark, root, "player_stats")
    fresh = player_stats_from_games(games)
    out = load_player_stats(games, stored)
    names = {r["username"] for r in out.select("username").collect()}
    assert names == {r["username"] for r in stored.select("username").collect()} | {
        r["username"] for r in fresh.select("username").collect()
    }
    assert out.count() == len(names)


def test_statistics_laws(spark, data_dir):
    games = read_table(spark, f"{data_dir}/odd", "games")
    stats = player_stats_from_games(games)
    both_named = games.where("white_username IS NOT NULL AND black_username IS NOT NULL").count()
    one_named = games.where("(white_username IS NULL) <> (black_username IS NULL)").count()
    assert stats.agg(F.sum("total_games")).first()[0] == 2 * both_named + one_named
    sums = stats.agg(
        F.sum(F.round(F.col("win_rate") * F.col("total_games"))),
        F.sum(F.round(F.col("loss_rate") * F.col("total_games"))),
    ).first()
    assert sums[0] == sums[1]
    off = stats.where(F.abs(F.col("win_rate") + F.col("loss_rate") + F.col("draw_rate") - 1) > 0.0002)
    assert off.count() == 0
