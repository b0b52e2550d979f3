"""What was known about both players before a game began, to train outcome models on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rookery.operators.players import player_sides
from rookery.operators.sequences import totals_before

_SECOND = 1_000_000
_DAY = 86_400 * _SECOND
_FORM = 30 * _DAY


def _micros(ts: str) -> Column:
    return F.unix_micros(F.col(ts).cast("timestamp"))


def pregame_features(games: DataFrame) -> DataFrame:
    """Per game, each side's record from games that ended before this one began.

    A game begins ``duration_minutes`` before its end, or at its end if that is
    not positive.  Form is the mean score of the 30 days before; it is the
    difference of two running totals, so no game is paired with its history.
    """
    all_games = F.lit("")
    one_opponent = F.concat(F.lit("="), F.col("opponent"))  # never equal to all_games
    length = (F.greatest(F.col("duration_minutes"), F.lit(0)) * F.lit(60 * _SECOND)).cast("bigint")
    begun = games.withColumn("begin", _micros("end_time") - length)
    sides = player_sides(begun, ["end_time", "begin"])

    half_points = F.when(F.col("outcome") == "win", 2).when(F.col("outcome") == "loss", 0).otherwise(1)
    history = sides.select(
        "username",
        F.explode(F.array(all_games, one_opponent)).alias("scope"),
        _micros("end_time").alias("at"),
        F.lit(1).alias("n"),
        half_points.alias("half_points"),
    )
    is_white = F.col("side") == "white"
    asked = F.array(
        F.struct(all_games.alias("scope"), F.col("begin").alias("at"), F.col("side").alias("part")),
        F.struct(all_games.alias("scope"), (F.col("begin") - _FORM).alias("at"), F.concat("side", F.lit("_old")).alias("part")),
        F.struct(one_opponent.alias("scope"), F.col("begin").alias("at"), F.when(is_white, F.lit("met")).alias("part")),
    )
    points = sides.select("game_id", "username", F.inline(asked)).where(F.col("part").isNotNull())
    found = totals_before(points, history, ["username", "scope"], ["n", "half_points"], _DAY)

    parts = ["white", "white_old", "black", "black_old", "met"]
    known = F.struct("n", "half_points", "last_at", "at")
    rows = found.groupBy("game_id").agg(*(F.max(F.when(F.col("part") == p, known)).alias(p) for p in parts))

    def games_of(part: str) -> Column:
        return F.coalesce(F.col(f"{part}.n"), F.lit(0)).cast("bigint")

    def score(points: Column, n: Column) -> Column:
        return F.when(n > 0, points / (n * 2))

    def form(side: str) -> Column:
        now, old = F.col(side), F.col(f"{side}_old")
        return score(now["half_points"] - old["half_points"], now["n"] - old["n"]).alias(f"{side}_form")

    def idle_hours(side: str) -> Column:
        return ((F.col(f"{side}.at") - F.col(f"{side}.last_at")) / F.lit(3600.0 * _SECOND)).alias(f"{side}_idle_hours")

    return rows.select(
        "game_id",
        games_of("white").alias("white_games"),
        games_of("black").alias("black_games"),
        form("white"),
        form("black"),
        idle_hours("white"),
        idle_hours("black"),
        games_of("met").alias("met_games"),
        score(F.col("met.half_points"), F.col("met.n")).alias("met_score"),
    )


# Reference SQL (DuckDB, over views named like the tables) -----------------------

PREGAME_FEATURES_SQL = """
WITH g AS (
  SELECT *, end_time - to_microseconds(CAST(greatest(duration_minutes, 0) * 60000000 AS BIGINT)) AS begin FROM games),
h AS (
  SELECT white_username AS u, black_username AS o, end_time AS t,
         CASE outcome WHEN 'win' THEN 1.0 WHEN 'loss' THEN 0.0 ELSE 0.5 END AS s FROM games
  UNION ALL
  SELECT black_username, white_username, end_time,
         CASE outcome WHEN 'win' THEN 0.0 WHEN 'loss' THEN 1.0 ELSE 0.5 END FROM games),
w AS (
  SELECT game_id, COUNT(u) AS n, AVG(s) FILTER (WHERE t >= begin - INTERVAL 30 DAY) AS form,
         (epoch_us(any_value(begin)) - epoch_us(MAX(t))) / 3600000000.0 AS idle,
         COUNT(u) FILTER (WHERE o = black_username) AS met, AVG(s) FILTER (WHERE o = black_username) AS met_score
  FROM g LEFT JOIN h ON u = white_username AND t < begin GROUP BY game_id),
b AS (
  SELECT game_id, COUNT(u) AS n, AVG(s) FILTER (WHERE t >= begin - INTERVAL 30 DAY) AS form,
         (epoch_us(any_value(begin)) - epoch_us(MAX(t))) / 3600000000.0 AS idle
  FROM g LEFT JOIN h ON u = black_username AND t < begin GROUP BY game_id)
SELECT game_id, w.n, b.n, CAST(w.form AS DOUBLE), CAST(b.form AS DOUBLE), CAST(w.idle AS DOUBLE), CAST(b.idle AS DOUBLE),
       w.met, CAST(w.met_score AS DOUBLE)
FROM w JOIN b USING (game_id)
"""
