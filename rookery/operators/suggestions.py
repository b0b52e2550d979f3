"""New opponents of about equal strength."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rookery.operators.players import player_sides
from rookery.operators.sequences import numbered
from rookery.operators.year_review import NAMELESS

# Neighbours in the line of players that are looked up together.
_BLOCK = 64


def current_ratings(games: DataFrame) -> DataFrame:
    """Each named player's latest positive rating per time class."""
    sides = player_sides(games, ["end_time", "time_class"])
    known = sides.where((F.col("rating") > 0) & ~F.col("username").isin(NAMELESS) & F.col("time_class").isNotNull())
    return known.groupBy("time_class", "username").agg(
        F.max_by("rating", F.struct("end_time", "game_id", "side")).alias("rating")
    )


def _block(position: Column) -> Column:
    return F.floor(position / F.lit(_BLOCK))


def opponent_suggestions(games: DataFrame, k: int = 5) -> DataFrame:
    """Per player and time class, the ``k`` players of closest rating they have never met.

    Players of a time class stand in two rows by rating, upwards and downwards.  A
    player who met m others needs to look at no more than the next k + m in each,
    since at most m of those drop out; so the work grows with players and games,
    not with pairs of players, and no candidate is missed.
    """
    rated = current_ratings(games)
    pair = F.array(
        F.struct(F.col("white_username").alias("username"), F.col("black_username").alias("opponent")),
        F.struct(F.col("black_username").alias("username"), F.col("white_username").alias("opponent")),
    )
    met = games.select(F.inline(pair)).where("username is not null and opponent is not null").distinct()
    n_met = met.groupBy("username").agg(F.count(F.lit(1)).alias("n_met"))
    spelling = F.lower("username").alias("spelling")
    n_alike = rated.groupBy("time_class", spelling).agg(F.count(F.lit(1)).alias("n_alike"))

    upwards = numbered(rated, "time_class", [F.col("rating").asc(), F.col("username").asc()])
    downwards = numbered(rated, "time_class", [F.col("rating").desc(), F.col("username").asc()])
    same_rating = ["time_class", "rating"]
    # Upwards from the first player of equal rating, downwards from the first of a lower one.
    starts = upwards.groupBy(*same_rating).agg(F.min("position").alias("up")).join(
        downwards.groupBy(*same_rating).agg((F.max("position") + 1).alias("down")), same_rating
    )
    players = (
        rated.join(starts, same_rating)
        .join(n_met, "username", "left")
        .withColumn("spelling", F.lower("username"))
        .join(n_alike, ["time_class", "spelling"])
        .withColumn("reach", F.coalesce("n_met", F.lit(0)) + F.col("n_alike") + F.lit(k))
    )
    ways = F.inline(
        F.array(
            F.struct(F.lit("up").alias("way"), F.col("up").alias("first")),
            F.struct(F.lit("down").alias("way"), F.col("down").alias("first")),
        )
    )
    who = ["time_class", "username", "rating"]
    last = F.col("first") + F.col("reach") - 1
    # A player asks for whole blocks of neighbours: one row for a few dozen of them.
    wanted = players.select(*who, "reach", ways).select(
        *who, "way", "first", last.alias("last"), F.explode(F.sequence(_block(F.col("first")), _block(last))).alias("block")
    )
    line = upwards.withColumn("way", F.lit("up")).unionByName(downwards.withColumn("way", F.lit("down")))
    other = F.struct("position", F.col("username").alias("opponent"), F.col("rating").alias("opponent_rating"))
    blocks = line.groupBy("time_class", "way", _block(F.col("position")).alias("block")).agg(F.collect_list(other).alias("others"))
    near = (
        wanted.join(blocks, ["time_class", "way", "block"])
        .select(*who, "first", "last", F.inline("others"))
        .where(F.col("position").between(F.col("first"), F.col("last")))
        .where(F.lower("username") != F.lower("opponent"))
        .join(met, ["username", "opponent"], "left_anti")
        .withColumn("gap", F.abs(F.col("rating") - F.col("opponent_rating")))
    )
    rank = F.row_number().over(Window.partitionBy("username", "time_class").orderBy("gap", "opponent"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select(
        "username", "time_class", "rank", "opponent", "opponent_rating", "gap"
    )


# Reference SQL (DuckDB, over views named like the tables) -----------------------

OPPONENT_SUGGESTIONS_SQL = """
WITH s AS (
  SELECT white_username AS u, white_rating AS r, end_time AS t, game_id AS g, 'white' AS side, time_class AS c FROM games
  UNION ALL SELECT black_username, black_rating, end_time, game_id, 'black', time_class FROM games),
p AS (SELECT u, c, arg_max(r, (t, g, side)) AS r FROM s WHERE r > 0 AND u NOT IN ('unknown', 'None') GROUP BY u, c),
met AS (SELECT white_username AS a, black_username AS b FROM games UNION SELECT black_username, white_username FROM games)
SELECT x.u, x.c, CAST(row_number() OVER w AS INT) AS rank, y.u, y.r, abs(x.r - y.r)
FROM p x JOIN p y ON x.c = y.c AND lower(x.u) <> lower(y.u)
WHERE NOT EXISTS (SELECT 1 FROM met WHERE a = x.u AND b = y.u)
WINDOW w AS (PARTITION BY x.u, x.c ORDER BY abs(x.r - y.r), y.u)
QUALIFY row_number() OVER w <= 5
"""
