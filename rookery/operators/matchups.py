"""Who played whom: pair records, opponent strength, upsets and rating gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType

from rookery.functions.numeric import div_half_up, sql_div_half_up
from rookery.operators.players import player_sides


def head_to_head(games: DataFrame) -> DataFrame:
    """Record of every pair of different players who met (names compared exactly)."""
    w, b = F.col("white_username"), F.col("black_username")
    rows = games.where(w.isNotNull() & b.isNotNull() & (w != b)).select(
        F.least(w, b).alias("player_a"),
        F.greatest(w, b).alias("player_b"),
        (w < b).alias("a_is_white"),
        "outcome",
    )
    a_won = F.when(F.col("a_is_white"), F.col("outcome") == "win").otherwise(F.col("outcome") == "loss")
    b_won = F.when(F.col("a_is_white"), F.col("outcome") == "loss").otherwise(F.col("outcome") == "win")
    sums = rows.groupBy("player_a", "player_b").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(a_won).alias("a_wins"),
        F.count_if(b_won).alias("b_wins"),
    )
    return sums.withColumn("draws", F.col("games") - F.col("a_wins") - F.col("b_wins"))


def opponent_strength(games: DataFrame) -> DataFrame:
    """Per player: mean opponent rating and score rate (win 1, draw 1/2)."""
    sums = player_sides(games).groupBy("username").agg(
        F.count(F.lit(1)).alias("games"),
        F.sum("opponent_rating").alias("opponent_sum"),
        F.count_if(F.col("outcome") == "win").alias("wins"),
        F.count_if(F.col("outcome") == "draw").alias("draws"),
    )
    n = F.col("games")
    return sums.select(
        "username",
        "games",
        div_half_up(F.col("opponent_sum"), n, 2).cast(DecimalType(10, 2)).alias("avg_opponent_rating"),
        div_half_up(F.col("wins") * 2 + F.col("draws"), n * 2, 4).cast(DecimalType(5, 4)).alias("score_rate"),
    )


def expected_score(own, opponent):
    """Elo expectation of the side rated ``own`` against ``opponent``."""
    return F.lit(1.0) / (F.lit(1.0) + F.pow(F.lit(10.0), (opponent - own) / F.lit(400.0)))


def performance_vs_expectation(games: DataFrame) -> DataFrame:
    """Actual score against the Elo-expected score, summed per player."""
    rows = player_sides(games).where((F.col("rating") > 0) & (F.col("opponent_rating") > 0))
    actual = F.when(F.col("outcome") == "win", 1.0).when(F.col("outcome") == "draw", 0.5).otherwise(0.0)
    sums = rows.groupBy("username").agg(
        F.count(F.lit(1)).alias("games"),
        F.sum(expected_score(F.col("rating"), F.col("opponent_rating"))).alias("expected_score"),
        F.sum(actual).alias("actual_score"),
    )
    return sums.withColumn("surplus", F.col("actual_score") - F.col("expected_score"))


def upset_wins(games: DataFrame, min_gap: int = 200) -> DataFrame:
    """Wins by the side rated at least ``min_gap`` below the loser."""
    white_won = F.col("outcome") == "win"
    rows = games.where(
        F.col("outcome").isin("win", "loss") & (F.col("white_rating") > 0) & (F.col("black_rating") > 0)
    ).select(
        "game_id",
        F.when(white_won, F.col("white_username")).otherwise(F.col("black_username")).alias("winner"),
        F.when(white_won, F.col("black_username")).otherwise(F.col("white_username")).alias("loser"),
        F.when(white_won, F.col("white_rating")).otherwise(F.col("black_rating")).alias("winner_rating"),
        F.when(white_won, F.col("black_rating")).otherwise(F.col("white_rating")).alias("loser_rating"),
        "time_class",
        "end_time",
    )
    gap = F.col("loser_rating") - F.col("winner_rating")
    return rows.where(gap >= min_gap).select(
        "game_id", "winner", "loser", "winner_rating", "loser_rating",
        gap.alias("gap"), "time_class", "end_time",
    )


def rating_gap_outcomes(games: DataFrame) -> DataFrame:
    """White's win, draw and loss rates per 100-point band of rating difference."""
    rows = games.where((F.col("white_rating") > 0) & (F.col("black_rating") > 0)).select(
        (F.floor(F.col("rating_diff") / F.lit(100)) * 100).cast(IntegerType()).alias("band"),
        "outcome",
    )
    sums = rows.groupBy("band").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(F.col("outcome") == "win").alias("w"),
        F.count_if(F.col("outcome") == "draw").alias("d"),
        F.count_if(F.col("outcome") == "loss").alias("l"),
    )
    n = F.col("games")
    return sums.select(
        "band",
        "games",
        div_half_up(F.col("w"), n, 4).cast(DecimalType(5, 4)).alias("white_win_rate"),
        div_half_up(F.col("d"), n, 4).cast(DecimalType(5, 4)).alias("draw_rate"),
        div_half_up(F.col("l"), n, 4).cast(DecimalType(5, 4)).alias("white_loss_rate"),
    )


def implausible_durations(games: DataFrame, max_live_minutes: int = 180) -> DataFrame:
    """Games with a negative duration, or a live game longer than ``max_live_minutes``."""
    d = F.col("duration_minutes")
    problem = (
        F.when(d < 0, F.lit("negative"))
        .when((F.col("time_class") != "daily") & (d > max_live_minutes), F.lit("too_long"))
    )
    return games.select(
        "game_id", "time_class", "duration_minutes", "end_time", problem.alias("problem")
    ).where(F.col("problem").isNotNull())


def _months(period):
    return F.when(
        period.rlike(r"^[0-9]{4}-(0[1-9]|1[0-2])$"),
        F.substring(period, 1, 4).cast("int") * 12 + F.substring(period, 6, 2).cast("int"),
    )


def late_archived_games(games: DataFrame) -> DataFrame:
    """Games whose end month differs from the archive period they were fetched under."""
    end_period = F.date_format("end_time", "yyyy-MM")
    rows = games.where(F.col("source_period").isNotNull()).withColumn("end_period", end_period)
    return rows.where(F.col("end_period") != F.col("source_period")).select(
        "game_id",
        "source_username",
        "source_period",
        "end_period",
        "end_time",
        (_months(F.col("end_period")) - _months(F.col("source_period"))).cast(IntegerType()).alias("months_off"),
    )


def cross_tracked_games(games: DataFrame) -> DataFrame:
    """Games between two players whose archives are both fetched."""
    tracked = (
        games.where(F.col("source_username").isNotNull())
        .select(F.lower("source_username").alias("name"))
        .distinct()
    )
    rows = games.withColumn("_w", F.lower("white_username")).withColumn("_b", F.lower("black_username"))
    rows = rows.where(F.col("_w") != F.col("_b"))
    rows = rows.join(tracked.withColumnRenamed("name", "_w"), "_w", "left_semi")
    rows = rows.join(tracked.withColumnRenamed("name", "_b"), "_b", "left_semi")
    owner = F.lower("source_username")
    other = (
        F.when((F.col("_w") != owner) & (F.col("_b") == owner), F.col("white_username"))
        .when((F.col("_b") != owner) & (F.col("_w") == owner), F.col("black_username"))
    )
    return rows.select("game_id", "white_username", "black_username", "source_username", other.alias("other_player"))


def leaderboard_by_time_class(games: DataFrame, k: int = 10) -> DataFrame:
    """Top k players per time class by the rating of their latest game of that class."""
    rows = player_sides(games, ["end_time", "time_class"]).where(
        (F.col("rating") > 0) & ~F.col("username").isin("unknown", "None")
    )
    latest = rows.groupBy("time_class", "username").agg(
        F.max_by(F.struct("rating", "end_time"), F.struct("end_time", "game_id")).alias("_latest")
    )
    current = latest.select(
        "time_class",
        "username",
        F.col("_latest.rating").alias("rating"),
        F.col("_latest.end_time").alias("last_played"),
    )
    order = Window.partitionBy("time_class").orderBy(F.desc("rating"), F.asc("username"))
    ranked = current.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("time_class", "rank", "username", "rating", "last_played")


# Reference SQL (DuckDB, over views named like the tables) -----------------------

HEAD_TO_HEAD_SQL = """
WITH g AS (SELECT LEAST(white_username, black_username) AS player_a,
                  GREATEST(white_username, black_username) AS player_b,
                  white_username < black_username AS a_white, outcome
           FROM games WHERE white_username IS NOT NULL AND black_username IS NOT NULL
                        AND white_username <> black_username)
SELECT player_a, player_b, COUNT(*) AS games,
       COUNT(*) FILTER (WHERE (a_white AND outcome = 'win') OR (NOT a_white AND outcome = 'loss')) AS a_wins,
       COUNT(*) FILTER (WHERE (a_white AND outcome = 'loss') OR (NOT a_white AND outcome = 'win')) AS b_wins,
       COUNT(*) FILTER (WHERE outcome NOT IN ('win', 'loss')) AS draws
FROM g GROUP BY player_a, player_b
"""

OPPONENT_STRENGTH_SQL = f"""
WITH s AS (
  SELECT white_username AS username, black_rating AS opp, outcome AS o FROM games
  WHERE white_username IS NOT NULL
  UNION ALL
  SELECT black_username, white_rating,
         CASE outcome WHEN 'win' THEN 'loss' WHEN 'loss' THEN 'win' ELSE 'draw' END FROM games
  WHERE black_username IS NOT NULL)
SELECT username, COUNT(*) AS games,
       CAST({sql_div_half_up("SUM(opp)", "COUNT(*)", 2)} AS DECIMAL(10,2)) AS avg_opponent_rating,
       CAST({sql_div_half_up("2 * COUNT(*) FILTER (WHERE o = 'win') + COUNT(*) FILTER (WHERE o = 'draw')",
                             "2 * COUNT(*)", 4)} AS DECIMAL(5,4)) AS score_rate
FROM s GROUP BY username
"""

UPSET_WINS_SQL = """
WITH w AS (
  SELECT game_id,
         CASE WHEN outcome = 'win' THEN white_username ELSE black_username END AS winner,
         CASE WHEN outcome = 'win' THEN black_username ELSE white_username END AS loser,
         CASE WHEN outcome = 'win' THEN white_rating ELSE black_rating END AS winner_rating,
         CASE WHEN outcome = 'win' THEN black_rating ELSE white_rating END AS loser_rating,
         time_class, end_time
  FROM games WHERE outcome IN ('win', 'loss') AND white_rating > 0 AND black_rating > 0)
SELECT game_id, winner, loser, winner_rating, loser_rating, loser_rating - winner_rating AS gap,
       time_class, end_time
FROM w WHERE loser_rating - winner_rating >= 200
"""

RATING_GAP_OUTCOMES_SQL = f"""
WITH b AS (SELECT CAST(FLOOR(rating_diff / 100.0) * 100 AS INTEGER) AS band, outcome FROM games
           WHERE white_rating > 0 AND black_rating > 0)
SELECT band, COUNT(*) AS games,
       CAST({sql_div_half_up("COUNT(*) FILTER (WHERE outcome = 'win')", "COUNT(*)", 4)} AS DECIMAL(5,4))
           AS white_win_rate,
       CAST({sql_div_half_up("COUNT(*) FILTER (WHERE outcome = 'draw')", "COUNT(*)", 4)} AS DECIMAL(5,4))
           AS draw_rate,
       CAST({sql_div_half_up("COUNT(*) FILTER (WHERE outcome = 'loss')", "COUNT(*)", 4)} AS DECIMAL(5,4))
           AS white_loss_rate
FROM b GROUP BY band
"""

IMPLAUSIBLE_DURATIONS_SQL = """
SELECT game_id, time_class, duration_minutes, end_time,
       CASE WHEN duration_minutes < 0 THEN 'negative' ELSE 'too_long' END AS problem
FROM games
WHERE duration_minutes < 0 OR (time_class <> 'daily' AND duration_minutes > 180)
"""

LATE_ARCHIVED_GAMES_SQL = """
WITH g AS (SELECT *, strftime(end_time, '%Y-%m') AS end_period FROM games WHERE source_period IS NOT NULL)
SELECT game_id, source_username, source_period, end_period, end_time,
       CASE WHEN regexp_full_match(source_period, '[0-9]{4}-(0[1-9]|1[0-2])')
            THEN CAST((CAST(substr(end_period, 1, 4) AS INTEGER) * 12 + CAST(substr(end_period, 6, 2) AS INTEGER))
                    - (CAST(substr(source_period, 1, 4) AS INTEGER) * 12
                       + CAST(substr(source_period, 6, 2) AS INTEGER)) AS INTEGER) END AS months_off
FROM g WHERE end_period <> source_period
"""

LEADERBOARD_BY_TIME_CLASS_SQL = """
WITH s AS (
  SELECT time_class, white_username AS username, white_rating AS rating, end_time, game_id FROM games
  UNION ALL
  SELECT time_class, black_username, black_rating, end_time, game_id FROM games),
c AS (SELECT time_class, username, arg_max(rating, (end_time, game_id)) AS rating,
             MAX(end_time) AS last_played
      FROM s WHERE username IS NOT NULL AND username NOT IN ('unknown', 'None') AND rating > 0
      GROUP BY time_class, username),
r AS (SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY time_class ORDER BY rating DESC, username ASC)
                     AS INTEGER) AS rank FROM c)
SELECT time_class, rank, username, rating, last_played FROM r WHERE rank <= 10
"""

CROSS_TRACKED_GAMES_SQL = """
WITH t AS (SELECT DISTINCT lower(source_username) AS name FROM games WHERE source_username IS NOT NULL)
SELECT game_id, white_username, black_username, source_username,
       CASE WHEN lower(white_username) <> lower(source_username)
                 AND lower(black_username) = lower(source_username) THEN white_username
            WHEN lower(black_username) <> lower(source_username)
                 AND lower(white_username) = lower(source_username) THEN black_username END AS other_player
FROM games
WHERE lower(white_username) IN (SELECT name FROM t) AND lower(black_username) IN (SELECT name FROM t)
  AND lower(white_username) <> lower(black_username)
"""

PERFORMANCE_VS_EXPECTATION_SQL = """
WITH s AS (
  SELECT white_username AS username, white_rating AS own, black_rating AS opp, outcome AS o FROM games
  WHERE white_username IS NOT NULL
  UNION ALL
  SELECT black_username, black_rating, white_rating,
         CASE outcome WHEN 'win' THEN 'loss' WHEN 'loss' THEN 'win' ELSE 'draw' END FROM games
  WHERE black_username IS NOT NULL)
SELECT username, COUNT(*) AS games,
       SUM(1.0 / (1.0 + pow(10.0, (opp - own) / 400.0))) AS expected_score,
       CAST(SUM(CASE o WHEN 'win' THEN 1.0 WHEN 'draw' THEN 0.5 ELSE 0.0 END) AS DOUBLE) AS actual_score,
       CAST(SUM(CASE o WHEN 'win' THEN 1.0 WHEN 'draw' THEN 0.5 ELSE 0.0 END) AS DOUBLE)
         - SUM(1.0 / (1.0 + pow(10.0, (opp - own) / 400.0))) AS surplus
FROM s WHERE own > 0 AND opp > 0 GROUP BY username
"""
