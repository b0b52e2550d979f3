"""Each player's year in review."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookery.operators.activity import win_runs
from rookery.operators.players import outcome_counts, player_sides

NAMELESS = ["unknown", "None"]


def player_year_review(games: DataFrame) -> DataFrame:
    """Per player and year: record, days played, favourite time class, most frequent
    opponent, best win and longest winning run.

    Sides without a name are neither players nor opponents.  Every part is counted
    from partial sums; the parts then meet in one aggregate per player and year.
    """
    year = ["username", "year"]
    sides = (
        player_sides(games, ["end_time", "time_class"])
        .where(~F.col("username").isin(NAMELESS))
        .withColumn("year", F.year("end_time"))
    )
    won = (F.col("outcome") == "win") & F.col("opponent_rating").isNotNull()
    # The smallest pair is the highest rating, then the smallest game id.
    win = F.when(won, F.struct((-F.col("opponent_rating")).alias("order"), "game_id"))
    named = F.col("opponent").isNotNull() & ~F.col("opponent").isin(NAMELESS)
    opponents = (
        sides.groupBy(*year, "opponent")
        .agg(F.count(F.lit(1)).alias("games"), *outcome_counts(F.col("outcome")), F.min(win).alias("best"))
        .groupBy(*year)
        .agg(
            *(F.sum(c).alias(c) for c in ("games", "wins", "losses", "draws")),
            F.min("best").alias("best"),
            F.min(F.when(named, F.struct((-F.col("games")).alias("order"), "opponent"))).alias("top_opponent"),
        )
    )
    classes = (
        sides.where(F.col("time_class").isNotNull())
        .groupBy(*year, "time_class")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy(*year)
        .agg(F.min(F.struct((-F.col("n")).alias("order"), "time_class")).alias("top_class"))
    )
    runs = win_runs(sides, year).select(*year, "active_days", "longest_win_streak")
    parts = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [opponents, classes, runs])
    merged = parts.groupBy(*year).agg(*(F.max(c).alias(c) for c in parts.columns if c not in year))
    return merged.select(
        *year,
        "games",
        "wins",
        "losses",
        "draws",
        "active_days",
        F.col("top_class.time_class").alias("top_time_class"),
        F.col("top_opponent.opponent").alias("top_opponent"),
        F.coalesce(-F.col("top_opponent.order"), F.lit(0)).alias("top_opponent_games"),
        (-F.col("best.order")).alias("best_win_rating"),
        F.col("best.game_id").alias("best_win_game_id"),
        F.col("longest_win_streak").cast("bigint").alias("longest_win_streak"),
    )


# Reference SQL (DuckDB, over views named like the tables) -----------------------

PLAYER_YEAR_REVIEW_SQL = """
WITH s AS (
  SELECT *, CAST(year(t) AS INT) AS y FROM (
    SELECT game_id, 'white' AS side, white_username AS u, outcome AS r, black_username AS o, black_rating AS q,
           end_time AS t, time_class AS c FROM games
    UNION ALL
    SELECT game_id, 'black', black_username, CASE outcome WHEN 'win' THEN 'loss' WHEN 'loss' THEN 'win' ELSE 'draw' END,
           white_username, white_rating, end_time, time_class FROM games)
  WHERE u NOT IN ('unknown', 'None')),
base AS (
  SELECT u, y, COUNT(*) AS n, COUNT(*) FILTER (WHERE r = 'win') AS w, COUNT(*) FILTER (WHERE r = 'loss') AS l,
         COUNT(*) FILTER (WHERE r = 'draw') AS d, COUNT(DISTINCT CAST(t AS DATE)) AS days FROM s GROUP BY u, y),
cls AS (SELECT u, y, c FROM s GROUP BY u, y, c QUALIFY row_number() OVER (PARTITION BY u, y ORDER BY COUNT(*) DESC, c) = 1),
opp AS (SELECT u, y, o, COUNT(*) AS n FROM s WHERE o NOT IN ('unknown', 'None') GROUP BY u, y, o
        QUALIFY row_number() OVER (PARTITION BY u, y ORDER BY COUNT(*) DESC, o) = 1),
best AS (SELECT u, y, q, game_id FROM s WHERE r = 'win'
         QUALIFY row_number() OVER (PARTITION BY u, y ORDER BY q DESC, game_id) = 1),
marked AS (SELECT u, y, r, SUM(CASE WHEN r = 'win' THEN 0 ELSE 1 END) OVER (PARTITION BY u, y ORDER BY t, game_id, side) AS k FROM s),
runs AS (SELECT u, y, MAX(n) AS longest FROM (SELECT u, y, k, COUNT(*) FILTER (WHERE r = 'win') AS n FROM marked GROUP BY u, y, k)
         GROUP BY u, y)
SELECT base.u, base.y, base.n, w, l, d, days, cls.c, opp.o, COALESCE(opp.n, 0), best.q, best.game_id, longest
FROM base LEFT JOIN cls USING (u, y) LEFT JOIN opp USING (u, y) LEFT JOIN best USING (u, y) LEFT JOIN runs USING (u, y)
"""
