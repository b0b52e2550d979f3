"""Per-player activity over time: months, days, sessions, streaks and ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType

from rookery.functions.numeric import div_half_up, sql_div_half_up
from rookery.operators.players import outcome_counts, player_sides
from rookery.operators.sequences import day_bucket, previous_values

SIDE_ORDER = ["end_time", "game_id", "side"]


def month_of(ts: str = "end_time"):
    return F.date_format(F.col(ts), "yyyy-MM")


def monthly_player_stats(games: DataFrame) -> DataFrame:
    """Each player's games, wins, losses, draws and mean rating per calendar month."""
    rows = player_sides(games, ["end_time"]).withColumn("month", month_of())
    sums = rows.groupBy("username", "month").agg(
        F.count(F.lit(1)).alias("total_games"),
        *outcome_counts(F.col("outcome")),
        F.sum("rating").alias("rating_sum"),
    )
    return sums.select(
        "username",
        "month",
        "total_games",
        "wins",
        "losses",
        "draws",
        div_half_up(F.col("rating_sum"), F.col("total_games"), 2).cast(DecimalType(10, 2)).alias("avg_rating"),
    )


def daily_activity(games: DataFrame) -> DataFrame:
    """Games, results and minutes played per player per UTC day."""
    rows = player_sides(games, ["end_time", "duration_minutes"]).withColumn("day", F.to_date("end_time"))
    return rows.groupBy("username", "day").agg(
        F.count(F.lit(1)).alias("games"),
        *outcome_counts(F.col("outcome")),
        F.sum("duration_minutes").cast(DecimalType(20, 2)).alias("minutes"),
    )


def player_activity_span(games: DataFrame) -> DataFrame:
    """First and last game, active days and time classes per player."""
    rows = player_sides(games, ["end_time", "time_class"])
    return rows.groupBy("username").agg(
        F.min("end_time").alias("first_game"),
        F.max("end_time").alias("last_game"),
        F.count_distinct(F.to_date("end_time")).alias("active_days"),
        F.count_distinct("time_class").alias("time_classes"),
        F.count(F.lit(1)).alias("games"),
    )


def rating_history(games: DataFrame) -> DataFrame:
    """Per player and month: first, last, lowest and highest known rating."""
    rows = player_sides(games, ["end_time"]).where(F.col("rating") > 0).withColumn("month", month_of())
    order = F.struct("end_time", "game_id", "side")
    return rows.groupBy("username", "month").agg(
        F.count(F.lit(1)).alias("games"),
        F.min_by("rating", order).alias("first_rating"),
        F.max_by("rating", order).alias("last_rating"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
    )


def rating_change_per_game(games: DataFrame) -> DataFrame:
    """Each side's rating change since the player's previous game of the same time class."""
    rows = player_sides(games, ["end_time", "time_class"]).select(
        "game_id", "side", "username", "time_class", "end_time", "rating"
    )
    with_prev = previous_values(
        rows, ["username", "time_class"], SIDE_ORDER, ["rating"], day_bucket()
    )
    return with_prev.select(
        "game_id",
        "side",
        "username",
        "time_class",
        "end_time",
        "rating",
        F.col("previous_rating").cast(IntegerType()).alias("previous_rating"),
        (F.col("rating") - F.col("previous_rating")).cast(IntegerType()).alias("rating_change"),
    )


def rating_jumps(games: DataFrame, threshold: int = 400) -> DataFrame:
    """Games where a known rating moved at least ``threshold`` since the previous one."""
    return (
        rating_change_per_game(games)
        .where((F.col("rating") > 0) & (F.col("previous_rating") > 0))
        .where(F.abs(F.col("rating_change")) >= threshold)
        .select(
            "game_id",
            "side",
            "username",
            "time_class",
            "end_time",
            "previous_rating",
            "rating",
            "rating_change",
        )
    )


def win_runs(sides: DataFrame, keys: list[str]) -> DataFrame:
    """Per ``keys``: games, active days, and the longest and current run of consecutive wins.

    Runs are counted within each day first.  Across days, a run joins the wins
    that end a day with the days won throughout and the wins that open the next
    one, so only one row per day has to be put in order per player.
    """
    won = F.col("outcome") == "win"
    in_day = Window.partitionBy(*keys, "day").orderBy(*SIDE_ORDER)
    runs = (
        sides.select(*keys, day_bucket().alias("day"), *SIDE_ORDER, "outcome")
        .withColumn("run", F.count_if(~won).over(in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .groupBy(*keys, "day", "run")
        .agg(F.count(F.lit(1)).alias("games"), F.count_if(won).alias("wins"))
    )
    days = runs.groupBy(*keys, "day").agg(
        F.sum("games").alias("games"),
        F.max("wins").alias("longest"),
        F.max("run").alias("non_wins"),
        F.sum(F.when(F.col("run") == 0, F.col("wins")).otherwise(0)).alias("opening"),
        F.max_by("wins", "run").alias("closing"),
    )
    # Days that hold a non-win separate the runs that cross days.
    broken = F.col("non_wins") > 0
    before = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    parts = days.withColumn("n", F.coalesce(F.count_if(broken).over(before), F.lit(0))).select(
        *keys,
        F.inline(
            F.array(
                F.struct(F.col("n").alias("run"), F.col("opening").alias("wins"), "games", F.lit(1).alias("days"), "longest"),
                F.struct(
                    F.when(broken, F.col("n") + 1).otherwise(F.col("n")).alias("run"),
                    F.when(broken, F.col("closing")).otherwise(F.lit(0)).alias("wins"),
                    F.lit(0).cast("bigint").alias("games"),
                    F.lit(0).alias("days"),
                    F.lit(0).cast("bigint").alias("longest"),
                ),
            )
        ),
    )
    joined = parts.groupBy(*keys, "run").agg(
        *(F.sum(c).alias(c) for c in ("wins", "games", "days")), F.max("longest").alias("longest")
    )
    return joined.groupBy(*keys).agg(
        F.sum("games").alias("games"),
        F.sum("days").alias("active_days"),
        F.max(F.greatest("wins", "longest")).cast(IntegerType()).alias("longest_win_streak"),
        F.max_by("wins", "run").cast(IntegerType()).alias("current_win_streak"),
    )


def win_streaks(games: DataFrame) -> DataFrame:
    """Longest and current run of consecutive wins per player."""
    return win_runs(player_sides(games, ["end_time"]), ["username"]).drop("active_days")


def _sessions(rows: DataFrame, keys: list[str], gap_minutes: int, sums: list[str]) -> DataFrame:
    """Join rows of (session_start, session_end) within ``keys`` unless a longer break lies between."""
    order = Window.partitionBy(*keys).orderBy("session_start", "session_end")
    previous = F.lag("session_end").over(order)
    starts = previous.isNull() | (F.col("session_start") > previous + F.expr(f"INTERVAL {int(gap_minutes)} MINUTES"))
    numbered = rows.withColumn("starts", starts).withColumn(
        "session", F.count_if("starts").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return numbered.groupBy(*keys, "session").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        *(F.sum(name).alias(name) for name in sums),
    )


def play_sessions(games: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions of play per player, split where the break exceeds ``gap_minutes``.

    Sessions are formed within each day, then those that touch across midnight
    are joined, so no task puts all games of a player in order.
    """
    sums = ["games", "wins", "losses", "draws"]
    moments = (
        player_sides(games, ["end_time"])
        .groupBy("username", day_bucket().alias("day"), F.col("end_time").alias("session_start"))
        .agg(F.count(F.lit(1)).alias("games"), *outcome_counts(F.col("outcome")))
        .withColumn("session_end", F.col("session_start"))
    )
    daily = _sessions(moments, ["username", "day"], gap_minutes, sums)
    return _sessions(daily.drop("session"), ["username"], gap_minutes, sums).select(
        "username", "session_start", "session_end", *sums
    )


def time_class_mix_by_period(games: DataFrame) -> DataFrame:
    """Games per month and time class, with the class's share of the month."""
    sums = games.groupBy(month_of().alias("month"), "time_class").agg(
        F.count(F.lit(1)).alias("games"),
        F.sum("duration_minutes").alias("duration_sum"),
    )
    month_total = F.sum("games").over(Window.partitionBy("month"))
    return sums.select(
        "month",
        "time_class",
        "games",
        div_half_up(F.col("games"), month_total, 4).cast(DecimalType(5, 4)).alias("share"),
        div_half_up(F.col("duration_sum") * F.lit(100), F.col("games") * F.lit(100), 2)
        .cast(DecimalType(10, 2))
        .alias("avg_duration_minutes"),
    )


def rules_variant_counts(games: DataFrame) -> DataFrame:
    """Games per month and rules value, spelled as stored."""
    return games.groupBy(month_of().alias("month"), "rules").agg(F.count(F.lit(1)).alias("games"))


# Reference SQL (DuckDB, over views named like the tables) -----------------------

_SIDES_SQL = """
SELECT game_id, 'white' AS side, white_username AS username, white_rating AS rating, outcome,
       duration_minutes, end_time, time_class
FROM games WHERE white_username IS NOT NULL
UNION ALL
SELECT game_id, 'black', black_username, black_rating,
       CASE outcome WHEN 'win' THEN 'loss' WHEN 'loss' THEN 'win' ELSE 'draw' END,
       duration_minutes, end_time, time_class
FROM games WHERE black_username IS NOT NULL
"""

MONTHLY_PLAYER_STATS_SQL = f"""
WITH s AS ({_SIDES_SQL})
SELECT username, strftime(end_time, '%Y-%m') AS month, COUNT(*) AS total_games,
       COUNT(*) FILTER (WHERE outcome = 'win') AS wins,
       COUNT(*) FILTER (WHERE outcome = 'loss') AS losses,
       COUNT(*) FILTER (WHERE outcome = 'draw') AS draws,
       CAST({sql_div_half_up("SUM(rating)", "COUNT(*)", 2)} AS DECIMAL(10,2)) AS avg_rating
FROM s GROUP BY username, month
"""

DAILY_ACTIVITY_SQL = f"""
WITH s AS ({_SIDES_SQL})
SELECT username, CAST(end_time AS DATE) AS day, COUNT(*) AS games,
       COUNT(*) FILTER (WHERE outcome = 'win') AS wins,
       COUNT(*) FILTER (WHERE outcome = 'loss') AS losses,
       COUNT(*) FILTER (WHERE outcome = 'draw') AS draws,
       CAST(SUM(duration_minutes) AS DECIMAL(20,2)) AS minutes
FROM s GROUP BY username, day
"""

PLAYER_ACTIVITY_SPAN_SQL = f"""
WITH s AS ({_SIDES_SQL})
SELECT username, MIN(end_time) AS first_game, MAX(end_time) AS last_game,
       COUNT(DISTINCT CAST(end_time AS DATE)) AS active_days,
       COUNT(DISTINCT time_class) AS time_classes, COUNT(*) AS games
FROM s GROUP BY username
"""

RATING_HISTORY_SQL = f"""
WITH s AS ({_SIDES_SQL})
SELECT username, strftime(end_time, '%Y-%m') AS month, COUNT(*) AS games,
       arg_min(rating, (end_time, game_id, side)) AS first_rating,
       arg_max(rating, (end_time, game_id, side)) AS last_rating,
       MIN(rating) AS min_rating, MAX(rating) AS max_rating
FROM s WHERE rating > 0 GROUP BY username, month
"""

RATING_CHANGE_PER_GAME_SQL = f"""
WITH s AS ({_SIDES_SQL}),
p AS (SELECT *, LAG(rating) OVER (PARTITION BY username, time_class
                                  ORDER BY end_time, game_id, side) AS previous_rating FROM s)
SELECT game_id, side, username, time_class, end_time, rating,
       CAST(previous_rating AS INTEGER) AS previous_rating,
       CAST(rating - previous_rating AS INTEGER) AS rating_change
FROM p
"""

RATING_JUMPS_SQL = f"""
SELECT game_id, side, username, time_class, end_time, previous_rating, rating, rating_change
FROM ({RATING_CHANGE_PER_GAME_SQL})
WHERE rating > 0 AND previous_rating > 0 AND ABS(rating_change) >= 400
"""

WIN_STREAKS_SQL = f"""
WITH s AS ({_SIDES_SQL}),
n AS (SELECT *, SUM(CASE WHEN outcome <> 'win' THEN 1 ELSE 0 END)
                  OVER (PARTITION BY username ORDER BY end_time, game_id, side
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM s),
t AS (SELECT username, COUNT(*) AS games,
             COUNT(*) FILTER (WHERE outcome <> 'win') AS non_wins FROM n GROUP BY username),
r AS (SELECT username, run, COUNT(*) AS len FROM n WHERE outcome = 'win' GROUP BY username, run)
SELECT t.username, t.games,
       CAST(COALESCE((SELECT MAX(len) FROM r WHERE r.username = t.username), 0) AS INTEGER)
           AS longest_win_streak,
       CAST(COALESCE((SELECT len FROM r WHERE r.username = t.username AND r.run = t.non_wins), 0)
           AS INTEGER) AS current_win_streak
FROM t
"""

PLAY_SESSIONS_SQL = f"""
WITH s AS ({_SIDES_SQL}),
p AS (SELECT *, LAG(end_time) OVER (PARTITION BY username ORDER BY end_time, game_id, side) AS prev
      FROM s),
f AS (SELECT *, SUM(CASE WHEN prev IS NULL OR end_time > prev + INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
                  OVER (PARTITION BY username ORDER BY end_time, game_id, side
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session FROM p)
SELECT username, MIN(end_time) AS session_start, MAX(end_time) AS session_end, COUNT(*) AS games,
       COUNT(*) FILTER (WHERE outcome = 'win') AS wins,
       COUNT(*) FILTER (WHERE outcome = 'loss') AS losses,
       COUNT(*) FILTER (WHERE outcome = 'draw') AS draws
FROM f GROUP BY username, session
"""

TIME_CLASS_MIX_BY_PERIOD_SQL = f"""
WITH m AS (SELECT strftime(end_time, '%Y-%m') AS month, time_class, COUNT(*) AS games,
                  SUM(duration_minutes) AS d FROM games GROUP BY month, time_class)
SELECT month, time_class, games,
       CAST({sql_div_half_up("games", "SUM(games) OVER (PARTITION BY month)", 4)} AS DECIMAL(5,4)) AS share,
       CAST({sql_div_half_up("d * 100", "games * 100", 2)} AS DECIMAL(10,2)) AS avg_duration_minutes
FROM m
"""

RULES_VARIANT_COUNTS_SQL = """
SELECT strftime(end_time, '%Y-%m') AS month, rules, COUNT(*) AS games FROM games GROUP BY month, rules
"""
