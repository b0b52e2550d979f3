"""Report queries: headline records, time-class breakdowns and best wins.

Each report exists for one player and for every player at once; the one-player
form filters first so the filter reaches the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from rookery.functions.numeric import div_half_up, percent_text, round_percent
from rookery.functions.numeric import sql_div_half_up as _rhu
from rookery.functions.numeric import sql_percent_text as _pct
from rookery.functions.outcomes import flip_outcome
from rookery.operators.players import outcome_counts

SUMMARY_COLUMNS = [
    "username",
    "total_games",
    "avg_rating",
    "win_rate",
    "loss_rate",
    "draw_rate",
    "avg_duration_minutes",
]


def _summary(stats: DataFrame) -> DataFrame:
    return stats.select(
        "username",
        "total_games",
        F.round("avg_rating", 0).cast(DecimalType(10, 0)).alias("avg_rating"),
        round_percent(F.col("win_rate")).alias("win_rate"),
        round_percent(F.col("loss_rate")).alias("loss_rate"),
        round_percent(F.col("draw_rate")).alias("draw_rate"),
        F.round("avg_duration_minutes", 1).cast(DecimalType(10, 1)).alias("avg_duration_minutes"),
    )


def player_summary(stats: DataFrame, username: str = "Kestrel_Maven") -> DataFrame:
    """One player's headline record from stored statistics (exact, case-sensitive match)."""
    return _summary(stats.where(F.col("username") == F.lit(username)))


def player_summary_all(stats: DataFrame) -> DataFrame:
    """The headline record of every stored player."""
    return _summary(stats)


def _time_class_rows(df: DataFrame, keys: list[str], outcome: Column, rating: Column) -> DataFrame:
    sums = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_games"),
        *outcome_counts(outcome),
        F.sum("duration_minutes").alias("duration_sum"),
        F.sum(rating).alias("rating_sum"),
    )
    n = F.col("total_games")
    return sums.select(
        *keys,
        "total_games",
        percent_text(F.col("wins"), n).alias("win_rate"),
        percent_text(F.col("losses"), n).alias("loss_rate"),
        percent_text(F.col("draws"), n).alias("draw_rate"),
        div_half_up(F.col("duration_sum") * F.lit(100), n * F.lit(100), 1)
        .cast(DecimalType(10, 1))
        .alias("avg_duration_minutes"),
        div_half_up(F.col("rating_sum"), n, 0).cast(DecimalType(10, 0)).alias("avg_rating"),
    )


def time_class_report(games: DataFrame, username: str = "Kestrel_Maven") -> DataFrame:
    """Per time class for one fetched player: White's outcome percentages, mean
    duration and mean White rating, busiest class first."""
    rows = games.where(F.col("source_username") == F.lit(username))
    return _time_class_rows(rows, ["time_class"], F.col("outcome"), F.col("white_rating")).orderBy(
        F.desc("total_games"), "time_class"
    )


def time_class_report_all(games: DataFrame) -> DataFrame:
    """The White-view time-class report for every fetched player at once."""
    rows = games.where(F.col("source_username").isNotNull())
    return _time_class_rows(
        rows, ["source_username", "time_class"], F.col("outcome"), F.col("white_rating")
    )


def time_class_report_player_view(games: DataFrame, username: str = "Kestrel_Maven") -> DataFrame:
    """The time-class report from the fetched player's own side."""
    rows = games.where(F.col("source_username") == F.lit(username))
    is_white = F.lower(F.col("white_username")) == F.lower(F.lit(username))
    outcome = F.when(is_white, F.col("outcome")).otherwise(flip_outcome(F.col("outcome")))
    opponent_rating = F.when(is_white, F.col("black_rating")).otherwise(F.col("white_rating"))
    return _time_class_rows(rows, ["time_class"], outcome, opponent_rating).orderBy(
        F.desc("total_games"), "time_class"
    )


def _wins(games: DataFrame, player: Column) -> DataFrame:
    """Games won by ``player`` (compared with lower-cased names), opponent attached."""
    white_is_player = F.lower(F.col("white_username")) == player
    black_is_player = F.lower(F.col("black_username")) == player
    won = (white_is_player & (F.col("outcome") == "win")) | (
        black_is_player & (F.col("outcome") == "loss")
    )
    return games.where(won).select(
        "game_id",
        F.when(white_is_player, F.col("black_username")).otherwise(F.col("white_username")).alias("opponent_name"),
        F.when(white_is_player, F.col("black_rating")).otherwise(F.col("white_rating")).alias("opponent_rating"),
        "time_class",
        "end_time",
        F.lower(F.col("source_username")).alias("player"),
    )


def _top_wins(wins: DataFrame, k: int) -> DataFrame:
    # Per-player top-k; Spark plans a partial group limit before the shuffle, so a
    # player with many wins sends at most k rows per input partition.
    order = Window.partitionBy("player").orderBy(F.desc_nulls_first("opponent_rating"), F.asc("game_id"))
    return wins.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def best_wins_all(games: DataFrame, k: int = 10) -> DataFrame:
    """For every fetched player, the k wins against the highest-rated opponents."""
    rows = games.where(F.col("source_username").isNotNull())
    wins = _wins(rows, F.lower(F.col("source_username")))
    return _top_wins(wins, k).select(
        "player", "rank", "game_id", "opponent_name", "opponent_rating", "time_class", "end_time"
    )


def merge_best_wins(stored: DataFrame, added: DataFrame, k: int = 10) -> DataFrame:
    """The lists of ``best_wins_all`` over all games, from its lists over older and over newer ones.

    No game outside the lists is needed: once outvoted, a win cannot return.
    """
    wins = stored.drop("rank").unionByName(added.drop("rank"))
    return _top_wins(wins, k).select(*stored.columns)


def best_wins(games: DataFrame, username: str = "kestrel_maven", k: int = 10) -> DataFrame:
    """One fetched player's k wins against the highest-rated opponents.

    ``username`` is compared with lower-cased names and is not itself lower-cased.
    """
    rows = games.where(F.lower(F.col("source_username")) == F.lit(username))
    wins = _wins(rows, F.lit(username))
    return (
        _top_wins(wins, k)
        .select("rank", "game_id", "opponent_name", "opponent_rating", "time_class", "end_time")
        .orderBy("rank")
    )


def games_won_by_player(games: DataFrame, username: str = "kestrel_maven") -> DataFrame:
    """Every game the player won, whoever fetched it, with side and opponent.

    The opponent is the other side, also where both names are the player's.
    """
    as_white = (F.lower("white_username") == username) & (F.col("outcome") == "win")
    as_black = (F.lower("black_username") == username) & (F.col("outcome") == "loss")
    return games.where(as_white | as_black).select(
        "game_id",
        F.when(as_white, F.lit("white")).otherwise(F.lit("black")).alias("side"),
        F.when(as_white, F.col("black_username")).otherwise(F.col("white_username")).alias("opponent_name"),
        F.when(as_white, F.col("black_rating")).otherwise(F.col("white_rating")).alias("opponent_rating"),
        "time_class",
        "end_time",
    )


# Reference SQL (DuckDB, over views named like the tables) -----------------------



def _summary_sql(where: str) -> str:
    def pct(c: str) -> str:
        return f"(CAST(CAST(ROUND({c} * 100, 1) AS DECIMAL(4,1)) AS VARCHAR) || '%')"

    return f"""
SELECT username, total_games,
       CAST(ROUND(avg_rating, 0) AS DECIMAL(10,0)) AS avg_rating,
       {pct("win_rate")} AS win_rate, {pct("loss_rate")} AS loss_rate, {pct("draw_rate")} AS draw_rate,
       CAST(ROUND(avg_duration_minutes, 1) AS DECIMAL(10,1)) AS avg_duration_minutes
FROM player_stats {where}
"""


PLAYER_SUMMARY_SQL = _summary_sql("WHERE username = 'Kestrel_Maven'")
PLAYER_SUMMARY_ALL_SQL = _summary_sql("")


def _time_class_sql(keys: str, where: str, outcome: str, rating: str) -> str:
    return f"""
WITH r AS (SELECT *, {outcome} AS o, {rating} AS rt FROM games {where})
SELECT {keys}, COUNT(*) AS total_games,
       {_pct("COUNT(*) FILTER (WHERE o = 'win')", "COUNT(*)")} AS win_rate,
       {_pct("COUNT(*) FILTER (WHERE o = 'loss')", "COUNT(*)")} AS loss_rate,
       {_pct("COUNT(*) FILTER (WHERE o = 'draw')", "COUNT(*)")} AS draw_rate,
       CAST({_rhu("SUM(duration_minutes) * 100", "COUNT(*) * 100", 1)} AS DECIMAL(10,1)) AS avg_duration_minutes,
       CAST({_rhu("SUM(rt)", "COUNT(*)", 0)} AS DECIMAL(10,0)) AS avg_rating
FROM r GROUP BY {keys}
"""


TIME_CLASS_REPORT_SQL = _time_class_sql(
    "time_class", "WHERE source_username = 'Kestrel_Maven'", "outcome", "white_rating"
)
TIME_CLASS_REPORT_ALL_SQL = _time_class_sql(
    "source_username, time_class", "WHERE source_username IS NOT NULL", "outcome", "white_rating"
)
TIME_CLASS_REPORT_PLAYER_VIEW_SQL = _time_class_sql(
    "time_class",
    "WHERE source_username = 'Kestrel_Maven'",
    "CASE WHEN lower(white_username) = lower('Kestrel_Maven') THEN outcome "
    "WHEN outcome = 'win' THEN 'loss' WHEN outcome = 'loss' THEN 'win' ELSE 'draw' END",
    "CASE WHEN lower(white_username) = lower('Kestrel_Maven') THEN black_rating ELSE white_rating END",
)


def _wins_sql(player: str, where: str) -> str:
    return f"""
SELECT game_id,
       CASE WHEN lower(white_username) = {player} THEN black_username ELSE white_username END AS opponent_name,
       CASE WHEN lower(white_username) = {player} THEN black_rating ELSE white_rating END AS opponent_rating,
       time_class, end_time, lower(source_username) AS player
FROM games
WHERE {where} ((lower(white_username) = {player} AND outcome = 'win')
       OR (lower(black_username) = {player} AND outcome = 'loss'))
"""


GAMES_WON_BY_PLAYER_SQL = """
SELECT game_id, 'white' AS side, black_username AS opponent_name, black_rating AS opponent_rating, time_class, end_time
FROM games WHERE lower(white_username) = 'kestrel_maven' AND outcome = 'win'
UNION ALL
SELECT game_id, 'black', white_username, white_rating, time_class, end_time
FROM games WHERE lower(black_username) = 'kestrel_maven' AND outcome = 'loss'
"""

BEST_WINS_ALL_SQL = f"""
WITH w AS ({_wins_sql("lower(source_username)", "source_username IS NOT NULL AND")}),
ranked AS (SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY player
                ORDER BY opponent_rating DESC NULLS FIRST, game_id ASC) AS INTEGER) AS rank FROM w)
SELECT player, rank, game_id, opponent_name, opponent_rating, time_class, end_time
FROM ranked WHERE rank <= 10
"""

BEST_WINS_SQL = f"""
WITH w AS ({_wins_sql("'kestrel_maven'", "lower(source_username) = 'kestrel_maven' AND")}),
ranked AS (SELECT *, CAST(ROW_NUMBER() OVER (ORDER BY opponent_rating DESC NULLS FIRST, game_id ASC)
                AS INTEGER) AS rank FROM w)
SELECT rank, game_id, opponent_name, opponent_rating, time_class, end_time FROM ranked WHERE rank <= 10
"""
