"""Per-player views of the games table: the two sides of each game and statistics.

The games table stores each game once, from White's side.  ``player_sides``
unpivots it into one row per named side in a single scan (``inline`` over a
two-element array), so every per-player aggregate reads the table once and
shuffles once on the username, with map-side partial aggregation absorbing hot
players.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType

from rookery.functions.numeric import div_half_up
from rookery.functions.numeric import sql_div_half_up as _rhu
from rookery.functions.outcomes import flip_outcome
from rookery.schemas import PLAYER_STATS_COLUMNS
from rookery.timeutil import as_of_lit


def player_sides(games: DataFrame, extra: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """One row per named side: game_id, side, username, rating, outcome (that side's
    view), opponent, opponent_rating, plus the ``extra`` game columns."""
    white = F.struct(
        F.lit("white").alias("side"),
        F.col("white_username").alias("username"),
        F.col("white_rating").alias("rating"),
        F.col("outcome").alias("outcome"),
        F.col("black_username").alias("opponent"),
        F.col("black_rating").alias("opponent_rating"),
    )
    black = F.struct(
        F.lit("black").alias("side"),
        F.col("black_username").alias("username"),
        F.col("black_rating").alias("rating"),
        flip_outcome(F.col("outcome")).alias("outcome"),
        F.col("white_username").alias("opponent"),
        F.col("white_rating").alias("opponent_rating"),
    )
    return games.select("game_id", *extra, F.inline(F.array(white, black))).where(
        F.col("username").isNotNull()
    )


def player_games(games: DataFrame) -> DataFrame:
    """Two rows per game, one per named side, with the outcome from that side's view."""
    return player_sides(games, ["duration_minutes"]).select(
        "game_id", "side", "username", "rating", "outcome", "duration_minutes"
    )


def outcome_counts(outcome: Column) -> list[Column]:
    return [
        F.count_if(outcome == "win").alias("wins"),
        F.count_if(outcome == "loss").alias("losses"),
        F.count_if(outcome == "draw").alias("draws"),
    ]


def player_sums(games: DataFrame) -> DataFrame:
    """What a player's statistics are made of: exact counts and sums over all games.

    They can be added and subtracted, so statistics follow changes of single games.
    """
    duration = F.col("duration_minutes")
    nonzero = F.when(duration != 0, duration)
    return (
        player_sides(games, ["duration_minutes"])
        .groupBy("username")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("rating").alias("rating_sum"),
            *outcome_counts(F.col("outcome")),
            F.sum(nonzero).alias("duration_sum"),
            F.count(nonzero).alias("duration_n"),
        )
    )


def change_sums(stored: DataFrame, removed: DataFrame, added: DataFrame) -> DataFrame:
    """``stored`` sums after taking the games ``removed`` out and putting ``added`` in.

    Players without games left have n = 0.
    """
    columns = [name for name in stored.columns if name != "username"]
    out = player_sums(removed).select("username", *((-F.col(name)).alias(name) for name in columns))
    total = stored.unionByName(out).unionByName(player_sums(added)).groupBy("username")
    kinds = {field.name: field.dataType for field in stored.schema}
    return total.agg(*(F.sum(name).cast(kinds[name]).alias(name) for name in columns))


def stats_from_sums(sums: DataFrame, as_of=None) -> DataFrame:
    """Statistics of every player with games, all rounded once from exact sums."""
    n = F.col("n")
    return sums.where(n > 0).select(
        "username",
        n.cast(IntegerType()).alias("total_games"),
        div_half_up(F.col("rating_sum"), n, 2).try_cast(DecimalType(10, 2)).alias("avg_rating"),
        div_half_up(F.col("wins"), n, 4).cast(DecimalType(5, 4)).alias("win_rate"),
        div_half_up(F.col("losses"), n, 4).cast(DecimalType(5, 4)).alias("loss_rate"),
        div_half_up(F.col("draws"), n, 4).cast(DecimalType(5, 4)).alias("draw_rate"),
        F.coalesce(
            div_half_up(F.col("duration_sum") * F.lit(100), F.col("duration_n") * F.lit(100), 2),
            F.lit(0),
        )
        .try_cast(DecimalType(10, 2))
        .alias("avg_duration_minutes"),
        as_of_lit(as_of).alias("last_updated"),
    )


def player_stats_from_games(games: DataFrame, as_of=None) -> DataFrame:
    """Each player's record over all games: count, mean rating, outcome rates and
    mean non-zero duration."""
    return stats_from_sums(player_sums(games), as_of)


def upsert_player_stats(current: DataFrame, fresh: DataFrame) -> DataFrame:
    """Upsert on username: fresh rows replace stored ones, stored-only players stay."""
    stored = current.select(*PLAYER_STATS_COLUMNS, F.lit(False).alias("is_fresh"))
    rows = stored.unionByName(fresh.select(*PLAYER_STATS_COLUMNS, F.lit(True).alias("is_fresh")))
    # One pass over the fresh rows, which are costly to compute, instead of an anti join and a union.
    replaced = F.max("is_fresh").over(Window.partitionBy("username"))
    return rows.withColumn("replaced", replaced).where("is_fresh = replaced").select(*PLAYER_STATS_COLUMNS)


def load_player_stats(games: DataFrame, current: DataFrame, as_of=None) -> DataFrame:
    """Recompute statistics from the whole games table and upsert them."""
    return upsert_player_stats(current, player_stats_from_games(games, as_of))


def stale_player_stats(stats: DataFrame, games: DataFrame) -> DataFrame:
    """Stored statistics whose player appears on neither side of any game."""
    # Distinct names first: the dedupe combines map-side, so the anti join
    # shuffles one row per name instead of two per game.
    names = games.select(F.explode(F.array("white_username", "black_username")).alias("username")).distinct()
    return stats.join(names, "username", "left_anti").select("username", "total_games", "last_updated")


def player_stats_drift(stats: DataFrame, games: DataFrame) -> DataFrame:
    """Players whose stored statistics differ from those recomputed from games."""
    compared = [
        "total_games",
        "avg_rating",
        "win_rate",
        "loss_rate",
        "draw_rate",
        "avg_duration_minutes",
    ]
    stored = stats.select("username", *[F.col(c).alias(f"s_{c}") for c in compared], F.lit(True).alias("s"))
    computed = player_stats_from_games(games).select(
        "username", *[F.col(c).alias(f"c_{c}") for c in compared], F.lit(True).alias("c")
    )
    joined = stored.join(computed, "username", "full")
    differs = F.lit(False)
    for c in compared:
        differs = differs | ~F.col(f"s_{c}").eqNullSafe(F.col(f"c_{c}"))
    status = (
        F.when(F.col("c").isNull(), F.lit("only_stored"))
        .when(F.col("s").isNull(), F.lit("only_computed"))
        .when(differs, F.lit("changed"))
    )
    return joined.select(
        "username",
        status.alias("status"),
        F.col("s_total_games").alias("stored_total_games"),
        F.col("c_total_games").alias("computed_total_games"),
    ).where(F.col("status").isNotNull())


def case_variant_players(games: DataFrame) -> DataFrame:
    """Usernames that differ only by letter case from another username."""
    from pyspark.sql import Window

    per_name = player_sides(games).groupBy("username").agg(F.count(F.lit(1)).alias("games"))
    keyed = per_name.withColumn("name_key", F.lower("username"))
    variants = F.count(F.lit(1)).over(Window.partitionBy("name_key"))
    return (
        keyed.withColumn("_variants", variants)
        .where(F.col("_variants") > 1)
        .select("name_key", "username", "games")
    )


# Reference SQL (DuckDB, over views named like the tables) -----------------------


PLAYER_GAMES_SQL = """
SELECT game_id, 'white' AS side, white_username AS username, white_rating AS rating,
       outcome, duration_minutes
FROM games WHERE white_username IS NOT NULL
UNION ALL
SELECT game_id, 'black', black_username, black_rating,
       CASE outcome WHEN 'win' THEN 'loss' WHEN 'loss' THEN 'win' ELSE 'draw' END,
       duration_minutes
FROM games WHERE black_username IS NOT NULL
"""

def player_stats_sql(games_sql: str) -> str:
    """Reference SQL of player_stats_from_games over the rows of ``games_sql``."""
    sides = PLAYER_GAMES_SQL.replace("FROM games", f"FROM ({games_sql})")
    return f"""
WITH pg AS ({sides})
SELECT username,
       CAST(COUNT(*) AS INTEGER) AS total_games,
       TRY_CAST({_rhu("SUM(rating)", "COUNT(*)", 2)} AS DECIMAL(10,2)) AS avg_rating,
       CAST({_rhu("COUNT(*) FILTER (WHERE outcome = 'win')", "COUNT(*)", 4)} AS DECIMAL(5,4)) AS win_rate,
       CAST({_rhu("COUNT(*) FILTER (WHERE outcome = 'loss')", "COUNT(*)", 4)} AS DECIMAL(5,4)) AS loss_rate,
       CAST({_rhu("COUNT(*) FILTER (WHERE outcome = 'draw')", "COUNT(*)", 4)} AS DECIMAL(5,4)) AS draw_rate,
       TRY_CAST(COALESCE({_rhu("SUM(duration_minutes) FILTER (WHERE duration_minutes <> 0) * 100",
                               "COUNT(*) FILTER (WHERE duration_minutes <> 0) * 100", 2)}, 0)
            AS DECIMAL(10,2)) AS avg_duration_minutes,
       TIMESTAMP '2025-01-01 00:00:00' AS last_updated
FROM pg GROUP BY username
"""


PLAYER_STATS_FROM_GAMES_SQL = player_stats_sql("SELECT * FROM games")

LOAD_PLAYER_STATS_SQL = f"""
WITH fresh AS ({PLAYER_STATS_FROM_GAMES_SQL})
SELECT * FROM fresh
UNION ALL
SELECT * FROM player_stats WHERE username NOT IN (SELECT username FROM fresh)
"""

STALE_PLAYER_STATS_SQL = """
SELECT username, total_games, last_updated FROM player_stats s
WHERE NOT EXISTS (SELECT 1 FROM games g
                  WHERE g.white_username = s.username OR g.black_username = s.username)
"""

CASE_VARIANT_PLAYERS_SQL = f"""
WITH pg AS ({PLAYER_GAMES_SQL}),
per_name AS (SELECT username, COUNT(*) AS games FROM pg GROUP BY username),
keyed AS (SELECT lower(username) AS name_key, username, games,
                 COUNT(*) OVER (PARTITION BY lower(username)) AS variants FROM per_name)
SELECT name_key, username, games FROM keyed WHERE variants > 1
"""

PLAYER_STATS_DRIFT_SQL = f"""
WITH c AS ({PLAYER_STATS_FROM_GAMES_SQL})
SELECT COALESCE(s.username, c.username) AS username,
       CASE WHEN c.username IS NULL THEN 'only_stored' WHEN s.username IS NULL THEN 'only_computed'
            ELSE 'changed' END AS status,
       s.total_games AS stored_total_games, c.total_games AS computed_total_games
FROM player_stats s FULL JOIN c ON s.username = c.username
WHERE s.username IS NULL OR c.username IS NULL
   OR s.total_games IS DISTINCT FROM c.total_games OR s.avg_rating IS DISTINCT FROM c.avg_rating
   OR s.win_rate IS DISTINCT FROM c.win_rate OR s.loss_rate IS DISTINCT FROM c.loss_rate
   OR s.draw_rate IS DISTINCT FROM c.draw_rate
   OR s.avg_duration_minutes IS DISTINCT FROM c.avg_duration_minutes
"""
