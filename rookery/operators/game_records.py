"""What the stored game documents and move records say beyond the typed games table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rookery.functions.json_fields import as_string, field, is_number, is_string, number, type_name
from rookery.functions.outcomes import flip_outcome
from rookery.operators.players import outcome_counts, player_sides
from rookery.operators.validate import CHECKED_GAMES_SQL, check_games


def _loadable(raw: DataFrame, as_of) -> DataFrame:
    """Typed loadable documents with the parsed document beside them."""
    checked = check_games(raw, as_of, extra=["payload"]).where("reject_reason IS NULL")
    return checked.withColumn("doc", F.try_parse_json("payload"))


def accuracy_summary(raw: DataFrame, as_of=None) -> DataFrame:
    """Per player, the games with a recorded move accuracy and its mean."""

    def side(name: str):
        value = field(F.col("doc"), f"$.accuracies.{name}")
        accuracy = F.when(is_number(type_name(value)), number(value, "double"))
        return F.struct(F.col(f"{name}_username").alias("username"), accuracy.alias("accuracy"))

    return (
        _loadable(raw, as_of)
        .select(F.inline(F.array(side("white"), side("black"))))
        .where("accuracy IS NOT NULL")
        .groupBy("username")
        .agg(F.count(F.lit(1)).alias("games"), F.avg("accuracy").alias("avg_accuracy"))
    )


def tournament_games(raw: DataFrame, as_of=None) -> DataFrame:
    """Each player's games and results per tournament link, with the urls of the games."""
    link = field(F.col("doc"), "$.tournament")
    outcome = F.col("outcome")
    white = F.struct(F.col("white_username").alias("username"), outcome.alias("result"))
    black = F.struct(F.col("black_username").alias("username"), flip_outcome(outcome).alias("result"))
    return (
        _loadable(raw, as_of)
        .withColumn("tournament", F.when(is_string(type_name(link)), as_string(link)))
        .where("tournament != ''")
        .select("tournament", F.col("doc_url").alias("url"), F.inline(F.array(white, black)))
        .groupBy("tournament", "username")
        .agg(
            F.count(F.lit(1)).alias("games"),
            *outcome_counts(F.col("result")),
            F.sort_array(F.collect_set("url")).alias("urls"),
        )
    )


def rating_by_time_class_drift(games: DataFrame, threshold: int = 100) -> DataFrame:
    """Players whose last ratings of a month in two time classes lie more than ``threshold`` apart."""
    sides = player_sides(games, ["end_time", "time_class"]).where("rating > 0 AND username NOT IN ('unknown', 'None')")
    latest = sides.groupBy("username", F.date_format("end_time", "yyyy-MM").alias("month"), "time_class").agg(
        F.max_by("rating", F.struct("end_time", "game_id", "side")).alias("rating")
    )
    highest = F.min_by(F.struct("time_class", "rating"), F.struct(-F.col("rating"), F.col("time_class")))
    lowest = F.min_by(F.struct("time_class", "rating"), F.struct("rating", "time_class"))
    return (
        latest.groupBy("username", "month")
        .agg(highest.alias("high"), lowest.alias("low"))
        .select(
            "username",
            "month",
            F.col("high.time_class").alias("highest_class"),
            F.col("high.rating").alias("highest_rating"),
            F.col("low.time_class").alias("lowest_class"),
            F.col("low.rating").alias("lowest_rating"),
            (F.col("high.rating") - F.col("low.rating")).alias("difference"),
        )
        .where(F.col("difference") > threshold)
    )


def pgn_outcome_conflicts(games: DataFrame) -> DataFrame:
    """Games whose stored outcome differs from the result written in their move record."""
    written = F.regexp_extract("pgn", r'(?md)^\[Result "(.*)"\]$', 1)
    meaning = F.when(written == "1-0", "win").when(written == "0-1", "loss").when(written == "1/2-1/2", "draw")
    return games.select("game_id", "url", "outcome", meaning.alias("pgn_outcome")).where("outcome != pgn_outcome")


def account_names(raw: DataFrame, as_of=None) -> DataFrame:
    """Every name an account has played under, and which of them is its latest.

    Documents name the account of each side by an address that stays the same
    when the player changes names.
    """

    def side(name: str):
        account = field(F.col("doc"), f"$.{name}.@id")
        written = field(F.col("doc"), f"$.{name}.username")
        named = written.isNotNull() & ~F.is_variant_null(written)
        return F.struct(
            F.when(is_string(type_name(account)) & named, as_string(account)).alias("account"),
            F.col(f"{name}_username").alias("username"),
        )

    latest = Window.partitionBy("account").orderBy(F.desc("last_played"), F.desc("username"))
    return (
        _loadable(raw, as_of)
        .select("end_time", F.inline(F.array(side("white"), side("black"))))
        .where("account != ''")
        .groupBy("account", "username")
        .agg(
            F.count(F.lit(1)).alias("games"),
            F.min("end_time").alias("first_played"),
            F.max("end_time").alias("last_played"),
        )
        .withColumn("is_current", F.row_number().over(latest) == 1)
    )


def opening_explorer(games: DataFrame, depth: int = 6) -> DataFrame:
    """Games and results after every sequence of up to ``depth`` first moves.

    Variants of the game start from other positions and are left out.  Games are
    counted by their first ``depth`` moves before shorter lines are derived, so
    that only distinct openings multiply.
    """
    headers_end = F.instr("pgn", "\n\n")
    record = F.when(headers_end > 0, F.substring("pgn", headers_end + 2, F.length("pgn")))
    pieces = F.split(F.regexp_replace(record, r"\{[^}]*\}?", ""), r"\s+")
    moves = F.filter(
        F.transform(pieces, lambda piece: F.regexp_replace(piece, r"^[0-9]+\.+", "")),
        lambda move: ~move.isin("", "1-0", "0-1", "1/2-1/2", "*"),
    )
    won, lost = F.col("outcome") == "win", F.col("outcome") == "loss"
    openings = (
        games.where(F.lower("rules") == "chess")
        .select(F.slice(moves, 1, depth).alias("moves"), "outcome")
        .groupBy("moves")
        .agg(
            F.count(F.lit(1)).alias("games"),
            F.count_if(won).alias("white_wins"),
            F.count_if(lost).alias("black_wins"),
        )
        .where(F.size("moves") > 0)
    )
    games_, white, black = F.sum("games"), F.sum("white_wins"), F.sum("black_wins")
    return (
        openings.withColumn("plies", F.explode(F.sequence(F.lit(1), F.size("moves"))))
        .groupBy(F.array_join(F.slice("moves", F.lit(1), F.col("plies")), " ").alias("line"), "plies")
        .agg(
            games_.alias("games"),
            white.alias("white_wins"),
            black.alias("black_wins"),
            (games_ - white - black).alias("draws"),
        )
    )


# Reference SQL (DuckDB, over views named like the tables) -----------------------

RATING_BY_TIME_CLASS_DRIFT_SQL = """
WITH sides AS (
  SELECT game_id, 'white' AS side, white_username AS username, white_rating AS rating, end_time, time_class FROM games
  UNION ALL SELECT game_id, 'black', black_username, black_rating, end_time, time_class FROM games),
latest AS (
  SELECT username, strftime(end_time, '%Y-%m') AS month, time_class, rating FROM sides
  WHERE rating > 0 AND username NOT IN ('unknown', 'None')
  QUALIFY row_number() OVER (PARTITION BY username, strftime(end_time, '%Y-%m'), time_class
                             ORDER BY end_time DESC, game_id DESC, side DESC) = 1),
ends AS (
  SELECT username, month,
         first(time_class ORDER BY rating DESC, time_class) AS highest_class, max(rating) AS highest_rating,
         first(time_class ORDER BY rating, time_class) AS lowest_class, min(rating) AS lowest_rating
  FROM latest GROUP BY username, month)
SELECT *, highest_rating - lowest_rating AS difference FROM ends WHERE highest_rating - lowest_rating > 100
"""

PGN_OUTCOME_CONFLICTS_SQL = """
WITH r AS (
  SELECT *, list_filter(string_split(pgn, chr(10)), lambda x: starts_with(x, '[Result "') AND ends_with(x, '"]'))[1] AS line
  FROM games),
m AS (
  SELECT *, CASE line WHEN '[Result "1-0"]' THEN 'win' WHEN '[Result "0-1"]' THEN 'loss'
                      WHEN '[Result "1/2-1/2"]' THEN 'draw' END AS pgn_outcome FROM r)
SELECT game_id, url, outcome, pgn_outcome FROM m WHERE outcome <> pgn_outcome
"""

ACCOUNT_NAMES_SQL = f"""
WITH checked AS ({CHECKED_GAMES_SQL}),
sides AS (
  SELECT payload, 'white' AS side, white_username AS username, end_time FROM checked WHERE reject_reason IS NULL
  UNION ALL SELECT payload, 'black', black_username, end_time FROM checked WHERE reject_reason IS NULL),
named AS (
  SELECT json_extract_string(payload, '$.' || side || '."@id"') AS account, username, end_time FROM sides
  WHERE json_type(payload, '$.' || side || '."@id"') = 'VARCHAR'
    AND COALESCE(json_type(payload, '$.' || side || '.username'), 'NULL') <> 'NULL'),
counted AS (
  SELECT account, username, COUNT(*) AS games, MIN(end_time) AS first_played, MAX(end_time) AS last_played
  FROM named WHERE account <> '' GROUP BY account, username)
SELECT *, (last_played, username) = MAX((last_played, username)) OVER (PARTITION BY account) AS is_current
FROM counted
"""

OPENING_EXPLORER_SQL = r"""
WITH records AS (
  SELECT outcome, regexp_replace(substr(pgn, instr(pgn, chr(10) || chr(10)) + 2), '\{[^}]*\}?', '', 'g') AS record
  FROM games WHERE lower(rules) = 'chess' AND instr(pgn, chr(10) || chr(10)) > 0),
played AS (
  SELECT outcome, list_filter(
           list_transform(string_split_regex(record, '\s+'), lambda x: regexp_replace(x, '^[0-9]+\.+', '')),
           lambda x: x NOT IN ('', '1-0', '0-1', '1/2-1/2', '*')) AS moves
  FROM records),
lines AS (
  SELECT array_to_string(moves[1:n], ' ') AS line, n AS plies, outcome
  FROM played, range(1, 7) AS r(n) WHERE len(moves) >= n)
SELECT line, plies, COUNT(*) AS games, COUNT(*) FILTER (WHERE outcome = 'win') AS white_wins,
       COUNT(*) FILTER (WHERE outcome = 'loss') AS black_wins,
       COUNT(*) FILTER (WHERE outcome IS NULL OR outcome NOT IN ('win', 'loss')) AS draws
FROM lines GROUP BY line, plies
"""
