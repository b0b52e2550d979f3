"""Erasing players' personal data from the three layers on request.

A player is found by name and by account: the accounts that ever bore a given
name, and every name those accounts ever bore.  Opponents keep their results.
Names are compared lower-cased and not trimmed.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rookery.functions.json_fields import as_string, field, is_string, type_name
from rookery.schemas import GAMES_COLUMNS, PLAYER_STATS_COLUMNS, RAW_GAMES_COLUMNS

SIDES = ("white", "black")
PERSONAL_FIELDS = ("username", "@id", "uuid")
ERASED_NAME = "unknown"
_ACCOUNT = '''$.{side}["@id"]'''


def _account(doc: Column, side: str) -> Column:
    return as_string(field(doc, _ACCOUNT.format(side=side)))


def erased_identities(raw: DataFrame, usernames: Iterable[str]) -> DataFrame:
    """What identifies the given players: rows of kind ('name' or 'account') and text."""
    given = raw.sparkSession.createDataFrame([(name.lower(),) for name in usernames], "name string").distinct()
    doc = F.try_parse_json(F.col("payload"))
    side = F.array(
        *(
            F.struct(
                F.lower(as_string(field(F.col("doc"), f"$.{s}.username"))).alias("name"),
                is_string(type_name(field(F.col("doc"), f"$.{s}.username"))).alias("is_text"),
                _account(F.col("doc"), s).alias("account"),
            )
            for s in SIDES
        )
    )
    pairs = raw.select(doc.alias("doc")).select(F.inline(side)).where(F.col("account").isNotNull()).distinct()
    accounts = pairs.join(given, "name", "left_semi").select("account").distinct()
    names = pairs.where(F.col("is_text") & (F.col("name") != "")).join(accounts, "account", "left_semi").select("name")
    return (
        given.union(names)
        .distinct()
        .select(F.lit("name").alias("kind"), F.col("name").alias("text"))
        .union(accounts.select(F.lit("account"), "account"))
    )


def _mention(role: str, kind: str, text: Column) -> Column:
    return F.struct(F.lit(role).alias("role"), F.lit(kind).alias("kind"), text.alias("text"))


def _quoted(pgn: Column) -> Column:
    """Mentions in a game record: whatever stands between two double quotes, lower-cased."""
    pieces = F.split(F.lower(F.coalesce(pgn, F.lit(""))), '"', -1)
    inside = F.array_distinct(F.slice(pieces, F.lit(2), F.greatest(F.size(pieces) - 2, F.lit(0))))
    return F.transform(inside, lambda text: _mention("pgn", "name", text))


def _roles(mentions: DataFrame, identities: DataFrame) -> DataFrame:
    """Per url, the parts of the game in which an erased identity appears."""
    return mentions.join(identities, ["kind", "text"], "left_semi").select("url", "role").distinct()


def raw_roles(raw: DataFrame, identities: DataFrame) -> DataFrame:
    """Where raw documents show an erased identity: url and role (white, black, source or pgn)."""
    doc = F.col("doc")
    fixed = [_mention("source", "name", F.lower("source_username"))]
    for side in SIDES:
        fixed.append(_mention(side, "name", F.lower(as_string(field(doc, f"$.{side}.username")))))
        fixed.append(_mention(side, "account", _account(doc, side)))
    mentions = F.concat(F.array(*fixed), _quoted(as_string(field(doc, "$.pgn"))))
    parsed = raw.select("url", "source_username", F.try_parse_json(F.col("payload")).alias("doc"))
    return _roles(parsed.select("url", F.inline(mentions)), identities)


def games_roles(games: DataFrame, identities: DataFrame) -> DataFrame:
    """Where rows of the games table show an erased name: url and role."""
    fixed = [_mention("source", "name", F.lower("source_username"))]
    fixed += [_mention(side, "name", F.lower(f"{side}_username")) for side in SIDES]
    return _roles(games.select("url", F.inline(F.concat(F.array(*fixed), _quoted(F.col("pgn"))))), identities)


def _with_roles(rows: DataFrame, roles: DataFrame) -> DataFrame:
    """Add ``_roles``, null for rows that stay as they are; a null url finds its own roles."""
    found = roles.groupBy(F.col("url").alias("_url")).agg(F.collect_set("role").alias("_roles"))
    return rows.join(found, rows["url"].eqNullSafe(found["_url"]), "left")


def _has(role: str) -> Column:
    return F.coalesce(F.array_contains("_roles", role), F.lit(False))


def erase_games(games: DataFrame, roles: DataFrame, in_documents: DataFrame) -> DataFrame:
    """The games table without the erased players' names and game records.

    ``in_documents`` adds the sides that only the raw document shows to be theirs.
    """
    sides = in_documents.where(F.col("role").isin(*SIDES))
    marked = _with_roles(games, roles.unionByName(sides))
    record = _has("white") | _has("black") | _has("pgn")
    new = {
        "pgn": F.when(record, F.lit("")).otherwise(F.col("pgn")),
        "source_username": F.when(_has("source"), F.lit(ERASED_NAME)).otherwise(F.col("source_username")),
    }
    for side in SIDES:
        name = f"{side}_username"
        new[name] = F.when(_has(side), F.lit(ERASED_NAME)).otherwise(F.col(name))
    return marked.withColumns(new).select(*GAMES_COLUMNS)


def _without(doc: Column, names: Iterable[str]) -> Column:
    """A VARIANT object as a map of its fields, without the named ones."""
    return F.map_filter(F.try_variant_get(doc, "$", "map<string,variant>"), lambda key, _: ~key.isin(*names))


def erase_raw(raw: DataFrame, roles: DataFrame) -> DataFrame:
    """The raw layer without the erased players' names, accounts and game records.

    Only documents that show one of them are written anew; the rest keep their text.
    """
    fields = F.try_variant_get(F.try_parse_json(F.col("payload")), "$", "map<string,variant>")

    def cleaned(key: Column, value: Column) -> Column:
        theirs = ((key == "white") & _has("white")) | ((key == "black") & _has("black"))
        kept = _without(value, PERSONAL_FIELDS)
        # A side that is no object holds nothing but a name.
        return F.when(theirs, F.coalesce(F.to_variant_object(kept), F.parse_json(F.lit("{}")))).otherwise(value)

    record = _has("white") | _has("black") | _has("pgn")
    kept = F.map_filter(fields, lambda key, _: ~(record & (key == "pgn")))
    payload = F.when(record, F.to_json(F.transform_values(kept, cleaned))).otherwise(F.col("payload"))
    source = F.when(_has("source"), F.lit(ERASED_NAME)).otherwise(F.col("source_username"))
    return _with_roles(raw, roles).withColumns({"payload": payload, "source_username": source}).select(*RAW_GAMES_COLUMNS)


def erase_stats(stats: DataFrame, identities: DataFrame) -> DataFrame:
    """The statistics without the rows of erased names."""
    names = identities.where("kind = 'name'").select(F.col("text").alias("_name"))
    return stats.join(names, F.lower("username") == F.col("_name"), "left_anti").select(*PLAYER_STATS_COLUMNS)


# Reference SQL (DuckDB, over views named like the tables) -----------------------

ERASE_PLAYERS_SQL = """
WITH side AS (
  SELECT url, 'white' AS side, json_extract_string(payload, '$.white.username') AS name,
         json_extract_string(payload, '$.white."@id"') AS account FROM raw_games
  UNION ALL
  SELECT url, 'black', json_extract_string(payload, '$.black.username'),
         json_extract_string(payload, '$.black."@id"') FROM raw_games),
acc AS (SELECT DISTINCT account FROM side WHERE lower(name) = 'kestrel_maven' AND account IS NOT NULL),
nam AS (SELECT 'kestrel_maven' AS name UNION
        SELECT lower(name) FROM side WHERE account IN (SELECT account FROM acc) AND name <> ''),
hit AS (SELECT DISTINCT url, side FROM side
        WHERE lower(name) IN (SELECT name FROM nam) OR account IN (SELECT account FROM acc)),
f AS (
  SELECT g.*,
    lower(white_username) IN (SELECT name FROM nam) OR url IN (SELECT url FROM hit WHERE side = 'white' AND url IS NOT NULL) AS w,
    lower(black_username) IN (SELECT name FROM nam) OR url IN (SELECT url FROM hit WHERE side = 'black' AND url IS NOT NULL) AS b,
    EXISTS (SELECT 1 FROM nam WHERE contains(lower(pgn), '"' || nam.name || '"')) AS p,
    COALESCE(lower(source_username) IN (SELECT name FROM nam), FALSE) AS s
  FROM games g)
SELECT game_id, url, CASE WHEN w OR b OR p THEN '' ELSE pgn END, CASE WHEN w THEN 'unknown' ELSE white_username END,
       CASE WHEN b THEN 'unknown' ELSE black_username END, white_rating, black_rating, time_class, rules, end_time,
       rating_diff, outcome, duration_minutes, CASE WHEN s THEN 'unknown' ELSE source_username END, source_period,
       extraction_timestamp, updated_at
FROM f
"""
