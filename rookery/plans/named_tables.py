"""The three layers as named tables for SQL, and the reports as SQL text.

The tables live in the session's catalog, under the schema ``analytics``.  Each
publication writes a new folder and then points the table at it, so queries see
either the old or the new contents, and nothing is deleted.

Rows lie in buckets by the key that upserts join on, so a load moves its own rows
to the stored ones and not the other way round.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery.operators.games_load import upsert_games
from rookery.session import configure, fresh_dir
from rookery.sources.buckets import buckets_for
from rookery.sources.tables import lookup_options

SCHEMA = "analytics"

# The column that upserts of a table join on, and further ones that single rows are looked up by.
KEYS = {
    "raw_games": ["url", "game_id"],
    "silver_games": ["game_id", "url"],
    "gold_player_stats": ["username"],
}

# What an insert that leaves a column out puts there; null where none is named.
DEFAULTS = {
    "raw_games": {},
    "silver_games": {
        "white_rating": "0",
        "black_rating": "0",
        "rating_diff": "0",
        "duration_minutes": "0",
        "time_class": "'blitz'",
        "rules": "'chess'",
        "outcome": "'draw'",
        "updated_at": "current_timestamp",
    },
    "gold_player_stats": {
        "total_games": "0",
        "avg_rating": "0",
        "win_rate": "0",
        "loss_rate": "0",
        "draw_rate": "0",
        "avg_duration_minutes": "0",
        "last_updated": "current_timestamp",
    },
}


def _stored_buckets(spark: SparkSession, table: str) -> int | None:
    """The number of buckets of a table that exists."""
    if not spark.catalog.tableExists(table):
        return None
    described = spark.sql(f"DESCRIBE EXTENDED {table}").where("col_name = 'Num Buckets'")
    return int(described.first()["data_type"])


def publish_table(rows: DataFrame, name: str, schema: str = SCHEMA, buckets: int | None = None) -> None:
    """Make ``rows`` the contents of the named table, which is created with its defaults if need be.

    The number of buckets is settled when the table is created: ``buckets``, or as
    many as the number of rows asks for.
    """
    spark = configure(rows.sparkSession)
    folder = fresh_dir(spark, f"tables/{name}")
    table, key = f"{schema}.{name}", KEYS[name][0]
    stored = _stored_buckets(spark, table)
    number = stored or buckets or buckets_for(rows.count())
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
    # Spark writes buckets only into tables. This one lasts for the write; its folder stays.
    written = f"{table}_{uuid.uuid4().hex}"
    writer = rows.repartition(number, key).write.options(**lookup_options(KEYS[name]))
    writer.bucketBy(number, key).sortBy(key).option("path", folder).saveAsTable(written)
    spark.sql(f"DROP TABLE {written}")
    if stored:
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
        spark.catalog.refreshTable(table)
        return
    defaults = DEFAULTS.get(name, {})
    columns = ", ".join(
        f"`{field.name}` {field.dataType.simpleString()}"
        + (f" DEFAULT {defaults[field.name]}" if field.name in defaults else "")
        for field in rows.schema
    )
    in_buckets = f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {number} BUCKETS"
    spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet {in_buckets} LOCATION '{folder}'")


def games_after_load(rows: DataFrame, as_of=None, schema: str = SCHEMA) -> DataFrame:
    """The published games with ``rows`` (one per game id, see ``loadable_rows``) upserted.

    Only the new rows are shuffled, to the buckets of the stored ones; publishing
    the result moves nothing either.
    """
    table = f"{schema}.silver_games"
    number = _stored_buckets(rows.sparkSession, table)
    return upsert_games(rows.sparkSession.table(table), rows.repartition(number, "game_id"), as_of)


def describe_tables(spark: SparkSession, names: list[str], schema: str = SCHEMA) -> DataFrame:
    """Every column of the named tables: position, declared default, rows of the table and rows with a value."""
    described = []
    for name in names:
        table = spark.table(f"{schema}.{name}")
        columns = [
            F.struct(
                F.lit(field.name).alias("column_name"),
                F.lit(position).alias("position"),
                F.lit(field.metadata.get("CURRENT_DEFAULT", "").strip("'") or None).cast("string").alias("default_value"),
                F.count(F.col(f"`{field.name}`")).alias("filled"),
            )
            for position, field in enumerate(table.schema, 1)
        ]
        counts = table.agg(F.count(F.lit(1)).alias("row_count"), F.array(*columns).alias("columns"))
        described.append(
            counts.select(F.lit(name).alias("table_name"), "row_count", F.inline("columns")).select(
                "table_name", "column_name", "position", "default_value", "row_count", "filled"
            )
        )
    result = described[0]
    for part in described[1:]:
        result = result.unionByName(part)
    return result


def publish_layers(raw: DataFrame, games: DataFrame, stats: DataFrame) -> DataFrame:
    """Publish the three layers and describe the tables."""
    publish_table(raw, "raw_games")
    publish_table(games, "silver_games")
    publish_table(stats, "gold_player_stats")
    return describe_tables(raw.sparkSession, list(DEFAULTS))


# The reports over the named tables: spark.sql(PLAYER_SUMMARY, args={"username": "Kestrel_Maven"}).

PLAYER_SUMMARY = """
SELECT username,
       total_games,
       CAST(ROUND(avg_rating, 0) AS DECIMAL(10, 0)) AS avg_rating,
       CAST(ROUND(win_rate * 100, 1) AS DECIMAL(4, 1)) || '%' AS win_rate,
       CAST(ROUND(loss_rate * 100, 1) AS DECIMAL(4, 1)) || '%' AS loss_rate,
       CAST(ROUND(draw_rate * 100, 1) AS DECIMAL(4, 1)) || '%' AS draw_rate,
       CAST(ROUND(avg_duration_minutes, 1) AS DECIMAL(10, 1)) AS avg_duration_minutes
FROM analytics.gold_player_stats
WHERE username = :username
"""

TIME_CLASS_REPORT = """
WITH counted AS (
  SELECT time_class,
         COUNT(*) AS total_games,
         CAST(COUNT(*) AS DECIMAL(14, 0)) AS n,
         CAST(COUNT_IF(outcome = 'win') * 100 AS DECIMAL(16, 0)) AS wins,
         CAST(COUNT_IF(outcome = 'loss') * 100 AS DECIMAL(16, 0)) AS losses,
         CAST(COUNT_IF(outcome = 'draw') * 100 AS DECIMAL(16, 0)) AS draws,
         CAST(SUM(duration_minutes) AS DECIMAL(20, 2)) AS minutes,
         CAST(SUM(white_rating) AS DECIMAL(20, 0)) AS ratings
  FROM analytics.silver_games
  WHERE source_username = :username
  GROUP BY time_class)
SELECT time_class,
       total_games,
       CAST(ROUND(wins / n, 1) AS DECIMAL(4, 1)) || '%' AS win_rate,
       CAST(ROUND(losses / n, 1) AS DECIMAL(4, 1)) || '%' AS loss_rate,
       CAST(ROUND(draws / n, 1) AS DECIMAL(4, 1)) || '%' AS draw_rate,
       CAST(ROUND(minutes / n, 1) AS DECIMAL(10, 1)) AS avg_duration_minutes,
       CAST(ROUND(ratings / n, 0) AS DECIMAL(10, 0)) AS avg_rating
FROM counted
ORDER BY total_games DESC, time_class
"""

# The name is given in lower case.
BEST_WINS = """
WITH wins AS (
  SELECT game_id,
         CASE WHEN LOWER(white_username) = :username THEN black_username ELSE white_username END AS opponent_name,
         CASE WHEN LOWER(white_username) = :username THEN black_rating ELSE white_rating END AS opponent_rating,
         time_class,
         end_time
  FROM analytics.silver_games
  WHERE LOWER(source_username) = :username
    AND (LOWER(white_username) = :username AND outcome = 'win'
         OR LOWER(black_username) = :username AND outcome = 'loss')),
ranked AS (
  SELECT ROW_NUMBER() OVER (ORDER BY opponent_rating DESC NULLS FIRST, game_id) AS rank, *
  FROM (SELECT * FROM wins ORDER BY opponent_rating DESC NULLS FIRST, game_id LIMIT 10))
SELECT * FROM ranked ORDER BY rank
"""
