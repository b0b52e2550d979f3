"""Schemas of the stored tables and of the intermediate results."""

from __future__ import annotations

from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _struct(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


FETCH_REQUESTS = _struct(
    ("request_seq", LongType()),
    ("username", StringType()),
    ("year", StringType()),
    ("month", StringType()),
    ("requested_at", TimestampNTZType()),
)

ARCHIVE_RESPONSES = _struct(
    ("response_id", LongType()),
    ("request_seq", LongType()),
    ("attempt", IntegerType()),
    ("status", IntegerType()),
    ("fetched_at", TimestampNTZType()),
    ("body", StringType()),
)

RAW_GAMES = _struct(
    ("url", StringType()),
    ("game_id", StringType()),
    ("payload", StringType()),
    ("source_username", StringType()),
    ("source_period", StringType()),
    ("extraction_timestamp", TimestampNTZType()),
)

GAMES = _struct(
    ("game_id", StringType()),
    ("url", StringType()),
    ("pgn", StringType()),
    ("white_username", StringType()),
    ("black_username", StringType()),
    ("white_rating", IntegerType()),
    ("black_rating", IntegerType()),
    ("time_class", StringType()),
    ("rules", StringType()),
    ("end_time", TimestampNTZType()),
    ("rating_diff", IntegerType()),
    ("outcome", StringType()),
    ("duration_minutes", DecimalType(10, 2)),
    ("source_username", StringType()),
    ("source_period", StringType()),
    ("extraction_timestamp", TimestampNTZType()),
    ("updated_at", TimestampNTZType()),
)

PLAYER_STATS = _struct(
    ("username", StringType()),
    ("total_games", IntegerType()),
    ("avg_rating", DecimalType(10, 2)),
    ("win_rate", DecimalType(5, 4)),
    ("loss_rate", DecimalType(5, 4)),
    ("draw_rate", DecimalType(5, 4)),
    ("avg_duration_minutes", DecimalType(10, 2)),
    ("last_updated", TimestampNTZType()),
)

REJECTS = _struct(
    ("url", StringType()),
    ("game_id", StringType()),
    ("source_username", StringType()),
    ("source_period", StringType()),
    ("reject_reason", StringType()),
)

TABLES = {
    "fetch_requests": FETCH_REQUESTS,
    "archive_responses": ARCHIVE_RESPONSES,
    "raw_games": RAW_GAMES,
    "games": GAMES,
    "player_stats": PLAYER_STATS,
}

GAMES_COLUMNS = [f.name for f in GAMES.fields]
PLAYER_STATS_COLUMNS = [f.name for f in PLAYER_STATS.fields]
RAW_GAMES_COLUMNS = [f.name for f in RAW_GAMES.fields]

__all__ = [
    "ARCHIVE_RESPONSES",
    "FETCH_REQUESTS",
    "GAMES",
    "GAMES_COLUMNS",
    "PLAYER_STATS",
    "PLAYER_STATS_COLUMNS",
    "RAW_GAMES",
    "RAW_GAMES_COLUMNS",
    "REJECTS",
    "TABLES",
]
