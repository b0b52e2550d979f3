"""Game records as PGN text files, one per player and month, which chess programs open."""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookery.sources.tables import next_version, snapshot_folder, write_text

SEPARATOR = "\n\n"


def file_stem(player: str) -> str:
    """A file name for any player name; names that had to be changed stay apart by a digest."""
    plain = re.sub(r"[^a-z0-9_-]", "_", player)[:80]
    return plain if plain == player and plain else f"{plain}.{hashlib.sha256(player.encode()).hexdigest()[:16]}"


def _locate(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


def month_records(games: DataFrame) -> DataFrame:
    """The records of every fetched player's games: player, month, end_time, game_id and pgn."""
    players = games.select(F.lower("source_username").alias("player")).where("player is not null").distinct()
    names = F.array_distinct(F.array(F.lower("white_username"), F.lower("black_username")))
    recorded = games.where(~F.col("pgn").isin("", "None"))
    return recorded.select(
        F.explode(names).alias("player"), F.date_format("end_time", "yyyy-MM").alias("month"), "end_time", "game_id", "pgn"
    ).join(players, "player", "left_semi")


def write_month_files(games: DataFrame, folder: str) -> DataFrame:
    """Write one file per fetched player and month; returns player, month, games and path.

    Records stand in order of end_time and game_id with an empty line between them.
    They stream from the sorted rows into the file, so a task never holds a whole
    month.  Each run writes a new version below ``folder``, marked ``_SUCCESS`` when
    complete, so readers of the newest one find every record once; a repeated task
    puts the same file in the place of its first attempt.
    """
    spark = games.sparkSession
    target = snapshot_folder(folder, next_version(spark, folder))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = _locate(target)
        current, out, part, count = None, None, "", 0

        def finish() -> pa.RecordBatch:
            out.close()
            player, month = current
            path = f"{base}/{file_stem(player)}/{month}.pgn"
            store.move(part, path)
            return pa.RecordBatch.from_pylist([{"player": player, "month": month, "games": count, "path": path}])

        for batch in batches:
            for player, month, pgn in zip(*(batch.column(c) for c in ("player", "month", "pgn"))):
                key = (player.as_py(), month.as_py())
                if key != current:
                    if current is not None:
                        yield finish()
                    current, count = key, 0
                    home = f"{base}/{file_stem(key[0])}"
                    store.create_dir(home, recursive=True)
                    part = f"{home}/.{key[1]}.{uuid.uuid4().hex[:12]}"
                    out = store.open_output_stream(part)
                out.write(((SEPARATOR if count else "") + pgn.as_py()).encode())
                count += 1
        if current is not None:
            yield finish()

    rows = month_records(games).repartition("player", "month").sortWithinPartitions("player", "month", "end_time", "game_id")
    index = f"{target}/_index"
    rows.select("player", "month", "pgn").mapInArrow(write, "player string, month string, games bigint, path string").write.parquet(index)
    write_text(spark, f"{target}/_SUCCESS", "")
    return spark.read.parquet(index)


def read_month_files(index: DataFrame) -> DataFrame:
    """The written files with their whole text as ``content``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, path = _locate(row.pop("path"))
                with store.open_input_file(path) as source:
                    yield pa.RecordBatch.from_pylist([row | {"content": source.read().decode()}])

    return index.mapInArrow(read, "player string, month string, games bigint, content string")


# Reference SQL (DuckDB, over views named like the tables) -----------------------

MONTHLY_GAME_FILES_SQL = """
WITH p AS (SELECT DISTINCT lower(source_username) AS player FROM games WHERE source_username IS NOT NULL),
r AS (SELECT lower(white_username) AS player, game_id, end_time, pgn FROM games
      UNION SELECT lower(black_username), game_id, end_time, pgn FROM games)
SELECT player, strftime(end_time, '%Y-%m') AS month, COUNT(*), string_agg(pgn, chr(10) || chr(10) ORDER BY end_time, game_id)
FROM r JOIN p USING (player) WHERE pgn NOT IN ('', 'None') GROUP BY player, month
"""
