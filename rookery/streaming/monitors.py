"""Continuous views of the raw layer: reject counts, hourly game counts and
per-player statistics, each read from the raw layer as a stream.

No watermark is set: a document of any age still counts, and the final result
equals the batch query over the same rows whatever the arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery.operators.players import change_sums, player_sums, stats_from_sums
from rookery.operators.reports import best_wins_all, merge_best_wins
from rookery.operators.validate import check_games, typed_valid
from rookery.schemas import TABLES
from rookery.session import checkpoint_root
from rookery.sources.buckets import KeyedTable, buckets_for
from rookery.sources.tables import empty_table, latest_snapshot, path_exists, read_text, write_text
from rookery.streaming.common import has_version, read_stream, run_available, snapshot_sink, start


def reject_counts(raw_stream: DataFrame, as_of=None) -> DataFrame:
    """Running count of raw documents per (source_period, reason or 'valid')."""
    checked = check_games(raw_stream, as_of)
    return checked.groupBy(
        "source_period", F.coalesce("reject_reason", F.lit("valid")).alias("reason")
    ).agg(F.count(F.lit(1)).alias("games"))


def hourly_counts(raw_stream: DataFrame, as_of=None) -> DataFrame:
    """Running count of loadable games per UTC hour of end time and time class."""
    valid = typed_valid(check_games(raw_stream, as_of))
    return (
        valid.groupBy(F.window("end_time", "1 hour").alias("w"), "time_class")
        .agg(F.count(F.lit(1)).alias("games"))
        .select(F.col("w.start").cast("timestamp_ntz").alias("window_start"), "time_class", "games")
    )


# What the statistics need of a game's current version.
_VERSION = [
    "game_id",
    "extraction_timestamp",
    "url",
    "white_username",
    "black_username",
    "white_rating",
    "black_rating",
    "outcome",
    "duration_minutes",
]


def refresh_player_stats(batch: DataFrame, batch_id: int, sink_root: str, as_of=None) -> None:
    """Fold one micro-batch of raw documents into the per-player statistics.

    The current version of every game (latest extraction, then greatest url) is
    kept beside the statistics.  Where a newer one arrives, the old version is
    subtracted from its players' sums and the new one added; nobody's games are
    counted again.  Players left without games drop out.
    """
    spark = batch.sparkSession
    root, number = sink_root.rstrip("/"), batch_id + 1
    if has_version(spark, root, number):
        return
    checkpoint_root(spark)
    order = F.struct("extraction_timestamp", "url")
    rows = typed_valid(check_games(batch, as_of)).select(*_VERSION).checkpoint()
    size = f"{root}/state/buckets.txt"
    if not path_exists(spark, size):
        write_text(spark, size, str(buckets_for(rows.count())))
    buckets = int(read_text(spark, size))
    arrived = rows.groupBy("game_id").agg(F.max_by(F.struct(*_VERSION), order).alias("version")).select("version.*")
    versions = KeyedTable(spark, f"{root}/state/versions", ("game_id",), rows.schema, buckets)
    sums = KeyedTable(spark, f"{root}/state/player_sums", ("username",), player_sums(rows).schema, buckets)
    stats = KeyedTable(spark, root, ("username",), TABLES["player_stats"], buckets)

    games = versions.touch(arrived)
    stored = versions.read(games, number)
    known = stored.select("game_id", order.alias("known"))
    newer = (
        arrived.join(known, "game_id", "left").where(F.col("known").isNull() | (order > F.col("known"))).select(*_VERSION).checkpoint()
    )
    replaced = versions.touch(newer)
    old = versions.read(replaced, number)
    versions.replace(number, replaced, newer)
    changed = sums.touch(old.unionByName(newer).select(F.explode(F.array("white_username", "black_username")).alias("username")))
    sums.replace(number, changed, change_sums(sums.read(changed, number), old, newer))
    stats.replace(number, changed, stats_from_sums(sums.read(changed, number + 1), as_of))


def _player_stats_writer(raw_stream: DataFrame, sink_root: str, as_of=None):
    return raw_stream.writeStream.foreachBatch(
        lambda batch, batch_id: refresh_player_stats(batch, batch_id, sink_root, as_of)
    )


_BEST_WINS = (
    "player string, rank int, game_id string, opponent_name string, opponent_rating int, time_class string, end_time timestamp_ntz"
)


def _best_wins_table(spark: SparkSession, root: str, buckets: int) -> KeyedTable:
    return KeyedTable(spark, root, ("player",), spark.createDataFrame([], _BEST_WINS).schema, buckets)


def refresh_best_wins(batch: DataFrame, batch_id: int, sink_root: str) -> None:
    """Fold one micro-batch of new games into every fetched player's best wins.

    Only the lists of players with new wins are read and written.
    """
    spark, root = batch.sparkSession, sink_root.rstrip("/")
    if has_version(spark, root, batch_id):
        return
    checkpoint_root(spark)
    size = f"{root}/buckets.txt"
    if not path_exists(spark, size):
        write_text(spark, size, str(buckets_for(batch.count())))
    table = _best_wins_table(spark, root, int(read_text(spark, size)))
    won = best_wins_all(batch).checkpoint()
    players = table.touch(won)
    table.replace(batch_id, players, merge_best_wins(table.read(players, batch_id), won))


def run_best_wins(spark, games_path, sink_root, checkpoint, max_files_per_trigger=None):
    """Drain the games that are available into the lists of best wins."""
    stream = read_stream(spark, games_path, "games", max_files_per_trigger)
    run_available(stream.writeStream.foreachBatch(lambda batch, number: refresh_best_wins(batch, number, sink_root)), checkpoint)
    return _best_wins_table(spark, sink_root.rstrip("/"), 0).read()


def _run(spark: SparkSession, aggregated: DataFrame, sink_root: str, checkpoint: str) -> DataFrame:
    writer = aggregated.writeStream.outputMode("complete").foreachBatch(snapshot_sink(sink_root))
    run_available(writer, checkpoint)
    found = latest_snapshot(spark, sink_root)
    return spark.createDataFrame([], aggregated.schema) if found is None else spark.read.parquet(found[1])


def run_reject_monitor(spark, raw_path, sink_root, checkpoint, as_of=None, max_files_per_trigger=None):
    """Drain the raw layer's available files into per-period reject counts."""
    stream = read_stream(spark, raw_path, "raw_games", max_files_per_trigger)
    return _run(spark, reject_counts(stream, as_of), sink_root, checkpoint)


def run_hourly_counts(spark, raw_path, sink_root, checkpoint, as_of=None, max_files_per_trigger=None):
    """Drain the raw layer's available files into hourly loadable-game counts."""
    stream = read_stream(spark, raw_path, "raw_games", max_files_per_trigger)
    return _run(spark, hourly_counts(stream, as_of), sink_root, checkpoint)


def run_player_stats(spark, raw_path, sink_root, checkpoint, as_of=None, max_files_per_trigger=None):
    """Drain the raw layer's available files into per-player statistics."""
    stream = read_stream(spark, raw_path, "raw_games", max_files_per_trigger)
    run_available(_player_stats_writer(stream, sink_root, as_of), checkpoint)
    found = latest_snapshot(spark, sink_root)
    return empty_table(spark, "player_stats") if found is None else read_player_stats(spark, sink_root)


def read_player_stats(spark: SparkSession, sink_root: str) -> DataFrame:
    """The newest statistics that the stream has written."""
    return KeyedTable(spark, sink_root.rstrip("/"), ("username",), TABLES["player_stats"], 0).read()


def start_monitor(
    spark: SparkSession,
    kind: str,
    raw_path: str,
    sink_root: str,
    checkpoint: str,
    processing_time: str = "1 minute",
    as_of=None,
):
    """Keep one of the raw-layer views running; returns the streaming query.

    ``kind`` is 'rejects', 'hourly' or 'player_stats'.  Each trigger writes the
    view as a new snapshot under ``sink_root``; read the newest with
    ``rookery.sources.tables.latest_snapshot``, and the statistics with
    ``read_player_stats``.
    """
    stream = read_stream(spark, raw_path, "raw_games")
    if kind == "player_stats":
        return start(_player_stats_writer(stream, sink_root, as_of), checkpoint, processing_time)
    if kind == "rejects":
        aggregated = reject_counts(stream, as_of)
    elif kind == "hourly":
        aggregated = hourly_counts(stream, as_of)
    else:
        raise ValueError(f"unknown view {kind!r}")
    writer = aggregated.writeStream.outputMode("complete").foreachBatch(snapshot_sink(sink_root))
    return start(writer, checkpoint, processing_time)
