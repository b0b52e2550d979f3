"""Folding newly landed archive replies into the layers as a stream.

Replies are read as a stream of files.  Each micro-batch is first landed as
received (the durable log of consumed replies).  Only requests whose deciding
reply changes are followed further, and only what they can change is read,
rebuilt and written: the urls of their documents, the player-months that hold
these urls, the game ids of those player-months and the players of those games.
The layers are keyed tables (``rookery.plans.keyed_layers``), so the cost of a
micro-batch follows the size of the change.

What is rebuilt starts from the starting tables and all decided replies, with the
same operators as the batch run, so the result equals the batch run over the same
replies whatever the arrival order or micro-batch split.  A request is decided by
its highest attempt among all replies seen so far, so a late reply for an earlier
request cannot override a later one.

A micro-batch writes one version of every table.  A replayed one finds its
version of the last table and does nothing.

``refresh_slices_batch`` is the variant for replies that arrive in order: each
six-hour window is one run on the layers the window before it left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery.operators.games_load import SLICE, blocked_slices, loadable_rows, upsert_games
from rookery.operators.raw_merge import merge_raw
from rookery.operators.validate import check_games, typed_valid
from rookery.plans.keyed_layers import START, KeyedLayers
from rookery.plans.layers import loaded_slices
from rookery.schemas import TABLES
from rookery.sources.archives import decide, incoming_documents, missing_url_games, request_slices
from rookery.sources.buckets import KeyedTable, Touched
from rookery.sources.tables import committed_snapshots, latest_snapshot, write_snapshot
from rookery.streaming.common import has_version, read_stream, run_available, start

WINDOW_SECONDS = 6 * 3600
# Versions set aside for the windows of one micro-batch.
WINDOWS_PER_BATCH = 1_000_000


def _land(spark: SparkSession, batch: DataFrame, batch_id: int, root: str) -> DataFrame:
    """The replies of this batch, read from the log they were written to."""
    log = f"{root}/landed_responses"
    if not has_version(spark, log, batch_id):
        write_snapshot(batch, log, batch_id, compression="zstd")
    return spark.read.schema(TABLES["archive_responses"]).parquet(dict(committed_snapshots(spark, log))[batch_id])


def _decide_again(layers: KeyedLayers, version: int, arrived: DataFrame) -> tuple[DataFrame, Touched, DataFrame, DataFrame]:
    """Decide the batch's requests over all their replies so far.

    Returns all decided replies, the requests whose deciding reply changed, and
    their replies before and now.
    """
    fresh = decide(arrived)
    decided = layers.table("decided_responses", ["request_seq"], fresh.schema)
    touched = decided.touch(arrived)
    order = F.struct("attempt", "response_id")
    known = decided.read(touched, version).select("request_seq", order.alias("known"))
    newer = (
        fresh.join(known, "request_seq", "left")
        .where(F.col("known").isNull() | (order > F.col("known")))
        .select(*fresh.columns)
        .checkpoint()
    )
    changed = decided.touch(newer)
    before = decided.read(changed, version)
    decided.replace(version, changed, newer)
    return decided.read(before=version + 1), changed, before, newer


def refresh_batch(
    spark: SparkSession,
    batch: DataFrame,
    batch_id: int,
    requests: DataFrame,
    raw: DataFrame,
    games: DataFrame | None,
    stats: DataFrame | None,
    out_root: str,
    as_of=None,
) -> None:
    """Land one micro-batch and refresh the layers; ``games=None`` stops after the raw layer."""
    root, version = out_root.rstrip("/"), batch_id + 1
    last = "raw_games" if games is None else "player_stats"
    if has_version(spark, f"{root}/{last}", version):
        return
    layers = KeyedLayers(root, raw, games, stats)
    arrived = _land(spark, batch, batch_id, root)
    decided, changed, before, now = _decide_again(layers, version, arrived)

    # All versions of a document, of whichever request, lie together under its url.
    incoming = incoming_documents(None, requests, now).where("url IS NOT NULL").checkpoint()
    earlier = incoming_documents(None, requests, before).where("url IS NOT NULL")
    versions = layers.table("document_versions", ["url"], incoming.schema)
    urls = versions.touch(incoming.select("url").unionByName(earlier.select("url")))
    others = versions.read(urls, version).join(changed.keys, "request_seq", "left_anti").select(*incoming.columns)
    versions.replace(version, urls, others.unionByName(incoming))
    merged = merge_raw(layers.raw.read(urls, START), versions.read(urls, version + 1), as_of)
    moved = layers.replace_documents(version, urls, merged)
    if games is None:
        return

    quarantined = missing_url_games(None, requests, now)
    quarantine = layers.table("url_quarantine", ["request_seq"], quarantined.schema)
    quarantine.replace(version, changed, quarantined)

    # Player-months that held or hold such a url, or that a changed request names.
    named = request_slices(requests.join(changed.keys, "request_seq", "left_semi"))
    slices = layers.by_slice.touch(moved.select(*SLICE).unionByName(named))
    held = layers.by_slice.read(slices, version).unionByName(layers.by_slice.read(slices, version + 1))
    ids = layers.games.touch(held)
    loaded = loaded_slices(requests, None, decided)
    # A game id may occur in other player-months as well; the latest document wins.
    places = layers.by_game.read(ids, version + 1).join(loaded, SLICE, "left_semi")
    documents = layers.documents(version, places).join(loaded, SLICE, "left_semi")
    valid = typed_valid(check_games(documents, as_of)).checkpoint()

    found = blocked_slices(valid.join(slices.keys, SLICE, "left_semi"))
    blocked = layers.table("blocked_slices", SLICE, found.schema)
    blocked.replace(version, slices, found)
    fresh = loadable_rows(valid, blocked.read(before=version + 1)).join(ids.keys, "game_id", "left_semi")
    layers.replace_games(version, ids, upsert_games(layers.games.read(ids, START), fresh, as_of), START, as_of)


def _run_window(layers: KeyedLayers, version: int, requests: DataFrame, responses: DataFrame, as_of=None) -> None:
    """One run over the given requests on the layers as they are, loading their player-months."""
    decided = decide(responses).checkpoint()
    incoming = incoming_documents(None, requests, decided).where("url IS NOT NULL").checkpoint()
    urls = layers.raw.touch(incoming)
    layers.replace_documents(version, urls, merge_raw(layers.raw.read(urls, version), incoming, as_of))
    slices = layers.by_slice.touch(loaded_slices(requests, None, decided))
    documents = layers.documents(version, layers.by_slice.read(slices, version + 1)).join(slices.keys, SLICE, "left_semi")
    fresh = loadable_rows(typed_valid(check_games(documents, as_of)).checkpoint()).checkpoint()
    ids = layers.games.touch(fresh)
    layers.replace_games(version, ids, upsert_games(layers.games.read(ids, version), fresh, as_of), version, as_of)


def refresh_slices_batch(
    spark: SparkSession,
    batch: DataFrame,
    batch_id: int,
    requests: DataFrame,
    raw: DataFrame,
    games: DataFrame,
    stats: DataFrame,
    out_root: str,
    as_of=None,
) -> None:
    """Apply the windows of one micro-batch in order, each reloading only its requests' player-months.

    A window's requests are decided over all replies up to its end.  A game id
    loaded before is replaced by a later window.  Input files should hold whole
    windows: a window that continues in a later micro-batch is applied again with
    the replies that are new.  Replies without a time come first.
    """
    root = out_root.rstrip("/")
    layers = KeyedLayers(root, raw, games, stats)
    arrived = _land(spark, batch, batch_id, root)
    replies = layers.table("replies", ["request_seq"], arrived.schema)
    touched = replies.touch(arrived)
    version = batch_id * WINDOWS_PER_BATCH + 1
    replies.replace(version, touched, replies.read(touched, version).unionByName(arrived))
    responses = replies.read(touched, version + 1)
    window = F.coalesce(F.floor(F.unix_seconds(F.col("fetched_at").cast("timestamp")) / WINDOW_SECONDS), F.lit(0))
    found = sorted(row[0] for row in arrived.select(window).distinct().collect())
    for version, number in enumerate(found, version):
        if has_version(spark, layers.stats.root, version):
            continue
        named = arrived.where(window == number).select("request_seq").distinct()
        _run_window(
            layers,
            version,
            requests.join(named, "request_seq", "left_semi"),
            responses.where(window <= number).join(named, "request_seq", "left_semi"),
            as_of,
        )


def run_slice_refresh(
    spark: SparkSession,
    responses_path: str,
    requests: DataFrame,
    raw: DataFrame,
    games: DataFrame,
    stats: DataFrame,
    out_root: str,
    checkpoint: str,
    as_of=None,
) -> str:
    """Drain the landed replies available now, window by window; returns the statistics folder."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        refresh_slices_batch(spark, batch, batch_id, requests, raw, games, stats, out_root, as_of)

    stream = read_stream(spark, responses_path, "archive_responses")
    run_available(stream.writeStream.foreachBatch(sink), checkpoint)
    return f"{out_root.rstrip('/')}/player_stats"


def run_refresh(
    spark: SparkSession,
    responses_path: str,
    requests: DataFrame,
    raw: DataFrame,
    games: DataFrame | None,
    stats: DataFrame | None,
    out_root: str,
    checkpoint: str,
    as_of=None,
    max_files_per_trigger: int | None = None,
) -> str:
    """Drain the landed replies available now; returns the folder of the final layer."""
    stream = read_stream(spark, responses_path, "archive_responses", max_files_per_trigger)

    def sink(batch: DataFrame, batch_id: int) -> None:
        refresh_batch(spark, batch, batch_id, requests, raw, games, stats, out_root, as_of)

    run_available(stream.writeStream.foreachBatch(sink), checkpoint)
    return f"{out_root.rstrip('/')}/" + ("player_stats" if games is not None else "raw_games")


def start_refresh(
    spark: SparkSession,
    responses_path: str,
    requests: DataFrame,
    raw: DataFrame,
    games: DataFrame | None,
    stats: DataFrame | None,
    out_root: str,
    checkpoint: str,
    processing_time: str = "5 minutes",
    as_of=None,
):
    """Keep folding newly landed replies into the layers; returns the streaming query."""
    stream = read_stream(spark, responses_path, "archive_responses")

    def sink(batch: DataFrame, batch_id: int) -> None:
        refresh_batch(spark, batch, batch_id, requests, raw, games, stats, out_root, as_of)

    return start(stream.writeStream.foreachBatch(sink), checkpoint, processing_time)


def read_final(spark: SparkSession, table_root: str, name: str, fallback: DataFrame) -> DataFrame:
    """The newest version of a layer, or ``fallback`` when no replies have arrived yet."""
    found = latest_snapshot(spark, table_root)
    if found is None or found[0] == 0:
        return fallback
    keys = {"raw_games": ("url",), "games": ("game_id",), "player_stats": ("username",)}[name]
    return KeyedTable(spark, table_root, keys, TABLES[name], 0).read()
