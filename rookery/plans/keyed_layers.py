"""The three layers as keyed tables, for jobs that change a few rows at a time.

Two small indexes say where documents belong: which urls a player-month holds,
and which urls carry a game id.  With them a change reads and writes only the
buckets of the urls, player-months, games and players it can reach.  Statistics
follow from sums per player, from which a game's old version is subtracted and to
which its new one is added, so no player's games are counted again.

Version 0 of every table is the state the job started from.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery.operators.games_load import SLICE
from rookery.operators.players import change_sums, player_sums, stats_from_sums, upsert_player_stats
from rookery.schemas import TABLES
from rookery.session import checkpoint_root
from rookery.sources.buckets import KeyedTable, Touched, buckets_for
from rookery.sources.tables import latest_snapshot, path_exists, read_text, write_text

START = 1  # "before version 1" is the starting state

_INDEX = "url string, source_username string, source_period string, game_id string"


def together(*jobs: Callable[[], None]) -> None:
    """Run jobs that do not depend on each other at the same time."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        for done in [pool.submit(inheritable_thread_target(job)) for job in jobs]:
            done.result()


def _places(raw: DataFrame) -> DataFrame:
    """Where documents belong: their url, player-month and typed game id."""
    return raw.select("url", *SLICE, F.coalesce("game_id", F.lit("")).alias("game_id"))


class KeyedLayers:
    """Raw layer, games and player statistics below ``root``; ``games`` and ``stats`` may be left out together."""

    def __init__(self, root: str, raw: DataFrame, games: DataFrame | None = None, stats: DataFrame | None = None):
        self.spark: SparkSession = raw.sparkSession
        self.root = root.rstrip("/")
        checkpoint_root(self.spark)
        size = f"{self.root}/buckets.txt"
        if not path_exists(self.spark, size):
            # The number of buckets is settled once, by the size of the starting state.
            write_text(self.spark, size, str(buckets_for(raw.count())))
        self.buckets = int(read_text(self.spark, size))
        self.raw = self.table("raw_games", ["url"], TABLES["raw_games"])
        self.raw.start(raw)
        self.has_games = games is not None
        if self.has_games:
            index = self.spark.createDataFrame([], _INDEX).schema
            self.by_slice = self.table("documents_by_slice", SLICE, index)
            self.by_game = self.table("documents_by_game", ["game_id"], index)
            self.games = self.table("games", ["game_id"], TABLES["games"])
            self.sums = self.table("player_sums", ["username"], player_sums(games).schema)
            self.stats = self.table("player_stats", ["username"], TABLES["player_stats"])
            together(
                lambda: self.by_slice.start(_places(raw)),
                lambda: self.by_game.start(_places(raw)),
                lambda: self.games.start(games),
                lambda: self.sums.start(player_sums(games)),
                lambda: self.stats.start(stats),
            )

    def table(self, name: str, keys: list[str], schema) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.root}/{name}", tuple(keys), schema, self.buckets)

    def replace_documents(self, version: int, urls: Touched, documents: DataFrame) -> DataFrame:
        """Put ``documents`` in the place of the raw rows of ``urls``; returns where these rows were and are."""
        before = _places(self.raw.read(urls, version))
        self.raw.replace(version, urls, documents)
        if not self.has_games:
            return before
        now = _places(self.raw.read(urls, version + 1))
        moved = before.unionByName(now).checkpoint()

        def follow(index: KeyedTable) -> None:
            touched = index.touch(moved)
            kept = index.read(touched, version).join(urls.keys, "url", "left_anti").select(*moved.columns)
            index.replace(version, touched, kept.unionByName(now))

        together(lambda: follow(self.by_slice), lambda: follow(self.by_game))
        return moved

    def documents(self, version: int, places: DataFrame) -> DataFrame:
        """Raw rows of the documents that an index names."""
        return self.raw.read(self.raw.touch(places), version + 1)

    def replace_games(self, version: int, ids: Touched, games: DataFrame, stats_before: int, as_of=None) -> None:
        """Put ``games`` in the place of the rows of ``ids`` and bring the statistics up to date.

        A player without games keeps the row that the statistics had before
        version ``stats_before``, if any.
        """
        old = self.games.read(ids, version)
        self.games.replace(version, ids, games)
        new = self.games.read(ids, version + 1)
        both = old.unionByName(new)
        names = both.select(F.explode(F.array("white_username", "black_username")).alias("username"))
        changed = self.sums.touch(names)
        self.sums.replace(version, changed, change_sums(self.sums.read(changed, version), old, new))
        if latest_snapshot(self.spark, self.stats.root)[0] == 0:
            # The stored statistics are older than the games: the first run brings all of them up to date.
            changed = self.sums.touch(self.sums.read().select("username").unionByName(changed.keys))
        fresh = stats_from_sums(self.sums.read(changed, version + 1), as_of)
        self.stats.replace(version, changed, upsert_player_stats(self.stats.read(changed, stats_before), fresh))
