"""Writing the three layers anew without given players' personal data."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from rookery.operators import erasure
from rookery.session import fresh_dir
from rookery.sources.tables import next_version, read_snapshot, write_snapshot


def erase_players(
    raw: DataFrame, games: DataFrame, stats: DataFrame, usernames: Iterable[str], folder: str
) -> dict[str, DataFrame]:
    """Write the next snapshot of each layer below ``folder``, and return the layers by name.

    Running it again changes nothing.  Older snapshots still hold the data and are
    for the caller to remove, as are the working files below the checkpoint folder.
    """
    spark = raw.sparkSession
    work = fresh_dir(spark, "erase-players")

    def written(df: DataFrame, name: str) -> DataFrame:
        # Written, a table has a known size: Spark broadcasts it only if it is small.
        df.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    identities = written(erasure.erased_identities(raw, usernames), "identities")
    in_documents = written(erasure.raw_roles(raw, identities), "raw-roles")
    in_games = written(erasure.games_roles(games, identities), "games-roles")
    layers = {
        "raw_games": erasure.erase_raw(raw, in_documents),
        "games": erasure.erase_games(games, in_games, in_documents),
        "player_stats": erasure.erase_stats(stats, identities),
    }
    result = {}
    for name, layer in layers.items():
        table = f"{folder.rstrip('/')}/{name}"
        result[name] = read_snapshot(spark, write_snapshot(layer, table, next_version(spark, table)), name)
    return result
