"""Spark-native pipeline for monthly archives of two-player (chess) games.

Three layers are kept as Parquet tables: the raw layer (one JSON document per
game url), the typed games table (one row per game id) and per-player
statistics. Every step is a DataFrame transformation, so the same code runs on
a laptop and on a cluster.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
