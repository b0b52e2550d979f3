"""Approximate aggregates and reproducible sampling.

Distinct counts use HyperLogLog and quantiles use Greenwald-Khanna summaries;
both merge partial results per partition, so hot keys cost no more than others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookery.operators.players import player_sides

# Relative standard deviation of the distinct-count sketches (1%).
DISTINCT_RSD = 0.01
# Sketches of 2^14 registers have a relative standard deviation below 1% as well.
SKETCH_LOG_REGISTERS = 14
# Accuracy of the quantile summaries: rank error about 1 / accuracy.
QUANTILE_ACCURACY = 10000


def approx_distinct_opponents(games: DataFrame) -> DataFrame:
    """Per player: rows and the estimated number of different opponents.

    There are many players and most met few others, so these sketches start as short
    lists and grow with what they hold; ones of fixed size would fill a task's memory.
    """
    # Sketches skip empty text, so names go in by their hash; missing ones stay missing.
    opponent = F.when(F.col("opponent").isNotNull(), F.xxhash64("opponent"))
    sketch = F.hll_sketch_agg(opponent, SKETCH_LOG_REGISTERS)
    return player_sides(games).groupBy("username").agg(
        F.count(F.lit(1)).alias("games"),
        F.round(F.hll_sketch_estimate(sketch)).cast("double").alias("distinct_opponents"),
    )


def approx_distinct_players_per_period(games: DataFrame) -> DataFrame:
    """Per month of play: rows and the estimated number of different players."""
    rows = player_sides(games, ["end_time"]).withColumn("month", F.date_format("end_time", "yyyy-MM"))
    return rows.groupBy("month").agg(
        F.count(F.lit(1)).alias("games"),
        F.approx_count_distinct("username", DISTINCT_RSD).cast("double").alias("players"),
    )


def approx_rating_quantiles(games: DataFrame) -> DataFrame:
    """10th, 50th and 90th rating percentiles per time class (known ratings only)."""
    rows = player_sides(games, ["time_class"]).where(F.col("rating") > 0)
    q = F.percentile_approx("rating", [0.1, 0.5, 0.9], QUANTILE_ACCURACY)
    return rows.groupBy("time_class").agg(F.count(F.lit(1)).alias("ratings"), q.alias("_q")).select(
        "time_class",
        "ratings",
        F.col("_q")[0].cast("int").alias("p10"),
        F.col("_q")[1].cast("int").alias("p50"),
        F.col("_q")[2].cast("int").alias("p90"),
    )


def sample_games(games: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Keep each game independently with probability ``fraction``.

    The draw is a hash of (seed, game_id), so the same seed and input give the
    same sample however the data is partitioned, and every time class is
    sampled at the same rate.
    """
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col("game_id")), F.lit(1 << 53)) / F.lit(float(1 << 53))
    return games.where(draw < F.lit(fraction))
