"""Uniform random shuffle of a table into shards of equal size.

How many rows each input partition sends to each shard is drawn first, from the
distribution these counts have in a uniform shuffle: the matrix of counts is
multivariate hypergeometric, its columns add up to the exact shard sizes.  Each
task derives its own row of the matrix by halving the range of partitions, so
only the number of rows per partition is known centrally.  A task then deals
its rows out at random, and after the exchange the rows of every shard are put
in random order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rookery.llm.storage import materialize

SHARDS = 24
# Rows of a shard that one task puts in order.
ORDERED_TOGETHER = 50_000
# Numpy draws from populations below this.
_NUMPY_LIMIT = 10**9


def draw_good(rng: np.random.Generator, good: int, bad: int, taken: int) -> int:
    """Good items among ``taken`` out of ``good + bad``, drawn without replacement."""
    if good + bad < _NUMPY_LIMIT:
        return int(rng.hypergeometric(good, bad, taken)) if taken else 0
    # Larger populations: invert the distribution function around its peak, wide enough to hold all but 1e-30 of it.
    total = good + bad
    mean = taken * good / total
    reach = 12 * (mean * bad / total * (total - taken) / total) ** 0.5 + 60
    low = max(0, taken - bad, int(mean - reach))
    counts = np.arange(low, min(good, taken, int(mean + reach)) + 1, dtype=np.float64)
    before = counts[:-1]
    ratios = np.log((good - before) / (before + 1)) + np.log((taken - before) / (bad - taken + before + 1))
    logs = np.concatenate([[0.0], np.cumsum(ratios)])
    weights = np.cumsum(np.exp(logs - logs.max()))
    return low + int(np.searchsorted(weights, rng.random() * weights[-1], side="right"))


def draw_counts(rng: np.random.Generator, places: np.ndarray, taken: int) -> np.ndarray:
    """How many of ``taken`` rows go to each shard that has these many free places."""
    counts, free = np.zeros_like(places), int(places.sum())
    for shard, room in enumerate(places.tolist()):
        free -= room
        counts[shard] = draw_good(rng, room, free, taken)
        taken -= int(counts[shard])
    return counts


def partition_counts(starts: np.ndarray, partition: int, shard_sizes: np.ndarray, seed: int) -> np.ndarray:
    """One row of the matrix: how many rows this partition sends to every shard.

    ``starts`` holds the number of rows before each partition, and all rows at
    the end.  Any task that asks for the same partition gets the same row.
    """
    places, low, high = shard_sizes, 0, len(starts) - 1
    while high - low > 1:
        middle = (low + high) // 2
        first = draw_counts(np.random.default_rng([seed, low, high]), places, int(starts[middle] - starts[low]))
        places, low, high = (first, low, middle) if partition < middle else (places - first, middle, high)
    return places


def shuffle_into_shards(rows: DataFrame, shards: int = SHARDS, seed: int = 0, stored: bool = False) -> DataFrame:
    """``rows`` with two further columns: ``shard`` and ``slot``, the row's place in it, from 0 without gaps.

    Shards differ by one row at most, and every arrangement is equally likely.
    Equal rows are dealt one by one, and null values play no part.  Columns of
    ``rows`` named shard or slot are replaced.  The same files and seed give the
    same result.

    ``rows`` is read more than once and must be divided into the same partitions
    each time.  It is therefore written first, unless ``stored`` says that it
    comes straight from files.  A partition that still changes stops the job.
    """
    if not stored:
        rows = materialize(rows, "rows-to-shuffle")
    sizes = dict(rows.groupBy(F.spark_partition_id().alias("partition")).count().collect())
    starts = np.cumsum([0, *(sizes.get(k, 0) for k in range(max(sizes, default=-1) + 1))])
    total = int(starts[-1])
    shard_sizes = np.full(shards, total // shards) + (np.arange(shards) < total % shards)
    # Random 32-bit keys put rows in order; their top bits say which rows are ordered by one task.
    group_bits = max(0, int(shard_sizes.max()) // ORDERED_TOGETHER).bit_length()

    @F.arrow_udf("struct<shard: int, key: bigint>")
    def deal(row_numbers: Iterator[pa.Array]) -> Iterator[pa.Array]:
        places = None
        for numbers in row_numbers:
            if places is None:
                partition = numbers[0].as_py() >> 33
                rng = np.random.default_rng([seed, partition])
                places = partition_counts(starts, partition, shard_sizes, seed)
            if len(numbers) > places.sum():
                raise RuntimeError("the rows to shuffle changed between two readings")
            counts = draw_counts(rng, places, len(numbers))
            places = places - counts
            shard = rng.permutation(np.repeat(np.arange(shards, dtype=np.int32), counts))
            key = rng.integers(0, 2**62, len(numbers))
            yield pa.StructArray.from_arrays([pa.array(shard), pa.array(key)], ["shard", "key"])
        if places is not None and places.any():
            raise RuntimeError("the rows to shuffle changed between two readings")

    row = F.struct(*(F.col(f"`{name}`") for name in rows.columns))
    dealt = rows.select(row.alias("row"), F.monotonically_increasing_id().alias("number")).select(
        "row", deal("number").alias("to")
    )
    group = F.shiftright("to.key", 62 - group_bits).alias("group")
    dealt = dealt.select("row", "to.shard", group, "to.key")
    groups = dealt.groupBy("shard", "group").agg(F.count(F.lit(1)).alias("n"))
    in_order = Window.partitionBy("shard").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    groups = groups.select("shard", "group", F.coalesce(F.sum("n").over(in_order), F.lit(0)).alias("before"))
    place = F.row_number().over(Window.partitionBy("shard", "group").orderBy("key")) - 1
    kept = [F.col(f"row.`{name}`") for name in rows.columns if name.lower() not in ("shard", "slot")]
    return (
        dealt.withColumn("place", place)
        .join(groups, ["shard", "group"])
        .select(*kept, "shard", (F.col("before") + F.col("place")).alias("slot"))
    )
