"""Ordered per-key sequences that stay parallel when one key is hot.

A window partitioned by player alone sends all of a player's rows to one task;
with one player holding a third of the rows that task holds a third of the data.
Here each key's timeline is also cut into buckets (a column that grows with the
order, such as the day).  Windows run per (key, bucket); only one summary row
per (key, bucket) crosses bucket borders, and the window over those summaries is
as long as the number of buckets of the key, not its number of rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rookery.session import checkpoint_root


def previous_values(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    values: list[str],
    bucket: Column,
    prefix: str = "previous_",
) -> DataFrame:
    """Add ``prefix + v`` holding ``v`` of the row before, within ``keys`` by ``order``.

    ``order`` must be total within a key, and ``bucket`` must not decrease along it.
    """
    rows = df.withColumn("_bucket", bucket)
    in_bucket = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    local = rows.select(
        "*",
        *[F.lag(v).over(in_bucket).alias(f"_lag_{v}") for v in values],
        (F.row_number().over(in_bucket) == 1).alias("_first"),
    )
    last = rows.groupBy(*keys, "_bucket").agg(
        F.max_by(F.struct(*values), F.struct(*order)).alias("_last")
    )
    across = Window.partitionBy(*keys).orderBy("_bucket")
    carry = last.select(
        *[F.col(k).alias(f"_k_{k}") for k in keys],
        F.col("_bucket").alias("_k_bucket"),
        F.lag("_last").over(across).alias("_carry"),
    )
    cond = reduce(
        lambda a, b: a & b,
        [local[k].eqNullSafe(carry[f"_k_{k}"]) for k in keys] + [local["_bucket"] == carry["_k_bucket"]],
    )
    joined = local.join(carry, cond, "left")
    return joined.select(
        *[local[c] for c in df.columns],
        *[
            F.when(F.col("_first"), F.col("_carry")[v]).otherwise(F.col(f"_lag_{v}")).alias(prefix + v)
            for v in values
        ],
    )


def day_bucket(ts: str = "end_time") -> Column:
    """Default bucket: the UTC day of the timestamp."""
    return F.to_date(F.col(ts))


def totals_before(points: DataFrame, history: DataFrame, keys: list[str], sums: list[str], bucket_size: int) -> DataFrame:
    """For each point, what ``history`` had added up to before it, within ``keys``.

    Both sides have a whole-number column ``at``; history rows count when theirs is
    strictly smaller.  Adds the ``sums`` (0 without history) and ``last_at``, the
    latest of those history rows.  No task puts a whole key in order: rows are
    summed within stretches of ``bucket_size``, and stretches pass on one row each.
    """
    bucket = F.floor(F.col("at") / F.lit(bucket_size)).alias("_bucket")
    carried = [c for c in points.columns if c not in (*keys, "at")]
    asked = points.select(*keys, "at", bucket, F.struct(*carried).alias("_point"))
    past = history.select(*keys, "at", bucket, F.col("at").alias("last_at"), *sums)
    rows = asked.unionByName(past, allowMissingColumns=True)
    # At equal times the points come first, so they don't count that moment's history.
    in_bucket = Window.partitionBy(*keys, "_bucket").orderBy("at", F.col("_point").isNull())
    so_far = in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = rows.select(
        *keys,
        "_bucket",
        "at",
        "_point",
        *(F.sum(c).over(so_far).alias(c) for c in sums),
        F.max("last_at").over(so_far).alias("last_at"),
    ).where(F.col("_point").isNotNull())
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy(*keys, "_bucket").agg(*(F.sum(c).alias(c) for c in sums), F.max("last_at").alias("last_at"))
    carry = totals.select(
        *keys,
        "_bucket",
        *(F.sum(c).over(earlier).alias(f"_carried_{c}") for c in sums),
        F.max("last_at").over(earlier).alias("_carried_last_at"),
    )
    return local.join(carry, [*keys, "_bucket"]).select(
        *keys,
        "at",
        "_point.*",
        *((F.coalesce(c, F.lit(0)) + F.coalesce(f"_carried_{c}", F.lit(0))).alias(c) for c in sums),
        F.coalesce("last_at", "_carried_last_at").alias("last_at"),
    )


def numbered(df: DataFrame, group: str, order: list[Column], name: str = "position") -> DataFrame:
    """Number the rows of each ``group`` from 1 by ``order``, which must be total.

    Rows are sorted across tasks by ranges, so a group may be as large as the
    table; only one count per task and group is put in order in one place.
    """
    checkpoint_root(df.sparkSession)
    ranged = df.repartitionByRange(group, *order).withColumn("_part", F.spark_partition_id()).checkpoint()
    sizes = ranged.groupBy(group, "_part").agg(F.count(F.lit(1)).alias("_size"))
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(group, "_part", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy(group, "_part").orderBy(*order))
    return ranged.withColumn("_place", place).join(starts, [group, "_part"]).select(
        *df.columns, (F.col("_start") + F.col("_place")).alias(name)
    )
