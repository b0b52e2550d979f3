"""Graph queries over who played whom, as iterative DataFrame jobs.

Each iteration is a join and an aggregation; iterations checkpoint into the
session's checkpoint folder to cut lineage, and a small scalar (the number of
changed labels, the largest rank change) decides when to stop.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookery.operators.components import connected_components
from rookery.session import checkpoint_root

UNNAMED = ("unknown", "None")


def named_pairs(games: DataFrame) -> DataFrame:
    """Games between two different, named players (exact comparison)."""
    w, b = F.col("white_username"), F.col("black_username")
    return games.where(
        w.isNotNull() & b.isNotNull() & ~w.isin(*UNNAMED) & ~b.isin(*UNNAMED) & (w != b)
    )


def opponent_components(games: DataFrame) -> DataFrame:
    """Connected groups of players, labelled by their smallest username."""
    pairs = named_pairs(games).select("white_username", "black_username")
    labels = connected_components(pairs, "white_username", "black_username")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select(F.col("node").alias("username"), "component", "component_size")


def player_pagerank(
    games: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-5,
    checkpoint_every: int = 10,
) -> DataFrame:
    """PageRank over loser → winner edges (weight: games), scores summing to 1.

    Players without outgoing edges (never lost) spread their score evenly.
    Iterates until no score moves by more than ``tolerance`` relative to itself;
    the remaining error is then below about 6 × ``tolerance`` (damping 0.85).
    """
    spark = games.sparkSession
    checkpoint_root(spark)
    decided = named_pairs(games).where(F.col("outcome").isin("win", "loss"))
    white_won = F.col("outcome") == "win"
    edges = (
        decided.select(
            F.when(white_won, F.col("black_username")).otherwise(F.col("white_username")).alias("src"),
            F.when(white_won, F.col("white_username")).otherwise(F.col("black_username")).alias("dst"),
        )
        .groupBy("src", "dst")
        .agg(F.count(F.lit(1)).cast("double").alias("w"))
    )
    out_weight = edges.groupBy("src").agg(F.sum("w").alias("out_w"))
    links = edges.join(out_weight, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("share"))
    links = links.checkpoint()
    nodes = (
        edges.select(F.col("src").alias("v"))
        .unionByName(edges.select(F.col("dst").alias("v")))
        .distinct()
        .join(out_weight.select(F.col("src").alias("v"), F.lit(True).alias("has_out")), "v", "left")
        .select("v", F.coalesce("has_out", F.lit(False)).alias("has_out"))
        .checkpoint()
    )
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "username string, score double")
    ranks = nodes.withColumn("score", F.lit(1.0 / n)).checkpoint()
    dangling = ranks.where(~F.col("has_out")).agg(F.sum("score")).first()[0] or 0.0
    cached = []
    for step in count(1):
        # One pass over ranks per round (so the plan grows linearly): each node
        # keeps its own row and sends score × share along each outgoing link.
        joined = ranks.join(links, ranks["v"] == links["src"], "left")
        records = joined.select(
            F.inline(
                F.array(
                    F.struct(
                        F.col("v").alias("node"),
                        F.lit(0.0).alias("inflow"),
                        F.col("score").alias("old"),
                        F.col("has_out").alias("has_out"),
                    ),
                    F.struct(
                        F.col("dst").alias("node"),
                        (F.col("score") * F.col("share")).alias("inflow"),
                        F.lit(None).cast("double").alias("old"),
                        F.lit(None).cast("boolean").alias("has_out"),
                    ),
                )
            )
        ).where(F.col("node").isNotNull())
        base = (1.0 - damping) / n + damping * dangling / n
        updated = (
            records.groupBy("node")
            .agg(F.sum("inflow").alias("inflow"), F.max("old").alias("_old"), F.max("has_out").alias("has_out"))
            .select(
                F.col("node").alias("v"),
                "has_out",
                (F.lit(base) + F.lit(damping) * F.col("inflow")).alias("score"),
                "_old",
            )
        )
        # Cut the lineage every few rounds; cache in between.
        updated = updated.checkpoint() if step % checkpoint_every == 0 else updated.cache()
        moved, dangling = updated.agg(
            F.max(F.abs(F.col("score") - F.col("_old")) / F.col("score")),
            F.sum(F.when(~F.col("has_out"), F.col("score"))),
        ).first()
        dangling = dangling or 0.0
        for old in cached:
            old.unpersist()
        cached = [updated]
        ranks = updated.drop("_old")
        if moved is None or moved < tolerance:
            break
    return ranks.select(F.col("v").alias("username"), "score")
