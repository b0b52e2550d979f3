"""Graph queries against plain Python versions, and the estimates' error bounds."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from rookery.operators.graph import named_pairs, opponent_components, player_pagerank
from rookery.operators.model import outcome_model
from rookery.operators.players import player_sides
from rookery.operators.sketches import (
    approx_distinct_opponents,
    approx_distinct_players_per_period,
    approx_rating_quantiles,
    sample_games,
)
from rookery.operators.suggestions import opponent_suggestions
from rookery.sources.tables import read_table


@pytest.fixture(scope="module")
def games(spark, data_dir):
    frame = read_table(spark, f"{data_dir}/sf0.01", "games").cache()
    yield frame
    frame.unpersist()


def test_components_match_union_find(games):
    pairs = [(r[0], r[1]) for r in named_pairs(games).select("white_username", "black_username").collect()]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in list(parent):
        groups.setdefault(find(v), []).append(v)
    want = {v: (min(m), len(m)) for m in groups.values() for v in m}
    got = {r["username"]: (r["component"], r["component_size"]) for r in opponent_components(games).collect()}
    assert got == want


def test_pagerank_matches_power_iteration(games):
    decided = named_pairs(games).where(F.col("outcome").isin("win", "loss")).collect()
    edges = {}
    for r in decided:
        src, dst = (r["black_username"], r["white_username"]) if r["outcome"] == "win" else (
            r["white_username"], r["black_username"])
        edges[(src, dst)] = edges.get((src, dst), 0) + 1
    nodes = sorted({v for e in edges for v in e})
    index = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    out = np.zeros(n)
    for (s, _), w in edges.items():
        out[index[s]] += w
    score = np.full(n, 1.0 / n)
    for _ in range(1000):
        nxt = np.zeros(n)
        for (s, d), w in edges.items():
            nxt[index[d]] += score[index[s]] * w / out[index[s]]
        dangling = score[out == 0].sum()
        nxt = 0.15 / n + 0.85 * (nxt + dangling / n)
        if np.abs(nxt - score).max() < 1e-15:
            break
        score = nxt
    got = {r["username"]: r["score"] for r in player_pagerank(games).collect()}
    assert set(got) == set(nodes)
    for v in nodes:
        assert math.isclose(got[v], score[index[v]], rel_tol=1e-3)
    assert math.isclose(sum(got.values()), 1.0, rel_tol=1e-6)


def test_distinct_estimates_within_five_percent(games):
    sides = player_sides(games, ["end_time"])
    exact = {r[0]: r[1] for r in sides.groupBy("username").agg(F.count_distinct("opponent")).collect()}
    for r in approx_distinct_opponents(games).collect():
        assert abs(r["distinct_opponents"] - exact[r["username"]]) <= 0.05 * exact[r["username"]]
    per_month = sides.withColumn("month", F.date_format("end_time", "yyyy-MM"))
    exact = {r[0]: r[1] for r in per_month.groupBy("month").agg(F.count_distinct("username")).collect()}
    for r in approx_distinct_players_per_period(games).collect():
        assert abs(r["players"] - exact[r["month"]]) <= 0.05 * exact[r["month"]]


def test_opponent_sketches_take_the_space_of_what_they_hold(spark):
    # Invented games of 3,000 players with one opponent each; "" is a name, a missing one is not.
    games = spark.range(3000).selectExpr(
        "cast(id as string) AS game_id", "concat('p', id) AS white_username", "1 AS white_rating",
        "CASE id % 3 WHEN 0 THEN '' WHEN 1 THEN 'x' END AS black_username", "1 AS black_rating", "'win' AS outcome",
    )
    found = approx_distinct_opponents(games)
    rows = {r["username"]: r["distinct_opponents"] for r in found.collect()}
    assert (rows["p0"], rows["p1"], rows["p2"]) == (1, 1, 0)
    # Aggregates over buffers of fixed size would hold all players' sketches at full size.
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "ObjectHashAggregate" in plan and "approx_count_distinct" not in plan


def test_neighbours_are_looked_up_by_block(games):
    plan = opponent_suggestions(games)._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join" in line]
    # One row per neighbour would have to be moved to a join on its position.
    assert any("block" in line for line in joins) and not any("position" in line for line in joins)


def test_quantiles_within_rank_error(games):
    rows = player_sides(games, ["time_class"]).where("rating > 0").select("time_class", "rating").collect()
    by_class = {}
    for tc, rating in rows:
        by_class.setdefault(tc, []).append(rating)
    for r in approx_rating_quantiles(games).collect():
        values = sorted(by_class[r["time_class"]])
        n = len(values)
        assert r["ratings"] == n and r["p10"] <= r["p50"] <= r["p90"]
        for q, got in ((0.1, r["p10"]), (0.5, r["p50"]), (0.9, r["p90"])):
            lo = sum(v < got for v in values)
            hi = sum(v <= got for v in values)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_sample_is_reproducible_and_proportional(games):
    a = sorted(r["game_id"] for r in sample_games(games, 0.2, 7).collect())
    b = sorted(r["game_id"] for r in sample_games(games.repartition(5), 0.2, 7).collect())
    assert a == b
    counts = {r[0]: r[1] for r in games.groupBy("time_class").count().collect()}
    kept = {r[0]: r[1] for r in sample_games(games, 0.2, 7).groupBy("time_class").count().collect()}
    for tc, n in counts.items():
        assert abs(kept.get(tc, 0) - 0.2 * n) <= 3 * math.sqrt(n * 0.2 * 0.8) + 1


def test_outcome_model_beats_frequencies(games):
    scored = {r["game_id"]: r for r in outcome_model(games).collect()}
    rows = games.where("white_rating > 0 AND black_rating > 0").select("game_id", "end_time", "outcome").collect()
    train = [r["outcome"] for r in rows if r["end_time"].isoformat() < "2024-07-01"]
    test = [r for r in rows if r["end_time"].isoformat() >= "2024-07-01"]
    assert set(scored) == {r["game_id"] for r in test}
    freq = {o: train.count(o) / len(train) for o in ("win", "draw", "loss")}
    key = {"win": "p_win", "draw": "p_draw", "loss": "p_loss"}
    model_loss = base_loss = 0.0
    hits = 0
    for r in test:
        p = scored[r["game_id"]]
        assert abs(p["p_win"] + p["p_draw"] + p["p_loss"] - 1) < 1e-6
        model_loss -= math.log(max(p[key[r["outcome"]]], 1e-15))
        base_loss -= math.log(max(freq[r["outcome"]], 1e-15))
        hits += p["predicted"] == r["outcome"]
    majority = max(freq, key=freq.get)
    assert model_loss / len(test) <= base_loss / len(test) - 0.02
    assert hits >= sum(r["outcome"] == majority for r in test)


def test_long_chain_is_one_component(spark):
    # An invented chain of 1,000 players whose second-smallest name stands at the far end.
    names = ["a000", *(f"p{(k * 617) % 1000:04d}" for k in range(998)), "a001"]
    games = spark.createDataFrame(list(zip(names, names[1:])), "white_username string, black_username string")
    found = opponent_components(games).collect()
    assert len(found) == 1000
    assert {(r["component"], r["component_size"]) for r in found} == {("a000", 1000)}
