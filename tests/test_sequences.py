"""Bucketed per-key sequences equal a plain window over the whole key."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from rookery.operators.activity import play_sessions, win_streaks
from rookery.operators.sequences import numbered, previous_values, totals_before


def frame(spark):
    rng = random.Random(7)
    start = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(600):
        key = rng.choice(["hot", "hot", "hot", "a", "b", None])
        ts = start + dt.timedelta(minutes=rng.randint(0, 60 * 24 * 9))
        rows.append((key, ts, i, rng.randint(0, 2000), rng.random() < 0.4))
    return spark.createDataFrame(rows, "k string, ts timestamp_ntz, id int, v int, flag boolean")


def test_previous_values(spark):
    df = frame(spark)
    got = previous_values(df, ["k"], ["ts", "id"], ["v"], F.to_date("ts"))
    w = Window.partitionBy("k").orderBy("ts", "id")
    want = df.withColumn("previous_v", F.lag("v").over(w))
    assert sorted(got.collect(), key=repr) == sorted(want.collect(), key=repr)


def test_streaks_and_sessions_cross_days(spark):
    rng = random.Random(3)
    start = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(900):
        ts = start + dt.timedelta(minutes=rng.randint(0, 60 * 24 * 12))
        rows.append((rng.choice(["hot", "hot", "a"]), None, rng.choice(["win"] * 6 + ["loss", "draw"]), ts, f"{i:04}"))
    games = spark.createDataFrame(
        [(*row, None, None) for row in rows],
        "white_username string, black_username string, outcome string, end_time timestamp_ntz, game_id string, "
        "white_rating int, black_rating int",
    )
    streaks, sessions = {}, []
    for name in ("hot", "a"):
        longest = run = 0
        last = None
        played = sorted((ts, game_id, outcome) for who, _, outcome, ts, game_id in rows if who == name)
        for ts, _, outcome in played:
            run = run + 1 if outcome == "win" else 0
            longest = max(longest, run)
            if last is None or ts - last > dt.timedelta(minutes=30):
                sessions.append([name, ts, ts, 0])
            last = sessions[-1][2] = ts
            sessions[-1][3] += 1
        streaks[name] = (len(played), longest, run)
    assert {row[0]: tuple(row)[1:] for row in win_streaks(games).collect()} == streaks
    assert sorted(list(row)[:4] for row in play_sessions(games).collect()) == sorted(sessions)


def test_totals_before_points(spark):
    rng = random.Random(11)
    keys = ["hot", "hot", "hot", "a"]
    history = [(rng.choice(keys), rng.randint(-300, 300), rng.randint(0, 9)) for _ in range(500)]
    points = [(rng.choice([*keys, "new"]), rng.randint(-320, 320), i) for i in range(300)]
    got = totals_before(
        spark.createDataFrame(points, "k string, at bigint, id int"),
        spark.createDataFrame(history, "k string, at bigint, v int"),
        ["k"],
        ["v"],
        50,
    )
    want = {}
    for key, at, i in points:
        before = [(t, v) for k, t, v in history if k == key and t < at]
        want[i] = (sum(v for _, v in before), max((t for t, _ in before), default=None))
    assert {row.id: (row.v, row.last_at) for row in got.collect()} == want


def test_rows_are_numbered_across_tasks(spark):
    rng = random.Random(5)
    rows = [(rng.choice("aaab"), rng.choice([1, 1, 1, 2, 3]), i) for i in range(2000)]
    df = spark.createDataFrame(rows, "g string, v int, id int")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # so that a group spans tasks
    try:
        got = numbered(df, "g", [F.col("v").desc(), F.col("id").asc()]).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    for group in "ab":
        ordered = sorted((r for r in rows if r[0] == group), key=lambda r: (-r[1], r[2]))
        assert {r.id: r.position for r in got if r.g == group} == {r[2]: i for i, r in enumerate(ordered, 1)}
