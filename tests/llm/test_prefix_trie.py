"""The prefix tree of conversations against a plain walk over every prefix."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import defaultdict

import pytest

from rookery.llm import prefix_trie

SCHEMA = "conv_id bigint, turn bigint, role string, text string, key int, above string, depth int, words int"


def table(spark, rows, parts=3):
    """Turns made up for the test; the other columns have names the operator uses itself."""
    return spark.createDataFrame([(*row, 1, "x", 2, 3) for row in rows], SCHEMA).repartition(parts)


def expected(rows):
    own = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            own[conv].append((turn is not None, turn or 0, role or "", text or ""))
    own = {conv: [turn[2:] for turn in sorted(turns)] for conv, turns in own.items()}
    rebuilt = {}
    for conv, turns in own.items():
        h = zlib.crc32(str(conv).encode()) % 4
        rebuilt[conv] = tuple(own.get(conv - conv % 20, [])[:h] + turns[h:])
    members = defaultdict(list)
    for conv, turns in sorted(rebuilt.items()):
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = (len(members[node]) - 1) * words + sum(saved[c] for c in children[node])
    return sorted(
        (
            convs[0],
            len(node),
            members[node[:-1]][0] if node else None,
            len(convs),
            len(children[node]),
            leaves[node],
            saved[node],
            hashlib.sha256(",".join(str(c) for c in convs if rebuilt[c] == node).encode()).hexdigest(),
        )
        for node, convs in members.items()
    )


def check(frame, rows):
    assert sorted(tuple(r) for r in prefix_trie.prefix_trie(frame).collect()) == expected(rows)


def test_shared_beginnings(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "IDS_TOGETHER", 4)
    rng = random.Random(3)
    rows = []
    for conv in [*range(0, 90), *range(105, 120), 403]:  # block 100 lacks its first conversation
        for turn in range(rng.choice([1, 2, 3, 5, 7])):
            rows.append((conv, turn, rng.choice(["user", None]), rng.choice(["a b", "a b", " c\n\td ", "", None])))
    check(table(spark, rows), rows)


@pytest.mark.parametrize("parts", ["2", "7", "40"])
def test_long_conversations_over_many_tasks(spark, parts):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    coalesce = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.shuffle.partitions", parts)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        # Copies of one long conversation, some of which leave it later on.
        lengths = {0: 150, 1: 150, 2: 97, 3: 150, 20: 33, 21: 16, 22: 17, 40: 1, 41: 2, 42: 3}
        rows = [
            (conv, turn, "user", f"turn {turn}" + (" other" if conv == 3 and turn > 90 else ""))
            for conv, length in lengths.items()
            for turn in range(length)
        ]
        check(table(spark, rows), rows)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)


def test_odd_rows(spark):
    rows = [
        (None, 0, "user", "belongs nowhere"),
        (5, None, "user", "no number"),
        (5, 0, "user", "b"),
        (5, 0, "user", "a"),
        (5, 0, "user", "a"),
        (5, 1, None, None),
        (6, 3, "", "word " * 40_000),
        (7, 3, "", "word " * 40_000 + "end"),
    ]
    check(table(spark, rows), rows)


def test_no_conversations(spark):
    assert prefix_trie.prefix_trie(table(spark, [], 1)).count() == 0
