"""Exact and near duplicates against plain Python versions of the same rules."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from rookery.llm import exact_dedup, simhash


def expected_copies(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), doc_id))
    return {
        (doc_id, min(group)[1], len(group), doc_id == min(group)[1], hashlib.sha256(content.encode()).hexdigest())
        for content, group in groups.items()
        for _, doc_id in group
    }


def test_exact_duplicates(odd_docs):
    rows = [(r.doc_id, r.text) for r in odd_docs.collect()]
    found = exact_dedup.exact_duplicates(odd_docs)
    assert {tuple(r) for r in found.collect()} == expected_copies(rows)
    kept = exact_dedup.drop_exact_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert {r.doc_id for r in kept.collect()} == {r[0] for r in expected_copies(rows) if r[3]}


def test_texts_that_share_a_hash_stay_apart(odd_docs):
    rows = [(r.doc_id, r.text) for r in odd_docs.collect()]
    found = exact_dedup.exact_duplicates(odd_docs, content_hash=lambda content: F.lit("same"))
    assert {tuple(r) for r in found.collect()} == expected_copies(rows)


def test_rows_without_id_and_repeated_rows(spark):
    docs = spark.createDataFrame([(None, "a b"), (None, "c"), (3, "ab"), (3, "ab"), (4, None)], "doc_id bigint, text string")
    assert exact_dedup.exact_duplicates(docs).count() == 5
    assert exact_dedup.drop_exact_duplicates(docs).count() == 3
    assert simhash.near_duplicate_groups(docs).count() == 5
    assert simhash.drop_near_duplicates(docs).count() == 5


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(codes):
    """Smallest id reachable over links of at most three bits."""
    found = {}
    for start in sorted(codes):
        if start in found:
            continue
        waiting = [start]
        while waiting:
            one = waiting.pop()
            if one not in found:
                found[one] = start
                waiting += [other for other in codes if (codes[one] ^ codes[other]).bit_count() <= 3]
    return found


def test_near_duplicates(odd_docs):
    texts = {r.doc_id: r.text for r in odd_docs.where("length(text) < 50000 or text is null").collect()}
    codes = {doc_id: plain_fingerprint(text) for doc_id, text in texts.items()}
    groups = plain_components(codes)
    found = simhash.near_duplicate_groups(odd_docs).collect()
    assert len(found) == odd_docs.count()
    for row in found:
        if row.doc_id in texts:
            assert row.fingerprint == f"{codes[row.doc_id]:016x}"
            assert row.component_id == groups[row.doc_id]


def test_masks_miss_no_pair():
    masks = simhash.covering_masks(list(range(64)), 3)
    for positions in itertools.combinations(range(64), 3):
        changed = sum(1 << p for p in positions)
        assert any(not mask & changed for mask in masks)


@pytest.mark.parametrize("limit", [20_000, 5])
def test_links_connect_like_all_pairs(spark, limit):
    draw = random.Random(1)
    codes = {draw.getrandbits(64) for _ in range(30)} | {0, 2**64 - 1}
    for _ in range(400):  # clusters of codes a few bits apart
        code = draw.choice(sorted(codes))
        for _ in range(draw.randint(1, 5)):
            code ^= 1 << draw.randrange(64)
        codes.add(code)
    expected = plain_components({int(np.uint64(c).view(np.int64)): c for c in codes})
    table = spark.createDataFrame([(c,) for c in expected], "code bigint")
    parent = {c: c for c in expected}

    def root(code):
        while parent[code] != code:
            code = parent[code]
        return code

    for a, b in simhash.near_links(table, limit=limit).collect():
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    assert {c: root(c) for c in expected} == expected


def test_empty_tables(no_docs):
    assert exact_dedup.exact_duplicates(no_docs).count() == 0
    assert exact_dedup.drop_exact_duplicates(no_docs).count() == 0
    assert simhash.near_duplicate_groups(no_docs).count() == 0
    assert simhash.drop_near_duplicates(no_docs).count() == 0


def test_unique_texts_stay_where_ids_repeat(spark):
    a, b = "the river runs through the old town " * 9, "nobody had seen a bridge like this one " * 9
    rows = [(2, b), (5, a), (5, b), (7, a + "today"), (8, a)]
    docs = spark.createDataFrame([(*row, 1) for row in rows], "doc_id bigint, text string, content int")
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == [(2, b), (5, a)]
