"""The change report of the raw layer, against documents compared in plain Python."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from rookery.functions.json_fields import same_json
from rookery.plans import catalog
from rookery.sources.tables import read_table

MISSING = object()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_documents_compared_one_by_one(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    old = {r.url: r for r in read_table(spark, root, "raw_games").collect() if r.url is not None}
    want = {}
    for row in catalog.extract_to_raw(spark, root).collect():
        if row.url is None:
            continue
        new, before = json.loads(row.payload), old.get(row.url)
        stored = json.loads(before.payload) if before else {}
        fields = sorted(k for k, v in new.items() if stored.get(k, MISSING) != v)
        if before is None:
            want[row.url] = ("new", fields, None, row.source_username)
        elif fields or (before.source_username, before.source_period) != (row.source_username, row.source_period):
            want[row.url] = ("changed", fields, before.source_username, row.source_username)
    got = {r.url: tuple(r)[1:] for r in catalog.raw_layer_changes(spark, root).collect()}
    assert got == want and {kind for kind, *_ in want.values()} == {"new", "changed"}


@pytest.mark.parametrize(
    ("a", "b", "same"),
    [
        ('{"x": 1, "y": [2.50, 1e3]}', '{"y":[2.5,1000],"x":1.0}', True),
        ("10000000", "1e7", True),
        ("0", "-0.0", True),
        ("0.1", "0.10000000000000001", False),
        ("9007199254740993", "9007199254740992", False),
        ('"1.0"', '"1"', False),
        ('{"a": "1.0, \\"2.0\\" \\\\"}', '{"a": "1, \\"2\\" \\\\"}', False),
        ('{"a": "q\\"1.0\\"", "b": 3.0}', '{"b": 3, "a": "q\\"1.0\\""}', True),
        ("null", "false", False),
        ("[]", "{}", False),
        ("[1, 2]", "[2, 1]", False),
    ],
)
def test_json_values_are_compared_by_value(spark, a, b, same):
    row = spark.createDataFrame([(a, b)], "a string, b string")
    assert row.select(same_json(F.parse_json("a"), F.parse_json("b"))).first()[0] is same
