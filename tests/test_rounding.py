"""Exact half-away-from-zero rounding against Python's decimal module."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rookery.functions.numeric import div_half_up, percent_text, round_percent

CASES = st.lists(
    st.tuples(
        st.integers(min_value=-(10**15), max_value=10**15),
        st.integers(min_value=1, max_value=10**9),
        st.sampled_from([0, 1, 2, 4]),
    ),
    min_size=1,
    max_size=60,
)


def expected(num: int, den: int, scale: int) -> Decimal:
    return (Decimal(num) / Decimal(den)).quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP)


@settings(max_examples=5, deadline=None)
@given(CASES)
def test_div_half_up_matches_decimal(spark, cases):
    frame = spark.createDataFrame(cases, "num long, den long, scale int")
    for scale in (0, 1, 2, 4):
        rows = frame.where(F.col("scale") == scale).select(
            "num", "den", div_half_up(F.col("num"), F.col("den"), scale).alias("q")
        ).collect()
        for r in rows:
            exact = (Decimal(r["num"]) / Decimal(r["den"]))
            want = exact.quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP)
            assert r["q"] == want, (r["num"], r["den"], scale)


def test_ties_and_known_cases(spark):
    rows = spark.createDataFrame(
        [(23, 80), (5835, 1000), (-5, 2), (1, 3), (2, 3), (0, 7), (1, 1)], "num long, den long"
    ).select(
        div_half_up(F.col("num"), F.col("den"), 2).alias("two"),
        div_half_up(F.col("num") * 100, F.col("den"), 1).alias("pct"),
        percent_text(F.col("num"), F.col("den")).alias("text"),
    ).collect()
    assert [r["two"] for r in rows] == [expected(n, d, 2) for n, d in
                                         [(23, 80), (5835, 1000), (-5, 2), (1, 3), (2, 3), (0, 7), (1, 1)]]
    assert rows[0]["text"] == "28.8%"
    assert rows[6]["text"] == "100.0%" and rows[5]["text"] == "0.0%"
    stored = spark.createDataFrame([(Decimal("0.5000"),), (Decimal("0.6667"),)], "r decimal(5,4)")
    assert [r[0] for r in stored.select(round_percent(F.col("r"))).collect()] == ["50.0%", "66.7%"]
