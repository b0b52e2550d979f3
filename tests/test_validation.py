"""Validation rules and typed values on made-up game documents."""

from __future__ import annotations

import copy
import datetime as dt
import json
from decimal import Decimal

import pytest
from rookery.operators.validate import check_games, constraint_violations, typed_valid, valid_games, validate_games

# A made-up game; each case below changes only what it names.
BASE = {
    "url": "https://games.example/game/live/1",
    "pgn": "1. e4 e5",
    "time_class": "blitz",
    "time_control": "180+2",
    "rules": "chess",
    "end_time": 1704110400,
    "white": {"username": "Ada", "rating": 1500, "result": "win"},
    "black": {"username": "Bo", "rating": 1450, "result": "resigned"},
}
MISSING = object()


def doc(**changes):
    d = copy.deepcopy(BASE)
    for path, value in changes.items():
        target = d
        keys = path.split("__")
        for k in keys[:-1]:
            target = target[k]
        if value is MISSING:
            target.pop(keys[-1], None)
        else:
            target[keys[-1]] = value
    return d


def raw_frame(spark, documents):
    rows = [
        (f"u{i}", str(i), d if isinstance(d, str) else json.dumps(d), "ada", "2024-01", dt.datetime(2024, 2, 1))
        for i, d in enumerate(documents)
    ]
    return spark.createDataFrame(
        rows,
        "url string, game_id string, payload string, source_username string, source_period string, "
        "extraction_timestamp timestamp_ntz",
    )


def check_one(spark, document):
    return check_games(raw_frame(spark, [document])).first()


def test_base_game(spark):
    r = check_one(spark, BASE)
    assert r["reject_reason"] is None
    assert r["end_time"] == dt.datetime(2024, 1, 1, 12, 0, 0)
    assert r["rating_diff"] == 50
    assert r["outcome"] == "win"
    assert r["duration_exact"] == Decimal("3.00")


REASON_CASES = [
        ({"end_time": MISSING}, "end_time_missing"),
        ({"end_time": None}, "end_time_missing"),
        ({"end_time": 0}, "end_time_missing"),
        ({"end_time": False}, "end_time_missing"),
        ({"end_time": "1704110400"}, "end_time_invalid"),
        ({"end_time": 1e300}, "end_time_invalid"),
        ({"end_time": 1735689601}, "end_time_future"),
        ({"black": "Bo"}, "player_invalid"),
        ({"white__rating": None}, "rating_invalid"),
        ({"white__rating": "n/a"}, "rating_invalid"),
        ({"white__rating": "1500.9"}, "rating_invalid"),
        ({"white__rating": {"x": 1}}, "rating_invalid"),
        ({"black__result": None}, "result_invalid"),
        ({"black__result": 1}, "result_invalid"),
        ({"start_time": "1704110000"}, "start_time_invalid"),
        ({"start_time": True}, "start_time_invalid"),
        ({"time_control": "x+2"}, "time_control_invalid"),
        ({"time_control": "+2"}, "time_control_invalid"),
        ({"white__rating": None, "end_time": 1735689601}, "rating_invalid"),
]

VALUE_CASES = [
        ({"white__result": "resigned", "black__result": "WIN"}, "outcome", "loss"),
        ({"white__result": "agreed", "black__result": "agreed"}, "outcome", "draw"),
        ({"white__result": MISSING, "black__result": MISSING}, "outcome", "draw"),
        ({"black__result": "win"}, "outcome", "win"),
        ({"time_control": "100+1"}, "duration_exact", Decimal("1.67")),
        ({"time_control": "600"}, "duration_exact", Decimal("0.00")),
        ({"time_control": "1/86400"}, "duration_exact", Decimal("0.00")),
        ({"time_control": None}, "duration_exact", Decimal("0.00")),
        ({"time_control": MISSING}, "duration_exact", Decimal("0.00")),
        ({"start_time": 1704110000, "time_control": "x+2"}, "duration_exact", Decimal("6.67")),
        ({"start_time": 1704110460}, "duration_exact", Decimal("-1.00")),
        ({"start_time": 0}, "duration_exact", Decimal("3.00")),
        ({"start_time": -1}, "duration_exact", Decimal("3.00")),
        ({"start_time": None}, "duration_exact", Decimal("3.00")),
        ({"end_time": 1735689600}, "reject_reason", None),
        ({"black": MISSING}, "black_username", "unknown"),
        ({"black": None}, "black_rating", 0),
        ({"black": MISSING}, "rating_diff", 1500),
        ({"white__username": None}, "white_username", "None"),
        ({"white__username": 123}, "white_username", "123"),
        ({"white__rating": "1500"}, "white_rating", 1500),
        ({"white__rating": " +1500 "}, "white_rating", 1500),
        ({"white__rating": 1500.9}, "white_rating", 1500),
        ({"white__rating": True}, "white_rating", 1),
        ({"white__rating": MISSING}, "white_rating", 0),
        ({"time_class": "RAPID"}, "time_class", "rapid"),
        ({"time_class": None}, "time_class", "none"),
        ({"time_class": MISSING}, "time_class", "blitz"),
        ({"rules": MISSING}, "rules", "chess"),
        ({"rules": None}, "rules", "None"),
        ({"pgn": MISSING}, "pgn", ""),
        ({"pgn": None}, "pgn", "None"),
        ({"end_time": 1704110400.5}, "end_time", dt.datetime(2024, 1, 1, 12, 0, 0, 500000)),
]


@pytest.fixture(scope="module")
def checked_cases(spark):
    """check_games over every case document at once, by case position."""
    documents = [doc(**c) for c, _ in REASON_CASES] + [doc(**c) for c, _, _ in VALUE_CASES]
    rows = check_games(raw_frame(spark, documents)).collect()
    return {int(r["raw_url"][1:]): r for r in rows}


@pytest.mark.parametrize("index", range(len(REASON_CASES)))
def test_first_failed_rule(checked_cases, index):
    assert checked_cases[index]["reject_reason"] == REASON_CASES[index][1]


@pytest.mark.parametrize("index", range(len(VALUE_CASES)))
def test_typed_values(checked_cases, index):
    _, column, expected = VALUE_CASES[index]
    r = checked_cases[len(REASON_CASES) + index]
    assert r["reject_reason"] is None or column == "reject_reason"
    assert r[column] == expected


def test_bad_documents_never_fail_the_run(spark):
    # Made-up broken payloads: not JSON, a JSON array, an empty object.
    frame = raw_frame(spark, ["{not json", "[1, 2]", "{}", BASE])
    reasons = [r["reject_reason"] for r in validate_games(frame).orderBy("url").collect()]
    assert reasons == ["end_time_missing", "end_time_missing", "end_time_missing", None]


def test_valid_plus_rejected_is_input(spark, data_dir):
    from rookery.sources.tables import read_table

    raw = read_table(spark, f"{data_dir}/odd", "raw_games")
    checked = validate_games(raw)
    total = raw.count()
    assert checked.count() == total
    assert valid_games(raw).count() + checked.where("reject_reason IS NOT NULL").count() == total
    assert typed_valid(check_games(raw)).count() == valid_games(raw).count()


@pytest.mark.parametrize("digits", [20, 36, 38, 40])
def test_time_controls_of_any_length(spark, digits):
    valid = typed_valid(check_games(raw_frame(spark, [doc(time_control="9" * digits + "+2")])))
    assert valid.first()["duration_minutes"] is None
    assert [r["violation"] for r in constraint_violations(valid).collect()] == ["duration_out_of_range"]


@pytest.mark.parametrize("start", ["1e28", "1e33", "1e300"])
def test_start_times_of_any_size(spark, start):
    text = json.dumps(doc(start_time=0)).replace('"start_time": 0', f'"start_time": {start}')
    valid = typed_valid(check_games(raw_frame(spark, [text])))
    assert [r["violation"] for r in constraint_violations(valid).collect()] == ["duration_out_of_range"]


def test_numbers_keep_their_written_text(spark):
    r = valid_games(raw_frame(spark, [doc(rules=5.0, time_class=7, white__username=12.50)])).first()
    assert (r["rules"], r["time_class"], r["white_username"]) == ("5.0", "7", "12.5")


def test_opponent_is_the_other_side_when_names_agree(spark):
    from rookery.operators.reports import games_won_by_player

    rows = [("g", "ADA", "Ada", 1500, 1600, "blitz", dt.datetime(2024, 1, 1), "loss", "x")]
    games = spark.createDataFrame(
        rows,
        "game_id string, white_username string, black_username string, white_rating int, black_rating int, "
        "time_class string, end_time timestamp_ntz, outcome string, source_username string",
    )
    assert tuple(games_won_by_player(games, "ada").first())[:4] == ("g", "black", "ADA", 1500)
