"""Accuracies and tournaments of made-up game documents."""

from __future__ import annotations

from rookery.operators.game_records import accuracy_summary, opening_explorer, tournament_games
from tests.test_validation import doc, raw_frame


def test_accuracy_counts_numbers_only(spark):
    raw = raw_frame(
        spark,
        [
            doc(accuracies={"white": 80.5, "black": 0}),
            doc(accuracies={"white": 90, "black": "95"}),
            doc(accuracies={"white": None}),
            doc(accuracies=70),
            doc(),
            doc(accuracies={"white": 10}, end_time=0),
        ],
    )
    assert {tuple(r) for r in accuracy_summary(raw).collect()} == {("Ada", 2, 85.25), ("Bo", 1, 0.0)}


def test_tournament_results(spark):
    raw = raw_frame(
        spark,
        [
            doc(tournament="t1"),
            doc(tournament="t1", url="https://games.example/game/live/0", white__username="Bo", black__username="Bo"),
            doc(tournament=""),
            doc(tournament=5),
            doc(),
        ],
    )
    found = {(r["tournament"], r["username"]): tuple(r)[2:] for r in tournament_games(raw).collect()}
    live = "https://games.example/game/live/"
    assert found == {("t1", "Ada"): (1, 1, 0, 0, [f"{live}1"]), ("t1", "Bo"): (3, 1, 2, 0, [f"{live}0", f"{live}1"])}


def test_openings_ignore_headers_comments_and_variants(spark):
    games = spark.createDataFrame(
        [
            ("chess", 'h "1. a4"\n\n1. e4 {[%clk 1:00]} 1... e5 2. Nf3 1-0', "win"),
            ("Chess", "h\n\n1. e4 c5 {never closed 2. Nf3", "loss"),
            ("chess960", "h\n\n1. e4 e5", "win"),
            ("chess", "1. e4 e5", "win"),
            ("chess", None, "win"),
            ("chess", "h\n\n*", "draw"),
        ],
        "rules string, pgn string, outcome string",
    )
    assert {tuple(r) for r in opening_explorer(games, 2).collect()} == {
        ("e4", 1, 2, 1, 1, 0),
        ("e4 e5", 2, 1, 1, 0, 0),
        ("e4 c5", 2, 1, 0, 1, 0),
    }
