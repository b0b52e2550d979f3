"""PGN files per player and month hold exactly the stored records, once, in order."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from rookery.schemas import GAMES
from rookery.sources.game_files import file_stem, read_month_files, write_month_files
from rookery.sources.tables import latest_snapshot


def game(game_id, white, black, when, pgn, source=None):
    return (game_id, game_id, pgn, white, black, 1, 1, "blitz", "chess", when, 0, "draw", None, source, "2024-01", when, when)


def test_files_hold_the_records_and_reruns_replace_them(spark, tmp_path):
    # Made-up players and records.
    jan, feb = dt.datetime(2024, 1, 31, 23, 59), dt.datetime(2024, 2, 1)
    rows = [
        game("2", "Ann", "bob", jan, "second\n", "ANN"),
        game("1", "bob", "ann", jan, "first é"),
        game("3", "ann", "Ann", feb, "both sides"),
        game("4", "bob", "carl", feb, "nobody fetched"),
        game("5", "ann", "bob", feb, "None"),
        game("6", "a/../b ", "bob", feb, "odd name", "A/../b "),
    ]
    games = spark.createDataFrame(rows, GAMES)
    want = {
        ("ann", "2024-01"): (2, "first é\n\nsecond\n"),
        ("ann", "2024-02"): (1, "both sides"),
        ("a/../b ", "2024-02"): (1, "odd name"),
    }
    for run in (1, 2):
        index = write_month_files(games, str(tmp_path))
        assert {(r.player, r.month): (r.games, r.content) for r in read_month_files(index).collect()} == want
        assert latest_snapshot(spark, str(tmp_path))[0] == run - 1
        newest = Path(latest_snapshot(spark, str(tmp_path))[1])
        texts = sorted(p.read_bytes().decode() for p in newest.rglob("*.pgn"))
        assert texts == sorted(content for _, content in want.values())


def test_names_of_files_differ_for_different_players():
    names = ["ann", "ann ", "an_n", "an/n", "an.n", "", "é", "x" * 128, "x" * 127]
    assert len({file_stem(name) for name in names}) == len(names)
    assert all(len(file_stem(name)) < 120 and "/" not in file_stem(name) for name in names)


def test_no_games_give_no_files(spark, tmp_path):
    assert read_month_files(write_month_files(spark.createDataFrame([], GAMES), str(tmp_path))).count() == 0
