"""Erasing players: found by name and account, in all layers, and only them.

All names, accounts and game records here are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest

from rookery.plans.catalog import erase_players as erase_from_stored
from rookery.plans.erase import erase_players
from rookery.schemas import GAMES, PLAYER_STATS, RAW_GAMES
from rookery.sources.tables import committed_snapshots

NOW = dt.datetime(2024, 5, 1)


def side(name, account):
    return {"username": name, "@id": account, "uuid": f"u-{account}", "rating": 1500, "result": "win"}


def document(url, white, black, pgn, source="Robin"):
    payload = {"url": url, "white": white, "black": black, "pgn": pgn, "rules": "chess"}
    return (url, (url or "").rsplit("/", 1)[-1], json.dumps(payload), source, "2024-04", NOW)


def game(url, white, black, pgn, source="Robin"):
    return (url, url, pgn, white, black, 1500, 1400, "blitz", "chess", NOW, 100, "win", None, source, "2024-04", NOW, NOW)


@pytest.fixture(scope="module")
def layers(spark):
    raw = [
        document("g1", side("Wren", "a/1"), side("Robin", "a/2"), '[White "Wren"]\n[Black "Robin"]'),
        document("g2", side("Finch", "a/3"), side("OldWren", "a/1"), '[White "Finch"]'),
        document("g3", side("Finch", "a/3"), side("Robin", "a/2"), 'He said "wow"{"oldwren"}'),
        document("g4", side("Finch", "a/3"), side("Wrenfield", "a/4"), '[Black "Wrenfield"]', "WREN"),
        document("g5", side(None, "a/1"), "Robin", None),
        document(None, side("wren", "a/1"), None, "x"),
        ("g6", "g6", "not json", "Robin", "2024-04", NOW),
    ]
    games = [
        game("g1", "Wren", "Robin", '[White "Wren"]'),
        game("g2", "Finch", "OldWren", '[White "Finch"]'),
        game("g3", "Finch", "Robin", 'He said "wow"{"oldwren"}'),
        game("g4", "Finch", "Wrenfield", '[Black "Wrenfield"]', "WREN"),
        game("g5", "None", "unknown", "None", None),
    ]
    stats = [(name, 1, None, None, None, None, None, NOW) for name in ("WREN", "OldWren", "Wrenfield", "Robin")]
    return (
        spark.createDataFrame(raw, RAW_GAMES),
        spark.createDataFrame(games, GAMES),
        spark.createDataFrame(stats, PLAYER_STATS),
    )


def test_erases_the_player_and_nobody_else(layers, tmp_path):
    done = erase_players(*layers, ["Wren"], str(tmp_path))
    games = {r.url: (r.white_username, r.black_username, r.pgn, r.source_username) for r in done["games"].collect()}
    assert games == {
        "g1": ("unknown", "Robin", "", "Robin"),
        "g2": ("Finch", "unknown", "", "Robin"),
        "g3": ("Finch", "Robin", "", "Robin"),
        "g4": ("Finch", "Wrenfield", '[Black "Wrenfield"]', "unknown"),
        "g5": ("unknown", "unknown", "", None),
    }
    assert {r.username for r in done["player_stats"].collect()} == {"Wrenfield", "Robin"}

    stored = {r.url: r for r in done["raw_games"].collect()}
    assert len(stored) == 7 and stored["g6"].payload == "not json" and stored["g4"].source_username == "unknown"
    rest = {"rating": 1500, "result": "win"}
    g1 = json.loads(stored["g1"].payload)
    assert g1 == {"url": "g1", "white": rest, "black": side("Robin", "a/2"), "rules": "chess"}
    assert json.loads(stored["g5"].payload) == {"url": "g5", "white": rest, "black": "Robin", "rules": "chess"}
    assert json.loads(stored[None].payload) == {"url": None, "white": rest, "black": None, "rules": "chess"}
    assert "pgn" not in json.loads(stored["g3"].payload) and "pgn" in json.loads(stored["g4"].payload)


def test_a_second_run_changes_nothing(layers, tmp_path):
    first = erase_players(*layers, ["wren"], str(tmp_path))
    again = erase_players(first["raw_games"], first["games"], first["player_stats"], ["wren"], str(tmp_path))
    for name, layer in first.items():
        assert sorted(map(repr, layer.collect())) == sorted(map(repr, again[name].collect()))
        assert len(committed_snapshots(layer.sparkSession, f"{tmp_path}/{name}")) == 2


def test_unknown_players_leave_the_layers_alone(layers, tmp_path):
    done = erase_players(*layers, ["nobody"], str(tmp_path))
    for before, name in zip(layers, ("raw_games", "games", "player_stats")):
        assert sorted(map(repr, before.collect())) == sorted(map(repr, done[name].collect()))


def test_no_trace_in_the_stored_games(spark, data_dir):
    rows = erase_from_stored(spark, f"{data_dir}/sf0.01").collect()
    assert rows and not any('"kestrel_maven"' in row.pgn.lower() for row in rows)
