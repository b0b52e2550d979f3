"""Requests, deciding replies and exploded archives on made-up rows."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from rookery.sources.archives import (
    LARGE_BODY,
    archive_request_urls,
    decide,
    deciding_responses,
    explode_archives,
    fetch_failure_report,
    landing_duplicates,
    missing_url_games,
)
from rookery.sources.tables import read_table
from tests.conftest import rows_of

T = dt.datetime(2024, 12, 31)
REQUESTS = "request_seq bigint, username string, year string, month string, requested_at timestamp_ntz"
RESPONSES = "response_id bigint, request_seq bigint, attempt int, status int, fetched_at timestamp_ntz, body string"


def test_request_urls(spark):
    # Made-up requests, with blank and missing parameters.
    rows = [
        (1, "Ada", "2024", "1", T),
        (2, "Ada", "2024", "123", T),
        (3, "", "2024", "01", T),
        (4, None, "2024", "01", T),
        (5, " ", "2024", "11", T),
        (6, "Bo", None, "11", T),
    ]
    out = {r["request_seq"]: r for r in archive_request_urls(spark.createDataFrame(rows, REQUESTS)).collect()}
    assert out[1]["source_period"] == "2024-01"
    assert out[1]["archive_url"] == "https://games.example/player/Ada/games/2024/01"
    assert out[2]["source_period"] == "2024-123"
    assert out[3]["request_error"] == "missing_parameter" and out[3]["archive_url"] is None
    assert out[4]["request_error"] == "missing_parameter"
    assert out[5]["request_error"] is None
    assert out[6]["request_error"] == "missing_parameter"


def responses_frame(spark):
    # Made-up replies for the test, including an HTML error page and a
    # deliberately truncated body.
    game = {"url": "https://games.example/game/live/1", "end_time": 1}
    rows = [
        (10, 1, 1, 503, T, "<html>busy</html>"),
        (11, 1, 2, 200, T, json.dumps({"games": [game, game, {"pgn": "no url"}, 5]})),
        (11, 1, 2, 200, T, json.dumps({"games": [game, game, {"pgn": "no url"}, 5]})),
        (20, 2, 1, 404, T, '{"code":0}'),
        (30, 3, 1, 200, T, '{"games":[]}'),
        (40, 4, 1, 200, T, "{}"),
        (50, 5, 1, 200, T, '{"games":[{"url":'),
        (60, 6, 1, 200, T, None),
        (70, 7, 1, 500, T, None),
        (80, 8, 1, 200, T, "[1, 2]"),
    ]
    return spark.createDataFrame(rows, RESPONSES)


def requests_frame(spark):
    return spark.createDataFrame([(i, "Ada", "2024", "01", T) for i in range(1, 10)], REQUESTS)


def test_deciding_status(spark):
    out = {r["request_seq"]: r for r in deciding_responses(responses_frame(spark), requests_frame(spark)).collect()}
    assert (out[1]["status"], out[1]["game_count"], out[1]["attempt"]) == ("ok", 4, 2)
    assert out[2]["status"] == "no_games"
    assert out[3]["status"] == "no_games"
    assert out[4]["status"] == "no_games"
    assert out[5]["status"] == "error"
    assert out[6]["status"] == "error"
    assert out[7]["status"] == "error"
    assert out[8]["status"] == "error"
    assert (out[9]["status"], out[9]["response_id"], out[9]["game_count"]) == ("not_fetched", None, 0)


def test_explode_keeps_repeats_and_positions(spark):
    rows = explode_archives(responses_frame(spark), requests_frame(spark)).orderBy("position").collect()
    assert [r["position"] for r in rows] == [0, 1, 2, 3]
    assert [r["game_id"] for r in rows] == ["1", "1", None, None]
    assert json.loads(rows[3]["element"]) == 5
    missing = missing_url_games(responses_frame(spark), requests_frame(spark)).orderBy("position").collect()
    assert [(r["position"], r["reason"]) for r in missing] == [(2, "url_missing"), (3, "url_missing")]


def test_failures_and_duplicates(spark):
    report = {r["request_seq"]: r for r in fetch_failure_report(responses_frame(spark), requests_frame(spark)).collect()}
    assert set(report) == {5, 6, 7, 8, 9}
    assert report[9]["attempts"] == 0 and report[9]["last_http_status"] is None
    dups = landing_duplicates(responses_frame(spark)).collect()
    assert [(r["response_id"], r["copies"], r["identical"]) for r in dups] == [(11, 2, True)]


def test_large_replies_are_cut_into_games_with_the_same_result(spark, data_dir):
    # Made-up bodies: odd values, a body that breaks off, and text that is no object.
    bodies = ['{"games": [{"url": "a/1", "n": 1.50}, null, 7], "more": {"games": [1]}}', '{"games": [{"url": "a/2"}, ',
              '{"games": {"a": 1}}', '{"games": null}', "{}", "[1]", "null", "", None]
    made_up = spark.createDataFrame(
        [(i, i, 1, 200, None, body) for i, body in enumerate(bodies)], read_table(spark, f"{data_dir}/odd", "archive_responses").schema
    )
    for responses in (made_up, read_table(spark, f"{data_dir}/odd", "archive_responses")):
        usual, cut = (
            decide(responses, size).withColumn("games", F.to_json("games")).collect() for size in (LARGE_BODY, 0)
        )
        assert rows_of(usual) == rows_of(cut)


@pytest.mark.parametrize("large_body", [LARGE_BODY, 0])
def test_only_whole_json_objects_are_archives(spark, large_body):
    # Deliberately broken bodies, made up for the test.
    bodies = {
        '{"games":[1]}': "ok",
        ' {"games":[1]} \n': "ok",
        '{"games":[1]} trailing': "error",
        '{"games":[1]},{"b":2}': "error",
        '{"games":[1]}]': "error",
        '{"games":[1]}{}': "error",
        '{"games":[1': "error",
        "{'games':[1]}": "error",
        '{"games":[NaN]}': "error",
        '[{"games":[1]}]': "error",
        '"games"': "error",
        "": "error",
        '{"games":5}': "no_games",
        '{"games":null}': "no_games",
    }
    rows = [(k, k, 1, 200, T, body) for k, body in enumerate(bodies)]
    found = {r.request_seq: r.status for r in decide(spark.createDataFrame(rows, RESPONSES), large_body).collect()}
    assert [found[k] for k in range(len(bodies))] == list(bodies.values())


def test_elements_of_any_kind_are_kept(spark):
    elements = [{"url": "u/1"}, "text", "5", 5, None, True, [1, ["x"]], {}]
    rows = [(1, 1, 1, 200, T, json.dumps({"games": elements}))]
    for large_body in (LARGE_BODY, 0):
        games = decide(spark.createDataFrame(rows, RESPONSES), large_body).select(F.to_json("games")).first()[0]
        assert json.loads(games) == elements
