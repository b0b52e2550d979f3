"""Fetching archives with a made-up transport: retries, final statuses, landing."""

from __future__ import annotations

import datetime as dt
import tempfile

from rookery.sources.archives import deciding_responses
from rookery.sources.fetch import fetch_archives, http_transport, land_archives

T = dt.datetime(2024, 12, 31)
REQUESTS = "request_seq bigint, username string, year string, month string, requested_at timestamp_ntz"


class ScriptedTransport:
    """Replies from a made-up script per url; the last reply repeats."""

    def __init__(self, script):
        self.script = script
        self.calls = {}

    def __call__(self, url):
        n = self.calls.get(url, 0)
        self.calls[url] = n + 1
        replies = self.script.get(url, [(404, '{"code":0}')])
        return replies[min(n, len(replies) - 1)]


def test_fetch_retries_and_lands(spark):
    base = "https://games.example/player"
    transport = ScriptedTransport(
        {
            f"{base}/ada/games/2024/01": [(503, "<html>busy</html>"), (200, '{"games":[{"url":"u/1"}]}')],
            f"{base}/bo/games/2024/01": [(500, None)],
            f"{base}/cy/games/2024/01": [(200, '{"games":[]}')],
        }
    )
    requests = spark.createDataFrame(
        [(1, "ada", "2024", "1", T), (2, "bo", "2024", "01", T), (3, "cy", "2024", "01", T),
         (4, "di", "2024", "01", T), (5, "", "2024", "01", T)],
        REQUESTS,
    )
    replies = fetch_archives(requests, transport, max_attempts=3, tasks=2, retry_wait=0)
    landed = land_archives(spark, replies, tempfile.mkdtemp(prefix="rookery-landing-"))
    attempts = {}
    for r in landed.collect():
        attempts.setdefault(r["request_seq"], []).append((r["attempt"], r["status"]))
    assert sorted(attempts[1]) == [(1, 503), (2, 200)]
    assert sorted(attempts[2]) == [(1, 500), (2, 500), (3, 500)]
    assert attempts[3] == [(1, 200)] and attempts[4] == [(1, 404)]
    assert 5 not in attempts
    status = {r["request_seq"]: r["status"] for r in deciding_responses(landed, requests).collect()}
    assert status == {1: "ok", 2: "error", 3: "no_games", 4: "no_games", 5: "not_fetched"}


def test_one_failing_request_leaves_the_others_alone(spark):
    def transport(url):  # a made-up service whose connection breaks for one player
        if "Bad Name" in url:
            raise ConnectionResetError("lost")
        return 200, '{"games":[]}'

    rows = [(1, "Bad Name", "2024", "01", T), (2, "Good", "2024", "01", T)]
    replies = fetch_archives(spark.createDataFrame(rows, REQUESTS), transport, max_attempts=2, retry_wait=0).collect()
    assert sorted((r["request_seq"], r["attempt"], r["status"]) for r in replies) == [(1, 1, 503), (1, 2, 503), (2, 1, 200)]


def test_names_are_escaped_and_errors_become_replies():
    # Nothing listens on port 9 of this machine, so every attempt fails as a connection would.
    assert http_transport(timeout=1)("http://127.0.0.1:9/player/a bé/2024") == (503, None)
