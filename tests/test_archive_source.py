"""The archive data source over a folder of made-up archives: batch reads, and a stream that is restarted."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest

from rookery.sources.archive_source import log_requests, register_archives
from rookery.sources.archives import deciding_responses

REQUESTS = "request_seq bigint, username string, year string, month string, requested_at timestamp_ntz"


def asked(spark, *rows):
    return spark.createDataFrame([(seq, name, "2024", "1", dt.datetime(2024, 12, 31)) for seq, name in rows], REQUESTS)


@pytest.fixture
def served(spark, tmp_path):
    """Registers the source; archives are files named after the player, and every call leaves a line in ``calls``."""
    (tmp_path / "archives").mkdir()
    for name in ("ada", "bo", "cy"):
        (tmp_path / "archives" / name).write_text(f'{{"games":[{{"url":"u/{name}"}}]}}')
    folder = str(tmp_path)

    def transport(url):
        name = url.split("/")[4]
        with open(f"{folder}/calls", "a") as calls:
            calls.write(f"{name}\n")
        if name == "busy":
            return 503, None
        archive = Path(folder, "archives", name)
        return (200, archive.read_text()) if archive.exists() else (404, None)

    register_archives(spark, transport, requests_per_task=2, max_attempts=2, retry_wait=0)
    return tmp_path


def test_batch_read(spark, served):
    log = f"{served}/requests"
    requests = asked(spark, (0, "ada"), (1, "busy"), (2, "nobody"), (3, ""), (7, "bo"))
    log_requests(requests.where("request_seq < 0"), log)
    assert spark.read.format("archives").load(log).count() == 0
    log_requests(requests, log)
    replies = spark.read.format("archives").load(log).collect()
    assert sorted((r.response_id, r.request_seq, r.attempt, r.status) for r in replies) == [
        (1, 0, 1, 200), (101, 1, 1, 503), (102, 1, 2, 503), (201, 2, 1, 404), (701, 7, 1, 200),
    ]
    decided = deciding_responses(spark.read.format("archives").load(log), requests).collect()
    assert {r.request_seq: r.status for r in decided} == {0: "ok", 1: "error", 2: "no_games", 3: "not_fetched", 7: "ok"}


def test_stream_goes_on_after_a_restart(spark, served):
    log, out = f"{served}/requests", f"{served}/replies"

    def drain():
        replies = spark.readStream.format("archives").load(log)
        writer = replies.writeStream.option("checkpointLocation", f"{served}/state").trigger(availableNow=True)
        query = writer.format("parquet").start(out)
        assert query.awaitTermination(60)
        return sorted((r.request_seq, r.status) for r in spark.read.parquet(out).collect())

    log_requests(asked(spark, (1, "ada"), (2, "nobody"), (3, "bo")), log)
    first = [(1, 200), (2, 404), (3, 200)]
    assert drain() == first
    assert drain() == first  # nothing new
    log_requests(asked(spark, (4, "cy"), (5, "ada")), log)
    assert drain() == [*first, (4, 200), (5, 200)]
    assert sorted((served / "calls").read_text().split()) == ["ada", "ada", "bo", "cy", "nobody"]
