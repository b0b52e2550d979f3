"""Fetching monthly archives for many requests at once.

Requests are spread over a bounded number of tasks (which also bounds the load
on the archive service); each task calls the transport for its requests and
retries refused or failed attempts.  Every attempt becomes one reply row in the
layout of landed replies.  Fetching has side effects and Spark may recompute a
stage, so the replies are written once (``land_archives``) and read back before
anything uses them.
"""

from __future__ import annotations

import datetime as dt
import http.client
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery.schemas import ARCHIVE_RESPONSES
from rookery.sources.archives import DEFAULT_BASE_URL, archive_request_urls
from rookery.sources.tables import next_version, read_snapshot, write_snapshot

Transport = Callable[[str], tuple[int, str | None]]

# Statuses worth another attempt: rate limiting and server-side failures.
RETRY_STATUSES = {429, 500, 502, 503, 504}


def http_transport(user_agent: str = "rookery-archive-fetch/0.1", timeout: float = 30.0) -> Transport:
    """GET with a User-Agent header and a timeout; returns (status, body text).

    Characters that an address cannot hold are escaped.  A broken connection, or
    a body that is not valid UTF-8, counts as a failed attempt without a body.
    """

    def get(url: str) -> tuple[int, str | None]:
        address = urllib.parse.quote(url, safe=":/?&=%")
        try:
            request = urllib.request.Request(address, headers={"User-Agent": user_agent})
            with urllib.request.urlopen(request, timeout=timeout) as reply:
                return reply.status, reply.read().decode("utf-8")
        except urllib.error.HTTPError as error:
            return error.code, None
        except (OSError, http.client.HTTPException, ValueError):
            return 503, None

    return get


def fetch_attempts(
    request_seq: int, url: str, transport: Transport, max_attempts: int, retry_wait: float
) -> Iterator[tuple[int, int, int, int, dt.datetime, str | None]]:
    """The reply rows of one request: one per attempt, the last of them final."""
    for attempt in range(1, max_attempts + 1):
        if attempt > 1:
            time.sleep(retry_wait * 2 ** (attempt - 2))
        try:
            status, body = transport(url)
        except Exception:  # whatever a transport raises must not end the other requests
            status, body = 503, None
        fetched_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        yield request_seq * 100 + attempt, request_seq, attempt, int(status), fetched_at, body
        if status not in RETRY_STATUSES:
            break


def fetch_archives(
    requests: DataFrame,
    transport: Transport,
    base_url: str = DEFAULT_BASE_URL,
    max_attempts: int = 3,
    tasks: int = 8,
    retry_wait: float = 30.0,
) -> DataFrame:
    """One reply row per attempt for every accepted request.

    response_id is request_seq × 100 + attempt, so a recomputed task gives the
    same ids.  Attempts are ``retry_wait`` seconds apart, then twice as long each
    time.  An error that the transport raises fails that attempt alone.  Refused requests (missing player, year or month) are not fetched.
    """
    todo = (
        archive_request_urls(requests, base_url)
        .where(F.col("request_error").isNull())
        .select("request_seq", "archive_url")
        .repartition(tasks, "request_seq")
    )

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [
                reply
                for seq, url in zip(batch["request_seq"], batch["archive_url"])
                for reply in fetch_attempts(int(seq), url, transport, max_attempts, retry_wait)
            ]
            yield pd.DataFrame(rows, columns=ARCHIVE_RESPONSES.fieldNames())

    return todo.mapInPandas(fetch, ARCHIVE_RESPONSES)


def land_archives(spark: SparkSession, replies: DataFrame, landing_root: str) -> DataFrame:
    """Write fetched replies once as a new landed snapshot and read them back."""
    path = write_snapshot(replies, landing_root, next_version(spark, landing_root))
    return read_snapshot(spark, path, "archive_responses")
