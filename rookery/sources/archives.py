"""Requests for monthly archives and the landed replies of the archive service.

A request names a player and a month.  Replies land as rows (one per attempt,
sometimes landed twice); the reply with the highest attempt, then the highest
response id, decides the request.  Bodies are parsed once, as VARIANT.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_BASE_URL = "https://games.example"


def _blank(c: Column) -> Column:
    return c.isNull() | (c == "")


def archive_request_urls(
    requests: DataFrame, base_url: str = DEFAULT_BASE_URL, keep: list[str] | tuple[str, ...] = ()
) -> DataFrame:
    """Check each request and build its period ('yyyy-MM') and archive address.

    Months shorter than two characters are left-padded with '0'; longer ones are
    kept.  Requests without a player, year or month get 'missing_parameter'.
    ``keep`` names further columns to carry along.
    """
    month = F.col("month")
    padded = F.when(F.length(month) < 2, F.lpad(month, 2, "0")).otherwise(month)
    bad = _blank(F.col("username")) | _blank(F.col("year")) | _blank(month)
    period = F.concat_ws("-", F.col("year"), padded)
    url = F.concat(
        F.lit(base_url.rstrip("/")), F.lit("/player/"), F.col("username"),
        F.lit("/games/"), F.col("year"), F.lit("/"), padded,
    )
    return requests.select(
        "request_seq",
        "username",
        F.when(~bad, period).alias("source_period"),
        F.when(~bad, url).alias("archive_url"),
        F.when(bad, F.lit("missing_parameter")).alias("request_error"),
        *keep,
    )


def accepted_requests(requests: DataFrame) -> DataFrame:
    """Requests with player, year and month: request_seq, username, source_period."""
    return (
        archive_request_urls(requests)
        .where(F.col("request_error").isNull())
        .select("request_seq", "username", "source_period")
    )


# A VARIANT holds 128 MiB and can take several times the space of its text.
# Bodies above this size are cut into their games before these are parsed.
LARGE_BODY = 16 * 2**20


def decide(responses: DataFrame, large_body: int = LARGE_BODY) -> DataFrame:
    """The deciding reply of every request that has one, classified, with its games.

    Columns: request_seq, response_id, attempt, http_status, fetched_at, status,
    game_count, games (array<variant>, NULL unless status is 'ok').
    """
    best = responses.groupBy("request_seq").agg(
        F.max_by(
            F.struct("response_id", "attempt", "status", "fetched_at", "body"),
            F.struct("attempt", "response_id"),
        ).alias("r")
    )
    body = F.col("r.body")
    # A parser stops after the first value.  In a list that ends with the body's
    # own hash, text behind the object shows: it breaks the list or adds to it.
    check = F.xxhash64(body).cast("string")
    listed = F.concat(F.lit("["), body, F.lit(","), check, F.lit("]"))
    large = F.octet_length(body) > large_body
    doc = F.try_parse_json(F.when(~large, listed))
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    cut = F.from_json(F.when(large, listed), "array<string>", strict)
    games = F.from_json(cut[0], "games array<variant>", strict)["games"]
    end = F.coalesce(F.try_variant_get(doc, "$[1]", "string"), F.when(F.size(cut) == 2, cut[1]))
    parsed = best.select(
        "request_seq",
        F.col("r.response_id").alias("response_id"),
        F.col("r.attempt").alias("attempt"),
        F.col("r.status").alias("http_status"),
        F.col("r.fetched_at").alias("fetched_at"),
        (F.coalesce(end == check, F.lit(False)) & body.rlike(r"^\s*\{")).alias("_is_object"),
        F.coalesce(F.try_variant_get(doc, "$[0].games", "array<variant>"), games).alias("_games"),
    )
    count = F.coalesce(F.array_size("_games"), F.lit(0))
    status = (
        F.when(F.col("http_status") == 404, F.lit("no_games"))
        .when(F.col("http_status") != 200, F.lit("error"))
        .when(~F.col("_is_object"), F.lit("error"))
        .when(count == 0, F.lit("no_games"))
        .otherwise(F.lit("ok"))
    )
    return parsed.select(
        "request_seq",
        "response_id",
        "attempt",
        "http_status",
        "fetched_at",
        status.alias("status"),
        F.when(status == "ok", count).otherwise(F.lit(0)).cast("bigint").alias("game_count"),
        F.when(status == "ok", F.col("_games")).alias("games"),
    )


def deciding_responses(responses: DataFrame, requests: DataFrame, decided: DataFrame | None = None) -> DataFrame:
    """One row per request: its deciding reply and status ('not_fetched' without one).

    ``decided`` may pass the result of :func:`decide` when it was computed already.
    """
    decided = (decide(responses) if decided is None else decided).drop("games")
    return requests.select("request_seq").join(decided, "request_seq", "left").select(
        "request_seq",
        "response_id",
        "attempt",
        "http_status",
        "fetched_at",
        F.coalesce("status", F.lit("not_fetched")).alias("status"),
        F.coalesce("game_count", F.lit(0)).cast("bigint").alias("game_count"),
    )


def _elements(decided: DataFrame) -> DataFrame:
    rows = decided.where(F.col("status") == "ok").select(
        "request_seq", "response_id", F.posexplode("games").alias("position", "_element")
    )
    url_value = F.try_variant_get(F.col("_element"), "$.url", "variant")
    url = F.when(F.schema_of_variant(url_value) == "STRING", F.try_variant_get(url_value, "$", "string"))
    return rows.select(
        "request_seq",
        "response_id",
        F.col("position").cast("int").alias("position"),
        url.alias("url"),
        F.substring_index(url, "/", -1).alias("game_id"),
        "_element",
    )


def explode_archives(responses: DataFrame, requests: DataFrame) -> DataFrame:
    """One row per game element of every deciding 'ok' reply, with its position."""
    decided = decide(responses).join(requests.select("request_seq"), "request_seq", "left_semi")
    return _elements(decided).select(
        "request_seq", "response_id", "position", "url", "game_id",
        F.to_json("_element").alias("element"),
    )


def incoming_documents(responses: DataFrame, requests: DataFrame, decided: DataFrame | None = None) -> DataFrame:
    """Game elements of accepted requests with lineage: request_seq, position, url,
    game_id, source_username, source_period, document (VARIANT)."""
    accepted = accepted_requests(requests)
    return (
        _elements(decide(responses) if decided is None else decided)
        .join(accepted, "request_seq")
        .select(
            "request_seq",
            "position",
            "url",
            "game_id",
            F.col("username").alias("source_username"),
            "source_period",
            F.col("_element").alias("document"),
        )
    )


def missing_url_games(responses: DataFrame, requests: DataFrame, decided: DataFrame | None = None) -> DataFrame:
    """Quarantine of game elements that carry no string url."""
    docs = incoming_documents(responses, requests, decided)
    return docs.where(F.col("url").isNull()).select(
        "request_seq",
        "position",
        "source_username",
        "source_period",
        F.to_json("document").alias("element"),
        F.lit("url_missing").alias("reason"),
    )


def fetch_failure_report(responses: DataFrame, requests: DataFrame) -> DataFrame:
    """Requests that ended without a usable archive, with attempts and last status."""
    checked = archive_request_urls(requests).select("request_seq", "username", "request_error")
    decided = deciding_responses(responses, requests).select("request_seq", "status", "http_status")
    attempts = responses.groupBy("request_seq").agg(F.count_distinct("response_id").alias("attempts"))
    rows = checked.join(decided, "request_seq", "left").join(attempts, "request_seq", "left")
    status = F.when(F.col("request_error").isNotNull(), F.lit("invalid_request")).otherwise(F.col("status"))
    return rows.select(
        "request_seq",
        "username",
        status.alias("status"),
        F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"),
        F.col("http_status").alias("last_http_status"),
    ).where(F.col("status").isin("invalid_request", "error", "not_fetched"))


def fetch_schedule(
    requests: DataFrame, responses: DataFrame, max_attempts: int = 3, wait: str = "5 minutes"
) -> DataFrame:
    """What to do next for every accepted request, and from when on.

    A request without a reply is fetched; one that ended in an error is tried
    again after ``wait`` until ``max_attempts`` are used up.
    """
    decided = decide(responses).select("request_seq", "status", "attempt", "fetched_at")
    accepted = archive_request_urls(requests, keep=["requested_at"]).where(F.col("request_error").isNull())
    status = F.col("status")
    action = (
        F.when(status.isNull(), F.lit("fetch"))
        .when(status != "error", F.lit("done"))
        .when(F.col("attempt") < max_attempts, F.lit("retry"))
        .otherwise(F.lit("give_up"))
    )
    planned = accepted.join(decided, "request_seq", "left").withColumn("action", action)
    fetch, retry = F.col("action") == "fetch", F.col("action") == "retry"
    return planned.select(
        "request_seq",
        "action",
        F.when(fetch, F.lit(1)).when(retry, F.col("attempt") + 1).alias("next_attempt"),
        F.when(fetch, F.col("requested_at"))
        .when(retry, F.col("fetched_at") + F.expr(f"INTERVAL {wait}"))
        .alias("not_before"),
    )


def duplicate_requests(requests: DataFrame) -> DataFrame:
    """Player-months asked for more than once; the later reply overwrites the earlier."""
    return (
        accepted_requests(requests)
        .groupBy("username", "source_period")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.min("request_seq").alias("first_seq"),
            F.max("request_seq").alias("last_seq"),
        )
        .where(F.col("requests") > 1)
    )


def landing_duplicates(responses: DataFrame) -> DataFrame:
    """Replies landed more than once, and whether all copies are identical."""
    # Bodies are compared by their digest, so that they need not be shuffled.
    everything = F.struct(*(F.sha2(c, 256) if c == "body" else F.col(c) for c in responses.columns))
    return (
        responses.groupBy("response_id")
        .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct(everything).alias("_versions"))
        .where(F.col("copies") > 1)
        .select("response_id", "copies", (F.col("_versions") == 1).alias("identical"))
    )


def request_slices(requests: DataFrame) -> DataFrame:
    """Distinct (source_username, source_period) slices named by accepted requests."""
    return (
        accepted_requests(requests)
        .select(F.col("username").alias("source_username"), "source_period")
        .distinct()
    )


def raw_slice_for_requests(raw: DataFrame, requests: DataFrame) -> DataFrame:
    """Raw documents of the player-month slices named by accepted requests."""
    return raw.join(request_slices(requests), ["source_username", "source_period"], "left_semi").select(
        *raw.columns
    )


# Reference SQL (DuckDB, over views named like the tables) -----------------------

ARCHIVE_REQUEST_URLS_SQL = """
WITH r AS (SELECT *, (username IS NULL OR username = '' OR year IS NULL OR year = ''
                      OR month IS NULL OR month = '') AS bad,
                  CASE WHEN length(month) < 2 THEN lpad(month, 2, '0') ELSE month END AS mm
           FROM fetch_requests)
SELECT request_seq, username,
       CASE WHEN NOT bad THEN year || '-' || mm END AS source_period,
       CASE WHEN NOT bad THEN 'https://games.example/player/' || username || '/games/' || year || '/' || mm END
           AS archive_url,
       CASE WHEN bad THEN 'missing_parameter' END AS request_error
FROM r
"""

DUPLICATE_REQUESTS_SQL = f"""
SELECT username, source_period, COUNT(*) AS requests, MIN(request_seq) AS first_seq,
       MAX(request_seq) AS last_seq
FROM ({ARCHIVE_REQUEST_URLS_SQL}) WHERE request_error IS NULL
GROUP BY username, source_period HAVING COUNT(*) > 1
"""

LANDING_DUPLICATES_SQL = """
SELECT response_id, COUNT(*) AS copies,
       COUNT(DISTINCT (request_seq, attempt, status, fetched_at, body)) = 1 AS identical
FROM archive_responses GROUP BY response_id HAVING COUNT(*) > 1
"""

RAW_SLICE_FOR_REQUESTS_SQL = f"""
SELECT * FROM raw_games r
WHERE EXISTS (SELECT 1 FROM ({ARCHIVE_REQUEST_URLS_SQL}) q
              WHERE q.request_error IS NULL AND q.username = r.source_username
                AND q.source_period = r.source_period)
"""

DECIDING_RESPONSES_SQL = """
WITH d AS (
  SELECT request_seq, arg_max((response_id, attempt, status, fetched_at, body), (attempt, response_id)) AS r
  FROM archive_responses GROUP BY request_seq),
c AS (
  SELECT request_seq, r[1] AS response_id, r[2] AS attempt, r[3] AS http_status, r[4] AS fetched_at,
         r[5] AS body,
         COALESCE(CASE WHEN json_valid(r[5]) THEN json_type(r[5]) = 'OBJECT' END, false) AS is_object
  FROM d),
s AS (
  SELECT *,
         CASE WHEN is_object THEN
              CASE WHEN json_type(body, '$.games') = 'ARRAY' THEN json_array_length(body, '$.games') ELSE 0 END
         ELSE 0 END AS n
  FROM c)
SELECT q.request_seq, s.response_id, s.attempt, s.http_status, s.fetched_at,
       CASE WHEN s.request_seq IS NULL THEN 'not_fetched'
            WHEN s.http_status = 404 THEN 'no_games'
            WHEN s.http_status <> 200 OR NOT s.is_object THEN 'error'
            WHEN s.n = 0 THEN 'no_games' ELSE 'ok' END AS status,
       CAST(CASE WHEN s.http_status = 200 AND s.is_object THEN s.n ELSE 0 END AS BIGINT) AS game_count
FROM fetch_requests q LEFT JOIN s ON q.request_seq = s.request_seq
"""

FETCH_FAILURE_REPORT_SQL = f"""
WITH u AS ({ARCHIVE_REQUEST_URLS_SQL}),
d AS ({DECIDING_RESPONSES_SQL}),
a AS (SELECT request_seq, COUNT(DISTINCT response_id) AS attempts FROM archive_responses GROUP BY request_seq)
SELECT u.request_seq, u.username,
       CASE WHEN u.request_error IS NOT NULL THEN 'invalid_request' ELSE d.status END AS status,
       COALESCE(a.attempts, 0) AS attempts, d.http_status AS last_http_status
FROM u JOIN d ON u.request_seq = d.request_seq LEFT JOIN a ON u.request_seq = a.request_seq
WHERE u.request_error IS NOT NULL OR d.status IN ('error', 'not_fetched')
"""

FETCH_SCHEDULE_SQL = f"""
WITH u AS (SELECT DISTINCT request_seq FROM ({ARCHIVE_REQUEST_URLS_SQL}) WHERE request_error IS NULL),
d AS (SELECT DISTINCT * FROM ({DECIDING_RESPONSES_SQL})),
a AS (
  SELECT q.request_seq, q.requested_at, d.attempt, d.fetched_at,
         CASE WHEN d.status IN ('ok', 'no_games') THEN 'done' WHEN d.status = 'not_fetched' THEN 'fetch'
              WHEN d.attempt < 3 THEN 'retry' ELSE 'give_up' END AS action
  FROM fetch_requests q JOIN u ON q.request_seq = u.request_seq JOIN d ON q.request_seq = d.request_seq)
SELECT request_seq, action,
       CASE action WHEN 'fetch' THEN 1 WHEN 'retry' THEN attempt + 1 END AS next_attempt,
       CASE action WHEN 'fetch' THEN requested_at WHEN 'retry' THEN fetched_at + INTERVAL 5 MINUTE END AS not_before
FROM a
"""
