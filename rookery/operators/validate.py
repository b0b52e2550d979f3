"""Validation of raw game documents and their typed form.

Every raw document is checked once; it either gets the first rule it breaks
(``reject_reason``) or becomes a typed game row.  Bad documents never fail the
run: every conversion uses a ``try_`` function and range guards sit inside the
conditional that uses them.  All of it is one projection over the raw layer,
so it runs as a single map stage with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType, LongType

from rookery.functions.json_fields import (
    INTEGER_CAPTURE,
    INTEGER_TEXT,
    as_string,
    field,
    is_absent,
    is_boolean,
    is_falsy,
    is_null,
    is_number,
    is_object,
    is_string,
    json_text,
    number,
    type_name,
)
from rookery.functions.numeric import div_half_up, sql_div_half_up
from rookery.functions.outcomes import white_outcome
from rookery.timeutil import as_of_epoch

# Reject reasons, in the order the rules are checked.
REJECT_REASONS = [
    "end_time_missing",
    "player_invalid",
    "rating_invalid",
    "end_time_invalid",
    "end_time_future",
    "result_invalid",
    "start_time_invalid",
    "time_control_invalid",
]

# Epoch seconds of 0001-01-01 00:00:00 and of 10000-01-01 00:00:00 (UTC).
MIN_EPOCH = -62135596800
MAX_EPOCH = 253402300800

# Column limits of the games table: maximum characters per text column.
TEXT_LIMITS = [
    ("game_id", 64, "game_id_too_long"),
    ("url", 512, "url_too_long"),
    ("white_username", 128, "white_name_too_long"),
    ("black_username", 128, "black_name_too_long"),
    ("time_class", 32, "time_class_too_long"),
    ("rules", 32, "rules_too_long"),
    ("source_username", 128, "source_username_too_long"),
    ("source_period", 16, "source_period_too_long"),
]
INT32_MIN, INT32_MAX = -(2**31), 2**31 - 1
# Largest absolute duration a decimal(10,2) column holds, exclusive.
DURATION_LIMIT = 100000000

LINEAGE = ["source_username", "source_period", "extraction_timestamp"]

VALID_COLUMNS = [
    "game_id",
    "url",
    "pgn",
    "white_username",
    "black_username",
    "white_rating",
    "black_rating",
    "time_class",
    "rules",
    "end_time",
    "rating_diff",
    "outcome",
    "duration_minutes",
    "source_username",
    "source_period",
    "extraction_timestamp",
]


_FIELDS = {
    "end": "$.end_time",
    "start": "$.start_time",
    "control": "$.time_control",
    "pgn": "$.pgn",
    "url": "$.url",
    "tclass": "$.time_class",
    "rules": "$.rules",
    "w": "$.white",
    "w_user": "$.white.username",
    "w_rating": "$.white.rating",
    "w_result": "$.white.result",
    "b": "$.black",
    "b_user": "$.black.username",
    "b_rating": "$.black.rating",
    "b_result": "$.black.result",
}


# Times and time controls beyond this many seconds are read as this many: the
# duration stays exact arithmetic and is still far outside the column's limit.
MAX_SECONDS = 10**15

# Fields whose JSON type decides a rule; the others only need their text.
_TYPED = ["end", "start", "w", "b", "w_rating", "b_rating", "w_result", "b_result"]


def _rating(prefix: str) -> tuple[Column, Column]:
    """(value, ok) of a side's rating: absent 0, numbers truncated, true 1, integer text."""
    rating = F.col(f"{prefix}_rating")
    kind = F.col(f"t_{prefix}_rating")
    text = F.regexp_extract(as_string(rating), INTEGER_CAPTURE, 1).try_cast(LongType())
    value = (
        F.when(is_absent(kind), F.lit(0).cast(LongType()))
        .when(is_boolean(kind), F.try_variant_get(rating, "$", "boolean").cast(LongType()))
        .when(is_number(kind), number(rating, "bigint"))
        .when(is_string(kind), text)
    )
    ok = is_absent(kind) | is_boolean(kind) | ((is_number(kind) | is_string(kind)) & value.isNotNull())
    return value, ok


def _within_limit(value: Column, negative: Column) -> Column:
    """``value`` cut to MAX_SECONDS either way; NULL stands for a number too large to hold."""
    limit = F.lit(MAX_SECONDS).cast(DecimalType(38, 6))
    return F.coalesce(F.greatest(F.least(value, limit), -limit), F.when(negative, -limit).otherwise(limit))


def _written_text(name: str, absent: str) -> Column:
    """Text of a field; a number keeps a fraction that the parsed value no longer shows (5.0)."""
    text = json_text(F.col(name), absent)
    whole_number = text.rlike(r"^-?[0-9]+$") & is_number(type_name(F.col(name)))
    return F.when(whole_number, F.coalesce(F.get_json_object("_payload", _FIELDS[name]), text)).otherwise(text)


def check_games(raw: DataFrame, as_of=None, extra: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Every raw row with its ``reject_reason`` (NULL when loadable) and typed fields.

    ``extra`` raw columns are carried through unchanged.  The typed fields are
    meaningful only for loadable rows.  ``duration_exact``
    keeps the unbounded duration for the column-limit check.  The work is split
    into a few projections so that each stays small enough for code generation.
    """
    carried = ["raw_url", "raw_game_id", *LINEAGE, *extra]

    # 1. Parse once and pull out the fields that are read.
    parsed = raw.select(
        F.col("url").alias("raw_url"),
        F.col("game_id").alias("raw_game_id"),
        *LINEAGE,
        *extra,
        F.col("payload").alias("_payload"),
        F.try_parse_json(F.col("payload")).alias("_doc"),
    )
    fields = parsed.select(
        *carried, "_payload", *[field(F.col("_doc"), path).alias(name) for name, path in _FIELDS.items()]
    )

    # 2. Type names of the fields rules look at, texts of the others, numbers.
    typed = fields.select(
        *carried,
        *_TYPED,
        *[type_name(F.col(name)).alias(f"t_{name}") for name in _TYPED],
        number(F.col("end")).alias("end_num"),
        F.when(
            is_number(type_name(F.col("start"))),
            _within_limit(number(F.col("start")), F.try_variant_get(F.col("start"), "$", "double") < 0),
        ).alias("start_num"),
        _written_text("w_user", "unknown").alias("w_user"),
        _written_text("b_user", "unknown").alias("b_user"),
        _written_text("control", "0").alias("control_text"),
        _written_text("url", "").alias("doc_url"),
        _written_text("pgn", "").alias("pgn"),
        F.lower(_written_text("tclass", "blitz")).alias("time_class"),
        _written_text("rules", "chess").alias("rules"),
    )

    # 3. Facts each rule needs.
    end, end_kind, end_num = F.col("end"), F.col("t_end"), F.col("end_num")
    w_rating, w_rating_ok = _rating("w")
    b_rating, b_rating_ok = _rating("b")

    def side_bad(prefix: str) -> Column:
        kind = F.col(f"t_{prefix}")
        return ~is_object(kind) & ~is_falsy(F.col(prefix), kind)

    def side_result(prefix: str) -> Column:
        return F.when(is_string(F.col(f"t_{prefix}_result")), as_string(F.col(f"{prefix}_result")))

    text_columns = ["control_text", "doc_url", "pgn", "time_class", "rules"]
    facts = typed.select(
        *carried,
        *text_columns,
        (
            is_absent(end_kind)
            | is_null(end_kind)
            | (is_boolean(end_kind) & ~F.coalesce(F.try_variant_get(end, "$", "boolean"), F.lit(True)))
            | (is_number(end_kind) & (F.try_variant_get(end, "$", "double") == 0))
        ).alias("end_missing"),
        F.when(
            is_number(end_kind) & (end_num >= MIN_EPOCH) & (end_num < MAX_EPOCH), end_num
        ).alias("end_num"),
        (side_bad("w") | side_bad("b")).alias("player_bad"),
        (w_rating_ok & b_rating_ok).alias("ratings_ok"),
        F.when(is_object(F.col("t_w")), w_rating).otherwise(F.lit(0).cast(LongType())).alias("white_rating"),
        F.when(is_object(F.col("t_b")), b_rating).otherwise(F.lit(0).cast(LongType())).alias("black_rating"),
        F.when(is_object(F.col("t_w")), F.col("w_user")).otherwise(F.lit("unknown")).alias("white_username"),
        F.when(is_object(F.col("t_b")), F.col("b_user")).otherwise(F.lit("unknown")).alias("black_username"),
        (
            (is_absent(F.col("t_w_result")) | is_string(F.col("t_w_result")))
            & (is_absent(F.col("t_b_result")) | is_string(F.col("t_b_result")))
        ).alias("results_ok"),
        side_result("w").alias("w_result"),
        side_result("b").alias("b_result"),
        (is_number(F.col("t_start")) & F.coalesce(F.col("start_num") > 0, F.lit(False))).alias("start_positive"),
        (
            ~is_absent(F.col("t_start")) & ~is_null(F.col("t_start")) & ~is_number(F.col("t_start"))
        ).alias("start_bad"),
        "start_num",
    )

    # 4. First failed rule and the derived values.
    control_text = F.col("control_text")
    has_plus = F.instr(control_text, "+") > 0
    base_text = F.substring_index(control_text, "+", 1)
    base_ok = base_text.rlike(INTEGER_TEXT)
    base_seconds = _within_limit(
        F.regexp_extract(base_text, INTEGER_CAPTURE, 1).try_cast(DecimalType(38, 0)), F.ltrim(base_text).startswith("-")
    )
    end_num = F.col("end_num")
    reason = (
        F.when(F.col("end_missing"), F.lit("end_time_missing"))
        .when(F.col("player_bad"), F.lit("player_invalid"))
        .when(~F.col("ratings_ok"), F.lit("rating_invalid"))
        .when(end_num.isNull(), F.lit("end_time_invalid"))
        .when(end_num > F.lit(as_of_epoch(as_of)).cast(DecimalType(38, 6)), F.lit("end_time_future"))
        .when(~F.col("results_ok"), F.lit("result_invalid"))
        .when(F.col("start_bad"), F.lit("start_time_invalid"))
        .when(~F.col("start_positive") & has_plus & ~base_ok, F.lit("time_control_invalid"))
    )
    micros = F.lit(1000000).cast(DecimalType(38, 0))
    duration = (
        F.when(
            F.col("start_positive"),
            div_half_up((end_num - F.col("start_num")) * micros, F.lit(60000000), 2),
        )
        .when(has_plus & base_ok, div_half_up(base_seconds, F.lit(60), 2))
        .otherwise(F.lit(0).cast(DecimalType(38, 2)))
    )
    # The result passes through a one-row ``inline``: a filter on reject_reason
    # then stays above it instead of being pushed down and inlined into the
    # rule expressions, which would evaluate every rule again for the filter.
    out = F.struct(
        *[F.col(c) for c in carried],
        reason.alias("reject_reason"),
        F.col("white_username"),
        F.col("black_username"),
        F.col("white_rating"),
        F.col("black_rating"),
        F.col("doc_url"),
        F.col("pgn"),
        F.col("time_class"),
        F.col("rules"),
        F.when(end_num.isNotNull(), F.timestamp_seconds(end_num).cast("timestamp_ntz")).alias("end_time"),
        (F.col("white_rating") - F.col("black_rating")).alias("rating_diff"),
        white_outcome(F.col("w_result"), F.col("b_result")).alias("outcome"),
        duration.alias("duration_exact"),
    )
    return facts.select(F.inline(F.array(out)))


def validate_games(raw: DataFrame, as_of=None) -> DataFrame:
    """One row per raw document with its first failed rule, or NULL when loadable."""
    return check_games(raw, as_of).select(
        F.col("raw_url").alias("url"),
        F.col("raw_game_id").alias("game_id"),
        "source_username",
        "source_period",
        "reject_reason",
    )


def typed_valid(checked: DataFrame) -> DataFrame:
    """Loadable rows of ``check_games`` in typed form, plus ``duration_exact``."""
    return typed_rows(checked.where(F.col("reject_reason").isNull()))


def typed_rows(checked: DataFrame, *extra: str) -> DataFrame:
    """Rows of ``check_games`` in typed form; the values mean something for loadable rows only."""
    return checked.select(
        F.coalesce(F.col("raw_game_id"), F.lit("")).alias("game_id"),
        F.col("doc_url").alias("url"),
        "pgn",
        "white_username",
        "black_username",
        "white_rating",
        "black_rating",
        "time_class",
        "rules",
        "end_time",
        "rating_diff",
        "outcome",
        F.col("duration_exact").try_cast(DecimalType(10, 2)).alias("duration_minutes"),
        *LINEAGE,
        "duration_exact",
        *extra,
    )


def valid_games(raw: DataFrame, as_of=None) -> DataFrame:
    """Typed game rows of every loadable raw document."""
    return typed_valid(check_games(raw, as_of)).select(*VALID_COLUMNS)


def rejected_games(checked: DataFrame) -> DataFrame:
    """Quarantine: rejected documents with their reason and lineage."""
    return checked.where(F.col("reject_reason").isNotNull()).select(
        F.col("raw_url").alias("url"),
        F.col("raw_game_id").alias("game_id"),
        "source_username",
        "source_period",
        "reject_reason",
    )


def reject_reason_summary(raw: DataFrame, as_of=None) -> DataFrame:
    """Rows per (source_period, reason); loadable rows count under 'valid'."""
    return (
        validate_games(raw, as_of)
        .select("source_period", F.coalesce("reject_reason", F.lit("valid")).alias("reason"))
        .groupBy("source_period", "reason")
        .agg(F.count(F.lit(1)).alias("games"))
    )


def constraint_violations(valid: DataFrame) -> DataFrame:
    """One row per (url, violated column limit) over typed valid rows.

    ``valid`` must carry ``duration_exact`` (see :func:`typed_valid`).
    """
    checks = [
        F.when(F.char_length(F.col(column)) > limit, F.lit(code))
        for column, limit, code in TEXT_LIMITS
    ]
    out_of_int = F.lit(False)
    for column in ("white_rating", "black_rating", "rating_diff"):
        out_of_int = out_of_int | ~F.col(column).between(INT32_MIN, INT32_MAX)
    checks.append(F.when(out_of_int, F.lit("rating_out_of_range")))
    checks.append(
        F.when(F.abs(F.col("duration_exact")) >= DURATION_LIMIT, F.lit("duration_out_of_range"))
    )
    return (
        valid.select(
            "url",
            "game_id",
            "source_username",
            "source_period",
            F.explode(F.filter(F.array(*checks), lambda c: c.isNotNull())).alias("violation"),
        )
    )


def duplicate_game_ids_in_slice(valid: DataFrame) -> DataFrame:
    """Game ids held by two or more loadable rows of one player-month slice."""
    return (
        valid.groupBy("source_username", "source_period", "game_id")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 1)
    )


def to_games_types(valid: DataFrame) -> DataFrame:
    """Typed valid rows cast to the column types of the games table."""
    return valid.select(
        "game_id",
        "url",
        "pgn",
        "white_username",
        "black_username",
        F.col("white_rating").cast(IntegerType()).alias("white_rating"),
        F.col("black_rating").cast(IntegerType()).alias("black_rating"),
        "time_class",
        "rules",
        "end_time",
        F.col("rating_diff").cast(IntegerType()).alias("rating_diff"),
        "outcome",
        "duration_minutes",
        "source_username",
        "source_period",
        "extraction_timestamp",
    )


# Reference SQL (DuckDB, over views named like the tables) -----------------------
# The same rules written with DuckDB's JSON functions: json_type gives the JSON
# type at a path (NULL when the key is missing), json_extract_string its text.

_NUM = "IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
_INT_TEXT = r"'\s*[+-]?[0-9]+\s*'"


def _text_sql(path: str, absent: str) -> str:
    return (
        f"CASE WHEN json_type(p, '{path}') IS NULL THEN '{absent}' "
        f"WHEN json_type(p, '{path}') = 'NULL' THEN 'None' ELSE json_extract_string(p, '{path}') END"
    )


def _falsy_sql(side: str) -> str:
    t, s = f"t_{side}", f"s_{side}"
    path = "$.white" if side == "w" else "$.black"
    return (
        f"({t} IS NULL OR {t} = 'NULL' OR ({t} = 'BOOLEAN' AND {s} = 'false') "
        f"OR ({t} {_NUM} AND TRY_CAST({s} AS DOUBLE) = 0) OR ({t} = 'VARCHAR' AND {s} = '') "
        f"OR ({t} = 'ARRAY' AND json_array_length(p, '{path}') = 0))"
    )


def _rating_sql(side: str) -> str:
    t, s = f"t_{side}r", f"s_{side}r"
    return (
        f"CASE WHEN t_{side} IS DISTINCT FROM 'OBJECT' OR {t} IS NULL THEN 0 "
        f"WHEN {t} = 'BOOLEAN' THEN CASE WHEN {s} = 'true' THEN 1 ELSE 0 END "
        f"WHEN {t} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST({s} AS BIGINT) "
        f"WHEN {t} = 'DOUBLE' THEN TRY_CAST(trunc(TRY_CAST({s} AS DOUBLE)) AS BIGINT) "
        f"WHEN {t} = 'VARCHAR' AND regexp_full_match({s}, {_INT_TEXT}) "
        f"THEN TRY_CAST(regexp_extract({s}, '[+-]?[0-9]+') AS BIGINT) END"
    )


def _fields_sql() -> str:
    cols = []
    for name, path in [
        ("end", "$.end_time"), ("start", "$.start_time"), ("w", "$.white"), ("b", "$.black"),
        ("wr", "$.white.rating"), ("br", "$.black.rating"), ("wres", "$.white.result"),
        ("bres", "$.black.result"), ("wu", "$.white.username"), ("bu", "$.black.username"),
    ]:
        cols.append(f"json_type(p, '{path}') AS t_{name}, json_extract_string(p, '{path}') AS s_{name}")
    return ",\n       ".join(cols)


CHECKED_GAMES_SQL = f"""
WITH f AS (
  SELECT url, game_id, source_username, source_period, extraction_timestamp,
         CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN payload ELSE '{{}}' END AS p
  FROM raw_games),
t AS (
  SELECT *, {_fields_sql()},
         {_text_sql("$.time_control", "0")} AS control_text,
         {_text_sql("$.url", "")} AS doc_url,
         {_text_sql("$.pgn", "")} AS pgn,
         lower({_text_sql("$.time_class", "blitz")}) AS time_class,
         {_text_sql("$.rules", "chess")} AS rules
  FROM f),
v AS (
  SELECT *,
         CASE WHEN t_end {_NUM} THEN TRY_CAST(s_end AS DECIMAL(38,6)) END AS end_num,
         CASE WHEN t_start {_NUM} THEN TRY_CAST(s_start AS DECIMAL(38,6)) END AS start_num,
         {_rating_sql("w")} AS white_rating,
         {_rating_sql("b")} AS black_rating,
         strpos(control_text, '+') > 0 AS has_plus,
         regexp_full_match(split_part(control_text, '+', 1), {_INT_TEXT}) AS base_ok,
         TRY_CAST(regexp_extract(split_part(control_text, '+', 1), '[+-]?[0-9]+') AS BIGINT) AS base_seconds
  FROM t),
r AS (
  SELECT *,
         (t_start {_NUM} AND COALESCE(start_num > 0, false)) AS start_positive,
         CASE
           WHEN t_end IS NULL OR t_end = 'NULL' OR (t_end = 'BOOLEAN' AND s_end = 'false')
                OR (t_end {_NUM} AND TRY_CAST(s_end AS DOUBLE) = 0) THEN 'end_time_missing'
           WHEN (t_w IS NOT NULL AND t_w <> 'OBJECT' AND NOT {_falsy_sql("w")})
                OR (t_b IS NOT NULL AND t_b <> 'OBJECT' AND NOT {_falsy_sql("b")}) THEN 'player_invalid'
           WHEN (t_w = 'OBJECT' AND t_wr IS NOT NULL AND t_wr <> 'BOOLEAN' AND white_rating IS NULL)
                OR (t_b = 'OBJECT' AND t_br IS NOT NULL AND t_br <> 'BOOLEAN' AND black_rating IS NULL)
                THEN 'rating_invalid'
           WHEN end_num IS NULL OR end_num < -62135596800 OR end_num >= 253402300800 THEN 'end_time_invalid'
           WHEN end_num > 1735689600 THEN 'end_time_future'
           WHEN (t_wres IS NOT NULL AND t_wres <> 'VARCHAR') OR (t_bres IS NOT NULL AND t_bres <> 'VARCHAR')
                THEN 'result_invalid'
           WHEN t_start IS NOT NULL AND t_start <> 'NULL' AND NOT (t_start {_NUM}) THEN 'start_time_invalid'
           WHEN NOT (t_start {_NUM} AND COALESCE(start_num > 0, false)) AND has_plus AND NOT base_ok
                THEN 'time_control_invalid'
         END AS reject_reason
  FROM v)
SELECT url AS raw_url, game_id AS raw_game_id, source_username, source_period, extraction_timestamp,
       reject_reason,
       CASE WHEN t_w = 'OBJECT' THEN {_text_sql("$.white.username", "unknown")} ELSE 'unknown' END
           AS white_username,
       CASE WHEN t_b = 'OBJECT' THEN {_text_sql("$.black.username", "unknown")} ELSE 'unknown' END
           AS black_username,
       white_rating, black_rating, doc_url, pgn, time_class, rules,
       CASE WHEN reject_reason IS NULL THEN make_timestamp(CAST(end_num * 1000000 AS BIGINT)) END AS end_time,
       white_rating - black_rating AS rating_diff,
       CASE WHEN t_wres = 'VARCHAR' AND lower(s_wres) = 'win' THEN 'win'
            WHEN t_bres = 'VARCHAR' AND lower(s_bres) = 'win' THEN 'loss' ELSE 'draw' END AS outcome,
       CASE WHEN start_positive THEN {sql_div_half_up("(end_num - start_num) * 1000000", "60000000", 2)}
            WHEN has_plus AND base_ok THEN {sql_div_half_up("base_seconds", "60", 2)}
            ELSE 0 END AS duration_exact,
       p AS payload
FROM r
"""

VALIDATE_GAMES_SQL = f"""
SELECT raw_url AS url, raw_game_id AS game_id, source_username, source_period, reject_reason
FROM ({CHECKED_GAMES_SQL})
"""

VALID_GAMES_SQL = f"""
SELECT COALESCE(raw_game_id, '') AS game_id, doc_url AS url, pgn, white_username, black_username,
       white_rating, black_rating, time_class, rules, end_time, rating_diff, outcome,
       TRY_CAST(duration_exact AS DECIMAL(10,2)) AS duration_minutes,
       source_username, source_period, extraction_timestamp
FROM ({CHECKED_GAMES_SQL}) WHERE reject_reason IS NULL
"""

REJECT_REASON_SUMMARY_SQL = f"""
SELECT source_period, COALESCE(reject_reason, 'valid') AS reason, COUNT(*) AS games
FROM ({CHECKED_GAMES_SQL}) GROUP BY ALL
"""

_VALID_EXACT_SQL = f"""
SELECT COALESCE(raw_game_id, '') AS game_id, doc_url AS url, white_username, black_username, white_rating,
       black_rating, rating_diff, time_class, rules, source_username, source_period, duration_exact
FROM ({CHECKED_GAMES_SQL}) WHERE reject_reason IS NULL
"""

CONSTRAINT_VIOLATIONS_SQL = f"""
WITH v AS ({_VALID_EXACT_SQL}),
c AS (
  SELECT url, game_id, source_username, source_period, unnest([
    CASE WHEN length(game_id) > 64 THEN 'game_id_too_long' END,
    CASE WHEN length(url) > 512 THEN 'url_too_long' END,
    CASE WHEN length(white_username) > 128 THEN 'white_name_too_long' END,
    CASE WHEN length(black_username) > 128 THEN 'black_name_too_long' END,
    CASE WHEN length(time_class) > 32 THEN 'time_class_too_long' END,
    CASE WHEN length(rules) > 32 THEN 'rules_too_long' END,
    CASE WHEN length(source_username) > 128 THEN 'source_username_too_long' END,
    CASE WHEN length(source_period) > 16 THEN 'source_period_too_long' END,
    CASE WHEN white_rating NOT BETWEEN -2147483648 AND 2147483647
              OR black_rating NOT BETWEEN -2147483648 AND 2147483647
              OR rating_diff NOT BETWEEN -2147483648 AND 2147483647 THEN 'rating_out_of_range' END,
    CASE WHEN ABS(duration_exact) >= 100000000 THEN 'duration_out_of_range' END
  ]) AS violation FROM v)
SELECT url, game_id, source_username, source_period, violation FROM c WHERE violation IS NOT NULL
"""

DUPLICATE_GAME_IDS_IN_SLICE_SQL = f"""
SELECT source_username, source_period, game_id, COUNT(*) AS row_count
FROM ({_VALID_EXACT_SQL}) GROUP BY source_username, source_period, game_id HAVING COUNT(*) > 1
"""

_VALID_TYPED_SQL = f"""
SELECT COALESCE(raw_game_id, '') AS game_id, doc_url AS url, pgn, white_username, black_username,
       white_rating, black_rating, time_class, rules, end_time, rating_diff, outcome,
       TRY_CAST(duration_exact AS DECIMAL(10,2)) AS duration_minutes,
       source_username, source_period, extraction_timestamp
FROM ({CHECKED_GAMES_SQL}) WHERE reject_reason IS NULL
"""

VALIDATE_AND_LOAD_GAMES_SQL = f"""
WITH v AS ({_VALID_TYPED_SQL}),
blocked AS (
  SELECT source_username, source_period FROM ({DUPLICATE_GAME_IDS_IN_SLICE_SQL})
  UNION
  SELECT source_username, source_period FROM ({CONSTRAINT_VIOLATIONS_SQL})),
ok AS (
  SELECT * FROM v WHERE NOT EXISTS (
    SELECT 1 FROM blocked b WHERE b.source_username IS NOT DISTINCT FROM v.source_username
                              AND b.source_period IS NOT DISTINCT FROM v.source_period)),
ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY game_id ORDER BY extraction_timestamp DESC, url DESC) AS k
  FROM ok),
fresh AS (
  SELECT game_id, url, pgn, white_username, black_username, CAST(white_rating AS INTEGER) AS white_rating,
         CAST(black_rating AS INTEGER) AS black_rating, time_class, rules, end_time,
         CAST(rating_diff AS INTEGER) AS rating_diff, outcome, duration_minutes, source_username,
         source_period, extraction_timestamp, TIMESTAMP '2025-01-01 00:00:00' AS updated_at
  FROM ranked WHERE k = 1)
SELECT * FROM games WHERE game_id NOT IN (SELECT game_id FROM fresh)
UNION ALL
SELECT * FROM fresh
"""

HOURLY_GAME_COUNTS_SQL = f"""
SELECT date_trunc('hour', end_time) AS window_start, time_class, COUNT(*) AS games
FROM ({_VALID_TYPED_SQL}) GROUP BY ALL
"""

CURRENT_VERSIONS_SQL = f"""
SELECT * FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY game_id ORDER BY extraction_timestamp DESC, url DESC) AS k
  FROM ({_VALID_TYPED_SQL})) WHERE k = 1
"""
