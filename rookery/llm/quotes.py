"""Conversations from messages that quote each other.

Replies in mail and forums repeat what they answer behind ``>`` marks, one more
for each level.  Quoted passages are matched with the messages they come from,
which gives each message the one it replies to.  The quotes then go, and the
messages are put in the order of the replies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rookery.session import checkpoint_root

_MARKS = r"^(?:[ \t]*>)+"
# Lines that only introduce a quote.
_INTRODUCTION = r"(?i)^\s*(?:on\b.{0,200}\bwrote|.{1,80}\bwrote|am .{0,200}\bschrieb .{0,80}|le .{0,200} a écrit)\s*:\s*$"
# Where a line starts that is not blank behind its marks.
_NEXT_TEXT = r"\r?\n(?=(?:[ \t]*>)*+[^\S\n]*\S)"
# Turns that are searched together for one passage, or among the replies to one message.
TURNS_TOGETHER = 1000
# Stands for lines of other levels while one level is read.
_ELSEWHERE = "\u0000"


def _lines(text: Column) -> Column:
    """The lines of a text with their quote level, without marks and without lines that introduce a deeper quote."""

    def level(line: Column) -> Column:
        return F.length(F.translate(F.regexp_extract(line, _MARKS, 0), " \t", ""))

    def content(line: Column) -> Column:
        return F.regexp_replace(line, _MARKS + " ?", "")

    def read(part: Column, following: Column) -> Column:
        lines = F.transform(F.split(part, "\r?\n"), lambda line: F.struct(level(line).alias("level"), content(line).alias("content")))
        introduces = (level(following) > level(part)) & F.regexp_like(F.get(lines, F.lit(0))["content"], F.lit(_INTRODUCTION))
        return F.when(introduces, F.slice(lines, 2, F.size(lines))).otherwise(lines)

    # Each part is a line and the blank ones below it.
    parts = F.split(F.coalesce(text, F.lit("")), _NEXT_TEXT)
    return F.flatten(F.zip_with(parts, F.slice(parts, 2, F.size(parts)), read))


def _at_level(lines: Column, level: Column) -> Column:
    """The text of one level, with a mark wherever other levels interrupt it."""
    return F.array_join(F.transform(lines, lambda line: F.when(line["level"] == level, line["content"]).otherwise(_ELSEWHERE)), "\n")


def _passages(lines: Column, level: Column) -> Column:
    """A level's passages, which end at blank lines and at other levels; without case and white space, which don't count."""
    parts = F.split(_at_level(lines, level), f"\n*{_ELSEWHERE}[\n{_ELSEWHERE}]*|\n[ \t]*\n")
    plain = F.transform(parts, lambda part: F.lower(F.regexp_replace(part, r"\s+", "")))
    return F.filter(plain, lambda part: part != "")


def _hashes(passages: Column) -> Column:
    """Hashes of all passages together and, if there are several, of each."""

    def hashed(text: Column, whole: bool) -> Column:
        return F.struct(F.md5(text).alias("passage"), F.lit(whole).alias("whole"))

    whole = F.array(hashed(F.array_join(passages, ""), True))
    each = F.transform(passages, lambda part: hashed(part, False))
    return F.when(F.size(passages) > 1, F.concat(whole, each)).when(F.size(passages) == 1, whole)


def _own_text(lines: Column) -> Column:
    own = F.transform(F.filter(lines, lambda line: line["level"] == 0), lambda line: line["content"])
    return F.regexp_replace(F.array_join(own, "\n"), r"^\s+|\s+$", "")


def _latest_before(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` with ``before``, the latest turn below their own at which the same keys have a row with ``is_source``.

    Turns are searched in ranges, and each range is told the latest source of the
    ranges before it, so no task holds all rows of a frequent key.
    """
    ranged = rows.withColumn("range", F.expr(f"turn div {TURNS_TOGETHER}"))
    latest = F.max(F.when(F.col("is_source"), F.col("turn")))
    within = Window.partitionBy(*keys, "range").orderBy("turn").rangeBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*keys).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranged.groupBy(*keys, "range").agg(latest.alias("latest")).withColumn("latest", F.max("latest").over(earlier))
    return (
        ranged.withColumn("before", latest.over(within))
        .join(ranges, [*keys, "range"])
        .withColumn("before", F.coalesce("before", "latest"))
        .drop("range", "latest")
    )


def reply_parents(messages: DataFrame) -> DataFrame:
    """conv_id, turn and parent_turn of the messages that quote an earlier one of their conversation.

    A quote comes from the latest message before it that has the same text as its
    own.  The parent is the source of the least nested quote: of all its passages
    together if there is one, else the latest source of any of them.
    """
    read = messages.where("conv_id IS NOT NULL AND turn IS NOT NULL").select("conv_id", "turn", _lines(F.col("text")).alias("lines"))
    deepest = F.array_max(F.transform("lines", lambda line: line["level"]))
    levels = read.select("conv_id", "turn", "lines", F.explode(F.sequence(F.lit(0), deepest)).alias("level"))
    passages = levels.select("conv_id", "turn", "level", _passages(F.col("lines"), F.col("level")).alias("passages"))
    texts = passages.select("conv_id", "turn", "level", F.inline(_hashes(F.col("passages")))).distinct()
    return (
        _latest_before(texts.withColumn("is_source", F.col("level") == 0), ["conv_id", "passage"])
        .where("level > 0 AND before IS NOT NULL")
        .groupBy("conv_id", "turn")
        .agg(F.min_by("before", F.struct(F.col("level"), ~F.col("whole"), -F.col("before"))).alias("parent_turn"))
    )


def reply_places(messages: DataFrame, parents: DataFrame) -> DataFrame:
    """Where every message stands: the first turn of its thread, its depth, and its place in reply order.

    A walk through a thread enters each message, passes through its replies in
    order of their turns, and leaves it.  Every step knows the one before; each
    round joins it with the first step it has not followed yet, which doubles the
    part of the way that is known.  What is kept of that part has a fixed size:
    the messages entered, and those of them not left.
    """
    checkpoint_root(messages.sparkSession)
    nodes = messages.where("conv_id IS NOT NULL AND turn IS NOT NULL").select("conv_id", "turn").distinct()
    nodes = nodes.join(parents, ["conv_id", "turn"], "left").checkpoint()
    replies = nodes.where("parent_turn IS NOT NULL")
    siblings = _latest_before(replies.withColumn("is_source", F.lit(True)), ["conv_id", "parent_turn"]).select("conv_id", "turn", "before")
    last_replies = replies.groupBy("conv_id", F.col("parent_turn").alias("turn")).agg(F.max("turn").alias("last_reply"))

    def step(leaves: bool, after_leaving: str, after_entering: str) -> Column:
        return F.struct(
            F.lit(leaves).alias("leaves"),
            F.coalesce(after_leaving, after_entering).alias("ahead"),
            F.col(after_leaving).isNotNull().alias("ahead_leaves"),
        )

    steps = (
        nodes.join(siblings, ["conv_id", "turn"], "left")
        .join(last_replies, ["conv_id", "turn"], "left")
        .select("conv_id", "turn", "parent_turn", F.inline(F.array(step(False, "before", "parent_turn"), step(True, "last_reply", "turn"))))
        .withColumn("thread_turn", F.when(F.col("ahead").isNull(), F.col("turn")))
        .withColumn("depth", F.expr("CASE WHEN ahead IS NULL THEN 0L WHEN ahead_leaves THEN -1L ELSE 1L END"))
        .withColumn("place", F.greatest("depth", F.lit(0).cast("bigint")))
        .checkpoint()
    )
    unfinished = steps.where("ahead IS NOT NULL")
    while not unfinished.isEmpty():
        known = steps.select(
            "conv_id",
            F.col("turn").alias("ahead"),
            F.col("leaves").alias("ahead_leaves"),
            F.struct("ahead", "ahead_leaves", "thread_turn", "depth", "place").alias("known"),
        )
        longer = unfinished.join(known, ["conv_id", "ahead", "ahead_leaves"]).select(
            "conv_id",
            "turn",
            "parent_turn",
            "leaves",
            "known.ahead",
            "known.ahead_leaves",
            "known.thread_turn",
            (F.col("depth") + F.col("known.depth")).alias("depth"),
            (F.col("place") + F.col("known.place")).alias("place"),
        )
        steps = steps.where("ahead IS NULL").unionByName(longer).checkpoint()
        unfinished = steps.where("ahead IS NOT NULL")
    return steps.where("NOT leaves").select("conv_id", "turn", "parent_turn", "thread_turn", "depth", "place")


def link_replies(messages: DataFrame) -> DataFrame:
    """One row per message: its text without quotes, what it replies to, and its place.

    ``messages`` has conv_id, turn, role and text.  Sorting a conversation by
    ``thread_turn`` and ``place`` puts every reply behind the message it answers.
    A message that quotes nothing known starts a thread.  Null texts are empty; a
    message without conversation or turn has no place.  Repeated turns share a place.
    ``formatted`` is the message as chat markup.
    """
    placed = reply_places(messages, reply_parents(messages))
    own = messages.select("conv_id", "turn", "role", _own_text(_lines(F.col("text"))).alias("text"))
    return own.join(placed, ["conv_id", "turn"], "left").select(
        "conv_id",
        "turn",
        "role",
        "text",
        "parent_turn",
        "thread_turn",
        "depth",
        "place",
        F.concat(F.lit("<|"), F.coalesce("role", F.lit("user")), F.lit("|>\n"), "text", F.lit("\n")).alias("formatted"),
    )
