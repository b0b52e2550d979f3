"""Exact duplicates: texts that are equal apart from ASCII white space."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _content(text: str) -> Column:
    """The text without the characters space, tab, line feed, vertical tab, form feed and return."""
    return F.translate(F.coalesce(F.col(text), F.lit("")), " \t\n\x0b\f\r", "")


def _order(text: str, doc_id: str) -> Column:
    """Sorts the row that stays first: most code points, then smallest id; a missing id comes last."""
    return F.struct(-F.length(F.coalesce(F.col(text), F.lit(""))), F.col(doc_id).isNull(), F.col(doc_id))


def exact_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    content_hash: Callable[[Column], Column] = F.md5,
) -> DataFrame:
    """One row per row of ``docs``: the group it belongs to and whether it stays.

    Rows are grouped by a 128-bit hash and by the bytes themselves, so texts
    that merely share a hash stay apart.  Copies are combined before the
    shuffle: a text that a third of all rows share costs one row per task.

    A null text counts as empty.  Rows that repeat an id along with its text are
    all marked as kept, since the id is what stays; ``drop_exact_duplicates``
    keeps one of them.
    """
    rows = docs.select(
        F.col(doc_id).alias("doc_id"),
        _order(text, doc_id).alias("order"),
        _content(text).alias("content"),
    ).withColumn("hash", content_hash(F.col("content")))
    groups = (
        rows.groupBy("hash", "content")
        .agg(F.min_by("doc_id", "order").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select("hash", F.sha2("content", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    return (
        rows.select("doc_id", "hash", F.sha2("content", 256).alias("text_sha256"))
        .join(groups, ["hash", "text_sha256"])
        .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
    )


def drop_exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The one row of each group that stays, with all its columns."""
    whole = F.struct(*(F.col(f"`{name}`") for name in docs.columns))
    rows = docs.select(whole.alias("row"), _order(text, doc_id).alias("order"), _content(text).alias("content"))
    return (
        rows.groupBy(F.md5("content").alias("hash"), "content")
        .agg(F.min_by("row", "order").alias("row"))
        .select("row.*")
    )
