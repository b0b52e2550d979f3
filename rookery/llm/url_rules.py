"""Allow and block rules for urls, matched by a range join.

A url's host is written from the top-level domain down, so a rule for a host and
all its subdomains, or for a path and everything below it, is a prefix.  All
keys that start with a prefix lie in one interval of the sorted keys, and such
intervals are nested or apart.  One pass over the sorted keys, with a stack of
the rules that are open, therefore finds the longest rule of each.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sampled keys per range from which the bounds of the ranges are chosen.
SAMPLED_PER_RANGE = 50

_AFTER_ALL = "\U0010ffff"
_ROWS = "bucket int, key string, host string, path string, rule string, verdict string"


def url_host(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?``, ``#`` or the end; A-Z in lower case."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """From the end of the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _reversed_host(host: str) -> str:
    return "".join(f"{label}." for label in reversed(host.split(".")))


def _url_keys(host: str, path: str) -> list[str]:
    """One key for the host and one for each of its parents, since a rule may name any of them."""
    labels = host.split(".")
    return [f"{_reversed_host('.'.join(labels[k:]))}{path}" for k in range(len(labels))]


def _sample_bounds(urls: DataFrame) -> list[str]:
    """Keys that cut the urls into ranges of similar size; only the balance depends on the sample."""
    n_ranges = int(urls.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    wanted = SAMPLED_PER_RANGE * n_ranges
    fraction = min(1.0, wanted / max(1, urls.count()))
    sample = urls.sample(fraction, seed=0).limit(2 * wanted).collect()
    keys = sorted(f"{key}\0{row['host']}" for row in sample for key in _url_keys(row["host"], row["path"]))
    return sorted({keys[len(keys) * k // n_ranges] for k in range(1, n_ranges)}) if keys else []


def longest_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest fitting rule of each (host, path) of ``urls`` that has one.

    ``rules`` has host, path and verdict.  A rule fits its host and all
    subdomains if the path starts with the rule's.  The longest is the one with
    most characters in host and path together, then in the host.  A rule is sent
    to every range its interval touches; a bound between ranges lies inside no
    more rules than its own prefixes.
    """
    bounds = _sample_bounds(urls)

    def url_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for host, path in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                for key in _url_keys(host, path):
                    key = f"{key}\0{host}"
                    rows.append((bisect.bisect_right(bounds, key), key, host, path, None, None))
            yield _record_batch(rows)

    def rule_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for host, path, verdict in zip(*(batch.column(k).to_pylist() for k in range(3))):
                key = _reversed_host(host) + path
                touched = range(bisect.bisect_right(bounds, key), bisect.bisect_right(bounds, key + _AFTER_ALL) + 1)
                rows += [(bucket, key, host, path, host + path, verdict) for bucket in touched]
            yield _record_batch(rows)

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, open_rules = None, []
        for batch in batches:
            found = []
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if row[0] != bucket:
                    bucket, open_rules = row[0], []
                while open_rules and not row[1].startswith(open_rules[-1][1]):
                    open_rules.pop()
                if row[4] is not None:
                    open_rules.append(row)
                elif open_rules:
                    best = open_rules[-1]
                    found.append((len(best[2]), "", row[2], row[3], best[4], best[5]))
            yield _record_batch(found)

    known = rules.where("host IS NOT NULL AND path IS NOT NULL").select("host", "path", "verdict")
    rows = urls.select("host", "path").mapInArrow(url_rows, _ROWS).unionByName(known.mapInArrow(rule_rows, _ROWS))
    in_order = rows.repartition("bucket").sortWithinPartitions("bucket", "key", F.col("rule").isNull())
    length = F.struct(F.length("rule"), F.col("bucket"))
    return (
        in_order.mapInArrow(sweep, _ROWS)
        .groupBy("host", "path")
        .agg(F.max_by(F.struct("rule", "verdict"), length).alias("best"))
        .select("host", "path", "best.*")
    )


def _record_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [("bucket", pa.int32())] + [(name, pa.string()) for name in ("key", "host", "path", "rule", "verdict")]
    columns = zip(*rows) if rows else [()] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, (_, kind) in zip(columns, kinds)], schema=pa.schema(kinds))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """page_id, host, path, rule and verdict of every page.

    Without a fitting rule, as for a null url, the rule is null and the verdict
    is ``default``.  Repeated urls are searched once.
    """
    located = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    found = longest_rules(located.select("host", "path").distinct(), rules)
    return located.join(found, ["host", "path"], "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict")
    )
