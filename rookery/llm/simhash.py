"""Near duplicates by SimHash: fingerprints that differ in a few bits.

Candidates come from a covering family of bit masks.  Every bit position gets a
non-zero code of ``distance + 1`` bits, and every non-zero vector of that length
makes one mask: the positions whose code has an odd overlap with it.  For any
``distance`` positions some vector is orthogonal to all their codes, so two
fingerprints that differ only there agree under that mask.  No pair within the
distance is missed, whatever the data.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rookery.llm.storage import materialize
from rookery.operators.components import connected_components

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42
# Fingerprints of one bucket that are compared at once; larger buckets are split by further masks.
BUCKET_LIMIT = 20_000


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles, zero for a text without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = zip(*(words[k:] for k in range(shingle_words))) if len(words) > shingle_words else [words]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in shingles], "<u8")
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 4096):
        part = hashes[start : start + 4096].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def _content() -> Column:
    """Tells rows with the same doc_id and different texts apart."""
    return F.xxhash64("text").alias("content")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, a hash of the text and the fingerprint (as a signed 64-bit number) of every row."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.array([fingerprint(value.as_py(), shingle_words) for value in batch.column(2)], np.uint64)
            columns = [batch.column(0), batch.column(1), pa.array(codes.view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "content", "code"])

    rows = docs.select("doc_id", _content(), "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(compute, f"doc_id {kind}, content bigint, code bigint")


def covering_masks(positions: list[int], distance: int) -> list[int]:
    """Masks over ``positions`` of which any ``distance`` positions leave at least one untouched."""
    vectors = range(1, 2 ** (distance + 1))
    codes = {p: 1 + k % len(vectors) for k, p in enumerate(positions)}
    return [sum(1 << p for p, code in codes.items() if (code & v).bit_count() % 2) for v in vectors]


def _stars(codes: list[int], distance: int) -> Iterator[tuple[int, int]]:
    """Links that connect the codes exactly as all pairs within the distance would."""
    if len(codes) == 2:
        if (codes[0] ^ codes[1]).bit_count() <= distance:
            yield codes[0], codes[1]
        return
    rest = np.array(codes, np.uint64)
    while len(rest) > 1:
        root, reached, rest = int(rest[0]), rest[:1], rest[1:]
        while len(reached) and len(rest):
            near = np.zeros(len(rest), bool)
            step = max(1, 2_000_000 // len(rest))
            for start in range(0, len(reached), step):
                near |= (np.bitwise_count(reached[start : start + step, None] ^ rest) <= distance).any(axis=0)
            reached, rest = rest[near], rest[~near]
            yield from ((root, int(code)) for code in reached)


_LINKS = pa.schema([("mask", pa.int64()), ("a", pa.int64()), ("b", pa.int64())])


def _bucket_links(keyed: DataFrame, distance: int, limit: int | None) -> DataFrame:
    """Links within each bucket (mask, key) of codes.

    A bucket with more than ``limit`` codes is not compared: its codes come back
    with their mask and no partner, one row each.
    """

    def signed(code: int) -> int:
        return code - (1 << 64) if code >> 63 else code

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, codes, unsplit = None, [], False
        found: list[tuple] = []

        def close() -> None:
            if len(codes) > 1 and not unsplit:
                found.extend((None, signed(a), signed(b)) for a, b in _stars(codes, distance))

        def batch_of_found() -> pa.RecordBatch:
            columns = [pa.array(column, pa.int64()) for column in zip(*found)]
            found.clear()
            return pa.RecordBatch.from_arrays(columns, schema=_LINKS)

        for batch in batches:
            masks, keys, values = (batch.column(k).to_numpy() for k in range(3))
            for mask, key, code in zip(masks.tolist(), keys.tolist(), values.view(np.uint64).tolist()):
                if (mask, key) != bucket:
                    close()
                    bucket, codes, unsplit = (mask, key), [], False
                codes.append(code)
                if limit and len(codes) > limit:
                    unsplit = True
                if unsplit:
                    found.extend((mask, signed(c), None) for c in codes)
                    codes = []
                if len(found) >= 50_000:
                    yield batch_of_found()
        close()
        if found:
            yield batch_of_found()

    sorted_rows = keyed.repartition("mask", "key").sortWithinPartitions("mask", "key", "code")
    return sorted_rows.mapInArrow(compare, "mask bigint, a bigint, b bigint")


def _signed_literal(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def near_links(codes: DataFrame, distance: int = MAX_DISTANCE, limit: int = BUCKET_LIMIT) -> DataFrame:
    """Pairs (a, b) of different codes that connect all codes within the distance.

    Buckets above ``limit`` are split by a second covering family over the bits
    that their mask leaves open.  What then remains open is a quarter of the 64
    bits, so no bucket can hold more than about 2^16 different codes.
    """
    masks = covering_masks(list(range(64)), distance)
    options = F.array(*(F.struct(F.lit(k).cast("long").alias("mask"), F.col("code").bitwiseAND(F.lit(_signed_literal(m))).alias("key")) for k, m in enumerate(masks)))
    keyed = codes.select("code", F.inline(options)).select("mask", "key", "code")
    first = materialize(_bucket_links(keyed, distance, limit), "near-links")
    finer = []
    for k, mask in enumerate(masks):
        free = [p for p in range(64) if not mask >> p & 1]
        finer += [(k, k * len(masks) + j, _signed_literal(mask | sub)) for j, sub in enumerate(covering_masks(free, distance))]
    spark = codes.sparkSession
    splits = F.broadcast(spark.createDataFrame(finer, "mask bigint, finer bigint, bits bigint"))
    crowded = first.where("b IS NULL").join(splits, "mask")
    again = crowded.select(F.col("finer").alias("mask"), F.col("a").bitwiseAND(F.col("bits")).alias("key"), F.col("a").alias("code"))
    second = _bucket_links(again, distance, None)
    return first.where("b IS NOT NULL").unionByName(second).select("a", "b")


def _grouped(docs: DataFrame, shingle_words: int, distance: int, limit: int) -> DataFrame:
    """``fingerprints`` with the row of each group that stays: smallest doc_id, then smallest content."""
    prints = materialize(fingerprints(docs, shingle_words), "fingerprints")
    row = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "content"))
    codes = prints.groupBy("code").agg(F.min(row).alias("first"))
    groups = connected_components(near_links(codes, distance, limit), "a", "b")
    members = codes.join(groups, F.col("code") == F.col("node"), "left").select(
        "code", "first", F.coalesce("component", "code").alias("component")
    )
    members = materialize(members, "fingerprint-groups")
    smallest = members.groupBy("component").agg(F.min("first").alias("keep"))
    return prints.join(members.join(smallest, "component").select("code", "keep"), "code")


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE, limit: int = BUCKET_LIMIT
) -> DataFrame:
    """One row per row of ``docs``: its fingerprint and the smallest doc_id it is linked to.

    Documents with equal fingerprints are reduced to one code before any search,
    so a text with many copies costs no more than a single one.  Null and empty
    texts have fingerprint zero and are linked like any other.  A row without an
    id gets a fingerprint and the group's smallest id, null if none has an id.
    """
    return _grouped(docs, shingle_words, distance, limit).select(
        "doc_id", F.lpad(F.lower(F.hex("code")), 16, "0").alias("fingerprint"), F.col("keep.doc_id").alias("component_id")
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group, the one with the smallest id.

    Rows that repeat an id with another text are documents of their own.  Rows
    that repeat both are one document and stay together.  Rows without an id
    cannot be told apart and all stay.
    """
    grouped = _grouped(docs, SHINGLE_WORDS, MAX_DISTANCE, BUCKET_LIMIT)
    extra = grouped.where(F.struct("doc_id", "content") != F.col("keep")).where("doc_id IS NOT NULL").select("doc_id", "content")
    whole = F.struct(*(F.col(f"`{name}`") for name in docs.columns)).alias("row")
    rows = docs.select(whole, "doc_id", _content())
    return rows.join(extra, ["doc_id", "content"], "left_anti").select("row.*")
