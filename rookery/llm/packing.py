"""Packing tokenised documents into training sequences of fixed capacity.

How pieces are combined depends only on their lengths, and there are at most
``capacity`` different lengths.  So the plan is made from the histogram of
lengths: pieces above a third of the capacity, of which no more than two fit
together, are matched greedily, then shorter ones go where they fit best.  The
pieces themselves stay distributed and look up their place by their rank among
pieces of equal length.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rookery.llm.encoder import load_encoder
from rookery.llm.storage import materialize

CAPACITY = 1024
END_ID = 2
# Pieces of equal length that one task numbers at a time.
RANKED_TOGETHER = 50_000


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Each document's ids and an end id, cut only where they exceed ``capacity``.

    All pieces of a cut document are full except possibly the first.  A null
    text is an empty one, which leaves just the end id.  ``packed_ids`` are the
    piece's ids, compressed because they are stored and moved before they are placed.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, compress = load_encoder(tokenizer_path), zstandard.ZstdCompressor(3).compress
        for batch in batches:
            sources, pieces = [], []
            for row, value in enumerate(batch.column(1)):
                ids = np.append(encode(value.as_py() or ""), np.uint32(end_id)).astype("<u4")
                first = len(ids) % capacity or capacity
                bounds = [0, *range(first, len(ids) + 1, capacity)]
                for piece, (start, end) in enumerate(zip(bounds, bounds[1:])):
                    sources.append(row)
                    pieces.append((piece, start, end - start, compress(ids[start:end].tobytes())))
            piece, start, length, packed = zip(*pieces) if pieces else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(sources, pa.int64())),
                    pa.array(piece, pa.int32()),
                    *(pa.array(column, pa.int64()) for column in (start, length)),
                    pa.array(packed, pa.binary()),
                ],
                ["doc_id", "piece", "start", "length", "packed_ids"],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {id_type}, piece int, start bigint, length bigint, packed_ids binary"
    )


class Slots(NamedTuple):
    """Places for pieces of one length: ranks from ``first_rank`` fill ``per_sequence`` places in each sequence."""

    length: int
    first_rank: int
    last_rank: int
    per_sequence: int
    first_sequence: int
    first_offset: int


def plan_sequences(counts: Mapping[int, int], capacity: int = CAPACITY) -> list[Slots]:
    """Places for ``counts[length]`` pieces of each length in as few sequences as best fit finds.

    Equal pieces are placed many at a time, so the work and the size of the plan
    depend on the number of different lengths and not on the number of pieces.
    """
    left = {length: n for length, n in counts.items() if n > 0}
    given = dict.fromkeys(left, 0)
    slots: list[Slots] = []
    open_sequences: list[tuple[int, int, int]] = []  # (gap, first sequence, number), by gap
    n_sequences = 0

    def place(length: int, gap: int, first: int, n: int, per: int) -> int:
        """Puts ``per`` pieces into each of ``n`` sequences and returns the gap that remains."""
        slots.append(Slots(length, given[length], given[length] + n * per - 1, per, first, capacity - gap))
        given[length] += n * per
        left[length] -= n * per
        return gap - length * per

    large = sorted((length for length in left if 3 * length > capacity), reverse=True)
    for length in large:
        while left[length]:
            partner = next((b for b in large if length + b <= capacity and left[b] > (b == length)), None)
            if partner is None:
                n = left[length]
                gap = place(length, capacity, n_sequences, n, 1)
            elif partner == length:
                n = left[length] // 2
                gap = place(length, capacity, n_sequences, n, 2)
            else:
                n = min(left[length], left[partner])
                gap = place(partner, place(length, capacity, n_sequences, n, 1), n_sequences, n, 1)
            bisect.insort(open_sequences, (gap, n_sequences, n))
            n_sequences += n
    for length in sorted((length for length in left if left[length]), reverse=True):
        while left[length]:
            tightest = bisect.bisect_left(open_sequences, (length, 0, 0))
            if tightest == len(open_sequences):
                n = max(1, left[length] // (capacity // length))
                open_sequences.append((capacity, n_sequences, n))
                n_sequences += n
            gap, first, n = open_sequences.pop(tightest)
            per = min(gap // length, left[length])
            used = min(n, left[length] // per)
            bisect.insort(open_sequences, (place(length, gap, first, used, per), first, used))
            if used < n:
                bisect.insort(open_sequences, (gap, first + used, n - used))
    return slots


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with the sequence and the offset of each; offsets leave no gaps.

    The plan that is broadcast has a bounded number of rows for a given capacity.
    """
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    schema = "length bigint, first_rank bigint, last_rank bigint, per_sequence bigint, first_sequence bigint, first_offset bigint"
    plan = F.broadcast(pieces.sparkSession.createDataFrame(plan_sequences(counts, capacity), schema))
    # Ranks are given within shares of each length and shifted by the sizes of the shares before.
    shares = max(counts.values(), default=0) // RANKED_TOGETHER + 1
    shared = pieces.withColumn("share", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shares)))
    sizes = shared.groupBy("length", "share").count()
    before = Window.partitionBy("length").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("length", "share", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("ranks_before"))
    order = Window.partitionBy("length", "share").orderBy(*(name for name in pieces.columns if name != "length"))
    ranked = (
        shared.withColumn("place", F.row_number().over(order) - 1)
        .join(starts, ["length", "share"])
        .withColumn("rank", F.col("ranks_before") + F.col("place"))
    )
    index = F.col("rank") - F.col("first_rank")
    return (
        ranked.join(plan, "length")
        .where(F.col("rank").between(F.col("first_rank"), F.col("last_rank")))
        .select(
            *pieces.columns,
            (F.col("first_sequence") + F.floor(index / F.col("per_sequence"))).alias("sequence_id"),
            (F.col("first_offset") + index % F.col("per_sequence") * F.col("length")).alias("offset"),
        )
    )


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """One row per piece of every document: its ids (as uint32 bytes) and their place in the packed sequences.

    The ids of a sequence are those of its pieces in the order of ``offset``.
    """

    @F.arrow_udf("binary")
    def unpack(packed: pa.Array) -> pa.Array:
        decompress = zstandard.ZstdDecompressor().decompress
        return pa.array((decompress(value.as_py()) for value in packed), pa.binary())

    pieces = materialize(token_pieces(docs, tokenizer_path, capacity, end_id), "token-pieces")
    return pack_pieces(pieces, capacity).withColumn("packed_ids", unpack("packed_ids")).withColumnRenamed("packed_ids", "ids")


def packing_report(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """The place of every piece, with a checksum instead of its ids."""
    packed = pack_documents(docs, tokenizer_path)
    return packed.select(*(F.crc32("ids").alias("ids_crc32") if name == "ids" else name for name in packed.columns))
