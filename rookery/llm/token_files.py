"""Token ids in compact binary files.

A file is a sequence of independent blocks of whole documents.  Each block ranks
its ids by frequency and stores every rank in as few whole bytes as it needs;
the byte counts stand apart from them, four to a control byte.  A decoder thus
finds all positions with table lookups and reads a block without any loop over
ids.

Layout of a block, little-endian: four uint64 (documents, ids, different ids,
data bytes); one record per document (is the id known, doc_id, number of ids);
the different ids as uint32, most frequent first; the control bytes; the data.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rookery.llm.encoder import load_encoder
from rookery.llm.storage import materialize
from rookery.session import fresh_dir

END_ID = 0
# Ids after which a block is closed; a longer document gets a block of its own.
BLOCK_IDS = 2_000_000

_RECORD = np.dtype([("known", "?"), ("doc_id", "<i8"), ("n_ids", "<u4")])
# The four byte counts that each control byte stands for.
_COUNTS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1


def encode_block(doc_ids: list[int | None], ids: list[np.ndarray]) -> bytes:
    """One block that holds the ids of the given documents."""
    records = np.array([(d is not None, d or 0, len(part)) for d, part in zip(doc_ids, ids)], _RECORD)
    values = np.concatenate(ids) if ids else np.zeros(0, "<u4")
    frequency = np.bincount(values)
    by_rank = np.argsort(-frequency, kind="stable")[: np.count_nonzero(frequency)].astype("<u4")
    rank_of = np.zeros(len(frequency), "<u4")
    rank_of[by_rank] = np.arange(len(by_rank))
    ranks = rank_of[values] if len(values) else values
    counts = 1 + (ranks >= 1 << 8) + (ranks >= 1 << 16) + (ranks >= 1 << 24).astype(np.uint8)
    codes = np.zeros(-(-len(ranks) // 4) * 4, np.uint8)
    codes[: len(ranks)] = counts - 1
    control = codes.reshape(-1, 4) @ np.array([1, 4, 16, 64], np.uint8)
    data = ranks.view(np.uint8).reshape(-1, 4)[np.arange(4) < counts[:, None]]
    sizes = np.array([len(records), len(values), len(by_rank), len(data)], "<u8")
    return b"".join(part.tobytes() for part in (sizes, records, by_rank, control.astype(np.uint8), data))


def decode_block(block: bytes) -> tuple[list[int | None], np.ndarray, np.ndarray]:
    """The document ids, the number of ids of each, and all ids one after another."""
    n_docs, n_ids, n_distinct, n_data = np.frombuffer(block, "<u8", 4).tolist()
    place = 32
    records = np.frombuffer(block, _RECORD, n_docs, place)
    place += records.nbytes
    by_rank = np.frombuffer(block, "<u4", n_distinct, place)
    place += by_rank.nbytes
    control = np.frombuffer(block, np.uint8, -(-n_ids // 4), place)
    # Three bytes more, so that reading four from any position stays inside.
    data = np.append(np.frombuffer(block, np.uint8, n_data, place + len(control)), np.zeros(3, np.uint8))
    counts = _COUNTS[control].ravel()[:n_ids]
    starts = np.cumsum(counts) - counts
    ranks = data[starts].astype(np.uint32)
    for k in range(1, 4):
        longer = np.flatnonzero(counts > k)
        ranks[longer] |= data[starts[longer] + k].astype(np.uint32) << np.uint32(8 * k)
    doc_ids = [int(d) if known else None for known, d in zip(records["known"], records["doc_id"])]
    return doc_ids, records["n_ids"].astype(np.int64), by_rank[ranks]


def _locate(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and plain path of a path on shared storage, written with or without a scheme."""
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


_INDEX = "file int, path string, place bigint, size bigint, ids_before bigint, n_ids bigint"


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = END_ID) -> DataFrame:
    """Write the ids of all documents in ascending doc_id order; returns the index of blocks.

    Every task writes one file under a name of its own, and the index names the
    files of the tasks that finished: a task that is repeated after the loss of
    an executor leaves at most a file that nothing refers to.  Null texts are
    empty and have just the end id; null ids come first.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_encoder(tokenizer_path)
        number = TaskContext.get().partitionId()
        store, base = _locate(folder)
        store.create_dir(base, recursive=True)
        path = f"{base}/ids-{number:06d}-{uuid.uuid4().hex[:12]}.bin"
        index, doc_ids, parts, waiting, before = [], [], [], 0, 0
        with store.open_output_stream(path) as out:

            def close_block() -> None:
                nonlocal doc_ids, parts, waiting, before
                place, block = out.tell(), encode_block(doc_ids, parts)
                out.write(block)
                index.append((number, path, place, len(block), before, waiting))
                doc_ids, parts, waiting, before = [], [], 0, before + waiting

            for batch in batches:
                for doc_id, text in zip(batch.column(0), batch.column(1)):
                    ids = np.append(encode(text.as_py() or ""), np.uint32(end_id)).astype("<u4")
                    doc_ids.append(doc_id.as_py())
                    parts.append(ids)
                    waiting += len(ids)
                    if waiting >= BLOCK_IDS:
                        close_block()
            if parts:
                close_block()
        if index:
            columns = zip(("file", "path", "place", "size", "ids_before", "n_ids"), zip(*index))
            yield pa.RecordBatch.from_pydict({k: pa.array(v, pa.int32() if k == "file" else None) for k, v in columns})

    ordered = docs.select(F.col("doc_id").cast("bigint"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return materialize(ordered.mapInArrow(write, _INDEX), "token-index")


def read_token_files(index: DataFrame) -> DataFrame:
    """Every document in the files: the number of ids before it, its own number, and its ids as uint32 bytes."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, _ = _locate(row["path"])
                with store.open_input_file(row["path"]) as source:
                    source.seek(row["place"])
                    doc_ids, lengths, ids = decode_block(source.read(row["size"]))
                ends = np.cumsum(lengths)
                for first in range(0, len(doc_ids), 1000):
                    some = slice(first, first + 1000)
                    parts = [ids[end - n : end].astype("<u4").tobytes() for end, n in zip(ends[some], lengths[some])]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(doc_ids[some], pa.int64()),
                            pa.array(row["start"] + ends[some] - lengths[some]),
                            pa.array(lengths[some]),
                            pa.array(parts, pa.binary()),
                        ],
                        ["doc_id", "start", "n_tokens", "ids"],
                    )

    files = index.groupBy("file").agg(F.sum("n_ids").alias("n"))
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("files_before"))
    blocks = index.join(starts, "file").withColumn("start", F.col("files_before") + F.col("ids_before"))
    n_blocks = max(1, index.count())
    spread = blocks.select("path", "place", "size", "start").repartition(min(n_blocks, 10_000))
    return spread.mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids binary")


def token_file_report(docs: DataFrame, tokenizer_path: str, end_id: int = END_ID) -> DataFrame:
    """Write the files into a new shared folder, read them back, and describe each document found there."""
    index = write_token_files(docs, fresh_dir(docs.sparkSession, "token-files"), tokenizer_path, end_id)
    return read_token_files(index).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
