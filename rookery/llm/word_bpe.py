"""Byte-level BPE that encodes distinct words of the corpus instead of their occurrences.

Documents are taken together into blocks.  A block sends each of its distinct
words once to the task responsible for that word, which encodes it the first
time it arrives and answers with the ids.  The block then replaces the words of
its documents by their ids in order.  Frequent words thus travel once per block
and not once per occurrence, and all that travels is compressed.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame

from rookery.llm.encoder import SPLIT_PATTERN

# Characters of text per block; a block and its dictionary must fit a task's memory.
BLOCK_CHARS = 5_000_000

# Bytes of words and ids a task remembers.  Beyond it the task starts to remember anew, so
# that its memory does not grow with the corpus; words that return are then encoded again.
REMEMBERED_BYTES = 128_000_000
_ENTRY_BYTES = 180  # what Python adds to every word and its ids


_PATTERN = regex.compile(SPLIT_PATTERN)


@lru_cache(maxsize=1)
def _pattern_for_new_characters() -> tuple[frozenset[str], regex.Pattern]:
    """Characters that only this regular expression engine knows as letters or numbers, and a pattern without them.

    The encoder's engine follows an older Unicode version and takes them for signs.
    """
    every = "".join(map(chr, (*range(0xD800), *range(0xE000, 0x110000))))
    single_bytes = {bytes([b]): b for b in range(256)}
    pattern, unknown = SPLIT_PATTERN, set()
    for name in (r"\p{L}", r"\p{N}"):
        engine = tiktoken.Encoding(name, pat_str=name, mergeable_ranks=single_bytes, special_tokens={})
        new = set(regex.findall(name, every)).difference(bytes(engine.encode_ordinary(every)).decode())
        if new:
            pattern = pattern.replace(name, f"[{name}--[{''.join(sorted(new))}]]")
            unknown |= new
    return frozenset(unknown), regex.compile(pattern, regex.V1)


def split_words(text: str) -> list[str]:
    """The words of a text exactly as the encoder splits it."""
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        unknown, pattern = _pattern_for_new_characters()
        if not unknown.isdisjoint(text):
            return pattern.findall(text)
    return _PATTERN.findall(text)


@lru_cache(maxsize=1)
def _ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=1)
def _word_encoder(path: str) -> tiktoken.Encoding:
    return tiktoken.Encoding("words", pat_str=SPLIT_PATTERN, mergeable_ranks=_ranks(path), special_tokens={})


@lru_cache(maxsize=1)
def token_bytes(path: str) -> pa.Array:
    """The bytes of every token, by id."""
    ranks = _ranks(path)
    table: list[bytes | None] = [None] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        table[rank] = token
    return pa.array(table, pa.large_binary())


def decode(ids: np.ndarray, path: str) -> bytes:
    """The bytes that the ids stand for."""
    found = token_bytes(path).take(pa.array(ids))
    return found.buffers()[2].to_pybytes() if len(ids) else b""


def _pack(values: list[bytes]) -> bytes:
    """Byte strings as one compressed value."""
    sizes = np.array([len(values), *map(len, values)], "<u4")
    return zstandard.compress(sizes.tobytes() + b"".join(values), 3)


def _unpack(packed: bytes) -> list[bytes]:
    raw = zstandard.decompress(packed)
    n = int.from_bytes(raw[:4], "little")
    ends = 4 * n + 4 + np.cumsum(np.frombuffer(raw, "<u4", n, 4), dtype=np.int64)
    return [raw[start:end] for start, end in zip([4 * n + 4, *ends.tolist()], ends.tolist())]


def _by_part(words: set[str], parts: int) -> list[list[bytes]]:
    """The words of each part, sorted, so that answers need not repeat them."""
    dealt: list[list[bytes]] = [[] for _ in range(parts)]
    for word in map(str.encode, words):
        dealt[zlib.crc32(word) % parts].append(word)
    return [sorted(part) for part in dealt]


def text_blocks(docs: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Neighbouring documents in blocks of about ``block_chars``, each under a name of its own."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_ids, texts, chars = [], [], 0
        partition, number = TaskContext.get().partitionId(), 0

        def block() -> pa.RecordBatch:
            packed = _pack(texts)
            # Named by its place and content, a block that is computed again has the
            # same name, and blocks of equal texts have different ones.
            name = xxhash.xxh64_intdigest(repr((partition, number, doc_ids)).encode() + packed) - (1 << 63)
            ids = pa.array([doc_ids], pa.list_(kind))
            return pa.RecordBatch.from_arrays([pa.array([name]), ids, pa.array([packed], pa.binary())], ["block", "doc_ids", "texts"])

        for batch in batches:
            kind = batch.schema.field(0).type
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                doc_ids.append(doc_id.as_py())
                texts.append((text.as_py() or "").encode())
                chars += len(texts[-1])
                if chars >= block_chars:
                    yield block()
                    doc_ids, texts, chars, number = [], [], 0, number + 1
        if texts:
            yield block()

    return docs.select("doc_id", "text").mapInArrow(gather, f"block bigint, doc_ids array<{id_type}>, texts binary")


def encode_documents(
    docs: DataFrame, ranks_path: str, block_chars: int = BLOCK_CHARS, remembered_bytes: int = REMEMBERED_BYTES
) -> DataFrame:
    """doc_id and ids (as uint32 bytes) of every row; a null text has none."""
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def split_block(texts: pa.ChunkedArray) -> list[list[str]]:
        return [split_words(text.decode()) for packed in texts for text in _unpack(packed.as_py())]

    def list_words(_key: tuple, blocks: pa.Table) -> pa.Table:
        words = {word for words in split_block(blocks.column("texts")) for word in words}
        lists = [(part, _pack(some)) for part, some in enumerate(_by_part(words, parts)) if some]
        part, packed = zip(*lists) if lists else ((), ())
        block = [blocks.column("block")[0].as_py()] * len(lists)
        return pa.table({"block": pa.array(block, pa.int64()), "part": pa.array(part, pa.int32()), "words": pa.array(packed, pa.binary())})

    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, known, size, current = _word_encoder(ranks_path), {}, 0, None
        for batch in batches:
            answers = []
            for part, packed in zip(batch.column(1).to_pylist(), batch.column(2)):
                if part != current or size > remembered_bytes:
                    current, known, size = part, {}, 0
                words = _unpack(packed.as_py())
                for word in words:
                    if word not in known:
                        known[word] = np.array(encoding.encode_ordinary(word.decode()), "<u4").tobytes()
                        size += len(word) + len(known[word]) + _ENTRY_BYTES
                answers.append(_pack([known[word] for word in words]))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(answers, pa.binary())], ["block", "part", "ids"])

    def replace_words(_key: tuple, blocks: pa.Table, answers: pa.Table) -> pa.Table:
        split = split_block(blocks.column("texts"))
        lists = _by_part({word for words in split for word in words}, parts)
        ids: dict[str, bytes] = {}
        for part, found in zip(answers.column("part").to_pylist(), answers.column("ids")):
            ids.update(zip(map(bytes.decode, lists[part]), _unpack(found.as_py())))
        encoded = [b"".join(map(ids.__getitem__, words)) for words in split]
        doc_ids = blocks.column("doc_ids").combine_chunks().flatten()
        return pa.table({"doc_id": doc_ids, "ids": pa.array(encoded, pa.binary())})

    blocks = text_blocks(docs, block_chars).repartition("block")
    answers = (
        blocks.groupBy("block")
        .applyInArrow(list_words, "block bigint, part int, words binary")
        .repartition("part")
        .sortWithinPartitions("part")
        .mapInArrow(encode_words, "block bigint, part int, ids binary")
    )
    return (
        blocks.groupBy("block")
        .cogroup(answers.groupBy("block"))
        .applyInArrow(replace_words, f"doc_id {id_type}, ids binary")
    )


def encoding_report(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Digests of every document's ids and of the text decoded from them."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = [value.as_py() for value in batch.column(1)]
            decoded = [decode(np.frombuffer(ids, "<u4"), ranks_path) for ids in raw]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([len(ids) // 4 for ids in raw], pa.int64()),
                    pa.array([hashlib.sha256(ids).hexdigest() for ids in raw], pa.string()),
                    pa.array([hashlib.sha256(text).hexdigest() for text in decoded], pa.string()),
                ],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return encode_documents(docs, ranks_path).mapInArrow(
        digest, f"doc_id {id_type}, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    )
