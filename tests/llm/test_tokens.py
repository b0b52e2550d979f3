"""Encoding, token files and packing: exact against the tokenizer libraries, and whole after a round trip."""

from __future__ import annotations

import hashlib
import random
import zlib

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from rookery.llm import packing, token_files, word_bpe
from rookery.llm.encoder import SPLIT_PATTERN, load_encoder, tokenizer_file

JSON_FILE, RANKS_FILE = "byte_bpe_50k.json", "byte_bpe_multi_50k.tiktoken"


@pytest.fixture(scope="module")
def library_ids():
    tokenizer = Tokenizer.from_file(tokenizer_file(JSON_FILE))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_encoder_equals_library(library_ids):
    draw = random.Random(2)
    letters = [chr(c) for c in range(1, 256)] + list("aeiou 's \n  ") * 20 + ["漢", "😀", "\u2028", "\u0378"]
    encode = load_encoder(tokenizer_file(JSON_FILE))
    for _ in range(2000):
        text = "".join(draw.choices(letters, k=draw.randrange(40)))
        assert encode(text).tolist() == library_ids(text)


def test_special_tokens_spelled_out_are_ordinary_text(library_ids):
    special = Tokenizer.from_file(tokenizer_file(JSON_FILE)).get_added_tokens_decoder()
    assert special
    encode = load_encoder(tokenizer_file(JSON_FILE))
    for number, token in special.items():
        for text in (token.content, f"one {token.content} two{token.content}", f"漢 {token.content}"):
            assert number not in encode(text)
            assert encode(text).tolist() == library_ids(text)


def test_packing(odd_docs, library_ids):
    found = packing.packing_report(odd_docs, tokenizer_file(JSON_FILE)).toPandas()
    for row in odd_docs.collect():
        ids = [*library_ids(row.text), packing.END_ID]
        pieces = found[found.doc_id == row.doc_id].sort_values("piece")
        assert pieces.piece.tolist() == list(range(len(pieces)))
        assert pieces.start.tolist() == [0, *pieces.length.cumsum()[:-1]]
        assert pieces.length.sum() == len(ids) and (pieces.length[1:] == packing.CAPACITY).all()
        assert len(pieces) == -(-len(ids) // packing.CAPACITY)
        for piece in pieces.itertuples():
            assert piece.ids_crc32 == crc(ids[piece.start : piece.start + piece.length])
    assert_gapless(found)


def test_packed_sequences_hold_the_ids(odd_docs, library_ids):
    rows = packing.pack_documents(odd_docs, tokenizer_file(JSON_FILE)).orderBy("doc_id", "piece").collect()
    ids = {}
    for row in rows:
        assert len(row.ids) == 4 * row.length
        ids[row.doc_id] = ids.get(row.doc_id, b"") + bytes(row.ids)
    assert ids == {r.doc_id: np.array([*library_ids(r.text), packing.END_ID], "<u4").tobytes() for r in odd_docs.collect()}


def assert_gapless(found, capacity=packing.CAPACITY):
    for _, sequence in found.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum()[:-1]]
        assert sequence.length.sum() <= capacity


@pytest.mark.parametrize("seed", range(6))
def test_plan_places_every_piece_once(seed):
    draw = random.Random(seed)
    capacity = draw.choice([10, 64, 1024])
    counts = {draw.randint(1, capacity): draw.randint(1, 10 ** draw.randint(0, 6)) for _ in range(capacity)}
    slots = packing.plan_sequences(counts, capacity)
    for length, n in counts.items():
        ranges = sorted((s.first_rank, s.last_rank) for s in slots if s.length == length)
        assert ranges[0][0] == 0 and ranges[-1][1] == n - 1
        assert all(a[1] + 1 == b[0] for a, b in zip(ranges, ranges[1:]))
    last = max(s.first_sequence + (s.last_rank - s.first_rank) // s.per_sequence for s in slots)
    total = sum(length * n for length, n in counts.items())
    over_half = sum(n for length, n in counts.items() if 2 * length > capacity)
    assert last + 1 <= 1.25 * max(total / capacity, over_half) + 2


def test_equal_pieces_ranked_in_shares(spark, monkeypatch):
    monkeypatch.setattr(packing, "RANKED_TOGETHER", 7)
    rows = [(k, 0, 0, 3 if k % 4 else 5, k) for k in range(100)] + [(7, 0, 0, 3, 7)] * 3
    pieces = spark.createDataFrame(rows, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint")
    found = packing.pack_pieces(pieces, 16).toPandas()
    assert len(found) == len(rows)
    assert_gapless(found, 16)


def test_token_files(odd_docs, library_ids, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_IDS", 500)
    found = {r.doc_id: r for r in token_files.token_file_report(odd_docs, tokenizer_file(JSON_FILE)).collect()}
    before = 0
    for row in odd_docs.orderBy("doc_id").collect():
        ids = [*library_ids(row.text), token_files.END_ID]
        assert (found[row.doc_id].start, found[row.doc_id].n_tokens, found[row.doc_id].ids_crc32) == (before, len(ids), crc(ids))
        before += len(ids)


def test_block_round_trip():
    draw = np.random.default_rng(3)
    ids = [draw.integers(0, top, n).astype("<u4") for top, n in ((5, 3), (300, 1000), (100_000, 200_001), (1, 0), (17_000_000, 9))]
    doc_ids, lengths, values = token_files.decode_block(token_files.encode_block([1, None, -5, 2**40, 0], ids))
    assert doc_ids == [1, None, -5, 2**40, 0]
    assert lengths.tolist() == [len(part) for part in ids]
    assert (values == np.concatenate(ids)).all()


@pytest.mark.parametrize("block_chars", [word_bpe.BLOCK_CHARS, 50_000])
def test_word_encoding(odd_docs, block_chars):
    path = tokenizer_file(RANKS_FILE)
    whole = tiktoken.Encoding("whole", pat_str=SPLIT_PATTERN, mergeable_ranks=word_bpe._ranks(path), special_tokens={})
    found = {r.doc_id: bytes(r.ids) for r in word_bpe.encode_documents(odd_docs, path, block_chars).collect()}
    assert len(found) == odd_docs.count()
    for row in odd_docs.collect():
        ids = np.array(whole.encode_ordinary(row.text or ""), "<u4")
        assert found[row.doc_id] == ids.tobytes()
        assert word_bpe.decode(ids, path) == (row.text or "").encode()


def test_blocks_of_equal_texts_stay_apart(spark):
    # Made-up copies that lie next to each other, the last ones with one id.
    rows = [(min(k, 30), "the same text again") for k in range(60)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(1)
    blocks = word_bpe.text_blocks(docs, 100).collect()
    assert len(blocks) == 10 and len({b.block for b in blocks}) == 10
    assert {b.block for b in word_bpe.text_blocks(docs, 100).collect()} == {b.block for b in blocks}
    assert word_bpe.encode_documents(docs, tokenizer_file(RANKS_FILE), 100).count() == len(rows)


def test_words_that_a_task_forgot_are_encoded_again(odd_docs):
    path = tokenizer_file(RANKS_FILE)
    kept = {r.doc_id: r.ids for r in word_bpe.encode_documents(odd_docs, path, 100).collect()}
    assert {r.doc_id: r.ids for r in word_bpe.encode_documents(odd_docs, path, 100, remembered_bytes=0).collect()} == kept


def test_encoding_report_digests(odd_docs):
    for row in word_bpe.encoding_report(odd_docs, tokenizer_file(RANKS_FILE)).join(odd_docs.select("doc_id", "text"), "doc_id").collect():
        assert row.decoded_sha256 == hashlib.sha256((row.text or "").encode()).hexdigest()


def test_words_are_split_like_the_encoder_does():
    """Each character lands in the same class as in the encoder, next to letters, digits, signs and spaces."""
    every = [chr(c) for c in range(0x32000) if not 0xD800 <= c < 0xE000]
    encoding = tiktoken.Encoding("split", pat_str=SPLIT_PATTERN, mergeable_ranks=word_bpe._ranks(tokenizer_file(RANKS_FILE)), special_tokens={})
    for start in range(0, len(every), 500):
        text = "".join(f"a{c}1{c}!{c} {c}" for c in every[start : start + 500])
        words = word_bpe.split_words(text)
        assert "".join(words) == text
        assert [i for w in words for i in encoding.encode_ordinary(w)] == encoding.encode_ordinary(text)


def test_empty_tables(odd_docs, no_docs):
    path = tokenizer_file(JSON_FILE)
    assert word_bpe.encoding_report(odd_docs.where("text IS NULL"), tokenizer_file(RANKS_FILE)).first().n_tokens == 0
    assert packing.pack_documents(no_docs, path).count() == 0
    assert token_files.token_file_report(no_docs, path).count() == 0
    assert word_bpe.encoding_report(no_docs, tokenizer_file(RANKS_FILE)).count() == 0
