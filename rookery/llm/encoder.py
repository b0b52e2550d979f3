"""Encoding texts with a byte-level BPE vocabulary."""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import lru_cache

import numpy as np

# How byte-level BPE vocabularies split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _bytes_by_character() -> dict[str, int]:
    """Vocabulary files write printable bytes as themselves and the others as characters from 256 on."""
    printable = {b for b in range(256) if chr(b).isprintable() and b != 32}
    others = (b for b in range(256) if b not in printable)
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


@lru_cache(maxsize=2)
def load_encoder(path: str) -> Callable[[str], np.ndarray]:
    """A function from text to token ids for a byte-level BPE tokenizer file.

    Ids are those of the tokenizers library without special tokens; where a text
    spells one out, that is ordinary text.  Its merges are in rank order, so
    Latin-1 text, on whose character classes all libraries agree, can take a much
    faster encoder over the same vocabulary.
    """
    import tiktoken
    from tokenizers import Tokenizer

    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    to_byte = _bytes_by_character()
    ranks = {bytes(map(to_byte.__getitem__, token)): rank for token, rank in tokenizer.get_vocab(with_added_tokens=False).items() if all(c in to_byte for c in token)}
    fast = tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(text: str) -> np.ndarray:
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            return np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4")
        return np.array(fast.encode_ordinary(text), "<u4")

    return encode
