"""Quality rules: counts over a document, and its divergence from normal prose.

A document passes when it is long enough, is not mostly repeated, and its
histograms of character classes and of common words lie close to those of at
least one language.  The references are mean histograms of every language in
the corpus, over all its documents; the common words of languages without a list
here are learned from the corpus too.  A document whose language has no
reference is judged by its length and repeats alone.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The most frequent words of each language, as lists of function words have them.
COMMON_WORDS = {
    "de": "der die und in den von zu das mit sich auf für ist im dem nicht ein eine als auch",
    "en": "the of and to in a is that it was for on with as be by at this from or",
    "es": "de la que el en y a los del se las por un para con no una su al es",
    "fr": "de la le et les des en un du une est que pour qui dans par sur au pas avec",
}

N_COMMON_WORDS = 20

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# Shorter documents have histograms too coarse to compare.
MIN_CHARS_TO_COMPARE = 200
MIN_WORDS_TO_COMPARE = 100
MAX_CHAR_DISTANCE = 0.25
# As a share of the distance that a text without a single common word has.
MAX_WORD_DISTANCE = 0.85

_SYMBOLS = np.frombuffer(b"#*$%&|<>", np.uint8)
_SPACES = np.frombuffer(b" \t\n\x0b\f\r", np.uint8)

# Each common word as it stands inside and at the start of a sentence.
def _spellings(words: str) -> list[tuple[bytes, bytes]]:
    padded = [*words.split(), *[""] * N_COMMON_WORDS][:N_COMMON_WORDS]
    return [(w.encode(), w.capitalize().encode()) for w in padded]


_WORDS = {lang: _spellings(words) for lang, words in COMMON_WORDS.items()}


def _class_matrix() -> np.ndarray:
    """Which class each byte counts for; bytes inside a multi-byte character count for none."""
    classes = np.zeros((256, 7))
    for byte in range(256):
        char = chr(byte)
        if byte >= 0xC0:
            classes[byte, 0] = 1  # first byte of a character beyond ASCII
        elif byte >= 0x80:
            continue
        elif char.islower():
            classes[byte, 1] = 1
        elif char.isupper():
            classes[byte, 2] = 1
        elif char.isdigit():
            classes[byte, 3] = 1
        elif byte in _SPACES:
            classes[byte, 4] = 1
        elif char in ".,;:!?'\"()-":
            classes[byte, 5] = 1
        else:
            classes[byte, 6] = 1
    return classes


_CLASSES = _class_matrix()


def _shares(counts: np.ndarray) -> np.ndarray:
    return counts / max(counts.sum(), 1)


def _word_shares(counts: Counter, n_words: int, common: list[tuple[bytes, bytes]]) -> list[float]:
    """Shares of a language's common words, and of all other words."""
    found = [counts[inside] + (counts[first] if first != inside else 0) for inside, first in common]
    return [n / n_words for n in (*found, n_words - sum(found))]


def distances(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distances of the distributions in the last axis, from 0 (equal) to 1."""
    both = np.stack(np.broadcast_arrays(p, q))
    terms = both * np.log2(np.where(both > 0, both, 1) / np.where(both > 0, (p + q) / 2, 1))
    return np.sqrt(np.maximum(terms.sum(axis=(0, -1)) / 2, 0))


@dataclass
class References:
    """Mean histograms of each language: one row per language in both arrays."""

    langs: list[str]
    chars: np.ndarray
    words: np.ndarray
    common: dict[str, list[tuple[bytes, bytes]]]  # common words of each language

    @cached_property
    def word_limits(self) -> np.ndarray:
        """Largest word distance that still passes, for each language."""
        nothing = np.zeros_like(self.words)
        nothing[:, -1] = 1
        return MAX_WORD_DISTANCE * distances(nothing, self.words)

    def near(self, lang: str | None) -> list[int]:
        """References for a text: the listed languages and its own; none if its own has none."""
        if lang is not None and lang not in self.langs:
            return []
        return [k for k, name in enumerate(self.langs) if name in COMMON_WORDS or name == lang]


def common_words(docs: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, list[tuple[bytes, bytes]]]:
    """The words that stand in most documents of each language, for languages without a list of their own."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[tuple[str, str]] = Counter()

        def counted() -> pa.RecordBatch:
            langs, words = zip(*found)
            columns = [pa.array(langs, pa.string()), pa.array(words, pa.string()), pa.array(found.values(), pa.int64())]
            found.clear()
            return pa.RecordBatch.from_arrays(columns, ["lang", "word", "n"])

        for batch in batches:
            for language, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                found.update((language, word) for word in set(value.as_py().lower().split()))
                if len(found) > 200_000:
                    yield counted()
        if found:
            yield counted()

    others = docs.where(F.col(lang).isNotNull() & ~F.col(lang).isin(*COMMON_WORDS) & F.col(text).isNotNull())
    if others.select(lang).isEmpty():
        return {}
    totals = others.select(lang, text).mapInArrow(count, "lang string, word string, n bigint").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))
    top = totals.withColumn("place", place).where(F.col("place") <= N_COMMON_WORDS)
    words = top.groupBy("lang").agg(F.concat_ws(" ", F.sort_array(F.collect_list(F.struct("place", "word")))["word"]).alias("words"))
    return {row["lang"]: _spellings(row["words"]) for row in words.collect()}


def language_references(docs: DataFrame, text: str = "text", lang: str = "lang") -> References:
    """Mean histograms of every language over all its comparable documents.

    Each task sums its documents first, so the shuffle holds a few numbers per
    task and the result a fixed number per language.
    """

    common = _WORDS | common_words(docs, text, lang)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, list] = {}
        for batch in batches:
            for language, value in zip(batch.column(0), batch.column(1)):
                raw = value.as_py().encode()
                words = raw.split()
                if len(words) < MIN_WORDS_TO_COMPARE or len(raw) < MIN_CHARS_TO_COMPARE:
                    continue
                code = language.as_py()
                chars = _CLASSES.T @ np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
                total = totals.setdefault(code, [0, 0.0, 0.0])
                total[0] += 1
                total[1] += _shares(chars)
                total[2] += np.array(_word_shares(Counter(words), len(words), common[code]))
        rows = [
            {"lang": code, "place": place, "value": float(value)}
            for code, (n, chars, words) in totals.items()
            for place, value in enumerate(chain([n], chars, words))
        ]
        yield pa.RecordBatch.from_pylist(rows, pa.schema([("lang", pa.string()), ("place", pa.int32()), ("value", pa.float64())]))

    known = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(lang, text)
    totals = known.mapInArrow(sums, "lang string, place int, value double").groupBy("lang", "place").agg(F.sum("value").alias("value"))
    values = {(row["lang"], row["place"]): row["value"] for row in totals.collect()}
    langs = sorted({code for code, _ in values})
    n_classes, n_words = _CLASSES.shape[1], 1 + N_COMMON_WORDS
    means = np.array([[values[code, 1 + k] / values[code, 0] for k in range(n_classes + n_words)] for code in langs])
    means = means.reshape(len(langs), n_classes + n_words)
    return References(langs, means[:, :n_classes], means[:, n_classes:], common)


def _repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of three which the text has twice or more."""
    if len(words) < 4:
        return 0
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    mixed = codes[:-2] * np.uint64(0x9E3779B97F4A7C15) + codes[1:-1] * np.uint64(0xC2B2AE3D27D4EB4F) + codes[2:]
    mixed.sort()
    if (mixed[1:] != mixed[:-1]).all():
        return 0  # equal windows would have equal codes
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    covered, end = 0, 0
    for start, window in enumerate(windows):
        if counts[window] > 1:
            covered += start + 3 - max(start, end)
            end = start + 3
    return covered


def measure(text: str | None, lang: str | None, references: References) -> dict:
    """Every count, distance and decision for one text; a null text has no words.

    A distance is null where the text is too short to compare or its language
    has no reference, and then it rejects nothing.  A text of unknown language is
    compared with the listed ones.
    """
    near = references.near(lang)
    raw = (text or "").encode()
    words = raw.split()
    n_words = len(words)
    by_byte = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    n_chars = len(text or "")
    filled = [line for line in raw.split(b"\n") if line.strip()]
    repeated = _repeated_words(words)
    failed = n_words < MIN_WORDS or 100 * repeated > MAX_REPEATED_PERCENT * n_words
    kept, char_distance, word_distance = not failed, None, None
    if near and n_chars >= MIN_CHARS_TO_COMPARE:
        char_distance = float(distances(_shares(_CLASSES.T @ by_byte), references.chars[near]).min())
        kept = kept and char_distance <= MAX_CHAR_DISTANCE
    if near and n_words >= MIN_WORDS_TO_COMPARE:
        counts = Counter(words)
        apart = distances(np.array([_word_shares(counts, n_words, references.common[references.langs[k]]) for k in near]), references.words[near])
        word_distance = float(apart.min())
        kept = kept and bool((apart <= references.word_limits[near]).any())
    return {
        "n_words": n_words,
        "word_chars": n_chars - int(by_byte[_SPACES].sum()),
        "n_symbols": int(by_byte[_SYMBOLS].sum()),
        "n_dup_lines": len(filled) - len(set(filled)),
        "n_repeat_words": repeated,
        "char_distance": char_distance,
        "word_distance": word_distance,
        "base_failed": failed,
        "kept": kept,
    }


_RESULT = (
    "struct<n_words: bigint, word_chars: bigint, n_symbols: bigint, n_dup_lines: bigint, n_repeat_words: bigint, "
    "char_distance: double, word_distance: double, base_failed: boolean, kept: boolean>"
)


def quality(text: Column, lang: Column, references: References) -> Column:
    """A struct column with the counts, distances and verdict of each text."""

    @F.arrow_udf(_RESULT)
    def judge(texts: pa.Array, langs: pa.Array) -> pa.Array:
        kinds = {"char_distance": pa.float64(), "word_distance": pa.float64(), "base_failed": pa.bool_(), "kept": pa.bool_()}
        names = [part.split(":")[0].strip() for part in _RESULT[7:-1].split(",")]
        kind = pa.struct([(name, kinds.get(name, pa.int64())) for name in names])
        return pa.array((measure(value.as_py(), lang, references) for value, lang in zip(texts, langs.to_pylist())), kind)

    return judge(text, lang)


def quality_report(docs: DataFrame) -> DataFrame:
    """One row per document with its counts and verdict, whatever columns ``docs`` has besides."""
    references = language_references(docs)
    return docs.select("doc_id", quality(F.col("text"), F.col("lang"), references).alias("quality")).select("doc_id", "quality.*")


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, with all their columns; no row is moved between tasks."""
    references = language_references(docs)
    return docs.where(quality(F.col("text"), F.col("lang"), references)["kept"])
