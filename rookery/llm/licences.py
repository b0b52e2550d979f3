"""Finding licence notices in texts, whole or in part.

A suffix automaton over the words of all templates is built once per process.  A
text runs through it word by word, which gives at every place the longest run of
words that each template also has.  Long runs are chained along their template,
which counts as present where a chain covers enough of it.
"""

from __future__ import annotations

from bisect import bisect
from collections import deque
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rookery.llm.licence_texts import TEMPLATES

# Short phrases that always count, with the label each gives.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

Template = tuple[str, str]  # label and text
Run = tuple[int, int, list[int]]  # first word in the text, number of words, places in the template where it ends

# Words a run needs before it is chained, words that may lie between two runs, and the covered share that counts.
MIN_RUN = 3
MAX_GAP = 6
MIN_COVERED = 0.75

# Digits, letters (A-Z as a-z) and everything beyond ASCII are parts of words; all else separates them.
_WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_WORD_BYTES).split()


class SuffixAutomaton:
    """All runs of words of several sequences, each reachable by its words from state 0."""

    def __init__(self, sequences: list[list[bytes]]):
        self.next: list[dict[bytes, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        ends = []
        for number, words in enumerate(sequences):
            last = 0
            for place, word in enumerate(words):
                last = self._extend(last, word)
                ends.append((last, number, place))
        # Where each state's longest run ends, as (sequence, place).
        self.places: list[list[tuple[int, int]]] = [[] for _ in self.next]
        for state, number, place in ends:
            while state > 0:
                self.places[state].append((number, place))
                state = self.link[state]

    def _state(self, length: int, follows: dict[bytes, int], link: int) -> int:
        self.next.append(follows)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, before: int, word: bytes) -> int:
        """The state of the run ``before`` + ``word``, set apart from longer runs if need be."""
        state = self.next[before][word]
        if self.length[state] == self.length[before] + 1:
            return state
        shorter = self._state(self.length[before] + 1, dict(self.next[state]), self.link[state])
        self.link[state] = shorter
        while before >= 0 and self.next[before].get(word) == state:
            self.next[before][word] = shorter
            before = self.link[before]
        return shorter

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._state(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new


class LicenceScanner:
    """Finds phrases word for word, and templates whole or in part."""

    def __init__(self, phrases: dict[str, str], templates: Iterable[Template]):
        named = [*((label, text) for text, label in phrases.items()), *templates]
        sequences = [words_of(text) for _, text in named]
        self.labels = [label for label, _ in named]
        self.sizes = [len(words) for words in sequences]
        self.n_phrases = len(phrases)
        self.automaton = SuffixAutomaton(sequences)
        # Phrases that a state's run ends with: its own, and those of its shorter endings.
        self.phrases: list[list[int]] = [[] for _ in self.automaton.next]
        for state in sorted(range(1, len(self.phrases)), key=self.automaton.length.__getitem__):
            ends = self.automaton.places[state]
            own = {n for n, place in ends if n < self.n_phrases and place + 1 == self.sizes[n] == self.automaton.length[state]}
            self.phrases[state] = sorted(own.union(self.phrases[self.automaton.link[state]]))
        self.shared: dict[int, dict[int, tuple[int | None, list[int]]]] = {}  # results of _templates_at

    def _templates_at(self, state: int) -> dict[int, tuple[int | None, list[int]]]:
        """Templates that share an ending of the state's run: its length (None: the whole run) and where it ends there."""
        if state in self.shared:
            return self.shared[state]
        shared = self.shared[state] = {}
        length = None
        while state > 0 and (length is None or length >= MIN_RUN):
            here: dict[int, list[int]] = {}
            for number, place in self.automaton.places[state]:
                if number >= self.n_phrases and number not in shared:
                    here.setdefault(number, []).append(place)
            shared.update({number: (length, places) for number, places in here.items()})
            state = self.automaton.link[state]
            length = self.automaton.length[state]
        return shared

    def scan(self, words: list[bytes]) -> tuple[list[dict], list[dict], float]:
        """Phrases and templates found, with their places, and the largest covered share of any template."""
        follow, link, lengths = self.automaton.next, self.automaton.link, self.automaton.length
        phrases: list[dict] = []
        runs: dict[int, list[Run]] = {}  # by template
        growing: dict[int, tuple[int, list[int]]] = {}  # template: length and places of its run up to here
        state = length = 0

        def close(last: int, now: dict[int, tuple[int, list[int]]]) -> None:
            """Keep the runs that end with word ``last``."""
            for number, (size, places) in growing.items():
                if now.get(number, (0,))[0] != size + 1:
                    runs.setdefault(number, []).append((last - size + 1, size, places))

        for place, word in enumerate(words):
            following = follow[state].get(word)
            while following is None and state:
                state = link[state]
                length = lengths[state]
                following = follow[state].get(word)
            if following is not None:
                state, length = following, length + 1
                for number in self.phrases[state]:
                    if length >= self.sizes[number]:
                        phrases.append({"label": self.labels[number], "first_word": place - self.sizes[number] + 1, "last_word": place})
            if length >= MIN_RUN or growing:
                shared = self._templates_at(state) if length >= MIN_RUN else {}
                now = {n: (length if size is None else size, places) for n, (size, places) in shared.items()}
                close(place - 1, now)
                growing = now
        close(len(words) - 1, {})

        found, best = [], 0.0
        for number, some in runs.items():
            chains = _chains(some)
            best = max(best, chains[0][0] / self.sizes[number])
            taken: list[tuple[int, int]] = []
            for covered, first, last in chains:
                if covered < MIN_COVERED * self.sizes[number]:
                    break
                at = bisect(taken, (first, last))
                if (at == 0 or taken[at - 1][1] < first) and (at == len(taken) or last < taken[at][0]):
                    taken.insert(at, (first, last))
                    share = covered / self.sizes[number]
                    found.append({"label": self.labels[number], "first_word": first, "last_word": last, "covered": share})
        return phrases, sorted(found, key=lambda m: (m["first_word"], m["last_word"], m["label"])), best


def _chains(runs: list[Run]) -> list[tuple[int, int, int]]:
    """The best chain up to each run as (words covered, first word, last word), best first.

    Runs of a chain follow each other in text and template, with at most MAX_GAP other
    words of text between them; words that two runs share count once.  Of chains that
    cover as much, the one that starts later is taken.
    """
    best: list[tuple[int, int, int]] = []
    recent: deque[tuple[int, int, int, int]] = deque()  # (last word, last in template, covered, first word)
    for start, length, places in runs:
        last = start + length - 1
        while recent and recent[0][0] < start - 1 - MAX_GAP:
            recent.popleft()
        ends = []
        for place in places:
            covered, first = length, start
            for text_end, template_end, before, chain_start in recent:
                # Words at the front that lie before the end of the chain, in either text, are not new.
                new = min(length, last - text_end, place - template_end)
                if new > 0 and last - new - text_end <= MAX_GAP:
                    covered, first = max((covered, first), (before + new, chain_start))
            ends.append((last, place, covered, first))
            best.append((covered, first, last))
        recent.extend(ends)
    return sorted(best, key=lambda chain: (-chain[0], -chain[1], chain[2]))


@lru_cache(maxsize=2)
def _scanner(templates: tuple[Template, ...]) -> LicenceScanner:
    return LicenceScanner(PHRASES, templates)


_PHRASE = "struct<label: string, first_word: bigint, last_word: bigint>"
_MATCH = "struct<label: string, first_word: bigint, last_word: bigint, covered: double>"


def scan_licences(docs: DataFrame, templates: Iterable[Template] = TEMPLATES) -> DataFrame:
    """One row per document: doc_id, n_words, phrases, notices and best_covered.

    ``phrases`` lists every place of the fixed phrases; ``notices`` every template
    that stands in the text to at least MIN_COVERED, with its label, first and last
    word (from 0) and covered share.  Of overlapping finds of one template, the one
    that covers most is kept.  ``best_covered`` is the largest share of any template,
    also below that limit.  ``templates`` are (label, text) pairs.  A null text
    counts as empty.
    """
    templates = tuple(templates)
    n_columns = f"n_words bigint, phrases array<{_PHRASE}>, notices array<{_MATCH}>, best_covered double"
    place = [("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64())]
    kinds = [pa.int64(), pa.list_(pa.struct(place)), pa.list_(pa.struct([*place, ("covered", pa.float64())])), pa.float64()]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = _scanner(templates)
        for batch in batches:
            texts = [words_of(value.as_py()) for value in batch.column(1)]
            rows = [(len(words), *scanner.scan(words)) for words in texts]
            columns = [pa.array([row[k] for row in rows], kind) for k, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n_words", "phrases", "notices", "best_covered"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {id_type}, {n_columns}")


def licence_report(docs: DataFrame, templates: Iterable[Template] = TEMPLATES) -> DataFrame:
    """One row per document: its words, phrase places, labels and score.

    Labels are distinct, sorted and joined by commas, and empty where nothing was
    found.  The score is 1 with a phrase, else the largest covered share of a template.
    """

    def joined(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    found = scan_licences(docs, templates)
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("bigint").alias("n_base"),
        F.array_min("phrases.first_word").alias("first_word"),
        F.array_max("phrases.first_word").alias("last_word"),
        joined(F.col("phrases.label")).alias("base_labels"),
        joined(F.concat("phrases.label", "notices.label")).alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.col("best_covered")).alias("score"),
        "notices",
    )
