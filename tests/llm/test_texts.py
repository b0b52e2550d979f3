"""Quality rules and licence scans against plain versions of their counts."""

from __future__ import annotations

import random
import re
from collections import Counter

from rookery.llm import licence_texts, licences, quality
from rookery.llm.licence_texts import TEMPLATES
from tests.llm.conftest import PROSE


def test_quality_counts(odd_docs):
    found = {r.doc_id: r for r in quality.quality_report(odd_docs).collect()}
    assert len(found) == odd_docs.count()
    for doc_id, text in ((r.doc_id, r.text or "") for r in odd_docs.collect()):
        row, words = found[doc_id], re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        counts = Counter(windows)
        repeated = {k + j for k, window in enumerate(windows) if counts[window] > 1 for j in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert row.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (row.base_failed and row.kept)


def varied(k: int) -> str:
    """Prose without repeated passages, made up for the test."""
    words = [f"{w}{'aeiou'[(k + j) % 5]}" if j % 3 else w for j, w in enumerate((PROSE * 3).split())]
    return " ".join(f"{w}{chr(97 + (j * j + k) % 26)}" if j % 4 == 1 else w for j, w in enumerate(words))


def test_prose_stays_and_junk_goes(spark):
    good = [(k, varied(k), "en") for k in range(30)]
    shout = " ".join(f"{w.upper()}!!" for w in varied(50).split())
    table = " | ".join(f"q{w}x" for w in varied(51).split())
    docs = spark.createDataFrame([*good, (100, shout, "en"), (101, table, "en"), (102, None, "en"), (103, varied(3), None)], "doc_id bigint, text string, lang string")
    kept = {r.doc_id for r in quality.keep_good_documents(docs).collect()}
    assert kept == {*range(30), 103}


def test_any_language_of_the_corpus_is_judged_by_its_own_prose(spark):
    # Invented words stand for a language without a word list; its function words are every third word.
    rng = random.Random(6)
    small = "ka lo mi tu se ra no pe".split()

    def prose() -> str:
        return " ".join(rng.choice(small) if k % 3 == 0 else "".join(rng.choices("abdeiklmnorstu", k=6)) for k in range(240))

    shout = " ".join(f"{w.upper()}!!##" for w in prose().split())
    rows = [(k, prose(), "xx") for k in range(20)] + [(50, shout, "xx"), (51, prose(), "one"), (52, "too short", "zz")]
    docs = spark.createDataFrame([*rows, *((100 + k, varied(k), "en") for k in range(5))], "doc_id bigint, text string, lang string")
    kept = {r.doc_id for r in quality.keep_good_documents(docs).collect()}
    assert kept == {*range(20), 51, *range(100, 105)}


def test_distance_bounds():
    import numpy as np

    p, q = np.array([[1.0, 0.0], [0.5, 0.5]]), np.array([[0.0, 1.0], [0.5, 0.5]])
    assert quality.distances(p, q).round(9).tolist() == [1.0, 0.0]


def test_licence_phrases(odd_docs):
    found = {r.doc_id: r for r in licences.licence_report(odd_docs).collect()}
    for doc_id, text in ((r.doc_id, r.text or "") for r in odd_docs.collect()):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text)
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        starts = [
            (k, label)
            for phrase, label in licences.PHRASES.items()
            for k in range(len(words))
            if words[k : k + len(phrase.split())] == phrase.split()
        ]
        row, places = found[doc_id], [k for k, _ in starts]
        assert (row.n_words, row.n_base) == (len(words), len(starts))
        assert (row.first_word, row.last_word) == (min(places, default=None), max(places, default=None))
        assert row.base_labels == ",".join(sorted({label for _, label in starts}))
        assert set(filter(None, row.base_labels.split(","))) <= set(row.labels.split(","))
        assert 0 <= row.score <= 1


def test_notices_with_changes_are_found():
    scanner = licences.LicenceScanner(licences.PHRASES, TEMPLATES)

    def labels(text):
        phrases, notices, _ = scanner.scan(licences.words_of(text))
        return ",".join(sorted({match["label"] for match in phrases + notices}))

    assert labels("// Licensed under the Apache License, Version 2.0.") == "apache-2.0"
    assert labels("Permission is hereby granted, free of charge, to any person obtaining a copy of this program and its associated documentation files, to deal in the software without restriction") == "mit"
    assert labels("The license of the apache people is under review, version 2 says.") == ""
    assert labels("Released under the general MIT public license") == ""


def plain_matches(text: list[str], template: list[str]) -> tuple[list[tuple[int, int, int]], int]:
    """Finds of one template as (first word, last word, words covered), and the most words covered, by trying all chains."""

    def longest(last):
        for n in range(last + 1, 0, -1):
            ends = [k for k in range(n - 1, len(template)) if template[k + 1 - n : k + 1] == text[last + 1 - n : last + 1]]
            if ends:
                return n, ends
        return 0, []

    size = [longest(k) for k in range(len(text))] + [(0, [])]
    runs = [(k, n, end) for k, (n, ends) in enumerate(size[:-1]) if n >= licences.MIN_RUN and size[k + 1][0] != n + 1 for end in ends]
    best: dict[tuple[int, int, int], tuple[int, int]] = {}

    def extend(chain_end, covered, first):
        best[chain_end] = max(best.get(chain_end, (0, 0)), (covered, first))
        for last, n, end in runs:
            new = min(n, last - chain_end[0], end - chain_end[2])
            if last > chain_end[0] and new > 0 and last - new - chain_end[0] <= licences.MAX_GAP:
                extend((last, n, end), covered + new, first)

    for last, n, end in runs:
        extend((last, n, end), n, last + 1 - n)
    found = []
    for covered, first, last in sorted(((c, f, end[0]) for end, (c, f) in best.items()), key=lambda m: (-m[0], -m[1], m[2])):
        if covered >= licences.MIN_COVERED * len(template) and all(last < f or l < first for f, l, _ in found):
            found.append((first, last, covered))
    return sorted(found), max((c for c, _ in best.values()), default=0)


def test_matches_equal_those_of_trying_all_chains():
    chance = random.Random(4)
    n_found = 0
    for _ in range(400):
        letters = "abcdefgh"[: chance.randint(3, 8)]
        templates = [[chance.choice(letters) for _ in range(chance.randint(5, 12))] for _ in range(3)]
        templates.append(templates[0][1:-1] + ["z"])  # most of it lies inside another template
        text = []
        while len(text) < 30:  # pieces of templates between other words
            piece = chance.choice(templates)
            start = chance.randint(0, 2)
            text += piece[start : chance.randint(start + 2, len(piece))] + ["x"] * chance.choice([0, 0, 1, 2, 8])
        scanner = licences.LicenceScanner({}, [(str(k), " ".join(template)) for k, template in enumerate(templates)])
        _, notices, covered = scanner.scan([word.encode() for word in text])
        best = 0.0
        for k, template in enumerate(templates):
            expected, most = plain_matches(text, template)
            best = max(best, most / len(template))
            found = [(m["first_word"], m["last_word"], round(m["covered"] * len(template))) for m in notices if m["label"] == str(k)]
            assert found == expected, (text, template)
            n_found += len(found)
        assert covered == best
    assert n_found > 400


def test_whole_licence_texts_are_found_where_they_stand(spark):
    head = "Copyright someone. " + "A few words of prose stand here. " * 3
    texts = [head + licence_texts.MIT + " End.", licence_texts.ISC.replace("AUTHOR", "AUTHORS AND HOLDERS") * 2, None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r.doc_id: r for r in licences.scan_licences(docs).collect()}
    n_head, n_text = len(licences.words_of(head)), len(licences.words_of(licence_texts.MIT))
    assert (n_head, n_head + n_text - 1, 1.0) in [(m.first_word, m.last_word, m.covered) for m in found[0].notices]
    assert [m.label for m in found[1].notices].count("isc") == 2 and found[2].notices == []
    # Templates of one's own replace the given ones.
    own = licences.scan_licences(docs, [("house", "a few words of prose")]).orderBy("doc_id").first()
    assert [(m.label, m.first_word) for m in own.notices] == [("house", 2), ("house", 9), ("house", 16)]


def test_matching_runs_are_the_longest():
    """The automaton's run at every word equals the longest one found by comparing all places."""
    notices = ["a b a b c a b", "b c a a b", "c c a b"]
    automaton = licences.SuffixAutomaton([n.encode().split() for n in notices])
    words = "a b a b a b c a a b c c c a b x b c a b a b c".encode().split()
    runs = {" ".join(n.split()[i:j]).encode() for n in notices for i in range(8) for j in range(i + 1, 9)}
    state = length = 0
    for k, word in enumerate(words):
        while state and word not in automaton.next[state]:
            state = automaton.link[state]
            length = automaton.length[state]
        state, length = (automaton.next[state][word], length + 1) if word in automaton.next[state] else (0, 0)
        assert length == max((n for n in range(1, k + 2) if b" ".join(words[k + 1 - n : k + 1]) in runs), default=0)
        for number, place in automaton.places[state]:
            assert notices[number].encode().split()[place - length + 1 : place + 1] == words[k + 1 - length : k + 1]


def test_empty_tables(no_docs):
    assert quality.quality_report(no_docs).count() == 0
    assert quality.keep_good_documents(no_docs).count() == 0
    assert licences.scan_licences(no_docs).count() == 0
