"""Decontamination and lexical search against brute force, on texts made up for these tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pytest

from chainpulse.llm import decontamination, lexical

TERM = re.compile("[0-9A-Za-z\u0080-\U0010ffff]+")
LAST = (1 << 63) - 1


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in TERM.findall(text or "")]


@pytest.fixture(scope="module")
def items():
    r = random.Random(5)
    long = [" ".join(r.choice("abcdeé") * r.randrange(1, 3) for _ in range(n)) for n in (12, 10, 30, 400, 11, 14)]
    return [*enumerate(long), (20, "Short item"), (21, "item"), (22, "short ITEM, of nine words: one two three four five"), (23, ""), (24, None),
            (25, "..."), (26, long[0]), (2, long[2]), (27, "x y z " * 8), (None, "words of an item without an id are found all the same here"),
            (3, "a second text of item number three with more than ten words in it")]


@pytest.fixture(scope="module")
def training(items):
    r = random.Random(6)
    rows = [(i, " ".join(r.choice("abcdeé") * r.randrange(1, 3) for _ in range(r.randrange(300)))) for i in range(60)]
    for i in range(60, 120):
        words = [f"w{r.randrange(50)}" for _ in range(60)]
        for _ in range(r.randrange(4)):
            _, text = items[r.randrange(len(items))]
            part = (text or "").split()
            a = r.randrange(len(part) + 1)
            at = r.randrange(60)
            words[at:at] = part[a : a + r.randrange(8, 30)]
        rows.append((i, ",  ".join(words).upper() if i % 3 else "\n".join(words)))
    return [*rows, (7, rows[7][1]), (7, "other text, same id: short item"), (200, None), (201, ""), (202, "?!"), (None, items[0][1]), (203, "x y z " * 900)]


def hits(text, items):
    words, hit, found = terms(text), set(), set()
    for item, other in items:
        other = terms(other)
        size = min(len(other), decontamination.WINDOW)
        windows = {tuple(other[i : i + size]) for i in range(len(other) - size + 1)} if size else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(item)
    return words, hit, sorted(str(i) for i in found if i is not None)


@pytest.mark.parametrize("limit", [100_000, 60])
def test_items_are_found(spark, items, training, monkeypatch, limit):
    monkeypatch.setattr(decontamination, "WORDS_PER_AUTOMATON", limit * 3)
    monkeypatch.setattr(decontamination, "_PIECE_WORDS", limit)
    docs = spark.createDataFrame([(*row, "own") for row in training], "doc_id long, text string, _hits string").repartition(3)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    expected = Counter()
    for i, text in training:
        words, hit, found = hits(text, items)
        expected[i, len(words), len(hit), len(found), hashlib.sha256(",".join(found).encode()).hexdigest(), bool(hit)] += 1
    assert Counter(map(tuple, decontamination.contamination_digests(docs, benchmark).collect())) == expected
    assert sum(k[-1] for k in expected) > 20


def test_texts_lose_their_hits(spark, items, training):
    docs = spark.createDataFrame([(*row, "own") for row in training], "doc_id long, text string, _found string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    expected = Counter()
    for i, text in training:
        words, hit, _ = hits(text, items)
        if 2 * len(hit) <= len(words):
            expected[i, text if not hit else tuple(w for k, w in enumerate(words) if k not in hit), "own"] += 1
    got = decontamination.decontaminate(docs, benchmark)
    untouched = {text for _, text in training if not hits(text, items)[1]}
    assert got.columns == docs.columns
    assert Counter((i, t if t in untouched else tuple(terms(t)), x) for i, t, x in got.collect()) == expected
    assert decontamination.decontaminate(docs.limit(0), benchmark).count() == 0
    assert decontamination.decontaminate(docs, benchmark.limit(0)).count() == len(training)


def ranked(docs, items, k):
    counts = [(LAST if i is None else i, Counter(terms(t))) for i, t in docs]
    n_docs, n_terms = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    df = Counter(w for _, c in counts for w in c)
    queries = defaultdict(set)
    for item, text in items:
        queries[item].update(terms(text))
    for item, words in queries.items():
        scores = []
        for i, c in counts:
            m = 10 + 90 * c.total() * n_docs // n_terms
            scores.append((-sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 8 * m))
                                for w in words if c[w]), i))
        for rank, (score, i) in enumerate(sorted(s for s in scores if s[0])[:k], 1):
            yield item, rank, None if i == LAST else i, -score


@pytest.mark.parametrize(("postings", "per_pass"), [(4_000_000, 1_000_000), (200, 40)])
def test_search_ranks_as_brute_force(spark, items, training, monkeypatch, postings, per_pass):
    monkeypatch.setattr(lexical, "POSTINGS_PER_BLOCK", postings)
    monkeypatch.setattr(lexical, "TERMS_PER_PASS", per_pass)
    copies = [(i, training[70][1]) for i in range(300, 330)]
    docs = spark.createDataFrame([(*row, 1) for row in training + copies], "doc_id long, text string, score int").repartition(3)
    queries = spark.createDataFrame([(*row, 1) for row in items], "item_id long, text string, rank int")
    assert Counter(map(tuple, lexical.search(docs, queries).collect())) == Counter(ranked(training + copies, items, 10))


def test_search_of_nothing(spark, items, training):
    docs, queries = spark.createDataFrame(training, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    assert lexical.search(docs.limit(0), queries).count() == 0
    assert lexical.search(docs, queries.limit(0)).count() == 0


def test_reading_stops_early_only_on_proof():
    """With one rare and one frequent term, the frequent one's list isn't read to its end."""
    import numpy as np

    r = np.random.default_rng(1)
    n = 5000
    term = np.concatenate([np.zeros(40, dtype=int), np.ones(n, dtype=int)])
    doc = np.concatenate([np.arange(40) * 100, np.arange(n)])
    impact = np.concatenate([r.integers(900, 1000, 40), r.integers(1, 100, n)])
    block = lexical._Block(term, doc, impact, 2, n)
    total = np.bincount(doc, impact, n).astype(int)
    best = np.lexsort((np.arange(n), -total))[:10]
    found, score = block.best(np.array([0, 1]), 10)
    assert found.tolist() == best.tolist() and score.tolist() == total[best].tolist()
