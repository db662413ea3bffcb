"""Benchmark decontamination with a suffix automaton of the test items.

The automaton knows every run of words of every item.  A training text is read word by
word; the state says how long a run that ends here also stands in an item.  Ten words or
more are a hit, and so is the whole of an item that has fewer.

An automaton holds a bounded number of item words.  A larger benchmark makes several,
and the texts are read once for each.
"""

from __future__ import annotations

import pickle
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainpulse.llm.tables import stored
from chainpulse.llm.words import WordSlice, word_slices

#: Item words in a row that count as a hit.
WINDOW = 10
#: Documents with a larger share of hit words are removed whole.
MAX_COVERAGE = 0.5
#: Item words in one automaton; its tables then take some ten megabytes.
WORDS_PER_AUTOMATON = 100_000
_PIECE_WORDS = 10_000
_WORD = re.compile("[0-9A-Za-z\u0080-\U0010ffff]+")
_HITS = "struct<n_words: bigint, spans: array<struct<start: int, end: int>>, items: array<string>>"


def _item_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word hashes of each item, long ones in pieces that overlap by a window less one word."""
    for batch in batches:
        for s in word_slices(batch["text"], lower=True, terms=True):
            for i in range(s.n_texts):
                words = s.hashes[s.bounds[i] : s.bounds[i + 1]]
                cuts = range(0, max(len(words) - WINDOW + 1, min(len(words), 1)), _PIECE_WORDS)
                pieces = [words[at : at + _PIECE_WORDS + WINDOW - 1] for at in cuts]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([batch["item"][s.first + i].as_py()] * len(pieces), pa.string()),
                     pa.array([len(p) for p in pieces], pa.int32()), pa.array([p.tobytes() for p in pieces], pa.binary())],
                    ["item", "n_words", "words"])


class _Runs:
    """A suffix automaton while it grows: per state its steps, its longest run and the state of shorter endings."""

    def __init__(self) -> None:
        self.steps: list[dict[int, int]] = [{}]
        self.link, self.size = [-1], [0]

    def _state(self, size: int, steps: dict[int, int], link: int) -> int:
        self.steps.append(steps)
        self.size.append(size)
        self.link.append(link)
        return len(self.size) - 1

    def _exactly(self, before: int, word: int) -> int:
        """The state whose longest run is that of ``before`` and ``word``, split off if it has none of its own."""
        state = self.steps[before][word]
        if self.size[state] == self.size[before] + 1:
            return state
        own = self._state(self.size[before] + 1, dict(self.steps[state]), self.link[state])
        self.link[state] = own
        while before >= 0 and self.steps[before].get(word) == state:
            self.steps[before][word] = own
            before = self.link[before]
        return own

    def add(self, words: list[int]) -> None:
        last = 0
        for word in words:
            if word in self.steps[last]:
                last = self._exactly(last, word)
                continue
            new, before = self._state(self.size[last] + 1, {}, 0), last
            while before >= 0 and word not in self.steps[before]:
                self.steps[before][word] = new
                before = self.link[before]
            if before >= 0:
                self.link[new] = self._exactly(before, word)
            last = new


def _tables(items: list[str | None], sequences: list[np.ndarray]) -> dict:
    """The automaton of the sequences as arrays, with the items that hold each window."""
    vocabulary = np.unique(np.concatenate([np.zeros(0, dtype=np.uint64), *sequences]))
    numbered = [np.searchsorted(vocabulary, s).tolist() for s in sequences]
    runs = _Runs()
    for words in numbered:
        runs.add(words)
    size, link = runs.size, runs.link
    window = [0] * len(size)
    for state in sorted(range(1, len(size)), key=size.__getitem__):
        if size[state] >= WINDOW:
            window[state] = state if size[link[state]] < WINDOW else window[link[state]]
    holders: dict[int, set[int]] = {}
    whole = set()
    for item, words in enumerate(numbered):
        state = 0
        for n, word in enumerate(words, 1):
            state = runs.steps[state][word]
            if n >= WINDOW:
                holders.setdefault(window[state], set()).add(item)
        if len(words) < WINDOW:
            whole.add(state)
            holders.setdefault(state, set()).add(item)
    short = [0] * len(size)  # the nearest ending that is a whole short item
    for state in sorted(range(1, len(size)), key=size.__getitem__):
        short[state] = state if state in whole else short[link[state]]
    pairs = {(a, b) for words in numbered for a, b in zip(words, words[1:], strict=False)}
    n = len(vocabulary)
    return {
        "vocabulary": vocabulary, "pairs": np.array(sorted(a * n + b for a, b in pairs), dtype=np.int64),
        "keys": np.array([s * n + w for s, steps in enumerate(runs.steps) for w in steps], dtype=np.int64),
        "states": np.array([t for steps in runs.steps for t in steps.values()], dtype=np.int64),
        "size": np.array(size), "link": np.array(link), "window": np.array(window), "short": np.array(short),
        "holders": {state: sorted(found) for state, found in holders.items()}, "items": items,
        "shortest": min([WINDOW, *map(len, sequences)])}


def _build(table: pa.Table) -> pa.Table:
    sequences = [np.frombuffer(w, dtype=np.uint64) for w in table["words"].to_pylist()]
    return pa.table({"part": table["part"][:1], "tables": [pickle.dumps(_tables(table["item"].to_pylist(), sequences))]})


class _Reader:
    """Reads texts through one automaton."""

    def __init__(self, tables: dict):
        self.vocabulary, self.pairs, self.shortest = tables["vocabulary"], tables["pairs"], tables["shortest"]
        self.steps = dict(zip(tables["keys"].tolist(), tables["states"].tolist(), strict=True))
        self.size, self.link, self.window, self.short = (tables[c].tolist() for c in ("size", "link", "window", "short"))
        self.holders, self.items = tables["holders"], tables["items"]

    def stretches(self, s: WordSlice) -> Iterator[tuple[int, list[int]]]:
        """First word and word numbers of every stretch whose neighbouring words are neighbours in some item too.

        All hits lie in such stretches, so the rest of a text needs no word-by-word reading.
        """
        n = len(self.vocabulary)
        if not n or not len(s.hashes):
            return
        word = np.minimum(np.searchsorted(self.vocabulary, s.hashes), n - 1)
        known = self.vocabulary[word] == s.hashes
        joined = np.zeros(len(word) + 1, dtype=bool)  # joined[i]: words i - 1 and i belong together
        both = np.flatnonzero(known[1:] & known[:-1]) + 1
        if len(self.pairs):
            pair = word[both - 1] * n + word[both]
            at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
            joined[both[self.pairs[at] == pair]] = True
        joined[s.bounds] = False
        starts, ends = np.flatnonzero(known & ~joined[:-1]), np.flatnonzero(known & ~joined[1:]) + 1
        enough = ends - starts >= self.shortest
        for a, b in zip(starts[enough].tolist(), ends[enough].tolist(), strict=True):
            yield a, word[a:b].tolist()

    def hits(self, words: list[int]) -> Iterator[tuple[int, int, int]]:
        """Start, end and state of each window that occurs in the words."""
        n, state, length = len(self.vocabulary), 0, 0
        for end, word in enumerate(words, 1):
            while (after := self.steps.get(state * n + word)) is None:  # every word here has a step from the start
                state = self.link[state]
                length = self.size[state]
            state, length = after, length + 1
            if length >= WINDOW:
                yield end - WINDOW, end, self.window[state]
            ending = self.short[state if length == self.size[state] else self.link[state]]
            while ending:
                yield end - self.size[ending], end, ending
                ending = self.short[self.link[ending]]


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and adjoining spans as one, in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


def find_items(docs: DataFrame, benchmark: DataFrame, text: str = "text", into: str = "contamination") -> DataFrame:
    """Adds one struct column ``into``, replacing one of that name, that says which test items a text repeats.

    ``benchmark`` has (item_id, text).  Fields: ``n_words``; ``spans``, the word positions
    (from 0, end excluded) of all hits, merged; ``items``, the ids as text of all items with a
    window in the document, each once and in order.  A-Z count as a-z, and ASCII punctuation
    separates words.  Null and empty texts have no words, items without words match nothing,
    and a null ``item_id`` gives spans but no entry in ``items``.  Repeated rows get equal
    results, and other columns pass through.
    """
    spark = docs.sparkSession
    pieces = stored(benchmark.select(F.col("item_id").cast("string").alias("item"), "text").distinct()
                    .mapInArrow(_item_pieces, "item string, n_words int, words binary"), "item-words")
    n_parts = -(-(pieces.agg(F.sum("n_words")).first()[0] or 0) // WORDS_PER_AUTOMATON)
    automata = stored(pieces.withColumn("part", F.pmod(F.xxhash64("item", "words"), F.lit(max(n_parts, 1))).cast("int"))
                      .groupBy("part").applyInArrow(_build, "part int, tables binary"), "automata")
    names = {c: f"_c{i}" for i, c in enumerate(docs.columns)}
    found = docs.select(*(F.col(f"`{c}`").alias(n) for c, n in names.items())).withColumn("_hits", F.lit(None).cast(_HITS))
    schema, read = found.schema, names[text]

    def reading(tables):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            reader = _Reader(tables.value)
            for batch in batches:
                hits = batch["_hits"].to_pylist()
                for s in word_slices(batch[read], lower=True, terms=True):
                    spans: dict[int, list[tuple[int, int]]] = {}
                    states: dict[int, set[int]] = {}
                    for first, words in reader.stretches(s):
                        i = int(np.searchsorted(s.bounds, first, "right")) - 1
                        for start, end, state in reader.hits(words):
                            offset = first - int(s.bounds[i])
                            spans.setdefault(i, []).append((offset + start, offset + end))
                            states.setdefault(i, set()).add(state)
                    for i, n_words in enumerate(np.diff(s.bounds).tolist()):
                        before = hits[s.first + i] or {"spans": [], "items": []}
                        items = {reader.items[x] for state in states.get(i, ()) for x in reader.holders[state]} - {None}
                        hits[s.first + i] = {
                            "n_words": n_words, "items": sorted(items.union(before["items"])),
                            "spans": [{"start": a, "end": b} for a, b in _merged(
                                [(x["start"], x["end"]) for x in before["spans"]] + spans.get(i, []))]}
                at = batch.schema.get_field_index("_hits")
                yield batch.set_column(at, batch.schema.field(at), pa.array(hits, batch.schema.field(at).type))
        return run

    for part in range(max(n_parts, 1)):
        if part:
            found = stored(found, "read-texts")
        row = automata.filter(F.col("part") == part).first()  # one automaton, of bounded size
        tables = pickle.loads(row["tables"]) if row else _tables([], [])
        found = found.mapInArrow(reading(spark.sparkContext.broadcast(tables)), schema)
    return found.select(*(F.col(n).alias(c) for c, n in names.items() if c != into), F.col("_hits").alias(into))


def _cut(text: str, spans: list[dict]) -> str:
    """The text without the words of the spans and what stands between them and the next word."""
    starts = [m.start() for m in _WORD.finditer(text)] + [len(text)]
    kept, at = [], 0
    for span in spans:
        kept.append(text[at : starts[span["start"]]])
        at = starts[span["end"]]
    return "".join([*kept, text[at:]])


def decontaminate(docs: DataFrame, benchmark: DataFrame, max_coverage: float = MAX_COVERAGE) -> DataFrame:
    """The documents without the passages that they share with test items.

    Every hit of ``find_items`` is cut out of ``text``; a document of whose words more than
    ``max_coverage`` are hit is removed.  Texts without a hit, null ones included, stay as they
    are, and so do all other columns.
    """
    names = {c: f"_c{i}" for i, c in enumerate(docs.columns)}
    found = find_items(docs.select(*(F.col(f"`{c}`").alias(n) for c, n in names.items())), benchmark, names["text"], "_found")
    few = found.filter(_n_hit("_found") <= max_coverage * F.col("_found.n_words"))
    text = names["text"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [x["spans"] for x in batch["_found"].to_pylist()]
            texts = [_cut(t.as_py(), s) if s else t.as_py() for t, s in zip(batch[text], spans, strict=True)]
            at = batch.schema.get_field_index(text)
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    return few.mapInArrow(cut, few.schema).select(*(F.col(n).alias(c) for c, n in names.items()))


def _n_hit(found: str):
    return F.aggregate(f"{found}.spans", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])


def contamination_digests(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: its words, how many are hit, and the number and a digest of the items it repeats."""
    found = find_items(docs.select("doc_id", "text"), benchmark)
    return found.select(
        "doc_id", "contamination.n_words", _n_hit("contamination").alias("n_hit"),
        F.size("contamination.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("contamination.items", ","), 256).alias("items_sha256"),
        (F.size("contamination.spans") > 0).alias("contaminated"))
