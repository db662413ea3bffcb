"""Quality rules: one projection that measures each text and applies a threshold table.

Every measure is built from Spark's own functions, so texts never leave the JVM
and nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEPARATOR = r"[\x20\x09-\x0D]+"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = [
    "the", "of", "and", "to", "a", "in", "is", "that", "for", "it", "was", "on", "are", "as", "with", "be", "this",
    "le", "la", "les", "de", "des", "et", "un", "une", "est", "que", "dans", "pour", "sur", "au", "du", "en",
    "der", "die", "das", "und", "ist", "nicht", "ein", "eine", "mit", "von", "auf", "den", "für", "zu",
    "el", "los", "las", "y", "una", "por", "con", "del", "se", "es", "no",
]


@dataclass(frozen=True)
class Rule:
    """A text passes if ``low <= measure <= high``; a missing bound doesn't bind."""

    name: str
    measure: Callable[[Column], Column]
    low: float | None = None
    high: float | None = None

    def fails(self, m: Column) -> Column:
        value, out = self.measure(m), F.lit(False)
        if self.low is not None:
            out = out | (value < self.low)
        if self.high is not None:
            out = out | (value > self.high)
        return F.coalesce(out, F.lit(False))


def _share(part: str, whole: str) -> Callable[[Column], Column]:
    return lambda m: m[part] / F.greatest(m[whole], F.lit(1))


RULES = [
    Rule("word_length", _share("word_chars", "n_words"), low=2, high=15),
    Rule("symbols_per_word", _share("n_symbols", "n_words"), high=0.1),
    Rule("stop_words", lambda m: m["n_stop_words"], low=1),
    Rule("duplicate_lines", _share("n_dup_lines", "n_lines"), high=0.5),
    Rule("ellipsis_lines", _share("n_ellipsis_lines", "n_lines"), high=0.3),
]


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once per row, however often it is used."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _covered(starts: Column, size: int) -> Column:
    """Words covered by windows of ``size`` words at these ascending positions."""
    gaps = F.transform(starts, lambda p, i: F.least(F.lit(size), F.get(starts, i + 1) - p))
    return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)


def _run_keys(keys: Column, size: int, body: Callable[[Column], Column], width: int = 1) -> Column:
    """``body`` of one hash for each run of ``size`` words, from hashes of runs of ``width``.

    Two overlapping or adjoining runs make a longer one, so the width doubles each time.
    """
    if width == size:
        return body(F.slice(keys, 1, F.size(keys) - size + 1))
    shift = min(width, size - width)
    longer = F.transform(keys, lambda key, i: F.xxhash64(key, F.get(keys, i + shift)))
    return _let(longer, lambda k: _run_keys(k, size, body, width + shift))


def repeated_words(words: Column, size: int = WINDOW) -> Column:
    """Words of an array that lie in a run of ``size`` words found twice or more in it."""

    def repeated_starts(keys: Column) -> Column:
        marked = F.sort_array(F.transform(keys, lambda key, i: F.struct(key.alias("key"), i.alias("at"))))
        return _let(marked, lambda m: F.sort_array(F.transform(
            F.filter(m, lambda x, i: F.coalesce(x["key"] == F.get(m, i - 1)["key"], F.lit(False))
                     | F.coalesce(x["key"] == F.get(m, i + 1)["key"], F.lit(False))),
            lambda x: x["at"])))

    def covered(keys: Column) -> Column:
        return _let(keys, lambda k: F.when(F.size(F.array_distinct(k)) == F.size(k), F.lit(0)).otherwise(
            _let(repeated_starts(k), lambda starts: _covered(starts, size))))

    return _let(F.transform(words, lambda w: F.xxhash64(w)), lambda hashes: F.when(
        F.size(hashes) <= size, F.lit(0)).otherwise(_run_keys(hashes, size, covered)))


def _bare(word: Column) -> Column:
    """The word in lower case without one full stop or comma at its end: a sentence's ends hide no stop word."""
    end = F.right(word, F.lit(1)).isin(".", ",").cast("int")
    return F.lower(F.substr(word, F.lit(1), F.length(word) - end))


def measures(text: Column) -> Column:
    """Struct of all counts that the rules use; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, SEPARATOR), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def of_words(w: Column) -> Column:
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            repeated_words(w).cast("long").alias("n_repeat_words"),
            F.size(F.array_intersect(F.transform(w, _bare), F.array(*map(F.lit, STOP_WORDS)))).alias("n_stop_words"))

    def of_lines(x: Column) -> Column:
        return F.struct(
            F.size(x).alias("n_lines"),
            (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            F.size(F.filter(x, lambda line: line.rlike(r"(\.\.\.|…)\s*$"))).alias("n_ellipsis_lines"))

    return _let(F.struct(_let(words, of_words).alias("w"), _let(lines, of_lines).alias("l")), lambda m: F.struct(
        *(m["w"][c].alias(c) for c in ("n_words", "word_chars", "n_repeat_words", "n_stop_words")),
        *(m["l"][c].alias(c) for c in ("n_lines", "n_dup_lines", "n_ellipsis_lines")),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols")))


def _base_failed(m: Column) -> Column:
    return (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEAT_PERCENT * m["n_words"])


def _passes(m: Column, rules: list[Rule]) -> Column:
    return reduce(lambda kept, rule: kept & ~rule.fails(m), rules, ~_base_failed(m))


def judge(docs: DataFrame, text: str = "text", rules: list[Rule] = RULES, into: str = "quality") -> DataFrame:
    """Adds one struct column ``into``, replacing one of that name, with all counts and the verdict.

    Fields: the counts of ``measures``; ``base_failed`` (fewer than 20 words, or
    over 30% of words in repeated 8-word runs); ``failed``, the names of the rules
    that the text breaks; ``kept``, true if it passes all.  Each row is judged by
    itself: repeated rows get equal results, empty and null texts fail, and other
    columns pass through whatever their names.
    """
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_stop_words", "n_lines",
              "n_ellipsis_lines")

    def verdict(m: Column) -> Column:
        failed = F.array_compact(F.array(*(F.when(r.fails(m), F.lit(r.name)) for r in rules)))
        return F.struct(*(m[c].alias(c) for c in counts), _base_failed(m).alias("base_failed"), failed.alias("failed"),
                        _passes(m, rules).alias("kept"))

    return docs.withColumn(into, _let(measures(F.col(text)), verdict))


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """Counts and verdict of every document, by ``doc_id``."""
    return judge(docs.select("doc_id", "text")).select("doc_id", "quality.*")


def keep_good(docs: DataFrame, rules: list[Rule] = RULES) -> DataFrame:
    """The documents that pass, with their columns unchanged; empty and null texts fail."""
    return docs.filter(_let(measures(F.col("text")), lambda m: _passes(m, rules)))
