from __future__ import annotations

import random
import re

import pytest

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, quality string, _doc int, copy string"


def prose(seed: int, n: int) -> list[str]:
    """Invented words; frequent ones recur, as in real text."""
    r = random.Random(seed)
    return [r.choice(("the", "of", "and", "to")) if r.random() < 0.4 else f"w{r.randrange(3000)}é" for _ in range(n)]


@pytest.fixture(scope="session")
def texts() -> list[tuple[int | None, str | None]]:
    """Documents made up for these tests: copies, near copies, shared passages, odd and empty ones."""
    base, shared = prose(1, 400), prose(2, 80)
    rows: list[tuple[int | None, str | None]] = [(i, " ".join(base)) for i in (5, 3, 9, 9)]
    for i in range(20, 32):  # one word in 400 changed: near copies of one another
        rows.append((i, " ".join([*base[: 10 * i], f"changed{i}", *base[10 * i + 1 :]])))
    for i in range(40, 46):
        rows.append((i, "\n".join((" ".join(prose(i, 60)), " ".join(shared), " ".join(prose(i + 50, 45))))))
    rows += [(60, None), (61, ""), (62, " \t\n\x0b\x0c\r "), (63, "one two"), (64, "one two"), (None, " ".join(base)),
             (None, None), (65, "again and again " * 70), (66, "line\n" * 30), (67, "\n  " + " ".join(shared) + "  \n"),
             (68, " ".join(prose(68, 9000))), (70, "a\u00a0b \u2003 c # $ % & | < > *"), (70, "another text, same id")]
    return rows


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The documents with further columns, some named like those that operators make."""
    return spark.createDataFrame(
        [(i, t, "en", ("big", "small", None)[0 if k % 4 else k // 4 % 3], len(t or ""), "mine", k, "own")
         for k, (i, t) in enumerate(texts)], SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
