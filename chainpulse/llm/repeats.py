"""Substring deduplication by seeding and extending.

Seeds are winnowed anchors: of the 16-word runs in each window of 50 words, the one
with the smallest hash.  Equal windows have equal anchors, so documents are joined on
anchors alone, and text that shares none is never compared.  A seed is extended to
both sides over all windows that it anchors: first as one piece, which settles copies
and passages that match throughout, then window by window where texts diverge.
Overlapping windows add up to the maximal repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainpulse.llm.tables import stored
from chainpulse.llm.words import word_slices

#: Words in a row that count as a repeat.
MIN_WORDS = 50
_SEED_WORDS = 16
_NO_ID = (1 << 63) - 1


def _identity() -> list[Column]:
    """Rows with equal id and text are interchangeable; a null id comes after all others."""
    return [F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("_doc"), F.xxhash64("text").alias("_text")]


def _sliding_min(x: np.ndarray, size: int) -> np.ndarray:
    width = 1
    while width < size:
        shift = min(width, size - width)
        x, width = np.minimum(x[:-shift], x[shift:]), width + shift
    return x


def _batch(columns: dict[str, np.ndarray | pa.Array]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns.values()],
                                      list(columns))


def _seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per stretch of windows with the same anchor: its first window, their number, a hash of all its words."""
    for batch in batches:
        doc, text = (batch[c].to_numpy() for c in ("_doc", "_text"))
        for s in word_slices(batch["text"]):
            at, _ = s.windows(MIN_WORDS)
            if not len(at):
                continue
            every = np.arange(len(s.hashes) - _SEED_WORDS + 1)
            anchors = _sliding_min(s.run_hashes(every, every + _SEED_WORDS), MIN_WORDS - _SEED_WORDS + 1)[at]
            new = np.ones(len(at), dtype=bool)
            new[1:] = (anchors[1:] != anchors[:-1]) | (at[1:] != at[:-1] + 1)
            first = np.flatnonzero(new)
            count = np.diff(np.append(first, len(at)))
            start, row = at[first], np.searchsorted(s.bounds, at[first], "right") - 1
            yield _batch({
                "anchor": anchors[first].view(np.int64),
                "stretch": s.run_hashes(start, start + count + MIN_WORDS - 1).view(np.int64),
                "_doc": doc[s.first + row], "_text": text[s.first + row],
                "start": (start - s.bounds[row]).astype(np.int32), "windows": count.astype(np.int32)})


def _window_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per window of the listed stretches."""
    for batch in batches:
        lists = batch["stretches"].to_pylist()
        doc, text = (batch[c].to_numpy() for c in ("_doc", "_text"))
        for s in word_slices(batch["text"]):
            parts = [(s.first + i, x["anchor"], s.bounds[i] + x["start"], x["windows"])
                     for i in range(s.n_texts) for x in lists[s.first + i]]
            row, anchor, start, count = (np.array(c, dtype=np.int64) for c in zip(*parts, strict=True))
            begin = np.cumsum(count) - count
            at = np.arange(count.sum()) + np.repeat(start - begin, count)
            row = np.repeat(row, count)
            yield _batch({
                "anchor": np.repeat(anchor, count), "window": s.run_hashes(at, at + MIN_WORDS).view(np.int64),
                "_doc": doc[row], "_text": text[row], "start": (at - s.bounds[row - s.first]).astype(np.int32)})


def repeated_windows(docs: DataFrame) -> DataFrame:
    """Runs of 50-word windows that also start in a document with a smaller id: _doc, _text, start, windows.

    What is known of each anchor is stored before rows are joined with it.  The join then sends a
    small table to all tasks, or splits the partition of a passage that very many documents have.
    """
    texts = docs.select(*_identity(), "text")
    seeds = stored(texts.mapInArrow(
        _seeds, "anchor long, stretch long, _doc long, _text long, start int, windows int"), "seeds")
    shared = stored(seeds.groupBy("anchor")
              .agg(F.min("_doc").alias("a"), F.max("_doc").alias("b"),
                   (F.min("stretch") != F.max("stretch")).alias("differs"))
              .filter("a < b").select("anchor", "differs"), "shared-anchors")
    met = stored(seeds.join(shared, "anchor"), "met-seeds")
    sources = stored(met.groupBy("anchor", "stretch").agg(F.min("_doc").alias("source")), "sources")
    met = met.join(sources, ["anchor", "stretch"])
    whole = met.filter("source < _doc").select("_doc", "_text", "start", "windows")

    # Other documents' stretches follow their source, so only sources need comparing window by window.
    open_ends = (met.filter("source = _doc AND differs").groupBy("_doc", "_text")
                 .agg(F.collect_set(F.struct("anchor", "start", "windows")).alias("stretches")))
    windows = stored(texts.join(open_ends, ["_doc", "_text"]).mapInArrow(
        _window_rows, "anchor long, window long, _doc long, _text long, start int"), "windows")
    first = stored(windows.groupBy("anchor", "window").agg(F.min("_doc").alias("source"), F.max("_doc").alias("last"))
             .filter("source < last").drop("last"), "first-windows")
    partial = (windows.join(first, ["anchor", "window"]).filter("source < _doc")
               .select("_doc", "_text", "start", F.lit(1).alias("windows")))
    return whole.unionByName(partial)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Takes the words of the listed windows out of each text; other characters stay as they are."""
    for batch in batches:
        spans, texts = batch["_spans"].to_pylist(), batch["text"].to_pylist()
        total, removed = np.zeros(len(texts), dtype=np.int64), np.zeros(len(texts), dtype=np.int64)
        for s in word_slices(batch["text"]):
            total[s.first : s.first + s.n_texts] = np.diff(s.bounds)
            for i in range(s.n_texts):
                row, base, end = s.first + i, s.bounds[i], s.bounds[i + 1]
                if not spans[row]:
                    continue
                steps = np.zeros(end - base + 1, dtype=np.int64)
                start, count = np.array([(x["start"], x["windows"]) for x in spans[row]], dtype=np.int64).T
                np.add.at(steps, start, 1)
                np.add.at(steps, start + count + MIN_WORDS - 1, -1)
                gone = np.cumsum(steps[:-1]) > 0
                removed[row] = gone.sum()
                edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]))).reshape(-1, 2)
                data, kept, at = texts[row].encode(), [], 0
                origin = s.starts[base] - (len(data) - len(data.lstrip(b" \t\n\x0b\x0c\r")))
                for a, b in edges:
                    kept.append(data[at : s.starts[base + a] - origin])
                    at = s.starts[base + b] - origin if base + b < end else len(data)
                texts[row] = b"".join([*kept, data[at:]]).decode()
        columns = dict(zip(batch.schema.names, batch.columns, strict=True))
        yield _batch(columns | {"text": pa.array(texts, pa.string()), "_words": total, "_removed": removed})


def cut_repeats(docs: DataFrame, counts: bool = False) -> DataFrame:
    """The documents without the words that an earlier document has in a run of 50 or more.

    A word goes if some window of 50 consecutive words covers it whose words also stand
    in a row in a document with a smaller ``doc_id``; all windows are judged on the
    texts as given.  A null id counts as the greatest.  Rows that share an id don't take
    words from each other.  Texts under 50 words, empty and null texts stay as they are,
    and so do all other columns.  ``counts`` adds n_words and n_removed, replacing
    columns of these names.
    """
    spans = (repeated_windows(docs.select("doc_id", "text")).groupBy("_doc", "_text")
             .agg(F.collect_set(F.struct("start", "windows")).alias("_spans")))
    rest = [c for c in docs.columns if c not in ("text", *(("n_words", "n_removed") if counts else ()))]
    names = {c: f"_c{i}" for i, c in enumerate(rest)}
    joined = (docs.select(*(F.col(f"`{c}`").alias(n) for c, n in names.items()), "text", *_identity())
              .join(spans, ["_doc", "_text"], "left").drop("_doc", "_text"))
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in joined.schema)
    done = joined.mapInArrow(_cut, f"{kinds}, _words long, _removed long")
    own = [F.col("text") if c == "text" else F.col(names[c]).alias(c) for c in docs.columns if c == "text" or c in names]
    return done.select(*own, *([F.col("_words").alias("n_words"), F.col("_removed").alias("n_removed")] * counts))


def repeat_digests(docs: DataFrame) -> DataFrame:
    """Per document: n_words, n_removed, and the SHA-256 of the kept words joined by single spaces."""
    words = F.array_remove(F.split(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+"), "")
    return cut_repeats(docs.select("doc_id", "text"), counts=True).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.array_join(words, " "), 256).alias("kept_sha256"))


def with_lengths(docs: DataFrame) -> DataFrame:
    """Brings ``n_chars`` up to date with the text, where there is such a column."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.coalesce(F.length("text"), F.lit(0)).cast(docs.schema["n_chars"].dataType))
