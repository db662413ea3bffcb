"""Near-duplicate documents: a Jaccard join on word n-grams along chosen paths.

Each text is a set of five-word shingles, sketched by 64 minima.  A run samples a few
tokens of each sketch, at a rate of 1 / threshold per set, and sets that chose the same
token meet in a bucket.  Large buckets are split again by further samples, which pairs
below the threshold rarely survive, until they are small enough to be compared by brute
force.  Runs are repeated until a pair at the threshold is found with the wanted
probability.

What meets this way only proposes groups.  Within a group the whole shingle sets are
compared, so every link that is reported is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainpulse.llm.components import components
from chainpulse.llm.tables import stored
from chainpulse.llm.words import WORD_PATTERN, WordSlice, mix, word_slices

SHINGLE = 5
THRESHOLD = 0.8
#: Chance to find a pair that is just at the threshold and lies in the most crowded buckets.
RECALL = 0.999
_NO_ID = (1 << 63) - 1
_BINS = 64
_SPLITS = 6
#: Samples of the first split: more of them cost crowded buckets only, more runs cost every text.
_FIRST_SAMPLES = 4
_BUCKET = 128
_BLOCK = 512
#: Shingles, 8 bytes each, that a block of texts holds on average at most.
_BLOCK_SHINGLES = 4_000_000
#: Proposed sets whose identities, some 40 bytes each, are sent to all tasks instead of shuffling all texts.
_SENT_TO_ALL = 1_000_000
#: Five standard deviations of a 64-minima estimate near the threshold.
_SLACK = 0.25


def _identity() -> list[Column]:
    """Rows with equal id and text are copies of one another; a null id comes after all others."""
    return [F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("_doc"), F.xxhash64("text").alias("_text")]


def runs_for(recall: float, threshold: float = THRESHOLD) -> int:
    """Runs needed for a pair at the threshold that must agree once and after each split.

    All runs sample the same two sketches, so the chance is a mean over the number of
    minima that the pair has in common.
    """
    common = np.arange(_BINS + 1)
    weight = np.array([math.comb(_BINS, m) * threshold**m * (1 - threshold) ** (_BINS - m) for m in common.tolist()])
    rate, chance = min(1.0, 1 / (threshold * _BINS)), np.ones(_BINS + 1)
    for samples in [1] * (_SPLITS - 1) + [_FIRST_SAMPLES, 1]:
        chance = 1 - (1 - rate * chance) ** (common * samples)
    runs = 1
    while weight @ (1 - chance) ** runs > 1 - recall:
        runs += 1
    return runs


def _shingles(s: WordSlice) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of all texts, each as its text's number in 12 bits and 52 bits of hash, sorted.

    A text of one to four words is one shingle.
    """
    at, hashes = s.windows(SHINGLE)
    row = np.searchsorted(s.bounds, at, "right") - 1
    count = np.diff(s.bounds)
    short = np.flatnonzero((count > 0) & (count < SHINGLE))
    hashes = np.concatenate([hashes, s.run_hashes(s.bounds[short], s.bounds[short + 1])])
    row = np.concatenate([row, short]).astype(np.uint64)
    codes = np.unique(row << np.uint64(52) | hashes >> np.uint64(12))
    starts = np.searchsorted(codes, np.arange(s.n_texts, dtype=np.uint64) << np.uint64(52))
    return codes, np.append(starts, len(codes))  # one more text than 12 bits can number has no code to search for


def _chosen(tokens: np.ndarray, seeds: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows and codes of the tokens that each seed samples from each sketch."""
    codes = mix(tokens ^ seeds[:, None])
    rate = 1 / (threshold * np.maximum(1, (tokens != 0).sum(axis=1)))
    rows, columns = np.nonzero((tokens != 0) & (codes < (np.minimum(rate, 1) * (2.0**64 - 2048)).astype(np.uint64)[:, None]))
    return rows, mix(codes[rows, columns])


def _tokens(sketches: np.ndarray) -> np.ndarray:
    """Minima made different between bins; 0 where a bin is empty."""
    bins = np.arange(1, _BINS + 1, dtype=np.uint64) << np.uint64(32)
    return np.where(sketches != 0, sketches | bins, np.uint64(0))


def _sketch_column(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype="<u4").reshape(-1, _BINS)


def _lists(rows: np.ndarray, values: np.ndarray, n: int) -> pa.Array:
    order = np.argsort(rows, kind="stable")
    offsets = np.searchsorted(rows[order], np.arange(n + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values[order].view(np.int64)))


def _sketched(runs: int, threshold: float):
    """Per text with words: a fingerprint of its shingle set, the set's sketch and first buckets."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seeds = mix(np.arange(1, runs + 1, dtype=np.uint64))
        for batch in batches:
            doc, text = batch["_doc"], batch["_text"]
            for s in word_slices(batch["text"]):
                codes, edges = _shingles(s)
                full = np.flatnonzero(np.diff(edges))
                if not len(full):
                    continue
                hashes = codes & np.uint64((1 << 52) - 1)
                marks = np.add.reduceat(mix(hashes + np.uint64(1)), edges[full])
                sketches = np.zeros((s.n_texts, _BINS), dtype=np.uint32)
                first = np.flatnonzero(np.diff(codes >> np.uint64(46), prepend=np.uint64(1 << 63)))
                cell = (codes[first] >> np.uint64(46)).astype(np.int64)
                sketches.reshape(-1)[cell] = (codes[first] >> np.uint64(14)).astype(np.uint32) | np.uint32(1)
                sketches = sketches[full]
                tokens = _tokens(sketches)
                found = [_chosen(tokens, np.full(len(full), seed), threshold) for seed in seeds]
                rows, nodes = (np.concatenate(x) for x in zip(*found, strict=True))
                take = pa.array(s.first + full)
                yield pa.RecordBatch.from_arrays(
                    [doc.take(take), text.take(take), pa.array(mix(marks).view(np.int64)), pa.array(np.diff(edges)[full]),
                     pa.array([x.tobytes() for x in sketches.astype("<u4")], pa.binary()), _lists(rows, nodes, len(full))],
                    ["_doc", "_text", "set", "size", "sketch", "nodes"])

    return of


def _split(threshold: float):
    """Follows each member of a crowded bucket along further samples; gives the buckets of every split on its way."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        again = mix(np.arange(1, _FIRST_SAMPLES + 1, dtype=np.uint64))
        for batch in (b.slice(i, _BLOCK) for b in batches for i in range(0, b.num_rows, _BLOCK)):
            tokens = _tokens(_sketch_column(batch["sketch"]))
            rows = np.repeat(np.arange(len(tokens)), _FIRST_SAMPLES)
            nodes = (batch["node"].to_numpy().view(np.uint64)[:, None] ^ again).reshape(-1)
            for depth in range(1, _SPLITS + 1):
                kept, chosen = _chosen(tokens[rows], nodes, threshold)
                rows, parents, nodes = rows[kept], nodes[kept], chosen
                yield pa.RecordBatch.from_arrays(
                    [batch["set"].take(pa.array(rows)), pa.array(nodes.view(np.int64)), pa.array(parents.view(np.int64)),
                     pa.array(np.full(len(rows), depth, dtype=np.int32))],
                    ["set", "node", "parent", "depth"])

    return of


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest row that each of ``n`` rows is connected with through pairs (a, b)."""
    root = np.arange(n)
    while True:
        least = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _compared(threshold: float):
    """Brute force over small buckets, which come in order; gives links of members to one of their like."""

    def links(sets: np.ndarray, nodes: np.ndarray, sketches: np.ndarray) -> pa.RecordBatch:
        pairs = [np.zeros((2, 0), dtype=np.int64)]
        for step in range(1, len(nodes)):
            at = np.flatnonzero(nodes[step:] == nodes[:-step])
            if not len(at):
                break
            x, y = sketches[at], sketches[at + step]
            alike = ((x == y) & (x != 0)).sum(axis=1) >= (threshold - _SLACK) * ((x | y) != 0).sum(axis=1)
            pairs.append(np.stack([at[alike], at[alike] + step]))
        root = _roots(len(nodes), *np.concatenate(pairs, axis=1))
        other = np.flatnonzero(root != np.arange(len(root)))
        return pa.RecordBatch.from_arrays([pa.array(sets[other]), pa.array(sets[root[other]])], ["a", "b"])

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            if not batch.num_rows:
                continue
            now = (batch["set"].to_numpy(), batch["node"].to_numpy(), _sketch_column(batch["sketch"]))
            if rest:
                now = tuple(np.concatenate(x) for x in zip(rest, now, strict=True))
            cut = np.searchsorted(now[1], now[1][-1])  # the last bucket may go on
            rest = tuple(x[cut:] for x in now)
            if cut:
                yield links(*(x[:cut] for x in now))
        if rest:
            yield links(*rest)

    return of


def _proposed_links(sets: DataFrame, threshold: float) -> DataFrame:
    """Links (a, b) between shingle sets that met and look alike."""
    members = sets.select("set", F.explode("nodes").alias("node"))
    sizes = members.groupBy("node").agg(F.count("*").alias("n")).filter("n > 1")
    met = members.join(sizes, "node")
    sketches = sets.select("set", "sketch")
    deep = stored(met.filter(F.col("n") > _BUCKET).join(sketches, "set").select("set", "sketch", "node").mapInArrow(
        _split(threshold), "set long, node long, parent long, depth int"), "split")
    buckets = stored(deep.groupBy("node").agg(F.count("*").alias("n"), F.min("set").alias("b"), F.first("parent").alias("parent"),
                                              F.first("depth").alias("depth")).filter("n > 1"), "buckets")
    # A bucket is compared as soon as it is small: its own parts need no further look.
    crowded = buckets.filter(F.col("n") > _BUCKET)
    small = buckets.filter(F.col("n") <= _BUCKET)
    reached = small.filter("depth = 1").select("node").unionByName(
        small.filter("depth > 1").join(crowded.select(F.col("node").alias("parent")), "parent", "left_semi").select("node"))
    compared = (met.filter(F.col("n") <= _BUCKET).select("set", "node").unionByName(deep.join(reached, "node").select("set", "node"))
                .join(sketches, "set"))
    # Only near copies stay together through all splits: they go on to the exact comparison as they are.
    crowds = (deep.filter(F.col("depth") == _SPLITS).join(crowded.filter(F.col("depth") == _SPLITS).select("node", "b"), "node")
              .select(F.col("set").alias("a"), "b"))
    return (compared.select("set", "sketch", "node").repartition("node").sortWithinPartitions("node")
            .mapInArrow(_compared(threshold), "a long, b long").unionByName(crowds))


def _with_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replaces texts by their shingles, 8 bytes each."""
    for batch in batches:
        out: list[bytes] = []
        for s in word_slices(batch["text"]):
            codes, edges = _shingles(s)
            hashes = codes & np.uint64((1 << 52) - 1)
            out += [hashes[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:], strict=True)]
        columns = dict(zip(batch.schema.names, batch.columns, strict=True)) | {"text": pa.array(out, pa.binary())}
        yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


def _similar(shingles: list[np.ndarray], threshold: float) -> np.ndarray:
    """Matrix of the pairs whose sets have a Jaccard similarity of ``threshold`` or more."""
    sizes = np.array([len(x) for x in shingles])
    owner = np.repeat(np.arange(len(sizes)), sizes)
    _, column, count = np.unique(np.concatenate(shingles), return_inverse=True, return_counts=True)
    shared = count[column] > 1
    owner, column = owner[shared], (np.cumsum(count > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common, width = np.zeros((len(sizes), len(sizes)), dtype=np.float32), 4096
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, (low, low + width))
        part = np.zeros((len(sizes), width), dtype=np.float32)
        part[owner[a:b], column[a:b] - low] = 1
        common += part @ part.T
    return common >= threshold * (sizes[:, None] + sizes[None, :] - common) - 1e-3


def _verified(threshold: float):
    """Exact links within groups: each member's number of linked documents and one member it is connected with."""

    def of(table: pa.Table) -> pa.Table:
        table = table.sort_by([("group", "ascending"), ("left", "ascending"), ("right", "ascending")])
        group, left, right, block, copies, sets = (
            table[c].to_numpy() for c in ("group", "left", "right", "block", "copies", "set"))
        texts = table["text"].to_pylist()
        new = np.flatnonzero((np.diff(group) != 0) | (np.diff(left) != 0) | (np.diff(right) != 0)) + 1
        links, root = np.zeros(len(sets), dtype=np.int64), sets.copy()
        for a, b in zip(np.append(0, new), np.append(new, len(sets)), strict=True):
            alike = _similar([np.frombuffer(x, dtype=np.uint64) for x in texts[a:b]], threshold)
            np.fill_diagonal(alike, False)
            if left[a] != right[a]:  # pairs within one block belong to that block's own comparison
                alike &= block[a:b, None] != block[None, a:b]
            links[a:b] = alike @ copies[a:b]
            root[a:b] = sets[a:b][_roots(b - a, *np.nonzero(alike))]
        return pa.table({"set": sets, "links": links, "root": root})

    return of


def near_duplicates(docs: DataFrame, threshold: float = THRESHOLD, recall: float = RECALL) -> DataFrame:
    """Groups of near-duplicates: _doc and _text (identity of a row), group_id, n_links and first.

    Two texts are linked if their sets of five-word shingles have a Jaccard similarity of
    ``threshold`` or more; ``n_links`` counts all linked documents, copies included, and
    linked documents are in one group, named by its smallest id; ``first`` marks the
    group's smallest identity, on all its rows if it is repeated.  Texts without words
    are never linked and are left out, as null texts are.  Sets are told apart by 64-bit
    fingerprints.

    Texts with equal sets are compared once.  Groups of any size are compared whole, in
    blocks of as many texts, or as long ones, as one task can hold.
    """
    texts = docs.select(*_identity(), "text")
    rows = stored(texts.mapInArrow(
        _sketched(runs_for(recall, threshold), threshold),
        "_doc long, _text long, set long, size long, sketch binary, nodes array<long>"),
        "sketches")
    sets = rows.groupBy("set").agg(F.first("sketch").alias("sketch"), F.first("nodes").alias("nodes"))
    classes = rows.groupBy("set").agg(F.count("*").alias("copies"), F.min(F.struct("_doc", "_text")).alias("source"), F.first("size").alias("size"))
    proposed = components(_proposed_links(sets, threshold)).select(F.col("node").alias("set"), F.col("component").alias("group"))

    members = stored(proposed.join(classes, "set").select("group", "set", "copies", "size", "source.*"), "proposed")
    needed = F.greatest(F.count("*") / _BLOCK, F.least(F.sum("size") / _BLOCK_SHINGLES, F.count("*")))
    blocks = members.groupBy("group").agg(F.ceil(needed).cast("int").alias("blocks"))
    n_members, n_shingles = members.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    n_tasks = max(1, n_members // _BLOCK, n_shingles // _BLOCK_SHINGLES)
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    placed = (texts.join(F.broadcast(members) if n_members <= _SENT_TO_ALL else members, ["_doc", "_text"]).dropDuplicates(["set"])
              .select("group", "set", "copies", "text").mapInArrow(
                  _with_shingles, "group long, set long, copies long, text binary")
              .join(blocks, "group").withColumn("block", F.pmod("set", "blocks").cast("int"))
              .select("*", other)
              .withColumn("left", F.least("block", "other")).withColumn("right", F.greatest("block", "other"))
              .withColumn("task", F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("group"), F.lit(n_tasks)))
                          .otherwise(F.xxhash64("group", "left", "right")))
              .drop("blocks", "other"))
    found = stored(placed.groupBy("task").applyInArrow(_verified(threshold), "set long, links long, root long"), "links")

    linked = components(found.select("set", "root")).withColumnRenamed("node", "set")
    n_links = found.groupBy("set").agg(F.sum("links").alias("links"))
    groups = (classes.join(linked, "set", "left").join(n_links, "set", "left")
              .select("set", F.coalesce("component", "set").alias("component"), "source",
                      (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    names = groups.groupBy("component").agg(F.min("source").alias("least"))
    return (rows.select("_doc", "_text", "set").join(groups.join(names, "component"), "set")
            .select("_doc", "_text", F.col("least._doc").alias("group_id"), "n_links",
                    (F.struct("_doc", "_text") == F.col("least")).alias("first")))


def _has_words(text: Column) -> Column:
    return F.coalesce(text.rlike(WORD_PATTERN), F.lit(False))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Every document's group and number of linked documents: doc_id, group_id, n_links.

    A document without words has its own id as group and no links.
    """
    found = near_duplicates(docs.select("doc_id", "text"))
    ids = [F.when(F.col(c) != _NO_ID, F.col(c)).alias(n) for c, n in (("_doc", "doc_id"), ("group_id", "group_id"))]
    alone = docs.filter(~_has_words(F.col("text"))).select(F.col("doc_id").cast("long").alias("doc_id"))
    return found.select(*ids, "n_links").unionByName(
        alone.select("doc_id", F.col("doc_id").alias("group_id"), F.lit(0).cast("long").alias("n_links")))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id, with its columns unchanged.

    Repeated rows count as copies.  Documents without words all stay.
    """
    names = {c: f"_c{i}" for i, c in enumerate(docs.columns)}
    kept = near_duplicates(docs.select("doc_id", "text")).filter("first").select("_doc", "_text").distinct()
    rows = docs.select(*_identity(), *(F.col(f"`{c}`").alias(n) for c, n in names.items()))
    own = [F.col(n).alias(c) for c, n in names.items()]
    text = F.col(names["text"])
    one = rows.filter(_has_words(text)).join(kept, ["_doc", "_text"]).dropDuplicates(["_doc", "_text"])
    return one.select(*own).unionByName(rows.filter(~_has_words(text)).select(*own))
