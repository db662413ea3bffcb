"""Bigram language model with interpolated modified Kneser-Ney smoothing.

Tasks count what they read and pack the counts into sorted arrays, Spark shuffles these
by shard, and each shard is merged and written as one file to the session's shared
checkpoint folder.  To score, workers map the files into memory and look up sorted
batches, so a model may be much larger than a worker's memory.

The model has one array of word hashes, whose order numbers the words, arrays of
statistics by word number, and one array of word-number pairs.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainpulse.llm.tables import stored
from chainpulse.llm.words import mix, word_slices
from chainpulse.session import scratch_path

#: Bytes of text per shard of the model.
BYTES_PER_SHARD = 32 << 20
_BUFFER = 4_000_000
_END, _START = np.int64(1), np.int64(2)
_PACKED = "shard int, kind int, keys binary, counts binary"
#: Statistics by word: histories with one, two and more occurrences of a next word, and words it follows.
_ONCE, _TWICE, _OFTEN, _FOLLOWS = range(4)


def _open(address: str) -> tuple[fs.FileSystem, str]:
    """File system and path of an address as Spark writes it; its s3a and s3n are plain s3 here."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", address))


def _write(folder: str, arrays: Iterable[np.ndarray]) -> str:
    """Writes int64 arrays one after another to a new file; an attempt that is lost leaves one that nobody reads."""
    store, path = _open(folder)
    store.create_dir(path, recursive=True)
    name = uuid.uuid4().hex
    with store.open_output_stream(f"{path}/{name}") as f:
        for a in arrays:
            f.write(np.ascontiguousarray(a, dtype="<i8"))
    return f"{folder}/{name}"


def _map(file: str, n: int) -> np.ndarray:
    """The arrays of a file, each of length ``n``, mapped into memory."""
    if not n:
        return np.zeros((2, 0), dtype="<i8")
    store, path = _open(file)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, dtype="<i8", mode="r").reshape(-1, n)
    with tempfile.TemporaryFile() as copy, store.open_input_stream(path) as f:
        while part := f.read(1 << 24):
            copy.write(part)
        copy.flush()
        return np.memmap(copy, dtype="<i8", mode="r").reshape(-1, n)


def _merged(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order and the sums of their counts."""
    if not len(keys):
        return keys, counts
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=keys[0] - 1))
    return keys[first], np.add.reduceat(counts[order], first)


def _packed(shards: np.ndarray, keys: np.ndarray, counts: np.ndarray, kind: int = 0) -> pa.RecordBatch:
    """One row per shard with its keys, in order, as differences that compress well."""
    order = np.argsort(shards, kind="stable")
    first = np.flatnonzero(np.diff(shards[order], prepend=-1))
    parts = np.split(order, first[1:]) if len(order) else []
    return pa.RecordBatch.from_arrays([
        pa.array([shards[p[0]] for p in parts], pa.int32()), pa.array([kind] * len(parts), pa.int32()),
        pa.array([np.diff(keys[p], prepend=0).astype("<i8").tobytes() for p in parts], pa.binary()),
        pa.array([counts[p].astype("<i8").tobytes() for p in parts], pa.binary())],
        ["shard", "kind", "keys", "counts"])


def _unpacked(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    keys = [np.cumsum(np.frombuffer(x, dtype="<i8")) for x in table["keys"].to_pylist()]
    counts = [np.frombuffer(x, dtype="<i8") for x in table["counts"].to_pylist()]
    none = [np.zeros(0, dtype=np.int64)]
    return _merged(np.concatenate(keys or none), np.concatenate(counts or none))


def _texts(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Some texts at a time: number of the first, start of each, and tokens, from a start to an end mark each."""
    for s in word_slices(texts, lower=True):
        bounds = s.bounds + 2 * np.arange(s.n_texts + 1)
        tokens = np.empty(bounds[-1], dtype=np.int64)
        words = np.ones(len(tokens), dtype=bool)
        words[bounds[:-1]] = words[bounds[1:] - 1] = False
        tokens[words] = (s.hashes >> np.uint64(1)).view(np.int64)
        tokens[bounds[:-1]], tokens[bounds[1:] - 1] = _START, _END
        yield s.first, bounds, tokens


def _counted(batches: Iterator[pa.RecordBatch], keys_of, shard_of) -> Iterator[pa.RecordBatch]:
    """Counts of a task's keys, summed up over some million at a time."""
    buffer: list[np.ndarray] = []

    def flush() -> pa.RecordBatch:
        keys, counts = np.unique(np.concatenate(buffer), return_counts=True)
        buffer.clear()
        return _packed(shard_of(keys), keys, counts)

    for batch in batches:
        for _, bounds, tokens in _texts(batch["text"]):
            buffer.append(keys_of(bounds, tokens))
            if sum(map(len, buffer)) > _BUFFER:
                yield flush()
    if buffer:
        yield flush()


@dataclass(frozen=True)
class Shard:
    number: int
    file: str
    size: int


def _shard_of_word(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Equal parts of the range of hashes, in order."""
    return (hashes >> 31) * shards >> 32


class Vocabulary:
    """Numbers and counts of words by hash."""

    def __init__(self, files: list[Shard], shards: int):
        self.files, self.shards = {f.number: f for f in files}, shards
        sizes = np.array([self.files[i].size if i in self.files else 0 for i in range(shards)])
        self.offsets = np.append(0, np.cumsum(sizes))
        self.maps: dict[int, np.ndarray] = {}

    def shard(self, i: int) -> np.ndarray | None:
        if i not in self.maps and i in self.files:
            self.maps[i] = _map(self.files[i].file, self.files[i].size)
        return self.maps.get(i)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and count of each word; -1 and 0 for unknown ones."""
        asked, back = np.unique(hashes, return_inverse=True)
        edges = np.searchsorted(_shard_of_word(asked, self.shards), np.arange(self.shards + 1))
        ids, counts = np.full(len(asked), -1, dtype=np.int64), np.zeros(len(asked), dtype=np.int64)
        for i in range(self.shards):
            if edges[i] < edges[i + 1] and (have := self.shard(i)) is not None:
                part = slice(edges[i], edges[i + 1])
                at = np.minimum(np.searchsorted(have[0], asked[part]), have.shape[1] - 1)
                hit = have[0][at] == asked[part]
                ids[part] = np.where(hit, at + self.offsets[i], -1)
                counts[part] = np.where(hit, have[1][at], 0)
        return ids[back], counts[back]


def _shard_of_pair(first: np.ndarray, second: np.ndarray, count: np.ndarray, shards: int, share: int) -> np.ndarray:
    """Pairs of one first word lie together, unless it is so frequent that it needs several shards."""
    return ((mix(first.astype(np.uint64) + np.uint64(1)) + (second % (count // share + 1)).astype(np.uint64))
            % np.uint64(shards)).astype(np.int64)


def _discounts(n: list[int]) -> np.ndarray:
    """What to take off counts of 0, 1, 2 and more, from how many keys have counts of 1 to 4."""
    if min(n) == 0:
        return np.array([0, 0.5, 1, 1.5])
    y = n[0] / (n[0] + 2 * n[1])
    return np.array([0, *(min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.01), k) for k in (1, 2, 3))])


@dataclass
class Model:
    """Where a model's files are, and its totals."""

    words: list[Shard]
    statistics: list[Shard]
    pairs: list[Shard]
    shards: int
    n_tokens: int
    n_words: int
    n_pairs: int
    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    word_mass: float

    @property
    def share(self) -> int:
        return self.n_tokens // self.shards + 1


class Scorer:
    """Looks up probabilities in the mapped files of a model."""

    def __init__(self, model: Model):
        self.model, self.vocabulary = model, Vocabulary(model.words, model.shards)
        self.statistics = {s.number: _map(s.file, s.size) for s in model.statistics}
        self.pairs = {s.number: _map(s.file, s.size) for s in model.pairs}

    def _of_word(self, ids: np.ndarray) -> np.ndarray:
        """Statistics of each word, 0 for unknown ones."""
        asked, back = np.unique(ids, return_inverse=True)
        edges = np.searchsorted(asked, self.vocabulary.offsets)
        out = np.zeros((4, len(asked)), dtype=np.int64)
        for i, have in self.statistics.items():
            part = slice(edges[i], edges[i + 1])
            out[:, part] = have[:, asked[part] - self.vocabulary.offsets[i]]
        return out[:, back]

    def _of_pair(self, first: np.ndarray, second: np.ndarray, count: np.ndarray) -> np.ndarray:
        """Occurrences of each pair of words."""
        m = self.model
        shard = np.where((first < 0) | (second < 0), -1, _shard_of_pair(first, second, count, m.shards, m.share))
        keys = first << 32 | second
        order = np.lexsort((keys, shard))
        edges = np.searchsorted(shard[order], np.arange(m.shards + 1))
        out = np.zeros(len(keys), dtype=np.int64)
        for i, have in self.pairs.items():
            rows = order[edges[i] : edges[i + 1]]
            at = np.minimum(np.searchsorted(have[0], keys[rows]), have.shape[1] - 1)
            out[rows] = np.where(have[0][at] == keys[rows], have[1][at], 0)
        return out

    def score(self, bounds: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count in training and probability of each token but the start marks."""
        m = self.model
        ids, counts = self.vocabulary.find(tokens)
        stats = self._of_word(ids)
        follows = stats[_FOLLOWS]
        word = ((follows - m.word_discounts[np.minimum(follows, 3)]) / max(m.n_pairs, 1)
                + m.word_mass / (m.n_words + 1))
        scored = np.ones(len(tokens), dtype=bool)
        scored[bounds[:-1]] = False
        now = np.flatnonzero(scored)
        history, before = counts[now - 1], stats[:, now - 1]
        seen = self._of_pair(ids[now - 1], ids[now], history)
        mass = m.pair_discounts[1:] @ before[:3]
        known = np.maximum(history, 1)
        pair = (seen - m.pair_discounts[np.minimum(seen, 3)]) / known + mass / known * word[now]
        return counts[now], np.where(history > 0, pair, word[now])


def fit(docs: DataFrame) -> Model:
    """Counts all texts of ``docs`` (column text; null counts as empty) and writes the model's files.

    Words are lower-cased from A to Z, and each text ends with an end token.  Only
    totals and one line per file reach the driver.
    """
    spark, folder = docs.sparkSession, scratch_path(docs.sparkSession, "language-model")
    docs = docs.select("text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = -(-size // BYTES_PER_SHARD) or 1

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _counted(batches, lambda bounds, tokens: tokens, lambda keys: _shard_of_word(keys, shards))

    def write_words(key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        words, counts = _unpacked(table)
        real = words != _START
        return pa.table({"number": [key[0].as_py()], "file": [_write(folder, (words, counts))], "size": [len(words)],
                         "tokens": [int(counts[real].sum())], "words": [int(real.sum())]})

    found = docs.mapInArrow(count_words, _PACKED).groupBy("shard").applyInArrow(
        write_words, "number long, file string, size long, tokens long, words long").collect()
    words = [Shard(r["number"], r["file"], r["size"]) for r in found]
    n_tokens, n_words = sum(r["tokens"] for r in found), sum(r["words"] for r in found)
    share = n_tokens // shards + 1
    if n_words >= 1 << 31:
        raise ValueError("more than 2^31 distinct words")

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(words, shards)
        counts_of = {}

        def keys_of(bounds: np.ndarray, tokens: np.ndarray) -> np.ndarray:
            ids, _ = vocabulary.find(tokens)
            follows = np.ones(len(ids), dtype=bool)
            follows[bounds[:-1]] = False
            at = np.flatnonzero(follows)
            return ids[at - 1] << 32 | ids[at]

        def shard_of(keys: np.ndarray) -> np.ndarray:
            first = keys >> 32
            counts = np.zeros(len(keys), dtype=np.int64)
            for i, (low, high) in enumerate(zip(np.searchsorted(first, vocabulary.offsets[:-1]),
                                                np.searchsorted(first, vocabulary.offsets[1:]), strict=True)):
                if low < high:
                    counts[low:high] = vocabulary.shard(i)[1][first[low:high] - vocabulary.offsets[i]]
            return _shard_of_pair(first, keys & 0xFFFFFFFF, counts, shards, share)

        return _counted(batches, keys_of, shard_of)

    offsets = Vocabulary(words, shards).offsets

    def write_pairs(key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        pairs, counts = _unpacked(table)
        kinds = [(pairs >> 32)[counts == 1], (pairs >> 32)[counts == 2], (pairs >> 32)[counts > 2], pairs & 0xFFFFFFFF]
        rows = [pa.table({"shard": pa.array([key[0].as_py()], pa.int32()), "kind": pa.array([-1], pa.int32()),
                          "keys": pa.array([_write(folder, (pairs, counts)).encode()], pa.binary()),
                          "counts": pa.array([np.append(len(pairs), np.bincount(np.minimum(counts, 5), minlength=6)[1:5])
                                              .astype("<i8").tobytes()], pa.binary())})]
        for kind, ids in enumerate(kinds):
            ids, n = np.unique(ids, return_counts=True)
            rows.append(pa.Table.from_batches([_packed(np.searchsorted(offsets, ids, "right") - 1, ids, n, kind)]))
        return pa.concat_tables(rows)

    merged = stored(docs.mapInArrow(count_pairs, _PACKED).groupBy("shard").applyInArrow(write_pairs, _PACKED), "pairs")
    pairs, n_of = [], np.zeros(5, dtype=np.int64)
    for r in merged.filter("kind = -1").collect():
        n = np.frombuffer(r["counts"], dtype="<i8")
        pairs.append(Shard(r["shard"], bytes(r["keys"]).decode(), int(n[0])))
        n_of += n

    def write_statistics(key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        i = key[0].as_py()
        out = np.zeros((4, offsets[i + 1] - offsets[i]), dtype=np.int64)
        kind = table["kind"].to_numpy()
        for k in range(4):
            ids, n = _unpacked(table.filter(pa.array(kind == k)))
            out[k, ids - offsets[i]] = n
        return pa.table({"number": [i], "file": [_write(folder, out)], "size": [out.shape[1]],
                         "follows": [np.bincount(np.minimum(out[_FOLLOWS], 5), minlength=6)[1:].tolist()]})

    made = merged.filter("kind >= 0").groupBy("shard").applyInArrow(
        write_statistics, "number long, file string, size long, follows array<long>").collect()
    follows = np.sum([np.zeros(5, dtype=np.int64), *(r["follows"] for r in made)], axis=0)
    word_discounts, n_pairs = _discounts(follows[:4].tolist()), int(n_of[0])
    mass = word_discounts[1:] @ [follows[0], follows[1], follows[2:].sum()] / n_pairs if n_pairs else 1.0
    return Model(words, [Shard(r["number"], r["file"], r["size"]) for r in made], pairs, shards, n_tokens, n_words,
                 n_pairs, _discounts(n_of[1:].tolist()), word_discounts, float(mass))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Scores every text: doc_id, n_tokens, n_known, train_tokens, base_score and score.

    ``score`` is the base-10 logarithm of the text's probability, end token included, so
    perplexity is ``10 ** (-score / n_tokens)``.  ``base_score`` is the same for single
    words with 0.1 added to each count.  A null text counts as empty; repeated rows get
    equal scores; a model of no texts gives every token the same probability.
    """

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(model)
        whole = model.n_tokens + 0.1 * (model.n_words + 1)
        for batch in batches:
            for first, bounds, tokens in _texts(batch["text"]):
                counts, p = scorer.score(bounds, tokens)
                starts, n = bounds[:-1] - np.arange(len(bounds) - 1), np.diff(bounds) - 1
                sums = (np.add.reduceat(x, starts) for x in
                        ((counts > 0).astype(np.int64), np.log10((counts + 0.1) / whole), np.log10(p)))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(first, len(n)), pa.array(n), *map(pa.array, sums)],
                    ["doc_id", "n_tokens", "n_known", "base_score", "score"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(of, "doc_id long, n_tokens long, n_known long, base_score double, score double")
            .withColumn("train_tokens", F.lit(model.n_tokens).cast("long")))


def score_held_out(docs: DataFrame) -> DataFrame:
    """Scores all documents with a model of nine tenths of them; ``held_out`` marks the others.

    A document is held out if the CRC-32 of its id as text is a multiple of 10, and a null
    id counts as an empty text.
    """
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 10 == 0
    return score(docs, fit(docs.filter(~held_out))).withColumn("held_out", held_out).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
