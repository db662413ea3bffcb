"""Best-fit packing of tokenized documents into training sequences.

Only the histogram of piece lengths is planned: it has at most one entry per token
of a sequence, whatever the corpus.  The plan says which sequences take the pieces of
each length, in order of their rank within that length, and each piece then finds its
place by joining on length and rank.
"""

from __future__ import annotations

import os
import re
import unicodedata
import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from chainpulse.llm.tables import chunk_column, rank_within, stored
from chainpulse.llm.words import WORD_PATTERN

CAPACITY = 4096
END_ID = 1


class WordEncoder:
    """Token ids of texts for a tokenizer that drops white space, remembering each word's ids.

    Such a tokenizer splits at white space before anything else, so a text's ids are
    those of its words in a row.  Words of letters skip the steps that can't change
    them.  At most ``memory`` words are remembered at a time.
    """

    def __init__(self, tokenizer_json: str, memory: int = 1_000_000):
        self.tokenizer, self.memory = Tokenizer.from_str(tokenizer_json), memory
        self.letters = ByteLevel(add_prefix_space=False, use_regex=False)
        self.known: dict[str, bytes] = {}
        self.find_words = re.compile(WORD_PATTERN).findall

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit numbers."""
        words = self.find_words(text)
        try:
            return b"".join(map(self.known.__getitem__, words))
        except KeyError:
            if len(self.known) > self.memory:
                self.known.clear()
            return b"".join([self.known.get(w) or self._learn(w) for w in words])

    def _learn(self, word: str) -> bytes:
        stem, mark = (word[:-1], word[-1]) if word[-1] in ".," and word[-2:-1].isalpha() else (word, "")
        plain = stem.lower()  # may add a combining mark, at which the tokenizer splits
        if stem.isalpha() and plain.isalpha() and "Σ" not in stem and unicodedata.is_normalized("NFC", stem):
            ids = self.known.get(plain) or self._store(plain, self._tokenize(plain))
            if mark:
                ids += self.known.get(mark) or self._store(mark, self._whole(mark))
        else:
            ids = self._whole(word)
        return self._store(word, ids)

    def _store(self, word: str, ids: bytes) -> bytes:
        self.known[word] = ids
        return ids

    def _tokenize(self, word: str) -> bytes:
        if not word.isascii():
            word = self.letters.pre_tokenize_str(word)[0][0]
        return np.array([t.id for t in self.tokenizer.model.tokenize(word)], dtype="<u4").tobytes()

    def _whole(self, word: str) -> bytes:
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, dtype="<u4").tobytes()


_ENCODERS: dict[int, WordEncoder] = {}


def _encoder(tokenizer_json: str) -> WordEncoder:
    """The worker's encoder, kept between tasks."""
    key = hash(tokenizer_json)
    if key not in _ENCODERS:
        _ENCODERS[key] = WordEncoder(tokenizer_json)
    return _ENCODERS[key]


def _ids_of(texts: Iterable[str | None], tokenizer_json: str) -> Iterator[bytes]:
    encoder, end = _encoder(tokenizer_json), np.array([END_ID], dtype="<u4").tobytes()
    return (encoder.encode(text or "") + end for text in texts)


def pieces(docs: DataFrame, tokenizer_json: str, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Tokenized documents, each ended by id 1 and cut only where longer than ``capacity``.

    Columns: doc_id, piece, start, length, ids_crc32 and, if asked for, the ids
    themselves as little-endian unsigned 32-bit numbers.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (doc_id, i, start // 4, len(part := ids[start : start + 4 * capacity]) // 4, zlib.crc32(part),
                 part if with_ids else None)
                for doc_id, ids in zip(batch["doc_id"].to_pylist(), _ids_of(batch["text"].to_pylist(), tokenizer_json),
                                       strict=True)
                for i, start in enumerate(range(0, len(ids), 4 * capacity))]
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
            columns = zip(*rows, strict=True) if rows else [[]] * len(kinds)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                ["doc_id", "piece", "start", "length", "ids_crc32", "ids"])

    out = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary")
    return out if with_ids else out.drop("ids")


@dataclass(frozen=True)
class Run:
    """Pieces of one length, from ``first_rank`` on, ``per_sequence`` to each sequence from ``first_sequence`` on."""

    length: int
    first_rank: int
    n_pieces: int
    per_sequence: int
    first_sequence: int
    offset: int


def plan(histogram: dict[int, int], capacity: int = CAPACITY) -> list[Run]:
    """Best-fit decreasing over counts: the longest pieces first, each into the fullest sequence that has room.

    Sequences filled alike are handled as one range, so the work and the plan depend
    on the number of different lengths, not on the number of pieces.
    """
    runs: list[Run] = []
    room: dict[int, list[tuple[int, int]]] = defaultdict(list)
    free: list[int] = []
    opened = 0

    def leave(space: int, first: int, n: int) -> None:
        if space and n:
            if not room[space]:
                insort(free, space)
            room[space].append((first, n))

    for length in sorted(histogram, reverse=True):
        left, rank = histogram[length], 0
        while left:
            at = bisect_left(free, length)
            if at < len(free):
                space = free[at]
                first, n = room[space].pop()
                if not room[space]:
                    free.pop(at)
            else:
                space, first = capacity, opened
                n = -(-left // (capacity // length))
                opened += n
            each = min(space // length, left)
            used = min(n, left // each)
            runs.append(Run(length, rank, used * each, each, first, capacity - space))
            leave(space - each * length, first, used)
            leave(space, first + used, n - used)
            left, rank = left - used * each, rank + used * each
    return runs


def pack(docs: DataFrame, tokenizer_json: str, capacity: int = CAPACITY) -> DataFrame:
    """Places every piece of every document: the columns of ``pieces``, sequence_id and offset.

    A null text counts as empty and still has its end token.  Repeated rows and equal
    ``doc_id`` are packed one by one.  Pieces of one length are interchangeable, so
    their order is random.  An empty table gives an empty result.
    """
    drawn = stored(pieces(docs, tokenizer_json, capacity).withColumn("_draw", F.rand(5)), "pieces")
    lengths = {r["length"]: r["count"] for r in drawn.groupBy("length").count().collect()}  # at most ``capacity``
    runs = plan(lengths, capacity)
    chunks = chunk_column(sum(lengths.values()), F.col("_draw"))
    ranked = rank_within(drawn.withColumn("_chunk", chunks), "length", "_chunk",
                         [F.col(c) for c in ("_draw", "doc_id", "piece")]).drop("_draw", "_chunk")
    slots = docs.sparkSession.createDataFrame(
        [astuple(r) for r in runs], "_length long, _first long, _n long, _each long, _sequence long, _offset long")
    nth = F.col("rank") - F.col("_first")
    return (ranked.join(F.broadcast(slots),  # its size follows from the capacity, not from the corpus
                        (F.col("length") == F.col("_length")) & (nth >= 0) & (nth < F.col("_n")))
            .withColumn("sequence_id", F.col("_sequence") + F.floor(nth / F.col("_each")))
            .withColumn("offset", F.col("_offset") + nth % F.col("_each") * F.col("length"))
            .select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"))


def sequences(docs: DataFrame, packed: DataFrame, tokenizer_json: str, capacity: int = CAPACITY) -> DataFrame:
    """The training sequences of a packing: sequence_id and its token ids as an array."""

    def join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [np.frombuffer(b"".join(p["ids"] for p in parts), dtype="<u4").astype(np.int32)
                   for parts in batch["parts"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["sequence_id"], pa.array(ids, pa.list_(pa.int32()))],
                                             ["sequence_id", "ids"])

    keys = ["doc_id", "piece", "length", "ids_crc32"]
    texts = pieces(docs, tokenizer_json, capacity, with_ids=True).dropDuplicates(keys).drop("start")
    for k in keys:
        texts = texts.withColumnRenamed(k, f"_{k}")
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    return (packed.join(texts, same).groupBy("sequence_id")
            .agg(F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts"))  # one sequence's tokens
            .mapInArrow(join_ids, "sequence_id long, ids array<int>"))


def read_tokenizer(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """A tokenizer's definition, from ``folder`` or else from the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def pack_documents(docs: DataFrame, tokenizer_folder: str | None = None) -> DataFrame:
    """Packs documents into sequences of 4096 tokens with the 49k word tokenizer."""
    return pack(docs, read_tokenizer(tokenizer_folder))
