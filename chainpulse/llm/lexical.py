"""Ranked lexical search with the Best Position Algorithm.

Each term of a query has a list of documents in falling order of impact, the term's part
of their scores.  The lists are read side by side.  A document that turns up is looked up
in all lists, which gives its whole score and marks its place in each.  Every document not
met yet stands behind the first unmarked place of each list, so the impacts found there add
up to a bound.  Reading stops when the bound is strictly below the k-th best score: at equal
scores a smaller ``doc_id`` could still come.

Documents are dealt into blocks of bounded size with lists of their own; each block gives
its best k, and the best of these are the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainpulse.llm.tables import stored
from chainpulse.llm.words import word_slices

#: Term entries of the queries that are searched together; more queries take several passes.
TERMS_PER_PASS = 1_000_000
#: Entries in the lists of one block of documents.
POSTINGS_PER_BLOCK = 4_000_000
_NO_ID = (1 << 63) - 1


def _distinct_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for s in word_slices(batch["text"], lower=True, terms=True):
            item = batch["item"].to_numpy()[s.first + s.text_of_word]
            yield pa.RecordBatch.from_arrays([pa.array(item, pa.int64()), pa.array(s.hashes.view(np.int64))], ["item", "term"])


def _impacts(tf: np.ndarray, weight: np.ndarray, length: np.ndarray) -> np.ndarray:
    """A term's part of a document's score: it grows with ``tf`` towards 1,000,000 times the weight."""
    return weight * ((1_000_000_000 * tf) // (1000 * tf + 8 * length))


class _Block:
    """Lists of one block, each once by document and once by falling impact."""

    def __init__(self, term: np.ndarray, doc: np.ndarray, impact: np.ndarray, n_terms: int, n_docs: int):
        by_doc = np.lexsort((doc, term))
        self.doc, self.impact, term = doc[by_doc], impact[by_doc], term[by_doc]
        self.falling = np.lexsort((self.doc, -self.impact, term))
        self.bounds, self.n_docs = np.searchsorted(term, np.arange(n_terms + 1)), n_docs
        self.place = np.empty(len(term), dtype=np.int64)
        self.place[self.falling] = np.arange(len(term)) - self.bounds[term]

    def best(self, terms: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores of the best ``k`` with a score above 0, smaller documents first at equal scores."""
        lists = [(a, b) for a, b in zip(self.bounds[terms], self.bounds[terms + 1], strict=True) if a < b]
        marked = [np.zeros(b - a + 1, dtype=bool) for a, b in lists]  # the place after the last stays unmarked
        first = [0] * len(lists)
        met, score = np.zeros(self.n_docs, dtype=bool), np.zeros(self.n_docs, dtype=np.int64)
        depth, step, longest = 0, k, max((b - a for a, b in lists), default=0)
        while depth < longest:
            read = [self.doc[self.falling[a + depth : min(a + depth + step, b)]] for a, b in lists]
            fresh = np.zeros(self.n_docs, dtype=bool)
            fresh[np.concatenate(read)] = True
            new = np.flatnonzero(fresh & ~met)
            met[new] = True
            bound = 0
            for i, (a, b) in enumerate(lists):
                at = a + np.searchsorted(self.doc[a:b], new)
                here = np.flatnonzero(self.doc[np.minimum(at, b - 1)] == new)
                score[new[here]] += self.impact[at[here]]
                marked[i][self.place[at[here]]] = True
                first[i] += int(np.argmin(marked[i][first[i] :]))
                if first[i] < b - a:
                    bound += self.impact[self.falling[a + first[i]]]
            depth, step = depth + step, 2 * step
            if met.sum() >= k and bound < np.partition(score, self.n_docs - k)[self.n_docs - k]:
                break
        found = np.flatnonzero(score)
        found = found[np.argsort(-score[found], kind="stable")[:k]]
        return found, score[found]


def search(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents that match each query best: item_id, rank (from 1), doc_id, score.

    ``docs`` has (doc_id, text), ``queries`` (item_id, text).  Terms are runs of letters, digits
    and non-ASCII characters, with A-Z as a-z.  Rare terms weigh more, repeated ones add less and
    less, and long documents are discounted; a query's repeated terms count once.  Only scores
    above 0 are returned, equal ones by ascending ``doc_id``, a null one last.  Null and empty
    texts have no terms, and a query without terms has no result.  Rows that share an
    ``item_id`` form one query; documents that share a ``doc_id`` are ranked each on its own.
    """
    spark = docs.sparkSession
    items = stored(queries.select("item_id").distinct().withColumn("item", F.monotonically_increasing_id()), "queries")
    texts = queries.select(F.col("item_id").alias("_id"), "text").join(items, F.col("_id").eqNullSafe(F.col("item_id")))
    terms = stored(texts.select("item", "text").mapInArrow(_distinct_terms, "item long, term long").distinct(), "query-terms")
    n_passes = -(-terms.count() // TERMS_PER_PASS) or 1
    found = None
    for part in range(n_passes):
        mine = terms.filter(F.pmod(F.xxhash64("item"), F.lit(n_passes)) == part).toPandas()  # bounded by TERMS_PER_PASS
        best = _search_pass(docs, mine["item"].to_numpy(np.int64), mine["term"].to_numpy(np.int64).view(np.uint64), k)
        found = best if found is None else found.unionByName(best)
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).join(items, "item")
            .select("item_id", "rank", F.nullif("doc_id", F.lit(_NO_ID)).alias("doc_id"), "score"))


def _search_pass(docs: DataFrame, item: np.ndarray, term: np.ndarray, k: int) -> DataFrame:
    """Each block's best ``k`` documents for the queries given as pairs of item and term: item, doc_id, score."""
    context = docs.sparkSession.sparkContext
    vocabulary, number = np.unique(term, return_inverse=True)
    order = np.argsort(item, kind="stable")
    names, starts = np.unique(item[order], return_index=True)
    wanted = context.broadcast((vocabulary, names, np.split(number[order], starts[1:])))

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = wanted.value[0]
        width = max(len(vocabulary), 1)
        for batch in batches:
            for s in word_slices(batch["text"], lower=True, terms=True):
                at = np.minimum(np.searchsorted(vocabulary, s.hashes), width - 1)
                known = np.flatnonzero(vocabulary[at] == s.hashes) if len(vocabulary) else np.zeros(0, dtype=np.int64)
                key, tf = np.unique(s.text_of_word[known] * width + at[known], return_counts=True)
                offsets = pa.array(np.searchsorted(key, np.arange(s.n_texts + 1) * width), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][s.first : s.first + s.n_texts], pa.array(np.diff(s.bounds), pa.int64()),
                     pa.ListArray.from_arrays(offsets, pa.array(key % width, pa.int32())),
                     pa.ListArray.from_arrays(offsets, pa.array(tf, pa.int32()))], ["doc_id", "n", "terms", "tf"])

    counted = stored(docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc_id"), "text")
                     .mapInArrow(count_terms, "doc_id long, n long, terms array<int>, tf array<int>")
                     .withColumn("row", F.monotonically_increasing_id()), "term-counts")
    n_docs, n_terms, n_postings = counted.agg(F.count_if(F.col("n") > 0), F.sum("n"), F.sum(F.size("terms"))).first()
    weights = np.zeros(len(vocabulary), dtype=np.int64)
    for r in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # one row per query term
        weights[r["term"]] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * r["count"] + 1)))
    weighed = context.broadcast(weights)

    def rank(table: pa.Table) -> pa.Table:
        vocabulary, names, queries = wanted.value
        table = table.sort_by("doc_id")
        doc = np.repeat(np.arange(len(table)), np.diff(_offsets(table["terms"])))
        term, tf = (pa.chunked_array(table[c]).combine_chunks().flatten().to_numpy().astype(np.int64) for c in ("terms", "tf"))
        length = 10 + 90 * table["n"].to_numpy() * n_docs // n_terms
        block = _Block(term, doc, _impacts(tf, weighed.value[term], length[doc]), len(vocabulary), len(table))
        best = [block.best(q, k) for q in queries]
        return pa.table({
            "item": np.repeat(names, [len(d) for d, _ in best]), "doc_id": table["doc_id"].to_numpy()[np.concatenate([d for d, _ in best])],
            "score": np.concatenate([s for _, s in best])})

    n_blocks = -(-(n_postings or 0) // POSTINGS_PER_BLOCK) or 1
    return (counted.filter("size(terms) > 0").withColumn("block", F.pmod(F.xxhash64("row"), F.lit(n_blocks)))
            .groupBy("block").applyInArrow(lambda table: rank(table.drop(["block"])), "item long, doc_id long, score long"))


def _offsets(lists: pa.ChunkedArray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy())])
