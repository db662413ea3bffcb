"""Operators on documents against brute force, on small tables with odd rows."""

from __future__ import annotations

import hashlib
import itertools
import math
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chainpulse.llm import language_model, mixing, near, packing, quality, repeats, sharding
from chainpulse.llm.words import SLICE_TEXTS
from tests.llm.conftest import WORDS

LAST = (1 << 63) - 1


def words(text):
    return WORDS.findall(text or "")


def rows_of(df):
    return Counter(map(tuple, df.collect()))


def test_quality_counts_match_brute_force(docs, texts):
    def expected(doc_id, text):
        w, places = words(text), defaultdict(list)
        for i in range(len(w) - 7):
            places[tuple(w[i : i + 8])].append(i)
        repeated = {j for at in places.values() if len(at) > 1 for i in at for j in range(i, i + 8)}
        lines = [x for x in (text or "").split("\n") if words(x)]
        return (doc_id, len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text or ""),
                len(lines) - len(set(lines)), len(repeated), len(w) < 20 or 100 * len(repeated) > 30 * len(w))

    got = quality.quality_verdicts(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                                                "n_repeat_words", "base_failed")
    assert rows_of(got) == Counter(expected(*t) for t in texts)


def test_quality_filter_keeps_columns_and_good_texts(docs, no_docs):
    kept = quality.keep_good(docs)
    assert kept.schema == docs.schema
    ids = {r["doc_id"] for r in kept.collect()}
    assert {3, 5, 9, 40, 68} <= ids and not ids & {60, 61, 62, 63, 65, 66, 70}
    assert quality.keep_good(no_docs).count() == 0


def test_stop_words_count_at_the_ends_of_sentences(spark):
    rare = " ".join(f"palabra{i}" for i in range(20))  # made-up texts
    rows = [(1, f"{rare} la."), (2, f"{rare} no, {rare[:9]}"), (3, f"{rare} la.."), (4, f"{rare} ."), (5, f"Las {rare}")]
    got = quality.quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: (r["n_stop_words"], r["kept"]) for r in got} == {1: (1, True), 2: (1, True), 3: (0, False), 4: (0, False), 5: (1, True)}


def linked(texts, least=0.8):
    sets = []
    for _, text in texts:
        w = words(text)
        sets.append({tuple(w[i : i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set()))
    return [[j for j, b in enumerate(sets) if i != j and a and b and len(a & b) >= least * len(a | b)]
            for i, a in enumerate(sets)]


def test_near_duplicates_match_brute_force(docs, texts):
    links, expected = linked(texts), Counter()
    for i, (doc_id, text) in enumerate(texts):
        group, todo = {i}, [i]
        while todo:
            new = [j for j in links[todo.pop()] if j not in group]
            group.update(new)
            todo += new
        ids = [texts[j][0] for j in group if texts[j][0] is not None]
        expected[doc_id, min(ids, default=None), len(links[i])] += 1
    assert rows_of(near.near_duplicate_groups(docs)) == expected


def test_one_document_of_each_near_group_stays(docs, no_docs):
    kept = near.keep_one_of_each(docs)
    assert kept.schema == docs.schema
    ids = Counter(r["doc_id"] for r in kept.collect())
    assert ids[3] == 1 and not {5, 9, *range(20, 32)} & set(ids)
    assert ids[63] == 1 and ids[64] == 0 and ids[60] == ids[61] == 1
    assert near.keep_one_of_each(no_docs).count() == 0


@pytest.mark.parametrize("limit, size", [("_BLOCK", 8), ("_BLOCK_SHINGLES", 2000)])
def test_near_groups_larger_than_a_block(spark, monkeypatch, limit, size):
    monkeypatch.setattr(near, limit, size)
    monkeypatch.setattr(near, "_BUCKET", 4)
    base = [f"x{i}" for i in range(300)]
    many = spark.createDataFrame([(i, " ".join([*base[:i], "new", *base[i + 1 :]])) for i in range(40)], "doc_id long, text string")
    assert rows_of(near.near_duplicate_groups(many)) == Counter((i, 0, 39) for i in range(40))


def test_texts_at_the_edge_of_a_large_group_keep_their_links(spark, monkeypatch):
    monkeypatch.setattr(near, "_BUCKET", 8)
    base, rows = [f"x{i}" for i in range(400)], []
    for i in range(40):  # made-up near copies, and one text beside each fourth that is just alike enough
        copy = [*base[: 10 * i], f"new{i}", *base[10 * i + 1 :]]
        rows.append((i, " ".join(copy)))
        if i % 4 == 0:
            rows.append((100 + i, " ".join(f"edge{i}" if k % 50 == i else w for k, w in enumerate(copy))))
    links = linked(rows)
    got = near.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r["doc_id"]: r["n_links"] for r in got.collect()} == {i: len(x) for (i, _), x in zip(rows, links, strict=True)}


def test_near_pairs_made_of_widespread_passages(spark, monkeypatch):
    monkeypatch.setattr(near, "_BUCKET", 8)
    draw, rows = random.Random(5), []
    for i in range(150):  # made-up texts: each pair shares 18 of 22 passages, which half of all texts have
        chosen = draw.sample(range(40), 22)
        rows += [(2 * i, chosen[:20]), (2 * i + 1, chosen[:18] + chosen[20:])]
    rows = [(i, " ".join(f"p{p}w{j}" for p in sorted(chosen) for j in range(60))) for i, chosen in rows]
    links = linked(rows)
    assert sum(map(len, links)) >= 150
    got = near.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r["doc_id"]: r["n_links"] for r in got.collect()} == {i: len(x) for (i, _), x in zip(rows, links, strict=True)}


def test_last_of_a_full_slice_of_short_texts():
    texts = [f"made up text {i}" for i in range(SLICE_TEXTS - 1)]
    for last, n in ((texts[7], SLICE_TEXTS), ("", SLICE_TEXTS - 1), (None, SLICE_TEXTS - 1)):
        batch = pa.record_batch({"_doc": range(SLICE_TEXTS), "_text": range(SLICE_TEXTS), "text": [*texts, last]})
        shingles = [x for b in near._with_shingles(iter([batch])) for x in b["text"].to_pylist()]
        assert shingles[-1] == (shingles[7] if last else b"") and len(shingles) == SLICE_TEXTS
        assert sum(b.num_rows for b in near._sketched(1, 0.8)(iter([batch]))) == n


def repeat_digest(texts):
    first = {}
    for doc_id, text in texts:
        w, doc = words(text), LAST if doc_id is None else doc_id
        for i in range(len(w) - 49):
            key = tuple(w[i : i + 50])
            first[key] = min(first.get(key, doc), doc)
    for doc_id, text in texts:
        w, doc, gone = words(text), LAST if doc_id is None else doc_id, set()
        for i in range(len(w) - 49):
            if first[tuple(w[i : i + 50])] < doc:
                gone.update(range(i, i + 50))
        kept = " ".join(x for i, x in enumerate(w) if i not in gone)
        yield doc_id, len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest()


def test_repeated_passages_match_brute_force(docs, texts, no_docs):
    expected = Counter(repeat_digest(texts))
    assert sum(n for _, _, n, _ in expected) > 1000
    assert rows_of(repeats.repeat_digests(docs)) == expected
    assert repeats.repeat_digests(no_docs).count() == 0


def test_cutting_repeats_leaves_other_text_as_it_is(docs, texts):
    cut = repeats.cut_repeats(docs)
    assert cut.schema.simpleString() == docs.schema.simpleString()
    by_id = {r["doc_id"]: r for r in cut.collect() if r["doc_id"] is not None}
    given = dict(texts)
    assert by_id[68]["text"] == given[68] and by_id[40]["text"] == given[40]
    head, _, tail = given[41].split("\n")
    assert by_id[41]["text"] == f"{head}\n{tail}" and by_id[41]["quality"] == "mine"


@pytest.fixture(scope="module")
def tokenizer():
    return packing.read_tokenizer(os.environ["TOKENIZER_DIR"])


def test_packing_places_every_token_once(docs, texts, tokenizer, no_docs):
    whole, expected = Tokenizer.from_str(tokenizer), Counter()
    for doc_id, text in texts:
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 1], dtype="<u4")
        for piece, start in enumerate(range(0, len(ids), 4096)):
            part = ids[start : start + 4096]
            expected[doc_id, piece, start, len(part), zlib.crc32(part.tobytes())] += 1
    packed = packing.pack(docs, tokenizer).collect()
    assert Counter(tuple(r)[:5] for r in packed) == expected
    ends: dict[int, int] = defaultdict(int)
    for r in sorted(packed, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends[r["sequence_id"]]
        ends[r["sequence_id"]] += r["length"]
    assert max(ends.values()) <= 4096 and len(ends) <= sum(ends.values()) // 4096 + 2
    assert packing.pack(no_docs, tokenizer).count() == 0


def test_sequences_hold_the_texts_tokens(docs, tokenizer):
    few = docs.filter("doc_id in (3, 9, 40, 63, 64)")
    packed = packing.pack(few, tokenizer)
    rows = packed.collect()
    again = few.sparkSession.createDataFrame(rows, packed.schema)
    ids = {r["sequence_id"]: r["ids"] for r in packing.sequences(few, again, tokenizer).collect()}
    for r in rows:
        part = np.array(ids[r["sequence_id"]][r["offset"] : r["offset"] + r["length"]], dtype="<u4")
        assert zlib.crc32(part.tobytes()) == r["ids_crc32"]


def test_best_fit_plan_wastes_little():
    histogram = {n: 1 + n * 7 % 50 for n in range(1, 4097)}
    runs = packing.plan(histogram)
    assert Counter({n: sum(r.n_pieces for r in runs if r.length == n) for n in histogram}) == Counter(histogram)
    used = {r.first_sequence + -(-r.n_pieces // r.per_sequence) for r in runs}
    assert max(used) <= 1.01 * sum(n * c for n, c in histogram.items()) / 4096 + 1


def test_shards_hold_equal_texts_together(docs, texts, no_docs):
    rows = sharding.shard_by_bytes(docs).collect()
    assert Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in rows) == Counter(
        (i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in texts)
    where, slots = defaultdict(set), defaultdict(list)
    for r in rows:
        where[r["text_crc32"]].add(r["shard"])
        slots[r["shard"]].append(r["slot"])
    assert all(len(s) == 1 for s in where.values()) and max(slots) < 8
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.shard_by_bytes(no_docs).count() == 0


def test_smallest_largest_shard():
    sizes = [7, 2, 5, 10, 8]
    assert sharding.minimax_cuts(sizes, 2) == [3]
    assert sharding.minimax_cuts(sizes, 9) and sharding.minimax_cuts([], 3) == []


def test_shards_beside_an_oversized_text_are_near_equal():
    sizes = [10] * 300 + [5000] + [10] * 700
    ends = [0, *sharding.minimax_cuts(sizes, 8), len(sizes)]
    shares = sorted(sum(sizes[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True))
    assert len(shares) == 8 and shares[-1] == 5000 and 1400 <= shares[0] and shares[-2] <= 1500
    assert sharding.minimax_cuts([6, 5, 100], 3) == [1, 2]
    assert sharding.minimax_cuts([6, 5, 1, 100], 3) == [1, 3]


def test_mix_meets_target_weights(spark, docs, no_docs):
    many = spark.range(60_000).selectExpr("id as doc_id", "'same length' as text", "if(id % 10 = 0, 'a', 'b') as source")
    weights = spark.createDataFrame([("a", 1.0), ("b", 1.0), ("never seen", 5.0), ("b", None)], "source string, weight double")
    mixed = mixing.mix(many, weights)
    n = Counter(r["source"] for r in mixed.select("source").collect())
    assert n["a"] == pytest.approx(30_000, rel=0.05) and n["b"] == pytest.approx(30_000, rel=0.05)
    copies = Counter(r["copy"] for r in mixed.filter("source = 'b'").collect())
    rate = 30_000 / 54_000
    assert copies[0] == pytest.approx(54_000 * (1 - math.exp(-rate)), rel=0.05)
    assert mixing.mix(docs).columns == docs.columns and mixing.mix(no_docs).count() == 0


def test_language_model_matches_its_definition(docs, texts, no_docs):
    def tokens(text):
        return [*WORDS.findall("".join(c.lower() if c.isascii() else c for c in text or "")), "</end>"]

    held_out = {i: zlib.crc32(("" if i is None else str(i)).encode()) % 10 == 0 for i, _ in texts}
    pairs, before, counts = Counter(), Counter(), Counter()
    for doc_id, text in texts:
        if not held_out[doc_id]:
            w = tokens(text)
            counts.update(w)
            before.update(["<start>", *w[:-1]])
            pairs.update(zip(["<start>", *w], w, strict=False))
    follows, n, v = Counter(b for _, b in pairs), sum(counts.values()), len(counts)
    off, word_off = (language_model._discounts([sum(c == k for c in x.values()) for k in (1, 2, 3, 4)])
                     for x in (pairs, follows))
    kinds = defaultdict(float)
    for (a, _), c in pairs.items():
        kinds[a] += off[min(c, 3)]
    mass = sum(word_off[min(c, 3)] for c in follows.values()) / len(pairs)

    def p(a, b):
        word = (follows[b] - word_off[min(follows[b], 3)]) / len(pairs) + mass / (v + 1)
        if not before[a]:
            return word
        return (pairs[a, b] - off[min(pairs[a, b], 3)] + kinds[a] * word) / before[a]

    assert sum(p("<start>", b) for b in [*counts, "never seen"]) == pytest.approx(1)
    got = language_model.score_held_out(docs).collect()
    expected = []
    for doc_id, text in texts:
        w = tokens(text)
        expected.append((doc_id is None, doc_id or 0, len(w), held_out[doc_id], sum(counts[x] > 0 for x in w), n,
                         sum(math.log10((counts[x] + 0.1) / (n + 0.1 * (v + 1))) for x in w),
                         sum(math.log10(p(a, b)) for a, b in zip(["<start>", *w], w, strict=False))))
    rows = sorted((r["doc_id"] is None, r["doc_id"] or 0, r["n_tokens"], r["held_out"], r["n_known"], r["train_tokens"],
                   r["base_score"], r["score"]) for r in got)
    for a, b in zip(rows, sorted(expected), strict=True):
        assert a[:6] == b[:6] and a[6:] == pytest.approx(b[6:], abs=1e-6)
    assert language_model.score_held_out(no_docs).count() == 0


def test_language_model_predicts_held_out_text(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    total = language_model.score_held_out(docs).filter("held_out").selectExpr("sum(score)", "sum(base_score)").first()
    assert total[0] > total[1]


def test_filtering_measures_each_text_once(docs):
    kept = quality.keep_good(docs)
    plan = kept._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("[#*$%&|<>]") == 1
    judged = quality.judge(docs).filter("quality.kept")
    assert kept.columns == docs.columns
    assert sorted(r["_doc"] for r in kept.collect()) == sorted(r["_doc"] for r in judged.collect())


def test_cuts_reach_the_smallest_largest_shard():
    """Against every way to cut a few groups."""
    r = random.Random(8)
    for _ in range(300):
        sizes = [r.choice((1, 2, 3, 50)) * r.randrange(1, 9) for _ in range(r.randrange(1, 9))]
        shards = r.randrange(1, 6)
        ways = [[0, *c, len(sizes)] for n in range(shards) for c in itertools.combinations(range(1, len(sizes)), n)]
        def largest(ends):
            return max(sum(sizes[a:b]) for a, b in itertools.pairwise(ends))
        assert largest([0, *sharding.minimax_cuts(sizes, shards), len(sizes)]) == min(map(largest, ways))
    for n in (9, 50):
        ends = [0, *sharding.minimax_cuts([10] * n, 8), n]
        assert len(ends) == 9 and {b - a for a, b in itertools.pairwise(ends)} <= {n // 8, n // 8 + 1}


def test_shards_are_planned_down_to_single_texts(spark, monkeypatch):
    """With ranges of two bits, many groups share a range, and the largest shard is still the smallest possible."""
    monkeypatch.setattr(sharding, "_GROUP_BITS", 4)
    r = random.Random(9)
    rows = spark.createDataFrame([(i, f"{i} " * r.randrange(1, 40)) for i in range(500)], "doc_id long, text string")
    hashed = rows.select(F.xxhash64("text").alias("h"), (F.octet_length("text") + 1).alias("size")).orderBy("h").collect()
    best = sharding.smallest_capacity([x["size"] for x in hashed], 8)
    filled = {x["shard"]: x["n"] for x in sharding.shard(rows).groupBy("shard").agg(F.sum("size").alias("n")).collect()}
    assert len(filled) == 8 and max(filled.values()) == best


def test_one_small_source_with_half_the_weight(spark):
    rows = spark.createDataFrame([(0, "text", "small")] + [(i, "text", "large") for i in range(1, 40_000)], "doc_id long, text string, source string")
    weights = spark.createDataFrame([("small", 1.0), ("large", 1.0)], "source string, weight double")
    n = {x["source"]: x["count"] for x in mixing.mix(rows, weights).groupBy("source").count().collect()}
    assert abs(n["small"] - 20_000) < 900 and abs(n["large"] - 20_000) < 900  # six standard deviations


def test_words_whose_small_letters_split(tokenizer):
    encoder, whole = packing.WordEncoder(tokenizer), Tokenizer.from_str(tokenizer)
    for text in ("İstanbul", "DİYARBAKIR.", "ΣΟΦΟΣ Éa ǅ"):
        assert list(memoryview(encoder.encode(text)).cast("I")) == whole.encode(text, add_special_tokens=False).ids
