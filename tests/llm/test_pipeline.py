"""The whole way from documents to packed sequences."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest

import corpus_pipeline
from tests.llm.conftest import SCHEMA, WORDS, prose


@pytest.fixture(scope="module")
def sources(docs, spark):
    """The shared documents, a very long one, and plain ones, all made up for these tests."""
    more = [(1000 + i, " ".join(prose(1000 + i, 150)), "en", "big", 0, "mine", i, "own") for i in range(40)]
    long = (2000, " ".join(prose(2000, 60_000)), "en", "small", 0, "mine", 0, "own")
    return docs.unionByName(spark.createDataFrame([*more, long], SCHEMA)).repartition(3)


def test_each_stage_does_its_work(spark, sources, tmp_path):
    found = {}
    now = sources
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, now = now, stage(spark, now, str(tmp_path)).cache()
        assert now.schema.names == before.schema.names
        found[name] = {r["doc_id"]: r["text"] for r in now.collect()}
    plain = {*range(1000, 1040), 2000}
    good, single, cut, mixed = found.values()
    assert plain <= set(good) and not {60, 61, 62, 63, 65, 66} & set(good)
    assert plain <= set(single) and len({3, 5, 9, *range(20, 32)} & set(single)) == 1
    assert set(cut) == set(single) and len(WORDS.findall(cut[41])) == 105 and cut[40] == single[40]
    assert set(mixed) <= set(cut) and all(cut[i] == text for i, text in mixed.items())


def test_the_last_stage_packs_what_the_others_keep(spark, sources, no_docs, tmp_path):
    for name, docs in (("some", sources), ("none", no_docs)):
        docs.write.parquet(os.path.join(tmp_path, name, "documents.parquet"))
    places = defaultdict(list)
    for r in corpus_pipeline.run(spark, str(tmp_path / "some")).collect():
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    assert places
    for pieces in places.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 4096
    assert corpus_pipeline.run(spark, str(tmp_path / "none")).count() == 0
