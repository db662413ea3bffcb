"""Versioned output folders: latest read, committed batch ids, retention."""

from __future__ import annotations

import os

from chainpulse.sources.versioned import VersionedTable


def _folders(path):
    return sorted(f for f in os.listdir(path) if f.startswith("v="))


def test_commit_read_and_retention(spark, tmp_path):
    path = str(tmp_path / "t")
    first = VersionedTable(spark, path)
    assert first.version() == 0 and first.read() is None and "a" not in first.applied()
    first.commit(spark.range(3), "a", meta="one")
    assert first.version() == 1 and "a" in first.applied() and first.meta() == "one"
    assert first.read().count() == 3

    # A second writer (a later run) keeps the folders it did not make.
    later = VersionedTable(spark, path, keep=1)
    later.commit(spark.range(5), "b")
    later.commit(spark.range(7), "c")
    assert later.version() == 3 and later.read().count() == 7
    names = _folders(path)
    assert len(names) == 2                          # v=1 from the first run, v=3 kept
    assert any(n.startswith("v=1-") for n in names) and any(n.startswith("v=3-") for n in names)
    assert {"a", "b", "c"} <= {b for b in ("a", "b", "c") if b in later.applied()}
