"""URL rules, vector search and licence scans against brute force."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from chainpulse.llm import licenses, urls, vectors
from chainpulse.llm.components import components

RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
         ("example.com", "/en/free/", "allow"), ("net", "/es/", "block"), ("net", "/es/", "allow"), (None, "/", "block")]
LAST = (1 << 63) - 1
URLS = ["http://example.com/en/a?b#c", "HTTP://WWW.Example.COM/en/a", "https://a.b.example.com/en/free/x", "x://badexample.com/en/",
        "http://example.com", "http://example.com?/en/", "http://m.example.net/es/#x", "http://net/es/", "no scheme", "", None,
        "http://com/en://x/", "http://example.com/en", "http://é.com/é\n/x?", "http:///en/", "http://example.org/en/"]


def verdict(url):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        end = min(rest.find(c) % (len(rest) + 1) for c in "/?#")
        host, rest = "".join(c.lower() if c.isascii() else c for c in rest[:end]), rest[end:]
        path = rest[: min(rest.find(c) % (len(rest) + 1) for c in "?#")]
    fits = [(len(h + p), len(h), v == "block", h + p, v) for h, p, v in RULES
            if h and f".{host}".endswith(f".{h}") and path.startswith(p)]
    return host, path, *(max(fits)[3:] if fits else (None, "allow"))


def test_url_rules(spark, monkeypatch):
    monkeypatch.setattr(urls, "URLS_PER_PARTITION", 10)
    pages = [(i, URLS[i % len(URLS)], "x") for i in range(90)] + [(i, URLS[0], "x") for i in range(90, 140)] + [(None, None, None)]
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    table = spark.createDataFrame(pages, "page_id long, url string, verdict string")
    got = Counter(map(tuple, urls.judge_urls(table, rules).collect()))
    assert got == Counter((i, *verdict(u)) for i, u, _ in pages)
    assert urls.judge_urls(table.limit(0), rules).count() == 0
    assert {r["verdict"] for r in urls.judge_urls(table, rules.limit(0)).collect()} == {"allow"}


@pytest.mark.parametrize("scale", [0.2, 300_000.0])
def test_top_k_is_exact(spark, monkeypatch, scale):
    monkeypatch.setattr(vectors, "_BLOCK", 50)
    r = random.Random(3)
    rows = [(i, [r.gauss(0, scale) for _ in range(16)]) for i in range(300)]
    rows += [(i + 300, rows[7][1]) for i in range(30)] + [(7, rows[7][1]), (None, rows[8][1])]
    odd = [(900, None), (950, []), (1000, [1.0, None]), (1050, [float("nan")] * 16), (1100, [float("inf")] * 16),
           (1150, [0.5, 0.25]), (1151, [0.5, -0.25])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    whole = [[int(256 * x // 1) for x in v] for _, v in ((r["vec_id"], r["embedding"]) for r in table.limit(len(rows)).collect())]
    ids, expected = [i for i, _ in rows], Counter()
    for a, i in enumerate(ids):
        if i is not None and i % 50 == 0:
            scores = sorted((-sum(x * y for x, y in zip(whole[a], v, strict=True)), LAST if j is None else j)
                            for b, (j, v) in enumerate(zip(ids, whole, strict=True)) if a != b)
            expected.update((i, k + 1, None if j == LAST else j, -s) for k, (s, j) in enumerate(scores[:5]))
    expected[1150, 1, 1151, 128 * 128 - 64 * 64] += 1
    assert Counter(map(tuple, vectors.nearest_by_inner_product(table).collect())) == expected
    assert vectors.nearest_by_inner_product(table.limit(0)).count() == 0


def test_queries_for_every_block_stay_out_of_the_driver(spark):
    r = random.Random(5)
    table = spark.createDataFrame([(i, [r.gauss(0, 1) for _ in range(8)]) for i in range(200)], "vec_id long, embedding array<double>")
    found = vectors.nearest_by_inner_product(table)
    assert len(found.collect()) == 20
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("outlier", [1, 1 << 20])
def test_bounds_lose_no_neighbour(monkeypatch, outlier):
    monkeypatch.setattr(vectors, "_TILE", 64)
    r = np.random.default_rng(6)
    block = r.normal(0, 30, (500, 12)).astype(np.int64)
    block[r.integers(0, 500, 150)] = block[3]
    block[r.integers(0, 500, 60)] = 0
    block[::50, 0] *= outlier
    rows = np.arange(500)
    asks = np.concatenate([rows[::7], [3]])
    scores = block[asks] @ block.T
    scores[np.arange(len(asks)), asks] = -(1 << 62)
    expected = np.argsort(-scores, axis=1, kind="stable")[:, :5]
    q, v, score = vectors._best(block[asks], asks, block, rows, vectors._large_values(block), 5)
    assert (v.reshape(-1, 5) == expected).all() and (score == scores[q, v]).all()


def test_scores_beyond_64_bits_are_refused(spark):
    with pytest.raises(ValueError, match="too large"):
        vectors.nearest_by_inner_product(spark.createDataFrame([(0, [1e9, 0.0]), (1, [1e9, 1.0])], "vec_id long, embedding array<double>"))


def test_licenses_pass_down_directories(spark):
    mit, gpl = "Released under the MIT License.", "This work is licensed under the GNU General Public License, version 3."
    files = spark.createDataFrame([
        (1, "a/LICENSE", f"Some prose.\n{mit}\nMore prose."), (2, "a/b/c.txt", "nothing"), (3, "a/b/d.txt", gpl.upper()),
        (4, "a/b/e/COPYING.md", gpl), (5, "a/b/e/f.txt", None), (6, "top.txt", ""), (7, None, "nothing"), (7, None, "nothing"),
        (8, "ab/x.txt", "the license of the work and the version"), (9, "a/b/e/NOTICE", "no licence here"),
    ], "doc_id long, path string, text string")
    got = Counter((r["doc_id"], r["license"], r["inherited_from"]) for r in licenses.scan_licenses(files).collect())
    assert got == Counter([
        (1, "MIT", None), (2, "MIT", "a"), (3, "GPL-3.0", None), (4, "GPL-3.0", None), (5, "GPL-3.0", "a/b/e"), (6, None, None),
        (7, None, None), (7, None, None), (8, None, None), (9, "GPL-3.0", "a/b/e")])
    assert licenses.scan_licenses(files.limit(0)).count() == 0


def test_real_licence_files_and_headers(spark):
    whole = {name: text for name, text in licenses.all_templates() if len(text) > 900}
    apache = "Licensed under the Apache License, Version 2.0."
    rows = [(f"{name}/LICENSE", f"{name} licence\n\nCopyright (c) 2020 Somebody Made Up\n\n{text}", name) for name, text in whole.items()]
    rows += [("MIT/a.py", "x = 1", "MIT"), ("b.c", "// SPDX-License-Identifier: MIT\nint x;", "MIT"),
             ("c.c", "/* SPDX-License-Identifier: (GPL-2.0-only OR MIT) */", "(GPL-2.0-only OR MIT)"),
             ("f.c", "// SPDX-License-Identifier: MIT.", "MIT"), ("g.html", "<!-- SPDX-License-Identifier: MIT-->", "MIT"),
             ("h.txt", "Files have SPDX-License-Identifier: tags in them.", None), ("i.c", "/* SPDX-License-Identifier: MIT-0 */", "MIT-0"),
             ("d.txt", f"Some words of our own come first here. {apache} Then the story goes on with other words.", "Apache-2.0"),
             ("e.txt", "of the and to the or a of the", None)]
    files = spark.createDataFrame([(i, path, text) for i, (path, text, _) in enumerate(rows)], "doc_id long, path string, text string")
    assert len(whole) == 10
    assert {r["path"]: r["license"] for r in licenses.scan_licenses(files).collect()} == {path: name for path, _, name in rows}


@pytest.mark.parametrize("edges", [[(i, i + 1) for i in range(60)], [(5, 9), (9, 5), (7, 7), (1, 9), (20, 30), (None, 3)], []])
def test_components(spark, edges):
    smallest = {x: x for e in edges if None not in e and e[0] != e[1] for x in e}
    for _ in smallest:
        for a, b in edges:
            if a in smallest and b in smallest:
                smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    assert dict(components(spark.createDataFrame(edges, "x long, y long")).collect()) == smallest
