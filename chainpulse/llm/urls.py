"""URL filters: allow and block rules matched by a sorted sweep over reversed hosts.

With its labels reversed, a host and all its subdomains form one interval of keys
(``com.example.`` to just before the next name), and such intervals are nested or
apart.  URLs and rules are range-partitioned on the same keys and read in order,
each task keeping a stack of the rules whose interval it is in.  A rule goes to
every partition that its interval meets, so none depends on its neighbours.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

URLS_PER_PARTITION = 500_000
_SAMPLES_PER_PARTITION = 40
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LAST = "\U0010ffff"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host, lower-cased, and path of a URL; both empty without ``://`` or for null."""
    after = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)\z", 1), F.lit(""))
    host = F.translate(F.regexp_extract(after, r"^([^/?#]*)", 1), _UPPER, _UPPER.lower())
    return host, F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1)


def host_key(host: Column) -> Column:
    """Labels from the last to the first, each ended by a dot; empty for an empty host."""
    return F.when(host == "", "").otherwise(F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit(".")))


@dataclass
class _Level:
    """Rules of one host, by path."""

    key: str
    host: str
    paths: dict[str, str] = field(default_factory=dict)

    def best(self, path: str) -> tuple[int, int, str, str] | None:
        for size in sorted({len(p) for p in self.paths}, reverse=True):
            if size <= len(path) and (verdict := self.paths.get(path[:size])):
                return len(self.host) + size, len(self.host), self.host + path[:size], verdict
        return None


def _sweep(batches: Iterator[pa.RecordBatch], default: str) -> Iterator[pa.RecordBatch]:
    """Verdicts for one partition of rules and URLs sorted by key, rules first."""
    stack: list[_Level] = []
    for batch in batches:
        rows: list[tuple] = []
        for key, is_url, page_id, host, path, verdict in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            while stack and not key.startswith(stack[-1].key):
                stack.pop()
            if is_url:
                found = max((b for level in stack if (b := level.best(path))), default=(0, 0, None, default))
                rows.append((page_id, host, path, found[2], found[3]))
                continue
            if not stack or stack[-1].key != key:
                stack.append(_Level(key, host))
            if stack[-1].paths.get(path) != "block":
                stack[-1].paths[path] = verdict
        columns = zip(*rows, strict=True) if rows else [[]] * 5
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.int64(), *[pa.string()] * 4), strict=True)],
            ["page_id", "host", "path", "rule", "verdict"])


def _split_points(keys: DataFrame) -> list[str]:
    """Keys that cut the URLs into partitions of similar size.

    They come from a sample of at most 40 keys per partition, which only sets where
    partitions end, never a verdict.
    """
    parts = max(keys.sparkSession.sparkContext.defaultParallelism, -(-keys.count() // URLS_PER_PARTITION))
    sample = [r[0] for r in keys.orderBy("place").limit(parts * _SAMPLES_PER_PARTITION).select("key").collect()]
    sample.sort()
    return [sample[i * len(sample) // parts] for i in range(1, parts)] if sample else []


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """One verdict per row of ``pages`` (page_id, url): page_id, host, path, rule, verdict.

    ``rules`` has (host, path, verdict), verdict ``allow`` or ``block``.  A rule fits
    its host and all subdomains if the URL's path starts with the rule's path; the
    longest (host and path together, then host) wins, and ``block`` wins over
    ``allow`` for the same host and path.  A URL that no rule fits has a null rule
    and the verdict ``default``.  Null URLs and URLs without ``://`` have empty host
    and path.  Repeated rows are judged one by one; rules with nulls are left out.
    """
    host, path = host_and_path(F.col("url"))
    urls = (pages.select(F.col("page_id").cast("long").alias("page_id"), "url")
            .select("page_id", host.alias("host"), path.alias("path"), F.xxhash64("page_id", "url").alias("place"))
            .withColumn("key", host_key(F.col("host"))))
    cuts = _split_points(urls.select("key", "place"))

    def place_urls(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A key that several cuts repeat has several partitions to itself; its URLs are spread over them."""
        for batch in batches:
            keys, places = batch["key"].to_pylist(), batch["place"].to_pylist()
            low = [bisect_left(cuts, k) for k in keys]
            part = [a + h % (bisect_right(cuts, k) - a + 1) for a, k, h in zip(low, keys, places, strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(part, pa.int32()), *batch.columns], ["part", *batch.schema.names])

    def place_rules(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [range(bisect_left(cuts, k), bisect_right(cuts, k + _LAST) + 1) for k in batch["key"].to_pylist()]
            rows = pa.array([i for i, span in enumerate(spans) for _ in span], pa.int64())
            part = pa.array([p for span in spans for p in span], pa.int32())
            yield pa.RecordBatch.from_arrays([part, *(c.take(rows) for c in batch.columns)], ["part", *batch.schema.names])

    shape = "part int, key string, is_url boolean, page_id long, host string, path string, verdict string"
    dealt_rules = (rules.select("host", "path", "verdict").dropna()
                   .select(host_key(F.lower("host")).alias("key"), F.lit(False).alias("is_url"),
                           F.lit(None).cast("long").alias("page_id"), F.lower("host").alias("host"), "path", "verdict")
                   .mapInArrow(place_rules, shape))
    dealt_urls = (urls.select("key", F.lit(True).alias("is_url"), "page_id", "host", "path",
                              F.lit(None).cast("string").alias("verdict"), "place")
                  .mapInArrow(place_urls, shape + ", place long").drop("place"))
    return (dealt_rules.unionByName(dealt_urls)
            .repartitionById(len(cuts) + 1, F.col("part"))
            .sortWithinPartitions("key", "is_url").drop("part")
            .mapInArrow(lambda batches: _sweep(batches, default),
                        "page_id long, host string, path string, rule string, verdict string"))
