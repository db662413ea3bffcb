"""Tables in hash buckets, where a batch reads and rewrites only the buckets it touches.

Rows are dealt into buckets by a hash of their key.  ``change`` reads the buckets that new
rows fall into, combines old and new rows, and writes the result to a fresh folder.
``commit`` then records, for all tables changed by a batch at once, which folder now holds
each bucket; buckets that the batch didn't touch stay where they are.  The record is a
``VersionedTable``, so a job stopped before its commit leaves the old state in force, and a
batch that has committed is known.

The number of buckets doubles when they get full on average.  This moves no rows: both
halves of a bucket point to its folder until the next change rewrites them.  A batch so
costs as much after years as on the first day.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chainpulse.sources.versioned import VersionedTable

#: Rows a bucket may hold on average before the number of buckets doubles.
ROWS_PER_BUCKET = 250_000
#: Hash values that are told apart, and so the greatest number of buckets.
_SLOTS = 1 << 16


@dataclass(frozen=True)
class _Table:
    """Folder of each bucket (null while empty) and number of rows in each folder."""

    schema: T.StructType
    folders: tuple[str | None, ...] = (None,)
    n_rows: dict[str, int] = field(default_factory=dict)


@dataclass(frozen=True)
class Change:
    """One table's touched buckets as they were and as they are to be."""

    name: str
    before: DataFrame
    after: DataFrame
    table: _Table


class BucketedTables:
    """Named tables under one folder that change together, batch by batch; one writer at a time."""

    def __init__(self, spark: SparkSession, path: str, rows_per_bucket: int = ROWS_PER_BUCKET):
        self.spark = spark
        self.path = path.rstrip("/")
        self.rows_per_bucket = rows_per_bucket
        self._record = VersionedTable(spark, f"{self.path}/_buckets")
        self._known: dict[str, _Table] | None = None
        self._made: set[str] = set()
        self._superseded: set[str] = set()

    def _tables(self) -> dict[str, _Table]:
        if self._known is None:
            record = self._record.read()
            schemas = json.loads(self._record.meta() or "{}")
            rows = record.orderBy("name", "bucket").collect() if record is not None else []
            self._known = {
                name: _Table(T.StructType.fromJson(schema), tuple(r["folder"] for r in rows if r["name"] == name),
                             {r["folder"]: r["n_rows"] for r in rows if r["name"] == name and r["folder"]})
                for name, schema in schemas.items()}
        return self._known

    def _load(self, folders: set[str], schema: T.StructType) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*(f"{self.path}/{f}" for f in sorted(folders)))

    def is_applied(self, batch_id: str) -> bool:
        return self._record.is_applied(batch_id)

    def read(self, name: str) -> DataFrame | None:
        """All rows of a table as last committed; None if it was never written."""
        table = self._tables().get(name)
        return None if table is None else self._load(set(table.folders) - {None}, table.schema)

    def folders(self, name: str) -> list[str | None]:
        """The folder of each bucket as last committed."""
        table = self._tables().get(name)
        return [] if table is None else list(table.folders)

    def change(self, name: str, keys: list[str], rows: DataFrame, combine: Callable[[DataFrame], DataFrame]) -> Change:
        """Combine new rows with the stored ones of the buckets they fall into; ``commit`` makes it count.

        ``combine`` gets old and new rows together and returns rows of the same columns.
        ``keys`` must be the same in every call for one table, and rows that ``combine``
        brings together must agree in them.
        """
        slot = F.pmod(F.xxhash64(*keys), F.lit(_SLOTS)).cast("int")
        slots = dict(rows.groupBy(slot.alias("slot")).count().collect())  # at most one row per hash value told apart
        table = self._tables().get(name) or _Table(rows.schema)
        if not slots:
            nothing = self._load(set(), table.schema)
            return Change(name, nothing, nothing, table)
        folders = table.folders
        while len(folders) < _SLOTS and sum(table.n_rows.values()) + sum(slots.values()) > len(folders) * self.rows_per_bucket:
            folders += folders
        n = len(folders)
        touched = {s % n for s in slots}
        old = {folders[b] for b in touched} - {None}
        touched |= {b for b in range(n) if folders[b] in old}
        before = self._load(old, table.schema)

        made = f"{name}/{uuid.uuid4().hex[:12]}"
        bucket = F.pmod(slot, F.lit(n)).alias("_bucket")
        (combine(before.unionByName(rows)).select("*", bucket).repartition("_bucket")
         .write.partitionBy("_bucket").parquet(f"{self.path}/{made}"))
        written = self.spark.read.schema(T.StructType([*table.schema, T.StructField("_bucket", T.IntegerType())])).parquet(f"{self.path}/{made}")
        sizes = {f"{made}/_bucket={b}": size for b, size in written.groupBy("_bucket").count().collect()}
        self._made.update(sizes)
        moved = {b: f"{made}/_bucket={b}" if f"{made}/_bucket={b}" in sizes else None for b in touched}
        now = _Table(table.schema, tuple(moved.get(b, f) for b, f in enumerate(folders)),
                     {f: size for f, size in table.n_rows.items() if f not in old} | sizes)
        return Change(name, before, self._load(set(sizes), table.schema), now)

    def commit(self, batch_id: str, *changes: Change) -> None:
        """Put all changes of a batch into force at once."""
        before = self._tables()
        after = before | {c.name: c.table for c in changes}
        record = [(name, b, f, t.n_rows.get(f)) for name, t in after.items() for b, f in enumerate(t.folders)]
        self._record.commit(
            self.spark.createDataFrame(record, "name string, bucket int, folder string, n_rows long").coalesce(1), batch_id,
            meta=json.dumps({name: t.schema.jsonValue() for name, t in after.items()}))
        self._known = after
        self._drop(self._superseded)  # readers of the state before this one have had a whole batch to finish
        self._superseded = {f for c in changes if c.name in before for f in before[c.name].n_rows if f not in c.table.n_rows}

    def _drop(self, folders: set[str]) -> None:
        """Delete superseded buckets that this object wrote itself; those of earlier runs stay."""
        context = self.spark.sparkContext
        for folder in folders & self._made:
            path = context._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{folder}")
            path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
            self._made.remove(folder)
