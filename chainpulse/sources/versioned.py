"""A directory of immutable table versions with an append-only commit log.

Every change writes a complete new version into a fresh folder
``<path>/v=<n>-<id>/`` and only then appends one record
``(version, batch_id, folder, meta)`` to ``<path>/_commits``.  Readers take
the folder of the highest committed version, so a job stopped half-way leaves
the last committed version in force (a half-written folder is never read);
re-running a batch id that has committed is a no-op.  Both writes go through
Spark's file committer, so the log and the data live on whatever shared
storage the path names.  Nothing is ever overwritten.

One writer at a time: two jobs committing to the same folder concurrently
could both claim the next version number.  The log is only ever aggregated
(its highest version, or whether one batch id is in it), never collected
whole.  Versions this object committed and then superseded are removed,
keeping the newest ``keep``; folders written by other runs are left alone.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_LOG_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("batch_id", T.StringType()),
    T.StructField("folder", T.StringType()),
    T.StructField("meta", T.StringType()),
])


def is_missing(error: AnalysisException) -> bool:
    """Whether a read failed because nothing has been written there yet."""
    return error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str, keep: int = 2):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keep = max(keep, 1)
        self._made: list[tuple[int, str]] = []

    @property
    def log_path(self) -> str:
        return f"{self.path}/_commits"

    def _log(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(_LOG_SCHEMA).json(self.log_path)
        except AnalysisException as e:
            if not is_missing(e):
                raise
            return None

    def _latest(self):
        log = self._log()
        if log is None:
            return None
        return log.orderBy(F.col("version").desc()).select("version", "folder", "meta").first()

    def version(self) -> int:
        """Highest committed version, 0 when nothing has been committed."""
        row = self._latest()
        return int(row.version) if row is not None and row.version is not None else 0

    def meta(self) -> str | None:
        """The note committed with the current version."""
        row = self._latest()
        return row.meta if row is not None else None

    def is_applied(self, batch_id: str) -> bool:
        log = self._log()
        return log is not None and not log.where(F.col("batch_id") == batch_id).isEmpty()

    def applied(self) -> _Applied:
        """Membership test for committed batch ids: ``batch_id in table.applied()``."""
        return _Applied(self)

    def read(self) -> DataFrame | None:
        row = self._latest()
        if row is None or row.folder is None:
            return None
        return self.spark.read.parquet(f"{self.path}/{row.folder}")

    def commit(self, df: DataFrame, batch_id: str, partition_by: list[str] | None = None,
               meta: str | None = None) -> int:
        """Write ``df`` as the next version, then record it; returns the version."""
        v = self.version() + 1
        folder = f"v={v}-{uuid.uuid4().hex[:12]}"
        w = df.write.mode("errorifexists")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(f"{self.path}/{folder}")
        self.spark.createDataFrame([(v, batch_id, folder, meta)], _LOG_SCHEMA).coalesce(1) \
            .write.mode("append").json(self.log_path)
        self._made.append((v, folder))
        self._drop_superseded(v)
        return v

    def _drop_superseded(self, current: int) -> None:
        old = [(m, f) for m, f in self._made if m <= current - self.keep]
        if not old:
            return
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for m, f in old:
            p = jvm.org.apache.hadoop.fs.Path(f"{self.path}/{f}")
            p.getFileSystem(conf).delete(p, True)
            self._made.remove((m, f))


class _Applied:
    def __init__(self, table: VersionedTable):
        self.table = table

    def __contains__(self, batch_id: str) -> bool:
        return self.table.is_applied(batch_id)
