"""Loading the chain tables with their declared schemas.

Each table is one Parquet dataset ``<base>/<name>.parquet``.  The reader takes
the file's own schema (a metadata read), fails fast when a declared column is
missing, and projects every declared column cast to its declared type.  The
projection sits directly on the scan, so Catalyst still prunes unused columns
and pushes filters into the Parquet reader.
"""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chainpulse.session import configured_checkpoint_dir
from chainpulse.sources.schemas import ALIASES, SCHEMAS
from chainpulse.sources.versioned import is_missing


class MissingColumnError(ValueError):
    """An input lacks a column its declared schema requires."""


def conform(df: DataFrame, schema: T.StructType, name: str = "input") -> DataFrame:
    """Project ``df`` onto ``schema``: check presence, cast types, fix order.

    Numeric big columns are accepted and turned into text, so a table exported
    with numbers instead of strings still reads.
    """
    have = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in have]
    if missing:
        raise MissingColumnError(f"{name}: missing declared column(s) {missing}")
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if have[f.name] != f.dataType:
            c = c.cast(f.dataType)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{ALIASES.get(name, name)}.parquet"


def file_columns(spark: SparkSession, file: str) -> set[str]:
    """Top-level columns of one Parquet file, from its footer; runs no Spark job."""
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    source = jvm.org.apache.parquet.hadoop.util.HadoopInputFile.fromPath(jvm.org.apache.hadoop.fs.Path(file), conf)
    reader = jvm.org.apache.parquet.hadoop.ParquetFileReader.open(source)
    try:
        schema = reader.getFileMetaData().getSchema()
        return {schema.getFieldName(i) for i in range(schema.getFieldCount())}
    finally:
        reader.close()


def check_files(spark: SparkSession, base_dir: str, names: Iterable[str]) -> None:
    """Fail unless every file of the named tables has all declared columns.

    A dataset's own schema comes from one of its files; a column that other files
    lack would silently read as null there.  Files that passed are noted in the
    session's shared checkpoint folder, if it names one, by path, size and time of
    change, so a later run opens only new files.
    """
    listed = [spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(table_path(base_dir, n))
              .select(F.lit(n).alias("name"), "path", "length", F.unix_millis("modificationTime").alias("changed"))
              for n in sorted({ALIASES.get(n, n) for n in names})]
    files = reduce(DataFrame.unionByName, listed).where(F.col("path").endswith(".parquet"))
    folder = configured_checkpoint_dir(spark)
    record = f"{folder}/checked-files"
    if folder:
        try:
            files = files.join(spark.read.schema(files.schema).json(record), ["name", "path", "length", "changed"], "left_anti")
        except AnalysisException as e:
            if not is_missing(e):
                raise
    new = files.collect()  # paths of the files to open here

    def check(row) -> None:
        columns = file_columns(spark, row["path"])
        missing = [c for c in SCHEMAS[row["name"]].names if c not in columns]
        if missing:
            raise MissingColumnError(f"{row['name']} ({row['path']}): missing declared column(s) {missing}")

    with ThreadPoolExecutor(16) as pool:
        list(pool.map(check, new))
    if new and folder:
        spark.createDataFrame(new, files.schema).coalesce(1).write.mode("append").json(record)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one chain table with its declared schema."""
    real = ALIASES.get(name, name)
    return conform(spark.read.parquet(table_path(base_dir, real)), SCHEMAS[real], real)


class ChainTables:
    """Lazily loaded, schema-checked chain tables under one directory.

    ``tables.block_headers`` (or ``tables["block_headers"]``) reads on first
    use; each DataFrame is created once per instance so that identical scans
    in one plan are recognised and reused by Spark.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        real = ALIASES.get(name, name)
        if real not in self._cache:
            self._cache[real] = read_table(self.spark, self.base_dir, real)
        return self._cache[real]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS and name not in ALIASES:
            raise AttributeError(name)
        return self[name]

    def check(self, names: list[str]) -> None:
        """Check every file of the named tables before any work starts."""
        check_files(self.spark, self.base_dir, names)


class CatalogTables(ChainTables):
    """The chain tables as catalog tables or views (``spark.table``).

    For tables registered in a metastore, or views over any source a
    DataFrame reader supports (for example ``spark.read.jdbc`` with a
    partition column, so that the database is read in parallel ranges).
    """

    def __init__(self, spark: SparkSession, database: str | None = None):
        super().__init__(spark, "")
        self.database = database

    def __getitem__(self, name: str) -> DataFrame:
        real = ALIASES.get(name, name)
        if real not in self._cache:
            qualified = f"{self.database}.{real}" if self.database else real
            self._cache[real] = conform(self.spark.table(qualified), SCHEMAS[real], real)
        return self._cache[real]

    def check(self, names: list[str]) -> None:
        """Load (and so schema-check) every named table before any work starts."""
        for n in names:
            self[n]
