"""Parquet tables replaced by whole versions, with an explicit commit marker.

A table is a folder of ``version=<n>`` sub-folders.  A version becomes
visible only once its ``_COMMITTED`` marker exists, so readers never see a
half-written refresh, and a failed or interrupted job leaves the previous
version current.  Rewriting a version that was never committed is the way
to resume: the same inputs give the same files.

Plain Parquet has no MERGE; replacing a version is the copy-on-write form of
an upsert.  Old versions stay for time travel until an operator removes
them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MARKER = "_COMMITTED"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isFile())


def first_delivery(spark: SparkSession, path: str) -> str:
    """Name, size and time of the oldest file of a feed, or of the file itself.

    New deliveries leave it as it is; an export written anew changes it.
    """
    fs, p, _ = _fs(spark, path)
    files = [f for f in fs.listStatus(p) if f.isFile() and not f.getPath().getName().startswith(("_", "."))]
    found = [(f.getModificationTime(), f.getPath().getName(), f.getLen()) for f in files]
    return ":".join(map(str, min(found, default=())))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file, replacing any existing one."""
    fs, p, _ = _fs(spark, path)
    fs.create(p, True).close()


def remove_tree(spark: SparkSession, path: str) -> None:
    """Delete a folder this job created itself in the same run."""
    fs, p, _ = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def child_names(spark: SparkSession, path: str) -> list[str]:
    fs, p, _ = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


class VersionedTable:
    """One logical table stored as committed, immutable versions.

    Tables given the same ``commits`` folder share their markers: one commit
    makes a version of all of them current at once.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, commits: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.commits = (commits or root).rstrip("/")

    def version_path(self, version: int) -> str:
        return f"{self.root}/version={version}"

    def versions(self) -> list[int]:
        """Committed versions, oldest first."""
        out = []
        for name in child_names(self.spark, self.commits):
            if name.startswith("version="):
                v = int(name.split("=", 1)[1])
                if path_exists(self.spark, f"{self.commits}/{name}/{MARKER}"):
                    out.append(v)
        return sorted(out)

    def latest(self) -> int | None:
        v = self.versions()
        return v[-1] if v else None

    def read(self, version: int | None = None) -> DataFrame:
        """Rows of a committed version (the latest by default); empty if none."""
        version = self.latest() if version is None else version
        if version is None:
            return self.spark.createDataFrame([], self.schema)
        names = [f.name for f in self.schema.fields]
        return (self.spark.read.schema(self.schema)
                .option("recursiveFileLookup", "true")
                .parquet(self.version_path(version)).select(*names))

    def write(self, df: DataFrame, version: int) -> None:
        """Write (or rewrite) an uncommitted version."""
        df.select(*[f.name for f in self.schema.fields]).write.mode("overwrite") \
          .parquet(self.version_path(version))

    def write_part(self, df: DataFrame, version: int, part: str) -> None:
        """Write (or rewrite) one named part of an uncommitted version.

        Parts let independent jobs fill one version side by side; a version
        is read as the union of its parts.
        """
        df.select(*[f.name for f in self.schema.fields]).write.mode("overwrite") \
          .parquet(f"{self.version_path(version)}/{part}")

    def commit(self, version: int) -> None:
        touch(self.spark, f"{self.commits}/version={version}/{MARKER}")

    def discard(self, version: int) -> None:
        """Remove a version this run wrote but did not commit."""
        if version not in self.versions():
            remove_tree(self.spark, self.version_path(version))

    def replace(self, df: DataFrame, version: int | None = None) -> int:
        """Write and commit a new version holding exactly ``df``."""
        if version is None:
            latest = self.latest()
            version = 0 if latest is None else latest + 1
        self.write(df, version)
        self.commit(version)
        return version


class KeyedTable:
    """One row per key, stored as changes since the last full version.

    An upsert writes only the rows that changed.  After ``merge_every`` of
    them the newest rows are written out as a full version, so reads stay
    short.  Repeating an upsert rewrites its own version with the same rows.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, keys: list[str], merge_every: int = 10):
        self.full = VersionedTable(spark, f"{root}/full", schema)
        self.changes = VersionedTable(spark, f"{root}/changes", schema)
        self.keys = keys
        self.merge_every = merge_every

    def _open_changes(self) -> list[int]:
        merged = self.full.latest()
        return [v for v in self.changes.versions() if merged is None or v > merged]

    def read(self) -> DataFrame:
        """The newest row of each key."""
        names = self.full.schema.names
        parts = [self.full.read().withColumn("_version", F.lit(-1))]
        parts += [self.changes.read(v).withColumn("_version", F.lit(v)) for v in self._open_changes()]
        newest = (reduce(DataFrame.unionByName, parts).groupBy(*self.keys)
                  .agg(F.max_by(F.struct(*names), "_version").alias("_row")))
        return newest.select(*[F.col("_row")[n].alias(n) for n in names])

    def upsert(self, rows: DataFrame, version: int) -> None:
        """Set the rows of their keys; versions rise from one upsert to the next."""
        self.changes.replace(rows, version)
        if len(self._open_changes()) >= self.merge_every:
            self.full.replace(self.read(), version)
