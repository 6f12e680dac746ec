"""What the corpus operators share: reading tables, held-out folds, stored steps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.sources.workspace import run_dir


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def fold(key: str, folds: int) -> Column:
    """Fold of a row: CRC-32 of its key's decimal text, modulo the fold count."""
    return F.crc32(F.col(key).cast("string")) % folds


def unused(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of the rows is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows written to shared storage and read back.

    It cuts the lineage: later steps read files, so a lost executor costs the
    tasks it ran and not the whole history.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tasks(spark: SparkSession) -> int:
    """Partitions for an explicit exchange, as the session sets them."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
