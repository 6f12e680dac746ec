"""Streaming readers of landing folders and the shared run machinery.

A feed is a folder (or file) of Parquet deliveries read in arrival order
with the declared schema.  Jobs run with ``availableNow`` so one call
drains everything landed so far and stops; the checkpoint makes the next
call continue where this one ended, including after a crash mid-batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as ST
from pyspark.sql.streaming import StreamingQuery

from cohortlab.sources import tables as T
from cohortlab.sources.versioned import is_file


def read_feed(spark: SparkSession, path: str, table: str,
              max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the deliveries under ``path`` with ``table``'s declared schema.

    The file source watches folders; a single delivery file is read through
    a glob that matches only itself.
    """
    if is_file(spark, path):
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(T.SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def run_to_end(stream: DataFrame, checkpoint: str, batch_fn: Callable[[DataFrame, int], None],
               output_mode: str = "append", name: str | None = None) -> StreamingQuery:
    """Process every landed delivery through ``batch_fn`` and wait for the end."""
    writer = (stream.writeStream.outputMode(output_mode)
              .option("checkpointLocation", checkpoint)
              .foreachBatch(batch_fn)
              .trigger(availableNow=True))
    if name:
        writer = writer.queryName(name)
    q = writer.start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return q


def overwrite_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own folder, replacing a replay."""
    df.write.mode("overwrite").parquet(f"{root}/batch_id={batch_id}")


def read_batches(spark: SparkSession, root: str, schema: ST.StructType, before: int | None = None) -> DataFrame:
    """Rows of all micro-batches under ``root``, or of those ``before`` one."""
    full = ST.StructType(schema.fields + [ST.StructField("batch_id", ST.LongType())])
    rows = spark.read.schema(full).option("basePath", root).parquet(root)
    return (rows if before is None else rows.where(F.col("batch_id") < before)).drop("batch_id")


def first_deliveries(batch: DataFrame, keys: list[str], earlier: list[DataFrame]) -> DataFrame:
    """One row per key of the batch, without the keys of the ``earlier`` rows.

    Keys are looked up in the stored tables, of which only the key columns are
    read, so no executor keeps them in memory between batches.  The rows are dealt
    by key first, which sorts them once for the de-duplication.
    """
    rows = batch.repartition(*keys).dropDuplicates(keys)
    for seen in earlier:
        seen = seen.select(*[F.col(k).alias(f"_seen_{k}") for k in keys])
        rows = rows.join(seen, [F.col(k).eqNullSafe(F.col(f"_seen_{k}")) for k in keys], "left_anti")
    return rows
