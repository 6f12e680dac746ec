"""Reading and replacing warehouse tables over JDBC (PostgreSQL).

Connection settings come from the standard libpq variables; every missing
one is reported at once.  Reads are split into key ranges so executors pull
partitions in parallel; writes replace a table by truncating it, keeping its
definition and grants, and insert in batches from a bounded number of
connections.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

ENV_VARS = ("PGHOST", "PGPORT", "PGDATABASE", "PGUSER", "PGPASSWORD")


def settings_from_env(env: Mapping[str, str] | None = None) -> dict[str, str]:
    """JDBC URL and credentials from the PG* variables; SSL is required."""
    env = os.environ if env is None else env
    missing = [v for v in ENV_VARS if not env.get(v)]
    if missing:
        raise ValueError("missing connection settings: " + ", ".join(missing))
    return {
        "url": f"jdbc:postgresql://{env['PGHOST']}:{env['PGPORT']}/{env['PGDATABASE']}?sslmode=require",
        "user": env["PGUSER"],
        "password": env["PGPASSWORD"],
        "driver": "org.postgresql.Driver",
    }


def read_table(spark: SparkSession, table: str, settings: dict[str, str], key: str,
               num_partitions: int = 64) -> DataFrame:
    """Scan a table in ``num_partitions`` ranges of its numeric key."""
    bounds = (spark.read.format("jdbc").options(**settings)
              .option("query", f"SELECT min({key}) AS lo, max({key}) AS hi FROM {table}")
              .load().first())
    reader = spark.read.format("jdbc").options(**settings).option("dbtable", table)
    if bounds is None or bounds["lo"] is None:
        return reader.load()
    return (reader.option("partitionColumn", key).option("lowerBound", int(bounds["lo"]))
            .option("upperBound", int(bounds["hi"]) + 1).option("numPartitions", num_partitions)
            .load())


def replace_table(df: DataFrame, table: str, settings: dict[str, str], batch_size: int = 10000,
                  max_connections: int = 16) -> None:
    """Replace a table's rows: truncate, then insert in batches.

    ``numPartitions`` caps the concurrent connections; Spark merges
    partitions only when there are more than that.
    """
    (df.write.format("jdbc").options(**settings)
       .option("dbtable", table).option("truncate", True).option("batchsize", batch_size)
       .option("numPartitions", max_connections).mode("overwrite").save())
