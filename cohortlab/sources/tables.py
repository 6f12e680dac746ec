"""Declared schemas of the six raw exports and readers that enforce them.

Raw tables are read with their declared schema and no inference, so a
mistyped column fails the read instead of flowing on as text.  Readers are
lazy; Catalyst prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

USERS = "app_users"
EVENTS = "app_events"
TRANSACTIONS = "app_transactions"
REWARDS = "reward_ledger"
CAMPAIGNS = "campaigns"
ASSIGNMENTS = "experiment_assignments"

SCHEMAS: dict[str, T.StructType] = {
    USERS: T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("signup_date", T.DateType()),
        T.StructField("acquisition_channel", T.StringType()),
        T.StructField("platform", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("activated_7d", T.BooleanType()),
    ]),
    EVENTS: T.StructType([
        T.StructField("event_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("event_ts", T.TimestampNTZType()),
        T.StructField("event_name", T.StringType()),
    ]),
    TRANSACTIONS: T.StructType([
        T.StructField("transaction_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("transaction_ts", T.TimestampNTZType()),
        T.StructField("amount", T.DecimalType(12, 2)),
        T.StructField("status", T.StringType()),
    ]),
    REWARDS: T.StructType([
        T.StructField("reward_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("transaction_id", T.LongType()),
        T.StructField("reward_ts", T.TimestampNTZType()),
        T.StructField("points", T.IntegerType()),
        T.StructField("reward_type", T.StringType()),
    ]),
    CAMPAIGNS: T.StructType([
        T.StructField("campaign_id", T.LongType()),
        T.StructField("campaign_name", T.StringType()),
        T.StructField("acquisition_channel", T.StringType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
    ]),
    ASSIGNMENTS: T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("experiment_id", T.StringType()),
        T.StructField("variant", T.StringType()),
        T.StructField("assigned_at", T.TimestampNTZType()),
    ]),
}

# Declared keys of each table; the assignment key is composite.
KEYS: dict[str, tuple[str, ...]] = {
    USERS: ("user_id",),
    EVENTS: ("event_id",),
    TRANSACTIONS: ("transaction_id",),
    REWARDS: ("reward_id",),
    CAMPAIGNS: ("campaign_id",),
    ASSIGNMENTS: ("user_id", "experiment_id"),
}

# Columns that may hold NULL under the declared schema.
NULLABLE: dict[str, tuple[str, ...]] = {REWARDS: ("transaction_id",)}


def table_path(source_dir: str, name: str) -> str:
    """Location of a raw table inside a source folder."""
    return os.path.join(source_dir, f"{name}.parquet")


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema.

    A missing table raises at analysis time; a column whose stored type
    differs from the declared one raises when the scan runs.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(source_dir, name))


@dataclass(frozen=True)
class RawTables:
    """Lazy handles on the six raw exports of one source folder."""

    spark: SparkSession
    source_dir: str

    def _get(self, name: str) -> DataFrame:
        return read_table(self.spark, self.source_dir, name)

    @property
    def users(self) -> DataFrame:
        return self._get(USERS)

    @property
    def events(self) -> DataFrame:
        return self._get(EVENTS)

    @property
    def transactions(self) -> DataFrame:
        return self._get(TRANSACTIONS)

    @property
    def rewards(self) -> DataFrame:
        return self._get(REWARDS)

    @property
    def campaigns(self) -> DataFrame:
        return self._get(CAMPAIGNS)

    @property
    def assignments(self) -> DataFrame:
        return self._get(ASSIGNMENTS)

    def table(self, name: str) -> DataFrame:
        return self._get(name)


# CSV settings shared by exports and readers: a header row, values kept with
# their spaces, and timestamps to the microsecond so files read back exactly.
CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def read_csv_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a headered CSV export of a raw table with its declared schema.

    ``FAILFAST`` turns a malformed value into an error, and the header must
    name the declared columns; a missing file fails at analysis time.
    """
    return (spark.read.schema(SCHEMAS[name]).options(**CSV_OPTIONS)
            .option("mode", "FAILFAST").option("enforceSchema", False)
            .csv(os.path.join(source_dir, f"{name}.csv")))


def create_source_tables(spark: SparkSession, namespace: str, location: str) -> list[str]:
    """Create the namespace and the six typed raw tables if they are absent.

    Tables are Parquet, each in its own folder under ``location``; existing
    tables and their data are left alone.  Returns the qualified names.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION '{location}'")
    names = []
    for name, schema in SCHEMAS.items():
        cols = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {namespace}.{name} ({cols}) USING parquet "
                  f"LOCATION '{location.rstrip('/')}/{name}'")
        names.append(f"{namespace}.{name}")
    return names
