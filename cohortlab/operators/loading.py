"""Validation of raw exports against their declared constraints, for loading.

Every distinct raw row is either loaded or quarantined with the first
constraint it breaks.  Checks that need other rows are done on reduced
frames: conflicting keys from one aggregate per key, and orphaned foreign keys
from the distinct child keys anti-joined to the loaded parent keys.  Both are
short in a sound export.  A caller who stores them first lets Spark see their
size and broadcast them, so the rows themselves are shuffled once, to collapse
exact repeats.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.sources import tables as T

ACCEPTED_VARIANTS = ["control", "treatment"]


def row_checks(table: str) -> list[tuple[str, Column]]:
    """Row-level checks of a table, in reporting order: (reason, failing predicate)."""
    checks = {
        T.TRANSACTIONS: [("negative amount", F.col("amount") < 0)],
        T.REWARDS: [("negative points", F.col("points") < 0)],
        T.ASSIGNMENTS: [("variant not accepted", ~F.col("variant").isin(ACCEPTED_VARIANTS))],
    }
    return checks.get(table, [])


def _first_reason(cases: list[tuple[str, Column]]) -> Column:
    out = F.lit(None).cast("string")
    for reason, failing in reversed(cases):
        out = F.when(F.coalesce(failing, F.lit(False)), F.lit(reason)).otherwise(out)
    return out


def _orphans(rows: DataFrame, column: str, parent_keys: DataFrame) -> DataFrame:
    """Distinct non-NULL values of ``column`` with no parent key, flagged."""
    vals = rows.where(F.col(column).isNotNull()).select(column).distinct()
    return (vals.join(parent_keys.select(F.col(parent_keys.columns[0]).alias(column)),
                      column, "left_anti")
                .withColumn(f"_orphan_{column}", F.lit(True)))


def _conflicts(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Non-NULL keys held by several distinct rows, flagged.

    The rows of a key are compared by a 64-bit hash of their other columns and
    of which of these are NULL.  Two different rows pass as equal with a chance
    of 1 in 2^64.
    """
    others = [F.col(c) for c in rows.columns if c not in keys]
    nonnull_key = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    row = F.xxhash64(*others, *[c.isNull() for c in others])
    return (rows.where(nonnull_key).select(*keys, row.alias("_row")).groupBy(*keys)
            .agg(F.min("_row").alias("_lo"), F.max("_row").alias("_hi")).where("_lo <> _hi")
            .select(*keys, F.lit(True).alias("_conflict")))


def classify(raw: DataFrame, table: str, parents: dict[str, DataFrame] | None = None,
             store: Callable[[DataFrame], DataFrame] = lambda df: df) -> DataFrame:
    """Raw rows, repeats included, with ``_reason``: NULL to load, else why quarantined.

    ``parents`` maps a foreign-key column to a one-column frame of the
    parent keys that were loaded.  ``store`` may keep the conflicting and the
    orphaned keys before they are joined to the rows.
    """
    parents = parents or {}
    cols = [f.name for f in T.SCHEMAS[table].fields]
    keys = list(T.KEYS[table])
    rows = raw.select(*cols)
    flagged = rows.join(store(_conflicts(rows, keys)), keys, "left")
    for column, parent_keys in parents.items():
        orphans = store(_orphans(rows, column, parent_keys)).withColumnRenamed(column, "_parent")
        # A NULL gets a number of its own instead of a partner; it is no orphan.
        flagged = (flagged.withColumn("_parent", F.coalesce(column, F.xxhash64(*keys)))
                   .join(orphans, "_parent", "left").drop("_parent"))
    nullable = T.NULLABLE.get(table, ())
    cases = [(f"{c} is null", F.col(c).isNull()) for c in cols if c not in nullable]
    cases.append(("key held by several distinct rows", F.col("_conflict")))
    cases += row_checks(table)
    for column in parents:
        ref = "user" if column == "user_id" else column.replace("_id", "")
        cases.append((f"unknown {ref}", F.col(column).isNotNull() & F.col(f"_orphan_{column}")))
    return flagged.select(*cols, _first_reason(cases).alias("_reason"))


def loaded(classified: DataFrame) -> DataFrame:
    """The distinct rows that break no constraint."""
    return classified.where(F.col("_reason").isNull()).drop("_reason").distinct()


def quarantined(classified: DataFrame, table: str) -> DataFrame:
    """Distinct rejected rows as (table_name, reason, row as JSON)."""
    cols = [c for c in classified.columns if c != "_reason"]
    return (classified.where(F.col("_reason").isNotNull()).distinct()
            .select(F.lit(table).alias("table_name"), F.col("_reason").alias("reason"),
                    F.to_json(F.struct(*cols)).alias("row_json")))
