"""Data-quality checks of the raw exports against their declared constraints.

Each check returns the offending values or a per-test summary; an empty
result (or ``passed``) is a pass.  Checks read the raw rows, repeats
included, and fuse all column tests of a table into one aggregate, so each
table is scanned once per kind of check.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.sources import tables as T

# Accepted values of the enumerated columns, compared exactly.
ACCEPTED_CHANNELS = ["organic", "paid_social", "paid_search", "referral", "partner"]
ACCEPTED_PLATFORMS = ["ios", "android", "web"]
ACCEPTED_VARIANTS = ["control", "treatment"]

ACCEPTED = [
    (T.USERS, "acquisition_channel", ACCEPTED_CHANNELS),
    (T.USERS, "platform", ACCEPTED_PLATFORMS),
    (T.ASSIGNMENTS, "variant", ACCEPTED_VARIANTS),
]

# Foreign keys: (child table, child column, parent table, parent column).
REFERENCES = [
    (T.EVENTS, "user_id", T.USERS, "user_id"),
    (T.TRANSACTIONS, "user_id", T.USERS, "user_id"),
    (T.REWARDS, "user_id", T.USERS, "user_id"),
    (T.ASSIGNMENTS, "user_id", T.USERS, "user_id"),
    (T.REWARDS, "transaction_id", T.TRANSACTIONS, "transaction_id"),
]

# Row checks: (table, row id column, check name, checked column).
CONDITIONS = [
    (T.TRANSACTIONS, "transaction_id", "amount_non_negative", "amount"),
    (T.REWARDS, "reward_id", "points_non_negative", "points"),
]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def required_columns(name: str) -> list[str]:
    """Columns the schema declares non-NULL."""
    return [f.name for f in T.SCHEMAS[name].fields if f.name not in T.NULLABLE.get(name, ())]


def null_counts(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """One row per column: rows where it is NULL, from a single aggregate."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).cast("bigint").alias(c) for c in columns])
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                         F.col(c).alias("null_rows")) for c in columns]))
    return agg.select(F.lit(table).alias("table_name"), cells.alias("x")).select(
        "table_name", "x.column_name", "x.null_rows")


def check_not_null(raw: T.RawTables) -> DataFrame:
    """NULL counts of every declared non-NULL column of the six tables."""
    parts = [null_counts(raw.table(t), t, required_columns(t)) for t in T.SCHEMAS]
    return _union(parts).withColumn("passed", F.col("null_rows") == 0)


def key_text(keys: tuple[str, ...]) -> Column:
    return F.concat_ws("|", *[F.col(k).cast("string") for k in keys])


def duplicate_keys(df: DataFrame, table: str, keys: tuple[str, ...]) -> DataFrame:
    """Key values held by two or more rows, with raw and distinct row counts.

    Rows are collapsed to distinct rows with their multiplicity before they
    are grouped by key, so copies of one key are combined where they are read.
    """
    cols = df.columns
    nonnull = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    distinct_rows = df.where(nonnull).groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    g = (distinct_rows.groupBy(*keys)
         .agg(F.sum("_n").cast("bigint").alias("occurrences"),
              F.count(F.lit(1)).cast("bigint").alias("distinct_rows"))
         .where(F.col("occurrences") > 1))
    return g.select(F.lit(table).alias("table_name"), key_text(keys).alias("key_value"),
                    "occurrences", "distinct_rows")


def check_unique(raw: T.RawTables) -> DataFrame:
    """Declared keys held by more than one raw row, per table."""
    return _union([duplicate_keys(raw.table(t), t, k) for t, k in T.KEYS.items()])


def rejected_values(df: DataFrame, table: str, column: str, accepted: list[str]) -> DataFrame:
    """Distinct non-NULL values outside ``accepted`` with their raw row counts."""
    return (df.where(F.col(column).isNotNull() & ~F.col(column).isin(accepted))
              .groupBy(F.col(column).alias("value"))
              .agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
              .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                      "value", "rows"))


def check_accepted_values(raw: T.RawTables) -> DataFrame:
    """Values outside the declared lists for channel, platform and variant."""
    return _union([rejected_values(raw.table(t), t, c, v) for t, c, v in ACCEPTED])


def orphan_values(children: list[tuple[DataFrame, str, str]], parent: DataFrame, parent_col: str) -> DataFrame:
    """Non-NULL child values that equal no parent value, with child row counts.

    ``children`` are (rows, table, column) that refer to one parent column.
    Values of all of them and the parent are counted in one aggregate, so a
    heavy value is one row per task and no table is sorted or joined.
    """
    names = [f"_{i}" for i in range(len(children))]

    def counted(df: DataFrame, column: str, name: str) -> DataFrame:
        ones = [F.lit(int(n == name)).cast("bigint").alias(n) for n in [*names, "_parent"]]
        return df.where(F.col(column).isNotNull()).select(F.col(column).cast("bigint").alias("value"), *ones)

    rows = _union([counted(df, column, name) for name, (df, _, column) in zip(names, children)]
                  + [counted(parent, parent_col, "_parent")])
    orphans = rows.groupBy("value").agg(*[F.sum(n).alias(n) for n in [*names, "_parent"]]).where("_parent = 0")
    cells = F.array(*[F.struct(F.lit(table).alias("child_table"), F.lit(column).alias("child_column"), F.col(name).alias("rows"))
                      for name, (_, table, column) in zip(names, children)])
    return (orphans.select("value", F.explode(cells).alias("x")).where("x.rows > 0")
            .select("x.child_table", "x.child_column", "value", "x.rows"))


def check_relationship(raw: T.RawTables) -> DataFrame:
    """Foreign key values with no parent row, for every declared reference."""
    parents: dict[tuple[str, str], list[tuple[DataFrame, str, str]]] = {}
    for child, column, *parent in REFERENCES:
        parents.setdefault(tuple(parent), []).append((raw.table(child), child, column))
    return _union([orphan_values(children, raw.table(p), c) for (p, c), children in parents.items()])


def failing_rows(df: DataFrame, table: str, id_col: str, check: str, col: str) -> DataFrame:
    """Distinct raw rows with a negative value in ``col`` and their repeat count."""
    bad = df.where(F.col(col) < 0)
    g = bad.groupBy(*df.columns).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    return g.select(F.lit(table).alias("table_name"), F.col(id_col).alias("row_id"),
                    F.lit(check).alias("check_name"),
                    F.col(col).cast("decimal(12,2)").alias("value"), "rows")


def check_condition(raw: T.RawTables) -> DataFrame:
    """Raw rows failing the row checks: negative amount or negative points."""
    return _union([failing_rows(raw.table(t), t, i, n, c) for t, i, n, c in CONDITIONS])


def check_row_counts(raw: T.RawTables, expected_users: int | None = None) -> DataFrame:
    """Raw row count and distinct non-NULL key count per table."""
    parts = []
    for t, keys in T.KEYS.items():
        df = raw.table(t)
        distinct = F.count_distinct(*[F.col(k) for k in keys])
        a = df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count"),
                   distinct.cast("bigint").alias("distinct_keys"))
        ok = F.col("row_count") > 0
        if t == T.USERS and expected_users is not None:
            ok = ok & (F.col("distinct_keys") == F.lit(expected_users))
        parts.append(a.select(F.lit(t).alias("table_name"), "row_count", "distinct_keys",
                              ok.alias("passed")))
    return _union(parts)


# The declared source tests: (table, column, test, argument).
SOURCE_TESTS = [
    (T.USERS, "user_id", "not_null", None),
    (T.USERS, "user_id", "unique", None),
    (T.USERS, "signup_date", "not_null", None),
    (T.USERS, "acquisition_channel", "not_null", None),
    (T.USERS, "acquisition_channel", "accepted_values", ACCEPTED_CHANNELS),
    (T.USERS, "platform", "accepted_values", ACCEPTED_PLATFORMS),
    (T.EVENTS, "event_id", "not_null", None),
    (T.EVENTS, "event_id", "unique", None),
    (T.EVENTS, "user_id", "not_null", None),
    (T.EVENTS, "user_id", "relationships", (T.USERS, "user_id")),
    (T.TRANSACTIONS, "transaction_id", "not_null", None),
    (T.TRANSACTIONS, "transaction_id", "unique", None),
    (T.TRANSACTIONS, "user_id", "not_null", None),
    (T.ASSIGNMENTS, "variant", "accepted_values", ACCEPTED_VARIANTS),
]


def _failures(raw: T.RawTables, table: str, column: str, test: str, arg) -> DataFrame:
    df = raw.table(table)
    c = F.col(column)
    if test == "unique":
        out = (df.where(c.isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias("n"))
                 .agg(F.count_if(F.col("n") > 1).alias("failures")))
    elif test == "accepted_values":
        out = (df.where(c.isNotNull() & ~c.isin(arg)).select(c).distinct()
                 .agg(F.count(F.lit(1)).alias("failures")))
    elif test == "relationships":
        out = orphan_values([(df, table, column)], raw.table(arg[0]), arg[1]).agg(F.sum("rows").alias("failures"))
    else:
        raise ValueError(f"unknown test {test}")
    return _test_row(out, table, column, test)


def _test_row(out: DataFrame, table: str, column: str, test: str) -> DataFrame:
    f = F.coalesce(F.col("failures"), F.lit(0)).cast("bigint")
    return out.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                      F.lit(test).alias("check_name"), f.alias("failures"),
                      (f == 0).alias("passed"))


def _not_null_failures(raw: T.RawTables, table: str, columns: list[str]) -> DataFrame:
    """All not-null tests of one table from a single scan and aggregate."""
    counts = null_counts(raw.table(table), table, columns)
    return counts.select("table_name", "column_name", F.lit("not_null").alias("check_name"),
                         F.col("null_rows").cast("bigint").alias("failures"),
                         (F.col("null_rows") == 0).alias("passed"))


def validate_sources(raw: T.RawTables, repeated_events: DataFrame | None = None) -> DataFrame:
    """Runs the fourteen declared source tests; one row per test.

    Not-null tests of a table share one scan; uniqueness, accepted values
    and relationships each reduce the column to distinct values first.
    ``repeated_events``, one row per event_id held by several rows, saves
    looking for them again.
    """
    parts = []
    not_null: dict[str, list[str]] = {}
    for table, column, test, _ in SOURCE_TESTS:
        if test == "not_null":
            not_null.setdefault(table, []).append(column)
    for table, columns in not_null.items():
        parts.append(_not_null_failures(raw, table, columns))
    for t in SOURCE_TESTS:
        if t[:3] == (T.EVENTS, "event_id", "unique") and repeated_events is not None:
            parts.append(_test_row(repeated_events.agg(F.count(F.lit(1)).alias("failures")), *t[:3]))
        elif t[2] != "not_null":
            parts.append(_failures(raw, *t))
    return _union(parts)
