"""Document fingerprints by one-permutation MinHash, in DataFrame functions only.

Each run of five words is hashed once. The leading bits of the hash choose
one of 256 bins, and a bin keeps its least hash. An empty bin borrows from a
bin drawn at random for it alone until it meets a filled one, so that texts
which agree borrow alike. Four low bits of each bin are stored; likeness is
the share of equal bins, corrected for those that agree by chance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.llm.corpus import tasks, unused

SHINGLE = 5
BINS = 256
BITS = 4
_REST = (1 << 56) - 1
_PROBES = 6


def with_fingerprint(df: DataFrame, text: str, name: str, *, shingle: int = SHINGLE) -> DataFrame:
    """The rows with the fingerprint of ``text`` as column ``name``: 256 hex
    digits, or an empty string where the text is NULL or has no word.

    Words are runs between white space in lower case; a text of fewer than
    ``shingle`` words is one run.
    """
    kept = [F.col(f"`{c}`") for c in df.columns if c != name]
    split, ordered, bins, full = (unused(df, c) for c in ("_words", "_sorted", "_bins", "_filled"))
    words = F.array_remove(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[ \t-\r]+"), "")
    df = df.select(*kept, words.alias(split))
    hashed = F.transform(F.sequence(F.lit(0), F.greatest(F.size(split) - shingle, F.lit(0))),
                         lambda i: F.xxhash64(*(F.get(split, i + k) for k in range(shingle))))
    # One largest value per bin closes it, so every bin has a least value.
    closed = F.array(*(F.lit((b - 256 if b > 127 else b) * (1 << 56) | _REST) for b in range(BINS)))
    df = df.select(*kept, F.when(F.size(split) > 0, F.sort_array(F.concat(hashed, closed))).alias(ordered))
    first = F.filter(ordered, lambda x, i: (i == 0) | (F.shiftright(x, 56) != F.shiftright(F.get(ordered, i - 1), 56)))
    df = df.select(*kept, F.transform(first, lambda x: F.when(x.bitwiseAND(F.lit(_REST)) != _REST, x)).alias(bins))
    filled = F.filter(F.transform(bins, lambda x, i: F.struct(i.alias("bin"), x.alias("least"))), lambda b: b.least.isNotNull())
    df = df.select(*kept, bins, filled.alias(full))

    def borrowed(x: Column, i: Column) -> Column:
        probes = [F.get(bins, F.xxhash64(i, F.lit(k)).bitwiseAND(F.lit(BINS - 1)).cast("int")) for k in range(_PROBES)]
        # Sparse texts: the filled bin that comes first in this bin's own random order.
        nearest = F.array_min(F.transform(full, lambda b: F.struct(F.xxhash64(i, b.bin, F.lit("order")).alias("at"), b.least.alias("least"))))
        return F.coalesce(x, *probes, nearest.least)

    digits = F.transform(bins, lambda x, i: F.substring(F.hex(borrowed(x, i).bitwiseAND(F.lit((1 << BITS) - 1))), 1, 1))
    return df.select(*kept, F.coalesce(F.lower(F.array_join(digits, "")), F.lit("")).alias(name))


def likeness(a: str, b: str) -> Column:
    """Estimated share of common word runs (Jaccard), 0 to 1, of two
    fingerprints. Two texts without words are alike, one and another are not."""
    equal = F.aggregate(F.zip_with(F.split(a, ""), F.split(b, ""), lambda x, y: (x == y).cast("int")), F.lit(0), lambda n, e: n + e)
    chance = 1 / (1 << BITS)
    estimate = (equal / BINS - chance) / (1 - chance)
    return (F.when(F.col(a) == F.col(b), 1.0).when((F.col(a) == "") | (F.col(b) == ""), 0.0)
            .otherwise(F.greatest(F.lit(0.0), estimate)))


def with_next(df: DataFrame, key: str, columns: dict[str, str]) -> DataFrame:
    """The rows with columns of the row that follows in the order of ``key``
    (a number); the first follows the last. ``columns``: new name to column.

    Rows are dealt by ranges of the key. The first row of each range also
    goes to the range before it, so no step sees the whole table.
    """
    n = tasks(df.sparkSession)
    cuts = df.select(F.min(key).alias("least"), F.percentile_approx(key, [i / n for i in range(1, n)] or [0.5], 10_000).alias("cuts")).first()
    bounds = sorted({cuts.least, *cuts.cuts}) if cuts.least is not None else [0]

    def place(low: int, high: int) -> Column:
        if high - low == 1:
            return F.lit(low)
        middle = (low + high) // 2
        return F.when(F.col(key) < bounds[middle], place(low, middle)).otherwise(place(middle, high))

    own = F.struct(place(0, len(bounds)).alias("range"), F.lit(0).alias("guest"))
    before = F.struct(F.pmod(own["range"] - 1, F.lit(len(bounds))).alias("range"), F.lit(1).alias("guest"))
    copies = F.when(F.col(key).isin(bounds), F.array(own, before)).otherwise(F.array(own))
    order = Window.partitionBy("_at.range").orderBy("_at.guest", key, *columns.values())
    dealt = df.select("*", F.explode(copies).alias("_at"))
    return (dealt.select("*", *(F.lead(old).over(order).alias(new) for new, old in columns.items()))
            .where("_at.guest = 0").drop("_at"))
