"""Document fingerprints: the smallest shingle hashes of a text, in built-in DataFrame functions only.

A fingerprint (bottom-k sketch) is a sorted array of the ``SIZE`` smallest distinct hashes of
a text's five-word shingles.  A set with fewer shingles is held whole, so that its
estimates are exact; otherwise a resemblance J has a standard error of
``sqrt(J * (1 - J) / SIZE)``.  Fingerprints of parts merge into that of the whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.llm.columns import unused_name

SIZE = 128
SHINGLE_WORDS = 5
#: Hashes are spread evenly from 0 to this.
HASHES = float(1 << 63)
_SPACE = " \t\n\x0b\x0c\r"


def add_fingerprint(docs: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of a text column as ``name`` (array of long).

    Words end at white space and count in lower case.  A text of fewer than five words is one
    shingle; a null, empty or blank text has an empty fingerprint.  Equal texts have equal
    fingerprints.  A column called ``name`` is replaced.
    """
    words, shingles = unused_name("_words", docs), unused_name("_shingles", docs)
    plain = F.btrim(F.lower(F.coalesce(F.col(text), F.lit(""))), F.lit(_SPACE))
    split = F.when(plain == "", F.array().cast("array<string>")).otherwise(F.split(plain, "[ \\t-\\r]+"))
    hashed = F.transform(words, lambda word, i: F.shiftrightunsigned(
        F.xxhash64(word, *[F.get(F.col(words), i + k) for k in range(1, SHINGLE_WORDS)]), 1))
    whole = F.greatest(F.size(words) - (SHINGLE_WORDS - 1), F.least(F.size(words), F.lit(1)))
    docs = docs.withColumn(words, split).withColumn(shingles, hashed)
    smallest = F.slice(F.sort_array(F.array_distinct(F.slice(shingles, F.lit(1), whole))), 1, SIZE)
    return docs.withColumn(name, smallest).drop(words, shingles)


def merged(a: Column, b: Column) -> Column:
    """The fingerprint of two shingle sets together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, SIZE)


def resemblance(a: Column, b: Column) -> Column:
    """Estimated share of common shingles among all of both (0 to 1); 1 if both are empty."""
    both = merged(a, b)
    common = F.size(F.array_intersect(both, F.array_intersect(a, b)))
    return F.when(F.size(both) == 0, F.lit(1.0)).otherwise(common / F.size(both))


def distinct_shingles(a: Column) -> Column:
    """Estimated number of distinct shingles; exact below ``SIZE``."""
    return F.when(F.size(a) < SIZE, F.size(a).cast("double")).otherwise((SIZE - 1) * HASHES / F.get(a, F.lit(SIZE - 1)))


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the shingles of ``a`` that ``b`` has too (0 to 1); 1 if ``a`` is empty."""
    common = resemblance(a, b) * distinct_shingles(merged(a, b))
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.least(common / distinct_shingles(a), F.lit(1.0)))


def as_text(a: Column) -> Column:
    """A fingerprint as hexadecimal digits, sixteen for each hash."""
    return F.array_join(F.transform(a, lambda h: F.lpad(F.hex(h), 16, "0")), "")


def merge_fingerprints(parts: DataFrame, keys: Sequence[str], name: str = "fingerprint") -> DataFrame:
    """One fingerprint per group of rows: the keys and ``name``.

    Hashes are made distinct across the cluster first, and then counted by their size class,
    so that at most a few times ``SIZE`` of them meet in one task, however many
    rows a group has.  Null keys form a group; one with empty fingerprints only has an empty one.
    """
    group = {f"key{i}": key for i, key in enumerate(keys)}
    hashes = parts.select(*[F.col(key).alias(k) for k, key in group.items()], F.explode_outer(name).alias("hash")).distinct()
    hashes = hashes.withColumn("class", F.length(F.bin("hash")))
    smaller = Window.partitionBy(*group).orderBy("class").rowsBetween(Window.unboundedPreceding, -1)
    classes = hashes.groupBy(*group, "class").agg(F.count("*").alias("n"))
    needed = classes.withColumn("before", F.coalesce(F.sum("n").over(smaller), F.lit(0))).where(F.col("before") < SIZE)
    last = needed.groupBy(*group).agg(F.max("class").alias("last")).withColumnsRenamed({k: f"last_{k}" for k in group})
    same = [hashes[k].eqNullSafe(last[f"last_{k}"]) for k in group]
    kept = hashes.join(last, same).where("class is null or class <= last")
    smallest = F.slice(F.sort_array(F.collect_set("hash")), 1, SIZE)
    return kept.groupBy(*[F.col(k).alias(key) for k, key in group.items()]).agg(smallest.alias(name))
