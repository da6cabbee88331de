"""Sharding by extendible hashing.

A directory maps hash prefixes to shards.  It starts with one bucket for all
documents; a bucket that is over the byte limit splits on one more bit, others
stay whole, until every shard fits.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.columns import unused_name
from tillcast.session import materialize

SHARD_BYTES = 64 << 20
#: Bits counted beyond those that evenly filled shards need, and bits added when that is too few.
SPARE_BITS, MORE_BITS = 4, 4
_HASH_BITS = 62


def _prefix(bits: int) -> Column:
    return F.shiftrightunsigned("hash", 64 - bits) if bits else F.lit(0).cast("long")


def shard_directory(hashed: DataFrame, limit: int) -> tuple[DataFrame, int]:
    """Shards by hash prefix, for a table with ``hash`` and ``bytes``.

    Returns rows of ``prefix``, ``depth`` (bits that its shard uses), ``shard``
    (those bits, as text) and ``shard_bytes``, and how many bits a prefix has.
    """
    total = hashed.agg(F.sum("bytes")).first()[0] or 0
    bits = min(math.ceil(math.log2(max(total / limit, 1))) + SPARE_BITS, _HASH_BITS)
    while True:
        fine = materialize(hashed.groupBy(_prefix(bits).alias("prefix")).agg(
            F.sum("bytes").alias("bytes"), (F.min("hash") < F.max("hash")).alias("splits")))
        if bits == _HASH_BITS or fine.where((F.col("bytes") > limit) & F.col("splits")).isEmpty():
            break
        bits = min(bits + MORE_BITS, _HASH_BITS)
    node = F.expr(f"shiftrightunsigned(prefix, {bits} - depth)")
    nodes = fine.select("prefix", "bytes", F.explode(F.sequence(F.lit(0), F.lit(bits))).alias("depth"))
    nodes = nodes.withColumn("node", F.when(F.col("depth") == 0, F.lit(0)).otherwise(node).cast("long"))
    fitting = nodes.groupBy("depth", "node").agg(F.sum("bytes").alias("shard_bytes")).where(
        (F.col("shard_bytes") <= limit) | (F.col("depth") == bits))
    leaves = (nodes.join(fitting, ["depth", "node"]).groupBy("prefix")
              .agg(F.min(F.struct("depth", "node", "shard_bytes")).alias("leaf")))
    name = F.when(F.col("leaf.depth") == 0, F.lit("")).otherwise(
        F.expr("lpad(bin(leaf.node), leaf.depth, '0')"))
    return leaves.select("prefix", "leaf.depth", name.alias("shard"), "leaf.shard_bytes"), bits


def shard_documents(docs: DataFrame, limit: int = SHARD_BYTES) -> DataFrame:
    """Add ``shard``, ``shard_depth`` and ``shard_bytes`` to documents.

    A shard is named by the hash bits that its documents share ('' if all fit in
    one).  Its texts have at most ``limit`` bytes (UTF-8); a null text has none.
    Only a single document that is larger, or equal rows that no bit can part,
    may exceed the limit, in a shard of their own prefix.  Columns of these names
    are replaced; all others are kept.
    """
    docs = docs.drop("shard", "shard_depth", "shard_bytes")
    key = F.xxhash64("doc_id", "text")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    hashed = materialize(docs.select(key.alias("hash"), size.alias("bytes")))
    directory, bits = shard_directory(hashed, limit)
    prefix = unused_name("_prefix", docs)
    placed = docs.withColumn(prefix, F.shiftrightunsigned(key, 64 - bits) if bits else F.lit(0).cast("long"))
    directory = directory.select(F.col("prefix").alias(prefix), F.col("depth").alias("shard_depth"),
                                 "shard", "shard_bytes")
    return placed.join(directory, prefix).select(*docs.columns, "shard", "shard_depth", "shard_bytes")
