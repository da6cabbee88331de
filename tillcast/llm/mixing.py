"""Mixing sources to target weights by entropy balancing.

Every source gets a target of words.  Document rates are the smallest departure
from taking each document once (in relative entropy over words) that meets all
targets; they are exponential tilts whose exponents Newton's method finds on the
dual problem.  Rates are then rounded into whole copies.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.llm.columns import unused_name
from tillcast.llm.text_arrays import schema_with

#: Sources weigh 1, 2, 3, 1, ... in code-point order, and no text is taken more often than this.
WEIGHTS, MOST_COPIES = 3, 3
#: Copies are dealt out within blocks of a source of about so many words.
BLOCK_WORDS = 4_000_000
NEWTON_STEPS = 60


def word_count(text: Column) -> Column:
    """Number of words (runs without ASCII white space); 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit("[^ \\t-\\r]+")), F.lit(0)).cast("long")


def source_targets(sized: DataFrame) -> DataFrame:
    """Target words of each source, from a table with ``source`` and ``size``.

    Sources share the words of all documents by weight.  No target exceeds
    ``MOST_COPIES`` times the source's own words; what is above is shared again
    among the others.  Sources are capped in the order in which a growing share
    would reach their caps, so one pass over the table of sources settles all
    rounds.  Returns ``source``, ``source_size``, ``target`` and ``rate``.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    cap = F.col("source_size") * MOST_COPIES
    sources = sources.withColumn("weight", (rank - 1) % WEIGHTS + 1)
    every = Window.partitionBy()
    before = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1)
    sources = sources.withColumn("level", (
        (F.sum("source_size").over(every) - F.coalesce(F.sum(cap).over(before), F.lit(0)))
        / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0)))))
    # Past the first source below its cap, levels only fall, so its level is the largest of those that count.
    capped = cap <= F.col("level") * F.col("weight")
    sources = sources.withColumn("final", F.max(F.when(~capped, F.col("level"))).over(every))
    target = F.when(capped, cap.cast("double")).otherwise(F.col("final") * F.col("weight"))
    sources = sources.withColumn("target", target)
    # The dual of one source is size * exp(x) - target * x; its minimum is where the tilted words meet the target.
    share = F.col("target") / F.when(F.col("source_size") > 0, F.col("source_size"))
    tilt = F.aggregate(F.sequence(F.lit(1), F.lit(NEWTON_STEPS)), F.lit(0.0),
                       lambda x, _: x - 1 + share * F.exp(-x))
    return sources.select("source", "source_size", "rows", "target",
                          F.coalesce(F.exp(tilt), F.lit(0.0)).alias("rate"))


def _deal_copies(block: pd.DataFrame) -> pd.DataFrame:
    """Whole copies for one block, largest documents first.

    Each document takes as many copies as bring the block closest to its target so
    far; smaller ones then mend what larger ones missed.
    """
    block = block.sort_values(["size", "_order"], ascending=[False, True], kind="stable")
    copies, owed = [], 0.0
    for size, rate in zip(block["size"].tolist(), block["rate"].tolist()):
        owed += rate * size
        n = min(max(round(owed / size), 0), MOST_COPIES) if size else 0
        owed -= n * size
        copies.append(n)
    return block.assign(copies=np.array(copies, np.int64)).drop(columns=["_order", "_block"])


def mix_sources(sized: DataFrame) -> DataFrame:
    """Add how often the mix takes each document.

    ``sized`` has ``doc_id``, ``source`` and ``size`` (words) and any other
    columns.  Adds ``source_size``, ``target``, ``rate`` and ``copies`` (0 to
    ``MOST_COPIES``).  A null source is one source, after all others.  Documents
    without words have no copies.  Results depend on the rows alone, not on their
    order; which of several equal rows gets more copies makes no difference.
    Columns of these names are replaced.
    """
    sized = sized.drop("source_size", "target", "rate", "copies", "rows", "_order", "_block")
    targets = source_targets(sized)
    joined = (sized.withColumnRenamed("source", "_source")
              .join(targets.withColumn("_key", F.col("source")), F.col("_source").eqNullSafe(F.col("_key")))
              .drop("_source", "_key"))
    order = F.xxhash64("doc_id", "size")
    blocks = F.greatest(F.ceil(F.col("source_size") / BLOCK_WORDS), F.lit(1))
    ready = joined.withColumns({"_order": order, "_block": F.pmod(F.xxhash64("doc_id", F.lit(7)), blocks).cast("int")})
    ready = ready.select(*sized.columns, "source_size", "target", "rate", "_order", "_block")
    return ready.groupBy("source", "_block").applyInPandas(
        _deal_copies, schema_with(ready.drop("_order", "_block"), copies="long"))


def mix_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: each document as often as the mix takes it, columns unchanged.

    Only ids and sizes go through the dealing; texts meet their number of copies in a
    join.  Equal ids with equal texts in one source are dealt together.
    """
    key = F.xxhash64("doc_id", "text", "source")
    sized = docs.select(key.alias("doc_id"), "source", word_count(F.col("text")).alias("size"))
    sized = sized.groupBy("doc_id", "source").agg(F.sum("size").alias("size"))
    name, times = unused_name("_key", docs), unused_name("_copies", docs)
    copies = mix_sources(sized).where("copies > 0").select(F.col("doc_id").alias(name), F.col("copies").alias(times))
    mixed = docs.withColumn(name, key).join(copies, name)
    return mixed.withColumn(times, F.explode(F.sequence(F.lit(1).cast("long"), F.col(times)))).select(*docs.columns)
