"""Near-duplicate documents by SuperMinHash signatures.

Two documents are linked when their sets of five-word shingles overlap by at
least a given Jaccard similarity; linked documents form groups.

1. One pass over the texts makes a SuperMinHash signature (Ertl, 2017) of each
   set.  Exact copies share a text hash and are one node from here on.
2. Signature bands put similar nodes in common buckets.  In each bucket, every
   node is paired with two nodes that the bucket's own random order picks, so a
   bucket gives links in proportion to its size and not to its square.
3. The pairs are confirmed on the full shingle sets, and connected.
4. Where a bucket still holds nodes of several groups, the signatures of nodes
   outside its largest group are compared with all others in it, in blocks.
   Pairs that may be similar enough are confirmed there, so that groups stay
   apart only if no link joins them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.columns import unused_name
from tillcast.llm.components import connected_components
from tillcast.llm.key_filter import key_filter
from tillcast.llm.text_arrays import mix, shingle_sets, split_words, text_runs
from tillcast.session import materialize

SIMILARITY = 0.75
SHINGLE_WORDS = 5
#: 32 bands of 4 places: a pair at similarity 0.75 shares no bucket with probability 5e-6.
BANDS, BAND_PLACES = 32, 4
#: Pairs whose signatures agree on this much less than the similarity are not confirmed (4 standard deviations).
MARGIN = 0.15
#: Rows and shingles on either side of one block of such comparisons, about.
BLOCK_ROWS, BLOCK_SHINGLES = 2048, 2_000_000

_EMPTY = np.uint64((1 << 64) - 1)


def _draw(elements: np.ndarray, level: int, choices: int) -> tuple[np.ndarray, np.ndarray]:
    """For each element: a random fraction (32 bits) and one of the choices, fixed per level."""
    bits = mix(elements + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % (1 << 64)))
    return bits >> np.uint64(32), ((bits & np.uint64(0xFFFFFFFF)) * np.uint64(choices)) >> np.uint64(32)


def super_minhash(elements: np.ndarray, bounds: np.ndarray, size: int) -> np.ndarray:
    """SuperMinHash signatures, one row of ``size`` places per set.

    Every element visits the places in an order of its own (a shuffled
    permutation, drawn step by step) and offers the visit's number plus a random
    fraction; each place keeps its smallest offer.  All sets take a step
    together.  A set stops once its places are filled, since later offers are
    larger.  The places of an empty set stay at the largest value.
    """
    sets = len(bounds) - 1
    signature = np.full(sets * size, _EMPTY)
    owner = np.repeat(np.arange(sets), np.diff(bounds))
    fraction, place = _draw(elements, 0, size)
    np.minimum.at(signature, owner * size + place.astype(np.int64), fraction)
    orders, first = None, place.astype(np.int64)
    for level in range(1, size):
        open_sets = (signature.reshape(sets, size) == _EMPTY).any(axis=1)
        going = open_sets[owner]
        if not going.any():
            break
        if orders is None:
            elements, owner, first = elements[going], owner[going], first[going]
            orders = np.tile(np.arange(size, dtype=np.int16), (len(elements), 1))
            rows = np.arange(len(elements))
            orders[rows, first] = 0
            orders[:, 0] = first
        elif not going.all():
            elements, owner, orders = elements[going], owner[going], orders[going]
        rows = np.arange(len(elements))
        fraction, step = _draw(elements, level, size - level)
        step = step.astype(np.int64) + level
        place = orders[rows, step].astype(np.int64)
        orders[rows, step] = orders[:, level]
        orders[:, level] = place
        np.minimum.at(signature, owner * size + place, fraction + np.uint64(level << 32))
    return signature.reshape(sets, size)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in text_runs(batch.column("text")):
            elements, bounds = shingle_sets(split_words(texts), SHINGLE_WORDS)
            places = super_minhash(elements, bounds, BANDS * BAND_PLACES)
            keys = np.zeros((len(texts), BANDS), np.uint64)
            for k in range(BAND_PLACES):
                keys = mix(keys + places[:, k::BAND_PLACES] + np.arange(BANDS, dtype=np.uint64))
            sizes = np.diff(bounds)
            ends = np.where(sizes > 0, BANDS, 0).cumsum()
            short = places.astype(np.uint16)
            kept = batch.slice(texts.first_row, len(texts))
            yield pa.RecordBatch.from_arrays([
                kept.column("doc_id"), kept.column("node"), pa.array(sizes, pa.int64()),
                pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()),
                                         pa.array(keys[sizes > 0].ravel().view(np.int64))),
                pa.array([row.tobytes() for row in short], pa.binary()),
            ], ["doc_id", "node", "n_shingles", "bands", "places"])


def _shingles(column: pa.Array) -> list[np.ndarray]:
    """The shingle set of each text."""
    sets: list[np.ndarray] = []
    for texts in text_runs(column):
        elements, bounds = shingle_sets(split_words(texts), SHINGLE_WORDS)
        sets += np.split(elements, bounds[1:-1])
    return sets


def _similar(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    both = np.sort(np.concatenate((x, y)))
    shared = int((both[1:] == both[:-1]).sum())
    return 100 * shared >= percent * (len(both) - shared)


def _link_across(similarity: float):
    """Links within one block: nodes outside a bucket's largest group against nodes of other groups.

    Signatures and set sizes tell which pairs can be similar enough; those are
    confirmed on their full sets here, so only true links leave the block.
    """
    least, percent = (similarity - MARGIN) * BANDS * BAND_PLACES, round(100 * similarity)

    def run(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        places = np.frombuffer(b"".join(block["places"]), np.uint16).reshape(len(block), -1)
        asks, node, root, size = (block[c].to_numpy() for c in ("asks", "node", "root", "n_shingles"))
        asked, pairs = np.flatnonzero(~asks), []
        for i in np.flatnonzero(asks):
            same = places[asked] == places[i]
            alike = np.minimum(size[asked], size[i]) >= similarity * np.maximum(size[asked], size[i]) - 1e-6
            near = np.flatnonzero((same.sum(axis=1) >= least) & alike & (root[asked] != root[i]))
            first = same[near].reshape(len(near), BANDS, BAND_PLACES).all(axis=2).argmax(axis=1)
            pairs += [(i, j) for j in asked[near[first == key[0]]]]  # the first bucket that a pair shares reports it
        rows = np.unique(np.array(pairs, np.int64).reshape(-1, 2))
        sets = dict(zip(rows, _shingles(pa.array(block["text"].iloc[rows], pa.large_string()))))
        links = [sorted((node[i], node[j])) for i, j in pairs if _similar(sets[i], sets[j], percent)]
        return pd.DataFrame(np.array(links, np.int64).reshape(-1, 2), columns=["a", "b"])
    return run


def _confirm(similarity: float):
    percent = round(100 * similarity)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = zip(_shingles(batch.column("text_a")), _shingles(batch.column("text_b")))
            linked = [_similar(x, y, percent) for x, y in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column("a"), batch.column("b"), pa.array(linked, pa.bool_())], ["a", "b", "linked"])
    return run


def _contents(texts: DataFrame, nodes: DataFrame) -> DataFrame:
    """One text of each node wanted; texts of others are held back before they are shuffled."""
    texts = texts.where(key_filter(nodes)(F.col("node")))
    return texts.join(nodes, "node", "left_semi").dropDuplicates(["node"])


def _confirmed(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Those pairs whose full shingle sets are similar enough."""
    ends = pairs.select("a").union(pairs.select("b")).distinct().withColumnRenamed("a", "node")
    texts = _contents(texts, ends)
    joined = (pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
              .join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b"))
    return joined.mapInArrow(_confirm(similarity), "a long, b long, linked boolean").where("linked").select("a", "b")


def _blocks(rows: Column, shingles: Column) -> Column:
    return F.greatest(F.ceil(F.greatest(rows / BLOCK_ROWS, shingles / BLOCK_SHINGLES)), F.lit(1)).cast("int")


def _meetings(rooted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deal the texts of each bucket to blocks where all outside its main group meet all texts.

    A text is copied once per block of askers, so one outsider costs a large bucket one copy.
    """
    own = {name: F.pmod(F.xxhash64("node"), name).cast("int") for name in ("blocks", "asking_blocks")}
    every = {name: F.explode(F.sequence(F.lit(0), F.col(name) - 1)) for name in own}
    asking = rooted.where("root != main").withColumns({"asks": F.lit(True), "x": own["asking_blocks"]})
    asked = rooted.withColumns({"asks": F.lit(False), "y": own["blocks"]})
    return asking.withColumn("y", every["blocks"]), asked.withColumn("x", every["asking_blocks"])


def _grouped(docs: DataFrame, similarity: float) -> DataFrame:
    """One row per input row: ``doc_id``, ``node`` (text hash), ``n_shingles``, ``root`` and ``component_id``."""
    rows = docs.select("doc_id", F.xxhash64("text").alias("node"), "text")
    signed = materialize(rows.mapInArrow(
        _sign, "doc_id long, node long, n_shingles long, bands array<long>, places binary"))
    texts = rows.select("node", "text")

    in_buckets = signed.select("node", F.posexplode("bands").alias("place", "band"))
    order = F.xxhash64("band")
    picked = (in_buckets.groupBy("place", "band")
              .agg(F.min(F.col("node").bitwiseXOR(order)).alias("low"),
                   F.max(F.col("node").bitwiseXOR(order)).alias("high"))
              .where("low != high"))
    shared = materialize(in_buckets.join(picked, ["place", "band"]).distinct())
    pairs = shared.select("node", F.explode(F.array(F.col("low").bitwiseXOR(order),
                                                    F.col("high").bitwiseXOR(order))).alias("other"))
    pairs = (pairs.where("node != other")
             .select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct())
    pairs = materialize(pairs)
    links = materialize(_confirmed(pairs, texts, similarity))
    groups = connected_components(links)

    signatures = signed.select("node", "places", "n_shingles").dropDuplicates(["node"])
    rooted = (shared.select("place", "band", "node").join(groups, "node", "left")
              .join(signatures.select("node", "n_shingles"), "node")
              .withColumn("root", F.coalesce("root", "node")))
    mixed = (rooted.groupBy("place", "band", "root")
             .agg(F.count("*").alias("n"), F.sum("n_shingles").alias("shingles"))
             .groupBy("place", "band")
             .agg(F.max_by("root", "n").alias("main"), F.count("*").alias("roots"),
                  _blocks(F.sum("n"), F.sum("shingles")).alias("blocks"),
                  _blocks(F.sum("n") - F.max("n"), F.sum("shingles") - F.max_by("shingles", "n")).alias("asking_blocks"))
             .where("roots > 1"))
    rooted = materialize(rooted.join(mixed, ["place", "band"]))
    contents = _contents(texts, rooted.select("node").distinct())
    rooted = rooted.join(signatures.select("node", "places"), "node").join(contents, "node")
    asking, asked = _meetings(rooted)
    more = materialize(asking.unionByName(asked).groupBy("place", "band", "x", "y")
                       .applyInPandas(_link_across(similarity), "a long, b long"))
    if not more.isEmpty():
        groups = connected_components(links.union(more))

    nodes = signed.groupBy("node").agg(F.min("doc_id").alias("first_id"))
    nodes = nodes.join(groups, "node", "left").select("node", "first_id", F.coalesce("root", "node").alias("root"))
    ids = nodes.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return signed.select("doc_id", "node", "n_shingles").join(nodes.join(ids, "root").drop("first_id"), "node")

def near_duplicate_groups(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Group documents whose word-shingle sets are linked.

    Words are runs without ASCII white space, with A-Z in lower case.  A text with fewer
    than five words has its whole word sequence as its only shingle; a null
    text, or one without words, has none and is linked with nothing.

    Returns one row per input row: ``doc_id``, ``n_shingles`` (set size),
    ``component_id`` (smallest id that can be reached over links; its own
    without links) and ``kept`` (``doc_id`` equals ``component_id``).  Nulls in
    ``doc_id`` never become a component's id unless it has no other; such rows
    have a null ``component_id`` and are kept.  Repeated ids with different
    texts are compared each on its own text.  Other columns are ignored, and an
    empty table gives an empty result.
    """
    empty = F.col("n_shingles") == 0
    component = F.when(empty, F.col("doc_id")).otherwise(F.col("component_id"))
    return _grouped(docs, similarity).select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def drop_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Keep one row of each near-duplicate group, with all its columns.

    It is the one with the smallest id (a null counts as the largest) and, where
    rows share an id, the smallest text hash; of equal rows one stays.  Documents
    without words are in no group and all stay.
    """
    rows = (_grouped(docs, similarity).where("n_shingles > 0")
            .groupBy("root", "doc_id", "node").agg(F.count("*").alias("rows"))
            .withColumn("rank", F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "node")))
    first = rows.groupBy("root").agg(F.min("rank").alias("first"))
    # All rows pass but those that are not first in their group, and repetitions of those that are.
    key, is_first = unused_name("_key", docs), unused_name("_first", docs)
    special = materialize(rows.join(first, "root").where("rank != first or rows > 1").select(
        F.xxhash64("doc_id", "node").alias(key), (F.col("rank") == F.col("first")).alias(is_first)))
    keyed = docs.withColumn(key, F.xxhash64("doc_id", F.xxhash64("text")))
    suspect = key_filter(special.select(key))(F.col(key))
    asked = keyed.where(suspect).join(special, key, "left")
    return (keyed.where(~suspect).select(*docs.columns)
            .unionByName(asked.where(F.col(is_first).isNull()).select(*docs.columns))
            .unionByName(asked.where(is_first).dropDuplicates([key]).select(*docs.columns)))
