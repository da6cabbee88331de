"""Products bought together: pair counts over invoices and the best companions of each product.

An invoice with many products has a quadratic number of pairs.  Its products are
therefore dealt into blocks, and every two blocks of an invoice meet in a row of their
own, so that no row holds more than about ``2 * BLOCK_PRODUCTS`` products.

Each task adds up its pairs before it hands them on, one row of companions and counts per
product.  What is exchanged so follows the number of different pairs, not of invoices.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import starts_cancelled

BLOCK_PRODUCTS = 256
#: A task counts so many pairs at a time, and hands its counts on when it holds so many different ones.
PAIRS_AT_ONCE, PAIRS_HELD = 1 << 22, 1 << 23


def invoice_products(lines: DataFrame) -> DataFrame:
    """Distinct ``(invoice, stock_code)`` of completed invoices; lines without either drop out."""
    invoice = F.col("invoice")
    bought = invoice.isNotNull() & ~starts_cancelled(invoice) & F.col("stock_code").isNotNull()
    return lines.filter(bought).select("invoice", "stock_code").distinct()


def _add_up(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, each with the sum of its counts."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    return keys[first], np.add.reduceat(counts[order], first) if len(first) else counts


def _pair_keys(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """The pairs of each row, smaller code in the upper half of a key, in runs of about ``PAIRS_AT_ONCE``.

    ``left`` is paired with ``right``, or within itself where ``right`` is empty.
    """
    left, right = batch.column("left"), batch.column("right")
    codes = left.flatten().to_numpy().astype(np.int64)
    pool = np.concatenate([codes, right.flatten().to_numpy().astype(np.int64)])
    n_left, n_right = (np.diff(side.offsets.to_numpy()) for side in (left, right))
    alone = np.repeat(n_right == 0, n_left)
    begin = np.where(alone, np.arange(len(codes)) + 1, np.repeat(len(codes) + np.cumsum(n_right) - n_right, n_left))
    partners = np.where(alone, np.repeat(np.cumsum(n_left), n_left) - begin, np.repeat(n_right, n_left))
    total, at = np.cumsum(partners), 0
    while at < len(codes):
        end = max(int(np.searchsorted(total, total[at] - partners[at] + PAIRS_AT_ONCE, "right")), at + 1)
        n = partners[at:end]
        a = np.repeat(codes[at:end], n)
        b = pool[np.arange(len(a)) + np.repeat(begin[at:end] - np.cumsum(n) + n, n)]
        yield ((np.minimum(a, b) << 32) | (np.maximum(a, b) & 0xFFFFFFFF))[a != b]
        at = end


def _both_ways(keys: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Counted pairs as rows of the one product and as rows of the other."""
    yield from _by_product(keys, counts)
    turned = (keys << 32) | ((keys >> 32) & 0xFFFFFFFF)
    order = np.argsort(turned)
    yield from _by_product(turned[order], counts[order])


def _by_product(keys: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Counted pairs as one row per first product, some hundred rows at a time."""
    first = keys >> 32
    bounds = np.append(np.flatnonzero(np.append(True, first[1:] != first[:-1])), len(keys))
    for k in range(0, len(bounds) - 1, 256):
        part = bounds[k:k + 257]
        offsets, held = pa.array((part - part[0]).astype(np.int32)), slice(part[0], part[-1])
        yield pa.RecordBatch.from_arrays([
            pa.array(first[part[:-1]].astype(np.int32)),
            pa.ListArray.from_arrays(offsets, pa.array(keys[held].astype(np.int32))),
            pa.ListArray.from_arrays(offsets, pa.array(counts[held].astype(np.int32))),
        ], ["stock_code", "companion_codes", "counts"])


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
    waiting: list[np.ndarray] = []
    for batch in batches:
        for keys in _pair_keys(batch):
            waiting.append(keys)
            if sum(map(len, waiting)) < PAIRS_AT_ONCE:
                continue
            held, counts = _merged(held, counts, waiting)
            waiting = []
            if len(held) >= PAIRS_HELD:
                yield from _both_ways(held, counts)
                held, counts = held[:0], counts[:0]
    held, counts = _merged(held, counts, waiting)
    if len(held):
        yield from _both_ways(held, counts)


def _merged(held: np.ndarray, counts: np.ndarray, waiting: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Counted pairs with those of more keys added."""
    keys = np.sort(np.concatenate([held[:0], *waiting]))
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    return _add_up(np.concatenate([held, keys[first]]), np.concatenate([counts, np.diff(np.append(first, len(keys)))]))


def _best_companions(k: int | None):
    def rank(product: pa.Table) -> pa.Table:
        codes, counts = (pa.concat_arrays([c.flatten() for c in product.column(name).chunks]).to_numpy()
                         for name in ("companion_codes", "counts"))
        codes, counts = _add_up(codes, counts.astype(np.int64))
        best = np.argsort(-counts, kind="stable")[:k]
        code = np.full(len(best), product.column("stock_code")[0].as_py(), np.int32)
        return pa.table({"stock_code": code, "position": np.arange(1, len(best) + 1, dtype=np.int32),
                         "companion_code": codes[best], "shared_invoices": counts[best]})
    return rank


def shared_invoices(baskets: DataFrame, block_products: int = BLOCK_PRODUCTS, k: int | None = None) -> DataFrame:
    """Number of invoices that hold both ``stock_code`` and ``companion_code``, two different ints.

    ``position`` ranks a product's companions by that number, ties by the smaller code; with ``k``
    only the first ``k`` are returned.
    """
    whole = Window.partitionBy("invoice")
    blocks = F.ceil(F.count("*").over(whole) / block_products)
    dealt = baskets.withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64("stock_code"), F.col("blocks")))
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    met = met.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    # Two blocks pair everything with everything; a block on its own is all on the left.
    met = met.groupBy("invoice", "low", "high").agg(
        F.collect_list(F.when(F.col("block") == F.col("low"), F.col("stock_code"))).alias("left"),
        F.collect_list(F.when(F.col("block") > F.col("low"), F.col("stock_code"))).alias("right"))
    met = met.where((F.col("low") == F.col("high")) | (F.size("right") > 0))
    counted = met.select("left", "right").mapInArrow(
        _count_pairs, "stock_code int, companion_codes array<int>, counts array<int>")
    return counted.groupBy("stock_code").applyInArrow(
        _best_companions(k), "stock_code int, position int, companion_code int, shared_invoices long")


def product_companions(baskets: DataFrame, descriptions: DataFrame, k: int = 10,
                       block_products: int = BLOCK_PRODUCTS) -> DataFrame:
    """For each product, the ``k`` products most often on the same invoice.

    ``confidence`` is the share of the product's invoices that also hold the companion, and
    ``lift`` how many times the companion's usual share that is.  Ties go to the smaller code.
    """
    top = shared_invoices(baskets, block_products, k)
    held = baskets.groupBy("stock_code").agg(F.count("*").alias("invoices"))
    everything = baskets.agg(F.count_distinct("invoice")).scalar()
    companions = held.withColumnsRenamed({"stock_code": "companion_code", "invoices": "companion_invoices"}).join(
        descriptions.select(F.col("stock_code").alias("companion_code"), F.col("description").alias("companion_description")),
        "companion_code", "left")
    confidence = F.col("shared_invoices") / F.col("invoices")
    return top.join(held, "stock_code").join(companions, "companion_code").select(
        "stock_code", "position", "companion_code", "companion_description", "shared_invoices",
        confidence.alias("confidence"), (confidence / (F.col("companion_invoices") / everything)).alias("lift"))
