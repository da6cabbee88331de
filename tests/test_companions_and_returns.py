"""Pair counts and traced returns against brute force on made-up invoices."""

import itertools
import random
from collections import Counter
from datetime import datetime, timedelta

import pyarrow as pa
import pytest

from tillcast.operators import companions, returns
from helpers import as_multiset

SILVER = "invoice string, stock_code int, quantity int, invoice_date timestamp_ntz, customer_id int, price double"


def test_companions_match_brute_force(spark):
    rng = random.Random(3)
    baskets = {f"5{i:05d}": rng.sample(range(10000, 10040), rng.randrange(1, 12)) for i in range(80)}
    baskets["huge"] = list(range(10000, 10400))
    baskets["alone"] = [99999]
    rows = [(i, c, 1, None, 1, 1.0) for i, codes in baskets.items() for c in codes + codes[:2]]
    odd = [("C1", 10000, 1, None, 1, 1.0), ("C1", 10001, 1, None, 1, 1.0), (None, 10000, 1, None, 1, 1.0), ("x", None, 1, None, 1, 1.0)]
    products = companions.invoice_products(spark.createDataFrame(rows + odd, SILVER))
    names = spark.createDataFrame([(10001, "lamp")], "stock_code int, description string")
    pairs = Counter(p for codes in baskets.values() for p in itertools.permutations(codes, 2))
    held = Counter(c for codes in baskets.values() for c in codes)
    expected = {}
    for code in held:
        best = sorted((-n, b) for (a, b), n in pairs.items() if a == code)[:10]
        for place, (n, b) in enumerate(best, start=1):
            expected[code, place] = (b, -n, -n / held[code], -n / held[code] / (held[b] / len(baskets)))
    for block in (16, 256):  # small blocks: the huge invoice is split into hundreds of groups
        got = companions.product_companions(products, names, block_products=block).collect()
        assert {(r.stock_code, r.position): (r.companion_code, r.shared_invoices, pytest.approx(r.confidence),
                                             pytest.approx(r.lift)) for r in got} == expected
        assert {r.companion_description for r in got if r.companion_code == 10001} == {"lamp"}


def test_tasks_hand_on_sums_for_each_product_not_single_pairs(monkeypatch):
    monkeypatch.setattr(companions, "PAIRS_AT_ONCE", 50)
    rng = random.Random(5)
    baskets = [(rng.sample(range(-3, 12), rng.randrange(1, 9)), []) for _ in range(200)] + [([1, 2], [3, 4, 5])]
    batches = [pa.RecordBatch.from_pylist([{"left": a, "right": b} for a, b in baskets[k:k + 30]], pa.schema(
        {"left": pa.list_(pa.int32()), "right": pa.list_(pa.int32())})) for k in range(0, len(baskets), 30)]
    expected = Counter(p for a, b in baskets for p in (itertools.permutations(a, 2) if not b else
                                                       [q for x in a for y in b for q in ((x, y), (y, x))]))
    for held, most_rows in ((1 << 20, 2 * 15), (20, 2000)):
        monkeypatch.setattr(companions, "PAIRS_HELD", held)
        rows = [r for batch in companions._count_pairs(iter(batches)) for r in batch.to_pylist()]
        got = Counter()
        for r in rows:
            for code, n in zip(r["companion_codes"], r["counts"], strict=True):
                got[r["stock_code"], code] += n
        assert got == expected and len(rows) <= most_rows


def brute_force_returns(rows):
    out = []
    for invoice, code, quantity, at, customer, _ in rows:
        if not (invoice or "").startswith("C"):
            continue
        fits = [(at - p[3], p[0] is None, p[0] or "", p) for p in rows
                if not (p[0] or "").startswith("C") and code is not None and p[1] == code and p[4] == customer
                and p[2] >= quantity and at is not None and p[3] is not None and p[3] <= at]
        best = min(fits, key=lambda f: f[:3])[3] if fits else None
        out.append((invoice, code, customer, quantity, at, best and best[0], best and best[3],
                    (at.date() - best[3].date()).days if best else None))
    return out


def test_returns_match_brute_force(spark):
    rng = random.Random(4)
    start = datetime(2011, 3, 1, 22)
    rows = []
    for _ in range(900):
        invoice = rng.choice([None, "C1", "C2", "C3", "A1", "51", "52", "53", "c4"])
        at = None if rng.random() < 0.05 else start + timedelta(hours=rng.randrange(40), microseconds=rng.randrange(2))
        rows.append((invoice, rng.choice([None, 1, 2, 3]), rng.choice([0, 1, 2, 3, 5, 8, 80, 74215, 2**31 - 1]), at,
                     rng.choice([7, 8]), 1.0))
    rows += rows[:50]  # repeated returns are kept
    got = returns.trace_returns(spark.createDataFrame(rows, SILVER))
    assert as_multiset(got.collect()) == as_multiset(brute_force_returns(rows))
    assert returns.trace_returns(spark.createDataFrame([], SILVER)).count() == 0


def test_returns_need_one_shuffle(spark):
    """Both windows share the shuffle by customer and product, so a large customer is spread over products."""
    plan = returns.trace_returns(spark.createDataFrame([("C1", 1, 1, None, 1, 1.0)], SILVER))
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert text.count("Exchange hashpartitioning(customer_id") == 1 and "SinglePartition" not in text
