"""The frequent-items sketch of the product stream against exact revenue, over made-up batches."""

import random
from collections import Counter

from tillcast.streaming import top_products
from helpers import lines_frame


def batches():
    rng = random.Random(6)
    codes = [str(10000 + min(int(rng.paretovariate(0.6)), 5000)) for _ in range(3000)]
    rows = [(str(i), c + rng.choice(["", "A"]), "x", rng.choice([-2, 1, 3]), "2011-01-01 10:00", 2.5, None, None) for i, c in enumerate(codes)]
    odd = [("1", "POST", "x", 99, None, 9.0, None, None), ("1", None, "x", 9, None, 9.0, None, None), ("1", "1234A", "x", 9, None, 9.0, None, None),
           ("1", "10001", "x", 9, None, float("nan"), None, None), ("1", "10001", "x", 9, None, None, None, None)]
    return [rows[:40] + odd, rows[40:1500], [], rows[1500:]]


def test_sketch_stays_within_its_error(spark, tmp_path):
    counters, exact = 60, Counter()
    add = top_products.top_products_batch_writer(str(tmp_path), counters)
    for i, rows in enumerate(batches()):
        for _ in range(2 if i == 1 else 1):  # one batch is replayed
            add(lines_frame(spark, rows), i)
        for r in rows:
            if r[1] and r[1][:5].isdigit() and r[5] == r[5]:
                exact[int(r[1][:5])] += abs(r[3]) * (r[5] or 0)
    total = sum(exact.values())
    sketch = top_products.read_totals(spark, f"{tmp_path}/sketch", "stock_code int, total_revenue double").collect()
    assert len(exact) > 2 * counters >= 2 * len(sketch)
    assert all(0 <= exact[r.stock_code] - r.total_revenue + 1e-6 <= total / (counters + 1) for r in sketch)
    top = {r.stock_code for r in spark.read.parquet(f"{tmp_path}/current").collect()}
    tenth = exact.most_common(10)[-1][1]
    assert len(top) == 10 and {c for c, n in exact.items() if n > tenth + total / counters} <= top


def test_stream_restarts_without_loss(spark, tmp_path):
    exact = Counter()
    for rows in batches():
        lines_frame(spark, rows).coalesce(1).write.mode("append").parquet(f"{tmp_path}/landing")
        top_products.start_top_products_stream(spark, f"{tmp_path}/landing", f"{tmp_path}/state", f"{tmp_path}/ck").awaitTermination()
        exact.update({r.stock_code: r.total_revenue for r in top_products.product_revenue(lines_frame(spark, rows)).collect()})
    got = {r.stock_code: r.total_revenue for r in top_products.read_top_products(spark, f"{tmp_path}/state").collect()}
    assert got == dict(sorted(exact.items(), key=lambda x: (-x[1], x[0]))[:10])
