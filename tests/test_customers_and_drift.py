"""Ranks over whole tables, customer scores and serving drift against brute force."""

import random
from datetime import datetime, timedelta

import pytest
from tillcast.operators.customers import customer_value_scores

SILVER = "invoice string, stock_code int, quantity int, invoice_date timestamp_ntz, customer_id int, price double"


@pytest.mark.parametrize("size", [0, 1, 4, 137])
def test_scores_match_brute_force(spark, size):
    rng = random.Random(size)
    rows = [(f"{i % 40}", 1, rng.randrange(1, 4), datetime(2011, 1, 1) + timedelta(days=rng.randrange(9)), rng.randrange(size),
             rng.choice([None, 0.5, 2.25])) for i in range(3 * size)]
    rows += [("C9", 1, 9, datetime(2011, 5, 1), 999, 1.0), ("9", 1, 9, None, 998, 1.0), (None, 1, 9, datetime(2011, 5, 1), 997, 1.0)]
    seen = {}
    for invoice, _, quantity, at, customer, price in rows:
        if customer < 900:
            day, invoices, spend = seen.get(customer, (at.date(), set(), 0))
            seen[customer] = (max(day, at.date()), invoices | {invoice}, spend + quantity * (price or 0))
    seen = {c: (day, len(invoices), spend) for c, (day, invoices, spend) in seen.items()}
    score = lambda c, i: 1 + 5 * sum(s[i] < seen[c][i] for s in seen.values()) // len(seen)
    got = customer_value_scores(spark.createDataFrame(rows, SILVER))
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == {c: (*s, *[score(c, i) for i in range(3)]) for c, s in seen.items()}
