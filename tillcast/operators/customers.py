"""Customer reports: recency, frequency and spend, and scores that rank them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import starts_cancelled
from ..session import materialize
from .cleaning import line_revenue
from .ranks import running_totals

SCORES = {"last_purchase": "recency_score", "invoice_count": "frequency_score", "total_spend": "spend_score"}


def customer_purchases(lines: DataFrame) -> DataFrame:
    """Last purchase, number of invoices and spend of each customer with a completed, dated invoice.

    Lines are first summed per invoice, so a customer with very many lines is spread over tasks.
    """
    invoice = F.col("invoice")
    bought = lines.filter(invoice.isNotNull() & ~starts_cancelled(invoice) & F.col("invoice_date").isNotNull())
    per_invoice = line_revenue(bought).groupBy("customer_id", "invoice").agg(
        F.max("invoice_date").alias("at"), F.sum("revenue").alias("spend"))
    return per_invoice.groupBy("customer_id").agg(
        F.max("at").cast("date").alias("last_purchase"), F.count("*").alias("invoice_count"),
        F.round(F.coalesce(F.sum("spend"), F.lit(0)), 2).cast("double").alias("total_spend"))


def customer_value_scores(lines: DataFrame, levels: int = 5) -> DataFrame:
    """Rate each customer from 1 (worst) to ``levels`` on recency, frequency and spend.

    A score is ``1 + floor(levels * w / n)``, with w of all n customers having a strictly smaller
    value, so equal values score alike.  It passes k where at least k/levels of
    all customers are smaller, that is above one threshold per level, found in the running counts.
    """
    customers = materialize(customer_purchases(lines))
    days = F.datediff("last_purchase", F.lit("1970-01-01").cast("date"))
    values = {"last_purchase": days, "invoice_count": F.col("invoice_count"), "total_spend": F.col("total_spend")}
    measures = customers.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("measure"), value.cast("double").alias("value")) for name, value in values.items()
    ])).alias("m")).groupBy("m.measure", "m.value").agg(F.count("*").alias("customers"))
    ranked = running_totals(measures, "measure", "value", ["customers"])
    n = customers.count()
    limits = ranked.groupBy("measure").agg(*[
        F.min(F.when(levels * F.col("customers") >= k * n, F.col("value"))).alias(str(k)) for k in range(1, levels)])
    limits = {row["measure"]: row for row in limits.collect()}  # three rows
    scores = []
    for name, score in SCORES.items():
        above = [(values[name] > limits[name][str(k)]).cast("int") for k in range(1, levels)] if n else []
        scores.append(sum(above, F.lit(1)).alias(score))
    return customers.select("*", *scores)
