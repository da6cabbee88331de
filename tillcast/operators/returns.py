"""Which purchase a cancelled line reverses: the latest earlier one that was large enough.

"Latest before" is a running value, but "at least this quantity" is not a key.  So
quantities are compared by their binary digits: x exceeds r exactly if, at one
digit, x has 1 and r has 0 while all higher digits agree.  A purchase joins one class per
digit 1 and a return looks into one class per digit 0, which makes the search a window over
equal keys: its cost grows with the lines, however often a customer buys a product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import starts_cancelled

#: The digits of a quantity, with one more as purchases count one higher (so that "at least" is "more").
DIGITS = 32


def trace_returns(lines: DataFrame) -> DataFrame:
    """One row per cancelled line, with the purchase it reverses.

    That is the latest line of the same customer and product that is not cancelled,
    not later than the return, and of at least its quantity; at equal times the smallest
    invoice, NULL last.  Returns without one keep NULLs, as do those without a product or time.
    """
    returned = F.coalesce(starts_cancelled(F.col("invoice")), F.lit(False))
    pair = Window.partitionBy("customer_id", "stock_code")
    events = lines.select("customer_id", "stock_code", "invoice", "quantity", F.col("invoice_date").alias("at"),
                          returned.alias("returned"))
    events = events.withColumn("any_returned", F.max("returned").over(pair)).filter(
        F.col("returned") | (F.col("any_returned") & F.col("stock_code").isNotNull() & F.col("at").isNotNull()))
    events = events.withColumn("amount", F.col("quantity").cast("long") + F.when(F.col("returned"), 0).otherwise(1))
    digit = F.when(F.col("returned"), 0).otherwise(1)
    classes = F.filter(F.sequence(F.lit(0), F.lit(DIGITS - 1)), lambda d: F.getbit("amount", d) == digit)
    events = events.withColumn("digit", F.explode(classes))
    events = events.withColumn("class", F.call_function("shiftright", F.col("amount"), F.col("digit")).bitwiseOR(F.lit(1)))

    earlier = (Window.partitionBy("customer_id", "stock_code", "digit", "class")
               .orderBy("at", "returned", F.desc_nulls_first("invoice")).rowsBetween(Window.unboundedPreceding, 0))
    purchase = F.struct((-F.datediff("at", F.lit("1970-01-01").cast("date"))).alias("day"),
                        (-F.hour("at") * 3600 - F.minute("at") * 60 - F.extract(F.lit("SECOND"), "at")).alias("second"),
                        F.col("invoice").isNull().alias("unnamed"), F.col("invoice").alias("invoice"), F.col("at").alias("at"))
    found = events.withColumn("purchase", F.last(F.when(~F.col("returned"), purchase), ignorenulls=True).over(earlier))
    line = ["invoice", "stock_code", "customer_id", "quantity", F.col("at").alias("returned_at")]
    # Equal returns have equal purchases; each looks into the class of the highest digit once.
    best = found.filter("returned").groupBy(*line).agg(
        F.min("purchase").alias("purchase"), F.count_if(F.col("digit") == DIGITS - 1).cast("int").alias("copies"))
    return best.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(
        "invoice", "stock_code", "customer_id", "quantity", "returned_at",
        F.col("purchase.invoice").alias("purchase_invoice"), F.col("purchase.at").alias("purchased_at"),
        F.datediff("returned_at", "purchase.at").alias("days_kept"))
