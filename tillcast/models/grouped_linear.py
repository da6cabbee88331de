"""Least-squares fits for many series at once, from sufficient statistics.

One linear model per key (for instance per country) is fitted without
moving any series to a single task: one grouped aggregate gives each key's
means and covariances (map-side partial results, one shuffle on the key), and
each key's small normal system (12 x 12, on standardised predictors) is solved
with NumPy inside ``mapInPandas``.  Rank-deficient systems get the minimum-norm
solution.  Predictions are then a join of the coefficients to the rows and
a dot product in Spark expressions.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schema import PREDICTORS


def _pairs(p: int) -> list[tuple[int, int]]:
    return [(i, j) for i in range(p) for j in range(i, p)]


def fit_linear_by_key(train: DataFrame, keys: Sequence[str], predictors: Sequence[str] = PREDICTORS,
                      label: str = "target") -> DataFrame:
    """Coefficients per key: ``keys..., n, intercept, coefficients array<double>``."""
    keys = list(keys)
    cols = list(predictors)
    p = len(cols)
    x, y = [F.col(c).cast("double") for c in cols], F.col(label).cast("double")
    system = train.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), F.avg(y).alias("_my"),
        *[F.avg(x[i]).alias(f"_m{i}") for i in range(p)],
        *[F.covar_pop(x[i], x[j]).alias(f"_g{i}_{j}") for i, j in _pairs(p)],
        *[F.covar_pop(x[i], y).alias(f"_b{i}") for i in range(p)])

    key_fields = [f for f in train.schema.fields if f.name in keys]
    out_schema = T.StructType(key_fields + [
        T.StructField("n", T.LongType()),
        T.StructField("intercept", T.DoubleType()),
        T.StructField("coefficients", T.ArrayType(T.DoubleType())),
    ])

    pairs = _pairs(p)
    names = out_schema.fieldNames()

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Self-contained: uses only NumPy, pandas and captured locals, so the
        # executors need nothing of this package to run it.
        import numpy as np
        import pandas as pd

        for pdf in batches:
            rows = []
            for rec in pdf.to_dict("records"):
                gram = np.zeros((p, p))
                for i, j in pairs:
                    gram[i, j] = gram[j, i] = rec[f"_g{i}_{j}"]
                rhs = np.array([rec[f"_b{i}"] for i in range(p)])
                means = np.array([rec[f"_m{i}"] for i in range(p)])
                # Standardised predictors; constant ones drop out with a zero row and column.
                spread = np.sqrt(np.diag(gram))
                inverse = np.where(spread > 0, 1 / np.where(spread > 0, spread, 1.0), 0.0)
                beta = inverse * np.linalg.lstsq(gram * np.outer(inverse, inverse), rhs * inverse, rcond=None)[0]
                intercept = rec["_my"] - float(np.dot(beta, means))
                row = {k: rec[k] for k in keys}
                row.update(n=int(rec["_n"]), intercept=float(intercept), coefficients=beta.tolist())
                rows.append(row)
            yield pd.DataFrame(rows, columns=names)

    return system.mapInPandas(solve, out_schema)


def predict_by_key(rows: DataFrame, coefficients: DataFrame, keys: Sequence[str],
                   predictors: Sequence[str] = PREDICTORS) -> DataFrame:
    """``prediction = intercept + coefficients . predictors`` for each row's key."""
    dot = F.col("intercept")
    for i, c in enumerate(predictors):
        dot = dot + F.col("coefficients")[i] * F.col(c).cast("double")
    return rows.join(coefficients.select(*keys, "intercept", "coefficients"), list(keys), "inner") \
        .withColumn("prediction", dot).drop("intercept", "coefficients")
