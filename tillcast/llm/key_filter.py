"""A fixed-size filter on hashed keys, to keep rows that no join needs out of its shuffle."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: One bit per hash value: 2 MB in every task, however many keys there are.
FILTER_BITS = 1 << 24


def filter_bits(keys: DataFrame) -> np.ndarray:
    """The filter of a table whose only column holds hashes (long), as packed bits; nulls are left out."""
    spots = keys.select((F.pmod(F.col(keys.columns[0]), F.lit(FILTER_BITS)) + 1).alias("spot")).where("spot is not null")
    rows = (spots.distinct().groupBy(F.bitmap_bucket_number("spot").alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("spot")).alias("bits")).collect())
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in rows:  # buckets count from 1
        bits[(row.bucket - 1) * len(row.bits):row.bucket * len(row.bits)] = np.frombuffer(row.bits, np.uint8)
    return bits


def passes(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which keys may be in the table: all that are, and few others."""
    spot = keys.view(np.uint64) % np.uint64(FILTER_BITS)
    return (bits[(spot >> np.uint64(3)).astype(np.int64)] >> (spot & np.uint64(7)).astype(np.uint8)) & 1 == 1


def key_filter(keys: DataFrame) -> Callable[[Column], Column]:
    """The same test for a hash column without nulls.

    With far more keys than bits it lets everything through, which costs time but no
    rows; an exact join must follow.
    """
    bits = filter_bits(keys)

    @F.pandas_udf("boolean")
    def test(key: pd.Series) -> pd.Series:
        return pd.Series(passes(bits, key.to_numpy(np.int64)))

    return test
