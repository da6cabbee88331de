"""Names for helper columns that cannot clash with a table's own."""

from __future__ import annotations

from pyspark.sql import DataFrame


def unused_name(name: str, *tables: DataFrame) -> str:
    """``name``, with as many underscores before it as no table has a column of that name."""
    taken = {column.lower() for table in tables for column in table.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
