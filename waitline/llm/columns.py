"""Keeping the columns of a table apart from those that an operator adds for a while."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def set_aside(df: DataFrame) -> tuple[DataFrame, list[Column]]:
    """``df`` with names of its own for columns that begin with an underscore, and the columns to select to get ``df`` back.

    Operators name their own columns with an underscore, so neither overwrites the other.
    """
    names = [f"given {i}" if c.startswith("_") else c for i, c in enumerate(df.columns)]
    return df.toDF(*names), [F.col(f"`{n}`").alias(c) for n, c in zip(names, df.columns)]
