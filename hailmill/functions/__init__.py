"""Scalar and aggregate expressions shared by the operators.

The helpers take and return Spark SQL strings, so an entire expression reaches the JVM in one call.
Building the same expression from ``Column`` objects takes several calls per operator.
"""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F


def aliased_columns(**expressions: str) -> list[Column]:
    """Convert ``name="SQL expression"`` pairs to columns for ``select``, ``groupBy`` or ``agg``."""
    return [F.expr(f"{expr} AS `{name}`") for name, expr in expressions.items()]


def measure(input_df: DataFrame, **aggregates: str) -> Row:
    """Compute ``name="SQL expression"`` aggregates over ``input_df`` and return them as one row."""
    return input_df.selectExpr(
        *(f"{expr} AS `{name}`" for name, expr in aggregates.items())
    ).first()
