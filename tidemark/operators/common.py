"""Plan-shaping helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def evaluate_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add columns whose expressions are evaluated exactly once per row.

    Catalyst pushes filters below projections by substituting the projected
    expressions, so a filter on a field of a parsed JSON struct would parse
    the text again for every reference.  Columns produced by a generator
    cannot be substituted that way: ``inline`` of a one-element array keeps
    the row count and fixes the values in place.
    """
    packed = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    return df.select("*", F.inline(F.array(packed)))
