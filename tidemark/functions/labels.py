"""Direction labels of a price series."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The collector's three labels.
UP, DOWN, SAME = "Up", "Down", "Same"


def direction(current, previous, first_label: str = SAME) -> Column:
    """Label a price against the previous one.

    No previous price gives ``first_label`` (``Same`` by default); an equal
    price ``Same``; a greater one ``Up``; a smaller one ``Down``.  Prices are
    compared as given, before any truncation.
    """
    cur = F.col(current) if isinstance(current, str) else current
    prev = F.col(previous) if isinstance(previous, str) else previous
    return (
        F.when(prev.isNull(), F.lit(first_label))
        .when(cur == prev, F.lit(SAME))
        .when(cur > prev, F.lit(UP))
        .otherwise(F.lit(DOWN))
    )


def whole_price(price) -> Column:
    """Truncate a price toward zero to a 32-bit integer; out of range gives null."""
    p = F.col(price) if isinstance(price, str) else price
    in_range = (p > F.lit(-2147483649.0)) & (p < F.lit(2147483648.0))
    return F.when(in_range, p.cast("int"))
