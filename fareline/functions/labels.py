"""Exact percent labels for integer ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent_label(n: Column, d: Column) -> Column:
    """Whole-percent label of the ratio ``n / d``, halves rounded away from zero.

    Computed on exact integers, ``sign(n) * floor((200*|n| + d) / (2*d))``
    followed by ``%``, so a share of 0.285 reads ``29%`` where double
    arithmetic would give 28.  Products are widened to DECIMAL(38,0) so large
    trip counts cannot overflow.  NULL when either side is NULL or ``d`` is 0.
    """
    nd = n.cast("decimal(38,0)")
    dd = d.cast("decimal(38,0)")
    top, bottom = F.abs(nd) * 200 + dd, dd * 2
    # Without its remainder the division is exact; it would round a near half up otherwise.
    q = ((top - top % F.when(bottom != 0, bottom)) / F.when(bottom != 0, bottom)).cast("long")
    signed = F.when(nd < 0, -q).otherwise(q)
    return F.when(n.isNotNull() & d.isNotNull() & (d != 0),
                  F.concat(signed.cast("string"), F.lit("%")))
