"""Histogram bin rules.

"Nice" widths are 1, 2 or 5 times a power of ten.  The expressions are written
as SQL text so that Spark and any SQL engine evaluate the same arithmetic; a
small tolerance absorbs the float error of ``raw / 10**k``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Relative slack when comparing a mantissa with 1, 2 and 5, and when turning a
# position into a bin number.
_EPS = "1e-9"


def nice_width_sql(raw: str) -> str:
    """SQL for the smallest 1/2/5 × 10^k that is ≥ ``raw`` (1 when raw ≤ 0)."""
    p = f"power(10.0, floor(log10({raw})))"
    m = f"({raw}) / {p}"
    return (
        f"(CASE WHEN ({raw}) IS NULL OR ({raw}) <= 0 THEN 1.0 "
        f"WHEN {m} <= 1 + {_EPS} THEN {p} "
        f"WHEN {m} <= 2 + {_EPS} THEN 2 * {p} "
        f"WHEN {m} <= 5 + {_EPS} THEN 5 * {p} "
        f"ELSE 10 * {p} END)"
    )


def nice_width(raw: Column) -> Column:
    """Column form of :func:`nice_width_sql` over an expression."""
    p = F.pow(F.lit(10.0), F.floor(F.log10(raw)))
    m = raw / p
    eps = float(_EPS)
    return (F.when(raw.isNull() | (raw <= 0), F.lit(1.0))
            .when(m <= 1 + eps, p)
            .when(m <= 2 + eps, 2 * p)
            .when(m <= 5 + eps, 5 * p)
            .otherwise(10 * p))


def bin_start(lo: Column, width: Column) -> Column:
    """First edge: the largest multiple of the width not above the minimum."""
    return F.floor(F.round(lo / width, 9)) * width


def position(x: Column, start: Column, width: Column) -> Column:
    """Bin position of x counted from start, robust to float error."""
    return F.floor(F.round((x - start) / width, 9))


def closed_bin_count(hi: Column, start: Column, width: Column) -> Column:
    """Number of bins so that the last one, closed on the right, holds the maximum."""
    return F.greatest(F.lit(1), F.ceil(F.round((hi - start) / width, 9))).cast("int")


def closed_bin(x: Column, start: Column, width: Column, nbins: Column) -> Column:
    """Bin id of x: [lo, hi) bins, the last one also holding its upper edge."""
    return F.least(position(x, start, width), nbins - 1).cast("int")


def inner_edge_bucket(x: Column, inner_edges: Column) -> Column:
    """Bucket of x = number of inner edges that are ≤ x."""
    return F.size(F.filter(inner_edges, lambda e: e <= x)).cast("int")
