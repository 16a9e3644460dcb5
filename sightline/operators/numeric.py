"""Numeric descriptions, percentiles, histograms and density.

Data-dependent parameters (bounds, bin widths, percentiles) are computed by a
one-row aggregate that is broadcast into the second pass of the same plan, so
nothing travels through the driver and the data is never collected.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sightline.functions import bins as B
from sightline.functions.stats import kurt_g2, quantiles, skew_g1

DESCRIBE_PERCENTILES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def describe(df: DataFrame, x: Column, approx: bool = False) -> DataFrame:
    """Full description of one numeric expression (one row).

    count, non_null, null_share, mean, tr_mean, std, skew, kurt, min, max,
    mode, mad, iqr, p1, p5, p25, p50, p75, p95, p99.
    """
    vals = df.select(x.cast("double").alias("x"))
    first = vals.agg(
        F.count(F.lit(1)).alias("count"), F.count("x").alias("non_null"),
        F.avg("x").alias("mean"), F.stddev_samp("x").alias("std"),
        skew_g1(F.col("x")).alias("skew"), kurt_g2(F.col("x")).alias("kurt"),
        F.min("x").alias("min"), F.max("x").alias("max"),
        quantiles(F.col("x"), DESCRIBE_PERCENTILES, approx=approx).alias("q"))
    mode = (vals.filter(F.col("x").isNotNull()).groupBy("x").agg(F.count(F.lit(1)).alias("n"))
            .agg(F.min(F.struct((-F.col("n")).alias("neg"), F.col("x"))).alias("m"))
            .select(F.col("m.x").alias("mode")))
    bounds = F.broadcast(first.select("mean", F.col("q")[0].alias("_p1"), F.col("q")[6].alias("_p99")))
    second = (vals.crossJoin(bounds)
              .agg(F.avg(F.abs(F.col("x") - F.col("mean"))).alias("mad"),
                   F.avg(F.when((F.col("x") >= F.col("_p1")) & (F.col("x") <= F.col("_p99")), F.col("x")))
                   .alias("tr_mean")))
    q = F.col("q")
    return (first.crossJoin(second).crossJoin(mode)
            .select("count", "non_null",
                    (1 - F.col("non_null") / F.col("count")).alias("null_share"),
                    "mean", "tr_mean", "std", "skew", "kurt", "min", "max", "mode", "mad",
                    (q[4] - q[2]).alias("iqr"),
                    *[q[i].alias(f"p{int(round(p * 100))}") for i, p in enumerate(DESCRIBE_PERCENTILES)]))


def group_summary(df: DataFrame, value: Column, group: Column, group_name: str = "g",
                  approx: bool = False) -> DataFrame:
    """Per group: rows, count, mean, std, min, p25, p50, p75, max (box-plot data and more)."""
    v = value.cast("double")
    q = quantiles(v, [0.25, 0.5, 0.75], approx=approx)
    return (df.groupBy(group.alias(group_name))
            .agg(F.count(F.lit(1)).alias("rows"), F.count(v).alias("count"), F.avg(v).alias("mean"),
                 F.stddev_samp(v).alias("std"), F.min(v).alias("min"), q.alias("q"),
                 F.max(v).alias("max"))
            .select(group_name, "rows", "count", "mean", "std", "min",
                    F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"),
                    "max"))


def nice_bin_params(values: DataFrame, x: str = "x", max_bins: int = 50) -> DataFrame:
    """One row: lo, hi, n, width, start, nbins for the nice-width rule over column x."""
    agg = values.agg(F.min(x).alias("lo"), F.max(x).alias("hi"), F.count(x).alias("n"),
                     F.count_distinct(x).alias("nd"))
    nb = F.least(F.lit(max_bins), F.col("nd"))
    width = B.nice_width(F.try_divide(F.col("hi") - F.col("lo"), nb))
    with_w = agg.withColumn("width", width)
    start = B.bin_start(F.col("lo"), F.col("width"))
    return (with_w.withColumn("start", start)
            .withColumn("nbins", B.closed_bin_count(F.col("hi"), F.col("start"), F.col("width"))))


def _edge(start: Column, i: Column, width: Column) -> Column:
    return F.round(start + i * width, 10)


def nice_histogram(df: DataFrame, x: Column, max_bins: int = 50, dense: bool = True) -> DataFrame:
    """(bin, lo, hi, count) over nice bins; the last bin is closed; empty bins kept when dense."""
    vals = df.select(x.cast("double").alias("x")).filter(F.col("x").isNotNull())
    params = F.broadcast(nice_bin_params(vals, "x", max_bins))
    binned = (vals.crossJoin(params)
              .select(B.closed_bin(F.col("x"), F.col("start"), F.col("width"), F.col("nbins")).alias("bin"))
              .groupBy("bin").agg(F.count(F.lit(1)).alias("count")))
    grid = params.filter(F.col("n") > 0).select(
        F.explode(F.sequence(F.lit(0), F.col("nbins") - 1)).alias("bin"), "start", "width")
    out = grid.join(binned, "bin", "left" if dense else "inner")
    return (out.select(F.col("bin").cast("int").alias("bin"),
                       _edge(F.col("start"), F.col("bin"), F.col("width")).alias("lo"),
                       _edge(F.col("start"), F.col("bin") + 1, F.col("width")).alias("hi"),
                       F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"))
            .orderBy("bin"))


def trim_by_range(df: DataFrame, x: Column, lo: float | None, hi: float | None,
                  inclusive: str = "both") -> DataFrame:
    """Rows whose value lies in [lo, hi] (inclusivity both / left / right / neither); a missing bound is open."""
    v = x.cast("double")
    cond = F.lit(True)
    if lo is not None:
        cond = cond & ((v >= lo) if inclusive in ("both", "left") else (v > lo))
    if hi is not None:
        cond = cond & ((v <= hi) if inclusive in ("both", "right") else (v < hi))
    return df.filter(cond)


# Aggregates selectable for the values falling in each histogram bin.
BIN_AGGREGATES = {"count": F.count, "sum": F.sum, "min": F.min, "max": F.max, "avg": F.avg}


def binned_aggregate(df: DataFrame, x: Column, value: Column, how: str = "sum", max_bins: int = 50) -> DataFrame:
    """Nice bins of x with an aggregate (count, sum, min, max or avg) of ``value`` per bin."""
    vals = df.select(x.cast("double").alias("x"), value.alias("v")).filter(F.col("x").isNotNull())
    params = F.broadcast(nice_bin_params(vals, "x", max_bins))
    return (vals.crossJoin(params)
            .groupBy(B.closed_bin(F.col("x"), F.col("start"), F.col("width"), F.col("nbins")).alias("bin"))
            .agg(BIN_AGGREGATES[how]("v").alias(how), F.first("start").alias("start"), F.first("width").alias("width"))
            .select("bin", _edge(F.col("start"), F.col("bin"), F.col("width")).alias("lo"),
                    _edge(F.col("start"), F.col("bin") + 1, F.col("width")).alias("hi"), how)
            .orderBy("bin"))


def histogram_by_group(df: DataFrame, x: Column, group: Column, max_bins: int = 50) -> DataFrame:
    """Histograms of x per group on one shared nice bin width (non-empty cells only)."""
    vals = df.select(x.cast("double").alias("x"), group.alias("category")).filter(F.col("x").isNotNull())
    params = F.broadcast(nice_bin_params(vals, "x", max_bins))
    return (vals.crossJoin(params)
            .groupBy("category", B.closed_bin(F.col("x"), F.col("start"), F.col("width"), F.col("nbins")).alias("bin"))
            .agg(F.count(F.lit(1)).alias("count"), F.first("start").alias("start"), F.first("width").alias("width"))
            .select("category", "bin",
                    _edge(F.col("start"), F.col("bin"), F.col("width")).alias("lo"),
                    _edge(F.col("start"), F.col("bin") + 1, F.col("width")).alias("hi"),
                    "count"))


def histogram_given_edges(df: DataFrame, x: Column, edges: list[float]) -> DataFrame:
    """Counts in right-closed bins (e_i, e_i+1]; values ≤ e_0 go to bin 0, values > e_last are dropped."""
    inner = F.array(*[F.lit(float(e)) for e in edges[1:-1]])
    v = x.cast("double")
    counts = (df.select(v.alias("x")).filter(F.col("x").isNotNull() & (F.col("x") <= float(edges[-1])))
              .select(F.size(F.filter(inner, lambda e: e < F.col("x"))).alias("bin"))
              .groupBy("bin").agg(F.count(F.lit(1)).alias("count")))
    spark = df.sparkSession
    grid = spark.createDataFrame([(i, float(edges[i]), float(edges[i + 1])) for i in range(len(edges) - 1)],
                                 "bin int, lo double, hi double")
    return (F.broadcast(grid).join(counts, "bin", "left")
            .select("bin", "lo", "hi", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))
            .orderBy("bin"))


def kde_grid(df: DataFrame, x: Column, n_points: int = 100) -> DataFrame:
    """Gaussian kernel density with Scott's bandwidth on an even grid of n points.

    Rows are first reduced to (distinct value, rows); every task expands its
    values against the grid and partially sums them, so only n_points partial
    sums per task are shuffled.  A constant column has no density (null).
    """
    vals = df.select(x.cast("double").alias("x")).filter(F.col("x").isNotNull())
    params = F.broadcast(vals.agg(F.min("x").alias("lo"), F.max("x").alias("hi"),
                                  F.count("x").alias("n"), F.stddev_samp("x").alias("s"))
                         .withColumn("h", F.col("s") * F.pow(F.col("n").cast("double"), -0.2)))
    step = (F.col("hi") - F.col("lo")) / (n_points - 1)
    norm = F.col("n") * F.col("h") * math.sqrt(2 * math.pi)
    # Equal values contribute equally: weight each distinct value by its rows
    # (partial aggregation keeps this shuffle at the number of distinct values).
    weighted = vals.groupBy("x").agg(F.count(F.lit(1)).alias("w"))
    expanded = (weighted.crossJoin(params)
                .select("x", "w", "lo", "h", "n", F.explode(F.sequence(F.lit(0), F.lit(n_points - 1))).alias("k"),
                        step.alias("step"), norm.alias("norm")))
    g = F.col("lo") + F.col("k") * F.col("step")
    return (expanded.groupBy("k")
            .agg(F.first(g).alias("g"),
                 F.sum(F.col("w") * F.try_divide(F.exp(-0.5 * F.pow(F.try_divide(g - F.col("x"), F.col("h")), 2)), F.col("norm")))
                 .alias("density"))
            .select(F.col("k").cast("int").alias("k"), "g", "density")
            .orderBy("k"))


def trim_by_percentiles(df: DataFrame, column: str, x: Column, lo_p: float, hi_p: float,
                        inclusive: str = "both") -> DataFrame:
    """Rows whose value lies between two percentiles of the column."""
    bounds = F.broadcast(df.agg(quantiles(x.cast("double"), [lo_p, hi_p]).alias("_q"))
                         .select(F.col("_q")[0].alias("_lo"), F.col("_q")[1].alias("_hi")))
    v = x.cast("double")
    lo_ok = v >= F.col("_lo") if inclusive in ("both", "left") else v > F.col("_lo")
    hi_ok = v <= F.col("_hi") if inclusive in ("both", "right") else v < F.col("_hi")
    return df.crossJoin(bounds).filter(lo_ok & hi_ok).drop("_lo", "_hi")


def percentiles_side_by_side(df: DataFrame, x1: Column, x2: Column, step: float = 0.05) -> DataFrame:
    """Quantiles of two series at every ``step`` from 0 to 1, in one aggregate."""
    n = int(round(1 / step))
    probs = [round(i * step, 10) for i in range(n + 1)]
    agg = df.agg(quantiles(x1.cast("double"), probs).alias("a"), quantiles(x2.cast("double"), probs).alias("b"))
    return (agg.select("a", "b", F.posexplode(F.array(*[F.lit(p) for p in probs])).alias("i", "p"))
            .select("p", F.get("a", F.col("i")).alias("q1"), F.get("b", F.col("i")).alias("q2")))
