"""Two- and three-column aggregates: cross-tabs, margins, flows and trends.

Margins use Spark's grouping sets (``cube`` / ``rollup``) so the detail and
total rows come out of one aggregate; ratios against totals are windows over
that already-aggregated (small) result, never over raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sightline.functions import bins as B
from sightline.operators.categorical import top_values
from sightline.operators.numeric import nice_bin_params


def margins(df: DataFrame, c1: Column, c2: Column, total_label: str = "Total") -> DataFrame:
    """Counts by (c1, c2) with Total row and column and the grand total, via ``cube``.

    Output: c1, c2, count, row_total (count of (c1, Total)), col_total (count
    of (Total, c2)), grand.
    """
    base = df.select(c1.cast("string").alias("c1"), c2.cast("string").alias("c2"))
    cubed = (base.cube("c1", "c2")
             .agg(F.count(F.lit(1)).alias("count"), F.grouping("c1").alias("g1"), F.grouping("c2").alias("g2"))
             .select(F.when(F.col("g1") == 1, F.lit(total_label)).otherwise(F.col("c1")).alias("c1"),
                     F.when(F.col("g2") == 1, F.lit(total_label)).otherwise(F.col("c2")).alias("c2"),
                     "count", "g1", "g2"))
    by_c1 = Window.partitionBy("c1")
    by_c2 = Window.partitionBy("c2")
    grand = F.broadcast(base.agg(F.count(F.lit(1)).alias("grand")))
    return (cubed
            .withColumn("row_total", F.max(F.when(F.col("g2") == 1, F.col("count"))).over(by_c1))
            .withColumn("col_total", F.max(F.when(F.col("g1") == 1, F.col("count"))).over(by_c2))
            .crossJoin(grand)
            .drop("g1", "g2"))


def top_or_others(df: DataFrame, column: str, n: int, others: str = "Others") -> DataFrame:
    """Replace values outside the n most frequent (ties ascending) by ``others``.

    NULLs are not expected here: callers map them to a label first so that
    they compete like any value.
    """
    counts = df.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("count"))
    top = top_values(counts, n).withColumnRenamed("value", f"_top_{column}")
    return (df.join(top, df[column] == top[f"_top_{column}"], "left")
            .withColumn(column, F.when(F.col("_rank").isNotNull(), F.col(column)).otherwise(F.lit(others)))
            .drop(f"_top_{column}", "_rank"))


def crosstab_topn(df: DataFrame, c1: Column, c2: Column, n1: int = 5, n2: int = 5,
                  total_label: str = "Total") -> DataFrame:
    """Long cross-tab of two columns each collapsed to top values + Others, with Total rows per c2."""
    base = df.select(c1.alias("c1"), c2.alias("c2"))
    base = top_or_others(top_or_others(base, "c1", n1), "c2", n2)
    rolled = (base.rollup("c2", "c1").agg(F.count(F.lit(1)).alias("count"), F.grouping("c1").alias("g1"),
                                           F.grouping("c2").alias("g2"))
              .filter(F.col("g2") == 0))
    grand = F.broadcast(base.agg(F.count(F.lit(1)).alias("_all")))
    c1_rows = Window.partitionBy("c1")
    detail = (rolled.filter(F.col("g1") == 0).crossJoin(grand)
              .select("c1", "c2", "count", (F.col("count") / F.col("_all")).alias("freq"),
                      (F.col("count") / F.sum("count").over(c1_rows)).alias("share_c1")))
    totals = (rolled.filter(F.col("g1") == 1).crossJoin(grand)
              .select(F.lit(total_label).alias("c1"), "c2", "count",
                      (F.col("count") / F.col("_all")).alias("freq"),
                      (F.col("count") / F.col("_all")).alias("share_c1")))
    return detail.unionByName(totals)


def counts_by_x_colour(df: DataFrame, x: Column, colour: Column, measure: Column) -> DataFrame:
    """Counts by (x, colour), percent within x, and the mean of a measure over all rows of x."""
    agg = (df.groupBy(x.alias("x"), colour.alias("colour"))
           .agg(F.count(F.lit(1)).alias("count"), F.sum(measure).alias("_s"), F.count(measure).alias("_n")))
    w = Window.partitionBy("x")
    return agg.select("x", "colour", "count",
                      (100 * F.col("count") / F.sum("count").over(w)).alias("pct_in_x"),
                      F.try_divide(F.sum("_s").over(w), F.sum("_n").over(w)).alias("mean_spend_x"))


def sankey_edges(df: DataFrame, nodes: list[tuple[str, Column]], value: Column) -> DataFrame:
    """Edges between consecutive node columns labelled 'name=value': rows and summed value."""
    labels = [F.concat(F.lit(f"{name}="), c) for name, c in nodes]
    pairs = [F.struct(labels[i].alias("src"), labels[i + 1].alias("dst")) for i in range(len(labels) - 1)]
    return (df.select(F.explode(F.array(*pairs)).alias("e"), value.alias("v"))
            .groupBy(F.col("e.src").alias("src"), F.col("e.dst").alias("dst"))
            .agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum("v"), F.lit(0.0)).alias("spend")))


def change_by_period(agg: DataFrame, period: str, group: str, measure: str,
                     step_days: int = 1) -> DataFrame:
    """Share of each group within its period and change from the previous period.

    ``agg`` holds one row per (period, group) and is already aggregated, so the
    windows run over a small table.  The previous value is taken only when the
    group has a row exactly ``step_days`` earlier.
    """
    in_period = Window.partitionBy(period)
    by_group = Window.partitionBy(group).orderBy(period)
    prev_period = F.lag(period).over(by_group)
    prev_value = F.lag(measure).over(by_group)
    out = (agg.withColumn("share", F.try_divide(F.col(measure), F.sum(measure).over(in_period)))
           .withColumn("_pp", prev_period).withColumn("_pv", prev_value))
    prev = F.when(F.date_diff(F.col(period), F.col("_pp")) == step_days, F.col("_pv"))
    out = out.withColumn("prev_" + measure, prev).drop("_pp", "_pv")
    change = F.col(measure) - F.col("prev_" + measure)
    return (out.withColumn("change", change)
            .withColumn("pct_change", F.when(F.col("prev_" + measure) != 0,
                                             100 * F.col("change") / F.col("prev_" + measure))))


def pearson_trend(df: DataFrame, x: Column, y: Column) -> DataFrame:
    """Pearson r after mean imputation, and the least-squares line over complete pairs."""
    vals = df.select(x.cast("double").alias("x"), y.cast("double").alias("y"))
    means = F.broadcast(vals.agg(F.avg("x").alias("mx"), F.avg("y").alias("my")))
    xi = F.coalesce(F.col("x"), F.col("mx"), F.lit(0.0))
    yi = F.coalesce(F.col("y"), F.col("my"), F.lit(0.0))
    return (vals.crossJoin(means)
            .agg(F.corr(xi, yi).alias("r"),
                 F.count(F.when(F.col("x").isNotNull() & F.col("y").isNotNull(), 1)).alias("n_pairs"),
                 F.regr_slope("y", "x").alias("slope"), F.regr_intercept("y", "x").alias("intercept"),
                 F.regr_r2("y", "x").alias("r2")))


def histogram_2d(df: DataFrame, x: Column, y: Column, max_bins: int = 20, threshold: int = 5) -> DataFrame:
    """Count matrix on nice bins of each axis; cells under ``threshold`` rows report 0."""
    vals = df.select(x.cast("double").alias("x"), y.cast("double").alias("y")).filter(
        F.col("x").isNotNull() & F.col("y").isNotNull())
    px = nice_bin_params(vals, "x", max_bins).select(*[F.col(c).alias(f"x_{c}") for c in ("start", "width", "nbins")])
    py = nice_bin_params(vals, "y", max_bins).select(*[F.col(c).alias(f"y_{c}") for c in ("start", "width", "nbins")])
    bx = B.closed_bin(F.col("x"), F.col("x_start"), F.col("x_width"), F.col("x_nbins"))
    by = B.closed_bin(F.col("y"), F.col("y_start"), F.col("y_width"), F.col("y_nbins"))
    cells = (vals.crossJoin(F.broadcast(px)).crossJoin(F.broadcast(py))
             .groupBy(bx.alias("x_bin"), by.alias("y_bin"))
             .agg(F.count(F.lit(1)).alias("n"), F.first("x_start").alias("xs"), F.first("x_width").alias("xw"),
                  F.first("y_start").alias("ys"), F.first("y_width").alias("yw")))
    return cells.select("x_bin", "y_bin",
                        F.round(F.col("xs") + F.col("x_bin") * F.col("xw"), 10).alias("x_lo"),
                        F.round(F.col("ys") + F.col("y_bin") * F.col("yw"), 10).alias("y_lo"),
                        F.when(F.col("n") >= threshold, F.col("n")).otherwise(F.lit(0)).cast("bigint").alias("count"))
