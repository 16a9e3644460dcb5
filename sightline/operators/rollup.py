"""Numbers by every pair of categories, rolled up from one aggregate over all categories.

Counts, sums and extremes merge, so the rows are aggregated once by all their
categories and each pair's table is built from those groups.  No row is copied
per pair, and another number costs no further pass.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sightline.functions.columns import clean
from sightline.session import checkpoint_dir

CELL = ["category_1", "category_2", "value_1", "value_2"]
AGGREGATES = ("sum", "mean", "min", "max", "count")


def pair_cells(df: DataFrame, categories: list[str], measures: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """(category_1, category_2, value_1, value_2, rows, one struct a measure) of every combination that occurs.

    Pairs keep the order of ``categories``, which are text; a combination with a
    null is left out.  A measure's struct holds count, sum, min and max of its
    values without null and NaN.
    """
    x = {m: clean(df, m).cast("double") for m in measures}
    groups = df.groupBy(*categories).agg(F.count(F.lit(1)).alias("rows"), *[
        F.struct(F.count(x[m]).alias("count"), F.sum(x[m]).alias("sum"), F.min(x[m]).alias("min"), F.max(x[m]).alias("max")).alias(m)
        for m in measures])
    pairs = F.array(*[F.struct(F.lit(a).alias("category_1"), F.lit(b).alias("category_2"), F.col(a).alias("value_1"), F.col(b).alias("value_2"))
                      for a, b in combinations(categories, 2)])
    return (groups.select("rows", *measures, F.inline(pairs)).filter(F.col("value_1").isNotNull() & F.col("value_2").isNotNull())
            .groupBy(*CELL).agg(F.sum("rows").alias("rows"), *[
                F.struct(F.sum(f"{m}.count").alias("count"), F.sum(f"{m}.sum").alias("sum"),
                         F.min(f"{m}.min").alias("min"), F.max(f"{m}.max").alias("max")).alias(m) for m in measures]))


def by_measure(cells: DataFrame, measures: list[str]) -> DataFrame:
    """One row per cell and measure: count, sum, mean, min, max."""
    each = F.array(*[F.struct(F.lit(m).alias("measure"), *[F.col(f"{m}.{k}").alias(k) for k in ("count", "sum", "min", "max")]) for m in measures])
    return cells.select(*CELL, F.inline(each)).withColumn("mean", F.try_divide("sum", "count"))


def aggregate_named(name: str) -> Column:
    """The column of an aggregate that :func:`by_measure` returns, as a double."""
    if name not in AGGREGATES:
        raise ValueError(f"unknown aggregate {name!r}; choose one of {', '.join(AGGREGATES)}")
    return F.col(name).cast("double")


def triple_tables(df: DataFrame, measures: list[str], categories: list[str], period: str | None = None,
                  aggregate: str = "sum") -> DataFrame:
    """Every measure by every pair of categories, with shares and change over time; no value is merged away.

    ``share_1`` and ``share_2`` divide the chosen aggregate by its sum over the
    table's rows with the same value_1 or value_2.  Where category_1 is
    ``period``, ``change`` compares with the nearest earlier period that has the
    same value_2.  Shares use joins with totals, as one value may hold most
    cells; a window holds at most the periods of one value.
    """
    checkpoint_dir(df.sparkSession)
    # Stored, as the shares and the change read the cells again.
    cells = pair_cells(df, categories, measures).checkpoint()
    table = by_measure(cells, measures).filter(F.col("count") > 0).withColumn("_x", aggregate_named(aggregate))
    out = table
    for i in (1, 2):
        keys = ["measure", "category_1", "category_2", f"value_{i}"]
        out = out.join(table.groupBy(*keys).agg(F.sum("_x").alias(f"_total_{i}")), keys)
    is_period = F.col("category_1") == F.lit(period)
    series = Window.partitionBy("measure", "category_1", "category_2", "value_2", F.when(is_period, F.lit("")).otherwise(F.col("value_1")))
    prev = F.when(is_period, F.lag("_x").over(series.orderBy("value_1")))
    return out.withColumn("_prev", prev if period else F.lit(None).cast("double")).select(
        "measure", *CELL, "count", "sum", "mean", "min", "max",
        *[F.try_divide("_x", f"_total_{i}").alias(f"share_{i}") for i in (1, 2)],
        (F.col("_x") - F.col("_prev")).alias("change"),
        F.try_divide(100 * (F.col("_x") - F.col("_prev")), F.col("_prev")).alias("pct_change"))
