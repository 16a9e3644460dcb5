"""Value counts, tail collapse and category rewrites.

Ranks over value counts avoid a window over the whole count table (which
would run in one task): the competition rank of a count is one plus the
number of values with a larger count, computed from the much smaller table of
distinct count values.  Top-N lists are taken with ``orderBy().limit(N)``,
which Spark runs as a per-partition top-N followed by a merge, and only those
N rows are broadcast back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sightline.functions.stats import quantiles


def _total(df: DataFrame, col: str = "count", name: str = "_total") -> DataFrame:
    """One-row total of a count column (safe to broadcast: exactly one row)."""
    return F.broadcast(df.agg(F.sum(col).alias(name)))


def competition_rank(counts: DataFrame, count_col: str = "count") -> DataFrame:
    """Add ``rank`` = 1 + number of rows with a larger count (ties share a rank)."""
    levels = counts.groupBy(count_col).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy(F.desc(count_col)).rowsBetween(Window.unboundedPreceding, -1)
    ranks = levels.select(count_col, (1 + F.coalesce(F.sum("_n").over(w), F.lit(0))).cast("int").alias("rank"))
    return counts.join(ranks, count_col)


def value_counts(df: DataFrame, column: str, value: Column | None = None,
                 dropna: bool = False) -> DataFrame:
    """(value, count, freq, rank) of one column; NULL kept as its own value."""
    v = (value if value is not None else F.col(column)).alias("value")
    counts = df.select(v).groupBy("value").agg(F.count(F.lit(1)).alias("count"))
    if dropna:
        counts = counts.filter(F.col("value").isNotNull())
    total = _total(counts)
    out = counts.crossJoin(total).withColumn("freq", F.col("count") / F.col("_total")).drop("_total")
    return competition_rank(out).select("value", "count", "freq", "rank")


def top_values(counts: DataFrame, n: int, value_col: str = "value",
               count_col: str = "count") -> DataFrame:
    """The n non-null values with the largest count, ties by value ascending, with their rank."""
    top = (counts.filter(F.col(value_col).isNotNull())
           .orderBy(F.desc(count_col), F.asc(value_col)).limit(n))
    w = Window.orderBy(F.desc(count_col), F.asc(value_col))
    return F.broadcast(top.select(value_col, F.row_number().over(w).alias("_rank")))


def collapse_tail(df: DataFrame, value: Column, top_n: int = 9,
                  others: str = "Others", null_label: str = "nan") -> DataFrame:
    """Value counts with the tail merged into ``others`` and null-likes into one last row.

    ``value`` must already map null-like values to NULL.  Output: category,
    count, share, position (kept values by rank, then others, then the null row).
    """
    counts = df.select(value.alias("value")).groupBy("value").agg(F.count(F.lit(1)).alias("count"))
    top = top_values(counts, top_n)
    labelled = (counts.join(top, "value", "left")
                .select(F.when(F.col("value").isNull(), F.lit(null_label))
                        .when(F.col("_rank").isNotNull(), F.col("value"))
                        .otherwise(F.lit(others)).alias("category"),
                        F.when(F.col("value").isNull(), F.lit(3))
                        .when(F.col("_rank").isNotNull(), F.lit(1)).otherwise(F.lit(2)).alias("grp"),
                        F.coalesce(F.col("_rank"), F.lit(0)).alias("_rank"), "count"))
    merged = (labelled.groupBy("category")
              .agg(F.sum("count").alias("count"), F.min("grp").alias("grp"), F.min("_rank").alias("_rank")))
    total = _total(merged)
    w = Window.orderBy("grp", "_rank")
    return (merged.crossJoin(total)
            .select("category", F.col("count").cast("bigint").alias("count"),
                    (F.col("count") / F.col("_total")).alias("share"),
                    F.row_number().over(w).cast("int").alias("position")))


def collapse_by_rules(totals: DataFrame, rules: dict[str, dict], count: str, measures: list[str],
                      others: str = "Others", null_label: str = "nan") -> DataFrame:
    """Category totals with the tail merged, once per rule; the measures are summed.

    ``totals`` has one row per ``category``; a NULL category is never merged.  A
    rule keeps a category that meets any of its conditions: ``keep`` (a list of
    categories), ``min_count``, ``min_share`` (more than this share of all counts)
    or ``top`` (among the n largest, ties by name).  Output: rule, category, count,
    measures, position (kept categories by name, then others, then the null row).
    """
    top = top_values(totals, max(1, *(r.get("top", 0) for r in rules.values())), "category", count)
    share = F.col(count) / F.col("_total")

    def kept(rule: dict) -> Column:
        return (F.col("category").isin(rule.get("keep", [])) | (F.col(count) >= rule.get("min_count", float("inf")))
                | (share > rule.get("min_share", 1.0)) | F.coalesce(F.col("_rank") <= rule.get("top", 0), F.lit(False)))

    total = F.broadcast(totals.agg(F.sum(count).alias("_total")))
    place = lambda rule: F.when(F.col("category").isNull(), 3).when(kept(rule), 1).otherwise(2)
    ruled = totals.join(top, "category", "left").crossJoin(total).select("category", count, *measures, F.inline(F.array(*[
        F.struct(F.lit(name).alias("rule"), place(rule).alias("_place")) for name, rule in rules.items()])))
    label = F.when(F.col("_place") == 3, null_label).when(F.col("_place") == 2, others).otherwise(F.col("category"))
    merged = (ruled.withColumn("category", label).groupBy("rule", "_place", "category")
              .agg(*[F.sum(c).alias(c) for c in [count, *measures]]))
    in_order = Window.partitionBy("rule").orderBy("_place", "category")
    return merged.withColumn("position", F.row_number().over(in_order)).drop("_place")


def chart_table(df: DataFrame, feature: str, unique_keys: list[str] | None = None,
                max_cate: int = 10, others: str = "Others", null_label: str = "nan",
                total_label: str = "Total") -> DataFrame:
    """Data of a categorical bar chart: distinct keys per value, top (max_cate − 2) + Others,
    null last, share and a grand-total row."""
    keys = unique_keys or []
    base = df.select(F.col(feature).alias("value"), *keys)
    if keys:
        counts = (base.groupBy("value")
                  .agg(F.count_distinct(*[F.col(k) for k in keys]).alias("count")))
    else:
        counts = base.groupBy("value").agg(F.count(F.lit(1)).alias("count"))
    n_values = F.broadcast(counts.agg(F.count(F.lit(1)).alias("_nv")))
    top = top_values(counts, max_cate - 2)
    labelled = (counts.crossJoin(n_values).join(top, "value", "left")
                .select(F.when(F.col("value").isNull(), F.lit(null_label))
                        .when((F.col("_nv") <= max_cate) | F.col("_rank").isNotNull(), F.col("value"))
                        .otherwise(F.lit(others)).alias("category"),
                        F.when(F.col("value").isNull(), F.lit(3))
                        .when((F.col("_nv") <= max_cate) | F.col("_rank").isNotNull(), F.lit(1))
                        .otherwise(F.lit(2)).alias("grp"),
                        "count"))
    merged = (labelled.groupBy("category")
              .agg(F.sum("count").alias("count"), F.min("grp").alias("grp")))
    total = _total(merged)
    body = merged.crossJoin(total).select("category", "count", "grp", "_total")
    grand = total.select(F.lit(total_label).alias("category"), F.col("_total").alias("count"),
                         F.lit(4).alias("grp"), "_total")
    w = Window.orderBy("grp", F.desc("count"), "category")
    return (body.unionByName(grand)
            .select("category", F.col("count").cast("bigint").alias("count"),
                    (F.col("count") / F.col("_total")).alias("share"),
                    F.row_number().over(w).cast("int").alias("position")))


def rewrite_top_n(df: DataFrame, column: str, n: int = 10, others: str = "Others",
                  out_col: str | None = None) -> DataFrame:
    """Row-level rewrite: values outside the n most common become ``others``; NULL stays NULL."""
    counts = df.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("count"))
    top = top_values(counts, n)
    out_col = out_col or column
    joined = df.join(top, df[column] == top["value"], "left")
    return joined.withColumn(
        out_col,
        F.when(F.col(column).isNull(), F.lit(None).cast("string"))
        .when(F.col("_rank").isNotNull(), F.col(column).cast("string"))
        .otherwise(F.lit(others))).drop("value", "_rank")


def rename_categories(df: DataFrame, mapping: dict[str, dict[str, str]]) -> DataFrame:
    """Rename values through a per-column map; unmapped values (and NULL) are kept."""
    out = df
    for column, table in mapping.items():
        m = F.create_map(*[F.lit(x) for kv in table.items() for x in kv])
        c = F.col(column)
        out = out.withColumn(column, F.when(c.isNull(), c).otherwise(F.coalesce(F.try_element_at(m, c), c)))
    return out


def keep_frequent_groups(df: DataFrame, column: str, min_count: int) -> DataFrame:
    """Rows whose group (NULL is one group) has at least ``min_count`` rows.

    The group sizes are aggregated with partial aggregation and joined back
    with a null-safe semi join; a hot group never lands in one window task.
    """
    sizes = (df.groupBy(F.col(column).alias("_g")).agg(F.count(F.lit(1)).alias("_n"))
             .filter(F.col("_n") >= min_count).select("_g"))
    return df.join(sizes, df[column].eqNullSafe(sizes["_g"]), "left_semi")


def threshold_first(df: DataFrame, score: str, threshold: float, position: str) -> DataFrame:
    """Stable partition: rows scoring at least ``threshold`` first, original order kept within each part."""
    return df.orderBy((F.col(score) >= threshold).desc(), F.col(position))


COUNT_PERCENTILES = [0.01, 0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99]


def count_percentiles(df: DataFrame, column: str, probs: list[float] | None = None) -> DataFrame:
    """Percentiles of the per-value row counts of a (high-cardinality) column."""
    probs = probs or COUNT_PERCENTILES
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    agg = counts.agg(quantiles(F.col("n"), probs).alias("q"), F.count(F.lit(1)).alias("n_values"))
    return agg.select(F.inline(F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("p"),
                                            F.col("q").alias("value"))), "n_values")


def order_categories(df: DataFrame, column: str, order: list[str], tail_last: tuple[str, ...] = ("Others", "nan"),
                     by: str | None = None) -> DataFrame:
    """Sort rows by a custom category order: listed categories first in list order, then unlisted
    ones (by ``by`` descending when given, else by name), with ``tail_last`` labels at the end."""
    pos = F.array_position(F.array(*[F.lit(v) for v in order]), F.col(column))
    tail = F.array_position(F.array(*[F.lit(v) for v in tail_last]), F.col(column))
    keys = [F.when(tail > 0, 1).otherwise(0), tail, F.when(pos > 0, pos).otherwise(F.lit(len(order) + 1))]
    if by:
        keys.append(F.desc(by))
    keys.append(F.col(column))
    return df.orderBy(*keys)
