"""Association measures between columns.

All pairs are computed in bulk: one aggregate for every correlation pair,
and one long-form ``groupBy`` for every contingency table, instead of one
job per column or pair.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def _pair_corr(a: Column, b: Column) -> tuple[Column, Column]:
    both = a.isNotNull() & b.isNotNull()
    n = F.count_if(both)
    va = F.var_pop(F.when(both, a))
    vb = F.var_pop(F.when(both, b))
    r = F.when((n >= 2) & (va > 0) & (vb > 0), F.corr(a, b))
    return n, r


def correlation_matrix(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Pearson r of every ordered pair (diagonal included), pairwise complete rows."""
    names = list(columns)
    cols = {k: v.cast("double") for k, v in columns.items()}
    structs = []
    for a in names:
        n = F.count(cols[a])
        r = F.when((n >= 2) & (F.var_pop(cols[a]) > 0), F.lit(1.0))
        structs.append(F.struct(F.lit(a).alias("a"), F.lit(a).alias("b"), n.alias("n"), r.alias("r")))
    for a, b in combinations(names, 2):
        n, r = _pair_corr(cols[a], cols[b])
        structs.append(F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), n.alias("n"), r.alias("r")))
        structs.append(F.struct(F.lit(b).alias("a"), F.lit(a).alias("b"), n.alias("n"), r.alias("r")))
    return df.agg(F.array(*structs).alias("s")).select(F.inline("s"))


def correlation_with_label(df: DataFrame, columns: dict[str, Column], label: Column) -> DataFrame:
    """r of each column with a label, ranked by |r| (ties by name, undefined last)."""
    y = label.cast("double")
    structs = []
    for name, c in columns.items():
        _, r = _pair_corr(c.cast("double"), y)
        structs.append(F.struct(F.lit(name).alias("feature"), r.alias("r")))
    out = df.agg(F.array(*structs).alias("s")).select(F.inline("s")).withColumn("abs_r", F.abs("r"))
    w = Window.orderBy(F.col("abs_r").isNull(), F.desc("abs_r"), F.asc("feature"))
    return out.withColumn("rank", F.row_number().over(w).cast("int"))


def cramers_v_long(long: DataFrame, max_values: int = 100) -> DataFrame:
    """Bias-corrected Cramér's V per feature from a long (feature, value, t) table.

    Contingency counts come from one ``groupBy``; margins and the densified
    cell grid (at most ``max_values`` × classes per feature) are small.
    """
    observed = long.groupBy("feature", "value", "t").agg(F.count(F.lit(1)).alias("o"))
    rows = observed.groupBy("feature", "value").agg(F.sum("o").alias("row_sum"))
    cols = observed.groupBy("feature", "t").agg(F.sum("o").alias("col_sum"))
    sizes = (rows.groupBy("feature").agg(F.count(F.lit(1)).alias("r"), F.sum("row_sum").alias("n"))
             .join(cols.groupBy("feature").agg(F.count(F.lit(1)).alias("k")), "feature")
             .filter(F.col("r") <= max_values))
    cells = (rows.join(sizes, "feature").join(cols, "feature")
             .join(observed, ["feature", "value", "t"], "left")
             .withColumn("o", F.coalesce("o", F.lit(0)))
             .withColumn("e", F.col("row_sum") * F.col("col_sum") / F.col("n")))
    dev = F.abs(F.col("o") - F.col("e"))
    yates = (F.col("r") == 2) & (F.col("k") == 2)
    dev = F.when(yates, dev - F.least(F.lit(0.5), dev)).otherwise(dev)
    chi = (cells.groupBy("feature", "r", "k", "n")
           .agg(F.sum(dev * dev / F.col("e")).alias("chi2")))
    n1 = F.col("n") - 1
    phi2 = F.col("chi2") / F.col("n")
    phi2corr = F.greatest(F.lit(0.0), phi2 - (F.col("k") - 1) * (F.col("r") - 1) / n1)
    rcorr = F.col("r") - F.pow(F.col("r") - 1, 2) / n1
    kcorr = F.col("k") - F.pow(F.col("k") - 1, 2) / n1
    v = F.sqrt(F.try_divide(phi2corr, F.least(kcorr - 1, rcorr - 1)))
    return chi.select("feature", F.col("r").cast("bigint").alias("n_values"), v.alias("v"))


def cramers_v(df: DataFrame, target: Column, columns: dict[str, Column],
              max_values: int = 100, null_label: str = "null") -> DataFrame:
    """Bias-corrected Cramér's V of a target against each column (Yates on 2×2 tables)."""
    t = F.coalesce(target.cast("string"), F.lit(null_label))
    pairs = F.array(*[F.struct(F.lit(k).alias("feature"),
                               F.coalesce(v.cast("string"), F.lit(null_label)).alias("value"))
                      for k, v in columns.items()])
    long = df.select(F.explode(pairs).alias("p"), t.alias("t")).select("p.feature", "p.value", "t")
    return cramers_v_long(long, max_values)


def correlation_ratio_long(long: DataFrame) -> DataFrame:
    """η (between over total sum of squares) per feature from a long (feature, g, x) table.

    Per group only count, mean and population variance are aggregated; the
    total sum of squares is rebuilt from them (within + between), which is
    numerically stable and needs no second pass over the rows.
    """
    per_group = (long.filter(F.col("g").isNotNull() & F.col("x").isNotNull())
                 .groupBy("feature", "g")
                 .agg(F.count(F.lit(1)).alias("n"), F.avg("x").alias("m"), F.var_pop("x").alias("v")))
    w = Window.partitionBy("feature")
    grand = F.sum(F.col("n") * F.col("m")).over(w) / F.sum("n").over(w)
    parts = per_group.withColumn("gm", grand)
    out = (parts.groupBy("feature")
           .agg(F.sum(F.col("n") * F.pow(F.col("m") - F.col("gm"), 2)).alias("between"),
                F.sum(F.col("n") * F.col("v")).alias("within"), F.sum("n").alias("rows_used")))
    ratio = F.when(F.col("between") == 0, F.lit(0.0)).otherwise(
        F.try_divide(F.col("between"), F.col("between") + F.col("within")))
    return out.select("feature", ratio.alias("ratio"), "rows_used")


def correlation_ratio(df: DataFrame, target: Column, columns: dict[str, Column]) -> DataFrame:
    """Correlation ratio of numeric columns against a categorical target, with rows used."""
    long = (df.select(target.alias("g"), F.explode(F.array(*[
        F.struct(F.lit(k).alias("feature"), v.cast("double").alias("x")) for k, v in columns.items()])).alias("p"))
        .select("g", "p.feature", "p.x"))
    all_rows = F.broadcast(df.agg(F.count(F.lit(1)).alias("_all")))
    out = correlation_ratio_long(long)
    names = df.sparkSession.createDataFrame([(k,) for k in columns], "feature string")
    return (names.join(out, "feature", "left").crossJoin(all_rows)
            .select("feature", F.coalesce("ratio", F.lit(0.0)).alias("ratio"),
                    F.coalesce("rows_used", F.lit(0)).cast("bigint").alias("rows_used"),
                    (100 * F.coalesce("rows_used", F.lit(0)) / F.col("_all")).alias("pct_rows")))
