"""Automatic reports over many columns.

Every block is computed for all columns (or pairs, or triples) of one kind
by a fixed number of Spark jobs: the table is unpivoted inside each task into
a long (feature, value) form, partially aggregated, and grouped by feature.
The job count does not grow with the number of columns.  Outputs are long
tables; pivoting for display is left to the reader.

Quantiles in reports use ``percentile_approx`` (rank error below 1e-4 of
the rows) so that a single report pass stays bounded on very large tables;
the dedicated numeric operators give exact quantiles.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from sightline.functions import bins as B
from sightline.functions.columns import clean, role_of
from sightline.functions.stats import kurt_g2, skew_g1
from sightline.operators import association as A
from sightline.operators.pairs import compact_columns
from sightline.operators.profile import distinct_and_mode, overview_lite, value_counts_long
from sightline.operators.rollup import aggregate_named, by_measure, pair_cells

ACCURACY = 10000
REPORT_PERCENTILES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def constant_columns(df: DataFrame, columns: list[str]) -> list[str]:
    """Columns with at most one distinct non-null value (one bounded row of counts to the driver)."""
    nd = distinct_and_mode(value_counts_long(df, columns)).select("feature", "n_distinct").collect()
    return [r["feature"] for r in nd if r["n_distinct"] <= 1]


def report_overview(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Drop constant columns, then a lite overview (counts and percentages) of the rest."""
    columns = list(columns or df.columns)
    const = set(constant_columns(df, columns))
    kept = [c for c in columns if c not in const]
    lite = overview_lite(df, kept)
    return lite.select("feature", "count_total", "count_unique", "count_missing", "missing_pct",
                       "count_zero", "count_empty", "hit_rate")


def _numeric_long(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), clean(df, c).cast("double").alias("x")) for c in columns])).alias("p")
    ).select("p.feature", "p.x")


def numeric_block(df: DataFrame, columns: list[str], max_bins: int = 50) -> DataFrame:
    """Descriptions and nice histograms of all numeric columns, long form.

    Rows: (feature, block, item, value, count, lo, hi) with block
    'describe' (item = statistic) or 'histogram' (item = bin number).
    """
    long = _numeric_long(df, columns)
    stats = (long.groupBy("feature")
             .agg(F.count(F.lit(1)).alias("count"), F.count("x").alias("non_null"), F.avg("x").alias("mean"),
                  F.stddev_samp("x").alias("std"), skew_g1(F.col("x")).alias("skew"), kurt_g2(F.col("x")).alias("kurt"),
                  F.min("x").alias("min"), F.max("x").alias("max"),
                  F.percentile_approx("x", F.array(*[F.lit(p) for p in REPORT_PERCENTILES]), ACCURACY).alias("q"),
                  F.approx_count_distinct("x", 0.05).alias("nd")))
    names = ["count", "non_null", "mean", "std", "skew", "kurt", "min", "max"]
    items = [F.struct(F.lit(n).alias("item"), F.col(n).cast("double").alias("value")) for n in names]
    items += [F.struct(F.lit(f"p{int(round(p * 100))}").alias("item"), F.col("q")[i].alias("value"))
              for i, p in enumerate(REPORT_PERCENTILES)]
    describe = stats.select("feature", F.explode(F.array(*items)).alias("s")).select(
        "feature", F.lit("describe").alias("block"), F.col("s.item").alias("item"), F.col("s.value").alias("value"),
        F.lit(None).cast("bigint").alias("count"), F.lit(None).cast("double").alias("lo"),
        F.lit(None).cast("double").alias("hi"))
    nb = F.least(F.lit(max_bins), F.col("nd"))
    params = (stats.select("feature", F.col("min").alias("lo"), F.col("max").alias("hi"), nb.alias("nb"))
              .withColumn("width", B.nice_width(F.try_divide(F.col("hi") - F.col("lo"), F.col("nb"))))
              .withColumn("start", B.bin_start(F.col("lo"), F.col("width")))
              .withColumn("nbins", B.closed_bin_count(F.col("hi"), F.col("start"), F.col("width"))))
    # One row of parameters per column of the table.
    hist = (long.filter(F.col("x").isNotNull()).join(F.broadcast(params), "feature")
            .groupBy("feature", B.closed_bin(F.col("x"), F.col("start"), F.col("width"), F.col("nbins")).alias("bin"))
            .agg(F.count(F.lit(1)).alias("count"), F.first("start").alias("start"), F.first("width").alias("width"))
            .select("feature", F.lit("histogram").alias("block"), F.col("bin").cast("string").alias("item"),
                    F.lit(None).cast("double").alias("value"), "count",
                    F.round(F.col("start") + F.col("bin") * F.col("width"), 10).alias("lo"),
                    F.round(F.col("start") + (F.col("bin") + 1) * F.col("width"), 10).alias("hi")))
    return describe.unionByName(hist)


def categorical_block(df: DataFrame, columns: list[str], top_n: int = 9,
                      count_probs=(0.01, 0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99)) -> DataFrame:
    """Collapsed value counts (top 9, Others, 'nan' last) of all categorical columns, plus
    percentiles of the per-value counts for columns with more than ``top_n`` values."""
    # Blank text is null before anything is counted, so each value is counted once and in one place.
    texts = [c for c in columns if isinstance(df.schema[c].dataType, (T.StringType, T.BinaryType))]
    df = df.withColumns({c: F.when(F.col(c).cast("string") != "", F.col(c)) for c in texts})
    vc = value_counts_long(df, columns).select("feature", "value", "count")
    known = F.col("value").isNotNull()
    probs = F.array(*[F.lit(float(p)) for p in count_probs])
    # A column's values are summed where they are; only its few most frequent ones and these sums meet.
    totals = vc.groupBy("feature").agg(
        F.sum("count").alias("_t"), F.count("value").alias("_nv"), F.sum(F.when(known, F.col("count"))).alias("_known"),
        F.percentile(F.when(known, F.col("count")), probs).alias("q"))
    w = Window.partitionBy("feature").orderBy(F.desc("count"), F.asc("value"))
    top = vc.filter(known).withColumn("pos", F.row_number().over(w)).filter(F.col("pos") <= top_n)
    in_top = top.groupBy("feature").agg(F.sum("count").alias("_top"))
    rest = totals.join(in_top, "feature", "left").select("feature", F.inline(F.array(
        F.struct(F.lit("Others").alias("item"), F.when(F.col("_nv") > top_n, F.col("_known") - F.col("_top")).alias("count"), F.lit(999).alias("pos")),
        F.struct(F.lit("nan").alias("item"), (F.col("_t") - F.coalesce("_known", F.lit(0))).alias("count"), F.lit(1000).alias("pos")))))
    labelled = top.select("feature", F.col("value").alias("item"), "count", "pos").unionByName(rest.filter(F.col("count") > 0))
    merged = labelled.groupBy("feature", "item").agg(F.sum("count").alias("count"), F.min("pos").alias("pos"))
    counts = (merged.join(totals, "feature")
              .select("feature", F.lit("value_counts").alias("block"), "item",
                      (F.col("count") / F.col("_t")).alias("value"), F.col("count").cast("bigint").alias("count"),
                      F.col("pos").cast("double").alias("lo"), F.lit(None).cast("double").alias("hi")))
    wide = totals.filter(F.col("_nv") > top_n)
    pct = wide.select("feature", F.inline(F.arrays_zip(probs.alias("p"), F.col("q").alias("v")))).select(
        "feature", F.lit("count_percentiles").alias("block"), F.col("p").cast("string").alias("item"),
        F.col("v").alias("value"), F.lit(None).cast("bigint").alias("count"), F.lit(None).cast("double").alias("lo"),
        F.lit(None).cast("double").alias("hi"))
    return counts.unionByName(pct)


def report_1d(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One-column report of every column, dispatched by role."""
    columns = list(columns or df.columns)
    nums = [c for c in columns if role_of(df.schema[c].dataType) == "numeric"]
    cats = [c for c in columns if c not in nums]
    parts = []
    if nums:
        parts.append(numeric_block(df, nums))
    if cats:
        parts.append(categorical_block(df, cats))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _cat_value(df: DataFrame, c: str) -> Column:
    return F.coalesce(clean(df, c).cast("string"), F.lit("null"))


def report_2d(df: DataFrame, columns: list[str] | None = None, max_columns: int = 20) -> DataFrame:
    """Association of every pair of up to ``max_columns`` columns, by role.

    numeric × numeric: Pearson r; numeric × categorical: correlation ratio;
    categorical × categorical: bias-corrected Cramér's V.  Text keeps its 20 most
    common values, times count by month.  Long output (a, b, kind, measure,
    value, n).  More columns than ``max_columns`` are an error.
    """
    columns = list(columns or df.columns)
    if len(columns) > max_columns:
        raise ValueError(f"{len(columns)} columns give too many pairs; choose up to {max_columns}")
    df = compact_columns(df, columns)
    nums = [c for c in columns if role_of(df.schema[c].dataType) == "numeric"]
    cats = [c for c in columns if c not in nums]
    parts = []
    if len(nums) >= 2:
        cm = A.correlation_matrix(df, {c: clean(df, c) for c in nums})
        parts.append(cm.filter(F.col("a") < F.col("b")).select(
            "a", "b", F.lit("num_num").alias("kind"), F.lit("pearson_r").alias("measure"), F.col("r").alias("value"),
            F.col("n").cast("bigint").alias("n")))
    if nums and cats:
        long = df.select(F.explode(F.array(*[
            F.struct(F.lit(f"{n}\t{c}").alias("feature"), _cat_value(df, c).alias("g"),
                     clean(df, n).cast("double").alias("x")) for n in nums for c in cats])).alias("p")).select("p.*")
        r = A.correlation_ratio_long(long)
        parts.append(r.select(F.split("feature", "\t")[0].alias("a"), F.split("feature", "\t")[1].alias("b"),
                              F.lit("num_cat").alias("kind"), F.lit("correlation_ratio").alias("measure"),
                              F.col("ratio").alias("value"), F.col("rows_used").cast("bigint").alias("n")))
    if len(cats) >= 2:
        long = df.select(F.explode(F.array(*[
            F.struct(F.lit(f"{a}\t{b}").alias("feature"), _cat_value(df, b).alias("value"),
                     _cat_value(df, a).alias("t")) for a, b in combinations(cats, 2)])).alias("p")).select("p.*")
        v = A.cramers_v_long(long)
        parts.append(v.select(F.split("feature", "\t")[0].alias("a"), F.split("feature", "\t")[1].alias("b"),
                              F.lit("cat_cat").alias("kind"), F.lit("cramers_v").alias("measure"),
                              F.col("v").alias("value"), F.col("n_values").alias("n")))
    res = parts[0]
    for p in parts[1:]:
        res = res.unionByName(p)
    return res


def report_3d(df: DataFrame, measures: list[str], dims: dict[str, Column], period: str | None = None,
              top_n: int = 10, aggregate: str = "sum") -> DataFrame:
    """For every (measure, x, colour) triple: an aggregate of the measure by x and colour, its
    share within x and, when x is the period column, the change from the previous period.

    Dimensions are capped to their top values (+ 'Others') first.  ``aggregate``
    is sum, mean, min, max or count; a sum over no values is 0.
    """
    dim_names = list(dims)
    base = df.select(*measures, *[F.coalesce(v.cast("string"), F.lit("nan")).alias(f"_{k}") for k, v in dims.items()])
    base = base.select(*measures, *[F.col(f"_{k}").alias(k) for k in dim_names])
    capped = [k for k in dim_names if k != period]
    if capped:
        # Top values of every capped dimension from one long-form job; the
        # result holds at most len(capped) × top_n rows.
        long = base.select(F.explode(F.array(*[F.struct(F.lit(k).alias("dim"), F.col(k).alias("v"))
                                               for k in capped])).alias("p")).select("p.*")
        w = Window.partitionBy("dim").orderBy(F.desc("n"), "v")
        top = (long.groupBy("dim", "v").agg(F.count(F.lit(1)).alias("n"))
               .withColumn("rk", F.row_number().over(w)).filter(F.col("rk") <= top_n).collect())
        keep = {k: [r["v"] for r in top if r["dim"] == k] for k in capped}
        base = base.withColumns({k: F.when(F.col(k).isin(*keep[k]), F.col(k)).otherwise(F.lit("Others"))
                                 for k in capped})
    cells = by_measure(pair_cells(base, dim_names, measures), measures)
    value = aggregate_named(aggregate)
    # Each cell is read from either side.
    sides = [F.struct(*[F.col(f"{part}_{i}").alias(name) for part, i, name in
                        (("category", x, "x"), ("category", c, "colour"), ("value", x, "x_value"), ("value", c, "colour_value"))])
             for x, c in ((1, 2), (2, 1))]
    agg = cells.select("measure", (F.coalesce(value, F.lit(0.0)) if aggregate == "sum" else value).alias("value"), F.inline(F.array(*sides)))
    in_x = Window.partitionBy("measure", "x", "colour", "x_value")
    out = agg.select("measure", "x", "colour", "x_value", "colour_value", "value",
                     F.try_divide(F.col("value"), F.sum("value").over(in_x)).alias("share_in_x"))
    series = Window.partitionBy("measure", "x", "colour", "colour_value").orderBy("x_value")
    prev = F.when(F.col("x") == F.lit(period), F.lag("value").over(series)) if period else F.lit(None).cast("double")
    return (out.withColumn("prev_value", prev)
            .withColumn("change", F.col("value") - F.col("prev_value"))
            .withColumn("pct_change", F.when(F.col("prev_value") != 0, 100 * F.col("change") / F.col("prev_value"))))


def report_on_target(df: DataFrame, target: str, predictors: list[str] | None = None,
                     low_distinct: int = 10) -> DataFrame:
    """Every predictor against one target, dispatched by roles.

    A numeric target with fewer than ``low_distinct`` values is treated as
    categorical.  Rows (predictor, kind, measure, category, value):
    categorical target → per-class means of numeric predictors and their
    correlation ratio, Cramér's V and per-value target shares of categorical
    predictors; numeric target → Pearson r of numeric predictors and
    correlation ratio of categorical predictors.  Text keeps its 20 most common
    values, times count by month.
    """
    predictors = [p for p in (predictors or df.columns) if p != target]
    nd = distinct_and_mode(value_counts_long(df, [target])).first()["n_distinct"]
    t_numeric = role_of(df.schema[target].dataType) == "numeric" and nd >= low_distinct
    df = compact_columns(df, [*predictors, target])
    nums = [p for p in predictors if role_of(df.schema[p].dataType) == "numeric"]
    cats = [p for p in predictors if p not in nums]
    parts = []
    empty_cat = F.lit(None).cast("string")
    if t_numeric:
        if nums:
            r = A.correlation_with_label(df, {p: clean(df, p) for p in nums}, clean(df, target))
            parts.append(r.select(F.col("feature").alias("predictor"), F.lit("num_num").alias("kind"),
                                  F.lit("pearson_r").alias("measure"), empty_cat.alias("category"), F.col("r").alias("value")))
        for c in cats:
            r = A.correlation_ratio(df, F.col(c), {target: clean(df, target)})
            parts.append(r.select(F.lit(c).alias("predictor"), F.lit("cat_num").alias("kind"),
                                  F.lit("correlation_ratio").alias("measure"), empty_cat.alias("category"),
                                  F.col("ratio").alias("value")))
    else:
        t = F.coalesce(F.col(target).cast("string"), F.lit("null"))
        if nums:
            r = A.correlation_ratio(df, t, {p: clean(df, p) for p in nums})
            parts.append(r.select(F.col("feature").alias("predictor"), F.lit("num_cat").alias("kind"),
                                  F.lit("correlation_ratio").alias("measure"), empty_cat.alias("category"),
                                  F.col("ratio").alias("value")))
            means = (df.withColumn("_t", t).select("_t", F.explode(F.array(*[
                F.struct(F.lit(p).alias("predictor"), clean(df, p).cast("double").alias("x")) for p in nums])).alias("e"))
                .groupBy(F.col("e.predictor").alias("predictor"), F.col("_t").alias("category"))
                .agg(F.avg("e.x").alias("value")))
            parts.append(means.select("predictor", F.lit("num_cat").alias("kind"), F.lit("mean_by_class").alias("measure"),
                                      "category", "value"))
        if cats:
            v = A.cramers_v(df, t, {c: F.col(c) for c in cats})
            parts.append(v.select(F.col("feature").alias("predictor"), F.lit("cat_cat").alias("kind"),
                                  F.lit("cramers_v").alias("measure"), empty_cat.alias("category"), F.col("v").alias("value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
