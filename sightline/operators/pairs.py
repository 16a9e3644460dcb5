"""The table behind every pair of columns: cross-tab, description per category or two-way histogram.

All pairs of one kind are computed together.  Pairs of texts come from one
aggregate over all texts; for the others every row is turned into its pairs inside
the task and aggregated there before the shuffle.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from sightline.functions import bins as B
from sightline.functions.columns import clean, role_of
from sightline.functions.dates import date_at
from sightline.operators.quantiles import grouped_quantiles
from sightline.operators.rollup import pair_cells

PAIR = ["feature_1", "feature_2"]
COLUMNS = ["cell_1", "cell_2", "count", "mean", "std", "min", "p25", "p50", "p75", "max"]


def _as_text(df: DataFrame, name: str) -> Column:
    """Text of a column; days and instants count by their month in UTC."""
    kind, c = df.schema[name].dataType, F.col(name)
    if role_of(kind) == "datetime":
        c = F.date_format(c if isinstance(kind, T.DateType) else date_at(c), "yyyy-MM")
    return F.coalesce(c.cast("string"), F.lit("nan"))


def compact_columns(df: DataFrame, columns: list[str], keep: int = 20) -> DataFrame:
    """Numbers as doubles without NaN; all else as text of at most ``keep`` values and 'Others'.

    Null reads 'nan' and is ranked like any value.  At most ``keep`` values a
    column come to the driver.
    """
    texts = [c for c in columns if role_of(df.schema[c].dataType) != "numeric"]
    out = df.select(*[_as_text(df, c).alias(c) if c in texts else clean(df, c).cast("double").alias(c) for c in columns])
    if not texts:
        return out
    values = out.select(F.inline(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in texts])))
    most_common = Window.partitionBy("feature").orderBy(F.desc("n"), "value")
    top = (values.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n"))
           .withColumn("rank", F.row_number().over(most_common)).filter(F.col("rank") <= keep).collect())
    return out.withColumns({c: F.when(F.col(c).isin([r["value"] for r in top if r["feature"] == c]), F.col(c)).otherwise("Others")
                            for c in texts})


def _pairs(df: DataFrame, pairs: list[tuple[str, str]], x: str, y: str) -> DataFrame:
    """(feature_1, feature_2, x, y) of every row and pair whose values are both there."""
    long = df.select(F.inline(F.array(*[
        F.struct(F.lit(a).alias("feature_1"), F.lit(b).alias("feature_2"), F.col(a).alias(x), F.col(b).alias(y)) for a, b in pairs])))
    return long.filter(F.col(x).isNotNull() & F.col(y).isNotNull())


def _text_pairs(df: DataFrame, texts: list[str]) -> DataFrame:
    return pair_cells(df, texts).select(
        F.col("category_1").alias("feature_1"), F.col("category_2").alias("feature_2"), F.lit("text").alias("kind"),
        F.col("value_1").alias("cell_1"), F.col("value_2").alias("cell_2"), F.col("rows").alias("count"))


def _mixed_pairs(df: DataFrame, pairs: list[tuple[str, str]], texts: list[str]) -> DataFrame:
    # Each group has one text cell; which side it is on follows from the names, so only the numbers are aggregated.
    long = df.select(F.inline(F.array(*[
        F.struct(F.lit(a).alias("feature_1"), F.lit(b).alias("feature_2"), F.col(a if a in texts else b).alias("cell"),
                 F.col(b if a in texts else a).alias("x")) for a, b in pairs]))).filter(F.col("x").isNotNull())
    keys = [*PAIR, "cell"]
    # Large ids leave few digits for their spread, so that is taken of the distance from the group's smallest.
    least = F.broadcast(long.groupBy(*keys).agg(F.min("x").alias("least")))  # a few rows per pair of columns
    stats = long.join(least, keys).groupBy(*keys).agg(
        F.count("x").alias("count"), F.avg("x").alias("mean"), F.stddev_samp(F.col("x") - F.col("least")).alias("std"),
        F.min("x").alias("min"), F.max("x").alias("max"))
    quartiles = grouped_quantiles(long, keys, "x", [0.25, 0.5, 0.75])
    return stats.join(quartiles, keys).select(
        *PAIR, F.lit("mixed").alias("kind"), *[F.when(F.col(f"feature_{i}").isin(texts), F.col("cell")).alias(f"cell_{i}") for i in (1, 2)],
        "count", "mean", "std", "min", "max",
        *[F.col("quantiles")[i].alias(p) for i, p in enumerate(("p25", "p50", "p75"))])


def _number_pairs(df: DataFrame, pairs: list[tuple[str, str]], max_bins: int) -> DataFrame:
    long = _pairs(df, pairs, "x", "y")
    axes = long.select(*PAIR, F.inline(F.array(*[F.struct(F.lit(a).alias("axis"), F.col(a).alias("v")) for a in "xy"])))
    stats = axes.groupBy(*PAIR, "axis").agg(F.min("v").alias("lo"), F.max("v").alias("hi"), F.approx_count_distinct("v").alias("about"))
    # Only axes with about as few values as bins need an exact count of them.
    few = F.broadcast(stats.filter(F.col("about") <= 2 * max_bins).select(*PAIR, "axis"))
    exact = axes.join(few, [*PAIR, "axis"]).groupBy(*PAIR, "axis").agg(F.count_distinct("v").alias("distinct"))
    width = B.nice_width((F.col("hi") - F.col("lo")) / F.least(F.lit(max_bins), F.coalesce("distinct", F.lit(max_bins))))
    params = stats.join(exact, [*PAIR, "axis"], "left").withColumn("width", width)
    side = lambda a: F.max(F.when(F.col("axis") == a, F.struct("lo", "hi", "width"))).alias(f"{a}_axis")
    both = F.broadcast(params.groupBy(*PAIR).agg(side("x"), side("y")))  # one row per pair of columns

    def cell(a: str) -> Column:
        v, lo, hi, w = F.col(a), *[F.col(f"{a}_axis.{k}") for k in ("lo", "hi", "width")]
        at = F.floor(F.round(v / w, 9))
        on_last_edge = (v == hi) & (F.round(v / w, 9) == at)
        return F.greatest(at - F.floor(F.round(lo / w, 9)) - on_last_edge.cast("int"), F.lit(0)).cast("string")

    return (long.join(both, PAIR).groupBy(*PAIR, cell("x").alias("cell_1"), cell("y").alias("cell_2"))
            .agg(F.count(F.lit(1)).alias("count")).withColumn("kind", F.lit("number")))


def pair_tables(df: DataFrame, columns: list[str] | None = None, keep: int = 20, max_bins: int = 20) -> DataFrame:
    """One table for all pairs of columns; unused columns are null.

    kind 'text': rows per combination.  kind 'mixed': description of the numbers
    per text value.  kind 'number': rows per cell of a two-way histogram.
    """
    columns = columns or df.columns
    data = compact_columns(df, columns, keep)
    texts = [c for c in columns if role_of(df.schema[c].dataType) != "numeric"]
    kinds = {0: [], 1: [], 2: []}
    for pair in combinations(columns, 2):
        kinds[sum(c in texts for c in pair)].append(pair)
    parts = [(_number_pairs, (kinds[0], max_bins)), (_mixed_pairs, (kinds[1], texts)), (_text_pairs, (texts,))]
    tables = [make(data, *args) for (make, args), pairs in zip(parts, kinds.values()) if pairs]
    out = tables[0]
    for table in tables[1:]:
        out = out.unionByName(table, allowMissingColumns=True)
    missing = {c: F.lit(None).cast("double") for c in COLUMNS if c not in out.columns}
    return out.withColumns(missing).select(*PAIR, "kind", *COLUMNS)
