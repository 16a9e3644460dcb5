"""Predictive power of each column alone for a target, for all columns at once.

Every predictor is cut into cells: numbers, dates and timestamps into ranges that hold
about the same number of rows, everything else into its single values, however many.
One pass over the table counts the targets per predictor, cell and fold.  A shallow
tree per predictor and fold is then grown from the counts of the other folds:

* over ranges, by the best cuts between neighbouring ones;
* over single values, with one leaf a value, drawn towards the whole so that rare
  values don't decide by chance.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sightline.functions.columns import NUMERIC_TYPES, clean
from sightline.operators.models import SEED, seeded_hash

RANGES = 128
#: Rows of the whole that each single value's rows are mixed with.
PULL = 5


def ordered_value(df: DataFrame, name: str) -> Column | None:
    """The column as a number that keeps its order; None if it has no order worth cutting at."""
    kind = df.schema[name].dataType
    if isinstance(kind, NUMERIC_TYPES):
        return clean(df, name).cast("double")
    if isinstance(kind, T.BooleanType):
        return F.col(name).cast("int").cast("double")
    if isinstance(kind, T.DateType):
        return F.unix_date(name).cast("double")
    if isinstance(kind, T.TimestampType):
        return F.unix_micros(name) / 1e6
    return None


def _range_of(x: Column, edges: Column) -> Column:
    """Number of edges below x, as text."""
    return F.when(x.isNotNull(), F.size(F.filter(edges, lambda e: e < x)).cast("string"))


def _with_cells(df: DataFrame, target: Column, predictors: list[str], fold: Column) -> DataFrame:
    """(feature, ordered, cell, fold, y): one row per row and non-null predictor; cells of ranges are their numbers."""
    ordered = {p: x for p in predictors if (x := ordered_value(df, p)) is not None}
    steps = [i / RANGES for i in range(1, RANGES)]
    edges = {p: F.coalesce(F.array_distinct(F.percentile_approx(x, steps, 100 * RANGES)), F.array().cast("array<double>")) for p, x in ordered.items()}
    cells = [F.struct(F.lit(p).alias("feature"), F.lit(p in ordered).alias("ordered"),
                      (_range_of(ordered[p], F.col(f"edges.`{p}`")) if p in ordered else F.col(p).cast("string")).alias("cell")) for p in predictors]
    if ordered:
        df = df.crossJoin(F.broadcast(df.agg(F.struct(*[e.alias(p) for p, e in edges.items()]).alias("edges"))))  # one row
    return (df.select(target.alias("y"), fold.alias("fold"), F.explode(F.array(*cells)).alias("c"))
            .select("c.*", "fold", "y").filter("y is not null and cell is not null"))


def range_leaves(rows: np.ndarray, sums: np.ndarray, depth: int) -> list[slice]:
    """Neighbouring ranges that a tree of ``depth`` levels puts together.

    ``rows`` counts the rows of each range; ``sums`` holds their rows per class or the
    sum of their targets.  A cut is best when it lowers the Gini impurity, or the
    squared error, most.
    """
    def grow(a: int, b: int, levels: int) -> list[slice]:
        n = np.cumsum(rows[a:b])
        s = np.cumsum(sums[a:b], axis=0)
        if levels == 0 or b - a < 2 or n[-1] == 0:
            return [slice(a, b)]
        left, right = n[:-1], n[-1] - n[:-1]
        gain = ((s[:-1] ** 2).sum(axis=1) / np.maximum(left, 1) + ((s[-1] - s[:-1]) ** 2).sum(axis=1) / np.maximum(right, 1)) - (s[-1] ** 2).sum() / n[-1]
        gain[(left == 0) | (right == 0)] = 0
        at = int(gain.argmax())
        if gain[at] <= 1e-9 * max(float((s[-1] ** 2).sum() / n[-1]), 1e-300):
            return [slice(a, b)]
        return grow(a, a + at + 1, levels - 1) + grow(a + at + 1, b, levels - 1)

    return grow(0, len(rows), depth)


def _range_predictions(counts: DataFrame, classification: bool, folds: int, depth: int) -> DataFrame:
    """(feature, fold, cell, prediction) of ranges; one small group per predictor."""
    def predict(table: pa.Table) -> pa.Table:
        cells, fold, y, n, total = (table.column(c).to_numpy() for c in ("cell", "fold", "y", "n", "total"))
        cells = cells.astype(np.int64)
        classes, which = np.unique(y, return_inverse=True)
        shape = (folds, cells.max() + 1, len(classes) if classification else 1)
        rows, sums = np.zeros(shape[:2]), np.zeros(shape)
        np.add.at(rows, (fold, cells), n)
        np.add.at(sums, (fold, cells, which if classification else 0), n if classification else total)
        out = []
        for k in range(folds):
            known, seen = sums.sum(axis=0) - sums[k], rows.sum(axis=0) - rows[k]
            guess = np.zeros(shape[1])
            for leaf in range_leaves(seen, known, depth):
                own = known[leaf].sum(axis=0)
                guess[leaf] = classes[own.argmax()] if classification else own[0] / max(seen[leaf].sum(), 1)
            out.append(pa.table({"feature": [table.column("feature")[0].as_py()] * shape[1], "fold": pa.array([k] * shape[1], pa.int32()),
                                 "cell": [str(c) for c in range(shape[1])], "prediction": guess}))
        return pa.concat_tables(out)

    return (counts.filter("ordered").select("feature", "cell", "fold", "y", "n", "total").groupBy("feature")
            .applyInArrow(predict, "feature string, fold int, cell string, prediction double"))


def _value_predictions(counts: DataFrame, whole: DataFrame, classification: bool, folds: int) -> DataFrame:
    """(feature, fold, cell, prediction) of single values, each from its rows in the other folds."""
    by_fold = F.array(*[F.struct(F.lit(k).alias("fold"), F.sum(F.when(F.col("fold") != k, F.col("n")).otherwise(0)).alias("n"),
                                 F.sum(F.when(F.col("fold") != k, F.col("total")).otherwise(0.0)).alias("total")) for k in range(folds)])
    known = (counts.filter("not ordered").groupBy("feature", "cell", "y").agg(by_fold.alias("others"))
             .select("feature", "cell", "y", F.inline("others")))
    if not classification:
        return (known.join(F.broadcast(whole.select("feature", "mean")), "feature")  # one row per predictor
                .select("feature", "fold", "cell", ((F.col("total") + PULL * F.col("mean")) / (F.col("n") + PULL)).alias("prediction")))
    # A class that a value lacks can win only if it is the most common one.
    votes = known.join(whole.select("feature", "y", "share", "common", "common_share"), ["feature", "y"])
    best = F.max(F.struct((F.col("n") + PULL * F.col("share")).alias("votes"), (-F.col("y")).alias("y")))
    return (votes.groupBy("feature", "fold", "cell").agg(best.alias("best"), F.first("common").alias("common"), F.first("common_share").alias("common_share"))
            .select("feature", "fold", "cell", F.when(F.col("best.votes") >= PULL * F.col("common_share"), -F.col("best.y")).otherwise(F.col("common")).alias("prediction")))


def predictive_power(df: DataFrame, target: str, predictors: list[str], classification: bool,
                     key: list[str], folds: int = 4, depth: int = 4) -> DataFrame:
    """(feature, pps): cross-validated predictive power of each predictor alone, between 0 and 1.

    Classification: (F1 of the tree - F1 of the most common class) / (1 - the latter), with
    F1 weighted by class.  Regression: 1 - mean absolute error of the tree / that of the
    median.  Rows without a target or without the predictor's value don't count for that
    predictor; one without any rows scores 0.  Folds come from a seeded hash of ``key``.
    """
    fold = F.pmod(seeded_hash(key, SEED), F.lit(folds)).cast("int")
    rows = _with_cells(df, clean(df, target).cast("double"), predictors, fold)
    label = F.col("y") if classification else F.lit(0.0)
    counts = rows.groupBy("feature", "ordered", "cell", "fold", label.alias("y")).agg(F.count("*").alias("n"), F.sum(rows["y"]).alias("total")).persist()
    try:
        if classification:
            classes = counts.groupBy("feature", "y").agg(F.sum("n").alias("n"))
            most = classes.groupBy("feature").agg(F.sum("n").alias("all"), F.max(F.struct("n", (-F.col("y")).alias("y"))).alias("most"))
            whole = classes.join(most, "feature").select("feature", "y", (F.col("n") / F.col("all")).alias("share"), (-F.col("most.y")).alias("common"),
                                                         (F.col("most.n") / F.col("all")).alias("common_share"))
        else:
            whole = counts.groupBy("feature").agg((F.sum("total") / F.sum("n")).alias("mean"))
        guesses = _range_predictions(counts, classification, folds, depth).union(_value_predictions(counts, whole, classification, folds))
        at = ["feature", "fold", "cell"]
        if classification:
            pairs = counts.join(guesses, at).groupBy("feature", "fold", "y", "prediction").agg(F.sum("n").alias("n"))
            hits = F.sum(F.when(F.col("y") == F.col("prediction"), F.col("n")).otherwise(0))
            true = pairs.groupBy("feature", "fold", "y").agg(F.sum("n").alias("n"), hits.alias("hits"))
            guessed = pairs.groupBy("feature", "fold", F.col("prediction").alias("y")).agg(F.sum("n").alias("guessed"))
            share = F.sum(F.when(F.col("y") == F.col("common"), F.col("n")).otherwise(0)) / F.sum("n")
            f1 = F.sum(F.col("n") * 2 * F.col("hits") / (F.col("n") + F.coalesce("guessed", F.lit(0)))) / F.sum("n")
            naive = 2 * F.col("share") ** 2 / (1 + F.col("share"))
            # Rounded, so that a tree which only names the most common class scores exactly 0.
            score = F.when(naive < 1, F.greatest(F.round((F.col("f1") - naive) / (1 - naive), 12), F.lit(0.0))).otherwise(0.0)
            scores = (true.join(guessed, ["feature", "fold", "y"], "left").join(whole.select("feature", "common").distinct(), "feature")
                      .groupBy("feature", "fold").agg(f1.alias("f1"), share.alias("share")).select("feature", score.alias("score")))
        else:
            # The median is that of the rows which have the predictor; a sketch is close enough for a yardstick.
            medians = rows.groupBy("feature").agg(F.percentile_approx("y", 0.5, 10000).alias("median"))
            errors = (rows.join(guesses, at).join(F.broadcast(medians), "feature").groupBy("feature", "fold")
                      .agg(F.avg(F.abs(F.col("y") - F.col("prediction"))).alias("own"), F.avg(F.abs(F.col("y") - F.col("median"))).alias("naive")))
            scores = errors.select("feature", F.when(F.col("naive") > 0, F.greatest(1 - F.col("own") / F.col("naive"), F.lit(0.0))).otherwise(0.0).alias("score"))
        found = {r["feature"]: r["pps"] for r in scores.groupBy("feature").agg(F.avg("score").alias("pps")).collect()}
    finally:
        counts.unpersist()
    return df.sparkSession.createDataFrame([(p, float(found.get(p, 0.0))) for p in predictors], "feature string, pps double")
