"""Explanatory and predictive models on Spark ML.

* Feature preparation keeps everything distributed: text columns are capped
  to their most frequent values (broadcast top-N), indexed with
  ``StringIndexer``; numeric gaps are mean-imputed with ``Imputer``.
* Splits are exact and repeatable without a window over a whole class: rows
  are ordered by a seeded hash; a per-class histogram of hash buckets finds
  the bucket holding the cut, and only that one bucket is ranked row by row.
* Tree ensembles checkpoint every few iterations into the session's shared
  folder, so a lost executor does not replay the whole boosting lineage.
"""

from __future__ import annotations

import math
from statistics import NormalDist

import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor, GeneralizedLinearRegression, LinearRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import KolmogorovSmirnovTest
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from sightline.functions.columns import NUMERIC_TYPES, clean
from sightline.operators.categorical import top_values
from sightline.operators.numeric import nice_histogram
from sightline.operators.ranking import auc_per_class, row_numbers
from sightline.session import checkpoint_dir

SEED = 212
HASH_BITS = 20


def seeded_hash(key: list[str], seed: int = SEED) -> Column:
    return F.xxhash64(F.lit(seed), *[F.col(k) for k in key])


def exact_split(df: DataFrame, key: list[str], frac: float = 0.8, seed: int = SEED,
                strata: str | None = None, bits: int = HASH_BITS) -> DataFrame:
    """Add ``split`` ('train'/'valid'): exactly floor(frac × n_c) train rows per stratum.

    Rows are ordered by (seeded hash, key).  A histogram of the top ``bits``
    hash bits per stratum (at most 2^bits rows per stratum) tells which buckets
    are train and which valid; only the rows of the bucket that holds the cut are
    ranked.  Rows meet their bucket's verdict on stratum and bucket, so a large
    stratum is spread evenly.  Rows of a null stratum are valid.
    """
    h = seeded_hash(key, seed)
    base = df.withColumns({"_g": F.col(strata) if strata else F.lit(0), "_h": h, "_b": F.shiftrightunsigned(h, 64 - bits)})
    hist = base.groupBy("_g", "_b").agg(F.count(F.lit(1)).alias("_n"))
    whole = Window.partitionBy("_g")
    before = F.sum("_n").over(whole.orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("_n")
    # How many of the bucket's rows, in order, are train.
    buckets = hist.select("_g", "_b", "_n", (F.floor(F.sum("_n").over(whole) * frac) - before).alias("_train"))
    j = base.join(buckets, ["_g", "_b"], "left")
    in_cut = F.coalesce((F.col("_train") > 0) & (F.col("_train") < F.col("_n")), F.lit(False))
    rank = F.row_number().over(Window.partitionBy("_g", "_b").orderBy("_h", *key))
    edge = j.filter(in_cut).withColumn("split", F.when(rank <= F.col("_train"), "train").otherwise("valid"))
    rest = j.filter(~in_cut).withColumn("split", F.when(F.col("_train") > 0, "train").otherwise("valid"))
    return edge.unionByName(rest).select(*df.columns, "split")


def _is_numeric(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, NUMERIC_TYPES)


def cap_text_column(df: DataFrame, column: str, n: int = 10, others: str = "Others",
                    null_label: str = "nan") -> DataFrame:
    """Keep a text column's n most frequent values; the rest read ``others``, NULL reads ``null_label``."""
    counts = df.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("count"))
    top = top_values(counts, n).withColumnRenamed("value", "_tv")
    return (df.join(top, df[column] == top["_tv"], "left")
            .withColumn(column, F.when(F.col(column).isNull(), F.lit(null_label))
                        .when(F.col("_rank").isNotNull(), F.col(column).cast("string")).otherwise(F.lit(others)))
            .drop("_tv", "_rank"))


def screen_predictors(df: DataFrame, predictors: list[str], max_null_share: float = 0.8) -> list[str]:
    """Drop predictors that are mostly missing or constant (one bounded metadata row to the driver).

    A column has more than one distinct non-null value exactly when its
    minimum differs from its maximum, so one plain aggregate decides both.
    """
    if not predictors:
        return []
    aggs = []
    for c in predictors:
        v = clean(df, c)
        aggs += [F.count_if(v.isNull()).alias(f"n_{c}"), (F.min(v) != F.max(v)).alias(f"d_{c}")]
    row = df.agg(F.count(F.lit(1)).alias("_rows"), *aggs).first()
    rows = row["_rows"] or 1
    return [c for c in predictors if row[f"n_{c}"] / rows <= max_null_share and bool(row[f"d_{c}"])]


def feature_frame(df: DataFrame, target: Column, predictors: list[str], text_top: int = 10,
                  carry: tuple[str, ...] = ()):
    """(prepared frame with 'label' and ``carry`` columns, pipeline stages, feature names)."""
    texts = [c for c in predictors if not _is_numeric(df, c)]
    nums = [c for c in predictors if _is_numeric(df, c)]
    out = df.select(target.alias("label"), *[clean(df, c).cast("double").alias(c) for c in nums], *texts, *carry)
    for c in texts:
        out = cap_text_column(out, c, text_top)
    stages = []
    if texts:
        stages.append(StringIndexer(inputCols=texts, outputCols=[f"{c}__idx" for c in texts], handleInvalid="keep"))
    imputed = [f"{c}__imp" for c in nums]
    if nums:
        stages.append(Imputer(inputCols=nums, outputCols=imputed, strategy="mean"))
    inputs = imputed + [f"{c}__idx" for c in texts]
    names = nums + texts
    stages.append(VectorAssembler(inputCols=inputs, outputCol="features", handleInvalid="keep"))
    return out, stages, names


def keep_spread(frame: DataFrame, rows_per_piece: int = 50_000) -> DataFrame:
    """Keep rows in memory in even pieces, as every step of a fit reads a whole piece in one task.

    Otherwise the pieces would follow the files, and a large file may come as a single piece.
    """
    return frame.repartition(frame.count() // rows_per_piece + 1, *frame.columns).persist()


def _ckpt(spark) -> int:
    checkpoint_dir(spark)
    return 10


def drop_rare_classes(df: DataFrame, label: str, min_share: float = 0.01) -> DataFrame:
    """Rows of classes holding at least ``min_share`` of all rows."""
    total = F.broadcast(df.agg(F.count(F.lit(1)).alias("_all")))
    keep = (df.groupBy(F.col(label).alias("_c")).agg(F.count(F.lit(1)).alias("_n")).crossJoin(total)
            .filter(F.col("_n") >= min_share * F.col("_all")).select("_c"))
    return df.join(keep, df[label].eqNullSafe(keep["_c"]), "left_semi")


def gbt_importance(df: DataFrame, target: str, predictors: list[str], binary: bool = True,
                   max_iter: int = 20, depth: int = 5) -> DataFrame:
    """Train boosted trees on all rows and rank predictors by importance (sums to 1)."""
    spark = df.sparkSession
    if binary:
        df = drop_rare_classes(df, target)
    frame, stages, names = feature_frame(df, F.col(target).cast("double"), predictors)
    est_cls = GBTClassifier if binary else GBTRegressor
    est = est_cls(featuresCol="features", labelCol="label", maxIter=max_iter, maxDepth=depth, seed=SEED,
                  maxBins=64, checkpointInterval=_ckpt(spark))
    frame = keep_spread(frame)
    try:
        model = Pipeline(stages=stages + [est]).fit(frame)
    finally:
        frame.unpersist()
    return _ranked_importances(spark, names, model.stages[-1].featureImportances.toArray().tolist())


def gbt_importance_multiclass(df: DataFrame, target: Column, predictors: list[str], max_iter: int = 20,
                              depth: int = 5) -> DataFrame:
    """Importances for a target with more than two classes: one boosted model per class
    (one-vs-rest, as Spark's boosted trees are binary), importances averaged over the classes."""
    from pyspark.ml.classification import OneVsRest

    spark = df.sparkSession
    base = df.withColumn("_cls", target.cast("string")).filter(F.col("_cls").isNotNull())
    base = drop_rare_classes(base, "_cls")
    frame, stages, names = feature_frame(base, F.col("_cls"), predictors)
    frame = frame.withColumnRenamed("label", "_cls")
    indexer = StringIndexer(inputCol="_cls", outputCol="label")
    ovr = OneVsRest(classifier=GBTClassifier(maxIter=max_iter, maxDepth=depth, seed=SEED, maxBins=64,
                                             checkpointInterval=_ckpt(spark)),
                    featuresCol="features", labelCol="label")
    frame = keep_spread(frame)
    try:
        model = Pipeline(stages=stages + [indexer, ovr]).fit(frame)
    finally:
        frame.unpersist()
    per_class = [m.featureImportances.toArray() for m in model.stages[-1].models]
    avg = [float(sum(v[i] for v in per_class) / len(per_class)) for i in range(len(names))]
    return _ranked_importances(spark, names, avg)


def _ranked_importances(spark, names: list[str], imp: list[float]) -> DataFrame:
    """Importances normalised to sum to one and ranked (ties by feature name)."""
    total = sum(imp)
    rows = [(n, float(v / total) if total > 0 else 1.0 / len(names)) for n, v in zip(names, imp)]
    out = spark.createDataFrame(rows, "feature string, importance double")
    w = Window.orderBy(F.desc("importance"), F.asc("feature"))
    return out.withColumn("rank", F.row_number().over(w).cast("int"))


def gbt_validation_auc(df: DataFrame, target: str, key: list[str], predictors: list[str],
                       max_iter: int = 20, depth: int = 5) -> DataFrame:
    """Stratified 80/20 split, boosted trees on train, ROC AUC on validation vs a constant baseline."""
    spark = df.sparkSession
    checkpoint_dir(spark)
    split = exact_split(df, key, 0.8, SEED, strata=target).checkpoint()
    frame, stages, _ = feature_frame(split, F.col(target).cast("double"), predictors, carry=("split",))
    est = GBTClassifier(featuresCol="features", labelCol="label", maxIter=max_iter, maxDepth=depth, seed=SEED,
                        maxBins=64, checkpointInterval=_ckpt(spark))
    frame = keep_spread(frame)
    try:
        model = Pipeline(stages=stages + [est]).fit(frame.filter(F.col("split") == "train"))
        scored = model.transform(frame.filter(F.col("split") == "valid")).select("label", "rawPrediction")
        auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction",
                                            metricName="areaUnderROC", numBins=0).evaluate(scored)
    finally:
        frame.unpersist()
    n = {r["split"]: r["count"] for r in split.groupBy("split").count().collect()}
    rows = [("n_train", float(n.get("train", 0))), ("n_valid", float(n.get("valid", 0))),
            ("auc", float(auc)), ("baseline_auc", 0.5)]
    return spark.createDataFrame(rows, "metric string, value double")


def class_auc(df: DataFrame, target: str, key: list[str], predictors: list[str], trees: int = 10, depth: int = 5) -> DataFrame:
    """(category, n_train, n_valid, auc): how well one forest for all classes of ``target`` tells each from the others.

    Each class gives 80 % of its rows, rounded down, for training.  auc is the share of
    pairs of a validation row of the class and one of another in which the first gets
    the higher probability of the class, ties half; null without pairs.  A class
    without training rows has probability 0.  The row 'ALL' has the sums and the plain mean.
    """
    checkpoint_dir(df.sparkSession)
    # Stored before the split and after it, as both are read many times.
    known = df.filter(F.col(target).isNotNull()).select(target, *key, *predictors).checkpoint()
    split = exact_split(known, key, 0.8, SEED, strata=target).checkpoint()
    frame, stages, _ = feature_frame(split, F.col(target), predictors, carry=("split", *key))
    # Rows in a fixed order make the trees, and so the result, the same in every run.
    frame = frame.repartition(*key).sortWithinPartitions(*key).checkpoint()
    sizes = frame.groupBy(F.col("label").alias("category")).agg(F.count_if(F.col("split") == "train").alias("n_train"), F.count_if(F.col("split") == "valid").alias("n_valid"))
    train = frame.filter("split = 'train'")
    valid = frame.filter("split = 'valid'").select(F.col("label").alias("own"), *predictors)
    if train.isEmpty():
        scores = valid.select("own", F.array().cast("array<double>").alias("probabilities"))
        labels = []
    else:
        forest = RandomForestClassifier(featuresCol="features", labelCol="_class", numTrees=trees, maxDepth=depth, maxBins=64, seed=SEED, bootstrap=False)
        model = Pipeline(stages=[StringIndexer(inputCol="label", outputCol="_class", stringOrderType="alphabetAsc"), *stages, forest]).fit(train)
        labels = model.stages[0].labels
        scores = model.transform(valid.withColumn("label", F.lit(labels[0]))).select("own", vector_to_array("probability").alias("probabilities"))
    place = F.map_from_arrays(F.array(*[F.lit(x) for x in labels]), F.array(*[F.lit(i) for i in range(len(labels))])) if labels else None
    probability = F.coalesce(F.get("probabilities", F.try_element_at(place, F.col("category"))), F.lit(0.0)) if labels else F.lit(0.0)
    classes = F.broadcast(sizes.agg(F.collect_list("category").alias("categories")))  # one row with the names of all classes
    each = (scores.crossJoin(classes).select("own", "probabilities", F.explode("categories").alias("category"))
            .select(F.col("category").alias("class"), probability.alias("score"), (F.col("own") == F.col("category")).alias("is_member")))
    found = sizes.join(auc_per_class(each).withColumnRenamed("class", "category"), "category", "left").select("category", "n_train", "n_valid", "auc").checkpoint()
    whole = found.agg(F.lit("ALL").alias("category"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("n_train", "n_valid")], F.avg("auc").alias("auc"))
    return found.union(whole)


def gbt_regression_metrics(df: DataFrame, target: str, key: list[str], predictors: list[str],
                           max_iter: int = 20, depth: int = 5) -> DataFrame:
    """Boosted regression trees on an exact 80/20 split: MAE and RMSE against the training mean."""
    spark = df.sparkSession
    checkpoint_dir(spark)
    base = df.withColumn("_y", clean(df, target).cast("double")).filter(F.col("_y").isNotNull())
    split = exact_split(base, key, 0.8, SEED).checkpoint()
    frame, stages, _ = feature_frame(split, F.col("_y"), predictors, carry=("split",))
    est = GBTRegressor(featuresCol="features", labelCol="label", maxIter=max_iter, maxDepth=depth, seed=SEED,
                       maxBins=64, checkpointInterval=_ckpt(spark))
    frame = keep_spread(frame)
    try:
        model = Pipeline(stages=stages + [est]).fit(frame.filter(F.col("split") == "train"))
        train_mean = F.broadcast(frame.filter(F.col("split") == "train").agg(F.avg("label").alias("_m")))
        pred = model.transform(frame).crossJoin(train_mean)
        err = F.col("label") - F.col("prediction")
        base_err = F.col("label") - F.col("_m")
        rows = (pred.groupBy("split")
                .agg(F.count(F.lit(1)).alias("n"), F.avg(F.abs(err)).alias("mae"),
                     F.sqrt(F.avg(err * err)).alias("rmse"), F.avg(F.abs(base_err)).alias("base_mae"),
                     F.sqrt(F.avg(base_err * base_err)).alias("base_rmse"))).collect()
    finally:
        frame.unpersist()
    return spark.createDataFrame([tuple(r) for r in rows],
                                 "split string, n bigint, mae double, rmse double, base_mae double, base_rmse double")


def roc_auc(df: DataFrame, label: Column, score: Column) -> DataFrame:
    """ROC AUC of a score against a binary label; tied scores count one half.

    Exact: the evaluator runs without binning (numBins=0), grouping rows by
    distinct score, so each tie forms one ROC point and the trapezoid gives it
    half credit.  Counting and sorting stay distributed.
    """
    spark = df.sparkSession
    data = df.select(label.cast("double").alias("label"), score.cast("double").alias("score")).filter(
        F.col("score").isNotNull() & F.col("label").isNotNull())
    counts = data.agg(F.count_if(F.col("label") == 1).alias("n_pos"), F.count_if(F.col("label") != 1).alias("n_neg")).first()
    auc = None
    if counts["n_pos"] > 0 and counts["n_neg"] > 0:
        auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="score", metricName="areaUnderROC",
                                            numBins=0).evaluate(data)
    return spark.createDataFrame([(counts["n_pos"], counts["n_neg"], auc)], "n_pos bigint, n_neg bigint, auc double")


def ols(df: DataFrame, target: str, numeric: list[str], onehot: dict[str, Column]):
    """Least squares with intercept; returns (terms DataFrame, residual DataFrame).

    Numeric gaps take the column mean; one-hot columns drop their
    alphabetically first level; zero-variance predictors are removed.
    """
    spark = df.sparkSession
    y = clean(df, target)
    base = df.select(y.cast("double").alias("label"), *[clean(df, c).cast("double").alias(c) for c in numeric],
                     *[v.alias(k) for k, v in onehot.items()]).filter(F.col("label").isNotNull())
    means = base.agg(*[F.avg(c).alias(c) for c in numeric]).first().asDict() if numeric else {}
    base = base.fillna({c: means[c] for c in numeric if means.get(c) is not None})
    cols = list(numeric)
    for k in onehot:
        levels = sorted(r[0] for r in base.select(k).distinct().collect())
        for lv in levels[1:]:
            name = f"{k}_{lv}"
            base = base.withColumn(name, (F.col(k) == lv).cast("double"))
            cols.append(name)
    var = base.agg(*[F.var_pop(c).alias(c) for c in cols]).first().asDict()
    cols = [c for c in cols if var[c] is not None and var[c] > 0]
    frame = VectorAssembler(inputCols=cols, outputCol="features").transform(base)
    model = LinearRegression(featuresCol="features", labelCol="label", solver="normal", regParam=0.0,
                             fitIntercept=True, standardization=False).fit(frame)
    s = model.summary
    terms = cols + ["intercept"]
    coefs = list(model.coefficients.toArray()) + [model.intercept]
    rows = [(t, float(c), float(se), float(tv), float(pv), float(s.r2), float(s.r2adj))
            for t, c, se, tv, pv in zip(terms, coefs, s.coefficientStandardErrors, s.tValues, s.pValues)]
    out = spark.createDataFrame(rows, "term string, coef double, std_err double, t double, p_value double, "
                                      "r2 double, adj_r2 double")
    resid = s.residuals
    return out, resid


def residual_diagnostics(resid: DataFrame, col: str = "residuals") -> DataFrame:
    """KS distance to N(0,1), population skew / excess kurtosis and Jarque–Bera of residuals."""
    spark = resid.sparkSession
    ks = KolmogorovSmirnovTest.test(resid, col, "norm", 0.0, 1.0).first()
    m = resid.agg(F.count(col).alias("n"), F.skewness(col).alias("skew"), F.kurtosis(col).alias("kurt")).first()
    n, sk, ku = m["n"], m["skew"], m["kurt"]
    jb = n / 6.0 * (sk * sk + ku * ku / 4.0)
    return spark.createDataFrame([(n, float(ks.statistic), float(ks.pValue), float(sk), float(ku), float(jb),
                                   float(math.exp(-jb / 2.0)))],
                                 "n bigint, ks_stat double, ks_p double, skew double, kurt double, jb double, jb_p double")


def normal_quantile(p: float) -> float:
    """Inverse standard normal distribution function (Acklam's rational approximation, |error| < 1.2e-9)."""
    a = [-3.969683028665376e+01, 2.209460984245205e+02, -2.759285104469687e+02, 1.383577518672690e+02,
         -3.066479806614716e+01, 2.506628277459239e+00]
    b = [-5.447609879822406e+01, 1.615858368580409e+02, -1.556989798598866e+02, 6.680131188771972e+01,
         -1.328068155288572e+01]
    c = [-7.784894002430293e-03, -3.223964580411365e-01, -2.400758277161838e+00, -2.549732539343734e+00,
         4.374664141464968e+00, 2.938163982698783e+00]
    d = [7.784695709041462e-03, 3.224671290700398e-01, 2.445134137142996e+00, 3.754408661907416e+00]
    lo = 0.02425
    if p < lo:
        q = math.sqrt(-2 * math.log(p))
        return (((((c[0] * q + c[1]) * q + c[2]) * q + c[3]) * q + c[4]) * q + c[5]) / \
               ((((d[0] * q + d[1]) * q + d[2]) * q + d[3]) * q + 1)
    if p > 1 - lo:
        return -normal_quantile(1 - p)
    q = p - 0.5
    r = q * q
    return (((((a[0] * r + a[1]) * r + a[2]) * r + a[3]) * r + a[4]) * r + a[5]) * q / \
           (((((b[0] * r + b[1]) * r + b[2]) * r + b[3]) * r + b[4]) * r + 1)


def residual_charts(resid: DataFrame, col: str = "residuals", max_bins: int = 50) -> DataFrame:
    """Q-Q points of all residuals against N(0, 1) and their histogram on nice bins.

    'qq' has one row per residual: position i in ascending order, x the normal quantile
    at i / (n + 1), y the residual.  'histogram' has one row per bin, empty ones
    included: x its lower edge, y its count.  Null residuals are left out.
    """
    values = resid.select(F.col(col).cast("double").alias("y")).filter(F.col("y").isNotNull())
    ranked = row_numbers(values, {"_value": F.col("y")}, "position")

    @F.pandas_udf("double")
    def quantile(p: pd.Series) -> pd.Series:
        return p.map(NormalDist().inv_cdf)

    n = F.broadcast(ranked.agg(F.count(F.lit(1)).alias("_n")))
    qq = ranked.crossJoin(n).select(F.lit("qq").alias("chart"), "position", quantile(F.col("position") / (F.col("_n") + 1)).alias("x"), "y")
    bins = nice_histogram(ranked, F.col("y"), max_bins=max_bins)
    return qq.unionByName(bins.select(F.lit("histogram").alias("chart"), F.col("bin").cast("bigint").alias("position"),
                                      F.col("lo").alias("x"), F.col("count").cast("double").alias("y")))


def qq_points(resid: DataFrame, col: str = "residuals", n_points: int = 99) -> DataFrame:
    """Normal Q-Q points: sample quantiles of a column (one sketch pass) against N(0, 1) quantiles."""
    probs = [(i + 1) / (n_points + 1) for i in range(n_points)]
    theo = [normal_quantile(p) for p in probs]
    agg = resid.agg(F.percentile_approx(F.col(col).cast("double"), F.array(*[F.lit(p) for p in probs]), 10000).alias("q"))
    return agg.select(F.inline(F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("p"),
                                            F.array(*[F.lit(t) for t in theo]).alias("theoretical"),
                                            F.col("q").alias("sample"))))


def logit_per_class(df: DataFrame, target: Column, predictors: list[str], min_share: float = 0.01) -> DataFrame:
    """One-vs-rest maximum-likelihood logistic fit per class with standard errors and p-values."""
    spark = df.sparkSession
    base = df.select(target.alias("cls"), *[clean(df, c).cast("double").alias(c) for c in predictors]).filter(
        F.col("cls").isNotNull() & (F.col("cls") != ""))
    base = drop_rare_classes(base, "cls", min_share)
    means = base.agg(*[F.avg(c).alias(c) for c in predictors]).first().asDict()
    base = base.fillna({c: v for c, v in means.items() if v is not None})
    checkpoint_dir(spark)
    frame = VectorAssembler(inputCols=predictors, outputCol="features").transform(base).checkpoint()
    classes = sorted(r[0] for r in frame.select("cls").distinct().collect())
    rows = []
    for c in classes:
        y = frame.withColumn("label", (F.col("cls") == c).cast("double"))
        model = GeneralizedLinearRegression(family="binomial", link="logit", featuresCol="features",
                                            labelCol="label", regParam=0.0, maxIter=50).fit(y)
        s = model.summary
        terms = predictors + ["intercept"]
        coefs = list(model.coefficients.toArray()) + [model.intercept]
        for t, b, se, z, p in zip(terms, coefs, s.coefficientStandardErrors, s.tValues, s.pValues):
            rows.append((c, t, float(b), float(se), float(z), float(p)))
    return spark.createDataFrame(rows, "class string, term string, coef double, std_err double, z double, p_value double")


def bucket_permute(df: DataFrame, column: str, key: list[str], seed: int = SEED,
                   rows_per_bucket: int = 1_000_000) -> DataFrame:
    """The table with one column's values permuted among rows.

    Rows are spread over hash buckets of the key (about ``rows_per_bucket``
    rows each, so no window partition grows with the table); inside a bucket
    every row takes the value of the row at the same position in a second,
    independent hash order.  Every value is used exactly once.
    """
    n = df.count()
    buckets = max(1, -(-n // rows_per_bucket))
    b = F.pmod(seeded_hash(key, seed), F.lit(buckets))
    first = Window.partitionBy("_pb").orderBy(seeded_hash(key, seed + 1), *key)
    second = Window.partitionBy("_pb").orderBy(seeded_hash(key, seed + 2), *key)
    base = df.withColumn("_pb", b)
    slots = base.withColumn("_pos", F.row_number().over(first))
    values = base.select("_pb", F.row_number().over(second).alias("_pos"), F.col(column).alias("_new"))
    return (slots.join(values, ["_pb", "_pos"]).withColumn(column, F.col("_new"))
            .drop("_pb", "_pos", "_new"))


def permutation_importance(model, frame: DataFrame, features: list[str], key: list[str],
                           metric: str = "areaUnderROC") -> DataFrame:
    """Drop of a validation metric when each feature is permuted (larger drop = more important).

    ``model`` is a fitted pipeline taking the raw feature columns of ``frame``;
    metric is 'areaUnderROC' (binary score in rawPrediction) or 'rmse'.
    """
    spark = frame.sparkSession

    def score(df: DataFrame) -> float:
        pred = model.transform(df)
        if metric == "areaUnderROC":
            return BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction",
                                                 metricName="areaUnderROC", numBins=0).evaluate(pred)
        err = F.col("label") - F.col("prediction")
        return -pred.agg(F.sqrt(F.avg(err * err))).first()[0]

    frame = keep_spread(frame)
    try:
        base = score(frame)
        rows = [(f, float(base - score(bucket_permute(frame, f, key)))) for f in features]
    finally:
        frame.unpersist()
    return spark.createDataFrame(rows, "feature string, importance_drop double")
