"""Models over subscriber profiles: churn explanation and prediction, spend regression,
linear and logistic fits, predictive-power screening.

Learned values (importances, AUC, scores) are not fixed; what is fixed and
tested is the row set, the split sizes and the invariants (importances sum to
one, scores and AUC in [0, 1], exact split counts, same result on rerun).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sightline.functions.columns import blank_to, clean, norm
from sightline.operators import models as M
from sightline.operators.association import correlation_with_label
from sightline.operators.predictive_power import predictive_power
from sightline.plans.content import plays_by_category
from sightline.sources.tables import read_table

KEY = ["user_id"]
TARGET = "is_churned"
# Columns never used to explain churn: the key, and columns that identify a
# person or the signup moment rather than describe behaviour.
EXCLUDED = ("user_id", "masked_phone", "signup_ts")


def _subs(spark, sf_dir):
    return read_table(spark, sf_dir, "subscribers")


def churn_predictors(df: DataFrame) -> list[str]:
    """Candidate churn predictors: every other column, minus keys, leaks, sparse and constant columns."""
    candidates = [c for c in df.columns if c != TARGET and c not in EXCLUDED]
    return M.screen_predictors(df, candidates, 0.8)


def churn_importance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank churn predictors by boosted-tree importance, trained on all subscribers."""
    df = _subs(spark, sf_dir)
    return M.gbt_importance(df, TARGET, churn_predictors(df), binary=True)


def churn_prediction_auc(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validation ROC AUC of boosted trees on a stratified 80/20 split, against a constant baseline."""
    df = _subs(spark, sf_dir)
    return M.gbt_validation_auc(df, TARGET, KEY, churn_predictors(df))


SPEND_PREDICTORS = ["age", "gender", "location_id", "platform", "device_name", "home_lat", "home_lon", "is_churned"]


def spend_regression_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """MAE and RMSE of boosted regression trees for monthly spend against the training mean."""
    return M.gbt_regression_metrics(_subs(spark, sf_dir), "monthly_spend", KEY, SPEND_PREDICTORS)


def spend_score_auc(spark: SparkSession, sf_dir: str) -> DataFrame:
    """ROC AUC of monthly spend as a churn score (model-free baseline)."""
    df = _subs(spark, sf_dir)
    return M.roc_auc(df, F.col(TARGET), clean(df, "monthly_spend"))


SPEND_SCORE_AUC_SQL = """
WITH s AS (SELECT is_churned AS y, monthly_spend AS x FROM subscribers WHERE monthly_spend IS NOT NULL AND NOT isnan(monthly_spend)),
p AS (SELECT x FROM s WHERE y = 1), n AS (SELECT x FROM s WHERE y <> 1),
c AS (SELECT (SELECT count(*) FROM p) AS n_pos, (SELECT count(*) FROM n) AS n_neg),
pairs AS (SELECT sum(CASE WHEN p.x > n.x THEN 1.0 WHEN p.x = n.x THEN 0.5 ELSE 0 END) AS wins FROM p, n)
SELECT n_pos, n_neg, CASE WHEN n_pos = 0 OR n_neg = 0 THEN NULL ELSE wins / (n_pos * n_neg) END AS auc FROM c, pairs
"""

OLS_NUMERIC = ["age", "home_lat", "home_lon", "is_churned"]


def _ols(spark, sf_dir):
    df = _subs(spark, sf_dir)
    return M.ols(df, "monthly_spend", OLS_NUMERIC, {"platform": blank_to(norm(F.col("platform")), "nan")})


def spend_ols(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Least squares of monthly spend on age, home coordinates, churn and platform."""
    terms, _ = _ols(spark, sf_dir)
    return terms


def spend_ols_residuals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Normality diagnostics of the spend regression residuals."""
    _, resid = _ols(spark, sf_dir)
    return M.residual_diagnostics(resid)


def spend_ols_residual_charts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Q-Q points of all residuals of the spend regression and their histogram."""
    _, resid = _ols(spark, sf_dir)
    return M.residual_charts(resid)


def platform_logits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One-vs-rest logistic fit of each platform on age, spend and churn."""
    df = _subs(spark, sf_dir)
    return M.logit_per_class(df, norm(F.col("platform")), ["age", "monthly_spend", "is_churned"])


def churn_predictive_power(spark: SparkSession, sf_dir: str, nb_features: int = 20) -> DataFrame:
    """Predictive power of each column alone for churn, with strong / selected / too-missing status."""
    df = _subs(spark, sf_dir)
    preds = [c for c in df.columns if c not in (TARGET, "user_id")]
    shares = df.agg(F.count(F.lit(1)).alias("_n"), *[F.count_if(clean(df, c).isNull()).alias(c) for c in preds]).first()
    null_share = {c: shares[c] / shares["_n"] for c in preds}
    scored = [c for c in preds if null_share[c] <= 0.8]
    pps = predictive_power(df, TARGET, scored, classification=True, key=KEY)
    shares_df = spark.createDataFrame([(c, float(v)) for c, v in null_share.items()], "feature string, null_share double")
    j = shares_df.join(pps, "feature", "left")
    candidate = (F.col("null_share") <= 0.8) & (F.col("pps") <= 0.4)
    ranked = j.withColumn("_r", F.when(candidate, F.row_number().over(
        Window.partitionBy(candidate).orderBy(F.desc("pps"), "feature"))))
    status = (F.when(F.col("null_share") > 0.8, "too_missing").when(F.col("pps") > 0.4, "strong")
              .when(F.col("_r") <= nb_features, "selected").otherwise("dropped"))
    return ranked.select("feature", "null_share", F.when(F.col("null_share") <= 0.8, F.col("pps")).alias("score"),
                         status.alias("status"))


FACTORS = ["age", "location_id", "home_lat", "home_lon", "is_churned", "occupation_id"]


def spend_factor_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each factor's predictive power for monthly spend next to its Pearson correlation."""
    df = _subs(spark, sf_dir)
    pps = predictive_power(df, "monthly_spend", FACTORS, classification=False, key=KEY)
    corr = correlation_with_label(df, {c: clean(df, c) for c in FACTORS}, clean(df, "monthly_spend"))
    return pps.join(corr.select("feature", F.col("r").alias("pearson_r")), "feature")


def churn_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stratified, repeatable 80/20 train/validation assignment of subscribers by churn label."""
    df = _subs(spark, sf_dir).select("user_id", "is_churned")
    return M.exact_split(df, KEY, 0.8, M.SEED, strata=TARGET)


def quality_toxic_confusion(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Confusion table of two label columns (quality as truth, toxic as prediction) with margins
    and recall- / precision-style shares."""
    from sightline.operators.crosstab import margins

    df = read_table(spark, sf_dir, "labels")
    yt = F.coalesce(F.col("quality").cast("string"), F.lit("null"))
    yp = F.coalesce(F.col("toxic").cast("string"), F.lit("null"))
    m = margins(df, yt, yp)
    return m.select(F.col("c1").alias("y_true"), F.col("c2").alias("y_pred"), "count",
                    (F.col("count") / F.col("row_total")).alias("row_share"),
                    (F.col("count") / F.col("col_total")).alias("col_share"))


QUALITY_TOXIC_CONFUSION_SQL = """
WITH b AS (SELECT coalesce(CAST(quality AS VARCHAR), 'null') AS t, coalesce(CAST(toxic AS VARCHAR), 'null') AS p FROM labels),
c AS (SELECT coalesce(t, 'Total') AS y_true, coalesce(p, 'Total') AS y_pred, count(*) AS count FROM b GROUP BY CUBE (t, p))
SELECT y_true, y_pred, count,
       count * 1.0 / max(CASE WHEN y_pred = 'Total' THEN count END) OVER (PARTITION BY y_true) AS row_share,
       count * 1.0 / max(CASE WHEN y_true = 'Total' THEN count END) OVER (PARTITION BY y_pred) AS col_share
FROM c
"""


def favourite_category_auc(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How well a subscriber's profile tells which content category they play most, per category and overall."""
    first = F.min(F.struct((-F.col("plays")).alias("plays"), "cate"))
    favourite = plays_by_category(spark, sf_dir).groupBy("user_id").agg(first["cate"].alias("favourite"))
    # A signup time says more as a number than as one of its many texts.
    profiles = _subs(spark, sf_dir).withColumn("signup_ts", F.unix_seconds("signup_ts"))
    return M.class_auc(profiles.join(favourite, "user_id"), "favourite", KEY, [c for c in profiles.columns if c != "user_id"])
