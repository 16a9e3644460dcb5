"""Queries without a SQL statement of their result: checked against brute force in pandas,
exact round trips, or invariants (sizes, ranges, repeatability)."""

import math
import os
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from conftest import data_dirs, data_root
from sightline.operators.pairs import pair_tables
from sightline.operators.quantiles import grouped_quantiles
from sightline.plans import action_log as AL
from sightline.plans import models as MD
from sightline.plans import reports as RP
from sightline.plans import subscriber_reports as SR
from sightline.sources.profile_store import profile_overview, write_profile_store


def small():
    return os.path.join(data_root(), "sf0.001")


def pdf(path, name):
    return pd.read_parquet(os.path.join(path, f"{name}.parquet"))


@pytest.mark.parametrize("d", data_dirs(), ids=lambda d: d.rstrip("/").split("/")[-1])
def test_overview_matches_pandas(spark, d):
    got = SR.subscriber_overview(spark, d).toPandas().set_index("feature")
    raw = pdf(d, "subscribers")
    for col in raw.columns:
        s = raw[col]
        row = got.loc[col]
        assert row["total"] == len(s)
        assert row["n_null"] == s.isna().sum()
        assert row["n_distinct"] == s.dropna().nunique()
        if pd.api.types.is_numeric_dtype(s):
            assert row["n_zero"] == (s == 0).sum()
            assert row["n_negative"] == (s < 0).sum()
        elif s.dtype == object:
            assert row["n_zero"] == (s == "0").sum()
            assert row["n_empty"] == s.isin(["", "{}", "[]"]).sum()
        counts = s.value_counts(dropna=False)
        assert row["mode_count"] == counts.max()


@pytest.mark.parametrize("d", data_dirs(), ids=lambda d: d.rstrip("/").split("/")[-1])
def test_approx_distinct_within_five_percent(spark, d):
    got = AL.action_log_overview_approx(spark, d).toPandas().set_index("feature")
    raw = pdf(d, "app_actions")
    for col in raw.columns:
        s = raw[col]
        s = s.where(~s.isna())
        exact = s.dropna().astype(str).nunique() if s.dtype == object else s.dropna().nunique()
        assert got.loc[col, "total"] == len(s)
        assert got.loc[col, "n_null"] == s.isna().sum()
        assert abs(got.loc[col, "approx_distinct"] - exact) <= 0.05 * exact + 1e-9


@pytest.mark.parametrize("d", data_dirs(), ids=lambda d: d.rstrip("/").split("/")[-1])
def test_approx_percentiles_rank_error(spark, d):
    got = AL.session_percentiles_approx(spark, d).toPandas()
    x = np.sort(pdf(d, "app_actions")["session_seconds"].dropna().to_numpy(dtype=float))
    n = len(x)
    assert len(got) == 99
    for p, v in zip(got["p"], got["value"]):
        positions = np.nonzero(x == v)[0] + 1
        assert len(positions), f"{v} is not a stored value"
        target = math.ceil(p * n)
        assert min(abs(positions - target)) <= 0.001 * n + 1


@pytest.mark.parametrize("d", data_dirs(), ids=lambda d: d.rstrip("/").split("/")[-1])
def test_hash_sample_exact_size_submultiset_repeatable(spark, d):
    a = AL.repeatable_sample(spark.read.parquet(os.path.join(d, "app_actions.parquet")), n=500)
    first = a.toPandas()
    second = a.toPandas()
    raw = pdf(d, "app_actions")
    assert len(first) == min(500, len(raw))
    # Rows sharing action_id are whole copies, so multiplicity per action_id
    # decides whether the sample is a sub-multiset of the table.
    left = first["action_id"].value_counts()
    right = raw["action_id"].value_counts()
    assert all(right.get(k, 0) >= v for k, v in left.items())
    assert sorted(first["action_id"]) == sorted(second["action_id"])


def test_hash_sample_returns_all_rows_when_small(spark):
    df = spark.read.parquet(os.path.join(small(), "area_lookup.parquet"))
    assert AL.repeatable_sample(df, n=10_000).count() == df.count()


@pytest.mark.parametrize("d", data_dirs(), ids=lambda d: d.rstrip("/").split("/")[-1])
def test_stratified_split_counts_and_repeatable(spark, d):
    out = MD.churn_split(spark, d).toPandas()
    raw = pdf(d, "subscribers")
    assert len(out) == len(raw) and out["user_id"].is_unique
    for label, group in out.groupby("is_churned"):
        assert (group["split"] == "train").sum() == math.floor(0.8 * len(group))
    again = MD.churn_split(spark, d).toPandas()
    m = out.merge(again, on="user_id")
    assert (m["split_x"] == m["split_y"]).all()


def test_stratified_split_with_a_hot_stratum(spark):
    # One stratum holds most rows; the cut bucket is ranked alone.
    df = spark.range(0, 20011).select(F.col("id").alias("user_id"),
                                       F.when(F.col("id") % 10 == 0, 1).otherwise(0).alias("label"))
    from sightline.operators.models import exact_split
    out = exact_split(df, ["user_id"], 0.8, 7, strata="label", bits=6).groupBy("label", "split").count().toPandas()
    sizes = df.groupBy("label").count().toPandas().set_index("label")["count"]
    for label, n in sizes.items():
        got = out[(out.label == label) & (out.split == "train")]["count"].sum()
        assert got == math.floor(0.8 * n)


def test_gbt_importance_invariants(spark):
    out = MD.churn_importance(spark, small()).toPandas()
    assert (out["importance"] >= 0).all()
    assert abs(out["importance"].sum() - 1) < 1e-9
    assert sorted(out["rank"]) == list(range(1, len(out) + 1))
    assert "user_id" not in set(out["feature"]) and "masked_phone" not in set(out["feature"])


def test_gbt_auc_invariants(spark):
    out = MD.churn_prediction_auc(spark, small()).toPandas().set_index("metric")["value"]
    raw = pdf(small(), "subscribers")
    n_train = sum(math.floor(0.8 * len(g)) for _, g in raw.groupby("is_churned"))
    assert out["n_train"] == n_train and out["n_valid"] == len(raw) - n_train
    assert 0 <= out["auc"] <= 1 and out["baseline_auc"] == 0.5


def test_regression_metrics_invariants(spark):
    out = MD.spend_regression_metrics(spark, small()).toPandas().set_index("split")
    y = pdf(small(), "subscribers")["monthly_spend"].dropna()
    assert out.loc["train", "n"] == math.floor(0.8 * len(y))
    assert out["n"].sum() == len(y)
    assert (out[["mae", "rmse", "base_mae", "base_rmse"]] >= 0).all().all()


def test_ols_matches_numpy(spark):
    got = MD.spend_ols(spark, small()).toPandas().set_index("term")
    raw = pdf(small(), "subscribers")
    raw = raw[raw["monthly_spend"].notna()].copy()
    cols = ["age", "home_lat", "home_lon", "is_churned"]
    for c in cols:
        raw[c] = raw[c].astype(float).fillna(raw[c].astype(float).mean())
    p = raw["platform"].str.strip().str.lower().replace("", np.nan).fillna("nan")
    levels = sorted(p.unique())[1:]
    X = raw[cols].to_numpy(dtype=float)
    names = list(cols)
    for lv in levels:
        X = np.column_stack([X, (p == lv).astype(float)])
        names.append(f"platform_{lv}")
    keep = [i for i in range(X.shape[1]) if X[:, i].var() > 0]
    X = X[:, keep]
    names = [names[i] for i in keep]
    A = np.column_stack([X, np.ones(len(X))])
    coef, *_ = np.linalg.lstsq(A, raw["monthly_spend"].to_numpy(dtype=float), rcond=None)
    for name, b in zip(names + ["intercept"], coef):
        assert got.loc[name, "coef"] == pytest.approx(b, rel=1e-6, abs=1e-6)


def test_residual_diagnostics_shape(spark):
    row = MD.spend_ols_residuals(spark, small()).first()
    assert row["n"] > 0 and 0 <= row["ks_stat"] <= 1 and 0 <= row["ks_p"] <= 1
    assert row["jb"] == pytest.approx(row["n"] / 6 * (row["skew"] ** 2 + row["kurt"] ** 2 / 4))


def test_logit_per_class_rows(spark):
    out = MD.platform_logits(spark, small()).toPandas()
    raw = pdf(small(), "subscribers")
    p = raw["platform"].str.strip().str.lower()
    p = p[p.notna() & (p != "")]
    shares = p.value_counts() / len(p)
    classes = sorted(shares[shares >= 0.01].index)
    assert sorted(out["class"].unique()) == classes
    assert set(out["term"]) == {"age", "monthly_spend", "is_churned", "intercept"}
    assert ((out["p_value"] >= 0) & (out["p_value"] <= 1)).all()


def test_predictive_power_statuses(spark):
    out = MD.churn_predictive_power(spark, small()).toPandas()
    raw = pdf(small(), "subscribers")
    assert set(out["feature"]) == set(raw.columns) - {"user_id", "is_churned"}
    scored = out[out["status"] != "too_missing"]
    assert ((scored["score"] >= 0) & (scored["score"] <= 1)).all()
    assert set(out["status"]) <= {"strong", "selected", "dropped", "too_missing"}


def test_factor_table_rows(spark):
    out = MD.spend_factor_table(spark, small()).toPandas()
    assert set(out["feature"]) == set(MD.FACTORS)
    assert ((out["pps"] >= 0) & (out["pps"] <= 1)).all()


def test_profile_store_reads_back_overview(spark, tmp_path):
    df = spark.read.parquet(os.path.join(small(), "subscribers.parquet"))
    stored = write_profile_store(df, str(tmp_path / "store")).toPandas().sort_values("feature").reset_index(drop=True)
    raw = profile_overview(df).toPandas().sort_values("feature").reset_index(drop=True)
    pd.testing.assert_frame_equal(stored, raw, check_dtype=False)


def test_reports_cover_every_column(spark):
    one = RP.one_column_reports(spark, small()).toPandas()
    subs = pdf(small(), "subscribers")
    assert set(one[one.table_name == "subscribers"]["feature"]) == set(subs.columns)
    pairs = RP.pair_report(spark, small()).toPandas()
    assert {frozenset(p) for p in zip(pairs["a"], pairs["b"])} == {frozenset(p) for p in combinations(subs.columns, 2)}
    triples = RP.triple_report(spark, small()).toPandas()
    assert set(triples["measure"]) == {"amount", "session_seconds"}
    target = RP.churn_target_report(spark, small()).toPandas()
    assert set(target["predictor"]) == set(subs.columns) - {"is_churned"}


def test_grouped_quantiles_of_large_and_small_groups(spark):
    rng = np.random.default_rng(5)
    rows = pd.DataFrame({"g": ["large"] * 60_000 + ["ties"] * 30_000 + ["small"] * 3 + ["one"],
                         "x": np.concatenate([rng.lognormal(size=60_000), rng.integers(0, 4, 30_000), [1.0, 2.0, 4.0], [7.0]])})
    probs = [0.0, 0.05, 0.25, 0.5, 0.95, 1.0]
    got = grouped_quantiles(spark.createDataFrame(rows).repartition(7), ["g"], "x", probs).toPandas().set_index("g")["quantiles"]
    for g, x in rows.groupby("g")["x"]:
        np.testing.assert_allclose(got[g], np.quantile(x, probs), rtol=1e-12)


def test_grouped_quantiles_of_odd_values(spark):
    groups = {"negative": [-5.0, -0.0, 0.0, -7.5, 2.0], "copies": [3.0] * 7, "one infinite": [1.0, 2.0, 3.0, 4.0, float("inf")], "nulls": [None, 4.0, None, 8.0]}
    rows = [(g, v) for g, x in groups.items() for v in x] + [("only nulls", None)]
    got = {r[0]: r[1] for r in grouped_quantiles(spark.createDataFrame(rows, "g string, x double"), ["g"], "x", [0.25, 0.5]).collect()}
    assert set(got) == set(groups)  # a group without values has no quantiles
    for g, x in groups.items():
        np.testing.assert_allclose(got[g], np.quantile([v for v in x if v is not None], [0.25, 0.5]))
    assert grouped_quantiles(spark.createDataFrame([], "g string, x double"), ["g"], "x", [0.5]).count() == 0


def test_texts_are_paired_with_numbers_without_sorting_rows(spark):
    # Aggregates that keep objects or texts sort the rows once there are many groups, and large tables then spill.
    df = spark.createDataFrame([("a", 1.0, None), ("a", 3.0, "u"), (None, 5.0, "u"), ("b", float("nan"), "v")], "t string, x double, s string")
    out = pair_tables(df, ["t", "x"]).unionByName(pair_tables(df, ["x", "s"]))
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" not in plan and "ObjectHashAggregate" not in plan
    got = {(r["feature_1"], r["feature_2"], r["cell_1"], r["cell_2"]): (r["count"], r["min"], r["p50"], r["max"]) for r in out.collect()}
    assert got == {("t", "x", "a", None): (2, 1.0, 2.0, 3.0), ("t", "x", "nan", None): (1, 5.0, 5.0, 5.0),
                   ("x", "s", None, "nan"): (1, 1.0, 1.0, 1.0), ("x", "s", None, "u"): (2, 3.0, 4.0, 5.0)}


def test_multiclass_importance(spark):
    from sightline.functions.columns import norm
    from sightline.operators.models import gbt_importance_multiclass
    df = spark.read.parquet(os.path.join(small(), "subscribers.parquet"))
    preds = ["age", "monthly_spend", "is_churned", "device_name"]
    out = gbt_importance_multiclass(df, norm(F.col("platform")), preds, max_iter=5, depth=3).toPandas()
    assert set(out["feature"]) == set(preds)
    assert abs(out["importance"].sum() - 1) < 1e-9 and (out["importance"] >= 0).all()
