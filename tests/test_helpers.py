"""Small library helpers: filters, trims, binned aggregates, merges, ordering, sides, dates, text."""

import datetime as dt
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from conftest import data_root
from sightline.functions.dates import calendar_part, parse_with_strftime, strftime_to_spark, to_local
from sightline.functions.text import normalize_text, strip_accents, strip_accents_py
from sightline.operators.categorical import threshold_first
from sightline.operators.merge import all_features, drop_sparse, merge_tables, trailing_totals
from sightline.operators.numeric import binned_aggregate, nice_histogram, trim_by_range
from sightline.sources.profile_store import RawSide, StoredSide, open_side, write_profile_store
from sightline.sources.tables import filter_rows, preview, project, read_durations


def table(spark, name):
    return spark.read.parquet(os.path.join(data_root(), "sf0.001", f"{name}.parquet"))


def test_strftime_translation():
    assert strftime_to_spark("%Y-%m-%d %H:%M:%S") == "yyyy-MM-dd HH:mm:ss"
    assert strftime_to_spark("%Y/%m") == "yyyy/MM"
    assert strftime_to_spark("%dT%H") == "dd'T'HH"


def test_parse_and_calendar_parts(spark):
    df = spark.createDataFrame([("2024/04/07 23:30",), ("bad",)], "s string")
    ts = parse_with_strftime(F.col("s"), "%Y/%m/%d %H:%M")
    rows = df.select(ts.alias("t")).collect()
    assert rows[0]["t"] == dt.datetime(2024, 4, 7, 23, 30) and rows[1]["t"] is None
    local = df.select(to_local(ts, 7).alias("l")).filter(F.col("l").isNotNull())
    r = local.select(calendar_part(F.col("l"), "hour").alias("h"), calendar_part(F.col("l"), "weekday").alias("w")).first()
    assert (r["h"], r["w"]) == (6, 0)


def test_accents_and_text(spark):
    # Made-up place names for the test.
    df = spark.createDataFrame([("Đắk Lắk",), ("Thừa Thiên Huế",), ("  Hello, World! ",)], "s string")
    out = [r[0] for r in df.select(strip_accents(F.col("s"))).collect()]
    assert out[:2] == ["Dak Lak", "Thua Thien Hue"]
    assert strip_accents_py("Đắk Lắk") == "Dak Lak"
    assert df.select(normalize_text(F.col("s"))).collect()[2][0] == "hello world"


def test_filter_project_preview(spark):
    subs = table(spark, "subscribers")
    out = filter_rows(subs, equals={"is_churned": 1}, isin={"platform": ["iOS", "Android"]},
                      between={"age": (18, 30)})
    pdf = subs.toPandas()
    want = pdf[(pdf.is_churned == 1) & pdf.platform.isin(["iOS", "Android"]) & pdf.age.between(18, 30)]
    assert out.count() == len(want)
    assert project(subs, ["user_id"], ["age", "user_id"]).columns == ["user_id", "age"]
    first = preview(subs, 5, ["user_id"]).toPandas()
    assert list(first.user_id) == sorted(pdf.user_id)[:5]


def test_trim_by_range_inclusivity(spark):
    df = spark.createDataFrame([(float(i),) for i in range(10)], "x double")
    assert trim_by_range(df, F.col("x"), 2, 5, "both").count() == 4
    assert trim_by_range(df, F.col("x"), 2, 5, "neither").count() == 2
    assert trim_by_range(df, F.col("x"), None, 5, "right").count() == 6


def test_binned_aggregate_matches_histogram(spark):
    subs = table(spark, "subscribers")
    counts = nice_histogram(subs, F.col("age")).filter("count > 0").select("bin", "count").toPandas()
    agg = binned_aggregate(subs, F.col("age"), F.lit(1), "count").select("bin", "count").toPandas()
    pd.testing.assert_frame_equal(counts.reset_index(drop=True), agg.reset_index(drop=True), check_dtype=False)
    sums = binned_aggregate(subs, F.col("age"), F.col("age"), "sum").toPandas()
    assert sums["sum"].sum() == pytest.approx(subs.toPandas()["age"].sum())


def test_merges(spark):
    subs = table(spark, "subscribers").select("user_id", "age")
    acts = table(spark, "app_actions").groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    sparse = subs.select("user_id", F.lit(None).cast("int").alias("empty"))
    merged = all_features({"a": (subs, ["user_id"]), "b": (acts, ["user_id"]), "c": (sparse, ["user_id"]),
                           "d": (table(spark, "area_lookup"), ["location_id"])}, ["user_id"], first="a")
    assert merged.count() == subs.count()
    assert set(merged.columns) == {"user_id", "age", "n", "empty"}
    assert "empty" not in drop_sparse(merged, ["user_id"], 0.9).columns
    with pytest.raises(ValueError, match="location_id"):
        merge_tables({"a": subs, "d": table(spark, "area_lookup")}, ["location_id"])


def test_trailing_totals_inclusive_bounds(spark):
    daily = spark.createDataFrame([(1, dt.date(2024, 4, d), 1) for d in (1, 4, 11, 12)], "k int, day date, n int")
    out = trailing_totals(daily, "k", "day", ["n"], {"d07": 7}).toPandas().set_index("day")["n"]
    assert out[dt.date(2024, 4, 11)] == 2 and out[dt.date(2024, 4, 12)] == 2 and out[dt.date(2024, 4, 4)] == 2


def test_threshold_first_is_stable(spark):
    df = spark.createDataFrame([(0, 0.2), (1, 0.9), (2, 0.1), (3, 0.5)], "pos int, score double")
    assert [r.pos for r in threshold_first(df, "score", 0.45, "pos").collect()] == [1, 3, 0, 2]


def test_open_side_probes_store(spark, tmp_path):
    subs = table(spark, "subscribers")
    write_profile_store(subs, str(tmp_path / "store"))
    subs.write.parquet(str(tmp_path / "raw"))
    assert isinstance(open_side(spark, str(tmp_path / "store")), StoredSide)
    assert isinstance(open_side(spark, str(tmp_path / "raw")), RawSide)
    assert isinstance(open_side(spark, subs), RawSide)


def test_read_durations(spark, tmp_path):
    for d in ("d01", "d07", "d30"):
        spark.range(3).write.parquet(str(tmp_path / d))
    fam = read_durations(spark, str(tmp_path))
    assert sorted(fam) == ["d01", "d07", "d30"] and all(v.count() == 3 for v in fam.values())


def test_order_categories(spark):
    from sightline.operators.categorical import order_categories
    df = spark.createDataFrame([("x", 1), ("nan", 9), ("Others", 8), ("b", 5), ("a", 7)], "c string, n int")
    got = [r.c for r in order_categories(df, "c", ["b", "x"], by="n").collect()]
    assert got == ["b", "x", "a", "Others", "nan"]


def test_qq_points_against_normal(spark):
    from sightline.operators.models import normal_quantile, qq_points
    assert normal_quantile(0.975) == pytest.approx(1.959963985, abs=1e-8)
    assert normal_quantile(0.01) == pytest.approx(-2.326347874, abs=1e-8)
    df = spark.range(1, 1000).select(F.col("id").cast("double").alias("residuals"))
    out = qq_points(df, n_points=9).toPandas()
    assert len(out) == 9 and out["sample"].is_monotonic_increasing and out["theoretical"].is_monotonic_increasing


def test_bucket_permute_keeps_values_and_moves_them(spark):
    from sightline.operators.models import bucket_permute
    df = spark.range(0, 5000).select(F.col("id").alias("k"), (F.col("id") * 3).alias("v"))
    out = bucket_permute(df, "v", ["k"], rows_per_bucket=700).toPandas()
    assert len(out) == 5000 and sorted(out["v"]) == sorted(range(0, 15000, 3))
    assert (out["v"] != out["k"] * 3).mean() > 0.9


def test_permutation_importance_ranks_the_signal(spark):
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler
    from sightline.operators.models import permutation_importance
    # Made-up rows for the test: the label follows x, not noise.
    df = spark.range(0, 4000).select(
        F.col("id").alias("k"), (F.rand(3) * 2 - 1).alias("x"), (F.rand(4) * 2 - 1).alias("noise"))
    df = df.withColumn("label", (F.col("x") > 0).cast("double"))
    model = Pipeline(stages=[VectorAssembler(inputCols=["x", "noise"], outputCol="features"),
                             LogisticRegression()]).fit(df)
    out = permutation_importance(model, df, ["x", "noise"], ["k"]).toPandas().set_index("feature")
    assert out.loc["x", "importance_drop"] > 0.3 and abs(out.loc["noise", "importance_drop"]) < 0.05
