"""Day-folder ingest, streaming jobs, lookup files, catalog binding and JSON records."""

import datetime as dt
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from conftest import data_root
from sightline.plans import ingest as IN
from sightline.plans import jobs as JB
from sightline.plans.action_props import typed_props
from sightline.sources import catalog as CT
from sightline.sources import lookups as LK
from sightline.sources.day_folders import day_path, read_day_folders
from sightline.streaming import action_streams as ST


def actions(spark):
    return spark.read.parquet(os.path.join(data_root(), "sf0.001", "app_actions.parquet"))


def write_days(df, root, days, drop_props=()):
    for day in days:
        part = df.filter(F.col("folder_date") == F.lit(day))
        if day in drop_props:
            part = part.drop("props")
        part.coalesce(1).write.mode("overwrite").parquet(day_path(root, day))


def all_days(df):
    return sorted(r[0] for r in df.select("folder_date").distinct().collect())


def frame(df, keys):
    return df.toPandas().sort_values(keys).reset_index(drop=True)


def test_day_folders_unite_missing_columns(spark, tmp_path):
    df = actions(spark)
    days = all_days(df)[:4]
    write_days(df, str(tmp_path), days, drop_props=(days[1],))
    out = read_day_folders(spark, str(tmp_path), days[0], days[-1] + dt.timedelta(days=3), schema=df.schema)
    assert out.count() == df.filter(F.col("folder_date").isin(days)).count()
    assert out.filter(F.col("folder_date") == F.lit(days[1])).filter(F.col("props").isNotNull()).count() == 0


def test_ingest_counts_rerun_and_resume(spark, tmp_path):
    df = actions(spark)
    days = all_days(df)
    write_days(df, str(tmp_path / "in"), days, drop_props=(days[2],))
    out = str(tmp_path / "out")
    mid = days[len(days) // 2]
    IN.ingest_days(spark, str(tmp_path / "in"), out, days[0], mid, df.schema)
    resumed = frame(IN.ingest_days(spark, str(tmp_path / "in"), out, days[0], days[-1], df.schema), ["folder_date"])
    again = frame(IN.ingest_days(spark, str(tmp_path / "in"), out, days[0], days[-1], df.schema), ["folder_date"])
    pd.testing.assert_frame_equal(resumed, again)
    once = str(tmp_path / "once")
    single = frame(IN.ingest_days(spark, str(tmp_path / "in"), once, days[0], days[-1], df.schema), ["folder_date"])
    pd.testing.assert_frame_equal(resumed, single)
    r = resumed
    assert (r["rows_read"] == r["duplicates_dropped"] + r["rows_quarantined"] + r["rows_written"]).all()
    assert r["rows_read"].sum() == df.count()
    clean = IN.clean_table(spark, out)
    assert clean.count() == r["rows_written"].sum()
    assert clean.groupBy("action_id").count().filter("count > 1").count() == 0


def test_ingest_sends_and_sorts_rows_once(spark, tmp_path):
    df = actions(spark)
    once = IN._one_copy_per_day(df, 3)
    assert once.count() == df.select("folder_date", "action_id").distinct().count()
    plan = once._jdf.queryExecution().executedPlan().toString()
    assert (plan.count("Exchange "), plan.count("Sort [")) == (1, 1), plan


def test_ingest_of_days_without_bad_or_without_good_rows(spark, tmp_path):
    df = actions(spark)
    days = all_days(df)[:2]
    # Made-up days: all actions of the first are valid, none of the second.
    action = F.when(F.col("folder_date") == F.lit(days[0]), "play").otherwise("unknown")
    for last in days:
        write_days(df.withColumn("action", action), str(tmp_path / "in"), [last])
        got = frame(IN.ingest_days(spark, str(tmp_path / "in"), str(tmp_path / "out"), days[0], last, df.schema), ["folder_date"])
    ids = [df.filter(F.col("folder_date") == F.lit(d)).select("action_id").distinct().count() for d in days]
    assert got[["rows_quarantined", "rows_written"]].values.tolist() == [[0, ids[0]], [ids[1], 0]]


def test_stream_funnel_equals_batch_after_restart(spark, tmp_path):
    df = actions(spark)
    days = all_days(df)
    root, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    write_days(df, root, days[:10])
    ST.stream_daily_funnel(spark, root, df.schema, out, ckpt)
    write_days(df, root, days[10:])
    got = ST.stream_daily_funnel(spark, root, df.schema, out, ckpt)
    keys = ["folder_date", "src", "step"]
    want = ST.daily_funnel_batch(df)
    pd.testing.assert_frame_equal(frame(got.select(*keys, "users"), keys),
                                  frame(want.select(*keys, "users"), keys), check_dtype=False)


def test_streams_count_a_day_that_arrives_last(spark, tmp_path):
    df = actions(spark)
    days = all_days(df)
    root = str(tmp_path / "in")
    for part in (days[1:], days[:1]):
        write_days(df, root, part)
        funnel = ST.stream_daily_funnel(spark, root, df.schema, str(tmp_path / "f"), str(tmp_path / "fc"), 5)
        revenue = ST.stream_revenue(spark, root, df.schema, str(tmp_path / "r"), str(tmp_path / "rc"), 5)
    for got, want, keys in ((funnel, ST.daily_funnel_batch(df), ["folder_date", "src", "step"]),
                            (revenue, ST.revenue_batch(df), ["folder_date", "package_code"])):
        pd.testing.assert_frame_equal(frame(got.select(*want.columns), keys), frame(want, keys), check_dtype=False)


def test_stream_revenue_counts_redelivered_actions_once(spark, tmp_path):
    df = actions(spark)
    days = all_days(df)
    root, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    write_days(df, root, days)
    ST.stream_revenue(spark, root, df.schema, out, ckpt, files_per_trigger=3)
    # Re-deliver the paying rows of the first day in a later file of that day's folder.
    first = df.filter((F.col("folder_date") == F.lit(days[0])) & F.lower(F.trim("action")).isin("subscribe", "renew"))
    first.coalesce(1).write.mode("append").parquet(day_path(root, days[0]))
    got = ST.stream_revenue(spark, root, df.schema, out, ckpt, files_per_trigger=3)
    keys = ["folder_date", "package_code"]
    want = ST.revenue_batch(df)
    pd.testing.assert_frame_equal(frame(got, keys), frame(want.select(*got.columns), keys), check_dtype=False)


def test_lookup_files_trimmed_and_typed(spark, tmp_path):
    # Made-up lookup rows with accents and padding for the test.
    (spark.createDataFrame([(" Hà Nội ", "Ha Noi"), ("Đà Nẵng", " Da Nang")], "a string, b string")
     .coalesce(1).write.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(str(tmp_path / "areas")))
    spark.createDataFrame([("0912", "Viettel", "0912xxx")], "a string, b string, c string").write.csv(str(tmp_path / "prefixes"))
    spark.createDataFrame([(1000000, "  KỸ SƯ")], "a bigint, b string").write.option("sep", "\t") \
        .option("ignoreLeadingWhiteSpace", False).csv(str(tmp_path / "occ"))
    out = LK.lookup_tables(spark, str(tmp_path / "areas"), str(tmp_path / "prefixes"), str(tmp_path / "occ")).toPandas()
    rows = set(map(tuple, out.to_numpy().tolist()))
    assert ("area", "Ha Noi", "Hà Nội") in rows and ("area", "Da Nang", "Đà Nẵng") in rows
    assert ("prefix", "0912xxx", "Viettel") in rows and ("occupation", "1000000", "KỸ SƯ") in rows


def test_catalog_binds_accented_file_names(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "nhom" / "sâu" / "bảng_một"))
    spark.range(5).write.parquet(str(tmp_path / "đường_dẫn.parquet"))
    tables, report = CT.load_database(spark, str(tmp_path), ["bang_mot", "duong_dan", "khong_co"])
    r = report.toPandas().set_index("table_name")
    assert r.loc["bang_mot", "row_count"] == 3 and r.loc["duong_dan", "row_count"] == 5
    assert not r.loc["khong_co", "found"] and set(tables) == {"bang_mot", "duong_dan"}


def test_json_records_round_trip(spark, tmp_path):
    df = spark.read.parquet(os.path.join(data_root(), "sf0.001", "area_lookup.parquet"))
    back = JB.write_json_records(df, str(tmp_path / "json"))
    assert back.schema == df.schema
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0


def test_cast_numeric_strict_raises_naming_column(spark):
    from sightline.operators.prepare import cast_numeric_strict, cast_report
    # Made-up values, one not numeric.
    df = spark.createDataFrame([(" 12 ",), ("3.5",), (None,), ("x",)], "v string")
    row = cast_report(df, "v").first()
    assert (row["n_non_null"], row["n_failed"], row["status"]) == (3, 1, "fail")
    with pytest.raises(ValueError, match="'v'"):
        cast_numeric_strict(df, "v")
    ok = cast_numeric_strict(df.filter("v <> 'x' OR v IS NULL"), "v")
    assert sorted(r[0] for r in ok.collect() if r[0] is not None) == [3.5, 12.0]


def test_refiling_its_own_result_moves_nothing(spark, tmp_path):
    log = actions(spark)
    once = IN.refile_late(log, str(tmp_path / "once"))
    moved = once.join(log.dropDuplicates(["action_id"]).select("action_id", F.col("folder_date").alias("was")), "action_id")
    assert moved.filter("folder_date <> was").count() > 0
    once = IN.refile_late(log, str(tmp_path / "once"))  # a restart replaces the result
    again = IN.refile_late(once, str(tmp_path / "again"))
    assert again.count() == log.select("action_id").distinct().count()
    assert again.exceptAll(once).isEmpty()


def test_malformed_properties_are_set_aside(spark):
    # Made-up texts: odd forms of JSON and texts that only look like it.
    texts = {1: ' {"screen": "home", "pos": 2.5, "note": 7} ', 2: '{"screen": 3, "watched": [1, 2, 2]}', 3: '{"screen": "home"',
             4: '{"a": 1} tail', 5: '{"a": 1}, {"b": 2}', 6: "[1]", 7: " {} ", 8: None, 9: '{"watched": ["x"], "pos": "4"}'}
    rows = {r["action_id"]: r for r in typed_props(spark.createDataFrame(list(texts.items()), "action_id long, props string")).collect()}
    assert {i: r["status"] for i, r in rows.items()} == {1: "parsed", 2: "parsed", 3: "malformed", 4: "malformed", 5: "malformed",
                                                         6: "malformed", 7: "empty", 8: "empty", 9: "parsed"}
    assert (rows[1]["screen"], rows[1]["pos"], rows[1]["note"]) == ("home", 2.5, None)
    assert (rows[2]["screen"], rows[2]["watched"]) == (None, [1, 2, 2])
    assert (rows[9]["watched"], rows[9]["pos"]) == (None, None)
    assert rows[4]["malformed"] == texts[4]
