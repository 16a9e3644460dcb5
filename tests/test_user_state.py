"""The user table kept over a stream equals one batch run, whatever the order of arrival."""

import pandas as pd
from pyspark.sql import functions as F

from sightline.streaming import user_state as US

# Made-up actions: (action_id, user_id, day, hour in UTC, action, amount, platform, device).
ROWS = [(1, 7, 1, 1, "get_home", None, "iOS", "Phone A"), (2, 7, 1, 18, "Subscribe ", 10.0, " ", None), (3, 7, 3, 2, "renew", float("nan"), "WEB ", "Phone B"),
        (4, 7, 2, 5, "renew", 5.0, "Android", " "), (5, 8, 2, 6, "play", 9.0, None, None), (6, 7, 3, 2, "play", None, None, "Phone C")]


def log(spark, days):
    rows = spark.createDataFrame([r for r in ROWS if r[2] in days],
                                 "action_id long, user_id long, d int, h int, action string, amount double, platform string, device_name string")
    day = F.make_date(F.lit(2001), F.lit(1), F.col("d"))
    return rows.select("action_id", "user_id", day.alias("folder_date"), F.timestamp_seconds(F.unix_date(day) * 86400 + F.col("h") * 3600).alias("action_ts"),
                       "action", "amount", "platform", "device_name", F.when(F.col("amount") > 0, "P1").alias("package_code"))


def test_users_after_late_days_repeats_and_a_restart(spark, tmp_path):
    root, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    schema = log(spark, [1]).schema
    for day in (3, 1, 1, 2):  # the third day arrives first, the first one twice
        log(spark, [day]).coalesce(1).write.mode("append").parquet(f"{root}/2001/01/0{day}")
        got = US.refresh_user_state(spark, root, schema, out, ckpt)
    want = US.users_of(US.merge_states(US.action_states(log(spark, [1, 2, 3]))))
    got, want = (x.toPandas().sort_values("user_id").reset_index(drop=True) for x in (got, want))
    pd.testing.assert_frame_equal(got, want)
    seven, eight = got.to_dict("records")
    assert (seven["actions"], seven["active_days"], seven["paid"]) == (5, 3, 15.0)  # 18:00 UTC is the next local day, where action 4 also falls
    assert (seven["last_platform"], seven["last_device"], seven["last_package"]) == ("web", "Phone C", "P1")
    assert (eight["actions"], eight["paid"], eight["last_platform"]) == (1, 0.0, None)

    # A batch that runs again replaces its own result.
    last = max(int(p.name.split("=")[1]) for p in (tmp_path / "out" / "users").iterdir())
    US._add_actions(out)(log(spark, [2]), last)
    again = US.current_users(spark, out).toPandas().sort_values("user_id").reset_index(drop=True)
    pd.testing.assert_frame_equal(again, want)


def test_only_ids_of_the_same_days_are_read_again(spark, tmp_path):
    out = str(tmp_path)
    undated = log(spark, [2]).withColumn("folder_date", F.lit(None).cast("date"))
    for batch, rows in enumerate((log(spark, [1, 3]), log(spark, [2]), log(spark, [3]), undated, undated)):
        US._add_actions(out)(rows, batch)
    known = [[p.split("/ids/")[1] for p in US._known_ids(spark, f"{out}/ids", batch)] for batch in range(5)]
    assert known == [[], [], ["batch=0/folder_date=2001-01-03"], [], []]
    # Actions without a delivery day can't be told from those of earlier batches, so they count each time.
    assert {r["user_id"]: r["actions"] for r in US.current_users(spark, out).collect()} == {7: 7, 8: 3}


def test_only_the_columns_of_a_state_are_read(spark, tmp_path):
    # Made-up fault: the files hold numbers in a text column, which fails as soon as it is read.
    schema = log(spark, [1]).withColumn("props", F.lit("x")).schema
    log(spark, [1]).withColumn("props", F.lit(0.5)).coalesce(1).write.parquet(str(tmp_path / "in/2001/01/01"))
    got = US.refresh_user_state(spark, str(tmp_path / "in"), schema, str(tmp_path / "out"), str(tmp_path / "ckpt"))
    assert [(r["user_id"], r["actions"]) for r in got.collect()] == [(7, 2)]


def test_adding_states_equals_merging_them_all(spark):
    parts = [US.merge_states(US.action_states(log(spark, days))) for days in ([1, 3], [2])]
    added, merged = US.add_states(*parts), US.merge_states(parts[0].unionByName(parts[1]))
    assert added.columns == merged.columns
    got, want = (US.users_of(x).toPandas().sort_values("user_id").reset_index(drop=True) for x in (added, merged))
    pd.testing.assert_frame_equal(got, want)
