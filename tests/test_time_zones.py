"""Calendar queries give the same answer whatever the session time zone."""

import os

import pytest

from compare_frames import assert_same_rows, duckdb_result
from conftest import data_root
from sightline.plans import action_log as AL
from sightline.plans import subscriber_reports as SR

CASES = [
    (AL.weekly_action_counts, AL.WEEKLY_ACTION_COUNTS_SQL),
    (AL.local_day_hour_heat, AL.LOCAL_DAY_HOUR_HEAT_SQL),
    (AL.local_weekday_hour_activity, AL.LOCAL_WEEKDAY_HOUR_ACTIVITY_SQL),
    (AL.weekly_cohort_retention, AL.WEEKLY_COHORT_RETENTION_SQL),
    (SR.signup_month_profile, SR.SIGNUP_MONTH_PROFILE_SQL),
    (SR.psi_by_signup_period, SR.PSI_BY_SIGNUP_PERIOD_SQL),
]


@pytest.mark.parametrize("zone", ["America/Los_Angeles", "Asia/Ho_Chi_Minh"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_same_result_in_any_session_zone(spark, zone, fn, sql):
    d = os.path.join(data_root(), "sf0.001")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = fn(spark, d).toPandas()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert_same_rows(got, duckdb_result(d, sql), f"{fn.__name__} in {zone}")


def test_clamped_range_is_the_same_instant_in_any_zone(spark):
    from pyspark.sql import functions as F
    d = os.path.join(data_root(), "sf0.001")
    before = spark.conf.get("spark.sql.session.timeZone")
    rows = []
    for zone in ("UTC", "America/Los_Angeles", "Asia/Ho_Chi_Minh"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            r = AL.clamped_range_counts(spark, d).select(
                F.unix_seconds("from_ts").alias("f"), F.unix_seconds("to_ts").alias("t"),
                "rows_in_range", "actions_in_range").first()
            rows.append(tuple(r))
        finally:
            spark.conf.set("spark.sql.session.timeZone", before)
    assert rows[0] == rows[1] == rows[2]
