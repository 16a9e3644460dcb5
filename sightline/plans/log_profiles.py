"""Weekly profiles of the action log from stored profiles of its days."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.functions.dates import week_start
from sightline.session import checkpoint_dir
from sightline.sources.day_profiles import profile_of_spans, renew_day_profiles
from sightline.sources.tables import read_table

PROFILED = ["source", "action", "package_code", "platform", "device_name", "app_version", "props", "amount", "session_seconds"]


def weekly_log_profile(spark: SparkSession, sf_dir: str, root: str | None = None) -> DataFrame:
    """Profile of every log column and week.

    ``root`` holds the day profiles of earlier runs: only days that are new or have
    changed since are profiled again.  By default a new store is made.
    """
    root = root or f"{checkpoint_dir(spark)}/day-profiles-{uuid.uuid4().hex}"
    renew_day_profiles(read_table(spark, sf_dir, "app_actions"), root, "folder_date", "action_id", PROFILED)
    return profile_of_spans(spark, root, week_start(F.col("day")), "week_start")


def _profile_sql(column: str) -> str:
    if column in ("amount", "session_seconds"):
        x = f"CASE WHEN NOT isnan({column}) THEN {column} END" if column == "amount" else column
        return f"""SELECT week_start, '{column}' AS feature, count(*) AS count, count(DISTINCT {x}) AS "distinct", count(*) - count({x}) AS missing_null,
       count(*) FILTER ({x} = 0) AS missing_zero, count(*) FILTER ({x} < 0) AS missing_negative, 0 AS missing_empty,
       min({x})::DOUBLE AS min, max({x})::DOUBLE AS max, avg({x}) AS mean, stddev_samp({x}) AS std FROM a GROUP BY week_start"""
    return f"""SELECT week_start, '{column}' AS feature, count(*) AS count, count(DISTINCT {column}) AS "distinct", count(*) - count({column}) AS missing_null,
       count(*) FILTER ({column} = '0') AS missing_zero, 0 AS missing_negative, count(*) FILTER ({column} IN ('', '{{}}', '[]')) AS missing_empty,
       NULL::DOUBLE AS min, NULL::DOUBLE AS max, NULL::DOUBLE AS mean, NULL::DOUBLE AS std FROM a GROUP BY week_start"""


WEEKLY_LOG_PROFILE_SQL = ("WITH a AS (SELECT *, date_trunc('week', folder_date)::DATE AS week_start FROM "
                          "(SELECT DISTINCT ON (action_id) * FROM app_actions) WHERE folder_date IS NOT NULL)\n"
                          + "\nUNION ALL\n".join(map(_profile_sql, PROFILED)))
