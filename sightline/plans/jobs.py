"""Jobs that write tables: per-user merges, trailing duration tables, JSON records."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.functions.columns import nan_free, norm
from sightline.operators import merge as MG
from sightline.session import checkpoint_dir
from sightline.sources.tables import one_copy_per_key, read_table

PAYING = ("subscribe", "renew")
# Trailing windows of the duration tables, in days before the day itself
# (d07 on 11 April covers 4–11 April).
DURATIONS = {"d01": 0, "d07": 7, "d30": 30}


def _scratch(spark: SparkSession, name: str) -> str:
    return f"{checkpoint_dir(spark)}/{name}/{uuid.uuid4().hex}"


def user_activity(actions: DataFrame) -> DataFrame:
    """Per user: actions, paid amount of subscribe/renew rows, latest action time (one copy per action)."""
    paying = norm(F.col("action")).isin(*PAYING)
    return (one_copy_per_key(actions).groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("actions"),
                 F.sum(F.when(paying, nan_free(F.col("amount")))).alias("paid"),
                 F.max("action_ts").alias("last_action_ts")))


def user_interests(scores: DataFrame) -> DataFrame:
    """Per user: distinct interest categories and the category with the highest score."""
    s = scores.dropDuplicates()
    best = F.min(F.when(F.col("score").isNotNull() & F.col("cate").isNotNull(),
                        F.struct((-F.col("score")).alias("ns"), F.col("cate").alias("c"))))
    return (s.groupBy("user_id")
            .agg(F.count_distinct("cate").alias("n_interests"), best.alias("_b"))
            .select("user_id", "n_interests", F.col("_b.c").alias("top_cate")))


def subscriber_activity_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Subscriber profiles merged with per-user activity and interests; near-empty columns dropped."""
    subs = read_table(spark, sf_dir, "subscribers").select("user_id", "age", "gender", "location_id", "is_churned")
    frames = {"subscribers": subs,
              "activity": user_activity(read_table(spark, sf_dir, "app_actions")),
              "interests": user_interests(read_table(spark, sf_dir, "interest_scores"))}
    merged = MG.merge_tables(frames, ["user_id"], "left")
    return MG.drop_sparse(merged, ["user_id"], 0.9)


SUBSCRIBER_ACTIVITY_MERGE_SQL = """
WITH d AS (SELECT DISTINCT ON (action_id) * FROM app_actions),
a AS (SELECT user_id, count(*) AS actions,
             sum(CASE WHEN lower(trim(action)) IN ('subscribe', 'renew') AND NOT isnan(amount) THEN amount END) AS paid,
             max(action_ts) AS last_action_ts FROM d GROUP BY user_id),
i0 AS (SELECT DISTINCT * FROM interest_scores),
i AS (SELECT user_id, count(DISTINCT cate) AS n_interests,
             arg_min(cate, (-score, cate)) FILTER (WHERE score IS NOT NULL AND cate IS NOT NULL) AS top_cate FROM i0 GROUP BY user_id)
SELECT s.user_id, s.age, s.gender, s.location_id, s.is_churned, a.actions, a.paid, a.last_action_ts, i.n_interests, i.top_cate
FROM subscribers s LEFT JOIN a USING (user_id) LEFT JOIN i USING (user_id)
"""


def daily_user_totals(actions: DataFrame) -> DataFrame:
    """One row per (user, day): actions, paying actions and paid amount (one copy per action)."""
    paying = norm(F.col("action")).isin(*PAYING)
    return (one_copy_per_key(actions).groupBy("user_id", "folder_date")
            .agg(F.count(F.lit(1)).alias("actions"), F.count_if(paying).alias("paying_actions"),
                 F.coalesce(F.sum(F.when(paying, nan_free(F.col("amount")))), F.lit(0.0)).alias("paid_amount")))


def write_duration_tables(actions: DataFrame, root: str, durations: dict[str, int] = DURATIONS,
                          mode: str = "errorifexists") -> DataFrame:
    """Write one table folder per duration under ``root``; return all of them read back."""
    daily = daily_user_totals(actions)
    spark = actions.sparkSession
    frames = []
    for name, k in durations.items():
        table = MG.trailing_totals(daily, "user_id", "folder_date", ["actions", "paying_actions", "paid_amount"], {name: k})
        table.write.mode(mode).parquet(f"{root}/{name}")
        frames.append(spark.read.parquet(f"{root}/{name}"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.select("duration", "user_id", "folder_date", F.col("actions").cast("bigint"),
                      F.col("paying_actions").cast("bigint"), "paid_amount")


def duration_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the d01 / d07 / d30 trailing tables of the action log in the shared folder."""
    return write_duration_tables(read_table(spark, sf_dir, "app_actions"), _scratch(spark, "durations"))


DURATION_TABLES_SQL = """
WITH d AS (SELECT DISTINCT ON (action_id) * FROM app_actions),
daily AS (SELECT user_id, folder_date, count(*) AS actions,
                 count(*) FILTER (WHERE lower(trim(action)) IN ('subscribe', 'renew')) AS paying_actions,
                 coalesce(sum(CASE WHEN lower(trim(action)) IN ('subscribe', 'renew') AND NOT isnan(amount) THEN amount END), 0.0) AS paid_amount
          FROM d GROUP BY ALL),
k AS (SELECT * FROM (VALUES ('d01', 0), ('d07', 7), ('d30', 30)) t(duration, k))
SELECT k.duration, a.user_id, a.folder_date, sum(b.actions) AS actions, sum(b.paying_actions) AS paying_actions,
       sum(b.paid_amount) AS paid_amount
FROM daily a CROSS JOIN k JOIN daily b ON b.user_id = a.user_id AND b.folder_date BETWEEN a.folder_date - k.k AND a.folder_date
GROUP BY ALL
"""


def write_json_records(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write a table as JSON lines (one object per row) and read it back with the same schema."""
    df.write.mode(mode).option("encoding", "UTF-8").json(path)
    return df.sparkSession.read.schema(df.schema).option("encoding", "UTF-8").json(path)


def area_records_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The area lookup written as JSON records and read back unchanged."""
    return write_json_records(read_table(spark, sf_dir, "area_lookup"), _scratch(spark, "records"))


AREA_RECORDS_ROUND_TRIP_SQL = "SELECT * FROM area_lookup"
