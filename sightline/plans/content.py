"""Reports on content: what is previewed and played, and by whom.

Plays belong to a content item through ``action_items`` and to a category
through ``content_items``.  Actions are first reduced to one row per user and
item (or category), so neither a popular item nor a very active account sends
all of its actions to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sightline.functions.columns import blank_to, norm
from sightline.sources.tables import read_table


def _item_actions(spark: SparkSession, sf_dir: str, *steps: str) -> DataFrame:
    """(user_id, step, item_id) of every preview or play of a known item id, one row per action."""
    acts = (read_table(spark, sf_dir, "app_actions").select("action_id", "user_id", norm(F.col("action")).alias("step"))
            .filter(F.col("step").isin(*steps)).distinct())
    items = read_table(spark, sf_dir, "action_items").select("action_id", "item_id").filter("item_id IS NOT NULL")
    return acts.join(items, "action_id").drop("action_id")


def plays_by_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    """(user_id, cate, plays): plays of every user in every category."""
    per_item = (_item_actions(spark, sf_dir, "play").groupBy("user_id", "item_id").agg(F.count(F.lit(1)).alias("plays")))
    cates = (read_table(spark, sf_dir, "content_items").select("item_id", norm(F.col("cate")).alias("cate"))
             .filter("cate <> ''"))
    return per_item.join(cates, "item_id").groupBy("user_id", "cate").agg(F.sum("plays").alias("plays"))


def content_ranking(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Items ranked by plays within their category, with the share of previewing users who played them."""
    is_play = F.col("step") == "play"
    per_user = (_item_actions(spark, sf_dir, "preview", "play").groupBy("item_id", "user_id")
                .agg(F.count_if(is_play).alias("plays"), F.max(~is_play).alias("previewed")))
    played = F.col("plays") > 0
    per_item = per_user.groupBy("item_id").agg(
        F.sum("plays").alias("plays"), F.count_if("previewed").alias("preview_users"),
        F.count_if(played).alias("play_users"), F.count_if(played & F.col("previewed")).alias("_both"))
    items = read_table(spark, sf_dir, "content_items").select("item_id", "title", norm(F.col("cate")).alias("cate"))
    in_category = Window.partitionBy("cate")
    return (per_item.join(items, "item_id", "left").withColumn("cate", blank_to(F.col("cate"), "unknown"))
            .select("item_id", "title", "cate", "plays", "preview_users", "play_users",
                    F.try_divide("_both", "preview_users").alias("conversion"),
                    F.try_divide(F.col("plays"), F.sum("plays").over(in_category)).alias("share"),
                    F.row_number().over(in_category.orderBy(F.desc("plays"), "item_id")).alias("rank")))


_ITEM_ACTIONS_SQL = """acts AS (SELECT DISTINCT action_id, user_id, lower(trim(action)) AS step FROM app_actions),
ia AS (SELECT user_id, step, item_id FROM acts JOIN action_items USING (action_id)
       WHERE step IN ('preview', 'play') AND item_id IS NOT NULL)"""

CONTENT_RANKING_SQL = f"""
WITH {_ITEM_ACTIONS_SQL},
b AS (SELECT item_id, count(DISTINCT user_id) AS both_users FROM
      (SELECT item_id, user_id FROM ia WHERE step = 'play' INTERSECT SELECT item_id, user_id FROM ia WHERE step = 'preview') GROUP BY 1),
i AS (SELECT item_id, count(*) FILTER (step = 'play') AS plays, count(DISTINCT user_id) FILTER (step = 'preview') AS preview_users,
             count(DISTINCT user_id) FILTER (step = 'play') AS play_users FROM ia GROUP BY 1),
c AS (SELECT i.*, title, coalesce(nullif(lower(trim(cate)), ''), 'unknown') AS cate,
             coalesce(both_users, 0) * 1.0 / nullif(preview_users, 0) AS conversion
      FROM i LEFT JOIN b USING (item_id) LEFT JOIN content_items USING (item_id))
SELECT *, plays * 1.0 / nullif(sum(plays) OVER (PARTITION BY cate), 0) AS share,
       row_number() OVER (PARTITION BY cate ORDER BY plays DESC, item_id)::INT AS rank FROM c
"""


def interest_vs_plays(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much likelier users of an interest class are to play a category than all rated users."""
    scores = read_table(spark, sf_dir, "interest_scores")
    latest = scores.agg(F.max("snapshot_date").alias("snapshot_date"))
    interests = (scores.join(F.broadcast(latest), "snapshot_date", "left_semi")  # one row
                 .select("user_id", norm(F.col("cate")).alias("cate"), F.upper(F.trim("cls")).alias("cls"))
                 .dropna().distinct())
    rated = interests.select("user_id").distinct()
    plays = plays_by_category(spark, sf_dir)
    base = plays.join(rated, "user_id", "left_semi").groupBy("cate").agg(F.count(F.lit(1)).alias("_viewers"))
    n_rated = rated.agg(F.count(F.lit(1)).alias("_rated"))
    groups = (interests.join(plays, ["user_id", "cate"], "left").groupBy("cate", "cls")
              .agg(F.count(F.lit(1)).alias("users"), F.count("plays").alias("viewers"),
                   F.coalesce(F.sum("plays"), F.lit(0)).alias("plays")))
    return (groups.join(base, "cate", "left").crossJoin(F.broadcast(n_rated))
            .withColumn("view_rate", F.col("viewers") / F.col("users"))
            .withColumn("base_rate", F.coalesce("_viewers", F.lit(0)) / F.col("_rated"))
            .withColumn("lift", F.try_divide("view_rate", "base_rate")).drop("_viewers", "_rated"))


INTEREST_VS_PLAYS_SQL = f"""
WITH {_ITEM_ACTIONS_SQL},
p AS (SELECT user_id, lower(trim(cate)) AS cate, count(*) AS plays FROM ia JOIN content_items USING (item_id)
      WHERE step = 'play' AND trim(cate) <> '' GROUP BY ALL),
i AS (SELECT DISTINCT user_id, lower(trim(cate)) AS cate, upper(trim(cls)) AS cls FROM interest_scores
      WHERE snapshot_date = (SELECT max(snapshot_date) FROM interest_scores) AND cate IS NOT NULL AND cls IS NOT NULL),
b AS (SELECT cate, count(*) AS n FROM p WHERE user_id IN (SELECT user_id FROM i) GROUP BY cate),
r AS (SELECT count(DISTINCT user_id) AS rated FROM i),
g AS (SELECT cate, cls, count(*) AS users, count(plays) AS viewers, coalesce(sum(plays), 0) AS plays
      FROM i LEFT JOIN p USING (user_id, cate) GROUP BY ALL)
SELECT cate, cls, users, viewers, plays, viewers * 1.0 / users AS view_rate, coalesce(n, 0) * 1.0 / rated AS base_rate,
       view_rate / nullif(base_rate, 0) AS lift
FROM g LEFT JOIN b USING (cate) CROSS JOIN r
"""
