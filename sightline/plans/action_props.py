"""Typed action properties: the JSON text of the action log as a table."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.functions.columns import EMPTY_TEXTS
from sightline.session import checkpoint_dir
from sightline.sources.tables import read_table

NUMBER = r"(BIGINT|DOUBLE|FLOAT|DECIMAL\(\d+,\s*\d+\))"


def typed_props(actions: DataFrame) -> DataFrame:
    """(action_id, status, screen, pos, watched, note, malformed) of every action, each once.

    status is 'empty', 'parsed' or 'malformed'; only a JSON object with content
    is parsed.  A field that is absent or of another type is NULL.  A malformed
    text is kept as it is.
    """
    text = F.btrim(F.col("props"), F.lit(" \t\r\n"))
    # Within brackets, text after the end of the object makes the whole invalid or a second element.
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))

    def field(name: str) -> Column:
        return F.try_variant_get("json", f"$[0].{name}", "variant")

    def typed(name: str, kind: str, pattern: str) -> Column:
        return F.when(F.schema_of_variant(field(name)).rlike(f"^{pattern}$"),
                      F.try_variant_get("json", f"$[0].{name}", kind)).alias(name)

    is_object = text.startswith("{") & F.col("json").isNotNull() & F.try_variant_get("json", "$[1]", "variant").isNull()
    status = (F.when(text.isNull() | text.isin(*EMPTY_TEXTS), "empty").when(is_object, "parsed").otherwise("malformed"))
    rows = actions.select("action_id", "props").distinct().withColumn("json", wrapped).withColumn("status", status)
    rows = rows.withColumn("json", F.when(F.col("status") == "parsed", F.col("json")))
    return rows.select("action_id", "status", typed("screen", "string", "STRING"), typed("pos", "double", NUMBER),
                       typed("watched", "array<double>", f"ARRAY<({NUMBER}|VOID)>"), typed("note", "string", "STRING"),
                       F.when(F.col("status") == "malformed", F.col("props")).alias("malformed"))


def write_typed_props(actions: DataFrame, root: str) -> DataFrame:
    """Write the typed properties to ``root`` and return them as read back.

    Each status has its own folder, so ``status=parsed`` is the typed table and
    ``status=malformed`` the texts set aside.
    """
    typed_props(actions).write.partitionBy("status").parquet(root)
    return actions.sparkSession.read.schema(
        "action_id bigint, screen string, pos double, watched array<double>, note string, malformed string, status string").parquet(root)


def props_by_screen(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Use per screen from the typed properties of all actions, which are stored first."""
    props = write_typed_props(read_table(spark, sf_dir, "app_actions"), f"{checkpoint_dir(spark)}/action-props-{uuid.uuid4().hex}")
    screens = props.groupBy("status", "screen").agg(
        F.count(F.lit(1)).alias("actions"), F.avg("pos").alias("mean_pos"),
        F.coalesce(F.sum(F.size("watched")), F.lit(0)).alias("watched"), F.count("note").alias("notes"))
    watched = (props.select("status", "screen", F.explode("watched").alias("item")).distinct()
               .groupBy("status", "screen").agg(F.count("item").alias("watched_distinct")))
    same = screens["status"].eqNullSafe(watched["status"]) & screens["screen"].eqNullSafe(watched["screen"])
    return screens.join(watched, same, "left").select(
        screens["status"], screens["screen"], "actions", "mean_pos", "watched",
        F.coalesce("watched_distinct", F.lit(0)).alias("watched_distinct"), "notes")


PROPS_BY_SCREEN_SQL = r"""
WITH d AS (SELECT DISTINCT action_id, props, trim(props, E' \t\r\n') AS t FROM app_actions),
s AS (SELECT *, CASE WHEN t IS NULL OR t IN ('', '{}', '[]') THEN 'empty'
                     WHEN json_valid(t) AND t LIKE '{%' THEN 'parsed' ELSE 'malformed' END AS status FROM d),
j AS (SELECT action_id, status, CASE WHEN status = 'parsed' THEN t::JSON END AS j FROM s),
f AS (SELECT status, CASE WHEN json_type(j, '$.screen') = 'VARCHAR' THEN j ->> '$.screen' END AS screen,
             CASE WHEN json_type(j, '$.pos') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (j ->> '$.pos')::DOUBLE END AS pos,
             CASE WHEN json_type(j, '$.watched') = 'ARRAY' THEN (j -> '$.watched')::DOUBLE[] END AS watched,
             CASE WHEN json_type(j, '$.note') = 'VARCHAR' THEN j ->> '$.note' END AS note FROM j),
w AS (SELECT status, screen, count(DISTINCT x) AS n FROM (SELECT status, screen, unnest(watched) AS x FROM f) GROUP BY ALL),
g AS (SELECT status, screen, count(*) AS actions, avg(pos) AS mean_pos, coalesce(sum(len(watched)), 0) AS watched, count(note) AS notes FROM f GROUP BY ALL)
SELECT g.*, coalesce(n, 0) AS watched_distinct FROM g LEFT JOIN w ON w.status = g.status AND w.screen IS NOT DISTINCT FROM g.screen
"""
