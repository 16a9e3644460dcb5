"""Automatic reports on the subscriber table and the action log."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.functions.bins import nice_width_sql
from sightline.functions.columns import norm
from sightline.operators import report as R
from sightline.operators.pairs import pair_tables
from sightline.operators.rollup import triple_tables
from sightline.sources.tables import one_copy_per_key, read_table


def one_column_reports(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One-column report of every column of the subscriber table and of the action log."""
    subs = R.report_1d(read_table(spark, sf_dir, "subscribers")).withColumn("table_name", F.lit("subscribers"))
    acts = R.report_1d(read_table(spark, sf_dir, "app_actions")).withColumn("table_name", F.lit("app_actions"))
    return subs.unionByName(acts)


def pair_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Association of every pair of subscriber columns, dispatched by role."""
    return R.report_2d(read_table(spark, sf_dir, "subscribers"))


def triple_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Paid amount and session length summed by every pair of day / source / action / platform / version."""
    df = one_copy_per_key(read_table(spark, sf_dir, "app_actions"))
    dims = {"folder_date": F.col("folder_date").cast("string"), "source": norm(F.col("source")),
            "action": norm(F.col("action")), "platform": norm(F.col("platform")), "app_version": F.col("app_version")}
    return R.report_3d(df, ["amount", "session_seconds"], dims, period="folder_date")


LOG_MEASURES = ["amount", "session_seconds"]
LOG_CATEGORIES = ["folder_date", "source", "action", "package_code", "platform", "device_name", "app_version", "props"]


def action_triple_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Paid amount and session length by every pair of the action log's categories, with shares and daily change."""
    df = one_copy_per_key(read_table(spark, sf_dir, "app_actions"))
    return triple_tables(df.withColumn("folder_date", F.col("folder_date").cast("string")), LOG_MEASURES, LOG_CATEGORIES, period="folder_date")


def _triple_tables_sql() -> str:
    parts = [f"""SELECT '{m}' AS measure, '{a}' AS category_1, '{b}' AS category_2, {a}::VARCHAR AS value_1, {b} AS value_2, count(*) AS count,
       sum({m})::DOUBLE AS sum, avg({m}) AS mean, min({m})::DOUBLE AS min, max({m})::DOUBLE AS max
FROM d WHERE {a} IS NOT NULL AND {b} IS NOT NULL AND {m} IS NOT NULL AND NOT isnan({m}::DOUBLE) GROUP BY {a}, {b}"""
             for m in LOG_MEASURES for a, b in combinations(LOG_CATEGORIES, 2)]
    return "WITH d AS (SELECT DISTINCT ON (action_id) * FROM app_actions), t AS (\n" + "\nUNION ALL\n".join(parts) + """),
p AS (SELECT *, CASE WHEN category_1 = 'folder_date' THEN lag(sum) OVER (PARTITION BY measure, category_1, category_2, value_2 ORDER BY value_1) END AS prev,
             sum(sum) OVER (PARTITION BY measure, category_1, category_2, value_1) AS t1,
             sum(sum) OVER (PARTITION BY measure, category_1, category_2, value_2) AS t2 FROM t)
SELECT measure, category_1, category_2, value_1, value_2, count, sum, mean, min, max, sum / nullif(t1, 0) AS share_1, sum / nullif(t2, 0) AS share_2,
       sum - prev AS change, 100 * (sum - prev) / nullif(prev, 0) AS pct_change FROM p"""


ACTION_TRIPLE_TABLES_SQL = _triple_tables_sql()


def churn_target_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every subscriber column against churn, dispatched by predictor and target roles."""
    return R.report_on_target(read_table(spark, sf_dir, "subscribers"), "is_churned")


def subscriber_pair_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cross-tab, description per category or two-way histogram of every pair of subscriber columns."""
    return pair_tables(read_table(spark, sf_dir, "subscribers"))


def _pair_tables_sql() -> str:
    numbers = ["user_id", "age", "occupation_id", "location_id", "home_lat", "home_lon", "monthly_spend", "is_churned"]
    order = ["user_id", "masked_phone", "gender", "age", "occupation_id", "location_id", "home_lat", "home_lon", "signup_ts",
             "platform", "device_name", "monthly_spend", "is_churned"]
    texts = [c for c in order if c not in numbers]
    raw = ", ".join([f"CASE WHEN isnan({c}::DOUBLE) THEN NULL ELSE {c}::DOUBLE END AS {c}" for c in numbers]
                    + [f"coalesce({c}, 'nan') AS {c}" for c in texts if c != "signup_ts"] + ["strftime(signup_ts, '%Y-%m') AS signup_ts"])
    kept = ", ".join([*numbers, *(f"CASE WHEN {c} IN (SELECT {c} FROM t GROUP BY 1 ORDER BY count(*) DESC, {c} LIMIT 20) "
                                  f"THEN {c} ELSE 'Others' END AS {c}" for c in texts)])
    none = "NULL::DOUBLE AS mean, NULL::DOUBLE AS std, NULL::DOUBLE AS min, NULL::DOUBLE AS p25, NULL::DOUBLE AS p50, NULL::DOUBLE AS p75, NULL::DOUBLE AS max"
    parts = []
    for a, b in combinations(order, 2):
        head = f"SELECT '{a}' AS feature_1, '{b}' AS feature_2"
        if a in texts and b in texts:
            parts.append(f"{head}, 'text' AS kind, {a} AS cell_1, {b} AS cell_2, count(*) AS count, {none} FROM d GROUP BY ALL")
        elif a in numbers and b in numbers:
            width = [nice_width_sql(f"(max({c}) - min({c})) / least(20, count(DISTINCT {c}))") for c in (a, b)]
            cell = [f"greatest(floor({c} / w{i}) - floor(lo{i} / w{i}) - ({c} = hi{i} AND {c} / w{i} = floor({c} / w{i}))::INT, 0)::BIGINT::VARCHAR"
                    for i, c in enumerate((a, b))]
            parts.append(f"""{head}, 'number' AS kind, {cell[0]} AS cell_1, {cell[1]} AS cell_2, count(*) AS count, {none}
              FROM d, (SELECT {width[0]} AS w0, min({a}) AS lo0, max({a}) AS hi0, {width[1]} AS w1, min({b}) AS lo1, max({b}) AS hi1
                       FROM d WHERE {a} IS NOT NULL AND {b} IS NOT NULL) WHERE {a} IS NOT NULL AND {b} IS NOT NULL GROUP BY ALL""")
        else:
            x, t = (a, b) if a in numbers else (b, a)
            cells = f"{t} AS cell_1, NULL AS cell_2" if t == a else f"NULL AS cell_1, {t} AS cell_2"
            parts.append(f"""{head}, 'mixed' AS kind, {cells}, count(*) AS count, avg({x}) AS mean, stddev_samp(dx) AS std, min({x}) AS min,
              quantile_cont({x}, 0.25) AS p25, quantile_cont({x}, 0.5) AS p50, quantile_cont({x}, 0.75) AS p75, max({x}) AS max
              FROM (SELECT *, {x} - min({x}) OVER (PARTITION BY {t}) AS dx FROM d) WHERE {x} IS NOT NULL GROUP BY {t}""")
    return f"WITH t AS (SELECT {raw} FROM subscribers), d AS MATERIALIZED (SELECT {kept} FROM t)\n" + "\nUNION ALL ".join(parts)


SUBSCRIBER_PAIR_TABLES_SQL = _pair_tables_sql()
