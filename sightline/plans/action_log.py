"""Reports over the app action log (and profile tables joined to it).

The log is re-delivered: rows sharing an ``action_id`` are whole copies.
Reports that count actions filter first and then keep one copy per
``action_id``; filtering first is exact because copies are identical, and it
shrinks the de-duplication shuffle.  One load-test account holds a large
share of the rows, so per-user work is always pre-aggregated (partial
aggregation before the shuffle) before any per-user window or join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sightline.functions.columns import blank_to, nan_free, norm
from sightline.functions.dates import date_at, hour_at, utc_instant, week_start
from sightline.operators import categorical as C
from sightline.operators import crosstab as X
from sightline.operators import numeric as N
from sightline.operators import profile as P
from sightline.sources.tables import one_copy_per_key, read_table

PAYING = ("subscribe", "renew")
FUNNEL_STEPS = ("get_home", "preview", "subscribe")


def _raw(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "app_actions")


def _once(df: DataFrame, condition: Column | None = None) -> DataFrame:
    """Filter (when given), then one copy per action_id."""
    if condition is not None:
        df = df.filter(condition)
    return one_copy_per_key(df, "action_id")


def _act() -> Column:
    return norm(F.col("action"))


def _src(label: str = "unknown") -> Column:
    return blank_to(norm(F.col("source")), label)


# ------------------------------------------------------------ value counts

def source_value_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows per stored source value (NULL kept) with share and competition rank."""
    return C.value_counts(_raw(spark, sf_dir), "source")


SOURCE_VALUE_COUNTS_SQL = """
SELECT source AS value, count(*) AS count, count(*) * 1.0 / sum(count(*)) OVER () AS freq,
       rank() OVER (ORDER BY count(*) DESC)::INT AS rank FROM app_actions GROUP BY source
"""


def device_counts_collapsed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows per device name: top 9 kept, the rest 'Others', NULL and '' as one last 'nan' row."""
    d = F.col("device_name")
    return C.collapse_tail(_raw(spark, sf_dir), F.when(d != "", d), top_n=9)


DEVICE_COUNTS_COLLAPSED_SQL = """
WITH v AS (SELECT CASE WHEN device_name = '' THEN NULL ELSE device_name END AS value FROM app_actions),
c AS (SELECT value, count(*) AS n FROM v GROUP BY value),
r AS (SELECT value, n, row_number() OVER (ORDER BY n DESC, value) AS rk FROM c WHERE value IS NOT NULL),
lab AS (SELECT CASE WHEN rk <= 9 THEN value ELSE 'Others' END AS category, CASE WHEN rk <= 9 THEN 1 ELSE 2 END AS grp,
               CASE WHEN rk <= 9 THEN rk ELSE 0 END AS rk, n FROM r
        UNION ALL SELECT 'nan', 3, 0, n FROM c WHERE value IS NULL),
m AS (SELECT category, sum(n) AS count, min(grp) AS grp, min(rk) AS rk FROM lab GROUP BY category)
SELECT category, count, count * 1.0 / sum(count) OVER () AS share,
       row_number() OVER (ORDER BY grp, rk)::INT AS position FROM m
"""


def actions_per_user_percentiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Percentiles of the number of rows per user (distribution of category sizes)."""
    return C.count_percentiles(_raw(spark, sf_dir), "user_id")


ACTIONS_PER_USER_PERCENTILES_SQL = """
WITH c AS (SELECT user_id, count(*) AS n FROM app_actions GROUP BY user_id),
q AS (SELECT quantile_cont(n, [0.01, 0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99]) AS q, count(*) AS n_values FROM c)
SELECT p, q[i] AS value, n_values FROM q,
  (SELECT * FROM (VALUES (1, 0.01), (2, 0.05), (3, 0.1), (4, 0.25), (5, 0.5), (6, 0.75), (7, 0.9), (8, 0.95), (9, 0.99)) t(i, p))
"""


def platform_user_chart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Unique users per stored platform: top 8 + Others when over 10 values, NULL as 'nan', grand total."""
    df = _raw(spark, sf_dir).select("user_id", "platform")
    return C.chart_table(df, "platform", ["user_id"], max_cate=10)


PLATFORM_USER_CHART_SQL = """
WITH c AS (SELECT platform AS value, count(DISTINCT user_id) AS n FROM app_actions GROUP BY platform),
nv AS (SELECT count(*) AS nv FROM c),
r AS (SELECT value, n, row_number() OVER (ORDER BY n DESC, value) AS rk FROM c WHERE value IS NOT NULL),
lab AS (SELECT CASE WHEN nv <= 10 OR rk <= 8 THEN value ELSE 'Others' END AS category,
               CASE WHEN nv <= 10 OR rk <= 8 THEN 1 ELSE 2 END AS grp, n FROM r, nv
        UNION ALL SELECT 'nan', 3, n FROM c WHERE value IS NULL),
m AS (SELECT category, sum(n) AS count, min(grp) AS grp FROM lab GROUP BY category),
t AS (SELECT category, count, grp FROM m UNION ALL SELECT 'Total', sum(count), 4 FROM m)
SELECT category, count, count * 1.0 / (SELECT sum(count) FROM m) AS share,
       row_number() OVER (ORDER BY grp, count DESC, category)::INT AS position FROM t
"""


# ------------------------------------------------------------------ calendar

def weekly_action_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Actions per calendar week (Monday start) and normalised action type, empty weeks included."""
    df = _once(_raw(spark, sf_dir)).select(week_start(date_at(F.col("action_ts"))).alias("week_start"),
                                             _act().alias("act"))
    counts = df.groupBy("week_start", "act").agg(F.count(F.lit(1)).alias("count"))
    weeks = F.broadcast(df.agg(F.sequence(F.min("week_start"), F.max("week_start"), F.expr("INTERVAL 7 DAYS")).alias("w")))
    acts = df.select("act").distinct()
    grid = acts.crossJoin(weeks).select("act", F.explode("w").alias("week_start"))
    return (grid.join(counts, ["week_start", "act"], "left")
            .select("week_start", "act", F.coalesce("count", F.lit(0)).alias("count")))


WEEKLY_ACTION_COUNTS_SQL = """
WITH d AS (SELECT DISTINCT ON (action_id) action_id, action_ts, action FROM app_actions),
v AS (SELECT CAST(date_trunc('week', action_ts) AS DATE) AS week_start, lower(trim(action)) AS act FROM d),
c AS (SELECT week_start, act, count(*) AS n FROM v GROUP BY ALL),
w AS (SELECT CAST(unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY)) AS DATE) AS week_start FROM v),
a AS (SELECT DISTINCT act FROM v)
SELECT w.week_start, a.act, coalesce(c.n, 0) AS count FROM w CROSS JOIN a LEFT JOIN c USING (week_start, act)
"""


LOCAL_OFFSET_HOURS = 7


def local_day_hour_heat(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Actions by local (UTC+7) month, day of month and hour."""
    day = date_at(F.col("action_ts"), LOCAL_OFFSET_HOURS)
    hour = hour_at(F.col("action_ts"), LOCAL_OFFSET_HOURS)
    df = _once(_raw(spark, sf_dir))
    return (df.groupBy(F.month(day).alias("month"), F.dayofmonth(day).alias("day"), hour.alias("hour"))
            .agg(F.count(F.lit(1)).alias("count")))


LOCAL_DAY_HOUR_HEAT_SQL = """
WITH d AS (SELECT DISTINCT ON (action_id) action_id, action_ts + INTERVAL 7 HOUR AS l FROM app_actions)
SELECT month(l)::INT AS month, day(l)::INT AS day, hour(l)::INT AS hour, count(*) AS count FROM d GROUP BY ALL
"""


def local_weekday_hour_activity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Actions and distinct users by local (UTC+7) weekday (Monday = 0) and hour."""
    day = date_at(F.col("action_ts"), LOCAL_OFFSET_HOURS)
    hour = hour_at(F.col("action_ts"), LOCAL_OFFSET_HOURS)
    df = _once(_raw(spark, sf_dir))
    return (df.groupBy(F.weekday(day).alias("weekday"), hour.alias("hour"))
            .agg(F.count(F.lit(1)).alias("actions"), F.count_distinct("user_id").alias("users")))


LOCAL_WEEKDAY_HOUR_ACTIVITY_SQL = """
WITH d AS (SELECT DISTINCT ON (action_id) action_id, user_id, action_ts + INTERVAL 7 HOUR AS l FROM app_actions)
SELECT (isodow(l) - 1)::INT AS weekday, hour(l)::INT AS hour, count(*) AS actions, count(DISTINCT user_id) AS users
FROM d GROUP BY ALL
"""


# -------------------------------------------------------------- numerics

def session_box_by_platform(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Five-number summary and mean of session length per normalised platform (NULL kept)."""
    df = _once(_raw(spark, sf_dir))
    out = N.group_summary(df, F.col("session_seconds"), norm(F.col("platform")), "g")
    return out.select("g", F.col("count").alias("n"), "min", F.col("p25").alias("q1"), F.col("p50").alias("median"),
                      F.col("p75").alias("q3"), "max", "mean")


SESSION_BOX_BY_PLATFORM_SQL = """
WITH d AS (SELECT DISTINCT ON (action_id) action_id, platform, session_seconds::DOUBLE AS x FROM app_actions)
SELECT lower(trim(platform)) AS g, count(x) AS n, min(x) AS min, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
       quantile_cont(x, 0.75) AS q3, max(x) AS max, avg(x) AS mean FROM d GROUP BY 1
"""


def session_describe(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Full description of session length over every row of the log."""
    return N.describe(_raw(spark, sf_dir), F.col("session_seconds"))


SESSION_DESCRIBE_SQL = """
WITH v AS (SELECT session_seconds::DOUBLE AS x FROM app_actions),
a AS (SELECT count(*) AS count, count(x) AS non_null, avg(x) AS mean, stddev_samp(x) AS std,
             CASE WHEN count(x) >= 3 THEN skewness(x) END AS skew, CASE WHEN count(x) >= 4 THEN kurtosis(x) END AS kurt,
             min(x) AS min, max(x) AS max,
             quantile_cont(x, [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]) AS q FROM v),
m AS (SELECT x AS mode FROM v WHERE x IS NOT NULL GROUP BY x ORDER BY count(*) DESC, x LIMIT 1),
b AS (SELECT avg(abs(x - a.mean)) AS mad, avg(CASE WHEN x >= a.q[1] AND x <= a.q[7] THEN x END) AS tr_mean FROM v, a)
SELECT count, non_null, 1 - non_null * 1.0 / count AS null_share, mean, tr_mean, std, skew, kurt, min, max, mode, mad,
       q[5] - q[3] AS iqr, q[1] AS p1, q[2] AS p5, q[3] AS p25, q[4] AS p50, q[5] AS p75, q[6] AS p95, q[7] AS p99
FROM a, b LEFT JOIN m ON true
"""

APPROX_ACCURACY = 10000


def session_percentiles_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All 99 whole percentiles of session length from a mergeable quantile sketch.

    ``percentile_approx`` with accuracy 10 000 keeps the rank error under
    n / 10 000, well inside one per mille, and returns stored values only.
    """
    probs = [i / 100 for i in range(1, 100)]
    df = _raw(spark, sf_dir)
    agg = df.agg(F.percentile_approx(F.col("session_seconds").cast("double"),
                                     F.array(*[F.lit(p) for p in probs]), APPROX_ACCURACY).alias("q"))
    return agg.select(F.inline(F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("p"), F.col("q").alias("value"))))


def action_log_overview_lite(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lite overview of every column of the action log."""
    return P.overview_lite(_raw(spark, sf_dir))


def action_log_overview_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Overview of every action-log column with approximate distinct counts."""
    return P.overview_approx(_raw(spark, sf_dir))


def raw_table_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whole-row duplicates of the raw action log, interest scores and province indicators."""
    frames = [P.duplicate_rows(read_table(spark, sf_dir, t), t)
              for t in ("app_actions", "interest_scores", "province_indicators")]
    return frames[0].unionByName(frames[1]).unionByName(frames[2])


RAW_TABLE_DUPLICATES_SQL = """
SELECT table_name, rows, distinct_rows, rows - distinct_rows AS duplicates FROM (
SELECT 'app_actions' AS table_name, (SELECT count(*) FROM app_actions) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM app_actions)) AS distinct_rows
UNION ALL SELECT 'interest_scores', (SELECT count(*) FROM interest_scores), (SELECT count(*) FROM (SELECT DISTINCT * FROM interest_scores))
UNION ALL SELECT 'province_indicators', (SELECT count(*) FROM province_indicators),
                 (SELECT count(*) FROM (SELECT DISTINCT * FROM province_indicators)))
"""


def candidate_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shortest leading column run that identifies rows, for the log, interests and subscribers."""
    frames = [P.candidate_key(read_table(spark, sf_dir, t), t) for t in ("app_actions", "interest_scores", "subscribers")]
    return frames[0].unionByName(frames[1]).unionByName(frames[2])


# ----------------------------------------------------------------- crosses

def source_action_crosstab(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Source × action over every row, each side collapsed to its top 5 + Others, with Total rows."""
    df = _raw(spark, sf_dir)
    return X.crosstab_topn(df, blank_to(norm(F.col("source")), "nan"), blank_to(norm(F.col("action")), "nan"), 5, 5)


SOURCE_ACTION_CROSSTAB_SQL = """
WITH b AS (SELECT CASE WHEN source IS NULL OR lower(trim(source)) = '' THEN 'nan' ELSE lower(trim(source)) END AS c1,
                  CASE WHEN action IS NULL OR lower(trim(action)) = '' THEN 'nan' ELSE lower(trim(action)) END AS c2 FROM app_actions),
t1 AS (SELECT c1 FROM b GROUP BY c1 ORDER BY count(*) DESC, c1 LIMIT 5),
t2 AS (SELECT c2 FROM b GROUP BY c2 ORDER BY count(*) DESC, c2 LIMIT 5),
r AS (SELECT CASE WHEN c1 IN (SELECT c1 FROM t1) THEN c1 ELSE 'Others' END AS c1,
             CASE WHEN c2 IN (SELECT c2 FROM t2) THEN c2 ELSE 'Others' END AS c2 FROM b),
n AS (SELECT count(*) AS n FROM r),
d AS (SELECT c1, c2, count(*) AS count FROM r GROUP BY ALL)
SELECT c1, c2, count, count * 1.0 / n AS freq, count * 1.0 / sum(count) OVER (PARTITION BY c1) AS share_c1 FROM d, n
UNION ALL
SELECT 'Total', c2, sum(count), sum(count) * 1.0 / any_value(n), sum(count) * 1.0 / any_value(n) FROM d, n GROUP BY c2
"""


def platform_action_margins(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Platform × action counts with Total row/column and row, column and overall percentages."""
    df = _once(_raw(spark, sf_dir))
    m = X.margins(df, blank_to(norm(F.col("platform")), "nan"), blank_to(_act(), "nan"))
    return m.select("c1", "c2", "count", (100 * F.col("count") / F.col("row_total")).alias("pct_row"),
                    (100 * F.col("count") / F.col("col_total")).alias("pct_col"),
                    (100 * F.col("count") / F.col("grand")).alias("pct_total"))


PLATFORM_ACTION_MARGINS_SQL = """
WITH d AS (SELECT DISTINCT ON (action_id) * FROM app_actions),
b AS (SELECT CASE WHEN platform IS NULL OR lower(trim(platform)) = '' THEN 'nan' ELSE lower(trim(platform)) END AS c1,
             CASE WHEN action IS NULL OR lower(trim(action)) = '' THEN 'nan' ELSE lower(trim(action)) END AS c2 FROM d),
cube_ AS (SELECT coalesce(c1, 'Total') AS c1, coalesce(c2, 'Total') AS c2, count(*) AS count FROM b GROUP BY CUBE (c1, c2))
SELECT c1, c2, count,
  100.0 * count / max(CASE WHEN c2 = 'Total' THEN count END) OVER (PARTITION BY c1) AS pct_row,
  100.0 * count / max(CASE WHEN c1 = 'Total' THEN count END) OVER (PARTITION BY c2) AS pct_col,
  100.0 * count / max(CASE WHEN c1 = 'Total' AND c2 = 'Total' THEN count END) OVER () AS pct_total
FROM cube_
"""


def session_by_source(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Session length described per source: top 4 sources, Others, and All."""
    df = _once(_raw(spark, sf_dir)).select(blank_to(norm(F.col("source")), "nan").alias("category"),
                                             F.col("session_seconds").cast("double").alias("x"))
    df = X.top_or_others(df, "category", 4)
    q = F.percentile(F.col("x"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    out = (df.rollup("category")
           .agg(F.count(F.lit(1)).alias("rows"), F.count("x").alias("count"), F.avg("x").alias("mean"),
                F.stddev_samp("x").alias("std"), F.min("x").alias("min"), q.alias("q"), F.max("x").alias("max"),
                F.grouping("category").alias("_g")))
    return out.select(F.when(F.col("_g") == 1, F.lit("All")).otherwise(F.col("category")).alias("category"),
                      "rows", "count", "mean", "std", "min", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"),
                      F.col("q")[2].alias("p75"), "max")


SESSION_BY_SOURCE_SQL = """
WITH d AS (SELECT DISTINCT ON (action_id) * FROM app_actions),
b AS (SELECT CASE WHEN source IS NULL OR lower(trim(source)) = '' THEN 'nan' ELSE lower(trim(source)) END AS c,
             session_seconds::DOUBLE AS x FROM d),
t AS (SELECT c FROM b GROUP BY c ORDER BY count(*) DESC, c LIMIT 4),
r AS (SELECT CASE WHEN c IN (SELECT c FROM t) THEN c ELSE 'Others' END AS category, x FROM b
      UNION ALL SELECT 'All', x FROM b)
SELECT category, count(*) AS rows, count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max
FROM r GROUP BY category
"""


# ---------------------------------------------------------------- revenue

def daily_package_revenue_change(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Revenue per day and package with share of the day and change from the previous day."""
    df = _once(_raw(spark, sf_dir), _act().isin(*PAYING))
    agg = (df.groupBy("folder_date", "package_code")
           .agg(F.coalesce(F.sum(nan_free(F.col("amount"))), F.lit(0.0)).alias("revenue")))
    out = X.change_by_period(agg, "folder_date", "package_code", "revenue")
    return out.select("folder_date", "package_code", "revenue", "share", "prev_revenue", "change", "pct_change")


DAILY_PACKAGE_REVENUE_CHANGE_SQL = """
WITH d AS (SELECT DISTINCT ON (action_id) * FROM app_actions WHERE lower(trim(action)) IN ('subscribe', 'renew')),
a AS (SELECT folder_date, package_code, coalesce(sum(CASE WHEN isnan(amount) THEN NULL ELSE amount END), 0.0) AS revenue
      FROM d GROUP BY ALL),
s AS (SELECT a.*, CASE WHEN sum(revenue) OVER (PARTITION BY folder_date) = 0 THEN NULL
                       ELSE revenue / sum(revenue) OVER (PARTITION BY folder_date) END AS share FROM a)
SELECT s.folder_date, s.package_code, s.revenue, s.share, p.revenue AS prev_revenue, s.revenue - p.revenue AS change,
       CASE WHEN p.revenue IS NULL OR p.revenue = 0 THEN NULL ELSE 100 * (s.revenue - p.revenue) / p.revenue END AS pct_change
FROM s LEFT JOIN a p ON p.package_code IS NOT DISTINCT FROM s.package_code AND p.folder_date = s.folder_date - 1
"""

FUNNEL_DAY = "2024-04-10"


def funnel_of_day(spark: SparkSession, sf_dir: str, day: str = FUNNEL_DAY) -> DataFrame:
    """Distinct users per acquisition source at get_home → preview → subscribe on one day."""
    steps = F.array(*[F.lit(s) for s in FUNNEL_STEPS])
    df = (_raw(spark, sf_dir).filter(F.col("folder_date") == F.lit(day).cast("date"))
          .select(_src().alias("src"), _act().alias("step"), "user_id")
          .filter(F.col("step").isin(*FUNNEL_STEPS)))
    users = df.groupBy("src", "step").agg(F.count_distinct("user_id").alias("users"))
    grid = df.select("src").distinct().select("src", F.posexplode(steps).alias("pos", "step"))
    w = Window.partitionBy("src").orderBy("step_no")
    prev = F.lag("users").over(w)
    return (grid.join(users, ["src", "step"], "left")
            .select("src", "step", (F.col("pos") + 1).cast("int").alias("step_no"),
                    F.coalesce("users", F.lit(0)).alias("users"))
            .withColumn("share_of_previous", F.when(prev > 0, F.col("users") / prev)))


FUNNEL_OF_DAY_SQL = """
WITH b AS (SELECT CASE WHEN source IS NULL OR lower(trim(source)) = '' THEN 'unknown' ELSE lower(trim(source)) END AS src,
                  lower(trim(action)) AS step, user_id FROM app_actions
           WHERE folder_date = DATE '2024-04-10' AND lower(trim(action)) IN ('get_home', 'preview', 'subscribe')),
u AS (SELECT src, step, count(DISTINCT user_id) AS users FROM b GROUP BY ALL),
g AS (SELECT DISTINCT b.src, s.step, s.step_no FROM b,
      (VALUES ('get_home', 1), ('preview', 2), ('subscribe', 3)) s(step, step_no)),
j AS (SELECT g.src, g.step, g.step_no::INT AS step_no, coalesce(u.users, 0) AS users FROM g LEFT JOIN u USING (src, step))
SELECT *, CASE WHEN lag(users) OVER (PARTITION BY src ORDER BY step_no) > 0
               THEN users * 1.0 / lag(users) OVER (PARTITION BY src ORDER BY step_no) END AS share_of_previous FROM j
"""


def revenue_by_package_source_day(spark: SparkSession, sf_dir: str, start: str = "2024-04-23",
                                  end: str = "2024-04-30") -> DataFrame:
    """Revenue and payments per day, package and source over a date range."""
    cond = (F.col("folder_date").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
            & _act().isin(*PAYING))
    df = _once(_raw(spark, sf_dir), cond)
    return (df.groupBy("folder_date", "package_code", _src().alias("src"))
            .agg(F.coalesce(F.sum(nan_free(F.col("amount"))), F.lit(0.0)).alias("revenue"),
                 F.count(F.lit(1)).alias("payments")))


REVENUE_BY_PACKAGE_SOURCE_DAY_SQL = """
WITH d AS (SELECT DISTINCT ON (action_id) * FROM app_actions
           WHERE folder_date BETWEEN DATE '2024-04-23' AND DATE '2024-04-30' AND lower(trim(action)) IN ('subscribe', 'renew'))
SELECT folder_date, package_code,
       CASE WHEN source IS NULL OR lower(trim(source)) = '' THEN 'unknown' ELSE lower(trim(source)) END AS src,
       coalesce(sum(CASE WHEN isnan(amount) THEN NULL ELSE amount END), 0.0) AS revenue, count(DISTINCT action_id) AS payments
FROM d GROUP BY ALL
"""


def new_and_renewing_users(spark: SparkSession, sf_dir: str, start: str = "2024-04-24",
                           end: str = "2024-04-30") -> DataFrame:
    """Per day of a range (every day present): distinct subscribing and renewing users."""
    df = (_raw(spark, sf_dir)
          .filter(F.col("folder_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
          .select("folder_date", "user_id", _act().alias("act")).filter(F.col("act").isin(*PAYING)))
    counts = df.groupBy("folder_date").agg(
        F.count_distinct(F.when(F.col("act") == "subscribe", F.col("user_id"))).alias("new_users"),
        F.count_distinct(F.when(F.col("act") == "renew", F.col("user_id"))).alias("renew_users"))
    days = df.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("folder_date"))
    return (days.join(counts, "folder_date", "left")
            .select("folder_date", F.coalesce("new_users", F.lit(0)).alias("new_users"),
                    F.coalesce("renew_users", F.lit(0)).alias("renew_users")))


NEW_AND_RENEWING_USERS_SQL = """
WITH days AS (SELECT CAST(unnest(generate_series(DATE '2024-04-24', DATE '2024-04-30', INTERVAL 1 DAY)) AS DATE) AS folder_date),
b AS (SELECT folder_date, user_id, lower(trim(action)) AS act FROM app_actions)
SELECT days.folder_date,
  (SELECT count(DISTINCT user_id) FROM b WHERE b.folder_date = days.folder_date AND act = 'subscribe') AS new_users,
  (SELECT count(DISTINCT user_id) FROM b WHERE b.folder_date = days.folder_date AND act = 'renew') AS renew_users
FROM days
"""


def ios_vs_android(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Activity, payment and session length of iOS versus Android users."""
    p = norm(F.col("platform"))
    df = _once(_raw(spark, sf_dir), p.isin("ios", "android"))
    paying = _act().isin(*PAYING)
    s = F.col("session_seconds").cast("double")
    ok_s = F.when(s >= 0, s)
    agg = (df.groupBy(p.alias("p"))
           .agg(F.count_distinct("user_id").alias("users"), F.count(F.lit(1)).alias("actions"),
                F.count_distinct(F.when(paying, F.col("user_id"))).alias("paying_users"),
                F.coalesce(F.sum(F.when(paying, nan_free(F.col("amount")))), F.lit(0.0)).alias("revenue"),
                F.avg(ok_s).alias("mean_session"), F.percentile(ok_s, F.lit(0.5)).alias("median_session")))
    return agg.select("p", "users", "actions", (F.col("actions") / F.col("users")).alias("actions_per_user"),
                      "paying_users", (F.col("paying_users") / F.col("users")).alias("conversion"),
                      "revenue", "mean_session", "median_session")


IOS_VS_ANDROID_SQL = """
WITH d AS (SELECT DISTINCT ON (action_id) * FROM app_actions WHERE lower(trim(platform)) IN ('ios', 'android')),
b AS (SELECT lower(trim(platform)) AS p, user_id, lower(trim(action)) IN ('subscribe', 'renew') AS paying,
             CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount,
             CASE WHEN session_seconds >= 0 THEN session_seconds::DOUBLE END AS s FROM d)
SELECT p, count(DISTINCT user_id) AS users, count(*) AS actions, count(*) * 1.0 / count(DISTINCT user_id) AS actions_per_user,
       count(DISTINCT CASE WHEN paying THEN user_id END) AS paying_users,
       count(DISTINCT CASE WHEN paying THEN user_id END) * 1.0 / count(DISTINCT user_id) AS conversion,
       coalesce(sum(CASE WHEN paying THEN amount END), 0.0) AS revenue, avg(s) AS mean_session, quantile_cont(s, 0.5) AS median_session
FROM b GROUP BY p
"""

REQUESTED_RANGE = ("2024-03-01 00:00:00", "2024-04-15 00:00:00")


def clamped_range_counts(spark: SparkSession, sf_dir: str, start: str = REQUESTED_RANGE[0],
                         end: str = REQUESTED_RANGE[1]) -> DataFrame:
    """Clamp a requested time range to the log's own first/last timestamps and count rows inside."""
    df = _raw(spark, sf_dir)
    bounds = F.broadcast(df.agg(F.greatest(utc_instant(start), F.min("action_ts")).alias("from_ts"),
                                F.least(utc_instant(end), F.max("action_ts")).alias("to_ts")))
    inside = df.crossJoin(bounds).filter(F.col("action_ts").between(F.col("from_ts"), F.col("to_ts")))
    counts = inside.agg(F.count(F.lit(1)).alias("rows_in_range"), F.count_distinct("action_id").alias("actions_in_range"))
    return bounds.crossJoin(counts)


CLAMPED_RANGE_COUNTS_SQL = """
WITH b AS (SELECT greatest(TIMESTAMPTZ '2024-03-01 00:00:00+00', min(action_ts)) AS from_ts,
                  least(TIMESTAMPTZ '2024-04-15 00:00:00+00', max(action_ts)) AS to_ts FROM app_actions)
SELECT from_ts, to_ts, count(a.action_id) AS rows_in_range, count(DISTINCT a.action_id) AS actions_in_range
FROM b LEFT JOIN app_actions a ON a.action_ts BETWEEN b.from_ts AND b.to_ts GROUP BY from_ts, to_ts
"""

SAMPLE_SIZE = 10000
SAMPLE_SEED = 212


def repeatable_sample(df: DataFrame, n: int = SAMPLE_SIZE, seed: int = SAMPLE_SEED) -> DataFrame:
    """Exactly min(n, rows) rows chosen by a seeded hash of the whole row.

    Two steps keep it scalable: the n-th smallest hash is found from a
    single-column top-n (per-partition top-n merged), then only rows at or
    under that hash are sorted and cut to n.  Copies of a row share a hash, so
    the result is always a sub-multiset of the input.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns])
    hashed = df.withColumn("_h", h)
    cut = F.broadcast(hashed.select("_h").orderBy("_h").limit(n).agg(F.max("_h").alias("_cut")))
    kept = hashed.crossJoin(cut).filter(F.col("_h") <= F.col("_cut"))
    return kept.orderBy("_h", *df.columns).limit(n).drop("_h", "_cut")


def action_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A repeatable sample of 10 000 action-log rows (all rows when the log is smaller)."""
    return repeatable_sample(_raw(spark, sf_dir))


# ------------------------------------------------------------- interests

def interest_class_shares(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Users per interest category and affinity class on the latest snapshot, wide with shares."""
    df = read_table(spark, sf_dir, "interest_scores")
    latest = F.broadcast(df.agg(F.max("snapshot_date").alias("_d")))
    kept = (df.crossJoin(latest).filter(F.col("snapshot_date") == F.col("_d"))
            .select("cate", F.upper(F.trim("cls")).alias("cls"), "user_id")
            .filter(F.col("cate").isNotNull() & F.col("cls").isNotNull()))
    counts = kept.groupBy("cate", "cls").agg(F.count_distinct("user_id").alias("num_user"))
    wide = counts.groupBy("cate").pivot("cls", ["HIGH", "MEDIUM", "LOW"]).agg(F.first("num_user"))
    n = {k: F.coalesce(F.col(k.upper()), F.lit(0)).cast("bigint") for k in ("high", "medium", "low")}
    total = n["high"] + n["medium"] + n["low"]
    return wide.select("cate", *[v.alias(f"n_{k}") for k, v in n.items()], total.alias("total"),
                       *[F.try_divide(v, total).alias(f"share_{k}") for k, v in n.items()])


INTEREST_CLASS_SHARES_SQL = """
WITH k AS (SELECT cate, upper(trim(cls)) AS cls, user_id FROM interest_scores
           WHERE snapshot_date = (SELECT max(snapshot_date) FROM interest_scores) AND cate IS NOT NULL AND cls IS NOT NULL),
c AS (SELECT cate, count(DISTINCT user_id) FILTER (WHERE cls = 'HIGH') AS n_high,
             count(DISTINCT user_id) FILTER (WHERE cls = 'MEDIUM') AS n_medium,
             count(DISTINCT user_id) FILTER (WHERE cls = 'LOW') AS n_low FROM k GROUP BY cate)
SELECT cate, n_high, n_medium, n_low, n_high + n_medium + n_low AS total,
       CASE WHEN n_high + n_medium + n_low = 0 THEN NULL ELSE n_high * 1.0 / (n_high + n_medium + n_low) END AS share_high,
       CASE WHEN n_high + n_medium + n_low = 0 THEN NULL ELSE n_medium * 1.0 / (n_high + n_medium + n_low) END AS share_medium,
       CASE WHEN n_high + n_medium + n_low = 0 THEN NULL ELSE n_low * 1.0 / (n_high + n_medium + n_low) END AS share_low
FROM c
"""


# ------------------------------------------------------------- added reports

def weekly_cohort_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Share of each signup-week cohort acting in each week of the log (weeks start on Monday, UTC).

    Actions are first reduced to distinct (user, week) pairs with partial
    aggregation, so a heavy account contributes one row per week before the
    join with the profiles.
    """
    def week(c):
        return week_start(date_at(c))

    subs = read_table(spark, sf_dir, "subscribers").select("user_id", week(F.col("signup_ts")).alias("cohort_week"))
    active = (_raw(spark, sf_dir).select("user_id", week(F.col("action_ts")).alias("active_week"))
              .groupBy("user_id", "active_week").agg(F.lit(1).alias("_one")).drop("_one"))
    sizes = subs.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    joined = active.join(subs, "user_id").filter(F.col("active_week") >= F.col("cohort_week"))
    return (joined.groupBy("cohort_week", "active_week").agg(F.count(F.lit(1)).alias("active_users"))
            .join(sizes, "cohort_week")
            .select("cohort_week", "active_week",
                    (F.date_diff("active_week", "cohort_week") / 7).cast("int").alias("weeks_since_signup"),
                    "cohort_size", "active_users", (F.col("active_users") / F.col("cohort_size")).alias("retention")))


WEEKLY_COHORT_RETENTION_SQL = """
WITH s AS (SELECT user_id, CAST(date_trunc('week', signup_ts) AS DATE) AS cohort_week FROM subscribers),
a AS (SELECT DISTINCT user_id, CAST(date_trunc('week', action_ts) AS DATE) AS active_week FROM app_actions),
z AS (SELECT cohort_week, count(*) AS cohort_size FROM s GROUP BY 1),
j AS (SELECT s.cohort_week, a.active_week, count(*) AS active_users FROM a JOIN s USING (user_id)
      WHERE a.active_week >= s.cohort_week GROUP BY ALL)
SELECT j.cohort_week, j.active_week, ((j.active_week - j.cohort_week) // 7)::INT AS weeks_since_signup, z.cohort_size,
       j.active_users, j.active_users * 1.0 / z.cohort_size AS retention FROM j JOIN z USING (cohort_week)
"""


def session_by_phone_brand(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Session length described per phone brand (brand rule of the profile enrichment), one copy per action."""
    from sightline.operators.enrich import phone_brand
    df = _once(_raw(spark, sf_dir))
    brand = F.coalesce(phone_brand(F.col("device_name")), F.lit("nan"))
    out = N.group_summary(df, F.col("session_seconds"), brand, "brand")
    return out.select("brand", "rows", "count", "mean", "std", "min", "p25", "p50", "p75", "max")


SESSION_BY_PHONE_BRAND_SQL = """
WITH d AS (SELECT DISTINCT ON (action_id) * FROM app_actions),
b AS (SELECT coalesce(CASE WHEN device_name IS NULL OR device_name = 'Null' THEN NULL
       WHEN contains(lower(trim(device_name)), 'ip') OR contains(lower(trim(device_name)), 'apple') THEN 'Apple'
       WHEN contains(lower(trim(device_name)), ' ') THEN
            upper(substr(split_part(lower(trim(device_name)), ' ', 1), 1, 1)) || substr(split_part(lower(trim(device_name)), ' ', 1), 2)
       WHEN contains(lower(trim(device_name)), 'rm-1040') OR contains(lower(trim(device_name)), 'rm-1067') THEN 'Microsoft'
       ELSE 'Unknown' END, 'nan') AS brand, session_seconds::DOUBLE AS x FROM d)
SELECT brand, count(*) AS rows, count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max
FROM b GROUP BY brand
"""


# Columns of the action log and how SQL treats them: numeric, float (NaN as
# NULL), datetime or text.
ACTION_COLUMN_KINDS = [
    ("action_id", "numeric"), ("user_id", "numeric"), ("folder_date", "datetime"), ("action_ts", "datetime"),
    ("source", "text"), ("action", "text"), ("package_code", "text"), ("amount", "float"),
    ("platform", "text"), ("device_name", "text"), ("app_version", "text"), ("session_seconds", "numeric"),
    ("props", "text"),
]


def _overview_lite_sql() -> str:
    parts = []
    for c, kind in ACTION_COLUMN_KINDS:
        x = f"(CASE WHEN isnan({c}) THEN NULL ELSE {c} END)" if kind == "float" else c
        zero = f"count(*) FILTER (WHERE {x} = 0)" if kind in ("numeric", "float") else "0"
        empty = f"count(*) FILTER (WHERE {x} IN ('', '{{}}', '[]'))" if kind == "text" else "0"
        parts.append(f"SELECT '{c}' AS feature, count(*) AS t, count(DISTINCT {x}) AS u, count(*) - count({x}) AS m, "
                     f"{zero} AS z, {empty} AS e FROM app_actions")
    body = "\nUNION ALL\n".join(parts)
    return f"""
SELECT feature, t AS count_total, u AS count_unique, t - u - CASE WHEN m > 0 THEN 1 ELSE 0 END AS count_dup,
       z AS count_zero, 100.0 * z / t AS zero_pct, e AS count_empty, m AS count_missing, 100.0 * m / t AS missing_pct,
       100 - 100.0 * m / t AS hit_rate
FROM ({body})
"""


ACTION_LOG_OVERVIEW_LITE_SQL = _overview_lite_sql()


# Stored column order of the tables searched for a candidate key.
KEY_SEARCH_COLUMNS = {
    "app_actions": [c for c, _ in ACTION_COLUMN_KINDS],
    "interest_scores": ["user_id", "cate", "cls", "score", "snapshot_date"],
    "subscribers": ["user_id", "masked_phone", "gender", "age", "occupation_id", "location_id", "home_lat",
                    "home_lon", "signup_ts", "platform", "device_name", "monthly_spend", "is_churned"],
}


def _candidate_keys_sql() -> str:
    parts = []
    for table, cols in KEY_SEARCH_COLUMNS.items():
        m = len(cols)
        counts = ", ".join(f"count(DISTINCT row({', '.join(cols[:k])})) AS k{k}" for k in range(1, m + 1))
        pick = " ".join(f"WHEN k{k} = k{m} THEN {k}" for k in range(1, m))
        names = "[" + ", ".join(f"'{c}'" for c in cols) + "]"
        parts.append(f"SELECT '{table}' AS table_name, list_slice({names}, 1, k) AS key_columns, k::INT AS prefix_len, "
                     f"n AS n_rows_distinct FROM (SELECT CASE {pick} ELSE {m} END AS k, k{m} AS n "
                     f"FROM (SELECT {counts} FROM {table}))")
    return "\nUNION ALL\n".join(parts)


CANDIDATE_KEYS_SQL = _candidate_keys_sql()


# ------------------------------------------------------------ revenue chart

CHART_RULES = {
    "keep_list": {"keep": ["facebook", "google", "organic"]},
    "min_count": {"min_count": 100},
    "min_share": {"min_share": 0.05},
    "top_or_share": {"min_share": 0.05, "top": 3},
}


def source_revenue_chart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """iOS revenue per source as a share of the whole app's, small sources merged by four different rules."""
    paid = (_raw(spark, sf_dir).filter(_act().isin(*PAYING))
            .select("action_id", _src(None).alias("category"), (norm(F.col("platform")) == "ios").alias("ios"),
                    nan_free(F.col("amount")).alias("amount")).distinct())
    everything = F.broadcast(paid.agg(F.sum("amount").alias("_all")))
    totals = (paid.filter("ios").groupBy("category")
              .agg(F.count(F.lit(1)).alias("payments"), F.coalesce(F.sum("amount"), F.lit(0.0)).alias("revenue")))
    return (C.collapse_by_rules(totals, CHART_RULES, "payments", ["revenue"]).crossJoin(everything)
            .select("rule", "category", "payments", "revenue", F.try_divide("revenue", "_all").alias("share"), "position"))


SOURCE_REVENUE_CHART_SQL = """
WITH d AS (SELECT DISTINCT ON (action_id) * FROM app_actions),
p AS (SELECT nullif(lower(trim(source)), '') AS category, lower(trim(platform)) AS platform,
             CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount
      FROM d WHERE lower(trim(action)) IN ('subscribe', 'renew')),
w AS (SELECT sum(amount) AS everything FROM p),
c AS (SELECT category, count(*) AS payments, coalesce(sum(amount), 0.0) AS revenue FROM p WHERE platform = 'ios' GROUP BY 1),
r AS (SELECT *, payments * 1.0 / sum(payments) OVER () AS part,
             row_number() OVER (ORDER BY category IS NULL, payments DESC, category) AS rk FROM c),
k AS (SELECT 'keep_list' AS rule, *, category IN ('facebook', 'google', 'organic') AS kept FROM r
      UNION ALL SELECT 'min_count', *, payments >= 100 FROM r
      UNION ALL SELECT 'min_share', *, part > 0.05 FROM r
      UNION ALL SELECT 'top_or_share', *, part > 0.05 OR rk <= 3 FROM r),
m AS (SELECT rule, CASE WHEN category IS NULL THEN 3 WHEN kept THEN 1 ELSE 2 END AS place,
             CASE WHEN category IS NULL THEN 'nan' WHEN kept THEN category ELSE 'Others' END AS category,
             sum(payments) AS payments, sum(revenue) AS revenue FROM k GROUP BY ALL)
SELECT rule, category, payments, revenue, revenue / nullif(everything, 0) AS share,
       row_number() OVER (PARTITION BY rule ORDER BY place, category)::INT AS position FROM m, w
"""
