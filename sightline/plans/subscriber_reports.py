"""Reports over subscriber profiles.

Each function takes a session and the folder holding the tables and returns
a DataFrame.  Where the result can be stated in SQL, a constant named
``<FUNCTION>_SQL`` beside the function states it for an independent engine
(tables registered as views under their own names).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.functions.columns import blank_to, clean, norm
from sightline.functions.dates import date_at, utc_instant
from sightline.operators import association as A
from sightline.operators import categorical as C
from sightline.operators import crosstab as X
from sightline.operators import drift as D
from sightline.operators import numeric as N
from sightline.operators import profile as P
from sightline.operators.ranking import row_numbers
from sightline.sources.tables import read_table


def _subs(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "subscribers")


def _nan_free(col: str) -> str:
    return f"(CASE WHEN isnan({col}) THEN NULL ELSE {col} END)"


# ---------------------------------------------------------------- profiles

def subscriber_overview(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per subscriber column: role, distinct, null/zero/negative/empty shares, mode."""
    return P.data_overview(_subs(spark, sf_dir))


def subscriber_column_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Catalog profile of each subscriber column (role, ranges, sample values, constant flag)."""
    return P.column_value_profile(_subs(spark, sf_dir))


def occupation_hit_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many subscribers have an occupation code and how many do not."""
    return P.hit_rate(_subs(spark, sf_dir), "occupation_id")


OCCUPATION_HIT_RATE_SQL = """
SELECT 'have' AS status, count(occupation_id) AS count, count(*) AS total,
       100.0 * count(occupation_id) / count(*) AS percent FROM subscribers
UNION ALL
SELECT 'do not have', count(*) - count(occupation_id), count(*),
       100.0 * (count(*) - count(occupation_id)) / count(*) FROM subscribers
"""


def churn_rate_by_home_presence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Churn share among subscribers with and without home coordinates."""
    return P.bad_rate(_subs(spark, sf_dir), "home_lat", "is_churned")


CHURN_RATE_BY_HOME_PRESENCE_SQL = f"""
WITH s AS (SELECT {_nan_free('home_lat')} IS NOT NULL AS has_value, is_churned FROM subscribers),
g AS (SELECT * FROM (VALUES (true), (false)) t(has_value))
SELECT g.has_value, count(s.is_churned) AS rows, coalesce(sum(CASE WHEN s.is_churned = 1 THEN 1 ELSE 0 END), 0) AS bad,
       CASE WHEN count(s.is_churned) = 0 THEN NULL
            ELSE sum(CASE WHEN s.is_churned = 1 THEN 1 ELSE 0 END) * 1.0 / count(s.is_churned) END AS bad_rate
FROM g LEFT JOIN s ON g.has_value = s.has_value GROUP BY g.has_value
"""


# ------------------------------------------------------------- association

NUMERIC_PROFILE_COLUMNS = ["age", "home_lat", "home_lon", "monthly_spend", "is_churned"]


def subscriber_correlations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pearson correlation matrix of the numeric subscriber columns (pairwise complete)."""
    df = _subs(spark, sf_dir)
    return A.correlation_matrix(df, {c: clean(df, c) for c in NUMERIC_PROFILE_COLUMNS})


def _corr_pairs_sql(cols):
    parts = []
    for a in cols:
        parts.append(f"SELECT '{a}' AS a, '{a}' AS b, count({a}) AS n, "
                     f"CASE WHEN count({a}) >= 2 AND var_pop({a}) > 0 THEN 1.0 END AS r FROM s")
    for i, a in enumerate(cols):
        for b in cols[i + 1:]:
            both = f"{a} IS NOT NULL AND {b} IS NOT NULL"
            expr = (f"count(CASE WHEN {both} THEN 1 END) AS n, CASE WHEN count(CASE WHEN {both} THEN 1 END) >= 2 "
                    f"AND var_pop(CASE WHEN {both} THEN {a} END) > 0 AND var_pop(CASE WHEN {both} THEN {b} END) > 0 "
                    f"THEN corr({a}, {b}) END AS r")
            parts.append(f"SELECT '{a}' AS a, '{b}' AS b, {expr} FROM s")
            parts.append(f"SELECT '{b}' AS a, '{a}' AS b, {expr} FROM s")
    return "\nUNION ALL\n".join(parts)


SUBSCRIBER_CORRELATIONS_SQL = (
    "WITH s AS (SELECT " + ", ".join(f"{_nan_free(c)}::DOUBLE AS {c}" for c in NUMERIC_PROFILE_COLUMNS)
    + " FROM subscribers)\n" + _corr_pairs_sql(NUMERIC_PROFILE_COLUMNS))

LABEL_CORRELATION_COLUMNS = ["age", "occupation_id", "location_id", "home_lat", "home_lon", "monthly_spend"]


def churn_correlations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Correlation of each numeric subscriber column with churn, ranked by |r|."""
    df = _subs(spark, sf_dir)
    return A.correlation_with_label(df, {c: clean(df, c) for c in LABEL_CORRELATION_COLUMNS}, F.col("is_churned"))


CHURN_CORRELATIONS_SQL = (
    "WITH s AS (SELECT is_churned::DOUBLE AS y, " + ", ".join(f"{_nan_free(c)}::DOUBLE AS {c}" for c in LABEL_CORRELATION_COLUMNS)
    + " FROM subscribers), r AS (" + "\nUNION ALL\n".join(
        f"SELECT '{c}' AS feature, CASE WHEN count(CASE WHEN {c} IS NOT NULL AND y IS NOT NULL THEN 1 END) >= 2 "
        f"AND var_pop(CASE WHEN y IS NOT NULL THEN {c} END) > 0 AND var_pop(CASE WHEN {c} IS NOT NULL THEN y END) > 0 "
        f"THEN corr({c}, y) END AS r FROM s" for c in LABEL_CORRELATION_COLUMNS)
    + ")\nSELECT feature, r, abs(r) AS abs_r, row_number() OVER (ORDER BY abs(r) IS NULL, abs(r) DESC, feature)::INT AS rank FROM r")


CRAMER_COLUMNS = ["gender", "platform", "device_name", "location_id"]


def churn_cramers_v(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bias-corrected Cramér's V between churn and each low-cardinality subscriber column."""
    df = _subs(spark, sf_dir)
    return A.cramers_v(df, F.col("is_churned"), {c: F.col(c) for c in CRAMER_COLUMNS})


CHURN_CRAMERS_V_SQL = """
WITH long AS (
  SELECT f.feature, coalesce(f.value, 'null') AS value, coalesce(CAST(s.is_churned AS VARCHAR), 'null') AS t
  FROM subscribers s, LATERAL (VALUES ('gender', s.gender), ('platform', s.platform), ('device_name', s.device_name),
                                      ('location_id', CAST(s.location_id AS VARCHAR))) f(feature, value)),
obs AS (SELECT feature, value, t, count(*) AS o FROM long GROUP BY ALL),
rs AS (SELECT feature, value, sum(o) AS row_sum FROM obs GROUP BY ALL),
cs AS (SELECT feature, t, sum(o) AS col_sum FROM obs GROUP BY ALL),
sz AS (SELECT r.feature, r.r, r.n, c.k FROM (SELECT feature, count(*) AS r, sum(row_sum) AS n FROM rs GROUP BY ALL) r
       JOIN (SELECT feature, count(*) AS k FROM cs GROUP BY ALL) c USING (feature) WHERE r.r <= 100),
cells AS (SELECT rs.feature, rs.value, cs.t, sz.r, sz.k, sz.n, coalesce(obs.o, 0) AS o, rs.row_sum * cs.col_sum * 1.0 / sz.n AS e
          FROM rs JOIN sz USING (feature) JOIN cs USING (feature)
          LEFT JOIN obs ON obs.feature = rs.feature AND obs.value = rs.value AND obs.t = cs.t),
dev AS (SELECT *, CASE WHEN r = 2 AND k = 2 THEN abs(o - e) - least(0.5, abs(o - e)) ELSE abs(o - e) END AS d FROM cells),
chi AS (SELECT feature, r, k, n, sum(d * d / e) AS chi2 FROM dev GROUP BY ALL)
SELECT feature, r AS n_values,
  sqrt(greatest(0.0, chi2 / n - (k - 1) * (r - 1) * 1.0 / (n - 1))
       / least(k - (k - 1) * (k - 1) * 1.0 / (n - 1) - 1, r - (r - 1) * (r - 1) * 1.0 / (n - 1) - 1)) AS v
FROM chi
"""

RATIO_COLUMNS = ["age", "monthly_spend", "home_lat", "home_lon"]


def platform_correlation_ratio(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Correlation ratio of numeric subscriber columns against the platform."""
    df = _subs(spark, sf_dir)
    return A.correlation_ratio(df, F.col("platform"), {c: clean(df, c) for c in RATIO_COLUMNS})


PLATFORM_CORRELATION_RATIO_SQL = """
WITH long AS (
  SELECT s.platform AS g, f.feature, f.x FROM subscribers s,
  LATERAL (VALUES ('age', s.age::DOUBLE), ('monthly_spend', CASE WHEN isnan(s.monthly_spend) THEN NULL ELSE s.monthly_spend END),
                  ('home_lat', CASE WHEN isnan(s.home_lat) THEN NULL ELSE s.home_lat END),
                  ('home_lon', CASE WHEN isnan(s.home_lon) THEN NULL ELSE s.home_lon END)) f(feature, x)),
kept AS (SELECT * FROM long WHERE g IS NOT NULL AND x IS NOT NULL),
gm AS (SELECT feature, avg(x) AS m, count(*) AS n FROM kept GROUP BY ALL),
grp AS (SELECT feature, g, count(*) AS ng, avg(x) AS mg FROM kept GROUP BY ALL),
num AS (SELECT grp.feature, sum(ng * (mg - gm.m) * (mg - gm.m)) AS between_ss FROM grp JOIN gm USING (feature) GROUP BY ALL),
den AS (SELECT kept.feature, sum((x - gm.m) * (x - gm.m)) AS total_ss FROM kept JOIN gm USING (feature) GROUP BY ALL),
names AS (SELECT * FROM (VALUES ('age'), ('monthly_spend'), ('home_lat'), ('home_lon')) t(feature))
SELECT names.feature, CASE WHEN coalesce(num.between_ss, 0) = 0 THEN 0.0 ELSE num.between_ss / den.total_ss END AS ratio,
       coalesce(gm.n, 0) AS rows_used, 100.0 * coalesce(gm.n, 0) / (SELECT count(*) FROM subscribers) AS pct_rows
FROM names LEFT JOIN gm USING (feature) LEFT JOIN num USING (feature) LEFT JOIN den USING (feature)
"""


def spend_percentiles_by_churn(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Monthly spend of staying and churned subscribers side by side at 5 % steps."""
    df = _subs(spark, sf_dir)
    spend = clean(df, "monthly_spend")
    return N.percentiles_side_by_side(df, F.when(F.col("is_churned") == 0, spend),
                                      F.when(F.col("is_churned") == 1, spend))


SPEND_PERCENTILES_BY_CHURN_SQL = """
WITH s AS (SELECT is_churned, CASE WHEN isnan(monthly_spend) THEN NULL ELSE monthly_spend END AS x FROM subscribers),
q AS (SELECT quantile_cont(x, [0.0, 0.05, 0.1, 0.15, 0.2, 0.25, 0.3, 0.35, 0.4, 0.45, 0.5, 0.55, 0.6, 0.65, 0.7, 0.75,
                               0.8, 0.85, 0.9, 0.95, 1.0]) FILTER (WHERE is_churned = 0) AS a,
             quantile_cont(x, [0.0, 0.05, 0.1, 0.15, 0.2, 0.25, 0.3, 0.35, 0.4, 0.45, 0.5, 0.55, 0.6, 0.65, 0.7, 0.75,
                               0.8, 0.85, 0.9, 0.95, 1.0]) FILTER (WHERE is_churned = 1) AS b FROM s)
SELECT round(i * 0.05, 10) AS p, a[i + 1] AS q1, b[i + 1] AS q2 FROM q, range(0, 21) t(i)
"""


# ---------------------------------------------------------- category work

GENDER_MAP = {"gender": {"M": "male", "m": "male", "Nam": "male", "F": "female", "f": "female", "Nữ": "female"}}


def gender_renamed_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Subscribers per gender after mapping the entered spellings to male / female."""
    df = C.rename_categories(_subs(spark, sf_dir).select("gender"), GENDER_MAP)
    return df.groupBy("gender").agg(F.count(F.lit(1)).alias("count"))


GENDER_RENAMED_COUNTS_SQL = """
SELECT CASE WHEN gender IN ('M', 'm', 'Nam') THEN 'male' WHEN gender IN ('F', 'f', 'Nữ') THEN 'female' ELSE gender END AS gender,
       count(*) AS count FROM subscribers GROUP BY 1
"""


def subscribers_in_common_areas(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Subscribers whose home area has at least 30 subscribers (unknown area is one group)."""
    df = _subs(spark, sf_dir).select("user_id", "location_id")
    return C.keep_frequent_groups(df, "location_id", 30)


SUBSCRIBERS_IN_COMMON_AREAS_SQL = """
SELECT user_id, location_id FROM subscribers s
WHERE (SELECT count(*) FROM subscribers t WHERE t.location_id IS NOT DISTINCT FROM s.location_id) >= 30
"""


def device_top10(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Device name per subscriber with all but the ten most common names rewritten to 'Others'."""
    df = _subs(spark, sf_dir).select("user_id", "device_name")
    return C.rewrite_top_n(df, "device_name", 10, out_col="device_top").select("user_id", "device_top")


DEVICE_TOP10_SQL = """
WITH top AS (SELECT device_name FROM subscribers WHERE device_name IS NOT NULL GROUP BY 1
             ORDER BY count(*) DESC, device_name LIMIT 10)
SELECT user_id, CASE WHEN device_name IS NULL THEN NULL WHEN device_name IN (SELECT device_name FROM top)
                     THEN device_name ELSE 'Others' END AS device_top FROM subscribers
"""


def spend_within_p5_p95(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Subscribers whose monthly spend lies between its 5th and 95th percentiles (inclusive)."""
    df = _subs(spark, sf_dir).select("user_id", "monthly_spend")
    return N.trim_by_percentiles(df, "monthly_spend", clean(df, "monthly_spend"), 0.05, 0.95)


SPEND_WITHIN_P5_P95_SQL = """
WITH s AS (SELECT user_id, CASE WHEN isnan(monthly_spend) THEN NULL ELSE monthly_spend END AS x FROM subscribers),
b AS (SELECT quantile_cont(x, 0.05) AS lo, quantile_cont(x, 0.95) AS hi FROM s)
SELECT user_id, x AS monthly_spend FROM s, b WHERE x >= lo AND x <= hi
"""


def filled_profiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Age and spend with missing values replaced by the column mean, gender by 'unknown'."""
    df = _subs(spark, sf_dir)
    spend = clean(df, "monthly_spend")
    means = F.broadcast(df.agg(F.avg("age").alias("_ma"), F.avg(spend).alias("_ms")))
    return (df.crossJoin(means)
            .select("user_id", F.coalesce(F.col("age").cast("double"), F.col("_ma")).alias("age_filled"),
                    F.coalesce(spend, F.col("_ms")).alias("spend_filled"),
                    F.coalesce(F.col("gender"), F.lit("unknown")).alias("gender_filled")))


FILLED_PROFILES_SQL = """
WITH s AS (SELECT *, CASE WHEN isnan(monthly_spend) THEN NULL ELSE monthly_spend END AS sp FROM subscribers),
m AS (SELECT avg(age) AS ma, avg(sp) AS ms FROM s)
SELECT user_id, coalesce(age::DOUBLE, ma) AS age_filled, coalesce(sp, ms) AS spend_filled,
       coalesce(gender, 'unknown') AS gender_filled FROM s, m
"""


def model_encodings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One-hot platform flags, sorted platform codes and device frequency ranks per subscriber."""
    df = _subs(spark, sf_dir)
    p = norm(F.col("platform"))
    with_p = df.withColumn("_p", F.when(p != "", p))
    levels = with_p.filter(F.col("_p").isNotNull()).groupBy("_p").agg(F.lit(1).alias("_x"))
    codes = row_numbers(levels, {"_name": F.col("_p")}, "_i").select("_p", (F.col("_i") - 1).cast("int").alias("platform_code"))
    dev_counts = df.filter(F.col("device_name").isNotNull()).groupBy(F.col("device_name").alias("_d")).agg(
        F.count(F.lit(1)).alias("_n"))
    dev_rank = (row_numbers(dev_counts, {"_fewer": -F.col("_n"), "_name": F.col("_d")}, "_i")
                .select("_d", (F.col("_i") - 1).cast("int").alias("device_rank")))
    out = (with_p.join(codes, "_p", "left")
           .join(dev_rank, with_p["device_name"] == dev_rank["_d"], "left"))
    flags = {f"platform_{v}": F.when(F.col("_p") == v, 1).otherwise(0).cast("int") for v in ("android", "ios", "web")}
    return out.select("user_id", *[c.alias(k) for k, c in flags.items()], "platform_code", "device_rank")


MODEL_ENCODINGS_SQL = """
WITH s AS (SELECT user_id, device_name, CASE WHEN lower(trim(platform)) = '' THEN NULL ELSE lower(trim(platform)) END AS p FROM subscribers),
codes AS (SELECT p, (row_number() OVER (ORDER BY p) - 1)::INT AS platform_code FROM (SELECT DISTINCT p FROM s WHERE p IS NOT NULL)),
dr AS (SELECT device_name, (row_number() OVER (ORDER BY count(*) DESC, device_name) - 1)::INT AS device_rank
       FROM s WHERE device_name IS NOT NULL GROUP BY device_name)
SELECT user_id, (p IS NOT DISTINCT FROM 'android')::INT AS platform_android, (p IS NOT DISTINCT FROM 'ios')::INT AS platform_ios,
       (p IS NOT DISTINCT FROM 'web')::INT AS platform_web, codes.platform_code, dr.device_rank
FROM s LEFT JOIN codes USING (p) LEFT JOIN dr USING (device_name)
"""


# ------------------------------------------------------------- histograms

def _nice_sql(raw: str) -> str:
    from sightline.functions.bins import nice_width_sql
    return nice_width_sql(raw)


def spend_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Histogram of monthly spend on nice bins (1/2/5 × 10^k widths), empty bins included."""
    df = _subs(spark, sf_dir)
    return N.nice_histogram(df, clean(df, "monthly_spend"), max_bins=50)


SPEND_HISTOGRAM_SQL = f"""
WITH v AS (SELECT monthly_spend AS x FROM subscribers WHERE monthly_spend IS NOT NULL AND NOT isnan(monthly_spend)),
a AS (SELECT min(x) AS lo, max(x) AS hi, least(50, count(DISTINCT x)) AS nb FROM v),
w AS (SELECT lo, hi, {_nice_sql('(hi - lo) / nb')} AS width FROM a),
p AS (SELECT *, floor(round(lo / width, 9)) * width AS start FROM w),
q AS (SELECT *, greatest(1, ceil(round((hi - start) / width, 9)))::INT AS nbins FROM p),
b AS (SELECT least(floor(round((x - start) / width, 9)), nbins - 1)::INT AS bin FROM v, q),
c AS (SELECT bin, count(*) AS count FROM b GROUP BY bin)
SELECT g.i::INT AS bin, round(start + g.i * width, 10) AS lo, round(start + (g.i + 1) * width, 10) AS hi,
       coalesce(c.count, 0) AS count
FROM q, range(0, q.nbins) g(i) LEFT JOIN c ON c.bin = g.i
"""

AGE_EDGES = [0, 18, 25, 35, 45, 55, 65, 100]


def age_histogram_fixed_edges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Subscribers per age bin with fixed right-closed edges 0,18,25,35,45,55,65,100."""
    return N.histogram_given_edges(_subs(spark, sf_dir), F.col("age"), AGE_EDGES)


AGE_HISTOGRAM_FIXED_EDGES_SQL = """
WITH e AS (SELECT * FROM (VALUES (0, 0.0, 18.0), (1, 18, 25), (2, 25, 35), (3, 35, 45), (4, 45, 55), (5, 55, 65), (6, 65, 100)) t(bin, lo, hi)),
v AS (SELECT age FROM subscribers WHERE age IS NOT NULL AND age <= 100),
b AS (SELECT CASE WHEN age <= 18 THEN 0 WHEN age <= 25 THEN 1 WHEN age <= 35 THEN 2 WHEN age <= 45 THEN 3
                  WHEN age <= 55 THEN 4 WHEN age <= 65 THEN 5 ELSE 6 END AS bin FROM v)
SELECT e.bin, e.lo::DOUBLE AS lo, e.hi::DOUBLE AS hi, count(b.bin) AS count FROM e LEFT JOIN b USING (bin) GROUP BY ALL
"""


def age_histogram_by_gender(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Age histograms per (upper-cased) gender on one shared nice bin width."""
    df = _subs(spark, sf_dir)
    cat = blank_to(F.upper(F.trim("gender")), "nan")
    return N.histogram_by_group(df, F.col("age"), cat, max_bins=50)


AGE_HISTOGRAM_BY_GENDER_SQL = f"""
WITH v AS (SELECT age::DOUBLE AS x, CASE WHEN gender IS NULL OR upper(trim(gender)) = '' THEN 'nan' ELSE upper(trim(gender)) END AS category
           FROM subscribers WHERE age IS NOT NULL),
a AS (SELECT min(x) AS lo, max(x) AS hi, least(50, count(DISTINCT x)) AS nb FROM v),
w AS (SELECT lo, hi, {_nice_sql('(hi - lo) / nb')} AS width FROM a),
p AS (SELECT *, floor(round(lo / width, 9)) * width AS start FROM w),
q AS (SELECT *, greatest(1, ceil(round((hi - start) / width, 9)))::INT AS nbins FROM p),
b AS (SELECT category, least(floor(round((x - start) / width, 9)), nbins - 1)::INT AS bin, start, width FROM v, q)
SELECT category, bin, round(any_value(start) + bin * any_value(width), 10) AS lo,
       round(any_value(start) + (bin + 1) * any_value(width), 10) AS hi, count(*) AS count FROM b GROUP BY category, bin
"""


def home_location_histogram_2d(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count matrix of home latitude × longitude on nice bins, cells under 5 blanked."""
    df = _subs(spark, sf_dir)
    out = X.histogram_2d(df, clean(df, "home_lat"), clean(df, "home_lon"), max_bins=20, threshold=5)
    return out.select(F.col("x_bin").alias("lat_bin"), F.col("y_bin").alias("lon_bin"),
                      F.col("x_lo").alias("lat_lo"), F.col("y_lo").alias("lon_lo"), "count")


def _axis_sql(col, nb):
    return f"""
a_{col} AS (SELECT min({col}) AS lo, max({col}) AS hi, least({nb}, count(DISTINCT {col})) AS nb FROM v),
w_{col} AS (SELECT lo, hi, {_nice_sql('(hi - lo) / nb')} AS width FROM a_{col}),
p_{col} AS (SELECT *, floor(round(lo / width, 9)) * width AS start FROM w_{col}),
q_{col} AS (SELECT start AS s_{col}, width AS w_{col}, greatest(1, ceil(round((hi - start) / width, 9)))::INT AS n_{col} FROM p_{col})"""


HOME_LOCATION_HISTOGRAM_2D_SQL = f"""
WITH v AS (SELECT home_lat AS lat, home_lon AS lon FROM subscribers
           WHERE home_lat IS NOT NULL AND home_lon IS NOT NULL AND NOT isnan(home_lat) AND NOT isnan(home_lon)),
{_axis_sql('lat', 20)},
{_axis_sql('lon', 20)},
b AS (SELECT least(floor(round((lat - s_lat) / w_lat, 9)), n_lat - 1)::INT AS lat_bin,
             least(floor(round((lon - s_lon) / w_lon, 9)), n_lon - 1)::INT AS lon_bin, s_lat, w_lat, s_lon, w_lon
      FROM v, q_lat, q_lon)
SELECT lat_bin, lon_bin, round(any_value(s_lat) + lat_bin * any_value(w_lat), 10) AS lat_lo,
       round(any_value(s_lon) + lon_bin * any_value(w_lon), 10) AS lon_lo,
       CASE WHEN count(*) >= 5 THEN count(*) ELSE 0 END AS count FROM b GROUP BY lat_bin, lon_bin
"""


def age_density(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Gaussian kernel density of age on 100 grid points (Scott bandwidth)."""
    return N.kde_grid(_subs(spark, sf_dir), F.col("age"), 100)


AGE_DENSITY_SQL = """
WITH v AS (SELECT age::DOUBLE AS x FROM subscribers WHERE age IS NOT NULL),
p AS (SELECT min(x) AS lo, max(x) AS hi, count(*) AS n, stddev_samp(x) * pow(count(*), -0.2) AS h FROM v),
g AS (SELECT i::INT AS k, lo + i * (hi - lo) / 99 AS g, n, h FROM p, range(0, 100) t(i))
SELECT k, g, sum(exp(-0.5 * pow((g - x) / h, 2))) / (any_value(n) * any_value(h) * sqrt(2 * pi())) AS density
FROM g, v GROUP BY k, g
"""


def spend_by_churn(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Monthly spend described separately for churned and staying subscribers."""
    df = _subs(spark, sf_dir)
    out = N.group_summary(df, clean(df, "monthly_spend"), F.col("is_churned"), "is_churned")
    return out.drop("rows")


SPEND_BY_CHURN_SQL = """
WITH s AS (SELECT is_churned, CASE WHEN isnan(monthly_spend) THEN NULL ELSE monthly_spend END AS x FROM subscribers)
SELECT is_churned, count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max
FROM s GROUP BY is_churned
"""


def age_spend_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pearson r of age and spend (mean-imputed) and the least-squares line over complete pairs."""
    df = _subs(spark, sf_dir)
    return X.pearson_trend(df, F.col("age"), clean(df, "monthly_spend"))


AGE_SPEND_TREND_SQL = """
WITH s AS (SELECT age::DOUBLE AS x, CASE WHEN isnan(monthly_spend) THEN NULL ELSE monthly_spend END AS y FROM subscribers),
m AS (SELECT avg(x) AS mx, avg(y) AS my FROM s)
SELECT corr(coalesce(x, mx, 0), coalesce(y, my, 0)) AS r,
       count(CASE WHEN x IS NOT NULL AND y IS NOT NULL THEN 1 END) AS n_pairs,
       regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept, regr_r2(y, x) AS r2
FROM s, m
"""


def platform_churn_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Subscribers by platform and churn with percent within platform and mean spend per platform."""
    df = _subs(spark, sf_dir)
    x = blank_to(norm(F.col("platform")), "nan")
    return X.counts_by_x_colour(df, x, F.col("is_churned"), clean(df, "monthly_spend"))


PLATFORM_CHURN_COUNTS_SQL = """
WITH s AS (SELECT CASE WHEN platform IS NULL OR lower(trim(platform)) = '' THEN 'nan' ELSE lower(trim(platform)) END AS x,
                  is_churned AS colour, CASE WHEN isnan(monthly_spend) THEN NULL ELSE monthly_spend END AS y FROM subscribers)
SELECT x, colour, count(*) AS count, 100.0 * count(*) / sum(count(*)) OVER (PARTITION BY x) AS pct_in_x,
       sum(sum(y)) OVER (PARTITION BY x) / sum(count(y)) OVER (PARTITION BY x) AS mean_spend_x
FROM s GROUP BY x, colour
"""


def signup_month_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Subscribers per signup year and month with share of all subscribers."""
    df = _subs(spark, sf_dir)
    day = date_at(F.col("signup_ts"))
    counts = df.groupBy(F.year(day).alias("year"), F.month(day).alias("month")).agg(F.count(F.lit(1)).alias("count"))
    total = F.broadcast(counts.agg(F.sum("count").alias("_t")))
    return (counts.crossJoin(total)
            .select("year", "month", F.format_string("%04d/%02d", "year", "month").alias("label"), "count",
                    (F.col("count") / F.col("_t")).alias("share")))


SIGNUP_MONTH_PROFILE_SQL = """
WITH c AS (SELECT year(signup_ts)::INT AS year, month(signup_ts)::INT AS month, count(*) AS count FROM subscribers GROUP BY 1, 2)
SELECT year, month, printf('%04d/%02d', year, month) AS label, count,
       count * 1.0 / (SELECT count(*) FROM subscribers) AS share FROM c
"""


def psi_by_signup_period(spark: SparkSession, sf_dir: str) -> DataFrame:
    """PSI of age, spend and latitude between subscribers who signed up before 2024 and after,
    with missing values kept as −3 and with them dropped."""
    df = _subs(spark, sf_dir)
    cut = F.col("signup_ts") < utc_instant("2024-01-01")
    cols = {c: clean(df, c) for c in ("age", "monthly_spend", "home_lat")}
    return D.psi_with_missing(df.filter(cut), df.filter(~cut), cols)


def _psi_missing_sql():
    parts = []
    for c in ("age", "monthly_spend", "home_lat"):
        x = f"(CASE WHEN isnan({c}::DOUBLE) THEN NULL ELSE {c}::DOUBLE END)"
        parts.append(f"SELECT '{c}' AS feature, 'kept' AS variant, signup_ts < TIMESTAMP '2024-01-01' AS tr, coalesce({x}, -3.0) AS x FROM subscribers")
        parts.append(f"SELECT '{c}' AS feature, 'dropped' AS variant, signup_ts < TIMESTAMP '2024-01-01' AS tr, {x} AS x FROM subscribers")
    return "\nUNION ALL\n".join(parts)


PSI_BY_SIGNUP_PERIOD_SQL = f"""
WITH v AS (SELECT * FROM ({_psi_missing_sql()}) WHERE x IS NOT NULL),
r AS (SELECT feature, variant, min(x) AS lo, max(x) AS hi FROM v WHERE tr GROUP BY ALL),
b AS (SELECT v.feature, v.variant, v.tr,
        (SELECT count(*) FROM range(1, 10) k(k) WHERE r.lo + (r.hi - r.lo) * (k.k / 10.0) <= v.x)::INT AS bucket
      FROM v JOIN r USING (feature, variant)),
t AS (SELECT feature, variant, count(*) FILTER (WHERE tr) AS e_tot, count(*) FILTER (WHERE NOT tr) AS a_tot FROM v GROUP BY ALL),
g AS (SELECT feature, variant, e_tot, a_tot, k.k AS bucket FROM t, range(0, 10) k(k)),
c AS (SELECT feature, variant, bucket, count(*) FILTER (WHERE tr) AS en, count(*) FILTER (WHERE NOT tr) AS an FROM b GROUP BY ALL),
s AS (SELECT g.feature, g.variant,
        CASE WHEN coalesce(en, 0) = 0 THEN 0.0001 ELSE en * 1.0 / e_tot END AS e,
        CASE WHEN coalesce(an, 0) = 0 THEN 0.0001 ELSE an * 1.0 / a_tot END AS a
      FROM g LEFT JOIN c USING (feature, variant, bucket)),
p AS (SELECT feature, variant, sum((e - a) * ln(e / a)) AS psi FROM s GROUP BY ALL)
SELECT feature, max(psi) FILTER (WHERE variant = 'kept') AS psi_kept, max(psi) FILTER (WHERE variant = 'dropped') AS psi_dropped
FROM p GROUP BY feature
"""


# Subscriber columns and how each is profiled in SQL: numeric, float (NaN as
# NULL), datetime or categorical.
SUBSCRIBER_COLUMN_KINDS = [
    ("user_id", "numeric"), ("masked_phone", "categorical"), ("gender", "categorical"), ("age", "numeric"),
    ("occupation_id", "numeric"), ("location_id", "numeric"), ("home_lat", "float"), ("home_lon", "float"),
    ("signup_ts", "datetime"), ("platform", "categorical"), ("device_name", "categorical"),
    ("monthly_spend", "float"), ("is_churned", "numeric"),
]


def _column_profile_sql(table: str, kinds) -> str:
    parts = []
    for c, kind in kinds:
        x = _nan_free(c) if kind == "float" else c
        role = "numeric" if kind in ("numeric", "float") else kind
        num = f"min({x})::DOUBLE, max({x})::DOUBLE" if role == "numeric" else "NULL::DOUBLE, NULL::DOUBLE"
        tim = f"min({x}), max({x})" if role == "datetime" else "NULL::TIMESTAMPTZ, NULL::TIMESTAMPTZ"
        sample = (f"(SELECT list(v ORDER BY v) FROM (SELECT DISTINCT {c} AS v FROM {table} WHERE {c} IS NOT NULL "
                  f"ORDER BY v LIMIT 10))" if role == "categorical" else "NULL::VARCHAR[]")
        parts.append(f"SELECT '{c}' AS feature, '{role}' AS role, count(*) AS n_rows, count(DISTINCT {x}) AS n_distinct, "
                     f"{num}, {tim}, {sample} AS sample_values, count(DISTINCT {x}) <= 1 AS is_constant FROM {table}")
    body = "\nUNION ALL\n".join(parts)
    return ("SELECT feature, role, n_rows, n_distinct, num_min, num_max, time_min, time_max, sample_values, is_constant "
            f"FROM ({body}) t(feature, role, n_rows, n_distinct, num_min, num_max, time_min, time_max, sample_values, is_constant)")


SUBSCRIBER_COLUMN_PROFILE_SQL = _column_profile_sql("subscribers", SUBSCRIBER_COLUMN_KINDS)


def _overview_sql(table: str, kinds) -> str:
    parts = []
    for c, kind in kinds:
        x = _nan_free(c) if kind == "float" else c
        role = "numeric" if kind in ("numeric", "float") else kind
        num = role == "numeric"
        zero = (f"count(*) FILTER (WHERE {x} = 0)" if num else
                f"count(*) FILTER (WHERE {x} = '0')" if role == "categorical" else "0")
        neg = f"count(*) FILTER (WHERE {x} < 0)" if num else "0"
        empty = f"count(*) FILTER (WHERE {x} IN ('', '{{}}', '[]'))" if role == "categorical" else "0"
        if role == "datetime":
            render = "rtrim(rtrim(strftime(v, '%Y-%m-%d %H:%M:%S.%f'), '0'), '.')"
        else:
            render = "CAST(v AS VARCHAR)"
        mode = (f"(SELECT {render} FROM (SELECT {x} AS v, count(*) AS n FROM {table} GROUP BY 1 "
                f"ORDER BY n DESC, v IS NULL, v LIMIT 1))")
        mode_n = f"(SELECT count(*) AS n FROM {table} GROUP BY {x} ORDER BY n DESC LIMIT 1)"
        parts.append(f"SELECT '{c}' AS feature, '{role}' AS role, count(*) AS total, count(DISTINCT {x}) AS n_distinct, "
                     f"count(*) - count({x}) AS n_null, {zero} AS n_zero, {neg} AS n_negative, {empty} AS n_empty, "
                     f"{mode} AS mode, {mode_n} AS mode_count FROM {table}")
    body = "\nUNION ALL\n".join(parts)
    return f"""
SELECT feature, role, total, n_distinct, n_null, n_null * 1.0 / total AS null_share, n_zero, n_zero * 1.0 / total AS zero_share,
       n_negative, n_negative * 1.0 / total AS negative_share, n_empty, n_empty * 1.0 / total AS empty_share,
       1 - n_null * 1.0 / total AS hit_rate, mode, mode_count, mode_count * 1.0 / total AS mode_share
FROM ({body})
"""


SUBSCRIBER_OVERVIEW_SQL = _overview_sql("subscribers", SUBSCRIBER_COLUMN_KINDS)
