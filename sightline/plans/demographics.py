"""Subscriber demographics: enrichment, occupations, age pyramid, areas and geography."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sightline.functions.columns import blank_to, clean, nan_free, norm
from sightline.functions.dates import date_at
from sightline.functions.text import clean_label
from sightline.operators import crosstab as X
from sightline.operators import enrich as E
from sightline.operators.audience import audience_profile
from sightline.operators.drift import psi_term
from sightline.session import checkpoint_dir
from sightline.sources.tables import read_table


def _subs(spark, sf_dir):
    return read_table(spark, sf_dir, "subscribers")


def enrich_subscribers(subscribers: DataFrame, prefixes: DataFrame, areas: DataFrame) -> DataFrame:
    """Age band, phone brand, mobile operator and home area names per subscriber."""
    df = subscribers.select("user_id", "age", "device_name", "masked_phone", "location_id")
    df = E.with_operator(df, prefixes)
    df = E.with_area(df, areas)
    return df.select("user_id", E.age_band(F.col("age")).alias("age_band"),
                     E.phone_brand(F.col("device_name")).alias("phone_brand"), "operator", "area_name",
                     "region_name")


def write_enriched_subscribers(subscribers: DataFrame, prefixes: DataFrame, areas: DataFrame,
                               path: str, mode: str = "errorifexists") -> DataFrame:
    """Write the enriched subscriber table to ``path`` and return it as read back."""
    enrich_subscribers(subscribers, prefixes, areas).write.mode(mode).parquet(path)
    return subscribers.sparkSession.read.parquet(path)


def subscriber_enrichment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Enrich subscriber profiles and write the table into the session's shared folder."""
    out = f"{checkpoint_dir(spark)}/enriched_subscribers/{uuid.uuid4().hex}"
    return write_enriched_subscribers(_subs(spark, sf_dir), read_table(spark, sf_dir, "phone_prefixes"),
                                      read_table(spark, sf_dir, "area_lookup"), out)


SUBSCRIBER_ENRICHMENT_SQL = """
SELECT s.user_id,
  CASE WHEN s.age IS NULL THEN NULL WHEN s.age < 18 THEN '<18' WHEN s.age < 25 THEN '18-24' WHEN s.age < 35 THEN '25-34'
       WHEN s.age < 45 THEN '35-44' WHEN s.age < 55 THEN '45-54' WHEN s.age <= 65 THEN '55-65' ELSE '>65' END AS age_band,
  CASE WHEN s.device_name IS NULL OR s.device_name = 'Null' THEN NULL
       WHEN contains(lower(trim(s.device_name)), 'ip') OR contains(lower(trim(s.device_name)), 'apple') THEN 'Apple'
       WHEN contains(lower(trim(s.device_name)), ' ') THEN
            upper(substr(split_part(lower(trim(s.device_name)), ' ', 1), 1, 1)) || substr(split_part(lower(trim(s.device_name)), ' ', 1), 2)
       WHEN contains(lower(trim(s.device_name)), 'rm-1040') OR contains(lower(trim(s.device_name)), 'rm-1067') THEN 'Microsoft'
       ELSE 'Unknown' END AS phone_brand,
  CASE WHEN s.masked_phone IS NULL THEN NULL ELSE coalesce(p.operator, 'Other_Countries') END AS operator,
  trim(a.tone_name) AS area_name, a.region_name
FROM subscribers s LEFT JOIN phone_prefixes p ON p.masked_prefix = substr(s.masked_phone, 1, 7)
LEFT JOIN area_lookup a ON a.location_id = s.location_id
"""


def occupation_levels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Four occupation levels and level names per subscriber."""
    df = E.occupation_levels(_subs(spark, sf_dir).select("user_id", "occupation_id"),
                             read_table(spark, sf_dir, "occupation_names"))
    return df.select("user_id", "lv0", "lv1", "lv2", "lv3", "lv0_name", "lv1_name", "lv2_name")


_LEVELS_SQL = """
WITH s AS (SELECT user_id, CASE WHEN occupation_id = 0 THEN NULL ELSE occupation_id END AS i FROM subscribers),
l AS (SELECT user_id, i // 1000000 AS lv0,
             CASE WHEN i % 1000000 <> 0 THEN (i // 10000 * 10000) % 1000000 END AS lv1,
             CASE WHEN i % 10000 <> 0 THEN (i // 100 * 100) % 1000000 END AS lv2,
             CASE WHEN i % 100 <> 0 THEN i END AS lv3,
             i // 1000000 * 1000000 AS k0, CASE WHEN i % 1000000 <> 0 THEN i // 10000 * 10000 END AS k1,
             CASE WHEN i % 10000 <> 0 THEN i // 100 * 100 END AS k2 FROM s),
n AS (SELECT occupation_id, trim(name) AS name FROM occupation_names),
lv AS (SELECT l.user_id, l.lv0, l.lv1, l.lv2, l.lv3, n0.name AS lv0_name, n1.name AS lv1_name, n2.name AS lv2_name
       FROM l LEFT JOIN n n0 ON n0.occupation_id = l.k0 LEFT JOIN n n1 ON n1.occupation_id = l.k1
       LEFT JOIN n n2 ON n2.occupation_id = l.k2)"""

OCCUPATION_LEVELS_SQL = _LEVELS_SQL + "\nSELECT * FROM lv\n"


def occupation_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Subscribers per occupation level-0 name and per level-0|level-1 name pair."""
    levels = E.occupation_levels(_subs(spark, sf_dir).select("user_id", "occupation_id"),
                                 read_table(spark, sf_dir, "occupation_names"))
    return E.occupation_rollup(levels)


OCCUPATION_ROLLUP_SQL = _LEVELS_SQL + """,
k AS (SELECT coalesce(lv0_name, 'nan') AS n0, coalesce(lv1_name, 'nan') AS n1 FROM lv WHERE lv0 IS NOT NULL),
t AS (SELECT count(*) AS n FROM k)
SELECT 'lv0' AS grain, n0 AS label, count(*) AS count, count(*) * 1.0 / any_value(t.n) AS share FROM k, t GROUP BY n0
UNION ALL
SELECT 'lv0|lv1', n0 || '|' || n1, count(*), count(*) * 1.0 / any_value(t.n) FROM k, t GROUP BY n0, n1
"""


def population_pyramid(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Male and female subscribers in 5-year age bands up to 85+, with share within gender."""
    return E.population_pyramid(_subs(spark, sf_dir), F.col("age"), F.col("gender"))


POPULATION_PYRAMID_SQL = """
WITH b AS (SELECT i, CASE WHEN i < 17 THEN (i * 5)::VARCHAR || '-' || ((i + 1) * 5)::VARCHAR ELSE '85+' END AS band
           FROM range(0, 18) t(i)),
g AS (SELECT * FROM (VALUES ('M'), ('F')) t(gender)),
s AS (SELECT gender, CASE WHEN age <= 5 THEN 0 WHEN age > 85 THEN 17 ELSE ceil(age / 5.0)::INT - 1 END AS i
      FROM subscribers WHERE gender IN ('M', 'F') AND age IS NOT NULL),
c AS (SELECT gender, i, count(*) AS n FROM s GROUP BY ALL),
d AS (SELECT g.gender, b.band, coalesce(c.n, 0) AS count FROM g CROSS JOIN b LEFT JOIN c ON c.gender = g.gender AND c.i = b.i)
SELECT gender, band, count, CASE WHEN sum(count) OVER (PARTITION BY gender) > 0
                                 THEN count * 1.0 / sum(count) OVER (PARTITION BY gender) ELSE 0.0 END AS share FROM d
"""


def area_share_map(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Subscribers per home area over the full area list, with a capped display value for area 1."""
    return E.area_share(_subs(spark, sf_dir), read_table(spark, sf_dir, "area_lookup"), outliers=(1,))


AREA_SHARE_MAP_SQL = """
WITH c AS (SELECT a.location_id, trim(a.tone_name) AS area_name, count(s.user_id) AS count
           FROM area_lookup a LEFT JOIN subscribers s ON s.location_id = a.location_id GROUP BY ALL)
SELECT location_id, area_name, count, count * 1.0 / sum(count) OVER () AS share,
       CASE WHEN location_id = 1 THEN least(count::DOUBLE, 1.5 * max(CASE WHEN location_id <> 1 THEN count END) OVER ())
            ELSE count::DOUBLE END AS display_value FROM c
"""


def geo_grid_density(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Subscribers and summed spend per half-degree cell of home coordinates, with the bounding box."""
    df = _subs(spark, sf_dir)
    return E.geo_grid(df, clean(df, "home_lat"), clean(df, "home_lon"), clean(df, "monthly_spend"), 0.5)


GEO_GRID_DENSITY_SQL = """
WITH p AS (SELECT home_lat AS lat, home_lon AS lon, CASE WHEN isnan(monthly_spend) THEN NULL ELSE monthly_spend END AS w
           FROM subscribers WHERE home_lat IS NOT NULL AND home_lon IS NOT NULL AND NOT isnan(home_lat) AND NOT isnan(home_lon)),
b AS (SELECT min(lat) AS min_lat, max(lat) AS max_lat, min(lon) AS min_lon, max(lon) AS max_lon FROM p)
SELECT floor(lat / 0.5)::INT AS cell_lat, floor(lon / 0.5)::INT AS cell_lon, count(*) AS points, coalesce(sum(w), 0.0) AS weight,
       any_value(min_lat) AS min_lat, any_value(max_lat) AS max_lat, any_value(min_lon) AS min_lon, any_value(max_lon) AS max_lon
FROM p, b GROUP BY 1, 2
"""


def region_platform_churn_flows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flow edges region → platform → churn with subscriber counts and summed spend."""
    df = _subs(spark, sf_dir)
    areas = read_table(spark, sf_dir, "area_lookup").select(F.col("location_id").alias("_loc"), "region_name")
    j = df.join(areas, df["location_id"] == areas["_loc"], "left")
    nodes = [("region", F.coalesce(F.col("region_name"), F.lit("nan"))),
             ("platform", blank_to(norm(F.col("platform")), "nan")),
             ("churn", F.col("is_churned").cast("string"))]
    return X.sankey_edges(j, nodes, nan_free(F.col("monthly_spend")))


REGION_PLATFORM_CHURN_FLOWS_SQL = """
WITH j AS (SELECT 'region=' || coalesce(a.region_name, 'nan') AS r,
                  'platform=' || CASE WHEN s.platform IS NULL OR lower(trim(s.platform)) = '' THEN 'nan' ELSE lower(trim(s.platform)) END AS p,
                  'churn=' || CAST(s.is_churned AS VARCHAR) AS c,
                  CASE WHEN isnan(s.monthly_spend) THEN NULL ELSE s.monthly_spend END AS v
           FROM subscribers s LEFT JOIN area_lookup a ON a.location_id = s.location_id),
e AS (SELECT r AS src, p AS dst, v FROM j UNION ALL SELECT p, c, v FROM j)
SELECT src, dst, count(*) AS rows, coalesce(sum(v), 0.0) AS spend FROM e GROUP BY ALL
"""


def occupation_rollup_deep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Subscribers per occupation path down to levels 2 and 3, with share within the parent path.

    Paths are the level names joined by '|' ('nan' for a missing name or an
    absent level; level 3 is the full code).  Shares are windows over the
    aggregated paths, never over subscriber rows.
    """
    from pyspark.sql.window import Window

    levels = E.occupation_levels(_subs(spark, sf_dir).select("user_id", "occupation_id"),
                                 read_table(spark, sf_dir, "occupation_names"))
    kept = levels.filter(F.col("lv0").isNotNull())
    n = [F.coalesce(F.col(f"lv{k}_name"), F.lit("nan")) for k in range(3)]
    n3 = F.coalesce(F.col("lv3").cast("string"), F.lit("nan"))
    paths = kept.select(F.concat_ws("|", n[0], n[1]).alias("p1"), F.concat_ws("|", n[0], n[1], n[2]).alias("p2"),
                        F.concat_ws("|", n[0], n[1], n[2], n3).alias("p3"))
    frames = []
    for grain, parent, label in (("lv0|lv1|lv2", "p1", "p2"), ("lv0|lv1|lv2|lv3", "p2", "p3")):
        c = paths.groupBy(F.col(parent).alias("parent"), F.col(label).alias("label")).agg(F.count(F.lit(1)).alias("count"))
        share = F.col("count") / F.sum("count").over(Window.partitionBy("parent"))
        frames.append(c.select(F.lit(grain).alias("grain"), "label", "count", share.alias("share_in_parent")))
    return frames[0].unionByName(frames[1])


OCCUPATION_ROLLUP_DEEP_SQL = _LEVELS_SQL + """,
k AS (SELECT coalesce(lv0_name, 'nan') AS n0, coalesce(lv1_name, 'nan') AS n1, coalesce(lv2_name, 'nan') AS n2,
             coalesce(CAST(lv3 AS VARCHAR), 'nan') AS n3 FROM lv WHERE lv0 IS NOT NULL),
c2 AS (SELECT n0 || '|' || n1 AS parent, n0 || '|' || n1 || '|' || n2 AS label, count(*) AS count FROM k GROUP BY ALL),
c3 AS (SELECT n0 || '|' || n1 || '|' || n2 AS parent, n0 || '|' || n1 || '|' || n2 || '|' || n3 AS label, count(*) AS count FROM k GROUP BY ALL)
SELECT 'lv0|lv1|lv2' AS grain, label, count, count * 1.0 / sum(count) OVER (PARTITION BY parent) AS share_in_parent FROM c2
UNION ALL
SELECT 'lv0|lv1|lv2|lv3', label, count, count * 1.0 / sum(count) OVER (PARTITION BY parent) FROM c3
"""


def occupation_mix_change(spark: SparkSession, sf_dir: str, since: str = "2023-01-01") -> DataFrame:
    """Occupations of subscribers who signed up since a day next to those of earlier ones, with each code's part of the PSI.

    Codes count down to their second pair of digits.  Codes that share a label are told apart by the code.
    """
    subs = read_table(spark, sf_dir, "subscribers").select(
        (F.floor(F.col("occupation_id") / 10_000) * 10_000).cast("bigint").alias("code"),
        (date_at(F.col("signup_ts")) >= F.lit(since).cast("date")).alias("new"))
    counts = (subs.filter("code % 1000000 <> 0").groupBy("code")
              .agg(F.count_if(~F.col("new")).alias("old_count"), F.count_if("new").alias("new_count")))
    text = F.trim("name")
    names = read_table(spark, sf_dir, "occupation_names").select(
        "occupation_id", F.concat(F.upper(F.substring(text, 1, 1)), F.lower(F.substr(text, F.lit(2)))).alias("name"))
    parent, own = [names.select(F.col("occupation_id").alias(k), F.col("name").alias(n)) for k, n in (("parent", "upper_name"), ("code", "own_name"))]
    labelled = (counts.withColumn("parent", (F.floor(F.col("code") / 1_000_000) * 1_000_000).cast("bigint"))
                .join(parent, "parent", "left").join(own, "code", "left")
                .withColumn("label", F.concat_ws("|", F.coalesce("upper_name", F.lit("nan")), F.coalesce("own_name", F.lit("nan")))))
    shared = F.count(F.lit(1)).over(Window.partitionBy("label")) > 1
    both = (F.col("old_count") > 0) & (F.col("new_count") > 0)
    totals = F.broadcast(counts.agg(F.sum("old_count").alias("old"), F.sum("new_count").alias("new"),
                                    F.sum(F.when(both, F.col("old_count"))).alias("old_both"), F.sum(F.when(both, F.col("new_count"))).alias("new_both")))
    part = psi_term(F.try_divide("old_count", "old_both"), F.try_divide("new_count", "new_both"))
    return labelled.crossJoin(totals).select(
        "code", F.when(shared, F.concat("label", F.lit(" ("), "code", F.lit(")"))).otherwise(F.col("label")).alias("label"),
        "old_count", "new_count", F.try_divide("old_count", "old").alias("old_share"), F.try_divide("new_count", "new").alias("new_share"),
        F.when(both, part).alias("psi_part"))


OCCUPATION_MIX_CHANGE_SQL = """
WITH c AS (SELECT occupation_id // 10000 * 10000 AS code, count(*) FILTER (signup_ts < TIMESTAMP '2023-01-01') AS old_count,
                  count(*) FILTER (signup_ts >= TIMESTAMP '2023-01-01') AS new_count
           FROM subscribers WHERE occupation_id // 10000 % 100 <> 0 GROUP BY 1),
n AS (SELECT occupation_id, upper(left(trim(name), 1)) || lower(substr(trim(name), 2)) AS name FROM occupation_names),
l AS (SELECT c.*, coalesce(a.name, 'nan') || '|' || coalesce(b.name, 'nan') AS label
      FROM c LEFT JOIN n a ON a.occupation_id = code // 1000000 * 1000000 LEFT JOIN n b ON b.occupation_id = code),
t AS (SELECT sum(old_count) AS o, sum(new_count) AS n, sum(old_count) FILTER (old_count > 0 AND new_count > 0) AS ob,
             sum(new_count) FILTER (old_count > 0 AND new_count > 0) AS nb FROM c)
SELECT code, CASE WHEN count(*) OVER (PARTITION BY label) > 1 THEN label || ' (' || code || ')' ELSE label END AS label,
       old_count, new_count, old_count / nullif(o, 0) AS old_share, new_count / nullif(n, 0) AS new_share,
       CASE WHEN old_count > 0 AND new_count > 0 THEN (old_count / ob - new_count / nb) * ln((old_count / ob) / (new_count / nb)) END AS psi_part
FROM l, t
"""


AGE_BANDS = ["<18", "18-24", "25-34", "35-44", "45-54", "55-65", ">65"]


def package_audiences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the buyers of each package differ from all subscribers in age, phone brand, operator, region and occupation."""
    subs = _subs(spark, sf_dir)
    profile = enrich_subscribers(subs, read_table(spark, sf_dir, "phone_prefixes"), read_table(spark, sf_dir, "area_lookup"))
    jobs = E.occupation_levels(subs.select("user_id", "occupation_id"), read_table(spark, sf_dir, "occupation_names"))
    people = profile.join(jobs.select("user_id", clean_label(F.col("lv0_name")).alias("occupation")), "user_id")
    buyers = read_table(spark, sf_dir, "app_actions").filter(
        norm(F.col("action")).isin("subscribe", "renew") & F.col("package_code").isNotNull()).select("user_id", "package_code")
    return audience_profile(people, buyers, "user_id", "package_code", ["age_band", "phone_brand", "operator", "region_name", "occupation"],
                            {"age_band": AGE_BANDS})


PACKAGE_AUDIENCES_SQL = _LEVELS_SQL + f""",
e AS ({SUBSCRIBER_ENRICHMENT_SQL}),
o AS (SELECT user_id, trim(regexp_replace(lv0_name, '\\s*\\([^()]*\\)\\s*$', '')) AS o FROM lv),
f AS (UNPIVOT (SELECT user_id, coalesce(age_band, 'nan') AS age_band, coalesce(phone_brand, 'nan') AS phone_brand, coalesce(operator, 'nan') AS operator,
                      coalesce(region_name, 'nan') AS region_name, coalesce(upper(left(o, 1)) || lower(substr(o, 2)), 'nan') AS occupation
               FROM e JOIN o USING (user_id))
      ON age_band, phone_brand, operator, region_name, occupation INTO NAME feature VALUE value),
b AS (SELECT DISTINCT user_id, package_code FROM app_actions JOIN subscribers USING (user_id)
      WHERE lower(trim(action)) IN ('subscribe', 'renew') AND package_code IS NOT NULL
      UNION ALL SELECT user_id, 'ALL' FROM subscribers),
z AS (SELECT package_code, count(*) AS size FROM b GROUP BY 1),
c AS (SELECT package_code, feature, value, count(*) AS users FROM b JOIN f USING (user_id) GROUP BY ALL),
a AS (SELECT feature, value, users AS all_users, users / size AS all_share,
             row_number() OVER (PARTITION BY feature ORDER BY value = 'nan', CASE WHEN feature = 'age_band' THEN
                 list_position(['<18', '18-24', '25-34', '35-44', '45-54', '55-65', '>65'], value) END, users DESC, value) AS position
      FROM c JOIN z USING (package_code) WHERE package_code = 'ALL')
SELECT z.package_code, a.feature, a.value, coalesce(users, 0) AS users, coalesce(users, 0) / size AS share,
       coalesce(users, 0) / size / all_share AS lift, position
FROM z CROSS JOIN a LEFT JOIN c ON c.package_code = z.package_code AND c.feature = a.feature AND c.value = a.value
"""
