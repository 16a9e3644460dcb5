"""Province statistics: GRDP, income, budget and their consistency.

Province names arrive both accented and unaccented; they are unified against
the area lookup (an unaccented spelling becomes the accented area name).
Exact duplicate rows of the indicator table count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sightline.functions.columns import nan_free
from sightline.operators import enrich as E
from sightline.operators.merge import all_features, check_keys, drop_sparse
from sightline.sources.catalog import tables_keyed_by
from sightline.sources.tables import read_table

MEASURES = ("grdp", "average_income", "labor_size", "budget_expenses", "budget_revenue")
TOTAL = "total"


def indicators(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Indicator rows once each, measures NaN-free, province unified."""
    df = read_table(spark, sf_dir, "province_indicators").dropDuplicates()
    df = df.withColumns({m: nan_free(F.col(m)) for m in MEASURES})
    return E.unify_province(df, read_table(spark, sf_dir, "area_lookup"))


def _unify_sql(table: str) -> str:
    """SQL of the unified province name for a table with column tinh."""
    return f"""(SELECT t.*, coalesce(
      (SELECT trim(a.tone_name) FROM area_lookup a WHERE lower(trim(a.no_tone_name)) = lower(trim(t.tinh))
       ORDER BY a.location_id LIMIT 1), trim(t.tinh)) AS province FROM {table} t)"""


IND_SQL = f"""ind AS (SELECT * FROM {_unify_sql('(SELECT DISTINCT * FROM province_indicators)')})"""


def grdp_by_province_year(spark: SparkSession, sf_dir: str, first: int = 2018, last: int = 2022) -> DataFrame:
    """GRDP of every province per year of a range, with sectors reporting it."""
    df = indicators(spark, sf_dir).filter(F.col("nam").between(first, last))
    return df.groupBy("nam", "province").agg(F.sum("grdp").alias("grdp"), F.count("grdp").alias("sectors"))


GRDP_BY_PROVINCE_YEAR_SQL = f"""
WITH {IND_SQL}
SELECT nam, province, sum(CASE WHEN isnan(grdp) THEN NULL ELSE grdp END) AS grdp,
       count(CASE WHEN isnan(grdp) THEN NULL ELSE grdp END) AS sectors
FROM ind WHERE nam BETWEEN 2018 AND 2022 GROUP BY ALL
"""


def budget_deficit_flag(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Provinces and years whose budget expenses exceed budget revenue."""
    df = indicators(spark, sf_dir)
    agg = df.groupBy("nam", "province").agg(F.sum("budget_expenses").alias("sum_budget_expenses"),
                                            F.sum("budget_revenue").alias("sum_budget_revenue"))
    deficit = F.col("sum_budget_expenses") - F.col("sum_budget_revenue")
    return agg.withColumn("deficit", deficit).withColumn("has_budget_deficit", F.col("deficit") > 0)


BUDGET_DEFICIT_FLAG_SQL = f"""
WITH {IND_SQL},
a AS (SELECT nam, province, sum(CASE WHEN isnan(budget_expenses) THEN NULL ELSE budget_expenses END) AS sum_budget_expenses,
             sum(CASE WHEN isnan(budget_revenue) THEN NULL ELSE budget_revenue END) AS sum_budget_revenue FROM ind GROUP BY ALL)
SELECT *, sum_budget_expenses - sum_budget_revenue AS deficit, sum_budget_expenses - sum_budget_revenue > 0 AS has_budget_deficit FROM a
"""


def grdp_growth(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Year-on-year GRDP change of each province against its nearest earlier year."""
    df = indicators(spark, sf_dir)
    g = df.groupBy("nam", "province").agg(F.sum("grdp").alias("grdp"))
    prev = F.lag("grdp").over(Window.partitionBy("province").orderBy("nam"))
    out = g.withColumn("prev_grdp", prev).withColumn("change", F.col("grdp") - F.col("prev_grdp"))
    return out.withColumn("pct_change", F.when(F.col("prev_grdp") != 0, F.col("change") / F.col("prev_grdp") * 100))


GRDP_GROWTH_SQL = f"""
WITH {IND_SQL},
g AS (SELECT nam, province, sum(CASE WHEN isnan(grdp) THEN NULL ELSE grdp END) AS grdp FROM ind GROUP BY ALL),
p AS (SELECT *, lag(grdp) OVER (PARTITION BY province ORDER BY nam) AS prev_grdp FROM g)
SELECT *, grdp - prev_grdp AS change,
       CASE WHEN prev_grdp IS NULL OR prev_grdp = 0 THEN NULL ELSE (grdp - prev_grdp) / prev_grdp * 100 END AS pct_change FROM p
"""


def top_provinces_by_income(spark: SparkSession, sf_dir: str, k: int = 3) -> DataFrame:
    """The k provinces with the highest mean income in each year.

    The row_number filter is planned as a per-partition group limit before
    the shuffle, so each year ships at most k rows per task.
    """
    df = indicators(spark, sf_dir)
    inc = (df.groupBy("nam", "province").agg(F.avg("average_income").alias("income"))
           .filter(F.col("income").isNotNull()))
    w = Window.partitionBy("nam").orderBy(F.desc("income"), F.asc("province"))
    return (inc.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
            .select("nam", "rank", "province", "income"))


TOP_PROVINCES_BY_INCOME_SQL = f"""
WITH {IND_SQL},
i AS (SELECT nam, province, avg(CASE WHEN isnan(average_income) THEN NULL ELSE average_income END) AS income
      FROM ind GROUP BY ALL HAVING income IS NOT NULL),
r AS (SELECT nam, row_number() OVER (PARTITION BY nam ORDER BY income DESC, province)::INT AS rank, province, income FROM i)
SELECT * FROM r WHERE rank <= 3
"""


def budget_vs_grdp_by_year(spark: SparkSession, sf_dir: str, first: int = 2018, last: int = 2022) -> DataFrame:
    """Level-1 budget spending per year and category next to that year's total GRDP."""
    budget = (read_table(spark, sf_dir, "province_budget")
              .filter(F.col("nam").between(first, last) & (F.col("loai_chi_ngan_sach_lv2") == TOTAL))
              .groupBy("nam", F.col("loai_chi_ngan_sach_lv1").alias("lv1"))
              .agg(F.sum("tong_chi_ngan_sach_trieu_dong").alias("budget_spend")))
    grdp = (read_table(spark, sf_dir, "province_indicators").dropDuplicates()
            .filter(F.col("nam").between(first, last))
            .groupBy("nam").agg(F.sum(nan_free(F.col("grdp"))).alias("grdp_total")))
    return (budget.join(grdp, "nam", "left")
            .withColumn("spend_to_grdp", F.try_divide(F.col("budget_spend"), F.col("grdp_total"))))


BUDGET_VS_GRDP_BY_YEAR_SQL = """
WITH b AS (SELECT nam, loai_chi_ngan_sach_lv1 AS lv1, sum(tong_chi_ngan_sach_trieu_dong)::BIGINT AS budget_spend
           FROM province_budget WHERE nam BETWEEN 2018 AND 2022 AND loai_chi_ngan_sach_lv2 = 'total' GROUP BY ALL),
g AS (SELECT nam, sum(CASE WHEN isnan(grdp) THEN NULL ELSE grdp END) AS grdp_total
      FROM (SELECT DISTINCT * FROM province_indicators) WHERE nam BETWEEN 2018 AND 2022 GROUP BY nam)
SELECT b.nam, b.lv1, b.budget_spend, g.grdp_total,
       CASE WHEN g.grdp_total = 0 THEN NULL ELSE b.budget_spend / g.grdp_total END AS spend_to_grdp
FROM b LEFT JOIN g USING (nam)
"""


def budget_total_consistency(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check each 'total' row of the budget table against the sum of its direct children."""
    df = read_table(spark, sf_dir, "province_budget").select(
        "nam", "tinh", F.col("loai_chi_ngan_sach_lv1").alias("lv1"), F.col("loai_chi_ngan_sach_lv2").alias("lv2"),
        F.col("loai_chi_ngan_sach_lv3").alias("lv3"), F.col("tong_chi_ngan_sach_trieu_dong").alias("amount"))
    lv2_total = F.col("lv2") == TOTAL
    lv3_total = F.col("lv3") == TOTAL

    def children(rows, keys):
        return rows.groupBy(*keys).agg(F.sum("amount").alias("children_sum"),
                                       F.count_if(F.col("amount").isNull()).alias("missing_children"))

    k1 = ["nam", "tinh", "lv1"]
    k2 = ["nam", "tinh", "lv1", "lv2"]
    t1 = (df.filter(lv2_total).select(*k1, F.col("amount").alias("total_amount"))
          .join(children(df.filter(~lv2_total & lv3_total), k1), k1, "left")
          .select(F.lit(1).alias("level"), *k1, F.lit(None).cast("string").alias("lv2"), "total_amount",
                  "children_sum", "missing_children"))
    t2 = (df.filter(~lv2_total & lv3_total).select(*k2, F.col("amount").alias("total_amount"))
          .join(children(df.filter(~lv2_total & ~lv3_total), k2), k2, "left")
          .select(F.lit(2).alias("level"), *k2, "total_amount", "children_sum", "missing_children"))
    out = t1.unionByName(t2).withColumn("missing_children", F.coalesce("missing_children", F.lit(0)).cast("bigint"))
    ok = (F.col("total_amount") == F.col("children_sum")) & (F.col("missing_children") == 0)
    return out.withColumn("consistent", F.coalesce(ok, F.lit(False))).withColumn("level", F.col("level").cast("int"))


BUDGET_TOTAL_CONSISTENCY_SQL = """
WITH b AS (SELECT nam, tinh, loai_chi_ngan_sach_lv1 AS lv1, loai_chi_ngan_sach_lv2 AS lv2, loai_chi_ngan_sach_lv3 AS lv3,
                  tong_chi_ngan_sach_trieu_dong AS amount FROM province_budget),
t AS (SELECT 1 AS level, nam, tinh, lv1, NULL::VARCHAR AS lv2, amount AS total_amount,
             (SELECT sum(c.amount) FROM b c WHERE c.nam = p.nam AND c.tinh = p.tinh AND c.lv1 = p.lv1 AND c.lv2 <> 'total' AND c.lv3 = 'total') AS children_sum,
             (SELECT count(*) FROM b c WHERE c.nam = p.nam AND c.tinh = p.tinh AND c.lv1 = p.lv1 AND c.lv2 <> 'total' AND c.lv3 = 'total' AND c.amount IS NULL) AS missing_children
      FROM b p WHERE lv2 = 'total'
      UNION ALL
      SELECT 2, nam, tinh, lv1, lv2, amount,
             (SELECT sum(c.amount) FROM b c WHERE c.nam = p.nam AND c.tinh = p.tinh AND c.lv1 = p.lv1 AND c.lv2 = p.lv2 AND c.lv3 <> 'total'),
             (SELECT count(*) FROM b c WHERE c.nam = p.nam AND c.tinh = p.tinh AND c.lv1 = p.lv1 AND c.lv2 = p.lv2 AND c.lv3 <> 'total' AND c.amount IS NULL)
      FROM b p WHERE lv2 <> 'total' AND lv3 = 'total')
SELECT level, nam, tinh, lv1, lv2, total_amount, children_sum::BIGINT AS children_sum, missing_children,
       coalesce(total_amount = children_sum AND missing_children = 0, false) AS consistent FROM t
"""


def factors_for_grdp(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Province GRDP per year with every (year, province) keyed factor merged next to it."""
    ind = indicators(spark, sf_dir)
    target = ind.groupBy("nam", "province").agg(F.sum("grdp").alias("grdp"))
    factors = ind.groupBy("nam", "province").agg(F.avg("average_income").alias("average_income"),
                                                 F.sum("labor_size").alias("labor_size"),
                                                 F.sum("budget_expenses").alias("budget_expenses"))
    budget = read_table(spark, sf_dir, "province_budget").filter(
        (F.col("loai_chi_ngan_sach_lv2") != TOTAL) & (F.col("loai_chi_ngan_sach_lv3") != TOTAL))
    budget = (E.unify_province(budget, read_table(spark, sf_dir, "area_lookup"))
              .groupBy("nam", "province").agg(F.sum("tong_chi_ngan_sach_trieu_dong").alias("budget_spend")))
    keys = ["nam", "province"]
    for name, frame in (("indicators", ind), ("province_budget", budget)):
        missing = [k for k in keys if k not in frame.columns]
        if missing:
            raise ValueError(f"merge keys {missing} missing from {name}")
    return target.join(factors, keys, "left").join(budget, keys, "left")


FACTORS_FOR_GRDP_SQL = f"""
WITH {IND_SQL},
t AS (SELECT nam, province, sum(CASE WHEN isnan(grdp) THEN NULL ELSE grdp END) AS grdp,
             avg(CASE WHEN isnan(average_income) THEN NULL ELSE average_income END) AS average_income,
             sum(CASE WHEN isnan(labor_size) THEN NULL ELSE labor_size END) AS labor_size,
             sum(CASE WHEN isnan(budget_expenses) THEN NULL ELSE budget_expenses END) AS budget_expenses FROM ind GROUP BY ALL),
b AS (SELECT nam, province, sum(tong_chi_ngan_sach_trieu_dong)::BIGINT AS budget_spend
      FROM {_unify_sql("(SELECT * FROM province_budget WHERE loai_chi_ngan_sach_lv2 <> 'total' AND loai_chi_ngan_sach_lv3 <> 'total')")}
      GROUP BY ALL)
SELECT t.*, b.budget_spend FROM t LEFT JOIN b USING (nam, province)
"""


def province_spellings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each distinct province spelling: accent-free form, unified accented form and row count."""
    return E.accent_unify_table(read_table(spark, sf_dir, "province_indicators"),
                                read_table(spark, sf_dir, "area_lookup"))


PROVINCE_SPELLINGS_SQL = """
WITH n AS (SELECT trim(tinh) AS tinh, count(*) AS rows FROM province_indicators GROUP BY 1)
SELECT tinh, replace(replace(strip_accents(tinh), 'đ', 'd'), 'Đ', 'D') AS plain,
       coalesce((SELECT trim(a.tone_name) FROM area_lookup a WHERE trim(a.no_tone_name) = n.tinh ORDER BY a.location_id LIMIT 1), tinh) AS tone,
       rows FROM n
"""


def unemployment_rate(spark: SparkSession, sf_dir: str, first: int = 2018, last: int = 2022) -> DataFrame:
    """Unemployed persons as a percentage of the labour force, per province and year."""
    df = read_table(spark, sf_dir, "province_labour").filter(F.col("nam").between(first, last))
    rows = (E.unify_province(df, read_table(spark, sf_dir, "area_lookup")).groupBy("nam", "province")
            .agg(F.sum("labour_force").alias("labour_force"), F.sum("unemployed_persons").alias("unemployed_persons")))
    return rows.withColumn("unemployment_rate", F.try_divide(F.col("unemployed_persons"), F.col("labour_force")) * 100)


UNEMPLOYMENT_RATE_SQL = f"""
SELECT nam, province, sum(labour_force) AS labour_force, sum(unemployed_persons) AS unemployed_persons,
       sum(unemployed_persons) * 100.0 / nullif(sum(labour_force), 0) AS unemployment_rate
FROM {_unify_sql('province_labour')} WHERE nam BETWEEN 2018 AND 2022 GROUP BY ALL
"""


def per_capita_ranking(spark: SparkSession, sf_dir: str, first: int = 2018, last: int = 2022) -> DataFrame:
    """Provinces ranked by GRDP per head and by budget spending per head in each main category.

    Spending comes from the total row of a main category, as its other rows add up to that one.
    """
    areas = read_table(spark, sf_dir, "area_lookup")
    grdp = indicators(spark, sf_dir).select("nam", "province", F.lit("grdp").alias("criterion"), F.col("grdp").alias("amount"))
    totals = (read_table(spark, sf_dir, "province_budget")
              .filter((F.col("loai_chi_ngan_sach_lv2") == TOTAL) & (F.col("loai_chi_ngan_sach_lv3") == TOTAL)))
    spending = E.unify_province(totals, areas).select(
        "nam", "province", F.col("loai_chi_ngan_sach_lv1").alias("criterion"),
        F.col("tong_chi_ngan_sach_trieu_dong").cast("double").alias("amount"))
    amounts = grdp.unionByName(spending).groupBy("nam", "province", "criterion").agg(F.sum("amount").alias("amount"))
    people = (E.unify_province(read_table(spark, sf_dir, "province_population"), areas)
              .groupBy("nam", "province").agg(F.sum("population").alias("population")))
    yearly = (amounts.filter(F.col("nam").between(first, last)).join(people, ["nam", "province"])
              .withColumn("value", F.try_divide("amount", "population")).filter(F.col("value").isNotNull()))
    best_first = Window.partitionBy("criterion").orderBy(F.desc("per_capita"), "province")
    return (yearly.groupBy("criterion", "province").agg(F.count(F.lit(1)).alias("years"), F.avg("value").alias("per_capita"))
            .withColumn("rank", F.row_number().over(best_first)))


PER_CAPITA_RANKING_SQL = f"""
WITH {IND_SQL},
a AS (SELECT nam, province, 'grdp' AS criterion, sum(CASE WHEN isnan(grdp) THEN NULL ELSE grdp END) AS amount FROM ind GROUP BY ALL
      UNION ALL
      SELECT nam, province, loai_chi_ngan_sach_lv1, sum(tong_chi_ngan_sach_trieu_dong) FROM {_unify_sql('province_budget')}
      WHERE loai_chi_ngan_sach_lv2 = 'total' AND loai_chi_ngan_sach_lv3 = 'total' GROUP BY ALL),
p AS (SELECT nam, province, sum(population) AS population FROM {_unify_sql('province_population')} GROUP BY ALL),
v AS (SELECT criterion, province, count(*) AS years, avg(amount * 1.0 / population) AS per_capita
      FROM a JOIN p USING (nam, province)
      WHERE nam BETWEEN 2018 AND 2022 AND amount IS NOT NULL AND population <> 0 GROUP BY ALL)
SELECT *, row_number() OVER (PARTITION BY criterion ORDER BY per_capita DESC, province)::INT AS rank FROM v
"""


def deficit_factors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Features by which provinces with a budget deficit differ from those without.

    Every column of every table in the folder that is keyed by exactly year and
    province is compared, next to the indicators.  The effect is the difference of the group means in
    standard deviations of all units.
    """
    unit = ["nam", "province"]
    areas = read_table(spark, sf_dir, "area_lookup")
    flags = budget_deficit_flag(spark, sf_dir).select(*unit, "has_budget_deficit").filter("has_budget_deficit IS NOT NULL")
    own = indicators(spark, sf_dir).groupBy(*unit).agg(
        F.sum("grdp").alias("grdp"), F.sum("labor_size").alias("labor_size"), F.avg("average_income").alias("average_income"))
    tables = {"deficit": (flags, unit), "indicators": (own, unit)}
    keys = ["nam", "tinh"]
    factor_tables = tables_keyed_by(spark, sf_dir, keys)
    check_keys(factor_tables, keys)
    for name, df in factor_tables.items():
        values = [c for c in df.columns if c not in keys]
        tables[name] = (E.unify_province(df, areas).groupBy(*unit)
                        .agg(*[F.avg(nan_free(F.col(c).cast("double"))).alias(c) for c in values]), unit)
    merged = drop_sparse(all_features(tables, unit, first="deficit"), [*unit, "has_budget_deficit"])
    features = [c for c in merged.columns if c not in (*unit, "has_budget_deficit")]
    long = merged.select("has_budget_deficit", F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("x")) for c in features])))
    in_deficit = F.col("has_budget_deficit")
    stats = long.groupBy("feature").agg(
        F.count(F.when(in_deficit, F.col("x"))).alias("n_deficit"), F.count(F.when(~in_deficit, F.col("x"))).alias("n_other"),
        F.avg(F.when(in_deficit, F.col("x"))).alias("mean_deficit"), F.avg(F.when(~in_deficit, F.col("x"))).alias("mean_other"),
        F.stddev_samp("x").alias("std"))
    out = (stats.withColumn("difference", F.col("mean_deficit") - F.col("mean_other"))
           .withColumn("effect", F.try_divide("difference", "std")))
    strongest = Window.orderBy(F.abs("effect").desc_nulls_last(), "feature")  # one row per column
    return out.withColumn("rank", F.row_number().over(strongest)).drop("std")


_FACTORS = ["grdp", "labor_size", "average_income", "population", "urban_population", "married_persons", "average_lifespan",
            "labour_force", "unemployed_persons", "trained_workers"]

DEFICIT_FACTORS_SQL = f"""
WITH {IND_SQL},
u AS (SELECT nam, province, sum(CASE WHEN isnan(budget_expenses) THEN NULL ELSE budget_expenses END)
                            > sum(CASE WHEN isnan(budget_revenue) THEN NULL ELSE budget_revenue END) AS has_budget_deficit,
             sum(CASE WHEN isnan(grdp) THEN NULL ELSE grdp END) AS grdp,
             sum(CASE WHEN isnan(labor_size) THEN NULL ELSE labor_size END) AS labor_size,
             avg(CASE WHEN isnan(average_income) THEN NULL ELSE average_income END) AS average_income
      FROM ind GROUP BY ALL HAVING has_budget_deficit IS NOT NULL),
p AS (SELECT nam, province, avg(population) AS population, avg(urban_population) AS urban_population, avg(married_persons) AS married_persons,
             avg(CASE WHEN isnan(average_lifespan) THEN NULL ELSE average_lifespan END) AS average_lifespan
      FROM {_unify_sql('province_population')} GROUP BY ALL),
w AS (SELECT nam, province, avg(labour_force) AS labour_force, avg(unemployed_persons) AS unemployed_persons, avg(trained_workers) AS trained_workers
      FROM {_unify_sql('province_labour')} GROUP BY ALL),
m AS (SELECT * FROM u LEFT JOIN p USING (nam, province) LEFT JOIN w USING (nam, province)),
l AS (SELECT has_budget_deficit, unnest([{", ".join(f"'{c}'" for c in _FACTORS)}]) AS feature,
             unnest([{", ".join(f"{c}::DOUBLE" for c in _FACTORS)}]) AS x FROM m),
s AS (SELECT feature, count(x) FILTER (has_budget_deficit) AS n_deficit, count(x) FILTER (NOT has_budget_deficit) AS n_other,
             avg(x) FILTER (has_budget_deficit) AS mean_deficit, avg(x) FILTER (NOT has_budget_deficit) AS mean_other,
             mean_deficit - mean_other AS difference, difference / nullif(stddev_samp(x), 0) AS effect
      FROM l GROUP BY feature HAVING count(*) - count(x) <= 0.9 * count(*))
SELECT *, row_number() OVER (ORDER BY abs(effect) DESC NULLS LAST, feature)::INT AS rank FROM s
"""


def income_change_explained(spark: SparkSession, sf_dir: str, before: int = 2021, after: int = 2022) -> DataFrame:
    """Why average income in each province changed between two years: per activity, its change of pay and of weight.

    Activities weigh by their workers and count where both years have them.  The pay and mix
    effects of a province's activities add up to the change of its income.
    """
    valid = F.col("average_income").isNotNull() & (F.col("labor_size") > 0)
    rows = indicators(spark, sf_dir).filter(F.col("nam").isin(before, after) & valid)
    activity = F.concat("nganh_kinh_te_lv1", F.lit("|"), "nganh_kinh_te_lv2").alias("activity")

    def in_year(value: Column, year: int) -> Column:
        return F.sum(F.when(F.col("nam") == year, value))

    pay = F.col("average_income") * F.col("labor_size")
    years = {"before": before, "after": after}
    pairs = rows.groupBy("province", activity).agg(
        *[in_year(F.col("labor_size"), y).alias(f"workers_{k}") for k, y in years.items()],
        *[in_year(pay, y).alias(f"pay_{k}") for k, y in years.items()]).dropna(subset=["workers_before", "workers_after"])
    whole = Window.partitionBy("province")  # a province has as many rows as activities
    parts = pairs.select("province", "activity",
                         *[(F.col(f"pay_{k}") / F.col(f"workers_{k}")).alias(f"income_{k}") for k in years],
                         *[(F.col(f"workers_{k}") / F.sum(f"workers_{k}").over(whole)).alias(f"weight_{k}") for k in years],
                         *[(F.sum(f"pay_{k}").over(whole) / F.sum(f"workers_{k}").over(whole)).alias(f"province_{k}") for k in years])
    effects = parts.withColumns({
        "pay_effect": F.col("weight_before") * (F.col("income_after") - F.col("income_before")),
        "mix_effect": (F.col("weight_after") - F.col("weight_before")) * (F.col("income_after") - F.col("province_before")),
        "province_change": F.col("province_after") - F.col("province_before")})
    by_effect = whole.orderBy(F.col("pay_effect") + F.col("mix_effect"), "activity")
    return effects.select("province", "activity", *[F.col(f"{m}_{k}").alias(f"{m}_{y}") for m in ("income", "weight") for k, y in years.items()],
                          "pay_effect", "mix_effect", "province_change", F.row_number().over(by_effect).alias("rank"))


INCOME_CHANGE_EXPLAINED_SQL = f"""
WITH {IND_SQL},
y AS (SELECT nam, province, nganh_kinh_te_lv1 || '|' || nganh_kinh_te_lv2 AS activity, sum(labor_size) AS w,
             sum(average_income * labor_size) / sum(labor_size) AS income
      FROM ind WHERE nam IN (2021, 2022) AND average_income IS NOT NULL AND NOT isnan(average_income::DOUBLE)
                 AND labor_size > 0 AND NOT isnan(labor_size::DOUBLE) GROUP BY ALL),
b AS (SELECT province, activity, a.income AS i1, b.income AS i2, a.w / sum(a.w) OVER p AS w1, b.w / sum(b.w) OVER p AS w2
      FROM (FROM y WHERE nam = 2021) a JOIN (FROM y WHERE nam = 2022) b USING (province, activity) WINDOW p AS (PARTITION BY province)),
t AS (SELECT province, sum(w1 * i1) AS p1, sum(w2 * i2) AS p2 FROM b GROUP BY 1),
e AS (SELECT *, w1 * (i2 - i1) AS pay_effect, (w2 - w1) * (i2 - p1) AS mix_effect FROM b JOIN t USING (province))
SELECT province, activity, i1 AS income_2021, i2 AS income_2022, w1 AS weight_2021, w2 AS weight_2022, pay_effect, mix_effect,
       p2 - p1 AS province_change, row_number() OVER (PARTITION BY province ORDER BY pay_effect + mix_effect, activity) AS rank FROM e
"""
