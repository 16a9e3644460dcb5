"""Enrichment of profiles with derived columns and lookup tables.

Lookups (areas, phone prefixes, occupation names) are fixed-size
tables.  They are joined with plain joins and adaptive execution turns the
join into a broadcast once it has measured the lookup side, so no size is
assumed up front.  Derived columns are native expressions (no Python UDFs).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sightline.functions.text import strip_accents


def age_band(age: Column) -> Column:
    """<18, 18-24, 25-34, 35-44, 45-54 (upper bound excluded), 55-65 (inclusive), >65; NULL stays NULL."""
    return (F.when(age.isNull(), F.lit(None).cast("string"))
            .when(age < 18, "<18").when(age < 25, "18-24").when(age < 35, "25-34")
            .when(age < 45, "35-44").when(age < 55, "45-54").when(age <= 65, "55-65")
            .otherwise(">65"))


# Device model ids that belong to Microsoft phones.
MICROSOFT_MODELS = ("rm-1040", "rm-1067")


def phone_brand(device_name: Column) -> Column:
    """Brand from a raw device model name."""
    d = F.lower(F.trim(device_name))
    first = F.split(d, " ").getItem(0)
    return (F.when(device_name.isNull() | (device_name == "Null"), F.lit(None).cast("string"))
            .when(d.contains("ip") | d.contains("apple"), "Apple")
            .when(d.contains(" "), F.concat(F.upper(F.substring(first, 1, 1)), F.substring(first, 2, 1 << 20)))
            .when(d.contains(MICROSOFT_MODELS[0]) | d.contains(MICROSOFT_MODELS[1]), "Microsoft")
            .otherwise("Unknown"))


def with_operator(df: DataFrame, prefixes: DataFrame, phone_col: str = "masked_phone",
                  default: str = "Other_Countries") -> DataFrame:
    """Mobile operator from the 7-character masked prefix of the phone number."""
    p = prefixes.select(F.col("masked_prefix").alias("_mp"), F.col("operator").alias("_op"))
    j = df.join(p, F.substring(F.col(phone_col), 1, 7) == F.col("_mp"), "left")
    return (j.withColumn("operator", F.when(F.col(phone_col).isNull(), F.lit(None).cast("string"))
                         .otherwise(F.coalesce(F.col("_op"), F.lit(default))))
            .drop("_mp", "_op"))


def with_area(df: DataFrame, areas: DataFrame, key: str = "location_id") -> DataFrame:
    """Trimmed area name and region name of the matching area row."""
    a = areas.select(F.col("location_id").alias("_loc"), F.trim("tone_name").alias("area_name"),
                     F.col("region_name").alias("region_name"))
    return df.join(a, df[key] == a["_loc"], "left").drop("_loc")


def occupation_levels(df: DataFrame, names: DataFrame, key: str = "occupation_id") -> DataFrame:
    """Split an 8-digit occupation code into four levels and attach level names.

    Level k keeps the code down to its k-th pair of digits; a level whose own
    pair is 00 does not exist (NULL).  Names are looked up on the code with
    the lower pairs zeroed.
    """
    i = F.col(key).cast("bigint")
    valid = i.isNotNull() & (i != 0)
    lv0 = F.when(valid, F.floor(i / 1_000_000))
    lv1 = F.when(valid & (i % 1_000_000 != 0), (F.floor(i / 10_000) * 10_000) % 1_000_000)
    lv2 = F.when(valid & (i % 10_000 != 0), (F.floor(i / 100) * 100) % 1_000_000)
    lv3 = F.when(valid & (i % 100 != 0), i)
    out = df.withColumns({"lv0": lv0.cast("bigint"), "lv1": lv1.cast("bigint"), "lv2": lv2.cast("bigint"),
                          "lv3": lv3.cast("bigint"),
                          "_k0": F.when(valid, F.floor(i / 1_000_000) * 1_000_000).cast("bigint"),
                          "_k1": F.when(valid & (i % 1_000_000 != 0), F.floor(i / 10_000) * 10_000).cast("bigint"),
                          "_k2": F.when(valid & (i % 10_000 != 0), F.floor(i / 100) * 100).cast("bigint")})
    n = names.select(F.col("occupation_id").alias("_id"), F.trim("name").alias("_name"))
    for k in range(3):
        nk = n.select(F.col("_id").alias(f"_id{k}"), F.col("_name").alias(f"lv{k}_name"))
        out = out.join(nk, out[f"_k{k}"] == nk[f"_id{k}"], "left").drop(f"_id{k}", f"_k{k}")
    return out


def occupation_rollup(levels: DataFrame, missing: str = "nan") -> DataFrame:
    """Counts per level-0 name and per 'level0|level1' name pair, with share of kept rows."""
    kept = levels.filter(F.col("lv0").isNotNull())
    n0 = F.coalesce(F.col("lv0_name"), F.lit(missing))
    n1 = F.coalesce(F.col("lv1_name"), F.lit(missing))
    labelled = kept.select(F.explode(F.array(
        F.struct(F.lit("lv0").alias("grain"), n0.alias("label")),
        F.struct(F.lit("lv0|lv1").alias("grain"), F.concat_ws("|", n0, n1).alias("label")))).alias("p"))
    counts = labelled.groupBy(F.col("p.grain").alias("grain"), F.col("p.label").alias("label")).agg(
        F.count(F.lit(1)).alias("count"))
    total = F.broadcast(kept.agg(F.count(F.lit(1)).alias("_n")))
    return counts.crossJoin(total).select("grain", "label", "count", (F.col("count") / F.col("_n")).alias("share"))


def population_pyramid(df: DataFrame, age: Column, gender: Column, male: str = "M", female: str = "F",
                       step: int = 5, top: int = 85) -> DataFrame:
    """Counts per gender in (lo, hi] age bands up to ``top`` plus '<top>+', densified, with share in gender."""
    n_bands = top // step
    labels = [f"{i * step}-{(i + 1) * step}" for i in range(n_bands)] + [f"{top}+"]
    band_idx = (F.when(age <= step, 0).when(age > top, n_bands)
                .otherwise(F.ceil(age / step).cast("int") - 1))
    g = F.when(gender == male, F.lit(male)).when(gender == female, F.lit(female))
    counts = (df.select(g.alias("gender"), age.alias("age"))
              .filter(F.col("gender").isNotNull() & F.col("age").isNotNull())
              .groupBy("gender", band_idx.alias("b")).agg(F.count(F.lit(1)).alias("count")))
    spark = df.sparkSession
    grid = spark.createDataFrame([(gv, i, lab) for gv in (male, female) for i, lab in enumerate(labels)],
                                 "gender string, b int, band string")
    dense = F.broadcast(grid).join(counts, ["gender", "b"], "left").withColumn("count", F.coalesce("count", F.lit(0)))
    w = Window.partitionBy("gender")
    tot = F.sum("count").over(w)
    return dense.select("gender", "band", F.col("count").cast("bigint").alias("count"),
                        F.when(tot > 0, F.col("count") / tot).otherwise(F.lit(0.0)).alias("share"))


def area_share(df: DataFrame, areas: DataFrame, key: str = "location_id", outliers: tuple = (1,),
               cap_factor: float = 1.5) -> DataFrame:
    """Rows per area over the complete area list with share and a capped display value for outliers."""
    counts = df.groupBy(F.col(key).alias("location_id")).agg(F.count(F.lit(1)).alias("n"))
    full = (areas.select("location_id", F.trim("tone_name").alias("area_name"))
            .join(counts, "location_id", "left")
            .withColumn("count", F.coalesce("n", F.lit(0)).cast("bigint")).drop("n"))
    is_out = F.col("location_id").isin(*outliers)
    totals = F.broadcast(full.agg(F.sum("count").alias("_matched"),
                                  (cap_factor * F.max(F.when(~is_out, F.col("count")))).alias("_cap")))
    return full.crossJoin(totals).select(
        "location_id", "area_name", "count", F.try_divide(F.col("count"), F.col("_matched")).alias("share"),
        F.when(is_out, F.least(F.col("count").cast("double"), F.col("_cap")))
        .otherwise(F.col("count").cast("double")).alias("display_value"))


def geo_grid(df: DataFrame, lat: Column, lon: Column, weight: Column, cell: float = 0.5) -> DataFrame:
    """Counts and summed weight per grid cell, plus the bounding box of all kept points."""
    pts = df.select(lat.cast("double").alias("lat"), lon.cast("double").alias("lon"), weight.alias("w")).filter(
        F.col("lat").isNotNull() & F.col("lon").isNotNull())
    cells = pts.groupBy(F.floor(F.col("lat") / cell).cast("int").alias("cell_lat"),
                        F.floor(F.col("lon") / cell).cast("int").alias("cell_lon")).agg(
        F.count(F.lit(1)).alias("points"), F.coalesce(F.sum("w"), F.lit(0.0)).alias("weight"))
    box = F.broadcast(pts.agg(F.min("lat").alias("min_lat"), F.max("lat").alias("max_lat"),
                              F.min("lon").alias("min_lon"), F.max("lon").alias("max_lon")))
    return cells.crossJoin(box)


def unify_province(df: DataFrame, areas: DataFrame, name_col: str = "tinh", out_col: str = "province",
                   ignore_case: bool = True) -> DataFrame:
    """Trimmed name, replaced by the accented area name when it equals an unaccented spelling.

    When several areas share the spelling, the one with the smallest
    location_id wins.
    """
    key = (lambda c: F.lower(c)) if ignore_case else (lambda c: c)
    lk = (areas.select(key(F.trim("no_tone_name")).alias("_k"), F.trim("tone_name").alias("_tone"), "location_id")
          .groupBy("_k").agg(F.min(F.struct("location_id", "_tone")).alias("_m"))
          .select("_k", F.col("_m._tone").alias("_tone")))
    name = F.trim(F.col(name_col))
    j = df.withColumn("_name", name).join(lk, key(F.col("_name")) == F.col("_k"), "left")
    return j.withColumn(out_col, F.coalesce(F.col("_tone"), F.col("_name"))).drop("_k", "_tone", "_name")


def accent_unify_table(df: DataFrame, areas: DataFrame, name_col: str = "tinh") -> DataFrame:
    """Per distinct trimmed name: unaccented form, unified accented form (exact match), rows."""
    counts = df.groupBy(F.trim(F.col(name_col)).alias("tinh")).agg(F.count(F.lit(1)).alias("rows"))
    unified = unify_province(counts, areas, "tinh", "tone", ignore_case=False)
    return unified.select("tinh", strip_accents(F.col("tinh")).alias("plain"), "tone", "rows")
