"""Stored dataset profile: pre-aggregated tables that replace raw rows in comparisons.

Layout under a root folder:

* ``overview/`` — one row per column: count, distinct, missing_null,
  missing_zero, missing_negative, missing_empty, min, max, mean, std.
* ``value_counts/`` — categorical columns: feature, value, count (NULL kept).
* ``bins/`` — numeric columns: feature, nbins, bin, lo, count with the
  nice-width rule ``width = nice((max − min) / nbins)``, ``start =
  floor(min / width) × width``, ``bin = floor((x − start) / width)``.

* ``numbers/`` — numeric columns: feature, x, count.

Comparison jobs read these tables instead of rows.  Numbers are bucketed from
their value counts, so a stored side gives the same result as its raw rows
whatever the edges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.functions import bins as B
from sightline.functions.columns import clean, role_of
from sightline.operators.profile import counts_from_values, distinct_and_mode, value_counts_long
from sightline.sources.tables import path_exists

STORE_BINS = (10, 20)


def profile_overview(df: DataFrame, values: DataFrame | None = None) -> DataFrame:
    """Overview table of the store; ``values`` may pass precomputed long value counts of df."""
    vc = values if values is not None else value_counts_long(df)
    counts = counts_from_values(vc)
    nd = distinct_and_mode(vc).select("feature", "n_distinct")
    return (counts.join(nd, "feature")
            .select("feature", F.col("total").alias("count"), F.col("n_distinct").alias("distinct"),
                    F.col("n_null").alias("missing_null"), F.col("n_zero").alias("missing_zero"),
                    F.col("n_negative").alias("missing_negative"), F.col("n_empty").alias("missing_empty"),
                    F.col("num_min").alias("min"), F.col("num_max").alias("max"), "mean", "std", "position")
            .orderBy("position").drop("position"))


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if role_of(f.dataType) == "numeric"]


def categorical_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if role_of(f.dataType) != "numeric"]


def number_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """(feature, x, count) of the non-null values of numeric columns."""
    if not columns:
        return df.sparkSession.createDataFrame([], "feature string, x double, count bigint")
    long = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), clean(df, c).cast("double").alias("x")) for c in columns])))
    return long.filter(F.col("x").isNotNull()).groupBy("feature", "x").agg(F.count(F.lit(1)).alias("count"))


def open_bins(numbers: DataFrame, nbins_list=STORE_BINS) -> DataFrame:
    """(feature, nbins, bin, lo, count) for each bin count, from the value counts of numeric columns."""
    ranges = numbers.groupBy("feature").agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    params = (ranges.withColumn("nbins", F.explode(F.array(*[F.lit(n) for n in nbins_list])))
              .withColumn("width", B.nice_width((F.col("hi") - F.col("lo")) / F.col("nbins")))
              .withColumn("start", B.bin_start(F.col("lo"), F.col("width"))).drop("lo", "hi"))
    return (numbers.join(F.broadcast(params), "feature")  # a few rows per column of the table
            .groupBy("feature", "nbins", B.position(F.col("x"), F.col("start"), F.col("width")).alias("bin"))
            .agg(F.sum("count").alias("count"), F.first("start").alias("start"), F.first("width").alias("width"))
            .select("feature", "nbins", F.col("bin").cast("bigint").alias("bin"),
                    F.round(F.col("start") + F.col("bin") * F.col("width"), 10).alias("lo"), "count"))


def write_profile_store(df: DataFrame, root: str, mode: str = "errorifexists") -> DataFrame:
    """Compute and write the store tables; return the overview as read back.

    The long value counts are computed once and cached for the two tables
    derived from them (overview and categorical value counts), so the input
    is scanned twice in all: once for these, once for the counts of numbers,
    from which the bins follow.
    """
    root = root.rstrip("/")
    vc = value_counts_long(df).persist()
    try:
        profile_overview(df, vc).write.mode(mode).parquet(f"{root}/overview")
        cats = categorical_columns(df)
        if cats:
            (vc.filter(F.col("feature").isin(*cats)).select("feature", "value", "count")
             .write.mode(mode).partitionBy("feature").parquet(f"{root}/value_counts"))
    finally:
        vc.unpersist()
    number_counts(df, numeric_columns(df)).write.mode(mode).parquet(f"{root}/numbers")
    numbers = df.sparkSession.read.parquet(f"{root}/numbers")
    open_bins(numbers).write.mode(mode).partitionBy("feature").parquet(f"{root}/bins")
    return df.sparkSession.read.parquet(f"{root}/overview")


def held_bucket() -> Column:
    """Bucket of x among k buckets; values beyond the outer edges fall into the first or last one."""
    return F.least(F.greatest(B.position(F.col("x"), F.col("start"), F.col("width")), F.lit(0)), F.col("k") - 1)


class RawSide:
    """A comparison side backed by raw rows."""

    def __init__(self, df: DataFrame):
        self.df = df

    def category_counts(self, features: list[str]) -> DataFrame:
        df = self.df
        pairs = F.array(*[F.struct(F.lit(f).alias("feature"), clean(df, f).cast("string").alias("value"))
                          for f in features])
        return (df.select(F.explode(pairs).alias("p")).select("p.feature", "p.value")
                .groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n")))

    def numeric_values(self, features: list[str]) -> DataFrame:
        df = self.df
        return (df.select(F.explode(F.array(*[
            F.struct(F.lit(f).alias("feature"), clean(df, f).cast("double").alias("x")) for f in features])).alias("p"))
            .select("p.feature", "p.x").filter(F.col("x").isNotNull()))

    def ranges(self, features: list[str]) -> DataFrame:
        return self.numeric_values(features).groupBy("feature").agg(F.min("x").alias("lo"), F.max("x").alias("hi"))

    def bucket_counts(self, features: list[str], params: DataFrame) -> DataFrame:
        """(feature, nbins, bucket, n) with params: feature, nbins, start, width, k."""
        return (self.numeric_values(features).join(F.broadcast(params), "feature")
                .groupBy("feature", "nbins", held_bucket().alias("bucket")).agg(F.count(F.lit(1)).alias("n")))


class StoredSide:
    """A comparison side backed by a stored profile."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def overview(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/overview")

    def category_counts(self, features: list[str]) -> DataFrame:
        vc = self.spark.read.parquet(f"{self.root}/value_counts")
        return (vc.filter(F.col("feature").isin(*features))
                .select("feature", "value", F.col("count").alias("n")))

    def ranges(self, features: list[str]) -> DataFrame:
        return (self.overview().filter(F.col("feature").isin(*features))
                .select("feature", F.col("min").alias("lo"), F.col("max").alias("hi")))

    def bucket_counts(self, features: list[str], params: DataFrame) -> DataFrame:
        """(feature, nbins, bucket, n) from the stored value counts, as from raw rows."""
        numbers = self.spark.read.parquet(f"{self.root}/numbers").filter(F.col("feature").isin(*features))
        return (numbers.join(F.broadcast(params), "feature")
                .groupBy("feature", "nbins", held_bucket().alias("bucket")).agg(F.sum("count").alias("n")))


def open_side(spark: SparkSession, source) -> "RawSide | StoredSide":
    """A comparison side from a DataFrame, a stored profile folder, or a raw Parquet folder.

    A folder holding an ``overview`` table is read as a stored profile;
    any other folder is read as raw rows.
    """
    if isinstance(source, DataFrame):
        return RawSide(source)
    root = str(source).rstrip("/")
    if path_exists(spark, f"{root}/overview"):
        return StoredSide(spark, root)
    return RawSide(spark.read.parquet(root))
