"""Stored profiles of single days, from which longer spans are answered exactly.

Layout under a root folder: ``values/day=<date>/`` with one row per column and distinct
value of the day (a 128-bit fingerprint, its number of rows, and the number itself
where the column has numbers), and ``days/day=<date>/`` with a fingerprint of the day's rows.
Distinct counts of several days can't be added up, but their values can be united.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.functions.columns import EMPTY_TEXTS, NUMERIC_TYPES, clean, row_fingerprint
from sightline.sources.tables import path_exists

_VALUE = ["feature", "key", "x", "note"]


def _value(df: DataFrame, name: str) -> Column:
    """(feature, key, x, note) of a column's value; key is null for a null."""
    c = clean(df, name)
    if isinstance(df.schema[name].dataType, NUMERIC_TYPES):
        x, note = c.cast("double"), F.lit(None).cast("string")
    else:
        x, note = F.lit(None).cast("double"), F.when(c.isin(*EMPTY_TEXTS), "empty").when(c == "0", "zero")
    return F.struct(F.lit(name).alias("feature"), F.when(c.isNotNull(), row_fingerprint(df, [name])).alias("key"), x.alias("x"), note.alias("note"))


def renew_day_profiles(df: DataFrame, root: str, day: str, key: str, columns: list[str]) -> list:
    """Profile the days in ``df`` whose rows are new or have changed; returns these days.

    ``df`` holds all rows of each of its days, and may be just the days delivered
    last: profiles of other days stay as they are.  Rows that share ``key`` are copies of
    one row and count once.  The day's own fingerprint
    is written last, so an interrupted run does the day again.
    """
    spark = df.sparkSession
    df = df.filter(F.col(day).isNotNull())
    marks = df.select(F.col(day).alias("day"), row_fingerprint(df, [key, *columns]).alias("mark")).distinct()
    found = marks.groupBy("day").agg(F.count("*").alias("n"), *[F.sum(F.col(f"mark.{h}").cast("decimal(38,0)")).alias(h) for h in ("h1", "h2")])
    if path_exists(spark, f"{root}/days"):
        found = found.join(spark.read.parquet(f"{root}/days").select("day", "n", "h1", "h2"), ["day", "n", "h1", "h2"], "left_anti")
    changed = found.collect()  # one row a day
    if not changed:
        return []
    days = sorted(r["day"] for r in changed)
    own = df.filter(F.col(day).isin(days)).dropDuplicates([key])
    values = (own.select(F.col(day).alias("day"), F.inline(F.array(*[_value(own, c) for c in columns])))
              .groupBy("day", *_VALUE).agg(F.count("*").alias("n")))
    for table, name in ((values, "values"), (spark.createDataFrame(changed, found.schema), "days")):
        table.repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(f"{root}/{name}")
    return days


def profile_of_spans(spark: SparkSession, root: str, span: Column, name: str) -> DataFrame:
    """Profile of every column over spans of days; ``span`` maps the column ``day`` to its span.

    Reads stored profiles only.  All figures equal those of the days' rows.
    """
    days = spark.read.parquet(f"{root}/values").withColumn(name, span)
    values = days.groupBy(name, *_VALUE).agg(F.sum("n").alias("n"))
    rows = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0)).alias
    x, n = F.col("x"), F.col("n")
    # Deviations are taken from the mean itself: sums of squares lose digits where the mean is large.
    means = days.filter("x is not null").groupBy(name, "feature").agg((F.sum(x * n) / F.sum("n")).alias("mean"), F.sum("n").alias("numbers"))
    return (values.join(means, [name, "feature"], "left").groupBy(name, "feature").agg(
        F.sum("n").alias("count"), F.count("key").alias("distinct"), rows(F.col("key").isNull())("missing_null"),
        rows((x == 0) | (F.col("note") == "zero"))("missing_zero"), rows(x < 0)("missing_negative"), rows(F.col("note") == "empty")("missing_empty"),
        F.min("x").alias("min"), F.max("x").alias("max"), F.first("mean").alias("mean"),
        F.when(F.first("numbers") > 1, F.sqrt(F.sum(n * (x - F.col("mean")) ** 2) / (F.first("numbers") - 1))).alias("std")))
