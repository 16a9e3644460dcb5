"""Exact quantiles of large groups."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

BINS = 4_000
ACCURACY = 10_000


def grouped_quantiles(df: DataFrame, keys: list[str], x: str, probs: list[float]) -> DataFrame:
    """(keys, quantiles): exact quantiles with linear interpolation, in the order of ``probs``.

    The values of all groups together are cut into bins of about equal size.  Counts
    per group and bin tell which bins hold the wanted ranks, and only the values in
    these are ranked.  So a task holds counts, neither its rows nor a sketch per
    group.  At most ``BINS`` cuts come to the driver.  There must be few groups, as
    their wanted bins are broadcast.  Keys are not null.
    """
    values = df.select(*keys, F.col(x).cast("double").alias("x")).filter(F.col("x").isNotNull())
    cuts = values.agg(F.percentile_approx("x", [i / BINS for i in range(1, BINS)], ACCURACY)).first()[0] or []
    splits = sorted({float("-inf"), 0.0, float("inf"), *(c for c in cuts if c == c)})
    binned = Bucketizer(splits=splits, inputCol="x", outputCol="bin", handleInvalid="keep").transform(values)

    group = Window.partitionBy(*keys)
    counts = (binned.groupBy(*keys, "bin").agg(F.count(F.lit(1)).alias("rows"))
              .withColumns({"n": F.sum("rows").over(group), "before": F.sum("rows").over(group.orderBy("bin")) - F.col("rows")}))
    ranks = [F.lit(float(p)) * (F.col("n") - 1) for p in probs]
    holds = [(F.col("before") <= r) & (r < F.col("before") + F.col("rows")) for rank in ranks for r in (F.floor(rank), F.ceil(rank))]
    wanted = counts.filter(reduce(or_, holds)).drop("rows")

    found = binned.join(F.broadcast(wanted), [*keys, "bin"]).groupBy(*keys, "bin", "n", "before", "x").agg(F.count(F.lit(1)).alias("rows"))
    so_far = F.col("before") + F.sum("rows").over(Window.partitionBy(*keys, "bin").orderBy("x"))
    at = lambda r: F.min(F.when(F.col("so_far") > r, F.col("x")))
    picked = found.withColumn("so_far", so_far).groupBy(*keys, "n").agg(*[
        at(r).alias(f"{end}_{i}") for i, rank in enumerate(ranks) for end, r in (("below", F.floor(rank)), ("above", F.ceil(rank)))])
    between = [F.col(f"below_{i}") + (F.col(f"above_{i}") - F.col(f"below_{i}")) * (rank - F.floor(rank)) for i, rank in enumerate(ranks)]
    return picked.select(*keys, F.array(*between).alias("quantiles"))
