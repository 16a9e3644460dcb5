"""Population stability index (PSI) and its variants.

Shape of every PSI job: bucket edges from the expected side (a one-row or
per-key aggregate), bucket ids by counting inner edges ≤ v (a higher-order
``filter`` over a small array, no UDF), bucket counts per side with partial
aggregation, dense bucket grid, then Σ (e − a) ln(e / a) with empty shares
replaced by 0.0001.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sightline.functions import bins as B
from sightline.functions.stats import quantiles

EMPTY_SHARE = 0.0001


def _share(n: Column, total: Column) -> Column:
    s = F.try_divide(F.coalesce(n, F.lit(0)), total)  # null, and so a null PSI, for a side without values
    return F.when(s == 0, F.lit(EMPTY_SHARE)).otherwise(s)


def psi_term(e: Column, a: Column) -> Column:
    return (e - a) * F.log(e / a)


def band(psi: Column, cuts: tuple[float, float] = (0.1, 0.25)) -> Column:
    """0 stable, 1 watch, 2 shifted; 3 for the −1 'nothing in common' marker, null for a null PSI."""
    return (F.when(psi.isNull(), F.lit(None).cast("int")).when(psi == -1, F.lit(3)).when(psi < cuts[0], F.lit(0))
            .when(psi < cuts[1], F.lit(1)).otherwise(F.lit(2)))


def quantile_inner_edges(x: Column, buckets: int = 10) -> Column:
    """Aggregate: inner edges b_1…b_{n−1} at quantiles k/n (linear interpolation)."""
    return quantiles(x, [k / buckets for k in range(1, buckets)])


def equal_width_inner_edges(lo: Column, hi: Column, buckets: int = 10) -> Column:
    return F.array(*[lo + (hi - lo) * (k / buckets) for k in range(1, buckets)])


def bucket_psi(values: DataFrame, edges: DataFrame, keys: list[str], buckets: int = 10) -> DataFrame:
    """Per-bucket shares and PSI terms.

    ``values``: keys…, side ('e' or 'a'), x.  ``edges``: keys…, inner (array of
    buckets − 1 edges).  Output: keys…, bucket, e_n, a_n, e_tot, a_tot, e, a, psi.
    """
    # One row of edges per key: a column or bucket type, never a value of the data.
    counted = values.join(F.broadcast(edges), keys) if keys else values.crossJoin(F.broadcast(edges))
    counts = (counted.groupBy(*keys, B.inner_edge_bucket(F.col("x"), F.col("inner")).alias("bucket"))
              .agg(F.count_if(F.col("side") == "e").alias("e_n"), F.count_if(F.col("side") == "a").alias("a_n")))
    totals = values.groupBy(*keys).agg(F.count_if(F.col("side") == "e").alias("e_tot"),
                                       F.count_if(F.col("side") == "a").alias("a_tot"))
    grid = totals.select(*keys, "e_tot", "a_tot",
                         F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))).alias("bucket"))
    dense = grid.join(counts, keys + ["bucket"], "left")
    e = _share(F.col("e_n"), F.col("e_tot"))
    a = _share(F.col("a_n"), F.col("a_tot"))
    return dense.select(*keys, "bucket", F.coalesce("e_n", F.lit(0)).alias("e_n"),
                        F.coalesce("a_n", F.lit(0)).alias("a_n"), "e_tot", "a_tot",
                        e.alias("e"), a.alias("a"), psi_term(e, a).alias("psi"))


def psi_total(per_bucket: DataFrame, keys: list[str]) -> DataFrame:
    return per_bucket.groupBy(*keys).agg(F.sum("psi").alias("psi"))


def sides(expected: DataFrame, actual: DataFrame, x: Column, keys: list[Column] | None = None) -> DataFrame:
    """Union of both sides as (keys…, side, x) with NULL values dropped."""
    keys = keys or []
    e = expected.select(*keys, F.lit("e").alias("side"), x.cast("double").alias("x"))
    a = actual.select(*keys, F.lit("a").alias("side"), x.cast("double").alias("x"))
    return e.unionByName(a).filter(F.col("x").isNotNull())


def psi_numeric(expected: DataFrame, actual: DataFrame, x: Column, buckets: int = 10) -> DataFrame:
    """PSI with equal-width ('bins') and quantile ('quantiles') buckets of the expected side."""
    vals = sides(expected, actual, x)
    e_only = vals.filter(F.col("side") == "e")
    stats = e_only.agg(F.min("x").alias("lo"), F.max("x").alias("hi"),
                       quantile_inner_edges(F.col("x"), buckets).alias("q"))
    edges = stats.select(F.inline(F.array(
        F.struct(F.lit("bins").alias("bucket_type"),
                 equal_width_inner_edges(F.col("lo"), F.col("hi"), buckets).alias("inner")),
        F.struct(F.lit("quantiles").alias("bucket_type"), F.col("q").alias("inner")))))
    typed = vals.crossJoin(F.broadcast(edges.select("bucket_type")))
    return psi_total(bucket_psi(typed, edges, ["bucket_type"], buckets), ["bucket_type"])


def psi_bucket_table(expected: DataFrame, actual: DataFrame, x: Column, buckets: int = 10,
                     cuts: tuple[float, float] = (0.1, 0.25)) -> DataFrame:
    """Bucket table on quantile breakpoints of the expected side (not widened).

    Values outside [b_0, b_n] fall in no bucket but still count in the side sizes.
    """
    vals = sides(expected, actual, x)
    probs = [k / buckets for k in range(0, buckets + 1)]
    edges = F.broadcast(vals.filter(F.col("side") == "e").agg(quantiles(F.col("x"), probs).alias("b")))
    sizes = F.broadcast(vals.agg(F.count_if(F.col("side") == "e").alias("e_tot"),
                                 F.count_if(F.col("side") == "a").alias("a_tot")))
    inner = F.slice(F.col("b"), 2, buckets - 1)
    in_range = (F.col("x") >= F.col("b")[0]) & (F.col("x") <= F.col("b")[buckets])
    counts = (vals.crossJoin(edges).filter(in_range)
              .groupBy(B.inner_edge_bucket(F.col("x"), inner).alias("bucket"))
              .agg(F.count_if(F.col("side") == "e").alias("e_count"), F.count_if(F.col("side") == "a").alias("a_count")))
    grid = edges.crossJoin(sizes).select("b", "e_tot", "a_tot",
                                         F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))).alias("bucket"))
    rows = (grid.join(counts, "bucket", "left")
            .select("bucket", F.col("b")[F.col("bucket")].alias("lo"), F.col("b")[F.col("bucket") + 1].alias("hi"),
                    F.coalesce("e_count", F.lit(0)).alias("e_count"), F.coalesce("a_count", F.lit(0)).alias("a_count"),
                    "e_tot", "a_tot"))
    e = _share(F.col("e_count"), F.col("e_tot"))
    a = _share(F.col("a_count"), F.col("a_tot"))
    body = rows.select("bucket", "lo", "hi", "e_count", "a_count",
                       (F.col("e_count") / F.col("e_tot")).alias("e_pct"),
                       (F.col("a_count") / F.col("a_tot")).alias("a_pct"), psi_term(e, a).alias("psi"))
    total = body.agg(F.lit(-1).alias("bucket"), F.lit(None).cast("double").alias("lo"),
                     F.lit(None).cast("double").alias("hi"), F.sum("e_count").alias("e_count"),
                     F.sum("a_count").alias("a_count"), F.sum("e_pct").alias("e_pct"),
                     F.sum("a_pct").alias("a_pct"), F.sum("psi").alias("psi"))
    all_rows = body.unionByName(total)
    band_col = band(F.col("_tp"), cuts)
    total_psi = F.broadcast(total.select(F.col("psi").alias("_tp")))
    return (all_rows.crossJoin(total_psi)
            .select(F.col("bucket").cast("int").alias("bucket"), "lo", "hi",
                    F.col("e_count").cast("bigint").alias("e_count"), F.col("a_count").cast("bigint").alias("a_count"),
                    "e_pct", "a_pct", "psi", band_col.alias("band")))


def category_counts(df: DataFrame, features: dict[str, Column], side: str) -> DataFrame:
    """Long (feature, value, side, n) counts of several categorical columns, NULLs dropped."""
    pairs = F.array(*[F.struct(F.lit(k).alias("feature"), v.cast("string").alias("value"))
                      for k, v in features.items()])
    return (df.select(F.explode(pairs).alias("p")).select("p.feature", "p.value")
            .filter(F.col("value").isNotNull())
            .groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n"))
            .withColumn("side", F.lit(side)))


def psi_categorical_from_counts(counts: DataFrame, feature_names: list[str]) -> DataFrame:
    """PSI on common categories with renormalised shares; −1 when nothing is common.

    ``counts``: feature, value, side ('e'/'a'), n.  Shares are renormalised
    with per-feature totals from a ``groupBy`` (no window over values).
    """
    wide = (counts.groupBy("feature", "value")
            .agg(F.sum(F.when(F.col("side") == "e", F.col("n"))).alias("en"),
                 F.sum(F.when(F.col("side") == "a", F.col("n"))).alias("an"))
            .filter((F.col("en") > 0) & (F.col("an") > 0)))
    totals = wide.groupBy("feature").agg(F.sum("en").alias("et"), F.sum("an").alias("at"),
                                         F.count(F.lit(1)).alias("n_common"))
    e = F.col("en") / F.col("et")
    a = F.col("an") / F.col("at")
    psi = wide.join(totals, "feature").groupBy("feature").agg(F.sum(psi_term(e, a)).alias("psi"))
    names = counts.sparkSession.createDataFrame([(f,) for f in feature_names], "feature string")
    return (names.join(totals.select("feature", "n_common"), "feature", "left").join(psi, "feature", "left")
            .select("feature", F.coalesce("n_common", F.lit(0)).cast("bigint").alias("n_common"),
                    F.coalesce("psi", F.lit(-1.0)).alias("psi")))


def psi_categorical(expected: DataFrame, actual: DataFrame, features: dict[str, Column]) -> DataFrame:
    counts = category_counts(expected, features, "e").unionByName(category_counts(actual, features, "a"))
    return psi_categorical_from_counts(counts, list(features))


def psi_with_missing(train: DataFrame, test: DataFrame, columns: dict[str, Column],
                     sentinel: float = -3.0, buckets: int = 10) -> DataFrame:
    """Equal-width PSI per column twice: missing kept as a sentinel, and missing dropped."""
    def long(df, side):
        structs = []
        for k, v in columns.items():
            x = v.cast("double")
            structs.append(F.struct(F.lit(k).alias("feature"), F.lit("kept").alias("variant"),
                                    F.coalesce(x, F.lit(sentinel)).alias("x")))
            structs.append(F.struct(F.lit(k).alias("feature"), F.lit("dropped").alias("variant"), x.alias("x")))
        return df.select(F.explode(F.array(*structs)).alias("p")).select(
            "p.feature", "p.variant", F.lit(side).alias("side"), "p.x")
    vals = long(train, "e").unionByName(long(test, "a")).filter(F.col("x").isNotNull())
    keys = ["feature", "variant"]
    edges = (vals.filter(F.col("side") == "e").groupBy(*keys)
             .agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
             .select(*keys, equal_width_inner_edges(F.col("lo"), F.col("hi"), buckets).alias("inner")))
    totals = psi_total(bucket_psi(vals, edges, keys, buckets), keys)
    return (totals.groupBy("feature")
            .agg(F.max(F.when(F.col("variant") == "kept", F.col("psi"))).alias("psi_kept"),
                 F.max(F.when(F.col("variant") == "dropped", F.col("psi"))).alias("psi_dropped")))


def psi_group_matrix(df: DataFrame, x: Column, group: Column, buckets: int = 10) -> DataFrame:
    """PSI for every pair of groups g1 < g2, buckets from quantiles of g1.

    Values are first reduced to (group, value, count), so the pair join
    replicates distinct values only, never raw rows.
    """
    vals = (df.select(group.alias("g"), x.cast("double").alias("x"))
            .filter(F.col("g").isNotNull() & F.col("x").isNotNull()))
    weighted = vals.groupBy("g", "x").agg(F.count(F.lit(1)).alias("w"))
    per_group = vals.groupBy("g").agg(quantile_inner_edges(F.col("x"), buckets).alias("inner"),
                                      F.count(F.lit(1)).alias("n"))
    pairs = (per_group.alias("p1").join(per_group.alias("p2"), F.col("p1.g") < F.col("p2.g"))
             .select(F.col("p1.g").alias("g1"), F.col("p2.g").alias("g2"), F.col("p1.inner").alias("inner"),
                     F.col("p1.n").alias("n1"), F.col("p2.n").alias("n2")))
    e_side = weighted.join(pairs, weighted["g"] == pairs["g1"]).select("g1", "g2", F.lit("e").alias("side"), "x", "w", "inner")
    a_side = weighted.join(pairs, weighted["g"] == pairs["g2"]).select("g1", "g2", F.lit("a").alias("side"), "x", "w", "inner")
    both = e_side.unionByName(a_side)
    counts = (both.groupBy("g1", "g2", B.inner_edge_bucket(F.col("x"), F.col("inner")).alias("bucket"))
              .agg(F.sum(F.when(F.col("side") == "e", F.col("w"))).alias("e_n"),
                   F.sum(F.when(F.col("side") == "a", F.col("w"))).alias("a_n")))
    grid = pairs.select("g1", "g2", "n1", "n2", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))).alias("bucket"))
    dense = grid.join(counts, ["g1", "g2", "bucket"], "left")
    e = _share(F.col("e_n"), F.col("n1"))
    a = _share(F.col("a_n"), F.col("n2"))
    return (dense.groupBy("g1", "g2", "n1", "n2").agg(F.sum(psi_term(e, a)).alias("psi"))
            .select("g1", "g2", F.col("n1").cast("bigint").alias("n1"), F.col("n2").cast("bigint").alias("n2"), "psi"))
