"""Running totals and ranks over any number of rows, without one task for all of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sightline.session import checkpoint_dir


def running_totals(df: DataFrame, order: list[str], values: list[str], groups: tuple[str, ...] = ()) -> DataFrame:
    """Add ``<value>_before`` for each value: its sum over all rows that come earlier in ``order``.

    Rows are sorted into ranges that tasks share evenly.  A row's total is that of the
    ranges before its own plus that within its range.  ``groups`` are summed apart.
    ``order`` must tell all rows of a group apart; nulls come first.
    """
    checkpoint_dir(df.sparkSession)
    by = [*groups, *order]
    # Stored, so that a row stays in its range when a task runs again.
    ranged = df.repartitionByRange(*[F.col(f"`{c}`").asc_nulls_first() for c in by]).withColumn("_range", F.spark_partition_id()).checkpoint()
    sums = ranged.groupBy("_range", *groups).agg(*[F.sum(v).alias(f"_sum_{v}") for v in values])
    earlier = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("_range", *groups, *[F.coalesce(F.sum(f"_sum_{v}").over(earlier), F.lit(0)).alias(f"_before_{v}") for v in values])
    within = Window.partitionBy("_range", *groups).orderBy(*[F.col(f"`{c}`").asc_nulls_first() for c in order]).rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.select("*", *[F.coalesce(F.sum(v).over(within), F.lit(0)).alias(f"_within_{v}") for v in values])
    same = totals["_range"] == offsets["_range"]
    for g in groups:
        same &= totals[g].eqNullSafe(offsets[g])
    return (totals.join(offsets.select("_range", *groups, *[f"_before_{v}" for v in values]), same)
            .select(*[totals[c] for c in df.columns], *[(F.col(f"_before_{v}") + F.col(f"_within_{v}")).alias(f"{v}_before") for v in values]))


def row_numbers(df: DataFrame, order: dict[str, Column], name: str, groups: tuple[str, ...] = ()) -> DataFrame:
    """Add ``name``: 1, 2, … in ascending order of the named expressions, nulls first, within ``groups``.

    Rows that tie in all of them are numbered in any order.
    """
    keyed = df.select("*", *[c.alias(k) for k, c in order.items()], F.lit(1).alias("_one"))
    ranked = running_totals(keyed, list(order), ["_one"], groups)
    return ranked.select(*df.columns, (F.col("_one_before") + 1).cast("bigint").alias(name))


def auc_per_class(scores: DataFrame) -> DataFrame:
    """(class, auc) from (class, score, is_member): how often a member outscores another row, ties half.

    Null where a class has no members or no others.
    """
    counts = scores.groupBy("class", "score").agg(F.count_if("is_member").alias("members"), F.count_if(~F.col("is_member")).alias("others"))
    ranked = running_totals(counts, ["score"], ["others"], ("class",))
    wins = F.sum(F.col("members") * (F.col("others_before") + F.col("others") / 2))
    pairs = F.sum("members").cast("double") * F.sum("others")
    return ranked.groupBy("class").agg(F.try_divide(wins, pairs).alias("auc"))
