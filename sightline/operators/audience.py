"""How the members of groups differ from everybody, feature by feature."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def audience_profile(people: DataFrame, members: DataFrame, key: str, group: str, features: list[str],
                     orders: dict[str, list[str]] | None = None, everybody: str = "ALL") -> DataFrame:
    """Share and lift of every feature value within every group of people.

    ``people`` has one row per ``key``; ``members`` holds (key, group) rows, copies of
    which change nothing.  Null features read 'nan'.  Rows (group, feature, value, users,
    share, lift, position): each group has all values that anybody has.  ``position``
    follows the feature's list in ``orders``; values without one come by their users
    overall, 'nan' last.
    """
    values = F.inline(F.array(*[F.struct(F.lit(f).alias("feature"), F.coalesce(F.col(f), F.lit("nan")).alias("value")) for f in features]))
    people = people.select(key, *features)
    overall = people.select(values).groupBy("feature", "value").agg(F.count(F.lit(1)).alias("all_users"))
    in_groups = members.select(key, group).distinct().join(people, key)
    counts = in_groups.select(group, values).groupBy(group, "feature", "value").agg(F.count(F.lit(1)).alias("users"))

    listed = F.lit(None).cast("int")
    for feature, order in (orders or {}).items():
        place = F.array_position(F.array(*[F.lit(v) for v in order]), F.col("value"))
        listed = F.when((F.col("feature") == feature) & (place > 0), place).otherwise(listed)
    in_order = Window.partitionBy("feature").orderBy(F.col("value") == "nan", listed.asc_nulls_last(), F.desc("all_users"), "value")
    whole = Window.partitionBy("feature")
    overall = overall.select("*", F.row_number().over(in_order).alias("position"), (F.col("all_users") / F.sum("all_users").over(whole)).alias("all_share"))

    # Both sides are counts: a row per group and one per value.
    sizes = counts.filter(F.col("feature") == features[0]).groupBy(group).agg(F.sum("users").alias("size"))
    grid = overall.crossJoin(sizes).join(counts, [group, "feature", "value"], "left")
    share = F.coalesce("users", F.lit(0)) / F.col("size")
    of_groups = grid.select(group, "feature", "value", F.coalesce("users", F.lit(0)).alias("users"), share.alias("share"),
                            (share / F.col("all_share")).alias("lift"), "position")
    return of_groups.unionByName(overall.select(F.lit(everybody).alias(group), "feature", "value", F.col("all_users").alias("users"),
                                                F.col("all_share").alias("share"), F.lit(1.0).alias("lift"), "position"))
