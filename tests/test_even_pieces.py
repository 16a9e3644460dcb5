"""Cells are counted in even pieces of a table, and the counts are right."""

from pyspark.sql import functions as F

from sightline.operators.profile import overview_lite, value_counts_long
from sightline.operators.report import categorical_block


def plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def table(spark):
    return spark.range(40).coalesce(1).select("id", F.when(F.col("id") < 30, F.concat(F.lit("v"), F.col("id") % 12)).when(F.col("id") < 35, "").alias("t"))


def test_one_large_file_is_counted_in_pieces(spark):
    assert "RebalancePartitions" in plan(value_counts_long(table(spark)))
    found = {r.feature: (r.count_total, r.count_unique, r.count_dup, r.count_zero, r.count_empty, r.count_missing) for r in overview_lite(table(spark)).collect()}
    assert found == {"id": (40, 40, 0, 1, 0, 0), "t": (40, 13, 26, 0, 5, 5)}


def test_frequent_values_the_rest_and_missing_ones(spark):
    block = categorical_block(table(spark), ["t"])
    # Values never meet by column: only sums and the most frequent ones are joined.
    assert plan(block).count("Join") <= 4
    rows = [(r.item, r["count"], r.lo) for r in block.filter("block = 'value_counts'").orderBy("lo").collect()]
    assert rows == [("v0", 3, 1), ("v1", 3, 2), ("v2", 3, 3), ("v3", 3, 4), ("v4", 3, 5), ("v5", 3, 6), ("v10", 2, 7), ("v11", 2, 8), ("v6", 2, 9), ("Others", 6, 999), ("nan", 10, 1000)]
    assert block.filter("block = 'count_percentiles' and item = '0.5'").first()["value"] == 2.5
