"""Models and scores on rows whose answer is known."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from sightline.operators.models import keep_spread
from sightline.operators.predictive_power import predictive_power, range_leaves


def test_one_column_that_decides_the_target(spark):
    rng = random.Random(4)
    rows = []
    for i in range(6000):
        seconds, town = rng.randrange(10 ** 7), rng.randrange(600)
        rows.append((i, float(seconds), f"town {town}", f"unique {i}", rng.random(), None, 7, int(seconds > 7_000_000), town % 3, 3.0 * (town % 50)))
    df = spark.createDataFrame(rows, "id long, s double, town string, name string, noise double, nothing string, constant int, late int, region int, size double")
    df = df.selectExpr("*", "timestamp_seconds(s) as at", "cast(timestamp_seconds(s) as date) as day", "late = 1 as flag")
    predictors = ["at", "day", "town", "name", "noise", "nothing", "constant", "flag"]
    late = {r.feature: r.pps for r in predictive_power(df, "late", predictors, True, ["id"]).collect()}
    assert late["at"] > 0.97 and late["day"] > 0.95 and late["flag"] == 1
    assert late["name"] == late["nothing"] == late["constant"] == 0 and late["noise"] < 0.05 and late["town"] < 0.2
    region = {r.feature: r.pps for r in predictive_power(df, "region", predictors, True, ["id"]).collect()}
    # Guessing among three even classes already beats naming one of them.
    assert region["town"] > 0.85 and max(v for k, v in region.items() if k != "town") < 0.25
    size = {r.feature: r.pps for r in predictive_power(df, "size", predictors, False, ["id"]).collect()}
    assert size["town"] > 0.5 and max(v for k, v in size.items() if k != "town") < 0.05


def test_power_of_a_column_equals_trees_grown_on_the_rows(spark):
    """The counts give the same leaves as all possible cuts tried on the rows."""
    rng = np.random.default_rng(1)
    x = rng.integers(0, 12, 400)
    y = (rng.random(400) < np.where(x < 4, 0.9, np.where(x < 9, 0.2, 0.7))).astype(int)
    rows, sums = np.bincount(x, minlength=12), np.stack([np.bincount(x[y == c], minlength=12) for c in (0, 1)], axis=1)
    gini = lambda v: len(v) * 2 * v.mean() * (1 - v.mean()) if len(v) else 0
    best = min(range(1, 12), key=lambda c: gini(y[x < c]) + gini(y[x >= c]))
    assert [s.stop for s in range_leaves(rows, sums, 1)] == [best, 12]
    assert len(range_leaves(rows, sums, 2)) in (3, 4) and range_leaves(rows, sums, 0) == [slice(0, 12)]


@pytest.mark.parametrize("classification", [True, False])
def test_power_without_rows(spark, classification):
    none = spark.createDataFrame([], "id long, x double, t string, y int")
    assert [tuple(r) for r in predictive_power(none, "y", ["x", "t"], classification, ["id"]).collect()] == [("x", 0.0), ("t", 0.0)]


def test_a_fit_reads_rows_in_small_pieces_even_from_one_file(spark):
    kept = keep_spread(spark.range(1000).coalesce(1), rows_per_piece=100)
    pieces = [r["count"] for r in kept.groupBy(F.spark_partition_id()).count().collect()]
    kept.unpersist()
    assert sum(pieces) == 1000 and max(pieces) < 250
