"""Calendar-month windows, distributed row numbers and the charts of residuals."""

import datetime as dt
from statistics import NormalDist

from pyspark.sql import functions as F

from sightline.operators.merge import trailing_months
from sightline.operators.models import residual_charts
from sightline.operators.ranking import row_numbers


def test_months_are_clamped_to_their_last_day(spark):
    days = [dt.date(2001, 1, 28), dt.date(2001, 1, 31), dt.date(2001, 2, 28), dt.date(2001, 3, 1), dt.date(2001, 3, 29), dt.date(2001, 3, 31)]
    daily = spark.createDataFrame([(1, d, 1) for d in days] + [(2, days[-1], 5)], "k int, day date, n int")
    got = {(r.months, r.k, r.day): r for r in trailing_months(daily, "k", "day", ["n"], [1, 2]).collect()}
    assert len(got) == 14
    # One month before 29 and 31 March is 28 February, which is outside the span but within the one before.
    for day, n in ((days[4], 2), (days[5], 3)):
        row = got[1, 1, day]
        assert (row.from_day, row.n) == (dt.date(2001, 2, 28), n)
    # The span before reaches back two months in one step: to 29 January, and to 31 January.
    assert got[1, 1, days[4]].prev_n == 2 and got[1, 1, days[5]].prev_n == 1
    assert got[1, 1, days[2]].from_day == days[0] and got[1, 1, days[2]].n == 2
    assert got[2, 1, days[5]].from_day == days[1] and got[2, 1, days[5]].n == 4
    assert (got[1, 2, days[5]].n, got[1, 2, days[5]].prev_n) == (5, 0)


def test_row_numbers_run_through_all_ranges_of_each_group(spark):
    rows = spark.range(5000).select((F.col("id") % 3).alias("g"), F.when(F.col("id") > 4, F.col("id") % 97).alias("v"))
    got = row_numbers(rows, {"_v": F.col("v")}, "i", ("g",)).toPandas()
    for _, part in got.groupby("g"):
        part = part.sort_values("i")
        assert list(part["i"]) == list(range(1, len(part) + 1))
        values = part["v"].fillna(-1)
        assert values.is_monotonic_increasing


def test_residual_charts_hold_every_residual(spark):
    values = [((i * 7919) % 501) / 10 - 25 for i in range(501)] + [3.0, 3.0]
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "residuals double")
    got = residual_charts(df).toPandas()
    qq = got[got.chart == "qq"].sort_values("position")
    assert list(qq["y"]) == sorted(values)
    assert list(qq["position"]) == list(range(1, len(values) + 1))
    assert all(abs(x - NormalDist().inv_cdf(i / (len(values) + 1))) < 1e-9 for i, x in zip(qq["position"], qq["x"]))
    bars = got[got.chart == "histogram"].sort_values("position")
    assert bars["y"].sum() == len(values) and bars["x"].is_monotonic_increasing
