"""Numbers by every pair of categories against a plain count in pandas."""

from itertools import combinations

import pandas as pd
import pytest

from sightline.operators.rollup import AGGREGATES, triple_tables

ROWS = [("2001-01-01", "a", "x", 4.0), ("2001-01-01", "a", "x", 1.0), ("2001-01-01", "b", None, 2.0), ("2001-01-02", "a", "y", float("nan")),
        ("2001-01-03", "a", "y", 7.0), ("2001-01-03", None, "x", 5.0), ("2001-01-04", "b", "x", -2.0), ("2001-01-04", "b", "y", None)]


@pytest.mark.parametrize("aggregate", AGGREGATES)
def test_shares_and_change_follow_the_aggregate(spark, aggregate):
    df = spark.createDataFrame(ROWS, "day string, kind string, place string, n double")
    got = triple_tables(df, ["n"], ["day", "kind", "place"], "day", aggregate).toPandas()
    data = pd.DataFrame(ROWS, columns=["day", "kind", "place", "n"])
    seen = 0
    for a, b in combinations(["day", "kind", "place"], 2):
        want = data.dropna(subset=[a, b, "n"]).groupby([a, b])["n"].agg(list(AGGREGATES)).reset_index()
        part = got[(got.category_1 == a) & (got.category_2 == b)].set_index(["value_1", "value_2"])
        seen += len(part)
        assert len(part) == len(want)
        for _, row in want.iterrows():
            cell, x = part.loc[(row[a], row[b])], row[aggregate]
            assert all(cell[k] == pytest.approx(row[k]) for k in AGGREGATES)
            for share, column in (("share_1", a), ("share_2", b)):
                total = want.loc[want[column] == row[column], aggregate].sum()
                assert pd.isna(cell[share]) if total == 0 else cell[share] == pytest.approx(x / total)
            before = want[(want[b] == row[b]) & (want[a] < row[a])].sort_values(a)[aggregate]
            if a == "day" and len(before):
                assert cell["change"] == pytest.approx(x - before.iloc[-1])
                assert cell["pct_change"] == pytest.approx(100 * (x - before.iloc[-1]) / before.iloc[-1])
            else:
                assert pd.isna(cell["change"]) and pd.isna(cell["pct_change"])
    assert seen == len(got)


def test_unknown_aggregate_is_refused(spark):
    with pytest.raises(ValueError, match="unknown aggregate"):
        triple_tables(spark.createDataFrame(ROWS, "day string, kind string, place string, n double"), ["n"], ["day", "kind"], aggregate="median")
