"""Audience profiles with ordered values and cleaned labels, and logistic coefficients against Newton's method."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from sightline.functions.text import clean_label
from sightline.operators.audience import audience_profile
from sightline.operators.models import logit_per_class


def test_groups_are_compared_with_everybody(spark):
    people = spark.createDataFrame([(1, "old"), (2, "young"), (3, "young"), (4, None)], "id int, age string")
    members = spark.createDataFrame([(1, "p"), (1, "p"), (3, "p"), (4, "q"), (9, "q")], "id int, grp string")
    rows = audience_profile(people, members, "id", "grp", ["age"], {"age": ["old", "young"]}).collect()
    got = {(r.grp, r["value"]): (r.users, r.share, r.lift, r.position) for r in rows}
    assert len(rows) == 9
    assert got["p", "old"] == (1, 0.5, 2.0, 1) and got["p", "young"] == (1, 0.5, 1.0, 2) and got["p", "nan"] == (0, 0.0, 0.0, 3)
    assert got["q", "nan"] == (1, 1.0, 4.0, 3) and got["ALL", "young"] == (2, 0.5, 1.0, 2)


def test_labels_follow_the_rules(spark):
    texts = spark.createDataFrame([(" đầu BẾP (group 11) ",), ("a (b) C",), ("",), (None,)], "t string")
    assert [r[0] for r in texts.select(clean_label(F.col("t"))).collect()] == ["Đầu bếp", "A (b) c", "", None]
    assert texts.select(clean_label(F.col("t"), ((r"\(b\)", "and"), ("and", "&")))).collect()[1][0] == "A & c"


def test_logit_coefficients(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(600, 2))
    y = rng.random(600) < 1 / (1 + np.exp(-(0.5 + 1.2 * x[:, 0] - 0.7 * x[:, 1])))
    df = spark.createDataFrame([("yes" if t else "no", float(a), float(b)) for t, (a, b) in zip(y, x)], "cls string, a double, b double")
    got = {(r["class"], r.term): r for r in logit_per_class(df, F.col("cls"), ["a", "b"]).collect()}

    design, beta = np.column_stack([x, np.ones(600)]), np.zeros(3)
    for _ in range(25):
        p = 1 / (1 + np.exp(-design @ beta))
        information = design.T @ (design * (p * (1 - p))[:, None])
        beta += np.linalg.solve(information, design.T @ (y - p))
    errors = np.sqrt(np.diag(np.linalg.inv(information)))
    for i, term in enumerate(("a", "b", "intercept")):
        assert got["yes", term].coef == pytest.approx(beta[i], rel=1e-5)
        assert got["no", term].coef == pytest.approx(-beta[i], rel=1e-5)
        assert got["yes", term].std_err == pytest.approx(errors[i], rel=1e-4)
