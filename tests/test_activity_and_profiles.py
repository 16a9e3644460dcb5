"""Time buckets, CSV text, day profiles, running totals and AUC on rows whose answer is known.

All texts below are made up for the tests.
"""

import datetime as dt
import random
import uuid
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from sightline.operators import activity, ranking
from sightline.operators.models import class_auc
from sightline.session import checkpoint_dir
from sightline.sources import csv_text, day_profiles

UTC = dt.timezone.utc


def fresh(spark, name: str) -> str:
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


def test_csv_text_and_types_come_back(spark):
    texts = ['say "hi", now', "back\\slash\\", "two\nlines\r\nand \\\" more", " padded ", "'", "ünï", "007", "1.5", ",", '"', "a\\"]
    rows = [(i, t, i * 1.25, dt.datetime(2024, 3, i + 1, 2, 30, tzinfo=UTC), dt.date(2024, 2, 20 + i % 9), i % 2 == 0, f"0{i}", None, None if i == 3 else -i)
            for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "id long, text string, x double, at timestamp, day date, flag boolean, code string, nothing string, gaps long")
    path = fresh(spark, "csv")
    csv_text.write_csv_text(df.withColumn("at", F.date_format("at", "yyyy-MM-dd HH:mm:ss")), path)
    back = csv_text.restore_types(csv_text.read_csv_text(spark, path))
    assert back.schema.simpleString() == df.schema.simpleString()
    assert sorted(back.collect()) == sorted(df.collect())


def test_buckets_of_any_frequency(spark):
    rng = random.Random(1)
    start = dt.datetime(2023, 12, 30, 22, 10, tzinfo=UTC)
    rows = [(start + dt.timedelta(minutes=rng.randrange(90_000)), rng.choice([1, 2, None]), rng.choice([1.5, None, float("nan")])) for _ in range(300)]
    df = spark.createDataFrame([*rows, (None, 1, 5.0)], "at timestamp, user long, amount double")
    frequencies = ("15 minutes", "6 hours", "day", "week", "month", "quarter", "year")
    found = defaultdict(dict)
    for r in activity.activity_by_frequency(df, "at", "user", "amount", frequencies).collect():
        found[r.frequency][r.bucket_start.timestamp()] = r
    firsts = {"week": lambda d: d - dt.timedelta(days=d.weekday()), "month": lambda d: d.replace(day=1),
              "quarter": lambda d: d.replace(day=1, month=(d.month - 1) // 3 * 3 + 1), "year": lambda d: d.replace(day=1, month=1)}
    for frequency, buckets in found.items():
        expected = defaultdict(list)
        for at, user, amount in rows:
            width = activity.fixed_width(frequency)
            day = at.replace(hour=0, minute=0)
            expected[at.timestamp() // width * width if width else firsts[frequency](day).timestamp()].append((user, amount))
        assert min(buckets) == min(expected) and max(buckets) == max(expected) and set(expected) <= set(buckets)
        for at, r in buckets.items():
            own = expected.get(at, [])
            assert (r.actions, r.users, r.revenue) == (len(own), len({u for u, _ in own if u}), sum(a for _, a in own if a == 1.5))
    assert len(found["15 minutes"]) == (max(found["15 minutes"]) - min(found["15 minutes"])) / 900 + 1 and set(found) == set(frequencies)
    assert activity.activity_by_frequency(df.limit(0), "at", "user", "amount").count() == 0
    with pytest.raises(ValueError):
        activity.fixed_width("fortnight")


def test_activity_reads_its_rows_once(spark, tmp_path):
    hours = [("u", 0), ("u", 0), ("u", 30), (None, 30), ("v", 24 * 40), ("v", None)]
    df = spark.createDataFrame(hours, "user string, h long").select("user", F.timestamp_seconds(F.col("h") * 3600).alias("at"), F.lit(None).cast("double").alias("amount"))
    df.write.parquet(str(tmp_path / "log"))
    out = activity.activity_by_frequency(spark.read.parquet(str(tmp_path / "log")), "at", "user", "amount", ("day", "month"))
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and "InMemoryTableScan" not in plan
    found = {(r["frequency"], r["bucket_start"].timestamp() // 86400): (r["actions"], r["users"], r["revenue"]) for r in out.collect()}
    assert {k: v for k, v in found.items() if v[0]} == {("day", 0): (2, 1, 0.0), ("day", 1): (2, 1, 0.0), ("day", 40): (1, 1, 0.0),
                                                         ("month", 0): (4, 1, 0.0), ("month", 31): (1, 1, 0.0)}
    assert len(found) == 43 and found["day", 2] == (0, 0, 0.0)


def test_only_changed_days_are_profiled(spark):
    root = fresh(spark, "profiles")
    day = lambda n: dt.date(2024, 4, n)
    # Every second row is delivered twice.
    frame = lambda rows: spark.createDataFrame([(str(r), *r) for r in rows + rows[::2]], "key string, day date, text string, x double").repartition(3)
    first = [(day(1), "a", 1e9), (day(1), "b", 1e9 + 1), (day(9), "", float("nan")), (day(2), "0", -0.0)]
    renew = lambda rows: day_profiles.renew_day_profiles(frame(rows), root, "day", "key", ["text", "x"])
    profile = lambda where: {r.feature: r for r in day_profiles.profile_of_spans(spark, where, F.lit(1), "all").collect()}
    assert renew(first) == [day(1), day(2), day(9)]
    assert renew(first[:2][::-1]) == [] and renew(first) == []
    late = [(day(2), "0", 0.0), (day(2), "a", 1e9 + 2)]
    assert renew(late) == [day(2)] and renew([(day(5), None, None)]) == [day(5)]
    got = profile(root)
    assert tuple(got["text"])[2:8] == (6, 4, 1, 1, 0, 1) and got["text"]["mean"] is None
    assert tuple(got["x"])[2:8] == (6, 4, 2, 1, 0, 0)
    rows = first[:3] + late + [(day(5), None, None)]
    other = fresh(spark, "profiles")
    for d in (5, 9, 1, 2):
        day_profiles.renew_day_profiles(frame([r for r in rows if r[0] == day(d)]), other, "day", "key", ["text", "x"])
    assert profile(other) == got
    near = fresh(spark, "profiles")
    day_profiles.renew_day_profiles(frame(first[:2] + late[1:]), near, "day", "key", ["text", "x"])
    assert profile(near)["x"]["std"] == pytest.approx(1, rel=1e-9)


def test_running_totals_across_ranges(spark):
    rng = random.Random(2)
    rows = [(rng.choice(["a", None]), i if i else None, rng.randrange(5)) for i in range(3000)]
    got = ranking.running_totals(spark.createDataFrame(rows, "g string, i int, n int").repartition(7), ["i"], ["n"], ("g",)).collect()
    before = defaultdict(int)
    expected = set()
    for g, i, n in rows:
        expected.add((g, i, n, before[g]))
        before[g] += n
    assert set(map(tuple, got)) == expected and len(got) == len(rows)


def test_auc_equals_a_count_of_pairs(spark):
    rng = random.Random(3)
    rows = [(c, rng.randrange(6) / 5, rng.random() < 0.3) for c in "ab" for _ in range(200)] + [("c", 0.5, True)]
    got = {r["class"]: r.auc for r in ranking.auc_per_class(spark.createDataFrame(rows, "class string, score double, is_member boolean")).collect()}
    for c in "ab":
        own, others = ([s for k, s, m in rows if k == c and m == member] for member in (True, False))
        assert got[c] == pytest.approx(sum((a > b) + (a == b) / 2 for a in own for b in others) / len(own) / len(others))
    assert got["c"] is None


def test_auc_of_each_class(spark):
    rng = random.Random(5)
    rows = [(i, "xyz"[i % 3], i % 3 + rng.random() / 2, rng.choice("pq")) for i in range(300)] + [(900, "rare", 9.0, None)]
    df = spark.createDataFrame(rows, "id long, kind string, x double, noise string")
    once, again = (class_auc(df.repartition(n), "kind", ["id"], ["x", "noise"]).collect() for n in (2, 5))
    assert sorted(once) == sorted(again)
    got = {r.category: tuple(r)[1:] for r in once}
    # The rare row looks like a "z", so it ties with each of them.
    z = 40.5 / 41
    assert got["x"] == got["y"] == (80, 20, 1.0) and got["z"] == (80, 20, pytest.approx(z))
    assert got["rare"] == (0, 1, 0.5) and got["ALL"] == (240, 61, pytest.approx((2.5 + z) / 4))


def test_a_larger_table_gets_more_csv_files(spark, tmp_path):
    path = str(tmp_path / "csv")
    csv_text.write_csv_text(spark.range(35).coalesce(1), path, rows_per_file=10)
    assert len(list((tmp_path / "csv").glob("part-*.csv"))) == 4
    assert csv_text.read_csv_text(spark, path).distinct().count() == 35
