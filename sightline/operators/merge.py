"""Keyed multi-way merges and trailing-window duration tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sightline.functions.columns import clean


def check_keys(frames: dict[str, DataFrame], keys: list[str]) -> None:
    """Fail when a merge key is missing from any input."""
    for name, df in frames.items():
        missing = [k for k in keys if k not in df.columns]
        if missing:
            raise ValueError(f"merge key(s) {missing} missing from input '{name}'")


def merge_tables(frames: dict[str, DataFrame], keys: list[str], how: str = "left") -> DataFrame:
    """Fold of joins on shared keys; a non-key column already present keeps its first copy.

    Inputs that are aggregates on the keys are hash-partitioned on them by
    their own aggregation, so the join reuses that partitioning; adaptive
    execution broadcasts any side it measures as small.
    """
    check_keys(frames, keys)
    names = list(frames)
    out = frames[names[0]]
    for name in names[1:]:
        df = frames[name]
        new_cols = [c for c in df.columns if c not in keys and c not in out.columns]
        out = out.join(df.select(*keys, *new_cols), keys, how)
    return out


def all_features(tables: dict[str, tuple[DataFrame, list[str]]], keys: list[str], how: str = "left",
                 first: str | None = None) -> DataFrame:
    """Merge every table whose declared key set equals ``keys`` (``first`` leads the merge)."""
    chosen = {name: df for name, (df, k) in tables.items() if sorted(k) == sorted(keys)}
    if not chosen:
        raise ValueError(f"no table is keyed by {keys}")
    if first in chosen:
        chosen = {first: chosen[first], **{n: d for n, d in chosen.items() if n != first}}
    return merge_tables(chosen, keys, how)


def drop_sparse(df: DataFrame, keys: list[str], threshold: float = 0.9) -> DataFrame:
    """Drop non-key columns whose share of nulls (NaN included) exceeds the threshold.

    One aggregate returns a single row of null counts (one value per column)
    to the driver to decide the projection.
    """
    cols = [c for c in df.columns if c not in keys]
    if not cols:
        return df
    row = df.agg(F.count(F.lit(1)).alias("_n"), *[F.count_if(clean(df, c).isNull()).alias(c) for c in cols]).first()
    n = row["_n"] or 1
    keep = [c for c in cols if row[c] / n <= threshold]
    return df.select(*keys, *keep)


def trailing_totals(daily: DataFrame, key: str, day: str, measures: list[str],
                    durations: dict[str, int]) -> DataFrame:
    """Sums of daily measures over the trailing k days (both ends included) per key and day.

    ``daily`` holds one row per (key, day), so a hot key contributes at most
    one row per day to its window partition.  Output: duration, key, day,
    measures.
    """
    order = F.unix_date(F.col(day))
    frames = []
    for name, k in durations.items():
        w = Window.partitionBy(key).orderBy(order).rangeBetween(-k, 0)
        frames.append(daily.select(F.lit(name).alias("duration"), key, day,
                                   *[F.sum(m).over(w).alias(m) for m in measures]))
    return reduce(DataFrame.unionByName, frames)


def trailing_months(daily: DataFrame, key: str, day: str, measures: list[str], months: list[int]) -> DataFrame:
    """Sums of daily measures over the trailing calendar months of each key and day, and over the same span before.

    m months before a day is the day of the same number in that month, or the
    month's last day if it has none (one month before 31 March is 28 or 29
    February).  The span of m months starts after that day and ends with the
    row's own; the one before starts after the day 2·m months back.  ``daily``
    holds one row per (key, day), so a hot key has at most one row a day in its
    window.  All spans share one shuffle and sort.  Output: months, key, day,
    from_day, each measure and prev_<measure>, 0 where a span has no rows.
    """
    # Days numbered with 32 to a month: m months back is 32·m less, and a day that a month lacks falls behind its last.
    number = (F.year(day) * 12 + F.month(day)) * 32 + F.dayofmonth(day)

    def total(measure: str, start: int, end: int) -> Column:
        return F.coalesce(F.sum(measure).over(Window.partitionBy(key).orderBy(number).rangeBetween(start, end)), F.lit(0))

    spans = []
    for m in map(int, months):
        sums = [total(x, 1 - 32 * m, 0).alias(x) for x in measures]
        earlier = [total(x, 1 - 64 * m, -32 * m).alias(f"prev_{x}") for x in measures]
        spans.append(F.struct(F.lit(m).alias("months"), F.add_months(day, -m).alias("from_day"), *sums, *earlier).alias(f"_m{m}"))
    wide = daily.select(key, day, *spans)
    long = wide.select(key, day, F.explode(F.array(*[f"_m{int(m)}" for m in months])).alias("_s"))
    return long.select("_s.months", key, day, "_s.from_day", *[f"_s.{x}" for x in measures], *[f"_s.prev_{x}" for x in measures])
