"""Activity in time buckets of any width, empty buckets included."""

from __future__ import annotations

import re
from math import gcd

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SECONDS = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}
#: Buckets of the calendar: the start of a date's bucket, and the step to the next one.
CALENDAR = {"week": ("week", "7 days"), "month": ("month", "1 month"), "quarter": ("quarter", "3 months"), "year": ("year", "1 year")}


def fixed_width(frequency: str) -> int | None:
    """Seconds of a frequency such as 'hour' or '15 minutes'; None if it follows the calendar."""
    if frequency in CALENDAR:
        return None
    found = re.fullmatch(r"(?:([1-9]\d*) )?(second|minute|hour|day)s?", frequency)
    if not found:
        raise ValueError(f"unknown frequency {frequency!r}: use one of {', '.join(CALENDAR)}, or a number of seconds, minutes, hours or days")
    return int(found[1] or 1) * SECONDS[found[2]]


def _day(seconds: Column) -> Column:
    return F.date_from_unix_date(F.floor(seconds / 86400).cast("int"))


def _seconds(day: Column) -> Column:
    return F.unix_date(day).cast("long") * 86400


def bucket_start(seconds: Column, frequency: str) -> Column:
    """Start of the bucket that holds an instant, both in seconds since 1970 in UTC."""
    width = fixed_width(frequency)
    if width:
        return seconds - F.pmod(seconds, F.lit(width))
    return _seconds(F.trunc(_day(seconds), CALENDAR[frequency][0]))


def all_buckets(first: Column, last: Column, frequency: str) -> Column:
    """Array of all bucket starts from ``first`` to ``last``."""
    width = fixed_width(frequency)
    if width:
        return F.sequence(first, last, F.lit(width).cast("long"))
    return F.transform(F.sequence(_day(first), _day(last), F.expr(f"INTERVAL {CALENDAR[frequency][1]}")), _seconds)


def activity_by_frequency(df: DataFrame, time: str, user: str, amount: str,
                          frequencies: tuple[str, ...] = ("hour", "day", "week", "month")) -> DataFrame:
    """(frequency, bucket_start, actions, users, revenue) for every bucket from the first row's to the last one's.

    A frequency is 'week' (from Monday), 'month', 'quarter' or 'year', or a number of
    seconds, minutes, hours or days, which is counted from 1970; all are in UTC.  Rows
    are counted once per user in slots that fit into the buckets of all frequencies.
    A user is new to a bucket in the first of its slots that has them, so the users of
    any bucket are the sum of those new in its slots, and the table is read once.  Rows
    without a time are left out; a null user is no user; null and NaN amounts add nothing.
    """
    finest = gcd(*[fixed_width(f) or SECONDS["day"] for f in frequencies])
    slot = bucket_start(F.unix_seconds(F.col(time)), f"{finest} seconds")
    value = F.col(amount).cast("double")
    seen = (df.filter(F.col(time).isNotNull()).groupBy(slot.alias("slot"), F.col(user).alias("user"))
            .agg(F.count("*").alias("actions"), F.sum(F.when(~F.isnan(value), value)).alias("revenue"))
            .withColumn("before", F.lag("slot").over(Window.partitionBy("user").orderBy("slot"))))

    def is_new(frequency: str) -> Column:
        return F.col("user").isNotNull() & ~bucket_start(F.col("before"), frequency).eqNullSafe(bucket_start(F.col("slot"), frequency))

    slots = seen.groupBy("slot").agg(F.sum("actions").alias("actions"), F.sum("revenue").alias("revenue"),
                                     *[F.count_if(is_new(f)).alias(f"new_{i}") for i, f in enumerate(frequencies)])
    counted = (slots.select("actions", "revenue", F.inline(F.array(*[
        F.struct(F.lit(i).alias("i"), bucket_start(F.col("slot"), f).alias("start"), F.col(f"new_{i}").alias("users")) for i, f in enumerate(frequencies)])))
        .groupBy("i", "start").agg(*[F.sum(c).alias(c) for c in ("actions", "users", "revenue")]))

    # Each bucket brings along the empty ones up to the next.
    following = counted.withColumn("next", F.lead("start").over(Window.partitionBy("i").orderBy("start")))
    until_next = F.coalesce(*[F.when(F.col("i") == i, all_buckets(F.col("start"), F.coalesce("next", "start"), f)) for i, f in enumerate(frequencies)])
    own = F.col("bucket") == F.col("start")
    return (following.withColumn("bucket", F.explode(until_next)).filter(own | (F.col("bucket") < F.col("next")))
            .select(F.array(*map(F.lit, frequencies))[F.col("i")].alias("frequency"), F.timestamp_seconds("bucket").alias("bucket_start"),
                    *[F.coalesce(F.when(own, F.col(c)), F.lit(0).cast(kind)).alias(c) for c, kind in (("actions", "long"), ("users", "long"), ("revenue", "double"))]))
