"""Reports on the orders of customers."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.functions.columns import nan_free
from sightline.operators.merge import trailing_months
from sightline.session import checkpoint_dir
from sightline.sources.tables import read_table

MONTHS = (1, 3, 12)


def write_calendar_windows(orders: DataFrame, root: str, months: tuple[int, ...] = MONTHS) -> DataFrame:
    """Write orders and spending per customer over trailing calendar months to ``root`` and return them read back.

    Each number of months has its own folder (``months=3``), a table by itself.
    Orders without a customer or a date count nowhere.
    """
    daily = (orders.select("o_custkey", F.to_date("o_orderdate").alias("day"), nan_free(F.col("o_totalprice")).alias("price"))
             .dropna(subset=["o_custkey", "day"]).groupBy("o_custkey", "day")
             .agg(F.count(F.lit(1)).alias("orders"), F.coalesce(F.sum("price"), F.lit(0.0)).alias("spend")))
    trailing_months(daily, "o_custkey", "day", ["orders", "spend"], list(months)).write.partitionBy("months").parquet(root)
    return orders.sparkSession.read.schema("o_custkey bigint, day date, from_day date, orders bigint, spend double, "
                                           "prev_orders bigint, prev_spend double, months int").parquet(root)


def customer_calendar_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Orders and spending of each customer in the 1, 3 and 12 months up to each day with an order, next to the span before."""
    tables = write_calendar_windows(read_table(spark, sf_dir, "orders"), f"{checkpoint_dir(spark)}/customer-months-{uuid.uuid4().hex}")
    return tables.select("months", "o_custkey", "day", "from_day", "orders", "spend", "prev_spend")


CUSTOMER_CALENDAR_WINDOWS_SQL = """
WITH o AS (SELECT o_custkey, o_orderdate::DATE AS day, CASE WHEN NOT isnan(o_totalprice) THEN o_totalprice END AS price
           FROM orders WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL),
d AS (SELECT DISTINCT m::INT AS months, o_custkey, day, (day - to_months(m))::DATE AS from_day, (day - to_months(2 * m))::DATE AS prev_day
      FROM o, (VALUES (1), (3), (12)) t(m))
SELECT d.months, d.o_custkey, d.day, d.from_day, count(*) FILTER (WHERE o.day > from_day) AS orders,
       coalesce(sum(price) FILTER (WHERE o.day > from_day), 0.0) AS spend,
       coalesce(sum(price) FILTER (WHERE o.day <= from_day), 0.0) AS prev_spend
FROM d JOIN o ON o.o_custkey = d.o_custkey AND o.day > d.prev_day AND o.day <= d.day GROUP BY ALL
"""
