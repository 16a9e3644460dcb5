"""Daily ingest of the day-foldered action log into a clean table.

All day folders of the range that are not yet ingested are read in one scan
(missing columns as NULL; the day is taken from the folder path), one copy
per action_id is kept, invalid actions go to a quarantine table, and clean
rows, quarantined rows and per-day counts are written partitioned by
folder_date with dynamic partition overwrite.  Counts are written last, so a
day whose counts exist is complete: a rerun skips it, and after a failure the
unfinished days are simply redone (their partitions are overwritten, never
appended).  The job count does not grow with the number of days.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sightline.functions.columns import norm
from sightline.functions.dates import date_at
from sightline.session import checkpoint_dir
from sightline.sources.day_folders import existing_day_paths
from sightline.sources.tables import one_copy_per_key, read_table

# Action names accepted by the clean table.
VALID_ACTIONS = ("get_home", "preview", "subscribe", "renew", "cancel", "play")
PAYING = ("subscribe", "renew")
ROWS_PER_PIECE = 1_000_000


def is_valid_action() -> F.Column:
    act = norm(F.col("action"))
    amount = F.col("amount")
    bad_payment = act.isin(*PAYING) & (F.col("package_code").isNull() | amount.isNull() | F.isnan(amount))
    return F.coalesce(act.isin(*VALID_ACTIONS) & ~bad_payment, F.lit(False))


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _write(df: DataFrame, path: str) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("folder_date").parquet(path))


def _day_of_file() -> F.Column:
    """The day of a row's folder, from the last parts of its file's path (YYYY/MM/DD/file)."""
    tail = F.substring_index(F.input_file_name(), "/", -4)
    return F.translate(F.substring(tail, 1, 10), "/", "-").cast("date")


def _one_copy_per_day(rows: DataFrame, pieces: int) -> DataFrame:
    """One row per (folder_date, action_id), each day held by at most ``pieces`` tasks.

    Rows are sent and sorted once: the order that removes the copies is also the
    one in which a table partitioned by day is written.
    """
    return (rows.withColumn("_piece", F.pmod(F.hash("action_id"), F.lit(pieces))).repartition("folder_date", "_piece")
            .dropDuplicates(["folder_date", "_piece", "action_id"]).drop("_piece"))


def ingest_days(spark: SparkSession, root: str, out_root: str, start: dt.date, end: dt.date,
                schema: T.StructType) -> DataFrame:
    """Ingest every pending day folder of [start, end]; return the per-day counts of all finished days.

    Copies of an action are whole copies, so all of them are valid or none is:
    good and bad rows are parted first, and copies are removed once from each.
    """
    out_root = out_root.rstrip("/")
    pending = {day: p for day, p in existing_day_paths(spark, root, start, end)
               if not _exists(spark, f"{out_root}/counts/folder_date={day.isoformat()}")}
    if pending:
        raw = spark.read.schema(schema).parquet(*pending.values()).withColumn("folder_date", _day_of_file())
        read = raw.groupBy("folder_date").agg(F.count(F.lit(1)).alias("rows_read")).collect()
        pieces = 1 + max((r["rows_read"] for r in read), default=0) // ROWS_PER_PIECE
        _write(_one_copy_per_day(raw.filter(is_valid_action()), pieces), f"{out_root}/clean")
        _write(_one_copy_per_day(raw.filter(~is_valid_action()), pieces), f"{out_root}/quarantine")

        def written(table: str, name: str) -> DataFrame:
            stored = spark.read.schema(raw.schema).parquet(f"{out_root}/{table}").filter(F.col("folder_date").isin(list(pending)))
            return stored.groupBy("folder_date").agg(F.count(F.lit(1)).alias(name))

        bad, good = (F.coalesce(F.col(c), F.lit(0)) for c in ("rows_quarantined", "rows_written"))
        counts = (spark.createDataFrame(read, "folder_date date, rows_read bigint")
                  .join(written("quarantine", "rows_quarantined"), "folder_date", "left")
                  .join(written("clean", "rows_written"), "folder_date", "left")
                  .select("folder_date", "rows_read", (F.col("rows_read") - bad - good).alias("duplicates_dropped"),
                          bad.alias("rows_quarantined"), good.alias("rows_written")))
        _write(counts.coalesce(1), f"{out_root}/counts")
    if not _exists(spark, f"{out_root}/counts"):
        return spark.createDataFrame([], "folder_date date, rows_read bigint, duplicates_dropped bigint, "
                                         "rows_quarantined bigint, rows_written bigint")
    counts = spark.read.parquet(f"{out_root}/counts")
    return counts.select(F.col("folder_date").cast("date"), "rows_read", "duplicates_dropped",
                         "rows_quarantined", "rows_written")


def clean_table(spark: SparkSession, out_root: str) -> DataFrame:
    """The clean action table written by :func:`ingest_days`, partitioned by folder_date."""
    return spark.read.parquet(f"{out_root.rstrip('/')}/clean")


def refile_late(actions: DataFrame, root: str, offset_hours: int = 7) -> DataFrame:
    """Write the log to ``root`` with every action in the folder of its local day; return it as read back.

    Folders are ``year=/month=/day=``.  The input stays as it is and a rerun
    replaces the whole result, so a stopped job neither loses nor doubles an action.
    """
    refiled = one_copy_per_key(actions).withColumn("folder_date", date_at(F.col("action_ts"), offset_hours))
    (refiled.withColumns({"year": F.year("folder_date"), "month": F.month("folder_date"), "day": F.day("folder_date")})
     .hint("rebalance", "folder_date").write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("year", "month", "day").parquet(root))
    return actions.sparkSession.read.schema(refiled.schema).parquet(root)


def late_actions_refiled(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Actions per day folder before and after late ones moved to the day on which they happened."""
    log = read_table(spark, sf_dir, "app_actions")
    refiled = refile_late(log, f"{checkpoint_dir(spark)}/refiled-{uuid.uuid4().hex}")
    moves = log.select("action_id", F.col("folder_date").alias("day"), date_at(F.col("action_ts"), 7).alias("true_day")).distinct()
    n = moves.groupBy("day", "true_day").agg(F.count(F.lit(1)).alias("n"))
    moved = F.when(F.col("day") != F.col("true_day"), F.col("n")).otherwise(0)
    zero = F.lit(0).cast("bigint")
    left = n.select("day", F.col("n").alias("rows_before"), moved.alias("moved_out"), zero.alias("moved_in"), zero.alias("rows_after"))
    came = n.select(F.col("true_day").alias("day"), zero.alias("rows_before"), zero.alias("moved_out"), moved.alias("moved_in"), zero.alias("rows_after"))
    now = refiled.groupBy(F.col("folder_date").alias("day")).agg(F.count(F.lit(1)).alias("rows_after")).select(
        "day", zero.alias("rows_before"), zero.alias("moved_out"), zero.alias("moved_in"), "rows_after")
    return left.unionByName(came).unionByName(now).groupBy("day").agg(
        *[F.sum(c).alias(c) for c in ("rows_before", "moved_out", "moved_in", "rows_after")])


LATE_ACTIONS_REFILED_SQL = """
WITH d AS (SELECT DISTINCT action_id, folder_date AS day, CAST(action_ts + INTERVAL 7 HOUR AS DATE) AS true_day FROM app_actions),
m AS (SELECT day, 1 AS b, (day <> true_day)::INT AS o, 0 AS i FROM d
      UNION ALL SELECT true_day, 0, 0, (day <> true_day)::INT FROM d)
SELECT day, sum(b) AS rows_before, sum(o) AS moved_out, sum(i) AS moved_in, sum(b) - sum(o) + sum(i) AS rows_after FROM m GROUP BY day
"""
