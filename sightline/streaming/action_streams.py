"""Streaming reports over the day-foldered action log.

Both jobs read the day folders as a file stream and lose no row, however late a
day folder arrives.  Every micro-batch adds its rows to a table partitioned by
delivery day, and computes the report again for the days it touched, from all
their rows so far.  Copies of an action share its delivery day, so each is counted
once.  A batch writes only folders that carry its own id; one that is repeated
after a restart writes the same rows to the same place.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.functions.columns import blank_to, nan_free, norm
from sightline.sources.day_folders import day_folder_glob

FUNNEL_STEPS = ("get_home", "preview", "subscribe")
PAYING = ("subscribe", "renew")


def funnel_rows(df: DataFrame) -> DataFrame:
    """(folder_date, src, step, user_id) rows of the funnel steps."""
    return (df.select("folder_date", blank_to(norm(F.col("source")), "unknown").alias("src"),
                      norm(F.col("action")).alias("step"), "user_id")
            .filter(F.col("step").isin(*FUNNEL_STEPS)))


def daily_funnel_batch(df: DataFrame) -> DataFrame:
    """Batch twin: distinct users per (delivery day, source, funnel step)."""
    return funnel_rows(df).groupBy("folder_date", "src", "step").agg(F.count_distinct("user_id").alias("users"))


def paying_rows(df: DataFrame) -> DataFrame:
    return df.filter(norm(F.col("action")).isin(*PAYING)).select(
        "action_id", "folder_date", "package_code", nan_free(F.col("amount")).alias("amount"))


def _revenue(rows: DataFrame) -> DataFrame:
    return (rows.dropDuplicates(["action_id"]).groupBy("folder_date", "package_code")
            .agg(F.count(F.lit(1)).alias("payments"), F.coalesce(F.sum("amount"), F.lit(0.0)).alias("revenue")))


def revenue_batch(df: DataFrame) -> DataFrame:
    """Batch twin: payments and revenue per (delivery day, package), each action once."""
    return _revenue(paying_rows(df))


def _stored_batches(spark: SparkSession, path: str, columns: str) -> DataFrame:
    """Rows of all micro-batches under a folder, with the batch's id."""
    return spark.read.schema(f"{columns}, batch long").parquet(path)


def _add_batch(rows_of: Callable[[DataFrame], DataFrame], report: Callable[[DataFrame], DataFrame], out_path: str):
    """Store a micro-batch's rows and report again on the days that it touched."""
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = rows_of(batch).distinct()
        own = f"{out_path}/rows/batch={batch_id}"
        rows.write.mode("overwrite").partitionBy("folder_date").parquet(own)
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
        stored = _stored_batches(spark, f"{out_path}/rows", columns).filter(F.col("batch") <= batch_id)
        days = [r[0] for r in stored.filter(F.col("batch") == batch_id).select("folder_date").distinct().collect()]
        touched = stored.filter(F.col("folder_date").isin(days)).drop("batch")
        report(touched).write.mode("overwrite").parquet(f"{out_path}/days/batch={batch_id}")
    return write


def latest_result(spark: SparkSession, out_path: str, columns: str) -> DataFrame:
    """The report of every day, as the last micro-batch that touched the day left it."""
    days = _stored_batches(spark, f"{out_path}/days", columns)
    last = days.groupBy("folder_date").agg(F.max("batch").alias("batch"))
    return days.join(last, ["folder_date", "batch"]).drop("batch")


def _run(spark: SparkSession, root: str, schema, out_path: str, checkpoint: str, files_per_trigger: int,
         rows_of, report, columns: str, name: str) -> DataFrame:
    out_path = out_path.rstrip("/")
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
              .parquet(day_folder_glob(root)))
    query = (stream.writeStream.foreachBatch(_add_batch(rows_of, report, out_path))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).queryName(name).start())
    query.awaitTermination()
    return latest_result(spark, out_path, columns)


def stream_daily_funnel(spark: SparkSession, root: str, schema, out_path: str, checkpoint: str,
                        files_per_trigger: int = 1) -> DataFrame:
    """Distinct users per (day, source, funnel step) maintained over a stream of day folders."""
    count = lambda rows: rows.groupBy("folder_date", "src", "step").agg(F.count_distinct("user_id").alias("users"))
    return _run(spark, root, schema, out_path, checkpoint, files_per_trigger, funnel_rows, count,
                "folder_date date, src string, step string, users long", "daily_funnel")


def stream_revenue(spark: SparkSession, root: str, schema, out_path: str, checkpoint: str,
                   files_per_trigger: int = 1) -> DataFrame:
    """Running payments and revenue per (day, package), each action_id counted once."""
    return _run(spark, root, schema, out_path, checkpoint, files_per_trigger, paying_rows, _revenue,
                "folder_date date, package_code string, payments long, revenue double", "revenue")
