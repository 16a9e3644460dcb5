"""One current row per user, kept up to date while day folders arrive.

Each micro-batch turns its new actions into small states (first and last action,
days, totals, latest values), merges them with the states left by the batch before
and writes the whole table again.  Actions of earlier days aren't read again: only
the ids of the delivery days that a batch touches are, so that an action delivered
again counts once.

A batch reads what earlier batches wrote and writes only folders that carry its own
id.  One that is repeated after a stop therefore replaces its own result.  Tables of
earlier batches stay, so the users of any past day can be read as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.functions.columns import nan_free, norm
from sightline.functions.dates import date_at
from sightline.sources.day_folders import day_folder_glob

PAYING = ("subscribe", "renew")
USED = ("action_id", "user_id", "folder_date", "action_ts", "action", "amount", "platform", "device_name", "package_code")
LATEST = ("last_platform", "last_device", "last_package")
LATEST_TYPE = "struct<ts: timestamp, action_id: long, value: string>"
STATE = ("user_id long, first_action_ts timestamp, last_action_ts timestamp, days array<date>, actions long, paid double, "
         + ", ".join(f"{name} {LATEST_TYPE}" for name in LATEST))


def action_states(actions: DataFrame, utc_offset: int = 7) -> DataFrame:
    """The state that each action alone would leave; days are those at ``utc_offset`` hours."""
    def latest(value: Column) -> Column:
        return F.when(F.trim(value) != "", F.struct(F.col("action_ts").alias("ts"), "action_id", value.alias("value")))

    paid = F.when(norm(F.col("action")).isin(*PAYING), nan_free(F.col("amount")))
    return actions.select(
        "user_id", F.col("action_ts").alias("first_action_ts"), F.col("action_ts").alias("last_action_ts"),
        F.array(date_at(F.col("action_ts"), utc_offset)).alias("days"), F.lit(1).cast("long").alias("actions"),
        F.coalesce(paid, F.lit(0.0)).alias("paid"), latest(norm(F.col("platform"))).alias("last_platform"),
        latest(F.col("device_name")).alias("last_device"), latest(F.col("package_code")).alias("last_package"))


def merge_states(states: DataFrame) -> DataFrame:
    """One state per user from any number of them, in any order."""
    return states.groupBy("user_id").agg(
        F.min("first_action_ts").alias("first_action_ts"), F.max("last_action_ts").alias("last_action_ts"),
        F.array_distinct(F.flatten(F.collect_set("days"))).alias("days"), F.sum("actions").alias("actions"),
        F.sum("paid").alias("paid"), *[F.max(name).alias(name) for name in LATEST])


def users_of(states: DataFrame) -> DataFrame:
    """The readable columns of the states."""
    return states.select("user_id", "first_action_ts", "last_action_ts", F.size("days").cast("long").alias("active_days"),
                         "actions", "paid", *[F.col(f"{name}.value").alias(name) for name in LATEST])


def add_states(states: DataFrame, new: DataFrame) -> DataFrame:
    """Merge two tables that each hold one state per user; only their keys are sorted, nothing is grouped again."""
    old, new = states.alias("old"), new.alias("new")

    def both(merge, name: str) -> Column:
        return merge(F.col(f"old.{name}"), F.col(f"new.{name}")).alias(name)

    def total(kind: str):
        zero = F.lit(0).cast(kind)
        return lambda a, b: F.coalesce(a, zero) + F.coalesce(b, zero)

    return old.join(new, F.col("old.user_id").eqNullSafe(F.col("new.user_id")), "full").select(
        both(F.coalesce, "user_id"), both(F.least, "first_action_ts"), both(F.greatest, "last_action_ts"),
        both(lambda a, b: F.coalesce(F.array_union(a, b), a, b), "days"), both(total("long"), "actions"),
        both(total("double"), "paid"), *[both(F.greatest, name) for name in LATEST])


def _folders(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a pattern, in any store that Spark reads."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return [f.getPath().toString() for f in found or []]


def _batch_of(path: str) -> int:
    """Number of the micro-batch whose folder holds a path directly."""
    return int(path.split("/")[-2].split("=")[1])


def _known_ids(spark: SparkSession, ids_path: str, batch_id: int) -> list[str]:
    """Folders in which earlier batches left the ids of this batch's delivery days; a missing day matches none."""
    days = [path.split("/")[-1] for path in _folders(spark, f"{ids_path}/batch={batch_id}/folder_date=*-*-*")]
    return [path for day in days for path in _folders(spark, f"{ids_path}/batch=*/{day}") if _batch_of(path) < batch_id]


def _add_actions(out_path: str):
    """Merge a micro-batch's new actions into the states of the batch before."""
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.select("action_id", "folder_date").write.mode("overwrite").partitionBy("folder_date").parquet(
            f"{out_path}/ids/batch={batch_id}")
        new = batch.dropDuplicates(["action_id"])
        if known := _known_ids(spark, f"{out_path}/ids", batch_id):
            new = new.join(spark.read.schema("action_id long").parquet(*known), "action_id", "left_anti")
        states = merge_states(action_states(new))
        if batch_id > 0:
            states = add_states(spark.read.schema(STATE).parquet(f"{out_path}/users/batch={batch_id - 1}"), states)
        states.write.mode("overwrite").parquet(f"{out_path}/users/batch={batch_id}")
    return write


def current_users(spark: SparkSession, out_path: str) -> DataFrame:
    """The users as the last finished micro-batch left them."""
    batches = [_batch_of(path) for path in _folders(spark, f"{out_path.rstrip('/')}/users/batch=*/_SUCCESS")]
    if not batches:
        return users_of(spark.createDataFrame([], STATE))
    return users_of(spark.read.schema(STATE).parquet(f"{out_path.rstrip('/')}/users/batch={max(batches)}"))


def refresh_user_state(spark: SparkSession, root: str, schema, out_path: str, checkpoint: str, files_per_trigger: int = 1) -> DataFrame:
    """Take in the day folders under ``root`` that are new since the last call and return all users.

    The table is written again after every ``files_per_trigger`` files; copies of an
    action share its delivery day.
    """
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(day_folder_glob(root)).select(*USED)
    query = (stream.writeStream.foreachBatch(_add_actions(out_path.rstrip("/"))).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).queryName("user_state").start())
    query.awaitTermination()
    return current_users(spark, out_path)
