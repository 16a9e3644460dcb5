"""Reading tables of a data folder.

A data folder holds one Parquet table per name (``<folder>/<name>.parquet``).
Reads are lazy: Catalyst prunes columns and pushes filters into the scan, so
callers select only what they use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a data folder."""
    return spark.read.parquet(table_path(base_dir, name))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in any store that Spark reads."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(found)


def one_copy_per_key(df: DataFrame, key: str = "action_id") -> DataFrame:
    """Keep one row per key when rows sharing the key are whole copies.

    Re-delivered actions repeat their whole row, so any copy is the action.
    Spark turns this into a hash aggregate on the key with partial
    aggregation before the shuffle; columns the caller does not use are
    pruned out of both the scan and the aggregate.
    """
    return df.dropDuplicates([key])


def actions(spark: SparkSession, base_dir: str, distinct: bool = True) -> DataFrame:
    """The action log; by default one row per action_id."""
    df = read_table(spark, base_dir, "app_actions")
    return one_copy_per_key(df) if distinct else df


def split_by_day(df: DataFrame, cut: str, day_col: str = "folder_date"):
    """Split a day-foldered table into (up to and including ``cut``, after ``cut``)."""
    left = df.filter(F.col(day_col) <= F.lit(cut).cast("date"))
    right = df.filter(F.col(day_col) > F.lit(cut).cast("date"))
    return left, right


def read_durations(spark: SparkSession, root: str, durations=("d01", "d07", "d30")) -> dict[str, DataFrame]:
    """A family of trailing-duration tables stored as ``<root>/<duration>/`` folders, by name."""
    return {d: spark.read.parquet(f"{root.rstrip('/')}/{d}") for d in durations}


def preview(df: DataFrame, n: int, order_by: list[str] | None = None) -> DataFrame:
    """First n rows; with ``order_by`` the choice is deterministic (a top-n, not a full sort)."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def project(df: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Keys plus selected columns (each once), so the scan reads only these."""
    seen = []
    for c in list(keys) + list(columns):
        if c not in seen:
            seen.append(c)
    return df.select(*seen)


def filter_rows(df: DataFrame, equals: dict | None = None, isin: dict | None = None,
                between: dict | None = None) -> DataFrame:
    """Conjunction of equality, membership and closed-range conditions (pushed into the scan)."""
    cond = F.lit(True)
    for c, v in (equals or {}).items():
        cond = cond & (F.col(c) == F.lit(v))
    for c, vs in (isin or {}).items():
        cond = cond & F.col(c).isin(*vs)
    for c, (lo, hi) in (between or {}).items():
        cond = cond & F.col(c).between(F.lit(lo), F.lit(hi))
    return df.filter(cond)
