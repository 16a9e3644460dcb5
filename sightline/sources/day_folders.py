"""Day-foldered tables: one Parquet folder per day laid out as ``<root>/YYYY/MM/DD/``.

Reads list only the day folders inside the requested range (partition
pruning by path), skip days without a folder, and unite the days by column
name so that a day missing a column reads it as NULL.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def day_path(root: str, day: dt.date) -> str:
    return f"{root.rstrip('/')}/{day:%Y}/{day:%m}/{day:%d}"


def existing_day_paths(spark: SparkSession, root: str, start: dt.date, end: dt.date) -> list[tuple[dt.date, str]]:
    """(day, path) of every day folder present between start and end inclusive.

    Listing goes through the Hadoop file system of the path (any supported
    store), one existence check per day of the range.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    out = []
    day = start
    while day <= end:
        p = day_path(root, day)
        path = jvm.org.apache.hadoop.fs.Path(p)
        if path.getFileSystem(conf).exists(path):
            out.append((day, p))
        day += dt.timedelta(days=1)
    return out


def read_day_folders(spark: SparkSession, root: str, start: dt.date, end: dt.date,
                     schema: T.StructType | None = None) -> DataFrame | None:
    """All rows of the day folders in [start, end], united by name (missing columns NULL).

    With a schema the read is a single multi-path scan; without one,
    ``mergeSchema`` unites the day schemas in one scan as well.
    """
    paths = [p for _, p in existing_day_paths(spark, root, start, end)]
    if not paths:
        return None
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("mergeSchema", "true")
    return reader.parquet(*paths)


def day_folder_glob(root: str) -> str:
    """Glob matching the data files of every day folder (for streaming reads)."""
    return f"{root.rstrip('/')}/*/*/*/*.parquet"
