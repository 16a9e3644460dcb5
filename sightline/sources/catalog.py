"""Binding catalog table names to the files of a database folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sightline.functions.columns import role_of
from sightline.functions.text import strip_accents_py


def _entries(spark: SparkSession, root: str) -> list[tuple[str, str, bool]]:
    """(name, path, is_dir) of everything below root, through the Hadoop file system."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    base = jvm.org.apache.hadoop.fs.Path(root)
    fs = base.getFileSystem(conf)
    out, stack = [], [base]
    while stack:
        for st in fs.listStatus(stack.pop()):
            name = st.getPath().getName()
            if name.startswith((".", "_")):
                continue
            out.append((name, st.getPath().toString(), st.isDirectory()))
            if st.isDirectory() and not name.endswith(".parquet"):
                stack.append(st.getPath())
    return out


def _stem(name: str) -> str:
    return name[: -len(".parquet")] if name.endswith(".parquet") else name


def bind_tables(spark: SparkSession, root: str, table_names: list[str]) -> dict[str, str | None]:
    """Path of each catalog table: the entry whose accent-free name equals the accent-free table name."""
    found: dict[str, str | None] = {}
    entries = _entries(spark, root)
    for t in table_names:
        key = strip_accents_py(t)
        match = None
        for name, path, is_dir in sorted(entries, key=lambda e: e[1]):
            if strip_accents_py(_stem(name)) == key and (is_dir or name.endswith(".parquet")):
                match = path
                break
        found[t] = match
    return found


def load_database(spark: SparkSession, root: str, table_names: list[str]) -> tuple[dict[str, DataFrame], DataFrame]:
    """Load every catalog table found under root; also a report (table_name, found, row_count, column_count)."""
    paths = bind_tables(spark, root, table_names)
    tables: dict[str, DataFrame] = {}
    rows = []
    for t in table_names:
        p = paths[t]
        if p is None:
            rows.append((t, False, None, None))
            continue
        df = spark.read.parquet(p)
        tables[t] = df
        rows.append((t, True, df.count(), len(df.columns)))
    report = spark.createDataFrame(rows, "table_name string, found boolean, row_count bigint, column_count int")
    return tables, report


def tables_keyed_by(spark: SparkSession, root: str, keys: list[str]) -> dict[str, DataFrame]:
    """The tables directly under root whose key is exactly ``keys``, by name.

    Such a table has all of these columns and else only numbers: any further text or
    day would tell several rows of one key apart.  Only schemas are read.
    """
    jvm = spark.sparkContext._jvm
    base = jvm.org.apache.hadoop.fs.Path(root)
    names = sorted(f.getPath().getName() for f in base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(base))
    found = {}
    for name in names:
        if name.endswith(".parquet") and not name.startswith((".", "_")):
            df = spark.read.parquet(f"{root.rstrip('/')}/{name}")
            values = [f.dataType for f in df.schema if f.name not in keys]
            if set(keys) <= set(df.columns) and values and all(role_of(v) == "numeric" for v in values):
                found[_stem(name)] = df
    return found
