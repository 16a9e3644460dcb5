"""CSV files in which everything is text, and the types that their columns had."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.functions.dates import parse_datetime_text

#: Quotes within a value are doubled, so backslashes and line breaks are ordinary characters.
_QUOTING = {"header": True, "quote": '"', "escape": '"', "encoding": "UTF-8", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}

_INTEGER = r"^(?:0|-?[1-9]\d{0,17})$"
#: A number may not start with a zero that a code such as 007 would lose.
_NUMBER = r"^(?:-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?|NaN|-?Infinity)$"


def write_csv_text(df: DataFrame, path: str, rows_per_file: int = 250_000) -> None:
    """Write a table as CSV text; null and empty text become the same.

    A larger table gets more files, not larger ones, as one task reads a whole file.
    """
    df.write.options(**_QUOTING, maxRecordsPerFile=rows_per_file).csv(path)


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with a header, every column as text.

    Values may hold line breaks, so each file is read by one task; large tables
    should come in many files.
    """
    return spark.read.options(**_QUOTING, multiLine=True).csv(path)


def narrowest_types(df: DataFrame) -> dict[str, str]:
    """The narrowest type that holds all values of each text column, found in one pass.

    Tried in this order: bigint, double, date, timestamp, boolean.  Null and
    empty values fit any type; a column without others stays text.
    """
    texts = [f.name for f in df.schema if f.dataType.simpleString() == "string"]
    if not texts:
        return {}

    value = F.col("value")
    parsed = parse_datetime_text(value)
    tests = {"bigint": value.rlike(_INTEGER), "double": value.rlike(_NUMBER), "date": parsed.isNotNull() & (F.length(value) == 10),
             "timestamp": parsed.isNotNull(), "boolean": value.isin("true", "false")}
    # One row a value, so that a few tests serve all columns, however many there are.
    cells = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("name"), F.col(f"`{c}`").alias("value")) for c in texts]))).filter("value <> ''")
    found = {r[0]: r[1:] for r in cells.groupBy("name").agg(*[F.bool_and(fits).alias(kind) for kind, fits in tests.items()]).collect()}
    return {c: next((kind for kind, fits in zip(tests, found.get(c, ())) if fits), "string") for c in texts}


def restore_types(df: DataFrame) -> DataFrame:
    """Give every text column the narrowest type that holds all its values; times are in UTC."""
    def restored(name: str, kind: str) -> Column:
        c = F.col(f"`{name}`")
        if kind == "string":
            return c
        value = F.when(c != "", c)
        return parse_datetime_text(value) if kind == "timestamp" else value.cast(kind)

    return df.withColumns({name: restored(name, kind) for name, kind in narrowest_types(df).items()})
