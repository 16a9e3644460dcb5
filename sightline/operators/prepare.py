"""Data preparation checks: strict numeric casts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A decimal number after trimming blanks: optional sign, digits with an
# optional fraction (or a leading-dot fraction), optional exponent.
DECIMAL_TEXT = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"


def cast_report(df: DataFrame, column: str) -> DataFrame:
    """One row: non-null values, values that do not cast to a number, and 'ok' / 'fail'."""
    v = F.col(column)
    ok = F.trim(v).rlike(DECIMAL_TEXT)
    return (df.agg(F.count(v).alias("n_non_null"), F.count_if(v.isNotNull() & ~ok).alias("n_failed"))
            .withColumn("status", F.when(F.col("n_failed") > 0, "fail").otherwise("ok")))


def cast_numeric_strict(df: DataFrame, column: str) -> DataFrame:
    """Cast a text column to double, raising an error that names the column when any value fails."""
    row = cast_report(df, column).first()
    if row["status"] == "fail":
        raise ValueError(f"column '{column}': {row['n_failed']} of {row['n_non_null']} non-null values "
                         f"are not numbers")
    return df.withColumn(column, F.trim(F.col(column)).cast("double"))
