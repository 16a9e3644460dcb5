"""Column roles and null handling shared by every operator."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType,
                 T.FloatType, T.DoubleType, T.DecimalType)
FLOAT_TYPES = (T.FloatType, T.DoubleType)
DATETIME_TYPES = (T.DateType, T.TimestampType, T.TimestampNTZType)

# Text values that count as "empty" in profiles.
EMPTY_TEXTS = ("", "{}", "[]")


def role_of(data_type: T.DataType) -> str:
    """Logical role of a Spark type: numeric, datetime or categorical."""
    if isinstance(data_type, NUMERIC_TYPES):
        return "numeric"
    if isinstance(data_type, DATETIME_TYPES):
        return "datetime"
    return "categorical"


def short_role(data_type: T.DataType) -> str:
    """Two-way role used by dataset comparison: num or cate."""
    return "num" if isinstance(data_type, NUMERIC_TYPES) else "cate"


def roles(df: DataFrame, columns: list[str] | None = None) -> dict[str, str]:
    fields = {f.name: f.dataType for f in df.schema.fields}
    return {c: role_of(fields[c]) for c in (columns or df.columns)}


def is_float(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, FLOAT_TYPES)


def clean(df: DataFrame, name: str) -> Column:
    """The column with NaN turned into NULL (floating columns only)."""
    c = F.col(name)
    if is_float(df, name):
        return F.when(~F.isnan(c), c)
    return c


def nan_free(c: Column) -> Column:
    """NaN → NULL for a floating expression."""
    return F.when(~F.isnan(c), c)


def norm(c: Column) -> Column:
    """Lower-cased and trimmed text."""
    return F.lower(F.trim(c))


def blank_to(c: Column, label: str) -> Column:
    """Replace NULL and '' by a label."""
    return F.when(c.isNull() | (c == ""), F.lit(label)).otherwise(c)


def safe_div(a: Column, b: Column) -> Column:
    """a / b, NULL when b is NULL or 0."""
    return F.when(b != 0, a / b)


def row_fingerprint(df: DataFrame, columns: list[str]) -> Column:
    """128-bit fingerprint of a row's values, for distinct counts without shuffling whole rows.

    Two xxhash64 chains with different leading salts; each value is preceded by
    its NULL flag so that NULLs in different positions never hash alike, and
    floating values are normalised (-0.0 → 0.0; every NaN hashes as one NaN)
    so that the fingerprint equals exactly when Spark's grouping would.
    Collision probability for n rows is about n² / 2^129.
    """
    parts = []
    for c in columns:
        v = F.col(c)
        if is_float(df, c):
            v = F.when(v == 0, F.lit(0.0).cast(df.schema[c].dataType)).otherwise(v)
        parts += [v.isNull(), v]
    return F.struct(F.xxhash64(F.lit(0x5EED1), *parts).alias("h1"), F.xxhash64(F.lit(0x5EED2), *parts).alias("h2"))
