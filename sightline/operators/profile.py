"""Dataset and column profiles.

Two building blocks carry every profile:

* :func:`column_counts` — one aggregate pass over the table that returns, per
  column, null / zero / negative / empty counts and numeric or time ranges.
  It is a single ``HashAggregate`` with partial aggregation, so the shuffle is
  one row per task whatever the data size.
* :func:`value_counts_long` — the table unpivoted to ``(feature, value)`` and
  counted in one ``groupBy``.  Repeated values collapse in the map-side
  partial aggregate before the shuffle; distinct counts and modes of all
  columns come out of the same job instead of one job per column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sightline.functions.columns import (EMPTY_TEXTS, NUMERIC_TYPES, clean, role_of,
                                         row_fingerprint, safe_div)
from sightline.functions.dates import parse_datetime_text


def _field(df: DataFrame, name: str) -> T.DataType:
    return df.schema[name].dataType


def _is_text(dt: T.DataType) -> bool:
    return isinstance(dt, T.StringType)


def _kind(dt: T.DataType) -> str:
    if isinstance(dt, NUMERIC_TYPES):
        return "numeric"
    if isinstance(dt, T.DateType):
        return "date"
    if isinstance(dt, (T.TimestampType, T.TimestampNTZType)):
        return "timestamp"
    if isinstance(dt, T.StringType):
        return "text"
    return "other"


INTEGRAL_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def _value_struct(df: DataFrame, name: str, position: int) -> Column:
    """(feature, position, kind, text, num, exact) of one column.

    Values keep native grouping keys: text for text columns (JSON for nested
    values, cast text for other types), a double for numbers (days for
    dates, microseconds for timestamps) and, for integer columns, the exact
    bigint as well.  Text renderings of numbers are made only after
    aggregation, on distinct values.
    """
    dt = _field(df, name)
    c = clean(df, name)
    kind = _kind(dt)
    text = F.lit(None).cast("string")
    num = F.lit(None).cast("double")
    exact = F.lit(None).cast("bigint")
    if kind == "numeric":
        num = c.cast("double")
        if isinstance(dt, INTEGRAL_TYPES):
            exact = c.cast("bigint")
    elif kind == "date":
        num = F.unix_date(c).cast("double")
    elif kind == "timestamp":
        num = F.unix_micros(c.cast("timestamp")).cast("double")
    elif kind == "text":
        text = c
    elif isinstance(dt, (T.ArrayType, T.MapType, T.StructType)):
        text = F.to_json(c)
    else:
        text = c.cast("string")
    return F.struct(F.lit(name).alias("feature"), F.lit(position).alias("position"), F.lit(kind).alias("kind"),
                    text.alias("text"), num.alias("num"), exact.alias("exact"))


def unpivot_values(df: DataFrame, columns: list[str] | None = None, by: tuple[str, ...] = ()) -> DataFrame:
    """Long form (by…, feature, position, kind, text, num, exact): one row per input row and column."""
    columns = [c for c in (columns or df.columns) if c not in by]
    return df.select(*by, F.inline(F.array(*[_value_struct(df, c, i) for i, c in enumerate(columns)])))


def _render(kind: Column, text: Column, num: Column, exact: Column) -> Column:
    """Text of a value from its native keys (applied to distinct values only)."""
    return (F.when(kind == "numeric", F.coalesce(exact.cast("string"), num.cast("string")))
            .when(kind == "date", F.date_from_unix_date(num.cast("int")).cast("string"))
            .when(kind == "timestamp", F.timestamp_micros(num.cast("bigint")).cast("string"))
            .otherwise(text))


def value_counts_long(df: DataFrame, columns: list[str] | None = None, by: tuple[str, ...] = ()) -> DataFrame:
    """(by…, feature, position, kind, value, sort_num, count) for every column; NULL is a value.

    ``by`` columns profile each group of rows separately in the same job
    (for example both sides of a comparison).
    """
    columns = [c for c in (columns or df.columns) if c not in by]
    kinds = [_kind(_field(df, c)) for c in columns]
    hashable = [c for c, kind in zip(columns, kinds) if kind != "other"]
    if len(hashable) > 1:
        # Every cell may be a new value, so a task counts even pieces of the table, however large its files are.
        df = df.select(*by, *columns).hint("rebalance", *hashable)
    # Names follow from the position, so the counted keys do without them.
    counts = unpivot_values(df, columns, by).groupBy(*by, "position", "text", "num", "exact").agg(F.count(F.lit(1)).alias("count"))
    named = counts.withColumns({name: F.get(F.array(*map(F.lit, values)), F.col("position"))
                                for name, values in (("feature", columns), ("kind", kinds))})
    return named.select(*by, "feature", "position", "kind",
                        _render(F.col("kind"), F.col("text"), F.col("num"), F.col("exact")).alias("value"),
                        F.col("num").alias("sort_num"), "count")


def column_counts(df: DataFrame, columns: list[str] | None = None,
                  zero_text: bool = True, variance: bool = True) -> DataFrame:
    """Per-column counts and ranges of a table (see :func:`counts_from_values`)."""
    return counts_from_values(value_counts_long(df, columns), zero_text, variance=variance)


def counts_from_values(vc: DataFrame, zero_text: bool = True, by: tuple[str, ...] = (), variance: bool = True) -> DataFrame:
    """Per-column counts and ranges, derived from the long value counts.

    Output columns: feature, role, position, total, n_null, n_zero,
    n_negative, n_empty, num_min, num_max, mean, std, var_pop, time_min,
    time_max.  The aggregate has the same few expressions whatever the number
    of columns, and it reads the value-count shuffle that distinct counts and
    modes use as well.  Variance is a second pass over the value counts
    (Σ count·(x − mean)²), which is numerically stable; without ``variance``
    it is left out, and std and var_pop are null.
    """
    x = F.col("sort_num")
    n = F.col("count")
    kind = F.col("kind")
    num = kind == "numeric"
    text = kind == "text"
    is_zero = (num & (x == 0)) | ((text & (F.col("value") == "0")) if zero_text else F.lit(False))
    first = (vc.groupBy(*by, "feature", "position", "kind")
             .agg(F.sum(n).alias("total"),
                  F.coalesce(F.sum(F.when(F.col("value").isNull(), n)), F.lit(0)).alias("n_null"),
                  F.coalesce(F.sum(F.when(is_zero, n)), F.lit(0)).alias("n_zero"),
                  F.coalesce(F.sum(F.when(num & (x < 0), n)), F.lit(0)).alias("n_negative"),
                  F.coalesce(F.sum(F.when(text & F.col("value").isin(*EMPTY_TEXTS), n)), F.lit(0)).alias("n_empty"),
                  F.min(x).alias("_min"), F.max(x).alias("_max"),
                  F.sum(F.when(x.isNotNull(), n)).alias("_nx"), F.sum(x * n).alias("_sx")))
    keys = [*by, "feature"]
    means = first.select(*keys, (F.col("_sx") / F.col("_nx")).alias("_m"))
    if variance:
        # One mean per column: values stay where they are instead of meeting by column.
        second = (vc.filter(num & x.isNotNull()).join(F.broadcast(means), keys)
                  .groupBy(*keys).agg(F.sum(n * F.pow(x - F.col("_m"), 2)).alias("_ss")))
        j = first.join(second, keys, "left")
    else:
        j = first.withColumn("_ss", F.lit(None).cast("double"))
    is_num = F.col("kind") == "numeric"
    role = F.when(is_num, "numeric").when(F.col("kind").isin("date", "timestamp"), "datetime").otherwise("categorical")
    as_time = (F.when(F.col("kind") == "date", F.timestamp_seconds(F.col("_min") * 86400))
               .when(F.col("kind") == "timestamp", F.timestamp_micros(F.col("_min").cast("bigint"))))
    as_time_max = (F.when(F.col("kind") == "date", F.timestamp_seconds(F.col("_max") * 86400))
                   .when(F.col("kind") == "timestamp", F.timestamp_micros(F.col("_max").cast("bigint"))))
    return j.select(
        *by, "feature", role.alias("role"), "position", F.col("total").cast("bigint").alias("total"),
        F.col("n_null").cast("bigint").alias("n_null"), F.col("n_zero").cast("bigint").alias("n_zero"),
        F.col("n_negative").cast("bigint").alias("n_negative"), F.col("n_empty").cast("bigint").alias("n_empty"),
        F.when(is_num, F.col("_min")).alias("num_min"), F.when(is_num, F.col("_max")).alias("num_max"),
        F.when(is_num, F.col("_sx") / F.col("_nx")).alias("mean"),
        F.when(is_num & (F.col("_nx") > 1), F.sqrt(F.col("_ss") / (F.col("_nx") - 1))).alias("std"),
        F.when(is_num & (F.col("_nx") > 0), F.col("_ss") / F.col("_nx")).alias("var_pop"),
        as_time.alias("time_min"), as_time_max.alias("time_max"))


def distinct_and_mode(counts: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per feature: n_distinct (non-null), mode (NULL counted, ties smallest, NULL last)."""
    best = F.min(F.struct((-F.col("count")).alias("neg"), F.col("value").isNull().alias("is_null"),
                          F.col("sort_num").alias("sort_num"), F.col("value").alias("value")))
    return (counts.groupBy(*by, "feature")
            .agg(F.count("value").alias("n_distinct"),
                 F.max(F.when(F.col("value").isNull(), F.col("count"))).alias("null_count"),
                 best.alias("m"))
            .select(*by, "feature", "n_distinct", "null_count",
                    F.col("m.value").alias("mode"), (-F.col("m.neg")).alias("mode_count")))


def data_overview(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per column: role, distinct, null, zero, negative, empty, hit rate, mode."""
    columns = list(columns or df.columns)
    counts = column_counts(df, columns)
    modes = distinct_and_mode(value_counts_long(df, columns))
    t = F.col("total")
    return (counts.join(modes, "feature")
            .select("feature", "role", "total", "n_distinct", "n_null",
                    safe_div(F.col("n_null"), t).alias("null_share"),
                    "n_zero", safe_div(F.col("n_zero"), t).alias("zero_share"),
                    "n_negative", safe_div(F.col("n_negative"), t).alias("negative_share"),
                    "n_empty", safe_div(F.col("n_empty"), t).alias("empty_share"),
                    (1 - safe_div(F.col("n_null"), t)).alias("hit_rate"),
                    "mode", "mode_count", safe_div(F.col("mode_count"), t).alias("mode_share"),
                    "position")
            .orderBy("position").drop("position"))


def overview_lite(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Lite overview: totals, unique, duplicate, zero, empty, missing and hit rate (%)."""
    columns = list(columns or df.columns)
    counts = column_counts(df, columns, zero_text=False, variance=False)
    modes = distinct_and_mode(value_counts_long(df, columns))
    t = F.col("total")
    missing_pct = 100 * safe_div(F.col("n_null"), t)
    dup = t - F.col("n_distinct") - F.when(F.col("n_null") > 0, 1).otherwise(0)
    return (counts.join(modes, "feature")
            .select("feature", t.alias("count_total"), F.col("n_distinct").alias("count_unique"),
                    dup.cast("bigint").alias("count_dup"),
                    F.col("n_zero").alias("count_zero"),
                    (100 * safe_div(F.col("n_zero"), t)).alias("zero_pct"),
                    F.col("n_empty").alias("count_empty"),
                    F.col("n_null").alias("count_missing"), missing_pct.alias("missing_pct"),
                    (100 - missing_pct).alias("hit_rate"), "position")
            .orderBy("position").drop("position"))


def overview_approx(df: DataFrame, columns: list[str] | None = None,
                    rsd: float = 0.01) -> DataFrame:
    """Totals and nulls exactly, distinct non-null values by HyperLogLog++.

    The table is unpivoted inside each task to (feature, 64-bit hash of the
    native value) and grouped by feature, so each group carries one sketch:
    partial sketches are merged across tasks and no value is shuffled or
    rendered as text.  (One aggregation row holding a sketch per column is
    far slower: its buffer grows with columns × registers.)  ``rsd`` is the
    target relative standard deviation.
    """
    columns = list(columns or df.columns)
    structs = []
    for i, name in enumerate(columns):
        c = clean(df, name)
        if isinstance(_field(df, name), (T.ArrayType, T.MapType, T.StructType)):
            c = F.to_json(c)
        structs.append(F.struct(F.lit(name).alias("feature"), F.lit(i).alias("position"),
                                F.when(c.isNotNull(), F.xxhash64(c)).alias("h")))
    long = df.select(F.inline(F.array(*structs)))
    return (long.groupBy("feature", "position")
            .agg(F.count(F.lit(1)).alias("total"), F.count_if(F.col("h").isNull()).alias("n_null"),
                 F.approx_count_distinct("h", rsd).alias("approx_distinct"))
            .orderBy("position").select("feature", "total", "n_null", "approx_distinct"))


def column_value_profile(df: DataFrame, columns: list[str] | None = None,
                         n_values: int = 10) -> DataFrame:
    """Catalog profile of each column: role, ranges, a sorted sample of values, constant flag."""
    columns = list(columns or df.columns)
    counts = column_counts(df, columns)
    vc = value_counts_long(df, columns)
    modes = distinct_and_mode(vc)
    cats = [c for c in columns if role_of(_field(df, c)) == "categorical"]
    # Smallest distinct values per categorical column: a row_number filter that
    # Spark plans as a per-partition group limit before the shuffle.
    from pyspark.sql.window import Window
    w = Window.partitionBy("feature").orderBy("value")
    samples = (vc.filter(F.col("feature").isin(*cats) & F.col("value").isNotNull())
               .withColumn("rn", F.row_number().over(w))
               .filter(F.col("rn") <= n_values)
               .groupBy("feature")
               .agg(F.array_sort(F.collect_list(F.struct("rn", "value"))).alias("s"))
               .select("feature", F.transform("s", lambda e: e["value"]).alias("sample_values")))
    out = (counts.join(modes, "feature").join(samples, "feature", "left")
           .select("feature", "role", F.col("total").alias("n_rows"), "n_distinct",
                   "num_min", "num_max", "time_min", "time_max",
                   F.when(F.col("role") == "categorical",
                          F.coalesce("sample_values", F.array().cast("array<string>")))
                   .alias("sample_values"),
                   (F.col("n_distinct") <= 1).alias("is_constant"), "position")
           .orderBy("position").drop("position"))
    return out


def hit_rate(df: DataFrame, column: str) -> DataFrame:
    """Rows with and without a value in a column, both statuses always present."""
    c = clean(df, column)
    agg = df.agg(F.count(F.lit(1)).alias("total"), F.count(c).alias("have"))
    have = agg.select(F.lit("have").alias("status"), F.col("have").alias("count"), "total")
    missing = agg.select(F.lit("do not have").alias("status"),
                         (F.col("total") - F.col("have")).alias("count"), "total")
    return (have.unionByName(missing)
            .withColumn("percent", 100 * safe_div(F.col("count"), F.col("total"))))


def bad_rate(df: DataFrame, column: str, label: str, bad_value=1) -> DataFrame:
    """Share of bad labels among rows that have the column versus rows that do not."""
    c = clean(df, column)
    agg = df.agg(
        F.count_if(c.isNotNull()).alias("rows_t"),
        F.count_if(c.isNotNull() & (F.col(label) == bad_value)).alias("bad_t"),
        F.count_if(c.isNull()).alias("rows_f"),
        F.count_if(c.isNull() & (F.col(label) == bad_value)).alias("bad_f"))
    rows = agg.select(F.inline(F.array(
        F.struct(F.lit(True).alias("has_value"), F.col("rows_t").alias("rows"), F.col("bad_t").alias("bad")),
        F.struct(F.lit(False).alias("has_value"), F.col("rows_f").alias("rows"), F.col("bad_f").alias("bad")))))
    return rows.withColumn("bad_rate", safe_div(F.col("bad").cast("double"), F.col("rows")))


def duplicate_rows(df: DataFrame, name: str) -> DataFrame:
    """rows, distinct whole rows (NULLs and NaNs equal) and duplicates of one table.

    Distinct rows are counted on 128-bit row fingerprints, so the shuffle
    carries 16 bytes per row instead of whole rows.
    """
    fp = row_fingerprint(df, df.columns)
    return df.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(fp).alias("distinct_rows")).select(
        F.lit(name).alias("table_name"), "rows", "distinct_rows",
        (F.col("rows") - F.col("distinct_rows")).alias("duplicates"))


def candidate_key(df: DataFrame, name: str) -> DataFrame:
    """Shortest leading run of columns as distinct as the whole rows.

    Distinct counts treat NULLs (and NaNs) as equal values: every prefix is
    counted by its 128-bit fingerprint, which is never NULL itself.  The whole-row count and
    the first column come out of one job; only when the first column falls
    short are all longer prefixes counted, together, in a second job.  The
    prefix counts are monotone in k, so the first match is the answer.
    """
    cols = df.columns

    def prefix(k: int) -> Column:
        return row_fingerprint(df, cols[:k])

    first = df.agg(F.count_distinct(prefix(len(cols))).alias("n"), F.count_distinct(prefix(1)).alias("k1")).first()
    n, best = first["n"], len(cols)
    if first["k1"] == n:
        best = 1
    elif len(cols) > 2:
        rest = df.agg(*[F.count_distinct(prefix(k)).alias(f"k{k}") for k in range(2, len(cols))]).first()
        best = next((k for k in range(2, len(cols)) if rest[f"k{k}"] == n), len(cols))
    spark = df.sparkSession
    return spark.createDataFrame([(name, cols[:best], best, n)],
                                 "table_name string, key_columns array<string>, prefix_len int, n_rows_distinct bigint")


def infer_roles(df: DataFrame, columns: list[str] | None = None,
                low_distinct: int = 10) -> DataFrame:
    """Role of each column, recognising datetimes stored as text.

    role_3d treats a numeric column with fewer than ``low_distinct`` distinct
    values as categorical.
    """
    columns = list(columns or df.columns)
    structs = []
    for i, name in enumerate(columns):
        dt = _field(df, name)
        c = F.col(name)
        if _is_text(dt):
            parsed = parse_datetime_text(c)
            n_ok = F.count_if(c.isNotNull() & parsed.isNotNull())
            n_all = F.count(c)
            role = F.when((n_all > 0) & (n_ok == n_all), "datetime").otherwise("categorical")
        else:
            role = F.lit(role_of(dt))
        structs.append(F.struct(F.lit(name).alias("feature"), F.lit(i).alias("position"),
                                role.alias("role")))
    base = df.agg(F.array(*structs).alias("s")).select(F.inline("s"))
    numeric = [c for c in columns if isinstance(_field(df, c), NUMERIC_TYPES)]
    if numeric:
        nd = distinct_and_mode(value_counts_long(df, numeric)).select("feature", "n_distinct")
        base = base.join(nd, "feature", "left")
    else:
        base = base.withColumn("n_distinct", F.lit(None).cast("bigint"))
    return (base.select("feature", "role",
                        F.when((F.col("role") == "numeric") & (F.col("n_distinct") < low_distinct),
                               "categorical").otherwise(F.col("role")).alias("role_3d"),
                        "position")
            .orderBy("position").drop("position"))


def sparse_constant_report(df: DataFrame, threshold: float = 0.9,
                           keep: tuple[str, ...] = ()) -> DataFrame:
    """Columns mostly missing ('sparse') or with one distinct value ('constant')."""
    counts = column_counts(df)
    nd = distinct_and_mode(value_counts_long(df)).select("feature", "n_distinct")
    null_share = safe_div(F.col("n_null"), F.col("total"))
    dropped = (F.when(F.col("feature").isin(*keep) if keep else F.lit(False), F.lit(None))
               .when(null_share > threshold, "sparse")
               .when(F.col("n_distinct") <= 1, "constant"))
    return (counts.join(nd, "feature")
            .select("feature", null_share.alias("null_share"), "n_distinct",
                    F.col("var_pop").alias("variance"), dropped.alias("dropped"), "position")
            .orderBy("position").drop("position"))
