"""Headerless CSV / TSV lookup files: areas, phone prefixes, occupation names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

AREA_SCHEMA = "tone_name string, no_tone_name string"
PREFIX_SCHEMA = "number_prefix string, operator string, masked_prefix string"
OCCUPATION_SCHEMA = "occupation_id bigint, name string"


def read_headerless(spark: SparkSession, path: str, schema: str, sep: str = ",") -> DataFrame:
    """Read a headerless delimited UTF-8 file with assigned column names and types.

    Values keep their surrounding blanks as stored (no implicit trimming), so
    cleaning is an explicit, visible step.
    """
    return (spark.read.option("header", False).option("sep", sep).option("encoding", "UTF-8")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("mode", "FAILFAST").schema(schema).csv(path))


def lookup_tables(spark: SparkSession, area_path: str, prefix_path: str, occupation_path: str) -> DataFrame:
    """All three lookups as (lookup, code, name) with surrounding blanks trimmed."""
    area = read_headerless(spark, area_path, AREA_SCHEMA).select(
        F.lit("area").alias("lookup"), F.trim("no_tone_name").alias("code"), F.trim("tone_name").alias("name"))
    prefix = read_headerless(spark, prefix_path, PREFIX_SCHEMA).select(
        F.lit("prefix").alias("lookup"), F.trim("masked_prefix").alias("code"), F.trim("operator").alias("name"))
    occ = read_headerless(spark, occupation_path, OCCUPATION_SCHEMA, sep="\t").select(
        F.lit("occupation").alias("lookup"), F.col("occupation_id").cast("string").alias("code"),
        F.trim("name").alias("name"))
    return area.unionByName(prefix).unionByName(occ)
