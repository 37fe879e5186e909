"""Profiles of the raw tables: what each column holds before anything is modelled on it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from commerce_marts.schemas import RAW_TABLES
from commerce_marts.sources.raw import read_table


def profile_column(df: DataFrame, table: str, column: str) -> DataFrame:
    """One row on ``column``: rows, NULLs, blank texts, distinct values and rows with the most frequent value.

    Rows are first counted by value, combined on the map side, so a frequent
    value costs one row a task.
    """
    counts = df.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    value, n = F.col("value"), F.col("n")
    text = isinstance(df.schema[column].dataType, StringType)
    blank = value.rlike(r"\A[ \t\r\n]*\z") if text else F.lit(False)
    none = F.lit(0).cast("bigint")
    return counts.agg(
        F.coalesce(F.sum(n), none).alias("row_count"),
        F.coalesce(F.sum(F.when(value.isNull(), n)), none).alias("nulls"),
        F.coalesce(F.sum(F.when(blank, n)), none).alias("blanks"),
        F.count(value).alias("distinct_values"),
        F.coalesce(F.max(F.when(value.isNotNull(), n)), none).alias("top_count"),
    ).select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "*")


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per column of every table; each column is read on its own."""
    return reduce(DataFrame.unionByName, [profile_column(df, name, c) for name, df in tables.items() for c in df.columns])


def raw_profile(spark: SparkSession, folder: str) -> DataFrame:
    """What do the columns of the raw inputs hold?"""
    return profile_tables({name: read_table(spark, folder, name) for name in RAW_TABLES})
