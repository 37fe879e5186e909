"""Reading the raw inputs with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commerce_marts.schemas import ALL_TABLES, RAW_TABLES
from commerce_marts.session import fit_shuffles
from commerce_marts.sources.store import FileSystem


def table_path(folder: str, table: str) -> str:
    """Location of one input table under a folder of Parquet exports."""
    return os.path.join(folder, f"{table}.parquet")


def conform(df: DataFrame, schema) -> DataFrame:
    """Select the declared columns by name and cast them to the declared types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One input table from Parquet, conformed to its declared schema.

    Columns are matched by name, so extra columns in the files are ignored and
    Parquet column pruning still applies to everything downstream.
    """
    schema, path = ALL_TABLES[table], table_path(folder, table)
    fit_shuffles(spark, FileSystem(spark, path).size(path))
    return conform(spark.read.parquet(path), schema)


def read_raw_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The four raw commerce inputs, keyed by table name."""
    return {name: read_table(spark, folder, name) for name in RAW_TABLES}
