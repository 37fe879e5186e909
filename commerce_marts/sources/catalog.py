"""Tables and views in catalog schemas of their own, which every session of the catalog sees.

A stored table appears in the catalog as a view of its current version, and
replacing the table points that view at the new version.  Views that name the
table read the new rows from then on, in every session, without being published
again; queries that have already begun go on with the version they started on.

The catalog is the session's own.  Spark's built-in one lasts as long as the
application and is shared by all its sessions; with a metastore the same
statements last beyond it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from commerce_marts.sources.store import MartStore


def quoted(*names: str) -> str:
    """A name for use in SQL, whatever characters its parts have."""
    return ".".join("`" + name.replace("`", "``") + "`" for name in names)


def publish_query(spark: SparkSession, schema: str, name: str, query: str) -> DataFrame:
    """Creates or replaces a view in a schema, which is created if need be, and returns the view."""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {quoted(schema)}")
    spark.sql(f"CREATE OR REPLACE VIEW {quoted(schema, name)} AS {query}")
    return spark.table(quoted(schema, name))


def publish_files(spark: SparkSession, schema: str, name: str, path: str, columns: T.StructType) -> DataFrame:
    """Publishes Parquet files under a name, with their columns cast to the declared types."""
    casts = ", ".join(f"CAST({quoted(f.name)} AS {f.dataType.simpleString()}) AS {quoted(f.name)}" for f in columns)
    return publish_query(spark, schema, name, f"SELECT {casts} FROM parquet.{quoted(path)}")


def replace_table(store: MartStore, df: DataFrame, schema: str, name: str, layer: str = "raw") -> DataFrame:
    """Stores ``df`` as the table's new version and points its name in the catalog at it."""
    version = store.write(df, layer, name)
    return publish_files(store.spark, schema, name, f"{store.location(layer, name)}/{version}", df.schema)
