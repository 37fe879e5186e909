"""Build jobs: load raw tables, build every model, resume, refresh, export.

``build_marts`` runs the models in dependency order.  Staging and
intermediate models become session views; each mart is stored as a new
version and then read back, so later marts read the stored table instead of
recomputing the joins behind it (the customer dimension reads the stored order
fact; lifetime value and RFM read the stored customer dimension).

A build carries a run id.  Each mart version is tagged with it, so running
the same build again after a stop keeps the marts the stopped attempt had
finished and builds only the rest.  Partial output of a stopped write has no
completion marker and is never read.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from commerce_marts.functions.dates import month_start
from commerce_marts.functions.keys import is_kept_status
from commerce_marts.operators.quality import quality_report
from commerce_marts.plans.marts import customer_summary, order_facts, product_summary
from commerce_marts.plans.models import Models, fct_orders
from commerce_marts.plans.segments import DEFAULT_AS_OF, lifetime_value, rfm_segments
from commerce_marts.schemas import RAW_TABLES
from commerce_marts.sources.raw import conform, read_table
from commerce_marts.sources.store import MartStore, new_version, publish_table, publish_view

STAGING = ["stg_customers", "stg_products", "stg_orders", "stg_order_items"]
INTERMEDIATE = ["int_orders_enriched"]
MARTS = ["fct_orders", "dim_customers", "dim_products", "customer_lifetime_value", "rfm_segmentation"]

SUMMARY_SCHEMA = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("layer", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("rows", T.LongType()),
])


def load_raw_tables(spark: SparkSession, sources: dict[str, DataFrame], store: MartStore) -> DataFrame:
    """Store each raw input, conformed to its declared schema, in the raw layer.

    Values are stored exactly as read.  Returns (table_name, rows) as stored.
    """
    rows = []
    for name, schema in RAW_TABLES.items():
        stored = publish_table(store, conform(sources[name], schema), name, layer="raw")
        rows.append((name, stored.count()))
    return spark.createDataFrame(rows, "table_name string, rows bigint")


class StoredRawTables(dict):
    """The raw tables as last loaded, each read only when first used."""

    def __init__(self, store: MartStore):
        super().__init__()
        self.store = store

    def __missing__(self, name: str) -> DataFrame:
        df = self.store.read("raw", name, schema=RAW_TABLES[name])
        self[name] = df
        return df


def _mart_builders(models: Models, store: MartStore, as_of: _dt.date,
                   run_id: str | None = None) -> dict[str, Callable[[], DataFrame]]:
    def stored(name):
        version = store.version_of_run("marts", name, run_id) if run_id else None
        return store.read("marts", name, version)

    return {
        "fct_orders": lambda: order_facts(models.int_orders_enriched()),
        "dim_customers": lambda: customer_summary(models.stg_customers(), stored("fct_orders")),
        "dim_products": lambda: product_summary(models.stg_products(), models.stg_order_items(),
                                                models.stg_orders()),
        "customer_lifetime_value": lambda: lifetime_value(stored("dim_customers")),
        "rfm_segmentation": lambda: rfm_segments(stored("dim_customers"), as_of),
    }


def build_marts(spark: SparkSession, raw: dict[str, DataFrame], store: MartStore,
                as_of: _dt.date = DEFAULT_AS_OF, run_id: str | None = None,
                on_model_built: Callable[[str], None] | None = None, publish_views: bool = True) -> DataFrame:
    """Build all ten models in dependency order; return (model, layer, kind, rows).

    Without ``publish_views``, the session's views stay as they are.

    ``as_of`` is fixed once for the whole run.  With a ``run_id`` that an
    earlier, stopped build used, marts that build finished are kept.
    """
    run_id = run_id or new_version()
    models = Models(spark, raw, as_of)
    summary = []
    for layer, names in (("staging", STAGING), ("intermediate", INTERMEDIATE)):
        for name in names:
            view = getattr(models, name)()
            if publish_views:
                view = publish_view(view, name)
            summary.append((name, layer, "view", view))
            if on_model_built:
                on_model_built(name)
    builders = _mart_builders(models, store, as_of, run_id)
    for name in MARTS:
        version = store.version_of_run("marts", name, run_id)
        if version is None:
            version = store.write(builders[name](), "marts", name, run_id=run_id)
        summary.append((name, "marts", "table", store.read("marts", name, version)))
        if on_model_built:
            on_model_built(name)
    # The intermediate view holds exactly the rows of the stored order fact, whose count
    # Parquet answers without recomputing the enrichment.
    tables = {name: df for name, _, kind, df in summary if kind == "table"}
    rows = [(name, layer, kind, (tables["fct_orders"] if name == "int_orders_enriched" else df).count())
            for name, layer, kind, df in summary]
    return spark.createDataFrame(rows, SUMMARY_SCHEMA)


def refresh_mart(spark: SparkSession, store: MartStore, name: str, as_of: _dt.date = DEFAULT_AS_OF,
                 raw: dict[str, DataFrame] | None = None) -> DataFrame:
    """Rebuild one mart from the stored tables it depends on; others stay untouched.

    Lifetime value and RFM read the stored customer dimension only; the
    customer dimension reads the stored order fact; the order fact and the
    product dimension read the stored raw tables (or ``raw``).
    """
    models = Models(spark, raw or StoredRawTables(store), as_of)
    df = _mart_builders(models, store, as_of)[name]()
    return publish_table(store, df, name)


def publish_model(store: MartStore, name: str, transform: Callable[..., DataFrame], *inputs: DataFrame,
                  layer: str = "marts") -> DataFrame:
    """Run a user-written transformation of DataFrames and store its result as a table.

    ``transform`` composes DataFrame operations (it runs on the driver only
    to build the plan); the stored table is returned as read back, so later
    models read the stored rows rather than recomputing them.
    """
    return publish_table(store, transform(*inputs), name, layer=layer)


def export_orders_by_month(store: MartStore, facts: DataFrame, name: str = "fct_orders_by_month") -> DataFrame:
    """Store the order fact partitioned by order month; return it as read back.

    Each export is a new complete version, so the whole earlier content is
    replaced at once and a reader of one month's partition reads only that
    month's files.
    """
    partitioned = facts.withColumn("order_month", month_start(F.col("order_date")))
    return publish_table(store, partitioned, name, layer="exports", partition_by=["order_month"])


def revenue_change(facts: DataFrame, earlier: int, later: int) -> DataFrame:
    """Each customer's revenue from kept orders in two calendar years, and the difference."""
    year, money = F.year("order_date"), "decimal(24,2)"
    before, after = f"revenue_{earlier}", f"revenue_{later}"

    def revenue(of: int) -> F.Column:
        return F.coalesce(F.sum(F.when(year == of, F.col("order_total"))), F.lit(0)).cast(money)

    return (facts.where(is_kept_status(F.col("status")) & F.col("customer_id").isNotNull() & year.isin(earlier, later))
            .groupBy("customer_id").agg(revenue(earlier).alias(before), revenue(later).alias(after))
            .withColumn("change", (F.col(after) - F.col(before)).cast(money)))


# Query functions over a folder of raw exports.

def load_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Load the four raw inputs with declared schemas into the raw layer."""
    sources = {name: read_table(spark, folder, name) for name in RAW_TABLES}
    return load_raw_tables(spark, sources, MartStore(spark))


def build_all(spark: SparkSession, folder: str) -> DataFrame:
    """Build all ten models from the raw exports, as of 2025-01-01."""
    raw = {name: read_table(spark, folder, name) for name in RAW_TABLES}
    return build_marts(spark, raw, MartStore(spark))


def refresh_lifetime_value(spark: SparkSession, folder: str) -> DataFrame:
    """Build the marts from the raw exports, then rebuild customer_lifetime_value
    from the stored customer dimension alone."""
    build_all(spark, folder)
    return refresh_mart(spark, MartStore(spark), "customer_lifetime_value")


def export_fct_orders_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Export the order fact partitioned by order month."""
    return export_orders_by_month(MartStore(spark), Models.from_folder(spark, folder).fct_orders())


def customer_year_change(spark: SparkSession, folder: str) -> DataFrame:
    """Store the order fact, then each customer's revenue change from 2023 to 2024 as a mart of its own."""
    return publish_model(MartStore(spark), "customer_year_change", lambda facts: revenue_change(facts, 2023, 2024),
                         fct_orders(spark, folder))


def published_models(spark: SparkSession, store: MartStore, views: Models | None = None) -> dict[str, DataFrame]:
    """Every model as published: session views, or those of ``views``, and the current mart tables."""
    lazy = {name: getattr(views, name)() if views else spark.table(name) for name in STAGING + INTERMEDIATE}
    return {**lazy, **{name: store.read("marts", name) for name in MARTS}}


def run_data_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Build the models, then run the 25 declared column checks over them."""
    build_all(spark, folder)
    return quality_report(published_models(spark, MartStore(spark)))
