"""The staging and intermediate models as catalog views over the raw tables.

A view outlasts the session that publishes it, so it is a statement, not a
DataFrame.  The statements follow the functions of :mod:`~commerce_marts.plans.staging`
and :mod:`~commerce_marts.plans.marts` rule by rule; tests hold both to the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from commerce_marts.schemas import RAW_TABLES
from commerce_marts.sources.catalog import publish_files, publish_query, quoted
from commerce_marts.sources.raw import table_path

_DATE = "try_to_date({0}, 'yyyy-MM-dd')"
_STRICT_DATE = f"IF({{0}} IS NOT NULL AND {_DATE} IS NULL, raise_error('not an ISO date: ' || {{0}}), {_DATE}) AS {{0}}"

#: The statement of each staging view; {raw} is the schema of the raw tables.
STAGING_VIEWS = {
    "stg_customers": f"""
        SELECT customer_id, first_name, last_name, concat(first_name, ' ', last_name) AS full_name, lower(email) AS email,
            {_STRICT_DATE.format("signup_date")}, country
        FROM {{raw}}.raw_customers""",
    # The percentage is a quotient of whole numbers, in hundredths, so that it is rounded only once.
    "stg_products": """
        WITH exact AS (
            SELECT *, CAST(abs(price - cost) * 10000000000 AS DECIMAL(38,0)) AS part,
                CAST(nullif(abs(price), 0) * 1000000 AS DECIMAL(38,0)) AS whole
            FROM {raw}.raw_products)
        SELECT product_id, product_name, category, price, cost, CAST(round(price - cost, 2) AS DECIMAL(20,2)) AS margin,
            CAST(IF((price < cost) = (price < 0), 1, -1)
                * CAST((part - part % whole) / whole + IF(part % whole * 2 >= whole, 1, 0) AS DECIMAL(38,0)) / 100 AS DECIMAL(20,2)) AS margin_pct
        FROM exact""",
    "stg_orders": f"""
        SELECT order_id, customer_id, {_STRICT_DATE.format("order_date")}, status, {_DATE.format("shipping_date")} AS shipping_date
        FROM {{raw}}.raw_orders""",
    "stg_order_items": """
        SELECT order_item_id, order_id, product_id, CAST(round(quantity, 0) AS BIGINT) AS quantity, unit_price,
            CAST(round(round(quantity, 0) * unit_price, 2) AS DECIMAL(20,2)) AS line_total
        FROM {raw}.raw_order_items""",
}

#: The statement of each intermediate view; {staging} is the schema of the staging views.
INTERMEDIATE_VIEWS = {
    "int_orders_enriched": """
        WITH totals AS (
            SELECT order_id, CAST(round(sum(line_total), 2) AS DECIMAL(20,2)) AS order_total,
                CAST(round(sum(round(quantity * cost, 2)), 2) AS DECIMAL(20,2)) AS order_cost,
                sum(quantity) AS total_items, count(DISTINCT product_id) AS distinct_products
            FROM {staging}.stg_order_items LEFT JOIN (SELECT product_id, cost FROM {staging}.stg_products) USING (product_id)
            GROUP BY order_id)
        SELECT order_id, customer_id, order_date, shipping_date, status, order_total, order_cost,
            CAST(order_total - order_cost AS DECIMAL(20,2)) AS order_profit, total_items, distinct_products,
            datediff(shipping_date, order_date) AS days_to_ship
        FROM {staging}.stg_orders LEFT JOIN totals USING (order_id)""",
}

#: Views that each model reads; the raw table of a staging view has the view's name but for the prefix.
_BEHIND = {"int_orders_enriched": ["stg_products", "stg_orders", "stg_order_items"]}


def layer_schema(base: str, layer: str) -> str:
    """The catalog schema of a layer: raw, staging or intermediate."""
    return f"{base}_{layer}"


def publish_model_view(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Publishes one model as a view in the schema of its layer; what it reads must be published already."""
    schemas = {layer: quoted(layer_schema(base, layer)) for layer in ("raw", "staging")}
    layer, statements = ("staging", STAGING_VIEWS) if name in STAGING_VIEWS else ("intermediate", INTERMEDIATE_VIEWS)
    return publish_query(spark, layer_schema(base, layer), name, statements[name].format(**schemas))


def publish_model_views(spark: SparkSession, base: str) -> dict[tuple[str, str], DataFrame]:
    """Publishes all staging and intermediate models over the raw tables of ``base``; returns the views by schema and name."""
    return {(layer_schema(base, layer), name): publish_model_view(spark, base, name)
            for layer, names in (("staging", STAGING_VIEWS), ("intermediate", INTERMEDIATE_VIEWS)) for name in names}


def publish_model_of_exports(spark: SparkSession, folder: str, name: str, base: str = "commerce") -> DataFrame:
    """Publishes one model, and what it reads, over a folder of raw exports, without storing the exports again."""
    behind = _BEHIND.get(name, [])
    for view in behind or [name]:
        table = view.replace("stg_", "raw_")
        publish_files(spark, layer_schema(base, "raw"), table, table_path(folder, table), RAW_TABLES[table])
    for view in behind:
        publish_model_view(spark, base, view)
    return publish_model_view(spark, base, name)
