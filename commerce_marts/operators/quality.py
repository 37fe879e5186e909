"""Column checks and raw-data audits.

Each check returns its violations as a DataFrame; a report counts them.  All
of them aggregate before anything else (map-side combine), so a key held by a
third of all rows costs one partial row per task, never one huge group.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def duplicate_values(df: DataFrame, column: str, count_col: str = "n") -> DataFrame:
    """Non-NULL values of ``column`` on more than one row, with their row count."""
    return (df.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias(count_col)).where(F.col(count_col) > 1))


def null_rows(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL (empty or blank strings are not NULL)."""
    return df.where(F.col(column).isNull())


def unexpected_values(df: DataFrame, column: str, allowed: list, count_col: str = "n") -> DataFrame:
    """Non-NULL values outside ``allowed``, compared exactly, with their row count."""
    return (df.where(F.col(column).isNotNull() & ~F.col(column).isin(*allowed)).groupBy(column)
            .agg(F.count(F.lit(1)).alias(count_col)))


@dataclass(frozen=True)
class Rule:
    model: str
    column: str
    rule: str                 # 'unique', 'not_null' or 'accepted_values'
    allowed: tuple = ()


def _unique_rule(model, column):
    return [Rule(model, column, "unique"), Rule(model, column, "not_null")]


# The declared checks of the built models: unique and not-null keys, and the
# accepted values of order status and of the two segment labels.
DEFAULT_RULES = [
    *_unique_rule("stg_customers", "customer_id"),
    *_unique_rule("stg_customers", "email"),
    *_unique_rule("stg_products", "product_id"),
    *_unique_rule("stg_orders", "order_id"),
    Rule("stg_orders", "status", "accepted_values", ("completed", "cancelled")),
    *_unique_rule("stg_order_items", "order_item_id"),
    *_unique_rule("int_orders_enriched", "order_id"),
    *_unique_rule("fct_orders", "order_id"),
    *_unique_rule("dim_customers", "customer_id"),
    *_unique_rule("dim_products", "product_id"),
    *_unique_rule("customer_lifetime_value", "customer_id"),
    Rule("customer_lifetime_value", "clv_segment", "accepted_values",
         ("High Value", "Medium Value", "Low Value")),
    *_unique_rule("rfm_segmentation", "customer_id"),
    Rule("rfm_segmentation", "customer_segment", "accepted_values",
         ("Champions", "Loyal Customers", "Potential Loyalists", "At Risk", "Lost")),
]


def _model_failures(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """The failures of all rules of one model, from one pass over it.

    The values of all checked columns are counted together, each column as a
    grouping set of its own, and every rule is a condition on the counts.
    """
    columns = sorted({r.column for r in rules})
    counted = df.groupingSets([[F.col(c)] for c in columns], *columns).agg(
        F.count(F.lit(1)).alias("_n"), F.array_compact(F.array(*[F.when(F.grouping(c) == 0, F.lit(c)) for c in columns]))[0].alias("_column"))

    def failures(rule: Rule) -> Column:
        own, value = F.col("_column") == rule.column, F.col(rule.column)
        if rule.rule == "unique":
            return F.count(F.when(own & value.isNotNull() & (F.col("_n") > 1), 1))
        if rule.rule == "not_null":
            return F.coalesce(F.sum(F.when(own & value.isNull(), F.col("_n"))), F.lit(0))
        if rule.rule == "accepted_values":
            return F.count(F.when(own & ~value.isin(*rule.allowed), 1))
        raise ValueError(f"unknown rule {rule.rule!r}")

    found = counted.agg(F.array(*[F.struct(
        F.lit(r.model).alias("model"), F.lit(r.column).alias("column_name"), F.lit(r.rule).alias("rule"),
        failures(r).cast("bigint").alias("failures")) for r in rules]).alias("checks"))
    return found.select(F.inline("checks"))


def quality_report(models: dict[str, DataFrame], rules: list[Rule] = DEFAULT_RULES) -> DataFrame:
    """One row per check: model, column_name, rule, failures and passed.

    failures counts distinct repeated values (unique), NULL rows (not_null) or
    distinct unexpected values (accepted_values).  A failing check does not
    stop the others.  Each model is read once, whatever the number of its checks.
    """
    by_model: dict[str, list[Rule]] = {}
    for rule in rules:
        by_model.setdefault(rule.model, []).append(rule)
    report = reduce(DataFrame.unionByName, [_model_failures(models[model], own) for model, own in by_model.items()])
    return report.withColumn("passed", F.col("failures") == 0)


def duplicate_keys(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """Keys on more than one row, with row count and number of distinct whole rows.

    versions = 1 means exact copies only.  Whole rows are compared with NULLs
    equal (grouping semantics).
    """
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (copies.groupBy(key)
            .agg(F.sum("_copies").alias("n"), F.count(F.lit(1)).alias("versions"))
            .where(F.col("n") > 1)
            .select(F.lit(table_name).alias("table_name"), F.col(key).cast("bigint").alias("key_value"),
                    F.col("n").cast("bigint").alias("n"), F.col("versions").cast("bigint").alias("versions")))


def missing_references(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str,
                       relation: str) -> DataFrame:
    """Non-NULL references in ``child`` with no matching ``parent`` key, counted.

    References are counted per id first, so the anti-join sees one row per id.
    """
    counted = (child.where(F.col(child_col).isNotNull()).groupBy(child_col)
               .agg(F.count(F.lit(1)).alias("n")))
    keys = parent.select(F.col(parent_col).alias(child_col)).where(F.col(child_col).isNotNull()).distinct()
    return counted.join(keys, child_col, "left_anti").select(
        F.lit(relation).alias("relation"), F.col(child_col).cast("bigint").alias("missing_id"),
        F.col("n").cast("bigint").alias("n"))
