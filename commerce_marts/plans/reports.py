"""Reports over the marts: revenue, customers, products, cohorts and segments.

Every report aggregates as early as it can, usually to (key, month) or
(key, product) grain before any join, so hot customers and products are
combined on the map side and the joins see one row per key.  Windows run only
where each window group is bounded by the calendar (months or weeks of one
customer or product) or by a small result; ordered scans over unbounded
groups use :func:`commerce_marts.operators.sequence.sequence_within`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commerce_marts.functions.dates import month_start, week_start
from commerce_marts.functions.keys import category_key, country_key, is_kept_status, trimmed
from commerce_marts.functions.money import TOTAL, exact_mean_agg, round_money
from commerce_marts.operators.sequence import sequence_within


def _total(col) -> F.Column:
    """Sum of money values, NULLs skipped, 0 when nothing is summed."""
    return F.coalesce(F.sum(col), F.lit(0)).cast(TOTAL)


def kept(facts: DataFrame) -> DataFrame:
    return facts.where(is_kept_status(F.col("status")))


def dated_buyer_orders(facts: DataFrame) -> DataFrame:
    """Kept fact rows with a customer and an order date."""
    return kept(facts).where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())


def monthly_revenue(facts: DataFrame) -> DataFrame:
    """Per month: kept orders, distinct buyers, revenue, profit and exact average order value."""
    return (kept(facts).where(F.col("order_date").isNotNull())
            .groupBy(month_start(F.col("order_date")).alias("month"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count_distinct("customer_id").alias("buyers"),
                 _total("order_total").alias("revenue"),
                 _total("order_profit").alias("profit"),
                 exact_mean_agg(F.col("order_total")).alias("avg_order_value")))


def revenue_by_country_month(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Kept orders and revenue per customer country and month.

    Orders are first summed per (customer, month); each sum then pairs with
    every customer row of its id (a customer listed twice counts twice), and
    unknown customers fall under 'UNKNOWN'.
    """
    per_customer = (kept(facts).where(F.col("order_date").isNotNull())
                    .groupBy("customer_id", month_start(F.col("order_date")).alias("month"))
                    .agg(F.count(F.lit(1)).alias("orders"), F.sum("order_total").alias("revenue")))
    countries = customers.select("customer_id", "country")
    return (per_customer.join(countries, "customer_id", "left")
            .groupBy(country_key(F.col("country")).alias("country"), "month")
            .agg(F.sum("orders").cast("bigint").alias("orders"), _total("revenue").alias("revenue")))


def category_performance(products: DataFrame) -> DataFrame:
    """Per product category: products, units, revenue and exact mean margin percent."""
    return (products.groupBy(category_key(F.col("category")).alias("category"))
            .agg(F.count(F.lit(1)).alias("products"),
                 F.coalesce(F.sum("total_units_sold"), F.lit(0)).cast("bigint").alias("units"),
                 _total("total_revenue").alias("revenue"),
                 exact_mean_agg(F.col("margin_pct")).alias("avg_margin_pct")))


def top_customers_by_revenue(customers: DataFrame, limit: int = 100) -> DataFrame:
    """The ``limit`` customer rows with the highest lifetime revenue, ranked.

    ``orderBy().limit()`` keeps the top rows of each partition and merges them,
    so only ``limit`` rows per task move.
    """
    order = [F.col("lifetime_revenue").desc(), F.col("customer_id").asc_nulls_first(),
             F.col("full_name").asc_nulls_first(), F.col("email").asc_nulls_first()]
    top = customers.select("customer_id", "full_name", "email", "lifetime_revenue", "total_orders") \
        .orderBy(*order).limit(limit)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      "customer_id", "full_name", "email", "lifetime_revenue", "total_orders")


def top_products_per_category(products: DataFrame, limit: int = 10) -> DataFrame:
    """The ``limit`` best-selling products by revenue in each category.

    A ``row_number() <= limit`` filter lets Spark cut each group to its top
    rows before the shuffle (window group limit).
    """
    keyed = products.withColumn("category", category_key(F.col("category")))
    order = Window.partitionBy("category").orderBy(
        F.col("total_revenue").desc(), F.col("product_id").asc_nulls_first(),
        F.col("product_name").asc_nulls_first(), F.col("price").asc_nulls_first())
    return (keyed.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= limit)
            .select("category", "rank", "product_id", "product_name", "total_revenue", "total_units_sold"))


def rfm_segment_summary(rfm: DataFrame) -> DataFrame:
    """Per RFM segment: customers, share of all scored rows, mean recency and orders, revenue."""
    counts = rfm.groupBy("customer_segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("recency_days").cast("double").alias("avg_recency_days"),
        F.avg("total_orders").cast("double").alias("avg_total_orders"),
        _total("lifetime_revenue").alias("revenue"))
    # At most five rows: the share uses a window over the whole result.
    share = F.col("customers") / F.sum("customers").over(Window.partitionBy())
    return counts.select("customer_segment", "customers", share.cast("double").alias("share"),
                         "avg_recency_days", "avg_total_orders", "revenue")


def clv_tier_by_country(clv: DataFrame) -> DataFrame:
    """Per country and value tier: customers, revenue and exact mean predicted CLV."""
    return (clv.groupBy(country_key(F.col("country")).alias("country"), "clv_segment")
            .agg(F.count(F.lit(1)).alias("customers"), _total("lifetime_revenue").alias("revenue"),
                 exact_mean_agg(F.col("predicted_clv")).alias("avg_predicted_clv")))


def _customer_months(facts: DataFrame) -> DataFrame:
    """Kept orders summed per (customer, month), with the customer's first month.

    The window per customer holds at most one row per calendar month.
    """
    per_month = (dated_buyer_orders(facts)
                 .groupBy("customer_id", month_start(F.col("order_date")).alias("month"))
                 .agg(F.sum("order_total").alias("revenue")))
    return per_month.withColumn("first_month", F.min("month").over(Window.partitionBy("customer_id")))


def cohort_retention(facts: DataFrame) -> DataFrame:
    """Share of each first-order cohort active k months later."""
    months = _customer_months(facts).withColumn(
        "month_offset", F.months_between("month", "first_month").cast("int"))
    active = months.groupBy(F.col("first_month").alias("cohort_month"), "month_offset") \
        .agg(F.count(F.lit(1)).alias("active_customers"))
    size = F.max(F.when(F.col("month_offset") == 0, F.col("active_customers"))) \
        .over(Window.partitionBy("cohort_month"))
    return active.select("cohort_month", "month_offset", size.alias("cohort_size"), "active_customers",
                         (F.col("active_customers") / size).cast("double").alias("retention"))


def new_vs_returning_revenue(facts: DataFrame) -> DataFrame:
    """Per month: customers and revenue of first-month buyers and of returning buyers."""
    months = _customer_months(facts)
    is_new = F.col("month") == F.col("first_month")
    return months.groupBy("month").agg(
        F.count(F.when(is_new, 1)).alias("new_customers"),
        F.count(F.when(~is_new, 1)).alias("returning_customers"),
        _total(F.when(is_new, F.col("revenue"))).alias("new_revenue"),
        _total(F.when(~is_new, F.col("revenue"))).alias("returning_revenue"))


def customer_order_sequence(facts: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Each customer's kept orders numbered in time, with gap to the previous order and running revenue."""
    rows = dated_buyer_orders(facts)
    order = [F.col(c).asc_nulls_first() for c in
             ["order_date", "order_id", "shipping_date", "status", "order_total", "order_cost",
              "order_profit", "total_items", "distinct_products", "days_to_ship"]]
    seq = sequence_within(rows, ["customer_id"], order, number_col="order_seq",
                          running={"running_revenue": F.col("order_total")},
                          previous={"prev_date": F.col("order_date")}, num_partitions=num_partitions)
    return seq.select("customer_id", "order_seq", "order_id", "order_date",
                      F.datediff("order_date", "prev_date").alias("days_since_prev"),
                      F.col("running_revenue").cast(TOTAL).alias("running_revenue"))


def inter_purchase_interval(facts: DataFrame) -> DataFrame:
    """Mean and longest gap between consecutive kept orders of each repeat customer.

    Repeated dates add gaps of 0, so the longest gap is found on distinct
    (customer, date) pairs; the window per customer is bounded by the number
    of calendar days.
    """
    rows = dated_buyer_orders(facts)
    stats = rows.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.min("order_date").alias("first"), F.max("order_date").alias("last"))
    days = rows.select("customer_id", "order_date").distinct()
    gap = F.datediff("order_date", F.lag("order_date").over(Window.partitionBy("customer_id").orderBy("order_date")))
    gaps = days.select("customer_id", gap.alias("gap")).groupBy("customer_id") \
        .agg(F.coalesce(F.max("gap"), F.lit(0)).alias("max_gap_days"))
    return (stats.where(F.col("orders") >= 2).join(gaps, "customer_id", "inner")
            .select("customer_id", "orders",
                    (F.datediff("last", "first") / (F.col("orders") - 1)).cast("double").alias("mean_gap_days"),
                    F.col("max_gap_days").cast("int").alias("max_gap_days")))


def shipping_performance_by_month(facts: DataFrame) -> DataFrame:
    """Per order month (every status): shipped share, mean lag, fast and negative lags."""
    lag = F.col("days_to_ship")
    return (facts.where(F.col("order_date").isNotNull())
            .groupBy(month_start(F.col("order_date")).alias("month"))
            .agg(F.count(F.lit(1)).alias("orders"), F.count(lag).alias("shipped"),
                 F.avg(lag).cast("double").alias("avg_days_to_ship"),
                 F.count(F.when((lag >= 0) & (lag <= 3), 1)).alias("within_3_days"),
                 F.count(F.when(lag < 0, 1)).alias("negative_lag")))


def cancellation_rate_by_month(orders: DataFrame) -> DataFrame:
    """Per order month: rows, exactly-'cancelled' rows, cancelled in any spelling, and the rate."""
    status = F.col("status")
    return (orders.where(F.col("order_date").isNotNull())
            .groupBy(month_start(F.col("order_date")).alias("month"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count(F.when(status == "cancelled", 1)).alias("cancelled"),
                 F.count(F.when(F.lower(trimmed(status)) == "cancelled", 1)).alias("cancelled_any_form"))
            .withColumn("cancel_rate", (F.col("cancelled") / F.col("orders")).cast("double")))


def discount_depth_by_product(items: DataFrame, products: DataFrame) -> DataFrame:
    """How often and how deeply each listed product sells below its list price.

    Lines are counted per (product, price paid) before meeting the catalog.
    """
    prices = (items.where(F.col("product_id").isNotNull())
              .groupBy("product_id", "unit_price").agg(F.count(F.lit(1)).alias("n")))
    pairs = prices.join(products.select("product_id", "price"), "product_id", "inner")
    defined = (F.col("price") > 0) & F.col("unit_price").isNotNull()
    pct = (F.col("price") - F.col("unit_price")).cast("double") / F.col("price").cast("double") * 100
    return pairs.groupBy("product_id").agg(
        F.sum("n").cast("bigint").alias("lines"),
        F.coalesce(F.sum(F.when(F.col("unit_price") < F.col("price"), F.col("n"))), F.lit(0))
        .cast("bigint").alias("discounted_lines"),
        (F.sum(F.when(defined, pct * F.col("n"))) / F.sum(F.when(defined, F.col("n"))))
        .cast("double").alias("avg_discount_pct"))


def _sales_by_customer_product(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Kept sales lines summed per (customer, product)."""
    kept_rows = orders.where(is_kept_status(F.col("status"))).select("order_id", "customer_id")
    return (items.select("order_id", "product_id", "quantity", "line_total")
            .join(kept_rows, "order_id", "inner")
            .groupBy("customer_id", "product_id")
            .agg(F.sum("line_total").alias("revenue"), F.sum("quantity").alias("units")))


def revenue_rollup_country_category(items: DataFrame, orders: DataFrame, customers: DataFrame,
                                    products: DataFrame) -> DataFrame:
    """Kept line revenue and units by country and category, with country subtotals and a grand total."""
    sales = _sales_by_customer_product(items, orders)
    joined = (sales.join(customers.select("customer_id", "country"), "customer_id", "left")
              .join(products.select("product_id", "category"), "product_id", "left"))
    return (joined.select(country_key(F.col("country")).alias("country"),
                          category_key(F.col("category")).alias("category"), "revenue", "units")
            .rollup("country", "category")
            .agg(_total("revenue").alias("revenue"),
                 F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("units")))


# Pivot columns: output name and the trimmed, lower-cased category it holds.
PIVOT_CATEGORIES = [
    ("apparel", "apparel"), ("automotive", "automotive"), ("beauty", "beauty"), ("books", "books"),
    ("electronics", "electronics"), ("garden", "garden"), ("grocery", "grocery"),
    ("home_and_kitchen", "home & kitchen"), ("office", "office"), ("pet_supplies", "pet supplies"),
    ("services", "services"), ("sports", "sports"), ("toys", "toys"),
]


def monthly_category_revenue_pivot(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """One row per month, kept line revenue spread over one column per category."""
    kept_rows = (orders.where(is_kept_status(F.col("status")) & F.col("order_date").isNotNull())
                 .select("order_id", month_start(F.col("order_date")).alias("month")))
    per_product = (items.select("order_id", "product_id", "line_total").join(kept_rows, "order_id", "inner")
                   .groupBy("month", "product_id").agg(F.sum("line_total").alias("revenue")))
    keyed = (per_product.join(products.select("product_id", "category"), "product_id", "left")
             .withColumn("key", F.lower(trimmed(F.col("category")))))
    known = [key for _, key in PIVOT_CATEGORIES]
    cells = [_total(F.when(F.col("key") == key, F.col("revenue"))).alias(name) for name, key in PIVOT_CATEGORIES]
    other = _total(F.when(F.col("key").isNull() | ~F.col("key").isin(*known), F.col("revenue"))).alias("other")
    return keyed.groupBy("month").agg(*cells, other)


def signup_to_first_order(customers: DataFrame) -> DataFrame:
    """Per signup month: customers, buyers and time from signup to first order."""
    buyer = F.col("total_orders") > 0
    days = F.when(buyer, F.datediff("first_order_date", "signup_date"))
    return (customers.where(F.col("signup_date").isNotNull())
            .groupBy(month_start(F.col("signup_date")).alias("signup_month"))
            .agg(F.count(F.lit(1)).alias("customers"), F.count(F.when(buyer, 1)).alias("buyers"),
                 F.avg(days).cast("double").alias("avg_days_to_first_order"),
                 F.count(F.when(buyer & (days >= 0) & (days <= 30), 1)).alias("bought_within_30_days")))


def weekly_product_units_moving_avg(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Weekly kept units per product with a four-calendar-week moving average.

    The window per product holds one row per week with sales, so it is
    bounded by the calendar however popular the product is.
    """
    kept_rows = (orders.where(is_kept_status(F.col("status")) & F.col("order_date").isNotNull())
                 .select("order_id", week_start(F.col("order_date")).alias("week_start")))
    weekly = (items.where(F.col("product_id").isNotNull()).select("order_id", "product_id", "quantity")
              .join(kept_rows, "order_id", "inner")
              .groupBy("product_id", "week_start")
              .agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units")))
    week_no = F.floor(F.datediff("week_start", F.lit("1970-01-05").cast("date")) / 7)
    frame = Window.partitionBy("product_id").orderBy(week_no).rangeBetween(-3, 0)
    return weekly.select("product_id", "week_start", "units",
                         (F.sum("units").over(frame) / 4).cast("double").alias("units_4wk_avg"))


def abc_product_classes(products: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """A, B or C by the share of revenue ahead of each product in descending revenue order."""
    order = [F.col("total_revenue").desc(), F.col("product_id").asc_nulls_first(),
             F.col("product_name").asc_nulls_first(), F.col("price").asc_nulls_first()]
    seq = sequence_within(products.select("product_id", "product_name", "price", "total_revenue"), [], order,
                          running={"through": F.col("total_revenue")}, num_partitions=num_partitions)
    total = products.agg(F.sum("total_revenue").alias("_t"))  # one row
    scored = seq.crossJoin(F.broadcast(total))
    before = (F.col("through") - F.col("total_revenue")).cast("double") / F.col("_t").cast("double")
    share = F.when(F.col("_t") > 0, F.col("through").cast("double") / F.col("_t").cast("double"))
    klass = (F.when(F.col("_t") <= 0, F.lit("C")).when(before < 0.80, F.lit("A"))
             .when(before < 0.95, F.lit("B")).otherwise(F.lit("C")))
    return scored.select("product_id", "total_revenue", share.alias("cumulative_share"), klass.alias("abc_class"))


def below_cost_lines(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Products sold below catalog cost in kept orders, and the margin lost per pair."""
    kept_rows = orders.where(is_kept_status(F.col("status"))).select("order_id")
    lines = (items.where((F.col("quantity") > 0) & F.col("unit_price").isNotNull())
             .select("order_id", "product_id", "quantity", "unit_price")
             .join(kept_rows, "order_id", "inner")
             .groupBy("product_id", "quantity", "unit_price").agg(F.count(F.lit(1)).alias("n")))
    pairs = (lines.join(products.select("product_id", "cost"), "product_id", "inner")
             .where(F.col("cost").isNotNull() & (F.col("unit_price") < F.col("cost"))))
    lost = round_money(F.col("quantity") * (F.col("cost") - F.col("unit_price"))) * F.col("n")
    return pairs.groupBy("product_id").agg(
        F.sum("n").cast("bigint").alias("lines"),
        F.sum(F.col("quantity") * F.col("n")).cast("bigint").alias("units"),
        F.sum(lost).cast(TOTAL).alias("lost_margin"))


def customer_country_summary(customers: DataFrame) -> DataFrame:
    """Per country: customer rows, buyers, revenue and exact mean order value of buyers."""
    buyer = F.col("total_orders") > 0
    return (customers.groupBy(country_key(F.col("country")).alias("country"))
            .agg(F.count(F.lit(1)).alias("customers"), F.count(F.when(buyer, 1)).alias("buyers"),
                 _total("lifetime_revenue").alias("revenue"),
                 exact_mean_agg(F.when(buyer, F.col("avg_order_value"))).alias("avg_order_value")))


def returns_by_product(items: DataFrame) -> DataFrame:
    """Units sold and returned per product, from positive and negative lines."""
    q = F.col("quantity")
    stats = (items.where(F.col("product_id").isNotNull() & q.isNotNull()).groupBy("product_id")
             .agg(F.coalesce(F.sum(F.when(q > 0, q)), F.lit(0)).cast("bigint").alias("sold_units"),
                  F.coalesce(F.sum(F.when(q < 0, -q)), F.lit(0)).cast("bigint").alias("returned_units"),
                  F.count(F.when(q < 0, 1)).alias("return_lines")))
    rate = F.when(F.col("sold_units") != 0, F.col("returned_units") / F.col("sold_units"))
    return stats.withColumn("return_rate", rate.cast("double"))


# Order value bands: label and lower bound (inclusive), in ascending order.
VALUE_BANDS = [("0-25", 0), ("25-50", 25), ("50-100", 50), ("100-250", 100), ("250-500", 250),
               ("500-1000", 500), ("1000+", 1000)]


def order_value_bands(facts: DataFrame) -> DataFrame:
    """Kept orders and revenue per order value band."""
    total = F.col("order_total")
    band = F.when(total.isNull(), F.lit("no lines")).when(total < 0, F.lit("negative"))
    for (label, low), (_, high) in zip(VALUE_BANDS, VALUE_BANDS[1:]):
        band = band.when(total < high, F.lit(label))
    band = band.otherwise(F.lit(VALUE_BANDS[-1][0]))
    return kept(facts).groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("orders"), _total("order_total").alias("revenue"))
