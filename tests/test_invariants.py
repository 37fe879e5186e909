import datetime as dt
import re
from commerce_marts.plans.models import Models
from commerce_marts.sources.raw import read_table
from tests.builders import raw


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _clean_models(spark):
    custs = [(i, f"F{i}", f"L{i}", f"c{i}@x.test", "2023-01-01", "US") for i in range(1, 6)]
    prods = [(100 + i, f"p{i}", "Books", 10 + i, 4) for i in range(5)]
    ords = [(o, 1 + o % 5, f"2024-0{1 + o % 9}-1{o % 10}", "cancelled" if o % 7 == 0 else "completed", None)
            for o in range(1, 40)]
    its = [(i, 1 + i % 39, 100 + i % 5, 1 + i % 3, 9.995 + i % 4) for i in range(1, 120)]
    return Models(spark, raw(spark, custs, prods, ords, its))


def test_repartitioning_the_inputs_changes_nothing(spark, smallest):
    tables = ["raw_customers", "raw_products", "raw_orders", "raw_order_items"]
    a = Models(spark, {t: read_table(spark, smallest, t) for t in tables}, dt.date(2025, 1, 1))
    b = Models(spark, {t: read_table(spark, smallest, t).repartition(7) for t in tables}, dt.date(2025, 1, 1))
    for name in ["dim_customers", "dim_products", "customer_lifetime_value", "rfm_segmentation"]:
        x, y = getattr(a, name)(), getattr(b, name)()
        assert x.exceptAll(y).count() == 0 and y.exceptAll(x).count() == 0, name


def test_model_plans_use_no_python_and_no_cartesian_products(spark, smallest):
    m = Models.from_folder(spark, smallest)
    for name in ["fct_orders", "dim_customers", "dim_products", "customer_lifetime_value", "rfm_segmentation"]:
        plan = _plan(getattr(m, name)())
        assert not re.search(r"CartesianProduct|BroadcastNestedLoopJoin|EvalPython", plan), name


def test_rfm_gathers_only_partition_counts_into_one_task(spark, smallest):
    plan = _plan(Models.from_folder(spark, smallest).rfm_segmentation())
    lines = plan.split("\n")
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            below = "\n".join(lines[i + 1:i + 3])
            assert "_groupingexpression" in below or "_part" in below


def test_top_products_are_cut_to_ten_per_category_before_the_shuffle(spark, smallest):
    from commerce_marts.plans.reports import top_products_per_category

    plan = _plan(top_products_per_category(Models.from_folder(spark, smallest).dim_products()))
    exchange = plan.index("Exchange hashpartitioning(category")
    assert "WindowGroupLimit" in plan[exchange:]
