from pyspark.sql import functions as F

from commerce_marts.plans.build import MARTS, build_marts, export_orders_by_month
from commerce_marts.plans.models import Models
from commerce_marts.schemas import RAW_TABLES
from commerce_marts.sources.raw import read_table
from commerce_marts.sources.store import MartStore, new_version


class Stop(RuntimeError):
    pass


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_resumed_build_equals_uninterrupted_build(spark, smallest, tmp_path):
    raw = {name: read_table(spark, smallest, name) for name in RAW_TABLES}
    whole = MartStore(spark, str(tmp_path / "whole"))
    summary = {r.model: r for r in build_marts(spark, raw, whole).collect()}
    assert summary["stg_orders"].rows == summary["int_orders_enriched"].rows == raw["raw_orders"].count()
    assert summary["dim_customers"].rows == raw["raw_customers"].count()
    assert (summary["fct_orders"].layer, summary["fct_orders"].kind) == ("marts", "table")
    assert (summary["stg_orders"].layer, summary["stg_orders"].kind) == ("staging", "view")

    resumed = MartStore(spark, str(tmp_path / "resumed"))
    run_id = new_version()

    def stop_after_customers(name):
        if name == "dim_customers":
            raise Stop(name)

    try:
        build_marts(spark, raw, resumed, run_id=run_id, on_model_built=stop_after_customers)
    except Stop:
        pass
    assert resumed.current_version("marts", "dim_products") is None
    kept_version = resumed.current_version("marts", "fct_orders")
    build_marts(spark, raw, resumed, run_id=run_id)
    assert resumed.current_version("marts", "fct_orders") == kept_version
    for name in MARTS:
        assert _same(resumed.read("marts", name), whole.read("marts", name)), name


def test_partitioned_export_reads_back_whole_and_by_month(spark, smallest, tmp_path):
    facts = Models.from_folder(spark, smallest).fct_orders()
    store = MartStore(spark, str(tmp_path))
    out = export_orders_by_month(store, facts)
    expected = facts.withColumn("order_month", F.trunc("order_date", "month"))
    assert _same(out.select(*expected.columns), expected)
    month = expected.where(F.col("order_month").isNotNull()).select("order_month").first()[0]
    one = out.where(F.col("order_month") == F.lit(month))
    assert _same(one.select(*expected.columns), expected.where(F.col("order_month") == F.lit(month)))
    again = export_orders_by_month(store, facts)
    assert _same(again, out)


def test_refresh_replaces_only_the_named_mart(spark, smallest, tmp_path):
    from commerce_marts.plans.build import refresh_mart

    raw = {name: read_table(spark, smallest, name) for name in RAW_TABLES}
    store = MartStore(spark, str(tmp_path))
    build_marts(spark, raw, store)
    before = {name: store.current_version("marts", name) for name in MARTS}
    first = refresh_mart(spark, store, "customer_lifetime_value")
    second = refresh_mart(spark, store, "customer_lifetime_value")
    after = {name: store.current_version("marts", name) for name in MARTS}
    assert after["customer_lifetime_value"] != before["customer_lifetime_value"]
    assert {k: v for k, v in after.items() if k != "customer_lifetime_value"} == \
        {k: v for k, v in before.items() if k != "customer_lifetime_value"}
    assert _same(first, second)
    assert _same(first, store.read("marts", "customer_lifetime_value", before["customer_lifetime_value"]))
