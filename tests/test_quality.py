from commerce_marts.operators.quality import Rule, duplicate_values, null_rows, quality_report, unexpected_values
from commerce_marts.plans.build import build_marts, published_models
from commerce_marts.plans.models import Models
from commerce_marts.sources.store import MartStore
from tests.builders import raw


def test_unique_and_not_null_on_repeated_and_missing_keys(spark):
    df = spark.createDataFrame([(1,), (1,), (None,), (None,), (2,)], "k bigint")
    assert [tuple(r) for r in duplicate_values(df, "k").collect()] == [(1, 2)]
    assert null_rows(df, "k").count() == 2


def test_report_reads_each_model_once(spark):
    df = spark.createDataFrame([(1, "a"), (1, "b"), (None, "b"), (2, None), (None, "c"), (3, "b")], "k bigint, label string").cache()
    rules = [Rule("m", "k", "unique"), Rule("m", "k", "not_null"), Rule("m", "label", "unique"), Rule("m", "label", "accepted_values", ("a",))]
    report = quality_report({"m": df}, rules)
    assert sorted((r.column_name, r.rule, r.failures, r.passed) for r in report.collect()) == [
        ("k", "not_null", 2, False), ("k", "unique", 1, False), ("label", "accepted_values", 2, False), ("label", "unique", 1, False)]
    assert report._jdf.queryExecution().optimizedPlan().toString().count("InMemoryRelation") == 1
    assert {r.failures for r in quality_report({"m": df.limit(0)}, rules).collect()} == {0}


def test_unexpected_statuses_exact_and_null_passes(spark):
    df = spark.createDataFrame([("completed",), ("pending",), ("Cancelled",), ("cancelled",), (None,), ("pending",)],
                               "status string")
    got = sorted(tuple(r) for r in unexpected_values(df, "status", ["completed", "cancelled"]).collect())
    assert got == [("Cancelled", 1), ("pending", 2)]


def test_report_finds_planted_faults_and_runs_every_check(spark):
    tables = raw(spark, custs=[(1, "a", "b", "x@y", "2024-01-01", "US"), (1, "a", "b", None, "2024-01-01", "US")],
                 prods=[(10, "p", "c", 10, 4)],
                 ords=[(1, 1, "2024-01-01", "pending", None)], its=[(1, 1, 10, 1, 10)])
    store = MartStore(spark, spark.conf.get("spark.sql.warehouse.dir") + "/quality_report")
    build_marts(spark, tables, store)
    report = {(r.model, r.column_name, r.rule): r for r in quality_report(published_models(spark, store)).collect()}
    assert len(report) == 25
    assert report[("stg_customers", "customer_id", "unique")].failures == 1
    assert report[("stg_customers", "email", "not_null")].failures == 1
    assert report[("stg_orders", "status", "accepted_values")].failures == 1
    assert report[("stg_orders", "order_id", "unique")].passed
