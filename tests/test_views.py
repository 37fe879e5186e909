"""Catalog views give the rows of the DataFrame models, in every session, over the current raw tables."""

import pytest

from commerce_marts.plans.models import Models
from commerce_marts.plans.views import publish_model_of_exports, publish_model_views
from commerce_marts.schemas import RAW_TABLES
from commerce_marts.sources.catalog import replace_table
from commerce_marts.sources.store import MartStore
from tests.builders import raw
from tests.conftest import rows

NAMES = ["stg_customers", "stg_products", "stg_orders", "stg_order_items", "int_orders_enriched"]


@pytest.fixture
def awkward(spark):
    return raw(
        spark,
        custs=[(1, "Ana", "Ibarra", " ANA@Example.org", "2023-02-01", "ES"), (1, None, "Ibarra", None, None, None)],
        prods=[(1, "a", "x", "3", "2.005"), (2, "b", None, "0", "1"), (3, "c", "x", "-8", "1"), (4, "d", "x", "8", "9.001"),
               (5, "e", "x", None, "1"), (1, "a", "x", "3", "1"), (6, "f", "x", "64", "63.9968"), (7, "g", "x", "0.000001", "99999.5")],
        ords=[(1, 1, "2024-01-05", "completed", "2024-01-03"), (1, 1, "2024-01-05", "cancelled", "2023-02-31"), (2, None, None, None, " "),
              (3, 7, "2024-02-29", "Pending", "unknown")],
        its=[(1, 1, 1, "2.5", "0.125"), (2, 1, 2, "-1.5", "3.335"), (3, 1, 99, "1", "1"), (3, 1, 99, "1", "1"), (4, None, 1, "1", "1"),
             (5, 3, None, None, "2"), (6, 3, 4, "1", None)])


def _publish(spark, tables, folder, base):
    store = MartStore(spark, str(folder))
    for name in RAW_TABLES:
        replace_table(store, tables[name], f"{base}_raw", name)
    return store, publish_model_views(spark, base)


def test_views_equal_the_models(spark, awkward, tmp_path):
    _, views = _publish(spark, awkward, tmp_path, "equal")
    models = Models(spark, awkward)
    assert [name for _, name in views] == NAMES
    for (schema, name), view in views.items():
        expected = getattr(models, name)()
        assert schema == ("equal_intermediate" if name.startswith("int") else "equal_staging")
        assert [(f.name, f.dataType) for f in view.schema] == [(f.name, f.dataType) for f in expected.schema]
        assert rows(view) == rows(expected)


def test_views_equal_the_models_over_exports(spark, smallest):
    models = Models.from_folder(spark, smallest)
    for name in NAMES:
        assert rows(publish_model_of_exports(spark, smallest, name)) == rows(getattr(models, name)())


def test_another_session_reads_the_replaced_table(spark, awkward, tmp_path):
    store, views = _publish(spark, awkward, tmp_path, "follow")
    reader = spark.newSession()
    assert reader.table("follow_staging.stg_orders").count() == 4
    replace_table(store, awkward["raw_orders"].where("order_id > 1"), "follow_raw", "raw_orders")
    assert sorted(r.order_id for r in reader.table("follow_staging.stg_orders").collect()) == [2, 3]
    assert sorted(r.order_id for r in reader.table("follow_intermediate.int_orders_enriched").collect()) == [2, 3]
    publish_model_views(spark, "follow")
    assert reader.table("follow_intermediate.int_orders_enriched").count() == 2


def test_a_bad_order_date_fails_the_view(spark, awkward, tmp_path):
    awkward["raw_orders"] = awkward["raw_orders"].replace("2024-01-05", "05.01.2024")
    _, views = _publish(spark, awkward, tmp_path, "strict")
    with pytest.raises(Exception, match="not an ISO date"):
        views["strict_staging", "stg_orders"].collect()
