"""The stored warehouse: names, reports over stored tables, and reruns."""

from __future__ import annotations

from starlens.plans import warehouse


def test_added_lines_show_and_a_rerun_starts_anew(spark, sf0001):
    def refreshed():
        return {r.object_name: tuple(r)[1:] for r in warehouse.warehouse_refresh(spark, sf0001, schema="shop").collect()}

    def revenue(name):
        return spark.table(f"shop.{name}").agg({"total_sales": "sum"}).first()[0]

    first = refreshed()
    assert set(first) == set(warehouse.MEASURED) == {t.name for t in spark.catalog.listTables("shop")} - {"product_catalog_quarantine"}
    assert first["report_customers"][1] == first["report_products"][1] > 0
    dated = spark.table("shop.fact_sales").where("order_date IS NOT NULL").limit(3).collect()
    spark.createDataFrame(dated, spark.table("shop.fact_sales").schema).write.insertInto("shop.fact_sales")
    more = sum(r.sales_amount for r in dated)
    assert revenue("report_customers") == revenue("report_products") == first["report_products"][1] + more
    assert refreshed() == first


def test_names_are_kept_in_the_catalog(spark, sf0001):
    warehouse.warehouse_refresh(spark, sf0001, schema="shop")
    other = spark.newSession()  # shares the catalog, but no temporary names
    for name in warehouse.MEASURED:
        assert other.table(f"shop.{name}").count() > 0
