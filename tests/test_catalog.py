"""Parsing and merging catalogue deliveries. The lines are made up for the test and
cover every defect a delivery can carry."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from starlens.plans import catalog
from starlens.sources.catalog import parse_lines
from tests.fixtures import frame

HEADER = "product_key,product_id,product_number,product_name,category_id,category,subcategory,maintenance,cost,product_line,start_date"
CR = "\r"
LINES = [
    ("cat_2024-01.csv", 1, HEADER + CR),
    ("cat_2024-01.csv", 2, "7,107,PN-7,Seven Bell,GE_BE,Gear,Bells,Yes,12.5,n/a,01-01-2024" + CR),
    ("cat_2024-01.csv", 3, CR),
    ("cat_2024-01.csv", 4, "8,108,PN-8,Eight, limited,GE_BE,Gear,Bells,Yes,12,Urban,01-01-2024" + CR),
    ("cat_2024-01.csv", 5, "9,109,PN-9,Nine" + CR),
    ("cat_2024-01.csv", 6, "10,110,PN-10,Ten,GE_BE,Gear,Bells,Yes,TBD,Urban,01-01-2024" + CR),
    ("cat_2024-01.csv", 7, "11,111,PN-11,Eleven,GE_BE,Gear,Bells,Yes,12,50,Urban,01-01-2024" + CR),
    ("cat_2024-01.csv", 8, "12,112,PN-12,Twelve,GE_BE,Gear,Bells,Yes,3,Urban,31-02-2024" + CR),
    ("cat_2024-01.csv", 9, "P13,113,PN-13,Thirteen,GE_BE,Gear,Bells,Yes,3,Urban,01-01-2024" + CR),
    ("cat_2024-01.csv", 10, "14,,PN-14, Fourteen ,,,,,,,01-07-2024" + CR),
    ("cat_2024-01.csv", 11, "0,115,PN-15,Zero,GE_BE,Gear,Bells,Yes,3,Urban,01-01-2024" + CR),
    ("cat_2024-02.csv", 1, HEADER + CR),
    ("cat_2024-02.csv", 2, "7,107,PN-7,Seven Bell,GE_BE,Gear,Bells,Yes,12.5,n/a,01-01-2024" + CR),
    ("cat_2024-02.csv", 3, "1,101,PN-1,One Renamed,CY_RO,Cycles,Road,No,1000.00,Sport,01-02-2024" + CR),
    ("cat_2024-02.csv", 4, "1,101,PN-1,One Final,CY_RO,Cycles,Road,No,,Sport,01-02-2024" + CR),
    ("cat_2024-02.csv", 5, "14,114,PN-14,Fourteen,GE_BE,Gear,Bells,Yes,1.05,Trail,01-07-2024"),
]
EXPECTED_REASONS = {
    ("cat_2024-01.csv", 4): "wrong_field_count", ("cat_2024-01.csv", 5): "wrong_field_count",
    ("cat_2024-01.csv", 6): "bad_cost", ("cat_2024-01.csv", 7): "wrong_field_count",
    ("cat_2024-01.csv", 8): "bad_start_date", ("cat_2024-01.csv", 9): "bad_product_key",
    ("cat_2024-01.csv", 11): "bad_product_key",
}


@pytest.fixture(scope="module")
def delivery(spark, tmp_path_factory):
    from starlens.sources.schemas import PRODUCT_CSV_LINES, PRODUCTS
    folder = str(tmp_path_factory.mktemp("catalog"))
    frame(spark, PRODUCT_CSV_LINES, LINES).write.parquet(os.path.join(folder, "product_csv_lines.parquet"))
    products = [(1, 101, "PN-1", "One", "CY_RO", "Cycles", "Road", "No", "900", "Sport", "2020-07-01"),
                (2, 102, "PN-2", "Two", "CY_RO", "Cycles", "Road", "No", "950", "Sport", "2020-07-01")]
    frame(spark, PRODUCTS, products).write.parquet(os.path.join(folder, "dim_products.parquet"))
    return folder


def test_lines_are_classified(spark, delivery):
    rows = parse_lines(spark.read.parquet(os.path.join(delivery, "product_csv_lines.parquet"))).collect()
    kinds = {(r.file_name, r.line_number): r.kind for r in rows}
    assert kinds[("cat_2024-01.csv", 1)] == "header" and kinds[("cat_2024-01.csv", 3)] == "blank"
    reasons = {(r.file_name, r.line_number): r.reason for r in rows if r.reason}
    assert reasons == EXPECTED_REASONS


def test_load_keeps_valid_lines_typed_and_exact(spark, delivery):
    rows = {(r.file_name, r.line_number): r for r in catalog.product_catalog_load(spark, delivery).collect()}
    assert set(rows) == {("cat_2024-01.csv", 2), ("cat_2024-01.csv", 10), ("cat_2024-02.csv", 2),
                         ("cat_2024-02.csv", 3), ("cat_2024-02.csv", 4), ("cat_2024-02.csv", 5)}
    seven = rows[("cat_2024-01.csv", 2)]
    assert (seven.product_key, seven.cost, seven.product_line, seven.start_date) == (
        7, Decimal("12.50"), "n/a", dt.date(2024, 1, 1))
    fourteen = rows[("cat_2024-01.csv", 10)]
    assert fourteen.product_id is None and fourteen.product_name == " Fourteen " and fourteen.category is None
    last = rows[("cat_2024-02.csv", 5)]
    assert last.start_date == dt.date(2024, 7, 1) and last.cost == Decimal("1.05")
    quarantine = spark.table("product_catalog_quarantine").collect()
    assert {(r.file_name, r.line_number): r.reason for r in quarantine} == EXPECTED_REASONS


def test_upsert_replaces_inserts_and_keeps(spark, delivery):
    first = {r.product_key: r for r in catalog.product_catalog_upsert(spark, delivery).collect()}
    assert set(first) == {1, 2, 7, 14}
    assert first[1].product_name == "One Final" and first[1].cost is None  # latest line wins, NULLs included
    assert first[2].product_name == "Two" and first[2].cost == Decimal("950.00")
    assert first[14].product_id == 114 and first[14].category == "Gear"
    again = {r.product_key: r for r in catalog.product_catalog_upsert(spark, delivery).collect()}
    assert again == first
    assert spark.table("starlens.dim_products").count() == 4


def test_second_delivery_builds_on_the_first(spark, tmp_path):
    from starlens.sources.schemas import PRODUCT_CSV_LINES, PRODUCTS
    # Two deliveries made up for the test.
    line = "{0},{0},N{0},{1},XX_YY,Toys,Kites,No,3,n/a,05-05-2022"
    table = os.path.join(str(tmp_path), "product_csv_lines.parquet")
    frame(spark, PRODUCTS, [(1, 1, "N1", "Kite", None, None, None, None, None, None, None)]).write.parquet(
        os.path.join(str(tmp_path), "dim_products.parquet"))

    def deliver(*lines):
        frame(spark, PRODUCT_CSV_LINES, [("b.csv", i, text) for i, text in enumerate(lines)]).write.mode(
            "overwrite").parquet(table)
        return {r.product_key: r.product_name for r in catalog.product_catalog_upsert(spark, str(tmp_path)).collect()}

    assert deliver(line.format(2, "Top"), line.format(3, "Yoyo")) == {1: "Kite", 2: "Top", 3: "Yoyo"}
    for _ in range(2):
        assert deliver(line.format(3, "Ball")) == {1: "Kite", 2: "Top", 3: "Ball"}


class Catalogue:
    """A product dimension and deliveries that change between runs. All rows are made up."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, str(folder)

    def deliver(self, products, lines):
        from starlens.sources.schemas import PRODUCT_CSV_LINES, PRODUCTS
        text = "{0},{0},N{0},{1},XX_YY,Toys,Kites,No,{2},n/a,05-05-2022"
        rows = [(file, number, text.format(*values)) for file, number, *values in lines]
        for name, schema, values in (("dim_products", PRODUCTS, [(key, key, f"N{key}", name) for key, name in products.items()]),
                                     ("product_csv_lines", PRODUCT_CSV_LINES, rows)):
            frame(self.spark, schema, values).write.mode("overwrite").parquet(os.path.join(self.folder, f"{name}.parquet"))

    def names(self):
        return {r.product_key: r.product_name for r in catalog.product_catalog_upsert(self.spark, self.folder).collect()}

    def history(self, key):
        rows = catalog.product_catalog_history(self.spark, self.folder).where(f"product_key = {key}").orderBy("version_number").collect()
        assert [r.version_number for r in rows] == list(range(1, len(rows) + 1))
        assert [r.is_current for r in rows] == [False] * (len(rows) - 1) + [True]
        return [(r.file_name, r.line_number, r.product_name) for r in rows]


@pytest.fixture()
def catalogue(spark, tmp_path):
    return Catalogue(spark, tmp_path)


def test_row_changed_in_the_dimension_wins_over_earlier_deliveries(catalogue):
    catalogue.deliver({1: "Kite", 2: "Top"}, [("a.csv", 2, 2, "Old Top", 3)])
    assert catalogue.names() == {1: "Kite", 2: "Old Top"}
    catalogue.deliver({1: "Kite", 2: "New Top"}, [("b.csv", 2, 5, "Ball", 3)])
    for _ in range(2):
        assert catalogue.names() == {1: "Kite", 2: "New Top", 5: "Ball"}
    assert catalogue.history(2) == [(None, None, "Top"), ("a.csv", 2, "Old Top"), (None, None, "New Top")]


def test_file_order_counts_whenever_files_arrive(catalogue):
    catalogue.deliver({}, [("2024-02.csv", 2, 7, "February", 3)])
    assert catalogue.names() == {7: "February"}
    catalogue.deliver({}, [("2024-01.csv", 2, 7, "January", 3)])
    assert catalogue.names() == {7: "February"}
    assert catalogue.history(7) == [("2024-01.csv", 2, "January"), ("2024-02.csv", 2, "February")]


def test_merged_table_replaces_a_table(spark, catalogue):
    catalogue.deliver({1: "Kite"}, [])
    catalogue.names()
    catalogue.deliver({1: "Kite"}, [("a.csv", 2, 2, "Top", 3)])
    assert catalogue.names() == {1: "Kite", 2: "Top"}
    assert spark.catalog.getTable("starlens.dim_products").tableType == "EXTERNAL"
    assert spark.table("starlens.dim_products").count() == 2


def test_history_keeps_returns_to_old_values(catalogue):
    lines = [("a.csv", 2, 1, "Kite", 3), ("a.csv", 3, 1, "Kite", 3), ("b.csv", 2, 1, "Kite", 4), ("c.csv", 2, 1, "Kite", 3)]
    catalogue.deliver({}, lines)
    first = catalogue.history(1)
    assert first == [("a.csv", 2, "Kite"), ("b.csv", 2, "Kite"), ("c.csv", 2, "Kite")]
    catalogue.deliver({}, [("d.csv", 2, 1, "Kite", 3), ("e.csv", 2, 1, "Dragon", 3)])
    for _ in range(2):
        assert catalogue.history(1) == first + [("e.csv", 2, "Dragon")]
    assert catalogue.names() == {1: "Dragon"}


def test_read_product_csv_file(spark, tmp_path):
    from starlens.sources.catalog import read_product_csv
    # A small catalogue file, made up for the test, with CRLF endings, an apostrophe, a
    # slash, a zero cost, the literal n/a and empty fields.
    text = "\r\n".join([
        HEADER,
        "1,77,ZQ-1,Rider's Hook/Hanger,GE_HK,Gear,Hooks,Yes,0,n/a,01-07-2021",
        "2,78,ZQ-2,Tube Set 12,SP_TS,Spares,Tube Sets,No,412,R ,01-07-2020",
        "3,79,ZQ-3,Visor,,,,,,S,01-07-2022",
    ]) + "\r\n"
    path = tmp_path / "dim_products.csv"
    path.write_bytes(text.encode("ascii"))
    rows = {r.product_key: r for r in read_product_csv(spark, str(path)).collect()}
    assert rows[1].product_name == "Rider's Hook/Hanger" and rows[1].cost == Decimal("0.00")
    assert rows[1].product_line == "n/a" and rows[1].start_date == dt.date(2021, 7, 1)
    assert rows[2].product_line == "R " and rows[2].cost == Decimal("412.00")
    assert rows[3].category is None and rows[3].cost is None and rows[3].maintenance is None


def test_number_followed_by_a_control_character_is_quarantined(spark):
    from starlens.sources.catalog import parse_lines, quarantined
    # One line made up for the test: a second carriage return inside the first field.
    line = "7\r,77,ZQ-1,Hook,GE_HK,Gear,Hooks,Yes,1,n/a,01-07-2021\r"
    rows = spark.createDataFrame([("a.csv", 2, line)], "file_name string, line_number long, line_text string")
    assert quarantined(parse_lines(rows)).count() == 1
