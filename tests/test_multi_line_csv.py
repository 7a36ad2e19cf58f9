"""Tests that a catalog written by a standard CSV writer loads losslessly, including multiline fields."""

import csv

from shelfmatch.plans.catalog import load_catalog_files
from shelfmatch.sources.tables import CATALOG_COLUMNS
from tests import shops

CSV_EDGE_CASE_VALUES = [
    '12" sleeve',
    '"opens',
    '""',
    'a,"b"',
    "two\nlines",
    "ends\n",
    " outer ",
    "\\",
    'a\\",b',
    ",",
    "#",
    "😀",
]


def test_csv_round_trip_preserves_all_products(spark, tmp_path):
    products = [
        shops.make_product(
            product_name=text, display_categories=f"{text}\nshelf", price=n / 7
        )
        for n, text in enumerate(CSV_EDGE_CASE_VALUES)
    ]
    (tmp_path / "delivery").mkdir()
    for part in range(2):
        with open(
            tmp_path / f"delivery/{part}.csv", "w", encoding="utf-8", newline=""
        ) as file:
            writer = csv.DictWriter(file, list(CATALOG_COLUMNS), lineterminator="\n")
            writer.writeheader()
            writer.writerows(products[6 * part : 6 * part + 6])
    loaded_df = load_catalog_files(
        spark, str(tmp_path / "delivery"), str(tmp_path / "out"), multi_line=True
    )
    rows = loaded_df.orderBy("record_no").drop("record_no").collect()
    assert [row.asDict() for row in rows] == [
        {"status": "complete"} | product for product in products
    ]
