"""Landing of delivered files and tables that later runs replace."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from orderlens.operators import repairs
from orderlens.plans import rfm_jobs
from orderlens.sources.export import read_csv_with_header
from orderlens.sources.replace import replace_table
from orderlens.sources.schemas import CATEGORY_LIST, CUSTOMERS_RAW, ORDERS_RAW, RFM_OUTPUT
from tests.conftest import assert_same_rows

HEADER = ",".join(ORDERS_RAW.fieldNames()) + "\n"


def test_a_second_export_takes_the_place_of_the_first(spark, tmp_path, small_dir):
    path = str(tmp_path / "rfm_output.csv")
    first = rfm_jobs.export_rfm(spark, small_dir, path).collect()
    spark.range(1).write.parquet(f"{path}/left_over")
    second = rfm_jobs.export_rfm(spark, small_dir, path)
    assert not (tmp_path / "rfm_output.csv/left_over").exists()
    assert_same_rows(first, read_csv_with_header(spark, path, RFM_OUTPUT).collect())
    assert_same_rows(first, second.collect())


def test_a_failed_run_leaves_the_earlier_table(spark, tmp_path):
    path = str(tmp_path / "table")
    replace_table(spark.range(3), path)
    with pytest.raises(Exception, match="made to fail"):
        replace_table(spark.range(5).selectExpr("if(id = 4, raise_error('made to fail'), id) AS id"), path)
    assert spark.read.parquet(path).count() == 3
    assert replace_table(spark.read.parquet(path).where("id > 0"), path).count() == 2


def test_repairs_only_what_has_one_reading(spark):
    # Made-up lines, each broken in one way or not repairable.
    lines = {
        "iso": ("2024/3/5", "Skincare", "C1"),
        "us": (" 03/25/2024\n", "Skincare", "C1"),
        "time": ("5.3.2024 10:11:12", "Skincare", "C1"),
        "never": ("2024/02/31", "Gadgets", "C9"),
        "year": ("1/1/0000", "Skincare", "C1"),
        "category": ("2024-01-01", "skin-CARE\t", "C1"),
        "id": ("2024-01-01", "Skincare", " c1 "),
        "two": ("2024-01-01", "Skincare", "C2 "),
        "guest": (None, None, " "),
    }
    zero = Decimal("0.00")
    rows = [(k, c, d, "P1", cat, 1, zero, zero, zero, None, dt.datetime(2024, 1, 1)) for k, (d, cat, c) in lines.items()]
    signups = [(c, None, None, None) for c in ("C1", "C1", "C2", "c2")]
    fixed = repairs.repair_order_lines(
        spark.createDataFrame(rows, ORDERS_RAW),
        spark.createDataFrame([("Skincare", 1), ("Haircare", 2)], CATEGORY_LIST),
        spark.createDataFrame(signups, CUSTOMERS_RAW),
    )
    new_year = dt.date(2024, 1, 1)
    assert {r[0]: tuple(r[1:]) for r in fixed.collect()} == {
        "iso": (dt.date(2024, 3, 5), "Skincare", "C1"),
        "us": (dt.date(2024, 3, 25), "Skincare", "C1"),
        "time": (dt.date(2024, 3, 5), "Skincare", "C1"),
        "category": (new_year, "Skincare", "C1"),
        "id": (new_year, "Skincare", "C1"),
    }
