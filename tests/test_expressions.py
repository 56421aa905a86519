"""Column expressions on small hand-built rows, odd values included."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from orderlens.functions import (
    category_key,
    is_blank,
    month_index,
    parse_mixed_date,
    quantile_bucket,
    round_half_even,
    round_half_up,
)


def test_blank_means_null_or_only_spaces(spark):
    rows = [(None,), ("",), (" ",), ("   ",), ("\t",), (" ",), ("C1 ",), (" C1",), ("C1",)]
    df = spark.createDataFrame(rows, "v string")
    got = [r[0] for r in df.select(is_blank("v")).collect()]
    assert got == [True, True, True, True, False, False, False, False, False]


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2024-03-05", dt.date(2024, 3, 5)),
        ("05-03-2024", dt.date(2024, 3, 5)),
        ("31-01-2025", dt.date(2025, 1, 31)),
        ("2024-02-29", dt.date(2024, 2, 29)),
        ("2023-02-29", None),
        ("2024-02-31", None),
        ("2024-13-01", None),
        ("0000-01-01", None),
        ("01-01-0000", None),
        ("2024/03/05", None),
        ("5-3-2024", None),
        ("03/05/2024", None),
        ("2024-03-05 10:00:00", None),
        ("2024-03-05\n", None),
        ("05.03.2024", None),
        ("2024-3-5", None),
        ("", None),
        (None, None),
    ],
)
def test_mixed_dates(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_mixed_date("t")).first()[0] == expected


def test_category_key_removes_only_ascii_spaces(spark):
    rows = [("Personal Care",), (" personal  care ",), ("PERSONALCARE",), ("Personal\tCare",), ("Personal-Care",),
            ("Personal Care",), (None,)]
    df = spark.createDataFrame(rows, "c string")
    got = [r[0] for r in df.select(category_key("c")).collect()]
    assert got[:3] == ["PERSONALCARE"] * 3
    assert all(g != "PERSONALCARE" for g in got[3:6])
    assert got[6] is None


def test_month_offset_counts_calendar_months(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 31), dt.date(2024, 2, 1)), (dt.date(2024, 3, 1), dt.date(2023, 12, 31))],
                               "a date, b date")
    got = [r[0] for r in df.select(month_index("b") - month_index("a")).collect()]
    assert got == [1, -3]


def test_half_up_and_half_even_rounding(spark):
    df = spark.createDataFrame([(625, 100), (-625, 100), (1, 8), (0, 5), (5, 0)], "n long, d long")
    got = [r[0] for r in df.select(round_half_up("n", "d", 1)).collect()]
    assert got == [6.3, -6.3, 0.1, 0.0, None]
    even = spark.createDataFrame([(6.25,), (6.35,), (0.25,), (None,)], "x double")
    assert [r[0] for r in even.select(round_half_even("x", 1)).collect()] == [6.2, 6.4, 0.2, None]
    assert list(np.round([6.25, 6.35, 0.25], 1)) == [6.2, 6.4, 0.2]


@pytest.mark.parametrize("n", [1, 2, 3, 5, 7, 10, 11, 99, 250])
def test_quantile_bucket_equals_qcut_on_ranks(spark, n):
    ranks = list(range(1, n + 1))
    df = spark.createDataFrame([(r, n) for r in ranks], "r long, n long")
    got = [row[0] for row in df.select(quantile_bucket("r", "n", 5)).orderBy("r").collect()]
    if n == 1:
        assert got == [1]
        return
    expected = pd.qcut(pd.Series(ranks), 5, labels=[1, 2, 3, 4, 5]).astype(int).tolist()
    assert got == expected


def test_quantile_bucket_with_ties_matches_qcut_on_values(spark):
    values = [3, 1, 1, 1, 2, 8, 8, 5, 5, 5, 9, 12, 12, 40, 40, 40, 40, 41]
    ranks = pd.Series(values).rank(method="min").astype(int)
    n = len(values)
    df = spark.createDataFrame([(int(r), n) for r in ranks], "r long, n long")
    got = [row[0] for row in df.select(quantile_bucket("r", "n", 5)).collect()]
    expected = pd.qcut(pd.Series(values).rank(method="first"), 5, labels=False) + 1
    # With shared ranks every tied value takes the bin of its first position.
    first_bins = {}
    for v, b in sorted(zip(values, expected), key=lambda t: (t[0], t[1])):
        first_bins.setdefault(v, b)
    assert got == [first_bins[v] for v in values]


def test_null_rank_gives_null_bucket(spark):
    df = spark.createDataFrame([(None, 5)], "r long, n long")
    assert df.select(quantile_bucket("r", "n")).first()[0] is None


def test_expressions_stay_in_the_jvm(spark):
    df = spark.createDataFrame([("2024-01-02", " x ")], "d string, c string")
    plan = df.select(parse_mixed_date("d"), category_key("c"), is_blank("c"))._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert F is not None
