"""What reports store, move and repeat, so that large order tables fit; and their results in small."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from itertools import product
from pathlib import Path

import pyarrow as pa
from orderlens.operators import behavior, cohorts, cube, journeys, quality
from orderlens.plans import dashboard
from orderlens.plans.inputs import orders_clean
from orderlens.sources.tables import read_table


def plan_of(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def stored_bytes(spark) -> int:
    return sum(f.stat().st_size for f in Path(spark.sparkContext.getCheckpointDir().removeprefix("file:")).rglob("part-*"))


def test_cube_counts_buyers_without_a_row_per_level(spark, small_dir):
    assert "distinct" not in plan_of(cube.revenue_cube(orders_clean(spark, small_dir)))


def test_paths_equal_brute_force():
    draw = random.Random(3)
    histories = [[(draw.choice("ABC"), draw.randint(-3, 6)) for _ in range(draw.choice([1, 2, 5, 9]))] for _ in range(60)]
    expected = Counter()
    for own in histories:
        chains = (chosen for n in range(4) for chosen in product(own, repeat=n))
        expected.update({tuple(c for c, _ in chain) for chain in chains if all(a[1] < b[1] for a, b in zip(chain, chain[1:]))})
    kind = pa.list_(pa.struct([("category", pa.string()), ("day", pa.int32())]))
    rows = pa.array([[{"category": c, "day": d} for c, d in own] for own in histories], kind)
    found = list(journeys.count_paths([pa.RecordBatch.from_arrays([part], ["bought"]) for part in (rows[:25], rows[25:])], 3))
    assert {tuple(r["path"]): r["customers"] for batch in found for r in batch.to_pylist()} == expected
    assert [b.num_rows for b in journeys.count_paths([], 3)] == [0]


def test_first_and_later_purchases_in_one_month(spark):
    days = [("a", 1, 3), ("a", 1, 3), ("a", 1, 5), ("a", 1, 9), ("a", 2, 1), ("b", 2, 2)]
    orders = spark.createDataFrame([(c, dt.date(2024, m, d), 0, 1) for c, m, d in days], "customer_id string, order_date date, is_bad_quantity int, gross_revenue int")
    report = behavior.new_vs_returning_revenue(orders)
    assert "distinct" not in plan_of(report)
    assert [tuple(r)[:4] for r in report.collect()] == [
        ("2024-01", "new", 1, 2), ("2024-01", "returning", 1, 2), ("2024-02", "new", 1, 1), ("2024-02", "returning", 1, 1),
    ]


def test_single_orders_are_dropped_before_versions_are_compared(spark, small_dir):
    plan = plan_of(quality.profile_repeated_orders(read_table(spark, small_dir, "orders_raw")))
    assert "Window" in plan and plan.rindex("Aggregate") < plan.index("Window")


def test_dashboard_computes_retention_once(spark, small_dir, tmp_path, monkeypatch):
    runs, activity = [], cohorts.cohort_activity
    monkeypatch.setattr(cohorts, "cohort_activity", lambda *tables: runs.append(1) or activity(*tables))
    dashboard.refresh_dashboard(spark, small_dir, str(tmp_path / "dashboard"))
    assert len(runs) == 1
