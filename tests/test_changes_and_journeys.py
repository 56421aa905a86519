"""Reports on revenue changes and customer journeys: against SQL, and on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import pytest

from orderlens.operators import changes, journeys
from orderlens.plans import behavior_jobs, revenue_jobs
from tests.conftest import data_root, duck

CASES = [
    (revenue_jobs.revenue_bridge, changes.REVENUE_BRIDGE_SQL, 2),
    (revenue_jobs.revenue_anomaly_days, changes.REVENUE_ANOMALY_DAYS_SQL, 2),
    (behavior_jobs.discount_effect_on_return, journeys.DISCOUNT_EFFECT_ON_RETURN_SQL, 1),
    (behavior_jobs.category_sequences, journeys.CATEGORY_SEQUENCES_SQL, 1),
]
SCHEMA = (
    "customer_id string, order_date date, product_id string, category string, quantity int, is_bad_quantity int, "
    "unit_price decimal(18,2), discount_pct decimal(5,2), gross_revenue decimal(18,2)"
)
START = dt.date(2024, 1, 1)


def order(customer="c", day=0, product="p", category="Toys", quantity=1, price=10, discount=0):
    net = Decimal(quantity * price * (100 - discount)) / 100
    return (customer, START + dt.timedelta(days=day), product, category, quantity, int(quantity <= 0), Decimal(price), Decimal(discount), net)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql,keys", CASES, ids=[job.__name__ for job, *_ in CASES])
def test_matches_sql(spark, job, sql, keys, folder):
    data_dir = str(data_root() / folder)
    by_key = lambda rows: {tuple(r[:keys]): [math.nan if x is None else float(x) for x in r[keys:]] for r in rows}
    found, expected = job(spark, data_dir).collect(), duck(data_dir).execute(sql).fetchall()
    assert len(found) == len(expected) == len(by_key(found))
    actual, wanted = by_key(found), by_key(expected)
    assert actual.keys() == wanted.keys()
    for key, values in wanted.items():
        assert actual[key] == pytest.approx(values, rel=1e-9, abs=1e-6, nan_ok=True)


def test_bridge_names_the_cause(spark):
    rows = [order(day=d, category=c, **k) for c, before, after in [
        ("volume", {"quantity": 2}, {"quantity": 3}),
        ("price", {"price": 10}, {"price": 12}),
        ("discount", {"discount": 10}, {"discount": 30}),
        ("mix", {"product": "cheap"}, {"product": "dear", "price": 50}),
    ] for d, k in ((0, before), (366, after))]
    effects = changes.revenue_bridge(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(effects) == 4
    for row in effects:
        change = float(row.revenue - row.previous_revenue)
        for cause in ("volume", "price", "discount", "mix"):
            assert row[f"{cause}_effect"] == pytest.approx(change if cause == row.category else 0)


def test_planted_days_are_found(spark):
    rows = [order(day=d, price=100 + 10 * (d % 7) + d * 37 % 5) for d in range(200) if d != 90] + [order(day=120, price=900)]
    found = changes.revenue_anomaly_days(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {((r.order_date - START).days, r.score > 0) for r in found} == {(90, False), (120, True)}


def test_discounts_are_compared_within_a_day(spark):
    # On day 0 everybody returns and most have a discount; on day 1 nobody does. The discount itself changes nothing.
    rows = [order(f"a{i}", 0, discount=30 if i < 8 else 0) for i in range(10)] + [order(f"a{i}", 50) for i in range(10)]
    rows += [order(f"b{i}", 1, discount=30 if i < 2 else 0) for i in range(10)] + [order("late", 400)]
    row = journeys.discount_effect_on_return(spark.createDataFrame(rows, SCHEMA)).first()
    assert (row.deep_buyers, row.compared_buyers, row.effect_points) == (10, 10, 0)
    assert row.raw_effect_points == pytest.approx(60)


def test_paths_need_later_days(spark):
    rows = [order("x", d, category=c) for d, c in ((0, "A"), (0, "B"), (5, "A"), (5, "A"))] + [order("y", 0, category="B")]
    found = {r.path: (r.customers, r.share, r.continued_share) for r in journeys.category_sequences(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {"A > A": (1, 0.5, 1.0), "B > A": (1, 0.5, 0.5)}


@pytest.mark.parametrize("report", [changes.revenue_bridge, changes.revenue_anomaly_days, journeys.discount_effect_on_return, journeys.category_sequences])
def test_no_orders_give_no_rows(spark, report):
    assert report(spark.createDataFrame([], SCHEMA)).isEmpty()
