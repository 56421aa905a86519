"""Sources, sinks, incremental upserts and streams: round trips and restarts."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from orderlens.operators import approx, cleaning
from orderlens.plans.incremental import OrdersUpsert, half_year_batches, latest_versions
from orderlens.sources import export
from orderlens.sources.export import read_headerless_csv, write_headerless_csv
from orderlens.sources.ingest import land
from orderlens.sources.schemas import CATEGORY_LIST, ORDERS_RAW, PRODUCTS_RAW
from orderlens.sources.tables import read_table
from orderlens.streaming import orders as st
from tests.conftest import assert_same_rows


def test_ingest_quarantines_records_that_fail_the_schema(spark, tmp_path):
    # Made-up delivered file: the third record has a quantity that is not a
    # number and the fourth a price with more decimals than the type holds.
    src = tmp_path / "orders.csv"
    header = ",".join(ORDERS_RAW.fieldNames())
    src.write_text(
        header + "\n"
        "OD1,C1,2024-01-01,P1,Skincare,2,10.00,0.00,20.00,Web,2024-01-02 10:00:00\n"
        "OD2, ,05-01-2024,P1,skin care,1,10.00,5.50,9.45,,2024-01-06 10:00:00\n"
        "OD3,C2,2024-01-03,P1,Skincare,two,10.00,0.00,20.00,Web,2024-01-04 10:00:00\n"
        "OD4,C2,2024-01-03,P1,Skincare,1,10.005,0.00,20.00,Web,2024-01-04 10:00:00\n"
    )
    result = land(spark, str(src), ORDERS_RAW, str(tmp_path / "landed"), str(tmp_path / "q"), fmt="csv")
    assert (result.input_rows, result.landed_rows, result.quarantined_rows) == (4, 2, 2)
    bad = {r.reason for r in result.quarantine.collect()}
    assert bad == {"quantity", "unit_price"}
    assert all(r.source_file.endswith("orders.csv") for r in result.quarantine.collect())
    landed = {r.order_id: r for r in result.landed.collect()}
    assert landed["OD2"].customer_id == " " and landed["OD2"].order_date == "05-01-2024"


def _raw(spark, rows):
    return spark.createDataFrame(rows, ORDERS_RAW)


def _row(oid, qty, rev, ts, pid="P1"):
    return (oid, "C1", "2024-01-01", pid, "Skincare", qty, Decimal("10.00"), Decimal("0.00"), Decimal(rev), "Web", ts)


def test_upsert_keeps_latest_version_whatever_the_batches(spark, tmp_path):
    t0 = dt.datetime(2024, 1, 1, 10)
    rows = [
        _row("O1", 1, "10.00", t0),
        _row("O1", 1, "10.00", t0),
        _row("O1", 3, "30.00", t0 + dt.timedelta(days=3)),
        _row("O2", 2, "20.00", t0 + dt.timedelta(days=1)),
        _row("O3", 1, "10.00", t0 + dt.timedelta(days=2), pid="P404"),
    ]
    products = spark.createDataFrame([("P1", "x", None, Decimal("10.00"))], PRODUCTS_RAW)
    cats = spark.createDataFrame([("Skincare", 1)], CATEGORY_LIST)
    expected = cleaning.clean_orders(latest_versions(_raw(spark, rows)), products, cats).collect()
    for split in ([rows], [rows[:2], rows[2:]], [rows[2:3], rows[:2], rows[3:]]):
        table = OrdersUpsert(spark, str(tmp_path / f"t{len(split)}"))
        for i, part in enumerate(split):
            assert table.apply_batch(i, _raw(spark, part))
            if i == 0:
                table.merge(products, cats)
        # A rerun of finished batches changes nothing.
        assert not table.apply_batch(0, _raw(spark, split[0]))
        # A batch that stopped half-way leaves a folder that no reader uses.
        spark.range(3).write.parquet(f"{table.batches}/.new-stopped")
        got = table.merge(products, cats).collect()
        assert_same_rows(got, expected)
        assert [r.quantity for r in got if r.order_id == "O1"] == [3]


def test_streams_survive_a_restart_between_files(spark, tmp_path, small_dir):
    raw = read_table(spark, small_dir, "orders_raw")
    products = read_table(spark, small_dir, "products_raw")
    cats = read_table(spark, small_dir, "category_list")
    landing = tmp_path / "landing"
    cut = raw.agg(F.expr("percentile_approx(unix_seconds(ingested_at), 0.5)")).first()[0]
    early = raw.where(F.unix_seconds("ingested_at") <= cut)
    late = raw.where(F.unix_seconds("ingested_at") > cut)
    out, ck = str(tmp_path / "clean"), str(tmp_path / "ck")
    recency = st.KeyedUpdates(str(tmp_path / "recency"), ["customer_id"])
    firsts = st.FirstArrivals(spark, str(tmp_path / "firsts"))
    for i, part in enumerate((early, late)):
        part.coalesce(2).write.parquet(str(landing / f"part{i}"))
        # Each run starts a new query on the same checkpoints, as after a stop.
        source = str(landing / "*")
        st.stream_orders_clean(st.order_stream(spark, source, 1), products, cats, out, ck + "/clean")
        st.stream_customer_recency(st.order_stream(spark, source, 1), products, cats, recency, ck + "/recency")
        st.stream_dedupe_orders(st.order_stream(spark, source, 1), firsts, ck + "/firsts")
    expected = cleaning.clean_orders(raw, products, cats)
    assert_same_rows(spark.read.parquet(out).collect(), expected.collect())
    per_customer = (
        cleaning.identified_valid_orders(expected)
        .groupBy("customer_id")
        .agg(F.max("order_date"), F.count(F.lit(1)), F.sum(F.coalesce("gross_revenue", F.lit(0))))
    )
    assert_same_rows(recency.current(spark).collect(), per_customer.collect())
    dedup = firsts.current()
    assert dedup.count() == raw.select("order_id").distinct().count()
    assert dedup.groupBy("order_id").count().where("count > 1").count() == 0


def test_future_dated_order_closes_no_earlier_day(spark, small_dir, tmp_path):
    tables = [read_table(spark, small_dir, t) for t in ("products_raw", "category_list")]
    raw = read_table(spark, small_dir, "orders_raw")
    future = F.when(F.col("order_id") == raw.orderBy("ingested_at").first().order_id, "2034-05-05").otherwise(F.col("order_date"))
    orders = raw.withColumn("order_date", future).orderBy("ingested_at").collect()
    totals = []
    for name, cuts in (("one", [0, len(orders)]), ("many", [0, 900, 2000, 3000, len(orders)])):
        for start, end in zip(cuts, cuts[1:], strict=False):
            part = spark.createDataFrame(orders[start:end], raw.schema)
            part.coalesce(1).write.mode("append").parquet(str(tmp_path / name / "in"))
        sink = st.KeyedUpdates(str(tmp_path / name / "table"), ["counted_day", "order_date", "category"])
        stream = st.order_stream(spark, str(tmp_path / name / "in"), max_files_per_trigger=1)
        st.stream_daily_category_orders(stream, *tables, sink, str(tmp_path / name / "late"), str(tmp_path / name / "state"))
        totals.append(sorted(map(str, st.daily_totals(spark, sink).collect())))
    assert totals[0] == totals[1]


def test_csv_keeps_line_breaks_quotes_and_backslashes(spark, tmp_path):
    # Awkward values made up for the test.
    rows = spark.createDataFrame([("a\nb", 'say "x", y'), ("\r", "back\\slash\\"), (" c ", '\\"'), ("d\r\ne", None)], "x string, y string")
    export.write_headerless_csv(rows, str(tmp_path / "plain"))
    export.write_csv_with_header(rows, str(tmp_path / "header"))
    expected = sorted(map(str, rows.collect()))
    assert sorted(map(str, export.read_headerless_csv(spark, str(tmp_path / "plain"), rows.schema).collect())) == expected
    assert sorted(map(str, export.read_csv_with_header(spark, str(tmp_path / "header"), rows.schema).collect())) == expected


def test_orders_without_arrival_time_are_in_the_first_batch(spark):
    times = ["2023-03-01", "2023-08-01", None, "2024-02-01"]
    orders = spark.createDataFrame([(i, t) for i, t in enumerate(times)], "order_id int, t string").selectExpr("order_id", "cast(t as timestamp) ingested_at")
    batched = lambda rows: [sorted(r.order_id for r in rows.where(fits).collect()) for _, fits in half_year_batches(rows)]
    assert batched(orders) == [[0, 2], [1], [3]]
    assert batched(orders.where("ingested_at is null")) == [[2]]
    assert batched(orders.where("false")) == []
