"""The filter report against its SQL, and its tries, on small tables made up for the test."""

from __future__ import annotations

import random

import duckdb

from orderlens.llm import filter_audit, queries
from tests.conftest import assert_same_rows

LABELS = "doc_id long, quality int, toxic int"


def sql_rows(documents, labels):
    con = duckdb.connect()
    con.register("documents", documents.toArrow())
    con.register("labels", labels.toArrow())
    return con.execute(filter_audit.FILTER_INTERACTIONS_SQL).fetchall()


def report(documents, labels):
    return [tuple(r) for r in filter_audit.filter_interactions(documents.withColumnRenamed("lang", "part"), labels).collect()]


def test_report_equals_sql_on_odd_texts(spark):
    draw = random.Random(5)
    plain = [f"w{i}" for i in range(300)]
    texts = [None, "", " ", "\t\n", "A", "AB cd", "a|b", "É" * 30 + "AAA", "x" * 100_000, "x" * 100_000 + "y", "a b " * 120, "a\x0bb " * 120]
    texts += [" ".join(draw.sample(plain, 130)) for _ in range(6)] + [" ".join(draw.choices(plain[:90], k=150)) for _ in range(3)]
    texts += [texts[13] + " #", texts[13].upper()]
    rows = [(i, draw.choice(texts), draw.choice(["en", "de", None, ""]), "clash") for i in draw.sample(range(1000), 240)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, failures string").repartition(5)
    labels = spark.createDataFrame([(i, draw.choice([0, 1, None]), draw.choice([0, 1])) for i in range(0, 1000, 2)], LABELS)
    found = report(documents, labels)
    assert len(found) == 3 * 120 * 5
    assert_same_rows(found, sql_rows(documents, labels))


def test_rows_without_id_and_repeated_rows(spark):
    documents = spark.createDataFrame([(None, "a", "x"), (None, "a", "x"), (4, "a", "x"), (4, "a", "x"), (5, "a", "x"), (None, "b", "x")], "doc_id long, text string, part string")
    copies = [r.doc_id for r in filter_audit.filter_failures(documents.repartition(3)).where("failures >= 16").collect()]
    assert sorted(copies, key=str) == [5, None, None]


def test_empty_tables(spark):
    documents = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], LABELS)
    assert report(documents, labels) == []
    one = spark.createDataFrame([(1, "a", None)], documents.schema)
    assert_same_rows(report(one, labels), sql_rows(one, labels))


def test_ranges_divide_texts_that_begin_alike(spark):
    texts = ["same beginning " * 60 + str(i) for i in range(400)]
    documents = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    bounds = filter_audit.range_bounds(documents, 8, len(texts))
    sizes = [0] * (len(bounds) + 1)
    for text in texts:
        sizes[filter_audit.bisect_right(bounds, filter_audit.place_of(text.encode()))] += 1
    assert len(sizes) == 8 and max(sizes) < 120


def test_query_reports_each_language(spark, small_dir):
    con = duckdb.connect()
    for table in ("documents", "labels"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{small_dir}/{table}.parquet')")
    result = queries.filter_report(spark, small_dir)
    assert result.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    assert_same_rows([tuple(r) for r in result.collect()], con.execute(filter_audit.FILTER_INTERACTIONS_SQL).fetchall())
