"""Nested-document helpers and generic quality operators on hand-built rows."""

from pyspark.sql import functions as F

from tallyline.functions.columns import conform
from tallyline.operators.nested import flat_fields, json_elements, open_array
from tallyline.operators.snapshots import latest_dated_file
from tallyline.plans.quality import entitled_rows, key_audit

ELEMENT = "type string, amount double"


def test_json_elements_accepts_object_or_array_and_skips_bad_text(spark):
    # made-up linked-transaction documents, one of them deliberately malformed
    docs = [(1, '[{"type": "A", "amount": 1.5}, {"type": "B", "amount": 2}]'),
            (2, '{"type": "C", "amount": 3}'), (3, "not json"), (4, None), (5, "[]"),
            (6, '  {"type": "D"}  ')]
    df = spark.createDataFrame(docs, "id int, doc string")
    opened = df.select("id", F.posexplode(json_elements("doc", ELEMENT)).alias("i", "e"))
    got = sorted((r["id"], r["i"], r["e"]["type"], r["e"]["amount"]) for r in opened.collect())
    assert got == [(1, 0, "A", 1.5), (1, 1, "B", 2.0), (2, 0, "C", 3.0), (6, 0, "D", None)]


def test_flat_fields_and_open_array(spark):
    df = spark.createDataFrame(
        [(1, {"a": "x", "b": {"c": 5}}, [10, 20]), (2, None, [])],
        "id int, s struct<a: string, b: struct<c: int>>, arr array<int>")
    flat = flat_fields(df, "s", {"a": "a", "c": "b.c"}, keep=["id"]).orderBy("id").collect()
    assert [tuple(r) for r in flat] == [(1, "x", 5), (2, None, None)]
    opened = open_array(df, "arr", "i", "v", keep=["id"]).collect()
    assert sorted(tuple(r) for r in opened) == [(1, 0, 10), (1, 1, 20)]


def test_conform_pads_and_orders(spark):
    df = spark.createDataFrame([(1, "x")], "b int, a string")
    out = conform(df, "a string, b long, c date")
    assert out.columns == ["a", "b", "c"]
    assert [tuple(r) for r in out.collect()] == [("x", 1, None)]
    assert dict(out.dtypes)["b"] == "bigint"


def test_latest_dated_file_keeps_every_file_of_the_newest_date(spark):
    rows = [("sheets/2024-05-01_east.csv", 1, True), ("sheets/2024-05-01_west.csv", 2, True),
            ("sheets/2024-04-01_east.csv", 3, True), ("sheets/2024-06-01_east.csv", 4, False),
            ("sheets/undated.csv", 5, True)]
    df = spark.createDataFrame(rows, "file_name string, line int, valid boolean")
    got = sorted(r["line"] for r in latest_dated_file(df, valid=F.col("valid")).collect())
    assert got == [1, 2]


def test_key_audit_counts(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2), (None, 3), ("z", 9)],
                               "k string, v int")
    parent = spark.createDataFrame([("a",), ("b",)], "k string")
    row = key_audit(df, ["k"], parent).first()
    assert (row["rows"], row["distinct_keys"], row["null_keys"], row["duplicate_keys"],
            row["orphan_rows"]) == (5, 3, 1, 1, 1)


def test_entitled_rows(spark):
    # made-up user names and rights rows
    facts = spark.createDataFrame([("HARBOR", 1), ("METRO", 2), ("UPLAND", 3)], "dbid string, v int")
    rights = spark.createDataFrame([("ann", "HARBOR"), ("ann", "UPLAND"), ("bob", "METRO")],
                                   "user_name string, dbid string")
    got = sorted(r["v"] for r in entitled_rows(facts, rights, "ann", ["dbid"]).collect())
    assert got == [1, 3]
