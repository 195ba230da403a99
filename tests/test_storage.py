"""Sinks: CSV round trips, bounded split files, key failures, gap-free numbering, clustering."""

from __future__ import annotations

import datetime
import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kassa.operators.ranking import with_row_id
from kassa import jobs
from kassa.plans import rankings, storage
from kassa.plans.storage import KeyViolationError
from kassa.sources.csv import read_csv, scan_csv_extract, write_csv
from kassa.sources.tables import GOODS_SCHEMA, SALES_SCHEMA, read_tables

from golden import golden_tables


def scratch() -> str:
    return tempfile.mkdtemp(prefix="kassa-test-")


def test_csv_round_trip_keeps_text(spark):
    names = [(0, "p1", 'Монитор 24" [FHD, IPS]'), (1, "p2", "  двойной  пробел "), (2, "p3", "a,b\\c"), (3, "p4", None), (4, "p5", ""), (5, "007", "NA")]
    df = spark.createDataFrame(names, GOODS_SCHEMA)
    path = os.path.join(scratch(), "goods")
    write_csv(df, path)
    back = sorted(tuple(r) for r in read_csv(spark, path, GOODS_SCHEMA).collect())
    assert back == sorted(names)


def test_split_csv_bounds_files_and_keeps_rows(spark):
    rows = [(i, None if i % 7 == 0 else datetime.datetime(2024, 1, 2, 3, 4, 5, i), "b" if i % 3 else ' "q, x" ', "p", i / 8.0 if i % 5 else None, 1.0) for i in range(2500)]
    df = spark.createDataFrame(rows, SALES_SCHEMA).repartition(3)
    dest = os.path.join(scratch(), "split")
    back = storage.split_csv(df, dest, chunk_rows=1000)
    files = glob.glob(os.path.join(dest, "*.csv"))
    assert files
    for f in files:
        with open(f, encoding="utf-8") as fh:
            assert sum(1 for _ in fh) <= 1000
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0


def test_ingest_fails_on_repeated_key_and_replaces_nothing(spark):
    t = golden_tables(spark)
    dest = os.path.join(scratch(), "tables")
    storage.ingest_tables(t, dest)
    before = {name: rows.count() for name, rows in read_tables(spark, dest)._asdict().items()}
    bad = t._replace(turnover=t.turnover.unionByName(t.turnover.limit(1)))
    with pytest.raises(KeyViolationError):
        storage.ingest_tables(bad, dest)
    after = {name: rows.count() for name, rows in read_tables(spark, dest)._asdict().items()}
    assert before == after == {"towns": 3, "goods": 7, "branches": 6, "turnover": 14}


def test_ingest_rerun_leaves_same_tables(spark):
    t = golden_tables(spark)
    dest = os.path.join(scratch(), "tables")
    first = sorted(tuple(r) for r in storage.ingest_tables(t, dest).collect())
    second = sorted(tuple(r) for r in storage.ingest_tables(t, dest).collect())
    assert first == second


def test_row_ids_are_gap_free_and_ordered(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("id"), (F.col("id") % 13).alias("k"))
    numbered = with_row_id(df.repartition(5), [F.col("k").asc_nulls_last(), F.col("id").asc()], num_partitions=4)
    got = numbered.orderBy("row_id").collect()
    assert [r["row_id"] for r in got] == list(range(5000))
    keys = [(r["k"], r["id"]) for r in got]
    assert keys == sorted(keys)


def test_number_sales_puts_null_times_last(spark):
    t = golden_tables(spark)
    got = storage.number_sales(t.turnover).orderBy("row_id").collect()
    assert got[-1]["id"] == 15 and got[-1]["row_id"] == 15
    assert [r["row_id"] for r in got] == list(range(16))


def test_cluster_sales_buckets_by_product(spark):
    t = golden_tables(spark)
    path = os.path.join(scratch(), "clustered")
    stored = storage.cluster_sales(t.turnover, "test_sales_by_product", path, buckets=4)
    meta = spark.sql("DESCRIBE TABLE EXTENDED test_sales_by_product").collect()
    text = " ".join(str(r) for r in meta)
    assert "Bucket Columns" in text and "product_ref" in text and "Sort Columns" in text
    assert stored.count() == 16
    plan = stored.groupBy("product_ref").agg(F.sum("quantity"))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" not in plan
    storage.cluster_sales(t.turnover, "test_sales_by_product", path, buckets=4)
    assert spark.table("test_sales_by_product").count() == 16


def test_hot_key_split_gives_the_plain_join(spark):
    from kassa.operators.joins import join_dimension, skew_split_join

    # Made-up facts: key "hot" holds half of the rows; one NULL key and one unknown key.
    facts = [(i, "hot" if i % 2 else f"k{i % 7}") for i in range(400)] + [(1000, None), (1001, "zzz")]
    fact = spark.createDataFrame(facts, "n long, key string")
    dim = spark.createDataFrame([("hot", "H")] + [(f"k{i}", f"K{i}") for i in range(5)], "key string, name string")
    for how in ("inner", "left", "left_semi", "left_anti"):
        plain = sorted(map(tuple, fact.join(dim, "key", how).collect()), key=str)
        split = sorted(map(tuple, skew_split_join(fact, dim, "key", how, fraction=1.0).collect()), key=str)
        forced = sorted(map(tuple, join_dimension(fact, dim, "key", how, max_rows=0, split_hot_keys=True).collect()), key=str)
        assert split == plain
        assert forced == plain


def test_csv_extracts_load_like_parquet_and_fail_whole(spark):
    from kassa.plans.storage import CSV_FILES, BadValueError, ingest_csv_extracts

    t = golden_tables(spark)
    # Made-up extra goods: a quoted line break, a missing-value token and a text key with leading zeros.
    goods = t.goods.unionByName(
        spark.createDataFrame([(9, "007", "Ручка\nсиняя"), (10, "p11", "NA")], GOODS_SCHEMA)
    )
    t = t._replace(goods=goods)
    root = scratch()
    for name, (file_name, _) in CSV_FILES.items():
        write_csv(getattr(t, name), f"{root}/csv/{file_name}", header=True)
    got = sorted(tuple(r) for r in ingest_csv_extracts(spark, f"{root}/csv", f"{root}/tables").collect())
    assert got == [("branches", 6), ("goods", 9), ("towns", 3), ("turnover", 14)]
    stored = {r["product_ref"]: r["product_name"] for r in read_tables(spark, f"{root}/tables").goods.collect()}
    assert stored["007"] == "Ручка\nсиняя" and stored["p11"] is None

    # Made-up corrupt sales file: one quantity that is not a number.
    bad = f"{root}/bad"
    for name, (file_name, _) in CSV_FILES.items():
        df = getattr(t, name)
        if name == "turnover":
            df = df.withColumn("quantity", F.when(F.col("id") == 3, F.lit("bad")).otherwise(F.col("quantity").cast("string")))
        write_csv(df, f"{bad}/csv/{file_name}", header=True)
    with pytest.raises(BadValueError):
        ingest_csv_extracts(spark, f"{bad}/csv", f"{root}/tables")
    assert read_tables(spark, f"{root}/tables").turnover.count() == 14


def test_exported_names_keep_line_breaks(spark):
    report = spark.createDataFrame([("two\nlines", 3.0), ("a\r\nb", 2.0), ("plain", 1.0)], "product_name string, units double")
    schema = "row_id int, product_name string, units double"
    back = storage.export_ranked_csv(report, [F.desc("units")], os.path.join(scratch(), "csv"), StructType.fromDDL(schema))
    assert [tuple(r) for r in back.orderBy("row_id").collect()] == [(0, "two\nlines", 3.0), (1, "a\r\nb", 2.0), (2, "plain", 1.0)]


def test_values_that_only_a_lax_cast_accepts_are_counted_as_bad(spark):
    # Deliberately bad text, made up for the test.
    path = os.path.join(scratch(), "bad.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("id,sold_at,branch_ref,product_ref,quantity,amount\n")
        f.write("1,2024-01-02 03:04:05.000006,b,p,1.5,2\n2,2024-01-02 03:04:05+03:00,b,p,1.5d,inf\n3,,b,p,1f,NaN\n")
    typed, bad = scan_csv_extract(spark, path, SALES_SCHEMA)
    assert bad.first().asDict() == {"bad_id": 0, "bad_sold_at": 1, "bad_quantity": 2, "bad_amount": 1}
    assert typed.where("id = 1").first()["sold_at"] == datetime.datetime(2024, 1, 2, 3, 4, 5, 6)


def test_headerless_files_load_exactly_or_not_at_all(spark):
    t = golden_tables(spark)
    # Made-up names that a careless CSV reader would change.
    odd_names = [(20, "q1", ""), (21, "q2", None), (22, "q3", ' a,"b"\\ '), (23, "q4", "two\nlines\r"), (24, "q5", "NA")]
    t = t._replace(goods=spark.createDataFrame(odd_names, t.goods.schema))
    root = scratch()
    for name, rows in t._asdict().items():
        write_csv(rows, f"{root}/csv/{name}", header=False, max_rows_per_file=3)
    for _ in range(2):
        loaded = storage.load_chunks(spark, f"{root}/csv", f"{root}/tables")
        for name, rows in t._asdict().items():
            got = loaded.where(f"table_name = '{name}'").select(*rows.columns)
            assert got.exceptAll(rows).isEmpty() and rows.exceptAll(got).isEmpty()

    wrong = t.turnover.withColumn("quantity", F.lit("1.5d"))
    write_csv(wrong, f"{root}/csv/turnover", header=False)
    with pytest.raises(storage.BadValueError):
        storage.load_chunks(spark, f"{root}/csv", f"{root}/tables")
    assert read_tables(spark, f"{root}/tables").turnover.exceptAll(t.turnover).isEmpty()


def test_reports_run_on_stored_tables(spark):
    t = golden_tables(spark)
    dest = os.path.join(scratch(), "tables")
    storage.ingest_tables(t, dest)
    assert jobs.top_stores(spark, dest).collect() == rankings.top_stores(t).collect()


def test_clustered_files_follow_the_buckets(spark):
    sales = spark.range(20_000).selectExpr(
        "id", "NULL AS sold_at", "'b1' AS branch_ref", "concat('p', if(id % 3 = 0, 0, id % 500)) AS product_ref", "1.0D AS quantity", "1.0D AS amount"
    ).repartition(16)
    path = os.path.join(scratch(), "clustered")
    storage.cluster_sales(sales.withColumn("sold_at", F.lit(None).cast("timestamp_ntz")), "test_clustered_files", path, buckets=4)
    assert 4 <= len(glob.glob(os.path.join(path, "*.parquet"))) <= 4 * storage.BUCKET_FILES


def test_split_csv_keeps_line_breaks_in_references(spark):
    sales = spark.createDataFrame([(1, None, "two\nlines", "a\r\nb", 1.0, 2.0), (2, None, "b", None, 1.0, 2.0)], SALES_SCHEMA)
    back = storage.split_csv(sales, os.path.join(scratch(), "split"))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, sales.collect()))


def test_a_load_that_fails_halfway_leaves_the_old_tables(spark):
    t = golden_tables(spark)
    dest = os.path.join(scratch(), "tables")
    storage.ingest_tables(t, dest)
    fails = t.branches.withColumn("region", F.raise_error(F.lit("made up for the test")).cast("string"))
    new = t._replace(towns=t.towns.limit(1), goods=t.goods.limit(1), branches=fails)
    with pytest.raises(Exception, match="made up for the test"):
        storage.replace_tables(new, dest)
    assert [rows.count() for rows in read_tables(spark, dest)] == [3, 7, 6, 14]


def test_files_are_appended_whole_or_not_at_all(spark):
    t = golden_tables(spark)
    root = scratch()
    storage.ingest_tables(t, f"{root}/tables")
    stored_files = set(read_tables(spark, f"{root}/tables").turnover.inputFiles())

    def append(name: str, rows, table: str = "turnover") -> storage.AppendResult:
        write_csv(rows, f"{root}/{name}", header=False, max_rows_per_file=2)
        return storage.append_file(spark, f"{root}/{name}", table, f"{root}/tables")

    new = t.turnover.where("id < 5").withColumn("id", F.col("id") + 100)
    assert append("twice", new.union(new.limit(1))) == ("id is NULL or repeated", 6, 14)
    assert append("no-key", new.withColumn("id", F.when(F.col("id") > 100, F.col("id")))) == ("id is NULL or repeated", 5, 14)
    assert append("known", new.union(t.turnover.where("id = 3"))) == ("id is stored already", 6, 14)
    assert append("text", new.withColumn("amount", F.lit("1.5d"))) == ("values that do not parse", 5, 14)
    assert append("good", new) == (None, 5, 19)
    assert append("again", new) == ("id is stored already", 5, 19)
    assert append("empty", new.limit(0)) == (None, 0, 19)
    assert append("town", spark.createDataFrame([(9, "c9", "two\nlines")], t.towns.schema), "towns") == (None, 1, 4)
    assert stored_files < set(read_tables(spark, f"{root}/tables").turnover.inputFiles())

    storage.ingest_tables(t, f"{root}/tables")  # a new load replaces appended rows too
    assert [rows.count() for rows in read_tables(spark, f"{root}/tables")] == [3, 7, 6, 14]
