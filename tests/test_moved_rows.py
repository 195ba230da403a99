"""Large jobs move their sales between tasks once at most, and store no more than they need."""

from __future__ import annotations

import glob
import re
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from kassa.operators.joins import join_ids
from kassa.operators.keys import key_faults
from kassa.plans import demand, pipeline, sales_mart
from kassa.plans.storage import append_file, ingest_tables
from kassa.sources.csv import scan_csv_extract, write_csv
from kassa.sources.tables import BRANCHES_SCHEMA, SALES_SCHEMA, read_tables

from golden import golden_tables, ts

# Made-up sales of two branches.
SALES = [(i, ts(f"2024-01-{1 + i % 9:02} 10:00:00"), f"b{1 + i % 2}", f"p{1 + i % 3}", 1.0 + i, 1.0) for i in range(30)]


def exchanges(df):
    return re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", re.sub(r"#\d+L?", "", df._jdf.queryExecution().executedPlan().toString()))


@pytest.mark.parametrize("how", ["left_semi", "left_anti"])
def test_ids_too_many_to_broadcast_join_as_bits(spark, how):
    ids = [-4097, -64, -1, 0, 63, 64, 4095, 4096, 2**40, 2**62 + 1]
    rows = spark.createDataFrame([(i + d, str(i)) for i in ids for d in (-1, 0, 0, 1)] + [(None, "none")], "id long, name string")
    known = spark.createDataFrame([(i,) for i in ids], "id long")
    got = join_ids(rows, known, how, max_rows=0)
    assert sorted(got.collect(), key=str) == sorted(rows.join(known, "id", how).collect(), key=str)
    assert exchanges(got) == []


def test_sums_of_a_name_are_not_moved_for_every_date(spark):
    assert exchanges(demand.rolling_top_products(golden_tables(spark, SALES))) == ["day", "product_name"]


def test_gaps_follow_from_the_sums_where_they_are(spark):
    gaps = demand.sales_gaps(golden_tables(spark, SALES))
    assert exchanges(gaps) == ["branch_ref, product_ref"]
    assert "daily-units" not in gaps._jdf.queryExecution().executedPlan().toString()


def test_days_of_the_mart_are_summed_where_they_are_written(spark):
    assert exchanges(sales_mart.daily_sales(spark.createDataFrame(SALES, SALES_SCHEMA))) == ["sale_date"]


def test_compressed_files_load_like_plain_ones(spark):
    root = tempfile.mkdtemp(prefix="kassa-gzip-")
    sales = spark.createDataFrame(SALES, SALES_SCHEMA)
    for part, rows in (("old", sales.where("id < 20")), ("new", sales.where("id >= 20"))):
        write_csv(rows, f"{root}/{part}", header=False, max_rows_per_file=7, compression="gzip")
    assert glob.glob(f"{root}/old/*.csv.gz") and not glob.glob(f"{root}/old/*.csv")
    assert append_file(spark, f"{root}/{{old,new}}", "turnover", f"{root}/tables") == (None, 30, 30)


def test_reports_of_a_refresh_keep_no_sums_of_branch_and_product(spark):
    t = golden_tables(spark, SALES)
    assert exchanges(pipeline.branch_units(t.turnover)) == ["branch_ref"]
    assert exchanges(pipeline.product_units(t.turnover, t.branches)) == ["in_stores, in_warehouses, product_ref", "branch_ref"]


def test_a_branch_listed_as_store_and_warehouse_counts_as_both(spark):
    # Made-up branches: b1 is listed twice, b2 has no short name, b3 has no listing.
    branches = spark.createDataFrame(
        [(1, "b1", "Shop", None, "S", None), (2, "b1", "Склад", None, "S", None), (3, "b2", "Shop", None, None, None)], BRANCHES_SCHEMA
    )
    sales = spark.createDataFrame([(i, None, f"b{i}", "p", float(i), 1.0) for i in (1, 2, 3)], SALES_SCHEMA)
    got = pipeline.product_units(sales, branches)
    assert sorted(got.collect(), key=str) == [(None, None, "p", 5.0), (True, True, "p", 1.0)]


@pytest.mark.parametrize("extra, faulty", [([], False), ([-1], True), ([64], True), ([None], True), ([-(2**63), 2**63 - 1], False)])
def test_whole_number_keys_are_checked_as_bits(spark, extra, faulty):
    ids = [*range(-130, 200), *extra]
    ids = spark.createDataFrame([(i,) for i in ids], "id long")
    assert key_faults(ids, "id").isEmpty() != faulty
    assert "id" not in exchanges(key_faults(ids, "id"))


def test_references_of_many_products_are_stored_once_a_file(spark):
    root = tempfile.mkdtemp(prefix="kassa-refs-")
    # Made-up sales of 40,000 products with long references; every other sale is of one product.
    ref = F.when(F.col("id") % 2 == 0, F.lit(0)).otherwise(F.col("id") % 80_000)
    sales = spark.range(0, 200_000, 1, 1).select(
        "id", F.lit("2024-01-01 10:00:00").cast("timestamp_ntz").alias("sold_at"), F.lit("b1").alias("branch_ref"),
        F.format_string("%036d", ref).alias("product_ref"), F.lit(1.0).alias("quantity"), F.lit(1.0).alias("amount"),
    )
    write_csv(sales, f"{root}/csv", compression="gzip")  # one file, so read by one task
    scanned, _ = scan_csv_extract(spark, f"{root}/csv", SALES_SCHEMA)
    ingest_tables(golden_tables(spark, SALES)._replace(turnover=scanned), f"{root}/tables")
    for table in (scanned, read_tables(spark, f"{root}/tables").turnover):
        files = [pq.ParquetFile(path.removeprefix("file:")).metadata for path in table.inputFiles()]
        groups = [m.row_group(g) for m in files for g in range(m.num_row_groups)]
        columns = [g.column(SALES_SCHEMA.names.index("product_ref")) for g in groups if g.num_rows]
        assert sum(c.num_values for c in columns) == 200_000
        assert not any("PLAIN" in c.encodings for c in columns)
