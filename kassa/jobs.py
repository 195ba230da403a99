"""One job per report or pipeline, each taking (spark, source_dir).

source_dir is a folder holding the extracts as Parquet tables named towns,
goods, branches, turnover and turnover_chunks. Jobs that write (ingest,
exports, published tables) write under dest, or a fresh folder below the session's
shared checkpoint folder, and return what they stored, read back. A second run with the same
dest replaces the tables, and the tables that ingest_tables stores can be the source_dir of the reports.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kassa.operators.purge import purge_service_sales
from kassa.plans import (
    audits,
    classification,
    clustering,
    demand,
    feed,
    forecast,
    margins,
    name_variants,
    pipeline,
    rankings,
    revisions,
    sales_mart,
    storage,
    time_profile,
)
from kassa.sources.commits import read_or_empty
from kassa.sources.tables import read_chunk_lines, read_table, read_tables, shared_dir

EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.IntegerType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("units", T.DoubleType()),
    ]
)


def _t(spark: SparkSession, source_dir: str):
    return read_tables(spark, source_dir)


# Rankings.
def top_stores(spark: SparkSession, source_dir: str) -> DataFrame:
    return rankings.top_stores(_t(spark, source_dir))


def top_warehouses(spark: SparkSession, source_dir: str) -> DataFrame:
    return rankings.top_warehouses(_t(spark, source_dir))


def top_warehouse_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return rankings.top_warehouse_products(_t(spark, source_dir))


def top_store_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return rankings.top_store_products(_t(spark, source_dir))


def top_cities(spark: SparkSession, source_dir: str) -> DataFrame:
    return rankings.top_cities(_t(spark, source_dir))


def top_products_per_city(spark: SparkSession, source_dir: str) -> DataFrame:
    return rankings.top_products_per_city(_t(spark, source_dir))


# Time profile.
def units_by_hour_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    return time_profile.units_by_hour_weekday(_t(spark, source_dir))


def peak_slots(spark: SparkSession, source_dir: str) -> DataFrame:
    return time_profile.peak_slots(_t(spark, source_dir))


def hour_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    return time_profile.hour_ranking(_t(spark, source_dir))


def weekday_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    return time_profile.weekday_ranking(_t(spark, source_dir))


def weekday_hour_series(spark: SparkSession, source_dir: str) -> DataFrame:
    return time_profile.weekday_hour_series(_t(spark, source_dir))


def hour_series(spark: SparkSession, source_dir: str) -> DataFrame:
    return time_profile.hour_series(_t(spark, source_dir))


def weekday_series(spark: SparkSession, source_dir: str) -> DataFrame:
    return time_profile.weekday_series(_t(spark, source_dir))


def active_weekdays(spark: SparkSession, source_dir: str) -> DataFrame:
    return time_profile.active_weekdays(_t(spark, source_dir))


def hour_weekday_by_branch_kind(spark: SparkSession, source_dir: str) -> DataFrame:
    return time_profile.hour_weekday_by_branch_kind(_t(spark, source_dir))


# Classification.
def units_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    return classification.units_by_product(_t(spark, source_dir))


def quantile_cuts(spark: SparkSession, source_dir: str) -> DataFrame:
    return classification.quantile_cuts(_t(spark, source_dir))


def classify_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return classification.classify_products(_t(spark, source_dir))


def class_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return classification.class_history(_t(spark, source_dir))


# Audits.
def branch_kinds(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.branch_kinds(_t(spark, source_dir))


def service_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.service_product_list(_t(spark, source_dir))


def purged_sales_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.purged_sales_audit(_t(spark, source_dir))


def orphan_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.orphan_sales(_t(spark, source_dir))


def sales_wide(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.sales_wide(_t(spark, source_dir))


def dimension_key_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.dimension_key_check(_t(spark, source_dir))


# Raw sales files.
def parse_chunk_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return feed.parse_chunk_lines(read_chunk_lines(spark, source_dir))


def quarantine_chunk_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return feed.quarantine_chunk_lines(read_chunk_lines(spark, source_dir))


def key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return feed.raw_key_violations(read_chunk_lines(spark, source_dir))


def chunk_file_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return feed.chunk_file_audit(read_chunk_lines(spark, source_dir))


def ingest_chunk_feed(spark: SparkSession, source_dir: str, dest: str | None = None) -> DataFrame:
    """Merges the feed into the sales, stores the quarantine and the sales table, returns the table."""
    t = _t(spark, source_dir)
    lines = read_chunk_lines(spark, source_dir)
    dest = dest or shared_dir(spark, "ingest_chunk_feed")
    feed.quarantine_chunk_lines(lines).write.mode("overwrite").parquet(f"{dest}/quarantine")
    feed.merge_feed(t.turnover, lines, t.goods).write.mode("overwrite").parquet(f"{dest}/sales")
    return spark.read.parquet(f"{dest}/sales")


def class_changes_after_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    return pipeline.class_changes_after_feed(_t(spark, source_dir), read_chunk_lines(spark, source_dir))


def sales_change_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    return revisions.sales_change_feed(_t(spark, source_dir), read_chunk_lines(spark, source_dir))


def month_revisions(spark: SparkSession, source_dir: str) -> DataFrame:
    return revisions.month_revisions(_t(spark, source_dir), read_chunk_lines(spark, source_dir))


def refresh_sales_mart(spark: SparkSession, source_dir: str, dest: str | None = None) -> DataFrame:
    """Builds the daily mart from the history if dest holds none, brings it up to date with the sales files, returns it."""
    t = _t(spark, source_dir)
    dest = dest or shared_dir(spark, "sales_mart")
    if read_or_empty(spark, f"{dest}/days", sales_mart.MART_SCHEMA).isEmpty():
        sales_mart.build_mart(t.turnover, t.goods, dest)
    sales_mart.refresh_mart(t.turnover, read_chunk_lines(spark, source_dir), t.goods, dest)
    return sales_mart.read_mart(spark, dest)


def forecast_units(spark: SparkSession, source_dir: str) -> DataFrame:
    return forecast.forecast_units(_t(spark, source_dir))


def margin_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return margins.margin_by_category(_t(spark, source_dir), read_table(spark, source_dir, "purchase_prices"))


def sales_subtotals(spark: SparkSession, source_dir: str) -> DataFrame:
    return demand.sales_subtotals(_t(spark, source_dir))


def rolling_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return demand.rolling_top_products(_t(spark, source_dir))


def sales_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    return demand.sales_gaps(_t(spark, source_dir))


def similar_names(spark: SparkSession, source_dir: str) -> DataFrame:
    return name_variants.similar_names(_t(spark, source_dir))


def like_for_like_stores(spark: SparkSession, source_dir: str) -> DataFrame:
    return revisions.like_for_like_stores(_t(spark, source_dir))


# Loading, storing and exporting.
def ingest_tables(spark: SparkSession, source_dir: str, dest: str | None = None) -> DataFrame:
    return storage.ingest_tables(_t(spark, source_dir), dest or shared_dir(spark, "ingest_tables"))


def split_csv(spark: SparkSession, source_dir: str, dest: str | None = None) -> DataFrame:
    return storage.split_csv(_t(spark, source_dir).turnover, dest or shared_dir(spark, "split_csv"), chunk_rows=100_000)


def export_report_csv(spark: SparkSession, source_dir: str, dest: str | None = None) -> DataFrame:
    """Top store products as one CSV file with a header and row_id, read back."""
    report = rankings.top_store_products(_t(spark, source_dir))
    order = [F.col("units").desc_nulls_last(), F.col("product_name").asc_nulls_last()]
    return storage.export_ranked_csv(report, order, dest or shared_dir(spark, "export_report_csv"), EXPORT_SCHEMA)


def cluster_sales(spark: SparkSession, source_dir: str, dest: str | None = None) -> DataFrame:
    """Purged sales stored bucketed and sorted by product, read back."""
    t = _t(spark, source_dir)
    dest = dest or shared_dir(spark, "cluster_sales")
    table = f"sales_by_product_{zlib.crc32(source_dir.encode()):08x}"  # one table for each source
    return storage.cluster_sales(purge_service_sales(t.turnover, t.goods), table, dest)


def cluster_by_all_keys(spark: SparkSession, source_dir: str, dest: str | None = None) -> DataFrame:
    """Purged sales stored by branch, product and town, read back with their town and file."""
    t = _t(spark, source_dir)
    dest = dest or shared_dir(spark, "cluster_by_all_keys")
    return clustering.cluster_by_keys(purge_service_sales(t.turnover, t.goods), t.branches, dest).drop("branch_kind")


def number_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Purged sales with a gap-free row_id in time order."""
    t = _t(spark, source_dir)
    return storage.number_sales(purge_service_sales(t.turnover, t.goods))


def publish_classes(spark: SparkSession, source_dir: str, dest: str | None = None) -> DataFrame:
    classes = classification.classify_products(_t(spark, source_dir))
    dest = dest or shared_dir(spark, "publish_classes")
    return storage.publish_classes(classes, f"{dest}/csv", f"{dest}/table")


# Pipelines.
def run_all_reports(spark: SparkSession, source_dir: str, dest: str | None = None) -> DataFrame:
    return pipeline.run_all_reports(_t(spark, source_dir), dest or shared_dir(spark, "run_all_reports"))


def refresh_reports_after_feed(spark: SparkSession, source_dir: str, dest: str | None = None) -> DataFrame:
    return pipeline.refresh_reports_after_feed(
        _t(spark, source_dir), read_chunk_lines(spark, source_dir), dest or shared_dir(spark, "refresh_reports")
    )
