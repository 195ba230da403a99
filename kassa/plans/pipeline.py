"""End-to-end pipelines: ingest then every report, and refresh after the feed.

Each report is written as a Parquet table under dest/reports/<name>; the
manifest lists every stored report with its row count, read back from what
was stored. The sales are scanned three times: for the hour-weekday grid, from which
the time reports derive, and for the units per branch and per product behind all others.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.operators.aggregations import positive_sales, units_by
from kassa.operators.joins import join_dimension
from kassa.operators.purge import purge_service_products, purge_service_sales
from kassa.plans import classification, feed, rankings, storage, time_profile
from kassa.sources.tables import Tables, read_tables, stored

# The reports a full run stores, in run order.
REPORT_NAMES = (
    "top_stores",
    "top_warehouses",
    "top_warehouse_products",
    "top_store_products",
    "top_cities",
    "peak_slots",
    "hour_ranking",
    "weekday_ranking",
    "weekday_hour_series",
    "hour_series",
    "weekday_series",
    "classify_products",
)


def branch_units(sales: DataFrame) -> DataFrame:
    """Units per branch as sales of no product, to stand in for purged sales in rankings of branches."""
    sums = units_by(positive_sales(sales), "branch_ref", name="quantity")
    return sums.withColumn("product_ref", F.lit(None).cast("string"))


def product_units(sales: DataFrame, branches: DataFrame) -> DataFrame:
    """Units per product, apart for the kinds of branches: in_stores, in_warehouses, product_ref, units.

    There are a few rows for each product, where sums per branch and product would be nearly as many as the sales.
    """
    kinds = rankings.kinds_of_branches(branches)
    placed = join_dimension(positive_sales(sales), kinds, "branch_ref", "left", split_hot_keys=True)
    return units_by(placed, "in_stores", "in_warehouses", "product_ref")


def report_builders(t: Tables, products: DataFrame, cells: DataFrame) -> dict[str, Callable[[], DataFrame]]:
    """The reports from branch_units (the sales in t), product_units and the hour-weekday grid."""
    return {
        "top_stores": lambda: rankings.top_stores(t),
        "top_warehouses": lambda: rankings.top_warehouses(t),
        "top_warehouse_products": lambda: rankings.top_product_names(products.where("in_warehouses"), t.goods),
        "top_store_products": lambda: rankings.top_product_names(products.where("in_stores"), t.goods),
        "top_cities": lambda: rankings.top_cities(t),
        "peak_slots": lambda: time_profile.peak_slots(t, cells=cells),
        "hour_ranking": lambda: time_profile.hour_ranking(t, cells=cells),
        "weekday_ranking": lambda: time_profile.weekday_ranking(t, cells=cells),
        "weekday_hour_series": lambda: time_profile.weekday_hour_series(t, cells=cells),
        "hour_series": lambda: time_profile.hour_series(t, cells=cells),
        "weekday_series": lambda: time_profile.weekday_series(t, cells=cells),
        "classify_products": lambda: classification.classify_totals(units_by(products, "product_ref", measure="units"), t.goods),
    }


def store_reports(t: Tables, dest: str, parallel: int = 4) -> DataFrame:
    """Runs and stores every report over t; returns the manifest (report, n_rows).

    The reports are independent jobs, so up to `parallel` of them are
    submitted at once and share the cluster; each is written, then counted
    from what was stored.
    """
    spark = t.turnover.sparkSession
    purged = purge_service_sales(t.turnover, t.goods)
    summed = t.with_sales(stored(branch_units(purged), "branch-units"))
    products = stored(product_units(purged, t.branches), "product-units")
    cells = time_profile.units_by_hour_weekday(t).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        builders = report_builders(summed, products, cells)

        def store(name: str) -> tuple[str, int]:
            path = f"{dest}/reports/{name}"
            builders[name]().write.mode("overwrite").parquet(path)
            return name, spark.read.parquet(path).count()

        with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
            rows = list(pool.map(store, REPORT_NAMES))
    finally:
        cells.unpersist()
    return spark.createDataFrame(rows, "report string, n_rows long")


def run_all_reports(t: Tables, dest: str) -> DataFrame:
    """Ingests t into dest/tables, stores every report over the clean tables and publishes the classes."""
    spark = t.turnover.sparkSession
    storage.ingest_tables(t, f"{dest}/tables")
    clean = read_tables(spark, f"{dest}/tables")
    manifest = store_reports(clean, dest)
    classes = spark.read.parquet(f"{dest}/reports/classify_products")
    storage.publish_classes(classes, f"{dest}/classes_csv", f"{dest}/classes")
    return manifest


def refresh_reports_after_feed(t: Tables, lines: DataFrame, dest: str) -> DataFrame:
    """Merges the feed into the sales, stores the merged table, reruns and stores every report."""
    spark = t.turnover.sparkSession
    merged = feed.merge_feed(t.turnover, lines, t.goods)
    merged.write.mode("overwrite").option("compression", "zstd").parquet(f"{dest}/sales")
    sales = spark.read.parquet(f"{dest}/sales")
    updated = Tables(towns=t.towns, goods=purge_service_products(t.goods), branches=t.branches, turnover=sales)
    return store_reports(updated, dest)


def class_changes_after_feed(t: Tables, lines: DataFrame) -> DataFrame:
    """Products whose class differs before and after the feed: product_ref, class_before, class_after."""
    before = classification.classify_products(t).withColumnRenamed("product_class", "class_before")
    merged = feed.merge_feed(t.turnover, lines, t.goods)
    after = classification.classify_products(t.with_sales(merged)).withColumnRenamed("product_class", "class_after")
    both = before.join(after, "product_ref", "full_outer")
    return both.where(~F.col("class_before").eqNullSafe(F.col("class_after"))).select(
        "product_ref", "class_before", "class_after"
    )


def _manifest_sql(sales: str = "turnover") -> str:
    r, tp = rankings, time_profile
    sql = {
        "top_stores": r.TOP_STORES_SQL,
        "top_warehouses": r.TOP_WAREHOUSES_SQL,
        "top_warehouse_products": r.TOP_WAREHOUSE_PRODUCTS_SQL,
        "top_store_products": r.TOP_STORE_PRODUCTS_SQL,
        "top_cities": r.TOP_CITIES_SQL,
        "peak_slots": tp.PEAK_SLOTS_SQL,
        "hour_ranking": tp.HOUR_RANKING_SQL,
        "weekday_ranking": tp.WEEKDAY_RANKING_SQL,
        "weekday_hour_series": tp.WEEKDAY_HOUR_SERIES_SQL,
        "hour_series": tp.HOUR_SERIES_SQL,
        "weekday_series": tp.WEEKDAY_SERIES_SQL,
        "classify_products": classification.CLASSIFY_PRODUCTS_SQL,
    }
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS report, count(*) AS n_rows FROM ({sql[name].replace('FROM turnover ', f'FROM {sales} ')})"
        for name in REPORT_NAMES
    )


# Reference SQL (DuckDB): the manifest of a full run, one row count per stored report.
REPORT_MANIFEST_SQL = _manifest_sql()

# Reference SQL (DuckDB): the manifest after the feed, every report over the merged sales.
REFRESH_MANIFEST_SQL = f"WITH {feed.FEED_SALES_CTE}\n" + _manifest_sql("feed_sales")
