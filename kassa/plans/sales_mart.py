"""A stored daily sales mart by branch and product that is kept current day by day.

The mart is a table with one partition for each day of sale. A refresh compares the arrived sales
lines with the versions that the mart already knows, and finds the days on which lines were added, changed or
from which they moved away. Only these days are summed again and overwritten; all others keep their files.

What the mart knows is noted after its days are written. A refresh that stops halfway is therefore
repeated in full by the next one, and a second refresh with the same lines finds nothing to do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kassa.operators.joins import join_dimension, join_ids
from kassa.operators.purge import purge_service_sales
from kassa.plans.feed import FEED_SALES_CTE, VERSION_KEYS, apply_versions, good_lines, reduce_versions
from kassa.sources.commits import read_or_empty
from kassa.sources.tables import SALES_COLUMNS, SALES_SCHEMA, CHUNK_LINES_SCHEMA, stored

KEYS = ["sale_date", "branch_ref", "product_ref"]
MART_SCHEMA = T.StructType(
    [
        T.StructField("sale_date", T.DateType()),
        T.StructField("branch_ref", T.StringType()),
        T.StructField("product_ref", T.StringType()),
        T.StructField("n_lines", T.LongType()),
        T.StructField("units_sold", T.DoubleType()),
        T.StructField("units_returned", T.DoubleType()),
        T.StructField("amount_sold", T.DoubleType()),
    ]
)
VERSION_SCHEMA = T.StructType(
    [SALES_SCHEMA["id"], *[CHUNK_LINES_SCHEMA[c] for c in VERSION_KEYS], *[SALES_SCHEMA[c] for c in SALES_COLUMNS[1:]]]
)


def daily_sales(sales: DataFrame) -> DataFrame:
    """The rows of the mart for sales that are already purged. Each day is one task's, so that it can be written at once."""
    tasks = int(sales.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # a fixed number, so that many small days are not left to one task
    sold = F.col("quantity") > 0

    def total(value: Column, when: Column) -> Column:
        return F.coalesce(F.sum(F.when(when, value)), F.lit(0.0))

    days = sales.select(F.to_date("sold_at").alias("sale_date"), "branch_ref", "product_ref", "quantity", "amount").repartition(tasks, "sale_date")
    return days.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("n_lines"),
        total(F.col("quantity"), sold).alias("units_sold"),
        total(-F.col("quantity"), F.col("quantity") < 0).alias("units_returned"),
        F.round(total(F.col("amount"), sold), 2).alias("amount_sold"),
    )


def read_mart(spark: SparkSession, dest: str) -> DataFrame:
    """The mart as of its last refresh."""
    # A day that lost its last line keeps one row without lines, as it can't be overwritten with nothing.
    return spark.read.schema(MART_SCHEMA).parquet(f"{dest}/days").where("n_lines > 0").select(*MART_SCHEMA.names)


def _write_days(rows: DataFrame, dest: str) -> None:
    """Replaces the days that rows has, and no others."""
    days = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    days.partitionBy("sale_date").parquet(f"{dest}/days")


def build_mart(history: DataFrame, goods: DataFrame, dest: str) -> DataFrame:
    """Stores the mart of the sales history in a folder that holds none yet."""
    _write_days(daily_sales(purge_service_sales(history, goods)), dest)
    return read_mart(history.sparkSession, dest)


def _on_days(days: list, day: Column) -> Column:
    """Whether a day is among the days, of which one may be NULL. A plain list, so that it prunes files and partitions."""
    known = [d for d in days if d is not None]
    return day.isin(known) | day.isNull() if None in days else day.isin(known)


def refresh_mart(history: DataFrame, lines: DataFrame, goods: DataFrame, dest: str) -> list:
    """Brings the mart up to date with raw sales file lines and returns the days that were summed again.

    lines may hold new files only, or old ones as well. history and goods are those that the mart was built from.
    """
    spark = history.sparkSession
    known = read_or_empty(spark, f"{dest}/known", VERSION_SCHEMA)
    arrived = stored(reduce_versions(good_lines(lines)), "arrived-versions")
    versions = stored(reduce_versions(known.unionByName(arrived)), "all-versions")
    changed = stored(versions.join(known.select("id", *[F.col(c).alias(f"known_{c}") for c in VERSION_KEYS]), "id", "left").where(
        " or ".join(f"not {c} <=> known_{c}" for c in VERSION_KEYS)
    ).select("id", "sold_at"), "changed-lines")

    ids = changed.select("id")
    before = reduce_versions(known).select("id", "sold_at")
    first = join_ids(history.select("id", "sold_at"), ids, "left_semi")
    moved_from = join_dimension(before, ids, "id", "left_semi").unionByName(first.join(before, "id", "left_anti"))
    dates = moved_from.select("sold_at").union(changed.select("sold_at")).select(F.to_date("sold_at").alias("day"))
    days = [r["day"] for r in dates.distinct().collect()]  # a row for each day of the calendar at most
    if not days:
        return []

    touched = _on_days(days, F.to_date("sold_at"))
    sales = apply_versions(history.where(touched), versions, goods).where(touched)
    empty = spark.createDataFrame([(d, None, None, 0, 0.0, 0.0, 0.0) for d in days], MART_SCHEMA).coalesce(1)
    _write_days(daily_sales(sales).unionByName(empty), dest)
    new = versions.join(ids, "id", "left_semi")
    new.write.mode("append").parquet(f"{dest}/known")
    return sorted(days, key=lambda d: (d is None, d))


REFRESH_SALES_MART_SQL = f"""
WITH {FEED_SALES_CTE}
SELECT CAST(sold_at AS DATE) AS sale_date, branch_ref, product_ref, count(*) AS n_lines,
       coalesce(sum(quantity) FILTER (WHERE quantity > 0), 0.0) AS units_sold,
       coalesce(-sum(quantity) FILTER (WHERE quantity < 0), 0.0) AS units_returned,
       round(coalesce(sum(amount) FILTER (WHERE quantity > 0), 0.0), 2) AS amount_sold
FROM feed_sales GROUP BY 1, 2, 3
"""
