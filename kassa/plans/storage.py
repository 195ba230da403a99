"""Loading, exporting and storing tables.

ingest_tables checks the four primary keys before writing anything, then
stores the purged tables; a bad key fails the job and replaces nothing, and the
four tables are replaced together. append_file adds one further file to a stored table.
split_csv rewrites sales as headerless CSV files of bounded row count and
reads them back by position. cluster_sales stores sales bucketed and sorted
by product so later joins and sums by product skip the shuffle.
number_sales and publish_classes number rows gap-free without a single-task
window. Every write overwrites, so a rerun leaves the same tables.
"""

from __future__ import annotations

import math
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kassa.operators.joins import join_dimension
from kassa.operators.keys import key_faults
from kassa.operators.purge import purge_service_products, purge_service_sales
from kassa.operators.ranking import with_row_id
from kassa.plans.audits import TABLE_KEYS, dimension_key_check
from kassa.sources.commits import commit, new_folder, read_committed
from kassa.sources.csv import read_csv, scan_csv_extract, write_csv
from kassa.sources.tables import EXTRACT_OPTIONS, SALES_SCHEMA, SCHEMAS, Tables, read_tables


class KeyViolationError(ValueError):
    """An extract has a NULL or repeated primary key."""


def check_keys(t: Tables) -> None:
    """Raises KeyViolationError naming the NULL or repeated keys found; they are only looked for if there are any."""
    if reduce(DataFrame.unionAll, (key_faults(getattr(t, name), key) for name, key in TABLE_KEYS.items())).isEmpty():
        return
    sample = dimension_key_check(t).limit(12).collect()
    if sample:
        found = ", ".join(
            f"{r['table_name']}.{TABLE_KEYS[r['table_name']]}={r['key_value']!r} x{r['n']}" for r in sample
        )
        raise KeyViolationError("primary key violations; nothing was replaced: " + found)


def clean_tables(t: Tables) -> Tables:
    """Towns and branches unchanged; goods and sales purged (sales judged on the unpurged goods)."""
    return Tables(
        towns=t.towns,
        goods=purge_service_products(t.goods),
        branches=t.branches,
        turnover=purge_service_sales(t.turnover, t.goods),
    )


def ingest_tables(t: Tables, dest: str) -> DataFrame:
    """Checks keys, purges and stores the four tables as Parquet under dest.

    Returns table_name, row_count of the stored tables. dest can then be the source_dir of any report.
    """
    check_keys(t)
    replace_tables(clean_tables(t), dest)
    return stored_manifest(t.towns.sparkSession, dest)


def replace_tables(t: Tables, dest: str) -> None:
    """Stores the four tables under dest; readers see all of the old tables until all new ones are written."""
    folder = new_folder("load")
    for name in TABLE_KEYS:
        getattr(t, name).write.options(**EXTRACT_OPTIONS).parquet(f"{dest}/{folder}/{name}.parquet")
    commit(t.towns.sparkSession, dest, folder, TABLE_KEYS, replaces=True)


class BadValueError(ValueError):
    """An extract holds a value that does not parse as its column's type."""


class AppendResult(NamedTuple):
    """What became of one file: why it was refused (None if it was loaded), its rows, and the table's rows after it."""

    refused: str | None
    file_rows: int
    table_rows: int


def append_file(spark: SparkSession, csv_path: str, name: str, dest: str) -> AppendResult:
    """Adds a headerless CSV file, or folder of part files, to the stored table of that name under dest.

    The file is loaded whole or not at all: it is refused if a value doesn't fit its column's type, or if a key
    is NULL, repeated in the file or stored already. Rows that are stored already are neither read (but for
    keys within the range of the new ones) nor written again. The table may be one that ingest_tables
    or load_chunks has stored, or a new one. Nothing is purged.
    """
    schema, key = SCHEMAS[name], TABLE_KEYS[name]
    table = read_committed(spark, dest, name, schema)
    rows, bad = scan_csv_extract(spark, csv_path, schema, header=False, multi_line=True, missing=())
    n_rows, least, greatest = rows.agg(F.count(F.lit(1)), F.min(key), F.max(key)).first()
    refused = None
    if any(bad.first()):
        refused = "values that do not parse"
    elif not key_faults(rows, key).isEmpty():
        refused = f"{key} is NULL or repeated"
    elif not join_dimension(table.select(key).where(F.col(key).between(least, greatest)), rows.select(key), key, "left_semi").isEmpty():
        refused = f"{key} is stored already"
    elif n_rows:
        folder = new_folder("append")
        rows.write.options(**EXTRACT_OPTIONS).parquet(f"{dest}/{folder}/{name}.parquet")
        commit(spark, dest, folder, [name], replaces=False)
        table = read_committed(spark, dest, name, schema)
    return AppendResult(refused, n_rows, table.count())


# CSV file of each extract, and whether its quoted fields may hold line breaks.
CSV_FILES = {
    "towns": ("t_cities.csv", True),
    "goods": ("t_products.csv", True),
    "branches": ("t_branches.csv", True),
    "turnover": ("t_sales.csv", False),
}


def ingest_csv_extracts(spark: SparkSession, csv_dir: str, dest: str) -> DataFrame:
    """Loads the four extracts from UTF-8 CSV files with a header, then ingests them like ingest_tables.

    Each extract is a CSV file or a folder of part files named as in
    CSV_FILES. Columns bind by position to the declared schemas. Every value is checked
    before anything is stored: a value that does not parse, or a NULL or
    repeated key, fails the load and replaces nothing. Dimension files may
    hold quoted line breaks; the sales file is read splittable.
    """
    paths = {name: f"{csv_dir.rstrip('/')}/{file_name}" for name, (file_name, _) in CSV_FILES.items()}
    typed = {}
    for name, path in paths.items():
        typed[name] = scan_csv_extract(spark, path, SCHEMAS[name], multi_line=CSV_FILES[name][1])
    return ingest_tables(_checked(typed), dest)


def _checked(scanned: dict[str, tuple[DataFrame, DataFrame]]) -> Tables:
    """The scanned tables; raises BadValueError if any has values that do not parse."""
    bad = {f"{name}.{col[4:]}": n for name, (_, counts) in scanned.items() for col, n in counts.first().asDict().items()}
    if any(bad.values()):
        found = ", ".join(f"{col} x{n}" for col, n in bad.items() if n)
        raise BadValueError("values that do not parse; nothing was replaced: " + found)
    return Tables(**{name: rows for name, (rows, _) in scanned.items()})


def load_chunks(spark: SparkSession, csv_dir: str, dest: str) -> DataFrame:
    """Loads headerless CSV files as split_csv writes them, a folder for each of the four tables, into stored tables.

    Columns bind by position and every row is kept as it is: only an unquoted empty field is NULL,
    and nothing is purged. All values and keys are checked before any table is replaced. As the files hold
    a bounded number of rows, each can be read whole and texts may hold line breaks. Returns
    the rows of all stored tables, with table_name; columns that a table lacks are NULL.
    """
    scanned = {
        name: scan_csv_extract(spark, f"{csv_dir.rstrip('/')}/{name}", SCHEMAS[name], header=False, multi_line=True, missing=())
        for name in TABLE_KEYS
    }
    t = _checked(scanned)
    check_keys(t)
    replace_tables(t, dest)
    return stacked(read_tables(spark, dest))


def stacked(t: Tables) -> DataFrame:
    """The rows of all four tables in one frame: table_name and every column of any of them."""
    first, *others = (getattr(t, name).select(F.lit(name).alias("table_name"), "*") for name in TABLE_KEYS)
    for rows in others:
        first = first.unionByName(rows, allowMissingColumns=True)
    columns = ["id", "city_ref", "city_name", "product_ref", "product_name", "branch_ref", "branch_name", "short_name", "region"]
    return first.select("table_name", *columns, "sold_at", "quantity", "amount")


def stored_manifest(spark: SparkSession, dest: str) -> DataFrame:
    stored = read_tables(spark, dest)
    rows = [(name, getattr(stored, name).count()) for name in TABLE_KEYS]
    return spark.createDataFrame(rows, "table_name string, row_count long")


def split_csv(sales: DataFrame, dest: str, chunk_rows: int = 100_000) -> DataFrame:
    """Writes sales as headerless CSV files of at most chunk_rows lines and reads them back by position."""
    write_csv(sales, dest, header=False, max_rows_per_file=chunk_rows)
    return read_csv(sales.sparkSession, dest, SALES_SCHEMA, header=False, multi_line=True)  # references may hold line breaks


def export_ranked_csv(report: DataFrame, order: list, dest: str, schema: T.StructType) -> DataFrame:
    """Writes a small ranked report as one CSV file with a header and a leading row_id; reads it back.

    Meant for bounded reports (a top-k), so numbering in one window is fine.
    """
    from pyspark.sql import Window

    numbered = report.select(
        (F.row_number().over(Window.orderBy(*order)) - 1).cast("int").alias("row_id"), *report.columns
    )
    write_csv(numbered.coalesce(1), dest, header=True)
    return read_csv(report.sparkSession, dest, schema, header=True, multi_line=True)  # names may hold line breaks


# Sales in one bucket, about, and the files that each bucket is dealt over, so that no task writes all of a hot product.
BUCKET_ROWS = 5_000_000
BUCKET_FILES = 4


def cluster_sales(sales: DataFrame, table: str, path: str, buckets: int | None = None) -> DataFrame:
    """Stores sales bucketed and sorted by product_ref as an external table at path; returns it read back.

    The number of buckets follows the number of sales, and each bucket has BUCKET_FILES files at most.
    """
    spark = sales.sparkSession
    n = buckets or max(8, math.ceil(sales.count() / BUCKET_ROWS))
    bucket, share = F.pmod(F.hash("product_ref"), F.lit(n)), F.pmod(F.xxhash64("id"), F.lit(BUCKET_FILES))
    (
        sales.repartition(n * BUCKET_FILES, bucket, share)
        .write.mode("overwrite")
        .bucketBy(n, "product_ref")
        .sortBy("product_ref")
        .option("path", path)
        .format("parquet")
        .saveAsTable(table)
    )
    return spark.table(table)


def number_sales(sales: DataFrame) -> DataFrame:
    """row_id in order of sold_at (NULL last) then id, plus the six sales columns."""
    return with_row_id(sales, [F.col("sold_at").asc_nulls_last(), F.col("id").asc()])


def publish_classes(classes: DataFrame, csv_dest: str, table_path: str) -> DataFrame:
    """Numbers classes by product_ref, writes them as CSV with a header and as a Parquet table; returns the table."""
    numbered = with_row_id(classes.select("product_ref", "product_class"), [F.col("product_ref").asc()], name="id")
    numbered = numbered.select(F.col("id").cast("int").alias("id"), "product_ref", "product_class")
    numbered.write.mode("overwrite").parquet(table_path)
    stored = classes.sparkSession.read.parquet(table_path)
    write_csv(stored, csv_dest, header=True)
    return stored


# Reference SQL (DuckDB): the rows these jobs must store or read back.
LOAD_CHUNKS_SQL = """
SELECT table_name, id, city_ref, city_name, product_ref, product_name, branch_ref, branch_name, short_name, region,
       sold_at, quantity, amount
FROM (
  SELECT 'towns' AS table_name, * FROM towns
  UNION ALL BY NAME SELECT 'goods' AS table_name, * FROM goods
  UNION ALL BY NAME SELECT 'branches' AS table_name, * FROM branches
  UNION ALL BY NAME SELECT 'turnover' AS table_name, * FROM turnover
)
"""

NUMBER_SALES_SQL = """
WITH services AS (
  SELECT product_ref FROM goods
  WHERE contains(lower(product_name), 'доставка') OR contains(lower(product_name), 'грузов')
)
SELECT CAST(row_number() OVER (ORDER BY sold_at ASC NULLS LAST, id ASC) - 1 AS BIGINT) AS row_id, t.*
FROM turnover t WHERE NOT EXISTS (SELECT 1 FROM services s WHERE s.product_ref = t.product_ref)
"""

CLUSTER_SALES_SQL = """
WITH services AS (
  SELECT product_ref FROM goods
  WHERE contains(lower(product_name), 'доставка') OR contains(lower(product_name), 'грузов')
)
SELECT t.* FROM turnover t WHERE NOT EXISTS (SELECT 1 FROM services s WHERE s.product_ref = t.product_ref)
"""

SPLIT_CSV_SQL = "SELECT * FROM turnover"

INGEST_TABLES_SQL = """
WITH services AS (
  SELECT product_ref FROM goods
  WHERE contains(lower(product_name), 'доставка') OR contains(lower(product_name), 'грузов')
)
SELECT 'towns' AS table_name, count(*) AS row_count FROM towns
UNION ALL SELECT 'goods', count(*) FROM goods g WHERE NOT EXISTS (SELECT 1 FROM services s WHERE s.product_ref = g.product_ref)
UNION ALL SELECT 'branches', count(*) FROM branches
UNION ALL SELECT 'turnover', count(*) FROM turnover t WHERE NOT EXISTS (SELECT 1 FROM services s WHERE s.product_ref = t.product_ref)
"""
