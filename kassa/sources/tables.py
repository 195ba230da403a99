"""Readers for the retail extracts and the shared work folder.

The extracts are Parquet tables named after their content: towns, goods,
branches, turnover (the sales history) and turnover_chunks (raw lines of
sales files that arrive later). Readers only declare scans; the optimizer
prunes columns and pushes filters into them.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from kassa.sources.commits import committed_folders

TOWNS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("city_ref", T.StringType()),
        T.StructField("city_name", T.StringType()),
    ]
)
GOODS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("product_ref", T.StringType()),
        T.StructField("product_name", T.StringType()),
    ]
)
BRANCHES_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("branch_ref", T.StringType()),
        T.StructField("branch_name", T.StringType()),
        T.StructField("city_ref", T.StringType()),
        T.StructField("short_name", T.StringType()),
        T.StructField("region", T.StringType()),
    ]
)
SALES_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("sold_at", T.TimestampNTZType()),
        T.StructField("branch_ref", T.StringType()),
        T.StructField("product_ref", T.StringType()),
        T.StructField("quantity", T.DoubleType()),
        T.StructField("amount", T.DoubleType()),
    ]
)
CHUNK_LINES_SCHEMA = T.StructType(
    [
        T.StructField("chunk", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("id", T.StringType()),
        T.StructField("sold_at", T.StringType()),
        T.StructField("branch_ref", T.StringType()),
        T.StructField("product_ref", T.StringType()),
        T.StructField("quantity", T.StringType()),
        T.StructField("amount", T.StringType()),
    ]
)

PRICES_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("product_ref", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("valid_from", T.TimestampNTZType()),
        T.StructField("unit_cost", T.DoubleType()),
    ]
)

SCHEMAS = {
    "towns": TOWNS_SCHEMA,
    "goods": GOODS_SCHEMA,
    "branches": BRANCHES_SCHEMA,
    "turnover": SALES_SCHEMA,
    "turnover_chunks": CHUNK_LINES_SCHEMA,
    "purchase_prices": PRICES_SCHEMA,
}

SALES_COLUMNS = [f.name for f in SALES_SCHEMA.fields]

# How the extracts are written as Parquet. Sales repeat the references of products and branches: a dictionary of up
# to 64 MB a file holds some 1.5 million of them, where the default of 1 MB would write most sales' references in full.
EXTRACT_OPTIONS = {"compression": "zstd", "parquet.dictionary.page.size": str(64 * 2**20)}


class Tables(NamedTuple):
    """The four extracts every report reads."""

    towns: DataFrame
    goods: DataFrame
    branches: DataFrame
    turnover: DataFrame

    def with_sales(self, sales: DataFrame) -> "Tables":
        return self._replace(turnover=sales)


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Reads one Parquet extract with its declared schema (no footer inference, columns by name)."""
    path = f"{source_dir.rstrip('/')}/{name}.parquet"
    schema = SCHEMAS.get(name)
    if schema is None:
        return spark.read.parquet(path)
    return spark.read.schema(schema).parquet(path)


def read_tables(spark: SparkSession, source_dir: str) -> Tables:
    """The four extracts, from a folder of plain Parquet tables or from one that a load has committed."""
    folders = committed_folders(spark, source_dir)

    def rows(name: str) -> DataFrame:
        if name in folders:
            return spark.read.schema(SCHEMAS[name]).parquet(*folders[name])
        return read_table(spark, source_dir, name)

    return Tables(*[rows(name) for name in Tables._fields])


def read_chunk_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "turnover_chunks")


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A fresh folder for this run under the cluster's shared checkpoint folder.

    The base is the session's spark.checkpoint.dir (or the context's checkpoint
    dir). Only a local-mode session without one gets a private temporary base.
    """
    base = checkpoint_base(spark)
    name = "-".join(p.strip("/").replace("/", "-") for p in parts if p) or "run"
    return f"{base.rstrip('/')}/kassa/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str, **options: str) -> DataFrame:
    """df written once to a fresh shared folder and read back, so that all later uses see the same values."""
    path = shared_dir(df.sparkSession, name)
    df.write.options(**{"compression": "zstd", **options}).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpoint_base(spark: SparkSession) -> str:
    """The shared checkpoint folder: spark.checkpoint.dir, else the context's checkpoint dir.

    A local-mode session with neither gets a private temporary folder as its
    checkpoint dir; on a cluster the setting is required.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if not base and jdir.isDefined():
        base = jdir.get()
    if not base:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; a cluster run needs a shared folder for"
                " checkpoints and intermediate tables"
            )
        base = tempfile.mkdtemp(prefix="kassa-")
    if not jdir.isDefined():
        if base.startswith("/"):
            os.makedirs(base, exist_ok=True)
        spark.sparkContext.setCheckpointDir(base)
    return base


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Makes sure Dataset.checkpoint() has a reliable folder to write to."""
    checkpoint_base(spark)
