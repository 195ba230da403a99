"""Tables that are replaced together, or grow file by file, without a reader ever seeing half a change.

Rows are written to a new folder below the tables' root first. Then one line per table, all in one
small file, lists the folder as committed. Readers take the committed folders only, so a write that
fails or stops halfway leaves the tables as they were. One writer at a time is assumed.

Folders of replaced tables stay, for readers that still use them, until their owner deletes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMIT_SCHEMA = "number long, table_name string, folder string, replaces boolean"


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The Parquet table at path, or one without rows if there is none yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def new_folder(kind: str) -> str:
    """The name of a folder that no earlier write has used."""
    return f"{kind}-{uuid.uuid4().hex[:12]}"


def commit(spark: SparkSession, root: str, folder: str, names: Iterable[str], replaces: bool) -> None:
    """Makes the tables written as root/folder/<name>.parquet current, in place of earlier rows or beside them."""
    last = read_or_empty(spark, f"{root}/commits", COMMIT_SCHEMA).agg(F.max("number")).first()[0]
    number = 0 if last is None else last + 1
    lines = spark.createDataFrame([(number, name, folder, replaces) for name in names], COMMIT_SCHEMA)
    lines.coalesce(1).write.mode("append").parquet(f"{root}/commits")


def committed_folders(spark: SparkSession, root: str) -> dict[str, list[str]]:
    """The Parquet folders that hold the current rows of each table; without any commit, an empty dict."""
    root = root.rstrip("/")
    current: dict[str, list[str]] = {}
    for c in sorted(read_or_empty(spark, f"{root}/commits", COMMIT_SCHEMA).collect()):  # a line for each load or file
        path = f"{root}/{c['folder']}/{c['table_name']}.parquet"
        current[c["table_name"]] = [path] if c["replaces"] else current.get(c["table_name"], []) + [path]
    return current


def read_committed(spark: SparkSession, root: str, name: str, schema: T.StructType) -> DataFrame:
    """The current rows of one table, none if nothing was committed to it."""
    folders = committed_folders(spark, root).get(name)
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)
