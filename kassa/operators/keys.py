"""Primary-key checks.

Parquet and CSV enforce no keys, so the load checks them itself: one
aggregate per key, keeping NULL keys and keys seen more than once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values that are NULL (any part) or occur on more than one row, with their row count n."""
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    return counted.where(any_null | (F.col("n") > 1))


def key_faults(df: DataFrame, key: str) -> DataFrame:
    """n, with a row or more if the key is NULL or repeated anywhere and none otherwise; key_violations tells where.

    Whole numbers are not counted one by one: each 64 neighbours are one row with a bit for each that
    occurs, and a number that is repeated leaves fewer bits than rows.
    """
    if df.schema[key].dataType != T.LongType():
        return key_violations(df, [key]).select("n")
    bit = F.expr(f"shiftleft(1L, cast(pmod({key}, 64) as int))")
    words = df.groupBy(F.shiftright(key, 6).alias("word")).agg(F.count(F.lit(1)).alias("n"), F.bit_or(bit).alias("bits"))
    return words.where(F.col("word").isNull() | (F.col("n") > F.bit_count("bits"))).select("n")
