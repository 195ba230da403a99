"""Top-k, top-k per group and gap-free row numbers.

top_k plans as TakeOrderedAndProject: each task keeps its k best rows and
only those reach the final merge. top_k_per_group filters a row_number
window, which Spark turns into a partial window group limit before the
shuffle, so at most k rows per group and task move. with_row_id numbers a
whole table without a single-task window: it range-sorts, checkpoints the
sorted partitions, counts each, and adds per-partition offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kassa.operators.joins import join_dimension
from kassa.sources.tables import ensure_checkpoint_dir


def _order(measure: str, tiebreak: Sequence[str]) -> list[Column]:
    return [F.col(measure).desc_nulls_last()] + [F.col(t).asc_nulls_last() for t in tiebreak]


def top_k(df: DataFrame, measure: str, tiebreak: Sequence[str], k: int = 10) -> DataFrame:
    """The k largest rows by measure; ties broken by the tiebreak keys ascending, NULLs last."""
    return df.orderBy(*_order(measure, tiebreak)).limit(k)


def sort_descending(df: DataFrame, measure: str, tiebreak: Sequence[str]) -> DataFrame:
    return df.orderBy(*_order(measure, tiebreak))


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    measure: str,
    tiebreak: Sequence[str],
    k: int = 10,
    rank_col: str = "rank",
) -> DataFrame:
    """Per group, the k largest rows with their 1-based rank."""
    w = Window.partitionBy(*group).orderBy(*_order(measure, tiebreak))
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def with_row_id(
    df: DataFrame,
    order_by: Sequence[Column],
    name: str = "row_id",
    num_partitions: int | None = None,
) -> DataFrame:
    """Adds a gap-free 0-based position in the given (total) order.

    The order must be total (end it with a unique key) for the numbering to be
    deterministic. The sorted rows are checkpointed to the shared checkpoint
    folder so that counting and numbering see the same partitions, even after
    a lost executor; only one count per partition reaches the driver.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    ordered = df.repartitionByRange(num_partitions, *order_by) if num_partitions else df.orderBy(*order_by)
    ordered = ordered.sortWithinPartitions(*order_by)
    staged = ordered.checkpoint(eager=True)
    tagged = staged.select(
        "*",
        F.spark_partition_id().alias("_part"),
        (F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)).alias("_pos"),
    )
    counts = sorted(tuple(r) for r in tagged.groupBy("_part").agg(F.count(F.lit(1))).collect())
    starts, total = [], 0
    for part, n in counts:
        starts.append((part, total))
        total += n
    offsets = spark.createDataFrame(starts, "_part int, _offset long")
    numbered = join_dimension(tagged, offsets, on="_part", how="inner")
    return numbered.select(
        (F.col("_offset") + F.col("_pos")).cast("long").alias(name), *[F.col(c) for c in df.columns]
    )
