"""Sums of units sold.

Every measure is the sum of quantity over positive sales. Aggregations run as
a partial (map-side) hash aggregate followed by one shuffle on the group key,
so a hot branch or product collapses to one row per task before it moves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kassa.functions.expressions import SERVICE_KEYWORDS, hour_of_day, iso_weekday, positive
from kassa.operators.joins import BROADCAST_MAX_ROWS, row_count_at_most
from kassa.operators.purge import service_refs


def units_by(df: DataFrame, *keys: str | Column, measure: str = "quantity", name: str = "units") -> DataFrame:
    """Sum of a measure per key; NULL keys form their own group."""
    return df.groupBy(*keys).agg(F.sum(measure).alias(name))


def positive_sales(sales: DataFrame) -> DataFrame:
    """Keeps quantity > 0; negative, zero and NULL quantities drop."""
    return sales.where(positive("quantity"))


def purged_units_by(
    sales: DataFrame,
    goods: DataFrame,
    keys: dict[str, Column],
    keywords: tuple[str, ...] = SERVICE_KEYWORDS,
    max_broadcast_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Positive units per key over sales that are not of a service product.

    When the service keys are proven small they are broadcast and the purge
    runs row by row inside the scan stage. Otherwise the sales are first
    summed per key and product, so the shuffled anti-join sees one row per
    group and product instead of every sale of a hot product.
    """
    refs = service_refs(goods, keywords)
    rows = positive_sales(sales)
    names = list(keys)
    if row_count_at_most(refs, max_broadcast_rows):
        kept = rows.join(F.broadcast(refs), on="product_ref", how="left_anti")
        return units_by(kept.select(*[c.alias(n) for n, c in keys.items()], "quantity"), *names)
    by_product = dict(keys)
    by_product.setdefault("product_ref", F.col("product_ref"))
    pre = units_by(rows.select(*[c.alias(n) for n, c in by_product.items()], "quantity"), *by_product)
    kept = pre.join(refs, on="product_ref", how="left_anti")
    if "product_ref" in keys:
        return kept.select(*names, "units")
    return units_by(kept, *names, measure="units")


def regroup(cells: DataFrame, key: str) -> DataFrame:
    """Re-aggregates the hour-weekday grid to one of its keys; the NULL cell drops."""
    return cells.where(F.col(key).isNotNull()).groupBy(key).agg(F.sum("units").alias("units"))
