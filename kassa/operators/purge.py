"""Service products and the purge of their sales.

Delivery and freight services are goods whose name, lower-cased, contains a
service keyword. The load removes them and every sale of them. Sales of
products unknown to goods stay, so the purge is an anti-join against the
service keys only, never an inner join to goods.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassa.functions.expressions import SERVICE_KEYWORDS, is_service_name
from kassa.operators.joins import BROADCAST_MAX_ROWS, join_dimension


def service_products(goods: DataFrame, keywords: Iterable[str] = SERVICE_KEYWORDS) -> DataFrame:
    """Goods rows that are delivery or freight services: product_ref, product_name."""
    return goods.where(is_service_name("product_name", tuple(keywords))).select(
        "product_ref", "product_name"
    )


def service_refs(goods: DataFrame, keywords: Iterable[str] = SERVICE_KEYWORDS) -> DataFrame:
    return service_products(goods, keywords).select("product_ref")


def purge_service_products(goods: DataFrame, keywords: Iterable[str] = SERVICE_KEYWORDS) -> DataFrame:
    """Goods without service products; NULL names are kept."""
    return goods.where(~is_service_name("product_name", tuple(keywords)))


def goods_only(goods: DataFrame, keywords: Iterable[str] = SERVICE_KEYWORDS) -> DataFrame:
    """Named goods that are not services; NULL names are dropped (the classification rule)."""
    return goods.where(F.col("product_name").isNotNull() & ~is_service_name("product_name", tuple(keywords)))


def purge_service_sales(
    sales: DataFrame,
    goods: DataFrame,
    keywords: Iterable[str] = SERVICE_KEYWORDS,
    max_broadcast_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Sales without the sales of service products, judged on the unpurged goods.

    Works on any frame with a product_ref column, so reports can purge after
    pre-aggregating by product. The service keys are broadcast when a bounded
    count proves them small; otherwise this is a shuffled anti-join with the
    hot products split off.
    """
    refs = service_refs(goods, keywords)
    kept = join_dimension(sales, refs, "product_ref", "left_anti", max_broadcast_rows, split_hot_keys=True)
    return kept.select(*sales.columns)


def purged_sales(
    sales: DataFrame,
    goods: DataFrame,
    keywords: Iterable[str] = SERVICE_KEYWORDS,
    max_broadcast_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """The sales rows that the purge deletes (all quantities)."""
    refs = service_refs(goods, keywords)
    hit = join_dimension(sales, refs, "product_ref", "left_semi", max_broadcast_rows, split_hot_keys=True)
    return hit.select(*sales.columns)
