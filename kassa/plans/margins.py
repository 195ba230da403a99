"""Revenue and margin, each sale costed at the purchase price in force when it was made."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kassa.operators.aggregations import positive_sales
from kassa.operators.joins import join_dimension
from kassa.operators.purge import purge_service_sales
from kassa.plans.revisions import month_of
from kassa.sources.tables import Tables


def price_histories(prices: DataFrame) -> DataFrame:
    """One row for each product: its price versions in order, of equal times only the latest statement."""
    stated = prices.where(F.col("product_ref").isNotNull() & F.col("valid_from").isNotNull())
    latest = stated.groupBy("product_ref", "valid_from").agg(F.max(F.struct("id", "category", "unit_cost")).alias("p"))
    version = F.struct("valid_from", "p.category", "p.unit_cost")
    return latest.groupBy("product_ref").agg(F.array_sort(F.collect_list(version)).alias("versions"))


def with_price(sales: DataFrame, prices: DataFrame) -> DataFrame:
    """sales with category and unit_cost of the latest version that is no later than the sale, NULL without one.

    A product has few price versions, so they travel as one row and each sale picks its own: no sale meets
    more than one row, and hot products are split off like in any other join of a dimension.
    """
    joined = join_dimension(sales, price_histories(prices), "product_ref", "left", split_hot_keys=True)
    price = F.try_element_at(F.filter("versions", lambda v: v["valid_from"] <= F.col("sold_at")), F.lit(-1))
    return joined.withColumn("price", price).select(*sales.columns, "price.category", "price.unit_cost")


def margin_by_category(t: Tables, prices: DataFrame) -> DataFrame:
    """month, category, units, revenue, costed_revenue and margin.

    The last two cover only sales whose amount and cost are both known. Sales without a price version
    belong to the category NULL.
    """
    sales = positive_sales(t.turnover).where(F.col("sold_at").isNotNull())
    priced = with_price(purge_service_sales(sales, t.goods), prices)
    costed = F.col("amount").isNotNull() & F.col("unit_cost").isNotNull()

    def total(value: Column) -> Column:
        return F.coalesce(F.sum(value), F.lit(0.0))

    return priced.groupBy(month_of("sold_at").alias("month"), "category").agg(
        total(F.col("quantity")).alias("units"),
        total(F.col("amount")).alias("revenue"),
        total(F.when(costed, F.col("amount"))).alias("costed_revenue"),
        total(F.when(costed, F.col("amount") - F.col("quantity") * F.col("unit_cost"))).alias("margin"),
    )


MARGIN_BY_CATEGORY_SQL = """
WITH services AS (
  SELECT product_ref FROM goods
  WHERE contains(lower(product_name), 'доставка') OR contains(lower(product_name), 'грузов')
),
sales AS (
  SELECT * FROM turnover t WHERE quantity > 0 AND sold_at IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM services s WHERE s.product_ref = t.product_ref)
),
versions AS (
  SELECT * FROM purchase_prices QUALIFY row_number() OVER (PARTITION BY product_ref, valid_from ORDER BY id DESC) = 1
),
priced AS (
  SELECT s.*, v.category, v.unit_cost FROM sales s ASOF LEFT JOIN versions v
  ON s.product_ref = v.product_ref AND s.sold_at >= v.valid_from
)
SELECT CAST(date_trunc('month', sold_at) AS DATE) AS month, category, sum(quantity) AS units, coalesce(sum(amount), 0) AS revenue,
       coalesce(sum(amount) FILTER (WHERE unit_cost IS NOT NULL), 0) AS costed_revenue,
       coalesce(sum(amount - quantity * unit_cost), 0) AS margin
FROM priced GROUP BY ALL
"""
