"""Top-k rankings of stores, warehouses, products and towns by units sold.

Every ranking sums units per branch (and product) first, purging service
sales on the way, and only then joins the branch, town and product
dimensions. So the joins see one row per branch or (branch, product) pair,
and a hot branch such as the online shop never moves as raw rows.

Rules shared by all rankings: only quantity > 0 counts; names group exactly
as stored (namesakes merge, NULL is one group); ties go by name ascending in
binary order with NULL last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassa.functions.expressions import WAREHOUSE_KEYWORD, warehouse_match
from kassa.operators.aggregations import purged_units_by, units_by
from kassa.operators.joins import BROADCAST_MAX_ROWS, join_dimension, row_count_at_most
from kassa.operators.ranking import top_k, top_k_per_group
from kassa.plans.feed import FEED_WINNERS_CTE
from kassa.sources.tables import Tables


def stores(branches: DataFrame, keyword: str = WAREHOUSE_KEYWORD) -> DataFrame:
    """Branches where both names are present and neither contains the keyword."""
    return branches.where(~warehouse_match("branch_name", "short_name", keyword))


def warehouses(branches: DataFrame, keyword: str = WAREHOUSE_KEYWORD) -> DataFrame:
    """Branches where the full or the short name contains the keyword."""
    return branches.where(warehouse_match("branch_name", "short_name", keyword))


def kinds_of_branches(branches: DataFrame) -> DataFrame:
    """branch_ref, in_stores, in_warehouses: whether stores() and warehouses() have the branch, a row for each branch_ref."""
    match = warehouse_match("branch_name", "short_name")
    return branches.groupBy("branch_ref").agg(F.bool_or(~match).alias("in_stores"), F.bool_or(match).alias("in_warehouses"))


def _by(t: Tables, *keys: str) -> DataFrame:
    return purged_units_by(t.turnover, t.goods, {k: F.col(k) for k in keys})


def _top_branches(t: Tables, branches: DataFrame, k: int) -> DataFrame:
    per_branch = _by(t, "branch_ref")
    named = join_dimension(per_branch, branches.select("branch_ref", "branch_name"), "branch_ref")
    return top_k(units_by(named, "branch_name", measure="units"), "units", ["branch_name"], k)


def top_product_names(per_product: DataFrame, goods: DataFrame, k: int = 10) -> DataFrame:
    """The k product names with the most units, from the units of each product."""
    named = join_dimension(per_product, goods.select("product_ref", "product_name"), "product_ref")
    return top_k(units_by(named, "product_name", measure="units"), "units", ["product_name"], k)


def _top_products(t: Tables, branches: DataFrame, k: int) -> DataFrame:
    keys = branches.select("branch_ref")
    if row_count_at_most(keys, BROADCAST_MAX_ROWS):
        # The branch keys are small: keep the sales of those branches inside the scan stage.
        in_kind = t.turnover.join(F.broadcast(keys), "branch_ref", "left_semi")
        per_product = purged_units_by(in_kind, t.goods, {"product_ref": F.col("product_ref")})
    else:
        pairs = _by(t, "branch_ref", "product_ref")
        kept = pairs.join(keys, "branch_ref", "left_semi")
        per_product = units_by(kept, "product_ref", measure="units")
    return top_product_names(per_product, t.goods, k)


def top_stores(t: Tables, k: int = 10) -> DataFrame:
    """The k store names with the most units sold: branch_name, units."""
    return _top_branches(t, stores(t.branches), k)


def top_warehouses(t: Tables, k: int = 10) -> DataFrame:
    """The k warehouse names with the most units sold: branch_name, units."""
    return _top_branches(t, warehouses(t.branches), k)


def top_warehouse_products(t: Tables, k: int = 10) -> DataFrame:
    """The k product names with the most units sold by all warehouses together."""
    return _top_products(t, warehouses(t.branches), k)


def top_store_products(t: Tables, k: int = 10) -> DataFrame:
    """The k product names with the most units sold by all stores together."""
    return _top_products(t, stores(t.branches), k)


def _branch_towns(t: Tables) -> DataFrame:
    """branch_ref -> city_name for branches in a known town (a dimension-only join)."""
    return join_dimension(
        t.branches.select("branch_ref", "city_ref"), t.towns.select("city_ref", "city_name"), "city_ref"
    ).select("branch_ref", "city_name")


def top_cities(t: Tables, k: int = 10) -> DataFrame:
    """The k town names with the most units sold by branches of any kind."""
    per_branch = _by(t, "branch_ref")
    named = join_dimension(per_branch, _branch_towns(t), "branch_ref")
    return top_k(units_by(named, "city_name", measure="units"), "units", ["city_name"], k)


def top_products_per_city(t: Tables, k: int = 10) -> DataFrame:
    """Per town name, the k product names with the most units: city_name, product_name, units, rank."""
    towns = _branch_towns(t)
    if row_count_at_most(towns, BROADCAST_MAX_ROWS):
        # Branch-to-town map is small: attach the town inside the scan stage, sum once.
        in_town = t.turnover.join(F.broadcast(towns), "branch_ref")
        per_town_product = purged_units_by(
            in_town, t.goods, {"city_name": F.col("city_name"), "product_ref": F.col("product_ref")}
        )
    else:
        pairs = _by(t, "branch_ref", "product_ref")
        per_town_product = units_by(pairs.join(towns, "branch_ref"), "city_name", "product_ref", measure="units")
    named = join_dimension(per_town_product, t.goods.select("product_ref", "product_name"), "product_ref")
    groups = units_by(named, "city_name", "product_name", measure="units")
    ranked = top_k_per_group(groups, ["city_name"], "units", ["product_name"], k)
    return ranked.select("city_name", "product_name", "units", F.col("rank").cast("int").alias("rank"))


# Reference SQL (DuckDB) for the rankings, over views named after the tables.
SALES_CTE = """
services AS (
  SELECT product_ref FROM goods
  WHERE contains(lower(product_name), 'доставка') OR contains(lower(product_name), 'грузов')
),
sales AS (
  SELECT t.* FROM turnover t
  WHERE NOT EXISTS (SELECT 1 FROM services s WHERE s.product_ref = t.product_ref)
),
kinds AS (
  SELECT *,
    CASE WHEN contains(lower(branch_name), 'склад') OR contains(lower(short_name), 'склад') THEN 'warehouse'
         WHEN NOT (contains(lower(branch_name), 'склад') OR contains(lower(short_name), 'склад')) THEN 'store'
         ELSE 'neither' END AS kind
  FROM branches
)"""

TOP_STORES_SQL = f"""
WITH {SALES_CTE}
SELECT b.branch_name, sum(s.quantity) AS units
FROM sales s JOIN kinds b ON s.branch_ref = b.branch_ref
WHERE b.kind = 'store' AND s.quantity > 0
GROUP BY b.branch_name
ORDER BY units DESC, b.branch_name ASC NULLS LAST
LIMIT 10
"""

TOP_WAREHOUSES_SQL = TOP_STORES_SQL.replace("b.kind = 'store'", "b.kind = 'warehouse'")

TOP_STORE_PRODUCTS_SQL = f"""
WITH {SALES_CTE}
SELECT p.product_name, sum(s.quantity) AS units
FROM sales s JOIN kinds b ON s.branch_ref = b.branch_ref JOIN goods p ON s.product_ref = p.product_ref
WHERE b.kind = 'store' AND s.quantity > 0
GROUP BY p.product_name
ORDER BY units DESC, p.product_name ASC NULLS LAST
LIMIT 10
"""

TOP_WAREHOUSE_PRODUCTS_SQL = TOP_STORE_PRODUCTS_SQL.replace("b.kind = 'store'", "b.kind = 'warehouse'")

TOP_CITIES_SQL = f"""
WITH {SALES_CTE}
SELECT c.city_name, sum(s.quantity) AS units
FROM sales s JOIN branches b ON s.branch_ref = b.branch_ref JOIN towns c ON b.city_ref = c.city_ref
WHERE s.quantity > 0
GROUP BY c.city_name
ORDER BY units DESC, c.city_name ASC NULLS LAST
LIMIT 10
"""

TOP_PRODUCTS_PER_CITY_SQL = f"""
WITH {SALES_CTE},
g AS (
  SELECT c.city_name, p.product_name, sum(s.quantity) AS units
  FROM sales s JOIN goods p ON s.product_ref = p.product_ref
  JOIN branches b ON s.branch_ref = b.branch_ref JOIN towns c ON b.city_ref = c.city_ref
  WHERE s.quantity > 0
  GROUP BY c.city_name, p.product_name
)
SELECT city_name, product_name, units, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY city_name ORDER BY units DESC, product_name ASC NULLS LAST) AS rank
  FROM g
) WHERE rank <= 10
"""

EXPORT_TOP_STORE_PRODUCTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY units DESC, product_name ASC NULLS LAST) - 1 AS INTEGER) AS row_id,
       product_name, units
FROM ({TOP_STORE_PRODUCTS_SQL})
"""

FEED_TOP_STORE_PRODUCTS_SQL = f"""
WITH {FEED_WINNERS_CTE},
kinds AS (
  SELECT *,
    CASE WHEN contains(lower(branch_name), 'склад') OR contains(lower(short_name), 'склад') THEN 'warehouse'
         WHEN NOT (contains(lower(branch_name), 'склад') OR contains(lower(short_name), 'склад')) THEN 'store'
         ELSE 'neither' END AS kind
  FROM branches
)
SELECT p.product_name, sum(s.quantity) AS units
FROM feed_winners s JOIN kinds b ON s.branch_ref = b.branch_ref JOIN goods p ON s.product_ref = p.product_ref
WHERE b.kind = 'store' AND s.quantity > 0
GROUP BY p.product_name
ORDER BY units DESC, p.product_name ASC NULLS LAST
LIMIT 10
"""
