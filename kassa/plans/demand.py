"""Demand over time and place: subtotals for pivot tables, daily bestsellers and days without sales."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kassa.functions.expressions import branch_kind, iso_weekday
from kassa.operators.aggregations import positive_sales, purged_units_by
from kassa.operators.joins import hot_keys, join_dimension
from kassa.operators.purge import purge_service_sales
from kassa.operators.ranking import top_k_per_group
from kassa.plans.rankings import stores
from kassa.plans.revisions import month_of
from kassa.sources.tables import Tables, stored

PIVOT_COLUMNS = ["city_name", "kind", "month", "weekday"]
BESTSELLER_DAYS = 28
# Daily sums in one task, about; each counts on BESTSELLER_DAYS dates.
SUMS_PER_TASK = 100_000


def sales_subtotals(t: Tables) -> DataFrame:
    """Units for every combination of town, branch kind, month and weekday, and for every subset of these columns.

    grouped_by names the columns of the subset, so that an unknown value (NULL) and a subtotal (also NULL)
    stay apart. Sales are summed per branch, month and weekday once, and all subtotals come from those sums.
    """
    keys = {"branch_ref": F.col("branch_ref"), "month": month_of("sold_at"), "weekday": iso_weekday("sold_at")}
    per_branch = purged_units_by(t.turnover, t.goods, keys)
    branches = join_dimension(t.branches.select("branch_ref", "city_ref", branch_kind().alias("kind")), t.towns.select("city_ref", "city_name"), "city_ref", "left")
    rows = join_dimension(per_branch, branches.select("branch_ref", "city_name", "kind"), "branch_ref", "left")
    cube = rows.cube(*PIVOT_COLUMNS).agg(*[F.grouping(c).alias(f"without_{c}") for c in PIVOT_COLUMNS], F.sum("units").alias("units"))
    named = F.concat_ws(",", *[F.when(F.col(f"without_{c}") == 0, F.lit(c)) for c in PIVOT_COLUMNS])
    return cube.where(F.col("units").isNotNull()).select(named.alias("grouped_by"), *PIVOT_COLUMNS, "units")


def rolling_top_products(t: Tables, days: int = BESTSELLER_DAYS, k: int = 10) -> DataFrame:
    """day, product_name, units and rank: for each date the k names that stores sold most in the days up to it.

    Sales are summed per name and date first; each sum then counts on its own date and the days - 1 after it.
    """
    sales = t.turnover.where(F.col("sold_at").isNotNull())
    in_stores = join_dimension(sales, stores(t.branches).select("branch_ref"), "branch_ref", "left_semi", split_hot_keys=True)
    per_product = purged_units_by(in_stores, t.goods, {"product_ref": F.col("product_ref"), "sold_on": F.to_date("sold_at")})
    named = join_dimension(per_product, t.goods.select("product_ref", "product_name"), "product_ref")
    daily = stored(named.groupBy("product_name", "sold_on").agg(F.sum("units").alias("units")), "daily-units")
    last = F.lit(daily.agg(F.max("sold_on")).first()[0]).cast("date")
    # All dates of a name stay in one task, so that only each task's best names of a date are sent on.
    tasks = max(int(daily.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(daily.count() / SUMS_PER_TASK))
    daily = daily.repartition(tasks, "product_name")
    counted_on = F.explode(F.sequence("sold_on", F.least(F.date_add("sold_on", days - 1), last)))
    totals = daily.select("product_name", counted_on.alias("day"), "units").groupBy("day", "product_name").agg(F.round(F.sum("units"), 3).alias("units"))
    return top_k_per_group(totals, ["day"], "units", ["product_name"], k).select("day", "product_name", "units", "rank")


def sales_gaps(t: Tables) -> DataFrame:
    """Every unbroken run of dates on which a branch sold none of a product that it had sold before.

    missed_units is what the pair sells on average in as many days. The history ends with the latest sale of all.
    """
    known = F.col("sold_at").isNotNull() & F.col("branch_ref").isNotNull() & F.col("product_ref").isNotNull()
    keys = ["branch_ref", "product_ref", "day"]
    sales = purge_service_sales(positive_sales(t.turnover.where(known)), t.goods).select("branch_ref", "product_ref", F.to_date("sold_at").alias("day"), F.col("quantity").alias("units"))
    end = F.lit(sales.agg(F.max("day")).first()[0]).cast("date")
    # Sales are dealt by pair once, for the sums and for the gaps. Those of hot products are summed before that.
    hot = F.col("product_ref").isin(hot_keys(sales, "product_ref"))
    dealt = sales.where(~hot).unionByName(sales.where(hot).groupBy(*keys).agg(F.sum("units").alias("units"))).repartition("branch_ref", "product_ref")
    daily = dealt.groupBy(*keys).agg(F.sum("units").alias("units"))
    pair = Window.partitionBy("branch_ref", "product_ref")  # a row for each date at most
    rows = daily.select(
        "*",
        F.lead("day").over(pair.orderBy("day")).alias("next"),
        (F.sum("units").over(pair) / (F.date_diff(end, F.min("day").over(pair)) + 1)).alias("per_day"),
    )
    last_day = F.when(F.col("next").isNull(), end).otherwise(F.date_sub("next", 1))
    gaps = rows.select("branch_ref", "product_ref", F.date_add("day", 1).alias("first_day"), last_day.alias("last_day"), F.col("next").isNull().alias("still_open"), "per_day")
    days = F.date_diff("last_day", "first_day") + 1
    return gaps.where(F.col("last_day") >= F.col("first_day")).select(
        "branch_ref", "product_ref", "first_day", "last_day", days.alias("days"), "still_open", (days * F.col("per_day")).alias("missed_units")
    )


_SALES_CTE = """
services AS (
  SELECT product_ref FROM goods
  WHERE contains(lower(product_name), 'доставка') OR contains(lower(product_name), 'грузов')
),
sales AS (
  SELECT * FROM turnover t WHERE quantity > 0 AND NOT EXISTS (SELECT 1 FROM services s WHERE s.product_ref = t.product_ref)
)"""

SALES_SUBTOTALS_SQL = f"""
WITH {_SALES_CTE},
wide AS (
  SELECT c.city_name, CAST(date_trunc('month', s.sold_at) AS DATE) AS month, CAST(isodow(s.sold_at) AS INTEGER) AS weekday, s.quantity,
    CASE WHEN b.branch_ref IS NULL THEN NULL
         WHEN contains(lower(b.branch_name), 'склад') OR contains(lower(b.short_name), 'склад') THEN 'warehouse'
         WHEN b.branch_name IS NOT NULL AND b.short_name IS NOT NULL THEN 'store' ELSE 'neither' END AS kind
  FROM sales s LEFT JOIN branches b ON b.branch_ref = s.branch_ref LEFT JOIN towns c ON c.city_ref = b.city_ref
)
SELECT concat_ws(',', CASE WHEN grouping(city_name) = 0 THEN 'city_name' END, CASE WHEN grouping(kind) = 0 THEN 'kind' END,
                 CASE WHEN grouping(month) = 0 THEN 'month' END, CASE WHEN grouping(weekday) = 0 THEN 'weekday' END) AS grouped_by,
       city_name, kind, month, weekday, sum(quantity) AS units
FROM wide GROUP BY CUBE (city_name, kind, month, weekday) HAVING count(*) > 0
"""

ROLLING_TOP_PRODUCTS_SQL = f"""
WITH {_SALES_CTE},
daily AS (
  SELECT p.product_name, CAST(s.sold_at AS DATE) AS sold_on, sum(s.quantity) AS units
  FROM sales s JOIN goods p ON p.product_ref = s.product_ref JOIN branches b ON b.branch_ref = s.branch_ref
  WHERE s.sold_at IS NOT NULL AND NOT contains(lower(b.branch_name), 'склад') AND NOT contains(lower(b.short_name), 'склад')
  GROUP BY ALL
),
days AS (SELECT CAST(unnest(generate_series(min(sold_on), max(sold_on), INTERVAL 1 DAY)) AS DATE) AS day FROM daily),
totals AS (
  SELECT day, product_name, round(sum(units), 3) AS units
  FROM days JOIN daily ON sold_on BETWEEN day - 27 AND day GROUP BY ALL
)
SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY units DESC, product_name NULLS LAST) AS INTEGER) AS rank
FROM totals QUALIFY rank <= 10
"""

SALES_GAPS_SQL = f"""
WITH {_SALES_CTE},
daily AS (
  SELECT branch_ref, product_ref, CAST(sold_at AS DATE) AS day, sum(quantity) AS units FROM sales
  WHERE sold_at IS NOT NULL AND branch_ref IS NOT NULL AND product_ref IS NOT NULL GROUP BY ALL
),
ends AS (SELECT max(day) AS last FROM daily),
pairs AS (
  SELECT branch_ref, product_ref, sum(units) / (any_value(last) - min(day) + 1) AS per_day FROM daily, ends GROUP BY ALL
),
runs AS (
  SELECT branch_ref, product_ref, day + 1 AS first_day,
         lead(day) OVER (PARTITION BY branch_ref, product_ref ORDER BY day) AS next, last
  FROM daily, ends
)
SELECT branch_ref, product_ref, first_day, coalesce(next - 1, last) AS last_day,
       CAST(coalesce(next - 1, last) - first_day + 1 AS INTEGER) AS days, next IS NULL AS still_open,
       (coalesce(next - 1, last) - first_day + 1) * per_day AS missed_units
FROM runs JOIN pairs USING (branch_ref, product_ref) WHERE coalesce(next - 1, last) >= first_day
"""
