"""What arriving sales files change in the history, and sales compared over time.

sales_change_feed lists the rows in which the merged sales differ from the history;
month_revisions restates monthly units for every day on which files arrived;
like_for_like_stores compares months over the stores that traded in both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kassa.operators.aggregations import purged_units_by
from kassa.operators.joins import join_dimension, join_ids
from kassa.operators.purge import purge_service_sales
from kassa.plans.feed import FEED_SALES_CTE, PARSED_CTE, VERSION_KEYS, good_lines, latest_versions
from kassa.plans.rankings import SALES_CTE, stores
from kassa.sources.tables import SALES_COLUMNS, Tables, stored

VALUES = [c for c in SALES_COLUMNS if c != "id"]


def month_of(time: str | Column) -> Column:
    """The first day of the calendar month."""
    return F.trunc(time, "month")


def sales_change_feed(t: Tables, lines: DataFrame) -> DataFrame:
    """id, change ('added', 'changed' or 'removed') and the new values of every sale line that the files alter.

    Only ids in the files can differ, so the history is reduced to those before the comparison.
    Applying the rows to the purged history gives the merged sales.
    """
    winners = stored(latest_versions(good_lines(lines)), "feed-winners")
    touched = join_ids(t.turnover.select(*SALES_COLUMNS), winners.select("id"), "left_semi")

    def side(rows: DataFrame, name: str) -> DataFrame:
        return purge_service_sales(rows, t.goods).select("id", F.struct(*VALUES).alias(name))

    both = side(touched, "before").join(side(winners, "after"), "id", "full_outer")
    change = F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed").otherwise("changed")
    altered = both.where(~F.col("before").eqNullSafe(F.col("after")))
    return altered.select("id", change.alias("change"), *[F.col(f"after.{c}").alias(c) for c in VALUES])


def month_revisions(t: Tables, lines: DataFrame) -> DataFrame:
    """as_of, month and units: monthly units as known at the end of each day on which files arrived.

    as_of NULL is the history alone. Each correction counts as a change on its day: the new value
    comes in and the one known before goes out. The changes are summed per day and month, and only
    those sums, a row for each day and month at most, are added up over time.
    """
    day = F.to_date("received_at")
    version = F.struct(*VERSION_KEYS, *VALUES)
    daily = good_lines(lines).groupBy("id", day.alias("as_of")).agg(F.max(version).alias("v"))
    so_far = Window.partitionBy("id").orderBy("as_of").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = daily.withColumn("v", F.max("v").over(so_far))
    until = F.lead("as_of").over(Window.partitionBy("id").orderBy("as_of"))
    known = stored(known.select("id", "as_of", until.alias("until"), *[F.col(f"v.{c}").alias(c) for c in VALUES]), "feed-versions")

    # A history row holds until the first good line with its id arrives.
    first = known.groupBy("id").agg(F.min("as_of").alias("until"))
    replaced = join_dimension(join_ids(t.turnover.select(*SALES_COLUMNS), first.select("id"), "left_semi"), first, "id")

    def sums(rows: DataFrame, as_of: str | None, sign: int) -> DataFrame:
        sold = purge_service_sales(rows.where("quantity > 0 AND sold_at IS NOT NULL"), t.goods)
        at = F.lit(None).cast("date") if as_of is None else F.col(as_of)
        return sold.groupBy(at.alias("as_of"), month_of("sold_at").alias("month")).agg(
            (sign * F.sum("quantity")).alias("units"), (sign * F.count(F.lit(1))).alias("n")
        )

    changes = sums(t.turnover, None, 1).unionByName(sums(replaced, "until", -1)).unionByName(sums(known, "as_of", 1))
    changes = changes.unionByName(sums(known.where("until IS NOT NULL"), "until", -1))
    changes = stored(changes.groupBy("as_of", "month").agg(F.sum("units").alias("units"), F.sum("n").alias("n")), "month-changes")

    # Every month has a row for each day, so that days without a change repeat what was known.
    days = lines.select(day.alias("as_of")).distinct().agg(F.sort_array(F.collect_set("as_of")).alias("days")).first()[0]
    every_day = F.explode(F.array(F.lit(None).cast("date"), *[F.lit(d) for d in days]))
    grid = changes.select("month").distinct().select("month", every_day.alias("as_of"))
    same = grid["month"].eqNullSafe(changes["month"]) & grid["as_of"].eqNullSafe(changes["as_of"])
    filled = grid.join(changes, same, "left").select(grid["as_of"], grid["month"], "units", "n")
    up_to = Window.partitionBy("month").orderBy(F.col("as_of").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = filled.select("as_of", "month", F.sum("units").over(up_to).alias("units"), F.sum("n").over(up_to).alias("n"))
    return totals.where("n > 0").select("as_of", "month", "units")


def like_for_like_stores(t: Tables) -> DataFrame:
    """month, n_stores, units, units_year_before and ratio over the stores with sales in both months.

    Each store's monthly sum counts for its own month and, as the year before, for the month a year later.
    """
    keys = {"branch_ref": F.col("branch_ref"), "month": month_of("sold_at")}
    per_month = purged_units_by(t.turnover, t.goods, keys).where(F.col("month").isNotNull())
    per_month = join_dimension(per_month, stores(t.branches).select("branch_ref"), "branch_ref", how="left_semi")
    none = F.lit(None).cast("double")
    roles = F.array(
        F.struct(F.col("month"), F.col("units").alias("this_year"), none.alias("last_year")),
        F.struct(F.add_months("month", 12).alias("month"), none.alias("this_year"), F.col("units").alias("last_year")),
    )
    pairs = per_month.select("branch_ref", F.explode(roles).alias("r")).groupBy("branch_ref", "r.month")
    pairs = pairs.agg(F.max("r.this_year").alias("this_year"), F.max("r.last_year").alias("last_year")).dropna()
    return pairs.groupBy("month").agg(
        F.count(F.lit(1)).alias("n_stores"),
        F.sum("this_year").alias("units"),
        F.sum("last_year").alias("units_year_before"),
        (F.sum("this_year") / F.sum("last_year")).alias("ratio"),
    )


# Reference SQL (DuckDB), over views named after the tables.
SALES_CHANGE_FEED_SQL = f"""
WITH {FEED_SALES_CTE},
history AS (
  SELECT t.* FROM turnover t WHERE NOT EXISTS (SELECT 1 FROM services s WHERE s.product_ref = t.product_ref)
)
SELECT coalesce(a.id, b.id) AS id,
       CASE WHEN b.id IS NULL THEN 'added' WHEN a.id IS NULL THEN 'removed' ELSE 'changed' END AS change,
       a.sold_at, a.branch_ref, a.product_ref, a.quantity, a.amount
FROM history b FULL OUTER JOIN feed_sales a ON a.id = b.id
WHERE a.id IS NULL OR b.id IS NULL OR a.sold_at IS DISTINCT FROM b.sold_at OR a.branch_ref IS DISTINCT FROM b.branch_ref
   OR a.product_ref IS DISTINCT FROM b.product_ref OR a.quantity IS DISTINCT FROM b.quantity
   OR a.amount IS DISTINCT FROM b.amount
"""

MONTH_REVISIONS_SQL = f"""
WITH {PARSED_CTE},
services AS (
  SELECT product_ref FROM goods
  WHERE contains(lower(product_name), 'доставка') OR contains(lower(product_name), 'грузов')
),
days AS (SELECT DISTINCT CAST(received_at AS DATE) AS as_of FROM turnover_chunks UNION ALL SELECT NULL),
winners AS (
  SELECT d.as_of, j.id, j.sold_at, j.product_ref, j.quantity
  FROM days d JOIN judged j ON CAST(j.received_at AS DATE) <= d.as_of
  WHERE j.reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY d.as_of, j.id ORDER BY j.chunk DESC, j.line_no DESC, j.received_at DESC) = 1
),
known AS (
  SELECT as_of, sold_at, product_ref, quantity FROM winners
  UNION ALL
  SELECT d.as_of, t.sold_at, t.product_ref, t.quantity FROM days d CROSS JOIN turnover t
  WHERE NOT EXISTS (SELECT 1 FROM winners w WHERE w.as_of = d.as_of AND w.id = t.id)
)
SELECT as_of, CAST(date_trunc('month', sold_at) AS DATE) AS month, sum(quantity) AS units
FROM known k
WHERE quantity > 0 AND sold_at IS NOT NULL AND NOT EXISTS (SELECT 1 FROM services s WHERE s.product_ref = k.product_ref)
GROUP BY 1, 2
"""

LIKE_FOR_LIKE_STORES_SQL = f"""
WITH {SALES_CTE},
per_month AS (
  SELECT s.branch_ref, CAST(date_trunc('month', s.sold_at) AS DATE) AS month, sum(s.quantity) AS units
  FROM sales s WHERE s.quantity > 0 AND s.sold_at IS NOT NULL
    AND s.branch_ref IN (SELECT branch_ref FROM kinds WHERE kind = 'store')
  GROUP BY 1, 2
)
SELECT n.month, count(*) AS n_stores, sum(n.units) AS units, sum(b.units) AS units_year_before,
       sum(n.units) / sum(b.units) AS ratio
FROM per_month n JOIN per_month b ON n.branch_ref = b.branch_ref AND b.month = n.month - INTERVAL 1 YEAR
GROUP BY n.month
"""
