"""Demand by hour of day and ISO weekday.

All time reports derive from one sparse grid: positive units per (hour,
weekday) cell over purged sales, with no branch join, so sales at unknown
branches count. The grid has at most 169 rows, so everything after it is
tiny. A NULL sold_at makes one NULL cell: it competes in peak_slots and
drops out of every regrouping and series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassa.functions.expressions import (
    NEITHER,
    branch_kind,
    hour_of_day,
    iso_weekday,
    weekday_label,
)
from kassa.operators.aggregations import purged_units_by, regroup, units_by
from kassa.operators.joins import join_dimension
from kassa.operators.ranking import sort_descending, top_k
from kassa.sources.tables import Tables


def units_by_hour_weekday(t: Tables) -> DataFrame:
    """The sparse grid: hour, weekday, units; the NULL cell included."""
    keys = {"hour": hour_of_day("sold_at"), "weekday": iso_weekday("sold_at")}
    return purged_units_by(t.turnover, t.goods, keys)


def peak_slots(t: Tables, k: int = 10, cells: DataFrame | None = None) -> DataFrame:
    """The k busiest cells: hour, weekday_name, units; ties by hour then weekday, NULL last."""
    grid = units_by_hour_weekday(t) if cells is None else cells
    best = top_k(grid, "units", ["hour", "weekday"], k)
    return best.select("hour", weekday_label("weekday").alias("weekday_name"), "units")


def hour_ranking(t: Tables, cells: DataFrame | None = None) -> DataFrame:
    """Hours with sales, busiest first: hour, units."""
    grid = units_by_hour_weekday(t) if cells is None else cells
    return sort_descending(regroup(grid, "hour"), "units", ["hour"]).select("hour", "units")


def weekday_ranking(t: Tables, cells: DataFrame | None = None) -> DataFrame:
    """Weekdays with sales, busiest first: weekday_name, units."""
    grid = units_by_hour_weekday(t) if cells is None else cells
    ranked = sort_descending(regroup(grid, "weekday"), "units", ["weekday"])
    return ranked.select(weekday_label("weekday").alias("weekday_name"), "units")


def weekday_hour_series(t: Tables, cells: DataFrame | None = None) -> DataFrame:
    """One hourly series per weekday in long form: weekday, weekday_name, hour, units."""
    grid = units_by_hour_weekday(t) if cells is None else cells
    return (
        grid.where(F.col("hour").isNotNull())
        .select("weekday", weekday_label("weekday").alias("weekday_name"), "hour", "units")
        .orderBy("weekday", "hour")
    )


def hour_series(t: Tables, cells: DataFrame | None = None) -> DataFrame:
    """Units per hour in clock order: hour, units."""
    grid = units_by_hour_weekday(t) if cells is None else cells
    return regroup(grid, "hour").orderBy("hour").select("hour", "units")


def weekday_series(t: Tables, cells: DataFrame | None = None) -> DataFrame:
    """Units per weekday, Monday first: weekday, weekday_name, units."""
    grid = units_by_hour_weekday(t) if cells is None else cells
    return (
        regroup(grid, "weekday")
        .orderBy("weekday")
        .select("weekday", weekday_label("weekday").alias("weekday_name"), "units")
    )


def active_weekdays(t: Tables, cells: DataFrame | None = None) -> DataFrame:
    """Weekdays with any sale, Monday first: weekday, weekday_name."""
    grid = units_by_hour_weekday(t) if cells is None else cells
    days = grid.where(F.col("weekday").isNotNull()).select("weekday").distinct()
    return days.orderBy("weekday").select("weekday", weekday_label("weekday").alias("weekday_name"))


def hour_weekday_by_branch_kind(t: Tables) -> DataFrame:
    """Units per (kind, hour, weekday) for stores and warehouses; other and unknown branches drop."""
    keys = {"branch_ref": F.col("branch_ref"), "hour": hour_of_day("sold_at"), "weekday": iso_weekday("sold_at")}
    per_branch = purged_units_by(t.turnover, t.goods, keys).where(F.col("hour").isNotNull())
    kinds = t.branches.select("branch_ref", branch_kind().alias("kind")).where(F.col("kind") != NEITHER)
    joined = join_dimension(per_branch, kinds, "branch_ref")
    return units_by(joined, "kind", "hour", "weekday", measure="units").select("kind", "hour", "weekday", "units")


# Reference SQL (DuckDB) for the time reports, over views named after the tables.
GRID_CTE = """
services AS (
  SELECT product_ref FROM goods
  WHERE contains(lower(product_name), 'доставка') OR contains(lower(product_name), 'грузов')
),
sales AS (
  SELECT t.* FROM turnover t
  WHERE NOT EXISTS (SELECT 1 FROM services s WHERE s.product_ref = t.product_ref)
),
grid AS (
  SELECT CAST(hour(sold_at) AS INTEGER) AS hour, CAST(isodow(sold_at) AS INTEGER) AS weekday,
         sum(quantity) AS units
  FROM sales WHERE quantity > 0 GROUP BY 1, 2
),
names(weekday, weekday_name) AS (
  VALUES (1, 'Понедельник'), (2, 'Вторник'), (3, 'Среда'), (4, 'Четверг'),
         (5, 'Пятница'), (6, 'Суббота'), (7, 'Воскресенье')
)"""

UNITS_BY_HOUR_WEEKDAY_SQL = f"WITH {GRID_CTE} SELECT hour, weekday, units FROM grid"

PEAK_SLOTS_SQL = f"""
WITH {GRID_CTE}
SELECT g.hour, n.weekday_name, g.units FROM grid g LEFT JOIN names n ON g.weekday = n.weekday
ORDER BY g.units DESC, g.hour ASC NULLS LAST, g.weekday ASC NULLS LAST LIMIT 10
"""

HOUR_RANKING_SQL = f"""
WITH {GRID_CTE}
SELECT hour, sum(units) AS units FROM grid WHERE hour IS NOT NULL GROUP BY hour
ORDER BY units DESC, hour ASC
"""

WEEKDAY_RANKING_SQL = f"""
WITH {GRID_CTE}
SELECT n.weekday_name, sum(g.units) AS units FROM grid g JOIN names n ON g.weekday = n.weekday
GROUP BY g.weekday, n.weekday_name ORDER BY units DESC, g.weekday ASC
"""

WEEKDAY_HOUR_SERIES_SQL = f"""
WITH {GRID_CTE}
SELECT g.weekday, n.weekday_name, g.hour, g.units FROM grid g JOIN names n ON g.weekday = n.weekday
WHERE g.hour IS NOT NULL ORDER BY g.weekday, g.hour
"""

HOUR_SERIES_SQL = f"""
WITH {GRID_CTE}
SELECT hour, sum(units) AS units FROM grid WHERE hour IS NOT NULL GROUP BY hour ORDER BY hour
"""

WEEKDAY_SERIES_SQL = f"""
WITH {GRID_CTE}
SELECT g.weekday, n.weekday_name, sum(g.units) AS units FROM grid g JOIN names n ON g.weekday = n.weekday
GROUP BY g.weekday, n.weekday_name ORDER BY g.weekday
"""

ACTIVE_WEEKDAYS_SQL = f"""
WITH {GRID_CTE}
SELECT DISTINCT g.weekday, n.weekday_name FROM grid g JOIN names n ON g.weekday = n.weekday ORDER BY g.weekday
"""

HOUR_WEEKDAY_BY_BRANCH_KIND_SQL = f"""
WITH {GRID_CTE},
kinds AS (
  SELECT branch_ref,
    CASE WHEN contains(lower(branch_name), 'склад') OR contains(lower(short_name), 'склад') THEN 'warehouse'
         WHEN NOT (contains(lower(branch_name), 'склад') OR contains(lower(short_name), 'склад')) THEN 'store'
         END AS kind
  FROM branches
)
SELECT k.kind, CAST(hour(s.sold_at) AS INTEGER) AS hour, CAST(isodow(s.sold_at) AS INTEGER) AS weekday,
       sum(s.quantity) AS units
FROM sales s JOIN kinds k ON s.branch_ref = k.branch_ref
WHERE s.quantity > 0 AND s.sold_at IS NOT NULL AND k.kind IS NOT NULL
GROUP BY 1, 2, 3
"""
