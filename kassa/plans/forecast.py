"""Forecasts of the units that each product will sell in the coming month.

Several simple methods forecast every past month from the months before it. The one whose forecasts were
off by the fewest units over the last BACKTEST_MONTHS months before the forecast month is used for it. So
a forecast never depends on the month that it is for, and months that are known prove the method.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kassa.operators.aggregations import positive_sales
from kassa.operators.joins import join_dimension
from kassa.operators.purge import goods_only
from kassa.plans.revisions import month_of
from kassa.sources.tables import Tables, stored

BACKTEST_MONTHS = 6
# Months that the means and medians look back over.
SPANS = (3, 6, 12)


def _median(values: Column) -> Column:
    """The middle of an array of numbers, or the mean of the two in the middle."""
    n = F.size(values)
    low, high = F.floor((n - 1) / 2).cast("int"), F.floor(n / 2).cast("int")
    return (F.get(F.array_sort(values), low) + F.get(F.array_sort(values), high)) / 2


def monthly_units(t: Tables) -> DataFrame:
    """product_ref, month and units sold of named goods that are no services."""
    sales = positive_sales(t.turnover).where(F.col("sold_at").isNotNull())
    per_month = sales.groupBy("product_ref", month_of("sold_at").alias("month")).agg(F.sum("quantity").alias("units"))
    return join_dimension(per_month, goods_only(t.goods).select("product_ref"), "product_ref", "left_semi")


def candidate_forecasts(monthly: DataFrame) -> DataFrame:
    """product_ref, month, units and an array of forecasts for each month after a product's first, up to the month after the last.

    A product has a row for each month, so months without sales count as 0. The first forecast repeats the month before.
    """
    last = F.lit(monthly.agg(F.max("month")).first()[0]).cast("date")
    months = F.sequence("first", F.add_months(last, 1), F.expr("interval 1 month"))
    firsts = monthly.groupBy("product_ref").agg(F.min("month").alias("first"))
    every = firsts.select("product_ref", F.explode(months).alias("month"), last.alias("last"))
    full = every.join(monthly, ["product_ref", "month"], "left").withColumn("units", F.coalesce("units", F.lit(0.0)))
    own = Window.partitionBy("product_ref").orderBy("month")
    before = F.collect_list("units").over(own.rowsBetween(-max(SPANS), -1))
    rows = full.withColumn("before", before).where(F.size("before") > 0)
    methods = [F.element_at("before", -1)]
    for span in SPANS:
        recent = F.slice("before", F.greatest(F.size("before") - span + 1, F.lit(1)), F.lit(span))
        methods += [F.aggregate(recent, F.lit(0.0), lambda a, x: a + x) / F.size(recent), _median(recent)]
    return rows.select("product_ref", "month", "last", "units", F.array(*methods).alias("forecasts"))


def forecast_units(t: Tables, backtest_months: int = BACKTEST_MONTHS) -> DataFrame:
    """month, product_ref and units forecast for the latest month with sales and for the month after it.

    Every product with sales before the forecast month has a row. With no earlier month to test the methods
    on, the month before is repeated.
    """
    rows = stored(candidate_forecasts(stored(monthly_units(t), "monthly-units")), "candidate-forecasts")
    errors = rows.select("month", "last", F.posexplode("forecasts").alias("method", "forecast"), "units").groupBy("month", "last", "method").agg(
        F.sum(F.abs(F.col("forecast") - F.col("units"))).alias("error")
    )
    # From here on there is a row for each month and method.
    ahead = F.explode(F.array("last", F.add_months("last", 1))).alias("target")
    tested = errors.select("*", ahead).where((F.col("month") < F.col("target")) & (F.col("month") >= F.add_months("target", -backtest_months)))
    totals = tested.groupBy("target", "method").agg(F.sum("error").alias("error"))
    best = totals.groupBy("target").agg(F.min_by("method", F.struct("error", "method")).alias("method"))
    targets = rows.where(F.col("month") >= F.col("last")).join(F.broadcast(best), F.col("month") == F.col("target"), "left")
    return targets.select("month", "product_ref", F.get("forecasts", F.coalesce("method", F.lit(0))).alias("units"))
