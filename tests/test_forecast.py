"""Forecasts: as good as repeating the last month at least, and blind to the month they are for."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from data import data_dir
from golden import golden_tables
from kassa.plans.forecast import forecast_units, monthly_units
from kassa.sources.tables import read_tables


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_error_on_the_last_month_is_no_greater_than_repeating_the_month_before(spark, folder):
    t = read_tables(spark, data_dir(folder))
    units = defaultdict(dict)
    for r in monthly_units(t).collect():
        units[r["month"]][r["product_ref"]] = r["units"]
    *earlier, before, last = sorted(units)
    found = defaultdict(dict)
    for r in forecast_units(t).collect():
        assert r["units"] >= 0 and r["product_ref"] not in found[r["month"]]
        found[r["month"]][r["product_ref"]] = r["units"]
    known = {p for m in [*earlier, before] for p in units[m]}
    assert sorted(found)[0] == last and len(found) == 2 and set(found[last]) == known
    assert set(found[max(found)]) == known | set(units[last])
    error = sum(abs(found[last][p] - units[last].get(p, 0)) for p in known)
    assert error <= sum(abs(units[before].get(p, 0) - units[last].get(p, 0)) for p in known)

    doubled = F.when(F.trunc("sold_at", "month") == F.lit(last), F.col("quantity") * 2).otherwise(F.col("quantity"))
    changed = forecast_units(t.with_sales(t.turnover.withColumn("quantity", doubled))).where(F.col("month") == F.lit(last))
    assert {r["product_ref"]: r["units"] for r in changed.collect()} == found[last]


def test_one_month_of_sales_and_none(spark):
    t = golden_tables(spark)
    units = {r["product_ref"]: r["units"] for r in monthly_units(t).collect()}
    rows = forecast_units(t).collect()
    assert rows and {r["product_ref"]: r["units"] for r in rows} == units
    assert forecast_units(t.with_sales(t.turnover.limit(0))).count() == 0
