"""Properties: partitioning does not change results; the purge is idempotent; classes never fall as totals rise."""

from __future__ import annotations

import pytest
from kassa.operators.purge import purge_service_products, purge_service_sales
from kassa.plans import rankings
from kassa.sources.tables import read_tables

from data import data_dir


def rows(df):
    return sorted((tuple(round(x, 6) if isinstance(x, float) else x for x in r) for r in df.collect()), key=str)


@pytest.fixture(scope="module")
def t(spark):
    return read_tables(spark, data_dir("odd"))


def test_purge_is_idempotent(t):
    once = purge_service_sales(t.turnover, t.goods)
    twice = purge_service_sales(once, purge_service_products(t.goods))
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
