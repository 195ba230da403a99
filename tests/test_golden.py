"""Every report over the hand-made data set, in order."""

from __future__ import annotations

import pytest

from kassa.functions.expressions import  WEEKDAY_NAMES
from kassa.plans import  rankings, time_profile

from golden import golden_tables


@pytest.fixture(scope="module")
def t(spark):
    return golden_tables(spark)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_top_stores(t):
    assert rows(rankings.top_stores(t)) == [("Центр", 26.0), ("Вокзал", 2.0)]


def test_top_warehouses(t):
    assert rows(rankings.top_warehouses(t)) == [("Северный Склад ", 2.0), ("База", 1.5)]


def test_top_warehouse_products(t):
    assert rows(rankings.top_warehouse_products(t)) == [('Монитор 24" [FHD, IPS]', 2.0), ("Бумага 80 г\\м²", 1.5)]


def test_top_store_products(t):
    assert rows(rankings.top_store_products(t)) == [
        ("Кабель", 8.0),
        (None, 6.0),
        ('Монитор 24" [FHD, IPS]', 5.0),
        ("Бумага 80 г\\м²", 1.0),
    ]


def test_top_cities(t):
    assert rows(rankings.top_cities(t)) == [("Омск", 46.0), ("Казань", 3.5)]


def test_top_k_cuts_ties_by_name(spark, t):
    sales = [(i, None, f"x{i}", "p1", 1.0, 1.0) for i in range(12)]
    branches = [(i, f"x{i}", f"name{i:02d}", "c1", "s", None) for i in range(12)]
    from kassa.sources.tables import BRANCHES_SCHEMA, SALES_SCHEMA

    t2 = t._replace(
        turnover=spark.createDataFrame(sales, SALES_SCHEMA), branches=spark.createDataFrame(branches, BRANCHES_SCHEMA)
    )
    got = rows(rankings.top_stores(t2))
    assert [r[0] for r in got] == [f"name{i:02d}" for i in range(10)]


def test_peak_slots(t):
    w = WEEKDAY_NAMES
    assert rows(time_profile.peak_slots(t)) == [
        (14, w[6], 24.0),
        (12, w[3], 14.0),
        (14, w[4], 9.0),
        (10, w[1], 8.0),
        (23, w[7], 2.0),
        (0, w[7], 1.5),
        (10, w[2], 1.0),
        (None, None, 1.0),
    ]


def test_hour_and_weekday_rankings(t):
    assert rows(time_profile.hour_ranking(t)) == [(14, 33.0), (12, 14.0), (10, 9.0), (23, 2.0), (0, 1.5)]
    w = WEEKDAY_NAMES
    assert rows(time_profile.weekday_ranking(t)) == [
        (w[6], 24.0),
        (w[3], 14.0),
        (w[4], 9.0),
        (w[1], 8.0),
        (w[7], 3.5),
        (w[2], 1.0),
    ]
    hours = sum(r[1] for r in rows(time_profile.hour_ranking(t)))
    days = sum(r[1] for r in rows(time_profile.weekday_ranking(t)))
    assert hours == days


def test_series_are_in_calendar_order(t):
    series = rows(time_profile.weekday_hour_series(t))
    assert [(r[0], r[2]) for r in series] == sorted((r[0], r[2]) for r in series)
    assert None not in [r[2] for r in series]
    assert [r[0] for r in rows(time_profile.hour_series(t))] == [0, 10, 12, 14, 23]
    assert [r[0] for r in rows(time_profile.weekday_series(t))] == [1, 2, 3, 4, 6, 7]
    assert [r[0] for r in rows(time_profile.active_weekdays(t))] == [1, 2, 3, 4, 6, 7]


def test_top_products_per_city(t):
    got = sorted(rows(rankings.top_products_per_city(t)), key=lambda r: (r[0], r[3]))
    assert got == [
        ("Казань", 'Монитор 24" [FHD, IPS]', 2.0, 1),
        ("Казань", "Бумага 80 г\\м²", 1.5, 2),
        ("Омск", "Диск", 20.0, 1),
        ("Омск", "Кабель", 7.0, 2),
        ("Омск", None, 6.0, 3),
        ("Омск", 'Монитор 24" [FHD, IPS]', 5.0, 4),
    ]
