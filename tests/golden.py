"""A tiny hand-made retail data set whose report results were worked out by hand.

All rows are made up for the tests. They cover namesakes, a warehouse marked
only by its short name, a branch that is neither store nor warehouse, orphan
references, purged services (including a toy truck), a product without a
name, returns, zero and NULL quantities and a sale without a timestamp.
2024-01-01 is a Monday.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import SparkSession

from kassa.sources.tables import BRANCHES_SCHEMA, GOODS_SCHEMA, SALES_SCHEMA, TOWNS_SCHEMA, Tables

TOWNS = [(0, "c1", "Омск"), (1, "c2", "Казань"), (2, "c3", "Омск")]

GOODS = [
    (0, "p1", 'Монитор 24" [FHD, IPS]'),
    (1, "p2", "Кабель"),
    (2, "p3", "Кабель"),
    (3, "p4", "Бумага 80 г\\м²"),
    (4, "p5", "ДОСТАВКА по городу"),
    (5, "p6", "Грузовик игрушечный"),
    (6, "p7", None),
    (7, "p8", "Мышь"),
    (8, "p9", "Диск"),
]

BRANCHES = [
    (0, "b1", "Центр", "c1", "Ц1", "r1"),
    (1, "b2", "Центр", "c3", "Ц2", "r1"),
    (2, "b3", "Северный Склад ", "c2", None, "r2"),
    (3, "b4", "База", "c2", "СКЛАД-4", "r2"),
    (4, "b5", "Рынок", "c1", None, "r1"),
    (5, "b6", "Вокзал", "c404", "В", "r3"),
]


def ts(s: str | None) -> datetime | None:
    return datetime.strptime(s, "%Y-%m-%d %H:%M:%S") if s else None


SALES = [
    (0, ts("2024-01-01 10:00:00"), "b1", "p1", 5.0, 500.0),
    (1, ts("2024-01-01 10:59:59"), "b2", "p2", 3.0, 30.0),
    (2, ts("2024-01-06 14:00:00"), "b1", "p3", 4.0, 40.0),
    (3, ts("2024-01-07 23:59:59"), "b3", "p1", 2.0, 200.0),
    (4, ts("2024-01-07 00:00:00"), "b4", "p4", 1.5, 15.0),
    (5, ts("2024-01-06 14:30:00"), "b5", "p9", 20.0, 100.0),
    (6, ts("2024-01-02 10:00:00"), "b6", "p2", 1.0, 10.0),
    (7, ts("2024-01-02 11:00:00"), "b1", "p5", 100.0, 1000.0),
    (8, ts("2024-01-02 11:00:00"), "b1", "p6", 50.0, 500.0),
    (9, ts("2024-01-03 12:00:00"), "b1", "p7", 6.0, 60.0),
    (10, ts("2024-01-03 12:00:00"), "b1", "p404", 8.0, 80.0),
    (11, ts("2024-01-04 14:00:00"), "b404", "p9", 9.0, 45.0),
    (12, ts("2024-01-05 09:00:00"), "b1", "p8", -2.0, -20.0),
    (13, ts("2024-01-05 09:00:00"), "b1", "p1", 0.0, 0.0),
    (14, ts("2024-01-05 09:00:00"), "b1", "p1", None, None),
    (15, None, "b6", "p4", 1.0, 10.0),
]


def golden_tables(spark: SparkSession, sales=None) -> Tables:
    return Tables(
        towns=spark.createDataFrame(TOWNS, TOWNS_SCHEMA),
        goods=spark.createDataFrame(GOODS, GOODS_SCHEMA),
        branches=spark.createDataFrame(BRANCHES, BRANCHES_SCHEMA),
        turnover=spark.createDataFrame(SALES if sales is None else sales, SALES_SCHEMA),
    )
