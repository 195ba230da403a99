"""Changes by arriving files, restated months and like-for-like stores, on rows worked out by hand."""

from __future__ import annotations

from datetime import date, datetime

from kassa.plans import revisions
from kassa.sources.tables import CHUNK_LINES_SCHEMA

from golden import golden_tables, ts

# Made-up history and files: id 1 is corrected twice, 2 turns into a service sale, 3 comes again unchanged, 4 is new.
HISTORY = [
    (1, ts("2024-01-05 10:00:00"), "b1", "p1", 5.0, 1.0),
    (2, ts("2024-01-06 10:00:00"), "b1", "p1", 2.0, 1.0),
    (3, ts("2023-01-07 10:00:00"), "b1", "p1", 4.0, 1.0),
]
DAY = [datetime(2024, 3, d, 12) for d in (1, 2, 3)]
LINES = [
    ("f1", DAY[0], 1, "1", "2024-02-05 10:00:00", "b1", "p1", "7.0", "1.0"),
    ("f1", DAY[0], 2, "3", "2023-01-07 10:00:00", "b1", "p1", "4.0", "1.0"),
    ("f2", DAY[1], 1, "bad", "", "b1", "p1", "1.0", "1.0"),
    ("f3", DAY[2], 1, "1", "2024-02-05 10:00:00", "b1", "p1", "6.0", ""),
    ("f3", DAY[2], 2, "2", "2024-01-06 10:00:00", "b1", "p5", "2.0", "1.0"),
    ("f3", DAY[2], 3, "4", "2024-02-09 10:00:00", "b1", "p2", "1.0", "1.0"),
]


def tables(spark):
    return golden_tables(spark, HISTORY), spark.createDataFrame(LINES, CHUNK_LINES_SCHEMA)


def test_change_feed_lists_what_differs(spark):
    got = {r["id"]: (r["change"], r["quantity"], r["amount"]) for r in revisions.sales_change_feed(*tables(spark)).collect()}
    assert got == {1: ("changed", 6.0, None), 2: ("removed", None, None), 4: ("added", 1.0, 1.0)}


def test_months_are_restated_for_every_day(spark):
    got = {(r["as_of"], r["month"]): r["units"] for r in revisions.month_revisions(*tables(spark)).collect()}
    last_year, january, february = date(2023, 1, 1), date(2024, 1, 1), date(2024, 2, 1)
    first, second, third = (d.date() for d in DAY)
    assert got == {
        (None, last_year): 4.0, (None, january): 7.0,
        (first, last_year): 4.0, (first, january): 2.0, (first, february): 7.0,
        (second, last_year): 4.0, (second, january): 2.0, (second, february): 7.0,
        (third, last_year): 4.0, (third, february): 7.0,
    }


def test_only_stores_with_both_months_compare(spark):
    sales = [*HISTORY, (5, ts("2024-01-08 10:00:00"), "b2", "p1", 100.0, 1.0), (6, ts("2023-01-08 10:00:00"), "b3", "p1", 9.0, 1.0)]
    got = [tuple(r) for r in revisions.like_for_like_stores(golden_tables(spark, sales)).collect()]
    assert got == [(date(2024, 1, 1), 1, 7.0, 4.0, 1.75)]
