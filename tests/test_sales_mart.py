"""The daily mart: corrections that move lines, days that lose all lines, and files of untouched days."""

from __future__ import annotations

import datetime
import glob
import os

from kassa.plans import sales_mart
from kassa.sources.tables import CHUNK_LINES_SCHEMA, GOODS_SCHEMA, SALES_SCHEMA

# All sales are made up for the test.
HISTORY = [
    (1, datetime.datetime(2024, 1, 1, 9), "b1", "p1", 2.0, 20.0),
    (2, datetime.datetime(2024, 1, 1, 10), "b1", "p1", -1.0, -10.0),
    (3, datetime.datetime(2024, 1, 2, 9), "b1", "p1", 1.0, 10.0),
    (4, datetime.datetime(2024, 1, 3, 9), "b2", None, 4.0, None),
    (5, None, "b2", "p1", 5.0, 50.0),
    (6, datetime.datetime(2024, 1, 4, 9), "b1", "delivery", 1.0, 3.0),
]
GOODS = [(1, "p1", "Кабель"), (2, "delivery", "Доставка")]


def line(n, id_, sold_at, quantity="1.0", product="p1"):
    return ("f1", datetime.datetime(2024, 2, 1), n, id_, sold_at, "b1", product, quantity, "10.0")


def tables(spark):
    return spark.createDataFrame(HISTORY, SALES_SCHEMA), spark.createDataFrame(GOODS, GOODS_SCHEMA)


def files(dest):
    """The data files of each day."""
    return {os.path.basename(day): sorted(os.listdir(day)) for day in glob.glob(f"{dest}/days/sale_date=*")}


def test_refresh_touches_old_and_new_days_only(spark, tmp_path):
    history, goods = tables(spark)
    dest = str(tmp_path / "mart")
    sales_mart.build_mart(history, goods, dest)
    before = files(dest)
    lines = spark.createDataFrame([line(1, "3", "2024-01-01 12:00:00"), line(2, "6", "2024-01-05 08:00:00"), line(3, "bad", "2024-01-03 08:00:00")], CHUNK_LINES_SCHEMA)
    day = datetime.date
    touched = sales_mart.refresh_mart(history, lines, goods, dest)
    assert touched == [day(2024, 1, 1), day(2024, 1, 2), day(2024, 1, 4), day(2024, 1, 5)]
    rows = {tuple(r) for r in sales_mart.read_mart(spark, dest).collect()}
    assert rows == {
        (day(2024, 1, 1), "b1", "p1", 3, 3.0, 1.0, 30.0),
        (day(2024, 1, 3), "b2", None, 1, 4.0, 0.0, 0.0),
        (day(2024, 1, 5), "b1", "p1", 1, 1.0, 0.0, 10.0),
        (None, "b2", "p1", 1, 5.0, 0.0, 50.0),
    }
    after = files(dest)
    same = {name for name in before if before[name] == after[name]}
    assert same == {"sale_date=2024-01-03", "sale_date=__HIVE_DEFAULT_PARTITION__"}

    assert sales_mart.refresh_mart(history, lines, goods, dest) == [] and files(dest) == after
    # An older version that arrives late changes nothing; a line can lose its time.
    late = spark.createDataFrame([("f0", *line(9, "3", "2024-01-09 12:00:00")[1:])], CHUNK_LINES_SCHEMA)
    assert sales_mart.refresh_mart(history, late, goods, dest) == []
    newer = spark.createDataFrame([("f2", *line(1, "3", "NULL")[1:])], CHUNK_LINES_SCHEMA)
    assert sales_mart.refresh_mart(history, newer, goods, dest) == [day(2024, 1, 1), None]


def test_refresh_that_stopped_before_noting_its_lines_is_repeated(spark, tmp_path, monkeypatch):
    history, goods = tables(spark)
    dest = str(tmp_path / "mart")
    sales_mart.build_mart(history, goods, dest)
    lines = spark.createDataFrame([line(1, "3", "2024-01-01 12:00:00")], CHUNK_LINES_SCHEMA)
    write = sales_mart._write_days

    def stops(rows, path):
        write(rows, path)
        raise OSError("stopped")

    monkeypatch.setattr(sales_mart, "_write_days", stops)
    try:
        sales_mart.refresh_mart(history, lines, goods, dest)
    except OSError:
        pass
    monkeypatch.setattr(sales_mart, "_write_days", write)
    assert len(sales_mart.refresh_mart(history, lines, goods, dest)) == 2
    assert sum(r["n_lines"] for r in sales_mart.read_mart(spark, dest).collect()) == 5
