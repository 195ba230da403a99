"""Where the test tables lie, and DuckDB views over them."""

from __future__ import annotations

import os

import duckdb

TABLES = ("towns", "goods", "branches", "turnover", "turnover_chunks", "purchase_prices")


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con
