"""Every query that has reference SQL returns exactly the rows DuckDB gives."""

from __future__ import annotations

import duckdb
import pytest

from rookery.plans import catalog
from rookery.plans.oracles import ORACLE_SQL
from tests.conftest import rows_of

TABLES = ["fetch_requests", "archive_responses", "raw_games", "games", "player_stats"]


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_reference_sql(spark, data_dir, name, scale):
    folder = f"{data_dir}/{scale}"
    got = getattr(catalog, name)(spark, folder)
    expected = duckdb_rows(folder, ORACLE_SQL[name])
    assert rows_of(got.collect()) == rows_of(expected)
