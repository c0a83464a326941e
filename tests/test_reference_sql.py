"""Every job with reference SQL returns the same rows as DuckDB, over the sf0.01 extracts and
over the small copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import duckdb
import pytest

from onhand.plans import runs
from onhand.plans import sql as refsql
from onhand.sources.schemas import INPUTS
from tests.conftest import data_root
from tests.helpers import assert_same_rows

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    path = data_root() / request.param
    if not path.exists():
        pytest.skip(f"no {request.param} extracts")
    con = duckdb.connect()
    for name in INPUTS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}/{name}.parquet')")
    yield str(path), con
    con.close()


@pytest.mark.parametrize("name", refsql.available())
def test_matches_reference_sql(name, spark, folder):
    base_dir, duck = folder
    df = getattr(runs, name)(spark, base_dir)
    rel = duck.sql(refsql.reference_sql(name))
    assert_same_rows(df.columns, df.collect(), rel.columns, rel.fetchall(), name)
