"""Every reference SQL statement agrees with its job on the stored tables."""

from __future__ import annotations

import duckdb
import pytest

from helpers import assert_same_rows
from shelfstream.plans import clients, monitoring, reference_sql, shop, streams

TABLES = ["product_records", "request_records", "catalog_files", "banned_products",
          "metric_samples", "jmx_readings", "alert_rules"]
# Columns whose value is the processing time of the run.
OPEN_COLUMNS = {"timestamp"}


def job(name):
    for module in (shop, clients, monitoring, streams):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.fixture(scope="module", params=["sf001", "odd"])
def duck(request):
    folder = request.getfixturevalue(request.param)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    yield folder, con
    con.close()


@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_reference_sql_agrees(spark, duck, name):
    folder, con = duck
    result = job(name)(spark, folder)
    cols = [c for c in result.columns if c not in OPEN_COLUMNS]
    rel = con.execute(reference_sql()[name])
    names = [d[0] for d in rel.description]
    expected = [dict(zip(names, row)) for row in rel.fetchall()]
    assert_same_rows(result.select(*cols).collect(), expected, cols)
