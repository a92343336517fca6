"""Every job with reference SQL returns exactly what the SQL states, on the
small tables and on the odd copy (nulls, repeated rows and keys)."""

import pytest

import oracle
from salesmart.plans import ledger, ledger_sql, mart, mart_sql, refresh, refresh_sql
from salesmart.streaming import ingest, ingest_sql

PAIRS = [
    (module, name[: -len("_SQL")].lower(), getattr(sql_module, name))
    for module, sql_module in ((ledger, ledger_sql), (mart, mart_sql), (refresh, refresh_sql), (ingest, ingest_sql))
    for name in dir(sql_module)
    if name.endswith("_SQL") and not name.startswith("_") and hasattr(module, name[: -len("_SQL")].lower())
]


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,name,sql", PAIRS, ids=[p[1] for p in PAIRS])
def test_job_matches_reference_sql(spark, sf, module, name, sql):
    root = oracle.data_root(sf)
    oracle.assert_same(getattr(module, name)(spark, root), sql, root)
