"""Physical plans stay Spark-native: no cartesian or nested-loop joins, no
row-at-a-time Python, Python only in the model fit, scans pruned."""

import pytest

import oracle
from salesmart.plans import forecast, ledger, mart

LAZY_JOBS = [
    (module, name)
    for module in (ledger, mart)
    for name in dir(module)
    if not name.startswith("_")
    and callable(getattr(module, name))
    and getattr(getattr(module, name), "__module__", "") == module.__name__
    and name not in ("LedgerPlan", "MartPlan", "depot_weekly")
]
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name", LAZY_JOBS, ids=[n for _, n in LAZY_JOBS])
def test_no_forbidden_operators(spark, module, name):
    plan = plan_of(getattr(module, name)(spark, oracle.data_root("sf0.001")))
    assert not [w for w in FORBIDDEN if w in plan]
    assert "FlatMapGroupsInPandas" not in plan


def test_python_only_in_the_fit(spark):
    plan = plan_of(forecast.fit_demand_models(spark, oracle.data_root("sf0.001")))
    assert plan.count("FlatMapGroupsInPandas") == 1
    assert not [w for w in FORBIDDEN if w in plan]


def test_scan_reads_only_needed_columns(spark):
    import contextlib
    import io

    df = mart.daily_demand(spark, oracle.data_root("sf0.001"))
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    formatted = out.getvalue()
    assert "ReadSchema: struct<date_key:bigint,quantity:bigint>" in formatted
