"""Approximate queries stay within their stated error of the exact answers."""

import math

import oracle
from salesmart.plans import mart, mart_sql


def test_distinct_customers_within_five_percent(spark):
    root = oracle.data_root("sf0.01")
    exact_sql = mart_sql.MART_CTES + """
SELECT CAST(sale_date + CAST(7 - isodow(sale_date) AS INTEGER) AS DATE) AS ds, count(*) AS sales,
  count(DISTINCT customer_key) AS exact
FROM joined GROUP BY 1"""
    _, rows = oracle.rows_of_duck(oracle.duck(root), exact_sql)
    exact = {r[0]: (r[1], r[2]) for r in rows}
    got = {r.ds.isoformat(): (r.sales, r.distinct_customers) for r in mart.approx_distinct_customers_weekly(spark, root).collect()}
    assert set(got) == set(exact)
    for week, (sales, estimate) in got.items():
        assert sales == exact[week][0]
        assert abs(estimate - exact[week][1]) <= 0.05 * exact[week][1]


def test_quantiles_within_rank_tolerance(spark):
    root = oracle.data_root("sf0.01")
    _, weekly = oracle.rows_of_duck(oracle.duck(root), mart_sql.WEEKLY_FEATURES_BY_SEGMENT_SQL)
    series = {}
    for r in weekly:
        series.setdefault((r[0], r[1]), []).append(r[3])
    got = mart.approx_weekly_demand_quantiles(spark, root).collect()
    assert {(r.customer_type, r.service_key) for r in got} == set(series)
    for r in got:
        ys = sorted(series[(r.customer_type, r.service_key)])
        n = len(ys)
        assert r.weeks == n
        for q, value in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, y in enumerate(ys) if y == value]
            assert ranks, (value, ys)
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1
