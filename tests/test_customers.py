"""Typing slips, resent sheets and hot groups of copies. All names and sales are made up."""

import datetime as dt
from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

import oracle
from ledger_fixture import ROWS, ledger_frames, write_tables
from salesmart.operators import customers, deliveries, ledger
from salesmart.plans.ledger import LedgerPlan
from salesmart.plans.refresh import refresh_mart_tables


def one_slip(a: str, b: str) -> bool:
    a, b = "".join(a.split()), "".join(b.split())
    edits = {a[:i] + a[i + 1 :] for i in range(len(a))} | {a}
    edits |= {a[:i] + a[i + 1] + a[i] + a[i + 2 :] for i in range(len(a) - 1)}
    if b in edits or a in {b[:i] + b[i + 1 :] for i in range(len(b))}:
        return True
    return len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1


def test_similar_names_against_all_pairs(spark):
    names = ["bu rani", "bu  rani", "bu rani2", "bu rnai", "bu tani", "ibu ranny", "a", "b", "ab", "ba", "é", "pak \U0001f600jo", "pak jo", "pak oj", "aab", "aba"]
    rows = [(n, d) for i, n in enumerate(names) for d in {"x", "xy"[i % 2], "z"} for _ in range(i % 3 + 1)] + [("bu ran", "far")]
    found = customers.similar_names(spark.createDataFrame(rows, "customer_name string, depot_code string")).collect()
    depots, sales = {}, Counter(n for n, _ in rows)
    for n, d in rows:
        depots.setdefault(n, set()).add(d)
    want = {(a, b): len(depots[a] & depots[b]) for a, b in combinations(sorted(depots), 2) if depots[a] & depots[b] and one_slip(a, b)}
    assert {(r.name_a, r.name_b): r.shared_depots for r in found} == want and len(found) == len(want)
    assert all((r.sales_a, r.sales_b) == (sales[r.name_a], sales[r.name_b]) for r in found)


def test_similar_names_of_a_ledger(spark):
    v = LedgerPlan.from_root(spark, oracle.data_root("sf0.001")).validated.select("customer_name", "depot_code").persist()
    depots = {}
    for n, d in v.distinct().collect():
        depots.setdefault(n, set()).add(d)
    want = {(a, b) for a, b in combinations(sorted(depots), 2) if abs(len(a) - len(b)) < 9 and depots[a] & depots[b] and one_slip(a, b)}
    assert {(r.name_a, r.name_b) for r in customers.similar_names(v).collect()} == want


def test_likely_dates(spark):
    sales = [("2052-03-19", "2026-03-19"), ("2062-06-10", "2025-06-10"), ("2025-11-20", None), ("2026-04-02", None), ("2026-04-03", "2025-04-03"), ("2028-02-29", "2024-02-29")]
    rows = [(i, 1, "d", dt.date.fromisoformat(s), dt.datetime(2026, 4, 1, 23, 59), 1) for i, (s, _) in enumerate(sales)]
    df = spark.createDataFrame(rows, "export_id int, row_num int, depot_code string, sale_date date, exported_at timestamp, quantity long")
    found = {r.export_id: str(r.likely_date) for r in customers.misdated_sales(df).collect()}
    assert found == {i: likely for i, (_, likely) in enumerate(sales) if likely}


def test_misdated_sales_parse_no_date_again(spark):
    validated = LedgerPlan(*ledger_frames(spark)).validated
    patterns = [df._jdf.queryExecution().optimizedPlan().toString().count("RLIKE(sale_date") for df in (validated, customers.misdated_sales(validated))]
    assert patterns[0] == patterns[1] > 0


def test_corrected_row_replaces_the_old_one(spark, workdir):
    exports, rows = ledger_frames(spark)
    first = exports.limit(1).withColumns({"file_name": F.lit("a_2026-01_x.csv"), "depot_code": F.lit("d")})
    first_id = first.first()["export_id"]
    again = first.withColumns({"export_id": F.lit(999).cast("long"), "file_name": F.lit("a_2026-01_x_v2.csv"), "exported_at": F.expr("exported_at + interval 1 day")})
    old = rows.filter(F.col("export_id") == first_id)
    at = LedgerPlan(first, old).validated.first()["row_num"]
    place = first.select(F.array_position("headers", F.lit("Jumlah Galon")).cast("int")).first()[0]
    more = F.transform("cells", lambda c, i: F.when(i == place - 1, F.lit("77")).otherwise(c))
    new = old.withColumns({"export_id": F.lit(999).cast("long"), "cells": F.when(F.col("row_num") == at, more).otherwise(F.col("cells"))})
    repeated = new.filter(F.col("row_num") != at).limit(1).withColumn("row_num", F.lit(500))
    both = first.unionByName(again)
    plan = LedgerPlan(both, old.unionByName(new).unionByName(repeated))
    changes = deliveries.delivery_changes(plan.rows, plan.conformed_exports).collect()
    assert all((r.export_id, r.previous_export_id) == (999, first_id) for r in changes)
    assert (1, 0) in [(r.copies_before, r.copies_after) for r in changes] and len(changes) == 3
    assert [(r.copies_before, r.copies_after) for r in changes if r.quantity == "77"] == [(0, 1)]
    write_tables(spark, f"{workdir}/one", first, old)
    write_tables(spark, f"{workdir}/all", both, plan.rows)
    fact = lambda source: sorted(map(tuple, refresh_mart_tables(spark, f"{workdir}/{source}", f"{workdir}/mart", latest_only=True).collect()))
    before, after = fact("one"), fact("all")
    assert len(before) == len(after) and before != after and fact("all") == after
    assert sum(77 in r for r in after) == 1


def test_half_of_all_rows_equal_are_spread(spark):
    texts = [f"_{i}" for i in range(10)]
    rows = spark.range(40_000).select(
        (F.col("id") % 50).alias("export_id"),
        F.col("id").cast("int").alias("row_num"),
        F.timestamp_seconds(F.lit(0)).alias("exported_at"),
        *[F.when(F.col("id") % 2 == 0, F.lit("same")).otherwise((F.col("id") % 10_001).cast("string")).alias(t) for t in texts],
    )
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        copies = ledger.copy_rows(rows, tuple(texts)).withColumn("part", F.spark_partition_id()).toPandas()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    sizes = copies.groupby("part").size()
    assert sizes.max() < 2 * sizes.median() and len(sizes) == 8
    same = copies[copies.row_num % 2 == 0]
    assert len(same) == 19_999 and (same.kept_row_num == 0).all()
    odd = Counter(i % 10_001 for i in range(1, 40_000, 2))
    assert len(copies) - len(same) == sum(n - 1 for n in odd.values())
