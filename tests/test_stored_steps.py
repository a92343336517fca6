"""Large ledgers are parsed once: later steps read stored tables, and plainly typed rows skip the search for bad cells."""

import random

import pytest
from pyspark.sql import functions as F

import oracle
from salesmart import preset
from salesmart.operators import ledger as L
from salesmart.plans import ledger, refresh


def scans_of_sheets(df) -> int:
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return sum("Relation" in line and "cells#" in line for line in plan.splitlines())


@pytest.mark.parametrize("job", [ledger.build_fact_sales, ledger.occurrence_index])
def test_numbered_sales_come_from_the_stored_ledger(spark, job):
    assert scans_of_sheets(job(spark, oracle.data_root("sf0.001"))) == 0


def typed_cells(spark):
    """Rows of made-up cells, well-formed and not."""
    rng = random.Random(5)
    dates = ["1/2/25", "01/12/25", "29/02/25", "31/04/25", "30/6/25", " 3/3/25\t", "3-3-25", "0/1/25", "1/13/25", "1/2/2025", ""]
    numbers = ["4", " 4 ", "+4", "-4", "4.0", "38.", ".5", " 7", "9" * 18, "9" * 19, "", "x", "1|2"]
    money = ["Rp6.000", "rp 6,000 ", "RP 6000", "6.000", "", "Rp", " ", "-500", "(500)", "gratis", "9" * 19, "R6", "1|2", " Rp5", "Rp 5"]
    rows = []
    for i in range(3000):
        pick = lambda good, values: good if rng.random() < 0.7 else rng.choice(values)
        cells = [pick("1/2/25", dates), "budi", "", "isi", pick("2", numbers), pick("38", numbers), *[pick("Rp6.000", money) for _ in range(4)]]
        rows.append((i, *cells))
    return spark.createDataFrame(rows, "row_num int, " + ", ".join(f"{f} string" for f in preset.FIELD_NAMES))


def test_rows_cleared_by_the_pattern_have_no_bad_cell(spark):
    rows = typed_cells(spark)
    bad = F.greatest(*L.BAD_REASONS)
    every = {r.row_num for r in L.type_rows(rows).filter(bad).collect()}
    doubtful = L.doubtful_rows(rows)
    assert {r.row_num for r in L.type_rows(doubtful).filter(bad).collect()} == every
    assert every and doubtful.count() < rows.count()


def test_known_cells_get_the_same_values(spark):
    rows = typed_cells(spark)
    good = L.type_rows(rows).filter(~F.greatest(*L.BAD_REASONS)).select(*rows.columns)
    assert sorted(L.add_known_fields(good).collect()) == sorted(L.add_typed_fields(good).collect())


def test_known_cells_are_not_matched_with_patterns_again(spark):
    rows = spark.createDataFrame([], "row_num int, " + ", ".join(f"{f} string" for f in preset.FIELD_NAMES))
    assert "RLIKE" not in L.add_known_fields(rows)._jdf.queryExecution().analyzed().toString()


def test_conflicts_are_looked_up_in_stored_facts(spark):
    df = ledger.upsert_conflicts(spark, oracle.data_root("sf0.001"))
    assert "Window" not in df._jdf.queryExecution().optimizedPlan().toString()


def test_stage_counts_read_the_sheets_at_most_twice(spark):
    assert scans_of_sheets(ledger.stage_row_counts(spark, oracle.data_root("sf0.001"))) <= 2


def test_dimensions_of_a_refresh_are_worked_out_once(spark):
    star = refresh.BuiltStar(ledger.LedgerPlan.from_root(spark, oracle.data_root("sf0.001")))
    try:
        for dim in (star.dim_date, star.dim_customer, star.dim_service):
            assert "Aggregate" not in dim._jdf.queryExecution().optimizedPlan().toString()
    finally:
        star.close()
