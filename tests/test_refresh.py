"""Refreshes publish whole, gate before commit, and keep old tables on failure."""

import pytest
from pyspark.sql import functions as F

from ledger_fixture import ROWS, ledger_frames, write_tables
from salesmart.operators.quality import GateError
from salesmart.plans.refresh import check_star, refresh_mart_incremental_tables, refresh_mart_tables
from salesmart.sources.store import TableStore


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_full_refresh_writes_star_and_reports(spark, workdir):
    src = f"{workdir}/src"
    write_tables(spark, src, *ledger_frames(spark))
    fact = refresh_mart_tables(spark, src, f"{workdir}/mart")
    store = TableStore(spark, f"{workdir}/mart")
    assert fact.count() == 6
    assert {t for t in store.tables()} >= {"dim_date", "dim_customer", "dim_service", "fact_sales", "quarantine", "stage_row_counts"}
    counts = {r.stage: r.rows for r in store.read("stage_row_counts").collect()}
    assert counts["raw"] == 8 and counts["validated"] == 6 and counts["fact_sales"] == 6 and counts["dim_date"] == 4
    again = refresh_mart_tables(spark, src, f"{workdir}/mart")
    assert rows_of(again) == rows_of(fact)


def test_failed_run_keeps_previous_tables(spark, workdir):
    good, bad = f"{workdir}/good", f"{workdir}/bad"
    write_tables(spark, good, *ledger_frames(spark))
    # Every row of this export has junk money, so no export can load.
    junk = [r[:6] + ["gratis"] + r[7:] for r in ROWS]
    write_tables(spark, bad, *ledger_frames(spark, rows=junk))
    target = f"{workdir}/mart"
    before = rows_of(refresh_mart_tables(spark, good, target))
    with pytest.raises(GateError):
        refresh_mart_tables(spark, bad, target)
    assert rows_of(TableStore(spark, target).read("fact_sales")) == before


def test_gate_rejects_null_measure(spark):
    fact = spark.createDataFrame(
        [("t1", 20260101, "PLG_1", "LYN_1", None, 1.0, 1, 1, 1, 0)],
        "transaction_key string, date_key int, customer_key string, service_key string, quantity bigint, "
        "liters_used double, unit_price bigint, revenue bigint, cost bigint, profit bigint",
    )
    dates = spark.createDataFrame([(20260101,)], "date_key int")
    customers = spark.createDataFrame([("PLG_1",)], "customer_key string")
    services = spark.createDataFrame([("LYN_1",)], "service_key string")
    with pytest.raises(GateError):
        check_star(fact, dates, customers, services)
    with pytest.raises(GateError):
        check_star(fact.fillna(1, ["quantity"]), dates, customers.filter(F.lit(False)), services)


def test_incremental_merge_upserts_and_is_idempotent(spark, workdir):
    src, base, target = f"{workdir}/src", f"{workdir}/base", f"{workdir}/mart"
    write_tables(spark, src, *ledger_frames(spark))
    refresh_mart_tables(spark, src, base)
    stored = TableStore(spark, base)
    # A stored mart whose sale with this key carries other values, plus a sale the ledger lacks.
    old = stored.read("fact_sales").withColumn("date_key", F.col("date_key").cast("bigint"))
    changed = old.withColumn("quantity", F.lit(99).cast("bigint"))
    extra = old.limit(1).withColumn("transaction_key", F.lit("0" * 32))
    names = {"mart_sales": changed.unionByName(extra).unionByName(extra)}
    names["mart_customers"] = stored.read("dim_customer")
    names["mart_services"] = stored.read("dim_service")
    names["mart_dates"] = stored.read("dim_date").select(
        F.col("date_key").cast("bigint"), "sale_date", F.col("day").cast("bigint"), "day_name",
        F.col("month").cast("bigint"), "month_name", F.col("year").cast("bigint"),
    )
    for name, df in names.items():
        df.write.parquet(f"{workdir}/mart_base/{name}.parquet")
    merged = refresh_mart_incremental_tables(spark, src, f"{workdir}/mart_base", target)
    assert merged.count() == 8
    assert merged.filter(F.col("quantity") == 99).count() == 0
    assert merged.filter(F.col("transaction_key") == "0" * 32).count() == 2
    assert dict(merged.dtypes)["date_key"] == "bigint"
    again = refresh_mart_incremental_tables(spark, src, f"{workdir}/mart_base", target)
    assert rows_of(again) == rows_of(merged)
