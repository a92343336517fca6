"""A stream of landing files, stopped and restarted, ends equal to the batch fact."""

import oracle
from ledger_fixture import ledger_frames
from salesmart.plans import ledger_sql
from salesmart.sources.tables import read_table
from salesmart.streaming.ingest import ingest_ledger, sheet_row_stream, stream_daily_totals


def split_rows(spark, root, folder, parts=3):
    rows = read_table(spark, root, "sheet_rows")
    cuts = rows.approxQuantile("row_num", [i / parts for i in range(1, parts)], 0.0)
    bounds = [float("-inf"), *cuts, float("inf")]
    for i in range(parts):
        part = rows.filter((rows.row_num > bounds[i]) & (rows.row_num <= bounds[i + 1]))
        part.coalesce(1).write.parquet(f"{folder}/staging/part{i}")
    return [f"{folder}/staging/part{i}" for i in range(parts)]


def land(spark, part, folder, name):
    spark.read.parquet(part).coalesce(1).write.mode("overwrite").parquet(f"{folder}/tmp-{name}")
    import glob
    import shutil

    src = glob.glob(f"{folder}/tmp-{name}/part-*.parquet")[0]
    shutil.copy(src, f"{folder}/incoming/sheet_rows_{name}.parquet")


def test_restarted_stream_matches_batch(spark, workdir):
    import os

    root = oracle.data_root("sf0.001")
    os.makedirs(f"{workdir}/incoming")
    parts = split_rows(spark, root, workdir)
    exports = read_table(spark, root, "sheet_exports")
    state = f"{workdir}/state"
    land(spark, parts[0], workdir, "a")
    land(spark, parts[1], workdir, "b")
    ingest_ledger(spark, exports, sheet_row_stream(spark, f"{workdir}/incoming"), state)
    land(spark, parts[2], workdir, "c")
    fact = ingest_ledger(spark, exports, sheet_row_stream(spark, f"{workdir}/incoming"), state)
    oracle.assert_same(fact, ledger_sql.BUILD_FACT_SALES_SQL, root)
    daily = stream_daily_totals(spark, exports, sheet_row_stream(spark, f"{workdir}/incoming"), f"{workdir}/daily")
    oracle.assert_same(daily, ledger_sql.LEDGER_DAILY_DEMAND_SQL, root)


def test_rows_before_their_header_count_in_the_end(spark, workdir):
    import os

    root = oracle.data_root("sf0.001")
    os.makedirs(f"{workdir}/incoming")
    parts = split_rows(spark, root, workdir, 2)
    exports = read_table(spark, root, "sheet_exports")
    state = f"{workdir}/state"
    land(spark, parts[0], workdir, "a")
    # No header row is known yet, so the first batch lands nothing.
    first = ingest_ledger(spark, exports.limit(0), sheet_row_stream(spark, f"{workdir}/incoming"), state)
    assert first.isEmpty()
    land(spark, parts[1], workdir, "b")
    ingest_ledger(spark, exports.where("export_id % 2 = 0"), sheet_row_stream(spark, f"{workdir}/incoming"), state)
    fact = ingest_ledger(spark, exports, sheet_row_stream(spark, f"{workdir}/incoming"), state)
    oracle.assert_same(fact, ledger_sql.BUILD_FACT_SALES_SQL, root)


def test_stream_reads_a_table_that_is_a_folder_of_files(spark, workdir):
    exports, rows = ledger_frames(spark)
    rows.repartition(2, "row_num").write.parquet(f"{workdir}/incoming/sheet_rows.parquet")
    fact = ingest_ledger(spark, exports, sheet_row_stream(spark, f"{workdir}/incoming"), f"{workdir}/state")
    assert fact.count() == 6
