"""The hand-worked ledger end to end: dimensions, keys, fact and weekly features."""

import datetime as dt

from pyspark.sql import functions as F

from ledger_fixture import ledger_frames
from salesmart.operators.series import daily_totals, weekly_features
from salesmart.plans.ledger import LedgerPlan


def plan(spark):
    return LedgerPlan(*ledger_frames(spark))


def test_header_report(spark):
    rep = plan(spark).conformed_exports.first()
    assert rep.aliases_used == 3
    assert rep.missing_headers == [] and rep.accepted
    assert rep.extra_headers == [] and rep.duplicate_headers == []


def test_dimensions(spark):
    p = plan(spark)
    dates = {(r.date_key, r.day_name, r.month_name) for r in p.dim_date.collect()}
    assert dates == {
        (20260102, "Friday", "January"),
        (20260104, "Sunday", "January"),
        (20260105, "Monday", "January"),
        (20260120, "Tuesday", "January"),
    }
    customers = {(r.customer_key, r.customer_name, r.customer_type) for r in p.dim_customer.collect()}
    assert customers == {
        ("PLG_35e44351", "budi", "rumah tangga"),
        ("PLG_dfeb34d2", "siti", "unknown"),
        ("PLG_84694321", "warung sari", "usaha"),
    }
    services = {(r.service_key, r.service_type) for r in p.dim_service.collect()}
    assert services == {("LYN_889a4e59", "isi ulang"), ("LYN_3a90e3b8", "antar")}


def test_fact_keys_and_totals(spark):
    p = plan(spark)
    fact = p.fact
    keys = {r.transaction_key for r in fact.collect()}
    assert keys == {
        "f5ba51077b6594c9c6c90951894fd372",
        "e76666df591fb94ca72e4e2680a90510",
        "adecc1b0e93b7cf04e7de6be2dd39a3d",
        "a11ff383d27957f1b6dfb8702b585081",
        "ce7b8a59704b2d823d832e33cb17c9f2",
        "f8863041b0fa1c5f4b0d523e0e55896f",
    }
    totals = fact.agg(F.sum("quantity"), F.sum("revenue"), F.sum("cost"), F.sum("profit"), F.count("*")).first()
    assert tuple(totals) == (22, 121000, 83500, 37500, 6)


def test_copies_and_sequence(spark):
    p = plan(spark)
    from salesmart.operators.ledger import copy_rows

    assert [(r.export_id, r.row_num, r.kept_row_num) for r in copy_rows(p.kept).collect()] == [(1, 3, 2)]
    seq = {r.row_num: r.seq for r in p.sequenced.collect()}
    assert seq == {2: 0, 4: 1, 5: 2, 6: 0, 7: 0, 9: 0}


def test_weekly_features(spark):
    p = plan(spark)
    weekly = weekly_features(daily_totals(p.fact, p.dim_date), []).orderBy("ds").collect()
    got = [(r.ds, r.y, r.closed_days, r.open_days, r.weekend_days, r.lag_1) for r in weekly]
    assert got == [
        (dt.date(2026, 1, 4), 8.0, 1, 2, 2, 0.0),
        (dt.date(2026, 1, 11), 10.0, 6, 1, 2, 8.0),
        (dt.date(2026, 1, 18), 0.0, 7, 0, 2, 10.0),
        (dt.date(2026, 1, 25), 4.0, 1, 1, 0, 0.0),
    ]


def test_left_alias_wins_and_missing_header(spark):
    headers = ["Pembayaran", "Tanggal", "Nama Pelanggan", "Jenis Pelanggan", "Jenis Layanan", "Jumlah Galon",
               "Stok Terpakai (Liter)", "Harga Satuan", "Total Pembayaran", "Total Modal", "Laba Total"]
    rows = [["111", "02/01/26", "Budi", "x", "Isi Ulang", "1", "19", "1", "222", "0", "0"]]
    p = LedgerPlan(*ledger_frames(spark, rows=rows, headers=headers))
    assert p.conformed.first().revenue == "111"
    assert p.conformed_exports.first().duplicate_headers == ["Total Pembayaran"]
    missing = LedgerPlan(*ledger_frames(spark, rows=rows, headers=headers[:7] + ["Total Pembayaran"]))
    rep = missing.conformed_exports.first()
    assert rep.missing_headers == ["Harga Satuan", "Total Modal", "Laba Total"]
    assert missing.rejected.first().reason == "missing_header"
    assert missing.conformed.count() == 0


def test_bad_row_quarantines_whole_export(spark):
    from ledger_fixture import ROWS

    rows = ROWS + [["31/02/26", "Ana", "Usaha", "Antar", "1", "19", "gratis", "Rp1", "Rp1", "Rp0"]]
    p = LedgerPlan(*ledger_frames(spark, rows=rows))
    rej = p.rejected.first()
    assert (rej.reason, rej.bad_rows, rej.first_bad_row) == ("bad_date", 1, 10)
    assert p.validated.count() == 0
