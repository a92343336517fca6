"""A hand-worked ledger: one export, eight typed rows (made up for the tests)."""

import datetime as dt

from salesmart.sources.tables import SCHEMAS

# Short header forms and a padded date header, as some sheets carry them.
HEADERS = [
    " Tanggal ",
    "Nama Pelanggan",
    "Jenis Pelanggan",
    "Jenis Layanan",
    "Jumlah Galon",
    "Stok Terpakai (Liter)",
    "Harga Satuan",
    "Pembayaran",
    "Modal",
    "Laba",
]

ROWS = [
    ["02/01/26", "Budi", "Rumah Tangga", "Isi Ulang", "2", "38", "Rp5.000", "Rp10.000", "Rp4.000", "Rp6.000"],
    ["02/01/26", "Budi", "Rumah Tangga", "Isi Ulang", "2", "38", "Rp5.000", "Rp10.000", "Rp4.000", "Rp6.000"],
    ["02/01/26", " BUDI ", "rumah tangga", "Antar", "1", "19", "Rp 6.000", "Rp 6.000", "Rp 2.500", "Rp 3.500"],
    ["02/01/26", "budi", "Rumah Tangga", "Isi Ulang", "2", "38", "Rp5.000", "Rp10.000", "Rp4.000", "Rp6.000"],
    ["4/1/26", "Siti", "", "Isi Ulang", "3", "57", "Rp5.000", "Rp15.000", "", "Rp15.000"],
    ["05/01/26", "Warung Sari", "Usaha", "Antar", "10", "190", "Rp6,000", "Rp60,000", "Rp65,000", "-Rp5,000"],
    ["", "Andi", "Usaha", "Antar", "1", "19", "Rp6.000", "Rp6.000", "Rp2.500", "Rp3.500"],
    ["20/01/26", "Siti", "", "Isi Ulang", "4", "76", "Rp5.000", "Rp20.000", "Rp8.000", "Rp12.000"],
]

EXPORTED_AT = dt.datetime(2026, 2, 1, 8, 0, 0)


def ledger_frames(spark, rows=ROWS, headers=HEADERS, export_id=1, depot="dp00001", exported_at=EXPORTED_AT):
    exports = spark.createDataFrame(
        [(export_id, depot, f"{depot}_2026-01_data-input.csv", "Data Input", exported_at, headers)],
        SCHEMAS["sheet_exports"],
    )
    sheet = spark.createDataFrame(
        [(export_id, i + 2, exported_at, cells) for i, cells in enumerate(rows)], SCHEMAS["sheet_rows"]
    )
    return exports, sheet


def write_tables(spark, folder, exports, rows):
    exports.write.parquet(f"{folder}/sheet_exports.parquet")
    rows.write.parquet(f"{folder}/sheet_rows.parquet")
