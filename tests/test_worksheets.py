"""CSV worksheet exports load into the landing tables and give the hand-worked fact."""

import csv
import os

from ledger_fixture import HEADERS, ROWS
from salesmart.plans.ledger import LedgerPlan
from salesmart.sources.worksheets import read_worksheet_csv


def write_csv(path, headers, rows):
    with open(path, "w", newline="", encoding="utf-8") as f:
        w = csv.writer(f, quoting=csv.QUOTE_MINIMAL)
        w.writerow(headers)
        for r in rows:
            # Trailing blank cells are left out, as an exporter does.
            cells = list(r)
            while cells and cells[-1] == "":
                cells.pop()
            w.writerow(cells)


def test_csv_exports_round_trip(spark, workdir):
    os.makedirs(f"{workdir}/in")
    write_csv(f"{workdir}/in/dp00001_2026-01_data-input.csv", HEADERS + ["Keterangan"], [r + ['note, with "comma"\nand a line'] for r in ROWS])
    write_csv(f"{workdir}/in/dp00002_2026-01_data-input.csv", HEADERS, ROWS[:1])
    exports, rows = read_worksheet_csv(spark, f"{workdir}/in")
    got = {r.depot_code: r for r in exports.collect()}
    assert set(got) == {"dp00001", "dp00002"}
    assert got["dp00001"].headers == HEADERS + ["Keterangan"]
    first = rows.join(exports.filter("depot_code = 'dp00001'"), "export_id", "left_semi")
    cells = {r.row_num: r.cells for r in first.collect()}
    assert sorted(cells) == list(range(2, 10))
    assert cells[7][0] == "05/01/26" and cells[7][6] == "Rp6,000"
    assert cells[2][-1] == 'note, with "comma"\nand a line'
    plan = LedgerPlan(exports, rows)
    # The second file repeats the first row, a copy across exports.
    assert plan.fact.count() == 6


def test_wide_export_keeps_every_column(spark, workdir):
    os.makedirs(f"{workdir}/in")
    extra = [f"Catatan {i}" for i in range(140)]
    write_csv(f"{workdir}/in/dp00003_2026-01.csv", extra + HEADERS, [["x"] * 140 + r for r in ROWS])
    exports, rows = read_worksheet_csv(spark, f"{workdir}/in")
    assert exports.first().headers == extra + HEADERS
    assert LedgerPlan(exports, rows).fact.count() == 6
