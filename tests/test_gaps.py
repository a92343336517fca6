"""Weeks without sheets are estimated, not read as zero. All exports and sales are made up."""

import datetime as dt
from itertools import chain

import oracle
from ledger_fixture import HEADERS
from salesmart.plans import gaps
from salesmart.plans.ledger import LedgerPlan
from salesmart.sources.store import TableStore
from salesmart.sources.tables import SCHEMAS

DAY = dt.timedelta(1)
SENT = dt.datetime(2026, 1, 1)


def sheet(month, gallons, spoil=False):
    """A row for every day of a month; ``spoil`` breaks the last row's date."""
    day, rows = dt.date(2025, month, 1), []
    while day.month == month:
        rows.append([day.strftime("%d/%m/%y"), "Budi", "Usaha", "Antar", str(gallons), "19", *["Rp1.000"] * 4])
        day += DAY
    if spoil:
        rows[-1][0] = "99/99/99"
    return rows


def plan(spark, sheets):
    exports = [(i, depot, name, "Data Input", SENT, HEADERS) for i, (depot, name, _) in enumerate(sheets)]
    rows = chain.from_iterable([(i, n + 2, SENT, cells) for n, cells in enumerate(part)] for i, (_, _, part) in enumerate(sheets))
    return LedgerPlan(spark.createDataFrame(exports, SCHEMAS["sheet_exports"]), spark.createDataFrame([*rows], SCHEMAS["sheet_rows"]))


def test_weeks_of_rejected_and_undelivered_months(spark, workdir):
    mistyped = [["05/03/35", "Budi", "Usaha", "Antar", "500", "19", *["Rp1.000"] * 4]]
    sheets = [
        ("a", "a_2025-01_x.csv", sheet(1, 10) + mistyped),
        ("a", "a_2025-02_x.csv", sheet(2, 10, spoil=True)),
        ("a", "a_2025-04_x_v2.csv", sheet(4, 20)),
        ("b", "b_2025-05_x.csv", sheet(5, 7, spoil=True)),
        ("c", "c_2025-13_x.csv", sheet(6, 7)),
    ]
    store = TableStore(spark, workdir)
    found = gaps.refresh_depot_forecast(plan(spark, sheets), store).orderBy("depot_code", "week").collect()
    assert {r.depot_code for r in found} == {"a", "b"}
    assert sorted((r.export_id, r.reason) for r in store.read("quarantine").collect()) == [(1, "bad_date"), (3, "bad_date")]
    a = [r for r in found if r.depot_code == "a"]
    # From the week of 1 January to that of 30 April, then 8 more.
    assert [r.week for r in a] == [dt.date(2025, 1, 5) + 7 * i * DAY for i in range(18 + 8)]
    # The weeks that reach into February or March lack sheets, the shared ones at both ends included.
    assert [r.kind for r in a] == ["known"] * 4 + ["missing"] * 10 + ["known"] * 4 + ["future"] * 8
    assert [r.actual for r in a if r.kind == "known"] == [50, 70, 70, 70, 140, 140, 140, 60]
    assert all(r.actual is None for r in a if r.kind != "known")
    assert all(0 <= r.forecast_lower <= r.forecast <= r.forecast_upper for r in a)
    assert all(r.forecast > 20 for r in a if r.kind == "missing")
    b = [r for r in found if r.depot_code == "b"]
    assert {r.kind for r in b} == {"missing", "future"} and len(b) == 5 + 8
    assert all(r.forecast is None and r.trend is None for r in b)


def test_regressors_of_weeks_without_sheets(spark):
    days = [(dt.date(2025, 1, 1) + i * DAY, 3) for i in range(31) if i != 8] + [(dt.date(2025, 3, 31), -5)]
    daily = spark.createDataFrame([("a", *d) for d in days], "depot_code string, ds date, y long")
    months = [dt.date(2025, m, 1) for m in (1, 3)]
    calendars = spark.createDataFrame([("a", months[0], dt.date(2025, 3, 31), months)], "depot_code string, first_day date, last_day date, loaded array<date>")
    weeks = gaps.weeks_with_gaps(daily, calendars).orderBy("ds").collect()
    assert [(r.y, r.closed_days, r.open_days, r.weekend_days, r.lag_1) for r in weeks[:3]] == [(15, 0, 5, 2, 0), (18, 1, 6, 2, 15), (21, 0, 7, 2, 18)]
    missing = [r for r in weeks if r.kind == "missing"]
    assert {(r.closed_days, r.open_days, r.weekend_days, r.lag_1) for r in missing} == {(0, 7, 2, 21)}
    assert {r.lag_1 for r in weeks if r.kind == "future"} == {-5}


def test_all_depots_of_a_ledger(spark):
    root = oracle.data_root("sf0.001")
    rows = gaps.forecast_depots_with_missing_months(spark, root).collect()
    assert len({(r.depot_code, r.week) for r in rows}) == len(rows)
    assert all((r.actual is not None) == (r.kind == "known") for r in rows)
