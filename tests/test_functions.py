import datetime as dt

import pytest
from pyspark.sql import functions as F

from salesmart.functions import (
    customer_key,
    day_month_year_date,
    decimal_number,
    normalize_text,
    restore_target,
    round_half_even,
    rupiah,
    service_key,
    transaction_key,
    whole_number,
)


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "text,expected",
    [
        (None, 0),
        ("", 0),
        ("Rp", 0),
        ("RP 1.250.000", 1250000),
        ("Rp-500", -500),
        ("-Rp500", -500),
        ("Rp1.500,50", 150050),
        ("gratis", None),
        ("Rp5.000,-", None),
        ("-Rp 500", None),
        ("(500)", None),
        ("9223372036854775808", None),
    ],
)
def test_rupiah(spark, text, expected):
    assert one(spark, rupiah, text) == expected


@pytest.mark.parametrize(
    "text,expected",
    [
        ("01/01/68", dt.date(2068, 1, 1)),
        ("01/01/69", dt.date(1969, 1, 1)),
        ("29/02/96", dt.date(1996, 2, 29)),
        ("5/1/26", dt.date(2026, 1, 5)),
        ("\t05/01/26 ", dt.date(2026, 1, 5)),
        ("31/02/26", None),
        ("05/01/2026", None),
        ("2026-01-05", None),
        ("O5/01/26", None),
        ("", None),
    ],
)
def test_day_month_year(spark, text, expected):
    assert one(spark, day_month_year_date, text) == expected


@pytest.mark.parametrize("text", ["\tBudi", "Budi ", " BUDI ", "budi　"])
def test_normalize_text(spark, text):
    assert one(spark, normalize_text, text) == "budi"


def test_normalize_keeps_inner_space_and_is_idempotent(spark):
    once = one(spark, normalize_text, " Isi  Ulang\t")
    assert once == "isi  ulang"
    assert one(spark, normalize_text, once) == once


@pytest.mark.parametrize("text,expected", [("2", 2), ("-3", -3), ("+4", 4), ("1.5", None), ("", None), ("x", None)])
def test_whole_number(spark, text, expected):
    assert one(spark, whole_number, text) == expected


@pytest.mark.parametrize("text,expected", [("38", 38.0), ("38.0", 38.0), (" 19 ", 19.0), ("", None), ("abc", None)])
def test_decimal_number(spark, text, expected):
    assert one(spark, decimal_number, text) == expected


def test_round_half_even(spark):
    row = spark.range(1).select(
        round_half_even(F.lit(0.125)).alias("a"), round_half_even(F.lit(1.015)).alias("b"), round_half_even(F.lit(2.5), 0).alias("c")
    ).first()
    assert (row.a, row.b, row.c) == (0.12, 1.01, 2.0)


def test_restore_target_floors_and_keeps_null(spark):
    df = spark.createDataFrame([(-3.0,), (0.0,), (None,)], "v double")
    assert [r.r for r in df.select(restore_target(F.col("v")).alias("r")).collect()] == [0.0, 0.0, None]


def test_keys(spark):
    row = spark.range(1).select(
        customer_key(F.lit("budi"), F.lit("rumah tangga")).alias("c"),
        customer_key(F.lit("customer 85581"), F.lit("retail")).alias("c1"),
        customer_key(F.lit("customer 123433"), F.lit("retail")).alias("c2"),
        service_key(F.lit("isi ulang")).alias("s"),
        transaction_key(F.to_date(F.lit("2026-01-02")), F.lit("budi"), F.lit("isi ulang"), F.lit(0)).alias("t"),
    ).first()
    assert row.c == "PLG_35e44351"
    assert row.c1 == row.c2 == "PLG_2adc7318"
    assert row.s == "LYN_889a4e59"
    assert row.t == "f5ba51077b6594c9c6c90951894fd372"


def test_white_space_around_cells_does_not_change_their_values(spark):
    df = spark.createDataFrame([("\u00a0{}\u2003",), ("{}",), ("{}\n",), ("\x85{}\x85",)], "edge string")
    cell = lambda text: F.replace("edge", F.lit("{}"), F.lit(text))
    out = df.select(rupiah(cell("Rp1.500")), whole_number(cell("-7")), decimal_number(cell("3.5")), day_month_year_date(cell("9/2/26")).cast("string"))
    assert {tuple(r) for r in out.collect()} == {(1500, -7, 3.5, "2026-02-09")}
