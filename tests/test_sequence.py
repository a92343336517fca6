"""Skew-safe sequence numbers agree with a plain window, for any block size."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from salesmart.operators import star
from salesmart.operators.star import sequence_within


@pytest.mark.parametrize("block_rows", [1, 2, 3, 1 << 16])
def test_sequence_matches_row_number(spark, block_rows):
    rng = random.Random(block_rows)
    rows = []
    for i in range(400):
        # One hot group holds most rows, as a walk-in customer would.
        name = "umum" if rng.random() < 0.6 else f"c{rng.randrange(8)}"
        rows.append((rng.randrange(3), name, rng.randrange(5), rng.randrange(4), i))
    df = spark.createDataFrame(rows, "day int, name string, exported int, export_id int, row_num int")
    got = sequence_within(df, ["day", "name"], ["exported", "export_id"], "row_num", block_rows=block_rows)
    w = Window.partitionBy("day", "name").orderBy("exported", "export_id", "row_num")
    want = df.withColumn("seq", (F.row_number().over(w) - 1).cast("int"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_small_groups_that_are_counted_together_stay_small(spark, monkeypatch):
    monkeypatch.setattr(star, "GROUP_SLOTS", 1)
    df = spark.createDataFrame([(i % 4, 1, 1, i) for i in range(20)], "day int, exported int, export_id int, row_num int")
    got = sequence_within(df, ["day"], ["exported", "export_id"], "row_num", block_rows=5)
    assert sorted((r.row_num, r.seq) for r in got.collect()) == [(i, i // 4) for i in range(20)]


def test_rows_without_a_place_get_no_number(spark):
    rows = [(1, "a", 1, 1, 1), (1, "a", None, 1, 2), (1, "a", 1, 1, None), (1, "a", 2, 1, 3)]
    df = spark.createDataFrame(rows, "day int, name string, exported int, export_id int, row_num int")
    for block_rows in (1, 10):
        got = sequence_within(df, ["day", "name"], ["exported", "export_id"], "row_num", block_rows=block_rows)
        assert sorted((r.row_num, r.seq) for r in got.collect()) == [(1, 0), (3, 1)]
