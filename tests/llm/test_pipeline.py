"""Every stage of the corpus pipeline decides by row, with null, repeated and shared ids. All texts are made up."""

import random

import pytest

import corpus_pipeline
from salesmart.llm import jaccard_join


def prose(seed: int, n: int = 60) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefgh", k=draw.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(1, prose(50, 25))], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, key string")


def rows_of(df):
    return sorted(((r.doc_id, r.text) for r in df.collect()), key=str)


def test_one_of_each_class_stays(spark, folder):
    near = prose(1) + " end"
    rows = [(1, prose(1)), (2, near), (3, prose(3)), (3, prose(4)), (None, prose(5)), (None, prose(5)), (None, prose(6)), (7, None), (8, ""), (9, prose(9)), (9, prose(9))]
    kept = rows_of(corpus_pipeline.keep_one_of_each_class(spark, frame(spark, rows), folder))
    single = [(3, prose(3)), (3, prose(4)), (None, prose(5)), (None, prose(6)), (7, None), (8, ""), (9, prose(9))]
    rest = [r for r in kept if r not in single]
    assert len(rest) == 1 and rest[0] in rows[:2] and sorted(single + rest, key=str) == kept


def test_leaks_go_whatever_their_id(spark, folder):
    leak = f"{prose(60)} {prose(50, 25)} {prose(61)}"
    rows = [(1, leak), (1, prose(2)), (None, leak), (None, prose(3)), (4, None), (5, "")]
    kept = rows_of(corpus_pipeline.drop_benchmark_leaks(spark, frame(spark, rows), folder))
    assert kept == sorted([rows[1], *rows[3:]], key=str)


def test_private_data_goes_and_other_columns_stay(spark, folder):
    docs = spark.createDataFrame([(1, "write to a.b@example.org now", 3), (None, None, 4)], "doc_id long, text string, n_chars long")
    assert rows_of(corpus_pipeline.redact_private_data(spark, docs, folder)) == [(1, "write to [EMAIL] now"), (None, None)]


def test_no_stage_leaves_texts_to_be_handed_to_python_in_batches_of_any_size(spark, folder, vocabulary_dir):
    docs = frame(spark, [(1, prose(1)), (2, None)])
    for stage in (corpus_pipeline.drop_benchmark_leaks, corpus_pipeline.encode):
        assert "MapInArrow" not in stage(spark, docs, folder)._jdf.queryExecution().executedPlan().toString()


def test_many_long_near_copies_are_compared_in_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", 20_000)
    long = prose(11, 5000)
    rows = [(i, f"{long} {prose(100 + i, 20)}") for i in range(24)] + [(99, prose(12, 5000))]
    found = {r.doc_id: (r.class_id, r.links) for r in jaccard_join.near_duplicates(frame(spark, rows)).collect()}
    assert found == {i: (0, 23) for i in range(24)} | {99: (99, 0)}
