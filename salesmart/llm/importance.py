"""Quality selection by importance resampling.

Two bag-of-n-grams models over hashed buckets, one of target texts and one of
the raw corpus, give each document the weight p(target) / p(raw). Adding
Gumbel noise to the log weights and taking the k largest draws k documents
without replacement in proportion to their weights (Xie et al., 2023).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.batches import map_columns
from salesmart.llm.files import small_batches, written
from salesmart.llm.jaccard_join import likely_copies
from salesmart.llm.shingles import mix, word_hashes

BUCKETS = 1 << 16
# Shares of a text are counted in whole parts, so that sums don't depend on their order.
PARTS = 1 << 20


def buckets(text: str, count: int = BUCKETS) -> np.ndarray:
    """The bucket of every word, every run of signs and every pair of neighbours."""
    one = word_hashes(text, signs=True)
    two = mix(one[:-1] * np.uint64(3) + one[1:])
    return (np.concatenate((one, two)) % np.uint64(count)).astype(np.int64)


def _shares(docs: DataFrame, target_ids: DataFrame) -> DataFrame:
    """``(doc_id, raw, target)``: the parts of one text that each distinct text counts as.

    Near copies share one raw text, and those of them that are targets share
    one target text.
    """
    targets = target_ids.select("doc_id", F.lit(True).alias("target")).distinct()
    known = docs.where("doc_id is not null and text is not null").select("doc_id", F.xxhash64("text").alias("a"), F.hash("text").alias("b"))
    first = known.join(targets, "doc_id", "left").groupBy("a", "b").agg(F.min("doc_id").alias("doc_id"), F.max("target").alias("target"))
    first = written(first.groupBy("doc_id").agg(F.max("target").alias("target")), "distinct-texts")
    copies = likely_copies(docs.where("doc_id is not null"), first).withColumnRenamed("id", "doc_id")
    members = written(first.join(copies, "doc_id"), "copies")
    sizes = written(members.groupBy("component").agg(F.count("*").alias("texts"), F.count("target").alias("targets")), "copy-counts")
    counts = members.join(sizes, "component").select("doc_id", "texts", "targets")
    part = lambda n: F.round(PARTS / F.coalesce(n, F.lit(1))).cast("long")
    return first.join(counts, "doc_id", "left").select(
        "doc_id", part("texts").alias("raw"), F.when(F.col("target"), part("targets")).otherwise(0).alias("target")
    )


def learn_ratios(docs: DataFrame, target_ids: DataFrame, count: int = BUCKETS, smoothing: float = 2.0, discount: float = 3.0) -> np.ndarray:
    """The log ratio of target to raw frequency of each bucket, over all documents.

    ``target_ids`` names the target documents in its ``doc_id``. Equal texts
    count once, as target if one of them is, and so do near copies: else a
    group of copies with few targets would speak against itself. Rare buckets are drawn towards a
    ratio of 1, and the first ``discount`` raw counts of a bucket don't speak
    against it: they may all be of one unlabelled text. The driver receives one pair of sums for each bucket.
    """

    def run(source: Iterable[tuple]) -> Iterator[tuple]:
        sums = np.zeros((2, count), np.int64)
        for text, raw, target in source:
            found = buckets(text, count)
            np.add.at(sums[0], found, raw)
            if target:
                np.add.at(sums[1], found, target)
        for at in np.flatnonzero(sums[0]).tolist():
            yield at, int(sums[0, at]), int(sums[1, at])

    texts = docs.select("doc_id", "text").where("text is not null").join(_shares(docs, target_ids), "doc_id")
    sums = map_columns(texts, ["text", "raw", "target"], run, "bucket int, raw long, target long").groupBy("bucket")
    raw, target = np.zeros((2, count))
    with small_batches(docs.sparkSession):
        rows = sums.agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).collect()
    for row in rows:
        raw[row["bucket"]], target[row["bucket"]] = row["raw"] / PARTS, row["target"] / PARTS
    if not target.any():
        return np.zeros(count)
    return np.log((target + smoothing) / (np.maximum(raw - discount, 0) * (target.sum() / raw.sum()) + smoothing))


def log_weight(spark: SparkSession, ratios: np.ndarray, most: int = 400) -> Callable[[str], Column]:
    """A column function of a text: the log of p(target) / p(raw), damped by length. A null or empty text has 0.

    The sum over a text's n-grams is taken as if ``most`` neutral ones stood
    beside them and then scaled to ``most``, so it approaches a limit set by the
    text's average and a slight tendency doesn't add up with its length.
    """
    shared = spark.sparkContext.broadcast(ratios)

    @F.pandas_udf("double")
    def weigh(texts: pd.Series) -> pd.Series:
        table = shared.value
        found = (table[buckets(t or "", len(table))] for t in texts)
        return pd.Series([float(f.sum()) * most / (most + len(f)) for f in found], dtype="float64")

    return weigh


def gumbel(column: str, seed: int) -> Column:
    """Standard Gumbel noise that depends only on the column's value and the seed."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.col(column), F.lit(seed)), 12) + 0.5) / float(1 << 52)
    return -F.log(-F.log(uniform))


def kth_largest(values: DataFrame, column: str, k: int, few: int = 10_000) -> float:
    """The k-th largest value of a column, found by counting in ever narrower ranges."""
    while True:
        span = values.agg(F.min(column), F.max(column), F.count(column)).first()
        low, high, rows = span
        if rows <= few or low == high:
            ordered = values.select(column).orderBy(F.desc(column)).limit(few).collect() if low != high else [[low]]
            return ordered[min(k, len(ordered)) - 1][0]
        place = F.least(F.floor((F.col(column) - low) / (high - low) * 1000), F.lit(999))
        for row in values.groupBy(place.alias("place")).count().orderBy(F.desc("place")).collect():
            if row["count"] >= k:
                values = values.where(place == row["place"])
                break
            k -= row["count"]


def draw_documents(
    docs: DataFrame, ratios: np.ndarray, k: int | None = None, margin: float = 5.0, seed: int = 1, whole: bool = False
) -> tuple[float, DataFrame]:
    """Draw the ``k`` documents that look most like the target texts.

    Returns the smallest key drawn, and ``(doc_id, log_weight, draw)`` for all
    rows; those with a ``draw`` of at least that key are drawn. ``k`` defaults
    to the number of documents with a log weight above ``-margin``, which
    rejects those e**margin times likelier to be raw than target text. Rows
    that tie for the last place are all drawn. With ``whole``, the column
    ``row`` holds each document as it was. Null and empty texts weigh 1;
    repeated rows share one draw. From no rows, none are drawn.
    """
    weigh = log_weight(docs.sparkSession, ratios)
    row = [F.struct(*docs.columns).alias("row")] if whole else []
    scored = docs.select("doc_id", weigh("text").alias("log_weight"), *row).withColumn("draw", F.col("log_weight") + gumbel("doc_id", seed))
    scored = written(scored, "weights")
    if k is None:
        k = scored.where(F.col("log_weight") > -margin).count()
    return kth_largest(scored, "draw", k) if k and not scored.isEmpty() else float("inf"), scored
