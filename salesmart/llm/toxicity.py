"""Toxicity scores from a linear classifier on character n-grams.

Each n-gram's presence is scaled by its naive Bayes log-count ratio between
toxic and other texts, and a logistic regression weighs the scaled features
(Wang and Manning, 2012).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.batches import map_columns
from salesmart.llm.files import written
from salesmart.llm.shingles import mix

BUCKETS = 1 << 20
LENGTHS = (4, 6, 8)


def features(text: str) -> np.ndarray:
    """The bucket of each character n-gram of the text, in lower case, with white space as one blank."""
    codes = np.frombuffer(f" {' '.join(text.lower().split())} ".encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    found = []
    for n in LENGTHS:
        grams = np.full(max(len(codes) - n + 1, 0), n, np.uint64)
        for i in range(n):
            grams = grams * np.uint64(0x100000001B3) + codes[i : i + len(grams)]
        found.append(mix(grams) >> np.uint64(44))
    return np.concatenate(found).astype(np.int64)


@dataclass
class ToxicityModel:
    """A weight for each bucket, and the score's offset on the log-odds scale."""

    weights: np.ndarray
    offset: float


def _log_ratios(labelled: DataFrame, most: int) -> tuple[np.ndarray, int, int]:
    """The log-count ratio of each bucket over all labelled texts, and the numbers of other and toxic texts.

    The ``most`` buckets whose ratio is the most standard errors from 0 keep it; the others get 0.
    """

    def run(source: Iterable[tuple]) -> Iterator[tuple]:
        sums = np.zeros((2, BUCKETS), np.int32)
        texts = [0, 0]
        for text, toxic in source:
            # An n-gram that a text repeats is indexed twice but counts once.
            sums[int(toxic > 0), features(text)] += 1
            texts[int(toxic > 0)] += 1
        yield [-1], *([n] for n in texts)
        seen = np.flatnonzero(sums.any(axis=0))
        for part in np.array_split(seen, len(seen) // 50_000 + 1):
            yield part.tolist(), *sums[:, part].tolist()

    # Each task sends a count for nearly every bucket, so there is one task for each core.
    labelled = labelled.coalesce(labelled.sparkSession.sparkContext.defaultParallelism)
    parts = map_columns(labelled, ["text", "toxic"], run, "bucket array<int>, other array<int>, toxic array<int>")
    sums = parts.selectExpr("inline(arrays_zip(bucket, other, toxic))").groupBy("bucket")
    sums = written(sums.agg(F.sum("other").alias("a"), F.sum("toxic").alias("b")), "n-gram-counts")
    totals = sums.where("bucket = -1").first()
    ratios = np.zeros(BUCKETS)
    if totals is None or not totals["a"] or not totals["b"]:
        return ratios, *((totals["a"], totals["b"]) if totals else (0, 0))
    ratio = F.log((F.col("b") + 1) / (totals["b"] + 2)) - F.log((F.col("a") + 1) / (totals["a"] + 2))
    error = F.sqrt(1 / (F.col("b") + 1) + 1 / (F.col("a") + 1))
    ranked = sums.where("bucket >= 0").select("bucket", ratio.alias("ratio"), (F.abs(ratio) / error).alias("z"), "a", "b")
    # What stands in the same share of both classes tells nothing.
    ranked = ranked.where(F.col("b") * totals["a"] != F.col("a") * totals["b"])
    for row in ranked.orderBy(F.desc("z"), "bucket").limit(most).collect():
        ratios[row["bucket"]] = row["ratio"]
    return ratios, totals["a"], totals["b"]


def _fit(rows: DataFrame, ratios: np.ndarray, penalty: float) -> ToxicityModel:
    """Logistic regression on the scaled features; ``rows`` has ``toxic`` and the places of its n-grams among the telling ones."""
    telling = np.flatnonzero(ratios)
    scale = rows.sparkSession.sparkContext.broadcast(ratios[telling])
    vector = F.udf(lambda found: Vectors.sparse(len(scale.value), found, scale.value[found]), VectorUDT())
    regression = LogisticRegression(labelCol="toxic", regParam=penalty, standardization=False, maxIter=100)
    fitted = regression.fit(rows.select("toxic", vector("found").alias("features")))
    weights = np.zeros(len(ratios))
    weights[telling] = fitted.coefficients.toArray() * ratios[telling]
    return ToxicityModel(weights, fitted.intercept)


def learn_toxicity(
    docs: DataFrame, labels: DataFrame, sample: int = 20_000, most: int = 4096, penalty: float = 1e-4
) -> ToxicityModel:
    """Learn from the texts of ``docs`` with a ``toxic`` label (0 or 1) in ``labels``.

    The log-count ratios cover all labelled texts. The regression is fitted on
    the ``most`` telling features of about ``sample`` labelled texts, chosen by
    a hash of their id. A doc_id labelled twice counts twice. Rows with a null id, text or label are left out. If only
    one class is labelled, or none, every text gets its rate; if no n-gram
    tells the classes apart, every text gets the share of toxic ones.
    """
    known = labels.where("toxic is not null").select("doc_id", "toxic")
    texts = docs.where("text is not null").select("doc_id", "text")
    labelled = written(texts.join(known, "doc_id"), "labelled-texts")
    ratios, others, toxics = _log_ratios(labelled, most)
    if not others or not toxics:
        return ToxicityModel(ratios, 10.0 if toxics else -10.0)
    if not ratios.any():
        return ToxicityModel(ratios, float(np.log(toxics / others)))
    share = min(1.0, sample / (others + toxics))
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(1 << 20)) < share * (1 << 20))
    shared = docs.sparkSession.sparkContext.broadcast(ratios)

    def run(source: Iterable[tuple]) -> Iterator[tuple]:
        place = np.cumsum(shared.value != 0) - 1
        for text, toxic in source:
            found = features(text)
            yield int(toxic > 0), place[np.unique(found[shared.value[found] != 0])].tolist()

    picked = map_columns(chosen, ["text", "toxic"], run, "toxic int, found array<int>")
    # The sample is small, and each step of the fit runs one task for each partition.
    return _fit(written(picked, "toxicity-features").coalesce(docs.sparkSession.sparkContext.defaultParallelism), ratios, penalty)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``(doc_id, score)`` for every row, from its text alone: 0 to 1, higher for toxic texts.

    A null or empty text has the score of a text without telling n-grams.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(source: Iterable[tuple]) -> Iterator[tuple]:
        weights, offset = shared.value.weights, shared.value.offset
        for doc_id, text in source:
            found = features(text or "")
            found = np.unique(found[weights[found] != 0])
            yield doc_id, float(1 / (1 + np.exp(-np.clip(weights[found].sum() + offset, -500, 500))))

    return map_columns(docs, ["doc_id", "text"], run, "doc_id long, score double")
