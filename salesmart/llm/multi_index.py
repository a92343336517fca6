"""Nearest neighbours with an inverted multi-index.

Both halves of a vector are quantised on their own, so ``k`` centroids a half
make ``k * k`` cells. A query walks the cells by the summed distance of its
halves to their centroids, nearest first, until it has met enough vectors, and
ranks those by their exact distance (Babenko and Lempitsky, 2012).
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from salesmart.llm.batches import map_columns
from salesmart.llm.files import written

PART = 4096


def _squared(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (points**2).sum(1)[:, None] - 2 * points @ centres.T + (centres**2).sum(1)


def _codebook(points: np.ndarray, k: int, rounds: int = 15) -> np.ndarray:
    """Centroids by k-means, from evenly spread points of a fixed shuffle."""
    points = np.unique(points, axis=0)
    centres = np.random.default_rng(3).permutation(points)[:k]
    for _ in range(rounds):
        near = _squared(points, centres).argmin(1)
        sums = np.stack([np.bincount(near, column, len(centres)) for column in points.T], axis=1)
        counts = np.bincount(near, minlength=len(centres))
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return centres


def cells_by_distance(first: np.ndarray, second: np.ndarray) -> Iterator[tuple[int, int]]:
    """All pairs of places of two lists, in order of the summed values at them."""
    a, b = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    heap = [(first[a[0]] + second[b[0]], 0, 0)]
    while heap:
        _, i, j = heapq.heappop(heap)
        yield int(a[i]), int(b[j])
        # Each pair is reached on one way only: along the row, or down from the row's first place.
        if j + 1 < len(b):
            heapq.heappush(heap, (first[a[i]] + second[b[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(heap, (first[a[i + 1]] + second[b[0]], i + 1, 0))


def _nearest(entries: pd.DataFrame, queries: pd.DataFrame, count: int) -> pd.DataFrame:
    """The nearest entries of one bin to each of its queries, by exact distance, among the cells the query visits."""
    out = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []})]
    if len(entries) and len(queries):
        entries = entries.sort_values("vec_id")
        ids, cells = entries["vec_id"].to_numpy(), entries["cell"].to_numpy()
        vectors = np.stack(entries["embedding"].to_numpy()).astype(np.float64)
        for query_id, vector, visited in zip(queries["query_id"], queries["vector"], queries["cells"]):
            near = np.flatnonzero(np.isin(cells, visited) & (ids != query_id))
            score = np.sqrt(((vectors[near] - vector.astype(np.float64)) ** 2).sum(axis=1))
            best = np.argsort(score, kind="stable")[:count]
            out.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[near[best]], "score": score[best]}))
    return pd.concat(out[1:] or out)


class MultiIndex:
    """The two codebooks and the number of vectors in each cell."""

    def __init__(self, points: np.ndarray, k: int):
        self.half = (points.shape[1] + 1) // 2
        self.books = [_codebook(part, k) if part.shape[1] else np.zeros((1, 0)) for part in np.split(points, [self.half], axis=1)]
        self.width = len(self.books[1])
        self.held = np.zeros(len(self.books[0]) * self.width, np.int64)

    def distances(self, vector: list[float]) -> list[np.ndarray]:
        """Squared distances of a vector's halves to their centroids."""
        return [((book - part) ** 2).sum(1) for book, part in zip(self.books, np.split(np.array(vector, np.float64), [self.half]))]

    def cell(self, vector: list[float]) -> int:
        i, j = (int(d.argmin()) for d in self.distances(vector))
        return i * self.width + j

    def walk(self, vector: list[float]) -> Iterator[tuple[int, int]]:
        """Cells that hold vectors, nearest first, with the vectors met before each."""
        met = 0
        for i, j in cells_by_distance(*self.distances(vector)):
            cell = i * self.width + j
            if self.held[cell]:
                yield cell, met
                met += int(self.held[cell])


def _best(rows: DataFrame, count: int) -> DataFrame:
    order = W.partitionBy("query_id").orderBy("score", "vec_id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def _needed_visits(index: DataFrame, made: MultiIndex, trial: list[tuple[int, list[float]]], count: int, recall: float) -> int:
    """How many vectors queries must meet to find the share ``recall`` of their true neighbours, from some trial queries."""

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        queries = pd.DataFrame(trial, columns=["query_id", "vector"])
        queries["vector"] = queries["vector"].map(np.array)
        for batch in batches:
            queries["cells"] = [batch["cell"].unique()] * len(queries)
            found = _nearest(batch, queries, count)
            yield found.merge(batch[["vec_id", "cell"]], on="vec_id")

    near = index.mapInPandas(run, "query_id long, vec_id long, score double, cell int")
    wanted = _best(near, count).select("query_id", "cell").collect()
    vectors, needs = dict(trial), []
    for query_id in vectors:
        cells = [r["cell"] for r in wanted if r["query_id"] == query_id]
        if cells:
            at = dict(made.walk(vectors[query_id]))
            needs += [at[c] + 1 for c in cells]
    return int(np.quantile(needs, recall)) if needs else 1


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, count: int = 10, recall: float = 0.96, sample: int = 20_000, trials: int = 100, cell_rows: int = 40
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``count`` vectors found nearest to each query.

    ``vectors`` and ``queries`` have ``vec_id`` and ``embedding``. ``score`` is
    the Euclidean distance of the original vectors in double precision; ties go
    to the smaller vec_id. A query never finds its own id. It looks at whole
    cells until it has met so many vectors that ``trials`` queries, compared with
    all vectors, found the share ``recall`` of their true neighbours. Centroids
    are fitted on about ``sample`` vectors; every vector is indexed, with about
    ``cell_rows`` in a cell.

    Vectors that are null, zero, of another length than most, or that hold a
    null or non-finite component take no part, nor do rows without an id. Of
    equal vectors only the ``count + 1`` smallest ids are compared, as no
    other can be among the nearest. Repeated rows
    count once, and so do queries that repeat an id.
    """
    usual = vectors.where("size(embedding) > 0").groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    schema = "query_id long, rank int, vec_id long, score double"
    if usual is None:
        return vectors.sparkSession.createDataFrame([], schema)
    sound = (
        f"vec_id is not null and size(embedding) = {usual['n']} and exists(embedding, x -> x != 0)"
        " and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    )
    alike = [F.xxhash64("embedding").alias("a"), F.hash("embedding").alias("b")]
    distinct = vectors.where(sound).select("vec_id", "embedding", *alike).dropDuplicates(["vec_id", "a", "b"])
    copy = F.row_number().over(W.partitionBy("a", "b").orderBy("vec_id"))
    entries = written(distinct.withColumn("copy", copy).where(F.col("copy") <= count + 1).select("vec_id", "embedding"), "vectors")
    total = entries.count()
    if not total:
        return vectors.sparkSession.createDataFrame([], schema)

    share = min(1.0, sample / total)
    drawn = entries.where(F.pmod(F.xxhash64("vec_id", F.lit(5)), F.lit(1 << 20)) <= share * (1 << 20)).collect()
    points = np.array([r["embedding"] for r in sorted(drawn) or [entries.first()]])
    made = MultiIndex(points, int(np.clip(np.sqrt(total / cell_rows), 1, 256)))

    def place(source: Iterable[tuple]) -> Iterator[tuple]:
        for vec_id, vector in source:
            yield vec_id, made.cell(vector), vector

    index = map_columns(entries, ["vec_id", "embedding"], place, "vec_id long, cell int, embedding array<float>")
    index = written(index, "multi-index")
    for row in index.groupBy("cell").count().collect():
        made.held[row["cell"]] = row["count"]
    asked = queries.where(sound).select("vec_id", "embedding").dropDuplicates(["vec_id"])
    trial = [tuple(r) for r in asked.orderBy(F.xxhash64("vec_id"), "vec_id").limit(trials).collect()]
    # At least enough for a full list beside the query itself.
    visit = max(count + 1, _needed_visits(index, made, trial, count, recall))

    # Bins join neighbouring cells up to PART vectors; a larger cell is dealt over several parts.
    bins = np.cumsum(made.held) // PART
    parts = np.maximum(1, -(-made.held // PART))

    def walk(source: Iterable[tuple]) -> Iterator[tuple]:
        for query_id, vector in source:
            visited: dict[tuple[int, int], list[int]] = {}
            for cell, met in made.walk(vector):
                if met >= visit:
                    break
                for part in range(parts[cell]):
                    visited.setdefault((int(bins[cell]), part), []).append(cell)
            for key, cells in visited.items():
                yield query_id, *key, cells, vector

    visits = map_columns(asked, ["vec_id", "embedding"], walk, "query_id long, bin int, part int, cells array<int>, vector array<float>")
    used = np.flatnonzero(made.held)
    layout = vectors.sparkSession.createDataFrame(
        [(int(c), int(bins[c]), int(parts[c])) for c in used], "cell int, bin int, parts int"
    )
    dealt = index.join(layout, "cell").withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts").cast("int")).drop("parts")
    found = (
        dealt.groupBy("bin", "part")
        .cogroup(visits.groupBy("bin", "part"))
        .applyInPandas(lambda left, right: _nearest(left, right, count), "query_id long, vec_id long, score double")
    )
    return _best(found, count).select("query_id", "rank", "vec_id", "score")
