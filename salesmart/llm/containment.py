"""Benchmark items inside training documents.

A short item is a tiny part of a long document, so their Jaccard similarity
says little. Items are therefore split into classes by size, and for each class
a document is searched in overlapping stretches about as long as the items:
MinHash then finds a contained item with high recall (after LSH Ensemble, Zhu
et al., 2016). Each hit is verified on the exact shingle sets.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.batches import map_columns
from salesmart.llm.files import written
from salesmart.llm.shingles import hash_family, shingles


class ItemIndex:
    """MinHash tables of a block of items, one for each size class."""

    def __init__(self, items: list[tuple[int, str]], size: int, containment: float, recall: float):
        self.size, self.containment = size, containment
        self.sets = [(item_id, np.unique(shingles(text, size))) for item_id, text in items]
        self.sets = [(item_id, found) for item_id, found in self.sets if len(found)]
        # An item of more than length / 2 shingles, cut by nothing, lies within one stretch of 2 x length.
        lowest = containment / 4 / (1 + (1 - containment) / 4)
        count = int(np.ceil(np.log1p(-recall) / np.log1p(-lowest)))
        self.family = hash_family(count)
        self.rows = np.arange(count, dtype=np.uint64)
        self.tables: dict[int, dict[int, list[int]]] = {}
        for at, (_, found) in enumerate(self.sets):
            table = self.tables.setdefault(1 << int(len(found) - 1).bit_length(), defaultdict(list))
            for key in self._keys(self._hash(found).min(axis=0)).tolist():
                table[key].append(at)
        self.keys = {length: np.array(sorted(table), np.uint64) for length, table in self.tables.items()}

    def _hash(self, values: np.ndarray) -> np.ndarray:
        factors, offsets = self.family
        return values[:, None] * factors + offsets

    def _keys(self, least: np.ndarray) -> np.ndarray:
        """Minima that also tell which permutation they are of."""
        return (least + self.rows) * np.uint64(0x9E3779B97F4A7C15) ^ self.rows

    def _candidates(self, found: np.ndarray) -> set[int]:
        hits: set[int] = set()
        step = max(self.tables)
        for low in range(0, len(found), max(step, 8192 // step * step)):
            # One stretch more than the block, so that no item is cut at its end.
            block = self._hash(found[low : low + max(step, 8192 // step * step) + step])
            for length, table in self.tables.items():
                least = np.minimum.reduceat(block, np.arange(0, len(block), length), axis=0)
                if len(least) > 1:
                    least = np.minimum(least[:-1], least[1:])
                keys, wanted = self._keys(least).ravel(), self.keys[length]
                place = np.minimum(np.searchsorted(wanted, keys), len(wanted) - 1)
                for key in set(keys[wanted[place] == keys].tolist()):
                    hits.update(table[key])
        return hits

    def search(self, text: str) -> Iterator[tuple[int, int, int]]:
        """The items contained in a text: id, shared shingles and shingles of the item."""
        found = shingles(text, self.size)
        if not self.tables or not len(found):
            return
        hits = self._candidates(found)
        if hits:
            whole = np.unique(found)
            for at in sorted(hits):
                item_id, wanted = self.sets[at]
                shared = len(np.intersect1d(wanted, whole, assume_unique=True))
                if shared >= self.containment * len(wanted) - 1e-9:
                    yield item_id, shared, len(wanted)


def find_items(
    docs: DataFrame, items: DataFrame, containment: float = 0.8, size: int = 5, recall: float = 0.9999, block: int = 5_000
) -> DataFrame:
    """``(doc_id, item_id, containment, shared, shingles)`` for every item found in a document.

    An item is found if at least the share ``containment`` of its distinct
    ``size``-word shingles occur in the document. Items are read in blocks of
    ``block``, so that each worker's index has a fixed bound; every block is
    searched for in all documents. What was found is stored, so that texts reach
    the workers in small batches and later steps read a small table.

    Items without words are found nowhere, and a null or empty document
    contains nothing. Items of fewer than ``size`` words have one shingle and
    are found in equal texts only. Rows that repeat an id each count.
    """
    spark = docs.sparkSession
    schema = "doc_id long, item_id long, containment double, shared int, shingles int"

    def search(index_of) -> DataFrame:
        def run(source: Iterable[tuple]) -> Iterator[tuple]:
            index = index_of.value
            for doc_id, text in source:
                for item_id, shared, wanted in index.search(text or ""):
                    yield doc_id, item_id, shared / wanted, shared, wanted

        return map_columns(docs, ["doc_id", "text"], run, schema)

    found = spark.createDataFrame([], schema)
    rows: list[tuple[int, str]] = []
    for row in items.where(F.col("text").isNotNull()).select("item_id", "text").toLocalIterator():
        rows.append(tuple(row))
        if len(rows) == block:
            found, rows = found.unionByName(search(spark.sparkContext.broadcast(ItemIndex(rows, size, containment, recall)))), []
    if rows:
        found = found.unionByName(search(spark.sparkContext.broadcast(ItemIndex(rows, size, containment, recall))))
    return written(found, "found-items")
