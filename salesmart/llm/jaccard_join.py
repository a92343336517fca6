"""Near-duplicate documents: a Jaccard self-join on word shingles.

MinHash bands propose groups of documents that may be alike. Every pair within
a proposed group is then compared on its full shingle sets, in blocks of
bounded size that count links and never list them, so a group of thousands of
near copies yields one row per document and not one per pair.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.batches import map_columns
from salesmart.llm.components import connected_components
from salesmart.llm.files import written
from salesmart.llm.shingles import choose_bands, hash_family, minhash, mix, shingles

# The most documents, and about the most shingles, on each side of a comparison.
BLOCK = 1024
BLOCK_SHINGLES = 1 << 20


def _signatures(docs: DataFrame, size: int, bands: int, rows: int, signs: bool = False) -> DataFrame:
    """Per document, a 128-bit name and the size of its shingle set, and one hash for each band."""
    family = hash_family(bands * rows)
    order = np.arange(bands, dtype=np.uint64)

    def run(source: Iterable[tuple]) -> Iterator[tuple]:
        for doc_id, text in source:
            found = np.unique(shingles(text, size, signs))
            if not len(found):
                yield doc_id, None, None, 0, None
                continue
            name = [int(mix(found + np.uint64(i)).sum(dtype=np.uint64).view(np.int64)) for i in (1, 2)]
            band = mix(_fold(minhash(found, family).reshape(bands, rows)) + order)
            yield doc_id, *name, len(found), band.view(np.int64).tolist()

    return map_columns(docs, ["doc_id", "text"], run, "doc_id long, set_a long, set_b long, shingles long, bands array<long>")


def _fold(rows: np.ndarray) -> np.ndarray:
    """One hash for each row of a matrix."""
    out = np.zeros(len(rows), np.uint64)
    for column in rows.T:
        out = mix(out * np.uint64(31) + column)
    return out


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all pairwise intersections, as products of slices of the incidence matrix."""
    values, column, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    shared = seen > 1
    place = np.cumsum(shared) - 1
    keep = shared[column]
    row, column = row[keep], place[column[keep]]
    out = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    width = 2048
    for at in range(0, int(shared.sum()), width):
        lo, hi = np.searchsorted(column, (at, at + width))
        part = np.zeros((len(sets), width), np.float32)
        part[row[lo:hi], column[lo:hi] - at] = 1
        out += part @ part.T
    return out


def _compare(group: pd.DataFrame, size: int, similarity: float) -> pd.DataFrame:
    """Links of the documents of one block, or between two blocks, of a proposed group.

    ``side`` is 0 for both sides of a block with itself, else 1 and 2. Each
    document comes back with the copies it is linked to and the smallest
    document it reaches through links seen here.
    """
    if group["doc_id"].duplicated().any():
        group = group.sort_values(["doc_id", "text"]).drop_duplicates("doc_id")
    ids = group["doc_id"].to_numpy()
    copies = group["copies"].to_numpy()
    side = group["side"].to_numpy()
    sets = [np.unique(shingles(t, size)) for t in group["text"]]
    sizes = np.array([len(s) for s in sets], np.float32)
    both = _overlaps(sets)
    # |A & B| / |A | B| >= s, without dividing; the slack covers rounding only.
    linked = both * (1 + similarity) >= similarity * (sizes[:, None] + sizes[None, :]) - 1e-3
    np.fill_diagonal(linked, False)
    reach = linked.copy()
    if (side > 0).any():
        linked &= side[:, None] != side[None, :]
    root = ids.copy()
    while True:
        lower = np.minimum(root, np.where(reach, root[None, :], np.iinfo(np.int64).max).min(axis=1))
        if (lower == root).all():
            break
        root = lower
    return pd.DataFrame({"doc_id": ids, "links": linked @ copies, "root": root})


def _proposed(entries: DataFrame) -> DataFrame:
    """``(id, component)``: documents joined by chains of equal band hashes."""
    shared = entries.groupBy("band").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last")).where("hub < last")
    # Stored, so that Spark can split the join where one band holds very many documents.
    linked = entries.join(written(shared, "bands"), "band").select("doc_id", "hub")
    return connected_components(linked, "doc_id", "hub")


def likely_copies(docs: DataFrame, ids: DataFrame, similarity: float = 0.8, size: int = 5, recall: float = 0.95) -> DataFrame:
    """``(id, component)``: the groups of two and more likely near copies among the documents of ``ids``.

    Groups are those that a few MinHash bands propose; no texts are compared,
    so this is cheaper than near_duplicates and less exact. Runs of signs count
    as words. ``component`` is the smallest id of the group.
    """
    bands, rows = choose_bands(similarity, recall, 64)
    signed = written(_signatures(docs, size, bands, rows, signs=True).where("bands is not null").select("doc_id", "bands"), "copy-signatures")
    entries = signed.join(ids.select("doc_id"), "doc_id", "left_semi").select("doc_id", F.explode("bands").alias("band"))
    return _proposed(entries)


def near_duplicates(docs: DataFrame, similarity: float = 0.8, size: int = 5, recall: float = 0.999) -> DataFrame:
    """``(doc_id, class_id, links)``, one row per document.

    Two documents are linked if the Jaccard similarity of their sets of
    ``size``-word shingles is at least ``similarity``. ``links`` counts the
    documents linked to this one, equal ones included. ``class_id`` is the
    smallest doc_id that a chain of links reaches. A pair of exactly the
    threshold's similarity is proposed with probability ``recall``, a closer
    one with more.

    Documents whose text is null or has no word link to nothing and are a
    class of their own. A text of fewer than ``size`` words is one shingle. A
    null doc_id has a null class and no links. Rows that repeat a doc_id are
    copies of it if their texts agree. Other columns are not looked at.
    """
    bands, rows = choose_bands(similarity, recall)
    signed = written(_signatures(docs, size, bands, rows), "signatures")
    named = signed.where("doc_id is not null and set_a is not null")
    # One document stands for all with an equal shingle set.
    classes = written(named.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("rep"), F.count("*").alias("copies"), F.max("shingles").alias("shingles")), "classes")
    first = classes.select(F.col("rep").alias("doc_id"), "set_a", "set_b", "copies")
    lengths = classes.select(F.col("rep").alias("id"), "shingles").dropDuplicates(["id"])
    entries = (
        named.join(first, ["doc_id", "set_a", "set_b"])
        .dropDuplicates(["doc_id", "set_a", "set_b"])
        .select("doc_id", F.explode("bands").alias("band"))
    )
    proposed = written(_proposed(entries), "proposed")

    blocks = F.ceil(F.greatest(F.count("*") / BLOCK, F.sum("shingles") / BLOCK_SHINGLES)).cast("int")
    sizes = written(proposed.join(lengths, "id").groupBy("component").agg(blocks.alias("blocks")), "blocks")
    members = (
        proposed.join(sizes, "component")
        .join(first.withColumnRenamed("doc_id", "id"), "id")
        .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    )
    texts = docs.select(F.col("doc_id").alias("id"), "text")
    pairs = (
        members.join(texts, "id")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            F.col("id").alias("doc_id"),
            "copies",
            "text",
            "component",
            F.least("block", "other").alias("low"),
            F.greatest("block", "other").alias("high"),
            F.when(F.col("block") == F.col("other"), 0).when(F.col("block") < F.col("other"), 1).otherwise(2).alias("side"),
        )
    )
    compared = pairs.groupBy("component", "low", "high").applyInPandas(
        lambda group: _compare(group, size, similarity), "doc_id long, links long, root long"
    )
    compared = written(compared, "compared")
    links = compared.groupBy("doc_id").agg(F.sum("links").alias("near"))
    groups = connected_components(compared, "doc_id", "root").withColumnRenamed("id", "rep")
    known = (
        classes.join(links.withColumnRenamed("doc_id", "rep"), "rep", "left")
        .join(groups, "rep", "left")
        .select(
            "set_a",
            "set_b",
            F.coalesce("component", "rep").alias("class_id"),
            (F.col("copies") - 1 + F.coalesce("near", F.lit(0))).alias("links"),
        )
    )
    return signed.join(known, ["set_a", "set_b"], "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("links", F.lit(0)).alias("links")
    )
