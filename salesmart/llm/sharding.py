"""Spread documents over shards of nearly equal bytes, keeping equal texts together.

The groups of equal texts are dealt by the differencing method of Karmarkar and
Karp (1982): of all partial partitions, the two with the largest spread are
combined, the fullest shards of one with the emptiest of the other.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from salesmart.llm.files import written
from salesmart.session import fresh_dir

BUNDLES = 1 << 15
BLOCK_BYTES = 16 << 20


def difference(sizes: list[int], shards: int) -> list[int]:
    """The shard of each size, so that the shards' sums are nearly equal.

    A partial partition is kept as its sums, largest first. Combining two notes
    where each of their sums went; read backwards from the last one, these notes
    tell the shard of every size.
    """
    parts = {i: [size] + [0] * (shards - 1) for i, size in enumerate(sizes)}
    heap = [(-size, i) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    notes = []
    while len(heap) > 1:
        (_, a), (_, b) = heapq.heappop(heap), heapq.heappop(heap)
        sums = [x + y for x, y in zip(parts.pop(a), reversed(parts.pop(b)))]
        order = sorted(range(shards), key=sums.__getitem__, reverse=True)
        new = len(sizes) + len(notes)
        least = sums[order[-1]]
        parts[new] = [sums[i] - least for i in order]
        notes.append((a, b, order))
        heapq.heappush(heap, (-parts[new][0], new))
    places = {len(sizes) + len(notes) - 1: list(range(shards))}
    for new in range(len(notes) - 1, -1, -1):
        a, b, order = notes[new]
        shard_of = places.pop(len(sizes) + new)
        places[a], places[b] = [0] * shards, [0] * shards
        for at, i in enumerate(order):
            places[a][i] = places[b][shards - 1 - i] = shard_of[at]
    return [places[i][0] for i in range(len(sizes))]


def write_shards(docs: DataFrame, folder: str, shards: int = 8, bundles: int = BUNDLES) -> DataFrame:
    """Write all documents into ``folder``, one subfolder a shard, and return what it holds.

    Returns ``(doc_id, text, slot, shard)``; ``slot`` numbers a shard's
    documents from 0 without gaps, ascending from file to file. A document
    weighs its text's UTF-8 bytes plus 1. Documents with equal texts share a
    shard, null counting as empty, so a shard is never smaller than its largest
    group. Repeated rows and null ids are placed like any other; further
    columns are left out.

    Groups smaller than one part in ``bundles`` of all bytes are dealt in
    bundles, chosen by a hash of the text. The driver thus deals at most twice
    that many sizes, whatever the number of documents. Each shard is numbered in
    blocks of about 16 MB, so neither a large shard nor a large group of copies
    is ever in one task.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    keyed = docs.select("doc_id", "text", F.xxhash64(text).alias("content"), (F.octet_length(text) + 1).cast("long").alias("size"))
    rows = written(keyed.drop("text"), "document-sizes")
    groups = written(rows.groupBy("content").agg(F.sum("size").alias("size")), "text-groups")
    total = groups.agg(F.sum("size")).first()[0] or 0
    large = F.col("size") * bundles >= total
    bundle = F.pmod("content", F.lit(bundles))
    dealt = groups.groupBy(large.alias("large"), F.when(large, F.col("content")).otherwise(bundle).alias("item")).agg(F.sum("size").alias("size"))
    items = sorted(tuple(r) for r in dealt.collect())
    places = difference([size for *_, size in items], shards)
    sums = [0] * shards
    for (*_, size), shard in zip(items, places):
        sums[shard] += size
    blocks = F.array(*[F.lit(1 + s // BLOCK_BYTES) for s in sums])
    found = {
        kind: spark.createDataFrame([(item, shard) for (is_large, item, _), shard in zip(items, places) if is_large == kind], f"item long, {name} int")
        for kind, name in ((True, "own"), (False, "shared"))
    }

    def placed(df: DataFrame) -> DataFrame:
        # Both tables have at most ``bundles`` rows.
        out = df.join(F.broadcast(found[True]), F.col("content") == F.col("item"), "left").drop("item")
        out = out.join(F.broadcast(found[False]), bundle == F.col("item"), "left").drop("item")
        out = out.withColumn("shard", F.coalesce("own", "shared")).drop("own", "shared")
        return out.withColumn("block", F.pmod(F.xxhash64("doc_id"), blocks[F.col("shard")]))

    counts = placed(rows).groupBy("shard", "block").count()
    earlier = W.partitionBy("shard").orderBy("block").rowsBetween(W.unboundedPreceding, -1)
    starts = written(counts.select("shard", "block", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("start")), "shard-blocks")
    within = F.row_number().over(W.partitionBy("shard", "block").orderBy("doc_id", "content"))
    numbered = placed(keyed).join(starts, ["shard", "block"]).withColumn("slot", (F.col("start") + within - 1).cast("int"))
    out = numbered.select("doc_id", "text", "slot", "shard")
    out.write.partitionBy("shard").parquet(folder)
    return spark.read.schema(out.schema).parquet(folder)


def shard_contents(docs: DataFrame) -> DataFrame:
    """Write the documents into shards in the shared work folder and list what these hold."""
    text = F.coalesce("text", F.lit(""))
    return write_shards(docs, fresh_dir(docs.sparkSession, "shards")).select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
