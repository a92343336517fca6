"""Connected components of an edge table, as joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.files import written


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``(id, component)`` for every id of an edge; a component is named by its smallest id.

    Alternates two rewrites of the edges, "large star" and "small star"
    (Kiveris et al., 2014): each id links its larger, then its smaller
    neighbours to the smallest one. Edges never grow in number and end as one
    star per component after few rounds. Each round is written to the shared folder.
    """
    ends = edges.select(F.greatest(a, b).cast("long").alias("big"), F.least(a, b).cast("long").alias("small"))
    links = written(ends.where("big > small").distinct(), "links")
    before = _state(links)
    while True:
        # Stored, so that Spark sees its size and can split the links of an id that has very many.
        least = written(links.groupBy(F.col("big").alias("small")).agg(F.min("small").alias("root")), "roots")
        large = links.join(least, "small", "left").select("big", F.coalesce("root", "small").alias("small")).distinct()
        least = large.groupBy("big").agg(F.min("small").alias("root"))
        small = large.join(least, "big").where("small > root").select(F.col("small").alias("big"), F.col("root").alias("small"))
        links = written(small.unionByName(least.withColumnRenamed("root", "small")).distinct(), "links")
        state = _state(links)
        if state == before:
            break
        before = state
    return links.select(F.col("big").alias("id"), F.col("small").alias("component")).unionByName(
        links.select(F.col("small").alias("id"), F.col("small").alias("component")).distinct()
    )


def _state(links: DataFrame) -> tuple:
    """A count and checksum that tell whether a round changed the links."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("big", "small").cast("decimal(38,0)"))).first())
