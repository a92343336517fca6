"""Joins of rows with an aggregate over the same rows, whatever the size of a group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.session import fresh_dir

LARGE_SHARE = 1000


def join_own_groups(rows: DataFrame, groups: DataFrame, keys: list[str], value: str, members: str, spread_by: list[str]) -> DataFrame:
    """Give each row the ``value`` of its group in ``groups``; rows without a group drop out.

    ``groups`` has one row per group of ``rows`` and counts its ``members``.
    Spark doesn't split a skewed join whose other side was grouped by the same
    keys, so a large group would land in one task. Here groups with at least one
    in a thousand of all grouped rows, of which there are at most a thousand,
    are broadcast. Their rows go through the join of the other groups spread by
    the columns ``spread_by``, as they have nothing to find there. ``keys`` must
    not be null.
    """
    spark = rows.sparkSession
    path = fresh_dir(spark, "groups")
    groups.select(*keys, value, members).write.parquet(path)
    groups = spark.read.parquet(path)
    total = groups.agg(F.sum(members)).first()[0] or 0
    large = F.col(members) * LARGE_SHARE >= total
    known = groups.filter(large).select(*keys, F.col(value).alias("_large"))
    # Always 0, but not a literal: the optimizer would take that out of the join's keys.
    zero = F.least(F.col(members), F.lit(0)).cast("int")
    others = groups.filter(~large).select(*keys, zero.alias("_spread"), F.col(value).alias("_small"))
    spread = F.when(F.col("_large").isNull(), F.lit(0)).otherwise(1 + F.pmod(F.hash(*spread_by), F.lit(1 << 20)))
    found = rows.join(F.broadcast(known), keys, "left").withColumn("_spread", spread).join(others, [*keys, "_spread"], "left")
    return found.withColumn(value, F.coalesce("_large", "_small")).filter(F.col(value).isNotNull()).drop("_large", "_small", "_spread")
