"""Data-quality reports and the gates built on them.

Every check is a report DataFrame first; a gate is an action that reads one
small aggregate row and raises when the report shows a violation. Reports
aggregate before they shuffle: per-key counts are combined map-side, so a hot
key costs one row per task, not one per sale.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class GateError(RuntimeError):
    """A quality gate found a violation; nothing was written."""


def null_profile(df: DataFrame, columns: list[str]) -> DataFrame:
    """Null count per column, one row per column, in ``columns`` order.

    One aggregate pass counts every column (NaN counts as null on doubles),
    then ``stack`` turns the single row into rows.
    """
    counts = []
    for c in columns:
        col = F.col(c)
        missing = col.isNull()
        if isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType)):
            missing = missing | F.isnan(col)
        counts.append(F.count_if(missing).alias(c))
    wide = df.agg(*counts)
    stack = ", ".join(f"'{c}', `{c}`" for c in columns)
    return wide.selectExpr(f"stack({len(columns)}, {stack}) AS (column_name, nulls)")


def duplicate_keys(df: DataFrame, key: str, distinct_of: str | None = None) -> DataFrame:
    """Keys held by more than one row: ``rows``, ``extra_rows`` and optionally
    the number of distinct ``distinct_of`` values among them."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    if distinct_of:
        aggs.append(F.count_distinct(distinct_of).alias(f"distinct_{distinct_of.split('_')[0]}s"))
    return (
        df.groupBy(key)
        .agg(*aggs)
        .filter(F.col("rows") > 1)
        .withColumn("extra_rows", F.col("rows") - 1)
    )


def missing_references(fact: DataFrame, dim: DataFrame, key: str, measures: list[str]) -> DataFrame:
    """Fact keys absent from ``dim``, with the rows and measure sums they carry.

    The fact is aggregated to one row per key before the anti-join, so the
    join shuffles distinct keys only and a hot key cannot skew it.
    """
    per_key = fact.groupBy(key).agg(
        F.count(F.lit(1)).alias("fact_rows"), *[F.sum(m).alias(m) for m in measures]
    )
    return per_key.join(dim.select(key), key, "left_anti")


def key_collisions(dim_customer: DataFrame) -> DataFrame:
    """Customer keys held by two or more customers, with the hashed texts."""
    member = F.concat(F.col("customer_name"), F.lit("_"), F.col("customer_type"))
    return (
        dim_customer.groupBy("customer_key")
        .agg(F.count(F.lit(1)).alias("customers"), F.sort_array(F.collect_list(member)).alias("members"))
        .filter(F.col("customers") >= 2)
    )


def stage_counts(stages: dict[str, DataFrame]) -> DataFrame:
    """One row per stage with its row count, as one union of count aggregates."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("stage"), "rows") for name, df in stages.items()]
    return reduce(DataFrame.unionByName, parts)


def require_rows(df: DataFrame, what: str) -> None:
    """Fail when ``df`` has no row (reads at most one row)."""
    if df.isEmpty():
        raise GateError(f"{what} is empty")


def require_zero(report: DataFrame, what: str, value_col: str | None = None) -> None:
    """Fail when ``report`` has any row (or, given ``value_col``, a nonzero total)."""
    if value_col is None:
        if not report.isEmpty():
            sample = [r.asDict() for r in report.limit(5).collect()]
            raise GateError(f"{what}: violations found, for example {sample}")
        return
    total = report.agg(F.sum(value_col)).collect()[0][0] or 0
    if total:
        raise GateError(f"{what}: {total} violations")
