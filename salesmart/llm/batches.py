"""Run a Python function over the Arrow batches of a DataFrame's columns."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def map_columns(df: DataFrame, columns: list[str], rows: Callable[[Iterable[tuple]], Iterator[tuple]], schema: str) -> DataFrame:
    """Feed ``rows`` an iterator over a partition's values of ``columns``; it yields output tuples.

    Rows stream through in Arrow batches, so a task holds one input and one
    output batch, whatever the size of its partition.
    """
    out = df.sparkSession.createDataFrame([], schema).schema
    names = out.fieldNames()
    types = None

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nonlocal types
        if types is None:
            from pyspark.sql.pandas.types import to_arrow_schema

            types = to_arrow_schema(out)
        source = (row for b in batches for row in zip(*(column.to_pylist() for column in b.columns)))
        held: list[tuple] = []
        size = 0
        for row in rows(source):
            held.append(row)
            size += 64 + sum(len(v) for v in row if isinstance(v, (bytes, str)))
            if len(held) >= 5000 or size > 16 << 20:
                yield _batch(held, names, types)
                held, size = [], 0
        if held:
            yield _batch(held, names, types)

    return df.select(*columns).mapInArrow(run, out)


def _batch(rows: list[tuple], names: list[str], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(values, schema.field(n).type) for n, values in zip(names, zip(*rows))], schema=schema)
