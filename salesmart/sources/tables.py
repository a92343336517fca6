"""Declared schemas of the landing tables and the stored mart, and their scan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _I, _D, _TS, _DT = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.TimestampType(), T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    # One row per delivered worksheet export: its header row and metadata.
    "sheet_exports": _schema(
        ("export_id", _L),
        ("depot_code", _S),
        ("file_name", _S),
        ("worksheet", _S),
        ("exported_at", _TS),
        ("headers", T.ArrayType(_S, True)),
    ),
    # One row per data row of an export; cell i sits under header i.
    "sheet_rows": _schema(
        ("export_id", _L),
        ("row_num", _I),
        ("received_at", _TS),
        ("cells", T.ArrayType(_S, True)),
    ),
    "mart_sales": _schema(
        ("transaction_key", _S),
        ("date_key", _L),
        ("customer_key", _S),
        ("service_key", _S),
        ("quantity", _L),
        ("liters_used", _D),
        ("unit_price", _L),
        ("revenue", _L),
        ("cost", _L),
        ("profit", _L),
    ),
    "mart_customers": _schema(("customer_key", _S), ("customer_name", _S), ("customer_type", _S)),
    "mart_services": _schema(("service_key", _S), ("service_type", _S)),
    "mart_dates": _schema(
        ("date_key", _L),
        ("sale_date", _DT),
        ("day", _L),
        ("day_name", _S),
        ("month", _L),
        ("month_name", _S),
        ("year", _L),
    ),
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan ``{root}/{name}.parquet`` with its declared schema (no inference)."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")
