"""Worksheet exports delivered as CSV files, read into the landing tables.

Each file is one export of a worksheet: its first record is the header row,
the rest are data rows in sheet order. ``read_worksheet_csv`` returns the
two landing tables the ledger jobs read, ``sheet_exports`` (one row per file)
and ``sheet_rows`` (one row per data record), so a folder of exported files
can be loaded exactly like landed exports.

The CSV reader runs with ``multiLine`` so quoted cells may hold commas and
line breaks; a multi-line file is not split, so one task reads each file
front to back and ``monotonically_increasing_id`` follows the file's record
order. Record positions are then numbered per file by a window over that
file's records only: a file is one worksheet export, so its size is bounded
by one sheet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.sources.tables import SCHEMAS

FIRST_WIDTH = 64


def read_worksheet_csv(
    spark: SparkSession,
    paths: str | list[str],
    worksheet: str = "Data Input",
    encoding: str = "UTF-8",
) -> tuple[DataFrame, DataFrame]:
    """Read CSV worksheet exports into ``(sheet_exports, sheet_rows)``.

    ``export_id`` is a 64-bit hash of the file path, ``depot_code`` the file
    name up to its first underscore, ``exported_at`` and ``received_at`` the
    file's modification time, and ``row_num`` the spreadsheet row number (the
    header is row 1). Cells beyond the last non-empty one are dropped, as a
    sheet exporter drops trailing blank cells, and wholly blank records are
    skipped. Every column that holds a cell is read, however many there are.
    """
    max_columns = FIRST_WIDTH
    # One column more is read than is kept: a cell in it means that the files are wider.
    while not _cells(spark, paths, max_columns + 1, encoding).where(F.col(f"c{max_columns}").isNotNull()).isEmpty():
        max_columns *= 2
    raw = (
        _cells(spark, paths, max_columns, encoding)
        .select(
            F.col("_metadata.file_path").alias("file_path"),
            F.col("_metadata.file_name").alias("file_name"),
            F.col("_metadata.file_modification_time").alias("modified_at"),
            F.monotonically_increasing_id().alias("_pos"),
            F.array(*[F.coalesce(F.col(f"c{i}"), F.lit("")) for i in range(max_columns)]).alias("_cells"),
        )
    )
    last = F.aggregate(
        F.sequence(F.lit(1), F.lit(max_columns)),
        F.lit(0),
        lambda acc, i: F.when(F.element_at("_cells", i) != "", i).otherwise(acc),
    )
    records = (
        raw.withColumn("_record", F.row_number().over(Window.partitionBy("file_path").orderBy("_pos")))
        .withColumn("_width", last)
        .withColumn("cells", F.slice("_cells", 1, F.greatest(F.col("_width"), F.lit(1))))
    )
    export_id = F.xxhash64("file_path")
    exports = records.filter(F.col("_record") == 1).select(
        export_id.alias("export_id"),
        F.substring_index("file_name", "_", 1).alias("depot_code"),
        "file_name",
        F.lit(worksheet).alias("worksheet"),
        F.col("modified_at").alias("exported_at"),
        F.col("cells").alias("headers"),
    )
    rows = records.filter((F.col("_record") > 1) & (F.col("_width") > 0)).select(
        export_id.alias("export_id"),
        F.col("_record").cast("int").alias("row_num"),
        F.col("modified_at").alias("received_at"),
        "cells",
    )
    return _declared(exports, "sheet_exports"), _declared(rows, "sheet_rows")


def _cells(spark: SparkSession, paths: str | list[str], width: int, encoding: str) -> DataFrame:
    """The first ``width`` cells of every record, as columns ``c0``, ``c1`` and so on."""
    return (
        spark.read.schema(T.StructType([T.StructField(f"c{i}", T.StringType(), True) for i in range(width)]))
        .option("header", False)
        .option("multiLine", True)
        .option("quote", "\"")
        .option("escape", "\"")
        .option("encoding", encoding)
        .option("mode", "PERMISSIVE")
        .csv(paths)
    )


def _declared(df: DataFrame, name: str) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SCHEMAS[name].fields])
