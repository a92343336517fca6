"""Worksheet months that were delivered more than once.

Deliveries of one month are exports of one depot with the same file name, but
for the ``_v2`` that marks a file sent again. They follow each other by
``exported_at``, then ``export_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart import preset
from salesmart.operators.ledger import conform_rows

SHEET_COLUMNS = ("depot_code", "_sheet")


def name_sheet(exports: DataFrame) -> DataFrame:
    """Add ``_sheet``, the file name that all deliveries of a worksheet month share."""
    return exports.withColumn("_sheet", F.regexp_replace("file_name", r"_v2\.csv\z", ".csv"))


def latest_deliveries(exports: DataFrame) -> DataFrame:
    """The last delivery of every worksheet month among ``exports``."""
    newest = Window.partitionBy(*SHEET_COLUMNS).orderBy(F.desc("exported_at"), F.desc("export_id"))
    return name_sheet(exports).withColumn("_age", F.row_number().over(newest)).filter("_age = 1").drop("_age", "_sheet")


def delivery_changes(rows: DataFrame, conformed_exports: DataFrame) -> DataFrame:
    """Rows whose number of copies differs between a delivery and the one just before it.

    Rows are the same when all ten texts are equal as typed. Every row counts
    once for its own delivery and once as "before" for the next one, so all
    deliveries are compared in one grouped sum, which adds up copies before
    anything is shuffled. Exports missing a required header take no part.
    """
    order = Window.partitionBy(*SHEET_COLUMNS).orderBy("exported_at", "export_id")
    accepted = name_sheet(conformed_exports.filter("accepted"))
    chained = accepted.withColumns(
        {"_previous": F.lag("export_id").over(order), "_next": F.lead("export_id").over(order)}
    ).filter("_previous is not null or _next is not null")
    texts = list(preset.FIELD_NAMES)
    typed = conform_rows(rows, chained, carry=("_previous", "_next"))

    def role(delivery: str, previous: str, before: int) -> Column:
        pair = F.struct(
            F.col(delivery).alias("export_id"), F.col(previous).alias("previous_export_id"), F.lit(before).alias("before"), F.lit(1 - before).alias("after")
        )
        return F.when(F.col(delivery).isNotNull() & F.col(previous).isNotNull(), pair)

    roles = F.array_compact(F.array(role("export_id", "_previous", 0), role("_next", "export_id", 1)))
    counted = typed.select(F.inline(roles), *texts).groupBy("export_id", "previous_export_id", *texts)
    copies = counted.agg(F.sum("before").alias("copies_before"), F.sum("after").alias("copies_after"))
    return copies.filter("copies_before <> copies_after")
