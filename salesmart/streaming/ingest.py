"""Structured Streaming loads of sheet rows as they land.

Sheet rows arrive over time as Parquet files; exports (one header row per
file) are a static table looked up by ``export_id``. Each micro-batch is
handled by ``foreachBatch``:

1. its rows are conformed and typed, and the kept rows with a valid date are
   written to the ``typed`` landing table under the batch id, partitioned by
   sale month; per-export bad-row flags of the batch go to a small
   ``export_flags`` table, and the (export, month) pairs to ``export_months``.
   Rewriting a batch's folders is idempotent, so a replayed batch lands
   exactly once;
2. the quarantine list is re-derived from all export flags (flags only ever
   accumulate, so an export once quarantined stays so);
3. the affected sale months are those of the batch plus every month of an
   export quarantined by this batch. Copies share their raw date text and
   sequence numbers run within one date and customer, so the outputs of a
   month depend only on that month's rows: the affected months are rebuilt from
   the landed rows of those months (partition pruning keeps the read to
   them) and replace just those partitions of the output tables. Mistyped years
   spread sales over decades, so single dates would make very many tiny files;
4. one manifest commit publishes the new partitions and the quarantine list
   together.

Rows whose export has no header row yet wait beside the landing tables and are
taken up once it is there, at the latest after the last batch of a run.

Late rows, copies arriving in a resent export, rows that shift the sequence
numbers of earlier sales and bad rows that quarantine an export already
partly loaded are therefore all accounted for, and each batch costs work in
proportion to the months it touches, not to everything landed so far. The
stream's checkpoint records which source files were processed; a run stopped
at any point and started again from it ends with the same tables, without
loss or double rows.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart import preset
from salesmart.operators import ledger as L
from salesmart.operators import star as S
from salesmart.session import fresh_dir, stored
from salesmart.sources.store import TableStore, new_run_id
from salesmart.sources.tables import SCHEMAS, read_table

MONTH_PART = "month_part"
# Partition values look like ``m202507``: not a date or a number, so
# partition discovery keeps them as strings.
MONTH_PART_FORMAT = "'m'yyyyMM"
# Landing name of rows taken up after a run's last batch. A later run lands them again under it.
AFTER_LAST = 10**12 - 1
# Files that each sale month's rows are spread over in a batch, at most.
FILES_PER_MONTH = 16
# Size of the files that one batch of a backlog takes up.
BACKLOG_BYTES = 1 << 30
TYPED_COLUMNS = ["export_id", "row_num", "depot_code", "exported_at", *preset.FIELD_NAMES]


def sheet_row_stream(
    spark: SparkSession, folder: str, pattern: str = "sheet_rows*.parquet", files_per_batch: int | None = 1
) -> DataFrame:
    """Sheet rows as a stream of what lands in ``folder`` under ``pattern``: Parquet files, or folders of them.

    Without ``files_per_batch``, a batch takes files up to ``BACKLOG_BYTES``. A
    backlog of many files then rebuilds each sale month a few times, not once a file.
    """
    limit = ("maxBytesPerTrigger", BACKLOG_BYTES) if files_per_batch is None else ("maxFilesPerTrigger", files_per_batch)
    return (
        spark.readStream.schema(SCHEMAS["sheet_rows"])
        .option(*limit)
        .parquet(f"{folder.rstrip('/')}/{pattern}")
    )


def spread_months(rows: DataFrame) -> DataFrame:
    """Deal ``rows`` so that writing them by month makes at most ``FILES_PER_MONTH`` files of each."""
    return rows.repartition(MONTH_PART, F.pmod(F.xxhash64(*rows.columns), F.lit(FILES_PER_MONTH)))


def fact_output(kept: DataFrame) -> DataFrame:
    """Fact rows of the kept, accepted rows of some sale months."""
    return S.build_fact_sales(S.occurrence_index(stored(L.validated_rows(kept), "validated-ledger")), keep=("sale_date",))


def daily_output(kept: DataFrame) -> DataFrame:
    """Daily gallons and sales of the kept, accepted rows of some sale months."""
    return L.validated_rows(kept).groupBy("sale_date").agg(F.sum("quantity").alias("y"), F.count(F.lit(1)).alias("sales"))


class LedgerStream:
    """A restartable, incremental ledger load with its state under ``state_root``."""

    def __init__(self, spark: SparkSession, exports: DataFrame, state_root: str):
        self.spark = spark
        self.state_root = state_root.rstrip("/")
        self.conformed_exports = L.conform_headers(exports)
        self.store = TableStore(spark, f"{self.state_root}/tables")

    def _path(self, name: str, batch_id: int | None = None) -> str:
        base = f"{self.state_root}/{name}"
        return base if batch_id is None else f"{base}/batch={batch_id:012d}"

    def waiting(self, batch_id: int) -> DataFrame:
        """Rows that landed before their export's header row, whose header is known now and that no other batch took up."""
        path = self.store._Path(self._path("waiting"))
        schema = T.StructType([*SCHEMAS["sheet_rows"].fields, T.StructField("batch", T.LongType())])
        if not self.store._fs.exists(path):
            return self.spark.createDataFrame([], SCHEMAS["sheet_rows"])
        rows = self.spark.read.schema(schema).parquet(self._path("waiting")).drop("batch")
        taken = self.spark.read.schema("export_id long, batch long").parquet(self._path("taken_up")).where(F.col("batch") != batch_id)
        known = rows.join(self.conformed_exports.select("export_id"), "export_id", "left_semi")
        return known.join(taken.select("export_id"), "export_id", "left_anti").select(*SCHEMAS["sheet_rows"].names)

    def land(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Write the batch's typed kept rows and per-export flags; return the affected months."""
        late = self.waiting(batch_id)
        late.select("export_id").distinct().write.mode("overwrite").parquet(self._path("taken_up", batch_id))
        unknown = batch.join(self.conformed_exports.select("export_id"), "export_id", "left_anti")
        unknown.select(*SCHEMAS["sheet_rows"].names).write.mode("overwrite").parquet(self._path("waiting", batch_id))
        batch = batch.unionByName(late)
        typed = L.type_rows(L.conform_rows(batch, self.conformed_exports)).filter("kept")
        any_bad = reduce(lambda a, b: a | b, [F.col(r) for r in L.BAD_REASONS])
        flags = typed.withColumn("_bad", any_bad).groupBy("export_id").agg(
            *[F.max(F.col(r)).alias(r) for r in L.BAD_REASONS],
            F.count_if(F.col("_bad")).alias("bad_rows"),
            F.min(F.when(F.col("_bad"), F.col("row_num"))).alias("first_bad_row"),
        )
        good = typed.filter(F.col("t_sale_date").isNotNull()).select(
            *TYPED_COLUMNS, F.date_format("t_sale_date", MONTH_PART_FORMAT).alias(MONTH_PART)
        )
        self.typed_schema = good.schema
        spread_months(good).write.mode("overwrite").partitionBy(MONTH_PART).parquet(self._path("typed", batch_id))
        flags.write.mode("overwrite").parquet(self._path("export_flags", batch_id))
        good.select("export_id", MONTH_PART).distinct().write.mode("overwrite").parquet(self._path("export_months", batch_id))
        return self.spark.read.parquet(self._path("export_months", batch_id)).select(MONTH_PART).distinct()

    def rejected(self) -> DataFrame:
        """Quarantined exports with reasons, from the flags of every landed batch."""
        flags = self.spark.read.parquet(self._path("export_flags"))
        per_export = flags.groupBy("export_id").agg(
            *[F.max(r).alias(r) for r in L.BAD_REASONS],
            F.sum("bad_rows").alias("bad_rows"),
            F.min("first_bad_row").alias("first_bad_row"),
        ).filter(F.col("bad_rows") > 0)
        reason = F.lit(None).cast("string")
        for r in reversed(L.BAD_REASONS):
            reason = F.when(F.col(r), F.lit(r)).otherwise(reason)
        exports = self.conformed_exports.select("export_id", "depot_code", "accepted")
        bad = per_export.join(exports, "export_id", "inner").select(
            "export_id", "depot_code", reason.alias("reason"), F.col("bad_rows").cast("bigint"), "first_bad_row"
        )
        missing = exports.filter(~F.col("accepted")).select(
            "export_id",
            "depot_code",
            F.lit("missing_header").alias("reason"),
            F.lit(0).cast("bigint").alias("bad_rows"),
            F.lit(None).cast("int").alias("first_bad_row"),
        )
        return missing.unionByName(bad)

    def run(self, rows: DataFrame, outputs: dict[str, Callable[[DataFrame], DataFrame]]) -> None:
        """Process every batch available now, then stop; the next run resumes."""

        def on_batch(batch: DataFrame, batch_id: int) -> None:
            touched = self.land(batch.select(*[f.name for f in SCHEMAS["sheet_rows"].fields]), batch_id)
            run_id = f"{new_run_id()}-b{batch_id:012d}"
            try:
                rejected = self.store.write("quarantine", self.rejected(), run_id)
                before = self.store.read("quarantine") if self.store.has("quarantine") else rejected.limit(0)
                newly = rejected.select("export_id").join(before.select("export_id"), "export_id", "left_anti")
                export_months = self.spark.read.parquet(self._path("export_months"))
                affected = touched.unionByName(
                    export_months.join(newly, "export_id", "left_semi").select(MONTH_PART)
                ).distinct()
                months = sorted(r[MONTH_PART] for r in affected.collect())
                typed = self.spark.read.schema(self.typed_schema).parquet(self._path("typed")).filter(F.col(MONTH_PART).isin(months))
                kept = typed.join(rejected.select("export_id"), "export_id", "left_anti")
                updates = {}
                for name, build in outputs.items():
                    out = build(kept).withColumn(MONTH_PART, F.date_format("sale_date", MONTH_PART_FORMAT))
                    written = self.store.write_partitions(name, spread_months(out), MONTH_PART, run_id)
                    schema = out.drop(MONTH_PART).schema
                    updates[name] = (MONTH_PART, schema, written, [d for d in months if d not in written])
                self.store.commit(run_id, ["quarantine"], partitioned=updates)
            except Exception:
                self.store.discard(run_id)
                raise

        query = (
            rows.writeStream.foreachBatch(on_batch)
            .option("checkpointLocation", f"{self.state_root}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        if not self.waiting(AFTER_LAST).isEmpty():
            on_batch(self.spark.createDataFrame([], SCHEMAS["sheet_rows"]), AFTER_LAST)


def ingest_ledger(spark: SparkSession, exports: DataFrame, rows: DataFrame, state_root: str) -> DataFrame:
    """Stream ``rows`` into the sales fact under ``state_root``; return the fact."""
    stream = LedgerStream(spark, exports, state_root)
    stream.run(rows, {"fact_sales": fact_output})
    return stream.store.read("fact_sales").select(*preset.FACT_COLUMNS)


def stream_daily_totals(spark: SparkSession, exports: DataFrame, rows: DataFrame, state_root: str) -> DataFrame:
    """Stream ``rows`` into the daily totals table under ``state_root``; return it."""
    stream = LedgerStream(spark, exports, state_root)
    stream.run(rows, {"daily_totals": daily_output})
    return stream.store.read("daily_totals").select(F.col("sale_date").alias("ds"), "y", "sales")


def stream_ledger_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Streaming load of the sheet rows under ``root`` into the sales fact."""
    exports = read_table(spark, root, "sheet_exports")
    return ingest_ledger(spark, exports, sheet_row_stream(spark, root, files_per_batch=None), fresh_dir(spark, "ledger-stream"))


def stream_daily_demand(spark: SparkSession, root: str) -> DataFrame:
    """Streaming daily gallon totals of the sheet rows under ``root``."""
    exports = read_table(spark, root, "sheet_exports")
    return stream_daily_totals(spark, exports, sheet_row_stream(spark, root, files_per_batch=None), fresh_dir(spark, "daily-stream"))
