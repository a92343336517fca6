"""Mart refreshes: full rebuild, incremental merge, and the scheduled run.

All three publish through a ``TableStore``: new table versions are written
where readers do not see them, the gates run on what was built, and one
manifest commit then makes every table of the run current at once. A failed
gate or write discards the run's versions and leaves the previous tables as
they were; rerunning is safe.

The validated ledger, which every output is derived from, the fact and the
dimensions are written once as scratch tables in the session's shared work folder
(``spark.checkpoint.dir``), so the gates, merge and counts read them
instead of recomputing the ledger, and a lost executor recomputes from them
rather than from the raw sheets. The small quarantine list is cached for the run.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart import preset
from salesmart.operators import quality as Q
from salesmart.operators import star as S
from salesmart.plans import forecast
from salesmart.plans.ledger import LedgerPlan
from salesmart.plans.mart import MartPlan
from salesmart.session import fresh_dir
from salesmart.sources.store import TableStore, new_run_id
from salesmart.sources.tables import read_table

log = logging.getLogger(__name__)

STAR_TABLES = ("dim_date", "dim_customer", "dim_service", "fact_sales")
MART_TABLES = {"mart_sales": "fact_sales", "mart_customers": "dim_customer", "mart_services": "dim_service", "mart_dates": "dim_date"}


class BuiltStar:
    """A ledger's star schema, derived from one stored copy of its validated rows.

    The validated ledger, the fact and the dimensions are each written once as a
    scratch table in the session's shared work folder and read back: the gates,
    the merge and the counts then scan them instead of recomputing the ledger,
    and a lost executor recomputes from them rather than from the raw sheets.
    ``close`` removes the scratch tables this object wrote.
    """

    def __init__(self, plan: LedgerPlan):
        self.plan = plan
        self.spark = plan.rows.sparkSession
        self.scratch: list[str] = []
        digits = plan.key_digits
        try:
            self.validated = self._stored(S.placed_sales(plan.validated), "validated-ledger")
            self.fact = self._stored(S.build_fact_sales(S.occurrence_index(self.validated), digits), "ledger-fact")
            self.dim_date = self._stored(S.build_dim_date(self.validated), "ledger-dates")
            self.dim_customer = self._stored(S.build_dim_customer(self.validated, digits), "ledger-customers")
            self.dim_service = self._stored(S.build_dim_service(self.validated, digits), "ledger-services")
        except Exception:
            self.close()
            raise

    def _stored(self, df: DataFrame, purpose: str) -> DataFrame:
        path = fresh_dir(self.spark, purpose)
        self.scratch.append(path)
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def close(self) -> None:
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for scratch in self.scratch:
            path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(scratch)
            path.getFileSystem(conf).delete(path, True)

    def tables(self) -> dict[str, DataFrame]:
        return {
            "dim_date": self.dim_date,
            "dim_customer": self.dim_customer,
            "dim_service": self.dim_service,
            "fact_sales": self.fact,
        }

    def stage_counts(self) -> DataFrame:
        return self.plan.stage_counts(self.validated, self.tables())


def gate_report(
    fact: DataFrame, dim_date: DataFrame, dim_customer: DataFrame, dim_service: DataFrame, unique_fact_keys: bool = True
) -> DataFrame:
    """Violation counts of every refresh gate, as one small DataFrame (one job)."""
    nulls = Q.null_profile(fact, list(preset.FACT_COLUMNS)).agg(F.sum("nulls").alias("n"))
    parts = {
        "fact_rows": fact.agg(F.count(F.lit(1)).alias("n")),
        "fact_nulls": nulls,
        "repeated_date_key": Q.duplicate_keys(dim_date, "date_key").agg(F.count(F.lit(1)).alias("n")),
        "missing_customer_key": Q.missing_references(fact, dim_customer, "customer_key", []).agg(F.count(F.lit(1)).alias("n")),
        "missing_service_key": Q.missing_references(fact, dim_service, "service_key", []).agg(F.count(F.lit(1)).alias("n")),
    }
    if unique_fact_keys:
        parts["repeated_transaction_key"] = Q.duplicate_keys(fact, "transaction_key").agg(F.count(F.lit(1)).alias("n"))
    out = None
    for name, df in parts.items():
        row = df.select(F.lit(name).alias("gate"), F.coalesce(F.col("n").cast("bigint"), F.lit(0)).alias("violations"))
        out = row if out is None else out.unionByName(row)
    return out


def check_star(fact: DataFrame, dim_date: DataFrame, dim_customer: DataFrame, dim_service: DataFrame, unique_fact_keys: bool = True) -> None:
    """The refresh gates; raise ``GateError`` listing every violated gate."""
    found = {r.gate: r.violations for r in gate_report(fact, dim_date, dim_customer, dim_service, unique_fact_keys).collect()}
    failed = {g: n for g, n in found.items() if g != "fact_rows" and n}
    if not found.get("fact_rows"):
        failed["fact_rows"] = 0
    if failed:
        raise Q.GateError(f"refresh gates failed: {failed}")


def _publish(store: TableStore, run_id: str, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    written = {}
    try:
        for name, df in tables.items():
            written[name] = store.write(name, df, run_id)
        store.commit(run_id, list(tables))
    except Exception:
        store.discard(run_id)
        raise
    return written


def _require_usable_export(plan: LedgerPlan) -> None:
    Q.require_rows(plan.accepted_exports.filter("accepted"), "the set of loadable exports")


def refresh_mart_tables(
    spark: SparkSession, source_root: str, target_root: str, run_id: str | None = None, latest_only: bool = False
) -> DataFrame:
    """Full refresh: ledger exports to a gated star schema, replacing the four tables.

    With ``latest_only``, a worksheet month delivered again replaces its earlier
    delivery: sales that were corrected count once, and those struck are gone.

    Rejected exports go to ``quarantine`` with their reasons, stage counts to
    ``stage_row_counts`` and key collisions (reported, not fatal) to
    ``customer_key_collisions``; all are committed with the star schema.
    Returns the committed fact.
    """
    plan = LedgerPlan.from_root(spark, source_root, latest_only=latest_only)
    plan.rejected.persist()
    _require_usable_export(plan)
    star = BuiltStar(plan)
    try:
        check_star(star.fact, star.dim_date, star.dim_customer, star.dim_service)
        collisions = Q.key_collisions(star.dim_customer)
        if not collisions.isEmpty():
            log.warning("customer keys shared by several customers: %s", [r.customer_key for r in collisions.limit(20).collect()])
        store = TableStore(spark, target_root)
        run_id = run_id or new_run_id()
        tables = {
            **star.tables(),
            "quarantine": plan.rejected,
            "customer_key_collisions": collisions,
            "stage_row_counts": star.stage_counts(),
        }
        return _publish(store, run_id, tables)["fact_sales"]
    finally:
        star.close()
        plan.rejected.unpersist()


def _stored(store: TableStore | None, spark: SparkSession, mart_root: str) -> dict[str, DataFrame]:
    """The current mart: the store's committed star if it has one, else the base mart tables."""
    if store is not None and all(store.has(t) for t in STAR_TABLES):
        return {t: store.read(t) for t in STAR_TABLES}
    return {star: read_table(spark, mart_root, mart) for mart, star in MART_TABLES.items()}


def merge_star(new: dict[str, DataFrame], stored: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Upsert new sales by ``transaction_key`` and add new dimension rows.

    Every stored sale whose key is not among the new keys stays, repeats
    included; a new sale replaces all stored rows with its key. Dimensions are
    the distinct rows of stored and new together. Stored types win (the stored
    fact keeps ``date_key`` as bigint).
    """
    def conform(df: DataFrame, like: DataFrame) -> DataFrame:
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in like.schema.fields])

    fact_new = conform(new["fact_sales"], stored["fact_sales"])
    kept = stored["fact_sales"].join(fact_new.select("transaction_key"), "transaction_key", "left_anti")
    merged = {"fact_sales": kept.unionByName(fact_new)}
    for t in ("dim_date", "dim_customer", "dim_service"):
        merged[t] = stored[t].unionByName(conform(new[t], stored[t])).distinct()
    return merged


def refresh_mart_incremental_tables(
    spark: SparkSession, source_root: str, mart_root: str, target_root: str, run_id: str | None = None
) -> DataFrame:
    """Merge the ledger's star schema into the mart and commit the four merged tables.

    The current mart is the target store's last commit, or the base tables
    under ``mart_root`` before the first one. Rerunning with the same ledger
    changes nothing; a run stopped before its commit leaves the mart as it was.
    """
    store = TableStore(spark, target_root)
    stored = _stored(store, spark, mart_root)
    plan = LedgerPlan.from_root(spark, source_root)
    plan.rejected.persist()
    _require_usable_export(plan)
    star = BuiltStar(plan)
    run_id = run_id or new_run_id()
    staged = {}
    try:
        Q.require_zero(Q.duplicate_keys(star.fact, "transaction_key"), "repeated transaction_key among new sales")
        merged = merge_star(star.tables(), stored)
        for name in STAR_TABLES:
            staged[name] = store.write(name, merged[name], run_id)
        store.write("quarantine", plan.rejected, run_id)
        check_star(staged["fact_sales"], staged["dim_date"], staged["dim_customer"], staged["dim_service"], unique_fact_keys=False)
        store.commit(run_id, [*STAR_TABLES, "quarantine"])
    except Exception:
        store.discard(run_id)
        raise
    finally:
        star.close()
        plan.rejected.unpersist()
    return staged["fact_sales"]


def refresh_mart_and_forecast_tables(
    spark: SparkSession, source_root: str, mart_root: str, target_root: str, run_id: str | None = None
) -> DataFrame:
    """The scheduled run: merge the new sheets, then forecast from the merged mart.

    Nothing is forecast if the merge fails. Returns the committed forecast.
    """
    from salesmart.operators.series import daily_totals, weekly_features
    from salesmart.plans.forecast import refresh_forecast_tables

    fact = refresh_mart_incremental_tables(spark, source_root, mart_root, target_root, run_id)
    store = TableStore(spark, target_root)
    weekly = weekly_features(daily_totals(fact, store.read("dim_date")), [])
    return refresh_forecast_tables(weekly, store)


# -- jobs over a data folder (outputs go to a fresh folder under the work folder)
def refresh_mart(spark: SparkSession, root: str) -> DataFrame:
    """Full refresh of a star schema from the ledger exports under ``root``."""
    from salesmart.session import fresh_dir

    return refresh_mart_tables(spark, root, fresh_dir(spark, "mart"))


def refresh_mart_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Merge the ledger under ``root`` into the stored mart under ``root``."""
    from salesmart.session import fresh_dir

    return refresh_mart_incremental_tables(spark, root, root, fresh_dir(spark, "mart"))


def refresh_mart_and_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Merge the ledger into the mart, then forecast from the merged mart."""
    from salesmart.session import fresh_dir

    return refresh_mart_and_forecast_tables(spark, root, root, fresh_dir(spark, "mart"))


def forecast_from_published_mart(spark: SparkSession, root: str) -> DataFrame:
    """Refresh the mart from the ledger, then forecast from the tables it published.

    The two steps share only stored tables, as two programs would.
    """
    target = fresh_dir(spark, "published")
    refresh_mart_tables(spark, root, target)
    store = TableStore(spark, target)
    return forecast.refresh_forecast_tables(MartPlan.from_store(store).weekly, store)


def apply_resent_exports(spark: SparkSession, root: str) -> DataFrame:
    """The mart after all deliveries, each having replaced the earlier one of its worksheet month."""
    return refresh_mart_tables(spark, root, fresh_dir(spark, "mart"), latest_only=True)
