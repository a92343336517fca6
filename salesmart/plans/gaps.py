"""Depot forecasts that tell weeks without sheets from weeks without demand.

A worksheet export covers the month in its file name. Where no export of a
month could be loaded, the depot's sales are unknown rather than zero: such
weeks are kept out of the fit, and the model estimates what was sold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart import preset
from salesmart.operators import model as M
from salesmart.operators import series as T
from salesmart.plans.forecast import MIN_WEEKS, shape_report
from salesmart.plans.ledger import LedgerPlan, depot_daily
from salesmart.session import fresh_dir, materialize
from salesmart.sources.store import TableStore, new_run_id

DEPOT = ["depot_code"]


def export_month(file_name: Column) -> Column:
    """The first day of the month that a file name gives as ``_YYYY-MM_``, else null."""
    return F.try_to_date(F.concat(F.regexp_extract(file_name, r"_([0-9]{4}-[0-9]{2})_", 1), F.lit("-01")), "yyyy-MM-dd")


def depot_calendars(exports: DataFrame, rejected: DataFrame) -> DataFrame:
    """Per depot, the first and last day of its exports' months, and the months with a loaded export (``loaded``).

    Rejected exports stretch the calendar but load no month. Exports without a
    month are left out, and so are depots that have no others.
    """
    dated = exports.select("export_id", "depot_code", export_month(F.col("file_name")).alias("_month")).filter("_month is not null")
    marked = dated.join(rejected.select("export_id", F.lit(True).alias("_rejected")), "export_id", "left")
    return marked.groupBy(*DEPOT).agg(
        F.min("_month").alias("first_day"),
        F.last_day(F.max("_month")).alias("last_day"),
        F.collect_set(F.when(F.col("_rejected").isNull(), F.col("_month"))).alias("loaded"),
    )


def weeks_with_gaps(daily: DataFrame, calendars: DataFrame) -> DataFrame:
    """Weekly features of every depot's calendar and the 8 weeks after it, with their ``kind``.

    A week is ``missing`` if one of its calendar days lies in a month without a
    loaded export, else ``known``; those after the calendar are ``future``. Only
    known weeks have a ``y``. The others have the regressors of a normal week,
    and ``lag_1`` is always the latest earlier known ``y``, or 0.
    """
    inside = daily.join(calendars.drop("loaded"), DEPOT).filter("ds between first_day and last_day")
    spans = calendars.select(*DEPOT, F.col("first_day").alias("_lo"), F.col("last_day").alias("_hi"))
    weekly = T.weekly_rollup(T.fill_daily(inside.select(*DEPOT, "ds", "y"), DEPOT, spans), DEPOT)
    # A week has days of two months at most: those of its first and its last calendar day.
    ends = F.greatest(F.date_sub("ds", 6), F.col("first_day")), F.least("ds", "last_day")
    known = F.lit(True)
    for day in ends:
        known = known & F.array_contains("loaded", F.trunc(day, "MM"))
    past = weekly.join(calendars, DEPOT).withColumn("kind", F.when(known, F.lit("known")).otherwise(F.lit("missing")))
    ahead = F.explode(F.sequence(F.lit(1), F.lit(preset.HORIZON_WEEKS)))
    last = weekly.groupBy(*DEPOT).agg(F.max("ds").alias("_last"))
    future = last.select(*DEPOT, "_last", ahead.alias("_i")).select(*DEPOT, F.date_add("_last", F.col("_i") * 7).alias("ds"), F.lit("future").alias("kind"))
    weeks = past.drop("first_day", "last_day", "loaded").unionByName(future, allowMissingColumns=True)
    is_known = F.col("kind") == "known"
    earlier = Window.partitionBy(*DEPOT).orderBy("ds").rowsBetween(Window.unboundedPreceding, -1)
    return weeks.withColumn("y", F.when(is_known, F.col("y"))).select(
        *DEPOT,
        "ds",
        "kind",
        "y",
        *[F.when(is_known, F.col(name)).otherwise(F.lit(value)).alias(name) for name, value in preset.FUTURE_REGRESSORS.items()],
        F.coalesce(F.last("y", ignorenulls=True).over(earlier), F.lit(0.0)).alias("lag_1"),
    )


def forecast_with_gaps(weeks: DataFrame, settings: M.ModelSettings = M.DEFAULT_SETTINGS) -> DataFrame:
    """Forecast every week of ``weeks_with_gaps`` from the depot's known weeks.

    Weeks with ``y <= -1`` have no logarithm and stay out of the fit. A depot
    with fewer than three weeks to fit, or whose fit finds no solution, has null
    forecasts.
    """
    weeks = materialize(weeks)
    usable = weeks.filter("y > -1")
    enough = usable.groupBy(*DEPOT).count().filter(F.col("count") >= MIN_WEEKS)
    models = materialize(M.fit_models(usable.join(enough.select(*DEPOT), DEPOT, "left_semi"), DEPOT, settings=settings))
    report = shape_report(M.predict(models, weeks, DEPOT, settings=settings, how="left"), [*DEPOT, "kind"])
    return report.select(*DEPOT, "week", "kind", "actual", "forecast", "forecast_lower", "forecast_upper", "trend")


def refresh_depot_forecast(plan: LedgerPlan, store: TableStore, run_id: str | None = None) -> DataFrame:
    """Forecast all depots of a ledger and replace ``forecast_by_depot`` and, with the reasons, ``quarantine``."""
    plan.rejected = materialize(plan.rejected)
    report = forecast_with_gaps(weeks_with_gaps(depot_daily(plan.validated), depot_calendars(plan.exports, plan.rejected)))
    run_id = run_id or new_run_id()
    try:
        written = store.write("forecast_by_depot", report, run_id)
        store.write("quarantine", plan.rejected, run_id)
        store.commit(run_id, ["forecast_by_depot", "quarantine"])
    except Exception:
        store.discard(run_id)
        raise
    return written


def forecast_depots_with_missing_months(spark: SparkSession, root: str) -> DataFrame:
    """Weekly gallons of every depot, with estimates for the weeks lost to rejected or undelivered sheets."""
    return refresh_depot_forecast(LedgerPlan.from_root(spark, root), TableStore(spark, fresh_dir(spark, "forecast")))
