"""Demand forecasts: backtest and 8-week forecast for one or many weekly series.

``forecast_series`` is the engine of every forecast job. Given weekly
features with series ``keys`` it

1. flags each series: ``too_short`` under 3 weeks, ``bad_target`` when some
   week has ``y <= -1`` (no log exists), ``unfit`` when the fit found no
   solution, else ``ok``; with ``skip_unusable`` weeks without a log are left
   out of the fit, still predicted, and don't flag the series;
2. fits two models per ok series in one Python pass, one on the first 80% of
   weeks (the backtest) and one on all weeks (the forecast);
3. scores the backtest on the held-out weeks (their real regressors, so the
   score is optimistic: it is not an 8-week-ahead error);
4. predicts history plus the next 8 weeks and shapes the report: units
   restored and floored at zero, actuals attached, two decimals, ties to even.

A series that cannot be fitted keeps its weeks with null forecasts and fails
nothing else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.numeric import restore_target, round_half_even
from salesmart.operators import model as M
from salesmart.operators import series as T
from salesmart.operators.quality import GateError, require_rows
from salesmart.session import materialize
from salesmart.sources.store import TableStore, new_run_id

MIN_WEEKS = 3
REPORT_COLUMNS = ("week", "forecast", "forecast_lower", "forecast_upper", "trend", "actual")


def series_status(weekly: DataFrame, keys: list[str], skip_unusable: bool = False) -> DataFrame:
    """One row per series: whether its weeks allow a fit."""
    usable = F.count_if(F.col("y") > -1)
    counted = weekly.groupBy(*keys).agg(F.count(F.lit(1)).alias("_weeks"), usable.alias("_usable"))
    enough = F.col("_usable" if skip_unusable else "_weeks") >= MIN_WEEKS
    whole = F.lit(skip_unusable) | (F.col("_usable") == F.col("_weeks"))
    status = F.when(~enough, F.lit("too_short")).when(~whole, F.lit("bad_target")).otherwise(F.lit("ok"))
    return counted.select(*keys, status.alias("status"))


def fit_backtest_and_full(weekly_ok: DataFrame, keys: list[str], settings: M.ModelSettings = M.DEFAULT_SETTINGS) -> DataFrame:
    """Backtest and full models of every series, from one grouped Python pass.

    Train weeks are stacked under all weeks with a ``scope`` column, so one
    shuffle and one Arrow hand-off fit both; the result is one narrow row per
    series and scope, materialized because both scopes are read downstream.
    """
    split = T.chronological_split(weekly_ok, keys)
    stacked = weekly_ok.withColumn("scope", F.lit("full")).unionByName(
        split.filter(F.col("split") == "train").drop("position", "split").withColumn("scope", F.lit("backtest"))
    )
    return materialize(M.fit_models(stacked, [*keys, "scope"], settings=settings))


def backtest_errors(weekly_ok: DataFrame, models: DataFrame, keys: list[str], settings: M.ModelSettings = M.DEFAULT_SETTINGS) -> DataFrame:
    """Holdout ``test_weeks``, ``mae`` and ``mape`` per series from the backtest models."""
    split = T.chronological_split(weekly_ok, keys)
    bt = models.filter(F.col("scope") == "backtest").drop("scope")
    scored = M.predict(bt, split.filter(F.col("split") == "test"), keys, settings=settings)
    return T.holdout_errors(scored, keys, restore_target(F.col("yhat")))


def forecast_frame(weekly: DataFrame, models: DataFrame, keys: list[str], settings: M.ModelSettings = M.DEFAULT_SETTINGS) -> DataFrame:
    """History and future weeks with log-scale predictions from the full models."""
    full = models.filter(F.col("scope") == "full").drop("scope")
    frame = T.future_frame(weekly, keys)
    return M.predict(full, frame, keys, settings=settings, how="left")


def shape_report(pred: DataFrame, keys: list[str]) -> DataFrame:
    """Restore units, floor at zero, attach actuals, rename and round."""
    return pred.select(
        *keys,
        F.col("ds").alias("week"),
        round_half_even(restore_target(F.col("yhat"))).alias("forecast"),
        round_half_even(restore_target(F.col("yhat_lower"))).alias("forecast_lower"),
        round_half_even(restore_target(F.col("yhat_upper"))).alias("forecast_upper"),
        round_half_even(F.col("trend")).alias("trend"),
        round_half_even(F.col("y")).alias("actual"),
    )


def forecast_series(
    weekly: DataFrame, keys: list[str], settings: M.ModelSettings = M.DEFAULT_SETTINGS, skip_unusable: bool = False
) -> DataFrame:
    """Forecast report of every series with status and backtest errors.

    One row per series and week (history plus 8 future weeks): ``week``,
    ``status``, rounded ``forecast``, bounds and ``trend``, ``actual`` and the
    series' ``mae`` and ``mape``. Forecast columns and errors are null unless
    the status is ``ok``.
    """
    weekly = materialize(weekly)
    status = series_status(weekly, keys, skip_unusable)
    weekly_ok = _fittable(weekly, status, keys)
    models = fit_backtest_and_full(weekly_ok, keys, settings)
    status, models = flag_unfit(status, models, keys)
    errors = backtest_errors(weekly_ok, models, keys, settings).select(*keys, "mae", "mape")
    report = shape_report(forecast_frame(weekly, models, keys, settings), keys)
    with_status = M.attach_per_series(report, status, keys, "left")
    out = M.attach_per_series(with_status, errors, keys, "left")
    return out.select(
        *keys, "week", "status", "forecast", "forecast_lower", "forecast_upper", "trend", "actual", "mae", "mape"
    )


def _fittable(weekly: DataFrame, status: DataFrame, keys: list[str]) -> DataFrame:
    """The weeks of the series with status ``ok``."""
    ok = status.filter(F.col("status") == "ok")
    return weekly.join(ok.drop("status"), list(keys), "left_semi") if keys else M.attach_per_series(weekly, ok, keys).drop("status")


def flag_unfit(status: DataFrame, models: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """Flag series that lack one of their two models as ``unfit``, and drop the other model."""
    whole = models.groupBy(*keys).agg((F.count(F.lit(1)) == 2).alias("_whole"))
    flagged = M.attach_per_series(status, whole, keys, "left")
    fitted = F.coalesce(F.col("_whole"), F.lit(False))
    status = flagged.select(*keys, F.when((F.col("status") == "ok") & ~fitted, F.lit("unfit")).otherwise(F.col("status")).alias("status"))
    return status, M.attach_per_series(models, whole.filter("_whole"), keys).drop("_whole")


def _require_fittable(weekly: DataFrame) -> None:
    """Fail if the all-sales series is too short; weeks without a log are left out of its fit."""
    status = series_status(weekly, [], skip_unusable=True).collect()[0]["status"]
    if status != "ok":
        raise GateError(f"the weekly series cannot be fitted: {status}")


def _require_models(models: DataFrame) -> None:
    if models.count() != 2:
        raise GateError("the fit of the weekly series found no solution")


def backtest_single(weekly: DataFrame, settings: M.ModelSettings = M.DEFAULT_SETTINGS) -> DataFrame:
    """One-row holdout score of the all-sales series: ``test_weeks``, ``mae``, ``mape``."""
    weekly = materialize(weekly)
    _require_fittable(weekly)
    models = fit_backtest_and_full(weekly, [], settings)
    _require_models(models)
    return backtest_errors(weekly, models, [], settings)


def refresh_forecast_tables(
    weekly: DataFrame, store: TableStore, settings: M.ModelSettings = M.DEFAULT_SETTINGS, run_id: str | None = None
) -> DataFrame:
    """Forecast the all-sales series, then replace the forecast and backtest tables.

    Fails on an empty or unfittable series before anything is written. The
    forecast table ``forecast_weekly`` and the side table
    ``forecast_backtest`` are committed together; earlier forecasts are not
    part of the table afterwards.
    """
    weekly = materialize(weekly)
    require_rows(weekly, "weekly series")
    _require_fittable(weekly)
    models = fit_backtest_and_full(weekly, [], settings)
    _require_models(models)
    errors = backtest_errors(weekly, models, [], settings)
    report = shape_report(forecast_frame(weekly, models, [], settings), []).select(*REPORT_COLUMNS)
    run_id = run_id or new_run_id()
    try:
        written = store.write("forecast_weekly", report, run_id)
        store.write("forecast_backtest", errors, run_id)
        store.commit(run_id, ["forecast_weekly", "forecast_backtest"])
    except Exception:
        store.discard(run_id)
        raise
    return written


# -- jobs over a data folder --------------------------------------------------
def _mart(spark: SparkSession, root: str):
    from salesmart.plans.mart import MartPlan

    return MartPlan.from_root(spark, root)


def _segment_keys() -> list[str]:
    from salesmart.plans.mart import SEGMENT_KEYS

    return list(SEGMENT_KEYS)


def refresh_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Stored mart to the 8-week forecast table of the all-sales series."""
    from salesmart.session import fresh_dir

    return refresh_forecast_tables(_mart(spark, root).weekly, TableStore(spark, fresh_dir(spark, "forecast")))


def forecast_report(spark: SparkSession, root: str) -> DataFrame:
    """The forecast report of the all-sales series, without publishing it."""
    weekly = _mart(spark, root).weekly
    return forecast_series(weekly, [], skip_unusable=True).select(*REPORT_COLUMNS)


def backtest_demand(spark: SparkSession, root: str) -> DataFrame:
    """Holdout error of the demand model on the all-sales series."""
    return backtest_single(_mart(spark, root).weekly)


def _published(spark: SparkSession, report: DataFrame, name: str) -> DataFrame:
    from salesmart.session import fresh_dir

    store = TableStore(spark, fresh_dir(spark, "forecast"))
    run_id = new_run_id()
    try:
        written = store.write(name, report, run_id)
        store.commit(run_id, [name])
    except Exception:
        store.discard(run_id)
        raise
    return written


def forecast_many_series(spark: SparkSession, root: str) -> DataFrame:
    """Forecast and backtest every customer type and service series; one table."""
    keys = _segment_keys()
    return _published(spark, forecast_series(_mart(spark, root).segment_weekly, keys), "forecast_by_segment")


def forecast_per_customer(spark: SparkSession, root: str) -> DataFrame:
    """The many-series forecast with one series per stored customer key."""
    return _published(spark, forecast_series(_mart(spark, root).customer_weekly, ["customer_key"]), "forecast_by_customer")


def forecast_per_depot(spark: SparkSession, root: str) -> DataFrame:
    """Forecast weekly gallons of every depot from its own ledger sheets."""
    from salesmart.plans.ledger import LedgerPlan, depot_weekly

    weekly = depot_weekly(LedgerPlan.from_root(spark, root).validated)
    return _published(spark, forecast_series(weekly, ["depot_code"]), "forecast_by_depot")


def forecast_quality_by_series(spark: SparkSession, root: str) -> DataFrame:
    """Per segment series: model holdout error beside the naive last-week baseline."""
    keys = _segment_keys()
    m = _mart(spark, root)
    weekly = materialize(m.segment_weekly)
    report = forecast_series(weekly, keys)
    per_series = report.groupBy(*keys).agg(
        F.first("status").alias("status"), F.first("mae").alias("model_mae"), F.first("mape").alias("model_mape")
    )
    split = T.chronological_split(weekly, keys)
    tests = split.groupBy(*keys).agg(F.count_if(F.col("split") == "test").alias("test_weeks"))
    naive = T.holdout_errors(split, keys, F.col("lag_1")).select(
        *keys, F.col("mae").alias("naive_mae"), F.col("mape").alias("naive_mape")
    )
    out = per_series.join(tests, keys, "left").join(naive, keys, "left")
    return out.select(
        *keys,
        "status",
        "test_weeks",
        "model_mae",
        "model_mape",
        "naive_mae",
        "naive_mape",
        F.when(F.col("model_mae").isNull() | F.col("naive_mae").isNull(), F.lit(None).cast("boolean"))
        .otherwise(F.col("model_mae") < F.col("naive_mae"))
        .alias("beats_naive"),
    )


def _segment_models(spark: SparkSession, root: str):
    keys = _segment_keys()
    weekly = materialize(_mart(spark, root).segment_weekly)
    ok = weekly.join(series_status(weekly, keys).filter(F.col("status") == "ok").drop("status"), keys, "left_semi")
    return keys, weekly, M.fit_models(ok, keys)


def fit_demand_models(spark: SparkSession, root: str) -> DataFrame:
    """One fitted model row per fittable customer type and service series."""
    return _segment_models(spark, root)[2]


def _segment_predictions(spark: SparkSession, root: str) -> tuple[list[str], DataFrame]:
    keys, weekly, models = _segment_models(spark, root)
    return keys, M.predict(models, T.future_frame(weekly, keys), keys)


def predict_demand(spark: SparkSession, root: str) -> DataFrame:
    """Point prediction of weekly gallons for every past and future week."""
    keys, pred = _segment_predictions(spark, root)
    return pred.select(*keys, "ds", "is_future", restore_target(F.col("yhat")).alias("prediction"))


def prediction_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Lower and upper 80% bounds of weekly gallons for every predicted week."""
    keys, pred = _segment_predictions(spark, root)
    return pred.select(
        *keys,
        "ds",
        "is_future",
        restore_target(F.col("yhat_lower")).alias("lower"),
        restore_target(F.col("yhat_upper")).alias("upper"),
    )


def trend_component(spark: SparkSession, root: str) -> DataFrame:
    """The trend part of every prediction, on the log scale."""
    keys, pred = _segment_predictions(spark, root)
    return pred.select(*keys, "ds", "is_future", F.col("trend"))
