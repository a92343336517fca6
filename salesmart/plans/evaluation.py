"""How well the demand forecast does, why it says what it says, and which settings suit a series.

Every job here fits many models in one grouped pass: the training weeks of each
window or setting are stacked under further series keys, so all fits run in
parallel and none depends on another. The stacked weeks grow with the calendar
of a series, never with its sales.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart import preset
from salesmart.functions.numeric import restore_target
from salesmart.operators import model as M
from salesmart.operators import series as T
from salesmart.plans import forecast
from salesmart.plans.mart import SEGMENT_KEYS, MartPlan
from salesmart.session import materialize

WINDOW_WEEKS = 8
FIRST_TRAIN_WEEKS = 24
CHANGEPOINT_PRIORS = (0.001, 0.01, 0.1, 0.5)
SEASONALITY_PRIORS = (0.01, 0.1, 1.0, 5.0)


def rolling_windows(weekly: DataFrame, keys: list[str], weeks: int = WINDOW_WEEKS, first_train: int = FIRST_TRAIN_WEEKS) -> DataFrame:
    """Cut every series into adjoining holdout windows, backwards from its last week.

    Adds ``windows``, the series' number of windows with at least
    ``first_train`` earlier weeks, and ``window_no``, from 1 for the oldest;
    weeks before the first window have 0 or less.
    """
    per_series = Window.partitionBy(*keys)
    place = F.row_number().over(per_series.orderBy(F.desc("ds"))) - 1
    total = F.count(F.lit(1)).over(per_series)
    windows = F.greatest(F.floor((total - first_train) / weeks), F.lit(0)).cast("int")
    placed = weekly.withColumns({"_back": F.floor(place / weeks).cast("int"), "windows": windows})
    return placed.withColumn("window_no", F.col("windows") - F.col("_back")).drop("_back")


def accuracy_drift(weekly: DataFrame, keys: list[str], settings: M.ModelSettings = M.DEFAULT_SETTINGS) -> DataFrame:
    """Holdout errors of every window, each from a model of all earlier weeks of its series.

    A window whose earlier weeks hold one with ``y <= -1`` is ``bad_target``, one
    whose fit finds no solution ``unfit``; both have null errors. A series
    without windows has one row, ``too_short``.
    """
    cut = materialize(rolling_windows(weekly, keys))
    later = F.sequence(F.greatest(F.col("window_no"), F.lit(0)) + 1, F.col("windows"))
    train = cut.filter("window_no < windows").withColumn("window_no", F.explode(later)).drop("windows")
    per_window = [*keys, "window_no"]
    trained = train.groupBy(*per_window).agg(
        F.count(F.lit(1)).alias("train_weeks"), F.when(F.min("y") <= -1, F.lit("bad_target")).otherwise(F.lit("ok")).alias("status")
    )
    models = materialize(M.fit_models(train.join(trained.filter("status = 'ok'").select(*per_window), per_window, "left_semi"), per_window, settings=settings))
    tests = cut.filter("window_no > 0").drop("windows")
    scored = M.predict(models, tests, per_window, settings=settings).withColumn("split", F.lit("test"))
    errors = T.holdout_errors(scored, per_window, restore_target(F.col("yhat"))).drop("test_weeks")
    spans = tests.groupBy(*per_window).agg(F.min("ds").alias("first_week"), F.max("ds").alias("last_week"))
    found = spans.join(trained, per_window).join(errors, per_window, "left")
    unfit = (F.col("status") == "ok") & F.col("mae").isNull()
    found = found.withColumn("status", F.when(unfit, F.lit("unfit")).otherwise(F.col("status")))
    short = cut.filter("windows = 0").select(*keys).distinct()
    short = short.withColumns({"window_no": F.lit(0), "status": F.lit("too_short")})
    return found.unionByName(short, allowMissingColumns=True).select(
        *per_window, "train_weeks", "first_week", "last_week", "status", "mae", "mape"
    )


def tune_models(
    weekly: DataFrame,
    keys: list[str],
    changepoint_priors: Sequence[float] = CHANGEPOINT_PRIORS,
    seasonality_priors: Sequence[float] = SEASONALITY_PRIORS,
    settings: M.ModelSettings = M.DEFAULT_SETTINGS,
) -> DataFrame:
    """Backtest every series once for each pair of prior scales, and choose its best pair.

    One row per series and pair. The smallest ``mae`` is chosen; ties go to the
    smaller, and so stiffer, scales. Series that can't be fitted choose none. A
    pair whose fit finds no solution is ``unfit`` and never chosen.
    """
    weekly = materialize(weekly)
    priors = ["changepoint_prior_scale", "seasonality_prior_scale"]
    grid = F.array(*[F.struct(F.lit(float(c)).alias(priors[0]), F.lit(float(s)).alias(priors[1])) for c in changepoint_priors for s in seasonality_priors])
    status = forecast.series_status(weekly, keys).select("*", F.inline(grid))
    split = T.chronological_split(weekly.join(status.filter("status = 'ok'").select(*keys).distinct(), keys, "left_semi"), keys)
    train = split.filter("split = 'train'").select("*", F.inline(grid))
    each = [*keys, *priors]
    models = materialize(M.fit_models(train, each, settings=settings))
    tests = split.filter("split = 'test'").select("*", F.inline(grid))
    errors = T.holdout_errors(M.predict(models, tests, each, settings=settings), each, restore_target(F.col("yhat")))
    rows = status.join(errors.drop("test_weeks"), each, "left")
    best = F.row_number().over(Window.partitionBy(*keys).orderBy(F.asc_nulls_last("mae"), *priors)) == 1
    unfit = (F.col("status") == "ok") & F.col("mae").isNull()
    return rows.select(
        *keys,
        F.col(priors[0]).alias("changepoint_prior"),
        F.col(priors[1]).alias("seasonality_prior"),
        F.when(unfit, F.lit("unfit")).otherwise(F.col("status")).alias("status"),
        "mae",
        "mape",
        (best & F.col("mae").isNotNull()).alias("chosen"),
    )


def explain_forecast(weekly: DataFrame, keys: list[str], settings: M.ModelSettings = M.DEFAULT_SETTINGS) -> DataFrame:
    """Split each week's forecast into its trend (log scale) and the shares that raise or lower it.

    ``exp(trend * (1 + yearly + all effects)) - 1`` is the forecast. All parts
    are null for series whose status isn't ``ok``.
    """
    weekly = materialize(weekly)
    status = forecast.series_status(weekly, keys)
    ok = weekly.join(status.filter("status = 'ok'").select(*keys), keys, "left_semi")
    status, models = forecast.flag_unfit(status, forecast.fit_backtest_and_full(ok, keys, settings), keys)
    full = models.filter("scope = 'full'").drop("scope")
    parts = M.predict(full, T.future_frame(weekly, keys), keys, settings=settings, how="left", with_effects=True)
    names = {"closed_days": "closed_effect", "open_days": "open_effect", "weekend_days": "weekend_effect", "lag_1": "lag_effect"}
    return parts.join(status, keys).select(
        *keys,
        F.col("ds").alias("week"),
        "status",
        "trend",
        F.col("effect_yearly").alias("yearly"),
        *[F.col(f"effect_{r}").alias(names[r]) for r in preset.REGRESSORS],
    )


def score_against_outcome(report: DataFrame, outcome: DataFrame) -> DataFrame:
    """Hold the future weeks of a published forecast against weekly demand that became known later.

    ``outcome`` has one row per week of its span (``ds``, ``y``); forecast weeks
    outside the span have null outcomes.
    """
    last = F.max(F.when(F.col("actual").isNotNull(), F.col("week"))).over(Window.partitionBy(F.lit(0)))
    ahead = report.withColumn("weeks_ahead", (F.datediff("week", last) / 7).cast("int")).filter("weeks_ahead > 0")
    known = outcome.select(F.col("ds").alias("week"), F.col("y").alias("outcome"))
    return ahead.join(known, "week", "left").select(
        "week",
        "weeks_ahead",
        "forecast",
        "forecast_lower",
        "forecast_upper",
        "outcome",
        (F.col("outcome") - F.col("forecast")).alias("error"),
        F.col("outcome").between(F.col("forecast_lower"), F.col("forecast_upper")).alias("inside_bounds"),
    )


# -- jobs over a data folder --------------------------------------------------
def _segments(spark: SparkSession, root: str) -> DataFrame:
    return MartPlan.from_root(spark, root).segment_weekly


def forecast_accuracy_drift(spark: SparkSession, root: str) -> DataFrame:
    """Backtest error of every segment series over rolling windows, to see whether the model ages."""
    return accuracy_drift(_segments(spark, root), SEGMENT_KEYS)


def tune_demand_models(spark: SparkSession, root: str) -> DataFrame:
    """Holdout error of every segment series for 16 pairs of prior scales, with the best pair."""
    return tune_models(_segments(spark, root), SEGMENT_KEYS)


def forecast_components(spark: SparkSession, root: str) -> DataFrame:
    """What drives every segment series' forecast: trend, yearly season and each regressor."""
    return explain_forecast(_segments(spark, root), SEGMENT_KEYS)


def forecast_vs_outcome(spark: SparkSession, root: str) -> DataFrame:
    """The stored mart's 8-week forecast against the sales that the ledger sheets report for those weeks."""
    from salesmart.plans.ledger import ledger_weekly_features

    return score_against_outcome(forecast.refresh_forecast(spark, root), ledger_weekly_features(spark, root))
