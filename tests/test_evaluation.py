"""Evaluations of the forecast agree with fits made one at a time. All series are made up."""

import datetime as dt

import numpy as np
import pytest

import oracle
from salesmart.operators import model as M
from salesmart.operators import series as T
from salesmart.plans import evaluation, forecast
from test_model import synthetic

KEYS = ["customer_type", "service_key"]


@pytest.fixture(scope="module")
def weekly(spark):
    rows = []
    for name, weeks in (("long", 61), ("short", 30), ("returns", 45)):
        part = synthetic(weeks=weeks, seed=weeks)
        part["y"] = part["y"].round()
        if name == "returns":
            part.loc[34, "y"] = -9.0
        part["lag_1"] = part["y"].shift(1).fillna(0)
        part["customer_type"], part["service_key"] = name, "x"
        rows.append(part)
    import pandas as pd

    return spark.createDataFrame(pd.concat(rows))


def test_each_window_equals_a_fit_on_its_weeks_alone(spark, weekly):
    found = {(r.customer_type, r.window_no): r for r in evaluation.accuracy_drift(weekly, KEYS).collect()}
    assert sorted(found) == [("long", 1), ("long", 2), ("long", 3), ("long", 4), ("returns", 1), ("returns", 2), ("short", 0)]
    assert found["short", 0].status == "too_short" and found["short", 0].train_weeks is None
    assert [found["returns", i].status for i in (1, 2)] == ["ok", "bad_target"] and found["returns", 2].mae is None
    series = weekly.filter("customer_type = 'long'").orderBy("ds").toPandas()
    for no in range(1, 5):
        row, size = found["long", no], 61 - 8 * (5 - no)
        assert row.train_weeks == size and row.first_week == series.ds[size] and row.last_week == series.ds[size + 7]
        alone = M.fit_models(spark.createDataFrame(series[:size]), KEYS)
        scored = M.predict(alone, spark.createDataFrame(series[size : size + 8]), KEYS).toPandas()
        error = (scored.y - np.maximum(np.expm1(scored.yhat), 0)).abs()
        assert row.mae == pytest.approx(error.mean()) and row.mape == pytest.approx((error / (scored.y + 1)).mean() * 100)


def test_tuning_holds_the_default_pair_and_chooses_the_best(weekly):
    rows = evaluation.tune_models(weekly, KEYS).toPandas()
    report = forecast.forecast_series(weekly, KEYS).toPandas().groupby("customer_type")[["mae", "mape"]].first()
    assert (rows.groupby("customer_type").size() == 16).all()
    for name, part in rows.groupby("customer_type"):
        same = part[(part.changepoint_prior == 0.01) & (part.seasonality_prior == 5)].iloc[0]
        if name == "returns":
            assert (part.status == "bad_target").all() and part.mae.isna().all() and not part.chosen.any()
        else:
            assert same.mae == pytest.approx(report.mae[name]) and same.mape == pytest.approx(report.mape[name])
            assert part.mae[part.chosen].tolist() == [part.mae.min()] and part.mae.nunique() > 4


def test_parts_rebuild_the_forecast(weekly):
    parts = evaluation.explain_forecast(weekly, KEYS).toPandas()
    report = forecast.forecast_series(weekly, KEYS).toPandas()
    both = parts.merge(report, on=[*KEYS, "week"], suffixes=("", "_report"))
    assert len(both) == len(parts) == len(report) and (both.status == both.status_report).all()
    effects = ["yearly", "closed_effect", "open_effect", "weekend_effect", "lag_effect"]
    ok = both[both.status == "ok"]
    rebuilt = np.maximum(np.expm1(ok.trend * (1 + ok[effects].sum(axis=1))), 0)
    assert np.allclose(rebuilt, ok.forecast, atol=0.0051) and np.allclose(ok.trend, ok.trend_report, atol=0.0051)
    assert both[both.status != "ok"][["trend", *effects]].isna().all().all()
    future = ok[ok.actual.isna()].groupby("customer_type")
    assert (future[effects[1:]].nunique() == 1).all().all()


def test_weeks_with_net_returns_are_skipped_and_still_predicted(spark, weekly):
    single = weekly.filter("customer_type = 'returns'").drop(*KEYS)
    report = forecast.forecast_series(single, [], skip_unusable=True).orderBy("week").toPandas()
    assert (report.status == "ok").all() and len(report) == 53
    assert np.isfinite(report[["forecast", "forecast_lower", "forecast_upper", "trend", "mae"]]).all().all()
    assert report.actual[34] == -9 and report.forecast[34] > 0
    assert forecast.backtest_single(single).first().test_weeks == 9


def test_outcome_of_a_forecast(spark):
    week = [dt.date(2025, 6, 1) + dt.timedelta(7 * i) for i in range(12)]
    report = spark.createDataFrame(
        [(w, 10.0, 8.0, 12.0, 1.0, 9.0 if i < 4 else None) for i, w in enumerate(week)],
        "week date, forecast double, forecast_lower double, forecast_upper double, trend double, actual double",
    )
    outcome = spark.createDataFrame([(week[3], 1.0), (week[4], 12.0), (week[5], 0.0)], "ds date, y double")
    rows = evaluation.score_against_outcome(report, outcome).orderBy("week").collect()
    assert [r.weeks_ahead for r in rows] == [*range(1, 9)]
    assert [(r.outcome, r.error, r.inside_bounds) for r in rows[:3]] == [(12.0, 2.0, True), (0.0, -10.0, False), (None, None, None)]


def test_forecast_of_a_small_mart_is_scored(spark):
    root = oracle.data_root("sf0.001")
    rows = evaluation.forecast_vs_outcome(spark, root).collect()
    assert sorted(r.weeks_ahead for r in rows) == [*range(1, 9)]


def test_published_mart_with_net_returns_is_forecast(spark):
    from salesmart.plans.ledger import ledger_weekly_features
    from salesmart.plans.refresh import forecast_from_published_mart

    root = oracle.data_root("sf0.01")
    assert ledger_weekly_features(spark, root).filter("y <= -1").count()
    report = forecast_from_published_mart(spark, root)
    assert report.filter("forecast is null or isnan(forecast)").count() == 0
    assert report.count() == ledger_weekly_features(spark, root).count() + 8
