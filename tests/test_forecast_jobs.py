"""Forecast jobs over the stored mart keep the report laws for every series."""

import pytest

import oracle
from salesmart.plans import forecast


@pytest.mark.parametrize(
    "job,keys",
    [
        (forecast.forecast_many_series, ["customer_type", "service_key"]),
        (forecast.forecast_per_customer, ["customer_key"]),
        (forecast.forecast_per_depot, ["depot_code"]),
    ],
)
def test_report_laws(spark, job, keys):
    report = job(spark, oracle.data_root("sf0.001")).toPandas()
    for _, g in report.groupby(keys):
        assert g["actual"].isna().sum() == 8
        assert g["week"].is_unique
        assert g["status"].nunique() == 1
        status = g["status"].iloc[0]
        if status == "ok":
            assert ((g.forecast_lower >= 0) & (g.forecast_lower <= g.forecast) & (g.forecast <= g.forecast_upper)).all()
            assert g["mae"].notna().all() and (g["mae"] >= 0).all()
        else:
            assert g["forecast"].isna().all() and g["mae"].isna().all()
            if status == "too_short":
                assert len(g) - 8 < 3


def test_single_series_backtest_and_rerun(spark):
    root = oracle.data_root("sf0.001")
    first = forecast.backtest_demand(spark, root).first()
    assert first.test_weeks > 0 and first.mae >= 0 and first.mape >= 0
    assert forecast.backtest_demand(spark, root).first() == first
    a = sorted(tuple(r) for r in forecast.forecast_report(spark, root).collect())
    b = sorted(tuple(r) for r in forecast.forecast_report(spark, root).collect())
    assert a == b


def test_forecast_reads_only_the_published_mart(spark, workdir):
    from salesmart.plans.ledger import ledger_weekly_features
    from salesmart.plans.mart import MartPlan
    from salesmart.plans.refresh import forecast_from_published_mart
    from salesmart.sources.store import TableStore

    with pytest.raises(KeyError):
        MartPlan.from_store(TableStore(spark, workdir))
    root = oracle.data_root("sf0.001")
    report = {r.week: r for r in forecast_from_published_mart(spark, root).collect()}
    weekly = {r.ds: r.y for r in ledger_weekly_features(spark, root).collect()}
    assert len(report) == len(weekly) + 8
    assert {w: r.actual for w, r in report.items() if r.actual is not None} == weekly


def test_one_failing_fit_leaves_the_others(spark, monkeypatch):
    import pandas as pd

    from salesmart.operators import model

    fit = model.fit_series

    def fails_for_one(days, y, regs, settings):
        if y[0] == 7:
            raise ValueError("singular")
        return fit(days, y, regs, settings)

    monkeypatch.setattr(model, "fit_series", fails_for_one)
    run = model._fit_group(["k"], ["lag_1"], model.DEFAULT_SETTINGS)
    frames = [pd.DataFrame({"k": k, "_day": range(0, 210, 7), "y": [float(k)] * 30, "lag_1": 0.0}) for k in (7, 8)]
    assert [len(run(f)) for f in frames] == [0, 1]
    assert list(run(frames[0]).columns)[0] == "k"


def test_model_queries_agree_with_the_report(spark):
    root = oracle.data_root("sf0.001")
    keys = ["customer_type", "service_key"]
    week = [*keys, "ds"]
    points = forecast.predict_demand(spark, root).toPandas()
    bounds = forecast.prediction_intervals(spark, root).toPandas()
    trend = forecast.trend_component(spark, root).toPandas()
    report = forecast.forecast_many_series(spark, root).toPandas()
    assert len(points) and not points.duplicated(week).any()
    assert (points.groupby(keys)["is_future"].sum() == 8).all()
    both = points.merge(bounds, on=week).merge(trend, on=week)
    assert len(both) == len(points) == len(bounds) == len(trend)
    assert ((both.lower <= both.prediction) & (both.prediction <= both.upper)).all()
    assert both.trend.notna().all()
    same = points.merge(report[report.status == "ok"], left_on=week, right_on=[*keys, "week"])
    assert len(same) == len(points)
    assert (same.prediction - same.forecast).abs().max() <= 0.01

    quality = forecast.forecast_quality_by_series(spark, root).toPandas()
    scores = report.groupby(keys)["mae"].first().reset_index().merge(quality, on=keys)
    assert len(scores) == len(quality) == len(report.groupby(keys))
    assert (scores["mae"].fillna(-1) == scores["model_mae"].fillna(-1)).all()
