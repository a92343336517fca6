"""The demand model on synthetic weekly series with known structure."""

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from salesmart.operators import model as M
from salesmart.plans.forecast import forecast_series

START = dt.date(2020, 1, 5)


def synthetic(weeks=260, slope=0.3, change=0.0, closed_effect=0.0, noise=0.01, seed=7, level=4.0):
    """Weekly demand whose log follows a trend, a yearly wave and a closed-day effect."""
    rng = np.random.default_rng(seed)
    ds = [START + dt.timedelta(days=7 * i) for i in range(weeks)]
    t = np.arange(weeks) / (weeks - 1)
    trend = level + slope * t + change * np.maximum(t - 0.5, 0)
    closed = rng.integers(0, 4, weeks)
    day = np.array([(d - dt.date(1970, 1, 1)).days for d in ds], dtype=float)
    wave = 0.05 * np.sin(2 * np.pi * day / 365.25)
    z = trend * (1 + wave - closed_effect * closed) + rng.normal(0, noise, weeks)
    y = np.expm1(z)
    lag = np.concatenate([[0.0], y[:-1]])
    return pd.DataFrame(
        {"ds": ds, "y": y, "closed_days": closed, "open_days": 7 - closed, "weekend_days": 2, "lag_1": lag}
    )


def days(df):
    return np.array([(d - dt.date(1970, 1, 1)).days for d in df["ds"]], dtype=float)


def regs(df):
    return df[["closed_days", "open_days", "weekend_days", "lag_1"]].to_numpy(dtype=float)


def predict_np(model, df, s=M.DEFAULT_SETTINGS):
    """Brute-force scoring of a fitted model, to check the column expressions."""
    d = days(df)
    t = (d - model["start"]) / model["span_days"]
    g = model["m"] + model["k"] * t
    for c, delta in zip(model["changepoints"], model["deltas"]):
        g = g + delta * np.maximum(t - c, 0)
    x = M._fourier(d, s.yearly_order, s.yearly_period)
    r = (regs(df) - np.array(model["reg_mean"])) / np.array(model["reg_std"])
    mult = 1 + np.column_stack([x, r]) @ np.array(model["beta"])
    return model["scale"] * g * mult, model["scale"] * g


def test_fit_tracks_the_signal():
    df = synthetic()
    train = df.iloc[:208]
    model = M.fit_series(days(train), train["y"].to_numpy(), regs(train))
    yhat, _ = predict_np(model, df.iloc[208:])
    err = np.mean(np.abs(np.expm1(yhat) - df["y"].iloc[208:]))
    assert err / df["y"].iloc[208:].mean() < 0.1


def test_slope_change_bends_the_trend():
    df = synthetic(slope=0.2, change=1.5, noise=0.005)
    model = M.fit_series(days(df), df["y"].to_numpy(), regs(df))
    _, trend = predict_np(model, df)
    half = len(df) // 2
    early = np.polyfit(np.arange(half), trend[:half], 1)[0]
    late = np.polyfit(np.arange(half), trend[half:], 1)[0]
    assert late > early


def test_closed_days_lower_demand():
    df = synthetic(closed_effect=0.02)
    model = M.fit_series(days(df), df["y"].to_numpy(), regs(df))
    probe = df.iloc[[100, 100]].copy()
    probe["closed_days"] = [0, 3]
    probe["open_days"] = [7, 4]
    yhat, _ = predict_np(model, probe)
    assert yhat[1] < yhat[0]


@pytest.mark.parametrize("value", [0.0, 12.0])
def test_constant_series_is_flat_and_finite(value):
    df = synthetic(weeks=30)
    df["y"] = value
    model = M.fit_series(days(df), df["y"].to_numpy(), regs(df))
    yhat, _ = predict_np(model, df)
    assert np.all(np.isfinite(yhat))
    assert np.allclose(np.expm1(yhat), value, atol=0.05 * max(value, 1))


def spark_frame(spark, pdf, series):
    out = pdf.copy()
    out.insert(0, "series", series)
    out["y"] = out["y"].astype(float)
    out["lag_1"] = out["lag_1"].astype(float)
    for c in ("closed_days", "open_days", "weekend_days"):
        out[c] = out[c].astype("int64")
    return spark.createDataFrame(out)


def test_column_scoring_matches_numpy(spark):
    pdf = synthetic(weeks=120)
    frame = spark_frame(spark, pdf, "a")
    models = M.fit_models(frame, ["series"])
    scored = M.predict(models, frame, ["series"]).orderBy("ds").toPandas()
    row = models.first().asDict()
    row["start"] = row["start_day"]
    assert row["open_day_demand"] == pytest.approx(pdf["y"].sum() / pdf["open_days"].sum())
    logged = pdf.assign(open_days=np.log1p(row["open_day_demand"] * pdf["open_days"]), lag_1=np.log1p(pdf["lag_1"]))
    yhat, trend = predict_np(row, logged)
    assert np.allclose(scored["yhat"], yhat, atol=1e-9)
    assert np.allclose(scored["trend"], trend, atol=1e-9)


def test_forecast_laws_statuses_and_independence(spark):
    good = synthetic(weeks=150)
    short = synthetic(weeks=2)
    bad = synthetic(weeks=40)
    bad.loc[5, "y"] = -1.0
    frames = [spark_frame(spark, good, "good"), spark_frame(spark, short, "short"), spark_frame(spark, bad, "bad")]
    weekly = frames[0].unionByName(frames[1]).unionByName(frames[2])
    report = forecast_series(weekly, ["series"]).toPandas()
    status = report.groupby("series")["status"].first().to_dict()
    assert status == {"good": "ok", "short": "too_short", "bad": "bad_target"}
    counts = report.groupby("series").size().to_dict()
    assert counts == {"good": 158, "short": 10, "bad": 48}
    ok = report[report.series == "good"]
    assert ((ok.forecast_lower >= 0) & (ok.forecast_lower <= ok.forecast) & (ok.forecast <= ok.forecast_upper)).all()
    assert ok.actual.isna().sum() == 8
    assert report[report.series != "good"].forecast.isna().all()
    assert report[report.series != "good"].mae.isna().all()
    hist = ok[ok.actual.notna()]
    inside = ((hist.actual >= hist.forecast_lower) & (hist.actual <= hist.forecast_upper)).mean()
    assert 0.6 <= inside <= 0.99
    alone = forecast_series(frames[0], ["series"]).toPandas().sort_values("week").reset_index(drop=True)
    together = ok.sort_values("week").reset_index(drop=True)
    pd.testing.assert_frame_equal(alone, together)
    again = forecast_series(frames[0], ["series"]).toPandas().sort_values("week").reset_index(drop=True)
    pd.testing.assert_frame_equal(alone, again)


def test_single_series_without_keys(spark):
    pdf = synthetic(weeks=60)
    weekly = spark_frame(spark, pdf, "x").drop("series")
    report = forecast_series(weekly, []).toPandas()
    assert len(report) == 68 and (report.status == "ok").all()
    assert not math.isnan(report.mae.iloc[0])


def test_shortest_fittable_single_series(spark):
    # Three weeks: the backtest model sees two weeks and has no changepoints.
    weekly = spark_frame(spark, synthetic(weeks=3), "x").drop("series")
    report = forecast_series(weekly, []).toPandas()
    assert len(report) == 11 and (report.status == "ok").all()
    assert report.forecast.notna().all() and report.mae.notna().all()


def test_seldom_open_series_is_forecast_near_its_daily_rate(spark):
    # Ten gallons on every open day, and at most two open days a week.
    pdf = synthetic(weeks=150)
    rng = np.random.default_rng(3)
    pdf["open_days"] = rng.choice([0, 1, 2], 150, p=[0.6, 0.3, 0.1])
    pdf["closed_days"] = 7 - pdf["open_days"]
    pdf["y"] = 10.0 * pdf["open_days"]
    pdf["lag_1"] = pdf["y"].shift(fill_value=0.0)
    report = forecast_series(spark_frame(spark, pdf, "seldom"), ["series"]).toPandas()
    future = report[report.actual.isna()]
    assert len(future) == 8
    assert future.forecast.between(35, 140).all()


def test_a_fit_stopped_early_says_so():
    df = synthetic(weeks=60)
    args = days(df), df["y"].to_numpy(), regs(df)
    assert not M.fit_series(*args, M.ModelSettings(max_iter=1))["converged"]
    assert M.fit_series(*args, M.ModelSettings(tol=1e-3))["converged"]


def test_lasso_takes_the_steps_of_coordinate_descent():
    rng = np.random.default_rng(3)
    design = rng.normal(size=(40, 6))
    gram, target = design.T @ design, design.T @ rng.normal(size=40)
    l1, l2 = np.array([0, 0, 3.0, 3, 30, 300]), np.array([0.1, 0.1, 0, 0, 0, 0])
    want = np.zeros(6)
    for _ in range(20):
        for j in range(6):
            rho = target[j] - gram[j] @ want + gram[j, j] * want[j]
            want[j] = np.sign(rho) * max(abs(rho) - l1[j], 0.0) / (gram[j, j] + l2[j])
    got = M._lasso(gram, target, l1, l2, np.zeros(6), 20)
    assert np.allclose(got, want, rtol=1e-9, atol=1e-12) and got[5] == 0
