"""Weekly demand model: fit per series on executors, score as column arithmetic.

The model follows Taylor and Letham, "Forecasting at Scale" (The American
Statistician 72(1), 2018), on log demand ``ln(1 + y)``:

    z(t) = g(t) * (1 + x(t) . beta) + noise,   g(t) = m + k t + sum_j delta_j (t - s_j)+

with a piecewise-linear trend (changepoints ``s_j``), multiplicative yearly
Fourier seasonality and multiplicative regressors. Two regressors enter on the
target's own log scale: last week's demand, and the open days times the series'
mean demand for an open day. A series seldom open can so be forecast for a
full week without its few open days being extrapolated exponentially. ``z`` is the logged target
divided by its largest absolute value and ``t`` runs from 0 to 1 over the
fitted weeks. The fit is the posterior mode under the usual priors (normal on
``k``, ``m`` and ``beta``, Laplace on ``delta``, half-normal on the noise),
found by alternating a lasso step for the trend, a ridge step for ``beta``
and a closed-form noise step.

A week with ``y <= -1`` has no log: it takes no part in the fit but is
predicted like any other, and as last week's demand it counts as 0.

``fit_models`` runs one fit per series with ``groupBy(keys).applyInPandas``:
a series is one row per week, so every group is small whatever the size of
the ledger, and series fit in parallel across tasks. It returns one model row
per series (coefficients as arrays). Prediction, intervals and trend are then
plain column expressions over a join of the frame with the model table.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart import preset


@dataclass(frozen=True)
class ModelSettings:
    """Model settings; the defaults are the ledger forecast's."""

    n_changepoints: int = 25
    changepoint_range: float = 0.8
    changepoint_prior_scale: float = 0.01
    seasonality_prior_scale: float = 5.0
    regressor_prior_scale: float = 10.0
    trend_prior_scale: float = 5.0
    sigma_prior_scale: float = 0.5
    yearly_order: int = 10
    yearly_period: float = 365.25
    interval_width: float = preset.INTERVAL_WIDTH
    max_iter: int = 100
    tol: float = 1e-7
    lasso_sweeps: int = 20


DEFAULT_SETTINGS = ModelSettings()
MIN_SIGMA = 1e-6


def _normal_quantile(p: float) -> float:
    """Inverse standard normal CDF by bisection on ``erf`` (no SciPy needed)."""
    lo, hi = -10.0, 10.0
    for _ in range(200):
        mid = (lo + hi) / 2
        if 0.5 * (1 + math.erf(mid / math.sqrt(2))) < p:
            lo = mid
        else:
            hi = mid
    return (lo + hi) / 2


# -- fitting (runs on executors, one pandas frame per series) ----------------


def _fourier(days: np.ndarray, order: int, period: float) -> np.ndarray:
    cols = []
    for i in range(1, order + 1):
        angle = 2.0 * np.pi * i * days / period
        cols.append(np.sin(angle))
        cols.append(np.cos(angle))
    return np.column_stack(cols) if cols else np.zeros((len(days), 0))


def _changepoints(t: np.ndarray, s: ModelSettings) -> np.ndarray:
    n = len(t)
    hist = int(math.floor(n * s.changepoint_range))
    count = min(s.n_changepoints, hist - 1)
    if count <= 0:
        return np.zeros(0)
    idx = np.linspace(0, hist - 1, count + 1).round().astype(int)
    return t[idx[1:]]


def _lasso(G: np.ndarray, b: np.ndarray, l1: np.ndarray, l2: np.ndarray, theta: np.ndarray, sweeps: int = 50) -> np.ndarray:
    """Minimise 0.5 th'G th - b'th + 0.5 sum(l2 th^2) + sum(l1 |th|) by coordinate descent."""
    theta = theta.copy()
    # Plain floats: one step is a single dot product, and numpy scalars would take longer than that.
    now = theta.tolist()
    steps = list(zip(range(len(now)), G, b.tolist(), np.diag(G).tolist(), (np.diag(G) + l2).tolist(), l1.tolist()))
    for _ in range(sweeps):
        change = 0.0
        for j, row, target, own, scale, penalty in steps:
            old = now[j]
            rho = target - float(row.dot(theta)) + own * old
            new = math.copysign(max(abs(rho) - penalty, 0.0), rho) / scale if scale > 0 else 0.0
            change = max(change, abs(new - old))
            theta[j] = now[j] = new
        if change < 1e-12:
            break
    return theta


def fit_series(days: np.ndarray, y: np.ndarray, regs: np.ndarray, s: ModelSettings = DEFAULT_SETTINGS) -> dict:
    """Fit one series. ``days``: days since 1970-01-01 of each week, ascending;
    ``y``: weekly demand (> -1); ``regs``: one column per regressor."""
    n = len(y)
    z_log = np.log1p(y.astype(float))
    scale = float(np.max(np.abs(z_log))) if n else 1.0
    if not np.isfinite(scale) or scale == 0:
        scale = 1.0
    z = z_log / scale
    start = float(days[0])
    span = float(days[-1] - days[0]) or 1.0
    t = (days - start) / span
    cps = _changepoints(t, s)
    A = np.maximum(t[:, None] - cps[None, :], 0.0) if len(cps) else np.zeros((n, 0))

    reg_mean, reg_std = [], []
    cols = []
    for j in range(regs.shape[1]):
        v = regs[:, j].astype(float)
        uniq = set(np.unique(v).tolist())
        sd = float(np.std(v, ddof=1)) if n > 1 else 0.0
        if uniq <= {0.0, 1.0} or sd == 0 or not np.isfinite(sd):
            mu, sd = 0.0, 1.0
        else:
            mu = float(np.mean(v))
        reg_mean.append(mu)
        reg_std.append(sd)
        cols.append((v - mu) / sd)
    seasonal = _fourier(days.astype(float), s.yearly_order, s.yearly_period)
    X = np.column_stack([seasonal, *cols]) if cols else seasonal
    prior_var = np.concatenate(
        [np.full(seasonal.shape[1], s.seasonality_prior_scale**2), np.full(len(cols), s.regressor_prior_scale**2)]
    )

    trend_design = np.column_stack([np.ones(n), t, A])
    p = trend_design.shape[1]
    # Least-squares start for the trend (lightly regularised for one-row fits).
    G0 = trend_design.T @ trend_design + 1e-6 * np.eye(p)
    theta = np.zeros(p)
    theta[:2] = np.linalg.solve(G0[:2, :2], trend_design[:, :2].T @ z)
    beta = np.zeros(X.shape[1])
    sigma2 = max(float(np.var(z - trend_design @ theta)), MIN_SIGMA**2)

    def objective(theta, beta, sigma2):
        g = trend_design @ theta
        resid = z - g * (1 + X @ beta)
        rss = float(resid @ resid)
        return (
            rss / (2 * sigma2)
            + 0.5 * n * math.log(sigma2)
            + (theta[0] ** 2 + theta[1] ** 2) / (2 * s.trend_prior_scale**2)
            + float(np.sum(np.abs(theta[2:]))) / s.changepoint_prior_scale
            + float(np.sum(beta**2 / (2 * prior_var)))
            + sigma2 / (2 * s.sigma_prior_scale**2)
        )

    converged = False
    last = objective(theta, beta, sigma2)
    for _ in range(s.max_iter):
        mult = 1 + X @ beta
        D = trend_design * mult[:, None]
        l2 = np.zeros(p)
        l2[:2] = sigma2 / s.trend_prior_scale**2
        l1 = np.zeros(p)
        l1[2:] = sigma2 / s.changepoint_prior_scale
        theta = _lasso(D.T @ D, D.T @ z, l1, l2, theta, s.lasso_sweeps)
        g = trend_design @ theta
        B = X * g[:, None]
        lhs = B.T @ B + np.diag(sigma2 / prior_var)
        beta = np.linalg.solve(lhs, B.T @ (z - g))
        resid = z - g * (1 + X @ beta)
        rss = float(resid @ resid)
        sigma2 = max((math.sqrt(n * n + 16 * rss) - n) / 8, MIN_SIGMA**2)
        now = objective(theta, beta, sigma2)
        if abs(last - now) <= s.tol * max(1.0, abs(last)):
            converged = True
            break
        last = now
    deltas = theta[2:]
    return {
        "n": n,
        "start": start,
        "span_days": span,
        "scale": scale,
        "m": float(theta[0]),
        "k": float(theta[1]),
        "sigma": math.sqrt(sigma2),
        "changepoints": [float(c) for c in cps],
        "deltas": [float(d) for d in deltas],
        "delta_scale": float(np.mean(np.abs(deltas))) if len(deltas) else 0.0,
        "beta": [float(b) for b in beta],
        "reg_mean": reg_mean,
        "reg_std": reg_std,
        "converged": converged,
    }


MODEL_FIELDS = [
    T.StructField("n", T.LongType()),
    T.StructField("start_day", T.DoubleType()),
    T.StructField("span_days", T.DoubleType()),
    T.StructField("scale", T.DoubleType()),
    T.StructField("m", T.DoubleType()),
    T.StructField("k", T.DoubleType()),
    T.StructField("sigma", T.DoubleType()),
    T.StructField("changepoints", T.ArrayType(T.DoubleType())),
    T.StructField("deltas", T.ArrayType(T.DoubleType())),
    T.StructField("delta_scale", T.DoubleType()),
    T.StructField("beta", T.ArrayType(T.DoubleType())),
    T.StructField("reg_mean", T.ArrayType(T.DoubleType())),
    T.StructField("reg_std", T.ArrayType(T.DoubleType())),
    T.StructField("converged", T.BooleanType()),
    T.StructField("open_day_demand", T.DoubleType()),
]


def _open_day_demand(pdf: pd.DataFrame) -> float:
    """Mean demand of an open day over the fitted weeks; 0 if there was none."""
    opened = pdf["open_days"].sum() if "open_days" in pdf else 0
    return max(float(pdf["y"].sum() / opened), 0.0) if opened > 0 else 0.0


def _on_log_scale(pdf: pd.DataFrame, regressors: list[str], open_day_demand: float) -> np.ndarray:
    """The regressor columns as the model takes them; ``_regressor`` is the same as a column."""
    values = pdf[regressors].astype(float)
    if "open_days" in values:
        values["open_days"] = np.log1p(open_day_demand * values["open_days"])
    if "lag_1" in values:
        values["lag_1"] = np.log1p(values["lag_1"].clip(lower=0))
    return values.to_numpy()


def _regressor(name: str) -> Column:
    value = F.col(name).cast("double")
    if name == "open_days":
        return F.log1p(F.col("open_day_demand") * value)
    return F.log1p(F.greatest(value, F.lit(0.0))) if name == "lag_1" else value


def _fit_group(keys: list[str], regressors: list[str], settings: ModelSettings):
    own = [k for k in keys if k in ModelSettings.__dataclass_fields__]

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_day")
        open_day_demand = _open_day_demand(pdf)
        chosen = replace(settings, **{k: pdf[k].iloc[0] for k in own})
        try:
            res = fit_series(
                pdf["_day"].to_numpy(dtype=float),
                pdf["y"].to_numpy(dtype=float),
                _on_log_scale(pdf, regressors, open_day_demand),
                chosen,
            )
            if not np.isfinite([res["m"], res["k"], res["sigma"], *res["deltas"], *res["beta"]]).all():
                raise ArithmeticError("the fit has no finite solution")
        except (ArithmeticError, ValueError, np.linalg.LinAlgError):
            # No model row: this series gets null forecasts and the others go on.
            return pd.DataFrame(columns=[*keys, *(field.name for field in MODEL_FIELDS)])
        row = {k: pdf[k].iloc[0] for k in keys}
        row.update(res)
        row["start_day"] = row.pop("start")
        row["open_day_demand"] = open_day_demand
        return pd.DataFrame([row])

    return fit


def fit_models(
    frame: DataFrame,
    keys: list[str],
    regressors: tuple[str, ...] = preset.REGRESSORS,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """One model row per series of ``frame`` (``keys``, ``ds``, ``y``, regressors).

    Only the needed columns cross to Python, as Arrow batches; the grouping
    shuffle moves weekly rows, one per series and week, hash-partitioned by
    series over a fixed number of partitions so fits run on every core. A key
    named like a field of ``ModelSettings`` sets that field for its series, so
    one pass can fit a series with many settings. A series whose fit fails has
    no row.
    """
    from pyspark import cloudpickle

    import salesmart.operators.model as this

    cloudpickle.register_pickle_by_value(this)
    group_keys = list(keys) or ["_series"]
    data = frame if keys else frame.withColumn("_series", F.lit(0))
    data = data.select(
        *group_keys,
        F.datediff(F.col("ds"), F.lit("1970-01-01").cast("date")).cast("double").alias("_day"),
        F.col("y").cast("double").alias("y"),
        *[F.col(r).cast("double").alias(r) for r in regressors],
    ).filter("y > -1")
    schema = T.StructType([data.schema[k] for k in group_keys] + MODEL_FIELDS)
    # Spread series over at least every core: the weekly table is small, and
    # adaptive coalescing would otherwise fit every series in one task.
    spark = frame.sparkSession
    slots = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    data = data.repartition(slots, *group_keys)
    models = data.groupBy(*group_keys).applyInPandas(_fit_group(group_keys, list(regressors), settings), schema)
    return models if keys else models.drop("_series")


# -- scoring (JVM column expressions) ----------------------------------------


def _time() -> Column:
    """A week's place on the model's time axis, 0 to 1 over the fitted weeks."""
    return (F.datediff(F.col("ds"), F.lit("1970-01-01").cast("date")).cast("double") - F.col("start_day")) / F.col("span_days")


def _trend() -> Column:
    bends = F.aggregate(
        F.arrays_zip("changepoints", "deltas"),
        F.lit(0.0),
        lambda acc, c: acc + c["deltas"] * F.greatest(_time() - c["changepoints"], F.lit(0.0)),
    )
    return F.col("m") + F.col("k") * _time() + bends


def effects(settings: ModelSettings = DEFAULT_SETTINGS, regressors: tuple[str, ...] = preset.REGRESSORS) -> dict[str, Column]:
    """The shares by which the yearly season (``yearly``) and each regressor raise or lower the trend."""
    day = F.datediff(F.col("ds"), F.lit("1970-01-01").cast("date")).cast("double")
    yearly = F.lit(0.0)
    for i in range(1, settings.yearly_order + 1):
        angle = F.lit(2.0 * math.pi * i / settings.yearly_period) * day
        yearly = yearly + F.col("beta")[2 * i - 2] * F.sin(angle) + F.col("beta")[2 * i - 1] * F.cos(angle)
    base = 2 * settings.yearly_order
    return {"yearly": yearly} | {
        r: F.col("beta")[base + j] * (_regressor(r) - F.col("reg_mean")[j]) / F.col("reg_std")[j] for j, r in enumerate(regressors)
    }


def _components(settings: ModelSettings, regressors: tuple[str, ...]) -> dict[str, Column]:
    parts = effects(settings, regressors)
    regs = F.lit(0.0)
    for r in regressors:
        regs = regs + parts[r]
    trend = _trend()
    mult = 1 + parts["yearly"] + regs
    horizon = F.greatest(_time() - 1, F.lit(0.0))
    trend_var = 2 * F.size("changepoints") * F.col("delta_scale") ** 2 * horizon**3 / 3
    spread = F.col("scale") * F.sqrt(F.col("sigma") ** 2 + mult**2 * trend_var)
    z = _normal_quantile(0.5 + settings.interval_width / 2)
    yhat = F.col("scale") * trend * mult
    return {
        "yhat": yhat,
        "yhat_lower": yhat - F.lit(z) * spread,
        "yhat_upper": yhat + F.lit(z) * spread,
        "trend": F.col("scale") * trend,
    }


def attach_per_series(frame: DataFrame, per_series: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Give each row of ``frame`` the columns of its series' row in ``per_series``.

    With ``keys`` this is an equi-join on them (``per_series`` has one row per
    series, so the planner broadcasts it when it is small). Without keys
    there is exactly one series and ``per_series`` holds at most one row;
    that row is read and attached as literals, which avoids a join on no
    columns at all.
    """
    if keys:
        return frame.join(per_series, list(keys), how)
    rows = per_series.limit(2).collect()
    if len(rows) > 1:
        raise ValueError("a table for a single series must hold at most one row")
    if not rows:
        if how == "inner":
            frame = frame.filter(F.lit(False))
        return frame.select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in per_series.schema.fields])
    row = rows[0].asDict()
    return frame.select(
        "*", *[F.lit(row[f.name]).cast(f.dataType).alias(f.name) for f in per_series.schema.fields]
    )


def predict(
    models: DataFrame,
    frame: DataFrame,
    keys: list[str],
    regressors: tuple[str, ...] = preset.REGRESSORS,
    settings: ModelSettings = DEFAULT_SETTINGS,
    how: str = "inner",
    with_effects: bool = False,
) -> DataFrame:
    """Add ``yhat``, ``yhat_lower``, ``yhat_upper`` and ``trend`` (log scale).

    ``with_effects`` also adds the ``effects`` on the trend, as ``effect_<name>``.

    Rows meet their series' model through ``attach_per_series``; with
    ``how='left'`` rows of series without a model keep null predictions.
    """
    model_cols = [f.name for f in MODEL_FIELDS]
    joined = attach_per_series(frame, models, keys, how)
    added = _components(settings, regressors)
    if with_effects:
        added |= {f"effect_{name}": value for name, value in effects(settings, regressors).items()}
    return joined.withColumns(added).drop(*model_cols)
