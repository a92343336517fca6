"""Demand series: daily totals, gap-free calendars, Sunday-labelled weeks, lags
and splits, for any number of series at once.

Every operator takes ``keys``, the list of columns naming a series; ``[]`` is
the single all-sales series. Windows are always partitioned by ``keys`` and
ordered by ``ds``: a window partition is one weekly series, whose size is set
by its calendar span (52 rows a year), never by the number of sales.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart import preset
from salesmart.functions.dates import is_weekend, week_ending_sunday
from salesmart.functions.numeric import zero_non_finite


def _series_window(keys: list[str]) -> Window:
    w = Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))
    return w.orderBy("ds")


def _whole_series(keys: list[str]) -> Window:
    return Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))


def daily_totals(sales: DataFrame, dates: DataFrame, by: list[str] = ()) -> DataFrame:
    """Gallons (``y``) and sale count per sale date, and per fact columns ``by``.

    Sales are summed per ``date_key`` (and ``by``) before the join, so only
    these partial totals meet the date dimension; fact rows whose date has no
    dimension row drop out.
    """
    per_key = sales.groupBy(*by, "date_key").agg(F.sum("quantity").alias("y"), F.count(F.lit(1)).alias("sales"))
    joined = per_key.join(dates.select("date_key", F.col("sale_date").alias("ds")), "date_key", "inner")
    return joined.select(*by, "ds", "y", "sales")


def regroup_daily(daily: DataFrame, keys: list[str]) -> DataFrame:
    """Re-sum daily totals under coarser series ``keys``."""
    return daily.groupBy(*keys, "ds").agg(F.sum("y").alias("y"), F.sum("sales").alias("sales"))


def series_bounds(daily: DataFrame, keys: list[str]) -> DataFrame:
    """First and last ``ds``, observed days and calendar span of every series."""
    return daily.groupBy(*keys).agg(
        F.min("ds").alias("first_ds"),
        F.max("ds").alias("last_ds"),
        F.count(F.lit(1)).alias("observed_days"),
    ).withColumn("span_days", (F.datediff("last_ds", "first_ds") + 1).cast("int"))


def fill_daily(daily: DataFrame, keys: list[str], spans: DataFrame | None = None) -> DataFrame:
    """Every calendar day from each series' first to last ``ds``, zero-filled.

    ``spans`` gives other first and last days (``_lo``, ``_hi``) for each series.

    Adds ``closed`` (y = 0), ``open`` (y > 0; a negative day is neither) and
    ``weekend`` (Saturday or Sunday). Each series gets its own spine, built
    from its bounds by ``sequence``; the spine and the totals meet in an
    equi-join on ``keys`` and ``ds``.
    """
    if spans is None:
        spans = daily.groupBy(*keys).agg(F.min("ds").alias("_lo"), F.max("ds").alias("_hi"))
    spine = spans.select(*keys, F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 DAY"))).alias("ds"))
    filled = spine.join(daily.select(*keys, "ds", "y"), [*keys, "ds"], "left")
    y = F.coalesce(F.col("y").cast("double"), F.lit(0.0))
    return filled.select(
        *keys,
        "ds",
        y.alias("y"),
        (y == 0).cast("int").alias("closed"),
        (y > 0).cast("int").alias("open"),
        is_weekend(F.col("ds")).alias("weekend"),
    )


def weekly_rollup(filled: DataFrame, keys: list[str]) -> DataFrame:
    """Sum days into Monday-to-Sunday weeks labelled by their Sunday.

    Partial first and last weeks are kept; the last label may lie after the
    last day.
    """
    return filled.groupBy(*keys, week_ending_sunday(F.col("ds")).alias("ds")).agg(
        F.sum("y").alias("y"),
        F.sum("closed").cast("bigint").alias("closed_days"),
        F.sum("open").cast("bigint").alias("open_days"),
        F.sum("weekend").cast("bigint").alias("weekend_days"),
    )


def add_lag(weekly: DataFrame, keys: list[str]) -> DataFrame:
    """``lag_1``: the previous week's ``y`` (weeks are consecutive), 0 first.

    Non-finite or missing values in the weekly measures become 0.
    """
    lagged = weekly.withColumn("lag_1", F.lag("y", 1).over(_series_window(keys)))
    return lagged.select(
        *keys,
        "ds",
        zero_non_finite(F.col("y")).alias("y"),
        "closed_days",
        "open_days",
        "weekend_days",
        zero_non_finite(F.col("lag_1")).alias("lag_1"),
    )


def weekly_features(daily: DataFrame, keys: list[str]) -> DataFrame:
    """Daily totals to gap-free weekly features: spine, fill, roll up, lag."""
    return add_lag(weekly_rollup(fill_daily(daily, keys), keys), keys)


def chronological_split(weekly: DataFrame, keys: list[str], frac: float = preset.TRAIN_FRACTION) -> DataFrame:
    """``position`` (1-based rank of ``ds``) and ``split``: the first
    ``floor(frac * n)`` weeks of each series train, the rest test."""
    n = F.count(F.lit(1)).over(_whole_series(keys))
    pos = F.row_number().over(_series_window(keys))
    out = weekly.withColumns({"position": pos.cast("int"), "_n": n})
    return out.withColumn(
        "split", F.when(F.col("position") <= F.floor(F.col("_n") * F.lit(frac)), F.lit("train")).otherwise(F.lit("test"))
    ).drop("_n")


def last_observation(weekly: DataFrame, keys: list[str]) -> DataFrame:
    """Per series: number of weeks, latest week and its ``y``."""
    return weekly.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("weeks"),
        F.max("ds").alias("last_week"),
        F.max_by("y", "ds").alias("last_y"),
    )


def future_frame(weekly: DataFrame, keys: list[str], horizon: int = preset.HORIZON_WEEKS) -> DataFrame:
    """History weeks plus the next ``horizon`` Sundays of every series.

    Future weeks carry the fixed regressors (no closed day, seven open days,
    two weekend days) and ``lag_1`` equal to the last observed ``y`` for every
    future week; ``y`` is null there.
    """
    last = last_observation(weekly, keys)
    future = last.select(
        *keys,
        F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("_i"),
        "last_week",
        "last_y",
    ).select(
        *keys,
        F.date_add("last_week", F.col("_i") * 7).alias("ds"),
        F.lit(True).alias("is_future"),
        F.lit(None).cast("double").alias("y"),
        *[F.lit(v).cast("bigint").alias(c) for c, v in preset.FUTURE_REGRESSORS.items()],
        F.col("last_y").cast("double").alias("lag_1"),
    )
    history = weekly.select(
        *keys, "ds", F.lit(False).alias("is_future"), "y", "closed_days", "open_days", "weekend_days", "lag_1"
    )
    return history.unionByName(future)


def holdout_errors(scored: DataFrame, keys: list[str], pred: Column) -> DataFrame:
    """Mean absolute error and ``y + 1`` percentage error over the test weeks.

    Weeks with ``y + 1 = 0`` are left out of the percentage error (null when
    none remain). Rows must carry ``split``.
    """
    test = scored.filter(F.col("split") == "test").withColumn("_err", F.abs(F.col("y") - pred))
    return test.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("test_weeks"),
        F.avg("_err").alias("mae"),
        (F.avg(F.try_divide(F.col("_err"), F.col("y") + 1)) * 100).alias("mape"),
    )


def weekday_profile(filled: DataFrame) -> DataFrame:
    """Per weekday (1 = Monday): days, mean demand and share of open days."""
    return filled.groupBy((F.weekday("ds") + 1).cast("int").alias("weekday")).agg(
        F.date_format(F.min("ds"), "EEEE").alias("day_name"),
        F.count(F.lit(1)).alias("days"),
        F.avg("y").alias("mean_y"),
        (F.sum("open") / F.count(F.lit(1))).alias("open_share"),
    )


def weekly_quantiles(weekly: DataFrame, keys: list[str], accuracy: int = 10000) -> DataFrame:
    """Per series: weeks, and approximate median and 90th percentile of ``y``.

    ``percentile_approx`` keeps a bounded sketch per group and returns an
    observed value whose rank is within ``n / accuracy`` of the exact one.
    """
    return weekly.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("weeks"),
        F.percentile_approx("y", 0.5, accuracy).alias("p50"),
        F.percentile_approx("y", 0.9, accuracy).alias("p90"),
    )
