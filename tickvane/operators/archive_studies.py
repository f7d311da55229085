"""Studies of the forecast archive: how far forecasts can be trusted, when they drift, and where a market's mood changed.

Each works on one symbol's series of bars or days at a time, whose length is set by
the calendar.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickvane.functions.timeparse import utc_day

# Known errors behind a range, and which of them in ascending order bounds it: 91 of 100 for nine in ten.
RANGE_ERRORS, RANGE_RANK = 100, 91
# Page-Hinkley: growth of the mean that is tolerated, and the sum beyond it that is an alarm.
TOLERANCE, ALARM_SUM = 0.005, 1.0
# Moves of a regime at least, and the price of one more regime in units of ln(n) times the variance.
MIN_MOVES, REGIME_PENALTY = 30, 3.0

# The series functions run in Python workers: ship them by value so workers need not import this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def forecast_errors(bars: DataFrame) -> DataFrame:
    """Bars that carry a forecast, with the ``actual`` price at its target time and the ``error`` |ln(forecast/actual)|.

    Both are NULL while there is no bar at the target time.
    """
    actual = bars.select("symbol", F.col("ts").alias("prediction_time"), F.col("price").alias("actual"))
    made = bars.filter("prediction_time IS NOT NULL AND predicted_price > 0")
    return (made.join(actual, ["symbol", "prediction_time"], "left")
            .withColumn("error", F.abs(F.ln(F.col("predicted_price") / F.col("actual")))))


def forecast_ranges(bars: DataFrame, errors: int = RANGE_ERRORS, rank: int = RANGE_RANK) -> DataFrame:
    """A lower and an upper price for every forecast, by split conformal prediction.

    The range spans the ``rank``-th smallest of the symbol's last ``errors`` errors that
    were known when the forecast was made, so later bars never change it. With fewer
    known errors there is no range. ``inside`` says whether the actual price fell in it.
    """
    found = forecast_errors(bars)
    recent = Window.partitionBy("symbol").orderBy("prediction_time", "ts").rowsBetween(1 - errors, 0)
    last = F.collect_list("error").over(recent)
    known = (found.filter("error IS NOT NULL")
             .select("symbol", F.col("prediction_time").alias("at"), F.col("ts").alias("made"),
                     F.when(F.size(last) == errors, F.array_sort(last)[rank - 1]).alias("q")))
    # An error known at the very time of a forecast counts, so errors come first.
    events = (known.select("symbol", "at", F.lit(0).alias("kind"), "made", "q", F.lit(None).alias("row"))
              .union(found.select("symbol", F.col("ts").alias("at"), F.lit(1), "ts", F.lit(None).cast("double"),
                                  F.struct("prediction_time", "predicted_price", "actual", "error"))))
    so_far = Window.partitionBy("symbol").orderBy("at", "kind", "made").rowsBetween(Window.unboundedPreceding, 0)
    ranged = events.withColumn("q", F.last("q", ignorenulls=True).over(so_far)).filter("kind = 1")
    return ranged.select("symbol", F.col("at").alias("ts"), "row.prediction_time", "row.predicted_price",
                         (F.col("row.predicted_price") * F.exp(-F.col("q"))).alias("low"),
                         (F.col("row.predicted_price") * F.exp("q")).alias("high"), "row.actual",
                         (F.col("row.error") <= F.col("q")).alias("inside"))


def alarms(errors: np.ndarray, tolerance: float = TOLERANCE, alarm_sum: float = ALARM_SUM) -> list[tuple[int, int, float]]:
    """Where a series of errors drifted upwards, by the Page-Hinkley test: place, errors since the last alarm, their mean."""
    found, n, total, height, lowest = [], 0, 0.0, 0.0, 0.0
    for place, error in enumerate(errors):
        n += 1
        total += error
        height += error - total / n - tolerance
        lowest = min(lowest, height)
        if height - lowest > alarm_sum:
            found.append((place, n, total / n))
            n, total, height, lowest = 0, 0.0, 0.0, 0.0
    return found


def drift_alarms(errors: DataFrame) -> DataFrame:
    """Times at which a symbol's forecast errors (``prediction_time``, ``ts``, ``error``) drifted upwards."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["prediction_time", "ts"], ignore_index=True)
        found = alarms(rows["error"].to_numpy())
        return pd.DataFrame({"symbol": rows["symbol"].iloc[0], "alarm_at": rows["prediction_time"].iloc[[p for p, _, _ in found]].to_numpy(),
                             "n": [n for _, n, _ in found], "mean_error": [m for _, _, m in found]})

    known = errors.filter("error IS NOT NULL").select("symbol", "prediction_time", "ts", "error")
    return known.groupBy("symbol").applyInPandas(run, "symbol string, alarm_at timestamp, n bigint, mean_error double")


def change_points(values: np.ndarray, shortest: int = MIN_MOVES, penalty: float | None = None) -> list[int]:
    """The starts of the segments that cost least: squared distances from each segment's mean, plus ``penalty`` a segment.

    Dynamic programming over the last start; starts that can never be best again are
    dropped. At equal cost, fewer segments win. Empty if the series is too short for one.
    """
    n = len(values)
    if n < shortest:
        return []
    values = values - values.mean()
    if penalty is None:
        penalty = REGIME_PENALTY * np.log(n) * values.var()
    sums, squares = np.r_[0, np.cumsum(values)], np.r_[0, np.cumsum(values * values)]

    def cost(starts: np.ndarray, stop: int) -> np.ndarray:
        size = stop - starts
        return squares[stop] - squares[starts] - (sums[stop] - sums[starts]) ** 2 / size

    best, parts, came = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.zeros(n + 1, int)
    best[0] = 0.0
    starts, until = np.array([0]), np.array([n + 1])  # a start is dropped at the stop in "until"
    slack = 1e-12 * max(1.0, squares[-1])
    for stop in range(shortest, n + 1):
        if stop >= 2 * shortest:
            starts, until = np.append(starts, stop - shortest), np.append(until, n + 1)
        inner = best[starts] + cost(starts, stop)
        total = inner + penalty
        equal = np.flatnonzero(total <= total.min() + slack)
        chosen = equal[np.argmin(parts[starts[equal]])]
        best[stop], came[stop], parts[stop] = total[chosen], starts[chosen], parts[starts[chosen]] + 1
        # Such a start loses to one at "stop" as soon as a segment from there is long enough.
        until = np.where(inner > best[stop] + slack, np.minimum(until, stop + shortest), until)
        starts, until = starts[until > stop + 1], until[until > stop + 1]
    cuts, at = [], n
    while at:
        at = came[at]
        cuts.append(int(at))
    return cuts[::-1]


def daily_moves(bars: DataFrame) -> DataFrame:
    """Per symbol and day with a bar, but for the first: the ``move`` |ln(close/previous close)|."""
    closes = bars.groupBy("symbol", utc_day("ts").alias("day")).agg(F.max_by("price", "ts").alias("close"))
    before = F.lag("close").over(Window.partitionBy("symbol").orderBy("day"))
    return closes.withColumn("move", F.abs(F.ln(F.col("close") / before)))


def price_regimes(bars: DataFrame) -> DataFrame:
    """The calm and wild periods of every symbol: ``regime`` from 1, its first and last day, number and mean of its moves."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("day", ignore_index=True)
        moves = rows["move"].to_numpy()
        starts = change_points(moves)
        stops = [*starts[1:], len(rows)] if starts else []
        return pd.DataFrame({"symbol": rows["symbol"].iloc[0], "regime": np.arange(1, len(starts) + 1, dtype="int32"),
                             "first_day": rows["day"].iloc[starts].to_numpy(), "last_day": rows["day"].iloc[[s - 1 for s in stops]].to_numpy(),
                             "moves": np.subtract(stops, starts).astype("int64"), "mean_move": [moves[a:b].mean() for a, b in zip(starts, stops)]})

    return (daily_moves(bars).filter("move IS NOT NULL").groupBy("symbol")
            .applyInPandas(run, "symbol string, regime int, first_day date, last_day date, moves bigint, mean_move double"))


def regime_windows(bars: DataFrame, regimes: DataFrame, size: int = 7) -> DataFrame:
    """Training windows ``f1``..``f<size>`` and the next close as ``label``; all days of a window lie in one regime."""
    days = daily_moves(bars).join(regimes.select("symbol", "regime", "first_day", "last_day"), "symbol")
    days = days.filter(F.col("day").between(F.col("first_day"), F.col("last_day")))
    order = Window.partitionBy("symbol", "regime").orderBy("day")
    found = days.select("symbol", "regime", "day", *[F.lag("close", size + 1 - i).over(order).alias(f"f{i}") for i in range(1, size + 1)],
                        F.col("close").alias("label"))
    return found.filter("f1 IS NOT NULL")


def _steps(prices: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Logarithmic steps within windows of ``size`` prices, and the step to the next price."""
    moves = np.diff(np.log(prices))
    if len(moves) < size:
        return np.empty((0, size - 1)), np.empty(0)
    rows = np.lib.stride_tricks.sliding_window_view(moves, size)
    return rows[:, :-1], rows[:, -1]


def retrain_at_alarms(bars: DataFrame, found: DataFrame, size: int = 7, penalty: float = 200.0) -> DataFrame:
    """A new next-price model for every drift alarm, tested on the symbol's bars until its next alarm.

    A model is a ridge regression on the logarithmic steps of the last ``size`` prices, in
    units of their usual size (``scale``). Columns: those of the alarm, ``n_next`` tested
    bars, ``baseline_rmse`` of repeating the price before, ``rmse``, ``n_train``,
    ``weights`` and ``scale``. Errors are in price units, NULL without later bars.
    """

    def run(prices: pd.DataFrame, due: pd.DataFrame) -> pd.DataFrame:
        prices, due = prices.sort_values("ts", ignore_index=True), due.sort_values("alarm_at", ignore_index=True)
        price, rows = prices["price"].to_numpy(), []
        cuts = [*np.searchsorted(prices["ts"].to_numpy(), due["alarm_at"].to_numpy(), "right"), len(price)]
        for alarm, cut, stop in zip(due.itertuples(index=False), cuts, cuts[1:]):
            x, y = _steps(price[:cut], size)
            scale = float(np.sqrt(np.mean(y * y))) if len(y) and y.any() else 1.0
            weights = np.linalg.solve(x.T @ x / scale**2 + penalty * np.eye(size - 1), x.T @ y / scale**2)
            tested, last = price[cut:stop], price[max(0, cut - 1):stop - 1]
            rmse = baseline = None
            if stop > cut:
                recent, _ = _steps(np.r_[price[max(0, cut - size):stop - 1], 1.0], size)  # the last price only fills the window
                step = np.zeros(stop - cut)
                step[len(step) - len(recent):] = recent @ weights
                rmse = float(np.sqrt(np.mean((last * np.exp(step) - tested) ** 2)))
                baseline = float(np.sqrt(np.mean((last - tested) ** 2)))
            rows.append((*alarm, stop - cut, baseline, rmse, len(y), weights.tolist(), scale))
        return pd.DataFrame(rows, columns=["symbol", "alarm_at", "n", "mean_error", "n_next", "baseline_rmse", "rmse", "n_train",
                                           "weights", "scale"])

    schema = ("symbol string, alarm_at timestamp, n bigint, mean_error double, n_next bigint, baseline_rmse double, rmse double, "
              "n_train bigint, weights array<double>, scale double")
    return (bars.select("symbol", "ts", "price").groupBy("symbol")
            .cogroup(found.select("symbol", "alarm_at", "n", "mean_error").groupBy("symbol")).applyInPandas(run, schema))
