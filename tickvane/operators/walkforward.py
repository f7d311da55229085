"""Walk-forward retraining: refit at every month end on all data up to it, score the next month,
and replay champion/challenger promotion by RMSE.

Least squares needs only the sufficient statistics sum(z z^T) of z = (1, x1..x7, y),
and these add up over time. So the raw windows are aggregated once per
(symbol, month) on the JVM; prefix sums over months give every expanding
training set, and each fit is an 8 x 8 solve on one small row. Only those
small per-month rows reach Python (grouped by symbol); scoring the next month
is a JVM expression.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickvane.operators.series import WINDOW

# Solver runs in Python workers: ship it by value so workers need not import this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LAGS = [f"f{i}" for i in range(1, WINDOW + 1)]
Z = ["one", *LAGS, "y"]
DIM = len(Z)
COEF_SCHEMA = "symbol STRING, cutoff DATE, n_train BIGINT, " + ", ".join(f"b{i} DOUBLE" for i in range(WINDOW + 1))


def raw_windows(daily: DataFrame, size: int = WINDOW) -> DataFrame:
    """Per symbol in day order: the previous ``size`` closes (f1 oldest), centred on the symbol's mean
    close for numerical conditioning (least-squares predictions do not change under the shift)."""
    w = Window.partitionBy("symbol").orderBy("day")
    centre = F.avg("close").over(Window.partitionBy("symbol"))
    d = daily.withColumn("c", F.col("close") - centre).withColumn("centre", centre)
    lags = [F.lag("c", size - i).over(w).alias(f"f{i + 1}") for i in range(size)]
    out = d.select("symbol", "day", "close", "centre", F.col("c").alias("y"), *lags,
                   F.row_number().over(w).alias("_n"))
    return (out.filter(F.col("_n") > size).drop("_n")
            .withColumn("month", F.trunc("day", "month")).withColumn("one", F.lit(1.0)))


def monthly_moments(windows: DataFrame) -> DataFrame:
    """Per (symbol, month): the upper triangle of sum(z z^T) (partial aggregation on the JVM)."""
    sums = [F.sum(F.col(Z[i]) * F.col(Z[j])).alias(f"m_{i}_{j}") for i in range(DIM) for j in range(i, DIM)]
    return windows.groupBy("symbol", "month").agg(*sums)


def cumulative_moments(moments: DataFrame) -> DataFrame:
    """Prefix sums over months per symbol: the statistics of all windows up to each month end."""
    w = Window.partitionBy("symbol").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cols = [c for c in moments.columns if c.startswith("m_")]
    return moments.select("symbol", F.col("month").alias("cutoff"), *[F.sum(c).over(w).alias(c) for c in cols])


def _solve(pdf: pd.DataFrame) -> pd.DataFrame:
    """Least-squares coefficients for each cutoff row of one symbol (a tiny ridge keeps it well posed)."""
    out = []
    for r in pdf.itertuples(index=False):
        m = np.zeros((DIM, DIM))
        for i in range(DIM):
            for j in range(i, DIM):
                m[i, j] = m[j, i] = getattr(r, f"m_{i}_{j}")
        xtx, xty, n = m[:-1, :-1], m[:-1, -1], m[0, 0]
        if n < 2 * (WINDOW + 1):  # too few windows for a fit
            out.append((r.symbol, r.cutoff, int(n), *[None] * (WINDOW + 1)))
            continue
        ridge = 1e-9 * np.trace(xtx) / xtx.shape[0]
        b = np.linalg.solve(xtx + ridge * np.eye(xtx.shape[0]), xty)
        out.append((r.symbol, r.cutoff, int(n), *[float(v) for v in b]))
    return pd.DataFrame(out, columns=["symbol", "cutoff", "n_train", *[f"b{i}" for i in range(WINDOW + 1)]])


def fit_by_cutoff(cumulative: DataFrame) -> DataFrame:
    """Coefficients (intercept b0, lag weights b1..b7) per symbol and cutoff month."""
    return cumulative.groupBy("symbol").applyInPandas(_solve, schema=COEF_SCHEMA)


def walk_forward(daily: DataFrame) -> DataFrame:
    """Per symbol and cutoff month: training size, next-month test size, RMSE of the refit model and of
    repeating the last close, whether the refit was promoted, and the cutoff of the model then served.

    Months with too few training windows for a fit stay, without a model error, and promote nothing.
    """
    windows = raw_windows(daily)
    coefs = fit_by_cutoff(cumulative_moments(monthly_moments(windows)))
    test = windows.withColumn("cutoff", F.add_months("month", -1).cast("date"))
    pred = F.col("b0")
    for i in range(1, WINDOW + 1):
        pred = pred + F.col(f"b{i}") * F.col(f"f{i}")
    scored = test.join(coefs, ["symbol", "cutoff"]).withColumn("pred", pred)
    err, base = F.col("pred") - F.col("y"), F.col(f"f{WINDOW}") - F.col("y")
    per = scored.groupBy("symbol", "cutoff").agg(
        F.first("n_train").alias("n_train"), F.count("*").alias("n_test"),
        F.sqrt(F.avg(err * err)).alias("rmse"), F.sqrt(F.avg(base * base)).alias("baseline_rmse"))
    before = Window.partitionBy("symbol").orderBy("cutoff").rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy("symbol").orderBy("cutoff").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    fitted = F.col("rmse").isNotNull()
    best = F.min_by("cutoff", F.when(fitted, F.struct("rmse", "cutoff")))
    return (per.withColumn("promoted", fitted & F.coalesce(F.col("rmse") < F.min("rmse").over(before), F.lit(True)))
            .withColumn("served_cutoff", best.over(upto)))
