"""Choosing a price forecaster on the daily forecast archive, judged only on years after those it learned from."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickvane.operators import series
from tickvane.plans import retraining
from tickvane.session import run_folder
from tickvane.sources.json_messages import parse_archive_lines
from tickvane.sources.model_store import new_run_id, save_model
from tickvane.sources.tables import read_table

# Moves between the closes of a window, oldest first, and the move to forecast.
MOVES = [f"m{i}" for i in range(1, series.WINDOW)]
# The settings to choose from, by number: a linear model and three that can bend.
SETTINGS: dict[int, Callable] = {
    1: partial(LinearRegression, solver="normal", regParam=0.0),
    2: partial(RandomForestRegressor, numTrees=30, maxDepth=5, seed=0),
    3: partial(GBTRegressor, maxIter=12, maxDepth=3, stepSize=0.3, seed=0, checkpointInterval=-1),
    4: partial(GBTRegressor, maxIter=20, maxDepth=4, stepSize=0.2, seed=0, checkpointInterval=-1),
}
# Models that are trained at the same time.
PARALLEL = 8
# Windows that one task boosts trees on. Boosting runs hundreds of short jobs, so on few windows the number of tasks is the cost.
WINDOWS_PER_TASK = 100_000


def archive_moves(closes: DataFrame) -> DataFrame:
    """Windows of seven daily closes and the next day's, as logarithmic moves; no window spans two runs of days.

    ``move`` is the one to forecast, from ``last`` to ``target`` on ``day``.
    """
    order = Window.partitionBy("symbol", "streak").orderBy("day")
    steps = [F.ln(F.lag("close", series.WINDOW - i).over(order) / F.lag("close", series.WINDOW + 1 - i).over(order))
             for i in range(1, series.WINDOW)]
    return (closes.select("symbol", "day", *[s.alias(m) for m, s in zip(MOVES, steps)], F.lag("close").over(order).alias("last"),
                          F.col("close").alias("target"), F.ln(F.col("close") / F.lag("close").over(order)).alias("move"),
                          F.row_number().over(order).alias("place"))
            .filter(F.col("place") > series.WINDOW).drop("place"))


def move_scales(windows: DataFrame) -> DataFrame:
    """Each symbol's usual size of a move (root mean square), never 0."""
    size = F.sqrt(F.avg(F.col("move") * F.col("move")))
    return windows.groupBy("symbol").agg(F.when(size > 0, size).otherwise(1.0).alias("scale"))


def scaled(windows: DataFrame, scales: DataFrame) -> DataFrame:
    """Moves in units of their symbol's usual size; a symbol that training didn't know is scaled by its own window."""
    own = F.sqrt(sum(F.col(m) * F.col(m) for m in MOVES) / len(MOVES))
    joined = windows.join(scales, "symbol", "left")
    joined = joined.withColumn("scale", F.coalesce("scale", F.when(own > 0, own), F.lit(1.0)))
    return joined.withColumns({c: F.col(c) / F.col("scale") for c in (*MOVES, "move")})


def fit(windows: DataFrame, setting: int) -> tuple[PipelineModel, DataFrame]:
    """One setting's model and the scales it was trained with."""
    scales = move_scales(windows)
    learner = SETTINGS[setting](featuresCol="features", labelCol="move")
    examples = scaled(windows, scales).select(*MOVES, "move")
    if isinstance(learner, GBTRegressor):
        examples = examples.coalesce(windows.count() // WINDOWS_PER_TASK + 1)
    # Cut off from its plan, which would otherwise travel with every one of the jobs.
    examples = examples.localCheckpoint()
    return Pipeline(stages=[VectorAssembler(inputCols=MOVES, outputCol="features"), learner]).fit(examples), scales


def forecast_errors(windows: DataFrame, model: PipelineModel, scales: DataFrame) -> tuple[int, float, float]:
    """Number of windows, and root mean square of ln(forecast/target) of the model and of repeating the last close."""
    miss = (F.col("prediction") - F.col("move")) * F.col("scale")
    still = F.col("move") * F.col("scale")
    row = model.transform(scaled(windows, scales)).agg(F.count("*"), F.sqrt(F.avg(miss * miss)), F.sqrt(F.avg(still * still))).first()
    return tuple(row)


def tune(windows: DataFrame, settings: list[int] = list(SETTINGS), parallel: int = PARALLEL) -> list[dict]:
    """Every setting tested on every year, after learning from all years before it.

    Years without earlier windows are left out. The chosen setting has the lowest
    error over all test windows together; of equal ones the first.
    """
    windows = windows.withColumn("year", F.year("day")).persist()
    counts = {r.year: r["count"] for r in windows.groupBy("year").count().collect()}
    years = sorted(counts)[1:]

    @inheritable_thread_target(windows.sparkSession)
    def test(fold: tuple[int, int]) -> dict:
        setting, year = fold
        model, scales = fit(windows.filter(F.col("year") < year), setting)
        n_test, error, baseline = forecast_errors(windows.filter(F.col("year") == year), model, scales)
        return {"setting": setting, "year": year, "n_train": sum(n for y, n in counts.items() if y < year), "n_test": n_test,
                "baseline_error": baseline, "error": error}

    # The longest trainings start first.
    with ThreadPoolExecutor(parallel) as pool:
        found = list(pool.map(test, [(s, y) for s in reversed(settings) for y in reversed(years)]))
    windows.unpersist()
    total = {s: sum(f["n_test"] * f["error"] ** 2 for f in found if f["setting"] == s) for s in settings}
    best = min(settings, key=total.__getitem__)
    return [f | {"chosen": f["setting"] == best} for f in found]


def run_tune_forecaster(spark: SparkSession, root: str) -> DataFrame:
    """One row per setting and test year; the chosen setting is trained on everything and saved with its scales."""
    work = run_folder(spark, "tune-forecaster")
    lines = parse_archive_lines(read_table(spark, root, "daily_archive_lines")).filter("price > 0")
    windows = archive_moves(retraining.gated_closes(retraining.archive_bars(lines))).persist()
    found = tune(windows)
    if found:
        chosen = [f for f in found if f["chosen"]]
        model, scales = fit(windows, chosen[0]["setting"])
        run_id = new_run_id()
        path = save_model(model, scales, f"{work}/models", run_id)
        n_test = sum(f["n_test"] for f in chosen)
        error = (sum(f["n_test"] * f["error"] ** 2 for f in chosen) / n_test) ** 0.5
        retraining.record_run(spark, f"{work}/runs", run_id, path, {"rmse": error}, windows.count(), dataset="daily_archive")
    windows.unpersist()
    return spark.createDataFrame([tuple(f.values()) for f in found], "setting INT, year INT, n_train BIGINT, n_test BIGINT, "
                                 "baseline_error DOUBLE, error DOUBLE, chosen BOOLEAN")
