"""Training, scoring and evaluation with MLlib, and choosing the model to serve.

Learners fit on distributed data (normal-equation least squares and L-BFGS
logistic regression aggregate per-partition statistics); only coefficients
and metrics reach the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, MultilayerPerceptronClassifier
from pyspark.ml.feature import CountVectorizerModel, UnivariateFeatureSelector, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickvane.functions.keys import uniform
from tickvane.functions.sentiment import decode_sentiment, encode_label
from tickvane.operators.series import WINDOW, minmax_inverse
from tickvane.operators.text import terms

FEATURES = [f"f{i}" for i in range(1, WINDOW + 1)]


def random_split(df: DataFrame, key: str = "line_no", test: float = 0.2, seed: int = 0) -> DataFrame:
    """``test`` when ``uniform(seed:key) < test``, else ``train``; the same whatever the partitioning."""
    u = uniform(F.lit(f"{seed}:"), F.col(key))
    return df.withColumn("split", F.when(u < F.lit(test), F.lit("test")).otherwise(F.lit("train")))


def encode_labels(df: DataFrame, label: str = "sentiment") -> DataFrame:
    """Rows with a known training label, with its class id and one-hot triple."""
    lab = encode_label(label)
    e = df.withColumn("label", lab).filter(F.col("label").isNotNull())
    return e.select("*", *[(F.col("label") == k).cast("int").alias(f"h{k}") for k in range(3)])


# ---- forecasting ---------------------------------------------------------


def naive_forecast_metrics(windows: DataFrame, rounded: bool = True) -> DataFrame:
    """Per symbol on test windows: n, RMSE (2 places) and MAE of repeating the previous close."""
    t = windows.filter(F.col("split") == "test")
    err = minmax_inverse("f7") - F.col("close")
    rmse = F.sqrt(F.avg(err * err))
    return t.groupBy("symbol").agg(F.count("*").alias("n"), (F.round(rmse, 2) if rounded else rmse).alias("rmse"),
                                   F.avg(F.abs(err)).alias("mae"))


def train_forecaster(windows: DataFrame) -> PipelineModel:
    """Fit the next scaled close from the seven previous ones by least squares (pooled over symbols)."""
    train = windows.filter(F.col("split") == "train")
    learner = LinearRegression(featuresCol="features", labelCol="label", solver="normal", regParam=0.0)
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), learner]).fit(train)


def score_forecasts(windows: DataFrame, model: PipelineModel) -> DataFrame:
    """Predictions mapped back to price units (``predicted_price``) for every window."""
    scored = model.transform(windows)
    return scored.withColumn("predicted_price", minmax_inverse("prediction")).drop("features")


def forecaster_report(scored_test: DataFrame) -> DataFrame:
    """Per symbol: n, model RMSE and the repeat-last-close RMSE, unrounded."""
    err = F.col("predicted_price") - F.col("close")
    base = minmax_inverse("f7") - F.col("close")
    return scored_test.groupBy("symbol").agg(F.count("*").alias("n"), F.sqrt(F.avg(err * err)).alias("rmse"),
                                             F.sqrt(F.avg(base * base)).alias("baseline_rmse"))


def forecast_metrics(scored_test: DataFrame) -> DataFrame:
    """Overall test RMSE (2 places), MAE and n in price units."""
    err = F.col("predicted_price") - F.col("close")
    return scored_test.agg(F.count("*").alias("n"), F.round(F.sqrt(F.avg(err * err)), 2).alias("rmse"),
                           F.avg(F.abs(err)).alias("mae"))


def fixed_weight_forecast(prices: list[Column], weights: list[float]) -> Column:
    """A fixed linear forecast over a window (oldest first), summed in window order."""
    total = float(sum(weights))
    acc = None
    for p, w in zip(prices, weights):
        term = p * F.lit(float(w))
        acc = term if acc is None else acc + term
    return acc / F.lit(total)


# ---- sentiment -----------------------------------------------------------


def sentiment_features(vocabulary: list[str], input_col: str = "terms") -> CountVectorizerModel:
    """Sparse term counts over a fixed vocabulary (the vocabulary is saved with the model)."""
    return CountVectorizerModel.from_vocabulary(vocabulary, inputCol=input_col, outputCol="features")


def train_sentiment(train: DataFrame, vocabulary: list[str], max_iter: int = 100, reg: float = 0.01) -> PipelineModel:
    """Three-class multinomial logistic regression on n-gram counts of cleaned text."""
    data = train.withColumn("terms", terms("cleaned"))
    cv = sentiment_features(vocabulary)
    lr = LogisticRegression(featuresCol="features", labelCol="label", family="multinomial", maxIter=max_iter,
                            regParam=reg, elasticNetParam=0.0, standardization=False)
    feats = cv.transform(data).cache()
    model = lr.fit(feats)
    feats.unpersist()
    return PipelineModel(stages=[cv, model])


def train_sentiment_network(train: DataFrame, vocabulary: list[str], selected: int = 150, hidden: tuple[int, int] = (16, 8),
                            max_iter: int = 60, seed: int = 0) -> PipelineModel:
    """Three-class feed-forward network with two hidden layers on n-gram counts of cleaned text.

    The network's input is dense, so it sees only the ``selected`` n-grams that depend
    most on the label (chi-squared test on the training rows).
    """
    cv = sentiment_features(vocabulary)
    feats = cv.transform(train.withColumn("terms", terms("cleaned"))).cache()
    chooser = UnivariateFeatureSelector(featuresCol="features", outputCol="chosen", labelCol="label", selectionMode="numTopFeatures")
    chooser = chooser.setFeatureType("categorical").setLabelType("categorical").setSelectionThreshold(min(selected, len(vocabulary)))
    choice = chooser.fit(feats)
    network = MultilayerPerceptronClassifier(featuresCol="chosen", labelCol="label", maxIter=max_iter, seed=seed,
                                             layers=[len(choice.selectedFeatures), *hidden, 3])
    model = network.fit(choice.transform(feats))
    feats.unpersist()
    return PipelineModel(stages=[cv, choice, model])


def predict_sentiment(df: DataFrame, model: PipelineModel, cleaned: str = "cleaned") -> DataFrame:
    """Class scores and the decoded label (arg-max, lowest index on ties) for each row."""
    scored = model.transform(df.withColumn("terms", terms(cleaned)))
    probs = vector_to_array("probability")
    return (scored.withColumn("scores", probs).withColumn("predicted", decode_sentiment(F.col("scores")))
            .drop("terms", "features", "chosen", "rawPrediction", "probability"))


def classification_metrics(df: DataFrame, truth: str, predicted: str) -> DataFrame:
    """n, accuracy and macro F1 over the classes present in truth or prediction.

    One confusion aggregation (classes x classes cells), then per-class
    precision and recall from its margins.
    """
    cells = df.groupBy(F.col(truth).alias("t"), F.col(predicted).alias("p")).agg(F.count("*").alias("c"))
    tp = cells.filter(F.col("t") == F.col("p")).select(F.col("t").alias("k"), F.col("c").alias("tp"))
    by_t = cells.groupBy(F.col("t").alias("k")).agg(F.sum("c").alias("nt"))
    by_p = cells.groupBy(F.col("p").alias("k")).agg(F.sum("c").alias("np"))
    per = (by_t.join(by_p, "k", "full_outer").join(tp, "k", "left")
           .select("k", *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in ("nt", "np", "tp")]))
    f1 = F.when((F.col("nt") + F.col("np")) == 0, F.lit(0.0)).otherwise(
        2.0 * F.col("tp") / (F.col("nt") + F.col("np")))
    return per.agg(F.sum("nt").cast("bigint").alias("n"),
                   (F.sum("tp") / F.sum("nt")).cast("double").alias("accuracy"),
                   F.avg(f1).alias("macro_f1"))


# ---- runs ----------------------------------------------------------------


def best_run(runs: DataFrame) -> DataFrame:
    """The run with the lowest RMSE; ties go to the earliest date, then the smallest line."""
    return runs.orderBy(F.col("rmse").asc(), F.col("run_date").asc(), F.col("line_no").asc()).limit(1)


def promote_model(runs: DataFrame, candidate_id: int | None = None) -> DataFrame:
    """The candidate if strictly better than every earlier run, else the best earlier run.

    The candidate is the run with ``line_no == candidate_id``, or the latest
    line when no id is given; all other runs are the earlier runs.
    """
    if candidate_id is None:
        cand = runs.orderBy(F.col("line_no").desc()).limit(1)
    else:
        cand = runs.filter(F.col("line_no") == F.lit(candidate_id))
    earlier = runs.join(cand.select("line_no"), "line_no", "left_anti")
    floor = earlier.agg(F.min("rmse").alias("m")).scalar()
    wins = F.coalesce(F.col("rmse") < floor, F.lit(True))
    c = cand.select("line_no", "model_path", "rmse", wins.alias("promoted"), F.lit(1).alias("_is_cand"))
    b = best_run(earlier).select("line_no", "model_path", "rmse", F.lit(False).alias("promoted"),
                                 F.lit(0).alias("_is_cand"))
    # A promoted candidate ranks first; otherwise the best earlier run does.
    first = Window.orderBy(F.col("promoted").desc(), F.col("_is_cand").asc())
    return (c.unionByName(b).withColumn("_r", F.row_number().over(first))
            .filter(F.col("_r") == 1).drop("_r", "_is_cand"))
