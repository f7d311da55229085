"""Scoring with a recurrent network that was trained elsewhere.

The network is data: its weights are saved like any other model and loaded for
scoring. Workers build it once and run it over batches of windows; scaling and
its inverse stay column expressions.
"""

from __future__ import annotations

import json
import sys
from dataclasses import dataclass

import numpy as np
from pyspark import cloudpickle
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

BATCH_ROWS = 4096

# The network runs in Python workers: ship it by value so workers need not import this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1.0 + np.tanh(0.5 * x))


@dataclass(frozen=True)
class LstmLayer:
    """Input weights (inputs x 4 units), recurrent weights (units x 4 units) and bias; gates in the order i, f, g, o."""

    kernel: np.ndarray
    recurrent: np.ndarray
    bias: np.ndarray

    def run(self, steps: np.ndarray) -> np.ndarray:
        """Outputs of all steps, from inputs of shape (rows, steps, inputs)."""
        units = len(self.recurrent)
        h = c = np.zeros((len(steps), units))
        out = np.empty((*steps.shape[:2], units))
        for t in range(steps.shape[1]):
            i, f, g, o = np.split(steps[:, t] @ self.kernel + h @ self.recurrent + self.bias, 4, axis=1)
            c = sigmoid(f) * c + sigmoid(i) * np.tanh(g)
            out[:, t] = h = sigmoid(o) * np.tanh(c)
        return out


@dataclass(frozen=True)
class Network:
    """Recurrent layers, of which the last hands on its last step, then dense layers without activation."""

    recurrent: tuple[LstmLayer, ...]
    dense: tuple[tuple[np.ndarray, np.ndarray], ...]

    def __post_init__(self):
        width = 1
        for layer in self.recurrent:
            units = len(layer.recurrent)
            if layer.kernel.shape != (width, 4 * units) or layer.recurrent.shape != (units, 4 * units) or layer.bias.shape != (4 * units,):
                raise ValueError(f"a recurrent layer of {units} units does not fit {width} inputs")
            width = units
        for weights, bias in self.dense:
            if weights.shape != (width, len(bias)):
                raise ValueError(f"a dense layer of shape {weights.shape} does not fit {width} inputs")
            width = len(bias)
        if width != 1:
            raise ValueError("the last layer must have one output")

    def predict(self, values: np.ndarray) -> np.ndarray:
        """One output per row of ``values``, whose columns are the steps, oldest first."""
        out = np.asarray(values, float)[:, :, None]
        for layer in self.recurrent:
            out = layer.run(out)
        out = out[:, -1]
        for weights, bias in self.dense:
            out = out @ weights + bias
        return out[:, 0]


def save_network(spark: SparkSession, network: Network, path: str) -> None:
    """Save the weights, one row an array, in order."""
    arrays = [a for layer in network.recurrent for a in (layer.kernel, layer.recurrent, layer.bias)]
    arrays += [a for pair in network.dense for a in pair]
    rows = [(i, "recurrent" if i < 3 * len(network.recurrent) else "dense", json.dumps(a.shape), a.ravel().tolist())
            for i, a in enumerate(np.asarray(a, float) for a in arrays)]
    spark.createDataFrame(rows, "place INT, part STRING, shape STRING, weights ARRAY<DOUBLE>").coalesce(1).write.parquet(path)


def load_network(spark: SparkSession, path: str) -> Network:
    parts: dict[str, list[np.ndarray]] = {"recurrent": [], "dense": []}
    for r in spark.read.parquet(path).orderBy("place").collect():
        parts[r.part].append(np.array(r.weights).reshape(json.loads(r.shape)))
    r, d = parts["recurrent"], parts["dense"]
    return Network(tuple(map(LstmLayer, r[::3], r[1::3], r[2::3])), tuple(zip(d[::2], d[1::2])))


def network_output(spark: SparkSession, network: Network, inputs: list[Column]) -> Column:
    """The network's output for columns that hold the steps of a row, oldest first."""
    shared = spark.sparkContext.broadcast(network)

    def make_predict():
        loaded = shared.value
        return lambda steps: loaded.predict(steps)

    run = predict_batch_udf(make_predict, return_type=DoubleType(), batch_size=BATCH_ROWS, input_tensor_shapes=[[len(inputs)]])
    return run(F.array(*[c.cast("double") for c in inputs]))


def network_forecasts(bars: DataFrame, windows: DataFrame, network: Network) -> DataFrame:
    """``predicted_price`` for every window of trailing prices ``p1``, ``p2``, ... (oldest first).

    Prices are scaled by their symbol's least and greatest price in ``bars``; a
    symbol whose price never moved is scaled to 0.
    """
    prices = sorted((c for c in windows.columns if c[0] == "p" and c[1:].isdigit()), key=lambda c: int(c[1:]))
    range_ = bars.groupBy("symbol").agg(F.min("price").alias("lo"), F.max("price").alias("hi"))
    span = F.col("hi") - F.col("lo")
    scaled = [F.when(span == 0, F.lit(0.0)).otherwise((F.col(p) - F.col("lo")) / span) for p in prices]
    found = windows.join(range_, "symbol").withColumn("y", network_output(windows.sparkSession, network, scaled))
    return found.select(*[c for c in windows.columns if c not in prices], (F.col("lo") + F.col("y") * span).alias("predicted_price"))
