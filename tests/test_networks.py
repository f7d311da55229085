"""Recurrent network scoring against the same network stepped one number at a time."""

import math

import numpy as np
import pytest

from tickvane.operators import networks, series


def small_network(seed=0, units=(3, 4), dense=(2, 1)):
    rng = np.random.default_rng(seed)
    layers = [networks.LstmLayer(rng.normal(size=(n, 4 * u)), rng.normal(size=(u, 4 * u)), rng.normal(size=4 * u))
              for n, u in zip((1, *units), units)]
    return networks.Network(tuple(layers), tuple((rng.normal(size=(n, m)), rng.normal(size=m)) for n, m in zip((units[-1], *dense), dense)))


def stepped(network, values):
    """The output for one row, with plain loops."""
    steps = [[v] for v in values]
    for layer in network.recurrent:
        units = len(layer.recurrent)
        h, c, out = [0.0] * units, [0.0] * units, []
        for x in steps:
            z = [layer.bias[k] + sum(x[n] * layer.kernel[n][k] for n in range(len(x)))
                 + sum(h[n] * layer.recurrent[n][k] for n in range(units)) for k in range(4 * units)]
            i, f, g, o = (z[n * units:(n + 1) * units] for n in range(4))
            c = [c[u] / (1 + math.exp(-f[u])) + math.tanh(g[u]) / (1 + math.exp(-i[u])) for u in range(units)]
            h = [math.tanh(c[u]) / (1 + math.exp(-o[u])) for u in range(units)]
            out.append(h)
        steps = out
    last = steps[-1]
    for weights, bias in network.dense:
        last = [bias[k] + sum(last[n] * weights[n][k] for n in range(len(last))) for k in range(len(bias))]
    return last[0]


def test_forecasts_equal_the_stepped_network(spark, tmp_path):
    rows = [(s, n, n, p) for s, prices in {"a": [5, 7, 6, 9, 11, 10, 8, 12, 4], "flat": [3] * 8, "short": [1] * 6}.items()
            for n, p in enumerate(map(float, prices))]
    bars = spark.createDataFrame(rows, "symbol string, ts int, trade_date int, price double")
    networks.save_network(spark, small_network(), str(tmp_path / "model"))
    loaded = networks.load_network(spark, str(tmp_path / "model"))
    got = {(r.symbol, r.ts): r.predicted_price for r in networks.network_forecasts(bars, series.trailing_windows(bars), loaded).collect()}
    assert got.keys() == {("a", 6), ("a", 7), ("a", 8), ("flat", 6), ("flat", 7)}
    for (symbol, ts), price in got.items():
        prices = [p for s, n, _, p in rows if s == symbol]
        low, span = min(prices), max(prices) - min(prices)
        window = [(p - low) / span if span else 0.0 for p in prices[ts - 6:ts + 1]]
        assert math.isclose(price, low + stepped(small_network(), window) * span, rel_tol=1e-9)


def test_weights_that_do_not_fit_are_refused():
    good = small_network()
    with pytest.raises(ValueError, match="dense layer"):
        networks.Network(good.recurrent, good.dense[1:])
    with pytest.raises(ValueError, match="one output"):
        networks.Network(good.recurrent, good.dense[:1])
