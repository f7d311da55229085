"""Document fingerprints by consistent weighted sampling.

A text is a set of words weighted by how often they occur. For every sample, each
word draws two gamma variates and a shift that depend on the word alone, and with
its weight gets a value; the smallest value is the sample. Two texts share a sample
with a probability equal to the generalised Jaccard similarity of their weights:
the sum of the smaller weights over the sum of the larger ones.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLES = 64
HEX_DIGITS = 4  # of each sample in a fingerprint
TABLE = 256  # quantiles in a table of gamma variates
TAIL = 252  # from this quantile on, variates that may grow large are drawn exactly


def gamma_quantile(p: float) -> float:
    """The value that a gamma variate of shape 2 stays below with probability ``p``."""
    x = math.sqrt(p)
    for _ in range(60):  # Newton's method
        x -= (1 - (1 + x) * math.exp(-x) - p) / (x * math.exp(-x))
    return x


def _table(values: list[float]) -> Column:
    """An array literal; the digits kept are far more than the samples can tell apart."""
    return F.split(F.lit(",".join(f"{v:.6g}" for v in values)), ",").cast("array<double>")


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use`` reads it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _tail_variate(draw: Column) -> Column:
    """A gamma variate of shape 2 given that it exceeds the quantile ``TAIL``, from a hash.

    The excess over a value ``q`` is exponential, and with probability ``1 / (1 + q)``
    the sum of two exponentials.
    """
    start = gamma_quantile(TAIL / TABLE)
    bits = F.xxhash64(draw)
    one = (bits.bitwiseAND(F.lit((1 << 40) - 1)) + F.lit(0.5)) * F.lit(2.0 ** -40)
    two = (F.shiftrightunsigned(bits, 40) + F.lit(0.5)) * F.lit(2.0 ** -24 * (1 + start))
    return F.lit(start) - F.ln(one * F.least(two, F.lit(1.0)))


def weighted_words(text: Column) -> Column:
    """Distinct words of a text as hashes, each with the logarithm of how often it occurs.

    Words are separated by white space, and case makes no difference.
    """
    hashes = F.sort_array(F.transform(F.split(F.lower(F.trim(text)), r"\s+"), lambda w: F.xxhash64(w)))

    def counted(sorted_hashes: Column) -> Column:
        size = F.size(sorted_hashes)
        # Where each run of equal hashes starts, and the end
        starts = F.filter(F.sequence(F.lit(0), size), lambda i: (i == 0) | (i == size) | (
            F.get(sorted_hashes, i) != F.get(sorted_hashes, i - 1)))
        return _once(starts, lambda s: F.zip_with(
            F.slice(s, 1, F.size(s) - 1), F.slice(s, 2, F.size(s)),
            lambda a, b: F.struct(F.get(sorted_hashes, a).alias("word"), F.ln(b - a).alias("weight"))))

    return _once(hashes, counted)


def sample_values(word: Column, weight: Column, samples: int = SAMPLES) -> list[Column]:
    """The value a word gets in every sample; ``weight`` is a logarithm.

    With gamma variates ``r`` and ``c`` and a uniform ``b``, the weight is rounded
    down to a step ``t`` on a grid of width ``r`` shifted by ``b``, so that nearby
    weights agree, and the logarithm of the value is ``ln c - r (t - b + 1)``. The
    variates are quantiles picked by bits of a hash. Small values of ``c`` decide
    the minimum, so its lowest part has a finer table. In a text of many words large
    values of ``r`` do: without them, rare words would hardly ever win, so its upper
    tail has no table and no end.
    """
    middles = [(i + 0.5) / TABLE for i in range(TABLE)]
    coarse = _table([math.log(gamma_quantile(p)) for p in middles])
    fine = _table([math.log(gamma_quantile(p / TABLE)) for p in middles])
    steps = _table([gamma_quantile(p) for p in middles[:TAIL]])
    values = []
    for k in range(samples):
        draw = F.xxhash64(word, F.lit(k))

        def byte(i: int, draw: Column = draw) -> Column:
            return F.shiftrightunsigned(draw, 8 * i).bitwiseAND(F.lit(TABLE - 1)).cast("int")

        ln_c = F.when(byte(7) > 0, F.get(coarse, byte(7))).otherwise(F.get(fine, byte(6)))
        r = F.when(byte(5) < TAIL, F.get(steps, byte(5))).otherwise(_tail_variate(draw))
        b = draw.bitwiseAND(F.lit((1 << 40) - 1)) * F.lit(2.0 ** -40)
        values.append(ln_c - r * (F.floor(weight / r + b) - b + 1))
    return values


def fingerprints(docs: DataFrame, keys: list[str], texts: dict[str, str], samples: int = SAMPLES) -> DataFrame:
    """A fingerprint of each text column, per row.

    ``keys`` name columns that identify a row; they are returned with one column
    per entry of ``texts`` (name of the fingerprint: name of the text column).
    Equal texts have equal fingerprints; missing and empty texts count as equal.
    Rows with equal keys are taken as one text. Only a fingerprint's samples are
    shuffled, and nothing at all if ``docs`` is already partitioned by some keys.
    """
    sides = F.array(*[F.struct(F.lit(i).alias("side"), weighted_words(F.coalesce(text, F.lit(""))).alias("words"))
                      for i, text in enumerate(texts.values())])
    words = (docs.select(*keys, F.explode(sides).alias("text"))
             .select(*keys, "text.side", F.explode_outer("text.words").alias("found"))
             .select(*keys, "side", "found.word", "found.weight"))
    least = [F.min(v).alias(f"sample{k}") for k, v in enumerate(sample_values(F.col("word"), F.col("weight"), samples))]
    digits = [F.right(F.lpad(F.hex(F.xxhash64(f"sample{k}")), 16, "0"), F.lit(HEX_DIGITS)) for k in range(samples)]
    printed = words.groupBy(*keys, "side").agg(*least).select(*keys, "side", F.lower(F.concat(*digits)).alias("print"))
    return printed.groupBy(*keys).agg(*[F.max(F.when(F.col("side") == i, F.col("print"))).alias(name)
                                        for i, name in enumerate(texts)])


def likeness(one: str, other: str) -> Column:
    """Estimated generalised Jaccard similarity of two fingerprint columns: their share of equal samples."""
    starts = F.sequence(F.lit(1), F.length(one), F.lit(HEX_DIGITS))
    same = F.filter(starts, lambda i: F.substring(one, i, F.lit(HEX_DIGITS)) == F.substring(other, i, F.lit(HEX_DIGITS)))
    return F.size(same) / F.size(starts)
