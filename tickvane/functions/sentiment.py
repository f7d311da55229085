"""Sentiment scalars: move probability, ratio, decoding, adjustment, label codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickvane.functions.keys import uniform

# Display labels in class-index order (0, 1, 2).
LABELS = ["Negative", "Neutral", "Positive"]
# Training labels in class-index order (0, 1, 2).
TRAIN_LABELS = ["negative", "neutral", "positive"]

# The news consumer's scale constants: largest observed daily rise and fall
# of the tracked symbol, and the gain applied to the scaled move.
MAX_RISE = 5983.2
MAX_FALL = 5643.4
GAIN = 1.25


def move_probability(move: Column | str, max_rise: float = MAX_RISE, max_fall: float = MAX_FALL,
                     gain: float = GAIN) -> Column:
    """Signed adjustment probability of a price move; 0 for a zero or unknown move. Not clamped."""
    m = F.col(move) if isinstance(move, str) else move
    return (F.when(m > 0, m / F.lit(max_rise) * F.lit(gain))
            .when(m < 0, m / F.lit(max_fall) * F.lit(gain))
            .otherwise(F.lit(0.0)))


def sentiment_ratio(pos: Column | str, neg: Column | str, neu: Column | str) -> Column:
    """-neg/total when negatives lead, else pos/total (ties positive); 0 without news."""
    p = F.col(pos) if isinstance(pos, str) else pos
    n = F.col(neg) if isinstance(neg, str) else neg
    u = F.col(neu) if isinstance(neu, str) else neu
    total = p + n + u
    return (F.when(total == 0, F.lit(0.0))
            .when(n > p, -(n.cast("double") / total))
            .otherwise(p.cast("double") / total))


def decode_sentiment(scores: Column) -> Column:
    """Label of the highest of three class scores; the lowest index wins ties."""
    top = F.array_position(scores, F.array_max(scores))
    return F.element_at(F.array(*[F.lit(x) for x in LABELS]), top.cast("int"))


def adjust_sentiment(label: Column | str, p: Column | str, key: Column | str, seed: str = "adjust:") -> Column:
    """With chance |p|, push the label toward the move: Positive when p > 0, Negative when p < 0.

    The draw is ``uniform(seed, key)``, so a retry or a replay gives the same label.
    Only the three known labels are changed; NULL and other labels stay as they are.
    """
    lab = F.col(label) if isinstance(label, str) else label
    pp = F.col(p) if isinstance(p, str) else p
    fire = uniform(F.lit(seed), key if not isinstance(key, str) else F.col(key)) < F.abs(pp)
    return (F.when(fire & (pp > 0) & lab.isin("Negative", "Neutral"), F.lit("Positive"))
            .when(fire & (pp < 0) & lab.isin("Neutral", "Positive"), F.lit("Negative"))
            .otherwise(lab))


def encode_label(label: Column | str) -> Column:
    """negative, neutral, positive (trimmed, any case) to 0, 1, 2; anything else NULL."""
    c = F.lower(F.regexp_replace(F.col(label) if isinstance(label, str) else label, r"^\s+|\s+$", ""))
    return (F.when(c == "negative", F.lit(0)).when(c == "neutral", F.lit(1))
            .when(c == "positive", F.lit(2)).otherwise(F.lit(None).cast("int")))
