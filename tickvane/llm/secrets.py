"""Finding and masking secrets such as keys, tokens and passwords.

Fixed patterns find secrets of known form. A conditional random field adds those
in other surroundings: it tags every token as the beginning, the inside or the
outside of a secret by its shape, the words next to it and the kind of file. It
learns from the corpus itself, from tokens that have a known form.
"""

from __future__ import annotations

import re
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickvane.llm.crf import Chain, LinearChain
from tickvane.llm.words import free_batches, set_apart, small_batches

# Known forms: kind, pattern, the group that holds the secret, and the least length of that group.
PATTERNS = (
    ("assign", re.compile(r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""),
     2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]{24,}"), 0, 24),
)
# What a known value goes on with, and what only the tagger finds.
KINDS = (*(kind for kind, *_ in PATTERNS), "rest", "tagged")
# Lower-case parts that a text with an assignment must contain.
KEYWORDS = ("passw", "secret", "token", "api")
TAGS = ("outside", "begin", "inside")
TOKEN = re.compile(r"\S+")
DIGIT = re.compile(r"\d")
LONG_HEX = re.compile(r"[0-9a-f]{24,}|[0-9A-F]{24,}")
EDGES = "\"'`()[]{}<>,;:!?*#$%&|."
MASK = "[secret]"
# What an assigned value goes on with after its known part, in quotes and without.
QUOTED_REST = re.compile(r"""[^\s"'`]*""")
PLAIN_REST = re.compile(r"""[^\s"'`,;&<>(){}\[\]]*""")
# Documents that the tagger learns from, at most.
MAX_TRAINING_DOCS = 20_000
# Of so many training documents one also gives a stretch of so many tokens, whatever they look like.
STRETCH_EVERY, STRETCH = 8, 12
# Different tokens whose weights are kept between texts, about; twice as many have a number.
MAX_KEPT_TOKENS = 30_000
# Letters in place of digits, for secrets without any.
LETTERS = str.maketrans("0123456789", "gHkQrTwXzB")
SPANS = "array<struct<kind:string,start:bigint,value:bigint,stop:bigint>>"


def known_secrets(text: str) -> list[tuple[str, int, int, int]]:
    """Secrets of known form as ``(kind, start, start of the value, stop)``, by start and kind."""
    lower = text.lower()
    found = []
    for kind, pattern, group, least in PATTERNS:
        if kind != "assign" or any(k in lower for k in KEYWORDS):
            found += [(kind, m.start(), m.start(group), m.end()) for m in pattern.finditer(text)
                      if m.end(group) - m.start(group) >= least]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def file_features(text: str, lang: str | None) -> list[str]:
    """What kind of file a text is: its language, and whether it looks like code or prose."""
    signs = sum(text.count(c) for c in "{}=;()<>") / max(1, len(text))
    return [f"lang={lang}", f"signs={min(3, int(signs * 50))}"]


def shape(core: str) -> list[str]:
    """Length, kinds of characters and variety of a token."""
    n = max(1, len(core))
    digits = sum(c.isdigit() for c in core)
    letters = sum(c.isalpha() for c in core)
    upper = sum(c.isupper() for c in core)
    case = "none" if not letters else "upper" if upper == letters else "lower" if not upper else "mixed"
    turns = sum(a.isdigit() != b.isdigit() for a, b in zip(core, core[1:]))
    humps = sum(a.islower() and b.isupper() for a, b in zip(core, core[1:]))
    return [f"size={min(8, len(core) // 6)}", f"digits={int(4 * digits / n)}", f"case={case}",
            f"turns={min(4, turns // 3)}", f"humps={min(4, humps)}", f"other={min(3, len(core) - digits - letters)}",
            f"variety={min(4, len(set(core)) // 4)}", f"size={min(8, len(core) // 6)},turns={min(4, turns // 3)}",
            *(f"has{c}" for c in "@/:.-" if c in core)]


def value_place(token: str) -> tuple[int, int, str]:
    """Where a token's value starts and stops, without quotes and stops, and its name if it is "name=value"."""
    core = token.strip(EDGES)
    start = token.index(core) if core else 0
    name, sign, value = core.partition("=")
    if sign and value.strip("=" + EDGES) and name.replace("_", "").isalpha():
        core = value.strip(EDGES)
        start = token.index(core, start + len(name) + 1)
    else:
        name = ""
    return start, start + len(core), name


def own_features(token: str) -> list[str]:
    """What a token says about itself."""
    start, stop, name = value_place(token)
    return [*shape(token[start:stop]), *([f"near={name.lower()}", "assigned"] if name else [])]


def bare(token: str) -> str:
    """A token as a neighbour of others; empty if it has only signs."""
    return token.lower().strip(EDGES + "=")


def assigns(token: str) -> bool:
    """Whether the token after this one may be its value."""
    return "=" in token or ":" in token


def token_features(tokens: list[str], i: int, kind: list[str]) -> list[str]:
    """All features of one token: its own, the two words before it, the token after it and the kind of file."""
    before: list[str] = []
    j = i - 1
    while j >= 0 and len(before) < 2:
        before += [w] if (w := bare(tokens[j])) else []
        j -= 1
    return [*own_features(tokens[i]), *kind, *(f"near={w}" for w in before),
            *([f"after={bare(tokens[i + 1])}"] if i + 1 < len(tokens) else []),
            *(["assigned"] if i and assigns(tokens[i - 1]) else [])]


class TokenTagger:
    """Tags every token of a text. Summed weights are kept for the next texts; ordinary words of one shape share them."""

    def __init__(self, model: LinearChain):
        self.model = model
        self.neighbours = {name.partition("=")[2] for name in model.features if name.startswith(("near=", "after="))}
        self.forget()

    def forget(self) -> None:
        self.numbers: dict[str, int] = {}  # the row of each token
        self.rows: dict[str | tuple, int] = {}
        self.weights = np.zeros((1024, 3, len(TAGS)))  # as the token itself, before another and after another
        self.signs = np.zeros((1024, 2), bool)  # has a word, assigns

    def _sum(self, names: list[str]) -> np.ndarray:
        known = self.model.features
        return self.model.emission[[known[n] for n in names if n in known]].sum(axis=0)

    def _number(self, token: str) -> int:
        core = token.strip(EDGES)
        key: str | tuple = token
        if core[1:].islower() and core.isalpha() and core.lower() not in self.neighbours:
            # All that the features of such a word depend on
            key = (min(8, len(core) // 6), min(4, len(set(core)) // 4), core[0].isupper(), assigns(token))
        n = self.rows.get(key)
        if n is None:
            n = self.rows[key] = len(self.rows)
            if n == len(self.weights):
                self.weights = np.concatenate([self.weights, np.zeros_like(self.weights)])
                self.signs = np.concatenate([self.signs, np.zeros_like(self.signs)])
            word = bare(token)
            self.weights[n] = self._sum(own_features(token)), self._sum([f"near={word}"]), self._sum([f"after={word}"])
            self.signs[n] = bool(word), assigns(token)
        self.numbers[token] = n
        return n

    def scores(self, tokens: list[str], kind: list[str]) -> np.ndarray:
        """The summed weights of ``token_features`` for all tokens."""
        if len(self.rows) > MAX_KEPT_TOKENS:
            self.forget()
        if len(self.numbers) > 2 * MAX_KEPT_TOKENS:
            self.numbers = {}
        get = self.numbers.get
        found = [n if (n := get(t)) is not None else self._number(t) for t in tokens]
        weights, signs = self.weights[found], self.signs[found]
        out = weights[:, 0] + self.model.emission[0] + self._sum(kind)
        words = np.flatnonzero(signs[:, 0])
        near = np.concatenate([np.zeros((2, len(TAGS))), weights[words, 1]])
        earlier = np.cumsum(signs[:, 0]) - signs[:, 0]  # words before each token
        out += near[earlier + 1] + near[earlier]
        out[:-1] += weights[1:, 2]
        out[1:] += signs[:-1, 1:] * self._sum(["assigned"])
        return out

    def tags(self, text: str, lang: str | None) -> dict[int, int]:
        """The tags of all tokens that are not outside, by the number of the token."""
        tokens = text.split()
        if not tokens:
            return {}
        scores = self.scores(tokens, file_features(text, lang))
        places = np.flatnonzero(self.model.open_elements(scores))
        found = {}
        for run in np.split(places, np.flatnonzero(np.diff(places) > 1) + 1):
            found.update((int(i), tag) for i, tag in zip(run, self.model.decode_scores(scores[run])) if tag)
        return found


def overlapping(tokens: list[tuple[int, int]], spans: list[tuple[int, int]]) -> set[int]:
    """The numbers of the tokens that share a character with any span; tokens are in order."""
    spans, found, reach, next_span = sorted(spans), set(), 0, 0
    for i, (start, stop) in enumerate(tokens):
        while next_span < len(spans) and spans[next_span][0] < stop:
            reach = max(reach, spans[next_span][1])
            next_span += 1
        if start < reach:
            found.add(i)
    return found


def respelled(value: str) -> str:
    """A value of a secret's kind that has no digit, of 10 to 40 characters."""
    pick = zlib.crc32(value.encode("utf-8", "replace"))
    value = value.translate(LETTERS)[:10 + pick % 31]
    return value[:4] + "!" + value[5:] if pick & 1024 else value


def _training_rows(texts: pd.Series, langs: pd.Series) -> pd.Series:
    """Runs of tokens with their tags by known form; capitals make no difference there.

    Runs are tokens with a digit or a secret, with their neighbours, and some
    stretches of any text. Secrets are also given once more without digits.
    """
    out = []
    for text, lang in zip(texts, langs):
        rows = []
        text = text or ""
        known = [(value, stop) for _, _, value, stop in known_secrets(text)]
        known += [m.span() for m in LONG_HEX.finditer(text)]
        pick = zlib.crc32(text.encode("utf-8", "replace"))
        if known or pick % STRETCH_EVERY == 0 or DIGIT.search(text):
            kind = file_features(text, lang)
            found = list(TOKEN.finditer(text))
            tokens = [m[0] for m in found]
            secret = overlapping([m.span() for m in found], known)
            chosen = {j for i, t in enumerate(tokens) if i in secret or DIGIT.search(t)
                      for j in range(max(0, i - 1), min(len(tokens), i + 2))}
            if pick % STRETCH_EVERY == 0 and tokens:
                first = pick // STRETCH_EVERY % len(tokens)
                chosen.update(range(first, min(len(tokens), first + STRETCH)))
            plain = list(tokens)
            for i in secret:
                start, stop, _ = value_place(tokens[i])
                plain[i] = tokens[i][:start] + respelled(tokens[i][start:stop]) + tokens[i][stop:]
            runs: list[list[int]] = []
            for i in sorted(chosen):
                if runs and runs[-1][-1] == i - 1:
                    runs[-1].append(i)
                else:
                    runs.append([i])
            for run in runs:
                tags = [0 if i not in secret else 2 if i - 1 in secret else 1 for i in run]
                for spelling in (tokens, plain) if any(tags) else (tokens,):
                    rows.append({"chain": [token_features(spelling, i, kind) for i in run], "tags": tags})
        out.append(rows)
    return pd.Series(out, dtype=object)


def train_tagger(docs: DataFrame, max_docs: int = MAX_TRAINING_DOCS) -> TokenTagger:
    """Fit the tagger on at most ``max_docs`` documents, chosen by a hash of their id."""
    chosen = small_batches(docs).select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_docs).distinct()
    rows = F.pandas_udf(_training_rows, "array<struct<chain:array<array<string>>,tags:array<int>>>")
    seen = (docs.join(F.broadcast(chosen), "doc_id").select(F.explode(rows("text", "lang")).alias("row"))
            .groupBy("row").agg(F.count("*").alias("times")).collect())
    seen.sort(key=lambda r: (r.row.chain, r.row.tags))
    return TokenTagger(LinearChain(TAGS).fit([r.row.chain for r in seen], [r.row.tags for r in seen]))


def find_secrets(text: str | None, lang: str | None, tagger: TokenTagger) -> list[tuple[str, int, int, int]]:
    """Secrets of known form, and tagged ones that are not wholly within one of them, in order.

    An assigned value that goes on after its known part is given up to its end too. What
    else stands in the same token, such as the next field of a JSON object, is not part of it.
    """
    text = text or ""
    found = known_secrets(text)
    assigned = []
    for kind, _, value, stop in found[:]:
        if kind == "assign":
            quoted = text[value - 1] in "\"'"
            rest = (QUOTED_REST if quoted else PLAIN_REST).match(text, stop)[0]
            rest = rest if quoted else rest.rstrip(EDGES)
            assigned.append((value, stop + len(rest)))
            if rest:
                found.append(("rest", value, value, stop + len(rest)))
    tags = tagger.tags(text, lang)
    assigned.sort()
    spans: list[list[int]] = []
    next_value = 0
    for i, m in enumerate(TOKEN.finditer(text) if tags else ()):
        first = next_value  # values hold no white space, so each lies within one token
        while next_value < len(assigned) and assigned[next_value][0] < m.end():
            next_value += 1
        if i in tags:
            start, stop, _ = value_place(m[0])
            places = assigned[first:next_value] or [(m.start() + start, m.start() + stop)]
            if tags[i] == 2 and i - 1 in tags:
                spans[-1][1] = places[-1][1]
            else:
                spans += map(list, places)
    known, reach, covered = sorted((s[1], s[3]) for s in found), 0, 0
    for start, stop in sorted(map(tuple, spans)):
        while covered < len(known) and known[covered][0] <= start:
            reach = max(reach, known[covered][1])
            covered += 1
        if start < stop and stop > reach:
            found.append(("tagged", start, start, stop))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def secret_spans(text: Column, lang: Column, tagger: TokenTagger) -> Column:
    """Secrets of a text column: ``kind``, ``start``, ``value`` (where the secret itself starts) and ``stop``.

    Places are code points from 0, ends are exclusive. Whole texts are read; a
    missing text has none.
    """

    @F.pandas_udf(SPANS)
    def run(texts: pd.Series, langs: pd.Series) -> pd.Series:
        free_batches()
        names = ("kind", "start", "value", "stop")
        return pd.Series([[dict(zip(names, s)) for s in find_secrets(t, lang, tagger)]
                          for t, lang in zip(texts, langs)], dtype=object)

    return run(text, lang)


def scan_secrets(docs: DataFrame, max_docs: int = MAX_TRAINING_DOCS) -> DataFrame:
    """``doc_id`` and ``spans`` of every document."""
    return docs.select("doc_id", secret_spans(F.col("text"), F.col("lang"), train_tagger(docs, max_docs)).alias("spans"))


def mask_secrets(docs: DataFrame, max_docs: int = MAX_TRAINING_DOCS) -> DataFrame:
    """``docs`` with every secret replaced by a mask, and ``n_chars`` set anew there. All documents and columns stay."""
    tagger = train_tagger(docs, max_docs)

    @F.pandas_udf("string")
    def run(texts: pd.Series, langs: pd.Series) -> pd.Series:
        free_batches()
        out = []
        for text, lang in zip(texts, langs):
            last, kept = 0, []  # only changed texts are returned
            for _, _, start, stop in sorted(find_secrets(text, lang, tagger), key=lambda s: (s[2], s[3])):
                if stop > last:
                    if start >= last:
                        kept += [text[last:start], MASK]
                    last = stop
            out.append("".join([*kept, text[last:]]) if kept else None)
        return pd.Series(out, dtype=object)

    apart, together = set_apart(docs, "text", "lang", "n_chars")
    masked = apart.withColumn("masked", run("text", "lang"))
    return together(masked.withColumn("n_chars", F.coalesce(F.length("masked"), F.col("n_chars")))
                    .withColumn("text", F.coalesce("masked", "text")))
