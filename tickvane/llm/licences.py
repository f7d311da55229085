"""Licence notices in text: phrases and identifier tags, and what they permit.

Phrases and tags are found with Aho-Corasick automata in one pass over the text.
The expression behind an identifier tag, such as ``MIT OR (Apache-2.0 AND ISC)``,
is parsed with a shunting yard and evaluated to how freely the text may be used.
"""

from __future__ import annotations

import re
from functools import cache

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickvane.llm.words import words

# Phrases that name a licence, as consecutive words: phrase to label.
BASE_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
# Further names and the opening words of well-known licence texts.
NOTICE_PHRASES = {
    "permission is hereby granted free of charge to any person": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "bsd license": "bsd",
    "isc license": "isc",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "licensed under cc0": "cc0",
    "licensed under cc by": "cc-by",
    "licensed under cc by sa": "cc-by-sa",
    "licensed under cc by nc": "cc-by-nc",
    "licensed under cc by nd": "cc-by-nd",
    "creative commons attribution": "cc-by",
    "all rights reserved": "reserved",
}
# How freely text under a licence may be used, by the start of its identifier: 1 with notice only, 0 not at all.
PERMISSION = {
    "mit": 1.0, "apache": 1.0, "bsd": 1.0, "isc": 1.0, "cc0": 1.0, "unlicense": 1.0, "zlib": 1.0, "cc-by": 0.9,
    "lgpl": 0.6, "mpl": 0.6, "epl": 0.6, "cc-by-sa": 0.5, "gpl": 0.4, "agpl": 0.3, "cc-by-nc": 0.1, "cc-by-nd": 0.1,
    "reserved": 0.0,
}
# A licence with an exception (such as a linking exception) permits at least this much.
WITH_EXCEPTION = 0.6
IDENTIFIER_TAGS = ("spdx-license-identifier:",)
PRECEDENCE = {"or": 1, "and": 2, "with": 3}
EXPRESSION_TOKEN = re.compile(r"\n|[()]|[a-z0-9][a-z0-9.+-]*|\S")
RESULT = ("n_words BIGINT, n_base BIGINT, first_word BIGINT, last_word BIGINT, base_labels ARRAY<STRING>, "
          "labels ARRAY<STRING>, expressions ARRAY<STRING>, permission DOUBLE")


def permission(licence: str) -> float:
    """How freely one licence lets text be used; 0 for one that is not known."""
    known = [p for p in PERMISSION if licence == p or licence.startswith(f"{p}-")]
    return PERMISSION[max(known, key=len)] if known else 0.0


def well_formed(text: str, at: int = 0) -> list[str]:
    """The tokens of the licence expression that starts at a place in lower-case text, as far as it is well formed.

    An expression ends with its line; nothing beyond its end is read.
    """
    tokens: list[str] = []
    operand, depth = False, 0
    for match in EXPRESSION_TOKEN.finditer(text, at):
        token = match[0]
        if operand:
            fits = token in PRECEDENCE or (token == ")" and depth > 0)
        else:
            fits = token == "(" or (token not in PRECEDENCE and token[0].isalnum())
        if not fits:
            break
        tokens.append(token)
        depth += (token == "(") - (token == ")")
        operand = token != "(" and token not in PRECEDENCE
    while tokens and (tokens[-1] == "(" or tokens[-1] in PRECEDENCE):
        tokens.pop()
    return tokens


def postfix(expression: str) -> list[str]:
    """A licence expression in postfix order, read as far as it is well formed; case does not matter."""
    return in_postfix_order(well_formed(expression.lower()))


def in_postfix_order(tokens: list[str]) -> list[str]:
    """``with`` binds closer than ``and``, ``and`` closer than ``or``."""
    out: list[str] = []
    waiting: list[str] = []
    for token in tokens:
        if token in PRECEDENCE:
            while waiting and waiting[-1] != "(" and PRECEDENCE[waiting[-1]] >= PRECEDENCE[token]:
                out.append(waiting.pop())
            waiting.append(token)
        elif token == "(":
            waiting.append(token)
        elif token == ")":
            while (top := waiting.pop()) != "(":
                out.append(top)
        else:
            out.append(token)
    return out + [t for t in reversed(waiting) if t != "("]


def evaluate(terms: list[str]) -> float:
    """What a postfix expression permits: the better side of ``or``, the stricter side of ``and``."""
    stack: list[float] = []
    for term in terms:
        if term not in PRECEDENCE:
            stack.append(permission(term))
            continue
        right, left = stack.pop(), stack.pop()
        stack.append(max(left, right) if term == "or" else min(left, right) if term == "and"
                     else max(left, WITH_EXCEPTION))
    return stack[0] if stack else 0.0


@cache
def _finder(keys: tuple[str, ...]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for key in keys:
        automaton.add_word(key, key)
    automaton.make_automaton()
    return automaton


def scan(text: str | None) -> tuple:
    """Words, base phrase places, labels, tag expressions and permission of one text."""
    tokens = words(text)
    # Words between single spaces; one character per byte keeps the automaton free of decoding.
    stream = " " + b" ".join(tokens).decode("latin-1") + " "
    phrases = BASE_PHRASES | NOTICE_PHRASES
    places, base, labels, permitted = [], set(), set(), []
    spaces = counted = 0  # spaces in the part of the stream before "counted"
    for end, key in _finder(tuple(f" {p} " for p in phrases)).iter(stream):
        phrase = key.strip()
        labels.add(phrases[phrase])
        if phrase in BASE_PHRASES:
            base.add(phrases[phrase])
            spaces += stream.count(" ", counted, end + 1)
            counted = end + 1
            places.append(spaces - key.count(" "))
    permitted += [permission(label) for label in labels]
    expressions = []
    lower = (text or "").encode("utf-8", "replace").lower().decode("latin-1")
    for end, _ in _finder(IDENTIFIER_TAGS).iter(lower):
        terms = in_postfix_order(well_formed(lower, end + 1))
        if terms:
            expressions.append(" ".join(terms))
            labels.update(t for i, t in enumerate(terms)
                          if t not in PRECEDENCE and terms[i + 1:i + 2] != ["with"])
            permitted.append(evaluate(terms))
    return (len(tokens), len(places), min(places, default=None), max(places, default=None), sorted(base),
            sorted(labels), expressions, min(permitted, default=0.0))


def licence_scan(text: Column) -> Column:
    """Licence findings of a text column as a struct.

    ``n_base`` counts the places of the base phrases, ``first_word`` and
    ``last_word`` are their smallest and largest first words (from 0, null without
    any). ``permission`` is what all notices together permit, from 0 to 1; a text
    without a notice permits nothing. A missing text is an empty one.
    """

    @F.pandas_udf(RESULT)
    def run(texts: pd.Series) -> pd.DataFrame:
        found = pd.DataFrame([scan(t) for t in texts], dtype=object, columns=[
            "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "expressions", "permission"])
        return found.astype({"n_words": "int64", "n_base": "int64", "first_word": "Int64", "last_word": "Int64",
                             "permission": "float64"})

    return run(text)


def scan_licences(docs: DataFrame) -> DataFrame:
    """``licence_scan`` of every document, with its ``doc_id``."""
    return docs.select("doc_id", licence_scan(F.col("text")).alias("found")).select("doc_id", "found.*")
