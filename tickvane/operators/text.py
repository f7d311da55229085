"""Text preparation: tokens, stop words, lemmas, n-grams, vocabularies and id sequences.

Tokens and terms are cut, and stop words dropped, per record with built-in functions.
Tags, lemmas and word ids are looked up by hash joins of token rows with the lexicons and
indexes (broadcast after a size check), and records are put together again by key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickvane.operators.common import broadcast_if_small

# A token: a run of letters, digits and apostrophes starting with a letter or digit,
# or one character that is neither a letter, a digit nor white space.
TOKEN = r"(?U)[\p{L}\p{N}][\p{L}\p{N}']*|[^\p{L}\p{N}\s]"
# A vocabulary term: a lower-cased run of two or more letters, digits or underscores.
TERM = r"[\p{L}\p{N}_]{2,}"
# Lexicon tags that mark stop words (determiners and prepositions).
STOP_TAGS = ["DT", "IN"]
VOCAB_SIZE = 4000
MAX_DF = 0.9
NUM_WORDS = 10000
SEQ_LENGTH = 4000


def tokenize(text: Column | str) -> Column:
    """Word and punctuation tokens, case kept; white space only separates."""
    c = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(F.coalesce(c, F.lit("")), F.lit(TOKEN), 0)


def tag_to_pos(tag: Column) -> Column:
    """Part of speech of a tag: J adjective (a), V verb (v), R adverb (r), anything else noun (n)."""
    return (F.when(tag.startswith("J"), F.lit("a")).when(tag.startswith("V"), F.lit("v"))
            .when(tag.startswith("R"), F.lit("r")).otherwise(F.lit("n")))


@dataclass
class Lexicon:
    """Stop words, tags by word, and lemmas by word and part of speech; all words in lower case."""

    stop: DataFrame
    tags: DataFrame
    lemmas: DataFrame


def load_lexicon(tags: DataFrame, lemmas: DataFrame) -> Lexicon:
    """Prepare the lexicon tables, one row per key, for lookups."""
    tags = tags.select(F.lower("word").alias("_w"), "tag").dropDuplicates(["_w"])
    lemmas = lemmas.select(F.lower("word").alias("_w"), F.col("pos").alias("_pos"), F.col("lemma").alias("_lemma"))
    return Lexicon(broadcast_if_small(tags.filter(F.col("tag").isin(STOP_TAGS)).select("_w")),
                   broadcast_if_small(tags), broadcast_if_small(lemmas.dropDuplicates(["_w", "_pos"])))


def _is_word(t: Column) -> Column:
    return t.rlike(r"(?U)[\p{L}\p{N}]")


def clean_text(df: DataFrame, lex: Lexicon, text: str = "text", key: str = "line_no", out: str = "cleaned") -> DataFrame:
    """Tokenize, drop stop words and punctuation, lemmatize, and join with single spaces.

    ``key`` must be unique: rows that share one would share their words.
    """
    long = lemmatized_tokens(df.select(key, text), lex, text, key)
    joined = (long.groupBy(key).agg(F.array_sort(F.collect_list(F.struct("pos", "lemma"))).alias("_l"))
              .select(key, F.array_join(F.col("_l.lemma"), " ").alias(out)))
    return (df.join(joined, key, "left")
            .withColumn(out, F.coalesce(F.col(out), F.lit(""))))


def token_rows(df: DataFrame, key: str, tokens: Column, name: str = "token") -> DataFrame:
    """Long form: one row per array element with its 0-based position."""
    return df.select(key, F.posexplode(tokens).alias("pos", name)).withColumn("pos", F.col("pos").cast("int"))


def kept_tokens(df: DataFrame, lex: Lexicon, *texts: str) -> DataFrame:
    """The columns ``texts`` as arrays of their tokens without stop words and punctuation.

    The stop words come to every row as one array, so no token row is sorted or shuffled.
    """
    stop = lex.stop.agg(F.collect_set("_w").alias("_stop"))

    def kept(text: str) -> Column:
        return F.filter(tokenize(text), lambda t: _is_word(t) & ~F.array_contains("_stop", F.lower(t)))

    return df.crossJoin(F.broadcast(stop)).withColumns({c: kept(c) for c in texts}).drop("_stop")


def kept_token_rows(df: DataFrame, lex: Lexicon, text: str = "text", key: str = "line_no") -> DataFrame:
    """Long form of the kept tokens (position among kept tokens)."""
    return token_rows(kept_tokens(df.select(key, text), lex, text), key, F.col(text))


def lemmatized_tokens(df: DataFrame, lex: Lexicon, text: str = "text", key: str = "line_no") -> DataFrame:
    """Long form of the lemmas of the kept tokens."""
    kept = kept_token_rows(df, lex, text, key).withColumn("_w", F.lower("token"))
    tagged = kept.join(lex.tags, "_w", "left")
    tagged = tagged.withColumn("_pos", tag_to_pos(F.coalesce(F.col("tag"), F.lit(""))))
    j = tagged.join(lex.lemmas, ["_w", "_pos"], "left")
    return j.select(key, "pos", F.coalesce("_lemma", "token").alias("lemma"))


def terms(cleaned: Column | str) -> Column:
    """Unigrams (lower-cased runs of 2+ word characters) followed by bigrams of adjacent unigrams."""
    c = F.col(cleaned) if isinstance(cleaned, str) else cleaned
    return with_pairs(F.regexp_extract_all(F.lower(F.coalesce(c, F.lit(""))), F.lit(TERM), 0))


def with_pairs(uni: Column) -> Column:
    """An array of words followed by all pairs of neighbouring ones, joined by a space."""
    bi = F.zip_with(F.slice(uni, 1, F.greatest(F.size(uni) - 1, F.lit(0))),
                    F.slice(uni, 2, F.greatest(F.size(uni), F.lit(1))),
                    lambda a, b: F.concat(a, F.lit(" "), b))
    return F.concat(uni, F.filter(bi, lambda x: x.isNotNull()))


def ngram_vocabulary(docs: DataFrame, key: str = "line_no", cleaned: str = "cleaned", size: int = VOCAB_SIZE,
                     max_df: float = MAX_DF) -> DataFrame:
    """The ``size`` most frequent terms, leaving out those in more than ``max_df`` of the documents.

    Counts are aggregated per (document, term) and then per term, both with
    map-side partial aggregation; the top ``size`` is a top-k, not a full sort.
    """
    per_doc = (docs.select(key, F.explode(terms(cleaned)).alias("term"))
               .groupBy(key, "term").agg(F.count("*").alias("c")))
    per_term = per_doc.groupBy("term").agg(F.sum("c").alias("n"), F.count("*").alias("df"))
    n_docs = docs.agg(F.count("*").alias("d")).scalar()
    order = [F.col("n").desc(), F.col("term").asc()]
    top = per_term.filter(F.col("df") <= F.lit(max_df) * n_docs).orderBy(*order).limit(size)
    return top.select((F.row_number().over(Window.orderBy(*order)) - 1).cast("int").alias("idx"), "term", "n", "df")


def count_vectors(docs: DataFrame, vocabulary: DataFrame, key: str = "line_no", cleaned: str = "cleaned") -> DataFrame:
    """Long-form term counts per document over the vocabulary (bounded by its size, so broadcast)."""
    toks = docs.select(key, F.explode(terms(cleaned)).alias("term"))
    return (toks.join(F.broadcast(vocabulary.select("term", "idx")), "term")
            .groupBy(key, "idx").agg(F.count("*").alias("count")))


def words(cleaned: Column | str) -> Column:
    """Lower-cased space-separated words of a cleaned text (empty pieces dropped)."""
    c = F.col(cleaned) if isinstance(cleaned, str) else cleaned
    return F.filter(F.split(F.lower(F.coalesce(c, F.lit(""))), " "), lambda w: w != "")


def word_index(docs: DataFrame, cleaned: str = "cleaned", num_words: int = NUM_WORDS) -> DataFrame:
    """Words ranked by frequency from 1 (ties by word), ranks below ``num_words`` kept."""
    counts = docs.select(F.explode(words(cleaned)).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    order = [F.col("n").desc(), F.col("word").asc()]
    top = counts.orderBy(*order).limit(num_words - 1)
    return top.select("word", F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "n")


def padded_sequences(docs: DataFrame, index: DataFrame, key: str = "line_no", cleaned: str = "cleaned",
                     length: int = SEQ_LENGTH) -> DataFrame:
    """Word ids (unknown words dropped), last ``length`` kept, left-padded with 0; long form without padding.

    Words are looked up by a broadcast hash join against the index (fewer than
    ``num_words`` rows, checked); the last ``length`` ids of a record are chosen
    by a window over that record's words, counted from its end.
    """
    ids = broadcast_if_small(index.select("word", F.col("rank").cast("int").alias("id")))
    toks = docs.select(key, F.posexplode(words(cleaned)).alias("_p", "word"))
    known = toks.join(ids, "word")
    back = F.row_number().over(Window.partitionBy(key).orderBy(F.col("_p").desc()))
    return (known.withColumn("_back", back).filter(F.col("_back") <= length)
            .select(key, (F.lit(length) - F.col("_back")).cast("int").alias("slot"), "id"))
