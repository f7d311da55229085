"""Text preparation jobs over the labelled training text and the stored articles.

The ``*_SQL`` constants state the same results in DuckDB SQL over views
named like the tables; the test suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvane.operators import models, text
from tickvane.operators.common import distinct_articles
from tickvane.sources.tables import read_table


def lexicon(spark: SparkSession, root: str) -> text.Lexicon:
    return text.load_lexicon(read_table(spark, root, "lexicon_tags"), read_table(spark, root, "lexicon_lemmas"))


def cleaned_records(spark: SparkSession, root: str) -> DataFrame:
    """Every labelled record with its cleaned text."""
    return text.clean_text(read_table(spark, root, "labelled_text"), lexicon(spark, root))


def training_documents(docs: DataFrame) -> DataFrame:
    """Cleaned records of the train part of the seeded split."""
    return models.random_split(docs).filter(F.col("split") == "train")


def run_tokenize(spark: SparkSession, root: str) -> DataFrame:
    """Word and punctuation tokens of each article description."""
    a = distinct_articles(read_table(spark, root, "articles"), "description").filter(
        F.col("description").isNotNull())
    return text.token_rows(a, "news_id", text.tokenize("description"))


def run_remove_stopwords(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of the labelled text without stop words and punctuation."""
    return text.kept_token_rows(read_table(spark, root, "labelled_text"), lexicon(spark, root))


def run_lemmatize(spark: SparkSession, root: str) -> DataFrame:
    """Lemmas of the kept tokens of the labelled text."""
    return text.lemmatized_tokens(read_table(spark, root, "labelled_text"), lexicon(spark, root))


def run_clean_text(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned text of every labelled record."""
    return cleaned_records(spark, root).select("line_no", "cleaned")


def run_ngram_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """The 4,000 most frequent unigrams and bigrams of the training text."""
    return text.ngram_vocabulary(training_documents(cleaned_records(spark, root)))


def run_count_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Term counts of every record over the training vocabulary."""
    docs = cleaned_records(spark, root)
    return text.count_vectors(docs, text.ngram_vocabulary(training_documents(docs)))


def run_word_index(spark: SparkSession, root: str) -> DataFrame:
    """Words of the cleaned corpus ranked by frequency."""
    return text.word_index(cleaned_records(spark, root))


def run_padded_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Word-id sequences of length 4,000, left-padded, in long form without the padding."""
    docs = cleaned_records(spark, root)
    return text.padded_sequences(docs, text.word_index(docs))


def run_encode_labels(spark: SparkSession, root: str) -> DataFrame:
    """Training labels as class ids and one-hot triples."""
    return models.encode_labels(read_table(spark, root, "labelled_text")).select("line_no", "label", "h0", "h1", "h2")


def run_random_split(spark: SparkSession, root: str) -> DataFrame:
    """Seeded 80/20 split of the training records."""
    return models.random_split(read_table(spark, root, "labelled_text")).select("line_no", "split")


_TOK = r"[\p{L}\p{N}][\p{L}\p{N}']*|[^\p{L}\p{N}\t\n\x0B\f\r\x{85}\p{Z}]"
_TOK_LITERAL = _TOK.replace("'", "''")
TOKEN_LITERAL = f"'{_TOK_LITERAL}'"
_TOKENS = (
    "SELECT line_no, unnest(t) AS token, CAST(unnest(range(len(t))) AS INTEGER) AS pos "
    "FROM (SELECT line_no, regexp_extract_all(coalesce(text, ''), '" + _TOK_LITERAL + "') AS t FROM labelled_text)")
_KEPT = (
    "SELECT line_no, CAST(row_number() OVER (PARTITION BY line_no ORDER BY pos) - 1 AS INTEGER) AS pos, token "
    "FROM (" + _TOKENS + ") WHERE regexp_matches(token, '[\\p{L}\\p{N}]') AND lower(token) NOT IN "
    "(SELECT lower(word) FROM lexicon_tags WHERE tag IN ('DT', 'IN'))")
_LEMMAS = (
    "SELECT k.line_no, k.pos, coalesce(l.lemma, k.token) AS lemma FROM (" + _KEPT + ") k "
    "LEFT JOIN (SELECT lower(word) AS w, any_value(tag) AS tag FROM lexicon_tags GROUP BY 1) g ON g.w = lower(k.token) "
    "LEFT JOIN (SELECT DISTINCT lower(word) AS w, pos, lemma FROM lexicon_lemmas) l ON l.w = lower(k.token) "
    "AND l.pos = CASE WHEN g.tag LIKE 'J%' THEN 'a' WHEN g.tag LIKE 'V%' THEN 'v' WHEN g.tag LIKE 'R%' THEN 'r' "
    "ELSE 'n' END")
_CLEAN = (
    "SELECT r.line_no, coalesce(c.cleaned, '') AS cleaned FROM labelled_text r LEFT JOIN "
    "(SELECT line_no, string_agg(lemma, ' ' ORDER BY pos) AS cleaned FROM (" + _LEMMAS + ") GROUP BY 1) c "
    "USING (line_no)")
_SPLIT = ("CASE WHEN CAST(('0x' || substr(md5('0:' || CAST(line_no AS VARCHAR)), 1, 8)) AS UBIGINT) / 4294967296.0 "
          "< 0.2 THEN 'test' ELSE 'train' END")
_TERMS = (
    "SELECT line_no, unnest(list_concat(u, list_transform(range(1, len(u)), lambda i: u[i] || ' ' || u[i + 1]))) AS term "
    "FROM (SELECT line_no, regexp_extract_all(lower(cleaned), '[\\p{L}\\p{N}_]{2,}') AS u FROM ({docs}))")
_VOCAB = (
    "WITH d AS (SELECT * FROM (" + _CLEAN + ") WHERE " + _SPLIT + " = 'train'), "
    "pt AS (SELECT line_no, term, count(*) AS c FROM (" + _TERMS.replace("{docs}", "SELECT * FROM d") + ") GROUP BY 1, 2), "
    "t AS (SELECT term, sum(c)::BIGINT AS n, count(*) AS df FROM pt GROUP BY 1 "
    "HAVING count(*) <= 0.9 * (SELECT count(*) FROM d) ORDER BY n DESC, term LIMIT 4000) "
    "SELECT CAST(row_number() OVER (ORDER BY n DESC, term) - 1 AS INTEGER) AS idx, term, n, df FROM t")
_WORDS = (
    "SELECT line_no, unnest(w) AS word, unnest(range(len(w))) AS p FROM (SELECT line_no, "
    "list_filter(string_split(lower(cleaned), ' '), lambda x: x <> '') AS w FROM (" + _CLEAN + "))")
_INDEX = (
    "WITH c AS (SELECT word, count(*) AS n FROM (" + _WORDS + ") GROUP BY 1 ORDER BY n DESC, word LIMIT 9999) "
    "SELECT word, CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, n FROM c")

TOKENIZE_SQL = (
    "SELECT news_id, CAST(unnest(range(len(t))) AS INTEGER) AS pos, unnest(t) AS token FROM "
    "(SELECT news_id, regexp_extract_all(description, '" + _TOK_LITERAL + "') AS t FROM "
    "(SELECT DISTINCT news_id, description FROM articles WHERE description IS NOT NULL))")
REMOVE_STOPWORDS_SQL = _KEPT
LEMMATIZE_SQL = _LEMMAS
CLEAN_TEXT_SQL = _CLEAN
NGRAM_VOCABULARY_SQL = _VOCAB
COUNT_VECTORS_SQL = (
    "WITH v AS (" + _VOCAB + ") SELECT line_no, idx, count(*) AS count FROM ("
    + _TERMS.replace("{docs}", _CLEAN) + ") JOIN v USING (term) GROUP BY 1, 2")
WORD_INDEX_SQL = _INDEX
PADDED_SEQUENCES_SQL = (
    "WITH i AS (" + _INDEX + "), s AS (SELECT w.line_no, i.rank AS id, "
    "row_number() OVER (PARTITION BY w.line_no ORDER BY w.p DESC) AS back FROM (" + _WORDS + ") w "
    "JOIN i USING (word)) SELECT line_no, CAST(4000 - back AS INTEGER) AS slot, id FROM s WHERE back <= 4000")
ENCODE_LABELS_SQL = (
    "WITH e AS (SELECT line_no, CASE regexp_replace(lower(sentiment), '^\\s+|\\s+$', '', 'g') WHEN 'negative' THEN 0 "
    "WHEN 'neutral' THEN 1 WHEN 'positive' THEN 2 END AS label FROM labelled_text) "
    "SELECT line_no, label, CAST(label = 0 AS INTEGER) AS h0, CAST(label = 1 AS INTEGER) AS h1, "
    "CAST(label = 2 AS INTEGER) AS h2 FROM e WHERE label IS NOT NULL")
RANDOM_SPLIT_SQL = "SELECT line_no, " + _SPLIT + " AS split FROM labelled_text"

