"""Per-message columns and profiles of the mail corpus.

These are the table forms of what each streamed batch goes through before
featurisation: batching in id order, class counts and shares, body length
statistics, the joined text, label indexing, sampling and tokenisation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spamflow.functions import metrics, text
from spamflow.operators import batching
from spamflow.operators.profile import bernoulli_sample, length_profile
from spamflow.sources.tables import MAIL_CORPUS, read_table

CORPUS_BATCH_SIZE = 100


def _corpus(spark: SparkSession, root: str, *cols: str) -> DataFrame:
    return read_table(spark, root, MAIL_CORPUS).select(*cols)


ASSIGN_BATCHES_SQL = """
SELECT msg_id, split,
       ((row_number() OVER (PARTITION BY split ORDER BY msg_id) - 1) // 100)::BIGINT AS batch_id,
       ((row_number() OVER (PARTITION BY split ORDER BY msg_id) - 1) % 100)::INTEGER AS position
FROM mail_corpus
"""


def assign_batches(spark: SparkSession, root: str, batch_size: int = CORPUS_BATCH_SIZE) -> DataFrame:
    """Batch number and position of every message within its split, in msg_id order."""
    rows = _corpus(spark, root, "msg_id", "split")
    return batching.assign_batches(rows, ["split"], "msg_id", batch_size).select(
        "msg_id", "split", "batch_id", "position")


BATCH_CLASS_COUNTS_SQL = """
WITH b AS (SELECT split, label_text,
                  (row_number() OVER (PARTITION BY split ORDER BY msg_id) - 1) // 100 AS batch_id
           FROM mail_corpus),
     c AS (SELECT split, batch_id::BIGINT AS batch_id, count(*)::BIGINT AS n,
                  count_if(label_text = 'ham')::BIGINT AS n_ham, count_if(label_text = 'spam')::BIGINT AS n_spam
           FROM b GROUP BY split, batch_id)
SELECT split, batch_id, n, n_ham, n_spam, (n - n_ham - n_spam)::BIGINT AS n_other,
       n_ham::DOUBLE / nullif(n_ham + n_spam, 0) AS ham_share,
       n_spam::DOUBLE / nullif(n_ham + n_spam, 0) AS spam_share
FROM c
"""


def batch_class_counts(spark: SparkSession, root: str, batch_size: int = CORPUS_BATCH_SIZE) -> DataFrame:
    """Ham, spam and other labels per batch of each split, with class shares."""
    rows = _corpus(spark, root, "msg_id", "split", "label_text")
    batched = batching.assign_batches(rows, ["split"], "msg_id", batch_size)
    counts = batched.groupBy("split", "batch_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("label_text") == text.HAM).cast("long").alias("n_ham"),
        F.count_if(F.col("label_text") == text.SPAM).cast("long").alias("n_spam"))
    labelled = F.col("n_ham") + F.col("n_spam")
    return counts.select("split", "batch_id", "n", "n_ham", "n_spam",
                         (F.col("n") - labelled).alias("n_other"),
                         metrics.ratio("n_ham", labelled).alias("ham_share"),
                         metrics.ratio("n_spam", labelled).alias("spam_share"))


BODY_LENGTHS_SQL = "SELECT msg_id, coalesce(length(body), 0)::INTEGER AS length FROM mail_corpus"


def body_lengths(spark: SparkSession, root: str) -> DataFrame:
    """Code-point length of every message body (0 when NULL)."""
    return _corpus(spark, root, "msg_id", "body").select("msg_id", text.body_length("body").alias("length"))


MESSAGE_TEXT_SQL = "SELECT msg_id, coalesce(subject, '') || ' ' || coalesce(body, '') AS text FROM mail_corpus"


def message_text(spark: SparkSession, root: str) -> DataFrame:
    """Subject, a space and body of every message, missing parts as empty text."""
    return _corpus(spark, root, "msg_id", "subject", "body").select(
        "msg_id", text.message_text("subject", "body").alias("text"))


CORPUS_LENGTH_PROFILE_SQL = """
SELECT split, label_text, count(*)::BIGINT AS n,
       avg(coalesce(length(body), 0)) AS mean_length,
       var_samp(coalesce(length(body), 0)) AS var_length
FROM mail_corpus WHERE label_text IS NOT NULL GROUP BY split, label_text
"""


def corpus_length_profile(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean and sample variance of body length per split and label text."""
    rows = _corpus(spark, root, "split", "label_text", "body").withColumn("length", text.body_length("body"))
    return length_profile(rows, ["split"]).select("split", "label_text", "n", "mean_length", "var_length")


LABEL_INDEX_SQL = """
SELECT msg_id, CASE label_text WHEN 'ham' THEN 0.0 ELSE 1.0 END::DOUBLE AS label
FROM mail_corpus WHERE label_text IN ('ham', 'spam')
"""


def label_index(spark: SparkSession, root: str) -> DataFrame:
    """Fixed numeric class of every message labelled exactly 'ham' (0.0) or 'spam' (1.0)."""
    rows = _corpus(spark, root, "msg_id", "label_text")
    return rows.select("msg_id", text.label_value("label_text").alias("label")).where(F.col("label").isNotNull())


PREVIEW_MESSAGES_SQL = """
SELECT msg_id, subject, body, label_text, coalesce(length(body), 0)::INTEGER AS length
FROM mail_corpus ORDER BY msg_id LIMIT 3
"""


def preview_messages(spark: SparkSession, root: str, rows: int = 3) -> DataFrame:
    """The first ``rows`` messages by id with their body length (a top-k, not a full sort)."""
    corpus = _corpus(spark, root, "msg_id", "subject", "body", "label_text")
    return corpus.orderBy("msg_id").limit(rows).withColumn("length", text.body_length("body"))


SAMPLE_FRACTION = 0.3
SAMPLE_SEED = 10

SAMPLE_MESSAGES_SQL = """
SELECT msg_id, split, subject, body, label_text FROM mail_corpus
WHERE ('0x' || substr(md5('10:' || msg_id::VARCHAR), 1, 8))::BIGINT / 4294967296.0 < 0.3
"""


def sample_messages(spark: SparkSession, root: str, fraction: float = SAMPLE_FRACTION,
                    seed: int = SAMPLE_SEED) -> DataFrame:
    """Repeatable Bernoulli sample of messages decided by seed and msg_id only."""
    corpus = _corpus(spark, root, "msg_id", "split", "subject", "body", "label_text")
    return bernoulli_sample(corpus, "msg_id", fraction, seed)


TOKENIZE_REGEX_SQL = """
SELECT msg_id,
       list_filter(regexp_split_to_array(lower(coalesce(subject, '') || ' ' || coalesce(body, '')),
                                         '[!-/:-@\\[-`{-~ \\t\\n\\v\\f\\r]+'), lambda t: t <> '') AS tokens
FROM mail_corpus
"""


def tokenize_regex(spark: SparkSession, root: str) -> DataFrame:
    """Lower-cased word tokens of every message, split at ASCII punctuation and whitespace."""
    corpus = _corpus(spark, root, "msg_id", "subject", "body")
    return corpus.select("msg_id", text.word_tokens(text.message_text()).alias("tokens"))


TOKENIZE_WHITESPACE_SQL = """
WITH t AS (SELECT msg_id, lower(coalesce(subject, '') || ' ' || coalesce(body, '')) AS low FROM mail_corpus),
     r AS (SELECT msg_id, low, regexp_replace(low, '[ \\t\\n\\v\\f\\r]+$', '') AS trimmed FROM t)
SELECT msg_id,
       CASE WHEN low = '' THEN [''] WHEN trimmed = '' THEN []::VARCHAR[]
            ELSE regexp_split_to_array(trimmed, '[ \\t\\n\\v\\f\\r]') END AS tokens
FROM r
"""


def tokenize_whitespace(spark: SparkSession, root: str) -> DataFrame:
    """Lower-cased tokens split at each single whitespace character, punctuation kept."""
    corpus = _corpus(spark, root, "msg_id", "subject", "body")
    return corpus.select("msg_id", text.whitespace_tokens(text.message_text()).alias("tokens"))


def remove_stopwords(spark: SparkSession, root: str) -> DataFrame:
    """Word tokens of every message without English stop words, order and repeats kept."""
    corpus = _corpus(spark, root, "msg_id", "subject", "body")
    return corpus.select("msg_id", text.filtered_tokens().alias("tokens"))


def remove_stopwords_sql() -> str:
    """The stop-word filter in plain SQL, with the word list read from ``english_stop_words.txt``."""
    from spamflow.functions.stopwords_file import stop_words_from_file

    words = ", ".join("'" + w.replace("'", "''") + "'" for w in stop_words_from_file())
    return f"""
SELECT msg_id,
       list_filter(list_filter(regexp_split_to_array(lower(coalesce(subject, '') || ' ' || coalesce(body, '')),
                                                     '[!-/:-@\\[-`{{-~ \\t\\n\\v\\f\\r]+'), lambda t: t <> ''),
                   lambda t: NOT list_contains([{words}], t)) AS tokens
FROM mail_corpus
"""


def spam_word_evidence(spark: SparkSession, root: str) -> DataFrame:
    """How strongly each word of the training messages speaks for spam (above 0) or for ham.

    A message counts once for each of its distinct words.
    """
    train = _corpus(spark, root, "split", "subject", "body", "label_text").where(F.col("split") == "train")
    train = train.withColumn("label", text.label_value("label_text")).where(F.col("label").isNotNull())
    classes = [F.count_if(F.col("label") == c).alias(name) for c, name in enumerate(("n_ham", "n_spam"))]
    total = train.agg(*classes).first()
    words = train.select("label", F.explode(F.array_distinct(text.filtered_tokens())).alias("word")).groupBy("word").agg(*classes)
    share = {name: F.log((F.col(name) + 1.0) / (total[name] + 2.0)) for name in ("n_ham", "n_spam")}
    return words.withColumn("evidence", share["n_spam"] - share["n_ham"])


def spam_word_evidence_sql() -> str:
    """The evidence of each word in plain SQL."""
    return f"""
WITH t AS ({remove_stopwords_sql()}),
     m AS (SELECT t.tokens, c.label_text FROM t JOIN mail_corpus c ON t.msg_id = c.msg_id
           WHERE c.split = 'train' AND c.label_text IN ('ham', 'spam')),
     n AS (SELECT count_if(label_text = 'ham') AS ham, count_if(label_text = 'spam') AS spam FROM m),
     w AS (SELECT unnest(list_distinct(tokens)) AS word, label_text FROM m),
     k AS (SELECT word, count_if(label_text = 'ham')::BIGINT AS n_ham, count_if(label_text = 'spam')::BIGINT AS n_spam
           FROM w GROUP BY word)
SELECT word, n_ham, n_spam, ln((n_spam + 1) / (n.spam + 2)) - ln((n_ham + 1) / (n.ham + 2)) AS evidence FROM k, n
"""
