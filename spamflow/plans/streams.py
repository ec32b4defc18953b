"""Streaming jobs run over the stream tables until everything available is processed.

Each job gets a fresh state folder below the shared checkpoint folder (or the
one passed in, to resume), runs its Structured Streaming query to completion
and returns the committed result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spamflow.functions import metrics, text
from spamflow.operators import embeddings, incremental
from spamflow.operators.clusterers import CLUSTERERS
from spamflow.operators.features import labelled_messages
from spamflow.plans.reduce import TextBasis
from spamflow.session import fresh_dir, path_exists
from spamflow.sources.envelopes import decode_mail_envelopes
from spamflow.sources.tables import (MAIL_STREAM, POST_LINES, RUN_PREDICTION_SCHEMA, RUN_PREDICTIONS,
                                     STREAM_LINE_SCHEMA, read_table, stream_table)
from spamflow.streaming import clusters, learners, mail, posts, runs
from spamflow.streaming.ledger import first_arrivals


def _mail(spark: SparkSession, root: str, source: str | None = None) -> DataFrame:
    stream = stream_table(spark, root, MAIL_STREAM, STREAM_LINE_SCHEMA)
    return stream if source is None else stream.where(F.col("source") == source)


def stream_ingest_mail(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Decoded records of the mail stream, each producer batch landed once."""
    state = state or fresh_dir(spark, "ingest-mail")
    mail.ingest_mail(_mail(spark, root), state)
    return mail.ingested_records(spark, state)


def train_from_stream(spark: SparkSession, root: str, state: str, model_root: str) -> None:
    mail.train_classifier(_mail(spark, root, "train"), f"{state}/train")
    mail.save_trained_model(spark, f"{state}/train", model_root)


def stream_train_classifier(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Naive Bayes trained from the train-source stream, one update per batch; the batches it used."""
    state = state or fresh_dir(spark, "train-classifier")
    train_from_stream(spark, root, state, f"{state}/models")
    return mail.trained_batches(spark, f"{state}/train")


def stream_test_classifier(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Pooled confusion counts and metrics of the saved stream-trained model on the test-source stream."""
    state = state or fresh_dir(spark, "test-classifier")
    train_from_stream(spark, root, state, f"{state}/models")
    mail.score_stream(_mail(spark, root, "test"), f"{state}/test", f"{state}/models", write_predictions=False)
    return mail.pooled_metrics(spark, f"{state}/test")


def stream_score_messages(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """One prediction per labelled test-source record, by the saved stream-trained model."""
    state = state or fresh_dir(spark, "score-messages")
    train_from_stream(spark, root, state, f"{state}/models")
    mail.score_stream(_mail(spark, root, "test"), f"{state}/test", f"{state}/models")
    return mail.scored_predictions(spark, f"{state}/test")


def stream_profile_batches(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Per delivered batch and label text: count, mean and variance of body length, and class share."""
    state = state or fresh_dir(spark, "profile-batches")
    mail.profile_stream(_mail(spark, root), state)
    return mail.batch_profiles(spark, state)


def stream_doc_frequency(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Running document frequency of hashed terms over the train-source stream."""
    state = state or fresh_dir(spark, "doc-frequency")
    mail.doc_frequency_stream(_mail(spark, root, "train"), state)
    return mail.running_doc_frequency(spark, state)


_FIRST_POST_LINES = """
WITH ranked AS (SELECT *, row_number() OVER (PARTITION BY batch_seq ORDER BY received_at, line_id) AS rn
                FROM post_lines),
     firsts AS (SELECT batch_seq, value FROM ranked WHERE rn = 1),
     parsed AS (SELECT batch_seq, value,
                       CASE WHEN json_valid(value) AND json_type(value) = 'ARRAY'
                            THEN coalesce(list_bool_and(list_transform(json_extract(value, '$[*]'),
                                                                       lambda e: json_type(e) = 'VARCHAR')), true)
                            ELSE false END AS ok
                FROM firsts),
     arrays AS (SELECT batch_seq, json_extract_string(value, '$[*]') AS lines FROM parsed WHERE ok)
"""

STREAM_DECODE_POSTS_SQL = _FIRST_POST_LINES + """
SELECT batch_seq, (i - 1)::INTEGER AS position, lines[i] AS line
FROM arrays, range(1, len(lines) + 1) AS r(i)
"""

STREAM_LINES_PROFILE_SQL = _FIRST_POST_LINES + """
SELECT batch_seq, len(lines)::BIGINT AS n_lines,
       len(list_filter(lines, lambda x: regexp_replace(x, '(\r\n|\n)$', '') = ''))::BIGINT AS n_empty,
       coalesce(list_sum(list_transform(lines, lambda x: length(x))), 0)::BIGINT AS n_chars
FROM arrays
"""

STREAM_RUNNING_CONFUSION_SQL = """
WITH p AS (SELECT DISTINCT run_id, msg_id, batch_seq, label, prediction FROM run_predictions WHERE label IS NOT NULL),
     c AS (SELECT run_id, batch_seq,
                  count_if(label = 0 AND prediction = 0) AS tp, count_if(label = 0 AND prediction = 1) AS fn,
                  count_if(label = 1 AND prediction = 0) AS fp, count_if(label = 1 AND prediction = 1) AS tn
           FROM p GROUP BY run_id, batch_seq)
SELECT run_id, batch_seq,
       sum(tp) OVER w::BIGINT AS tp, sum(fn) OVER w::BIGINT AS fn,
       sum(fp) OVER w::BIGINT AS fp, sum(tn) OVER w::BIGINT AS tn
FROM c WINDOW w AS (PARTITION BY run_id ORDER BY batch_seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def stream_decode_posts(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """One row per text line of the post line-envelope stream, replays skipped."""
    state = state or fresh_dir(spark, "decode-posts")
    posts.decode_posts(stream_table(spark, root, POST_LINES, STREAM_LINE_SCHEMA), state)
    return posts.decoded_lines(spark, state)


def stream_lines_profile(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Lines, empty lines and characters per delivered post batch."""
    state = state or fresh_dir(spark, "lines-profile")
    posts.profile_lines(stream_table(spark, root, POST_LINES, STREAM_LINE_SCHEMA), state)
    return posts.line_profiles(spark, state)


def stream_running_confusion(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Cumulative confusion counts per classifier test run after each of its batches."""
    state = state or fresh_dir(spark, "running-confusion")
    runs.running_confusion(stream_table(spark, root, RUN_PREDICTIONS, RUN_PREDICTION_SCHEMA), state)
    return runs.cumulative_confusion(spark, state)


# --------------------------------------------------------------------------- clustering streams
def _train_records(spark: SparkSession, root: str) -> DataFrame:
    """The records of the train source's batches so far, replays left out."""
    lines = read_table(spark, root, MAIL_STREAM).where(F.col("source") == "train")
    firsts = first_arrivals(lines.select("line_id", "received_at", *mail.BATCH_KEY, "value"), mail.BATCH_KEY)
    return decode_mail_envelopes(firsts, mail.BATCH_KEY)[0]


def _reduced_features(spark: SparkSession, root: str) -> learners.MailFeatures:
    """Frozen idf and ten-dimensional SVD basis fitted once on the labelled records of the train source's batches."""
    messages = _train_records(spark, root).withColumn("msg_id", F.struct(*mail.RECORD_KEY)).withColumn("split", F.lit("train"))
    basis = TextBasis(labelled_messages(messages))
    return learners.MailFeatures(basis.idf, basis.basis)


def stream_train_clusterer(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Two centroids updated batch by batch from the reduced train-source stream, with each batch's shift."""
    state = state or fresh_dir(spark, "train-clusterer")
    clusters.train_clusterer(_mail(spark, root, "train"), state, _reduced_features(spark, root))
    return clusters.training_log(spark, state)


def stream_assign_clusters(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Test-source records with reduced coordinates, the frozen clusterer's cluster and the true label."""
    state = state or fresh_dir(spark, "assign-clusters")
    features = _reduced_features(spark, root)
    clusters.train_clusterer(_mail(spark, root, "train"), f"{state}/train", features)
    centroids = clusters.final_centroids(spark, f"{state}/train")
    clusters.assign_clusters(_mail(spark, root, "test"), f"{state}/test", features, centroids)
    return clusters.assigned_points(spark, f"{state}/test")


def stream_converge_clusters(spark: SparkSession, root: str, state: str | None = None, max_epochs: int = 5) -> DataFrame:
    """Replay the train stream, carrying the centroids, until a batch hardly moves them or ``max_epochs`` are over."""
    state = state or fresh_dir(spark, "converge-clusters")
    return clusters.converge(lambda: _mail(spark, root, "train"), spark, state, _reduced_features(spark, root), max_epochs)


# --------------------------------------------------------------------------- all models side by side
def stream_compare_classifiers(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """All five classifiers trained on the train-source stream, saved, loaded and tested on the test source."""
    state = state or fresh_dir(spark, "compare-classifiers")
    store, names = f"{state}/models", list(incremental.CLASSIFIERS)
    train_from_stream(spark, root, state, store)
    _, idf = mail.load_model(spark, store)
    features = learners.MailFeatures(idf)
    learners.train_models(_mail(spark, root, "train"), f"{state}/learners", names, features)
    learners.save_models(spark, f"{state}/learners", names, features, store)
    mail.score_stream(_mail(spark, root, "test"), f"{state}/test-NB", store, write_predictions=False)
    learners.test_models(_mail(spark, root, "test"), f"{state}/test", store, names)

    cells = learners.predictions(spark, f"{state}/test").groupBy("model").agg(*metrics.confusion_cells("label", "prediction"))
    bayes = mail.pooled_metrics(spark, f"{state}/test-NB").select(F.lit("NB").alias("model"), "tp", "fn", "fp", "tn")
    every = spark.createDataFrame([(name,) for name in ("NB", *names)], "model string")
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("tp", "fn", "fp", "tn")]
    pooled = every.join(F.broadcast(bayes.unionByName(cells)), "model", "left").select("model", *counts)
    return metrics.with_metrics(pooled.withColumn("n", F.expr("tp + fn + fp + tn"))).select(
        "model", "n", "tp", "fn", "fp", "tn", "accuracy", "precision", "recall", "f1")


def stream_compare_clusterers(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """The three clusterers trained on the train-source stream, saved, loaded and held against the test source's labels."""
    state = state or fresh_dir(spark, "compare-clusterers")
    store, names, features = f"{state}/models", list(CLUSTERERS), _reduced_features(spark, root)
    learners.train_models(_mail(spark, root, "train"), f"{state}/learners", names, features)
    learners.save_models(spark, f"{state}/learners", names, features, store)
    learners.test_models(_mail(spark, root, "test"), f"{state}/test", store, names)

    same = F.avg(F.when(F.col("prediction") == F.col("label"), 1.0).otherwise(0.0))
    found = learners.predictions(spark, f"{state}/test").groupBy("model").agg(F.count("*").alias("n"), same.alias("accuracy"))
    every = spark.createDataFrame([(name,) for name in names], "model string")
    swapped = 1 - F.col("accuracy")
    return every.join(F.broadcast(found), "model", "left").select(
        "model", F.coalesce("n", F.lit(0)).alias("n"), "accuracy", swapped.alias("swapped_accuracy"),
        F.greatest("accuracy", swapped).alias("best"))


def _word_vectors(spark: SparkSession, root: str, folder: str) -> embeddings.WordVectors:
    """Word vectors learned once from all train-source records; a resumed job finds those it began with in ``folder``."""
    if not path_exists(spark, f"{folder}/_SUCCESS"):
        tokens = _train_records(spark, root).select(text.whitespace_tokens(text.message_text()).alias("tokens"))
        try:
            vectors = embeddings.word_vectors(embeddings.fit_word2vec(tokens))
        except embeddings.NoVocabulary:
            vectors = spark.createDataFrame([], embeddings.VECTOR_SCHEMA)
        vectors.write.mode("overwrite").parquet(folder)
    return embeddings.WordVectors(spark.read.parquet(folder))


def stream_word2vec_classifier(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """The network on averaged word vectors: trained on the train source, saved, loaded and tested on the test source."""
    state = state or fresh_dir(spark, "word2vec-classifier")
    store, features = f"{state}/models", learners.MailVectors(_word_vectors(spark, root, f"{state}/word-vectors"))
    learners.train_models(_mail(spark, root, "train"), f"{state}/learners", ["MLP"], features)
    learners.save_models(spark, f"{state}/learners", ["MLP"], features, store)
    learners.test_models(_mail(spark, root, "test"), f"{state}/test", store, ["MLP"], features.featuriser)

    trained = learners.training_log(spark, f"{state}/learners", "MLP", "n long").agg(F.sum("n")).first()[0]
    cells = learners.predictions(spark, f"{state}/test").agg(
        F.count("*").alias("n"), *metrics.confusion_cells("label", "prediction"))
    return metrics.with_metrics(cells).select(
        F.lit(features.words.n_words).cast("long").alias("n_words"), F.lit(trained or 0).cast("long").alias("n_train"),
        F.col("n").alias("n_test"), "tp", "fn", "fp", "tn", "accuracy", "f1")


SAMPLE_FRACTIONS, SAMPLE_SEED = (0.3, 0.5, 1.0), 10


def stream_sampling_report(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """What training the spam filter on samples of every delivered batch costs in held-out accuracy."""
    state, out = state or fresh_dir(spark, "sampling-report"), None
    mail.sample_statistics(_mail(spark, root, "train"), f"{state}/train", SAMPLE_FRACTIONS, SAMPLE_SEED)
    for level, fraction in enumerate(SAMPLE_FRACTIONS):
        store, test = f"{state}/models-{level}", f"{state}/test-{level}"
        mail.save_trained_model(spark, f"{state}/train", store, level=level)
        kept = mail.load_model(spark, store)[1].n_docs
        mail.score_stream(_mail(spark, root, "test"), test, store, write_predictions=False)
        row = mail.pooled_metrics(spark, test).select(
            F.lit(fraction).alias("fraction"), F.lit(kept).cast("long").alias("n_train"),
            F.expr("tp + fn + fp + tn").alias("n_test"), "accuracy", "f1")
        out = row if out is None else out.unionByName(row)
    return out
