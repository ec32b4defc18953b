"""Naive Bayes spam filter over the labelled mail corpus.

The default pipeline: subject + ' ' + body, lower-cased, split at ASCII
punctuation and whitespace, stop words removed, hashed into 2^14 buckets,
weighted by an idf fitted once on the labelled training split, plus the raw
body length as the last feature; multinomial naive Bayes with add-one
smoothing and an unsmoothed prior.  Ham (label 0) is the positive class in all
reported metrics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spamflow.functions import metrics
from spamflow.operators.features import DEFAULT_HASH_BITS, ExampleTable, build_examples, labelled_messages
from spamflow.operators.naive_bayes import NaiveBayesModel
from spamflow.operators.thresholds import threshold_tradeoff
from spamflow.sources.tables import MAIL_CORPUS, read_table

TRAIN_BATCH_SIZE = 70


def labelled_mail(spark: SparkSession, root: str) -> DataFrame:
    """Messages that are exactly ham or spam, with ``label``, ``tokens`` and ``length``."""
    return labelled_messages(read_table(spark, root, MAIL_CORPUS).select("msg_id", "split", "subject", "body", "label_text"))


def mail_examples(spark: SparkSession, root: str, hash_bits: int = DEFAULT_HASH_BITS,
                  with_ordinal: bool = False, cache_entries: bool = True) -> ExampleTable:
    return build_examples(labelled_mail(spark, root), hash_bits, with_ordinal=with_ordinal,
                          cache_entries=cache_entries)


def _split(table: ExampleTable, split: str, id_col: str = "msg_id"):
    return table.examples.where(F.col("split") == split), table.entries.where(F.col("split") == split)


def fit_naive_bayes(table: ExampleTable, batch_size: int = TRAIN_BATCH_SIZE) -> tuple[NaiveBayesModel, int]:
    """The filter fed the labelled train split in batches of ``batch_size`` in msg_id order.

    ``table`` must carry ordinals; returns the model and the number of batches fed.
    """
    train_ex, train_entries = _split(table, "train")
    model = NaiveBayesModel.fit_in_batches(train_ex, train_entries, table.width, batch_size)
    n_train = train_ex.count()
    return model, -(-n_train // batch_size)


def predict_test(table: ExampleTable, model: NaiveBayesModel) -> DataFrame:
    test_ex, test_entries = _split(table, "test")
    return model.predict(test_ex.select("msg_id", "label"), test_entries)


def train_naive_bayes(spark: SparkSession, root: str, batch_size: int = TRAIN_BATCH_SIZE) -> DataFrame:
    """Predictions of the incrementally trained filter for every labelled test message."""
    table = mail_examples(spark, root, with_ordinal=True)
    model, _ = fit_naive_bayes(table, batch_size)
    return predict_test(table, model).select("msg_id", "label", "prediction")


def naive_bayes_parameters(spark: SparkSession, root: str) -> DataFrame:
    """Class log priors and per-feature log probabilities fitted on the labelled train split."""
    table = mail_examples(spark, root)
    train_ex, train_entries = _split(table, "train")
    return NaiveBayesModel.fit(train_ex, train_entries, table.width).parameters()


def _report(scored: DataFrame, n_train) -> DataFrame:
    cells = scored.agg(F.count(F.lit(1)).alias("n_test"), *metrics.confusion_cells("label", "prediction"))
    out = metrics.with_metrics(cells.withColumn("n_train", F.lit(n_train).cast("long")))
    return out.select("n_train", "n_test", "tp", "fn", "fp", "tn", "accuracy", "precision", "recall", "f1")


def spam_filter_report(spark: SparkSession, root: str) -> DataFrame:
    """One row: labelled train/test sizes, confusion counts and metrics of the default filter."""
    table = mail_examples(spark, root)
    train_ex, train_entries = _split(table, "train")
    model = NaiveBayesModel.fit(train_ex, train_entries, table.width)
    scored = predict_test(table, model)
    n_train = model.class_counts.agg(F.sum("n")).first()[0] or 0
    return _report(scored, n_train)


#: Ham that may be lost of every 1000.
HAM_LIMITS = (0, 1, 10, 100)


def spam_filter_tradeoff(spark: SparkSession, root: str) -> DataFrame:
    """How much spam the default filter can stop for a given loss of ham, and the area under that curve."""
    table = mail_examples(spark, root)
    train_ex, train_entries = _split(table, "train")
    model = NaiveBayesModel.fit(train_ex, train_entries, table.width).freeze()
    test = labelled_mail(spark, root).where(F.col("split") == "test")
    return threshold_tradeoff(model.margins(table.idf.weigh_rows(test)), HAM_LIMITS)


def batch_size_comparison(spark: SparkSession, root: str, sizes=(50, 60, 70)) -> DataFrame:
    """Held-out metrics of the filter trained with several batch sizes (they must agree)."""
    table = mail_examples(spark, root, with_ordinal=True)
    rows = []
    for b in sizes:
        model, n_batches = fit_naive_bayes(table, b)
        scored = predict_test(table, model)
        cells = scored.agg(*metrics.confusion_cells("label", "prediction"))
        rows.append(cells.withColumn("batches", F.lit(int(n_batches))).withColumn("batch_size", F.lit(b)))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    out = out.withColumn("accuracy", metrics.accuracy()).withColumn(
        "f1", metrics.f1(metrics.precision(), metrics.recall()))
    return out.select("batch_size", F.col("batches").cast("long"), "tp", "fn", "fp", "tn", "accuracy", "f1")


def hashed_term_counts(spark: SparkSession, root: str, hash_bits: int = DEFAULT_HASH_BITS) -> DataFrame:
    """Raw hashed term counts of every message's filtered tokens."""
    from spamflow.operators.features import term_counts, with_text_columns

    corpus = read_table(spark, root, MAIL_CORPUS).select("msg_id", "subject", "body")
    return term_counts(with_text_columns(corpus), ["msg_id"], hash_bits).select(
        "msg_id", F.col("bucket").cast("int"), F.col("count").cast("double"))


def tfidf_features(spark: SparkSession, root: str, hash_bits: int = DEFAULT_HASH_BITS) -> DataFrame:
    """TF-IDF weights of every message with the idf fitted on the labelled train split."""
    from pyspark import StorageLevel

    from spamflow.functions import text
    from spamflow.operators.features import IdfModel, term_counts, with_text_columns

    corpus = read_table(spark, root, MAIL_CORPUS).select("msg_id", "split", "subject", "body", "label_text")
    fit = (F.col("split") == "train") & text.label_value("label_text").isNotNull()
    corpus = with_text_columns(corpus.withColumn("fit", fit)).persist(StorageLevel.MEMORY_AND_DISK)
    counts = term_counts(corpus, ["msg_id", "fit"], hash_bits).persist(StorageLevel.MEMORY_AND_DISK)
    doc_freq = counts.where(F.col("fit")).groupBy("bucket").agg(F.count(F.lit(1)).alias("doc_freq"))
    idf = IdfModel(hash_bits, corpus.where(F.col("fit")).count(), doc_freq)
    return idf.weigh(counts, ["msg_id"]).select("msg_id", F.col("index").alias("bucket"), "value")


def message_features(spark: SparkSession, root: str) -> DataFrame:
    """The default example table as ``(msg_id, label, index, value)`` rows of non-zero features."""
    table = mail_examples(spark, root, cache_entries=False)
    return table.entries.select("msg_id", "label", F.col("index").cast("int"), "value")


def model_save_load(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Save the trained filter with its featuriser, load both in a new session, score the test split again.

    Returns one row per labelled test message with the prediction of the
    in-memory model and that of the loaded one.
    """
    from spamflow.operators.features import IdfModel, apply_featuriser
    from spamflow.operators.naive_bayes import FrozenNaiveBayes
    from spamflow.session import fresh_dir
    from spamflow.sources import model_store

    store_root = store_root or fresh_dir(spark, "models")
    table = mail_examples(spark, root, with_ordinal=True)
    model, _ = fit_naive_bayes(table)
    frozen = model.freeze()
    before = predict_test(table, model).select("msg_id", F.col("prediction").alias("prediction_before"))
    model_store.save_tables(store_root, "tf", "NB", frozen.parameter_rows(), table.idf.doc_freq,
                            {"hash_bits": table.idf.hash_bits, "n_docs": table.idf.n_docs, "width": table.width})
    before_path = f"{store_root}/scored-before"
    before.write.parquet(before_path)

    fresh = spark.newSession()
    params, doc_freq, meta = model_store.load_tables(fresh, store_root, "tf", "NB")
    loaded = FrozenNaiveBayes.from_parameter_rows(params, int(meta["width"]))
    idf = IdfModel(int(meta["hash_bits"]), int(meta["n_docs"]), doc_freq)
    corpus = read_table(fresh, root, MAIL_CORPUS).where(F.col("split") == "test").select(
        "msg_id", "split", "subject", "body", "label_text")
    examples, entries = apply_featuriser(labelled_messages(corpus), idf)
    after = loaded.predict(examples.select("msg_id", "label"), entries).select(
        "msg_id", F.col("prediction").alias("prediction_after"))
    return fresh.read.parquet(before_path).join(after, "msg_id").select(
        "msg_id", "prediction_before", "prediction_after")


def sentiment_naive_bayes(spark: SparkSession, root: str) -> DataFrame:
    """Naive Bayes on sentiment posts (0 negative, 4 positive) with the mail features, held-out fifth scored.

    Posts whose id is a multiple of 5 are the test set; the text alone is
    tokenised and its code-point length is the last feature.
    """
    from spamflow.functions import text
    from spamflow.sources.tables import SENTIMENT_POSTS

    posts = read_table(spark, root, SENTIMENT_POSTS).select("post_id", "sentiment", "text")
    labelled = (posts.where(F.col("sentiment").isin(0, 4))
                .withColumn("label", F.when(F.col("sentiment") == 4, 1.0).otherwise(0.0))
                .withColumn("split", F.when(F.pmod(F.col("post_id"), F.lit(5)) == 0, "test").otherwise("train"))
                .withColumn("tokens", text.without_stop_words(text.word_tokens("text"), tokens_lowercase=True))
                .withColumn("length", text.body_length("text")))
    table = build_examples(labelled, DEFAULT_HASH_BITS, id_col="post_id")
    train_ex, train_entries = _split(table, "train", "post_id")
    model = NaiveBayesModel.fit(train_ex, train_entries, table.width)
    test_ex, test_entries = _split(table, "test", "post_id")
    return model.predict(test_ex.select("post_id", "label"), test_entries, id_col="post_id").select(
        "post_id", "label", "prediction")
