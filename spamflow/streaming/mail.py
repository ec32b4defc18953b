"""Streaming jobs over the mail envelope stream (``line_id, source, batch_seq, received_at, value``).

A producer batch is named by ``(source, batch_seq)``; its first arrival counts
and later copies are replays.  Layout of a job's state folder::

    ledger/epoch_id=n       batch keys first seen in epoch n (malformed ones flagged)
    quarantine/epoch_id=n   malformed lines with their line_id
    <output>/epoch_id=n     the job's own output of epoch n
"""

from __future__ import annotations

from contextlib import contextmanager
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spamflow.functions import metrics, text
from spamflow.operators.features import (DEFAULT_HASH_BITS, IdfModel, apply_featuriser, term_counts,
                                         with_text_columns)
from spamflow.operators.naive_bayes import FrozenNaiveBayes, NaiveBayesModel
from spamflow.operators.profile import length_profile, with_label_share
from spamflow.sources import envelopes, model_store
from spamflow.streaming.ledger import (commit, first_copies, new_batches, new_or_earlier_batches, read_committed,
                                       run_available)

BATCH_KEY = ["source", "batch_seq"]
RECORD_KEY = ["source", "batch_seq", "position"]

RECORD_SCHEMA = ("source string, batch_seq long, position int, subject string, body string, "
                 "label_text string")
STATS_SCHEMA = "kind string, label double, bucket int, value double"


@contextmanager
def decode_new_batches(spark: SparkSession, lines: DataFrame, state: str, epoch_id: int, keep: tuple[str, ...] = (),
                       corrected: bool = False):
    """Decode this micro-batch's new producer batches; commit ledger and quarantine.

    Gives ``(ledger_rows, records)`` for a ``with`` block, whose end releases the cached lines; ``ledger_rows`` has one row per new
    batch key with ``malformed``; ``records`` has ``RECORD_KEY`` plus subject,
    body and label_text, and those columns of its line that ``keep`` names.  With ``corrected``, a batch is decoded
    again when an earlier copy of it arrives late, and results are to be read with ``_counted``.
    """
    choose = new_or_earlier_batches if corrected else new_batches
    firsts = choose(spark, lines.select("line_id", "source", "batch_seq", "received_at", "value"),
                         f"{state}/ledger", BATCH_KEY, epoch_id)
    parsed = envelopes.parse_record_envelopes(firsts, ["line_id", "source", "batch_seq", "received_at"])
    parsed = parsed.persist(StorageLevel.MEMORY_AND_DISK)
    ledger_rows = parsed.select("source", "batch_seq", "line_id", "received_at",
                                F.col("_env").isNull().alias("malformed"))
    commit(parsed.where(F.col("_env").isNull()).select("line_id", "source", "batch_seq", "value"),
           f"{state}/quarantine", epoch_id)
    commit(ledger_rows, f"{state}/ledger", epoch_id)
    records = envelopes.explode_mail_records(parsed, [*BATCH_KEY, *keep])
    try:
        yield ledger_rows, records
    finally:
        parsed.unpersist()


def _counted(spark: SparkSession, state: str, rows: DataFrame, key: list[str] | None = None) -> DataFrame:
    """Committed rows without those of copies that turned out not to be the first of their batch."""
    ledger = read_committed(spark, f"{state}/ledger", "source string, batch_seq long, line_id long, received_at timestamp, malformed boolean")
    return first_copies(rows, ledger, key or BATCH_KEY)


# --------------------------------------------------------------------------- ingest
def ingest_mail(stream: DataFrame, state: str, **trigger) -> None:
    """Land decoded records, once per producer batch, in ``records`` partitioned by source."""
    spark = stream.sparkSession

    def process(batch: DataFrame, epoch_id: int) -> None:
        with decode_new_batches(spark, batch, state, epoch_id, corrected=True) as (_, records):
            commit(records, f"{state}/records", epoch_id, ["source"])

    run_available(stream, process, f"{state}/checkpoint", **trigger)


def ingested_records(spark: SparkSession, state: str) -> DataFrame:
    records = _counted(spark, state, read_committed(spark, f"{state}/records", RECORD_SCHEMA))
    return records.select("source", "batch_seq", "position", "subject", "body", "label_text")


# --------------------------------------------------------------------------- naive Bayes training
def _labelled(records: DataFrame) -> DataFrame:
    labelled = records.withColumn("label", text.label_value("label_text")).where(F.col("label").isNotNull())
    return with_text_columns(labelled)


def naive_bayes_statistics(labelled: DataFrame, hash_bits: int) -> DataFrame:
    """Additive statistics of labelled records as ``(kind, label, bucket, value)`` rows.

    ``class``: examples per label; ``tf``: raw term counts per label and
    bucket; ``len``: summed body length per label; ``df``: labelled documents
    per bucket, in a row per label.  Summing these over any set of batches and then weighting the
    term counts by the idf from ``df`` gives the naive Bayes model of all of
    them with a frozen idf.
    """
    counts = term_counts(labelled, [*RECORD_KEY, "label"], hash_bits)
    classes = labelled.groupBy("label").agg(F.count(F.lit(1)).cast("double").alias("value")).select(
        F.lit("class").alias("kind"), "label", F.lit(None).cast("int").alias("bucket"), "value")
    lengths = labelled.groupBy("label").agg(F.sum("length").cast("double").alias("value")).select(
        F.lit("len").alias("kind"), "label", F.lit(None).cast("int").alias("bucket"), "value")
    cells = counts.groupBy("label", "bucket").agg(F.sum("count").alias("tf"), F.count(F.lit(1)).cast("double").alias("df"))
    terms = cells.select("bucket", F.explode(F.array(
        F.struct(F.lit("tf").alias("kind"), F.col("label"), F.col("tf").alias("value")),
        F.struct(F.lit("df").alias("kind"), F.lit(None).cast("double").alias("label"), F.col("df").alias("value"))
    )).alias("_s")).select("_s.kind", "_s.label", "bucket", "_s.value")
    return classes.unionByName(lengths).unionByName(terms)


def train_classifier(stream: DataFrame, state: str, hash_bits: int = DEFAULT_HASH_BITS, **trigger) -> None:
    """Update naive Bayes once per new train batch; commit its statistics and a batch report.

    :func:`spamflow.streaming.learners.train_models` trains all other models.
    """
    spark = stream.sparkSession

    def process(batch: DataFrame, epoch_id: int) -> None:
        with decode_new_batches(spark, batch, state, epoch_id) as (ledger_rows, records):
            records = records.persist(StorageLevel.MEMORY_AND_DISK)
            report = records.groupBy("batch_seq").agg(
                F.count(F.lit(1)).alias("n_records"),
                F.count_if(F.col("label_text") == text.HAM).cast("long").alias("n_ham"),
                F.count_if(F.col("label_text") == text.SPAM).cast("long").alias("n_spam"))
            wellformed = ledger_rows.where(~F.col("malformed")).select("batch_seq")
            report = wellformed.join(report, "batch_seq", "left").select(
                "batch_seq", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                               for c in ("n_records", "n_ham", "n_spam")])
            commit(report, f"{state}/batches", epoch_id)
            commit(naive_bayes_statistics(_labelled(records), hash_bits), f"{state}/nb_stats", epoch_id)
            records.unpersist()

    run_available(stream, process, f"{state}/checkpoint", **trigger)


def trained_batches(spark: SparkSession, state: str) -> DataFrame:
    rows = read_committed(spark, f"{state}/batches", "batch_seq long, n_records long, n_ham long, n_spam long")
    return rows.select("batch_seq", "n_records", "n_ham", "n_spam")


def sample_level(fractions: tuple[float, ...], seed: int) -> Column:
    """Which of some ascending fractions is the first whose sample holds a record, from 0; NULL if none does.

    The seed, the batch and the position decide alone, so samples are nested and the same however the stream is cut.
    """
    digits = F.substring(F.md5(F.concat_ws(":", F.lit(seed), "batch_seq", "position")), 1, 12)
    share = F.conv(digits, 16, 10).cast("double") / float(1 << 48)
    level = F.when(F.lit(False), 0)
    for i, fraction in enumerate(fractions):
        level = level.when(share < fraction, i)
    return level


def sample_statistics(stream: DataFrame, state: str, fractions: tuple[float, ...], seed: int,
                      hash_bits: int = DEFAULT_HASH_BITS, **trigger) -> None:
    """Commit naive Bayes statistics of nested samples of each new batch: every record counts once, on its level."""
    spark = stream.sparkSession

    def process(batch: DataFrame, epoch_id: int) -> None:
        with decode_new_batches(spark, batch, state, epoch_id) as (_, records):
            labelled = _labelled(records.withColumn("level", sample_level(fractions, seed))).persist(StorageLevel.MEMORY_AND_DISK)
            parts = [naive_bayes_statistics(labelled.where(F.col("level") == i), hash_bits).withColumn("level", F.lit(i))
                     for i in range(len(fractions))]
            commit(reduce(DataFrame.unionByName, parts), f"{state}/nb_stats", epoch_id)
            labelled.unpersist()

    run_available(stream, process, f"{state}/checkpoint", **trigger)


def model_from_statistics(spark: SparkSession, state: str, hash_bits: int = DEFAULT_HASH_BITS, level: int | None = None):
    """Fold all committed statistics, or those up to a sample level, into ``(FrozenNaiveBayes, IdfModel)``."""
    stats = read_committed(spark, f"{state}/nb_stats", STATS_SCHEMA + (", level int" if level is not None else ""))
    if level is not None:
        stats = stats.where(F.col("level") <= level)
    totals = stats.groupBy("kind", "label", "bucket").agg(F.sum("value").alias("value"))
    totals = totals.persist(StorageLevel.MEMORY_AND_DISK)
    n_docs = int(totals.where(F.col("kind") == "class").agg(F.sum("value")).first()[0] or 0)
    doc_freq = totals.where(F.col("kind") == "df").select("bucket", F.col("value").cast("long").alias("doc_freq"))
    idf = IdfModel(hash_bits, n_docs, doc_freq)
    tf = totals.where(F.col("kind") == "tf").select("label", "bucket", F.col("value").alias("count"))
    sums = idf.weigh(tf, ["label"]).select("label", "index", F.col("value").alias("total")).unionByName(
        totals.where(F.col("kind") == "len").select("label", F.lit(idf.num_features).alias("index"),
                                                   F.col("value").alias("total")))
    counts = totals.where(F.col("kind") == "class").select("label", F.col("value").cast("long").alias("n"))
    model = NaiveBayesModel(idf.num_features + 1, counts, sums.where(F.col("total") != 0.0))
    return model.freeze(), idf


def save_trained_model(spark: SparkSession, state: str, model_root: str, hash_bits: int = DEFAULT_HASH_BITS,
                       level: int | None = None) -> str:
    frozen, idf = model_from_statistics(spark, state, hash_bits, level)
    return model_store.save_tables(model_root, "tf", "NB", frozen.parameter_rows(), idf.doc_freq,
                                   {"hash_bits": idf.hash_bits, "n_docs": idf.n_docs, "width": frozen.width})


def load_model(spark: SparkSession, model_root: str, featuriser: str = "tf", model: str = "NB"):
    params, doc_freq, meta = model_store.load_tables(spark, model_root, featuriser, model)
    frozen = FrozenNaiveBayes.from_parameter_rows(params, int(meta["width"]))
    return frozen, IdfModel(int(meta["hash_bits"]), int(meta["n_docs"]), doc_freq)


# --------------------------------------------------------------------------- scoring
def score_stream(stream: DataFrame, state: str, model_root: str, featuriser: str = "tf", model: str = "NB",
                 write_predictions: bool = True, **trigger) -> None:
    """Score new batches with a saved, frozen model (never refitted).

    Commits per-batch ``confusion`` counts (ham positive) and, when
    ``write_predictions``, the ``predictions`` partitioned by batch_seq.
    """
    spark = stream.sparkSession
    frozen, idf = load_model(spark, model_root, featuriser, model)
    frozen.theta.persist(StorageLevel.MEMORY_AND_DISK)

    def process(batch: DataFrame, epoch_id: int) -> None:
        with decode_new_batches(spark, batch, state, epoch_id, corrected=True) as (_, records):
            examples, entries = apply_featuriser(_labelled(records), idf, RECORD_KEY)
            scored = frozen.predict(examples, entries, RECORD_KEY).select(*RECORD_KEY, "label", "prediction")
            if write_predictions:
                scored = scored.persist(StorageLevel.MEMORY_AND_DISK)
                commit(scored.drop("source"), f"{state}/predictions", epoch_id, ["batch_seq"])
            commit(scored.groupBy("batch_seq").agg(*metrics.confusion_cells("label", "prediction")),
                   f"{state}/confusion", epoch_id)
            scored.unpersist()

    run_available(stream, process, f"{state}/checkpoint", **trigger)


def scored_predictions(spark: SparkSession, state: str) -> DataFrame:
    rows = read_committed(spark, f"{state}/predictions",
                          "position int, label double, prediction double, batch_seq long")
    rows = _counted(spark, state, rows, ["batch_seq"])
    return rows.select("batch_seq", "position", "label", "prediction")


def pooled_metrics(spark: SparkSession, state: str) -> DataFrame:
    """One row: confusion counts over all scored batches (four cells always) and metrics."""
    cells = read_committed(spark, f"{state}/confusion", "batch_seq long, tp long, fn long, fp long, tn long")
    cells = _counted(spark, state, cells, ["batch_seq"])
    pooled = cells.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ("tp", "fn", "fp", "tn")])
    return metrics.with_metrics(pooled).select("tp", "fn", "fp", "tn", "accuracy", "precision", "recall", "f1")


# --------------------------------------------------------------------------- profiles and document frequency
def profile_stream(stream: DataFrame, state: str, run_id: str | None = None, **trigger) -> None:
    """Append each new batch's class counts, shares and body length statistics to a batch log.

    The run is named after its state folder unless ``run_id`` is given, so a resumed run keeps its name.
    """
    spark = stream.sparkSession
    run_id = run_id or state.rstrip("/").rsplit("/", 1)[-1]

    def process(batch: DataFrame, epoch_id: int) -> None:
        with decode_new_batches(spark, batch, state, epoch_id, corrected=True) as (_, records):
            rows = records.withColumn("length", text.body_length("body"))
            profile = with_label_share(length_profile(rows, BATCH_KEY), BATCH_KEY)
            commit(profile.withColumn("run_id", F.lit(run_id)), f"{state}/profile", epoch_id)

    run_available(stream, process, f"{state}/checkpoint", **trigger)


def batch_profiles(spark: SparkSession, state: str) -> DataFrame:
    rows = read_committed(spark, f"{state}/profile",
                          "source string, batch_seq long, label_text string, n long, mean_length double, "
                          "var_length double, share double, run_id string")
    rows = _counted(spark, state, rows)
    return rows.select("source", "batch_seq", "label_text", "n", "mean_length", "var_length", "share")


def doc_frequency_stream(stream: DataFrame, state: str, hash_bits: int = DEFAULT_HASH_BITS, **trigger) -> None:
    """Maintain document frequencies of hashed terms: each epoch commits its additive part."""
    spark = stream.sparkSession

    def process(batch: DataFrame, epoch_id: int) -> None:
        with decode_new_batches(spark, batch, state, epoch_id) as (_, records):
            docs = with_text_columns(records).persist(StorageLevel.MEMORY_AND_DISK)
            df = term_counts(docs, RECORD_KEY, hash_bits).groupBy("bucket").agg(
                F.count(F.lit(1)).alias("doc_freq"))
            n = docs.agg(F.count(F.lit(1)).alias("doc_freq")).select(F.lit(-1).alias("bucket"), "doc_freq")
            commit(df.unionByName(n), f"{state}/doc_freq", epoch_id)
            docs.unpersist()

    run_available(stream, process, f"{state}/checkpoint", **trigger)


def running_doc_frequency(spark: SparkSession, state: str) -> DataFrame:
    """``(bucket, doc_freq, n_docs)`` over all committed epochs (bucket -1 carries the document count)."""
    parts = read_committed(spark, f"{state}/doc_freq", "bucket int, doc_freq long")
    totals = parts.groupBy("bucket").agg(F.sum("doc_freq").alias("doc_freq"))
    n_docs = totals.where(F.col("bucket") == -1).agg(F.sum("doc_freq")).first()[0] or 0
    return totals.where(F.col("bucket") >= 0).select(
        F.col("bucket").cast("int"), F.col("doc_freq").cast("long"), F.lit(int(n_docs)).cast("long").alias("n_docs"))
