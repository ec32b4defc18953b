"""Hashed TF-IDF example tables.

A message becomes rows ``(msg_id, index, value)``: TF-IDF weights in
``2**hash_bits`` buckets, then the raw body length at position ``2**hash_bits``.
The idf is fitted once on a chosen fit set and then frozen, so features of
different batches are comparable.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spamflow.functions import text
from spamflow.functions.vectors import hashed_counts, number_list

DEFAULT_HASH_BITS = 14
# Parameter tables up to this many rows are broadcast to every task.
BROADCAST_ROW_LIMIT = 1 << 21


def maybe_broadcast(df: DataFrame, bound_rows: int) -> DataFrame:
    """Broadcast a table whose row count is known to be at most ``bound_rows``."""
    return F.broadcast(df) if bound_rows <= BROADCAST_ROW_LIMIT else df


def with_text_columns(messages: DataFrame, subject="subject", body="body") -> DataFrame:
    """Append ``tokens`` (default token pipeline) and ``length`` (body code points)."""
    return (messages.withColumn("tokens", text.filtered_tokens(subject, body))
                    .withColumn("length", text.body_length(body)))


def term_counts(messages: DataFrame, id_cols: list[str], hash_bits: int = DEFAULT_HASH_BITS,
                tokens_col: str = "tokens") -> DataFrame:
    """``id_cols + [bucket, count]``: hashed term counts of each message's tokens."""
    return hashed_counts(messages, id_cols, tokens_col, 1 << hash_bits)


@dataclass
class IdfModel:
    """Frozen inverse document frequencies: ``idf = ln((N + 1) / (df + 1))``."""

    hash_bits: int
    n_docs: int
    doc_freq: DataFrame  # bucket int, doc_freq long (buckets with df > 0 only)

    @property
    def num_features(self) -> int:
        return 1 << self.hash_bits

    @staticmethod
    def fit(messages: DataFrame, hash_bits: int = DEFAULT_HASH_BITS) -> IdfModel:
        """Fit on all ``messages`` with ``tokens``; only counts of buckets are shuffled."""
        doc_freq = term_counts(messages, [], hash_bits).groupBy("bucket").agg(F.count(F.lit(1)).alias("doc_freq"))
        return IdfModel(hash_bits, messages.count(), doc_freq)

    def idf_table(self) -> DataFrame:
        """``(bucket, idf)`` for every bucket seen in the fit set."""
        return self.doc_freq.select(
            "bucket", F.log(F.lit(float(self.n_docs + 1)) / (F.col("doc_freq") + 1)).alias("idf"))

    def weigh(self, counts: DataFrame, keep: list[str]) -> DataFrame:
        """Turn ``keep + [bucket, count]`` rows into ``keep + [index, value]`` TF-IDF rows.

        Buckets the fit set never saw get ``ln(N + 1)``; zero weights are dropped.
        """
        table = maybe_broadcast(self.doc_freq, self.num_features)
        unseen_idf = math.log(self.n_docs + 1.0)
        weighted = (counts.join(table, "bucket", "left")
                    .select(*keep, F.col("bucket").alias("index"),
                            (F.col("count") * F.when(F.col("doc_freq").isNull(), F.lit(unseen_idf))
                             .otherwise(F.log(F.lit(float(self.n_docs + 1)) / (F.col("doc_freq") + 1))))
                            .alias("value")))
        return weighted.where(F.col("value") != 0.0)

    def weigh_rows(self, messages: DataFrame, tokens_col: str = "tokens") -> DataFrame:
        """Add each message's TF-IDF as the arrays ``indices`` (ascending) and ``values``, without any shuffle.

        The weights of all buckets, a fixed number, travel as one literal.
        """
        weights = [math.log(self.n_docs + 1.0)] * self.num_features
        for row in self.doc_freq.collect():
            weights[row["bucket"]] = math.log((self.n_docs + 1.0) / (row["doc_freq"] + 1.0))
        weight = number_list(weights)
        hashed = HashingTF(inputCol=tokens_col, outputCol="_tf", numFeatures=self.num_features).transform(messages)
        return hashed.withColumn("_tf", F.unwrap_udt("_tf")).withColumn("indices", F.col("_tf.indices")).withColumn(
            "values", F.zip_with("_tf.values", "indices", lambda n, i: n * F.get(weight, i))).drop("_tf")


def fit_idf(counts: DataFrame, fit_ids: DataFrame, id_col: str, n_docs: int | None = None,
            hash_bits: int = DEFAULT_HASH_BITS) -> IdfModel:
    """Fit document frequencies on the documents listed in ``fit_ids``.

    ``counts`` holds one row per (document, bucket), so a bucket's document
    frequency is a plain row count after restricting to the fit set.
    """
    fit_counts = counts.join(fit_ids.select(id_col), id_col, "left_semi")
    doc_freq = fit_counts.groupBy("bucket").agg(F.count(F.lit(1)).alias("doc_freq"))
    if n_docs is None:
        n_docs = fit_ids.count()
    return IdfModel(hash_bits, int(n_docs), doc_freq)


def length_entries(messages: DataFrame, keep: list[str], position: int, length_col: str = "length") -> DataFrame:
    """The body length as one feature row at ``position`` (absent when 0)."""
    return (messages.select(*keep, F.lit(position).cast("int").alias("index"),
                            F.col(length_col).cast("double").alias("value"))
                    .where(F.col("value") != 0.0))


@dataclass
class ExampleTable:
    """Labelled examples as sparse rows, with the fitted featuriser that produced them."""

    examples: DataFrame   # id, split, label, length (one row per message)
    entries: DataFrame    # id, label, index, value (non-zero features)
    idf: IdfModel
    width: int            # vector width: buckets + 1


def build_examples(messages: DataFrame, hash_bits: int = DEFAULT_HASH_BITS, id_col: str = "msg_id",
                   fit_split: str = "train", split_col: str = "split",
                   label_col: str = "label", with_ordinal: bool = False,
                   cache_entries: bool = True) -> ExampleTable:
    """Default example table: TF-IDF of subject and body plus raw body length.

    ``messages`` must carry ``id_col``, ``split_col``, ``label_col``,
    ``tokens`` and ``length``; the idf is fitted on rows of ``fit_split``.
    Entries carry the split, so selecting a split or the fit set is a filter
    rather than a join against the message list.  With ``with_ordinal`` every
    message and entry also carries ``ordinal``, its 0-based rank by id within
    its split, so batches of any size are ``ordinal div size`` without a join.
    ``cache_entries`` keeps the feature rows for jobs that read them several times.
    """
    from spamflow.operators.batching import sequence_numbers

    base = messages.select(id_col, split_col, label_col, "tokens", "length")
    keys = [id_col, split_col, label_col]
    if with_ordinal:
        base = sequence_numbers(base, [split_col], id_col)
        keys.append("ordinal")
    base = base.persist(StorageLevel.MEMORY_AND_DISK)
    counts = term_counts(base, keys, hash_bits).persist(StorageLevel.MEMORY_AND_DISK)
    doc_freq = counts.where(F.col(split_col) == fit_split).groupBy("bucket").agg(
        F.count(F.lit(1)).alias("doc_freq"))
    n_docs = base.where(F.col(split_col) == fit_split).count()
    idf = IdfModel(hash_bits, int(n_docs), doc_freq)
    width = (1 << hash_bits) + 1
    entries = idf.weigh(counts, keys).unionByName(length_entries(base, keys, 1 << hash_bits))
    if cache_entries:
        entries = entries.persist(StorageLevel.MEMORY_AND_DISK)
    examples = base.select(*keys, "length")
    return ExampleTable(examples, entries, idf, width)


def labelled_messages(corpus: DataFrame) -> DataFrame:
    """Rows whose label text is exactly 'ham' or 'spam', with numeric ``label`` and text columns."""
    labelled = corpus.withColumn("label", text.label_value("label_text")).where(F.col("label").isNotNull())
    return with_text_columns(labelled)


def apply_featuriser(messages: DataFrame, idf: IdfModel, id_col="msg_id",
                     label_col: str = "label") -> tuple[DataFrame, DataFrame]:
    """Featurise messages (with ``tokens`` and ``length``) using a frozen idf.

    ``id_col`` is one key column or a list of them.  Returns ``(examples,
    entries)`` shaped like those of :func:`build_examples`.
    """
    ids = [id_col] if isinstance(id_col, str) else list(id_col)
    base = messages.select(*ids, label_col, "tokens", "length")
    counts = term_counts(base, [*ids, label_col], idf.hash_bits)
    entries = idf.weigh(counts, [*ids, label_col]).unionByName(
        length_entries(base, [*ids, label_col], idf.num_features))
    return base.select(*ids, label_col, "length"), entries
