"""How the idf scope changes a streamed naive Bayes filter.

The mail stream's first arrivals are decoded and the filter is trained over
the train-source batches in ``batch_seq`` order with three idf scopes:

* ``frozen``: one idf over all train records, used for every batch and for scoring;
* ``running``: each batch weighted by the idf of all batches up to and including it;
  scoring uses the idf of all train batches;
* ``batch``: each batch weighted by an idf fitted on that batch alone, and each
  test batch by its own idf (refitting on every batch, test batches included).

Term counts are computed once; each scope is a join of the counts with a
``(batch, bucket)`` idf table, whose size is bounded by buckets times batches.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spamflow.functions import metrics, text
from spamflow.operators.features import DEFAULT_HASH_BITS, IdfModel, term_counts, with_text_columns
from spamflow.operators.naive_bayes import NaiveBayesModel
from spamflow.sources import envelopes
from spamflow.sources.tables import MAIL_STREAM, read_table
from spamflow.streaming.ledger import first_arrivals

KEY = ["source", "batch_seq", "position"]


def _records(spark: SparkSession, root: str) -> DataFrame:
    lines = read_table(spark, root, MAIL_STREAM).select("line_id", "source", "batch_seq", "received_at", "value")
    firsts = first_arrivals(lines, ["source", "batch_seq"])
    records, _ = envelopes.decode_mail_envelopes(firsts, ["source", "batch_seq"])
    labelled = records.withColumn("label", text.label_value("label_text")).where(F.col("label").isNotNull())
    return with_text_columns(labelled)


def _idf(df_col, n_col):
    return F.log((F.col(n_col) + 1.0) / (F.col(df_col) + 1.0))


def idf_scope_comparison(spark: SparkSession, root: str, hash_bits: int = DEFAULT_HASH_BITS) -> DataFrame:
    """Held-out accuracy and F1 of the streamed filter under frozen, running and per-batch idf."""
    recs = _records(spark, root).persist(StorageLevel.MEMORY_AND_DISK)
    counts = term_counts(recs, [*KEY, "label"], hash_bits).persist(StorageLevel.MEMORY_AND_DISK)
    width = (1 << hash_bits) + 1
    docs = recs.groupBy("source", "batch_seq").agg(F.count(F.lit(1)).alias("n_b"))
    df_b = counts.groupBy("source", "batch_seq", "bucket").agg(F.count(F.lit(1)).alias("df_b"))

    train_docs = docs.where(F.col("source") == "train")
    order = Window.orderBy("batch_seq").rowsBetween(Window.unboundedPreceding, 0)
    running_n = train_docs.select("batch_seq", F.sum("n_b").over(order).alias("n_run"))
    by_bucket = Window.partitionBy("bucket").orderBy("batch_seq").rowsBetween(Window.unboundedPreceding, 0)
    train_df = df_b.where(F.col("source") == "train")
    running = (train_df.select("batch_seq", "bucket", F.sum("df_b").over(by_bucket).alias("df_run"))
               .join(running_n, "batch_seq").select("batch_seq", "bucket", _idf("df_run", "n_run").alias("idf")))
    n_all = train_docs.agg(F.sum("n_b")).first()[0] or 0
    frozen = IdfModel(hash_bits, int(n_all),
                      train_df.groupBy("bucket").agg(F.sum("df_b").alias("doc_freq")))
    per_batch = df_b.join(docs, ["source", "batch_seq"]).select("source", "batch_seq", "bucket",
                                                              _idf("df_b", "n_b").alias("idf"))

    train_counts = counts.where(F.col("source") == "train")
    test_counts = counts.where(F.col("source") == "test")
    examples = recs.select(*KEY, "label", "length")
    train_ex = examples.where(F.col("source") == "train")
    test_ex = examples.where(F.col("source") == "test")
    length_rows = train_ex.where(F.col("length") > 0).select(
        "label", F.lit(width - 1).alias("index"), F.col("length").cast("double").alias("value"))

    def weigh(c: DataFrame, idf: DataFrame, keys: list[str]) -> DataFrame:
        return c.join(idf, keys).select(*KEY, "label", F.col("bucket").alias("index"),
                                        (F.col("count") * F.col("idf")).alias("value")).where(F.col("value") != 0.0)

    def test_entries(weighted: DataFrame) -> DataFrame:
        lengths = test_ex.where(F.col("length") > 0).select(
            *KEY, "label", F.lit(width - 1).alias("index"), F.col("length").cast("double").alias("value"))
        return weighted.unionByName(lengths)

    def weigh_frozen(c: DataFrame) -> DataFrame:
        """Weights by the idf of all train records; buckets it never saw get ln(N + 1)."""
        return frozen.weigh(c, [*KEY, "label"])

    scopes = {
        "frozen": (weigh_frozen(train_counts), weigh_frozen(test_counts)),
        "running": (weigh(train_counts, running, ["batch_seq", "bucket"]), weigh_frozen(test_counts)),
        "batch": (weigh(train_counts, per_batch, ["source", "batch_seq", "bucket"]),
                  weigh(test_counts, per_batch, ["source", "batch_seq", "bucket"])),
    }
    out = None
    for scope, (train_w, test_w) in scopes.items():
        sums = train_w.groupBy("label", "index").agg(F.sum("value").alias("total")).unionByName(
            length_rows.groupBy("label", "index").agg(F.sum("value").alias("total")))
        counts_c = train_ex.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
        model = NaiveBayesModel(width, counts_c, sums)
        scored = model.predict(test_ex.select(*KEY, "label"), test_entries(test_w), KEY)
        row = scored.agg(F.count(F.lit(1)).alias("n"), *metrics.confusion_cells("label", "prediction"))
        row = row.withColumn("accuracy", metrics.accuracy()).withColumn(
            "f1", metrics.f1(metrics.precision(), metrics.recall())).withColumn("idf_scope", F.lit(scope))
        out = row if out is None else out.unionByName(row)
    return out.select("idf_scope", F.col("n").cast("long"), "accuracy", "f1")
