"""Multinomial naive Bayes over sparse example rows, trainable batch by batch.

The model is its sufficient statistics: examples per class and summed feature
values per (class, feature).  Both are additive, so updating with batches in
any order or grouping gives the same model, and a streaming job can keep them
as a small versioned table.  Parameters:

* ``log_prior[c] = ln(n_c / n)`` (no smoothing),
* ``log_theta[c, j] = ln((S[c, j] + 1) / (sum_j S[c, j] + d))`` with ``d`` the width.

A row scores ``log_prior[c] + sum_j x_j log_theta[c, j]``; the larger score
wins and a tie goes to class 0.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spamflow.functions.vectors import dot_product
from spamflow.operators.features import maybe_broadcast

CLASSES = (0, 1)
STATS_SCHEMA = "label double, index int, total double"
COUNTS_SCHEMA = "label double, n long"


@dataclass
class NaiveBayesModel:
    width: int
    class_counts: DataFrame   # label double, n long
    feature_sums: DataFrame   # label double, index int, total double (non-zero sums)

    @staticmethod
    def empty(spark: SparkSession, width: int) -> "NaiveBayesModel":
        return NaiveBayesModel(width, spark.createDataFrame([], COUNTS_SCHEMA),
                               spark.createDataFrame([], STATS_SCHEMA))

    # -- training -------------------------------------------------------------
    @staticmethod
    def batch_statistics(examples: DataFrame, entries: DataFrame, id_col: str = "msg_id",
                         label_col: str = "label", by: list[str] | None = None):
        """Class counts and feature sums of a set of examples (optionally per ``by`` keys)."""
        by = by or []
        counts = examples.groupBy(*by, F.col(label_col).cast("double").alias("label")).agg(
            F.count(F.lit(1)).alias("n"))
        sums = entries.groupBy(*by, F.col(label_col).cast("double").alias("label"), "index").agg(
            F.sum("value").alias("total"))
        return counts, sums

    def partial_fit(self, examples: DataFrame, entries: DataFrame, label_col: str = "label") -> "NaiveBayesModel":
        """A new model that has also seen this batch."""
        counts, sums = self.batch_statistics(examples, entries, label_col=label_col)
        return NaiveBayesModel(
            self.width,
            self.class_counts.unionByName(counts).groupBy("label").agg(F.sum("n").alias("n")),
            self.feature_sums.unionByName(sums).groupBy("label", "index").agg(F.sum("total").alias("total")))

    @staticmethod
    def fit(examples: DataFrame, entries: DataFrame, width: int, label_col: str = "label") -> "NaiveBayesModel":
        counts, sums = NaiveBayesModel.batch_statistics(examples, entries, label_col=label_col)
        return NaiveBayesModel(width, counts, sums)

    @staticmethod
    def fit_in_batches(examples: DataFrame, entries: DataFrame, width: int, batch_size: int,
                       ordinal_col: str = "ordinal", label_col: str = "label") -> "NaiveBayesModel":
        """Fold one update per batch of ``batch_size`` consecutive examples into the model.

        Examples and entries carry their ordinal, so each row's batch is
        ``ordinal div batch_size``.  Every batch's update (its class counts and
        feature sums) is computed in one parallel aggregation keyed by batch;
        the updates are then summed, which is what applying them one after
        another yields.
        """
        batch = F.floor(F.col(ordinal_col) / batch_size).alias("_batch")
        counts, sums = NaiveBayesModel.batch_statistics(examples.withColumn("_batch", batch),
                                                        entries.withColumn("_batch", batch),
                                                        label_col=label_col, by=["_batch"])
        return NaiveBayesModel(
            width,
            counts.groupBy("label").agg(F.sum("n").alias("n")),
            sums.groupBy("label", "index").agg(F.sum("total").alias("total")))

    # -- parameters -----------------------------------------------------------
    def _scalars(self):
        """Per-class example counts and feature totals (four numbers) on the driver."""
        counts = {float(r["label"]): int(r["n"]) for r in self.class_counts.collect()}
        totals = {float(r["label"]): float(r["t"] or 0.0)
                  for r in self.feature_sums.groupBy("label").agg(F.sum("total").alias("t")).collect()}
        n = sum(counts.get(float(c), 0) for c in CLASSES)
        priors = {}
        for c in CLASSES:
            nc = counts.get(float(c), 0)
            priors[c] = math.log(nc / n) if nc > 0 else float("-inf")
        return priors, {c: totals.get(float(c), 0.0) for c in CLASSES}

    def theta_table(self, priors_totals=None) -> DataFrame:
        """Dense ``(index, theta0, theta1)`` over all ``width`` features."""
        spark = self.feature_sums.sparkSession
        _, totals = priors_totals or self._scalars()
        idx = spark.range(self.width).select(F.col("id").cast("int").alias("index"))
        sums = (self.feature_sums.groupBy("index").pivot("label", [0.0, 1.0]).agg(F.first("total"))
                .withColumnRenamed("0.0", "s0").withColumnRenamed("1.0", "s1"))
        denom = {c: totals[c] + self.width for c in CLASSES}
        return (idx.join(sums, "index", "left").select(
            "index",
            F.log((F.coalesce(F.col("s0"), F.lit(0.0)) + 1.0) / F.lit(denom[0])).alias("theta0"),
            F.log((F.coalesce(F.col("s1"), F.lit(0.0)) + 1.0) / F.lit(denom[1])).alias("theta1")))

    def parameters(self) -> DataFrame:
        """``(label, index, log_prior, log_theta)`` for both classes and every feature."""
        return self.freeze().parameter_rows()

    def freeze(self) -> "FrozenNaiveBayes":
        """The scoring form: dense ``(index, theta0, theta1)`` and the two log priors.

        The statistics (at most two rows per feature) are materialised once, so
        the driver-side scalars and the parameter table share one computation.
        """
        self.class_counts = self.class_counts.persist()
        self.feature_sums = self.feature_sums.persist()
        priors, totals = self._scalars()
        return FrozenNaiveBayes(self.width, priors[0], priors[1], self.theta_table((priors, totals)))

    def predict(self, examples: DataFrame, entries: DataFrame, id_col: str = "msg_id") -> DataFrame:
        """``examples`` columns plus ``score0``, ``score1`` and ``prediction`` (0.0 or 1.0)."""
        return self.freeze().predict(examples, entries, id_col)


@dataclass
class FrozenNaiveBayes:
    """A fitted naive Bayes model as a parameter table, ready to score or save."""

    width: int
    log_prior0: float
    log_prior1: float
    theta: DataFrame          # index int, theta0 double, theta1 double

    def predict(self, examples: DataFrame, entries: DataFrame, id_col="msg_id") -> DataFrame:
        """Score rows: ``log_prior[c] + sum_j x_j log_theta[c, j]``; larger wins, 0 on a tie.

        The parameter table has ``width`` rows, so it is broadcast when that
        bound is small; the per-row sums then need one shuffle keyed by row id.
        """
        ids = [id_col] if isinstance(id_col, str) else list(id_col)
        theta = maybe_broadcast(self.theta, self.width)
        scores = (entries.select(*ids, "index", "value").join(theta, "index")
                  .groupBy(*ids).agg(F.sum(F.col("value") * F.col("theta0")).alias("_s0"),
                                     F.sum(F.col("value") * F.col("theta1")).alias("_s1")))
        out = (examples.join(scores, ids, "left")
               .withColumn("score0", F.lit(self.log_prior0) + F.coalesce(F.col("_s0"), F.lit(0.0)))
               .withColumn("score1", F.lit(self.log_prior1) + F.coalesce(F.col("_s1"), F.lit(0.0)))
               .drop("_s0", "_s1"))
        return out.withColumn("prediction", F.when(F.col("score1") > F.col("score0"), 1.0).otherwise(0.0))

    def margins(self, rows: DataFrame, length_col: str = "length") -> DataFrame:
        """Add ``margin``, score 1 minus score 0, to rows with the arrays ``indices, values`` and a length as last feature.

        Terms are added in the order of their indices, so equal features give equal margins.  The ``width`` weights travel
        as one literal.
        """
        weights = [0.0] * self.width
        for row in self.theta.collect():
            weights[row["index"]] = row["theta1"] - row["theta0"]
        prior = self.log_prior1 - self.log_prior0
        start = F.lit(0.0 if math.isnan(prior) else prior) + F.col(length_col) * F.lit(weights[-1])
        return rows.withColumn("margin", dot_product(weights, start))

    def parameter_rows(self) -> DataFrame:
        rows = [self.theta.select(F.lit(float(c)).alias("label"), "index",
                                  F.lit(p).alias("log_prior"), F.col(f"theta{c}").alias("log_theta"))
                for c, p in ((0, self.log_prior0), (1, self.log_prior1))]
        return rows[0].unionByName(rows[1])

    @staticmethod
    def from_parameter_rows(params: DataFrame, width: int) -> "FrozenNaiveBayes":
        priors = {float(r["label"]): float(r["log_prior"])
                  for r in params.groupBy("label").agg(F.first("log_prior").alias("log_prior")).collect()}
        theta = (params.groupBy("index").pivot("label", [0.0, 1.0]).agg(F.first("log_theta"))
                 .withColumnRenamed("0.0", "theta0").withColumnRenamed("1.0", "theta1"))
        return FrozenNaiveBayes(width, priors.get(0.0, float("-inf")), priors.get(1.0, float("-inf")), theta)

