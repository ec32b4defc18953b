"""Streaming clustering of decoded mail in a frozen ten-dimensional space by the warm-started k-means."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spamflow.operators import kmeans
from spamflow.operators.clusterers import STOP_SHIFT, WarmKMeans
from spamflow.session import path_exists
from spamflow.sources.tables import stream_folder
from spamflow.streaming import learners
from spamflow.streaming.ledger import commit, read_committed, run_available
from spamflow.streaming.mail import RECORD_KEY, decode_new_batches

MODEL = "CustomKMeans"
POINT_SCHEMA = "batch_seq long, received_at timestamp, line_id long, position int, label int, coords array<double>"
#: Batches of reduced records that a task reads at most: they are much smaller than the features of other models.
JOB_BATCHES = 20_000
LOG_ENTRY = "rounds int, shift double, inertia double, centroids array<array<double>>"


class SettlingKMeans(WarmKMeans):
    """Learns from no further batch once a batch has moved its centroids by less than ``STOP_SHIFT``."""

    settled = False

    def learn(self, rows) -> dict | None:
        if self.settled:
            return None
        log = super().learn(rows)
        self.settled = bool(log) and log["shift"] is not None and log["shift"] < STOP_SHIFT
        return log

    def parts(self) -> dict[str, np.ndarray]:
        return super().parts() | {"settled": np.array([self.settled], float)}

    def restore(self, parts: dict[str, np.ndarray]) -> None:
        super().restore(parts)
        self.settled = bool(parts["settled"][0])


def train_clusterer(stream: DataFrame, state: str, features: learners.MailFeatures, **options) -> None:
    """Update two centroids once per new train batch; log each batch's shift, inertia and centroids."""
    learners.train_models(stream, state, [MODEL], features, labelled=False, **options)


def training_log(spark: SparkSession, state: str) -> DataFrame:
    return learners.training_log(spark, state, MODEL, LOG_ENTRY)


def final_parts(spark: SparkSession, state: str) -> dict[str, dict[str, np.ndarray]]:
    return learners.model_parts(learners.latest_models(spark, state))


def final_centroids(spark: SparkSession, state: str) -> np.ndarray:
    return final_parts(spark, state)[MODEL]["centroids"]


def assign_clusters(stream: DataFrame, state: str, features: learners.MailFeatures, centroids: np.ndarray, **trigger) -> None:
    """Append reduced coordinates, nearest frozen centroid and true label for every new record."""
    spark = stream.sparkSession

    def process(batch: DataFrame, epoch_id: int) -> None:
        with decode_new_batches(spark, batch, state, epoch_id) as (_, records):
            pts = kmeans.assign(features.rows(records, RECORD_KEY), centroids)
            commit(pts.select("batch_seq", "position", "coords", "cluster", "label"), f"{state}/points", epoch_id)

    run_available(stream, process, f"{state}/checkpoint", **trigger)


def assigned_points(spark: SparkSession, state: str) -> DataFrame:
    rows = read_committed(spark, f"{state}/points",
                          "batch_seq long, position int, coords array<double>, cluster int, label int")
    return rows.select("batch_seq", "position", "coords", "cluster", "label")


def land_points(stream: DataFrame, state: str, features: learners.MailFeatures) -> None:
    """Decode and reduce the records of each new batch once, in ``points``, to be replayed from there."""
    spark = stream.sparkSession

    def process(batch: DataFrame, epoch_id: int) -> None:
        with decode_new_batches(spark, batch, state, epoch_id, tuple(learners.ARRIVAL)) as (_, records):
            commit(features.rows(records, ["batch_seq", *learners.ARRIVAL, "position"]), f"{state}/points", epoch_id)

    run_available(stream, process, f"{state}/checkpoint")


def converge(make_stream, spark: SparkSession, state: str, features: learners.MailFeatures, max_epochs: int) -> DataFrame:
    """Replay a stream until a batch's shift is below ``STOP_SHIFT`` or ``max_epochs`` passes are over.

    The mail is decoded and reduced once; each pass streams the reduced records, with a checkpoint of its own, and begins
    with the centroids of the pass before.  No batch is learned from after the first one that settles.
    """
    land_points(make_stream(), f"{state}/landed", features)
    logs, parts = None, None
    for epoch in range(max_epochs):
        own = f"{state}/epoch-{epoch}"

        def process(batch: DataFrame, epoch_id: int, own=own, start=parts) -> None:
            lines = batch.select("batch_seq", *learners.ARRIVAL).distinct()
            learners.learn_epoch(learners.in_pieces(batch, lines, JOB_BATCHES), own, epoch_id, [MODEL], features.width,
                                 lambda name, width: SettlingKMeans(), start)

        if path_exists(spark, f"{state}/landed/points"):
            points = stream_folder(spark, f"{state}/landed/points/epoch_id=*", T._parse_datatype_string(POINT_SCHEMA))
            run_available(points, process, f"{own}/checkpoint")
        log = training_log(spark, own).withColumn("epoch", F.lit(epoch))
        logs, parts = log if logs is None else logs.unionByName(log), final_parts(spark, own) or parts
        if parts and parts[MODEL]["settled"][0]:
            break
    return logs.select("epoch", "batch_seq", "rounds", "shift", "inertia", "centroids")
