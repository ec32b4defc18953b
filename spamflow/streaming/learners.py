"""Any classifier or clusterer on the mail stream: trained, saved, loaded again and tested.

Models are versioned state.  Each micro-batch reads the models of the latest earlier epoch, lets them learn from its new
producer batches one after another in the order of their arrival, and commits them under its own epoch, so a repeated
epoch starts from the same models and no batch counts twice.  State folder: see :mod:`spamflow.streaming.mail`, plus::

    learned/epoch_id=n      log entries of batches and the models after epoch n
    steps/n                 the same for each job of an epoch that takes several
    predictions/epoch_id=n  what loaded models say of each record
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spamflow.functions import text
from spamflow.operators import batching, incremental, reduce, sgd
from spamflow.operators.clusterers import CLUSTERERS
from spamflow.operators.embeddings import WordVectors
from spamflow.operators.features import IdfModel, with_text_columns
from spamflow.session import ensure_workers_can_import
from spamflow.sources import model_store
from spamflow.streaming.ledger import commit, read_committed, run_available
from spamflow.streaming.mail import RECORD_KEY, decode_new_batches

LEARNED_SCHEMA = f"model string, batch_seq long, {incremental.LEARNED_COLUMNS}"
PREDICTION_SCHEMA = ("source string, batch_seq long, position int, label int, coords array<double>, prediction int, "
                     "model string")
SEED = 5
#: Producer batches that a task reads at most; the models of a longer micro-batch pass from job to job.
JOB_BATCHES = 2_000
ARRIVAL = ["received_at", "line_id"]


@dataclass
class MailFeatures:
    """Frozen features: TF-IDF of a record's text, or its coordinates if there is a ``basis`` (buckets x dimensions)."""

    idf: IdfModel
    basis: np.ndarray | None = None
    featuriser = "tf"

    @property
    def width(self) -> int:
        return self.idf.num_features + 1

    def rows(self, records: DataFrame, keep: list[str]) -> DataFrame:
        """``keep``, ``label`` (0, 1 or NULL) and ``indices, values`` or ``coords`` of decoded records; no shuffle."""
        docs = with_text_columns(records.withColumn("label", text.label_value("label_text").cast("int")))
        weighed = self.idf.weigh_rows(docs)
        if self.basis is not None:
            return reduce.project_rows(weighed, self.basis, [*keep, "label"])
        return sgd.unit_rows(weighed, self.idf.num_features).select(*keep, "label", "indices", "values")

    def tables(self, spark: SparkSession) -> dict[str, DataFrame]:
        basis = {} if self.basis is None else {"basis": spark.createDataFrame(
            incremental.part_rows({"basis": self.basis}), incremental.PART_COLUMNS)}
        return {"featuriser": self.idf.doc_freq, **basis}

    def meta(self) -> dict:
        return {"hash_bits": self.idf.hash_bits, "n_docs": self.idf.n_docs}

    @staticmethod
    def load(tables: dict[str, DataFrame], meta: dict) -> MailFeatures:
        basis = incremental.parts_from(tables["basis"].toPandas())["basis"] if "basis" in tables else None
        return MailFeatures(IdfModel(int(meta["hash_bits"]), int(meta["n_docs"]), tables["featuriser"]), basis)


@dataclass
class MailVectors:
    """Frozen features: the average of fixed word vectors over a record's whitespace tokens."""

    words: WordVectors
    featuriser = "word2vec"

    @property
    def width(self) -> int:
        return self.words.dims

    def rows(self, records: DataFrame, keep: list[str]) -> DataFrame:
        """``keep``, ``label`` (0, 1 or NULL), ``indices`` and ``values`` of decoded records."""
        docs = records.withColumns({"label": text.label_value("label_text").cast("int"),
                                    "tokens": text.whitespace_tokens(text.message_text())})
        every = F.array(*map(F.lit, range(self.width))).alias("indices")
        return self.words.embed(docs, [*keep, "label"]).select(*keep, "label", every, F.col("embedding").alias("values"))

    def tables(self, spark: SparkSession) -> dict[str, DataFrame]:
        return {"vectors": self.words.table}

    def meta(self) -> dict:
        return {"dims": self.words.dims}

    @staticmethod
    def load(tables: dict[str, DataFrame], meta: dict) -> MailVectors:
        return MailVectors(WordVectors(tables["vectors"], int(meta["dims"])))


FEATURES = {kind.featuriser: kind for kind in (MailFeatures, MailVectors)}


def new_model(name: str, width: int):
    """An untrained model by its name; the names are those of the model store but for naive Bayes."""
    return CLUSTERERS[name]() if name in CLUSTERERS else incremental.classifier(name, width)


def latest_models(spark: SparkSession, state: str, before_epoch: int | None = None) -> DataFrame | None:
    """The stored arrays of all models after the latest epoch (before ``before_epoch``) that trained any."""
    parts = read_committed(spark, f"{state}/learned", LEARNED_SCHEMA, before_epoch).where(F.col("part").isNotNull())
    latest = parts.agg(F.max("epoch_id")).first()[0]
    return None if latest is None else parts.where(F.col("epoch_id") == latest)


def model_parts(rows: DataFrame | None) -> dict[str, dict[str, np.ndarray]]:
    """The arrays of each model by its name."""
    if rows is None:
        return {}
    return {name: incremental.parts_from(own) for name, own in rows.select("model", "part", "shape", "block", "values").toPandas().groupby("model")}


def in_pieces(records: DataFrame, lines: DataFrame, most: int | None = None) -> list[DataFrame]:
    """``records`` cut by the arrival of their ``lines`` into parts of at most ``most`` (``JOB_BATCHES``) lines, in order."""
    most = most or JOB_BATCHES
    if lines.count() <= most:
        return [records]
    arrival = F.struct(F.unix_micros("received_at").alias("at"), F.col("line_id").alias("line"))
    numbered = batching.sequence_numbers(lines.select(arrival.alias("arrival")), [], "arrival")
    first = numbered.where((F.col("ordinal") % most == 0) & (F.col("ordinal") > 0)).select("ordinal", "arrival")
    cuts = [F.struct(F.lit(r.arrival["at"]).cast("long").alias("at"), F.lit(r.arrival["line"]).cast("long").alias("line"))
            for r in first.orderBy("ordinal").collect()]
    pieces = []
    for cut in cuts:
        pieces.append(records.where(arrival < cut) if not pieces else records.where((arrival >= last) & (arrival < cut)))
        last = cut
    return [*pieces, records.where(arrival >= last)]


def learn_epoch(pieces: list[DataFrame], state: str, epoch_id: int, names: list[str], width: int, make=new_model,
                start: dict | None = None) -> None:
    """Let every named model learn from ``pieces`` of feature rows, one after another, and commit logs and models."""
    spark = pieces[0].sparkSession
    key = F.md5(F.concat_ws(":", F.lit(SEED), "batch_seq", "position"))
    parts = model_parts(latest_models(spark, state, epoch_id)) or start or {}

    def learned(rows: DataFrame) -> DataFrame:
        held = spark.sparkContext.broadcast(parts)

        def begin(chain: tuple):
            model = make(chain[0], width)
            if chain[0] in held.value:
                model.restore(held.value[chain[0]])
            return model

        rows = rows.withColumn("_key", key).withColumn("model", F.explode(F.array(*map(F.lit, names))))
        return incremental.learn_in_order(rows, ["model"], "batch_seq", [*ARRIVAL, "_key"], begin)

    if len(pieces) == 1:
        commit(learned(pieces[0]), f"{state}/learned", epoch_id)
        return
    steps, kept = f"{state}/steps/{epoch_id}", F.col("log").isNotNull()
    latest: dict[str, int] = {}
    for number, rows in enumerate(pieces):
        commit(learned(rows), steps, number)
        done = spark.read.schema(LEARNED_SCHEMA).parquet(f"{steps}/epoch_id={number}")
        news = model_parts(done.where(F.col("part").isNotNull()))
        parts, latest = parts | news, latest | dict.fromkeys(news, number)
    for name, number in latest.items():
        kept |= (F.col("model") == name) & (F.col("epoch_id") == number)
    every = read_committed(spark, steps, LEARNED_SCHEMA).where(F.col("epoch_id") < len(pieces))
    commit(every.where(kept).drop("epoch_id"), f"{state}/learned", epoch_id)


def train_models(stream: DataFrame, state: str, names: list[str], features: MailFeatures | MailVectors, labelled: bool = True,
                 make=new_model, start: dict | None = None, **trigger) -> None:
    """Update every named model once per new batch, with its records in a seeded order.

    Only records labelled exactly ham or spam count if ``labelled``.  Models begin untrained or with the arrays in ``start``.
    """
    spark = stream.sparkSession

    def process(batch: DataFrame, epoch_id: int) -> None:
        with decode_new_batches(spark, batch, state, epoch_id, tuple(ARRIVAL)) as (lines, records):
            records = records.where(text.label_value("label_text").isNotNull()) if labelled else records
            pieces = [features.rows(piece, ["batch_seq", *ARRIVAL, "position"]) for piece in in_pieces(records, lines)]
            learn_epoch(pieces, state, epoch_id, names, features.width, make, start)

    run_available(stream, process, f"{state}/checkpoint", **trigger)


def training_log(spark: SparkSession, state: str, model: str, entry: str) -> DataFrame:
    """``batch_seq`` and the fields of ``entry`` for each batch from which the model logged something."""
    rows = read_committed(spark, f"{state}/learned", LEARNED_SCHEMA).where((F.col("model") == model) & F.col("log").isNotNull())
    return rows.select("batch_seq", F.from_json("log", entry).alias("_log")).select("batch_seq", "_log.*")


def save_models(spark: SparkSession, state: str, names: list[str], features: MailFeatures | MailVectors,
                model_root: str) -> None:
    """Save each trained model with its features under its own name; a model that saw no batch is saved untrained."""
    trained = latest_models(spark, state)
    for name in names:
        params = None if trained is None else trained.where(F.col("model") == name).select("part", "shape", "block", "values")
        if params is None:
            params = spark.createDataFrame(incremental.part_rows(new_model(name, features.width).parts()), incremental.PART_COLUMNS)
        model_store.save_bundle(model_root, features.featuriser, name, {"params": params, **features.tables(spark)},
                                features.meta())


@dataclass
class SavedModel:
    """A loaded model, ready to label records."""

    name: str
    parts: dict[str, np.ndarray]
    features: MailFeatures | MailVectors

    @staticmethod
    def load(spark: SparkSession, model_root: str, name: str, featuriser: str = "tf") -> SavedModel:
        tables, meta = model_store.load_bundle(spark, model_root, featuriser, name)
        return SavedModel(name, incremental.parts_from(tables["params"].toPandas()), FEATURES[featuriser].load(tables, meta))

    def predict(self, records: DataFrame) -> DataFrame:
        """``PREDICTION_SCHEMA`` rows; ``prediction`` is the class or the cluster."""
        spark, name, width = records.sparkSession, self.name, self.features.width
        ensure_workers_can_import(spark)
        held = spark.sparkContext.broadcast(self.parts)

        def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            model = new_model(name, width)
            model.restore(held.value)
            for frame in frames:
                coords = frame["coords"] if "coords" in frame else None
                yield frame[[*RECORD_KEY, "label"]].assign(coords=coords, prediction=model.predict(frame) if len(frame) else [], model=name)

        return self.features.rows(records, RECORD_KEY).mapInPandas(run, T._parse_datatype_string(PREDICTION_SCHEMA))


def test_models(stream: DataFrame, state: str, model_root: str, names: list[str], featuriser: str = "tf", **trigger) -> None:
    """Let saved models, never refitted, label every record of new batches that is exactly ham or spam."""
    spark = stream.sparkSession
    models = [SavedModel.load(spark, model_root, name, featuriser) for name in names]

    def process(batch: DataFrame, epoch_id: int) -> None:
        with decode_new_batches(spark, batch, state, epoch_id) as (_, records):
            records, scored = records.where(text.label_value("label_text").isNotNull()), None
            for model in models:
                rows = model.predict(records)
                scored = rows if scored is None else scored.unionByName(rows)
            commit(scored, f"{state}/predictions", epoch_id)

    run_available(stream, process, f"{state}/checkpoint", **trigger)


def predictions(spark: SparkSession, state: str) -> DataFrame:
    return read_committed(spark, f"{state}/predictions", PREDICTION_SCHEMA).drop("epoch_id")
