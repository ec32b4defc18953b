"""Every classifier and clusterer on a stream: resumed, saved, loaded and stopped in time."""

import datetime as dt
import json
import random
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from spamflow.operators import incremental
from spamflow.operators.clusterers import CLUSTERERS
from spamflow.operators.features import IdfModel
from spamflow.sources import model_store
from spamflow.sources.tables import STREAM_LINE_SCHEMA, stream_folder
from spamflow.streaming import clusters, learners

T0 = dt.datetime(2026, 3, 2, 10, 0, 0)
CLASSIFIERS = list(incremental.CLASSIFIERS)


def lines(batches, seed=1):
    """Made-up mail: spam speaks of prizes, ham of meetings.  The third line is a replay of the first."""
    rng, rows = random.Random(seed), []
    for seq in range(batches):
        records = {}
        for i in range(1 if seq == 0 else 12):
            spam = rng.random() < 0.5
            words = rng.choices(["prize", "cash", "winner", "pills"] if spam else ["meeting", "agenda", "report", "lunch"], k=4)
            records[str(i)] = {"feature0": words[0], "feature1": " ".join(words[1:] + [f"w{rng.randrange(30)}"]), "feature2": "spam" if spam else "ham"}
        rows.append((seq * 10, "train", seq, T0 + dt.timedelta(seconds=5 * seq), json.dumps(records)))
    return rows[:2] + [(11, "train", 0, T0 + dt.timedelta(seconds=7), rows[0][4])] + rows[2:]


def write(spark, folder, rows):
    for row in rows:
        spark.createDataFrame([row], STREAM_LINE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="spamflow-test-")


def features(spark, basis=False, bits=8):
    doc_freq = spark.createDataFrame([(3, 5)], "bucket int, doc_freq long")
    return learners.MailFeatures(IdfModel(bits, 40, doc_freq), np.random.default_rng(0).standard_normal((1 << bits, 3)) if basis else None)


@pytest.mark.parametrize("basis", [False, True])
def test_models_resume_save_and_load(spark, scratch, basis):
    names, known, rows = list(CLUSTERERS) if basis else CLASSIFIERS, features(spark, basis), lines(6)
    stream = lambda per_trigger=None: stream_folder(spark, f"{scratch}/src", STREAM_LINE_SCHEMA, per_trigger)
    write(spark, f"{scratch}/src", rows[:4])
    learners.train_models(stream(), f"{scratch}/resumed", names, known)
    write(spark, f"{scratch}/src", rows[4:])
    learners.train_models(stream(), f"{scratch}/resumed", names, known)
    learners.train_models(stream(1), f"{scratch}/single", names, known)
    resumed, single = (learners.model_parts(learners.latest_models(spark, f"{scratch}/{s}")) for s in ("resumed", "single"))
    for name in names:
        assert resumed[name].keys() == single[name].keys()
        assert all(np.allclose(resumed[name][part], single[name][part]) for part in single[name]), "no batch counts twice"
    if not basis:
        assert single["SVM"]["bias_and_seen"][1] == 1 + 5 * 12 and single["MLP"]["steps"][0] == 6

    learners.save_models(spark, f"{scratch}/resumed", names, known, f"{scratch}/models")
    records = spark.createDataFrame([("test", 0, i, word, word, "spam" if i % 2 else "ham") for i, word in enumerate(["agenda", "prize"] * 4)],
                                    "source string, batch_seq long, position int, subject string, body string, label_text string")
    for name in names:
        model = learners.new_model(name, known.width)
        model.restore(resumed[name])
        rows = known.rows(records, ["position"]).orderBy("position").toPandas()
        loaded = learners.SavedModel.load(spark.newSession(), f"{scratch}/models", name)
        found = loaded.predict(loaded.features.idf.doc_freq.sparkSession.createDataFrame(records.toPandas())).orderBy("position").collect()
        assert [r.prediction for r in found] == list(model.predict(rows))
        if name in ("SVM", "LR", "PA"):
            assert [r.prediction for r in found] == [r.label for r in found]


def test_a_long_micro_batch_is_learned_in_several_jobs(spark, scratch, monkeypatch):
    names, known = CLASSIFIERS, features(spark)
    write(spark, f"{scratch}/src", lines(5))
    read, plain = [], incremental.learn_in_order
    monkeypatch.setattr(incremental, "learn_in_order", lambda rows, *args: (
        read.append(rows.select("batch_seq").distinct().count()), plain(rows, *args))[1])
    for jobs, most in (("one", 100), ("three", 2)):
        monkeypatch.setattr(learners, "JOB_BATCHES", most)
        learners.train_models(stream_folder(spark, f"{scratch}/src", STREAM_LINE_SCHEMA), f"{scratch}/{jobs}", names, known)
    assert read == [5, 2, 2, 1]
    one, three = (learners.model_parts(learners.latest_models(spark, f"{scratch}/{s}")) for s in ("one", "three"))
    assert one.keys() == three.keys() == set(names)
    assert all(np.allclose(one[name][part], three[name][part]) for name in names for part in one[name])
    logs = [sorted(learners.training_log(spark, f"{scratch}/{s}", "MLP", "n long").collect()) for s in ("one", "three")]
    assert logs[0] == logs[1] and len(logs[0]) == 5


def test_an_unfinished_save_is_no_model(spark, scratch):
    with pytest.raises(FileNotFoundError):
        model_store.load_bundle(spark, scratch, "tf", "SVM")


def test_training_stops_at_the_first_settled_batch(spark, scratch):
    row = lines(4)[3]
    same = [(100 + i, "train", i, T0 + dt.timedelta(seconds=i), row[4]) for i in range(4)]
    write(spark, f"{scratch}/src", same)
    log = clusters.converge(lambda: stream_folder(spark, f"{scratch}/src", STREAM_LINE_SCHEMA, 1), spark, f"{scratch}/state",
                            features(spark, True), 3).orderBy("epoch", "batch_seq").collect()
    assert [r.shift < 0.001 for r in log] == [False] * (len(log) - 1) + [True] and 1 < len(log) < 4


def test_mail_is_reduced_once_for_all_passes(spark, scratch, monkeypatch):
    write(spark, f"{scratch}/src", lines(4))
    known, reduced = features(spark, True), []
    monkeypatch.setattr(learners.MailFeatures, "rows", lambda self, *args, plain=learners.MailFeatures.rows: (
        reduced.append(1), plain(self, *args))[1])
    monkeypatch.setattr(clusters, "STOP_SHIFT", -1.0)
    log = clusters.converge(lambda: stream_folder(spark, f"{scratch}/src", STREAM_LINE_SCHEMA), spark, f"{scratch}/state", known, 2)
    assert log.groupBy("epoch").count().count() == 2 and len(reduced) == 1


def test_models_need_no_shuffled_features(spark):
    records = spark.createDataFrame([("train", 0, 0, "agenda", "b", "ham")], "source string, batch_seq long, position int, subject string, body string, label_text string")
    plan = features(spark).rows(records, ["position"])._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    vector = features(spark).rows(records.withColumn("body", F.lit("")), ["position"]).first()
    assert np.linalg.norm(vector["values"]) == pytest.approx(1.0)
