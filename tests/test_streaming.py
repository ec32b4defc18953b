"""Streaming jobs over a folder that grows by one Parquet file per arrival."""

import datetime as dt
import json
import tempfile

import pytest
from pyspark.sql import functions as F

from spamflow.sources.tables import STREAM_LINE_SCHEMA, stream_folder
from spamflow.streaming import mail, posts, runs
from spamflow.sources.tables import RUN_PREDICTION_SCHEMA

T0 = dt.datetime(2026, 3, 2, 10, 0, 0)


def envelope(records):
    return json.dumps({str(i): {"feature0": s, "feature1": b, "feature2": y} for i, (s, b, y) in enumerate(records)})


# Made-up mail batches: two train batches, one test batch, a replay and a malformed line.
TRAIN_A = [("cheap pills", "win cash now", "spam"), ("meeting", "agenda for monday", "ham")]
TRAIN_B = [("prize", "claim your prize cash", "spam"), ("lunch", "team lunch at noon", "Ham "),
           ("report", "quarterly report attached", "ham")]
TEST_A = [("cash prize", "win now", "spam"), ("agenda", "monday meeting", "ham")]
LINES = [
    (1, "train", 0, T0, envelope(TRAIN_A)),
    (2, "train", 1, T0 + dt.timedelta(seconds=5), envelope(TRAIN_B)),
    (3, "test", 0, T0 + dt.timedelta(seconds=6), envelope(TEST_A)),
    (4, "train", 0, T0 + dt.timedelta(seconds=9), envelope(TRAIN_A)),   # replay of train batch 0
    (5, "train", 2, T0 + dt.timedelta(seconds=12), "{bad"),
]


def write_arrivals(spark, folder, rows):
    for r in rows:
        spark.createDataFrame([r], STREAM_LINE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="spamflow-test-")


def test_ingest_survives_restart_and_replays(spark, scratch):
    src, state = f"{scratch}/src", f"{scratch}/state"
    write_arrivals(spark, src, LINES[:2])
    mail.ingest_mail(stream_folder(spark, src, STREAM_LINE_SCHEMA, max_files_per_trigger=1), state)
    first = mail.ingested_records(spark, state).count()
    assert first == len(TRAIN_A) + len(TRAIN_B)
    write_arrivals(spark, src, LINES[2:])
    mail.ingest_mail(stream_folder(spark, src, STREAM_LINE_SCHEMA, max_files_per_trigger=1), state)
    rows = mail.ingested_records(spark, state).collect()
    keys = [(r.source, r.batch_seq, r.position) for r in rows]
    assert len(keys) == len(set(keys)) == len(TRAIN_A) + len(TRAIN_B) + len(TEST_A)
    quarantined = spark.read.parquet(f"{state}/quarantine").collect()
    assert [r.line_id for r in quarantined] == [5]
    # Running the finished query again adds nothing.
    mail.ingest_mail(stream_folder(spark, src, STREAM_LINE_SCHEMA, max_files_per_trigger=1), state)
    assert mail.ingested_records(spark, state).count() == len(keys)


def test_streamed_naive_bayes_equals_batch_training(spark, scratch):
    from spamflow.operators.features import build_examples, labelled_messages
    from spamflow.operators.naive_bayes import NaiveBayesModel

    src, state = f"{scratch}/src", f"{scratch}/state"
    write_arrivals(spark, src, LINES)
    stream = stream_folder(spark, src, STREAM_LINE_SCHEMA, max_files_per_trigger=2).where(F.col("source") == "train")
    mail.train_classifier(stream, state)
    report = {r.batch_seq: (r.n_records, r.n_ham, r.n_spam) for r in mail.trained_batches(spark, state).collect()}
    assert report == {0: (2, 1, 1), 1: (3, 1, 1)}
    frozen, idf = mail.model_from_statistics(spark, state)
    rows = [(i, "train", s, b, y) for i, (s, b, y) in enumerate(TRAIN_A + TRAIN_B)]
    df = spark.createDataFrame(rows, "msg_id long, split string, subject string, body string, label_text string")
    table = build_examples(labelled_messages(df))
    batch = NaiveBayesModel.fit(table.examples, table.entries, table.width).freeze()
    a = {(r.label, r["index"]): r.log_theta for r in frozen.parameter_rows().collect()}
    b = {(r.label, r["index"]): r.log_theta for r in batch.parameter_rows().collect()}
    assert a.keys() == b.keys() and all(a[k] == pytest.approx(b[k], rel=1e-12) for k in a)
    assert (frozen.log_prior0, frozen.log_prior1) == pytest.approx((batch.log_prior0, batch.log_prior1))

    mail.save_trained_model(spark, state, f"{scratch}/models")
    test = stream_folder(spark, src, STREAM_LINE_SCHEMA).where(F.col("source") == "test")
    mail.score_stream(test, f"{scratch}/test", f"{scratch}/models")
    row = mail.pooled_metrics(spark, f"{scratch}/test").first()
    assert row.tp + row.fn + row.fp + row.tn == len(TEST_A)


def test_unknown_names_are_rejected(spark, scratch):
    with pytest.raises(ValueError):
        mail.load_model(spark, scratch, "glove")
    with pytest.raises(ValueError):
        mail.load_model(spark, scratch, model="Forest")


def test_post_lines_skip_replays_and_quarantine(spark, scratch):
    src, state = f"{scratch}/src", f"{scratch}/state"
    # Made-up post batches: one replayed batch number and one deliberately truncated line.
    rows = [(1, "posts", 0, T0, json.dumps(["a\n", "\r\n", "b"])),
            (2, "posts", 1, T0 + dt.timedelta(seconds=1), "[]"),
            (3, "posts", 0, T0 + dt.timedelta(seconds=2), json.dumps(["other\n"])),
            (4, "posts", 2, T0 + dt.timedelta(seconds=3), '["trunc')]
    write_arrivals(spark, src, rows)
    posts.decode_posts(stream_folder(spark, src, STREAM_LINE_SCHEMA, max_files_per_trigger=1), state)
    got = sorted((r.batch_seq, r.position, r.line) for r in posts.decoded_lines(spark, state).collect())
    assert got == [(0, 0, "a\n"), (0, 1, "\r\n"), (0, 2, "b")]
    prof_state = f"{scratch}/prof"
    posts.profile_lines(stream_folder(spark, src, STREAM_LINE_SCHEMA), prof_state)
    prof = {r.batch_seq: (r.n_lines, r.n_empty, r.n_chars) for r in posts.line_profiles(spark, prof_state).collect()}
    assert prof == {0: (3, 1, 5), 1: (0, 0, 0)}


def test_running_confusion_counts_copies_once(spark, scratch):
    src, state = f"{scratch}/src", f"{scratch}/state"
    # Made-up predictions of one run, with a copy arriving in a later micro-batch and a NULL label.
    batches = [[(7, 1, 0, 0, 0), (7, 2, 0, 1, 1)], [(7, 3, 1, 0, 1), (7, 1, 0, 0, 0)], [(7, 4, 1, None, 0)]]
    for rows in batches:
        spark.createDataFrame(rows, RUN_PREDICTION_SCHEMA).coalesce(1).write.mode("append").parquet(src)
    runs.running_confusion(stream_folder(spark, src, RUN_PREDICTION_SCHEMA, max_files_per_trigger=1), state)
    got = {r.batch_seq: (r.tp, r.fn, r.fp, r.tn) for r in runs.cumulative_confusion(spark, state).collect()}
    assert got == {0: (1, 0, 0, 1), 1: (1, 1, 0, 1)}


def test_streamed_clusterer_resumes_and_assigns(spark, scratch):
    import numpy as np

    from spamflow.operators.features import IdfModel
    from spamflow.streaming import clusters, learners

    src, state = f"{scratch}/src", f"{scratch}/state"
    doc_freq = spark.createDataFrame([], "bucket int, doc_freq long")
    basis = np.random.default_rng(0).standard_normal((1 << 14, 2))
    reducer = learners.MailFeatures(IdfModel(14, 10, doc_freq), basis)
    write_arrivals(spark, src, LINES[:1])
    train = lambda: stream_folder(spark, src, STREAM_LINE_SCHEMA).where(F.col("source") == "train")
    clusters.train_clusterer(train(), state, reducer)
    write_arrivals(spark, src, LINES[1:])
    clusters.train_clusterer(train(), state, reducer)
    log = clusters.training_log(spark, state).orderBy("batch_seq").collect()
    assert [r.batch_seq for r in log] == [0, 1]
    centroids = clusters.final_centroids(spark, state)
    assert np.allclose(centroids, log[-1].centroids)
    test = stream_folder(spark, src, STREAM_LINE_SCHEMA).where(F.col("source") == "test")
    clusters.assign_clusters(test, f"{scratch}/assign", reducer, centroids)
    pts = clusters.assigned_points(spark, f"{scratch}/assign").collect()
    assert len(pts) == len(TEST_A) and all(p.cluster in (0, 1) for p in pts)


def test_text_files_stream_as_envelope_lines(spark, scratch):
    from spamflow.sources.tables import text_line_stream

    import os

    src = f"{scratch}/text"
    os.makedirs(src)
    with open(f"{src}/part-0.txt", "w", encoding="utf-8") as f:
        f.write(envelope(TRAIN_A) + "\n" + envelope(TRAIN_B) + "\n")
    mail.ingest_mail(text_line_stream(spark, src), f"{scratch}/state")
    assert mail.ingested_records(spark, f"{scratch}/state").count() == len(TRAIN_A) + len(TRAIN_B)


def test_ledger_snapshots_cover_earlier_epochs(spark, scratch, monkeypatch):
    from spamflow.streaming import ledger

    monkeypatch.setattr(ledger, "SNAPSHOT_EVERY", 2)
    path = f"{scratch}/ledger"
    for epoch in range(5):
        ledger.commit(spark.createDataFrame([("train", epoch)], "source string, batch_seq long"), path, epoch)
    keys = sorted(r.batch_seq for r in ledger.seen_keys(spark, path, ["source", "batch_seq"], 5).collect())
    assert keys == [0, 1, 2, 3, 4]
    keys = sorted(r.batch_seq for r in ledger.seen_keys(spark, path, ["source", "batch_seq"], 3).collect())
    assert keys == [0, 1, 2]


def test_first_copy_counts_however_files_are_cut(spark, scratch):
    """Made-up copies of one batch that differ; the earlier one comes in the later file, and a malformed one last."""
    late, early = envelope(TRAIN_A), envelope(TRAIN_B)
    rows = [(7, "train", 0, T0 + dt.timedelta(seconds=9), late), (8, "train", 1, T0 + dt.timedelta(seconds=9), late),
            (2, "train", 0, T0, early), (1, "train", 1, T0, "{bad"), (9, "train", 0, T0 + dt.timedelta(seconds=20), late)]
    write_arrivals(spark, f"{scratch}/src", rows)
    for per_trigger in (1, 200):
        stream = lambda: stream_folder(spark, f"{scratch}/src", STREAM_LINE_SCHEMA, max_files_per_trigger=per_trigger)
        mail.ingest_mail(stream(), f"{scratch}/ingest-{per_trigger}")
        found = mail.ingested_records(spark, f"{scratch}/ingest-{per_trigger}").orderBy("position").collect()
        assert [(r.batch_seq, r.subject, r.body, r.label_text) for r in found] == [(0, *record) for record in TRAIN_B]
        mail.profile_stream(stream(), f"{scratch}/profile-{per_trigger}")
        profile = mail.batch_profiles(spark, f"{scratch}/profile-{per_trigger}").collect()
        assert {r.batch_seq for r in profile} == {0} and sum(r.n for r in profile) == len(TRAIN_B)
