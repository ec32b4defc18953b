"""Word vectors as frozen features: both ways to embed, and the network that a stream trains on them."""

import json

import numpy as np
import pytest
from spamflow.plans.streams import stream_word2vec_classifier
from spamflow.session import fresh_dir
from spamflow.sources.tables import read_table
from spamflow.streaming import learners


def test_the_network_learns_and_is_tested_on_streams(spark, sf0001):
    state = fresh_dir(spark, "word2vec-test")
    row = stream_word2vec_classifier(spark, sf0001, state).first()
    labels = {source: 0 for source in ("train", "test")}
    seen = set()
    for line in read_table(spark, sf0001, "mail_stream").orderBy("received_at", "line_id").collect():
        if (line.source, line.batch_seq) not in seen:
            seen.add((line.source, line.batch_seq))
            try:
                records = json.loads(line.value)
            except ValueError:
                continue
            labels[line.source] += sum(r.get("feature2") in ("ham", "spam") for r in records.values())
    assert (row.n_train, row.n_test) == (labels["train"], labels["test"])
    assert row.tp + row.fn + row.fp + row.tn == row.n_test and row.n_words > 0
    loaded = learners.SavedModel.load(spark, f"{state}/models", "MLP", "word2vec")
    assert loaded.features.words.n_words == row.n_words
    assert stream_word2vec_classifier(spark, sf0001, state).first() == row, "a second run counts no batch twice"
