"""Threshold trade-offs against every threshold tried one by one."""

import random

import pytest
from pyspark.sql import functions as F

from spamflow.operators.thresholds import threshold_tradeoff
from spamflow.plans.spam_filter import spam_filter_tradeoff, train_naive_bayes

LIMITS = (0, 1, 100, 500)


def tried(rows, limit):
    """(ham stopped, spam stopped, auc) of the best threshold."""
    ham, spam = ([m for m, label in rows if label == c] for c in (0, 1))
    best = (0, 0)
    for cut in {m for m, _ in rows}:
        h, s = (sum(m >= cut for m in own) for own in (ham, spam))
        if 1000 * h <= limit * len(ham):
            best = max(best, (s, -h))
    pairs = sum((s > h) + (s == h) / 2 for s in spam for h in ham)
    return -best[1], best[0], pairs / (len(ham) * len(spam)) if ham and spam else None


@pytest.mark.parametrize("case", ["many", "ties", "ham only", "spam only", "none"])
def test_best_threshold_for_each_limit(spark, case):
    rng = random.Random(4)
    rows = {"many": [(rng.gauss(label, 1.0), label) for label in (0, 1) for _ in range(700)],
            "ties": [(float(rng.randrange(5) + label), label) for label in (0, 1) for _ in range(60)],
            "ham only": [(1.0, 0), (float("-inf"), 0)], "spam only": [(1.0, 1), (2.0, 1)], "none": []}[case]
    got = {r.ham_limit: r for r in threshold_tradeoff(spark.createDataFrame(rows, "margin double, label int"), LIMITS).collect()}
    assert set(got) == set(LIMITS)
    for limit, row in got.items():
        ham, spam, auc = tried(rows, limit)
        assert (row.ham_stopped, row.spam_stopped) == (ham, spam)
        assert row.auc == (None if auc is None else pytest.approx(auc))
        assert row.n_ham + row.n_spam == len(rows)


def test_the_filter_separates_held_out_mail(spark, sf001):
    rows = spam_filter_tradeoff(spark, sf001).orderBy("ham_limit").collect()
    assert [r.spam_stopped for r in rows] == sorted(r.spam_stopped for r in rows)
    assert rows[0].ham_stopped == 0 and rows[0].auc > 0.9
    assert rows[0].n_spam == train_naive_bayes(spark, sf001).where(F.col("label") == 1).count()
