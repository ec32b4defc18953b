import math

from pyspark.sql import functions as F

from spamflow.functions import text
from spamflow.operators.features import build_examples, labelled_messages
from spamflow.operators.naive_bayes import NaiveBayesModel
from spamflow.plans import spam_filter
from tests import brute
from tests.conftest import data_root

# Four made-up messages; 'NaN' cells of a sent envelope arrive here as NULL.
FOUR = [
    (0, "train", "Win CASH!", "Win cash now, win!", "spam"),
    (1, "train", "Meeting", "The  meeting is at noon.", "ham"),
    (2, "train", None, "cash report", "ham"),
    (3, "train", "Prize", None, "spam"),
]
SCHEMA = "msg_id long, split string, subject string, body string, label_text string"


def test_known_buckets_match_murmur3():
    for word, b in {"prize": 2437, "noon": 4307, "report": 7705, "cash": 12319, "win": 12350,
                    "meeting": 13284}.items():
        assert brute.bucket(word) == b


def test_four_messages(spark):
    df = spark.createDataFrame(FOUR, SCHEMA)
    table = build_examples(labelled_messages(df))
    got = {}
    for r in table.entries.collect():
        got.setdefault(r.msg_id, {})[r["index"]] = r.value
    assert {k: round(v, 4) for k, v in got[0].items()} == {12319: 1.0217, 12350: 2.7489, 16384: 18.0}
    assert {k: round(v, 4) for k, v in got[1].items()} == {4307: 0.9163, 13284: 1.8326, 16384: 24.0}
    assert {k: round(v, 4) for k, v in got[2].items()} == {7705: 0.9163, 12319: 0.5108, 16384: 11.0}
    assert {k: round(v, 4) for k, v in got[3].items()} == {2437: 0.9163}
    lengths = {r.msg_id: r.length for r in table.examples.collect()}
    assert lengths == {0: 18, 1: 24, 2: 11, 3: 0}


def test_tokenizers_edge_case(spark):
    row = spark.createDataFrame([("Don't  e-mail_me $5",)], "t string").select(
        text.word_tokens("t").alias("w"), text.whitespace_tokens("t").alias("s")).first()
    assert row.w == ["don", "t", "e", "mail", "me", "5"]
    assert row.s == ["don't", "", "e-mail_me", "$5"]


def test_whitespace_tokens_follow_java_split(spark):
    rows = spark.createDataFrame([(" a  b \t",), ("   ",), ("",), ("x",)], "t string").select(
        text.whitespace_tokens("t").alias("s")).collect()
    assert [r.s for r in rows] == [["", "a", "", "b"], [], [""], ["x"]]


def test_stop_words_file_matches_spark(spark):
    from spamflow.functions.stopwords_file import stop_words_from_file

    assert stop_words_from_file() == text.english_stop_words()
    assert len(stop_words_from_file()) == 181


def test_naive_bayes_matches_brute_force(spark):
    root = data_root("sf0.01")
    corpus = spark.read.parquet(f"{root}/mail_corpus.parquet").collect()
    labelled = [r for r in corpus if r.label_text in ("ham", "spam")]
    docs = {r.msg_id: (r.subject, r.body) for r in labelled}
    train = [r.msg_id for r in labelled if r.split == "train"]
    labels = {r.msg_id: 0.0 if r.label_text == "ham" else 1.0 for r in labelled}
    vectors = brute.features(docs, train, set(text.english_stop_words()))
    prior, theta = brute.naive_bayes(vectors, labels, train, (1 << 14) + 1)
    expected = {r.msg_id: brute.nb_predict(prior, theta, vectors[r.msg_id]) for r in labelled if r.split == "test"}
    got = {r.msg_id: r.prediction for r in spam_filter.train_naive_bayes(spark, root).collect()}
    assert got == expected
    params = spam_filter.naive_bayes_parameters(spark, root)
    sample = {(r.label, r["index"]): r.log_theta for r in params.where(F.col("index") % 997 == 0).collect()}
    for (label, index), value in sample.items():
        assert math.isclose(value, theta[int(label), index], rel_tol=1e-9)
    priors = {r.label: r.log_prior for r in params.where(F.col("index") == 0).collect()}
    assert math.isclose(priors[0.0], prior[0]) and math.isclose(priors[1.0], prior[1])


def test_naive_bayes_batches_do_not_matter(spark):
    root = data_root("sf0.01")
    rows = spam_filter.batch_size_comparison(spark, root).collect()
    assert len({(r.tp, r.fn, r.fp, r.tn) for r in rows}) == 1
    report = spam_filter.spam_filter_report(spark, root).first()
    assert (report.tp, report.fn, report.fp, report.tn) == (rows[0].tp, rows[0].fn, rows[0].fp, rows[0].tn)
    assert report.tp + report.fn + report.fp + report.tn == report.n_test


def test_partial_fit_equals_one_fit(spark):
    df = spark.createDataFrame(FOUR, SCHEMA)
    table = build_examples(labelled_messages(df))
    whole = NaiveBayesModel.fit(table.examples, table.entries, table.width).parameters()
    model = NaiveBayesModel.empty(spark, table.width)
    for ids in ([0, 3], [1], [2]):
        ex = table.examples.where(F.col("msg_id").isin(ids))
        model = model.partial_fit(ex, table.entries.where(F.col("msg_id").isin(ids)))
    inc = {(r.label, r["index"]): (r.log_prior, r.log_theta) for r in model.parameters().collect()}
    for r in whole.collect():
        p, t = inc[(r.label, r["index"])]
        assert math.isclose(p, r.log_prior) and math.isclose(t, r.log_theta)


def test_model_save_load_identical(spark):
    rows = spam_filter.model_save_load(spark, data_root("sf0.001")).collect()
    assert rows and all(r.prediction_before == r.prediction_after for r in rows)


def test_sentiment_filter_scores_the_held_out_fifth(spark):
    root = data_root("sf0.01")
    rows = spam_filter.sentiment_naive_bayes(spark, root).collect()
    posts = spark.read.parquet(f"{root}/sentiment_posts.parquet").where(
        F.col("sentiment").isin(0, 4) & (F.col("post_id") % 5 == 0)).count()
    assert len(rows) == posts
    assert sum(r.label == r.prediction for r in rows) / len(rows) > 0.6


def test_tfidf_and_counts_match_brute_force_on_odd_rows(spark):
    root = data_root("odd")
    corpus = spark.read.parquet(f"{root}/mail_corpus.parquet").collect()
    docs = {r.msg_id: (r.subject, r.body) for r in corpus}
    fit = [r.msg_id for r in corpus if r.split == "train" and r.label_text in ("ham", "spam")]
    stop = set(text.english_stop_words())
    expected = brute.features(docs, fit, stop)
    got = {}
    for r in spam_filter.tfidf_features(spark, root).collect():
        got.setdefault(r.msg_id, {})[r.bucket] = r.value
    for msg_id, vec in expected.items():
        want = {k: v for k, v in vec.items() if k < (1 << 14)}
        have = got.get(msg_id, {})
        assert want.keys() == have.keys()
        assert all(math.isclose(want[k], have[k], rel_tol=1e-12) for k in want)
    counts = {}
    for r in spam_filter.hashed_term_counts(spark, root).collect():
        counts.setdefault(r.msg_id, {})[r.bucket] = r["count"]
    for msg_id, (subject, body) in docs.items():
        toks = [t for t in brute.word_tokens((subject or "") + " " + (body or "")) if t not in stop]
        assert sum(counts.get(msg_id, {}).values()) == len(toks)
