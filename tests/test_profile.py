import math

from pyspark.sql import functions as F

from spamflow.operators.profile import bernoulli_sample
from tests.conftest import data_root


def test_sample_is_repeatable_nested_and_within_bounds(spark):
    corpus = spark.read.parquet(f"{data_root('sf0.1')}/mail_corpus.parquet")
    n = corpus.count()
    small = {r.msg_id for r in bernoulli_sample(corpus, "msg_id", 0.3, 10).collect()}
    again = {r.msg_id for r in bernoulli_sample(corpus.repartition(7), "msg_id", 0.3, 10).collect()}
    large = {r.msg_id for r in bernoulli_sample(corpus, "msg_id", 0.5, 10).collect()}
    assert small == again and small <= large
    assert abs(len(small) - 0.3 * n) <= 4 * math.sqrt(0.21 * n)
    test_share = corpus.where(F.col("split") == "test").count() / n
    sampled = corpus.where(F.col("msg_id").isin(list(small)))
    assert abs(sampled.where(F.col("split") == "test").count() / len(small) - test_share) <= 0.02
    assert bernoulli_sample(corpus, "msg_id", 1.0, 10).count() == n
