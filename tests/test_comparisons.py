from spamflow.plans import idf_scope, streams
from tests.conftest import data_root


def test_frozen_idf_scope_equals_streamed_test_classifier(spark):
    root = data_root("sf0.01")
    rows = {r.idf_scope: r for r in idf_scope.idf_scope_comparison(spark, root).collect()}
    assert set(rows) == {"frozen", "running", "batch"}
    streamed = streams.stream_test_classifier(spark, root).first()
    assert rows["frozen"].n == streamed.tp + streamed.fn + streamed.fp + streamed.tn
    assert abs(rows["frozen"].accuracy - streamed.accuracy) < 1e-12
