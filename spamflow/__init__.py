"""spamflow: incremental spam classification and clustering of labelled e-mail on Spark.

The package turns raw labelled messages (tables or envelope streams) into
hashed TF-IDF features, trains naive Bayes, linear and neural classifiers and
k-means style clusterers batch by batch, and reports predictions, cluster
assignments and evaluation metrics as DataFrames.  All work on rows runs on
Spark; only model-sized state (weights, centroids, idf tables) is ever small
enough to be broadcast.

Sub-packages:

- ``sources``: table, CSV, text and JSON-envelope readers and writers, model store.
- ``functions``: column expressions (text, tokens, hashing, metrics).
- ``operators``: DataFrame -> DataFrame building blocks (batching, features,
  learners, clustering, reduction, run-log analytics).
- ``plans``: end-to-end jobs that read named tables under a root folder.
- ``streaming``: Structured Streaming jobs with idempotent per-batch commits.
"""

__all__ = ["session"]
