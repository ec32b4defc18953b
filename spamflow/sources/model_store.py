"""Saved models as Parquet tables, keyed by featuriser and model name.

Layout under a store root::

    <root>/<featuriser>/<model>/saves/<id>/<table>   the tables of one save: params, featuriser, basis, ...
    <root>/<featuriser>/<model>/manifest             one row: the save that counts, its tables and metadata

The manifest is written last, so a model is there completely or not at all, and nothing is pickled.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession

from spamflow.session import path_exists

FEATURISERS = ("tf", "word2vec")
CLASSIFIERS = ("NB", "SVM", "LR", "MLP", "PA")
CLUSTERERS = ("KMeans", "Birch", "CustomKMeans")


def check_names(featuriser: str, model: str) -> None:
    """Reject unknown featuriser or model names instead of silently falling back."""
    if featuriser not in FEATURISERS:
        raise ValueError(f"unknown featuriser {featuriser!r}; expected one of {FEATURISERS}")
    if model not in CLASSIFIERS + CLUSTERERS:
        raise ValueError(f"unknown model {model!r}; expected one of {CLASSIFIERS + CLUSTERERS}")


def model_dir(root: str, featuriser: str, model: str) -> str:
    check_names(featuriser, model)
    return f"{root.rstrip('/')}/{featuriser}/{model}"


def save_bundle(root: str, featuriser: str, model: str, tables: dict[str, DataFrame], meta: dict) -> str:
    """Write all tables of a model, then the manifest that makes this save count instead of an older one."""
    path, save = model_dir(root, featuriser, model), uuid.uuid4().hex[:12]
    for name, table in tables.items():
        table.write.parquet(f"{path}/saves/{save}/{name}")
    spark = next(iter(tables.values())).sparkSession
    row = json.dumps(dict(meta, model=model, featuriser=featuriser, save=save, tables=list(tables)), sort_keys=True)
    spark.createDataFrame([(row,)], "manifest string").coalesce(1).write.mode("overwrite").parquet(f"{path}/manifest")
    return path


def load_bundle(spark: SparkSession, root: str, featuriser: str, model: str) -> tuple[dict[str, DataFrame], dict]:
    """``(tables, metadata)`` of a saved model."""
    path = model_dir(root, featuriser, model)
    if not path_exists(spark, f"{path}/manifest/_SUCCESS"):
        raise FileNotFoundError(f"no complete model at {path}")
    meta = json.loads(spark.read.parquet(f"{path}/manifest").first()["manifest"])
    return {name: spark.read.parquet(f"{path}/saves/{meta['save']}/{name}") for name in meta["tables"]}, meta


def save_tables(root: str, featuriser: str, model: str, params: DataFrame, doc_freq: DataFrame | None,
                meta: dict) -> str:
    """Save a model that has a parameter table and, if given, document frequencies."""
    return save_bundle(root, featuriser, model, {"params": params} | ({} if doc_freq is None else {"featuriser": doc_freq}), meta)


def load_tables(spark: SparkSession, root: str, featuriser: str, model: str):
    """``(params, doc_freq or None, meta)`` of a saved model."""
    tables, meta = load_bundle(spark, root, featuriser, model)
    return tables["params"], tables.get("featuriser"), meta
