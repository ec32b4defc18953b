"""Secret scans of versioned texts: each distinct text is scanned once for each version of a rule."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spamflow.session import ensure_workers_can_import, fresh_dir, path_exists
from spamflow.sources.tables import read_table

#: name: (version, pattern, group whose length counts, least length).  A change of a rule needs a new version.
RULES = {
    "assign": (1, r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (1, r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (1, r"(?<![0-9a-f])[0-9a-f]{32,}", 0, 32),
    "private_key": (1, r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----[A-Za-z0-9+/=\s]*(?:-----END (?:[A-Z]+ )*PRIVATE KEY-----)?", 0, 1),
    "code_host": (1, r"gh[pousr]_[A-Za-z0-9]{36,}", 0, 40),
    "chat": (1, r"xox[abprs]-[A-Za-z0-9-]{10,}", 0, 15),
    "web_token": (1, r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}", 0, 28),
}
BASE = ("assign", "access", "hex")
SPANS = T.ArrayType(T.StructType([T.StructField(name, T.IntegerType()) for name in ("start", "kind", "stop")]))


def find_secrets(text: str, rules: list[str]) -> list[tuple[int, int, int]]:
    """(start, rule number, end) of every match of the named rules, in code points with the end exclusive.

    Matches of one rule do not overlap; a match that is too short is dropped, and the search goes on after it.
    """
    names, found = list(RULES), []
    for name in rules:
        _, pattern, group, least = RULES[name]
        for match in re.finditer(pattern, text):
            if len(match[group]) >= least:
                found.append((match.start(), names.index(name), match.end()))
    return sorted(found)


@F.pandas_udf(SPANS)
def _scan(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    for texts, rules in batches:
        yield pd.Series([find_secrets(text, list(names)) for text, names in zip(texts, rules)], dtype=object)


def blob_of(text: Column) -> Column:
    """The content address of a text; null counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def _ledger(spark: SparkSession, folder: str) -> DataFrame:
    schema = T.StructType([T.StructField("blob", T.StringType()), T.StructField("rules", T.ArrayType(T.StringType())),
                           T.StructField("spans", SPANS)])
    if not path_exists(spark, folder):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{folder}/*")


def update_ledger(texts: DataFrame, ledger: str, text_col: str = "text") -> DataFrame:
    """Scan what the ledger has not seen yet and return the ledger's rows (blob, rules, spans).

    ``ledger`` is a folder on a shared file system; each call adds one table to it with a row for every blob
    that lacked a rule version.  ``rules`` are the ``name@version`` scanned, ``spans`` what they found.  Copies
    of a text, within a call or between calls, are scanned once.
    """
    spark = texts.sparkSession
    ensure_workers_can_import(spark)
    current = {f"{name}@{rule[0]}": name for name, rule in RULES.items()}
    seen = _ledger(spark, ledger).select("blob", F.explode("rules").alias("rule")).groupBy("blob").agg(
        F.collect_set("rule").alias("seen"))
    text = F.coalesce(F.col(text_col), F.lit(""))
    blobs = texts.select(blob_of(F.col(text_col)).alias("blob"), text.alias("text"))
    due = F.array_except(F.array(*map(F.lit, current)), F.coalesce("seen", F.array().cast("array<string>")))
    distinct = blobs.dropDuplicates(["blob"])  # before the join, so that copies of a text never meet in one task
    unseen = distinct.join(seen, "blob", "left").select("blob", "text", due.alias("rules")).where(F.size("rules") > 0)
    names = F.transform("rules", lambda r: F.substring_index(r, "@", 1))
    unseen.select("blob", "rules", _scan("text", names).alias("spans")).write.parquet(f"{ledger}/{uuid.uuid4().hex}")
    return _ledger(spark, ledger)


def _known_spans(ledger: DataFrame) -> DataFrame:
    """All spans that the current rules found in each text that has any."""
    current = F.array(*(F.lit(f"{name}@{rule[0]}") for name, rule in RULES.items()))
    return ledger.where(F.arrays_overlap("rules", current) & (F.size("spans") > 0)).groupBy(F.col("blob").alias("_blob")).agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("spans")))).alias("_spans"))


def scan_secrets(docs: DataFrame, ledger: str, text_col: str = "text") -> DataFrame:
    """Add ``spans`` to every row of ``docs``: its secrets by start, then in the order of the rules.

    Each span is a struct (start, kind, stop); ``kind`` numbers the rules from 0.  A null text has none.  The
    text itself is not carried to the result; an older ``spans`` column is replaced.
    """
    found = _known_spans(update_ledger(docs, ledger, text_col))
    paths = docs.withColumn("_of", blob_of(F.col(text_col))).drop(text_col)
    joined = paths.join(found, F.col("_of") == F.col("_blob"), "left")
    return joined.withColumn("spans", F.coalesce("_spans", F.array().cast(SPANS))).drop("_of", "_blob", "_spans")


def mask_secrets(docs: DataFrame, ledger: str, text_col: str = "text", mask: str = "[secret]") -> DataFrame:
    """The rows of ``docs`` with every secret in the text replaced by ``mask``; other texts stay as they are."""
    found = _known_spans(update_ledger(docs, ledger, text_col))
    joined = docs.withColumn("_of", blob_of(F.col(text_col))).join(found, F.col("_of") == F.col("_blob"), "left")
    text = F.col(text_col)

    def replace(done: Column, span: Column) -> Column:
        between = F.substr(text, done["at"] + 1, F.greatest(span["start"] - done["at"], F.lit(0)))
        return F.struct(F.greatest(done["at"], span["stop"]).alias("at"), F.when(
            span["start"] >= done["at"], F.concat(done["out"], between, F.lit(mask))).otherwise(done["out"]).alias("out"))

    masked = F.aggregate("_spans", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), replace,
                         lambda done: F.concat(done["out"], F.substr(text, done["at"] + 1)))
    return joined.withColumn(text_col, F.when(F.col("_blob").isNull(), text).otherwise(masked)).select(docs.columns)


def _listed(spans: Column) -> Column:
    """Spans as ``kind:start:end`` joined by commas."""
    names = F.array(*map(F.lit, RULES))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"], s["stop"])), ",")


def _count(spans: Column, kind: int) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def secret_findings(spark: SparkSession, root: str) -> DataFrame:
    """Counts and spans of the secrets in every document."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = scan_secrets(docs, fresh_dir(spark, "secret-ledger"))
    counts = [_count(F.col("spans"), kind).alias(f"n_{name}") for kind, name in enumerate(BASE)]
    base = F.filter("spans", lambda s: s["kind"] < len(BASE))
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"),
                        _listed(F.col("spans")).alias("spans"))
