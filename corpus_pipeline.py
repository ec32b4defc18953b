"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, root) and works on all that its predecessor kept; ``root`` is the folder of the
input tables.  All but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spamflow.llm.packing import packed_tokens, word_tokenizer
from spamflow.llm.secret_scan import mask_secrets
from spamflow.llm.shared import write_shared
from spamflow.llm.simhash import drop_near_duplicates
from spamflow.llm.substring_dedup import cut_repeats
from spamflow.llm.toxicity import fit_toxicity, without_toxic
from spamflow.session import fresh_dir
from spamflow.sources.tables import read_table


#: The tokeniser's table stays in the workers beside the other stages, so it is kept small.
CACHED_WORDS = 250_000


def _measured(docs: DataFrame) -> DataFrame:
    """Let ``n_chars`` follow the changed text."""
    return docs.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars"))


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents whose toxicity score reaches the cut of their language."""
    model = fit_toxicity(docs, read_table(spark, root, "labels").select("doc_id", "toxic"))
    return without_toxic(docs, model)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each class of near-duplicates."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages that occur in an earlier document."""
    return _measured(cut_repeats(docs))


def hide_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace secrets by a mask."""
    return _measured(mask_secrets(docs, fresh_dir(spark, "secret-ledger")))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Tokenise the texts and give every piece its sequence and offset; ``ids`` holds its tokens."""
    return packed_tokens(docs, word_tokenizer(), cached_words=CACHED_WORDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash near-dedup", drop_near_copies),
    ("substring dedup", cut_repeated_passages),
    ("secret scan", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents in ``root``, each on the stored result of the one before."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = write_shared(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
