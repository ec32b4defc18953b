"""Mixtures of text sources by target weights, made with DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spamflow.llm.shared import join_any_share, parts_for, write_shared
from spamflow.sources.tables import read_table

#: The mixture's size as a share of all words, and how often a document may be repeated in it.
SHARE, MOST_EPOCHS = 1.5, 2
#: Weights of the sources in the order of their names, repeating.
WEIGHTS = (3, 1, 2)
#: Rows of a source whose running sums are made together, and sources that are numbered together.
RANGE_ROWS, NUMBERED_ROWS = 2000, 1_000_000
#: Random keys are integers below this.
KEYS = 1 << 53


def count_words(text: Column) -> Column:
    """Runs of anything but ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def numbered(rows: DataFrame, order: Column, column: str) -> DataFrame:
    """Number rows from 0 by ``order``: ranges are numbered where they lie, after the rows of the ranges before."""
    parts = parts_for(rows.count(), NUMBERED_ROWS)
    ranged = write_shared(rows.repartitionByRange(parts, order).withColumn("_part", F.spark_partition_id()), "ranged")
    before = F.sum("count").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    firsts = ranged.groupBy("_part").count().select("_part", F.coalesce(before, F.lit(0)).alias("_first"))
    own = F.row_number().over(Window.partitionBy("_part").orderBy(order)) - 1
    return ranged.join(F.broadcast(firsts), "_part").withColumn(column, own + F.col("_first")).drop("_part", "_first")


def share_out(sources: DataFrame, budget: float, most: int = MOST_EPOCHS) -> DataFrame:
    """Add ``target``: the budget shared by ``weight``, but never above ``most`` times ``source_size``.

    What a source can't take is shared among the others by weight, until none is above its limit.  Every target is
    thus the smaller of the limit and the weight times one common level, which rises from round to round; a round
    is one sum over the sources.
    """
    limit, level, full = most * F.col("source_size"), 0.0, -1
    while True:
        at_limit = F.col("weight") * level >= limit
        state = sources.agg(F.count_if(at_limit).alias("n"), F.sum(F.when(at_limit, limit)).alias("taken"),
                            F.sum(F.when(~at_limit, F.col("weight"))).alias("weight")).first()
        if state["n"] == full or not state["weight"]:
            return sources.withColumn("target", F.least(limit.cast("double"), F.col("weight") * level))
        full, level = state["n"], max(level, (budget - (state["taken"] or 0)) / state["weight"])


def mix(docs: DataFrame, weights: tuple = WEIGHTS, share: float = SHARE, most: int = MOST_EPOCHS, id_col: str = "doc_id",
        source_col: str = "source", text_col: str = "text", seed: int = 42) -> DataFrame:
    """How many words a mixture takes from every document so that each source has its target.

    Returns one row for each row of ``docs``: id_col, ``size`` (words), ``source_size``, ``target`` and ``taken``.
    The mixture has ``share`` times all words.  Sources in the order of their names by code point, null last, have
    ``weights``, which repeat; see ``share_out`` for the targets.  A source is taken whole as often as its target
    holds it, and the last time in random order up to the very word, so at most one document of a source is cut.
    The order depends on ``seed``, ids and texts alone.  Texts without words, null ids and repeated rows are rows
    like any other.

    Random keys cut every source, however large, into even ranges.  Each range is sorted by itself and begins with
    the sum of those before it.
    """
    name = F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit(""))
    rows = write_shared(docs.select(
        F.col(id_col).alias("id"), name.alias("source"), count_words(F.col(text_col)).alias("size"),
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), id_col), 11).alias("key"), F.xxhash64(text_col).alias("tie")), "sizes")
    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("copies"))
    order = F.when(F.col("source") != "", F.col("source")).asc_nulls_last()
    sources = numbered(sources, order, "place").withColumn(
        "weight", F.get(F.array(*map(F.lit, weights)), (F.col("place") % len(weights)).cast("int")))
    words = sources.agg(F.sum("source_size")).first()[0] or 0
    targets = write_shared(share_out(sources, share * words, most).select(
        "source", "source_size", "target", "copies", F.ceil(F.col("copies") / RANGE_ROWS).alias("ranges")), "targets")

    dealt = join_any_share(rows, targets, "source").withColumn("range", F.floor(F.col("key") / KEYS * F.col("ranges")))
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sums = dealt.groupBy("source", "range").agg(F.sum("size").alias("words"))
    sums = sums.select("source", "range", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("words_before"))
    within = Window.partitionBy("source", "range").orderBy("key", "id", "tie").rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("words_before") + F.coalesce(F.sum("size").over(within), F.lit(0))
    budget = F.round("target").cast("long")
    rest = F.greatest(F.lit(0), F.least(F.col("size"), F.try_mod(budget, F.col("source_size")) - before))
    taken = F.floor(F.try_divide(budget, F.col("source_size"))) * F.col("size") + rest
    return dealt.join(sums, ["source", "range"]).select(
        F.col("id").alias(id_col), "size", "source_size", "target", F.coalesce(taken, F.lit(0)).cast("long").alias("taken"))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """What a mixture by the default weights takes from every document."""
    return mix(read_table(spark, root, "documents"))
