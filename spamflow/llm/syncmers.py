"""Document fingerprints from closed syncmers, made with DataFrame functions only."""

from __future__ import annotations

import json
from math import isqrt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spamflow.llm.shared import parts_for, stored_row
from spamflow.sources.tables import read_table

#: A syncmer has this many words; its inner substrings are single words.
WORDS = 3
#: Neighbouring documents that are dealt out together.  Groups grow when there would be more than ``MOST_GROUPS``.
GROUP_ROWS, MOST_GROUPS = 1000, 10_000


def syncmers(text: Column, k: int = WORDS) -> Column:
    """All closed syncmers of a text, in order: longs of the first word's number (high half) and a 31-bit code.

    Of all runs of k words, those are chosen whose smallest word hash is that of the first or the last word.
    The choice depends on the run alone, so equal passages have equal codes wherever they stand.  A text
    without such a run, as any of fewer than k words, is its own anchor; null counts as empty.
    """
    whole = F.coalesce(text, F.lit(""))
    hashes = F.transform(F.split(F.translate(whole, "\n\t\r", "   "), " "), lambda word: F.xxhash64(word))

    def choose(words: Column) -> Column:
        def anchor(first: Column, i: Column) -> Column:
            rest = [F.get(words, i + j) for j in range(1, k)]
            inner = F.least(*rest[:-1]) if k > 3 else rest[0]
            code = F.shiftrightunsigned(F.xxhash64(first, *rest), 33)
            return F.when(rest[-1].isNotNull() & ((first <= inner) | (rest[-1] <= inner)),
                          F.shiftleft(i.cast("long"), 32).bitwiseOR(code))

        return F.array_compact(F.transform(words, anchor))

    def or_whole(found: Column) -> Column:
        return F.when(F.size(found) == 0, F.array(F.shiftrightunsigned(F.xxhash64(whole), 33))).otherwise(found)

    # The last runs reach past the end: what they lack is null, and so are their anchors.
    return F.get(F.transform(F.transform(F.array(hashes), choose), or_whole), F.lit(0))


def codes(anchors: Column) -> Column:
    """The codes of syncmers, in order."""
    return F.transform(anchors, lambda a: a.bitwiseAND(F.lit((1 << 31) - 1)).cast("int"))


def positions(anchors: Column) -> Column:
    """The number of the word at which each syncmer begins, from 0."""
    return F.transform(anchors, lambda a: F.shiftright(a, 32).cast("int"))


def likeness(a: Column, b: Column) -> Column:
    """How much of two texts is shared, 0 to 1, by the distinct codes of all their syncmers.

    It is the mean share of either set (Dice), wherever in the texts the codes stand.  Two empty sets are equal.
    """
    size = F.size(a) + F.size(b)
    return F.when(size == 0, 1.0).otherwise(2 * F.size(F.array_intersect(a, b)) / size)


def with_guests(rows: DataFrame, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Cut rows into groups that follow each other by ``key``, and lend each the first row of the group after it.

    ``key`` is a struct that tells all rows apart; rows that agree in its first field stay in one group.  Adds ``group`` and ``guest``, which is true for the lent copies.  The first
    group follows the last one.
    """
    kind = rows.schema["key"].dataType
    groups = min(MOST_GROUPS, parts_for(rows.count(), group_rows))
    ranged = rows.select("key").repartitionByRange(groups, F.col(f"key.{kind.names[0]}"))
    firsts = ranged.withColumn("part", F.spark_partition_id()).groupBy("part").agg(F.to_json(F.min("key")).alias("first"))
    edges = [json.loads(r["first"]) for r in sorted(firsts.collect(), key=lambda r: r["part"])]
    # Searched in two steps, so that a row is compared with few of the edges.
    step = isqrt(len(edges)) + 1
    blocks = [edges[i:i + step] for i in range(0, len(edges), step)]
    heads = F.from_json(F.lit(json.dumps([b[0] for b in blocks])), T.ArrayType(kind))
    tails = F.from_json(F.lit(json.dumps(blocks)), T.ArrayType(T.ArrayType(kind)))
    found = rows.withColumn("_block", F.size(F.filter(heads, lambda e: e <= F.col("key"))) - 1)
    found = found.withColumn("_at", F.size(F.filter(F.get(tails, F.col("_block")), lambda e: e <= F.col("key"))) - 1)
    group = F.col("_block") * step + F.col("_at")
    own = F.struct(group.alias("group"), F.lit(False).alias("guest"))
    lent = F.struct(F.pmod(group - 1, F.lit(max(1, len(edges)))).alias("group"), F.lit(True).alias("guest"))
    is_first = F.get(F.get(tails, F.col("_block")), F.col("_at")) == F.col("key")
    places = F.explode(F.when(is_first, F.array(own, lent)).otherwise(F.array(own)))
    return found.withColumn("_place", places).select(*rows.columns, "_place.group", "_place.guest")


def _text(anchors: Column) -> Column:
    return F.array_join(F.transform(codes(anchors), lambda c: F.lpad(F.lower(F.hex(c)), 8, "0")), "")


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every document and a version whose last quarter is taken from the next document's beginning.

    ``docs`` (doc_id, text) is a stored Parquet table.  The next document has the next greater id; null ids come
    first and rows with equal ids follow each other.  A document alone is its own next one.  A fingerprint has the
    codes of all syncmers in order, and ``positions`` the words at which they begin.  Texts move once, together
    with their neighbours, and are fingerprinted where they arrive.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                       F.struct("doc_id", stored_row().alias("row")).alias("key"))
    prints = with_guests(rows).repartition("group").withColumn("print", syncmers(F.col("text")))
    prints = prints.withColumn("codes", F.array_distinct(codes(F.col("print"))))
    after = F.lead(F.struct("text", "codes")).over(Window.partitionBy("group").orderBy("guest", "key"))
    pairs = prints.withColumn("next", after).where(~F.col("guest")).withColumn("n_chars", F.length("text").cast("long"))
    given = F.floor(F.col("n_chars") / 4)
    edited = pairs.withColumn("edited", F.concat(F.left("text", (F.col("n_chars") - given).cast("int")),
                                                 F.left("next.text", given.cast("int"))))
    edited = edited.withColumn("edited_print", syncmers(F.col("edited")))
    return edited.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        _text(F.col("print")).alias("fingerprint"), positions(F.col("print")).alias("positions"),
        _text(F.col("edited_print")).alias("edited_fingerprint"), positions(F.col("edited_print")).alias("edited_positions"),
        likeness(F.col("codes"), F.array_distinct(codes(F.col("edited_print")))).alias("near_edited"),
        likeness(F.col("codes"), F.col("next.codes")).alias("near_next"))


def edited_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents and their edited versions, and how alike they are."""
    return compare_with_edits(read_table(spark, root, "documents"))
