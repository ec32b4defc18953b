"""How filters interact: what each one removes in every order of applying them."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spamflow.llm.shared import write_shared
from spamflow.session import ensure_workers_can_import
from spamflow.sources.tables import read_table

NOT_CAPITALS = bytes(b for b in range(256) if not 65 <= b <= 90)
MARKS = b"#$%&*|"


MEASURES = T.StructType([*(T.StructField(name, T.LongType()) for name in ("words", "distinct", "capitals")),
                         T.StructField("marked", T.BooleanType())])


@F.pandas_udf(MEASURES)
def text_measures(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    """Words, distinct words, letters A-Z and whether a text has any of ``MARKS``; null counts as empty."""
    for texts in batches:
        rows = []
        for text in texts:
            data = (text or "").encode("utf-8", "surrogatepass")
            words = data.split()
            rows.append((len(words), len(set(words)), len(data.translate(None, NOT_CAPITALS)),
                         len(data.translate(None, MARKS)) < len(data)))
        yield pd.DataFrame(rows, columns=MEASURES.names)


def lattice_edges(filters: int) -> list[tuple[int, int, int]]:
    """(state, filter, orders) of every edge of the subset lattice.

    A state has a bit for each filter already applied, and an edge applies one more.  Counted forwards from the
    empty state and backwards from the full one, the orders that reach an edge's start times those that leave its
    end are the orders that use it.
    """
    full = (1 << filters) - 1
    reach, leave = {0: 1}, {full: 1}
    for state in range(1, full + 1):
        reach[state] = sum(reach[state ^ 1 << f] for f in range(filters) if state >> f & 1)
    for state in range(full - 1, -1, -1):
        leave[state] = sum(leave[state | 1 << f] for f in range(filters) if not state >> f & 1)
    return [(state, f, reach[state] * leave[state | 1 << f])
            for state in range(full + 1) for f in range(filters) if not state >> f & 1]


def audit_orders(docs: DataFrame, filters: dict[str, Column], part: Column, flags: dict[str, Column]) -> DataFrame:
    """Follow every order of the filters, all counts taken from one pass over ``docs``.

    ``filters`` has a name of one letter and a condition that fails a document, for at most eight filters; a null
    condition does not fail.  ``flags`` names further counts of removed documents.  Returns for each ``part``,
    ``filter_order`` and ``step`` (from 1): ``kept`` after the step, ``removed`` by it, ``redundant`` (failing it,
    but removed earlier), ``unique_fails`` (failing no other filter), the flags, and ``shapley``, the filter's
    removals summed over all orders.  Parts without documents have no rows.

    Documents are counted by the set of filters they fail.  What an edge of the lattice of applied filters removes
    follows from these few counts, and every step of every order is one of the edges.
    """
    spark, names = docs.sparkSession, list(filters)
    failed = sum((F.when(condition, 1 << i).otherwise(0) for i, condition in enumerate(filters.values())), F.lit(0))
    flagged = [F.when(flag, 1).otherwise(0).cast("long").alias(name) for name, flag in flags.items()]
    cells = docs.select(part.alias("part"), failed.alias("failed"), F.lit(1).cast("long").alias("docs"), *flagged).groupBy(
        "part", "failed").agg(*(F.sum(name).alias(name) for name in ("docs", *flags)))

    edges = F.array(*(F.struct(F.lit(s).alias("state"), F.lit(1 << f).alias("bit"), F.lit(n).alias("orders"))
                      for s, f, n in lattice_edges(len(names))))
    at = cells.withColumn("edge", F.explode(edges)).select("*", "edge.*")
    fails = F.col("failed").bitwiseAND(F.col("bit")) != 0
    earlier = F.col("failed").bitwiseAND(F.col("state")) != 0
    total = lambda name, condition: F.sum(F.when(condition, F.col(name)).otherwise(0))
    steps = at.groupBy("part", "state", "bit", "orders").agg(
        total("docs", ~fails & ~earlier).alias("kept"), total("docs", fails & ~earlier).alias("removed"),
        total("docs", fails & earlier).alias("redundant"), total("docs", F.col("failed") == F.col("bit")).alias("unique_fails"),
        *(total(name, fails & ~earlier).alias(name) for name in flags))
    steps = write_shared(steps, "filter-steps")
    shapley = steps.groupBy("part", "bit").agg(F.sum(F.col("orders") * F.col("removed")).alias("shapley"))

    orders = [("".join(names[f] for f in order), i + 1, sum(1 << f for f in order[:i]), 1 << order[i])
              for order in permutations(range(len(names))) for i in range(len(names))]
    orders = spark.createDataFrame(orders, "filter_order string, step int, state int, bit int")
    return steps.join(shapley, ["part", "bit"]).join(F.broadcast(orders), ["state", "bit"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", *flags, "shapley")


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """Audit five filters for short, repetitive, shouting, marked-up and copied documents by language.

    A copy has the text of a document with a smaller id; null ids come last, and equal ids are no smaller.  If
    labels repeat an id, the higher ones hold.
    """
    docs = read_table(spark, root, "documents")
    ensure_workers_can_import(spark)
    text = F.coalesce("text", F.lit(""))
    rows = write_shared(docs.select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("lang"), F.unhex(F.sha2(text, 256)).alias("digest"),
        F.length(text).alias("chars"), text_measures(text).alias("m")), "measures")
    # A join on digest and id: the copies of a text never meet in one task.
    firsts = rows.groupBy("digest").agg(F.min("doc_id").alias("first"))
    firsts = firsts.select(F.col("digest").alias("of"), "first")
    labels = read_table(spark, root, "labels").groupBy(F.col("doc_id").alias("labelled")).agg(
        F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    known = rows.join(firsts, (F.col("digest") == F.col("of")) & F.col("doc_id").eqNullSafe(F.col("first")), "left").join(
        labels, F.col("doc_id") == F.col("labelled"), "left")
    return audit_orders(known, {
        "A": F.col("m.words") < 100,
        "B": 100 * F.col("m.distinct") < 80 * F.col("m.words"),
        "C": 100 * F.col("m.capitals") > 10 * F.col("chars"),
        "D": F.col("m.marked"),
        "E": F.col("of").isNull(),
    }, F.col("lang"), {"good_lost": F.col("quality") == 1, "toxic_lost": F.col("toxic") == 1})
