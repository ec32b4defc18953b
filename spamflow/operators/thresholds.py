"""What a spam threshold stops: cumulative counts over all thresholds, without a sort in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spamflow.functions import metrics

#: Margins are sorted within this many ranges of about equal size.
RANGES = 256


def threshold_tradeoff(scored: DataFrame, ham_limits: Sequence[int]) -> DataFrame:
    """The most spam that one threshold on ``margin`` can stop while it stops at most ``ham_limits`` of 1000 ham.

    ``scored`` has ``label`` (0 ham, 1 spam) and ``margin``; a threshold stops all rows whose margin reaches it.  Returns one
    row for each limit with ``ham_stopped, spam_stopped, n_ham, n_spam, spam_share`` and ``auc``, the share of pairs of a
    ham and a spam in which the spam has the larger margin, equal ones counting half.  Shares of nothing are NULL.
    """
    found = scored.groupBy("margin").agg(F.count_if(F.col("label") == 0).alias("ham"), F.count_if(F.col("label") == 1).alias("spam"))
    found = found.persist(StorageLevel.MEMORY_AND_DISK)
    cuts = found.agg(F.percentile_approx("margin", [i / RANGES for i in range(1, RANGES)])).first()[0] or []
    cuts = sorted(set(cuts))
    part = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut <= F.col("margin"))) if cuts else F.lit(0)
    found = found.withColumn("part", part)

    above, n_ham, n_spam = [(0, 0)] * (len(cuts) + 1), 0, 0
    sums = {r["part"]: r for r in found.groupBy("part").agg(F.sum("ham").alias("ham"), F.sum("spam").alias("spam")).collect()}
    for number in sorted(sums, reverse=True):
        above[number] = (n_ham, n_spam)
        n_ham, n_spam = n_ham + sums[number]["ham"], n_spam + sums[number]["spam"]

    down = Window.partitionBy("part").orderBy(F.desc("margin")).rowsBetween(Window.unboundedPreceding, 0)

    def stopped(name: str, place: int):
        return F.get(F.array(*(F.lit(pair[place]).cast("long") for pair in above)), F.col("part")) + F.sum(name).over(down)

    curve = found.select("ham", "spam", stopped("ham", 0).alias("h"), stopped("spam", 1).alias("s"))
    # a struct's maximum is the most spam, then the least ham
    best = [F.max(F.when(1000 * F.col("h") <= limit * n_ham, F.struct("s", (-F.col("h")).alias("h")))).alias(f"_{limit}")
            for limit in ham_limits]
    pairs = F.sum(F.col("spam") * (n_ham - F.col("h") + F.col("ham") / 2))
    row = curve.agg(*best, pairs.alias("pairs"))
    every = F.explode(F.array(*(F.struct(F.lit(limit).alias("ham_limit"), F.col(f"_{limit}").alias("best")) for limit in ham_limits)))
    return row.select(every.alias("at"), "pairs").select(
        # where no spam can be stopped, stopping nothing loses the least ham
        "at.ham_limit", F.when(F.col("at.best.s") > 0, -F.col("at.best.h")).otherwise(0).cast("long").alias("ham_stopped"),
        F.coalesce("at.best.s", F.lit(0)).cast("long").alias("spam_stopped"),
        F.lit(n_ham).cast("long").alias("n_ham"), F.lit(n_spam).cast("long").alias("n_spam"), "pairs").select(
        "ham_limit", "ham_stopped", "spam_stopped", "n_ham", "n_spam",
        metrics.ratio("spam_stopped", "n_spam").alias("spam_share"),
        metrics.ratio("pairs", F.lit(float(n_ham) * n_spam)).alias("auc"))
