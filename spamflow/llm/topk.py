"""Exact top-k inner products from an impact-ordered index that is read score at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spamflow.llm.shared import parts_for, write_shared
from spamflow.session import ensure_workers_can_import
from spamflow.sources.tables import read_table

#: Rows of one index block and of one query block.  A task meets one of each.
BLOCK_ROWS, QUERY_ROWS = 32_768, 8_192
#: Queries that a task scores at once.
QUERY_STEP = 64
#: The index is left for exact scores once at most this share of a block can still be among the best.
FEW = 1 / 64


def quantise(vector: Column, steps: int = 256) -> Column:
    """Components as whole impacts ``floor(steps * x)``; null if the vector or a component is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(F.lit(float(steps)) * x.cast("double"))))


def posting_segments(vectors: np.ndarray) -> Iterator[tuple[int, list[tuple[int, np.ndarray, np.ndarray]]]]:
    """Postings by descending impact: (limit, segments), where no posting left has an impact of ``limit`` or more.

    A segment (dimension, rows, impacts) holds the rows whose impact in that dimension has one magnitude class;
    a class ends at the next power of two.
    """
    size = np.abs(vectors)
    level = np.frexp(size)[1]
    for top in range(int(level.max(initial=0)), 0, -1):
        rows, dims = np.nonzero(level == top)
        order = np.argsort(dims, kind="stable")
        rows, dims = rows[order], dims[order]
        cuts = np.flatnonzero(np.diff(dims)) + 1
        segments = [(int(d[0]), r, vectors[r, d[0]]) for d, r in zip(np.split(dims, cuts), np.split(rows, cuts)) if len(r)]
        yield 1 << (top - 1), segments


def best_rows(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
              k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's k best rows of a block, ties to smaller ids, without rows that bear its own id.

    Scores are accumulated from the posting segments of the greatest impacts down.  What a row can still gain or
    lose is bounded by the length of its unread part times that of the query.  Once these bounds prove that all
    but a few rows stay below a query's k-th best, the possible members are scored exactly and the rest is
    never read.  Returns query numbers, row numbers and scores.
    """
    index = list(posting_segments(vectors))
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for begin in range(0, len(queries), QUERY_STEP):
        block = queries[begin:begin + QUERY_STEP]
        own = query_ids[begin:begin + QUERY_STEP, None] == ids[None, :]
        scores = np.zeros((len(block), len(ids)))
        unread = (vectors ** 2).sum(1)
        length = np.sqrt((block ** 2).sum(1))
        open_ = np.arange(len(block))
        for _, segments in index:
            part = np.zeros_like(vectors)
            for dim, rows, impacts in segments:
                part[rows, dim] = impacts
                unread[rows] -= impacts ** 2
            scores[open_] += block[open_] @ part.T
            slack = length[open_, None] * np.sqrt(np.maximum(unread, 0))[None, :]
            low = np.where(own[open_], -np.inf, scores[open_] - slack)
            least = np.partition(low, -k, axis=1)[:, -k] if k < len(ids) else np.full(len(open_), -np.inf)
            member = ~own[open_] & (scores[open_] + slack * (1 + 1e-9) + 1e-6 >= least[:, None])
            proven = (member.sum(1) <= max(k, FEW * len(ids))) | (not unread.any())
            q, r = np.nonzero(member[proven])
            q = open_[proven][q]
            exact = np.einsum("ij,ij->i", block[q], vectors[r])
            found.append((q + begin, r, exact))
            open_ = open_[~proven]
            if not len(open_):
                break
        else:
            q, r = np.nonzero(~own[open_])
            found.append((open_[q] + begin, r, scores[open_[q], r]))
    q, r, score = (np.concatenate([part[i] for part in found]) for i in range(3))
    order = np.lexsort((ids[r], -score, q))
    q, r, score = q[order], r[order], score[order]
    rank = np.arange(len(q)) - np.searchsorted(q, q)
    return q[rank < k], r[rank < k], score[rank < k]


def top_k(candidates: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id",
          vector_col: str = "embedding") -> DataFrame:
    """The k candidates with the greatest inner product of quantised vectors for every query.

    Both inputs have an id and a vector.  Rows with a null id and vectors that are null or hold a null or
    non-finite component take no part, nor does a candidate with the query's own id.  Vectors of another length
    than the query's have no score with it.  Repeated candidate rows count each; repeated query rows are
    answered once.  Returns query_id, rank (from 1), the candidate's id and score; ties go to smaller ids.

    Both sides are cut into blocks, and each pair of blocks meets in one task, so memory is bounded by the two
    block sizes and the rows moved by the candidates times the number of query blocks.
    """
    spark = candidates.sparkSession
    ensure_workers_can_import(spark)

    def usable(df: DataFrame) -> DataFrame:
        rows = df.select(F.col(id_col).alias("id"), quantise(F.col(vector_col)).alias("impacts"))
        return rows.where("id is not null and impacts is not null").withColumn("dims", F.size("impacts"))

    rows = write_shared(usable(candidates), "impacts")
    asked = write_shared(usable(queries).distinct(), "asked")
    blocks, asks = parts_for(rows.count(), BLOCK_ROWS), parts_for(asked.count(), QUERY_ROWS)
    code = F.xxhash64("id", "impacts")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = rows.withColumn("block", F.pmod(code, F.lit(blocks)).cast("int")).withColumn("ask", every(asks))
    right = asked.withColumn("ask", F.pmod(code, F.lit(asks)).cast("int")).withColumn("block", every(blocks))

    def search(block: pd.DataFrame, ask: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame({"query_id": [], "query": [], "id": [], "score": []})]
        if len(block) and len(ask):
            ids, vectors = block["id"].to_numpy(), np.array(block["impacts"].tolist(), float)
            query_ids, asked_for = ask["id"].to_numpy(), np.array(ask["impacts"].tolist(), float)
            q, r, score = best_rows(ids, vectors, query_ids, asked_for, k)
            out = [pd.DataFrame({"query_id": query_ids[q], "query": ask["query"].to_numpy()[q], "id": ids[r],
                                 "score": score})]
        return out[0].astype({"query_id": "int64", "query": "int64", "id": "int64", "score": "int64"})

    keys = ("block", "ask", "dims")
    met = left.groupBy(*keys).cogroup(right.withColumn("query", code).groupBy(*keys)).applyInPandas(
        search, "query_id long, query long, id long, score long")
    order = Window.partitionBy("query_id", "query").orderBy(F.desc("score"), "id")
    return met.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(id_col), "score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    vectors = read_table(spark, root, "embeddings").select("vec_id", "embedding")
    return top_k(vectors, vectors.where("vec_id % 50 = 0"))
