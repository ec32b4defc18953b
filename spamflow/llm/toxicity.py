"""Toxic texts found by a small convolutional network over hashed word embeddings."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spamflow.llm.shared import write_shared
from spamflow.llm.words import BYTES, text_words
from spamflow.session import ensure_workers_can_import
from spamflow.sources.tables import read_table

#: At most this many labelled rows are learned from; the ones with the smallest hashed ids are taken.
TRAIN_ROWS = 10_000
BUCKETS, DIMS, FILTERS, WIDTHS = 1 << 20, 8, 8, (1, 2, 3)
#: Rarer words have no embedding.
LEAST_TEXTS = 5
EPOCHS, BATCH, RATE = 6, 32, 0.15
#: Scores are shifted so that this one separates the classes best on the labelled rows that were not learned from.
CUT = 0.3
#: With fewer toxic rows to calibrate on, scores are not shifted and a language has no cut of its own.
LEAST_TOXIC = 20
#: Scores are counted in so many steps for each unit of their log-odds.
STEPS = 50
#: Words and texts that a task scores at once.
SPAN, TEXTS = 1 << 13, 256

#: Everything but letters, digits and non-ASCII bytes separates words; A-Z count as a-z.
GAP = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
FOLDED = BYTES[[b + 32 if 65 <= b <= 90 else b for b in range(256)]]


def word_buckets(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words of whole texts in one row, and where each text begins.

    Every text ends in as many empty places (bucket 0) as the widest filter overlaps, so no filter sees two.
    """
    codes, text, _, _ = text_words([(t or "").encode("utf-8", "surrogatepass") for t in texts], GAP, FOLDED)
    pad = max(WIDTHS)
    begins = np.searchsorted(text, np.arange(len(texts))) + pad * np.arange(len(texts))
    buckets = np.zeros(len(codes) + pad * len(texts), np.int64)
    buckets[np.arange(len(codes)) + pad * text] = (codes % np.uint64(BUCKETS - 1)).astype(np.int64) + 1
    return buckets, begins


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class ToxicityModel:
    """Weights of the network and the cut of each language."""

    rows: np.ndarray = field(default_factory=lambda: np.zeros(BUCKETS, np.int32))
    embeddings: np.ndarray = field(default_factory=lambda: np.zeros((1, DIMS), np.float32))
    #: The filters side by side: for each width and each of its places, DIMS x FILTERS weights.
    filters: np.ndarray = field(default_factory=lambda: np.zeros((DIMS, sum(WIDTHS) * FILTERS), np.float32))
    weights: np.ndarray = field(default_factory=lambda: np.zeros(len(WIDTHS) * FILTERS, np.float32))
    bias: float = -3.0
    shift: float = 0.0
    cuts: dict[str, float] = field(default_factory=dict)

    def score(self, texts: list[str | None]) -> np.ndarray:
        """How likely each text is toxic, 0 to 1.  Null and empty texts have the score of no words."""
        words, begins = word_buckets(texts)
        words = self.rows[words]
        top = np.full((len(begins), len(self.weights)), -np.inf, np.float32)
        for at in range(0, len(words), SPAN):
            part = words[at:at + SPAN + max(WIDTHS) - 1]
            answers = _answers(self.embeddings[part] @ self.filters)[:SPAN]
            first = np.searchsorted(begins, at, "right") - 1
            inside = np.maximum(begins[first:np.searchsorted(begins, at + len(answers))] - at, 0)
            own = slice(first, first + len(inside))
            top[own] = np.maximum(top[own], np.maximum.reduceat(answers, inside))
        return _sigmoid(np.maximum(top, 0) @ self.weights + self.bias + self.shift)


def _answers(projected: np.ndarray) -> np.ndarray:
    """What every filter answers at every place, given each word's share in it; empty places follow the end."""
    out, column = [], 0
    for width in WIDTHS:
        answer = projected[:, column:column + FILTERS].copy()
        for j in range(1, width):
            column += FILTERS
            answer[:-j] += projected[j:, column:column + FILTERS]
        column += FILTERS
        out.append(answer)
    return np.concatenate(out, axis=1)


def train(texts: list[str | None], labels: np.ndarray, seed: int = 7) -> ToxicityModel:
    """Fit the network by Adagrad.  Its scores are not calibrated yet."""
    model, rng = ToxicityModel(), np.random.default_rng(seed)
    labels = np.asarray(labels, np.float32)
    fit = np.arange(len(texts))
    split, counts = [], np.zeros(BUCKETS, np.int64)
    for at in range(0, len(texts), TEXTS):
        words, begins = word_buckets(texts[at:at + TEXTS])
        split += np.split(words.astype(np.int32), begins[1:])
    for words in split:
        counts[np.unique(words)] += 1
    counts[0] = 0
    kept = np.flatnonzero(counts >= LEAST_TEXTS)
    model.rows[kept] = np.arange(1, len(kept) + 1)
    split = [model.rows[words] for words in split]
    model.embeddings = np.vstack([np.zeros(DIMS), rng.normal(0, 0.1, (len(kept), DIMS))]).astype(np.float32)
    model.filters = rng.normal(0, 0.3, model.filters.shape).astype(np.float32)
    sign = np.tile([1, 1, -1], FILTERS)[:len(WIDTHS) * FILTERS]
    model.weights = (np.abs(rng.normal(0, 0.3, len(sign))) * sign).astype(np.float32)
    squares = [np.full_like(x, 1e-6) for x in (model.embeddings, model.filters, model.weights)]
    square_bias, columns = 1e-6, np.arange(len(sign))
    for _ in range(EPOCHS):
        fit = rng.permutation(fit)
        for at in range(0, len(fit), BATCH):
            rows = fit[at:at + BATCH]
            sizes = np.array([len(split[i]) for i in rows])
            part = np.concatenate([split[i] for i in rows])
            starts = np.cumsum(sizes) - sizes
            answers = _answers(model.embeddings[part] @ model.filters)
            pooled = np.maximum.reduceat(answers, starts)
            place, column = np.nonzero(answers == np.repeat(pooled, sizes, axis=0))
            where = np.zeros(pooled.shape, np.int64)
            where[np.searchsorted(starts, place, "right") - 1, column] = place
            error = ((_sigmoid(np.maximum(pooled, 0) @ model.weights + model.bias) - labels[rows]) / len(rows)).astype(np.float32)
            back = error[:, None] * model.weights * (pooled > 0)
            filter_step, hits, hit_steps, block = np.zeros_like(model.filters), [], [], 0
            for k, width in enumerate(WIDTHS):
                own = columns // FILTERS == k
                for j in range(width):
                    hit = part[np.minimum(where[:, own] + j, len(part) - 1)]
                    held_filters = model.filters[:, block:block + FILTERS]
                    filter_step[:, block:block + FILTERS] = np.einsum("nf,nfd->df", back[:, own], model.embeddings[hit])
                    hits.append(hit.ravel())
                    hit_steps.append((back[:, own, None] * held_filters.T[None]).reshape(-1, DIMS))
                    block += FILTERS
            touched, number = np.unique(np.concatenate(hits), return_inverse=True)
            step = np.zeros((len(touched), DIMS), np.float32)
            np.add.at(step, number, np.concatenate(hit_steps))
            step[touched == 0] = 0
            squares[0][touched] += step ** 2
            model.embeddings[touched] -= RATE * step / np.sqrt(squares[0][touched])
            for value, change, square in ((model.filters, filter_step, squares[1]),
                                          (model.weights, np.maximum(pooled, 0).T @ error, squares[2])):
                square += change ** 2
                value -= RATE * change / np.sqrt(square)
            square_bias += float(error.sum()) ** 2
            model.bias -= RATE * float(error.sum()) / np.sqrt(square_bias)
    return model


def _best_cut(counts: pd.DataFrame, default: float) -> float:
    """The middle of the gap between steps of scores at which F1 is greatest.

    ``counts`` has for each step its ``least`` and ``most`` score, its ``texts`` and how many are ``toxic``.
    """
    counts = counts.sort_values("least", ascending=False)
    hits, least, most = counts["toxic"].cumsum().to_numpy(), counts["least"].to_numpy(), counts["most"].to_numpy()
    if not len(hits) or not hits[-1]:
        return default
    best = int(np.argmax(2 * hits / (counts["texts"].cumsum().to_numpy() + hits[-1])))
    below = most[best + 1] if best + 1 < len(most) else least[best] - 1
    return float((least[best] + below) / 2)


def calibrate(model: ToxicityModel, docs: DataFrame, known: DataFrame) -> None:
    """Set the shift and the cut of each language by all ``docs`` whose doc_id is in ``known`` (doc_id, toxic).

    Texts are scored where they are, so that only scores move to their labels.
    """
    score = scorer(docs.sparkSession, model)
    scored = docs.where(~held_out(F.col("doc_id"))).select("doc_id", "lang", score(F.col("text")).alias("score"))
    sure = F.greatest(F.lit(1e-12), F.least(F.lit(1 - 1e-7), F.col("score")))
    odds = scored.join(known, "doc_id").select("lang", "toxic", F.log(sure / (1 - sure)).alias("odds"))
    counts = odds.groupBy("lang", F.floor(F.col("odds") * STEPS).alias("step")).agg(
        F.min("odds").alias("least"), F.max("odds").alias("most"), F.count("*").alias("texts"), F.sum("toxic").alias("toxic")).toPandas()
    level = float(np.log(CUT / (1 - CUT)))
    whole = counts.groupby("step").agg({"least": "min", "most": "max", "texts": "sum", "toxic": "sum"})
    if whole["toxic"].sum() >= LEAST_TOXIC:
        model.shift = level - _best_cut(whole, level)
    for lang, own in counts.groupby("lang"):
        if own["toxic"].sum() >= LEAST_TOXIC:
            model.cuts[lang] = float(_sigmoid(_best_cut(own, level) + model.shift))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a quarter of them by a checksum of the id; null ids are not."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = TRAIN_ROWS) -> ToxicityModel:
    """Train on at most ``rows`` labelled documents in one task, and calibrate on all others that are not held out.

    ``labels`` has doc_id and toxic (0, 1 or null: no label); of repeated ids the higher label holds.  A fifth of
    the labelled documents is never learned from.  Without rows of both classes every text has one low score.
    """
    ensure_workers_can_import(docs.sparkSession)
    known = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    known = known.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    taught = known.where(F.pmod(F.xxhash64("doc_id", F.lit("taught")), F.lit(5)) > 0)
    taught = write_shared(taught.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows), "taught")
    sample = docs.select("doc_id", "text").join(F.broadcast(taught), "doc_id").drop_duplicates(["doc_id"])

    def learn(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("doc_id")
        both = group["toxic"].nunique() > 1
        return pd.DataFrame({"model": [pickle.dumps(train(group["text"].tolist(), group["toxic"].to_numpy()))] if both else []})

    found = sample.groupBy().applyInPandas(learn, "model binary").first()
    if not found:
        return ToxicityModel()
    model = pickle.loads(found["model"])
    calibrate(model, docs, known.join(F.broadcast(taught), "doc_id", "left_anti"))
    return model


def scorer(spark: SparkSession, model: ToxicityModel) -> Callable[[Column], Column]:
    """A column function that scores whole texts with a model of fixed size."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf(T.DoubleType())
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            parts = [shared.value.score(texts[at:at + TEXTS].tolist()) for at in range(0, len(texts), TEXTS)]
            yield pd.Series(np.concatenate([*parts, np.zeros(0)]), dtype=float)

    return score


def _cut_of(model: ToxicityModel) -> Column:
    """The cut of each row's language."""
    cuts = F.create_map(*(F.lit(x) for pair in model.cuts.items() for x in pair)) if model.cuts else None
    return F.lit(CUT) if cuts is None else F.coalesce(F.try_element_at(cuts, F.coalesce("lang", F.lit(""))), F.lit(CUT))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1) and ``toxic``: whether it reaches the cut of the row's language.

    Older columns of these names are replaced.
    """
    score = scorer(docs.sparkSession, model)
    return docs.withColumn("score", score(F.col("text"))).withColumn("toxic", F.col("score") >= _cut_of(model))


def without_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose score stays below the cut of their language."""
    return docs.where(scorer(docs.sparkSession, model)(F.col("text")) < _cut_of(model))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document; ``toxic`` uses the cut of its language, ``predicted`` one cut for all."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    scored = score_toxicity(docs, fit_toxicity(docs, read_table(spark, root, "labels").select("doc_id", "toxic")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= CUT).cast("int").alias("predicted"), "toxic")
