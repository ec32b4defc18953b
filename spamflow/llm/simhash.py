"""SimHash near-duplicates: documents whose 64-bit fingerprints differ in a few bits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spamflow.llm.components import connected_components
from spamflow.llm.shared import join_any_share, parts_for, stored_row, write_shared
from spamflow.session import ensure_workers_can_import
from spamflow.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 2
#: Fingerprint variants that one task compares.
VARIANTS_PER_TASK = 250_000
#: Longer runs of one variant are searched by flipping bits, not by comparing neighbours.
LONG_RUN = 48


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The unsigned 64-bit SimHash of a text: each bit is the majority of its shingles' XXH64 bits.

    A-Z are lower-cased and words are runs of anything but ASCII white space.  Repeated shingles count each
    time.  A text with fewer words than a shingle is one shingle; one without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    size = min(shingle_words, len(words))
    starts = np.concatenate([[0], ends[:-1] + 1])[:len(words) - size + 1].tolist()
    code = xxhash.xxh64_intdigest
    hashes = np.fromiter((code(line[a:b], 42) for a, b in zip(starts, ends[size - 1:].tolist())),
                         np.uint64, len(starts))
    ones = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 1 << 16):
        block = hashes[part:part + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def simhash_column(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The SimHash of a text column as a signed long with the same bits."""

    @F.pandas_udf(T.LongType())
    def fingerprint(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            codes = np.fromiter((simhash(t, shingle_words) for t in texts), np.uint64, len(texts))
            yield pd.Series(codes.view(np.int64))

    return fingerprint(text)


def _variants(fingerprint: Column, max_bits: int) -> Column:
    """(segment, wildcard bit) numbers and keys of a fingerprint's one-wildcard segment variants.

    Cut into ``max_bits // 2 + 1`` segments, two fingerprints within ``max_bits`` have a segment that differs
    in at most one bit, so they share the variant that leaves this bit out.
    """
    segments = max_bits // 2 + 1
    edges = [64 * i // segments for i in range(segments + 1)]
    variants = []
    for low, high in zip(edges, edges[1:]):
        segment = ((1 << high) - 1) ^ ((1 << low) - 1)
        for bit in range(low, high):
            mask = segment & ~(1 << bit)
            kept = fingerprint.bitwiseAND(F.lit(mask - (1 << 64) if mask >> 63 else mask))
            variants.append(F.struct(F.lit(bit).alias("bit"), (F.lit(low) == bit).alias("first"), kept.alias("kept")))
    return F.array(*variants)


def _merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Give linked positions the smallest label of their class."""
    while True:
        one, two = labels[a], labels[b]
        open_ = one != two
        if not open_.any():
            return labels
        a, b = a[open_], b[open_]
        np.minimum.at(labels, np.maximum(one, two)[open_], np.minimum(one, two)[open_])
        while (labels != labels[labels]).any():
            labels = labels[labels]


def _linked(prints: np.ndarray, bit: np.ndarray, first: np.ndarray, segment_of: dict[int, int],
            max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the fingerprints within ``max_bits`` of each other in every run of one variant.

    A pair that agrees on a whole segment shares all its variants, so only the segment's first one links it;
    the others link pairs that differ in their wildcard bit.
    """
    kept = prints & np.array([segment_of[b] & ~(1 << b) for b in range(64)], np.uint64)[bit]
    order = np.lexsort((prints, kept, bit))
    prints, bit, first, kept = prints[order], bit[order], first[order], kept[order]
    starts = np.flatnonzero(np.concatenate([[True], (kept[1:] != kept[:-1]) | (bit[1:] != bit[:-1])]))
    sizes = np.diff(np.append(starts, len(prints)))
    labels = np.arange(len(prints))
    left = np.repeat(starts + sizes, sizes) - np.arange(len(prints)) - 1
    short = np.repeat(sizes <= LONG_RUN, sizes)
    for step in range(1, int(sizes[sizes <= LONG_RUN].max(initial=1))):
        at = np.flatnonzero(short & (left >= step))
        differ = prints[at] ^ prints[at + step]
        near = (np.bitwise_count(differ) <= max_bits) & (first[at] | ((differ >> bit[at].astype(np.uint64)) & np.uint64(1) == 1))
        labels = _merge(labels, at[near], at[near] + step)
    for start, size in zip(starts[sizes > LONG_RUN], sizes[sizes > LONG_RUN]):
        run, wild = prints[start:start + size], int(bit[start])
        free = [b for b in range(64) if not segment_of[wild] >> b & 1]
        flips = [(wild, *more) for n in range(max_bits) for more in combinations(free, n)]
        if first[start]:
            flips += [more for n in range(1, max_bits + 1) for more in combinations(free, n)]
        for flip in flips:
            other = run ^ np.uint64(sum(1 << b for b in flip))
            found = np.minimum(np.searchsorted(run, other), size - 1)
            hit = np.flatnonzero(run[found] == other)
            labels = _merge(labels, start + hit, start + found[hit])
    moved = np.flatnonzero(labels != np.arange(len(labels)))
    return prints[moved], prints[labels[moved]]


def fingerprint_classes(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Classes of fingerprints connected by steps of at most ``max_bits`` differing bits.

    ``prints`` has distinct longs in column ``fingerprint``.  Returns ``node`` and ``component`` for each
    fingerprint that is linked to another one.

    Fingerprints that share a variant meet in one task.  There a union-find keeps one link for each member, so
    a crowded variant makes no more links than it has members; long runs look up their neighbours by flipped
    bits, which takes time in proportion to the run.
    """
    spark = prints.sparkSession
    ensure_workers_can_import(spark)
    parts = parts_for(prints.count() * 64, VARIANTS_PER_TASK)
    segments = max_bits // 2 + 1
    edges = [64 * i // segments for i in range(segments + 1)]
    segment_of = {b: ((1 << high) - 1) ^ ((1 << low) - 1) for low, high in zip(edges, edges[1:])
                  for b in range(low, high)}

    def link(group: pd.DataFrame) -> pd.DataFrame:
        a, b = _linked(group["fingerprint"].to_numpy().view(np.uint64), group["bit"].to_numpy(),
                       group["first"].to_numpy(), segment_of, max_bits)
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)}).drop_duplicates()

    variants = prints.select("fingerprint", F.explode(_variants(F.col("fingerprint"), max_bits)).alias("v"))
    links = variants.select(
        "fingerprint", F.col("v.bit").cast("byte").alias("bit"), F.col("v.first").alias("first"),
        F.pmod(F.xxhash64("v.bit", "v.kept"), F.lit(parts)).cast("int").alias("part"),
    ).groupBy("part").applyInPandas(link, "a long, b long")
    return connected_components(links)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Class every document with those that it reaches by steps of near-equal fingerprints.

    Returns one row for each row of ``docs``: the id, ``fingerprint`` (long) and ``component_id``, the
    smallest id of the class.  Null and empty texts share fingerprint 0 and are linked like any other.  Repeated
    rows give repeated results; a null id is never a class's name unless the class has no other.  Copies of a
    fingerprint are folded into one row before any comparison.
    """
    ensure_workers_can_import(docs.sparkSession)
    prints = write_shared(docs.select(
        F.col(id_col).alias("doc_id"), simhash_column(F.col(text_col), shingle_words).alias("fingerprint")), "prints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least"), F.count("*").alias("copies"))
    classes = fingerprint_classes(distinct.select("fingerprint"), max_bits)
    named = distinct.join(classes, distinct["fingerprint"] == classes["node"]).select("fingerprint", "component", "least")
    smallest = named.groupBy("component").agg(F.min("least").alias("least"))
    linked = named.drop("least").join(smallest, "component").select("fingerprint", F.col("least").alias("linked"))
    names = write_shared(distinct.join(linked, "fingerprint", "left").select(
        "fingerprint", F.coalesce("linked", "least").alias("component_id"), "copies"), "names")
    return join_any_share(prints, names, "fingerprint").select(F.col("doc_id").alias(id_col), "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of a stored Parquet table without those that are near-duplicates of a kept one.

    Of each class the row with the smallest id stays, and one of them if the id repeats.
    """
    rows = docs.withColumn("_key", F.struct(F.col(id_col).alias("id"), stored_row().alias("row")))
    classes = near_duplicates(rows, "_key", text_col, shingle_words, max_bits)
    kept = classes.where(F.col("_key.row") == F.col("component_id.row")).select(F.col("_key.row").alias("_kept"))
    return rows.join(kept, F.col("_key.row") == F.col("_kept"), "left_semi").drop("_key")


def simhash_classes(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint in hexadecimal and the smallest document id of its near-duplicate class."""
    found = near_duplicates(read_table(spark, root, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
