"""Best-fit packing of tokenised documents into training sequences, certified by lower bounds."""

from __future__ import annotations

import os
import string
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from spamflow.llm.shared import parts_for, write_shared
from spamflow.session import ensure_workers_can_import
from spamflow.sources.tables import read_table

CAPACITY = 2048
#: Ends every document.
END_ID = 0
#: Words whose ids a Python worker keeps at hand, also while it is idle.  Fewer take less memory and more time.
CACHED_WORDS = 400_000
#: ASCII punctuation but the apostrophe, which may begin a token of its own kind.
PUNCTUATION = string.punctuation.replace("'", "")
#: Pieces that one task packs.
PIECES_PER_TASK = 50_000


class _WordIds(dict):
    """Token ids of words as little-endian unsigned 32-bit integers."""

    def __init__(self, tokenizer: str, most: int = CACHED_WORDS) -> None:
        super().__init__()
        self.most = most
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.encode_special_tokens = True
        self.parts: dict[str, bytes] = {"": b""}

    @staticmethod
    def _split(word: bytes) -> tuple[str, str]:
        """A word and the ASCII punctuation at its end, which the tokenizer parts from a letter or digit."""
        whole = word.decode()
        core = whole.rstrip(PUNCTUATION)
        if not core or not core[-1].isalnum():
            return whole, ""
        return core.lower() if core.isascii() else core, whole[len(core):]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of whole texts.  Beyond ``most`` words, new ones are forgotten after their texts."""
        lists = [(text or "").encode().split() for text in texts]
        new = {word: self._split(word) for word in set().union(*lists) if word not in self}
        parts = list({part for pair in new.values() for part in pair if part not in self.parts})
        for part, found in zip(parts, self.tokenizer.encode_batch_fast(parts, add_special_tokens=False)):
            self.parts[part] = array("I", found.ids).tobytes()
        self.update((word, self.parts[core] + self.parts[tail]) for word, (core, tail) in new.items())
        encoded = [b"".join(map(self.__getitem__, words)) for words in lists]
        for known, fresh in ((self, new), (self.parts, parts)):
            if len(known) > self.most:
                for word in fresh:
                    del known[word]
        return encoded


@lru_cache(maxsize=1)
def _word_ids(tokenizer: str, most: int) -> _WordIds:
    """One table for all tasks of a Python worker, which has one core to itself."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return _WordIds(tokenizer, most)


def token_pieces(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                 capacity: int = CAPACITY, only_checksums: bool = False, cached_words: int = CACHED_WORDS) -> DataFrame:
    """Tokenise whole texts, close each with ``END_ID`` and cut those longer than ``capacity``.

    ``tokenizer`` is the JSON text of a word-level tokenizer: one that drops white space and never joins what it
    separates, so each distinct word is encoded once.  Returns id_col, piece (from 0), start, length and ids
    (little-endian unsigned 32-bit integers) or, with ``only_checksums``, the CRC-32 of these as ids_crc32.  A null or empty text is one piece with only ``END_ID``.
    """
    ensure_workers_can_import(docs.sparkSession)
    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType), *T._parse_datatype_string(
        "piece int, start long, length long, " + ("ids_crc32 long" if only_checksums else "ids binary")).fields])
    names = schema.names

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = _word_ids(tokenizer, cached_words)
        end, width = np.array([END_ID], "<u4").tobytes(), 4 * capacity
        last = pa.int64() if only_checksums else pa.binary()
        for batch in batches:
            for first in range(0, len(batch), 512):
                part = batch.slice(first, 512)
                rows = [[], [], [], [], []]
                for place, data in enumerate(ids_of.encode(part.column(1).to_pylist())):
                    data += end
                    for piece, at in enumerate(range(0, len(data), width)):
                        ids = data[at:at + width]
                        value = zlib.crc32(ids) if only_checksums else ids
                        for column, value in zip(rows, (place, piece, at // 4, len(ids) // 4, value)):
                            column.append(value)
                yield pa.RecordBatch.from_arrays([
                    part.column(0).take(pa.array(rows[0], pa.int32())), pa.array(rows[1], pa.int32()),
                    pa.array(rows[2], pa.int64()), pa.array(rows[3], pa.int64()), pa.array(rows[4], last)], names)

    return docs.select(id_col, text_col).mapInArrow(cut, schema)


def least_bins(sizes: np.ndarray, capacity: int = CAPACITY) -> int:
    """A lower bound on the bins that pieces of these sizes need, by two families of dual-feasible functions.

    The first (Martello and Toth) counts pieces of more than ``capacity - limit`` as full and drops those below
    ``limit``; the second (Fekete and Schepers) rounds shares of the capacity to multiples of 1/k.
    """
    counts = np.bincount(sizes, minlength=capacity + 1).astype(np.int64)
    size = np.arange(capacity + 1)
    used, above = np.cumsum(counts * size), np.cumsum(counts[::-1])[::-1]
    limit = np.arange(capacity // 2 + 1)
    full = np.where(limit > 0, above[np.minimum(capacity - limit + 1, capacity)], 0)
    between = used[capacity - limit] - np.where(limit > 0, used[limit - 1], 0)
    best = int((full - (-between // capacity)).max())
    for k in range(1, 65):
        scaled = (k + 1) * size
        share = np.where(scaled % capacity == 0, size * k, scaled // capacity * capacity)
        best = max(best, -(-int((counts * share).sum()) // (k * capacity)))
    return best


def best_fit(sizes: np.ndarray, capacity: int = CAPACITY) -> tuple[np.ndarray, np.ndarray, int]:
    """Best-fit decreasing: (bin, offset) of every piece and the number of bins."""
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, count = 0, 0  # a bit of rooms is set where a bin has that much room
    for place in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[place])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen, count = capacity, count, count + 1
        bins[place], offsets[place] = chosen, capacity - room
        left = room - size
        if left:
            by_room[left].append(chosen)
            rooms |= 1 << left
    return bins, offsets, count


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Pack pieces into as few sequences as found: adds ``sequence_id`` and ``offset`` to every row.

    ``length`` must be 1 to ``capacity``; other columns are carried along (older ``sequence_id`` and ``offset``
    columns are replaced).  Sequence ids are unique but not consecutive, and offsets have no gaps.

    Pieces are dealt to tasks at random and packed there best-fit decreasing.  A task whose count equals its
    lower bound is done.  The sequences with room left by all others are dealt anew, whole, and their pieces
    repacked; a task keeps the new packing only if it has fewer sequences.  This ends when every task is
    certified or a round saves nothing.
    """
    spark = pieces.sparkSession
    ensure_workers_can_import(spark)
    plain = pieces.drop("sequence_id", "offset")
    schema = T.StructType([*plain.schema.fields, *T._parse_datatype_string(
        "sequence_id long, offset long, _open boolean, _saved int").fields])

    def repack(turn: int):
        def run(group: pd.DataFrame) -> pd.DataFrame:
            part = int(group["_part"].iloc[0])
            sizes = group["length"].to_numpy(np.int64)
            bins, offsets, count = best_fit(sizes, capacity)
            old = group["sequence_id"].nunique() if turn else count + 1
            done = min(count, old) <= least_bins(sizes, capacity)
            out = group.drop(columns="_part")
            if count < old:
                out["sequence_id"], out["offset"] = bins + ((turn << 56) + (part << 24)), offsets
            used = out.groupby("sequence_id")["length"].transform("sum").to_numpy()
            out["_open"] = (used < capacity) & (not done)
            out["_saved"] = np.where(np.arange(len(out)) == 0, old - min(count, old), 0)
            return out[schema.names]

        return run

    open_ = plain.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")})
    rows, closed, turn = plain.count(), [], 0
    deal = F.pmod(F.xxhash64(*plain.columns), F.lit(1 << 20)) / (1 << 20)
    while True:
        dealt = open_.withColumn("_part", F.floor(deal * parts_for(rows, PIECES_PER_TASK)).cast("int"))
        packed = write_shared(dealt.groupBy("_part").applyInPandas(repack(turn), schema), "packed")
        state = packed.agg(F.count_if("_open").alias("open"), F.sum("_saved").alias("saved")).first()
        last = not state["open"] or (turn and not state["saved"]) or rows <= PIECES_PER_TASK
        closed.append(packed if last else packed.where("not _open"))
        if last:
            break
        open_, rows, turn = packed.where("_open").drop("_open", "_saved"), state["open"], turn + 1
        deal = F.pmod(F.xxhash64("sequence_id", F.lit(turn)), F.lit(1 << 20)) / (1 << 20)
    result = closed[0]
    for part in closed[1:]:
        result = result.union(part)
    return result.drop("_open", "_saved")


def packed_tokens(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                  cached_words: int = CACHED_WORDS) -> DataFrame:
    """Tokenise and pack whole texts: the columns of ``token_pieces`` with ``sequence_id`` and ``offset``.

    Only numbers and lengths of pieces are packed; their ids stay where they were written until then.
    """
    pieces = token_pieces(docs, tokenizer, id_col, text_col, cached_words=cached_words).withColumn("_number", F.monotonically_increasing_id())
    pieces = write_shared(pieces, "pieces")
    places = write_shared(pack(pieces.select("_number", "length")).drop("length"), "places")
    return pieces.join(places, "_number").drop("_number")


def word_tokenizer(folder: str | None = None) -> str:
    """The JSON text of the word-level tokenizer in a folder (default: ``TOKENIZER_DIR``)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of every document lies in the packed sequences, with a checksum of its ids."""
    pieces = token_pieces(read_table(spark, root, "documents"), word_tokenizer(), only_checksums=True)
    packed = pack(write_shared(pieces, "pieces"))
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
