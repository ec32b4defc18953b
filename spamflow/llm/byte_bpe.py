"""Byte-level BPE: Spark folds the ranked merges over the distinct words of each block of texts."""

from __future__ import annotations

import base64
import heapq
import json
import math
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type

from spamflow.session import ensure_workers_can_import
from spamflow.sources.tables import read_table

#: Splits a text into words; merges never cross them.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space in Unicode, for character classes.
WHITE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
#: Characters of text whose distinct words are encoded together.
BLOCK_BYTES = 4 << 20
#: Words of a block whose merges are looked up together.
LOOKED_UP = 20_000
#: Longer words are merged with a heap, whose time does not grow with the square of the length.
LONG_WORD = 1024
#: Texts that are decoded together.
DECODED_ROWS = 256


def read_ranks(path: str) -> dict[bytes, int]:
    """Byte strings and their ranks from a ``.tiktoken`` file; a rank is also the token's id."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def merge_rules(ranks: dict[bytes, int]) -> dict[int, tuple[int, int]]:
    """The two tokens that each longer token is merged from.

    Lower ranks leave exactly two tokens of its bytes, so that merges in the order of their ranks reach it.  A token
    for which they do not has no rule.
    """
    halves = ((rank, merge_long(token, ranks, rank)) for token, rank in ranks.items() if len(token) > 1)
    return {rank: (parts[0], parts[1]) for rank, parts in halves if len(parts) == 2}


def letter(token: int) -> str:
    """The character that stands for a token while a word is merged; surrogates are left out."""
    return chr(token + 1 if token < 0xD7FF else token + 0x801)


def encode_word(word: Column, merges: Column, rules: dict[int, tuple[int, int]]) -> Column:
    """Fold ranked merges over a word of one :func:`letter` for each byte; ``merges`` are tokens by ascending rank.

    Each merge joins its pair wherever it stands, from left to right.
    """
    pairs = [""] * (max(rules, default=0) + 1)
    for rank, (left, right) in rules.items():
        pairs[rank] = letter(left) + letter(right)
    old, new = (F.from_json(F.lit(json.dumps(texts)), "array<string>") for texts in (pairs, [*map(letter, range(len(pairs)))]))
    return F.aggregate(merges, word, lambda text, merge: F.replace(text, F.get(old, merge), F.get(new, merge)))


def merge_long(word: bytes, ranks: dict[bytes, int], below: float = math.inf) -> list[int]:
    """The ids of one word by merges of ranks ``below`` a limit, always the leftmost of the lowest, kept in a heap."""
    ends = list(range(1, len(word) + 1))  # where the token that starts at a byte ends; 0 once merged away
    before = list(range(-1, len(word) - 1))

    def pair(start: int) -> tuple[int, int, int] | None:
        middle = ends[start]
        end = ends[middle] if middle < len(word) else 0
        rank = ranks.get(word[start:end]) if end else None
        return None if rank is None or rank >= below else (rank, start, end)

    heap = [found for start in range(len(word) - 1) if (found := pair(start))]
    heapq.heapify(heap)
    while heap:
        found = heapq.heappop(heap)
        start, end = found[1:]
        if not ends[start] or pair(start) != found:
            continue
        ends[ends[start]], ends[start] = 0, end
        if end < len(word):
            before[end] = start
        for near in (before[start], start):
            if near >= 0 and (more := pair(near)):
                heapq.heappush(heap, more)
    ids, start = [], 0
    while start < len(word):
        ids.append(ranks[word[start:ends[start]]])
        start = ends[start]
    return ids


class _Places(dict):
    """Numbers the distinct words of a block; maps each space-bound unit to its words' numbers as bytes."""

    def __init__(self) -> None:
        super().__init__()
        self.words: dict[str, int] = {}
        self.split = regex.compile(PATTERN.replace(r"[^\s", f"[^{WHITE}").replace(r"\s", f"[{WHITE}]").replace(r"\S", f"[^{WHITE}]"))

    def __missing__(self, unit: str) -> bytes:
        words = self.words
        found = [unit] if unit[unit[0] == " ":].isalpha() else self.split.findall(unit)
        self[unit] = found = b"".join([words.setdefault(word, len(words)).to_bytes(4, "little") for word in found])
        return found


class _Merges:
    """Finds all longer tokens within words by a tree of their bytes."""

    GAP = 256

    def __init__(self, ranks: dict[bytes, int], rules: dict[int, tuple[int, int]]) -> None:
        nodes = {bytes([byte]): byte for byte in range(256)}
        steps = {}
        for token in ranks:
            for end in range(2, len(token) + 1):
                if token[:end] not in nodes:
                    nodes[token[:end]] = len(nodes)
                    steps[nodes[token[:end - 1]] * 257 + token[end - 1]] = nodes[token[:end]]
        self.steps = np.array(sorted(steps), np.int64)
        self.next = np.array([steps[step] for step in self.steps.tolist()], np.int64)
        self.rank = np.full(len(nodes), -1, np.int64)
        self.lost = np.zeros(len(nodes), bool)
        for token, rank in ranks.items():
            if len(token) > 1:
                self.rank[nodes[token]], self.lost[nodes[token]] = (rank, False) if rank in rules else (-1, True)
        self.letters = np.array([*(ord(letter(ranks[bytes([byte])])) for byte in range(256)), 0], "<u4")

    def find(self, words: list[bytes]) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
        """The words in letters, how many tokens each has within, these by word and rank, and words with one that has no rule."""
        sizes = np.array([len(word) + 1 for word in words], np.int64)
        data = np.full(sizes.sum(), self.GAP, np.int64)
        of = np.repeat(np.arange(len(words)), sizes)
        inside = np.ones(len(data), bool)
        inside[np.cumsum(sizes) - 1] = False
        data[inside] = np.frombuffer(b"".join(words), np.uint8)
        at = np.flatnonzero(inside)
        node, found, lost = data[at], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        while len(at) and len(self.steps):
            at = at + 1
            step = node * 257 + data[at]
            place = np.minimum(np.searchsorted(self.steps, step), len(self.steps) - 1)
            goes = self.steps[place] == step
            at, node = at[goes], self.next[place[goes]]
            whole = self.rank[node] >= 0
            found.append(of[at[whole]] << 32 | self.rank[node[whole]])
            lost.append(of[at[self.lost[node]]])
        merges = np.sort(np.concatenate(found))
        texts = self.letters[data].tobytes().decode("utf-32-le").split("\0")[:-1]
        return texts, np.bincount(merges >> 32, minlength=len(words)), merges & 0xFFFFFFFF, np.unique(np.concatenate(lost))


def _blocks(ranks: dict[bytes, int], within: _Merges, kind: pa.DataType):
    """Turn texts into blocks: the distinct words with their merges, and each text as numbers of its words."""
    unit = re.compile(f" ?[^{WHITE}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+")

    def close(places: _Places, ids: list, texts: list[bytes]) -> pa.RecordBatch:
        words = [word.encode() for word in places.words]
        apart = {place for place, word in enumerate(words) if len(word) > LONG_WORD}
        letters, counts, merges = [], [np.zeros(1, np.int64)], []
        for at in range(0, len(words), LOOKED_UP):
            part = [b"" if len(word) > LONG_WORD else word for word in words[at:at + LOOKED_UP]]
            spelled, count, found, lost = within.find(part)
            letters += spelled
            counts.append(count)
            merges.append(found.astype(np.int32))
            apart.update((lost + at).tolist())
        for place in apart:
            letters[place] = ""
        long = [(place, [ranks[words[place]]] if words[place] in ranks else merge_long(words[place], ranks)) for place in apart]
        lists = pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(counts)).astype(np.int32)),
                                         pa.array(np.concatenate([np.zeros(0, np.int32), *merges])))
        whole = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
        return pa.RecordBatch.from_arrays([
            whole(pa.array(ids, kind)), whole(pa.array(texts, pa.binary())), whole(pa.array(letters, pa.string())), whole(lists),
            whole(pa.array([place for place, _ in long], pa.int32())),
            whole(pa.array([np.array(found, "<u4").tobytes() for _, found in long], pa.binary()))],
            ["ids", "texts", "words", "merges", "long", "long_ids"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, ids, texts, size = _Places(), [], [], 0
        for batch in batches:
            for key, value in zip(batch.column(0), batch.column(1)):
                text = value.as_py() or ""
                ids.append(key.as_py())
                texts.append(b"".join(map(places.__getitem__, unit.findall(text))))
                size += len(text)
                if size >= BLOCK_BYTES:
                    yield close(places, ids, texts)
                    places, ids, texts, size = _Places(), [], [], 0
        if ids:
            yield close(places, ids, texts)

    return run


def _spell(schema: pa.Schema):
    """Put the words' token ids in the places of every text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                keys, texts, words, long, long_ids = (column[row].values for column in batch.columns)
                letters = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), "<u4")
                data = np.where(letters > 0xD7FF, letters - 0x801, letters - 1).astype("<u4").tobytes()
                ends = np.concatenate([[0], np.cumsum(pc.utf8_length(words).to_numpy())]) * 4
                of_word = [data[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
                for place, ids in zip(long.to_pylist(), long_ids.to_pylist()):
                    of_word[place] = ids
                for at in range(0, len(keys), 256):
                    found = [b"".join(map(of_word.__getitem__, np.frombuffer(text, "<i4").tolist()))
                             for text in texts[at:at + 256].to_pylist()]
                    yield pa.RecordBatch.from_arrays([keys[at:at + 256], pa.array(found, pa.binary())], schema=schema)

    return run


def encode(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of whole texts as little-endian unsigned 32-bit integers: columns id_col and ``ids``.

    Null and empty texts have no ids; repeated rows are encoded each.  Nothing is shuffled: a task gathers texts
    into blocks of about ``BLOCK_BYTES``, Spark encodes each of a block's distinct words once, and the task puts
    them back in their places.
    """
    ensure_workers_can_import(docs.sparkSession)
    key = docs.schema[id_col].dataType
    out = T.StructType([T.StructField(id_col, key), T.StructField("ids", T.BinaryType())])
    block = T.StructType([T.StructField("ids", T.ArrayType(key)), *T._parse_datatype_string(
        "texts array<binary>, words array<string>, merges array<array<int>>, long array<int>, long_ids array<binary>").fields])
    rules = merge_rules(ranks)
    blocks = docs.select(id_col, text_col).mapInArrow(_blocks(ranks, _Merges(ranks, rules), to_arrow_type(key)), block)
    spelled = blocks.withColumn("words", F.zip_with("words", "merges", lambda word, merges: encode_word(word, merges, rules)))
    return spelled.drop("merges").mapInArrow(_spell(to_arrow_schema(out)), out)


def _join(pieces: dict[int, bytes]):
    """Put the pieces of a few texts at a time together, so that a worker never holds the bytes of a whole batch."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for at in range(0, len(batch), DECODED_ROWS):
                part = batch[at:at + DECODED_ROWS].to_pylist()
                yield pa.array([b"".join(map(pieces.__getitem__, np.frombuffer(x, "<u4").tolist())) for x in part], pa.binary())

    return run


def decode(ids: Column, ranks: dict[bytes, int]) -> Column:
    """The bytes that token ids stand for: their pieces one after the other."""
    return F.arrow_udf(_join({rank: token for token, rank in ranks.items()}), T.BinaryType())(ids)


def multilingual_ranks(folder: str | None = None) -> dict[bytes, int]:
    """The ranks of the many-language vocabulary in a folder (default: ``TOKENIZER_DIR``)."""
    return read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and checksums of every document's ids and of the text decoded from them."""
    ranks = multilingual_ranks()
    encoded = encode(read_table(spark, root, "documents"), ranks)
    return encoded.select("doc_id", F.floor(F.octet_length("ids") / 4).alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(decode(F.col("ids"), ranks), 256).alias("decoded_sha256"))
