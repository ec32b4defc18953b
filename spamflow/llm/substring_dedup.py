"""Exact substring dedup: remove passages whose words already occur earlier in the corpus."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from spamflow.llm.shared import parts_for, write_shared
from spamflow.llm.words import mix, text_words, window_codes
from spamflow.session import ensure_workers_can_import
from spamflow.sources.tables import read_table

WINDOW_WORDS = 20
#: Bytes of text that are kept together, and keys that one task compares.
CHUNK_BYTES, KEYS_PER_TASK = 6 << 20, 2_000_000
#: Window codes are made with two bases, so that only equal passages agree in both.
OTHER_BASE = np.uint64(0xD6E8FEB86659FD93)


def _chunks(text_at: int, chunk_bytes: int) -> Callable:
    """Gather rows into compressed chunks of about ``chunk_bytes`` of text, each with a number of its own."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, size, words = TaskContext.get().partitionId() << 32, [], 0, 0

        def close() -> pa.RecordBatch:
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, held[0].schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                for batch in held:
                    out.write_batch(batch)
            return pa.RecordBatch.from_pydict({"chunk": [number], "size": [size], "rows": [sink.getvalue().to_pybytes()]})

        for batch in batches:
            sizes = pa.compute.fill_null(pa.compute.binary_length(batch.column(text_at)), 0).to_numpy(zero_copy_only=False)
            at = 0
            while at < len(batch):
                fits = int(np.searchsorted(np.cumsum(sizes[at:]), chunk_bytes - size)) + 1
                part = batch.slice(at, fits)
                held.append(part)
                size, at = size + int(sizes[at:at + fits].sum()), at + fits
                if size >= chunk_bytes:
                    yield close()
                    number, held, size = number + 1, [], 0
        if held:
            yield close()

    return run


class _Chunk:
    """The rows of a chunk by ascending id, with their words as codes; equal ids and null ids keep their order."""

    def __init__(self, rows: bytes, id_at: int, text_at: int) -> None:
        table = pa.ipc.open_stream(rows).read_all()
        order = pa.compute.sort_indices(pa.table({"id": table.column(id_at), "n": np.arange(len(table))}),
                                        sort_keys=[("id", "ascending"), ("n", "ascending")])
        self.table = table.take(order)
        self.ids = pa.compute.fill_null(self.table.column(id_at), np.iinfo(np.int64).max).to_numpy()
        self.texts = [(t or "").encode() for t in self.table.column(text_at).to_pylist()]
        self.words, self.text, self.starts, self.ends = text_words(self.texts)

    def windows(self, size: int, base: np.uint64 | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Codes of every ``size`` words, and whether they lie in one text."""
        codes = window_codes(self.words, size, *(() if base is None else (base,)))
        return codes, self.text[:len(codes)] == self.text[size - 1:] if len(codes) else np.zeros(0, bool)


def _pack(task: np.ndarray, **columns: np.ndarray) -> Iterator[dict]:
    """Rows (task, columns as bytes) of all entries of a task."""
    order = np.argsort(task, kind="stable")
    cuts = np.flatnonzero(np.diff(task[order])) + 1
    for part in np.split(order, cuts):
        if len(part):
            yield {"task": int(task[part[0]]), **{name: values[part].tobytes() for name, values in columns.items()}}


def _anchor_keys(codes: np.ndarray, tasks: int) -> tuple[np.ndarray, np.ndarray]:
    """The task that compares a code, and the 30 bits of it that are compared there."""
    return ((codes >> np.uint64(30)) % np.uint64(tasks)).astype(np.int64), (codes & np.uint64((1 << 30) - 1)).astype(np.uint32)


def _groups(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that sorts by the keys, the first one first, and where each group of equal keys begins in it."""
    order = np.lexsort(keys[::-1])
    new = np.zeros(len(order), bool)
    new[:1] = True
    for key in keys:
        new[1:] |= key[order][1:] != key[order][:-1]
    return order, np.flatnonzero(new)


def repeated_passages(docs: DataFrame, transform: Callable, schema: T.StructType, id_col: str = "doc_id",
                      text_col: str = "text", window: int = WINDOW_WORDS, chunk_bytes: int = CHUNK_BYTES,
                      keys_per_task: int = KEYS_PER_TASK) -> DataFrame:
    """Find the words of every text that belong to a passage which also occurs earlier.

    Words are runs of anything but ASCII white space.  A passage is ``window`` or more consecutive words of one
    text; earlier means a smaller id or, in one text, an earlier start.  Null ids come last; rows with equal ids
    have a fixed but arbitrary order.  Null texts and those with fewer words have no passages.

    1. Reference blocks of ``window / 2`` words, which do not overlap, are indexed, and every rolling window of
       that size probes them: any repeat of ``window`` words covers a whole block of its earlier copy.
    2. Around each hit the repeat is extended word by word: all full windows over a hit are compared by two
       64-bit codes, and neighbours that occur earlier join to maximal repeats.

    Texts travel in compressed chunks and keys in packed arrays.  A chunk sends each key once, so a passage in
    every text costs its task one entry a chunk.  ``transform(table, texts, starts, ends, removed)`` makes the
    result's rows from a chunk's table, its texts in UTF-8, the byte span of each word with the number of its
    text in ``starts[0]``, and a mask of the repeated words.
    """
    spark = docs.sparkSession
    ensure_workers_can_import(spark)
    id_at, text_at, block = docs.columns.index(id_col), docs.columns.index(text_col), window // 2
    chunks = write_shared(docs.mapInArrow(_chunks(text_at, chunk_bytes), "chunk long, size long, rows binary"), "chunks")
    tasks = parts_for((chunks.agg(F.sum("size")).first()[0] or 0) // 6, keys_per_task)

    def open_chunk(frame: pd.DataFrame) -> _Chunk:
        return _Chunk(frame["rows"].iloc[0], id_at, text_at)

    def anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            for place in range(len(frame)):
                chunk = open_chunk(frame.iloc[place:place + 1])
                codes, whole = chunk.windows(block)
                first = np.searchsorted(chunk.text, chunk.text[:len(codes)])
                indexed = ((np.arange(len(codes)) - first) % block == 0)[whole]
                task, key = _anchor_keys(codes[whole], tasks)
                order, begins = _groups(task, key)
                if len(order):
                    flags = (np.maximum.reduceat(indexed[order], begins).astype(np.uint32)
                             | (np.diff(np.append(begins, len(order))) > 1).astype(np.uint32) << 1)
                    entries = key[order][begins] << np.uint32(2) | flags
                    yield pd.DataFrame(_pack(task[order][begins], keys=entries)).assign(chunk=frame["chunk"].iloc[place])

    def meet(group: pd.DataFrame) -> pd.DataFrame:
        entries = np.concatenate([np.frombuffer(x, np.uint32) for x in group["keys"]])
        source = np.repeat(np.arange(len(group)), [len(x) // 4 for x in group["keys"]])
        key = entries >> np.uint32(2)
        order, begins = _groups(key)
        sizes = np.diff(np.append(begins, len(order)))
        flags = np.bitwise_or.reduceat(entries[order] & np.uint32(3), begins)
        hit = ((flags & 1) > 0) & ((flags > 1) | (sizes > 1))
        found = order[np.repeat(hit, sizes)]
        rows = list(_pack(source[found], keys=key[found]))
        return pd.DataFrame({"chunk": group["chunk"].to_numpy()[[r["task"] for r in rows]] if rows else [],
                             "task": group["task"].iloc[0], "keys": [r["keys"] for r in rows]}).astype({"chunk": "int64", "task": "int64"})

    def extend(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        none = pd.DataFrame({"task": [], "chunk": [], "codes": [], "others": [], "ids": [], "many": []}).astype({"task": "int64", "chunk": "int64"})
        if not len(left) or not len(right):
            return none
        chunk = open_chunk(left)
        codes, whole = chunk.windows(block)
        task, key = _anchor_keys(codes, tasks)
        hits = np.sort(np.concatenate([np.frombuffer(x, np.uint32).astype(np.int64) | int(t) << 30 for t, x in zip(right["task"], right["keys"])]))
        mine = task << 30 | key
        hit = whole & (hits[np.minimum(np.searchsorted(hits, mine), len(hits) - 1)] == mine)
        full, inside = chunk.windows(window)
        over = np.cumsum(np.concatenate([[0], hit]))
        at = np.flatnonzero(inside & (over[window - block + 1:][:len(full)] > over[:len(full)]))
        if not len(at):
            return none
        other = chunk.windows(window, OTHER_BASE)[0][at]
        target = (full[at] >> np.uint64(40)).astype(np.int64) % tasks
        order, begins = _groups(target, full[at], other)
        one = order[begins]  # the sort is stable: the earliest of a chunk's equal windows
        rows = _pack(target[one], codes=full[at][one], others=(other[one] >> np.uint64(32)).astype(np.uint32),
                     ids=chunk.ids[chunk.text[at[one]]], many=np.diff(np.append(begins, len(order))) > 1)
        return pd.DataFrame(rows).assign(chunk=left["chunk"].iloc[0])[none.columns]

    def settle(group: pd.DataFrame) -> pd.DataFrame:
        codes, others, ids, many = (np.concatenate([np.frombuffer(x, kind) for x in group[name]]) for name, kind in (
            ("codes", np.uint64), ("others", np.uint32), ("ids", np.int64), ("many", bool)))
        source = np.repeat(np.arange(len(group)), [len(x) // 8 for x in group["codes"]])
        number = group["chunk"].to_numpy()[source]
        order = np.lexsort((number, ids, others, codes))
        later = np.zeros(len(order), bool)
        later[order[1:]] = (codes[order][1:] == codes[order][:-1]) & (others[order][1:] == others[order][:-1])
        found = np.flatnonzero(later | many)
        rows = list(_pack(source[found], codes=codes[found], later=later[found]))
        return pd.DataFrame({"chunk": group["chunk"].to_numpy()[[r["task"] for r in rows]] if rows else [],
                             "codes": [r["codes"] for r in rows], "later": [r["later"] for r in rows]}).astype({"chunk": "int64"})

    target_schema = to_arrow_schema(schema)

    def finish(left: pa.Table, right: pa.Table) -> pa.Table:
        if not len(left):
            return target_schema.empty_table()
        chunk = _Chunk(left.column("rows")[0].as_py(), id_at, text_at)
        removed = np.zeros(len(chunk.words) + 1, np.int64)
        if len(right):
            known = np.concatenate([np.frombuffer(x, np.uint64) for x in right.column("codes").to_pylist()])
            later = np.concatenate([np.frombuffer(x, bool) for x in right.column("later").to_pylist()])
            order = np.argsort(known, kind="stable")
            known, later = known[order], later[order]
            codes, inside = chunk.windows(window)
            place = np.minimum(np.searchsorted(known, codes), len(known) - 1)
            at = np.flatnonzero(inside & (known[place] == codes))
            first = np.zeros(len(at), bool)
            first[np.unique(codes[at], return_index=True)[1]] = True
            at = at[later[place[at]] | ~first]
            np.add.at(removed, at, 1)
            np.add.at(removed, at + window, -1)
        mask = np.cumsum(removed)[:-1] > 0
        return transform(chunk.table, chunk.texts, (chunk.text, chunk.starts), chunk.ends, mask).cast(target_schema)

    keys = chunks.select("chunk", "rows").mapInPandas(anchors, "task long, keys binary, chunk long")
    hits = keys.groupBy("task").applyInPandas(meet, "chunk long, task long, keys binary")
    windows = chunks.select("chunk", "rows").groupBy("chunk").cogroup(hits.groupBy("chunk")).applyInPandas(
        extend, "task long, chunk long, codes binary, others binary, ids binary, many binary")
    settled = windows.groupBy("task").applyInPandas(settle, "chunk long, codes binary, later binary")
    return chunks.select("chunk", "rows").groupBy("chunk").cogroup(settled.groupBy("chunk")).applyInArrow(finish, schema)


def _per_text(texts: list[bytes], places: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Where the words of each text begin, and the end of the last."""
    return np.searchsorted(places[0], np.arange(len(texts) + 1))


def cut_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW_WORDS) -> DataFrame:
    """The rows of ``docs`` with every passage that occurs earlier cut out of the text.

    All columns stay.  Texts without such a passage stay as they are, to the byte; in others the white space
    after a cut word goes with it.  A text that is repeated throughout becomes empty, and null stays null.
    """
    at = docs.columns.index(text_col)

    def cut(table: pa.Table, texts: list[bytes], places: tuple, ends: np.ndarray, removed: np.ndarray) -> pa.Table:
        begins, out = _per_text(texts, places), table.column(at).to_pylist()
        for i in np.unique(places[0][removed]):
            own = slice(begins[i], begins[i + 1])
            starts, gone = places[1][own], removed[own]
            turns = np.flatnonzero(np.diff(np.concatenate([[True], gone, [True]]).astype(np.int8)))
            stops = np.append(starts, len(texts[i]))
            head = texts[i][:starts[0]] if not gone[0] else b""
            out[i] = (head + b"".join(texts[i][stops[a]:stops[b]] for a, b in zip(turns[::2], turns[1::2]))).decode()
        return table.set_column(at, table.schema.names[at], pa.array(out, pa.string()))

    return repeated_passages(docs, cut, docs.schema, id_col, text_col, window)


def repeat_report(spark: SparkSession, root: str) -> DataFrame:
    """Word counts of every document, how many belong to an earlier passage, and a checksum of the others."""

    def report(table: pa.Table, texts: list[bytes], places: tuple, ends: np.ndarray, removed: np.ndarray) -> pa.Table:
        begins, sums, gone = _per_text(texts, places), [], np.concatenate([[0], np.cumsum(removed)])
        for i, text in enumerate(texts):
            if gone[begins[i]] == gone[begins[i + 1]]:
                kept = text.split()
            else:
                kept = [w for w, r in zip(text.split(), removed[begins[i]:begins[i + 1]].tolist()) if not r]
            sums.append(hashlib.sha256(b" ".join(kept)).hexdigest())
        return pa.table({"doc_id": table.column(0), "n_words": np.diff(begins), "n_removed": np.diff(gone[begins]), "kept_sha256": sums})

    return repeated_passages(read_table(spark, root, "documents").select("doc_id", "text"), report, T._parse_datatype_string(
        "doc_id long, n_words long, n_removed long, kept_sha256 string"))
