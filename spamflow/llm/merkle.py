"""A Merkle tree over the rows of a dataset, with each row's place found by ranks in bitmaps of ids."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spamflow.llm.shared import write_shared
from spamflow.session import ensure_workers_can_import
from spamflow.sources.tables import read_table

#: Levels of the tree that one task builds at a time: a block has up to 4,096 nodes below its root.
LEVELS = 12
#: Ids share a bitmap when they agree in all but so many low bits.
LOW_BITS = 15
EMPTY = hashlib.sha256(b"").hexdigest()


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of a row's values, each with its length in UTF-8 bytes before it, or ``-`` if null."""
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(v.cast("string")).cast("string"), F.lit(":"), v.cast("string")),
                                        F.lit("-")) for v in values)), 256)


def leaf_places(leaves: DataFrame, low_bits: int = LOW_BITS) -> DataFrame:
    """Add ``place``, the number of a row in its part by ascending id from 0, and ``rows`` of the part.

    ``leaves`` is stored and has ``part``, ``id`` and ``leaf``.  Ids that agree in their high bits share a bitmap.  A
    directory has the bitmaps with the rows before each of them; a row's place is that plus the bits below its
    own.  Nothing is sorted but the bitmaps with repeated ids or null ids, which come first: their rows go by id,
    then by leaf.
    """
    high = F.coalesce(F.shiftright("id", low_bits), F.lit(-1 << 60))
    low = F.coalesce(F.col("id").bitwiseAND(F.lit((1 << low_bits) - 1)), F.lit(0))
    keyed = leaves.withColumns({"high": high, "low": low})
    bitmaps = keyed.groupBy("part", "high").agg(
        F.call_function("bitmap_construct_agg", F.col("low")).alias("bits"), F.count("*").alias("here"))
    bitmaps = write_shared(bitmaps, "bitmaps")
    before = Window.partitionBy("part").orderBy("high").rowsBetween(Window.unboundedPreceding, -1)
    directory = bitmaps.select("part", "high", (F.call_function("bitmap_count", "bits") < F.col("here")).alias("repeats"),
                               F.coalesce(F.sum("here").over(before), F.lit(0)).alias("before"))
    rows = bitmaps.groupBy("part").agg(F.sum("here").alias("rows"))
    directory = write_shared(directory.join(rows, "part"), "directory")
    known = keyed.join(directory, ["part", "high"]).join(bitmaps.drop("here"), ["part", "high"])
    byte = F.floor(F.col("low") / 8).cast("int")
    own = F.conv(F.hex(F.substring("bits", byte + 1, F.lit(1))), 16, 10).cast("int")
    below = F.call_function("bitmap_count", F.substring("bits", F.lit(1), byte)) + F.bit_count(
        own.bitwiseAND(F.call_function("shiftleft", F.lit(1), (F.col("low") % 8).cast("int")) - 1))
    ranked = known.where("not repeats").withColumn("place", F.col("before") + below)
    if directory.where("repeats").limit(1).count():
        at = F.row_number().over(Window.partitionBy("part", "high").orderBy("id", "leaf")) - 1
        ranked = ranked.unionByName(known.where("repeats").withColumn("place", F.col("before") + at))
    return ranked.select(*leaves.columns, "place", "rows")


def _parents(nodes: list[str]) -> list[str]:
    """The next level: every two nodes are hashed as one, and so is a last node alone."""
    return [hashlib.sha256("".join(nodes[i:i + 2]).encode()).hexdigest() for i in range(0, len(nodes), 2)]


def _tree(nodes: list[str], rows: int, levels: int) -> list[list[str]]:
    """The levels above the nodes of a block: up to one root if the part's ``rows`` all fit, or as many as a block has."""
    tree = [nodes]
    while len(tree[-1]) > 1 if rows <= 1 << levels else len(tree) <= levels:
        tree.append(_parents(tree[-1]))
    return tree


def _path(tree: list[list[str]], slot: int) -> list[list[str]]:
    """(left, right) siblings of a node on every level, an empty text for none."""
    path = []
    for nodes in tree[:-1]:
        path.append([nodes[slot - 1], ""] if slot % 2 else ["", nodes[slot + 1] if slot + 1 < len(nodes) else ""])
        slot //= 2
    return path


def fold(leaf: str, path: list[list[str]]) -> str:
    """The root that follows from a leaf and its siblings."""
    for left, right in path:
        leaf = hashlib.sha256((left + leaf + right).encode()).hexdigest()
    return leaf


def _blocks(nodes: DataFrame, carried: str, levels: int) -> DataFrame:
    """Put the nodes of each block into their slots and find the block's root.

    ``nodes`` has part, place, rows (nodes of the part on this level), node and further columns, which ``carried``
    lists with their types; they go along as lists.
    """
    columns, size = [column.split()[0] for column in carried.split(", ") if column], 1 << levels

    def gather(group: pd.DataFrame) -> pd.DataFrame:
        first = group.iloc[0]
        slots = (group["place"] % size).to_numpy()
        held = {}
        for name in ("node", *columns):
            array = [None] * len(group)
            for slot, value in zip(slots.tolist(), group[name].tolist()):
                array[slot] = value
            held[name] = [array]
        root = _tree(held["node"][0], first["rows"], levels)[-1][0]
        return pd.DataFrame({"part": [first["part"]], "block": [first["place"] // size], "rows": [first["rows"]], "root": [root], **held})

    lists = "".join(f", {c.split()[0]} array<{c.split()[1]}>" for c in carried.split(", ") if c)
    keyed = nodes.withColumn("block", F.floor(F.col("place") / size))
    return keyed.groupBy("part", "block").applyInPandas(
        gather, f"part string, block long, rows long, root string, node array<string>{lists}")


def _paths(blocks: DataFrame, above: DataFrame, levels: int) -> DataFrame:
    """The path of every node in ``blocks`` up to the top, as JSON, given those of the blocks' roots."""

    def extend(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                tree, rest = _tree(list(row.node), row.rows, levels), json.loads(row.path)
                yield pd.DataFrame({"part": row.part, "block": [(row.block << levels) + i for i in range(len(row.node))],
                                    "path": [json.dumps(_path(tree, i) + rest) for i in range(len(row.node))],
                                    "subroot": row.subroot, "top": row.top})

    return blocks.select("part", "block", "rows", "node").join(above, ["part", "block"]).mapInPandas(
        extend, "part string, block long, path string, subroot string, top string")


def prove(leaves: DataFrame, levels: int = LEVELS, low_bits: int = LOW_BITS) -> DataFrame:
    """Build a tree over each part and one over the parts' roots, and check every row's claim against it.

    ``leaves`` is stored and has ``part`` (string, not null), ``id`` (long), ``leaf`` and ``claim``: hexadecimal digests
    of a row as it was and as it is now, null for an unchanged one.  Leaves ascend by id, parts bytewise.  Every two nodes become the digest of both
    texts and a last one alone that of its own, until one remains; a lone leaf is a root itself.

    Returns id, leaf, ``subroot`` of the part, ``root``, ``proof_sha256`` (digest of the siblings on the way up, from
    left to right on each level), ``folded_root`` (what follows from the claim and the siblings) and ``verified``.

    Leaves move once, to the blocks that their places name, each of ``levels`` levels.  The roots of blocks are the leaves of the
    next round; a billion rows need three.  Only the roots of the parts meet in one task.
    """
    spark = leaves.sparkSession
    ensure_workers_can_import(spark)
    nodes = leaf_places(leaves, low_bits).withColumnRenamed("leaf", "node").withColumn("id", F.col("id").cast("string"))
    carried, rounds = "id string, claim string", []
    while True:
        rounds.append(write_shared(_blocks(nodes, carried, levels), "tree"))
        if not rounds[-1].where(F.col("rows") > 1 << levels).limit(1).count():
            break
        nodes, carried = rounds[-1].select("part", F.col("block").alias("place"), F.ceil(F.col("rows") / (1 << levels)).alias("rows"),
                                           F.col("root").alias("node")), ""

    def top(group: pd.DataFrame) -> pd.DataFrame:
        group = group.iloc[sorted(range(len(group)), key=lambda i: group["part"].iloc[i].encode())]
        tree = _tree(group["root"].tolist(), 0, levels)
        return pd.DataFrame({"part": group["part"], "block": 0, "path": [json.dumps(_path(tree, i)) for i in range(len(group))],
                             "subroot": group["root"], "top": tree[-1][0]})

    paths = rounds[-1].select("part", "root").groupBy().applyInPandas(top, "part string, block long, path string, subroot string, top string")
    for blocks in rounds[:0:-1]:
        paths = _paths(blocks, write_shared(paths, "paths"), levels)

    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                tree, rest = _tree(list(row.node), row.rows, levels), json.loads(row.path)
                above = "".join(left + right for left, right in rest)
                proofs, folded = [], []
                for i, (leaf, claim) in enumerate(zip(row.node, row.claim)):
                    path = _path(tree, i)
                    proofs.append(hashlib.sha256(("".join(a + b for a, b in path) + above).encode()).hexdigest())
                    folded.append(fold(claim or leaf, path + rest))
                yield pd.DataFrame({"id": row.id, "leaf": row.node, "subroot": row.subroot, "root": row.top,
                                    "proof_sha256": proofs, "folded_root": folded, "verified": [f == row.top for f in folded]})

    found = rounds[0].select("part", "block", "rows", "node", "id", "claim").join(write_shared(paths, "paths"), ["part", "block"])
    return found.mapInPandas(check, "id string, leaf string, subroot string, root string, proof_sha256 string, "
                                    "folded_root string, verified boolean").withColumn("id", F.col("id").cast("long"))


def verified_documents(spark: SparkSession, root: str, **sizes: int) -> DataFrame:
    """Every document's proof in the tree of its language, checked against a table in which a seventh was altered.

    The altered documents, chosen by a checksum of their ids, count one character too many.
    """
    docs = read_table(spark, root, "documents")
    columns = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars", "text")]
    altered = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    claim = F.when(altered, leaf_digest(*columns[:3], F.col("n_chars") + 1, columns[4]))
    leaves = write_shared(docs.select(
        F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("part"), F.col("doc_id").alias("id"),
        leaf_digest(*columns).alias("leaf"), claim.alias("claim")), "leaves")
    return prove(leaves, **sizes).withColumnRenamed("id", "doc_id")
