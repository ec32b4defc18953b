"""Mixtures, filter audits and Merkle proofs against plain versions on small tables, odd ones included."""

import hashlib
import random
import re
import zlib
from itertools import permutations

import pytest

from spamflow.llm import filter_audit, merkle, mixing
from spamflow.session import fresh_dir

DOCS = "doc_id long, text string, lang string, source string, n_chars long, taken string"
WORD = re.compile("[^\x20\x09-\x0d]+")


def tables(spark, docs, labels=()):
    root = fresh_dir(spark, "tables")
    spark.createDataFrame(docs, DOCS).repartition(3).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame(list(labels), "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    return root


def some_docs(count=300, seed=1):
    """Rows with nulls, copies, long texts and one source and language that have most of them."""
    rng = random.Random(seed)
    docs = []
    for i in range(count):
        text = " ".join(rng.choice(["Sun", "moon", "a", "b", "#tag", "É", "X"]) + str(rng.randrange(9)) for _ in range(rng.randrange(160)))
        text = rng.choice([text, text, text, None, "", "same text\nagain", text * 30 if i % 50 == 0 else text])
        docs.append((i * 7 - 40, text, rng.choice(["en", "en", "en", "de", "zü", None, ""]),
                     rng.choice(["web", "web", "web", "b", "a", "é", None]), rng.choice([None, len(text or "")]), "clash"))
    return docs


def plain_targets(sizes):
    """Share 150% of all words by weight; what a source can't take goes to the others."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weights = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    targets, open_, left = {}, list(order), 1.5 * sum(sizes.values())
    while open_:
        shares = {s: left * weights[s] / sum(weights[o] for o in open_) for s in open_}
        full = [s for s in open_ if shares[s] > 2 * sizes[s]]
        if not full:
            return targets | shares
        for s in full:
            targets[s] = 2 * sizes[s]
            left -= targets[s]
            open_.remove(s)
    return targets


def test_mixture_meets_every_target(spark, monkeypatch):
    monkeypatch.setattr(mixing, "RANGE_ROWS", 20)
    docs = some_docs()
    docs += docs[:5] + [(None, "no id", "en", "a", 5, "x"), (None, "no id at all", "en", "a", 5, "x")]
    root = tables(spark, docs)
    rows = mixing.mixed_documents(spark, root).collect()
    sizes = {}
    for _, text, _, source, *_ in docs:
        sizes[source] = sizes.get(source, 0) + len(WORD.findall(text or ""))
    targets = plain_targets(sizes)
    source_of = {d[0]: d[3] for d in docs}
    taken = dict.fromkeys(sizes, 0)
    assert sorted((r.doc_id or 0, r.size) for r in rows) == sorted((d[0] or 0, len(WORD.findall(d[1] or ""))) for d in docs)
    for r in rows:
        source = source_of[r.doc_id]
        assert r.source_size == sizes[source] and r.target == pytest.approx(targets[source])
        assert 0 <= r.taken <= 2 * r.size
        taken[source] += r.taken
    assert taken == {s: round(t) for s, t in targets.items()}
    again = mixing.mixed_documents(spark, root).collect()
    assert sorted(map(str, again)) == sorted(map(str, rows))
    assert mixing.mixed_documents(spark, tables(spark, [])).count() == 0
    silent = mixing.mixed_documents(spark, tables(spark, [(1, None, None, None, None, "x")])).first()
    assert (silent.size, silent.target, silent.taken) == (0, 0.0, 0)


def test_filter_audit_matches_every_order(spark):
    docs = [(i, t, lang, *rest) for i, t, lang, *rest in some_docs(120, 2)]
    labels = [(d[0], k % 2, int(k % 5 == 0)) for k, d in enumerate(docs) if k % 3]
    known = {i: (q, t) for i, q, t in labels}
    fails, seen = {}, set()
    for doc_id, text, lang, *_ in sorted(docs, key=lambda d: d[0]):
        text = text or ""
        words = WORD.findall(text)
        fails[doc_id] = (lang or "", {name for name, failed in {
            "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(re.search("[#$%&*|]", text)), "E": text in seen}.items() if failed})
        seen.add(text)
    expected, shapley = {}, {}
    for part in {p for p, _ in fails.values()}:
        for order in permutations("ABCDE"):
            left = {i: f for i, (p, f) in fails.items() if p == part}
            gone = {}
            for step, name in enumerate(order, 1):
                removed = {i for i, f in left.items() if name in f}
                redundant = sum(name in f for f in gone.values())
                gone |= {i: left.pop(i) for i in removed}
                expected[part, "".join(order), step] = [
                    len(left), len(removed), redundant, sum(f == {name} for p, f in fails.values() if p == part),
                    sum(known.get(i, (0, 0))[0] for i in removed), sum(known.get(i, (0, 0))[1] for i in removed)]
                shapley[part, name] = shapley.get((part, name), 0) + len(removed)
    found = filter_audit.filter_interactions(spark, tables(spark, docs, labels)).collect()
    assert len(found) == len(expected)
    for r in found:
        assert [r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost] == expected[r.part, r.filter_order, r.step]
        assert r.shapley == shapley[r.part, r.filter_order[r.step - 1]]


def test_filter_audit_of_odd_rows(spark):
    docs = [(None, "x", None, None, None, ""), (None, "x", None, None, None, ""), (3, "x", None, None, None, ""), (3, "x", None, None, None, "")]
    found = filter_audit.filter_interactions(spark, tables(spark, docs)).where("filter_order = 'EABCD' and step = 1").first()
    assert (found.part, found.kept, found.removed) == ("", 2, 2), "rows without an id copy those with one"
    assert filter_audit.filter_interactions(spark, tables(spark, [])).count() == 0


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row, more=0):
    doc_id, text, lang, source, n_chars, _ = row
    values = (doc_id, source, lang, None if n_chars is None else n_chars + more, text)
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_tree(leaves):
    """(root, siblings of every leaf as left and right) by reducing pairs."""
    paths, nodes, at = [[] for _ in leaves], list(leaves), list(range(len(leaves)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            run = nodes[place // 2 * 2:place // 2 * 2 + 2]
            paths[i].append(("".join(run[:place % 2]), "".join(run[place % 2 + 1:])))
            at[i] = place // 2
        nodes = [sha(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], paths


@pytest.mark.parametrize("levels", [2, 12])
def test_merkle_proofs_match_a_plain_tree(spark, levels):
    docs = some_docs(90, 3)
    docs += docs[3:6] + [(docs[9][0], "same id", *docs[9][2:]), (None, "no id", *docs[9][2:])]
    parts = {}
    for row in sorted(docs, key=lambda r: (r[0] is not None, r[0] or 0, plain_leaf(r))):
        parts.setdefault(row[2], []).append(row)
    order = sorted(parts, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: plain_tree([plain_leaf(r) for r in rows]) for lang, rows in parts.items()}
    root, tops = plain_tree([trees[lang][0] for lang in order])
    expected = []
    for lang, top in zip(order, tops):
        subroot, paths = trees[lang]
        for row, path in zip(parts[lang], paths):
            tampered = row[0] is not None and zlib.crc32(str(row[0]).encode()) % 7 == 0
            node = plain_leaf(row, int(tampered))
            for left, right in path + top:
                node = sha(left, node, right)
            expected.append((row[0], plain_leaf(row), subroot, root, sha(*(a + b for a, b in path + top)), node, node == root))
    found = merkle.verified_documents(spark, tables(spark, docs), levels=levels, low_bits=6).select(
        "doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified").collect()
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)
    assert {r.verified for r in found} == {True, False}


def test_merkle_tree_of_one_row_and_of_none(spark):
    row = (5, "alone", None, None, None, "")
    found = merkle.verified_documents(spark, tables(spark, [row])).first()
    assert found.leaf == found.root == found.subroot == plain_leaf(row) and found.proof_sha256 == merkle.EMPTY and found.verified
    assert merkle.verified_documents(spark, tables(spark, [])).count() == 0
