import random

import pytest
import xxhash

from spamflow.llm.components import connected_components
from spamflow.llm.simhash import LONG_RUN, fingerprint_classes, near_duplicates, simhash

SCHEMA = "doc_id long, text string, fingerprint string"


def plain_simhash(text, size=3):
    words = (text or "").encode()
    words = bytes(b + 32 if 65 <= b <= 90 else b for b in words).split()
    shingles = [b" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))


def plain_classes(values, links):
    parent = {v: v for v in values}

    def root(v):
        while parent[v] != v:
            v = parent[v]
        return v

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {v: root(v) for v in values}


def test_fingerprints_match_the_plain_rule():
    rng = random.Random(1)
    texts = [None, "", " \t\n", "One", "one two", "É É é É", "a b c d"]
    texts += [" ".join(rng.choice(["Tree", "sea", "ß", "of", "sky"]) for _ in range(n)) for n in (3, 4, 50, 400)]
    assert [simhash(t) for t in texts] == [plain_simhash(t) for t in texts]


@pytest.mark.parametrize("max_bits", [1, 2, 3])
def test_classes_match_all_pairs(spark, max_bits):
    """Random fingerprints, chains of small steps and a crowd around one centre that fills long runs."""
    rng = random.Random(max_bits)
    values = {rng.getrandbits(64) for _ in range(60)}
    for centre in list(values)[:8]:
        for _ in range(6):
            for bit in rng.sample(range(64), max_bits):
                centre ^= 1 << bit
            values.add(centre)
    centre = rng.getrandbits(64)
    values |= {centre ^ (1 << rng.randrange(64) | 1 << rng.randrange(64) | 1 << rng.randrange(64))
               for _ in range(6 * LONG_RUN)}
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    mask = (1 << 64) - 1
    links = [(a, b) for a in signed for b in signed if a < b and ((a ^ b) & mask).bit_count() <= max_bits]
    expected = plain_classes(signed, links)
    linked = {v for pair in links for v in pair}
    found = fingerprint_classes(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), max_bits)
    assert {r["node"]: r["component"] for r in found.collect()} == {v: expected[v] for v in linked}


def test_long_chains_and_hubs_are_one_component(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r["node"]: r["component"] for r in found} == {**{i: 0 for i in range(61)},
                                                         **{i: 100 for i in range(100, 160)}}
    assert len(found) == 61 + 60


def test_odd_rows_have_a_defined_class(spark):
    rows = [(5, None, "x"), (3, "", "x"), (9, "same old text here", None), (9, "same old text here", None),
            (None, "Same  old text here", "x"), (1, "something else entirely " * 2000, "x")]
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r["doc_id"] or -1, r["component_id"]) for r in found) == [(-1, 9), (1, 1), (3, 3), (5, 3), (9, 9),
                                                                            (9, 9)]
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
