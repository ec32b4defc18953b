"""Training-data operators against brute-force versions on small rows, odd ones included."""

import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from spamflow.llm import byte_bpe, packing, secret_scan, simhash, substring_dedup, syncmers, toxicity
from spamflow.session import fresh_dir

DOCS = "doc_id long, text string, lang string, ids string"
LONG = "".join(chr(97 + i * i % 26) for i in range(9_000))


def odd_docs(spark):
    rows = [(4, None), (2, ""), (9, " \n\t "), (7, "Ünïcode — “quotes”  it's 42 ½ ² x y"), (7, "same id, other text"),
            (3, LONG), (11, "a b c"), (11, "a b c"), (None, "no id here"), (5, "tie tie tie " * 700)]
    return spark.createDataFrame([(i, t, None, "clash") for i, t in rows], DOCS)


def word_rows(spark, seed=3):
    """Texts that share passages at odd places, over several rows."""
    rng = random.Random(seed)
    word = lambda: rng.choice(["sun", "moon", "star", "sea", "é", "wind"]) + str(rng.randrange(40))
    shared = [[word() for _ in range(n)] for n in (19, 20, 21, 55)]
    rows = []
    for i in range(40):
        words = [word() for _ in range(rng.randrange(0, 60))]
        for part in rng.sample(shared, rng.randrange(3)):
            words += part + [word()]
        if i % 9 == 0:
            words += ["la"] * 50
        rows.append((1000 - 7 * i, rng.choice([" ", "\n", "  "]).join(words), "en", "x"))
    return rows


def plain_removed(rows, window=20):
    seen, out = set(), {}
    for doc_id, text, *_ in sorted(rows):
        words = text.split()
        gone = [False] * len(words)
        for at in range(len(words) - window + 1):
            passage = tuple(words[at:at + window])
            if passage in seen:
                gone[at:at + window] = [True] * window
            seen.add(passage)
        out[doc_id] = [w for w, g in zip(words, gone) if not g]
    return out


@pytest.mark.parametrize("chunk_bytes", [300, 1 << 20])
def test_repeated_passages_match_all_windows(spark, chunk_bytes):
    rows = word_rows(spark)

    def kept(table, texts, places, ends, removed):
        begins = np.searchsorted(places[0], np.arange(len(texts) + 1))
        words = [[w for w, r in zip(t.decode().split(), removed[a:b]) if not r] for t, a, b in zip(texts, begins, begins[1:])]
        return pa.table({"doc_id": table.column(0), "words": words})

    schema = T._parse_datatype_string("doc_id long, words array<string>")
    found = substring_dedup.repeated_passages(spark.createDataFrame(rows, DOCS).repartition(3), kept, schema,
                                              chunk_bytes=chunk_bytes, keys_per_task=200)
    assert {r["doc_id"]: r["words"] for r in found.collect()} == plain_removed(rows)


def test_cutting_keeps_other_texts_and_columns(spark):
    rows = word_rows(spark)
    cut = {r["doc_id"]: r for r in substring_dedup.cut_repeats(spark.createDataFrame(rows, DOCS)).collect()}
    plain = plain_removed(rows)
    for doc_id, text, lang, ids in rows:
        assert cut[doc_id]["text"].split() == plain[doc_id] and cut[doc_id]["ids"] == ids
        if len(plain[doc_id]) == len(text.split()):
            assert cut[doc_id]["text"] == text
    odd = odd_docs(spark)
    assert substring_dedup.cut_repeats(odd).count() == odd.count()
    assert substring_dedup.cut_repeats(odd.limit(0)).count() == 0


def test_pieces_are_those_of_the_whole_text(spark):
    text = packing.word_tokenizer()
    plain = Tokenizer.from_str(text)
    plain.encode_special_tokens = True
    docs = odd_docs(spark)
    expected = []
    for row in docs.collect():
        ids = plain.encode(row["text"] or "", add_special_tokens=False).ids + [0]
        expected += [(row["doc_id"], at // 100, at, ids[at:at + 100]) for at in range(0, len(ids), 100)]
    found = [(r["doc_id"], r["piece"], r["start"], np.frombuffer(r["ids"], "<u4").tolist())
             for r in packing.token_pieces(docs, text, capacity=100).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_packing_is_gapless_and_near_its_bound(spark):
    rng = random.Random(5)
    sizes = [rng.choice([2048, 1400, 700, 650, 300, 3, 1]) for _ in range(3000)]
    packed = packing.pack(spark.createDataFrame([(i, n, "x") for i, n in enumerate(sizes)], "doc_id long, length long, offset string"))
    bins = {}
    for row in packed.collect():
        bins.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    assert sum(map(len, bins.values())) == len(sizes)
    for parts in bins.values():
        parts.sort()
        assert [a for a, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))] and sum(parts[-1]) <= 2048
    least = packing.least_bins(np.array(sizes))
    assert least <= len(bins) <= 11 / 9 * least + 1, "best-fit decreasing never needs more than 11/9 of the fewest bins"
    mixed = np.array([rng.randrange(1, 2049) for _ in range(5000)] + [rng.randrange(1, 300) for _ in range(5000)])
    assert packing.best_fit(mixed)[2] - packing.least_bins(mixed) in (0, 1)
    assert packing.least_bins(np.full(10, 1025)) == 10 and packing.least_bins(np.full(9, 683)) == 5


def test_encoding_matches_the_public_library(spark):
    ranks = byte_bpe.multilingual_ranks()
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    docs = odd_docs(spark)
    encoded = byte_bpe.encode(docs, ranks)
    found = encoded.select("doc_id", "ids", byte_bpe.decode(F.col("ids"), ranks).alias("text")).collect()
    expected = [(r["doc_id"], plain.encode_ordinary(r["text"] or ""), (r["text"] or "").encode()) for r in docs.collect()]
    got = [(r["doc_id"], np.frombuffer(r["ids"], "<u4").tolist(), bytes(r["text"])) for r in found]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_a_large_batch_is_decoded_in_parts():
    ids = pa.array([b"\1\0\0\0" * (i % 3) for i in range(1000)], pa.binary())
    parts = list(byte_bpe._join({1: b"ab"})(iter([ids])))
    assert max(map(len, parts)) <= 256
    assert [text for part in parts for text in part.to_pylist()] == [b"ab" * (i % 3) for i in range(1000)]


def test_tokens_that_no_merge_reaches(spark):
    """A made-up vocabulary: ``abc`` is a token without any two tokens to merge it from, ``dede`` has two ways."""
    ranks = {bytes([b]): b for b in range(256)} | {b"abc": 256, b"de": 257, b"dede": 258, b"ded": 70_000, b"aa": 70_001, b"abcd": 70_002}
    plain = tiktoken.Encoding("made-up", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = ["abc", "xabc abcd", "dedededed", "aaaaa", "de" * 300 + "d", "aaa" * 700]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: np.frombuffer(r["ids"], "<u4").tolist() for r in byte_bpe.encode(docs, ranks).collect()}
    assert found == {i: plain.encode_ordinary(text) for i, text in enumerate(texts)}


def test_secrets_by_the_plain_rule(spark):
    """All credentials here are made up for the test."""
    texts = ["", None, "é password=abcdefgh1 Token: 'short' API_KEY : \"Zz+/_.=-99\"", "AKIA" + "Q" * 11 + " AKIA" + "7" * 12,
             "f" * 31 + "g" + "0a" * 16, "token=secret=abcdefgh12 toKen=x api-key: abcdefgh", "toſken=abcdefghij"]
    docs = spark.createDataFrame([(i, t, None, "x") for i, t in enumerate(texts * 2)], DOCS)
    ledger = fresh_dir(spark, "ledger")
    rules = [(r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.I | re.A, 2, 8),
             ("AKIA[A-Z0-9]+", 0, 0, 16), ("[0-9a-f]+", 0, 0, 32)]
    found = {r["doc_id"]: [tuple(s) for s in r["spans"] if s["kind"] < 3] for r in secret_scan.scan_secrets(docs, ledger).collect()}
    for i, text in enumerate(texts * 2):
        assert found[i] == sorted((m.start(), k, m.end()) for k, (rule, flags, group, least) in enumerate(rules)
                                  for m in re.finditer(rule, text or "", flags) if len(m[group]) >= least)
    scanned = spark.read.parquet(f"{ledger}/*")
    assert scanned.count() == len(set(texts) - {None})
    masked = secret_scan.mask_secrets(docs.union(docs), ledger)
    assert spark.read.parquet(f"{ledger}/*").count() == scanned.count(), "nothing is scanned twice"
    by_id = {r["doc_id"]: r["text"] for r in masked.collect()}
    assert by_id[2] == "é [secret] Token: 'short' [secret]\"" and by_id[1] is None and by_id[5] == "[secret] toKen=x api-key: abcdefgh"


def test_fingerprints_follow_the_text(spark):
    words = [f"w{i * i % 97}" for i in range(400)]
    rows = [(1, " ".join(words)), (2, " ".join(words)), (3, " ".join(words[:300]) + " other" * 100), (4, None), (5, ""), (6, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    path = fresh_dir(spark, "docs")
    docs.write.parquet(path)
    found = {r["doc_id"]: r for r in syncmers.compare_with_edits(spark.read.parquet(path)).collect()}
    assert found[1]["fingerprint"] == found[2]["fingerprint"] and found[1]["near_next"] == 1.0
    assert found[4]["fingerprint"] == found[5]["fingerprint"] and found[5]["near_next"] == 0.0
    texts = [t or "" for _, t in rows]
    for i, text in enumerate(texts):
        part, after = len(text) // 4, texts[(i + 1) % len(texts)]
        edited = text[:len(text) - part] + after[:part]
        assert found[i + 1]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
    assert syncmers.compare_with_edits(spark.read.parquet(path).limit(0)).count() == 0


def test_texts_without_a_syncmer_are_their_own_anchor(spark):
    """The middle word of each text has the smallest hash; so it is in the edited text, which has three words too."""
    words = spark.range(40).select(F.concat(F.lit("w"), F.col("id") + 10).alias("w")).orderBy(F.xxhash64("w")).limit(3)
    least, *more = [r["w"] for r in words.collect()]
    texts = [f"{more[0]} {least} {more[1]}", f"{more[1]} {least} {more[0]}"]
    path = fresh_dir(spark, "docs")
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(path)
    found = syncmers.compare_with_edits(spark.read.parquet(path)).collect()
    assert len({r["fingerprint"] for r in found} - {""}) == 2 and {r["near_next"] for r in found} == {0.0}
    empty = F.array().cast("array<int>")
    assert spark.range(1).select(syncmers.likeness(empty, empty)).first()[0] == 1.0


def plain_syncmers(text):
    words = re.split("[ \n\t\r]", text)
    codes = [int(np.uint64(xxhash.xxh64_intdigest(w, 42)).astype(np.int64)) for w in words]
    return {i: tuple(words[i:i + 3]) for i in range(len(words) - 2) if min(codes[i], codes[i + 2]) <= codes[i + 1]}


def test_short_passages_of_long_texts_count(spark):
    """Neighbours share twelve words of two thousand; some ids are null or repeat."""
    texts = [" ".join([f"{i}x{j * j % 997}" for j in range(2000)] + [f"s{i // 2}y{j}" for j in range(12)]) for i in range(12)]
    path = fresh_dir(spark, "docs")
    ids = [None, None, 3, 3, *range(4, 12)]
    spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string").coalesce(1).write.parquet(path)
    found = {r["edited_sha256"]: r for r in syncmers.compare_with_edits(spark.read.parquet(path)).collect()}
    for text, after in zip(texts, texts[1:] + texts[:1]):
        part = len(text) // 4
        edited = text[:len(text) - part] + after[:part]
        row = found[hashlib.sha256(edited.encode()).hexdigest()]
        own, new, following = (plain_syncmers(t) for t in (text, edited, after))
        assert row["positions"] == list(own) and row["edited_positions"] == list(new)
        assert len(row["fingerprint"]) == 8 * len(own)
        for name, other in (("near_edited", new), ("near_next", following)):
            a, b = set(own.values()), set(other.values())
            assert row[name] == pytest.approx(2 * len(a & b) / (len(a) + len(b)), abs=1e-9)
    assert sum(r["near_next"] > 0 for r in found.values()) == 6


@pytest.mark.parametrize("group_rows", [1, 4, 100])
def test_each_group_has_the_first_row_of_the_next(spark, group_rows):
    rows = spark.range(30).select(F.struct(F.when(F.col("id") > 2, F.col("id") % 9).alias("a"), F.col("id").alias("b")).alias("key"))
    groups = {}
    for r in syncmers.with_guests(rows, group_rows).collect():
        groups.setdefault(r["group"], []).append((r["guest"], r["key"]["a"] if r["key"]["a"] is not None else -1, r["key"]["b"]))
    dealt = [sorted(groups[g]) for g in sorted(groups)]
    assert [r[1:] for g in dealt for r in g[:-1]] == sorted((i % 9 if i > 2 else -1, i) for i in range(30))
    assert [g[-1] for g in dealt] == [(True, *g[0][1:]) for g in dealt[1:] + dealt[:1]]


def test_rows_keep_their_identity_when_files_are_split_anew(spark):
    """Tables are planned while each file has its own task, and read when one task has them all."""
    texts = [" ".join(f"{i}x{i * j % 89}" for j in range(30)) for i in range(1, 61)]
    path = fresh_dir(spark, "docs")
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(12).write.parquet(path)
    split = "spark.sql.files.maxPartitionBytes"
    try:
        spark.conf.set(split, "2000")
        kept = simhash.drop_near_duplicates(spark.read.parquet(path))
        compared = syncmers.compare_with_edits(spark.read.parquet(path))
        spark.conf.unset(split)
        spark.conf.set("spark.sql.files.minPartitionNum", "1")
        assert {r["doc_id"]: r["text"] for r in kept.collect()} == dict(enumerate(texts))
        edited = {r["doc_id"]: r["edited_sha256"] for r in compared.collect()}
    finally:
        spark.conf.unset(split)
        spark.conf.unset("spark.sql.files.minPartitionNum")
    for i, text in enumerate(texts):
        part = len(text) // 4
        whole = text[:len(text) - part] + texts[(i + 1) % len(texts)][:part]
        assert edited[i] == hashlib.sha256(whole.encode()).hexdigest()


def test_toxicity_is_learned_and_held_out(spark):
    """Invented words stand for insults."""
    rng = random.Random(2)
    rows = []
    for i in range(1600):
        words = [f"w{rng.randrange(300)}" for _ in range(rng.randrange(5, 60))]
        toxic = i % 5 == 0
        if toxic:
            words.insert(rng.randrange(len(words)), rng.choice(["Grobnik,", "zlurf", "vexbag!"]))
        rows.append((i, " ".join(words), "en" if i % 2 else None, int(toxic)))
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    model = toxicity.fit_toxicity(frame.drop("toxic"), frame.select("doc_id", "toxic"))
    scored = toxicity.score_toxicity(frame.withColumnRenamed("toxic", "label"), model).where(toxicity.held_out(F.col("doc_id")))
    wrong = scored.where((F.col("score") >= toxicity.CUT) != (F.col("label") == 1)).count()
    assert wrong <= 0.03 * scored.count()
    assert toxicity.score_toxicity(odd_docs(spark), model).where("score between 0 and 1").count() == 10
    untaught = toxicity.fit_toxicity(frame.drop("toxic"), frame.select("doc_id", "toxic").limit(0))
    assert toxicity.score_toxicity(frame.drop("toxic"), untaught).where("toxic").count() == 0


def test_cuts_come_from_all_labels_not_learned_from(spark):
    """Invented words stand for insults.  Few of the rows learned from are in the rare language, but many labels are."""
    rng = random.Random(4)
    rows = []
    for i in range(4000):
        words = [f"w{rng.randrange(300)}" for _ in range(20)] + ["zlurf"] * (i % 5 == 0)
        rows.append((i, " ".join(words), "rare" if i % 8 < 1 else "en", int(i % 5 == 0)))
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    model = toxicity.fit_toxicity(frame.drop("toxic"), frame.select("doc_id", "toxic"), rows=600)
    assert set(model.cuts) == {"rare", "en"}


def test_tokenizer_folder_is_an_argument():
    assert packing.word_tokenizer(os.environ["TOKENIZER_DIR"]) == packing.word_tokenizer()
