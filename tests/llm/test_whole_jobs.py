"""The jobs over whole tables, and the pipeline, on small tables that the tests write."""

import hashlib
import random
import re

import corpus_pipeline
import numpy as np
import xxhash
from pyspark.sql import functions as F

from spamflow.llm import secret_scan, simhash, substring_dedup
from spamflow.llm.shared import write_shared
from spamflow.session import fresh_dir

DOCS = "doc_id long, text string, lang string, source string, n_chars long, spans string, score string, toxic string"


def tables(spark, texts, labels=()):
    """Documents with columns that the operators might use themselves."""
    root = fresh_dir(spark, "tables")
    rows = [(i, t, "en" if i % 3 else None, "web", len(t or ""), "own spans", "own score", "own label") for i, t in texts]
    spark.createDataFrame(rows, DOCS).repartition(3).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame(list(labels), "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    return root


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_secrets(text):
    """(kind, start, end) by the three base rules, by start, then kind."""
    rules = {"assign": (r"(?ai)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 8),
             "access": ("AKIA[A-Z0-9]+", 0, 16), "hex": ("[0-9a-f]+", 0, 32)}
    found = [(m.start(), k, name, m.end()) for k, (name, (rule, group, least)) in enumerate(rules.items())
             for m in re.finditer(rule, text) if len(m[group]) >= least]
    return [(name, start, end) for start, _, name, end in sorted(found)]


def test_secret_counts_of_each_kind(spark):
    """All credentials here are made up for the test."""
    texts = [None, "", "é token=abcdefgh12", "AKIA" + "Q" * 12 + " and " + "0a" * 20, "password: longenough1 " + "f" * 40,
             "api_key=abcdefgh secret=12345678 AKIA" + "7" * 16]
    found = {r["doc_id"]: r for r in secret_scan.secret_findings(spark, tables(spark, enumerate(texts))).collect()}
    for i, text in enumerate(texts):
        plain = plain_secrets(text or "")
        assert [found[i][f"n_{kind}"] for kind in ("assign", "access", "hex")] == [
            sum(name == kind for name, *_ in plain) for kind in ("assign", "access", "hex")]
        listed = ",".join(f"{name}:{start}:{end}" for name, start, end in plain)
        assert found[i]["base_sha256"] == sha(listed) and found[i]["spans"] == listed


def test_repeats_of_long_words_are_told_apart(spark):
    """Two words of 1,024 letters in Thue-Morse order, which many polynomial hashes confuse."""
    signs = [bin(i).count("1") % 2 for i in range(1024)]
    one, two = "".join("ab"[s] for s in signs), "".join("ba"[s] for s in signs)
    rest = " ".join(f"w{i}" for i in range(19))
    texts = {5: f"{one} {rest}", 6: f"{two} {rest}", 7: f"x  {one} {rest}\n y", 8: None}
    found = {r["doc_id"]: r for r in substring_dedup.repeat_report(spark, tables(spark, texts.items())).collect()}
    kept = {5: texts[5], 6: texts[6], 7: "x y", 8: ""}
    for i, text in texts.items():
        words = (text or "").split()
        assert (found[i]["n_words"], found[i]["n_removed"], found[i]["kept_sha256"]) == (
            len(words), len(words) - len(kept[i].split()), sha(" ".join(kept[i].split())))


def plain_simhash(text):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    codes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(c >> b & 1 for c in codes) > len(codes))


def test_near_duplicate_classes_match_all_pairs(spark):
    rng = random.Random(3)
    texts = [" ".join(f"w{rng.randrange(60)}" for _ in range(40)) for _ in range(30)]
    texts += [t + " End" for t in texts[:10]] + [texts[0].upper()] * 40 + ["", None, "One", "one"]
    found = {r["doc_id"]: r for r in simhash.simhash_classes(spark, tables(spark, enumerate(texts))).collect()}
    prints = [plain_simhash(t) for t in texts]
    classes = list(range(len(texts)))
    for _ in texts:
        classes = [min(classes[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 2) for i in range(len(texts))]
    assert [(found[i]["fingerprint"], found[i]["component_id"]) for i in range(len(texts))] == [
        (f"{p:016x}", c) for p, c in zip(prints, classes)]


def test_pipeline_keeps_clean_documents_and_all_columns(spark):
    """Invented words stand for insults; the credential is made up for the test."""
    rng = random.Random(8)
    texts = [" ".join(f"w{rng.randrange(900)}" for _ in range(60)) + " zlurf vexbag" * (i % 4 == 0) for i in range(600)]
    texts += [texts[1], "token=abcdefgh12 " + texts[2][:50], None]
    labels = [(i, 1, int(i % 4 == 0)) for i in range(600)]
    root = tables(spark, enumerate(texts), labels)
    docs, left = spark.read.parquet(f"{root}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = write_shared(stage(spark, docs, root), "stage")
        assert after.columns == docs.columns
        assert after.where("spans = 'own spans' and score = 'own score' and toxic = 'own label'").count() == after.count()
        docs = after
        left.append({r["doc_id"]: r["text"] for r in docs.collect()})
    clean = {i for i in range(600) if i % 4}
    assert len(clean - set(left[0])) <= 5 and len(set(left[0]) - clean - {600, 601, 602}) <= 5
    assert set(left[0]) - set(left[1]) == {600}
    assert left[3][601].startswith("[secret]")
    packed = corpus_pipeline.run(spark, root)
    rows = packed.orderBy("sequence_id", "offset").collect()
    assert {r["doc_id"] for r in rows} == set(left[3])
    assert all(len(np.frombuffer(r["ids"], "<u4")) == r["length"] for r in rows)
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").count() == 0
    assert corpus_pipeline.run(spark, tables(spark, [])).count() == 0
