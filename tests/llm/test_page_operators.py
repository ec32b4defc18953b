"""Top-k search, URL filters and web archives on small rows, odd ones included."""

import hashlib
import math
import random

import pytest

from spamflow.llm import topk, url_filters, warc

PAGES = "page_id long, url string, html string, digest string"


def test_top_k_matches_all_scores(spark):
    rng = random.Random(4)
    rows = [(i, [round(rng.gauss(0, 0.4), 2) for _ in range(12)]) for i in range(300)]
    rows += [(301, rows[3][1]), (302, rows[3][1]), (303, None), (304, [None] * 12), (305, [math.nan] * 12), (None, rows[0][1]),
             (306, [0.0] * 12), (307, [1.0] * 5)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    stored = {r["vec_id"]: [math.floor(256 * float(x)) for x in r["embedding"]] for r in frame.collect()
              if r["vec_id"] is not None and r["embedding"] and all(x is not None and math.isfinite(x) for x in r["embedding"])}
    found = {}
    for r in topk.top_k(frame, frame.where("vec_id % 50 = 0 or vec_id > 300"), k=4).collect():
        found.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    for query in [q for q in stored if q % 50 == 0 or q > 300]:
        scores = sorted((-sum(a * b for a, b in zip(stored[query], v)), i) for i, v in stored.items()
                        if i != query and len(v) == len(stored[query]))
        assert sorted(found.get(query, [])) == [(n + 1, i, -s) for n, (s, i) in enumerate(scores[:4])]
    assert topk.top_k(frame.limit(0), frame).count() == 0


@pytest.mark.parametrize("usual_variants", [False, True])
def test_urls_get_the_longest_rule_or_their_aliases_verdict(spark, usual_variants):
    link = '<link rel="canonical" href="http://bad.net/x">'
    rows = [(1, "http://A.Example.NET/en/1", ""), (2, "https://a.example.net/fr/1", ""), (3, "http://x.com/1", link),
            (4, "http://www.x.com/1/?utm_source=a#top", None), (5, "http://notexample.com/de/", ""), (6, None, link), (7, "nonsense", ""),
            (8, "http://org/fr/9?x", ""), (9, "http://bad.net", ""), (10, "http://x.com/2", link), (11, "http://example.com/de/x", "")]
    pages = spark.createDataFrame([(*r, "clash") for r in rows], "page_id long, url string, html string, rule string")
    found = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_filters.judge_urls(
        pages, url_filters.page_links(pages, usual_variants).union(spark.createDataFrame([("http://bad.net/x", "https://bad.net/x")], "a string, b string"))).collect()}
    assert found == {
        1: ("a.example.net", "/en/1", "example.net/en/", "allow"), 2: ("a.example.net", "/fr/1", "net/", "block"),
        3: ("x.com", "/1", None, "block"), 4: ("www.x.com", "/1/", None, "block" if usual_variants else "allow"), 5: ("notexample.com", "/de/", None, "allow"),
        6: ("", "", None, "allow"), 7: ("", "", None, "allow"), 8: ("org", "/fr/9", "org/fr/", "allow"), 9: ("bad.net", "", None, "allow"),
        10: ("x.com", "/2", None, "block"), 11: ("example.com", "/de/x", "example.com/de/", "block")}


def test_links_of_any_form_are_followed(spark):
    targets = {"//bad.net/x": "bad.net/x", "page.html": "x.com/a/page", "../c/./d": "x.com/c/d", "/e": "x.com/e", "?p=1": "x.com/a/b?p=1",
               "HTTP://Bad.net/y": "bad.net/y", "z?u=http://q.com/": "x.com/a/z?u=http://q.com/", "mailto:me": None}
    pages = spark.createDataFrame([("http://x.com/a/b", f'<LINK REL="CANONICAL" HREF="{t}">') for t in targets], "url string, html string")
    found = {r["b"] for r in url_filters.page_links(pages.coalesce(1), usual_variants=True).collect()}
    assert found == {f"https://{t}" for t in targets.values() if t} | {"https://x.com/a/b"}
    plain = {r["b"] for r in url_filters.page_links(pages.coalesce(1)).collect()}
    assert plain == (found - {"https://x.com/a/page"}) | {"https://x.com/a/page.html"}


def test_archives_return_every_page(spark):
    rows = [(i, f"http://x.com/{i}\r\nWARC-Type: no", f"page é {i % 7} " * 40, "clash") for i in range(40)]
    rows += [(50, None, None, "x"), (51, "u", "", "x"), (52, "u", "short", "x"), (53, "u", "short", "x"), (None, "u", rows[0][2], "x")]
    bundles = warc.write_bundles(spark.createDataFrame(rows, PAGES))
    read = {r["record_id"]: r for r in warc.read_bundles(bundles).collect()}
    assert len(read) == len(rows)
    for page_id, _, html, _ in rows:
        own = read[page_id]
        assert own["payload_digest"] == hashlib.sha256((html or "").encode()).hexdigest()
        first = 0 if page_id is None else page_id % 7 if page_id < 40 else page_id
        if first == page_id:
            assert (own["record_type"], own["refers_to"], own["payload"].decode()) == ("response", None, html or "")
        else:
            assert (own["record_type"], own["refers_to"], own["payload"]) == ("revisit", first, None)
    wanted = spark.createDataFrame([(3,), (52,), (99,)], "record_id long")
    assert sorted(r["record_id"] for r in warc.find_records(bundles, wanted).collect()) == [3, 52]
    assert warc.read_bundles(warc.write_bundles(spark.createDataFrame([], PAGES))).count() == 0
