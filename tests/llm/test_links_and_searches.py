"""Near-duplicates, URL rules, vector search and personal data against plain versions."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from payrecon.llm import disclosure, near_duplicates, url_filter, vector_search
from payrecon.llm.graph import connected_components
from payrecon.llm.url_filter import UrlRule


def components(nodes, links):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {n: root(n) for n in nodes}


def test_components_of_chains_and_random_graphs(spark):
    rng = random.Random(3)
    links = [(rng.randrange(200), rng.randrange(200)) for _ in range(150)] + [(i, i + 1) for i in range(1000, 1060)]
    table = spark.createDataFrame([*links, (None, 3), (4, 4)], "a long, b long")
    used = [x for a, b in links if a != b for x in (a, b)]
    assert {r.node: r.component for r in connected_components(table).collect()} == components(used, links)


@pytest.mark.parametrize("block", [8, near_duplicates.BLOCK_DOCUMENTS])
def test_near_duplicates_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", block)
    rng = random.Random(2)
    words = [f"w{i}" for i in range(2000)]
    bases = [rng.choices(words, k=rng.choice((3, 8, 30, 120))) for _ in range(12)]
    texts = {0: None, 1: "", 2: "  ", 3: "A b", 4: "a B"}
    for i in range(5, 250):
        text = list(rng.choice(bases))
        for _ in range(rng.choice((0, 1, 1, 2, 4))):
            text[rng.randrange(len(text))] = rng.choice(words)
        texts[i] = " ".join(text)
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    split = {i: (t or "").lower().split() for i, t in texts.items()}
    sets = {i: {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set() for i, w in split.items()}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.find_components(table).collect()}
    assert found == {i: (len(sets[i]), c) for i, c in components(sets, links).items()}


def test_url_decisions_follow_aliases(spark):
    rules = [UrlRule("block", "net"), UrlRule("allow", "example.net", "/en/"), UrlRule("block", "example.com", "/de/"), UrlRule("allow", "org", "/fr/")]
    rows = [
        (1, "https://a.example.com/de/1", "", "block"),
        (2, "http://mirror.org/1", '<LINK href="https://a.example.com/de/1#x" rel="canonical">', "block"),
        (3, "http://m2.org/1?utm_source=f", '<meta http-equiv="refresh" content="0; url=/2">', "block"),
        (4, "http://m2.org/2", "<link rel=canonical href=http://mirror.org/1>", "block"),
        (5, None, "a", "allow"),
        (6, "nothing", None, "allow"),
        (7, "http://q.org/fr/x", "<link rel='canonical' href='http://x.net/1'>", "allow"),
        (8, "http://X.net/1", "", "block"),
        (9, "http://q.com/1", "<link rel='canonical' href='http://x.net/1'>", "allow"),
        (10, "http://w.EXAMPLE.net/en/1", "", "allow"),
    ]
    pages = spark.createDataFrame([r[:3] for r in rows], "page_id long, url string, html string")
    found = {r.page_id: r for r in url_filter.decide(pages, rules).collect()}
    assert {i: r.verdict for i, r in found.items()} == {r[0]: r[3] for r in rows}
    assert (found[10].host, found[10].path, found[10].rule) == ("w.example.net", "/en/1", "example.net/en/")
    logged = spark.createDataFrame([("http://q.com/9", "http://x.net/1")], "source string, target string")
    page = spark.createDataFrame([(1, "http://q.com/9", ""), (2, "http://x.net/1", "")], pages.schema)
    assert {r.verdict for r in url_filter.decide(page, rules, logged).collect()} == {"block"}


def test_linked_addresses_that_are_not_pages_are_judged(spark):
    rules = [UrlRule("block", "net"), UrlRule("allow", "org", "/fr/")]
    rows = [
        (1, "http://a.com/1", '<meta http-equiv="refresh" content="0; url=http://x.net/1">', "block"),
        (2, "http://b.com/1", "<link rel=canonical href=http://x.net/2>", "allow"),
        (3, "http://c.com/1", "<link rel=canonical href=http://x.net/3>", "block"),
        (4, "http://d.com/1", "", "block"),
        (5, "http://e.com/1", "", "allow"),
    ]
    pages = spark.createDataFrame([r[:3] for r in rows], "page_id long, url string, html string")
    logged = [("http://x.net/2", "http://q.org/fr/2"), ("http://x.net/4", "http://d.com/1"), ("http://e.com/1", None)]
    redirects = spark.createDataFrame(logged, "source string, target string")
    found = {r.page_id: r.verdict for r in url_filter.decide(pages, rules, redirects).collect()}
    assert found == {r[0]: r[3] for r in rows}


def test_exact_vector_search_with_many_equal_vectors(spark):
    rows = [(i, [1.0, 2.0] if i % 3 else [float(i % 7), 0.5]) for i in range(900)]
    odd = [(4001, None), (4002, [0.0, 0.0]), (4003, [float("nan"), 1.0]), (4004, [None, 1.0]), (4005, [1.0])]
    table = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<float>")
    queries = table.where(F.col("vec_id") % 20 == 0)
    found = vector_search.nearest(table, queries, 20, relax=1.0, shard_rows=256).orderBy("query_id", "rank").collect()
    vectors = {i: np.array(v) for i, v in rows}
    want = []
    for q in (i for i in vectors if i % 20 == 0):
        best = sorted((-float(vectors[q] @ v), i) for i, v in vectors.items() if i != q)[:20]
        want += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(best)]
    assert [tuple(r) for r in found] == want
    assert vector_search.nearest(table.limit(0), queries.limit(0), 20).count() == 0


@pytest.mark.parametrize("relax", [1.0, vector_search.DEFAULT_RELAX])
def test_equal_scores_of_different_vectors_go_to_the_smaller_ids(spark, relax):
    rows = [(i, [1.0, float(i * 7919 % 400)]) for i in range(400)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    query = spark.createDataFrame([(1000, [1.0, 0.0])], table.schema)
    found = vector_search.nearest(table, query, 20, relax=relax).orderBy("rank").collect()
    assert [r.vec_id for r in found] == list(range(20))


def test_relaxed_vector_search_keeps_its_recall(spark):
    rng = np.random.default_rng(5)
    points = rng.normal(size=(3000, 16))
    table = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    found = vector_search.nearest(table, table.where("vec_id % 50 = 0"), 10, shard_rows=1500).collect()
    best = {q: set(np.argsort(-(points @ points[q]))[:11]) - {q} for q in range(0, 3000, 50)}
    assert sum(r.vec_id in best[r.query_id] for r in found) >= 0.9 * 10 * len(best)


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def plain_spans(text):
    """Each kind's pattern as it is usually written, with its test."""
    digits = lambda v: re.sub("[^0-9]", "", v)
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda v: 13 <= len(digits(v)) <= 19 and luhn(digits(v))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 9 <= len(digits(v)) <= 15),
    }
    return ",".join(f"{k}:{m.start()}:{m.end()}" for k, (p, ok) in kinds.items() for m in re.finditer(p, text or "") if ok(m[0]))


def test_personal_data_matches_plain_patterns(spark):
    # made-up addresses and numbers
    parts = ["a@b.c", "_", "@", "x.y", "1.2.3.4", "255.1.1.1", ".5", ".300", "4111 1111 1111 1111", "4111-1111", "+49 30 1234567", "+", "(0)", "12", " ", "-", "é", "😀", "00", "\n"]
    rng = random.Random(5)
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 8))) for _ in range(1500)]
    texts += [None, "9" * 50_000 + " " + "a" * 100_000 + " " + "1 " * 20_000]
    found = disclosure.find(spark.createDataFrame([(t,) for t in texts], "text string"))
    for row in found.select("text", disclosure.described([k.name for k in disclosure.KINDS]).alias("spans")).collect():
        assert row.spans == plain_spans(row.text)


def test_terms_that_reveal_an_address_are_removed(spark):
    # made-up people and addresses
    rng = random.Random(1)
    words = [f"{a}{b}{c}" for a in ("bar", "lin", "mor", "tev") for b in ("ka", "so", "ri", "pu") for c in ("nel", "dor", "vik")]
    some = lambda n: " ".join(rng.choices(words, k=n))
    rows = [(i, f"{some(6)} zorblax {some(1)} ann@x.org {some(6)}" if i % 10 == 0 else f"{some(9)} u{i}@y.org {some(4)}") for i in range(200)]
    rows += [(999, "Zorblax writes"), (None, None), (5, rows[5][1])]
    found = disclosure.sanitise(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    texts = [r.text or "" for r in found]
    assert len(found) == len(rows)
    assert not any("@" in t or "zorblax" in t.lower() for t in texts)
    assert sum("<EMAIL>" in t for t in texts) == 201 and " writes" in texts


def test_copies_and_fixed_signatures_do_not_hide_a_revealing_term(spark):
    # made-up people and addresses
    rng = random.Random(4)
    words = [f"{a}{b}{c}" for a in ("bar", "lin", "mor", "tev") for b in ("ka", "so", "ri", "pu") for c in ("nel", "dor", "vik")]
    some = lambda n: " ".join(rng.choices(words, k=n))
    texts = [f"{some(20)} u{i}@y.org {some(4)}" for i in range(300)]
    texts += [f"{some(20)} Ann Zorblax ann@x.org" for _ in range(20)]
    copied = [f"{some(12)} Quimby {some(2)} bob@x.org {some(8)}" for _ in range(10)]
    texts += copied + copied[:1] * 1000
    texts += [f"{some(9)} Wexford {some(2)} eve@x.org {some(8)}"] * 50
    found = disclosure.find(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    terms, users = disclosure.revealing_terms(found)
    assert {r.term for r in terms.collect()} == {"ann", "zorblax", "quimby"}
    assert users.where("term = 'quimby'").count() == 1010


def test_a_term_far_from_its_value_is_found(spark):
    # made-up people and addresses
    rng = random.Random(6)
    words = [f"{a}{b}{c}" for a in ("bar", "lin", "mor", "tev") for b in ("ka", "so", "ri", "pu") for c in ("nel", "dor", "vik")]
    some = lambda n: " ".join(rng.choices(words, k=n))
    texts = [f"{some(60)} u{i}@y.org" for i in range(200)]
    texts += [f"Zorblax {some(60)} ann@x.org" for _ in range(12)]
    texts += [f"Quimby {some(60)} {'bob@x.org' if i < 5 else ''}" for i in range(12)]
    found = disclosure.find(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    terms, users = disclosure.revealing_terms(found)
    assert [r.term for r in terms.collect()] == ["zorblax"]
    assert {r.doc_id for r in users.collect()} == set(range(200, 212))
