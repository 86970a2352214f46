"""URL rules, connected components and shard placement on small made-up rows."""

import random
from collections import Counter
from urllib.parse import urljoin

import pytest

from quarry.llm import sharding, urls
from quarry.llm.components import connected_components


def test_components_match_union_find(spark):
    rnd = random.Random(1)
    links = [(rnd.randrange(300), rnd.randrange(300)) for _ in range(170)] + [(i, i + 1) for i in range(400, 460)]
    links += [(500, n) for n in range(501, 560)] + [(7, 7), (None, 3), (3, None)]
    parent = {}

    def root(n):
        while parent.setdefault(n, n) != n:
            n = parent[n]
        return n

    for a, b in links:
        if a is not None and b is not None and a != b:
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    found = connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()
    assert len(found) == len(parent) and {r.node: r.component for r in found} == {n: root(n) for n in parent}
    assert connected_components(spark.createDataFrame([], "a long, b long"), "a", "b").count() == 0


PAGES = [
    ("http://a.Example.com/en/1", "a.example.com", "/en/1", "example.com/en/", "block"),
    ("http://www.example.com/en/1?x", "www.example.com", "/en/1", "www.example.com/en/", "allow"),
    ("http://badexample.com/en/", "badexample.com", "/en/", "com/", "allow"),
    ("http://example.com", "example.com", "", None, "allow"),
    ("http://x.net/es", "x.net", "/es", None, "allow"),
    ("http://b.org/1", "b.org", "/1", None, "block"),  # redirects to a blocked page
    ("http://c.org/2#t", "c.org", "/2", None, "allow"),  # an alias of a blocked and of an allowed page
    ("no scheme", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_rules_and_aliases(spark):
    pages = spark.createDataFrame([(i, p[0]) for i, p in enumerate(PAGES)], "page_id long, url string")
    links = [("http://b.org/1", "http://y.net/fr/9"), ("http://c.org/2#t", "http://y.net/es/9"), ("http://y.net/es/9", "http://ok.com/")]
    got = urls.judge_urls(pages, spark.createDataFrame(links, "url string, target string")).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in got] == [p[1:] for p in PAGES]


def test_links_in_pages(spark):
    html = ['<LINK href="http://a.b/c" rel="canonical">', "<meta http-equiv=refresh content='0; url=http://d.e/'>", "<p>", None]
    pages = spark.createDataFrame([(f"u{i}", h) for i, h in enumerate(html)], "url string, html string")
    assert {tuple(r) for r in urls.page_links(pages).collect()} == {("u0", "http://a.b/c"), ("u1", "http://d.e/")}


def test_relative_links_are_resolved(spark):
    base = "http://a.b/c/d?q=1#z"
    targets = ["/x", "x", "../x?y", "./", "..", "../../../x/./y", "//e.f/g", "https://h.i/", "?r", "#s", "mailto:j@k.l"]
    html = [(base, f"<link rel=canonical href='{t}'>") for t in targets]
    got = {r.target for r in urls.page_links(spark.createDataFrame(html, "url string, html string")).collect()}
    assert got == {urljoin(base, t) for t in targets[:-1]}
    bare = spark.createDataFrame([("http://a.b", "<link rel=canonical href=x>"), ("none", "<link rel=canonical href=x>")], "url string, html string")
    assert [tuple(r) for r in urls.page_links(bare).collect()] == [("http://a.b", "http://a.b/x")]


def test_shards_are_even_and_stable(spark):
    names = [f"s{i}" for i in range(10)]
    before, after = sharding.fill_slots(names, 1009), sharding.fill_slots(names[:-1], 1009)
    sizes = Counter(before).values()
    assert max(sizes) - min(sizes) <= 1
    assert sum(a != b for a, b in zip(before, after) if b != 9 and a != 9) < 0.25 * 1009
    with pytest.raises(ValueError):
        sharding.fill_slots(names, 1000)
    rows = spark.createDataFrame([(1, "x"), (1, "y"), (None, "z")], "doc_id long, slot string")
    placed = sharding.assign_shards(rows, "doc_id", names).collect()
    assert len(placed) == 3 and len({r.shard for r in placed if r.doc_id == 1}) == 1


def test_whole_rows_are_written_by_shard(spark, tmp_out):
    rows = [(i, f"text {i}", "en") for i in range(200)] + [(7, f"again {i}", "de") for i in range(500)]
    rows += [(900, "long " * 400_000, "fr"), (None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    names = [f"s{i}" for i in range(5)]
    written = sharding.write_shards(docs, "doc_id", names, f"{tmp_out}/shards")
    assert Counter(tuple(r) for r in written.select(docs.columns).collect()) == Counter(rows)
    expected = {(r.doc_id, r.shard) for r in sharding.assign_shards(docs, "doc_id", names).collect()}
    for name in names:
        stored = spark.read.parquet(f"{tmp_out}/shards/shard={name}").select("doc_id").distinct().collect()
        assert {r.doc_id for r in stored} == {i for i, shard in expected if shard == name}
