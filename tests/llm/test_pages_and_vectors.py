"""Web pages, archives and vector search. Pages and vectors are made up."""

from __future__ import annotations

import base64
import hashlib
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowlab.llm import html, neighbours, warc


def test_main_text_without_site_templates(spark):
    page = ("<html><head><title>t</title><script>var x='</p>';</script></head><body><nav><a>Menu</a></nav>"
            "<div>Visit our <b>other</b> shops</div>{article}<div class='comments'><p>First!</p></div><footer>f</footer></body></html>")
    rows = [(k, "http://a.example/x", page.format(article=f"<div><h1>Title {k}</h1><p>One &amp; two\n  {k}<p>Three</div>")) for k in range(20)]
    rows += [(100, "http://b.example/", "<article><p>Same</p></article><p>after</p>"), (101, None, None), (102, "x", ""),
             (103, "http://a.example/", "<p>open <b>tags &lt;3")]
    pages = spark.createDataFrame([(*r, "x", 1) for r in rows], "page_id long, url string, html string, host string, box int")
    out = {r["page_id"]: (r["text"], r["n_chars"]) for r in html.main_text(pages).collect()}
    assert out[7] == ("Title 7\nOne & two 7\nThree", 25)
    assert out[100] == ("Same", 4) and out[101] == out[102] == ("", 0) and out[103] == ("open tags <3", 12)
    assert html.main_text(pages.limit(0)).count() == 0


def test_copied_pages_keep_their_text(spark):
    copies = {"http://a.example/": "<div><div class='x'><article><div><p>One story</p></div></article></div></div>",
              "http://b.example/": "<div><main><p>One story</p></main></div>", "http://c.example/": "<div><p>One story</p></div>"}
    rows = [(f"{url}{k}", f"<body><nav>Page {k}</nav>{body}</body>") for url, body in copies.items() for k in range(20)]
    out = html.main_text(spark.createDataFrame(rows, "url string, html string")).collect()
    assert [r["text"] for r in out] == ["One story"] * 60


def test_a_section_template_goes_however_large_the_host(spark):
    rows = [(k, "http://a.example/", f"<div>{'<div>Our shops</div>' if k < 12 else ''}<p>Story {k}</p></div>") for k in range(3000)]
    out = html.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in out} == {k: f"Story {k}" for k in range(3000)}


STORY = "Several words of a story that goes on. " * 5


@pytest.mark.parametrize("page,want", [
    (f'<article><h2 id="related-work">Related</h2><section id="search-methods"><p>{STORY}</p></section></article>', f"Related\n{STORY}"),
    (f'<body><form id="aspnetForm"><div><p>{STORY}</p></div><button>Go</button></form></body>', STORY),
    (f'<body><form><article><p>{STORY}</p></article></form><div>x</div></body>', STORY),
    (f'<article><p>Teaser</p></article><div class="story"><p>{STORY}</p></div>', f"Teaser\n{STORY}"),
    (f'<article><p>{STORY}</p><form><p>Subscribe</p></form><div class="comments"><p>First</p></div></article>', STORY),
    ("<div>" * 400 + "<nav>Menu</nav>" + STORY + "</div>" * 400 + "<p>End", f"Menu {STORY.strip()}\nEnd")])
def test_articles_stay_whole(page, want):
    assert "\n".join(text for text, _ in html.Page(page).parts()).split() == want.split()


@pytest.mark.parametrize("part", ["<div>a", "<p>a", "<div ", "<a href='", "<div><p>x</div>"])
def test_long_broken_pages_take_seconds(part):
    start = time.monotonic()
    html.Page(part * (1_000_000 // len(part))).parts()
    assert time.monotonic() - start < 30


def test_page_columns_of_any_name_stay(spark):
    names = ["_host", "_page", "_read", "_of", "_template", "host", "own_page", "found", "n_chars"]
    pages = spark.createDataFrame([("http://a/", f"<p>{STORY}</p>", *range(9))], "url string, html string, " + ", ".join(f"{n} int" for n in names))
    row = html.main_text(pages).first()
    assert row.asDict() == {"url": "http://a/", "html": f"<p>{STORY}</p>", **{n: k for k, n in enumerate(names[:8])},
                            "text": STORY.strip(), "n_chars": len(STORY.strip())}


def test_archives_round_trip(spark):
    rows = [(1, "http://a", "<p>é</p>"), (2, "http://b", "<p>é</p>"), (3, None, None), (4, "c\r\nd", ""), (None, "n", "<p>é</p>"),
            (5, "e", "line\r\n\r\nWARC/1.1\r\n"), (6, "f", "x" * 300_000)]
    pages = spark.createDataFrame([(*r, "d") for r in rows], "page_id long, url string, html string, digest string")
    folder = warc.archive_folder(spark)
    index = warc.write_archives(pages, folder)
    out = {r["page_id"]: r for r in warc.read_records(index, folder).collect()}
    for page, url, text in rows:
        data, r = (text or "").encode(), out[page]
        assert r["payload_bytes"] == len(data)
        assert r["payload_digest"] == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert (r["record_type"], r["refers_to"]) == {2: ("revisit", 1), 4: ("revisit", 3)}.get(page, ("response", None))
        assert r["record_type"] == "revisit" or r["payload"] == data
    some = warc.read_records(index.where("page_id in (1, 5)"), folder)
    assert {r["page_id"] for r in some.collect()} == {1, 5}
    assert warc.write_archives(pages.limit(0), warc.archive_folder(spark)).count() == 0


def test_nearest_vectors_match_brute_force(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(20, 16))
    data = [(k, (centres[k % 20] + 0.3 * rng.normal(size=16)).tolist()) for k in range(2000)]
    data[8], data[9] = (8, data[7][1]), (9, data[7][1])  # copies tie
    odd = [(3000, None), (3100, [0.0] * 16), (3200, [float("nan")] * 16), (3300, [None] + [1.0] * 15), (None, [1.0] * 16), (3400, [1.0])]
    vectors = spark.createDataFrame([(*r, 1) for r in data + odd], "vec_id long, embedding array<double>, rank int")
    found: dict[int, list] = {}
    out = neighbours.nearest(vectors, F.col("vec_id") % 100 == 0, rows_per_tree=600).orderBy("query_id", "rank")
    for r in out.collect():
        found.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    x, hits = np.array([v for _, v in data]), 0
    assert sorted(found) == list(range(0, 2000, 100))
    for q, own in found.items():
        gap = np.sqrt(((x - x[q]) ** 2).sum(axis=1))
        want = [k for k in np.lexsort((np.arange(2000), gap)) if k != q][:10]
        assert [r for r, _, _ in own] == list(range(1, 11))
        assert all(abs(s - gap[v]) < 1e-12 for _, v, s in own)
        hits += len(set(want) & {v for _, v, _ in own})
    assert hits >= 0.9 * 200
    assert neighbours.nearest(vectors.limit(0), F.lit(True)).count() == 0
    assert neighbours.nearest(vectors.where("vec_id < 3"), F.lit(True)).count() == 6


def test_neighbours_among_many_copies(spark):
    rng = np.random.default_rng(5)
    data = [(k, [1.0, 2.0, 3.0, 4.0] if k % 3 == 0 else rng.normal(size=4).tolist()) for k in range(900)]
    vectors = spark.createDataFrame(data + data[:50], "vec_id long, embedding array<double>")  # some rows come twice
    out = neighbours.nearest(vectors, F.col("vec_id") % 100 == 0, rows_per_tree=100)
    found: dict[int, list] = {}
    for r in out.orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    x, hits = np.array([v for _, v in data]), 0
    for q, own in found.items():
        gap = ((x - x[q]) ** 2).sum(axis=1)
        want = [k for k in np.lexsort((np.arange(900), gap)) if k != q][:10]
        assert own == want or q % 3
        hits += len(set(want) & set(own))
    assert len(found) == 9 and hits >= 0.9 * 90


def test_far_cells_are_not_visited():
    rng = np.random.default_rng(6)
    centres = 20 * rng.normal(size=(64, 32))
    data = (centres[:, None] + rng.normal(size=(64, 100, 32))).reshape(-1, 32)
    points = data @ neighbours.projection(32, 8)
    cells = neighbours.Cells(points, 6).of(points)
    assert np.bincount(cells, minlength=64).min() > 50
    low, high = (np.array([f(points[cells == c], axis=0) for c in range(64)]) for f in (np.min, np.max))
    bound = np.sort(((data[::100, None] - data) ** 2).sum(axis=2), axis=1)[:, 10]
    near = neighbours.box_distances(points[::100], low, high) <= neighbours.chi_square_quantile(8, 2.33) * bound[:, None]
    assert near.mean() < 0.5
