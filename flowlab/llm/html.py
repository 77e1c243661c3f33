"""Main text of web pages, with each site's repeated template parts removed."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from flowlab.llm.common import as_strings, free_names, stored

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?"
    r"|<(?P<raw>script|style|noscript|template|svg|textarea|iframe|title|select)\b(?:\"[^\"]*\"|'[^']*'|[^'\">])*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attrs>(?:\"[^\"]*\"|'[^']*'|[^'\">])*+)>", re.S | re.I)
# Tags that don't end a block of text.
_INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby "
                    "s samp small span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements that stand around the text of a page, never for it.
_AROUND = frozenset("nav aside footer menu dialog button head".split())
# Elements that aren't judged by what they are called.
_PLAIN = frozenset("html body article main h1 h2 h3 h4 h5 h6".split())
_CLASS = re.compile(r"\b(class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
MAX_DEPTH = 256  # elements nested deeper count as part of the one around them
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:[\s=/]|$)|aria-hidden\s*=\s*[\"']?true|display\s*:\s*none", re.I)
_NOTICE = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|sponsor(?:ed)?|promo|banner|cookies?|consent|gdpr|notices?|alert|popup|modal|"
    r"newsletter|subscribe|signup|sidebar|side-bar|widget|related|recommended|share|sharing|social|comments?|disqus|replies|"
    r"breadcrumbs?|menu|nav|navbar|navigation|pagination|footer|masthead|contentinfo|complementary|search|dialog)(?:$|[\s_-])", re.I)
_HEADER = re.compile(r"(?:^|[\s_-])header(?:$|[\s_-])", re.I)


def _around(tag: str, attrs: str, in_article: bool) -> bool:
    """True for an element that holds no main text, by its tag or by what its attributes say.

    An id counts only outside articles and as a whole: many are made from a heading's words.
    """
    if tag in _AROUND or tag == "header" and not in_article:
        return True
    if not attrs or tag in _PLAIN:
        return False
    if _HIDDEN.search(attrs):
        return True
    for kind, name in _CLASS.findall(attrs):
        name = name.strip("\"'")
        if kind.lower() == "id":
            found = not in_article and (_NOTICE.fullmatch(name) or _HEADER.fullmatch(name))
        else:
            found = _NOTICE.search(name) or not in_article and _HEADER.search(name)
        if found:
            return True
    return False


class Page:
    """The text blocks of a page and the boxes (block elements that close) around them."""

    def __init__(self, html: str) -> None:
        self.blocks: list[tuple[str, bool, int, tuple[int, ...]]] = []  # text, in article, form, open boxes
        self.hashes: list[int | None] = []  # of each box with text of its own; None in and around an article
        self.article_forms: set[int] = set()
        open_tags: list[tuple[str, int, bool, bool, bool]] = []  # tag, box, around, article, outermost form
        boxes: tuple[int, ...] = ()
        content: list[list[str]] = []  # of each box: its texts and the hashes of the boxes in it
        holds_article: set[int] = set()
        deep: Counter = Counter()
        pieces: list[str] = []
        around = article = at = forms = 0
        form = -1

        def flush() -> None:
            text = " ".join(unescape("".join(pieces)).split())
            pieces.clear()
            if text and not around:
                self.blocks.append((text, article > 0, form, boxes))
                if boxes:
                    content[boxes[-1]].append(text)

        def close(k: int) -> None:
            nonlocal around, article, form, boxes
            while len(open_tags) > k:
                tag, box, off, main, is_form = open_tags.pop()
                around -= off
                article -= main
                form = -1 if is_form else form
                if box < 0:
                    continue
                boxes = boxes[:-1]
                if content[box]:
                    own = xxh64_intdigest("\n".join([tag, *content[box]])) >> 1
                    if not article and box not in holds_article:
                        self.hashes[box] = own
                    if boxes:
                        content[boxes[-1]].append(str(own))
                content[box] = []

        last = html.rfind(">") + 1  # no tag ends after it
        for m in _TOKEN.finditer(html, 0, last):
            pieces.append(html[at:m.start()])
            at = m.end()
            tag = m["tag"]
            if tag is None:
                continue
            tag = tag.lower()
            if tag in _INLINE and not _HIDDEN.search(m["attrs"]):
                if tag == "br":
                    pieces.append(" ")
                continue
            if tag not in _INLINE:
                flush()
            if m["end"]:
                if deep[tag]:
                    deep[tag] -= 1
                    continue
                k = next((k for k in range(len(open_tags) - 1, -1, -1) if open_tags[k][0] == tag), None)
                if k is not None:
                    flush()
                    close(k)
            elif tag not in _VOID and not m["attrs"].endswith("/"):
                flush()
                if tag in ("p", "li") and open_tags and open_tags[-1][0] == tag:  # they end where the next begins
                    close(len(open_tags) - 1)
                if len(open_tags) >= MAX_DEPTH:
                    deep[tag] += 1
                    continue
                off, main, is_form = _around(tag, m["attrs"], article > 0), tag in ("article", "main"), tag == "form" and form < 0
                box = -1
                if tag not in ("html", "body", "p", "li"):
                    box = len(self.hashes)
                    self.hashes.append(None)
                    content.append([])
                    boxes += (box,)
                if is_form:
                    form, forms = forms, forms + 1
                open_tags.append((tag, box, off, main, is_form))
                if main:
                    holds_article.update(boxes)
                    self.article_forms.add(form)
                around += off
                article += main
        pieces.append(html[at:])
        flush()
        close(0)

    def main_blocks(self) -> list[tuple[str, tuple[int, ...]]]:
        """The blocks of the articles, or of the whole page if these hold less than a quarter of its text.

        Forms are left out, but not one that stands around an article or, on a
        page without any, around most of the text: some sites put a whole page into one.
        """
        sizes: Counter = Counter()
        for text, _, form, _ in self.blocks:
            sizes[form] += len(text)
        whole = sizes.total()
        pages = {-1} | self.article_forms | {f for f, n in sizes.items() if not self.article_forms and 2 * n > whole}
        shown = [x for x in self.blocks if x[2] in pages]
        article = [x for x in shown if x[1]]
        if 4 * sum(len(x[0]) for x in article) >= sum(len(x[0]) for x in shown):
            shown = article
        return [(text, boxes) for text, _, _, boxes in shown]

    def parts(self) -> list[tuple[str, list[int]]]:
        """The main blocks, joined where the same boxes stand around them, with the hashes of these boxes."""
        found: list[tuple[list[str], list[int]]] = []
        for text, boxes in self.main_blocks():
            own = [h for k in boxes if (h := self.hashes[k]) is not None]
            if not found or found[-1][1] != own:
                found.append(([], own))
            found[-1][0].append(text)
        return [("\n".join(texts), own) for texts, own in found]


def text_hash(parts: list[tuple[str, list[int]]]) -> int:
    return xxh64_intdigest("\n".join(text for text, _ in parts)) >> 1


def host_of(url: Column) -> Column:
    """Lower-case host of a URL; empty if there is none."""
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[^/?#]*//(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit("")))


def page_boxes(pages: DataFrame, html_column: str = "html", url_column: str = "url") -> DataFrame:
    """(host, page, box, inside): the boxes of each different text of a host, by hash.

    ``page`` is the text's hash, so copies of a page count once. ``inside`` tells
    whether a part of that text stands in the box.
    """
    def boxes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = []
            for host, html in zip(b.column(0).to_pylist(), as_strings(b.column(1))):
                parts = (page := Page(html)).parts()
                inside, key = {h for _, own in parts for h in own}, text_hash(parts)
                rows += [(host, key, h, h in inside) for h in set(page.hashes) - {None}]
            columns = [pa.array([r[k] for r in rows], t) for k, t in enumerate((pa.string(), pa.int64(), pa.int64(), pa.bool_()))]
            yield pa.RecordBatch.from_arrays(columns, ["host", "page", "box", "inside"])

    found = pages.select(host_of(F.col(url_column)).alias("host"), F.col(html_column).alias("html"))
    return found.mapInArrow(boxes, "host string, page long, box long, inside boolean").groupBy("host", "page", "box").agg(
        F.max("inside").alias("inside"))


def site_templates(boxes: DataFrame, min_pages: int = 10) -> DataFrame:
    """(host, box): the boxes that recur on at least ``min_pages`` different pages of a host, however large it is."""
    return boxes.groupBy("host", "box").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_pages).select("host", "box")


def main_text(pages: DataFrame, html_column: str = "html", url_column: str = "url", min_pages: int = 10) -> DataFrame:
    """``pages`` with ``text`` and ``n_chars``, its code points.

    The text is the article's, or the page's if it has none to speak of, block by
    block, without menus, headers, footers, adverts, forms, comments and boxes
    that recur on ``min_pages`` different pages of the host. What stands in an
    article is never judged by recurrence: many pages of a site may quote the
    same paragraph. Null, empty and text-free
    pages give an empty text; elements left open end with the page; pages
    without a host share one. Columns named text or n_chars are replaced.
    """
    @F.arrow_udf("struct<page:long,parts:array<struct<text:string,boxes:array<long>>>>")
    def read(html: pa.Array) -> pa.Array:
        found = [Page(h).parts() for h in as_strings(html)]
        return pa.array([{"page": text_hash(x), "parts": [{"text": text, "boxes": own} for text, own in x]} for x in found], kind)

    kind = pa.struct([("page", pa.int64()), ("parts", pa.list_(pa.struct([("text", pa.string()), ("boxes", pa.list_(pa.int64()))])))])
    # Each is stored before the join that uses it, so that Spark can split the join where one host has very many pages.
    boxes = stored(page_boxes(pages, html_column, url_column))
    templates = stored(site_templates(boxes, min_pages))
    own_host, own_page, template, found, host = free_names(pages, "own_host", "own_page", "template", "found", "host")
    known = stored(boxes.where("inside").join(templates, ["host", "box"]).groupBy("host", "page").agg(
        F.collect_list("box").alias("template"))).toDF(own_host, own_page, template)
    parts = pages.withColumn(found, read(F.col(html_column))).withColumn(host, host_of(F.col(url_column)))
    joined = parts.join(known, (F.col(host) == F.col(own_host)) & (F.col(f"{found}.page") == F.col(own_page)), "left")
    kept = F.filter(f"{found}.parts", lambda x: F.col(template).isNull() | ~F.arrays_overlap(x["boxes"], F.col(template)))
    text = F.array_join(F.transform(kept, lambda x: x["text"]), "\n")
    others = [c for c in pages.columns if c not in ("text", "n_chars")]
    return joined.select(*others, text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))
