"""The main text of web pages, with each site's template removed.

What many pages of one host have in common is its template. Every block element is hashed with all that it
holds; Spark counts in how many different articles of the host each hash occurs, and elements that recur in a
good share of them are deleted. Elements whose name or class says that they aren't content go as well.
If a page marks its article, the article is its main text. However often it is republished, it counts once, so
its own text doesn't look like template.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(?P<raw>script|style|noscript|template|iframe|textarea|title)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)
    |<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<rest>(?:[^>"']|"[^"]*"|'[^']*')*+)>
    |<[/!?a-z][^>]*>""",
    re.I | re.S | re.X,
)
_LABELS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Elements without an end tag.
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements within a line of text; all others start and end a block.
_INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q s samp small span strong sub sup time tt u var wbr".split())
#: Elements that aren't content anywhere, and those that aren't outside an article.
_NOT_CONTENT = frozenset("nav footer aside form button select dialog menu svg object head".split())
_NOT_OUTSIDE = _NOT_CONTENT | {"header"}
#: Classes, ids and roles that say the same, alone or together with each other and the words below: "ad", "cookie-banner",
#: "comment-list". With any other word, as in "social-science" or "search-results", they say nothing.
_NOT_CONTENT_LABELS = frozenset("ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies footer menu nav navbar navigation newsletter notice notices popup promo related respond search share sidebar social sponsored subscribe".split())
_LABEL_PARTS = _NOT_CONTENT_LABELS | frozenset("area articles bar block bottom box buttons container form global inner item items left links list main media modal overlay page posts right section signup site stories top widget wrapper".split())
_COMMENT_LABELS = frozenset("comment comments reply replies".split())
#: Tasks over which the pages of one host are spread.
SPREAD = 32


def _says(labels: list[str], what: frozenset[str]) -> bool:
    """Whether one of the names is made of words from `what` and words that mean no more than a part of a page."""
    for label in labels:
        words = [w for w in re.split(r"[^a-z]+", label) if w]
        if not what.isdisjoint(words) and _LABEL_PARTS.union(what).issuperset(words):
            return True
    return False


class _Open:
    __slots__ = ("content", "first_text", "holds_article", "name", "start")

    def __init__(self, name: str, start: int, content: bool, first_text: int):
        self.name, self.start, self.content, self.first_text = name, start, content, first_text
        self.holds_article = False


def parse_page(page: str) -> tuple[list[tuple[int, int, int, int]], list[tuple[int, str, int, bool]], list[int]]:
    """(elements, texts, articles) of a page.

    Elements are (start, end, hash, number of the innermost article) of those that could be template, texts are
    (place, text, where, starts a block) of content, articles are hashes of text. Article 0 is the whole page.
    where adds 1 in a top heading and 2 in an article.
    """
    open_: list[_Open] = []
    elements, texts = [], []
    articles, inside = [0], [0]
    place = 0
    new_block = True

    def text(end: int) -> None:
        nonlocal new_block
        if end > place and (not open_ or open_[-1].content):
            where = any(x.name == "h1" for x in open_) + 2 * (len(inside) > 1)
            texts.append((place, html.unescape(page[place:end]), where, new_block))
            new_block = False

    def text_hash(first: int) -> int:
        return xxh3_64_intdigest(" ".join("".join(x[1] for x in texts[first:]).split()))

    def close(end: int) -> None:
        last = open_.pop()
        if last.name in ("article", "main"):
            articles[inside.pop()] = text_hash(last.first_text)
        elif not last.holds_article and last.name not in _INLINE:
            elements.append((last.start, end, xxh3_64_intdigest(page[last.start : end]), inside[-1]))

    for mark in _MARKUP.finditer(page):
        text(mark.start())
        place = mark.end()
        name = (mark["name"] or "").lower()
        new_block |= bool(name) and name not in _INLINE
        if not name or name in _VOID or mark["rest"].endswith("/") and name in _INLINE:
            continue
        if mark["end"]:
            if any(x.name == name for x in open_):
                while open_[-1].name != name:
                    close(mark.start())
                close(mark.end())
            continue
        if name in ("p", "li") and any(x.name == name for x in open_[-4:]):  # its end tag may be left out
            while open_[-1].name != name and open_[-1].name in _INLINE:
                close(mark.start())
            if open_[-1].name == name:
                close(mark.start())
        labels = [x for found in _LABELS.findall(mark["rest"]) for x in "".join(found).lower().split()]
        banned = name in (_NOT_CONTENT if len(inside) > 1 else _NOT_OUTSIDE)
        if labels and name not in ("body", "main"):
            banned |= _says(labels, _COMMENT_LABELS if name == "article" else _NOT_CONTENT_LABELS)
        if name in ("article", "main"):
            for x in open_:
                x.holds_article = True
            inside.append(len(articles))
            articles.append(0)
        open_.append(_Open(name, mark.start(), (not open_ or open_[-1].content) and not banned, len(texts)))
    text(len(page))
    while open_:
        close(len(page))
    articles[0] = text_hash(0)
    return elements, texts, articles


def main_text(page: str, template: set[int]) -> str:
    """The text of the page's article, or else of all its content, outside elements whose hash is in `template`.

    An article without a top heading takes the one that stands outside it.
    """
    elements, texts, _ = parse_page(page)
    gone = sorted((start, end) for start, end, key, _ in elements if key in template)
    kept, covered, following = [], 0, 0
    for text in texts:
        while following < len(gone) and gone[following][0] <= text[0]:
            covered = max(covered, gone[following][1])
            following += 1
        if text[0] >= covered:
            kept.append(text)
    if any(where > 1 for _, _, where, _ in texts):
        headed = any(where == 3 for _, _, where, _ in kept)
        kept = [x for x in kept if x[2] > 1 or x[2] == 1 and not headed]
    return " ".join("".join(" " * starts + text for _, text, _, starts in kept).split())


def extract_pages(pages: DataFrame, min_pages: int = 5, share: float = 0.25) -> DataFrame:
    """(page_id, url, text, n_chars) for every row of `pages` (page_id, url, html).

    Blocks found on at least `min_pages` pages of a host and at least `share` of them are its template; pages with the same article, or without
    one the same text, count once. Blocks are joined by a space and
    white space is one space. A null or empty page has an empty text. Pages without a valid address
    count as one host.
    """
    pages = pages.select("page_id", "url", F.coalesce(F.try_parse_url("url", F.lit("HOST")), F.lit("")).alias("host"), F.coalesce("html", F.lit("")).alias("html"))

    def outline(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for page in batch.column(1):
                elements, _, articles = parse_page(page.as_py())
                first = {key: articles[article] for _, _, key, article in reversed(elements)}
                own = {"key": None, "article": articles[:2][-1] - (1 << 63)}
                found.append([own, *({"key": key - (1 << 63), "article": article - (1 << 63)} for key, article in first.items())])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.struct({"key": pa.int64(), "article": pa.int64()})))], ["host", "found"])

    found = pages.select("host", "html").mapInArrow(outline, "host string, found array<struct<key:bigint,article:bigint>>").select("host", F.inline("found"))
    counted = found.distinct().groupBy("host", "key").count()
    # Rows without a key count the host's articles. What a share of them hold is bounded by what one article can hold.
    articles = counted.where("key IS NULL").select("host", F.col("count").alias("articles"))
    common = counted.where(F.col("key").isNotNull() & (F.col("count") >= min_pages)).join(articles, "host").where(F.col("count") >= F.col("articles") * share)
    templates = common.groupBy("host").agg(F.collect_list("key").alias("template"))
    # A host may have a large share of all pages, so its template goes to several tasks.
    templates = templates.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py(), {key + (1 << 63) for key in template.as_py() or ()}) for page, template in zip(batch.column(2), batch.column(3))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    spread = pages.withColumn("part", F.pmod(F.hash("page_id", "url"), F.lit(SPREAD)))
    joined = spread.join(templates, ["host", "part"], "left").select(F.col("page_id").cast("bigint").alias("page_id"), "url", "html", "template")
    return joined.mapInArrow(extract, "page_id bigint, url string, text string, n_chars bigint")
