"""Main text of web pages, taken from the containers that the pages of a host agree on."""

from __future__ import annotations

import os.path
import re
from collections import Counter
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from shoplens.llm.store import keep
from shoplens.operators.common import bounded_broadcast

# Elements whose text is never part of an article.
SKIPPED_TAGS = set("head title script style noscript template nav footer aside button select textarea menu dialog "
                   "iframe object svg canvas audio video".split())
# Words in a class, id or role that mark menus, adverts, notices and reader comments.
SKIPPED_NAMES = set("ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments "
                    "consent cookie cookies disqus footer header masthead menu modal nav navbar navigation newsletter "
                    "notice notices pagination pager popup promo promotion related replies share sharing sidebar "
                    "social sponsor sponsored subscribe toolbar widget".split())
# Those of them whose elements hold links and labels, not sentences: a "share-price" with a sentence is none.
LINK_NAMES = set("breadcrumb breadcrumbs menu nav navbar navigation pager pagination share sharing social toolbar".split())
# Words that add nothing to such a name: a "comment-list" is comments.
NEUTRAL_NAMES = set("area block box container item list section thread wrap wrapper".split())
CONTAINERS = set("body main article section div td".split())
VOID_TAGS = set("area base br col embed hr img input link meta source track wbr".split())
# Elements that run on within a line of text; all others start a new block.
INLINE_TAGS = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby "
                  "s samp small span strike strong sub sup time tt u var wbr".split())
HEAD_TAGS = set("base link meta noscript script style template title".split())
# Start tags that end an open paragraph.
ENDS_PARAGRAPH = set("address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure "
                     "footer form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre section summary table "
                     "ul".split())
_CELLS, _ROWS = {"td", "th", "caption", "colgroup"}, {"tr", "td", "th", "caption", "colgroup"}
_ROW_GROUPS = {"thead", "tbody", "tfoot", *_ROWS}
# Open elements that a start tag ends, as authors may leave out their end tags.
IMPLIED_ENDS = {"body": {"head", "title"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": _CELLS, "th": _CELLS,
                "tr": _ROWS, "thead": _ROW_GROUPS, "tbody": _ROW_GROUPS, "tfoot": _ROW_GROUPS}
# Elements beyond which neither an end tag nor an implied end of the given element reaches.
_LISTS = set("ul ol menu dl table td th article section main".split())
LIMITS = {"p": set("table td th caption button object template".split()), "li": _LISTS, "dt": _LISTS, "dd": _LISTS,
          **{tag: {"table"} for tag in _ROW_GROUPS}}
# Of a page's article text, the least that an article or main element holds if it bounds the article.
MAIN_SHARE = 0.8
_LEGAL = re.compile(r"©|\(c\)|copyright|all rights reserved", re.IGNORECASE)


class Block(NamedTuple):
    """A run of text with the containers and the doubtfully named elements around it."""

    paths: tuple[str, ...]
    text: str
    prose: bool  # rather part of an article than boilerplate, by its own text
    headline: bool
    doubts: tuple[str, ...]


class Element(NamedTuple):
    tag: str
    path: str | None  # of a container
    skipped: bool
    linked: bool
    doubts: tuple[str, ...]


@lru_cache(1 << 14)
def _marked(names: str) -> str | None:
    """Whether class, id and role name boilerplate: "surely" by a whole name, "perhaps" by a word within one."""
    found = None
    for name in names.split():
        words = set(re.split(r"[^a-z]+", name)) - {""}
        if words & SKIPPED_NAMES:
            if words <= SKIPPED_NAMES | NEUTRAL_NAMES:
                return "surely"
            found = "perhaps"
    return found


@lru_cache(1 << 14)
def _names_links(doubt: str) -> bool:
    found = SKIPPED_NAMES.intersection(re.split(r"[^a-z]+", doubt))
    return bool(found) and found <= LINK_NAMES


class PageText(HTMLParser):
    """The text blocks of a page outside skipped elements, each with the paths of the containers around it.

    A path joins the tags and classes of nested containers, with digits
    generalised, so that it is the same on all pages made from one template.
    The first path of every block is the whole page, named "".

    A form, or an element with a listed word as part of a longer name (such as
    "has-sidebar"), is skipped only if its text agrees: it stays if elements of
    that name hold the headline or half of the page's prose.  Names that stand
    for links, such as "share-price", also stay if most of their text is
    sentences.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self._open: list[Element] = []
        self._text: list[str] = []
        self._linked = 0  # characters of the current block within links
        self._headed = False
        self.feed(html)
        self.close()
        self._end_block()
        self._settle_doubts()

    def _end_block(self) -> None:
        text = " ".join("".join(self._text).split())
        linked, self._text, self._linked = self._linked, [], 0
        if text:
            own = 2 * linked <= len(text) and not (len(text) < 200 and _LEGAL.search(text))
            level = next((e.tag for e in self._open if e.tag in ("h1", "h2")), None) if own else None
            # Without a first-level heading, the first of the second level is the headline.
            headline = level == "h1" or level == "h2" and not self._headed
            self._headed |= headline
            self.blocks.append(Block(
                ("", *(e.path for e in self._open if e.path)), text,
                headline or own and (len(text) >= 40 or text[-1] in ".!?…:。！？"), headline,
                self._open[-1].doubts if self._open else ()))

    def _settle_doubts(self) -> None:
        if not any(b.doubts for b in self.blocks):
            return
        total = sum(len(b.text) for b in self.blocks if b.prose)
        held, length, sentences = Counter(), Counter(), Counter()
        for block in self.blocks:
            for doubt in set(block.doubts):
                length[doubt] += len(block.text)
                if block.prose:
                    held[doubt] += total if block.headline else len(block.text)
                    sentences[doubt] += len(block.text) if len(block.text) >= 40 and block.text[-1] in ".!?…。！？" else 0
        agreed = {d for d in length if 2 * held[d] >= total > 0 or _names_links(d) and 2 * sentences[d] > length[d]}
        self.blocks = [b for b in self.blocks if agreed.issuperset(b.doubts)]

    def _end_implied(self, ends: set[str], limits: set[str] | tuple) -> None:
        cut = None
        for k in range(len(self._open) - 1, -1, -1):
            if self._open[k].tag in ends:
                cut = k
            elif self._open[k].tag in limits:
                break
        if cut is not None:
            del self._open[cut:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE_TAGS:
            self._end_block()
            if self._open and self._open[-1].tag == "head" and tag not in HEAD_TAGS:
                self._open.pop()
            if tag in ENDS_PARAGRAPH:
                self._end_implied({"p"}, LIMITS["p"])
            if tag in IMPLIED_ENDS:
                self._end_implied(IMPLIED_ENDS[tag], LIMITS.get(tag, ()))
        if tag == "br":
            self._text.append(" ")
        if tag in VOID_TAGS:
            return
        outer = self._open[-1] if self._open else Element("", None, False, False, ())
        if tag in INLINE_TAGS and not attrs:  # open all the same, so that its end closes no other element
            self._open.append(outer._replace(tag=tag, path=None))
            return
        skipped, doubts = outer.skipped or tag in SKIPPED_TAGS, outer.doubts
        if not skipped and tag not in ("html", "body"):
            names = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).lower()
            marked = _marked(names) if names else None
            if tag == "header" or "header" in names.split():
                # The header of an article or section holds its headline, any other one that of the site.
                marked = None if any(e.tag in ("article", "main", "section") for e in self._open) else "surely"
            skipped = marked == "surely"
            if marked == "perhaps" or tag == "form" and not skipped:
                doubts = (*doubts, re.sub(r"\d+", "0", f"{tag} {names}"))
        path = None
        if tag in CONTAINERS:
            above = next((e.path for e in reversed(self._open) if e.path), "")
            classes = next((v for k, v in attrs if k == "class" and v), "")
            path = "/".join(filter(None, (above, ".".join([tag, *re.sub(r"\d+", "0", classes).split()]))))
        linked = outer.linked or tag == "a" and any(k == "href" for k, _ in attrs)
        self._open.append(Element(tag, path, skipped, linked, doubts))

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE_TAGS:
            self._end_block()
        limits = LIMITS.get(tag, ())
        for k in range(len(self._open) - 1, -1, -1):
            if self._open[k].tag == tag:
                del self._open[k:]
                break
            if tag in INLINE_TAGS and self._open[k].path or self._open[k].tag in limits:
                break  # a stray end tag closes nothing further out

    def handle_data(self, data: str) -> None:
        if self._open and self._open[-1].tag == "head" and data.strip():
            self._open.pop()
        if not (self._open and self._open[-1].skipped):
            self._text.append(data)
            if self._open and self._open[-1].linked:
                self._linked += len(data)


def main_container(blocks: list[Block]) -> str | None:
    """The path of the innermost container around all article blocks of a page; null without text.

    Article blocks are headlines and those whose own text does not look like
    boilerplate.  Where an article or main element holds most of them, only a
    headline counts outside it.
    """
    article = [b for b in blocks if b.prose] or blocks
    share = Counter()
    for block in article:
        for path in block.paths:
            share[path] += len(block.text)
    bounds = [p for p, n in share.items() if n >= MAIN_SHARE * share[""]
              and re.match(r"(article|main)(\.|$)", p.rpartition("/")[2])]
    if bounds:
        bound = min(bounds, key=len)
        article = [b for b in article if b.headline or bound in b.paths]
    common = os.path.commonprefix([b.paths for b in article])
    return common[-1] if common else None


def article_text(html: str | None, agreed: str | None) -> str:
    """The blocks inside the agreed container, or inside the page's own main one where it lacks that."""
    blocks = PageText(html).blocks if html else []
    path = agreed if any(agreed in b.paths for b in blocks) else main_container(blocks)
    return "\n".join(b.text for b in blocks if path in b.paths)


@F.pandas_udf(StringType())
def _main_container(html: pd.Series) -> pd.Series:
    return html.map(lambda h: main_container(PageText(h).blocks) if h else None)


@F.pandas_udf(StringType())
def _article_text(html: pd.Series, agreed: pd.Series) -> pd.Series:
    return pd.Series([article_text(h, a) for h, a in zip(html, agreed)])


def extract_articles(pages: DataFrame, url_column: str = "url", html_column: str = "html",
                     result: str = "text") -> DataFrame:
    """Add the main text of each page as column ``result``; an input column of that name is replaced.

    Every page names the innermost container around its whole article; the one
    named most often wins its host (ties: the first by name), and the text is
    taken from there.  Pages without a host form one group.  A page that is
    null, empty or without text gives an empty string.
    """
    host = F.coalesce(F.lower(F.regexp_extract(F.col(url_column), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))
    votes = (pages.select(host.alias("_host"), _main_container(F.col(html_column).cast("string")).alias("_path"))
             .groupBy("_host", "_path").agg(F.count("_path").alias("count"))
             .where("count > 0"))  # a test of _path itself would move below the count and parse each page again
    best = Window.partitionBy("_host").orderBy(F.desc("count"), "_path")
    agreed = keep(votes.withColumn("_rank", F.row_number().over(best)).where("_rank = 1").select("_host", "_path"))
    return (pages.withColumn("_host", host).join(bounded_broadcast(agreed), "_host", "left")
            .withColumn(result, _article_text(F.col(html_column).cast("string"), F.col("_path"))).drop("_host", "_path"))


def page_articles(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every row of the ``pages`` table."""
    pages = extract_articles(spark.read.parquet(f"{base}/pages.parquet").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
