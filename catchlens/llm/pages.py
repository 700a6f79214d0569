"""Takes the article out of web pages, without what a site prints on every page.

Menus, boxes and notices come from a site's templates, so they recur on page
after page of its host while articles don't. Each page is parsed once, and
every element gets a hash of its subtree. Around an article only the markup
is hashed, because templates fill their boxes with ever new words; inside, the
words count too. Spark counts the different pages of a host that hold each
subtree, and what is on most of them is cut out.

A host with few pages shows no template. There, what elements are called tells
boxes from text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catchlens.llm.storage import stored

# A subtree belongs to a template if it is on this share of a host's different pages, and on so many at least.
SHARE = 0.8
PAGES = 20

# Elements whose content is never read as text.
HIDDEN = frozenset("title script style noscript template iframe object svg canvas button select textarea".split())
# Elements that hold something other than the article.
BESIDE = frozenset("nav aside footer form dialog".split())
# Words in a class, an id or a role that say the same.
NAMES = frozenset(
    "ad ads advert advertisement sponsor sponsored promo banner cookie consent notice popup modal newsletter subscribe "
    "menu nav navbar navigation breadcrumb breadcrumbs sidebar footer comment comments share social related".split()
)
# Elements whose text goes on within the block around them; cells and line breaks leave a space.
INLINE = frozenset(
    "a abbr acronym area b base bdi bdo big cite code data del dfn em embed font i img input ins kbd label link map mark "
    "meta param picture q rp rt ruby s samp small source span strike strong sub sup time track tt u var wbr".split()
)
SPACED = frozenset("br td th".split())
ARTICLE = frozenset(("article", "main"))
ITEMS = frozenset("li dt dd tr option".split())

# Elements nested deeper belong to the one around them.
DEEPEST = 200

BLOCKS = pa.list_(pa.struct([("text", pa.string()), ("beside", pa.bool_()), ("inside", pa.list_(pa.int64()))]))


def _hash(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


class _Element:
    def __init__(self, tag: str, name: str, first: int, hidden: bool, beside: bool, article: bool):
        self.tag, self.name, self.first = tag, name, first
        self.hidden, self.beside, self.article = hidden, beside, article
        self.content: list[str] = []  # texts and subtrees in it, as far as they count for its hash


class Page(HTMLParser):
    """The blocks of text of one page, in order.

    A block has its text, whether an element around it is called something
    beside the article, and the hashes of all subtrees that it is in.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, bool, list[int]]] = []
        self.longest = ""
        self.line: list[str] = []
        # Without an article element, any text may be the article's.
        whole = re.search(r"<(article|main)\b", html, re.IGNORECASE) is None
        self.open = [_Element("", "", 0, False, False, whole)]
        self.feed(html)
        self.close()
        while self.open:
            self._end()

    def _end_block(self) -> None:
        text, own = " ".join("".join(self.line).split()), self.open[-1]
        self.line = []
        if text and not own.hidden:
            self.blocks.append((text, own.beside, []))
            if own.article:
                own.content.append(text)
                self.longest = max(self.longest, text, key=len)

    def _end(self) -> None:
        self._end_block()
        own = self.open.pop()
        subtree = _hash(f"<{own.name}>{' '.join(own.content)}")
        for _, _, inside in self.blocks[own.first :]:
            inside.append(subtree)
        if self.open:
            content, shown = self.open[-1].content, f"<{subtree}>"
            # Around an article, a list is the same however many items it has.
            if own.article or content[-1:] != [shown]:
                content.append(shown)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in SPACED:
            self.line.append(" ")
        if tag in SPACED or tag in INLINE:
            return
        self._end_block()
        if self.open[-1].tag == "p":
            self._end()
        if tag in ITEMS and self.open[-1].tag == tag:
            self._end()
        if tag == "hr" or len(self.open) > DEEPEST:
            return
        around = self.open[-1]
        names = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role")).lower()
        beside = tag in BESIDE or (tag == "header" and not around.article) or not NAMES.isdisjoint(re.split("[^a-z]+", names))
        self.open.append(
            _Element(
                tag,
                f"{tag} {names}",
                len(self.blocks),
                around.hidden or tag in HIDDEN,
                around.beside or beside,
                around.article or tag in ARTICLE,
            )
        )

    def handle_endtag(self, tag: str) -> None:
        if any(own.tag == tag for own in self.open):
            while self.open[-1].tag != tag:
                self._end()
            self._end()

    def handle_data(self, data: str) -> None:
        self.line.append(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i, 0)  # the parser gives up on sections that it doesn't know


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(0, len(batch), 100):  # a few at a time, since some pages are very long
            some = batch.slice(row, 100)
            pages = [Page(html or "") for html in some["html"].to_pylist()]
            signatures = pa.array([_hash(page.longest) for page in pages], pa.int64())
            blocks = pa.array([page.blocks for page in pages], BLOCKS)
            yield pa.RecordBatch.from_arrays([*some.columns[:-1], signatures, blocks], [*some.schema.names[:-1], "signature", "blocks"])


def main_texts(pages: DataFrame, share: float = SHARE, least: int = PAGES) -> DataFrame:
    """The article of every page, as plain text.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are ignored.
    An element is cut out if its subtree is on ``share`` of its host's pages
    and on ``least`` of them, or if it is called something beside the article.
    Pages with the same longest block count once, so a copied article makes no
    template. Pages without a readable URL have no host and no template.

    Returns ``page_id``, ``url`` and ``text``: character references are
    decoded, white space in a block is one space, and two line ends join the
    blocks. Null and empty pages, and pages without text, have an empty text.
    Repeated rows are pages of their own.
    """
    host = F.lower(F.try_parse_url("url", F.lit("HOST"))).alias("host")
    fields = f"page_id {dict(pages.dtypes)['page_id']}, url string, host string, signature long"
    blocks = "blocks array<struct<text: string, beside: boolean, inside: array<long>>>"
    parsed = pages.select("page_id", "url", host, "html").mapInArrow(_parsed, f"{fields}, {blocks}")
    parsed = stored(parsed, "parsed_pages", compression="zstd")
    known = parsed.where("host IS NOT NULL")
    subtrees = known.select("host", "signature", F.explode(F.array_distinct(F.flatten("blocks.inside"))).alias("subtree"))
    on = subtrees.distinct().groupBy("host", "subtree").agg(F.count("*").alias("on_pages"))
    all_pages = known.select("host", "signature").distinct().groupBy("host").agg(F.count("*").alias("all_pages"))
    recurring = on.where(F.col("on_pages") >= least).join(all_pages, "host").where(F.col("on_pages") >= share * F.col("all_pages"))
    # At most as many for a host as a page has elements, divided by the share.
    templates = recurring.groupBy("host").agg(F.collect_list("subtree").alias("template"))
    templates = stored(templates, "templates")  # its size is known then, and a small one goes to where the texts are
    template = F.coalesce("template", F.array().cast("array<long>"))
    article = lambda block: ~block["beside"] & ~F.arrays_overlap(block["inside"], F.col("template"))
    joined = parsed.join(templates, "host", "left").withColumn("template", template)
    texts = F.transform(F.filter("blocks", article), lambda block: block["text"])
    return joined.select("page_id", "url", F.array_join(texts, "\n\n").alias("text"))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every page of a source folder, with its number of characters."""
    texts = main_texts(spark.read.parquet(f"{source_dir}/pages.parquet"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
