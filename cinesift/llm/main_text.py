"""Main text of web pages by tag-path ratios.

Text of one kind sits at the same path of tags: the paragraphs of an article
share one, the links of a menu another.  Classes of the elements around a
block count as part of its path, so columns and boxes differ.  For each path the mean text length
(without links) and the mean number of punctuation marks of its blocks are
taken, smoothed along the page and multiplied; paths above the page's
deviation are content.  Blocks between them that share their container,
such as headings and short lines, belong to the article too.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cinesift.llm.texts import slices
from cinesift.tables import read_table

INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q s samp small "
             "span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements that never hold the article.
APART = set("aside button canvas dialog footer form head iframe math menu nav noframes noscript object script select "
            "style svg template textarea title".split())
# Whole class names, ids and roles of other parts of a page, with "-" for "_".
APART_NAMES = set("ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary "
                  "consent contentinfo cookie cookies disqus footer form login masthead menu modal nav navbar navigation "
                  "newsletter notice notices pagination popup promo promotion related replies search share sharing "
                  "sidebar signup social sponsor sponsored subscribe toolbar widget "
                  "ad-banner ad-container ad-slot comment-form comment-list comments-area comments-section cookie-banner "
                  "cookie-consent cookie-notice main-menu main-nav main-navigation nav-links nav-menu newsletter-signup "
                  "page-footer post-navigation related-articles related-posts share-buttons site-footer site-header "
                  "social-links social-share widget-area".split())
# Words that set a part of a page apart within longer names too, such as "user-reviews", but not in "with-comments".
APART_WORDS = set("advert adverts comments consent cookie cookies gdpr newsletter replies responses reviews sidebar sponsored".split())
ABOUT_OTHERS = {"has", "no", "with", "without"}
# Elements that no name sets apart.
NEVER_APART = {"html", "body", "main", "article"}
LARGE = 0.1  # share of a page's text
# A start tag that ends an open element of these names.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}}
MARKS = re.compile(r"[.,;:!?…。，、！？؟।]")


def _sets_apart(name: str) -> bool:
    words = set(name.split("-"))
    return name in APART_NAMES or not words.isdisjoint(APART_WORDS) and words.isdisjoint(ABOUT_OTHERS)


class _Blocks(HTMLParser):
    """Collects blocks as [path, containers, text parts, length of link text]."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int, bool]] = []  # tag, number of the element, apart
        self.blocks: list[list] = []
        self.elements: list[str] = []
        self.classes: list[str] = []
        self.named: set[int] = set()  # elements that their names set apart
        self.links = 0
        self.fresh = True

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "a":
            self.links = 1
        if tag in VOID:
            self.handle_data(" ") if tag == "br" else None
            self.fresh |= tag == "hr"
            return
        names = {w for k, v in attrs if k in ("class", "id", "role") and v for w in v.lower().replace("_", "-").split()}
        named = tag not in NEVER_APART and any(map(_sets_apart, names))
        inside = any(t in ("article", "main") for t, _, _ in self.open)
        apart = tag in APART or named and tag in INLINE or tag == "header" and not inside
        if tag in INLINE and not apart:
            return
        if tag not in INLINE:
            closes = ENDS.get(tag, {"p"})
            for k in range(len(self.open) - 1, -1, -1):
                if self.open[k][0] in closes:
                    del self.open[k:]
                    break
                if self.open[k][0] not in INLINE and self.open[k][0] != "p":
                    break
            self.fresh = True
        if named:
            self.named.add(len(self.elements))
        self.elements.append(tag)
        self.classes.append(dict(attrs).get("class") or "")
        self.open.append((tag, len(self.elements) - 1, apart or bool(self.open) and self.open[-1][2]))

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.links = 0
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k][0] == tag:
                del self.open[k:]
                self.fresh |= tag not in INLINE
                break

    def handle_data(self, data: str) -> None:
        if self.open and self.open[-1][2]:
            return
        if self.fresh or not self.blocks:
            if data.isspace():
                return
            around = tuple((t, self.classes[n]) for t, n, _ in self.open[:-1])
            self.blocks.append([(*around, *(t for t, _, _ in self.open[-1:])), tuple(n for _, n, _ in self.open), [], 0])
            self.fresh = False
        self.blocks[-1][2].append(data)
        self.blocks[-1][3] += self.links * len(data)


def _smooth(values: np.ndarray) -> np.ndarray:
    return np.convolve(np.pad(values, 1, mode="edge"), [0.25, 0.5, 0.25], "valid")


def _without_named(blocks: list[tuple], named: set[int]) -> list[tuple]:
    """The blocks outside of elements that their names set apart.

    Where hardly any text would be left, the large ones among these elements
    hold the article: they count as any other, and only names within them hold.
    """
    sizes = [max(0, len(text) - links) for _, _, text, links in blocks]
    while True:
        outer = [next((n for n in inside if n in named), None) for _, inside, _, _ in blocks]
        held: dict[int | None, int] = defaultdict(int)
        for n, size in zip(outer, sizes):
            held[n] += size
        large = {n for n, size in held.items() if n is not None and size > LARGE * sum(sizes)}
        if held[None] >= LARGE * sum(sizes) or not large:
            return [block for block, n in zip(blocks, outer) if n is None]
        named = named - large


def main_text(html: str) -> str:
    """The article of one page; white space within a block becomes one blank, as do the borders of blocks."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    blocks = [(path, inside, text, links) for path, inside, parts, links in parser.blocks if (text := " ".join("".join(parts).split()))]
    if parser.named:
        blocks = _without_named(blocks, parser.named)
    if not blocks:
        return ""
    by_path = defaultdict(list)
    for k, block in enumerate(blocks):
        by_path[block[0]].append(k)
    lengths, marks = np.zeros(len(blocks)), np.zeros(len(blocks))
    for at in by_path.values():
        lengths[at] = sum(max(0, len(blocks[k][2]) - blocks[k][3]) for k in at) / len(at)
        marks[at] = sum(len(MARKS.findall(blocks[k][2])) for k in at if blocks[k][3] * 2 < len(blocks[k][2])) / len(at)
    score = _smooth(lengths) * (1 + _smooth(marks))
    kept = {path: max(score[at]) for path, at in by_path.items() if lengths[at[0]] > 0}
    least = min(score.std(), max(kept.values(), default=0.0))
    paths = {path for path, value in kept.items() if value >= least}
    content = [k for k, block in enumerate(blocks) if block[0] in paths]
    if not content:
        return ""
    # The container: an article or main element with most of that text, or else what all of it shares.
    held: dict[int, int] = defaultdict(int)
    for k in content:
        for n in blocks[k][1]:
            held[n] += len(blocks[k][2])
    named = [n for n in held if parser.elements[n] in ("article", "main")]
    total = sum(len(blocks[k][2]) for k in content)
    if named:
        container = max(named, key=lambda n: (held[n], n))
    else:
        container = max((n for n in held if held[n] == total), default=None)
    return " ".join(text for path, inside, text, links in blocks
                    if (container is None or container in inside) and (named or path in paths or links * 2 < len(text)))


def extract_main_text(pages: DataFrame, keep: list[str], html_col: str = "html") -> DataFrame:
    """The columns ``keep`` and ``text``, the main text of every row.

    A page without HTML (NULL or empty) or without an article has an empty text.  Repeated rows stay.
    """
    at = len(keep)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, at):
            texts = pa.array([main_text(h or "") for h in batch.column(at).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:at], texts], names=[*keep, "text"])

    rows = pages.select(*keep, F.col(html_col).alias("_html"))
    return rows.mapInArrow(extract, StructType([*rows.schema[:at], StructField("text", StringType())]))


def page_main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text and its length for every row of ``pages``."""
    return (extract_main_text(read_table(spark, tables_dir, "pages"), ["page_id", "url"])
            .withColumn("n_chars", F.length("text").cast("long")))
