"""Main text of web pages by line-block distribution.

The markup is stripped into lines, one for each block of text, without what is never part of an
article (menus, forms, scripts, comments of readers and the like). The lengths of the lines are
summed over a sliding window. Text starts where the sum surges over a threshold and ends where it
dives to nothing.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from presswear.llm.text import read, slices

# Elements that are never part of the article.
ASIDE = set("""script style noscript template head title svg math canvas object iframe audio video
nav footer aside form button select textarea dialog menu""".split())
# Elements that start and end a block of text.
BLOCK = set("""html body main article section header div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table caption thead
tbody tfoot tr td th blockquote pre figure figcaption address details summary fieldset center hr hgroup""".split()) | ASIDE
UNFINISHED = re.compile(r"</?[a-zA-Z][^<>]*\Z")  # a tag that the end of the page cuts off
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Words in a class, id or role that mark matter beside the article.
BESIDE = set("""ad ads adv advert adverts advertisement advertising sponsor sponsored promo promotion banner sidebar
menu nav navbar navigation breadcrumb breadcrumbs cookie cookies consent gdpr notice notices alert popup modal overlay
comment comments commentlist disqus reply replies respond share sharing social related recommended newsletter subscribe
subscription footer copyright complementary contentinfo search toolbar pagination pager widget""".split())
# Words that say nothing about the content next to them, as in "ad-container"; "share-price" has none.
PLAIN = set("""container wrapper wrap box block area section region row column col inner outer content item items list links link
button buttons bar slot unit panel header top bottom left right side main site page post posts article articles user global sticky
form signup text title message icon icons""".split())


class Lines(HTMLParser):
    """Collects the blocks of a page as [text, characters outside links, whether inside the article]."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, bool]] = []
        self.parts: list[str] = []
        self.plain = 0
        self.open: list[tuple[str, bool, bool, bool]] = []  # name, beside the article, in the article, in a link
        self.names: Counter = Counter()

    def end_line(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.lines.append((text, self.plain, self.open[-1][2] if self.open else False))
        self.parts, self.plain = [], 0

    def leave(self, name: str) -> None:
        """Close the innermost ``name`` and what is still open inside it."""
        while self.names[name]:
            closed = self.open.pop()[0]
            self.names[closed] -= 1
            if closed == name:
                return

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in BLOCK:
            self.end_line()
            if self.names["p"]:  # a paragraph ends where the next block starts
                self.leave("p")
        if tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            return
        _, beside, inside, link = self.open[-1] if self.open else ("", False, False, False)
        given = dict(attrs)
        names = " ".join(given.get(k) or "" for k in ("class", "id", "role")).lower().split()
        marks = [set(re.findall("[a-z]+", name)) for name in names]
        structural = tag in ("html", "body", "main", "article")
        beside = (beside or tag in ASIDE or "hidden" in given or any(m & BESIDE and m <= BESIDE | PLAIN for m in marks) and not structural
                  or not inside and not structural and (tag == "header" or any("header" in m for m in marks)))
        inside = inside or tag in ("main", "article") or given.get("role") in ("main", "article")
        self.open.append((tag, beside, inside, link or tag == "a"))
        self.names[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK:
            self.end_line()
        self.leave(tag)

    def handle_data(self, data: str) -> None:
        _, beside, _, link = self.open[-1] if self.open else ("", False, False, False)
        if not beside:
            self.parts.append(data)
            self.plain += 0 if link else len(data.strip())


def text_runs(lengths: list[int], window: int, surge: int) -> Iterator[tuple[int, int]]:
    """Ranges of lines around a surge: the sum over the next ``window`` lines exceeds ``surge``.

    A range ends where the sum dives to 0. It begins with the short lines just ahead of the surge, such as a
    heading, back to a line of length 0.
    """
    total, start, end = sum(lengths[:window]), None, 0
    for i in range(len(lengths)):
        if start is None and total > surge and lengths[i]:
            start = i
            while start > end and lengths[start - 1]:
                start -= 1
        elif start is not None and total == 0:
            yield start, i
            start, end = None, i
        total += (lengths[i + window] if i + window < len(lengths) else 0) - lengths[i]
    if start is not None:
        yield start, len(lengths)


def main_text(html: str | None, window: int = 3, surge: int = 80) -> str:
    """The article's blocks joined by an empty line; the empty text for null or a page without any.

    Where the page marks its article, only the lines in it are read and all their text counts. Elsewhere
    text in links doesn't count, so that lists of links stay below the threshold. If nothing exceeds it, the
    article is short and any length is a surge.
    """
    if not html:
        return ""
    page = Lines()
    page.feed(UNFINISHED.sub("", html))
    page.close()
    page.end_line()
    marked = [(text, len(text)) for text, _, inside in page.lines if inside]
    lines = marked or [(text, plain) for text, plain, _ in page.lines]
    lengths = [n for _, n in lines]
    runs = list(text_runs(lengths, window, surge)) or text_runs(lengths, window, 0)
    return "\n\n".join(text for start, end in runs for text, _ in lines[start:end])


def extract_text(pages: DataFrame, window: int = 3, surge: int = 80) -> DataFrame:
    """page_id, url, text and n_chars (code points) of every page; broken markup is read as far as it goes."""
    kinds = dict(pages.dtypes)

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            texts = [main_text(html, window, surge) for html in batch["html"].to_pylist()]
            yield pa.RecordBatch.from_pydict({
                "page_id": batch["page_id"], "url": batch["url"],
                "text": pa.array(texts, pa.string()), "n_chars": pa.array([len(t) for t in texts], pa.int64())})

    return pages.select("page_id", "url", "html").mapInArrow(
        extracted, f"page_id {kinds['page_id']}, url {kinds['url']}, text string, n_chars long")


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_text(read(spark, data_dir, "pages"))
