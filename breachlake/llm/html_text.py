"""Main text of web pages by tag-path ratios.

Every block of text has a path of tags from the root. Text length and punctuation are averaged over all blocks
of a path, smoothed with the averages of the containers around it, and fused into one score; running text scores
high, and selects the container around it, of which every block stays, however short. Parts that say what they are (navigation,
adverts, comments and the like) are left out beforehand, unless the story itself seems to be in them.

Elements are numbered in page order, and each knows its parent. What a container holds is summed up from the last element to
the first, and what it hands down from the first to the last, so deep nesting costs no more than a flat page.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable
from html.parser import HTMLParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from breachlake.llm.tasks import map_texts

#: Tags that stand inside a block of text.
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark nobr q rp rt ruby s samp small span strike strong sub sup time tt u var wbr img br".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Tags whose start or text ends an open paragraph or an open tag of their own kind.
CLOSES_ITSELF = set("p li dt dd td th tr option h1 h2 h3 h4 h5 h6".split())
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
#: Tags whose content is never shown as text.
NO_TEXT = set("script style title template".split())
#: Tags that seldom hold main text.
ASIDE_TAGS = set("nav footer aside form button select textarea noscript iframe head svg dialog menu object canvas".split())
#: Words in a class, id or role that mark readers' comments, and other parts beside the main text.
COMMENT_WORDS = set("comment comments reply replies disqus".split())
ASIDE_WORDS = COMMENT_WORDS | set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent notice notices alert sidebar side nav navbar navigation "
    "menu breadcrumb breadcrumbs footer masthead share sharing social related newsletter subscribe subscription login signup "
    "popup modal widget toolbar complementary contentinfo search".split()
)
#: The page's own header; other headers belong to a text and hold its title.
PAGE_HEADERS = set("header site-header main-header top-header global-header header-bar".split())
WORD = re.compile(r"[a-z]+")
CONTENT_ROOTS = {"article", "main"}
#: How much more a path inside an article or main scores.
ROOT_FACTOR = 2
#: A tag or comment that the end of the page cuts off is no text.
UNFINISHED = re.compile(r"<[a-zA-Z/!?]")
PUNCTUATION = re.compile(r"[.,;:!?…。，、；：！？]")
#: Containers without a path that scores this share of the page's best are no content.
LEAST_SHARE = 0.1
#: The page itself among the elements.
PAGE = 0


class Page(HTMLParser):
    """Collects the page's elements, and its text blocks as (element, text, characters outside links)."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        #: For every element: its tag, parent, tag path, nearest article or main, and whether its text is shown.
        self.tags, self.parent, self.path, self.root, self.shows = [""], [PAGE], [0], [PAGE], [True]
        self.asides: set[int] = set()
        self.comments: set[int] = set()
        self.paths: dict[tuple[int, str], int] = {}
        self.open = [PAGE]
        #: Places of each tag among the open elements.
        self.places: dict[str, list[int]] = defaultdict(list)
        self.in_link = False
        self.plain = 0
        self.blocks: list[tuple[int, str, int]] = []
        self.text: list[str] = []

    def end_block(self) -> None:
        if self.text:
            text = " ".join("".join(self.text).split())
            if text:
                self.blocks.append((self.open[-1], text, self.plain))
            self.text, self.plain = [], 0

    def close(self) -> None:
        if UNFINISHED.match(self.rawdata):
            self.rawdata = ""
        super().close()
        self.end_block()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "body"):
            self.end_block()
            if self.places["head"]:
                self._pop(self.places["head"][0])
            return
        named = self._mark(tag, attrs)
        if tag == "a":
            self.in_link = True  # links don't nest
        if tag in INLINE and not named:
            if tag == "br":
                self.handle_data(" ")
            return
        self.end_block()
        if tag in VOID:
            return
        last = self.tags[self.open[-1]]
        if last in CLOSES_ITSELF and last in (tag, "p"):
            self._pop(len(self.open) - 1)
        number, around = len(self.tags), self.open[-1]
        self.tags.append(tag)
        self.parent.append(around)
        self.path.append(self.paths.setdefault((self.path[around], tag), len(self.paths) + 1))
        self.root.append(number if tag in CONTENT_ROOTS else self.root[around])
        self.shows.append(self.shows[around] and tag not in NO_TEXT)
        self.places[tag].append(len(self.open))
        self.open.append(number)
        if named:
            (self.comments if named == "comment" else self.asides).add(number)

    def _mark(self, tag: str, attrs: list[tuple[str, str | None]]) -> str:
        """What a tag says that it holds: ``comment``, ``aside`` or nothing of the kind."""
        named = " ".join(value for name, value in attrs if name in ("class", "id", "role") and value).lower()
        if tag in CONTENT_ROOTS:  # an article is a comment only if that is what it is called, not if it has some
            return "comment" if {"comment", "reply"} & set(named.split()) else ""
        words = set(WORD.findall(named)) if named else set()
        if words & COMMENT_WORDS:
            return "comment"
        if tag in ASIDE_TAGS or words & ASIDE_WORDS:
            return "aside"
        return "aside" if not self.root[self.open[-1]] and (tag == "header" or PAGE_HEADERS & set(named.split())) else ""

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.in_link = False
        if self.places[tag]:
            self.end_block()
            self._pop(self.places[tag][-1])
        elif tag not in INLINE:
            self.end_block()

    def _pop(self, place: int) -> None:
        for number in self.open[place:]:
            self.places[self.tags[number]].pop()
        del self.open[place:]

    def handle_data(self, data: str) -> None:
        if self.shows[self.open[-1]]:
            self.text.append(data)
            if not self.in_link:
                self.plain += len(data.strip())

    def gather(self, own: list) -> list:
        """For every element, the sum of its own value and those of all elements in it."""
        total = list(own)
        for number in range(len(total) - 1, 0, -1):
            total[self.parent[number]] += total[number]
        return total

    def within(self, chosen: Callable[[int], bool]) -> list[bool]:
        """For every element, whether it or one around it is chosen."""
        inside = [chosen(PAGE)]
        for number in range(1, len(self.tags)):
            inside.append(inside[self.parent[number]] or chosen(number))
        return inside

    def shown(self) -> list[tuple[int, str]]:
        """The blocks outside all parts that are marked as something else than the main text.

        A marked part is kept if it has most of the page's text, measured with or without links, so that a long menu does
        not outweigh the story. It is also kept if the page's only articles are in it, unless they are comments. And
        comments go, however long they are, if an article or main has other text.
        """
        n = len(self.tags)
        size, plain, rooted = [0] * n, [0] * n, [0] * n
        for number, text, unlinked in self.blocks:
            size[number] += len(text)
            plain[number] += unlinked
            rooted[number] += len(text) if self.root[number] else 0
        size, plain, rooted = self.gather(size), self.gather(plain), self.gather(rooted)

        def hides(number: int) -> bool:
            if number not in self.asides and number not in self.comments:
                return False
            small = 2 * size[number] <= size[PAGE] and 2 * plain[number] <= plain[PAGE]
            others = rooted[PAGE] > rooted[number]
            if number in self.comments:
                return small or others and self.tags[number] not in CONTENT_ROOTS
            return small and (others or not rooted[number])

        hidden = self.within(hides)
        return [(number, text) for number, text, _ in self.blocks if not hidden[number]]

    def scores(self, blocks: list[tuple[int, str]]) -> list[float]:
        """The score of each block's path: smoothed text length, times smoothed punctuation plus one; more in an article or main."""
        n = len(self.tags)
        own, of_path = [[0] * n for _ in range(3)], defaultdict(lambda: [0, 0, 0])
        for number, text in blocks:
            for i, value in enumerate((len(text), len(PUNCTUATION.findall(text)), 1)):
                own[i][number] += value
                of_path[self.path[number]][i] += value
        length, marks, count = ([all_ - direct for all_, direct in zip(self.gather(values), values)] for values in own)
        levels, lengths, punctuation = [0] * n, [0.0] * n, [0.0] * n  # summed over an element and those around it
        for number in range(1, n):
            around = self.parent[number]
            filled = bool(count[number])
            levels[number] = levels[around] + filled
            lengths[number] = lengths[around] + (length[number] / count[number] if filled else 0)
            punctuation[number] = punctuation[around] + (marks[number] / count[number] if filled else 0)
        out = []
        for number, _ in blocks:
            around, (size, stops, times) = self.parent[number], of_path[self.path[number]]
            share = levels[around] + 1
            out.append((lengths[around] + size / times) / share * (1 + (punctuation[around] + stops / times) / share) * (ROOT_FACTOR if self.root[number] else 1))
        return out

    def containers(self, blocks: list[tuple[int, str]], scores: list[float]) -> set[int]:
        """The elements of which every block stays.

        These are the nearest article or main around each block that scores well, or else its parent, and the smallest
        element with most of the page's score, which holds the sections of a text together. If there is no such element
        and the text stands in the page itself, that is the whole page.
        """
        least, chosen, loose, held = LEAST_SHARE * max(scores), set(), False, [0.0] * len(self.tags)
        for (number, _), score in zip(blocks, scores):
            holder = self.parent[number] if self.tags[number] in CLOSES_ITSELF else number
            held[holder] += score
            if score >= least:
                if self.root[number] or holder:
                    chosen.add(self.root[number] or self.parent[number] or number)
                else:
                    loose = True
        held = self.gather(held)
        most = [number for number in range(1, len(held)) if 2 * held[number] > held[PAGE]]
        if most:
            chosen.add(most[-1])  # they lie within each other, and inner ones have higher numbers
        elif loose:
            chosen.add(PAGE)
        return chosen


def main_text(html: str | None) -> str:
    """The blocks of a page's main text in page order, one per line; empty if it has none."""
    page = Page()
    page.feed(html or "")
    page.close()
    blocks = page.shown()
    if not blocks:
        return ""
    scores = page.scores(blocks)
    inside = page.within(page.containers(blocks, scores).__contains__)
    least = LEAST_SHARE * max(scores)
    stays = [score >= least or inside[number] for (number, _), score in zip(blocks, scores)]
    for i in range(len(blocks) - 2, -1, -1):  # a heading belongs to the text below it
        if page.tags[blocks[i][0]] in HEADINGS:
            stays[i] = stays[i] or stays[i + 1]
    return "\n".join(text for (_, text), stay in zip(blocks, stays) if stay)


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per page: page_id, url, text, n_chars.

    Null and empty pages have an empty text, and repeated rows stay repeated. Pages are read whole; the time for one
    grows with its length, however deep its elements are nested.
    """
    mapped = map_texts(pages, html_col, [id_col, url_col], lambda texts: {"text": [main_text(t) for t in texts]}, "text string")
    return mapped.select(F.col(f"row.`{id_col}`").alias("page_id"), F.col(f"row.`{url_col}`").alias("url"), "text", F.length("text").cast("bigint").alias("n_chars"))


def page_main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(spark.read.parquet(f"{sf_dir}/pages.parquet"))
