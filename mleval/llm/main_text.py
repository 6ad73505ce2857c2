"""The main text of web pages by line-block distribution.

Stripping the markup leaves one line of text per block element. Menus,
adverts and the like are known by their element or their class, and are left
out. The lengths of the lines without their links are added up over a sliding
window: the sums surge where a stretch of text starts and dive where it ends.
The main text is the densest stretch and those that belong to it.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mleval.llm.words import text_slices

#: Elements whose content is no main text.
OUTSIDE = {"head", "script", "style", "noscript", "template", "iframe", "svg", "nav", "aside", "footer", "form", "button", "select", "textarea", "dialog"}
#: Elements whose content is no markup.
RAW = {"script", "style", "textarea", "title"}
#: Elements that do not end a line.
INLINE = set("a abbr b bdi bdo big br cite code data dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: Elements that end tags inside do not close, and those that hold list items of their own.
SCOPE = {"table", "td", "th", "caption", "button", "object", "template"}
SECTIONS = set("article aside blockquote details dl fieldset figure footer form header main menu nav ol section ul".split())
#: What a start tag ends: elements, unless one of the second set lies between.
PARAGRAPH, CELL, ROW = ({"p"}, SCOPE), {"td", "th", "caption"}, {"td", "th", "caption", "tr"}
ENDS = {
    **dict.fromkeys(SECTIONS | set("address center div figcaption h1 h2 h3 h4 h5 h6 hgroup hr p pre search summary table".split()), [PARAGRAPH]),
    "li": [({"li"}, SCOPE | SECTIONS), PARAGRAPH],
    **dict.fromkeys(("dt", "dd"), [({"dt", "dd"}, SCOPE | SECTIONS), PARAGRAPH]),
    **dict.fromkeys(("td", "th"), [(CELL, {"table"})]),
    "tr": [(ROW, {"table"})],
    **dict.fromkeys(("tbody", "thead", "tfoot"), [(ROW | {"tbody", "thead", "tfoot"}, {"table"})]),
}
#: Words in a class, id or role that mark such parts. `has-sidebar` and the like tell of another element.
MARK = r"(?:^|[\s_-])(?<!\bhas[_-])(?<!\bno[_-])(?<!\bwith[_-])(?<!\bwithout[_-])(?:%s)(?:$|[\s_-])"
SIDE_TEXT = re.compile(MARK % "ads?|adverts?|advertisement|promo|sponsored|comments?|disqus", re.I)
#: A list of teasers, or a section of the article.
RELATED = re.compile(MARK % "related", re.I)
#: Words that the frame around the main text may carry as well.
SIDE_PART = re.compile(
    MARK % "banner|nav|navigation|navbar|menu|breadcrumbs?|sidebar|footer|cookies?|consent|notice|popup|modal|newsletter|subscribe|share|social", re.I
)
TAG = re.compile(r"""<!--.*?(?:-->|$)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>""", re.S)
HREF = re.compile(r"\bhref\s*=", re.I)
#: Text of this length, links aside, makes a part of an article that only its class or id calls a side part stay.
PROSE = 200
ATTRIBUTE = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)


class OpenElements:
    """The elements around a place in a page. End tags may be missing: an
    element also ends with its parent, or where a start tag ends it."""

    def __init__(self):
        self.stack: list[tuple[str, int, int]] = []  # name, side part and number of articles around its content
        self.places: defaultdict[str, list[int]] = defaultdict(list)
        self.blocks: list[tuple[int, int]] = []  # place and number of each open block
        self.count = 0

    def last(self, names: Iterable[str]) -> int:
        """Place of the innermost open element with one of these names, or -1."""
        return max((self.places[n][-1] for n in names if self.places[n]), default=-1)

    def around(self) -> tuple[int, int]:
        return self.stack[-1][1:] if self.stack else (-1, 0)

    def blocks_around(self) -> tuple[int, int]:
        """Numbers of the elements around the innermost block and around that one."""
        numbers = [0, 0, *(n for _, n in self.blocks[-3:-1])]
        return numbers[-1], numbers[-2]

    def start(self, name: str, part: int, articles: int) -> None:
        if name not in INLINE and name not in ("html", "body"):
            self.count += 1
            self.blocks.append((len(self.stack), self.count))
        self.places[name].append(len(self.stack))
        self.stack.append((name, part, articles))

    def cut(self, place: int) -> None:
        while len(self.stack) > place:
            self.places[self.stack.pop()[0]].pop()
        while self.blocks and self.blocks[-1][0] >= place:
            self.blocks.pop()

    def make_room(self, name: str) -> None:
        """End what the start tag of `name` ends."""
        for ended, border in ENDS.get(name, ()):
            found = [self.places[n][-1] for n in ended if self.places[n]]
            if found:
                least = self.last(border)
                self.cut(min((x for x in found if x > least), default=len(self.stack)))

    def end(self, name: str) -> None:
        """An end tag without a start tag in the same table cell, or for an
        inline element in the same block, ends nothing."""
        if not self.places[name]:
            return
        place = self.places[name][-1]
        if place < len(self.stack) - 1:
            if name not in SCOPE and place < self.last(SCOPE):
                return
            if name in INLINE and not all(n in INLINE for n, _, _ in self.stack[place:]):
                return
        self.cut(place)


class SideParts:
    """Elements that look like no main text, and which of them to leave out."""

    def __init__(self):
        self.parents: list[int] = []
        self.firm: list[bool] = []  # left out even if most of the text is in it
        self.doubtful: list[bool] = []  # inside an article and marked by a word that may mean something else
        self.articles: list[int] = []  # the part around each article

    def add(self, parent: int, firm: bool, doubtful: bool) -> int:
        self.parents.append(parent)
        self.firm.append(firm)
        self.doubtful.append(doubtful)
        return len(self.parents) - 1

    def left_out(self, sizes: dict[int, int]) -> list[bool]:
        """Whether to leave out the content of each part, given the length of
        the text directly in it (-1: in none).

        A part stays if it is only a frame: if it holds an article or most of
        the text. A doubtful one stays if it holds prose. Firm parts hold articles of their own, such as teasers and
        readers' comments; they stay if all articles of the page are in some."""
        count = len(self.parents)
        in_firm, holds, total = [False] * count, [False] * count, [sizes.get(k, 0) for k in range(count)]
        for k, parent in enumerate(self.parents):
            in_firm[k] = self.firm[k] or (parent >= 0 and in_firm[parent])
        for k in self.articles:
            if k >= 0:
                holds[k] = True
        for k in reversed(range(count)):
            if (parent := self.parents[k]) >= 0:
                holds[parent] |= holds[k]
                total[parent] += 0 if self.firm[k] else total[k]
        free = any(k < 0 or not in_firm[k] for k in self.articles)
        text = sizes.get(-1, 0) + sum(n for k, n in sizes.items() if k >= 0 and not in_firm[k])
        out = []
        for k, parent in enumerate(self.parents):
            frame = (holds[k] and not free) if self.firm[k] else (holds[k] or 2 * total[k] > text)
            frame |= self.doubtful[k] and total[k] >= PROSE
            out.append(not frame or (parent >= 0 and out[parent]))
        return out


class Line(NamedTuple):
    text: str
    weight: int  # length, less twice that of the links
    inside: bool  # in an article
    around: tuple[int, int]  # the elements around the block and around that one; 0 is the page


def text_lines(page: str) -> list[Line]:
    """The lines of text, without parts outside the main text."""
    opened, parts = OpenElements(), SideParts()
    pieces: list[tuple[str, int, bool]] = []  # text, side part around it, whether it is a link
    blocks: list[tuple[int, bool, tuple[int, int]]] = []  # end of each line among the pieces, and what its `Line` says
    sizes: Counter[int] = Counter()
    at, link = 0, False

    def add(text: str) -> None:
        if text:
            part = opened.around()[0]
            linked = link and bool(opened.places["a"])  # a link also ends with the element around it
            pieces.append((text, part, linked))
            sizes[part] += 0 if linked else len(text.strip())

    def close_line() -> None:
        if len(pieces) > (blocks[-1][0] if blocks else 0):
            blocks.append((len(pieces), opened.around()[1] > 0, opened.blocks_around()))

    while tag := TAG.search(page, at):
        add(page[at : tag.start()])
        at = tag.end()
        closing, name = tag[1], (tag[2] or "").lower()
        if not name:  # a comment or declaration
            continue
        if not closing and name in RAW:
            end = re.compile(rf"</{name}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if name == "br":
            add(" ")
        elif name == "a":
            link = not closing and bool(HREF.search(tag[3]))
        elif name not in INLINE:
            close_line()
        if closing:
            opened.end(name)
            continue
        opened.make_room(name)
        if name in VOID:
            continue
        part, articles = opened.around()
        if name not in ("html", "body", "main"):
            marks = " ".join("".join(m) for m in ATTRIBUTE.findall(tag[3]))
            named = (name in OUTSIDE and name != "form") or (name == "header" and not articles)
            related = bool(RELATED.search(marks))
            firm = named or bool(SIDE_TEXT.search(marks)) or (related and not articles)
            if firm or related or name == "form" or (name != "article" and SIDE_PART.search(marks)):
                part = parts.add(part, firm, articles > 0 and not firm and name != "form")
        if name in ("article", "main"):
            parts.articles.append(part)
            articles += 1
        opened.start(name, part, articles)
    add(page[at:])
    close_line()

    out, begin = parts.left_out(sizes), 0
    lines = []
    for end, inside, around in blocks:
        own = [(text, linked) for text, part, linked in pieces[begin:end] if part < 0 or not out[part]]
        begin = end
        text = " ".join(html.unescape("".join(t for t, _ in own)).split())
        if text:
            weight = max(0, len(text) - 2 * sum(len(t.strip()) for t, linked in own if linked))
            lines.append(Line(text, weight, inside, around))
    return lines


def main_lines(lines: list[Line], window: int = 3, surge: int = 80) -> list[str]:
    """The lines of the main text.

    A page that marks its articles says itself what the main text is: all
    lines in them. In other pages a window counts as dense from `surge`
    characters on, or a quarter of the densest one if that is less. A stretch
    of dense windows begins and ends with a line that is mostly no link. From
    the densest stretch on, others are added if only lines like that lie
    between, or if both have lines in the same element or in neighbouring ones.
    Lists of links between two stretches stay if the text around them goes on
    in the same element; otherwise they are menus. Short lines before and after
    stay as well if they lie in the elements of the main text."""
    if any(line.inside for line in lines):
        return [line.text for line in lines if line.inside]
    weight = np.array([line.weight for line in lines], dtype=np.int64)
    if not weight.any():
        return []
    sums = np.convolve(weight, np.ones(window, dtype=np.int64))
    before, after = sums[: len(weight)], sums[window - 1 :]  # of each line and those before or after it
    least = max(1, min(surge, int(sums.max()) // 4))
    dense = np.flatnonzero(((after >= least) | (before >= least)) & (weight > 0))
    # dense lines with nothing but dense windows between them are one stretch
    sparse = np.cumsum((after < least) & (before < least))
    stretches = np.split(dense, np.flatnonzero(np.diff(sparse[dense])) + 1)
    peak = int(after.argmax())
    main = next(i for i, own in enumerate(stretches) if own[-1] >= peak)

    parents = [{lines[i].around[0] for i in own} for own in stretches]
    wider = [{n for i in own for n in lines[i].around if n} | up for own, up in zip(stretches, parents)]
    plain = [bool((weight[a[-1] : b[0]] > 0).all()) for a, b in zip(stretches, stretches[1:])]
    first = last = main
    known, grown = set(wider[main]), True
    while grown:
        low = next((i for i in range(first) if wider[i] & known), first)
        high = next((i for i in range(len(stretches) - 1, last, -1) if wider[i] & known), last)
        low -= low > 0 and plain[low - 1]
        high += high < len(plain) and plain[high]
        grown = (low, high) != (first, last)
        for i in [*range(low, first), *range(last + 1, high + 1)]:
            known |= wider[i]
        first, last = low, high

    # short lines before and after, such as the rest of a list, in the same elements
    up = set().union(*parents[first : last + 1])
    begin, end = int(stretches[first][0]), int(stretches[last][-1]) + 1
    more = lambda i: lines[i].weight > 0 and not up.isdisjoint(lines[i].around)
    head = next((i + 1 for i in reversed(range(begin)) if not more(i)), 0)
    tail = next((i for i in range(end, len(lines)) if not more(i)), len(lines))

    out = [line.text for line in lines[head:begin]]
    for i in range(first, last + 1):
        own = stretches[i]
        out += [line.text for line in lines[own[0] : own[-1] + 1]]
        if i < last:
            goes_on = bool(parents[i] & parents[i + 1])
            out += [line.text for line in lines[own[-1] + 1 : stretches[i + 1][0]] if goes_on or line.weight]
    return out + [line.text for line in lines[end:tail]]


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Replace the column `html_col` by `text`, the main text of each page.

    Character references are decoded, white space within a block becomes one
    space, and blocks are joined by line feeds. Pages that are null, empty or
    without main text get an empty text. All other columns stay, except one
    named `text`, which is replaced; rows keep their number and an empty table
    stays empty."""

    def run(batches):
        for batch in text_slices(batches, html_col):
            texts = ["\n".join(main_lines(text_lines(page or ""))) for page in batch.column(html_col).to_pylist()]
            kept = [batch.column(c) for c in others]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(texts, pa.string())], names=[*others, "text"])

    others = [c for c in pages.columns if c not in (html_col, "text")]
    source = pages.select(*others, html_col)
    return source.mapInArrow(run, source.drop(html_col).withColumn("text", F.lit(None).cast("string")).schema)
