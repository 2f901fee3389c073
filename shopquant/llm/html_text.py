"""Main text of web pages by the distribution of text over the page's lines.

Markup is stripped into lines, one per block element.  Menus, footers, forms and
other page furniture leave lines without text.  The length of text summed over a
sliding window of lines surges where the article begins and dives where it ends;
the text between is kept, and with it shorter text that lies beside it in the same
element, such as a last paragraph after an advert.  An element that looks like furniture but holds the
article, such as a form around the whole page, is no furniture.

``article`` and ``main`` elements are a hint.  Where they hold most of the page's
text, they are read as one passage, and text around them must surge higher to count.
Where they don't, as on a page whose only ``article`` is a teaser, each is a passage
like any other.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from shopquant.sources.tables import read_table

WINDOW = 3                  # lines whose text lengths are summed
SURGE = 0.2                 # a text block must reach this share of the page's fullest window
STRAY_SURGE = 0.5           # the share for text around the elements that hold most of the page's text

#: Elements that stay within a line of text; every other element begins a new line.
INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q rp rt
    ruby s samp small span strike strong sub sup time tt u var wbr""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold the article's text.
FURNITURE = frozenset("nav footer aside form button select dialog menu noscript template head iframe svg object".split())
#: Opening one of these ends an open paragraph.
ENDS_P = frozenset("""address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre search section table ul""".split())
#: Opening one of these ends the open elements named with it, unless a list or table has begun in them.
ENDS_ITEMS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "td": ("td", "th"), "th": ("td", "th"), "tr": ("tr",),
              **dict.fromkeys(("thead", "tbody", "tfoot"), ("thead", "tbody", "tfoot"))}
#: Blocks of text; those of one section lie side by side in another element.
TEXT_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote figcaption".split())
LISTS = ("ul", "ol", "menu", "dl", "table")
IN_HEAD = frozenset("base link meta noscript template".split())
TABLE_PARTS = frozenset("table thead tbody tfoot tr td th".split())
#: A stray end tag in one of these doesn't end an element around it.
CLOSED_OFF = ("article", "main", "td", "th")
#: Words in an element's class, id or role that mark page furniture.
FURNITURE_WORDS = re.compile(
    r"""(?:^|[\s_-])(?:ads?|adverts?|advertisements?|sponsor(?:ed)?|promo|banner|cookies?|consent|gdpr|notice|popup|modal|
    newsletter|subscribe|sign-?up|sidebar|side-bar|menu|nav|navbar|navigation|breadcrumbs?|comments?|disqus|respond|
    share|sharing|social|related|recommended|footer|masthead|complementary|contentinfo|search|login)(?:$|[\s_-])""",
    re.I | re.X)
TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z) | <(script|style|textarea|title)\b.*?(?:</\1\s*>|\Z) | <[!?][^>]*> |
    <(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^<>"']|"[^"]*"|'[^']*')*+)/?> | <(/?)([a-zA-Z][a-zA-Z0-9:-]*)([^>]*)(?:>|\Z)""",
    re.I | re.S | re.X)
MARKS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)


def _marked_off(attributes: str) -> bool:
    return bool(attributes) and bool(HIDDEN.search(attributes) or any(
        FURNITURE_WORDS.search("".join(m)) for m in MARKS.findall(attributes)))


def _is_furniture(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in FURNITURE or tag == "header" and not in_article:
        return True
    return tag not in ("html", "body") and _marked_off(attributes)


def _fullest(lengths: list[int]) -> int:
    return max((sum(lengths[i:i + WINDOW]) for i in range(len(lengths))), default=0)


class Outline:
    """The elements open at a place in the page, and the boxes: the page itself (0) and each furniture element."""

    def __init__(self) -> None:
        self.stack = [("", 0, 0, 0)]            # tag, box, outermost article or main element, and section
        self.sections = 0                       # elements that hold blocks of text
        self.places: defaultdict[str, list[int]] = defaultdict(list)
        self.parents = [0]
        self.may_wrap = [True]                  # whether the box can turn out to hold the page's article
        self.articles = [0]
        self.marked = 0
        self.inline: list | None = None         # furniture within a line: tag, open elements of that name, stack, box

    def here(self) -> tuple[int, int]:
        """The box and the marked element we are in."""
        _, box, element, _ = self.stack[-1]
        return self.inline[3] if self.inline else box, element

    def _last(self, tags: tuple[str, ...]) -> int:
        return max([self.places[t][-1] for t in tags if self.places[t]], default=0)

    def _cut(self, size: int) -> None:
        while len(self.stack) > size:
            self.places[self.stack.pop()[0]].pop()
        if self.inline and size < self.inline[2]:
            self.inline = None

    def end_implied(self, tag: str) -> None:
        """End the elements that ``tag`` ends by beginning."""
        if self.stack[-1][0] == "head" and tag not in IN_HEAD:
            self._cut(len(self.stack) - 1)
        if tag in ENDS_P and self.places["p"]:
            at = self._last(("p",))
            if at > self._last(("td", "th")):
                self._cut(at)
        if tag in ENDS_ITEMS:
            at = self._last(ENDS_ITEMS[tag])
            if at > self._last(LISTS):
                self._cut(at)

    def _add_box(self, tag: str) -> int:
        self.parents.append(self.here()[0])
        self.may_wrap.append(tag == "form" or tag not in FURNITURE and tag != "header")
        self.articles.append(0)
        return len(self.parents) - 1

    def open(self, tag: str, attributes: str) -> bool:
        """Enter an element; true if it is furniture."""
        box, element = self.here()
        furniture = False
        if tag in ("article", "main"):
            self.marked += not element
            element = element or self.marked
            self.articles[box] += not _marked_off(attributes)       # a reader's comment can be an article too
        elif furniture := _is_furniture(tag, attributes, element > 0):
            box = self._add_box(tag)
        self.places[tag].append(len(self.stack))
        self.sections += tag not in TEXT_BLOCKS
        self.stack.append((tag, box, element, self.stack[-1][3] if tag in TEXT_BLOCKS else self.sections))
        return furniture

    def close(self, tag: str) -> None:
        at = self._last((tag,))
        if at and (at >= self._last(CLOSED_OFF) or tag in TABLE_PARTS or tag in CLOSED_OFF
                   or self.stack[at][1] != self.stack[at - 1][1]):
            self._cut(at)

    def open_inline(self, tag: str) -> None:
        """Enter furniture within a line."""
        self.inline = [tag, 1, len(self.stack), self._add_box(tag)]

    def closes_inline(self, tag: str) -> bool:
        """Leave an inline element; true if furniture ends with it."""
        if self.inline and tag == self.inline[0]:
            self.inline[1] -= 1
            return not self.inline[1]
        return False

    def kept_boxes(self, lines: list[tuple[str, int, int, int]]) -> list[bool]:
        """Which boxes hold the page's article and so are no furniture.

        A box does if the page marks no article outside it but one inside, or if it
        holds most of the page's text and none around it surges to ``STRAY_SURGE``, as
        an article above a long list of comments would.
        """
        own: list[list[int]] = [[] for _ in self.parents]
        for text, _, _, box in lines:
            own[box].append(len(text))
        sizes, articles = [sum(x) for x in own], list(self.articles)
        for box in range(len(own) - 1, 0, -1):
            sizes[self.parents[box]] += sizes[box]
            articles[self.parents[box]] += articles[box] * self.may_wrap[box]
        peak = _fullest([len(text) for text, *_ in lines])
        around = _fullest(own[0])
        kept, marked = [True] + [False] * (len(own) - 1), list(self.articles)
        for box in range(1, len(own)):
            parent = self.parents[box]
            if kept[parent] and self.may_wrap[box] and (
                    articles[box] and not marked[parent] or 2 * sizes[box] > sizes[0] and around < STRAY_SURGE * peak):
                kept[box] = True
                marked[box] += marked[parent]
                around = max(around, _fullest(own[box]))
        return kept


def text_lines(page: str) -> list[tuple[str, int, int]]:
    """The page's lines in order, each with the number of the ``article`` or ``main`` element it lies in, or 0, and its section.

    Elements inside another such element have its number.

    Page furniture yields ``WINDOW`` empty lines, so it separates the text around it.
    """
    lines: list[tuple[str, int, int, int]] = []     # with the box
    parts: list[str] = []
    outline = Outline()

    def end_line() -> None:
        line = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if line:
            box, element = outline.here()
            lines.append((line, element, outline.stack[-1][3], box))

    def begin_furniture() -> None:
        lines.extend([("", outline.here()[1], 0, outline.here()[0])] * WINDOW)

    at = 0
    for token in TOKEN.finditer(page):
        parts.append(page[at:token.start()])
        at = token.end()
        closing, tag, attributes = token.group(2, 3, 4) if token.group(3) else token.group(5, 6, 7)
        if not tag:
            continue
        tag = tag.lower()
        if tag == "br":
            parts.append(" ")
        elif tag in INLINE:
            if closing:
                if outline.closes_inline(tag):
                    end_line()
                    outline.inline = None
            elif outline.inline:
                outline.inline[1] += tag == outline.inline[0]
            elif tag not in VOID and _marked_off(attributes):
                end_line()
                outline.open_inline(tag)
                begin_furniture()
        else:
            end_line()
            if closing:
                outline.close(tag)
                continue
            outline.end_implied(tag)
            if tag not in VOID and outline.open(tag, attributes):
                begin_furniture()
    parts.append(page[at:])
    end_line()
    kept = outline.kept_boxes(lines)
    # Furniture leaves its gap; an element that holds the article leaves its text.
    return [(text, element, section) for text, element, section, box in lines
            if (text and kept[box]) or (not text and not kept[box] and kept[outline.parents[box]])]


def passages(lines: list[tuple[str, int, int]]) -> list[tuple[list[int], int, bool]]:
    """Runs of text between dives, each as the places of its lines, its fullest window and whether it is stray.

    Stray text lies outside the marked elements of a page that has most of its text in them.
    """
    inside = sum(len(line) for line, element, _ in lines if element)
    trusted = 2 * inside > sum(len(line) for line, *_ in lines)
    flows: dict[int, list[int]] = {}            # a marked element doesn't interrupt the text around it
    for i, (_, element, _) in enumerate(lines):
        flows.setdefault(min(element, 1) if trusted else element, []).append(i)
    found = []
    for element, places in flows.items():
        lengths = [len(lines[i][0]) for i in places]
        sums = [sum(lengths[k:k + WINDOW]) for k in range(len(places) + 1)]
        run: list[int] = []
        fullest = 0
        for k, i in enumerate([*places, -1]):
            if k < len(places) and lengths[k]:
                run.append(i)
                fullest = max(fullest, sums[k])
            elif run and (k == len(places) or not sums[k] and not element):
                # The dive: a whole window without text.  Within a marked element it is only an interruption.
                found.append((run, fullest, trusted and not element))
                run, fullest = [], 0
    return found


def main_text(page: str | None) -> str:
    """The article of an HTML page, one line per block; empty if the page has no text."""
    lines = text_lines(page or "")
    found = passages(lines)
    peak = max((fullest for _, fullest, _ in found), default=0)
    kept = [i for run, fullest, stray in found if fullest >= (STRAY_SURGE if stray else SURGE) * peak for i in run]
    # Furniture only interrupts a section: short text beside the kept blocks belongs to them.
    sections = {lines[i][2] for i in kept}
    kept += [i for run, fullest, stray in found if not stray and fullest < SURGE * peak for i in run if lines[i][2] in sections]
    return "\n".join(lines[i][0] for i in sorted(kept))


def main_text_column(page: Column) -> Column:
    """:func:`main_text` of a column of pages."""

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(p) for p in pages], dtype="object")

    return extract(page)


def extract_text(pages: DataFrame, *, html_col: str = "html") -> DataFrame:
    """Add each page's main ``text`` and its length ``n_chars``, replacing columns of these names.

    Null and empty pages have an empty text.  All other columns and repeated
    rows stay.
    """
    return pages.withColumn("text", main_text_column(F.col(html_col))).withColumn(
        "n_chars", F.char_length("text").cast("long"))


def run_page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every crawled page."""
    return extract_text(read_table(spark, data_dir, "pages")).select("page_id", "url", "text", "n_chars")
