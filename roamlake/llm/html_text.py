"""The main text of web pages, found by the ratio of text to tags along the page."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Elements whose text never belongs to an article.
HIDDEN = {"head", "script", "style", "noscript", "template", "svg", "iframe", "object", "canvas"}
ASIDE = {"nav", "header", "footer", "aside", "button", "select", "dialog", "menu"}
# Elements of a head; any other one ends a head that was left open.
IN_HEAD = {"title", "meta", "link", "style", "script", "base", "noscript", "template"}
# The same by words in an element's class, id or role.
ASIDE_WORDS = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|sponsored|promo|banner|nav|navigation|navbar|menu|"
    r"breadcrumbs?|header|masthead|footer|sidebar|complementary|contentinfo|cookies?|consent|notice|"
    r"popup|modal|newsletter|subscribe|share|social|related|comments?|disqus|login|search)(?:$|[\s_-])",
    re.IGNORECASE)
# A header of the article itself, and marks by which a whole article element is no article.
OWN_HEADER = re.compile(r"(?:entry|post|article|story|content)[_-]?header", re.IGNORECASE)
REMARKS = re.compile(r"(?:^|[\s_-])(?:comments?|adverts?|advertisement|sponsored|promo)(?:$|\s)", re.IGNORECASE)
# Elements that hold other blocks, and elements that are blocks of text.
CONTAINERS = HIDDEN | ASIDE | {"html", "form", "body", "main", "article", "section", "div", "table", "ul",
                               "ol", "dl", "blockquote", "figure", "details", "center"}
BLOCKS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "tr", "td", "th", "pre",
          "figcaption", "caption", "summary", "address", "hr", "title", "option"}
VOID = {"hr", "iframe"}

SPREAD = 1.0            # standard deviation of the smoothing, in lines
REGION_SHARE = 0.9      # share of the content lines' text by which an article is recognised
FORM_SHARE = 0.5        # the same for a form that is wrapped around the page


@dataclass
class Line:
    """One block of a page: its text, tags and the containers around it, outermost first."""

    inside: tuple[int, ...]
    parts: list[str] = field(default_factory=list)
    tags: int = 1
    title: bool = False
    out: bool = False


class PageLines(HTMLParser):
    """Collects a page's lines from parser events, leaving out those beside the article."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.articles: set[int] = set()                   # numbers of article and main elements
        self.forms: set[int] = set()
        self._open: list[tuple[str, int, bool]] = []      # element, number, whether left out
        self._containers = 0
        self._break()

    def _break(self) -> None:
        self.lines.append(Line(tuple(number for _, number, _ in self._open)))

    def handle_starttag(self, tag, attrs):
        if self._open and self._open[-1][0] == "head" and tag not in IN_HEAD:
            self._open.pop()
        marks = [(k, v) for k, v in attrs if v and k in ("class", "id", "role")]
        if tag in CONTAINERS and tag not in VOID:
            out = bool(self._open) and self._open[-1][2]
            names = {element for element, _, _ in self._open}
            inner_header = tag == "header" and names & {"article", "main"}
            # A section's id is the anchor of its heading.
            named = OWN_HEADER.sub("", " ".join(v for k, v in marks if (tag, k) != ("section", "id")))
            out = (out or tag in HIDDEN or (tag in ASIDE and not inner_header)
                   or (tag == "article" and bool(REMARKS.search(named)))
                   or (tag not in ("html", "body", "main", "article", "form")
                       and not inner_header and bool(ASIDE_WORDS.search(named))))
            self._containers += 1
            self._open.append((tag, self._containers, out))
            if tag in ("article", "main"):
                self.articles.add(self._containers)
            if tag == "form":
                self.forms.add(self._containers)
            self._break()
        elif tag in BLOCKS:
            self._break()
            self.lines[-1].title = tag == "h1"
            self.lines[-1].out = any(k == "class" and REMARKS.search(v) for k, v in marks)
        else:
            self.lines[-1].tags += 1
            if tag == "br":
                self.lines[-1].parts.append(" ")

    def handle_endtag(self, tag):
        if tag in CONTAINERS:
            if any(element == tag for element, _, _ in self._open):
                while self._open.pop()[0] != tag:
                    pass
            self._break()
        elif tag in BLOCKS:
            self._break()
        else:
            self.lines[-1].tags += 1

    def handle_data(self, data):
        if not (self.lines[-1].out or self._open and self._open[-1][2]):
            self.lines[-1].parts.append(data)


def content_lines(lengths: np.ndarray, tags: np.ndarray) -> np.ndarray:
    """Which lines are content: text-to-tag ratios, smoothed, at or above their deviation.

    If no line reaches it, all lines count.
    """
    ratios = lengths / tags
    reach = np.arange(-3, 4)
    kernel = np.exp(-0.5 * (reach / SPREAD) ** 2)
    smooth = np.convolve(np.pad(ratios, 3, mode="edge"), kernel / kernel.sum(), mode="valid")
    chosen = smooth >= smooth.std()
    return chosen if chosen.any() else np.ones(len(lengths), bool)


def weighed(found: list[tuple[str, Line]]) -> tuple[np.ndarray, dict[int, int], int]:
    """Which lines are content, and the length of their text in each container and in all."""
    lengths = np.array([len(text) for text, _ in found])
    content = content_lines(lengths, np.array([line.tags for _, line in found]))
    held: dict[int, int] = {}
    for (_, line), length in zip(found, lengths * content):
        for container in line.inside:
            held[container] = held.get(container, 0) + int(length)
    return content, held, int((lengths * content).sum())


def main_text(html: str | None) -> str:
    """The article's blocks in page order, one to a line; empty if there is none.

    The region is the outermost article or main element around nearly all text
    of the content lines.  On a page without one it is the innermost container
    of all content lines and titles.  Short blocks inside the region belong to
    the text as well.  White space inside a block becomes one space.  A form
    counts as part of the page only if it holds most of the content lines' text.
    """
    page = PageLines()
    page.feed(html or "")
    page.close()
    found = [(" ".join("".join(line.parts).split()), line) for line in page.lines]
    found = [(text, line) for text, line in found if text]
    if page.forms and found:
        _, held, whole = weighed(found)
        small = {form for form in page.forms if held.get(form, 0) < FORM_SHARE * whole}
        found = [(text, line) for text, line in found if small.isdisjoint(line.inside)]
    if not found:
        return ""
    content, held, whole = weighed(found)
    enough = REGION_SHARE * whole
    region = min((c for c in page.articles if held.get(c, 0) >= enough), default=None)
    if region is None:
        needed = (set(line.inside) for (_, line), chosen in zip(found, content) if chosen or line.title)
        region = max(set.intersection(*needed), default=None)
    return "\n".join(text for text, line in found if region is None or region in line.inside)


def extract_text(html: Column) -> Column:
    """Column form of ``main_text``; a null page gives an empty text."""
    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(main_text, na_action=None)

    return extract(F.coalesce(html, F.lit("")))
