"""Main text of web pages, by container paths that the pages of a host agree on.

Every page scores its own containers.  Spark adds up the scores for each host
and path of tags and classes, with numbers left out, and the best path of a
host is applied to all its pages.  A page where that path misses any of the
text in the page's own best container keeps its own.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Articles and titles are taken for the main text if their container holds this share of the page's text.
ARTICLE_SHARE = 0.8
#: Copies of each host's path, so that pages of a large host join in as many tasks.
SPREAD = 32

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
RAW = frozenset("script style title textarea iframe noscript template xmp".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var".split())
CONTAINERS = frozenset("html body div section article main table td ul ol dl blockquote figure details center "
                       "aside nav header footer form fieldset".split())
LISTS_AND_TABLES = frozenset("ul ol dl table td blockquote figure details".split())
#: Elements that never hold main text; a header does if it stands within the article.
OUTSIDE = frozenset("nav footer aside button select dialog menu object svg canvas audio video head".split())
#: Words in a class, id or role that mark menus, notices, adverts, comments and the like.  Wrappers of a whole
#: page are named after them too, so a mark doesn't count around the main text; nor does a form.
OUTSIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies copyright disqus dialog footer form gdpr login menu modal nav navbar "
    "navigation newsletter notice notices pager pagination popup promo recommended related respond search share "
    "sharing sidebar signup social sponsor sponsored subscribe toolbar widget widgets".split())
HEADER_WORDS = frozenset(("header", "masthead"))
#: Words that say nothing about what an element holds.  Sections of an article are often named after their topic, such
#: as "form-validation", so within it a mark counts only if its name has no other words than these and the above.
NEUTRAL_WORDS = frozenset(
    "area article bar block body bottom box button buttons container content entry group inline inner item items left "
    "link links list main module outer page panel post posts right section site slot title top unit wrap wrapper".split())
HEADING = re.compile("h[1-6]")
#: A paragraph, item, row or cell ends where the next one starts, up to one of these.
ENDS_BEFORE = {"p": CONTAINERS, "li": {"ul", "ol"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"table"},
               "th": {"table"}, "option": {"select"}}

_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<[!?/a-zA-Z][^>]*+(?:>|\Z)""",
                     re.DOTALL)
_ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""")
_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@lru_cache(maxsize=20_000)
def describe(tag: str, attributes: str) -> tuple[str, bool, bool, bool, bool]:
    """An element's label for paths, and whether it is outside the main text always, by its marks, or as a header.

    The last value tells whether the marks count within an article too.
    """
    values = {}
    for name, value in _ATTRIBUTE.findall(attributes):
        values.setdefault(name.lower(), html.unescape(value.strip("\"'")))
    classes = values.get("class", "").split()
    label = ".".join([tag, *sorted({re.sub(r"\d+", "#", c) for c in classes})])
    if tag in ("html", "body", "main"):
        return label, False, False, False, False
    marks = [*classes, *values.get("id", "").split(), *values.get("role", "").split()]
    parts, plain = set(), tag == "form"
    for mark in marks:
        words = [w.lower() for w in _PART.findall(mark)]
        if words and words[0] not in ("has", "no", "with", "without"):
            parts.update(words)
            plain |= not OUTSIDE_WORDS.isdisjoint(words) and OUTSIDE_WORDS | NEUTRAL_WORDS >= set(words)
    hidden = ("hidden" in values or values.get("aria-hidden", "").lower() == "true"
              or re.search(r"display\s*:\s*none", values.get("style", ""), re.I))
    if tag == "article":
        return label, False, bool(parts & OUTSIDE_WORDS), False, plain
    return (label, bool(tag in OUTSIDE or hidden), tag == "form" or bool(parts & OUTSIDE_WORDS),
            tag == "header" or bool(parts & HEADER_WORDS), plain and not HEADING.fullmatch(tag))


class Page:
    """Text pieces of a page and the containers they stand in, numbered from the outside in page order."""

    def __init__(self, source: str):
        self.paths, self.parents, self.ends = [""], [-1], [0]
        self.tags, self.article = [""], [False]
        self._found: list[tuple[int, int, str, bool]] = []  # container, mark, text, whether it is a link's
        self._titles: list[tuple[int, int]] = []  # container and mark of each h1
        self._around = [0]  # the mark that each mark stands in; 0 is none
        self._marks, self._foreign = [0], [False]  # of containers: the innermost mark, and articles marked themselves
        self._open = [("", 0, 0, True)]  # tag, container, mark or -1 outside, whether it is a container itself
        self._links = 0
        at = 0
        while (found := _MARKUP.search(source, at)):
            if found.start() > at:
                self._text(source[at:found.start()])
            at, tag = found.end(), (found[2] or "").lower()
            if tag and found[1]:
                self._end(tag)
            elif tag:
                self._start(tag, found[3])
                if tag in RAW:
                    end = re.compile(f"</{re.escape(tag)}(?=[\\s/>])", re.I).search(source, at)
                    at = end.start() if end else len(source)
        if at < len(source):
            self._text(source[at:])
        self._close(1)
        kept = self._marks_around_main_text() | {0}
        self.pieces = [(node, text) for node, mark, text, _ in self._found if mark in kept]
        self.titled = [False] * len(self.paths)
        for node, mark in self._titles:
            self.titled[node] |= mark in kept
        self.chars = [0] * len(self.paths)
        for node, mark, text, linked in self._found:
            if mark in kept and not linked and not text.isspace():
                self.chars[node] += len(text)
        for node in range(len(self.paths) - 1, 0, -1):
            self.chars[self.parents[node]] += self.chars[node]

    def _marks_around_main_text(self) -> set[int]:
        """Marks that don't count, because the main text stands in them.

        That is the text of a main element; without one, that of an article
        longer than all text without a mark; and on pages whose unmarked text
        has no article, that of a container with most of the page's text.
        """
        if len(self._around) == 1:
            return set()
        clear, total = [0] * len(self.paths), 0  # text in each container without further marks
        for node, mark, text, linked in self._found:
            if not linked and not text.isspace():
                total += len(text)
                clear[node] += len(text) * (mark == self._marks[node])
        for node in range(len(self.paths) - 1, 0, -1):
            if self._marks[node] == self._marks[self.parents[node]]:
                clear[self.parents[node]] += clear[node]
        filled = [n for n in range(1, len(self.paths)) if clear[n]]
        articles = [n for n in filled if self.article[n] and not self._foreign[n]]
        titled = {node for node, mark in self._titles if mark == self._marks[node]}
        chosen = [n for n in filled if self.tags[n] == "main"] or [n for n in articles if clear[n] > clear[0]]
        if not chosen and not any(self._marks[n] == 0 for n in articles):
            chosen = [n for n in filled if clear[n] > total / 2 and self.tags[n] not in LISTS_AND_TABLES
                      and (n in titled or self._marks[n] == self._marks[self.parents[n]])]
        mark, lifted = self._marks[max(chosen, key=lambda n: clear[n])] if chosen else 0, set()
        while mark:
            lifted.add(mark)
            mark = self._around[mark]
        return lifted

    def _text(self, text: str) -> None:
        _, node, mark, _ = self._open[-1]
        if mark >= 0:
            self._found.append((node, mark, html.unescape(text), self._links > 0))

    def _break(self) -> None:
        self._found.append((self._open[-1][1], 0, " ", False))

    def _start(self, tag: str, attributes: str) -> None:
        if tag not in INLINE:
            self._break()
            closes = [tag] if tag in ENDS_BEFORE else []
            closes += ["p"] if tag in CONTAINERS or re.fullmatch("h[1-6]|pre|hr", tag) else []
            for name in closes:
                self._end_before(name, ENDS_BEFORE[name])
        if tag in VOID or tag in RAW:
            return
        label, outside, marked, header, plain = describe(tag, attributes)
        _, node, mark, _ = self._open[-1]
        marked = marked and (plain or tag == "article" or not self._within_article(node))
        if outside:
            mark = -1
        elif mark >= 0 and tag != "article" and (marked or (header and not self._within_article(node))):
            self._around.append(mark)
            mark = len(self._around) - 1
        if tag in CONTAINERS:
            self.paths.append(f"{self.paths[node]}>{label}")
            self.parents.append(node)
            self.ends.append(0)
            self.tags.append(tag)
            self.article.append(tag == "article")
            self._marks.append(mark)
            self._foreign.append(tag == "article" and marked)
            node = len(self.paths) - 1
        elif tag == "h1" and mark >= 0:
            self._titles.append((node, mark))
        self._links += tag == "a"
        self._open.append((tag, node, mark, tag in CONTAINERS))

    def _within_article(self, node: int) -> bool:
        while node > 0 and not self.article[node]:
            node = self.parents[node]
        return node > 0

    def _end_before(self, tag: str, limits) -> None:
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth][0] == tag:
                self._close(depth)
                return
            if self._open[depth][0] in limits:
                return

    def _end(self, tag: str) -> None:
        if tag not in INLINE:
            self._break()
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth][0] == tag:
                self._close(depth)
                return
            if self._open[depth][3] and tag not in CONTAINERS:
                return

    def _close(self, depth: int) -> None:
        while len(self._open) > depth:
            tag, node, _, container = self._open.pop()
            self._links -= tag == "a"
            if container:
                self.ends[node] = len(self.paths)
        self.ends[0] = len(self.paths)

    def _article_container(self) -> int:
        """The innermost container around all articles, main elements and titles; the page if it has no article."""
        marked = [n for n, tag in enumerate(self.tags) if tag in ("article", "main") and self.chars[n]]
        if not marked:
            return 0
        marked += [n for n, titled in enumerate(self.titled) if titled]
        node = marked[0]
        while not all(node <= n < self.ends[node] for n in marked):
            node = self.parents[node]
        return node if self.chars[node] >= ARTICLE_SHARE * self.chars[0] else 0

    def best(self) -> list[int]:
        """Containers from the outermost to the one that holds the main text closest.

        Apart from what stands around the articles of a page, no text is left
        out on the way, and lists, tables, quotations and figures stay whole.
        """
        full = [0] * len(self.paths)
        for node, text in self.pieces:
            full[node] += not text.isspace()
        for node in range(len(self.paths) - 1, 0, -1):
            full[self.parents[node]] += full[node]
        chain = [self._article_container()]
        while self.parents[chain[0]] >= 0:
            chain.insert(0, self.parents[chain[0]])
        for node in range(chain[-1] + 1, self.ends[chain[-1]]):
            if self.article[chain[-1]] or self.titled[chain[-1]]:
                break
            if self.parents[node] == chain[-1] and full[node] and full[node] == full[chain[-1]]:
                if self.tags[node] in LISTS_AND_TABLES:
                    break
                chain.append(node)
        return chain

    def votes(self) -> list[tuple[str, float]]:
        """Scores for the page's containers: full for the best, less for those around it."""
        chain = self.best()
        total = max(self.chars[0], 1)
        return [(self.paths[n], self.chars[n] / total / 2 ** (len(chain) - 1 - at)) for at, n in enumerate(chain)
                if self.chars[n]]

    def text(self, path: str | None) -> str:
        """Text of all containers at ``path``, or of the page's own best container if they miss any of that."""
        own = self.best()[-1]
        chosen = []
        for node, here in enumerate(self.paths):
            if here == path and (not chosen or node >= self.ends[chosen[-1]]):
                chosen.append(node)
        spans = [(n, self.ends[n]) for n in chosen]
        if not chosen or any(own <= node < self.ends[own] and not text.isspace()
                             and not any(a <= node < b for a, b in spans) for node, text in self.pieces):
            spans = [(own, self.ends[own])]
        return " ".join("".join([piece if any(a <= node < b for a, b in spans) else " "
                                 for node, piece in self.pieces]).split())


def host_paths(pages: DataFrame) -> DataFrame:
    """The path with the highest summed score for each ``host`` of ``pages`` (``host``, ``html``)."""

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([(host, path, value) for host, source in zip(batch["host"], batch["html"], strict=True)
                                for path, value in Page(source).votes()], columns=["host", "path", "score"])

    votes = pages.mapInPandas(score, "host string, path string, score double").groupBy("host", "path")
    # Sums are rounded, so that the order of addition can't change a tie.
    return (votes.agg(F.round(F.sum("score"), 6).alias("score"))
            .groupBy("host").agg(F.max_by("path", F.struct("score", "path")).alias("path")))


def extract_main_text(pages: DataFrame, page_id: str = "page_id", url: str = "url", source: str = "html") -> DataFrame:
    """The main text of every page: the id, the url, ``text`` and ``path``, the host's agreed container.

    White space within a block becomes one space, as does the border between
    blocks.  A null or empty page, or one without main text, gives an empty
    text.  Pages without a host in their url agree among themselves.
    """
    host = F.lower(F.coalesce(F.regexp_extract(F.col(url), r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#:]*)", 1), F.lit("")))
    rows = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"),
                        F.coalesce(F.col(source), F.lit("")).alias("html"), host.alias("host"))
    agreed = host_paths(rows.select("host", "html")).withColumn(
        "spread", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    rows = rows.withColumn("spread", F.pmod(F.xxhash64("page_id", "url"), F.lit(SPREAD)).cast("int"))

    @F.pandas_udf("string")
    def extract(sources: pd.Series, paths: pd.Series) -> pd.Series:
        return pd.Series([Page(s).text(p) for s, p in zip(sources, paths, strict=True)], dtype=object)

    return rows.join(agreed, ["host", "spread"], "left").select(
        F.col("page_id").alias(page_id), F.col("url").alias(url), extract("html", "path").alias("text"), "path")
