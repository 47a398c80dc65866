"""Main text of web pages by the container paths that a host's pages agree on.

A container's path is its chain of tags and names, numbers left out, so that
the pages of a host share paths.  Each page scores its containers and votes for
the path that holds its article; it also reports what stands in the others.
Summed per host, the votes say which paths hold articles, which of those with
a suspicious name are mere wrappers around one, and which hold text that stays
the same while articles change.  A second pass extracts every page with its
host's paths; a page that is alone on its host decides for itself.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.llm.words import text_or_empty
from tallyline.sources.staging import stage

# Elements whose content is never text of the page.
SILENT = frozenset("script style noscript template svg iframe object canvas head title "
                   "textarea select math".split())
# Elements whose content has no markup.
RAW = frozenset("script style textarea title".split())
# Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that end a block of text before and after them.
BLOCKS = frozenset("address article aside blockquote body center dd details dialog div dl dt "
                   "fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html li "
                   "main menu nav ol p pre section summary table tbody td tfoot th thead tr "
                   "ul".split())
# Elements of what surrounds an article.
ASIDE = frozenset("nav header footer aside form button menu dialog".split())
# Names, in a class, id or role, of what surrounds an article: as a whole, or as one of the words.
ASIDE_NAMES = re.compile(
    r"(?:^|\s)(?:complementary|contentinfo|header|site-header|notice)(?:[_-]?\d+)?(?:$|\s)|"
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|"
    r"menu|nav|navbar|navigation|newsletter|popup|promo|related|replies|respond|share|sharing|"
    r"sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s\d_-])", re.I)
# Elements that mark the article itself.
ARTICLES = frozenset(("article", "main"))
# Elements that can hold an article, and those that a host's pages can also rule out.
CONTAINERS = frozenset("article main section div td body".split())
REGIONS = CONTAINERS | frozenset("ul ol dl table form".split())

# On how many pages with different articles a host's paths are judged, and which share of a
# path's pages must repeat its text.
FEWEST_PAGES = 3
REPEATED_SHARE = 0.8

_NAME = re.compile(r"/?([a-zA-Z][^\s/>]*)")
_TAG_END = re.compile(r">|=\s*[\"']")
_ATTRIBUTE = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))",
                        re.I)
_SPACE = re.compile(r"\s+")
_NUMBERS = re.compile(r"\d+")


def _tag_end(page: str, at: int) -> int:
    """Where the tag that is open at ``at`` ends; quoted values can hold a '>'."""
    while found := _TAG_END.search(page, at):
        if found[0] == ">":
            return found.start()
        closing = page.find(found[0][-1], found.end())
        if closing < 0:  # no such quote follows, so no later value is quoted this way either
            return page.find(">", found.end())
        at = closing + 1
    return -1


def _steps(page: str) -> Iterator[tuple[str, str, str]]:
    """The page as ("text", text, ""), ("open", tag, attributes) and ("close", tag, "").

    Every character is passed once, however many tags or quotes stay open.
    """
    at, end = 0, len(page)
    while at < end:
        start = page.find("<", at)
        if start < 0:
            start = end
        if start > at:
            yield "text", page[at:start], ""
        if start == end:
            return
        name = _NAME.match(page, start + 1)
        if name:
            closing = _tag_end(page, name.end())
        elif page.startswith("<!--", start):
            closing = page.find("-->", start + 4)
            closing += 2 if closing >= 0 else 0
        elif page[start + 1:start + 2] in ("!", "?"):
            closing = page.find(">", start)
        else:
            yield "text", "<", ""
            at = start + 1
            continue
        if closing < 0:  # the last tag is cut off
            return
        at = closing + 1
        if not name:
            continue
        tag = name[1].lower()
        if page[start + 1] == "/":
            yield "close", tag, ""
            continue
        yield "open", tag, page[name.end():closing]
        if tag in RAW:
            content = re.compile(rf"</{tag}\b[^>]*>", re.I).search(page, at)
            at = content.end() if content else end
            yield "close", tag, ""


def _mark(value: str) -> int:
    """A number that stands for a text."""
    return int.from_bytes(hashlib.blake2b(value.encode("utf-8", "replace"), digest_size=7).digest())


class Page:
    """A page's containers as a tree, listed parents first, with the text blocks that they hold.

    Each list has one item for each container: its ``parent``, its ``path``,
    whether it is an ``aside`` by its tag or ``named`` like one, its characters
    of text outside links (``size``), and ``texts``, a sum of marks of all its text.
    """

    def __init__(self, page: str):
        self.parent, self.path, self.depth, self.tag = [-1], [0], [0], [""]
        self.aside, self.named = [False], [False]
        self.blocks: list[tuple[int, list[tuple[str, int, bool]]]] = []
        self._read(page)
        count = len(self.parent)
        self.size, self.texts, self.holds = [0] * count, [0] * count, [False] * count
        self.longest = ""
        for _, parts in self.blocks:
            for text, node, linked in parts:
                text = text.strip()
                self.texts[node] += _mark(text) if text else 0
                if not linked:
                    self.size[node] += len(text)
                    self.longest = max(self.longest, text, key=len)
        self.holds = [tag in ARTICLES for tag in self.tag]
        for node in range(count - 1, 0, -1):
            above = self.parent[node]
            self.size[above] += self.size[node]
            self.texts[above] += self.texts[node]
            self.holds[above] |= self.holds[node]

    def _read(self, page: str) -> None:
        open_: list[tuple[str, int, bool]] = []  # tag, container, silent
        count: Counter = Counter()
        parts: list[tuple[str, int, bool]] = []
        node, silent = 0, False
        steps = {}
        for kind, value, attributes in _steps(page):
            if kind == "text":
                if not silent:
                    parts.append((value, node, count["a"] > 0))
                continue
            if value in BLOCKS and parts:
                self.blocks.append((node, parts))
                parts = []
            elif value == "br":
                parts.append((" ", node, False))
            if value in VOID:
                continue
            if kind == "open":
                if value == "p" and open_ and open_[-1][0] == "p":
                    open_.pop()
                    count["p"] -= 1
                silent = silent or value in SILENT
                if value in BLOCKS:
                    names = " ".join("".join(x) for x in _ATTRIBUTE.findall(attributes))
                    named = value == "form" or value not in ("html", "body") and bool(
                        ASIDE_NAMES.search(names))
                    if named or value in ASIDE or value in REGIONS:
                        step = " ".join([value, *sorted(set(
                            _NUMBERS.sub("", names).lower().split()))])
                        known = self.path[node], step
                        if known not in steps:
                            steps[known] = _mark(f"{known[0]} {step}")
                        self.parent.append(node)
                        self.path.append(steps[known])
                        self.depth.append(self.depth[node] + 1)
                        self.tag.append(value)
                        self.aside.append(value in ASIDE)
                        self.named.append(named)
                        node = len(self.parent) - 1
                open_.append((value, node, silent))
                count[value] += 1
            elif count[value]:
                while True:
                    tag, *_ = open_.pop()
                    count[tag] -= 1
                    if tag == value:
                        break
                node, silent = open_[-1][1:] if open_ else (0, False)
        self.blocks.append((node, parts))

    def left_out(self, host: dict[int, bool]) -> list[bool]:
        """Which containers are no part of the article.

        ``host`` has the paths that the host's pages have judged.  For others a
        container with a telling name is out unless it is a wrapper: it holds
        the page's only article or, where no article is marked outside, most of its text.
        """
        around = [False] * len(self.parent)  # in something named or tagged as an aside
        inside = [False] * len(self.parent)  # in an article
        articles = set()
        for node in range(1, len(self.parent)):
            above = self.parent[node]
            around[node] = around[above] or self.aside[node] or self.named[node]
            inside[node] = inside[above] or self.tag[above] == "article"
            if self.tag[node] in ARTICLES and not around[node]:
                articles.add(self.tag[node])
        out = [False] * len(self.parent)
        for node in range(1, len(self.parent)):
            mine = host.get(self.path[node])
            if mine is None and (self.aside[node] or self.named[node]):
                most = self.named[node] and 2 * self.size[node] > self.size[0] and (
                    inside[node] or "article" not in articles)
                mine = not (most or self.holds[node] and not articles)
            out[node] = out[self.parent[node]] or bool(mine)
        return out

    def text_blocks(self, host: dict[int, bool]) -> list[tuple[int, str, int]]:
        """Container, text and characters inside links of every block that belongs to the article."""
        out, found = self.left_out(host), []
        for node, parts in self.blocks:
            kept = [(text, linked) for text, at, linked in parts if not out[at]]
            text = _SPACE.sub(" ", html.unescape("".join(text for text, _ in kept))).strip()
            if text:
                found.append((node, text, min(len(text), sum(
                    len(text) for text, linked in kept if linked))))
        return found

    def article(self, blocks: list[tuple[int, str, int]]) -> tuple[int, float]:
        """A container of the path that holds the article, and the text outside links in it.

        If article or main elements hold nearly all of the text, it is the
        outermost of them.  Otherwise it is the deepest path around all blocks
        that are not mostly links, so that no headline or lead is left outside.
        """
        scores, prose = [0.0] * len(self.parent), [0] * len(self.parent)
        any_prose = any(len(text) > 2 * linked for _, text, linked in blocks)
        for node, text, linked in blocks:
            scores[node] += len(text) - 2 * linked
            prose[node] += len(text) > 2 * linked or not any_prose
        score_of, prose_of = defaultdict(float), Counter()
        for node in range(len(self.parent) - 1, -1, -1):
            score_of[self.path[node]] += scores[node]
            prose_of[self.path[node]] += prose[node]
            if node:
                scores[self.parent[node]] += scores[node]
                prose[self.parent[node]] += prose[node]
        nodes = range(len(self.parent))
        marked = [node for node in nodes if self.tag[node] in ARTICLES
                  and score_of[self.path[node]] >= 0.9 * scores[0] > 0]
        if marked:
            best = min(marked, key=lambda node: (self.depth[node], -score_of[self.path[node]], node))
        else:
            best = max((node for node in nodes if self.tag[node] in CONTAINERS | {""}
                        and prose_of[self.path[node]] == prose[0]),
                       key=lambda node: (self.depth[node], -node))
        return best, max(score_of[self.path[best]], 0.0)

    def extract(self, host: dict[int, bool], winner: int | None) -> str:
        """The article's blocks, one to a line; the host's winning path can widen the cut."""
        blocks = self.text_blocks(host)
        if not blocks:
            return ""
        best, _ = self.article(blocks)
        chosen, node = self.path[best], best
        while self.tag[best] not in ARTICLES and node > 0:
            if self.path[node] == winner:
                chosen = winner
            node = self.parent[node]
        inside = [False] * len(self.parent)
        for node in range(len(self.parent)):
            inside[node] = self.path[node] == chosen or node > 0 and inside[self.parent[node]]
        return "\n".join(text for node, text, _ in blocks if inside[node])


VOTES = ("host string, path bigint, texts bigint, article bigint, named boolean, holds boolean, "
         "score double")


def _votes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each page and path what stands there, and the score of the path that holds the article.

    The longest text of a page stands for its article.
    """
    columns = [column.split()[0] for column in VOTES.split(", ")]
    for batch in batches:
        for start in range(0, len(batch), 500):
            rows = []
            for host, source in zip(*[batch[name].iloc[start:start + 500]
                                      for name in ("host", "page")]):
                page = Page(source)
                blocks, out = page.text_blocks({}), page.left_out({})
                best, score = page.article(blocks) if blocks else (0, 0.0)
                article = _mark(page.longest)
                seen = {}
                for node in range(1, len(page.parent)):
                    if page.texts[node] and page.tag[node] in REGIONS and not page.aside[node]:
                        holds = (not out[node]) if page.named[node] else (
                            page.holds[node] or 2 * page.size[node] > page.size[0])
                        seen[page.path[node]] = [
                            host, page.path[node], page.texts[node] % (1 << 62), article,
                            page.named[node], holds, 0.0]
                if page.path[best] in seen:
                    seen[page.path[best]][-1] = score
                rows += seen.values()
            yield pd.DataFrame(rows, columns=columns)


def host_paths(pages: DataFrame) -> DataFrame:
    """``winner``, ``dropped`` and ``kept`` paths for every host of ``pages`` (host, page).

    Paths are judged that stand on at least three pages with different
    articles.  Those that do not hold the article on most of them are dropped
    if they are named like an aside, or if their text stays the same while the
    articles change.  Named ones that hold it are kept.
    """
    seen = (pages.mapInPandas(_votes, VOTES).groupBy("host", "path", "texts", "article").agg(
        F.max("named").alias("named"), F.avg(F.col("holds").cast("int")).alias("holds"),
        F.sum("score").alias("score")))
    texts = seen.groupBy("host", "path", "texts").agg(
        F.count(F.lit(1)).alias("pages"), F.max("named").alias("named"),
        F.sum("holds").alias("holds"), F.sum("score").alias("score"))
    paths = texts.groupBy("host", "path").agg(
        F.sum("pages").alias("pages"), F.max("named").alias("named"), F.sum("holds").alias("holds"),
        F.sum(F.when(F.col("pages") >= FEWEST_PAGES, F.col("pages")).otherwise(0)).alias("repeated"),
        F.sum("score").alias("score"))
    known = F.col("pages") >= FEWEST_PAGES
    article = 2 * F.col("holds") >= F.col("pages")
    fixed = F.col("repeated") >= REPEATED_SHARE * F.col("pages")
    return paths.groupBy("host").agg(
        F.max(F.when(F.col("score") > 0, F.struct("score", "path")))["path"].alias("winner"),
        F.collect_list(F.when(known & ~article & (F.col("named") | fixed), F.col("path")))
        .alias("dropped"),
        F.collect_list(F.when(known & article & F.col("named"), F.col("path"))).alias("kept"))


def _extract(pages: pd.Series, winners: pd.Series, dropped: pd.Series,
             kept: pd.Series) -> pd.Series:
    def one(page: str, winner: float | None, dropped, kept) -> str:
        host = {int(path): True for path in (() if dropped is None else dropped)}
        host |= {int(path): False for path in (() if kept is None else kept)}
        return Page(page).extract(host, None if winner is None else int(winner))
    return pd.Series([one(*row) for row in zip(pages, winners, dropped, kept)], dtype=object)


def extract_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url",
                 html_column: str = "html") -> DataFrame:
    """The main text of every page: its blocks in page order, one to a line.

    Returns the id and URL columns, ``text`` and ``n_chars``.  NULL or empty
    pages, and pages without an article, give an empty text.  Pages without a
    host vote among themselves.  A page whose article does not lie within the
    host's path is cut at its own container.  Repeated rows each get a result,
    an empty table gives an empty one; other columns are ignored.
    """
    host = F.lower(F.regexp_extract(text_or_empty(url_column), r"^[A-Za-z][\w+.-]*://([^/?#]*)", 1))
    source = pages.select(F.col(id_column), F.col(url_column), host.alias("host"),
                          text_or_empty(html_column).alias("page"))
    judged = stage(host_paths(source.select("host", "page")), "host_paths")
    # As text, since a missing number would turn the others into rounded ones.
    winner = F.col("winner").cast("string")
    extract = F.pandas_udf(_extract, "string")
    return (source.join(judged, "host", "left")
            .select(id_column, url_column, extract("page", winner, "dropped", "kept").alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
