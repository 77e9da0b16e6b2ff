"""The main text of web pages by minimum-cut labelling of their blocks.

A page is cut into blocks of text at its block-level tags.  Each block has a cost for being
called boilerplate and one for being called content, from what it stands in, its length and
its links.  These costs are capacities from a source and to a sink; neighbouring blocks and
blocks of one container are joined by smoothness edges, which cost something if their labels
differ.  The minimum cut of this graph is the cheapest labelling, found as a maximum flow.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.llm.tables import read_table

_SILENT = set("script style noscript template svg math iframe object canvas audio video head title".split())
_BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section select summary table tbody td tfoot th thead "
    "tr ul button textarea label".split()
)
_EMPTY = {"hr", "br", "img", "input", "meta", "link", "wbr", "area", "base", "col", "embed", "source", "track", "param"}
_BOILERPLATE_TAGS = set("nav footer aside button select textarea dialog menu fieldset".split())
_BOILERPLATE_ROLES = set("navigation banner contentinfo complementary search dialog alertdialog alert menu menubar toolbar".split())
#: Words in class names and ids that mark a container as no part of the article.
_BOILERPLATE_WORDS = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr notice notices alert "
    "popup modal overlay newsletter subscribe subscription signup login share sharing social related recommended recommendations sidebar menu "
    "nav navbar navigation breadcrumb breadcrumbs footer masthead comment comments disqus reply replies respond widget toolbar pagination pager "
    "copyright disclaimer search".split()
)
_ARTICLE_WORDS = {"article", "content", "entry", "post", "story", "main"}
#: A class name that begins so tells of what the page has or what the article is about, not what the container is.
_OTHER_WORDS = set("has no with without is category cat tag topic format type status".split())
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: What standing in a hidden container, in a marked one and in a form around the page says against a block.
_HIDDEN, _MARKED, _FORM = -100.0, -11.0, -2.5
_NEXT, _SAME_CONTAINER = 0.5, 0.7


class _Blocks(HTMLParser):
    """Collects ``(text, linked characters, tag, container, in an article, what its containers say against it)`` for each block."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, int, str, int, bool, float]] = []
        # Open block-level tags: name, number, in an article, what they say against their blocks.
        self.open: list[tuple[str, int, bool, float]] = [("", 0, False, 0.0)]
        self.names: Counter[str] = Counter()
        self.number, self.silent, self.links = 0, "", 0
        self.parts: list[str] = []
        self.linked = 0

    @staticmethod
    def words(held: dict[str, str]) -> set[str]:
        """The words in the class names and the id that say what a container is."""
        found: set[str] = set()
        for name in f"{held.get('class', '')} {held.get('id', '')}".split():
            parts = [w.lower() for w in _NAME_PARTS.findall(name)]
            if parts and parts[0] not in _OTHER_WORDS:
                found.update(parts)
        return found

    def flush(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            tag, number, article, against = self.open[-1]
            container = self.open[-2][1] if len(self.open) > 1 and tag in ("p", "li", "h1", "h2", "h3", "h4", "h5", "h6") else number
            self.blocks.append((text, min(self.linked, len(text)), tag, container, article, against))
        self.parts, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.silent:
            # A head ends where the body's tags begin.
            if self.silent != "head" or tag not in _BLOCKS:
                return
            self.silent = ""
        if tag in _SILENT:
            self.silent = tag
        elif tag == "br":
            self.parts.append(" ")
        elif tag == "a":
            self.links += 1
        elif tag in _BLOCKS:
            self.flush()
            self.links = 0
            if tag in _EMPTY:
                return
            if self.open[-1][0] == "p" or (self.open[-1][0] == tag and tag in ("li", "option", "dt", "dd", "tr", "td")):
                self.names[self.open.pop()[0]] -= 1
            _, _, article, against = self.open[-1]
            held = {k: v or "" for k, v in attrs if k in ("class", "id", "role", "hidden", "aria-hidden")} if attrs else {}
            words, role = self.words(held) if tag not in ("html", "body") else set(), held.get("role", "").lower()
            body = tag == "main" or role == "main"
            if "hidden" in held or held.get("aria-hidden") == "true":
                against = _HIDDEN
            elif body:  # the page's own mark outweighs the names of what it stands in
                against = max(against, 0.0) if against > _HIDDEN else against
            elif tag in _BOILERPLATE_TAGS or role in _BOILERPLATE_ROLES or words & _BOILERPLATE_WORDS:
                against = min(against, _MARKED)
            elif not article and (tag == "header" or "header" in words):
                against = min(against, _MARKED)
            elif tag == "form" or role == "form":
                against = min(against, _MARKED if article else _FORM)
            article = article or body or tag == "article" or role == "article" or bool(words & _ARTICLE_WORDS)
            self.number += 1
            self.names[tag] += 1
            self.open.append((tag, self.number, article, against))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in _SILENT:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self.silent:
            if tag == self.silent:
                self.silent = ""
        elif tag == "a":
            self.links = max(0, self.links - 1)
        elif tag in _BLOCKS:
            self.flush()
            if self.names[tag] > 0:
                while True:
                    name = self.open.pop()[0]
                    self.names[name] -= 1
                    if name == tag:
                        break

    def handle_data(self, data: str) -> None:
        if not self.silent:
            self.parts.append(data)
            if self.links:
                self.linked += len(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        end = self.rawdata.find(">", i)
        return end + 1 if end >= 0 else -1


def evidence(block: tuple[str, int, str, int, bool, float], has_article: bool) -> float:
    """How much likelier a block is content (above zero) than boilerplate (below)."""
    text, linked, tag, _, article, against = block
    score = against + min(3.0, len(text) / 60) - 4.0 * linked / len(text)
    if article:
        score += 4.0
    elif has_article:
        score -= 5.0
    return score + (0.5 if tag in ("p", "h1", "h2", "h3", "blockquote", "pre") else 0.0)


def minimum_cut(excess: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes stay on the source's side of the minimum cut.

    ``excess`` is a node's capacity from the source less that to the sink: what both share flows through the node
    anyway.  ``edges`` carry up to their capacity either way.  Flow is sent along shortest paths, searched backwards
    from each node that can still pass some to the sink.
    """
    excess, near = list(excess), [{} for _ in excess]
    for a, b, capacity in edges:
        near[a][b] = near[a].get(b, 0.0) + capacity
        near[b][a] = near[b].get(a, 0.0) + capacity
    sunk: set[int] = set()
    for sink in [i for i, e in enumerate(excess) if e < 0]:
        while excess[sink] < -1e-9:
            onward, queue, source = {sink: sink}, deque([sink]), -1
            while queue and source < 0:
                node = queue.popleft()
                for other in near[node]:
                    if other not in onward and other not in sunk and near[other][node] > 1e-9:
                        onward[other] = node
                        if excess[other] > 1e-9:
                            source = other
                            break
                        queue.append(other)
            if source < 0:
                # Nothing can reach these nodes any more: they are cut off, now and later.
                sunk.update(onward)
                break
            path, node = [], source
            while node != sink:
                path.append((node, onward[node]))
                node = onward[node]
            flow = min(excess[source], -excess[sink], *(near[a][b] for a, b in path))
            excess[source] -= flow
            excess[sink] += flow
            for a, b in path:
                near[a][b] -= flow
                near[b][a] += flow
    return [i not in sunk for i in range(len(excess))]


def main_text(html: str | None) -> str:
    """The blocks labelled content, in page order, one to a line; character references are decoded and white space is single."""
    parser = _Blocks()
    parser.feed(html or "")
    if parser.rawdata.startswith("<!"):  # a comment or declaration that never ends
        parser.rawdata = ""
    parser.close()
    parser.flush()
    blocks = parser.blocks
    if not blocks:
        return ""
    has_article = any(b[4] and b[5] > _MARKED for b in blocks)
    edges, last_in = [], {}
    for i, block in enumerate(blocks):
        if i:
            edges.append((i - 1, i, _NEXT))
        if block[3] in last_in:
            edges.append((last_in[block[3]], i, _SAME_CONTAINER))
        last_in[block[3]] = i
    content = minimum_cut([evidence(b, has_article) for b in blocks], edges)
    return "\n".join(b[0] for b, kept in zip(blocks, content, strict=True) if kept)


def extract_text(pages: DataFrame, html_col: str = "html", name: str = "text") -> DataFrame:
    """``pages`` with the main text of the whole ``html_col`` added as ``name``; empty if there is none.

    Null and empty pages give an empty text.  A column ``name`` that ``pages`` already has is replaced; others and
    repeated rows stay.
    """
    found = F.pandas_udf(lambda html: pd.Series([main_text(h) for h in html], dtype=object), "string")
    # Called nondeterministic so that a later use of the result doesn't compute it a second time.
    return pages.withColumn(name, found.asNondeterministic()(F.col(html_col).cast("string")))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    found = extract_text(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
