"""Extract the main text of web pages, with each host's pages agreeing on where it stands.

Pages of one host come from few templates. Every page names the container that
seems to hold its main text, as a path of tags and classes from which numbers
are taken out; the path that most pages name wins its host, whatever their
length. All pages are then read again with their host's path. A page without
that container falls back on its own choice.

A page names its outermost article or main element with most of the text, else
the outermost such container in its body. Blocks that stand loose around that
other container, such as a heading in the body, belong to the text too.

The text is that of all blocks (headings, paragraphs, list items, table rows
...) in the container, in page order, without navigation, page headers and
footers, sidebars, notices, adverts, forms, scripts, styles and comments.
A class, id or role marks such a part if it is made of words for them and for
places on a page, as "sidebar" and "cookie-banner" are. A longer name that only
holds such a word, as "has-sidebar" and "social-policy" do, leaves an element out
only if its text is mostly linked; the same goes for the ids of sections,
headings and paragraphs, which come from their words. No mark but that of
comments leaves out an element that most of a page's story lies in.
Character references are decoded, white space in a block becomes one space,
and blocks are joined by an empty line.

Null and empty pages give an empty text. Pages without a host (null or broken
addresses) vote together. Broken markup is read as far as it goes: unclosed
elements end with the element around them, and a head without an end tag ends
where the body begins.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veil.sources.checkpoints import materialize

#: Elements that can hold the main text.
CONTAINERS = frozenset("html body main article section div table tbody td center".split())
#: Elements whose text is never part of it.
LEFT_OUT = frozenset("head title nav footer aside form script style noscript template button select textarea iframe svg canvas object menu dialog".split())
#: Elements that can stand in a page's head; any other one ends a head left open.
IN_HEAD = frozenset("html head title base link meta style script noscript template".split())
#: Elements that start a new block.
BLOCKS = CONTAINERS | frozenset("p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd tr thead tfoot caption blockquote pre figure figcaption address header hr details summary fieldset".split())
#: Elements that have no content.
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Words in a class, id or role for what isn't main text.
MARKS = frozenset(
    """ad ads advert adverts advertisement banner sponsor sponsored promo cookie cookies consent notice notices sidebar menu nav navbar navigation
    breadcrumb breadcrumbs footer comment comments replies disqus related share social newsletter subscribe popup modal widget""".split()
)
#: Those of them for what readers wrote.
COMMENTS = frozenset("comment comments replies disqus".split())
#: Words for places and parts of a page, which say nothing of the text.
PLACES = frozenset("area bar block box bottom buttons container content inner item items left links list main outer page post posts right section site slot top unit wrap wrapper".split())
#: Elements whose ids are often made from a heading's words, as are those of elements of the class "section".
HEADED = frozenset("section p h1 h2 h3 h4 h5 h6".split())
#: Share of linked text from which an element with a marking word in a longer name is left out.
LINKED_SHARE = 0.5
#: Share of a page's text that its container must hold.
LEAST_SHARE = 0.6
#: Share of a page's story from which the element around it is no sidebar, whatever its name.
MOST = 0.5
#: Hosts whose paths are sent to every task; with more, pages are joined with them by host.
BROADCAST_HOSTS = 100_000


def marked(names: str) -> tuple[bool, bool]:
    """Whether one of the names marks an element, and whether any holds a marking word at all."""
    words = [set(re.split(r"[_-]+", name.lower())) - {""} for name in names.split()]
    return any(w & MARKS and w <= MARKS | PLACES for w in words), any(w & MARKS for w in words)


class _Reader(HTMLParser):
    """Collects (container path, text) of each block, and how much of the text is in links."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, str, bool]] = [("", "", False)]  # tag, path, left out
        self.blocks: list[tuple[str, str]] = []
        self.text: list[str] = []
        self.in_link = False
        self.linked = self.read = 0  # characters in links, and all
        self.doubtful: dict[int, tuple[bool, bool, int, int, int]] = {}  # depth: marked, comments; blocks, linked and read before it
        self.left_out: list[tuple[int, int, bool]] = []  # bounds of blocks that marks leave out, and whether they are comments

    def end_block(self) -> None:
        if self.text:
            if text := " ".join("".join(self.text).split()):
                self.blocks.append((self.open[-1][1], text))
            self.text = []

    def _end_from(self, depth: int) -> None:
        """End the open elements from this depth on; marked ones, and doubtful ones that are mostly links, may be left out."""
        for k in sorted((k for k in self.doubtful if k >= depth), reverse=True):
            sure, comments, blocks, linked, read = self.doubtful.pop(k)
            if blocks < len(self.blocks) and (sure or self.linked - linked > LINKED_SHARE * (self.read - read)):
                self.left_out.append((blocks, len(self.blocks), sure and comments))
        del self.open[depth:]

    def _leave_out(self) -> None:
        """Drop the blocks of marked elements, but not of one that most of the story lies in.

        The story is the text in article and main elements, if the page has any, and
        else all text; readers' comments are never part of it.
        """
        n = len(self.blocks)
        in_article = [re.search(r">(?:article|main)\b", path) is not None for path, _ in self.blocks]
        loose, comment = [True] * n, [False] * n
        for lo, hi, comments in self.left_out:
            loose[lo:hi] = [False] * (hi - lo)
            if comments:
                comment[lo:hi] = [True] * (hi - lo)
        articles = any(a and not c for a, c in zip(in_article, comment, strict=True))
        size = [0 if c or (articles and not a) else len(text) for (_, text), a, c in zip(self.blocks, in_article, comment, strict=True)]
        sums = [0, *accumulate(size)]
        placed = articles and any(free and s for free, s in zip(loose, size, strict=True))
        kept = [True] * n
        for lo, hi, comments in self.left_out:
            if comments or placed or sums[hi] - sums[lo] <= MOST * sums[-1]:
                kept[lo:hi] = [False] * (hi - lo)
        self.blocks = [block for block, keep in zip(self.blocks, kept, strict=True) if keep]

    def _end_head(self, tag: str) -> None:
        """The page's body, or what can't stand in its head, ends a head without an end tag."""
        if tag == "body":
            for k in range(1, len(self.open)):
                if self.open[k][0] == "head":
                    return self._end_from(k)
        elif self.open[-1][0] == "head" and tag not in IN_HEAD:
            self._end_from(len(self.open) - 1)

    def close(self) -> None:
        super().close()
        self.end_block()
        self._end_from(1)
        self._leave_out()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._end_head(tag)
        if tag == "a":
            self.in_link = any(name == "href" for name, _ in attrs)
        if tag == "br":
            self.text.append(" ")
        if tag in BLOCKS:
            self.end_block()
            if tag in ("p", "li", "tr", "td", "dt", "dd"):
                self._close_open(tag)
        if tag in EMPTY or not (tag in BLOCKS or tag in LEFT_OUT):
            return
        _, path, out = self.open[-1]
        given = dict(attrs)
        classes = given.get("class") or ""
        names, ids = f"{classes} {given.get('role') or ''}", given.get("id") or ""
        if tag not in ("html", "body", "article", "main"):
            sure, maybe = marked(names if tag in HEADED or "section" in classes.split() else f"{names} {ids}")
            if sure or maybe or marked(ids)[1]:
                comments = not COMMENTS.isdisjoint(re.split(r"[\s_-]+", f"{names} {ids}".lower()))
                self.doubtful[len(self.open)] = sure, comments, len(self.blocks), self.linked, self.read
        out = out or tag in LEFT_OUT
        out = out or (tag == "header" and not re.search(r">(?:article|main)\b", path))
        if tag in CONTAINERS:
            path = f"{path}>{'.'.join([tag, *sorted(re.sub(r'[0-9]+', '#', classes).split())])}"
        self.open.append((tag, path, out))

    def _close_open(self, tag: str) -> None:
        """A new paragraph, item, row or cell ends an open one in the same container."""
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k][0] == tag:
                self._end_from(k)
                return
            if self.open[k][0] in CONTAINERS or self.open[k][0] in ("ul", "ol", "dl"):
                return

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.in_link = False
        if tag not in BLOCKS and tag not in LEFT_OUT:
            return
        self.end_block()
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k][0] == tag:
                self._end_from(k)
                return

    def handle_data(self, data: str) -> None:
        if data.strip():
            self._end_head("")
        if not self.open[-1][2]:
            self.text.append(data)
            size = len(data.strip())
            self.read += size
            self.linked += size * self.in_link


def page_blocks(html: str | None) -> list[tuple[str, str]]:
    """(container path, text) of the blocks that may be main text."""
    reader = _Reader()
    reader.feed(html or "")
    reader.close()
    return reader.blocks


def _kind(container: str) -> str:
    return container.rpartition(">")[2].partition(".")[0]


def best_container(blocks: list[tuple[str, str]]) -> tuple[str, int]:
    """Path of the outermost container with most of the page's text, and the characters in it.

    Articles and main elements come before other containers, and the page's body comes last.
    """
    sizes: dict[str, int] = defaultdict(int)
    for path, text in blocks:
        while path:
            sizes[path] += len(text)
            path = path.rpartition(">")[0]
    enough = LEAST_SHARE * sum(len(text) for _, text in blocks)

    def order(found: tuple[str, int]) -> tuple[int, int, int, str]:
        path, size = found
        depth, kind = path.count(">"), _kind(path)
        rank = 0 if kind in ("article", "main") else 2 if kind in ("html", "body") else 1
        return rank, depth, -size, path

    return min(((p, n) for p, n in sizes.items() if n >= enough), key=order, default=("", 0))


def text_in(blocks: list[tuple[str, str]], container: str) -> str:
    """The blocks in a container, with those loose around it unless it is an article or main element."""
    inside = [path == container or path.startswith(container + ">") for path, _ in blocks]
    if not any(inside):
        return ""
    loose = _kind(container) not in ("article", "main")
    return "\n\n".join(text for (path, text), within in zip(blocks, inside, strict=True) if within or (loose and container.startswith(path + ">")))


def main_text(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html", broadcast_hosts: int = BROADCAST_HOSTS) -> DataFrame:
    """`page_id`, `url` and the main `text` of each page."""
    host = F.lower(F.coalesce(F.regexp_extract(F.col(url), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1), F.lit("")))
    rows = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), host.alias("host"), F.col(html).cast("string").alias("html"))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            votes: dict[tuple[str, str], int] = defaultdict(int)
            for page_host, page in zip(batch.column(0), batch.column(1), strict=True):
                path, _ = best_container(page_blocks(page.as_py()))
                if path:
                    votes[page_host.as_py(), path] += 1
            hosts, paths = [k[0] for k in votes], [k[1] for k in votes]
            yield pa.RecordBatch.from_arrays([pa.array(hosts, pa.string()), pa.array(paths, pa.string()), pa.array(votes.values(), pa.int64())], ["host", "path", "pages"])

    votes = rows.select("host", "html").mapInArrow(vote, "host string, path string, pages long").groupBy("host", "path").agg(F.sum("pages").alias("pages"))
    winners = materialize(votes.groupBy("host").agg(F.max_by("path", F.struct("pages", "path")).alias("path")))
    if winners.count() <= broadcast_hosts:
        winners = F.broadcast(winners)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for page, path in zip(batch.column(2), batch.column(3), strict=True):
                blocks = page_blocks(page.as_py())
                texts.append((path.is_valid and text_in(blocks, path.as_py())) or text_in(blocks, best_container(blocks)[0]))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    schema = pages.select(F.col(page_id), F.col(url)).schema.add("text", "string")
    joined = rows.join(winners, "host", "left").select("page_id", "url", "html", "path")
    return joined.mapInArrow(extract, schema)
