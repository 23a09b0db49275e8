"""The main text of web pages: content and boilerplate blocks told apart by a minimum cut.

Each block of text is a node.  What speaks for content or against it is its link to the source or the sink; neighbouring
blocks, and successive blocks of one container, are linked with each other.  The cheapest cut labels all blocks at once.

Tags and class names that usually stand for what surrounds an article count against their text, but only as far as the
page has other text that could be the article: a form or a "has-sidebar" around the whole page says next to nothing.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame

VOID = set("area base br col embed hr img input link meta source track wbr".split())
INLINE = set("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strong sub sup time u var".split())
UNSEEN = set("head title script style noscript template svg math iframe object canvas button select textarea".split())
AROUND = set("nav header footer aside form menu dialog".split())
# Words in a class, id or role that name what surrounds an article.
NAMES = set("ad ads advert advertisement sponsor sponsored promo banner nav navigation menu breadcrumb breadcrumbs header footer "
            "sidebar aside widget related share social cookie cookies consent notice popup modal newsletter subscribe signup login "
            "search comment comments respond disqus".split())
INSIDE, AROUND_COST, HIDDEN = 4.0, 7.0, -12.0
NEAR, SAME_CONTAINER = 0.1, 0.6
# The only elements that a head may hold; any other one ends it, as its end tag may be left out.
IN_HEAD = set("title meta link base script style noscript template".split())


@dataclass
class Block:
    container: int
    place: float
    region: int
    parts: list[str] = field(default_factory=list)
    linked: int = 0

    def text(self) -> str:
        return " ".join("".join(self.parts).split())


class _Blocks(HTMLParser):
    """Splits a page into blocks.  Elements left open, and pages cut short, are taken as they come."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, float, int, int]] = [("", 0.0, 0, 0)]  # tag, what the place says, region, container
        self.regions = [0]  # the region around each region that a tag or name marks as surroundings; 0 is the page
        self.unseen, self.links, self.containers, self.blocks = 0, 0, 0, [Block(0, 0.0, 0)]

    def _begin(self) -> None:
        _, place, region, container = self.open[-1]
        self.blocks.append(Block(container, place, region))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            if tag in ("br", "hr"):
                self.blocks[-1].parts.append(" ")
            return
        if tag == "body":
            self.unseen, self.open = 0, self.open[:1]
        elif tag not in IN_HEAD and self.open[-1][0] == "head":
            self.handle_endtag("head")
        elif tag not in INLINE and any(t == "button" for t, *_ in self.open):
            self.handle_endtag("button")  # a button holds no blocks, so its end tag is missing
        _, place, region, container = self.open[-1]
        known = dict(attrs)
        names = set(re.findall("[a-z]+", " ".join(known.get(k) or "" for k in ("class", "id", "role")).lower()))
        hidden = "hidden" in known or "display:none" in (known.get("style") or "").replace(" ", "")
        main = tag in ("article", "main")
        if tag not in ("body", "html") and (place <= 0 or tag != "header") and (tag in AROUND or names & NAMES):
            self.regions.append(region)
            region, place = len(self.regions) - 1, min(place, 0.0) if not main else place
        if hidden or place == HIDDEN:
            place = HIDDEN
        elif main and not any(t in ("article", "main") for t, *_ in self.open):
            place = INSIDE
        if tag not in INLINE and tag not in ("p", "h1", "h2", "h3", "h4", "h5", "h6", "li"):
            self.containers += 1
            container = self.containers
        self.open.append((tag, place, region, container))
        self.unseen += tag in UNSEEN
        self.links += tag == "a"
        if tag not in INLINE or (place, region) != (self.blocks[-1].place, self.blocks[-1].region):
            self._begin()

    def handle_endtag(self, tag: str) -> None:
        at = next((k for k in range(len(self.open) - 1, 0, -1) if self.open[k][0] == tag), 0)
        if not at:
            return
        for closed, *_ in self.open[at:]:
            self.unseen -= closed in UNSEEN
            self.links -= closed == "a"
        del self.open[at:]
        if tag not in INLINE or self.open[-1][1:3] != (self.blocks[-1].place, self.blocks[-1].region):
            self._begin()

    def handle_data(self, data: str) -> None:
        if self.unseen <= 0:
            self.blocks[-1].parts.append(data)
            self.blocks[-1].linked += len(data.split()) if self.links > 0 else 0


def source_side(worth: list[float], links: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes stay with the source in a minimum cut.  A node's worth is its link to the source, or if negative to
    the sink; links join two nodes both ways."""
    n = len(worth)
    room: list[dict[int, float]] = [{} for _ in range(n + 2)]
    for k, w in enumerate(worth):
        a, b = (n, k) if w > 0 else (k, n + 1)
        room[a][b], room[b][a] = abs(w), 0.0
    for a, b, w in links:
        room[a][b], room[b][a] = room[a].get(b, 0.0) + w, room[b].get(a, 0.0) + w
    while True:
        level, queue = {n: 0}, deque([n])
        while queue:
            a = queue.popleft()
            for b, left in room[a].items():
                if left > 1e-9 and b not in level:
                    level[b] = level[a] + 1
                    queue.append(b)
        if n + 1 not in level:
            return [k in level for k in range(n)]
        # Fill all shortest ways to the sink before levels are worked out again; each link is tried once.
        untried = {a: iter(list(room[a])) for a in level}
        path = [n]
        while path:
            a = path[-1]
            if a == n + 1:
                steps = list(zip(path, path[1:]))
                flow = min(room[a][b] for a, b in steps)
                for a, b in steps:
                    room[a][b] -= flow
                    room[b][a] += flow
                # Go on from the first link that is now full.
                path = path[: next(k for k, (a, b) in enumerate(steps) if room[a][b] <= 1e-9) + 1]
                continue
            step = next((b for b in untried[a] if room[a][b] > 1e-9 and level.get(b) == level[a] + 1), None)
            if step is None:
                path.pop()
            else:
                path.append(step)


def region_costs(regions: list[int], blocks: list[tuple[Block, int]]) -> list[float]:
    """What speaks against the text of each region, from the page inwards.  ``blocks`` come with their numbers of words.

    A region counts in full if much text stands beside it: text that no region marks, or that of a larger region.
    """
    direct = [0] * len(regions)
    for block, words in blocks:
        direct[block.region] += words - block.linked if block.place != HIDDEN else 0
    own, inner = direct.copy(), [[] for _ in regions]
    for k in range(len(regions) - 1, 0, -1):
        own[regions[k]] += own[k]
        inner[regions[k]].append(k)
    costs, beside = [0.0] * len(regions), [0] * len(regions)
    for around, parts in enumerate(inner):
        larger = tied = 0
        for n, k in enumerate(parts := sorted(parts, key=lambda k: -own[k])):
            tied = tied + own[k] if n and own[k] == own[parts[n - 1]] else own[k]
            larger += own[k]
            beside[k] = beside[around] + direct[around] + larger - tied
            against = beside[k] + 10 / max(own[k], 1)  # a few words alone are hardly an article
            costs[k] = costs[around] + AROUND_COST * against / (against + own[k] / 10)
    return costs


def main_text(html: str | None) -> str:
    """The article of one page: blocks in page order, joined by a space; empty if there is none."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    blocks = [(b, text) for b in parser.blocks if (text := b.text())]
    counts = [len(text.split()) for _, text in blocks]
    costs = region_costs(parser.regions, [(b, n) for (b, _), n in zip(blocks, counts, strict=True)])
    worth, links, last, total = [], [], {}, sum(counts)
    for k, ((block, _), words) in enumerate(zip(blocks, counts, strict=True)):
        linked = 4.0 * min(block.linked / words, 1.0) * (block.place <= 0 or block.region > 0)
        worth.append(block.place - costs[block.region] + min(words / 10, 3.0) - 0.5 * min((total - words) / 20, 1.0) - linked)
        if k:
            links.append((k - 1, k, NEAR))
        if block.container in last:
            links.append((last[block.container], k, SAME_CONTAINER))
        last[block.container] = k
    return " ".join(text for (_, text), kept in zip(blocks, source_side(worth, links), strict=True) if kept)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(html.as_py()) for html in batch.column("html")]
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
            names=["page_id", "url", "text", "n_chars"])


def main_texts(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for each row of ``pages`` (page_id, url, html).

    A null or empty page has an empty text.  Repeated rows give repeated results; further columns are ignored.
    """
    pages = pages.select("page_id", "url", "html")
    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.mapInArrow(_extract, f"page_id {kind}, url string, text string, n_chars long")
