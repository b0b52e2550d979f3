"""The main text of web pages, found by what the pages of a host have in common.

Each page scores the containers that hold its text, and votes for the best one
by its generalised path of tags and classes.  The path that wins on a host is
then applied to all its pages, so a page with little text or much clutter is
read like its neighbours.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookery.llm.storage import materialize
from rookery.llm.url_rules import url_host

# Elements whose content is no markup; a tag, whose quoted values may hold ">"; other declarations.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|title|iframe|textarea)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?:=\s*(?:"[^"]*"|'[^']*')|[^>])*+)>"""
    r"|<[!?/][^>]*>",
    re.IGNORECASE | re.DOTALL,
)
_CLASSES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)

CONTAINERS = frozenset("html body main article section div center td".split())
BLOCKS = CONTAINERS | frozenset(
    "p h1 h2 h3 h4 h5 h6 header footer nav aside form ul ol li dl dt dd table thead tbody tr th pre blockquote figure "
    "figcaption address details summary fieldset menu hr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that end where the next of their kind starts.
ENDED_BY_NEXT = frozenset("li dt dd tr td th".split())
CLUTTER_TAGS = frozenset("head nav footer aside menu template svg select button".split())
COMMENT_NAMES = frozenset("comment comments disqus replies respond".split())
# Parts of class names, ids and roles that mark menus, notices, adverts and the like.
CLUTTER_NAMES = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs consent cookie cookies footer header "
    "masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo promoted related "
    "search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
ARTICLE_NAMES = frozenset("article content entry post story".split())
# An element that only looks like clutter is none if it holds more than this share of the page's text.
MOST_OF_THE_TEXT = 0.8


class Hint(NamedTuple):
    """An element that looks like clutter by its name; the text in it is judged when the whole page is known."""

    number: int
    around: Hint | None


class Element(NamedTuple):
    tag: str
    path: int  # hash of the tags and classes of the containers from the page down to here
    clutter: bool
    hint: Hint | None
    in_article: bool
    container: Element | None


class Block(NamedTuple):
    text: str
    linked: int
    container: Element | None
    hint: Hint | None

    @property
    def worth(self) -> int:
        return max(0, len(self.text) - 2 * self.linked)


def _name_parts(names: list[str]) -> Iterator[set[str]]:
    for name in names:
        # "content-with-sidebar" and "no-banner" say what is beside the element, not what it is.
        yield set(re.split(r"[-_\d]+", re.sub(r"(?:^|[-_])(?:has|no|with|without)[-_].*", "", name)))


def _looks_like_clutter(tag: str, names: list[str], parent: Element) -> bool:
    if tag in ("html", "body", "main", "article", "h1", "h2", "h3", "h4", "h5", "h6"):
        return False
    if tag == "form" or tag == "header" and not parent.in_article:
        return True
    for parts in _name_parts(names):
        found = CLUTTER_NAMES & parts
        if found and not (found == {"header"} and (parts & ARTICLE_NAMES or tag == "header")):
            return True
    return False


def _without_clutter(blocks: list[Block], hints: list[Hint]) -> list[Block]:
    """The blocks outside elements that look like clutter, unless these hold most of the page's text."""
    held = [0] * len(hints)
    for block in blocks:
        if block.hint:
            held[block.hint.number] += block.worth
    for hint in reversed(hints):  # inner ones have higher numbers
        if hint.around:
            held[hint.around.number] += held[hint.number]
    enough = MOST_OF_THE_TEXT * sum(block.worth for block in blocks)
    kept: list[bool] = []
    for hint in hints:
        kept.append(held[hint.number] > enough and (hint.around is None or kept[hint.around.number]))
    return [block for block in blocks if block.hint is None or kept[block.hint.number]]


def read_blocks(page: str) -> list[Block]:
    """Text blocks outside clutter, in page order, with white space made single and references decoded."""
    stack = [Element("", 0, False, None, False, None)]
    is_open: Counter[str] = Counter()
    blocks: list[Block] = []
    hints: list[Hint] = []
    pieces: list[str] = []
    linked, links = 0, 0

    def end_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            blocks.append(Block(text, linked, stack[-1].container, stack[-1].hint))
        pieces.clear()
        linked = 0

    def close(tag: str, within: frozenset[str]) -> None:
        """Closes the nearest open ``tag``, unless one of ``within`` is open inside it."""
        if not is_open[tag]:
            return
        for k in range(len(stack) - 1, 0, -1):
            if stack[k].tag == tag:
                if tag in BLOCKS:
                    end_block()
                is_open.subtract(element.tag for element in stack[k:])
                del stack[k:]
                return
            if stack[k].tag in within:
                return

    def add(text: str) -> None:
        nonlocal linked
        if text and not stack[-1].clutter:
            pieces.append(text)
            linked += len(text) * bool(links)

    place = 0
    # Behind the last ">" there is no complete tag.
    for match in _MARKUP.finditer(page, 0, page.rfind(">") + 1):
        add(page[place : match.start()])
        place = match.end()
        closing, tag, attributes = match.group(2), (match.group(3) or "").lower(), match.group(4)
        if not tag:
            continue
        if tag == "a":
            links = 0 if closing else 1
        if closing:
            close(tag, frozenset() if tag in BLOCKS else BLOCKS)
            continue
        if tag in BLOCKS:
            end_block()
            close("p", CONTAINERS)
            if tag in ENDED_BY_NEXT:
                close(tag, frozenset(("ul", "ol", "dl", "table")))
        elif tag == "br":
            pieces.append(" ")
        if tag in VOID or attributes.endswith("/") and tag not in BLOCKS:
            continue
        names = [name for found in _CLASSES.findall(attributes) for name in "".join(found).lower().split()]
        parent = stack[-1]
        clutter = parent.clutter or tag in CLUTTER_TAGS or any(COMMENT_NAMES & parts for parts in _name_parts(names))
        hint = parent.hint
        if not clutter and _looks_like_clutter(tag, names, parent):
            hint = Hint(len(hints), hint)
            hints.append(hint)
        path = parent.path
        if tag in CONTAINERS:
            kind = re.sub(r"\d+", "", ".".join([tag, *sorted(names)]))
            path = xxhash.xxh64_intdigest(kind.encode("utf-8", "replace"), path) >> 1  # fits a signed 64-bit column
        element = Element(tag, path, clutter, hint, parent.in_article or tag in ("article", "main"), parent.container)
        # A container is the nearest container of what it holds; its own field leads outwards.
        stack.append(element._replace(container=element) if tag in CONTAINERS else element)
        is_open[tag] += 1
    add(page[place:])
    end_block()
    return _without_clutter(blocks, hints)


def _outwards(container: Element | None) -> Iterator[Element]:
    """The containers around a block, from the nearest outwards."""
    while container is not None:
        yield container
        container = container.container


def _blocks_inside(blocks: list[Block], path: int) -> Iterator[Block]:
    """The blocks that have a container with this path around them."""
    known: dict[int, bool] = {}
    for block in blocks:
        passed = []
        for container in _outwards(block.container):
            if id(container) in known or container.path == path:
                inside = known.get(id(container), True)
                break
            passed.append(container)
        else:
            inside = False
        known.update((id(container), inside) for container in passed)
        if inside:
            yield block


def _whole_article(inner: Element, prose: set[int]) -> int:
    """The path of the container around ``inner`` that holds the rest of its article.

    That is the outermost article, or else the main element.  Without either, it
    is the outermost container with text of its own, such as a headline or a
    lead beside the sections; ``prose`` has the paths of those.
    """
    around = list(_outwards(inner))
    for tag in ("article", "main"):
        found = [element.path for element in around if element.tag == tag]
        if found:
            return found[-1]
    return next((element.path for element in reversed(around) if element.path in prose), around[0].path)


def best_container(blocks: list[Block]) -> tuple[int | None, float]:
    """The path of the article that holds most text outside links, and its score.

    Containers further out count half as much each, which finds the centre of the
    text; the whole article around it is then taken.
    """
    scores: dict[int, float] = {}
    elements: dict[int, Element] = {}
    prose: set[int] = set()
    for block in blocks:
        worth = float(block.worth)
        if worth and block.container is not None:
            prose.add(block.container.path)
        for container in _outwards(block.container):
            elements[container.path] = container
            scores[container.path] = scores.get(container.path, 0.0) + worth
            worth /= 2
            if worth < 2**-20:  # far outside; nothing that could win
                break
    best = max(scores, key=scores.get, default=None)
    return (None, 0.0) if best is None else (_whole_article(elements[best], prose), scores[best])


def main_text(page: str | None, host_path: int | None = None) -> str:
    """The blocks inside the host's path or, if the page has none there, inside its own best container."""
    blocks = read_blocks(page or "")
    chosen = list(_blocks_inside(blocks, host_path)) if host_path is not None else []
    if not chosen:
        own, _ = best_container(blocks)
        chosen = blocks if own is None else _blocks_inside(blocks, own)
    return "\n".join(block.text for block in chosen)


def host_paths(pages: DataFrame) -> DataFrame:
    """The winning path of each host: most votes, then highest score, then smallest hash.

    Pages without a host have no neighbours and go by themselves.
    """

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths, scores = zip(*(best_container(read_blocks(value.as_py())) for value in batch.column(1))) if batch.num_rows else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(paths, pa.int64()), pa.array(scores, pa.float64())], ["host", "path", "score"]
            )

    votes = pages.where("html IS NOT NULL").select(url_host(F.col("url")).alias("host"), "html").where("host != ''")
    return (
        votes.mapInArrow(vote, "host string, path bigint, score double")
        .where("path IS NOT NULL")
        .groupBy("host", "path")
        .agg(F.count(F.lit(1)).alias("votes"), F.sum("score").alias("score"))
        .groupBy("host")
        .agg(F.min_by("path", F.struct(-F.col("votes"), -F.col("score"), F.col("path"))).alias("host_path"))
    )


def extract_pages(pages: DataFrame) -> DataFrame:
    """page_id, url, main text and its number of characters for every page; a null page has an empty text."""

    @F.arrow_udf("string")
    def extract(pages: pa.Array, paths: pa.Array) -> pa.Array:
        return pa.array((main_text(page.as_py(), path.as_py()) for page, path in zip(pages, paths)), pa.string())

    rows = pages.select("page_id", "url", "html", url_host(F.col("url")).alias("host"))
    # Once written, the paths have a known size: if they are few, the pages need not move.
    paths = materialize(host_paths(pages), "host-paths")
    return (
        rows.join(paths, "host", "left")
        .select("page_id", "url", extract("html", "host_path").alias("text"))
        .withColumn("n_chars", F.length("text").cast("bigint"))
    )
