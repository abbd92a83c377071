"""The main text of web pages, by rules on blocks in two passes.

A page falls into blocks at its block-level tags.  The first pass decides
blocks by themselves: parts that are built for something else (menus, footers,
forms, adverts, comments) and runs of links are boilerplate; long blocks with
enough stop words are text.  The second pass gives the blocks that are left,
mostly short ones, the label of the nearest decided block.  An article element
is a region of its own there: what its own blocks don't decide is text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.workspace import send_package

#: Common words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
a an and are as at be by for from has have he her his i in is it its not of on or that the their they this to was were which will with you
aber als am an auch auf aus bei das dem den der des die ein eine er es für hat ich im in ist mit nicht sich sie sind und von war wie wird zu
au aux avec ce cette dans de des du elle en est et il ils la le les mais ne nous on ou par pas plus pour que qui sa se son sont sur un une vous
al como con de del el en es esta la las lo los más no o para pero por que se su sus un una y
""".split())

#: Elements whose content is no text.
_HIDDEN = "script|style|noscript|template|svg|math|iframe|object|textarea|select|title|canvas|audio|video"
#: What stands between a tag's name and its end.  A quote opens a value only behind an equals sign.
_ATTRIBUTES = r"""(?:[^<>=]|=\s*+(?:"[^"]*"|'[^']*')?+)*+"""
#: Comments, hidden elements and tags.  A tag that is never closed ends at the next one, so a page is read once, however broken.
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<hidden>{_HIDDEN})\b{_ATTRIBUTES}>.*?(?:</(?P=hidden)\s*>|\Z)"
    rf"|<(?P<end>/?)(?P<tag>[a-zA-Z][\w:-]*)(?P<attributes>{_ATTRIBUTES})(?:>|(?=<)|\Z)|<[!?][^<>]*+>?",
    re.DOTALL | re.IGNORECASE,
)
#: Tags that stay within a block.
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that part a page; others don't need an end tag.
_PARTS = frozenset("article aside body details dialog div dl fieldset figure footer form header main menu nav ol section table ul".split())
_BOILERPLATE = frozenset("aside dialog fieldset footer form menu nav button".split())
_ARTICLE = frozenset(["article", "main"])
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
#: Words in class names and ids of parts that are no main text.
_NAMES = frozenset("""
ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright disqus footer gdpr header
masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo promoted recommended related replies respond search share
sharing sidebar signup social sponsor sponsored subscribe subscription teaser toolbar widget
""".split())
#: A name that starts so tells what a wrapper holds besides the text, as has-sidebar does.
_HOLDS = frozenset("has no with without".split())


@dataclass(frozen=True)
class BlockRules:
    """A block with at least ``long_chars`` characters and a ``stop_share`` of stop words is text; one with more than
    ``link_share`` of its characters in links is boilerplate."""

    long_chars: int = 70
    stop_share: float = 0.2
    link_share: float = 0.5


@dataclass
class _Block:
    text: str
    linked: int
    boilerplate: bool
    in_named: bool  # in an article that stands in a part named as boilerplate
    article: int
    only_named: bool = False  # boilerplate by names alone, not by an element made for it


def _is_named_boilerplate(attributes: str, in_article: bool) -> bool:
    """Whether a class, id or role says that a part is no main text."""
    for match in _NAMED.finditer(attributes):
        for name in (match[1] or match[2] or match[3] or "").lower().split():
            words = re.split("[_-]+", name)
            found = _NAMES.intersection(words)
            wrapper = words[0] in _HOLDS or found == {"sidebar"} and words[0] == "content" or found == {"header"} and in_article
            if found and not wrapper:
                return True
    return False


def _blocks(html: str) -> Iterator[_Block]:
    """The page's blocks with text, in order."""
    pieces: list[str] = []
    linked = in_link = 0
    # Tag, whether boilerplate, whether in a part that is so by its name alone, number of the article around it.
    open_parts: list[tuple[str, bool, bool, int]] = []
    articles = at = 0

    def block() -> Iterator[_Block]:
        nonlocal linked
        text = " ".join(unescape("".join(pieces)).split())
        if text:
            _, boilerplate, by_name, article = open_parts[-1] if open_parts else ("", False, False, 0)
            yield _Block(text, linked, boilerplate, by_name and not boilerplate, article, by_name and boilerplate)
        pieces.clear()
        linked = 0

    for token in _TOKEN.finditer(html):
        if token.start() > at:
            pieces.append(html[at:token.start()])
            linked += in_link * (token.start() - at)
        at = token.end()
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if tag == "a":
            in_link = int(not token["end"])
        if tag in _INLINE:
            continue
        yield from block()
        in_link = 0
        if tag in _VOID or tag not in _PARTS and tag not in _BOILERPLATE:
            continue
        if token["end"]:
            depth = next((i for i in range(len(open_parts) - 1, -1, -1) if open_parts[i][0] == tag), None)
            if depth is not None:
                del open_parts[depth:]
            continue
        _, inside, by_name, article = open_parts[-1] if open_parts else ("", False, False, 0)
        if tag in _ARTICLE:
            # The name may be that of a wrapper around the whole page, unless it stands inside an article.
            inside = inside and not (by_name and not article)
            articles += not article
            article = article or articles
        built = tag in _BOILERPLATE or tag == "header" and not article
        named = tag not in _ARTICLE and tag != "body" and _is_named_boilerplate(token["attributes"], bool(article))
        open_parts.append((tag, inside or built or named, not built and (by_name or named and not inside), article))
    pieces.append(html[at:])
    yield from block()


def _decide(block: _Block, rules: BlockRules) -> bool | None:
    """Whether a block is text, or None if it can't be told from the block alone."""
    if block.boilerplate:
        return False
    if block.linked > rules.link_share * len(block.text):
        return None if block.article else False
    words = block.text.lower().split()
    if len(block.text) >= rules.long_chars and sum(w.strip(".,;:!?") in STOP_WORDS for w in words) >= rules.stop_share * len(words):
        return True
    return None


def main_text(html: str | None, rules: BlockRules = BlockRules()) -> str:
    """The blocks of a page's main text, joined by spaces."""
    blocks = list(_blocks(html or ""))
    if any(x.article and not x.boilerplate and not x.in_named for x in blocks):
        # The page has its article elsewhere, so those in parts named as boilerplate are teasers.
        for x in blocks:
            x.boilerplate |= x.in_named
    elif not any(x.article and not x.boilerplate for x in blocks):
        # Names alone would leave an article without any text, so they mean something else here.
        for x in blocks:
            x.boilerplate &= not (x.article and x.only_named)
    labels = [_decide(x, rules) for x in blocks]
    # For each block, how far the last decided block before and the next one behind are, and their labels.
    nearest: list[list[tuple[int, bool]]] = [[] for _ in blocks]
    for order in (range(len(blocks)), range(len(blocks) - 1, -1, -1)):
        last: dict[int, int] = {}
        for i in order:
            # Boilerplate inside an article says nothing about the text around it.
            region = blocks[i].article
            if labels[i] is not None and not (region and blocks[i].boilerplate):
                last[region] = i
            elif labels[i] is None and region in last:
                nearest[i].append((abs(i - last[region]), not labels[last[region]]))
    chosen = []
    for block, label, near in zip(blocks, labels, nearest, strict=True):
        if label is None:
            # At equal distance text wins.
            label = not min(near)[1] if near else bool(block.article)
        if label:
            chosen.append(block.text)
    return " ".join(chosen)


def extract_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """The main text of every page: page_id, url, text (empty if there is none) and n_chars, its length in characters."""
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                texts = [main_text(x, rules) for x in part.column("html").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column("page_id"), part.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"]
                )

    send_package(pages.sparkSession)
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
    return rows.mapInArrow(extract, "page_id long, url string, text string, n_chars long")
