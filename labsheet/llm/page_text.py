"""Main text of web pages, found by scoring the element tree.

The parser builds a light element tree and leaves out elements that never hold
main text, such as scripts, styles, navigation and footers. Elements whose class
or id names an advert, a menu, a notice or reader comments go too, unless the
main text itself stands in them. Each text block then passes points to its ancestors: for its length and its commas,
halved with each level. Points of an element are discounted by the share of its
text that stands in links. The element with the most points is the main
container. Siblings that score well enough beside it are kept too, as some
pages spread one article over several elements.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from labsheet.llm.batches import map_rows
from labsheet.sources.tables import read_table

# Elements whose content is never main text.
LEFT_OUT = frozenset("""head script style noscript template nav footer aside button select textarea
    iframe object svg canvas audio video dialog menu""".split())
# Words of a class, id or role that mark an element as no main text, as long as the main text isn't in it.
MARKED_OUT = frozenset("""ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies disqus footer gdpr masthead menu modal nav navbar
    navigation newsletter notice popup promo promotion related respond share sharing sidebar social sponsor sponsored
    subscribe toolbar widget""".split())
REPLIES = frozenset("comment comments disqus respond".split())  # such a part can be longer than the article
# Elements that flow inside a block of text; every other element starts a new block.
INLINE = frozenset("""a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small
    span strike strong sub sup time tt u var wbr""".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title iframe noscript".split())
# An element of the key closes an open element of the value that it can't stand in.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}}
ARTICLES = frozenset(["article", "main"])

_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)
    |<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^>"']++|"[^"]*+"|'[^']*+')*+)>
    |<(?P<end2>/?)(?P<tag2>[a-zA-Z][^\s/>]*+)(?P<attributes2>[^>]*+)>
    |<[!?/][^>]*+(?:>|\Z)
    |<[a-zA-Z][^>]*+\Z""", re.DOTALL | re.VERBOSE)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_PARTS = re.compile(r"[a-z]+|[A-Z][a-z]*|[A-Z]+(?![a-z])")
LEVELS = 5
SIBLING_SHARE = 0.2


class Element:
    """An element of the tree: ``order`` gives its place, ``last`` the last place inside it."""

    __slots__ = ("tag", "parent", "order", "last", "points", "letters", "linked", "out", "link", "marks", "marked")

    def __init__(self, tag: str, parent: "Element | None", order: int, out: bool, marks: frozenset[str] = frozenset()):
        self.tag, self.parent, self.order, self.last, self.out = tag, parent, order, order, out
        self.marks = marks
        self.marked = self if marks else parent.marked if parent else None  # the nearest marked element around it
        self.points, self.letters, self.linked = 0.0, 0, 0
        self.link = tag == "a" or bool(parent and parent.link)

    @property
    def score(self) -> float:
        return self.points * (1 - self.linked / self.letters) if self.letters else 0.0


def _marks(tag: str, attributes: str, parent: Element) -> frozenset[str]:
    """The words that mark an element as no main text."""
    if tag == "form":
        return frozenset([tag])
    if tag == "header":  # a page's header; an article's own header holds its headline
        while parent and parent.tag not in ARTICLES:
            parent = parent.parent
        return frozenset([tag] if parent is None else [])
    if tag in ARTICLES or tag == "body" or not attributes.strip(" /"):
        return frozenset()
    return MARKED_OUT.intersection(part.lower() for value in _NAMES.findall(attributes)
                                   for part in _PARTS.findall("".join(value)))


def _without_clutter(elements: list[Element], blocks: list[tuple[Element, str, int]]) -> list[tuple[Element, str, int]]:
    """The blocks outside marked elements, unless a marked element turns out to hold the main text itself.

    A word such as "sidebar" may name what an element holds or only the layout around the article. The text that stands
    directly in the marked element decides, against all text outside marked ones.
    """
    own: Counter[Element | None] = Counter()
    for owner, text, linked in blocks:
        own[owner.marked] += len(text) - linked
    if own.total() == own[None]:
        return blocks
    headed = {e.marked for e in elements if e.tag in ("h1", "main")}
    around_replies = {e.parent.marked for e in elements if e.parent and e.marks & REPLIES}
    for element in sorted((e for e in own if e), key=lambda e: e.order):
        held, rest = own[element], own[None]
        replies = element.marks & REPLIES and element not in around_replies
        if held and (not rest or (element in headed and held > rest) or (not replies and held > 10 * rest)):
            own[None] += held
            around = element
            while around:
                around.marks = frozenset()
                around = around.parent
    for element in elements:
        element.out = bool(element.marks) or bool(element.parent and element.parent.out)
    return [block for block in blocks if not block[0].out]


def parse_blocks(page: str) -> tuple[list[Element], list[tuple[Element, str, int]]]:
    """All elements in page order, and the text blocks: the element each stands in, its text and its letters in links."""
    root = Element("", None, 0, False)
    elements, blocks, stack, open_tags = [root], [], [root], Counter()
    held: list[str] = []
    linked = 0

    def end_block() -> None:
        nonlocal linked
        if held:
            if text := " ".join("".join(held).split()):
                owner = stack[-1]
                while owner.tag in INLINE:
                    owner = owner.parent
                blocks.append((owner, text, min(linked, len(text))))
            held.clear()
            linked = 0

    def close(count: int) -> None:
        for _ in range(count):
            element = stack.pop()
            open_tags[element.tag] -= 1
            element.last = len(elements) - 1

    def add_text(raw: str) -> None:
        nonlocal linked
        if raw and not stack[-1].out:
            text = html.unescape(raw)
            held.append(text)
            if stack[-1].link:
                linked += len(text.strip())

    at = 0
    while found := _MARKUP.search(page, at):
        add_text(page[at:found.start()])
        at = found.end()
        tag = (found["tag"] or found["tag2"] or "").lower()
        if not tag:
            continue
        if tag == "br":
            held.append(" ")
            continue
        if tag not in INLINE:
            end_block()
        if found["end"] or found["end2"]:
            if open_tags[tag] > 0:
                depth = next(i for i, e in enumerate(reversed(stack), 1) if e.tag == tag)
                if any(e.tag not in INLINE for e in stack[-depth:]):
                    end_block()
                close(depth)
            continue
        if tag not in INLINE and open_tags["p"] > 0:
            close(next(i for i, e in enumerate(reversed(stack), 1) if e.tag == "p"))
        if tag in CLOSES:
            for depth, element in enumerate(reversed(stack), 1):
                if element.tag in CLOSES[tag]:
                    close(depth)
                    break
                if element.tag in ("ul", "ol", "dl", "table", "select", ""):
                    break
        attributes = found["attributes"] or found["attributes2"] or ""
        if tag in EMPTY:
            continue
        parent = stack[-1]
        element = Element(tag, parent, len(elements), parent.out or tag in LEFT_OUT, _marks(tag, attributes, parent))
        elements.append(element)
        if tag in RAW:
            end = re.compile(rf"</{tag}\b[^>]*>", re.IGNORECASE).search(page, at)
            if not element.out:
                held.append(html.unescape(page[at:end.start() if end else len(page)]))
                end_block()
            at = end.end() if end else len(page)
            continue
        stack.append(element)
        open_tags[tag] += 1
    add_text(page[at:])
    end_block()
    close(len(stack))
    return elements, blocks


def _pass_points(element: Element, text: str, linked: int) -> None:
    """Give a block's points to the elements around it, half as many at each further level."""
    points = min(len(text) / 25, 1) + text.count(",") + min(len(text) / 100, 3)
    for _ in range(LEVELS):
        if element is None or not element.tag:
            return
        if element.tag != "p":
            element.points += points
            points /= 2
        element.letters += len(text)
        element.linked += linked
        element = element.parent


def main_text(page: str | None) -> str:
    """The main text of a page, one line per block; empty when there is none."""
    if not page:
        return ""
    elements, blocks = parse_blocks(page)
    blocks = _without_clutter(elements, blocks)
    if not blocks:
        return ""
    for owner, text, linked in blocks:
        _pass_points(owner, text, linked)
    scored = [e for e in elements if e.points > 0 and not e.out]
    if not scored:
        return "\n".join(text for _, text, _ in blocks)
    best = max(scored, key=lambda e: (e.score * (2 if e.tag in ARTICLES else 1), -e.order))
    around = best.parent
    while around is not None and around.tag and around.tag not in ARTICLES:
        around = around.parent
    if around is not None and around.tag:  # part of an article: the whole article is the container
        best = around
    kept = [best] + [e for e in scored if e.parent is best.parent and e is not best and e.tag not in INLINE
                     and e.score >= max(3, SIBLING_SHARE * best.score) and e.linked * 2 < e.letters]
    return "\n".join(text for owner, text, _ in blocks if any(e.order <= owner.order <= e.last for e in kept))


def extract_main_text(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """The pages' ``page_id`` and ``url`` with the main ``text`` and ``n_chars``, its length in code points.

    A null or empty page has an empty text. Broken, truncated and very long
    markup is read like a browser would: tags may stay open, and a tag cut off
    at the end is dropped. Rows are independent, so repeated rows give equal
    rows; ids may be null. Other columns are ignored.
    """
    def work(rows: Iterator[tuple]) -> Iterator[tuple]:
        for page_id, url, page in rows:
            text = main_text(page)
            yield page_id, url, text, len(text)

    return map_rows(pages.select("page_id", "url", html_column), work,
                    "page_id long, url string, text string, n_chars long", lambda row: row[3])


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return extract_main_text(read_table(spark, folder, "pages"))
