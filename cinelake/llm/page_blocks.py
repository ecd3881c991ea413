"""Parse a web page into blocks of text, each with its place in the page's element tree."""

from __future__ import annotations

import re
from collections import Counter
from hashlib import blake2b
from html.parser import HTMLParser

#: Elements whose text is never shown as running text.
UNSHOWN = frozenset("script style title noscript template svg iframe object audio video canvas map select textarea button datalist".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    """html body main article section header footer nav aside div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table caption thead tbody tfoot
    tr td th form fieldset legend blockquote pre figure figcaption address details summary hr center dialog hgroup menu search""".split()
)
#: Elements that a start tag of the same group ends, up to the nearest of the elements named with them.
ENDS = {
    tag: (frozenset(group.split()), frozenset(within.split()))
    for group, within in (("li", "ul ol menu"), ("dt dd", "dl"), ("td th", "tr table"), ("tr", "tbody thead tfoot table"), ("option", "select"))
    for tag in group.split()
}
#: Elements, roles and words in classes and ids that say that something is not part of the article.
ASIDES = frozenset("nav footer aside form menu dialog search".split())
ASIDE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alertdialog alert menu menubar toolbar form".split())
ASIDE_WORDS = frozenset(
    """ad ads adv advert adverts advertisement advertising adsense sponsor sponsored promo promotion banner popup modal overlay
    nav navbar navigation menu breadcrumb breadcrumbs sidebar footer header masthead toolbar pagination pager
    cookie cookies consent gdpr notice disclaimer alert newsletter subscribe subscription signup login paywall
    share sharing social related recommended comment comments commentlist disqus respond replies""".split()
)
#: Elements nested deeper than this count as part of the one around them.
DEPTH = 256
_WORDS = re.compile(r"[a-z]+|[A-Z][a-z]*")
_CUT_TAG = re.compile(r"<[/!?a-zA-Z][^>]*")
_DIGITS = re.compile(r"\d+")


def digest(text: str) -> int:
    """A signed 64-bit hash that is the same in every process."""
    return int.from_bytes(blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little", signed=True)


class Element:
    """An open or closed block element: where it stands, what its markup says, and what it holds."""

    __slots__ = ("tag", "parent", "path", "depth", "aside", "main", "named", "headed", "layout", "contents")

    def __init__(self, tag: str, attributes: dict[str, str | None], parent: Element | None):
        self.tag, self.parent, self.depth = tag, parent, parent.depth + 1 if parent else 0
        names = f"{attributes.get('class') or ''} {attributes.get('id') or ''}".strip()
        role = (attributes.get("role") or "").lower()
        words = {w.lower() for w in _WORDS.findall(names)} if names and tag not in ("html", "body", "main") else ()
        self.aside = tag in ASIDES or role in ASIDE_ROLES or not ASIDE_WORDS.isdisjoint(words)
        self.main = tag in ("main", "article") or role == "main" or attributes.get("itemprop") == "articleBody"
        self.named = bool(names or role)
        own = _DIGITS.sub("0", " ".join(sorted(names.split())))
        self.path = digest(f"{parent.path if parent else 0} {tag} {own}")
        self.headed = tag in ("main", "h1")
        self.layout: list[str] = []
        self.contents: list[int] = []
        if parent and (not parent.layout or parent.layout[-1] != tag):  # a run of like elements is one step of the layout
            parent.layout.append(tag)

    def ancestors(self):
        here: Element | None = self
        while here:
            yield here
            here = here.parent


class Page(HTMLParser):
    """The blocks of a page in page order, as (text, innermost block element).

    White space inside a block is one blank.  Line breaks count as white space,
    and text between two block elements is a block of its own.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, Element]] = []
        self.elements: list[Element] = []
        self._open: list[tuple[str, Element]] = []  # every open tag with its innermost block element
        self._here = Element("html", {}, None)
        self._root = self._here
        self._text: list[str] = []
        self._unshown = 0
        self._counts: Counter[str] = Counter()  # open tags by name
        last = html.rfind("<")
        if _CUT_TAG.fullmatch(html, last if last >= 0 else len(html)):  # a page may end within a tag
            html = html[:last]
        self.feed(html)
        self.close()
        self._end_block()

    def _end_block(self) -> None:
        text = " ".join("".join(self._text).split())
        self._text.clear()
        if text:
            self.blocks.append((text, self._here))
            content = digest(_DIGITS.sub("0", text))
            for element in self._here.ancestors():
                element.contents.append(content)

    def _close(self, count: int) -> None:
        """Close the innermost `count` tags."""
        closed = self._open[len(self._open) - count :]
        if any(tag in BLOCKS for tag, _ in closed):
            self._end_block()
        del self._open[len(self._open) - count :]
        self._unshown -= sum(tag in UNSHOWN for tag, _ in closed)
        self._counts.subtract(tag for tag, _ in closed)
        self._here = self._open[-1][1] if self._open else self._root

    def _close_to(self, tags: frozenset[str], within: frozenset[str] = frozenset()) -> None:
        if not any(self._counts[tag] for tag in tags):
            return None
        for count, (tag, _) in enumerate(reversed(self._open), 1):
            if tag in tags:
                return self._close(count)
            if tag in within:
                return None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self._close_to(frozenset(("p",)), frozenset(("button", "td", "th", "table")))
        if tag in ENDS:
            self._close_to(*ENDS[tag])
        if tag in BLOCKS:
            self._end_block()
        elif tag == "br":
            self._text.append(" ")
        if tag in VOID or tag in ("html", "head"):
            return
        if tag in BLOCKS and self._here.depth < DEPTH:
            self._here = Element(tag, dict(attrs), self._here)
            self.elements.append(self._here)
            if self._here.headed:
                for element in self._here.ancestors():
                    element.headed = True
        self._open.append((tag, self._here))
        self._counts[tag] += 1
        self._unshown += tag in UNSHOWN

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # the slash means nothing in HTML, except in drawings
        if self._unshown and tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag not in ("html", "body"):
            self._close_to(frozenset((tag,)), frozenset() if tag in BLOCKS else BLOCKS)

    def handle_data(self, data: str) -> None:
        if not self._unshown:
            self._text.append(data)
