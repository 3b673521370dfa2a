"""Parse HTML into blocks of visible text, classified by their markup."""

import re
import zlib
from collections import Counter
from dataclasses import dataclass
from enum import IntEnum
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tags grouped by how they are rendered.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _HEADING_TAGS | frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th "
    "thead tr ul".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
# Maps a start tag to the open sibling elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr"},
}

# Tags, ARIA roles and class/id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert banner complementary contentinfo dialog form menu menubar navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies footer "
    "masthead menu modal nav navbar navigation newsletter notice pagination popup promo related share sidebar social "
    "sponsor sponsored subscribe".split()
)
# Classes containing these words describe the page rather than the element, e.g. "has-sidebar" or "tag-social".
_MODIFIER_WORDS = frozenset("category has no tag with without".split())
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Role(IntEnum):
    """Markup-based block label: boilerplate (``FURNITURE``), unknown, or article content (including its ``h1``)."""

    FURNITURE = 0
    UNMARKED = 1
    ARTICLE = 2


class Block(NamedTuple):
    """A block of text. ``path`` is a checksum of its enclosing elements' tags and classes.

    For unmarked blocks, ``parent`` holds the parent element's path and block range as ``(path, start, end)``.
    """

    text: str
    path: int
    role: Role
    parent: tuple[int, int, int] | None


@dataclass
class _BlockElement:
    """A block-level element's path checksum and block index range, ``[start, end)``."""

    path: int
    start: int
    end: int | None = None


class _OpenElement(NamedTuple):
    """An open element and the state inherited by its text. ``article`` is a 1-based index of the page's articles."""

    tag: str
    box: _BlockElement
    parent: _BlockElement
    unseen: bool = False
    furniture: bool = False
    header: bool = False
    heading: str = ""
    link: bool = False
    main: bool = False
    article: int = 0


def _extract_class_and_id_words(attributes: dict[str, str | None]) -> set[str]:
    """Return the first and last word of each class and id (e.g. "ad-slot"), skipping names with modifier words."""
    names = f"{attributes.get('class') or ''} {attributes.get('id') or ''}".split()
    split_names = (
        [part.lower() for part in _NAME_PARTS.findall(name)] for name in names
    )
    return {
        word
        for parts in split_names
        if _MODIFIER_WORDS.isdisjoint(parts)
        for word in parts[:1] + parts[-1:]
    }


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    style = (attributes.get("style") or "").replace(" ", "").lower()
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or "display:none" in style
    )


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.found: list[tuple[str, _OpenElement, bool]] = []
        root = _BlockElement(path=0, start=0)
        self._scopes = [_OpenElement("", root, root)]
        self._open = Counter()
        self._articles = 0
        self._parts: list[str] = []
        self._first_scope: _OpenElement | None = None
        self._linked = 0

    def _inside(self, tag: str, attributes: dict[str, str | None]) -> _OpenElement:
        outer = self._scopes[-1]
        role = attributes.get("role")
        is_main = "main" in (tag, role)
        is_article = "article" in (tag, role)
        use_attributes = bool(attributes) and tag not in ("html", "body")
        keywords = _extract_class_and_id_words(attributes) if use_attributes else set()
        selector = (
            ".".join([tag, *_NAME_PARTS.findall(attributes.get("class") or "")])
            if use_attributes
            else tag
        )
        element = _BlockElement(
            zlib.crc32(selector.encode(), outer.box.path), len(self.found)
        )
        # Treat a nested article as a comment on the enclosing article.
        is_boilerplate = (
            tag in _BOILERPLATE_TAGS
            or role in _BOILERPLATE_ROLES
            or (is_article and outer.article > 0)
        )
        opens_article = not outer.article and (
            is_article or attributes.get("itemprop") == "articleBody"
        )
        self._articles += opens_article
        return _OpenElement(
            tag,
            *(
                (element, outer.box)
                if tag in _BLOCK_TAGS
                else (outer.box, outer.parent)
            ),
            outer.unseen
            or tag in _NON_TEXT_TAGS
            or (bool(attributes) and _is_hidden(attributes)),
            not is_main
            and (
                outer.furniture
                or is_boilerplate
                or not _BOILERPLATE_WORDS.isdisjoint(keywords)
            ),
            not is_main and (outer.header or tag == "header" or "header" in keywords),
            tag if tag in _HEADING_TAGS else outer.heading,
            outer.link or (tag == "a" and "href" in attributes),
            outer.main or is_main,
            self._articles if opens_article else outer.article,
        )

    def _close(self, tag: str) -> None:
        while self._open[tag]:
            closed = self._scopes.pop()
            self._open[closed.tag] -= 1
            if closed.tag in _BLOCK_TAGS:
                closed.box.end = len(self.found) + bool(self._first_scope)
            if closed.tag == tag:
                break

    def end_block(self) -> None:
        if self._first_scope:
            text = " ".join("".join(self._parts).split())
            self.found.append((text, self._first_scope, 2 * self._linked > len(text)))
        self._parts, self._first_scope, self._linked = [], None, 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            if tag != "br":
                self._close("p")
            if self._scopes[-1].tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close(self._scopes[-1].tag)
        if tag not in _VOID_TAGS:
            self._scopes.append(self._inside(tag, dict(attrs)))
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        scope = self._scopes[-1]
        if scope.unseen:
            return
        if data.strip():
            if (
                self._first_scope
                and scope.furniture
                and not self._first_scope.furniture
            ):
                return
            if (
                self._first_scope
                and self._first_scope.furniture
                and not scope.furniture
            ):
                self.end_block()
            self._first_scope = self._first_scope or scope
        self._parts.append(data)
        self._linked += len(data) * scope.link

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do; the base class fails on unknown section types."""
        return self.parse_bogus_comment(i)


def extract_blocks(html: str) -> list[Block]:
    """Return a page's text blocks in order, with character references decoded and whitespace collapsed.

    If there are several articles, the primary one is the one with an ``h1``, or else the longest. If there are
    none, the ``main`` element is used instead. Link-heavy blocks outside an article are treated as navigation.
    """
    parser = _BlockParser()
    # Numeric character references this long are invalid and too large for the decoder to convert.
    parser.feed(re.sub(r"&#[0-9]{1000,};?", "�", html))
    parser.close()
    parser.end_block()

    def is_content(scope: _OpenElement, mostly_links: bool) -> bool:
        is_headline = bool(scope.heading and (scope.article or scope.main))
        return not (
            scope.furniture
            or (scope.header and not is_headline)
            or (mostly_links and not scope.article)
        )

    lengths, articles_with_h1, has_main = Counter(), set(), False
    for text, scope, mostly_links in parser.found:
        if is_content(scope, mostly_links):
            lengths[scope.article] += len(text)
            articles_with_h1 |= {scope.article} if scope.heading == "h1" else set()
            has_main |= scope.main
    primary_article = max(
        sorted(lengths.keys() - {0}),
        key=lambda i: (i in articles_with_h1, lengths[i]),
        default=0,
    )

    def classify_block(scope: _OpenElement, mostly_links: bool) -> Role:
        if not is_content(scope, mostly_links):
            return Role.FURNITURE
        if not primary_article and not has_main:
            return Role.ARTICLE if scope.heading == "h1" else Role.UNMARKED
        return (
            Role.ARTICLE
            if (scope.article == primary_article if primary_article else scope.main)
            else Role.FURNITURE
        )

    def build_block(text: str, scope: _OpenElement, mostly_links: bool) -> Block:
        role = classify_block(scope, mostly_links)
        parent = scope.parent
        parent_span = (parent.path, parent.start, parent.end or len(parser.found))
        return Block(
            text, scope.box.path, role, parent_span if role == Role.UNMARKED else None
        )

    return [build_block(*raw_block) for raw_block in parser.found]
