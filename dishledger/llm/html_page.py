"""Parse a web page into an element tree and text runs, tolerating malformed HTML."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# Tags grouped by their role in text extraction.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = "script|style|title|textarea|noscript|iframe"
CONTAINER_TAGS = frozenset("article center div main section td".split())
_BLOCK_TAGS = CONTAINER_TAGS | frozenset(
    """address aside blockquote caption dd details dialog dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hgroup hr li menu nav ol p pre summary table tbody tfoot th thead
    tr ul""".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer menu nav object select svg template video".split()
)
# Words in a class, id or role that indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb
    breadcrumbs comment comments complementary consent contentinfo cookie cookies dialog foot footer
    masthead menu modal nav navbar navigation newsletter notice pagination popup promo related
    replies reply share sharing side sidebar signup social sponsor sponsored subscribe toolbar
    topbar widget""".split()
)
# These elements are treated as menus if they contain several links and little other text.
_LINK_CONTAINER_TAGS = frozenset("center div ol section td ul".split())
_MENU_LINKS, _MENU_LINK_SHARE = 3, 0.7
_SITE_HEADER_WORDS = frozenset("banner header masthead".split())
_POST_WORDS = frozenset("article entry post story".split())
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_TAG_BODY_PATTERN = r"""(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+"""
_MARKUP_RE = re.compile(
    rf"""<(?:!--.*?(?:-->|\Z)
        |(?P<raw>{_RAW_TEXT_TAGS})(?![^\s/>]){_TAG_BODY_PATTERN}(?:(?<=/)>|.*?(?:</(?P=raw)\s*+>|\Z))
        |(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_TAG_BODY_PATTERN})>?
        |[!?][^>]*+>?)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NAME_WORD_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_GENERATED_PART_RE = re.compile(r"(?<![^\W_])(?:[^\W\d_]*+\d++[^\W_]++)|\d++")
# Classes that describe a page's state or topic rather than an element's purpose.
_STATE_CLASS_RE = re.compile(r"(?<!\S)(?:has|is|no|with|without|tag|category)[-_]\S*+")
# Python raises an error when parsing integers with thousands of digits.
_OVERLONG_CHARREF_RE = re.compile(r"&#\d{100,};?")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element. `step` is its tag and classes, stripped of numbers and generated parts."""

    tag: str
    step: str
    parent: Element | None
    furniture: bool = False
    # Suspected boilerplate based on name alone: a form or "sidebar-layout" may wrap the whole page.
    doubted: bool = False
    linked: bool = False

    @property
    def is_named(self) -> bool:
        """Whether the element has a class or an id."""
        return self.step != self.tag


class TextRun(NamedTuple):
    """Text between two tags. Runs in the same block share a `block` number."""

    text: str
    element: Element
    block: int


class Page:
    """A parsed page: `elements` in document order from the root, and non-boilerplate `runs`."""

    def __init__(self, html: str) -> None:
        self.elements = [Element("body", "body", None)]
        self._open = self.elements.copy()
        self._open_blocks = self.elements.copy()
        self._open_tags: Counter[str] = Counter()
        runs = list(self._read(html.removeprefix("\ufeff")))
        self._settle_furniture(runs)
        self.runs = [run for run in runs if not run.element.furniture]

    def _read(self, html: str) -> Iterator[TextRun]:
        block = pos = 0
        for match in _MARKUP_RE.finditer(html):
            if match.start() > pos:
                yield TextRun(
                    _decode_entities(html[pos : match.start()]), self._open[-1], block
                )
            pos = match.end()
            tag = (match["tag"] or "").lower()
            block += tag in _BLOCK_TAGS
            if tag == "br":
                yield TextRun(" ", self._open[-1], block)
            elif tag in ("", "html", "head", "body") or tag in _VOID_TAGS:
                continue
            elif match["closing"]:
                self._close(tag)
            elif (
                tag in _BLOCK_TAGS
                or tag == "a"
                or not match["attributes"].endswith("/")
            ):
                self._start(tag, match["attributes"])
        yield TextRun(_decode_entities(html[pos:]), self._open[-1], block)

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            while (
                open_tag := self._open_blocks[-1].tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close(open_tag)
        step, is_hidden, words = _describe_element(tag, attributes)
        in_post = self._open_tags["article"] > 0 or not words.isdisjoint(_POST_WORDS)
        is_site_header = not in_post and (
            tag == "header" or not words.isdisjoint(_SITE_HEADER_WORDS)
        )
        parent = self._open[-1]
        element = Element(
            tag,
            step,
            parent,
            furniture=is_hidden or tag in _BOILERPLATE_TAGS or is_site_header,
            doubted=tag == "form" or not words.isdisjoint(_BOILERPLATE_WORDS),
            linked=parent.linked or tag == "a",
        )
        self.elements.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1
        if tag in _BLOCK_TAGS:
            self._open_blocks.append(element)

    def _close(self, tag: str) -> None:
        remaining = self._open_tags[tag] - 1
        while self._open_tags[tag] > remaining >= 0:
            element = self._open.pop()
            self._open_tags[element.tag] -= 1
            if element is self._open_blocks[-1]:
                self._open_blocks.pop()

    def _settle_furniture(self, runs: list[TextRun]) -> None:
        """Mark menus and suspected elements as boilerplate unless they contain <h1> or <main>."""
        content_ancestors = set()
        link_counts = Counter()
        link_chars = Counter()
        total_chars = Counter()
        for text, element, _ in runs:
            total_chars[element] += len(text.strip())
            link_chars[element] = total_chars[element] * element.linked
        for element in reversed(self.elements):
            is_menu = (
                element.tag in _LINK_CONTAINER_TAGS
                and link_counts[element] >= _MENU_LINKS
                and link_chars[element] > _MENU_LINK_SHARE * total_chars[element]
            )
            if not element.furniture and (
                element.tag in ("h1", "main") or element in content_ancestors
            ):
                content_ancestors.add(element.parent)
            else:
                element.furniture |= element.doubted or is_menu
            if not element.furniture:
                link_counts[element] += element.tag == "a"
                for counter in (link_counts, link_chars, total_chars):
                    counter[element.parent] += counter[element]
        for element in self.elements[1:]:
            element.furniture |= element.parent.furniture


@lru_cache(maxsize=1024)
def _describe_element(tag: str, attributes: str) -> tuple[str, bool, frozenset[str]]:
    """Return an element's path step, whether it is hidden, and its class, id and role words."""
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_RE.findall(attributes)
    }
    classes, element_id, role = (
        _GENERATED_PART_RE.sub("", _STATE_CLASS_RE.sub("", attrs.get(attribute, "")))
        for attribute in ("class", "id", "role")
    )
    step = ".".join([tag, *sorted(set((classes or element_id).split()))])
    is_hidden = "hidden" in attrs or bool(
        _HIDDEN_STYLE_RE.search(attrs.get("style", ""))
    )
    # Ignore heading ids: they are generated from the heading text and do not indicate purpose.
    names = (
        f"{classes} {role}"
        if re.fullmatch(r"h\d", tag)
        else f"{classes} {element_id} {role}"
    )
    return (
        step,
        is_hidden,
        frozenset(word.lower() for word in _NAME_WORD_RE.findall(names)),
    )


def _decode_entities(text: str) -> str:
    return unescape(_OVERLONG_CHARREF_RE.sub("\ufffd", text)) if "&" in text else text
