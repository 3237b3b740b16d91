"""Parse HTML into text blocks and their tag paths from the root. Tolerates malformed markup."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

from tallyloom.llm.html_names import (
    ADVERT_NAMES,
    BOILERPLATE_NAMES,
    HIDDEN,
    extract_element_names,
)

# Block-level elements, which delimit text blocks. All others are inline.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote button caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p
    pre section select summary table tbody td tfoot th thead tr ul""".split()
)
# Elements whose content is not visible text: those with raw text, and those with nestable markup.
_HIDDEN_TEXT_TAGS = (
    "iframe noembed noframes noscript script style textarea title".split()
)
_HIDDEN_MARKUP_TAGS = "audio canvas datalist object svg template video".split()
# Inline elements that have no content and no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed img input link meta source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# A block above this link density gets an "a" tag appended to its path.
_MAX_LINK_DENSITY = 0.6
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Unterminated markup matches to the end of the input, so no character is scanned twice.
_MARKUP_PATTERN = re.compile(
    r"""<(?P<closing>/?)(?P<tag>[A-Za-z][^\s/>]*+)
         (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?
      | <!--(?:-?>|.*?(?:--!?>|\Z))
      | <[!?/][^>]*+>?""",
    re.DOTALL | re.VERBOSE,
)
_TAG_BOUNDARY_PATTERNS = {
    tag: re.compile(rf"<(?P<closing>{slash}){tag}(?![^\s/>])[^>]*+>?", re.IGNORECASE)
    for tags, slash in ((_HIDDEN_TEXT_TAGS, "/"), (_HIDDEN_MARKUP_TAGS, "/?"))
    for tag in tags
}
# A trailing slash in an unquoted attribute value does not make a tag self-closing.
_SELF_CLOSING_PATTERN = re.compile(r"""(?:\A<\w++|[\s"'])/>\Z""")
# Names that exclude an inline element's text from its block.
_EXCLUDED_NAMES = ADVERT_NAMES | {HIDDEN}
_EXCLUSION_PREFILTER = re.compile(
    "|".join(["none", *sorted(_EXCLUDED_NAMES)]), re.IGNORECASE
)
# Names that make a custom element block-level instead of inline.
_CUSTOM_BLOCK_NAMES = BOILERPLATE_NAMES | {"header"}
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#0*+(\d{0,8})\d*+(?<=\d{9})")


class TagPath(NamedTuple):
    """A node in the path tree: a tag, its class, id and role tokens, and its `parent` path id.

    `headed` marks elements that are or contain an <h1>, to distinguish them from similar siblings.
    """

    parent: int
    tag: str
    names: frozenset[str]
    headed: bool = False


class Block(NamedTuple):
    """A text block, with entities decoded and whitespace collapsed, and its link text length."""

    path: int
    text: str
    link_chars: int


@dataclass
class Page:
    """A parsed page with blocks in document order. Path 0 is the root; parents precede children."""

    paths: list[TagPath] = field(
        default_factory=lambda: [TagPath(0, "body", frozenset())]
    )
    blocks: list[Block] = field(default_factory=list)
    elements: Counter[int] = field(default_factory=Counter)  # element count per path


def parse_page(html: str) -> Page:
    """Split a page into text blocks in linear time, regardless of nesting depth."""
    builder = _PageBuilder()
    for text, markup in _tokenize_html(html):
        if text:
            builder.add_text(text)
        if markup and markup["tag"]:
            if markup["closing"]:
                builder.close(markup["tag"].lower())
            else:
                builder.open(markup["tag"].lower(), markup["attributes"])
    builder.end_block()
    return _merge_equivalent_paths(builder.page)


def _merge_equivalent_paths(page: Page) -> Page:
    """Deduplicate a page's per-element paths so that equivalent elements share one path."""
    has_h1 = [element.tag == "h1" for element in page.paths]
    for element_id in range(len(has_h1) - 1, 0, -1):
        has_h1[page.paths[element_id].parent] |= has_h1[element_id]
    path_ids = {page.paths[0]: 0}
    element_to_path = [0]
    for (parent, tag, names, _), contains_h1 in zip(page.paths[1:], has_h1[1:]):
        path = TagPath(element_to_path[parent], tag, names, contains_h1)
        element_to_path.append(path_ids.setdefault(path, len(path_ids)))
    blocks = [
        Block(element_to_path[element_id], *content)
        for element_id, *content in page.blocks
    ]
    return Page(list(path_ids), blocks, Counter(element_to_path))


def _tokenize_html(html: str) -> Iterator[tuple[str, re.Match | None]]:
    """Yield (preceding visible text, match) for each tag or comment, then (trailing text, None)."""
    pos = 0
    while markup := _MARKUP_PATTERN.search(html, pos):
        yield html[pos : markup.start()], markup
        pos = markup.end()
        boundary_pattern = _TAG_BOUNDARY_PATTERNS.get((markup["tag"] or "").lower())
        if (
            boundary_pattern
            and not markup["closing"]
            and not _SELF_CLOSING_PATTERN.search(markup[0])
        ):
            pos = _find_element_end(html, pos, boundary_pattern)
    yield html[pos:], None


def _find_element_end(html: str, pos: int, boundary_pattern: re.Pattern) -> int:
    """Return the end offset of the element open at `pos`, whose tags match `boundary_pattern`."""
    depth = 1
    for tag in boundary_pattern.finditer(html, pos):
        depth += -1 if tag["closing"] else not _SELF_CLOSING_PATTERN.search(tag[0])
        if not depth:
            return tag.end()
    return len(html)


class _PageBuilder:
    def __init__(self) -> None:
        self.page = Page()
        self._path = 0
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._in_link, self._link_chars = False, 0
        # Tag stack for the inline element being excluded, with one entry per nesting level.
        self._hiding: list[str] = []

    def add_text(self, text: str) -> None:
        if self._hiding:
            return
        if "&" in text:
            text = unescape(_OVERLONG_CHARREF_PATTERN.sub(r"&#0\1", text))
        self._pieces.append(text)
        if self._in_link:
            self._link_chars += len(" ".join(text.split()))

    def open(self, tag: str, attributes: str) -> None:
        if tag in self._hiding[:1] or (
            not self._hiding and _is_excluded(tag, attributes)
        ):
            self._hiding.append(tag)
        elif tag == "a":
            self._in_link = "href" in attributes.lower()
        elif tag == "br":
            self._pieces.append(" ")
        elif (
            tag in _BLOCK_TAGS
            or self._open_tags.get(tag)
            or _is_custom_block(tag, attributes)
        ):
            self.end_block()
            while (
                current_tag := self.page.paths[self._path].tag
            ) == "p" or current_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._leave()
            if tag != "hr":
                self._path = self._below(tag, extract_element_names(tag, attributes))
                self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        if tag in self._hiding[:1]:
            self._hiding.pop()
        elif tag == "a":
            self._in_link = False
        elif tag in _BLOCK_TAGS or self._open_tags.get(tag):
            self.end_block()
            self._in_link = False
            if tag in HEADING_TAGS and self.page.paths[self._path].tag in HEADING_TAGS:
                self._leave()
            elif self._open_tags[tag]:
                while self._leave() != tag:
                    pass

    def end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            is_link = self._link_chars > _MAX_LINK_DENSITY * len(text)
            path = self._below("a") if is_link else self._path
            self.page.blocks.append(Block(path, text, min(self._link_chars, len(text))))
        self._pieces, self._link_chars, self._hiding = [], 0, []

    def _below(self, tag: str, names: frozenset[str] = frozenset()) -> int:
        """Add a child to the current element and return its path id."""
        self.page.paths.append(TagPath(self._path, tag, names))
        return len(self.page.paths) - 1

    def _leave(self) -> str:
        self._path, tag, *_ = self.page.paths[self._path]
        self._open_tags[tag] -= 1
        return tag


def _is_excluded(tag: str, attributes: str) -> bool:
    if (
        tag in _BLOCK_TAGS
        or tag in _VOID_TAGS
        or not _EXCLUSION_PREFILTER.search(attributes)
    ):
        return False
    return tag not in ("html", "body") and not _EXCLUDED_NAMES.isdisjoint(
        extract_element_names(tag, attributes)
    )


def _is_custom_block(tag: str, attributes: str) -> bool:
    return "-" in tag and not _CUSTOM_BLOCK_NAMES.isdisjoint(
        extract_element_names(tag, attributes)
    )
