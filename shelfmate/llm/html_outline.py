"""Parse an HTML page into a tree of container nodes and their text blocks.

Containers are the nodes that get merged into a style tree. Each is keyed by the tags, classes and
positions among matching siblings along its path, so the key is stable across pages with the same
layout. Plain paragraphs, headings, lists and tables are treated as content of their container
rather than as nodes. Boilerplate such as menus and ads also gets nodes, with `mark` set if the
markup identifies it as boilerplate.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# HTML tags grouped by layout role.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
CONTAINER_TAGS = set(
    "article aside dialog div footer form header main menu nav section".split()
)
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = (CONTAINER_TAGS | HEADING_TAGS) | set(
    "address blockquote caption center dd details dl dt fieldset figcaption figure hgroup hr li ol"
    " p pre summary table tbody td tfoot th thead tr ul".split()
)
SIBLING_CLOSED_TAGS = set("dd dt li td th tr".split())

# Elements that contain code, media or controls rather than body text.
NON_TEXT_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title"
    " video".split()
)

# Tags, ARIA roles and class or id keywords that identify an element as boilerplate.
BOILERPLATE_TAGS = set("aside dialog footer menu nav".split())
BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
BOILERPLATE_KEYWORDS = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent"
    " cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pagination"
    " popup promo related replies share sidebar social sponsor sponsored subscribe widget".split()
)
# A class or id with one of these tokens describes a wrapper, e.g. "has-sidebar" or "tag-cookies".
WRAPPER_KEYWORDS = set("category has layout no tag with".split())

NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
NUMERIC_SUFFIX_PATTERN = re.compile(r"[-_][0-9]{3,}\b")
HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

# Visibility levels: extract all of an element's text, only its headings, or nothing.
SHOWN, HEADINGS_ONLY, LEFT_OUT = range(3)

# Strength of the boilerplate signal. Forms and class or id keyword matches are only hints, because
# such elements may also wrap an entire page.
UNMARKED, HINTED, DECLARED = range(3)


@dataclass
class Node:
    """A container. `style` lists its child labels in order; `parent` indexes the page's nodes."""

    key: int
    parent: int
    is_article: bool
    mark: int = UNMARKED
    has_title: bool = False
    has_titled_prose: bool = False
    style: list[str] = field(default_factory=list)


class TextBlock(NamedTuple):
    """A block of text with its node index and the number of characters inside links."""

    node: int
    text: str
    link_chars: int


class _Element(NamedTuple):
    tag: str
    node: int
    visibility: int


def fingerprint(text: str, seed: int = 0) -> int:
    """Return a 63-bit hash of `text`, which fits in a signed long column."""
    return xxh3_64_intdigest(text, seed) >> 1


def _attribute_tokens(attributes: dict[str, str]) -> set[str]:
    tokens = set()
    for name in f"{attributes.get('class', '')} {attributes.get('id', '')}".split():
        parts = {part.lower() for part in NAME_TOKEN_PATTERN.findall(name)}
        tokens |= set() if parts & WRAPPER_KEYWORDS else parts
    return tokens


class Outline(HTMLParser):
    """Parses a site's page into `nodes` (parents first) and `blocks`, tolerating malformed HTML."""

    def __init__(self, html: str, site: str) -> None:
        super().__init__()
        self.nodes = [Node(fingerprint(site), -1, False)]
        self.blocks: list[TextBlock] = []
        self._places: dict[tuple[int, str], int] = {}
        self._siblings: Counter[tuple[int, str]] = Counter()
        self._open = [_Element("", 0, SHOWN)]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0
        # HTMLParser raises on malformed "<![" sections, which browsers treat as comments.
        self.feed(html.replace("<![", "<! ["))
        self.close()
        self._end_block()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
            self.handle_endtag("p")
            if tag in SIBLING_CLOSED_TAGS and self._open[-1].tag == tag:
                self.handle_endtag(tag)
        if tag == "br":
            self._pieces.append(" ")
        if tag in VOID_TAGS or tag in ("html", "head", "body"):
            return
        _, node_index, visibility = self._open[-1]
        attributes = {name: value or "" for name, value in attrs}
        role = attributes.get("role", tag)
        mark = UNMARKED
        if role == "main":
            visibility = SHOWN
            self._unmark(node_index)
        elif visibility != LEFT_OUT:
            element_visibility, mark = self._appraise(tag, attributes)
            visibility = max(visibility, element_visibility)
        if tag in BLOCK_TAGS and visibility != LEFT_OUT:
            class_or_id = NUMERIC_SUFFIX_PATTERN.sub(
                "", attributes.get("class") or attributes.get("id", "")
            )
            label = f"{tag} {class_or_id} {mark}"
            self.nodes[node_index].style.append(label)
            if class_or_id or mark or tag in CONTAINER_TAGS:
                self._siblings[node_index, label] += tag in CONTAINER_TAGS
                label = f"{label} {self._siblings[node_index, label]}"
                node_index = self._child(
                    node_index, label, role in ("article", "main"), mark
                )
            self.nodes[node_index].has_title |= tag == "h1"
            self.nodes[node_index].has_titled_prose |= (
                tag == "p" and self.nodes[node_index].has_title
            )
        self._open.append(_Element(tag, node_index, visibility))
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        closed_tag = None if self._open_tags[tag] else tag
        while closed_tag != tag:
            if self._open[-1].tag in BLOCK_TAGS:
                if tag not in BLOCK_TAGS and tag not in NON_TEXT_TAGS:
                    return
                self._end_block()
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1

    def handle_data(self, data: str) -> None:
        visibility = self._open[-1].visibility
        if (
            visibility == SHOWN
            or visibility == HEADINGS_ONLY
            and self._within(*HEADING_TAGS)
        ):
            self._pieces.append(data)
            if self._open_tags["a"] and not self._open_tags["h1"]:
                self._link_chars += len(data)

    def _within(self, *tags: str) -> bool:
        return any(self._open_tags[tag] for tag in tags)

    def _appraise(self, tag: str, attributes: dict[str, str]) -> tuple[int, int]:
        """Return an element's (visibility, mark). Inline boilerplate has no node and is dropped."""
        is_hidden = "hidden" in attributes or HIDDEN_STYLE_PATTERN.search(
            attributes.get("style", "")
        )
        if tag in NON_TEXT_TAGS or is_hidden:
            return LEFT_OUT, UNMARKED
        tokens = set() if tag in HEADING_TAGS else _attribute_tokens(attributes)
        if tag in BOILERPLATE_TAGS or attributes.get("role") in BOILERPLATE_ROLES:
            mark = DECLARED
        elif tag == "form" or tokens & BOILERPLATE_KEYWORDS:
            mark = HINTED
        elif tag != "header" and "header" not in tokens:
            return SHOWN, UNMARKED
        elif self._within("article", "main"):
            return HEADINGS_ONLY, UNMARKED
        else:
            mark = DECLARED
        return SHOWN if tag in BLOCK_TAGS else LEFT_OUT, mark

    def _unmark(self, node_index: int) -> None:
        while node_index:
            self.nodes[node_index].mark, node_index = (
                UNMARKED,
                self.nodes[node_index].parent,
            )

    def _child(self, parent: int, label: str, is_article: bool, mark: int) -> int:
        node_index = self._places.setdefault((parent, label), len(self.nodes))
        if node_index == len(self.nodes):
            key = fingerprint(label, self.nodes[parent].key)
            self.nodes.append(Node(key, parent, is_article, mark))
        return node_index

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            self.blocks.append(
                TextBlock(self._open[-1].node, text, min(self._link_chars, len(text)))
            )
        self._pieces, self._link_chars = [], 0
