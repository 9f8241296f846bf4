"""Parse an HTML page into text blocks, each with its tag path."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# Void elements, inline elements, and elements ignored because their content is never prose.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr picture q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
# Elements with optional end tags: a sibling's start tag implicitly closes them within the given containers.
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
}
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"(?i)display\s*:\s*none|visibility\s*:\s*hidden")


@dataclass(eq=False)
class TagPath:
    """A path of block elements from the root, each with the tokens from its class, id and role attributes."""

    parent: TagPath | None
    tag: str
    names: tuple[str, ...]


@dataclass
class Block:
    """A whitespace-normalized text block, such as a paragraph, and the length of its link text."""

    path: TagPath
    text: str
    linked: int


@dataclass
class _OpenElement:
    tag: str
    path: TagPath
    silent: bool
    link: bool


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.paths = {None: TagPath(None, "", ())}
        self.blocks: list[Block] = []
        self._stack = [_OpenElement("", self.paths[None], False, False)]
        self._open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._linked = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS:
            self.handle_data(" " if tag in ("br", "hr") else "")
            return
        attributes = {name: value or "" for name, value in attrs}
        is_block = tag not in _INLINE_TAGS and tag not in _IGNORED_TAGS
        if not self._stack[-1].silent or self._stack[-1].tag not in _IGNORED_TAGS:
            self._end_implied(tag, is_block)
        parent = self._stack[-1]
        path = parent.path
        is_hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE.search(attributes.get("style", ""))
        )
        if is_block and not parent.silent:
            self.end_block()
            label = (
                " ".join(attributes.get(name, "") for name in ("class", "id", "role"))
                if attributes
                else ""
            )
            key = (path, tag, tuple(map(str.lower, _NAME_WORDS.findall(label))))
            path = self.paths.get(key) or self.paths.setdefault(key, TagPath(*key))
        in_link = parent.link or (tag == "a" and "href" in attributes)
        self._stack.append(
            _OpenElement(
                tag, path, parent.silent or is_hidden or tag in _IGNORED_TAGS, in_link
            )
        )
        self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        while self._open[tag]:
            if self._stack[-1].path is not self._stack[-2].path:
                self.end_block()
            closed_tag = self._stack.pop().tag
            self._open[closed_tag] -= 1
            if closed_tag == tag:
                break

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].silent:
            self._pieces.append(data)
            self._linked += len(data.strip()) if self._stack[-1].link else 0

    def end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(
                Block(self._stack[-1].path, text, min(self._linked, len(text)))
            )
        self._pieces, self._linked = [], 0

    def _end_implied(self, tag: str, is_block: bool) -> None:
        for tag_to_close in ("p", "head") if is_block else ("a",) * (tag == "a"):
            self.handle_endtag(tag_to_close)
        siblings, containers = _IMPLIED_END_TAGS.get(tag, ((), ()))
        if any(self._open[sibling] for sibling in siblings):
            nearest_tag = next(
                element.tag
                for element in reversed(self._stack)
                if element.tag in siblings | containers
            )
            if nearest_tag in siblings:
                self.handle_endtag(nearest_tag)


def parse_blocks(html: str) -> tuple[list[TagPath], list[Block]]:
    """Return tag paths (parents first) and visible blocks in document order. Malformed HTML is parsed best-effort."""
    parser = _BlockParser()
    # Browsers treat marked sections as comments, but some versions of HTMLParser fail on them.
    parser.feed(html.replace("<![", "<! ["))
    parser.close()
    parser.end_block()
    return list(parser.paths.values()), parser.blocks
