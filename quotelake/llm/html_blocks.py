"""Parse a page's visible text into blocks, each linked to its element in the DOM tree."""

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import Self

BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary "
    "table tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements that contain code, metadata, controls or fallback content rather than readable text.
IGNORED_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg template "
    "textarea title video".split()
)

# Elements with optional end tags: start tag -> (open tags it implicitly closes, ancestor tags that limit the scope).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
    "a": ({"a"}, set()),
}
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop")


@dataclass(eq=False)
class Element:
    """A node in the page's DOM tree."""

    tag: str
    names: str = ""
    """Space-separated values of the ``class``, ``id``, ``role`` and ``itemprop`` attributes."""
    parent: Self | None = None
    depth: int = 0
    silent: bool = False
    in_link: bool = False
    container: Self | None = None
    """The nearest enclosing block-level element, which may be this element itself."""


@dataclass
class Block:
    """The text between two block boundaries, with whitespace collapsed and trimmed."""

    text: str
    link_share: float
    element: Element


def parse_blocks(html: str) -> tuple[list[Element], list[Block]]:
    """Parse HTML into elements (parents before children) and text blocks, tolerating malformed markup."""
    parser = _BlockParser()
    # Browsers treat a marked section as a comment, but some versions of HTMLParser reject it.
    parser.feed(html.replace("<![", "<! ["))
    parser.close()
    parser.end_block()
    return parser.elements, parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        root = Element("html")
        root.container = root
        self.elements, self.blocks = [root], []
        self._stack = [root]
        # Index the depths of open elements by tag to avoid scanning the stack.
        self._open: defaultdict[str, list[int]] = defaultdict(list)
        self._pieces: list[str] = []
        self._link_length = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag in BLOCK_TAGS
        if is_block and not self._in_silent_inline():
            self.end_block()
            if tag != "br" and self._open["p"]:
                self.handle_endtag("p")
        if tag in _IMPLIED_END_TAGS:
            self._end_implied(*_IMPLIED_END_TAGS[tag])
        if tag in VOID_TAGS:
            return

        parent = self._stack[-1]
        element = Element(
            tag,
            "",
            parent,
            parent.depth + 1,
            parent.silent or tag in IGNORED_TAGS,
            parent.in_link,
        )
        element.container = element if is_block else parent.container
        if attrs:
            attributes = {name: value or "" for name, value in attrs}
            element.names = " ".join(
                attributes[name] for name in _NAMING_ATTRIBUTES if name in attributes
            )
            element.in_link |= tag == "a" and "href" in attributes
            element.silent |= tag not in ("html", "body") and (
                "hidden" in attributes
                or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
            )
        self.elements.append(element)
        self._stack.append(element)
        self._open[tag].append(element.depth)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS and not self._in_silent_inline():
            self.end_block()
        if not self._open[tag]:
            return
        container = self._stack[-1].container
        if (
            tag not in BLOCK_TAGS
            and tag not in IGNORED_TAGS
            and container.depth > self._depth([tag])
        ):
            # An inline end tag may close a nested paragraph, but no other block element.
            if container.tag != "p" or container.parent.container.depth > self._depth(
                [tag]
            ):
                return
            self.end_block()
        while True:
            element = self._stack.pop()
            self._open[element.tag].pop()
            if element.tag == tag:
                return

    def handle_data(self, data: str) -> None:
        element = self._stack[-1]
        if not element.silent:
            self._pieces.append(data)
            if element.in_link:
                self._link_length += len(" ".join(data.split()))

    def end_block(self) -> None:
        """Flush the buffered text into a block."""
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(
                    Block(
                        text,
                        min(1.0, self._link_length / len(text)),
                        self._stack[-1].container,
                    )
                )
            self._pieces, self._link_length = [], 0

    def _in_silent_inline(self) -> bool:
        """Return whether the parser is inside an ignored element (e.g. a button), where tags do not split blocks."""
        return self._stack[-1].silent and any(self._open[tag] for tag in IGNORED_TAGS)

    def _depth(self, tags: Iterable[str]) -> int:
        """Return the depth of the innermost open element matching any of ``tags``, or 0 if there is none."""
        return max((self._open[tag][-1] for tag in tags if self._open[tag]), default=0)

    def _end_implied(self, tags_to_close: set[str], scope_tags: set[str]) -> None:
        if (depth := self._depth(tags_to_close)) and depth > self._depth(scope_tags):
            self.handle_endtag(self._stack[depth].tag)
