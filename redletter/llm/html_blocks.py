"""Parse an HTML page into text blocks, each with its tag path."""

import re
from collections import defaultdict
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Elements that structure prose, followed by the other block-level elements.
PROSE_TAGS = HEADINGS | frozenset(
    "p blockquote pre ul ol li dl dt dd table caption thead tbody tfoot tr th td figure "
    "figcaption hgroup".split()
)
_BLOCK_TAGS = PROSE_TAGS | frozenset(
    "address article aside center details dialog div fieldset footer form header legend main menu "
    "nav section summary".split()
)

# Void elements and page-level wrappers, which are never pushed onto the open element stack.
_SKIPPED_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr html head body".split()
)

# Elements whose content is not readable text.
_NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object select svg template video".split()
)

# Open elements that each start tag implicitly closes. Any block tag also closes an open <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Unterminated markup matches up to the end of the page, which keeps scanning linear.
_MARKUP = re.compile(
    r"""
    <(?: !--(?:-?>|.*?(?:--!?>|\Z))
       | (?P<raw>script|style|title|textarea)(?=[\s/>]) (?:[^>]*/>|.*?(?:</(?P=raw)[^>]*>?|\Z))
       | (?P<end>/?) (?P<tag>[a-z][^\s/>]*)
         (?P<attributes>(?:[^>=]+|=\s*(?:"[^"]*"?|'[^']*'?)?)*+) >?
       | [!?/][^>]*>?
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"?|'([^']*)'?|(\S*)))?""")
_NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
# These are too long for a code point, and the longest exceed Python's integer parsing limit.
_OVERSIZED_CHAR_REF = re.compile(r"&#[0-9]{100,};?")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False, slots=True)
class TagPath:
    """A path from the page root, shared by block elements with the same tag and name sequence.

    Attributes:
        parent: The parent path, or ``None`` for the root.
        tag: The last tag in the path.
        names: Words from that element's class, id and role attributes, excluding digits.
    """

    parent: "TagPath | None"
    tag: str
    names: frozenset[str]


class Block(NamedTuple):
    """Whitespace-normalised text between two block tags, with its link character count."""

    path: TagPath
    text: str
    link_chars: int


def parse_blocks(html: str) -> tuple[list[TagPath], list[Block]]:
    """Return tag paths (parents first) and blocks in document order. Tolerates malformed HTML."""
    parser = _BlockParser()
    position = 0
    for markup in _MARKUP.finditer(html):
        parser.add_text(html[position : markup.start()])
        position = markup.end()
        if markup["end"]:
            parser.end(markup["tag"].lower())
        elif markup["tag"]:
            parser.start(markup["tag"].lower(), markup["attributes"])
    parser.add_text(html[position:])
    parser.end_block()
    return [parser.root, *parser.paths.values()], parser.blocks


class _Element(NamedTuple):
    tag: str
    path: TagPath
    block_depth: int
    silent: bool
    linked: bool


class _BlockParser:
    def __init__(self):
        self.root = TagPath(None, "body", frozenset())
        self.paths: dict[tuple, TagPath] = {}
        self.blocks: list[Block] = []
        self._open = [_Element("body", self.root, 0, silent=False, linked=False)]
        self._depths_by_tag = defaultdict(list)
        self._pieces: list[str] = []
        self._link_chars = 0

    def start(self, tag: str, attribute_text: str) -> None:
        if tag in _SKIPPED_TAGS or (
            tag in _NON_TEXT_TAGS and attribute_text.endswith("/")
        ):
            self._handle_break(tag)
            return
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self.end_block()
            tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
            while (
                enclosing_tag := self._open[-1].path.tag
            ) == "p" or enclosing_tag in tags_to_close:
                self._close(self._open[-1].block_depth)

        _, path, block_depth, skip_text, in_link = self._open[-1]
        attributes = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE.findall(attribute_text)
        }
        if is_block:
            path = self._path_below(path, tag, attributes)
            block_depth = len(self._open)
        skip_text = skip_text or tag in _NON_TEXT_TAGS or _is_hidden(attributes)
        in_link = in_link or (tag == "a" and "href" in attributes)
        self._depths_by_tag[tag].append(len(self._open))
        self._open.append(_Element(tag, path, block_depth, skip_text, in_link))

    def end(self, tag: str) -> None:
        depths = self._depths_by_tag.get(tag)
        if not depths:
            self._handle_break(tag)
        elif (
            tag in _BLOCK_TAGS
            or tag in _NON_TEXT_TAGS
            or depths[-1] > self._open[-1].block_depth
        ):
            self._close(depths[-1])

    def add_text(self, data: str) -> None:
        element = self._open[-1]
        if data and not element.silent:
            self._pieces.append(unescape(_OVERSIZED_CHAR_REF.sub("\ufffd", data)))
            if element.linked:
                self._link_chars += len(self._pieces[-1].strip())

    def _handle_break(self, tag: str) -> None:
        if tag == "br":
            self.add_text(" ")
        elif tag in ("hr", "p"):
            self.end_block()

    def _path_below(
        self, parent: TagPath, tag: str, attributes: dict[str, str]
    ) -> TagPath:
        label = " ".join(
            attributes[name] for name in ("class", "id", "role") if name in attributes
        )
        key = (parent, tag, frozenset(map(str.lower, _NAME_WORD.findall(label))))
        if key not in self.paths:
            self.paths[key] = TagPath(*key)
        return self.paths[key]

    def _close(self, depth: int) -> None:
        if depth <= self._open[-1].block_depth:
            self.end_block()
        while len(self._open) > depth:
            self._depths_by_tag[self._open.pop().tag].pop()

    def end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(
                Block(self._open[-1].path, text, min(self._link_chars, len(text)))
            )
        self._pieces, self._link_chars = [], 0


def _is_hidden(attributes: dict[str, str]) -> bool:
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or ("style" in attributes and bool(_HIDDEN_STYLE.search(attributes["style"])))
    )
