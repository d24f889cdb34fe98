"""Parse HTML into a tree of block elements with text blocks as leaves. Malformed markup is tolerated."""

import re
from functools import cache, partial
from html import unescape

TEXT = "#text"

# Elements that start a new text block. All others are treated as inline formatting.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre section summary table tbody "
    "td tfoot th thead tr ul".split()
)
_BREAK_TAGS = frozenset(("br", "hr"))
_HEADING_TAGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
# Elements whose content is not page text. Raw text elements contain no markup either; embedded elements can nest.
_RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
_EMBEDDED_TAGS = frozenset(
    "audio canvas datalist object select svg template video".split()
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?", re.IGNORECASE)
    for tag in _RAW_TEXT_TAGS
}
# Inline elements whose attributes may hide their text or describe its purpose.
_INLINE_TAGS = frozenset("a b em font i ins label small span strong sub sup".split())
# The open elements that each start tag implicitly closes, in addition to a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Elements nested deeper than this only act as block separators, which preserves their text and bounds recursion depth.
_MAX_DEPTH = 100

_MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+>?)",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_RELEVANT_ATTRIBUTE_PATTERN = re.compile("class|hidden|role|style", re.IGNORECASE)
# A slash at the end of an unquoted value belongs to that value.
_SELF_CLOSING_PATTERN = re.compile(r"""(?<![^\s"'])/\Z""")
# No code point has this many digits, and Python raises an error when parsing very long integers.
_OVERLONG_REFERENCE_PATTERN = re.compile(r"&#[0-9]{100,};?")


class Node:
    """An element with children, or a leaf with `text`. `linked` is the number of text characters inside links."""

    def __init__(
        self, tag: str, attributes: dict[str, str], text: str = "", link_chars: int = 0
    ):
        self.tag = tag
        self.attributes = attributes
        self.text = text
        self.linked = link_chars
        self.children: list[Node] = []


def is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or "display:none" in "".join(
        attributes.get("style", "").lower().split()
    )


def _parse_attributes(source: str) -> dict[str, str]:
    return {
        name.lower(): "".join(values)
        for name, *values in _ATTRIBUTE_PATTERN.findall(source)
    }


def _find_element_ends(html: str, tag: str) -> dict[int, int]:
    """Map the start offset of each `tag` element to its end offset. Unclosed elements are omitted."""
    end_offsets, open_offsets = {}, []
    for match in re.finditer(rf"<(/?){tag}(?=[\s/>])([^>]*+)>?", html, re.IGNORECASE):
        closing, attributes = match.groups()
        if closing and open_offsets:
            end_offsets[open_offsets.pop()] = match.end()
        elif not closing and not _SELF_CLOSING_PATTERN.search(attributes):
            open_offsets.append(match.start())
    return end_offsets


class _TreeBuilder:
    def __init__(self):
        self.open = [Node("html", {})]
        self._pieces = []
        self._linked = 0
        self._in_link = False
        self._too_deep = 0
        self._cover, self._cover_end = {}, 0

    def add_text(self, raw: str, start: int) -> None:
        text = (
            unescape(_OVERLONG_REFERENCE_PATTERN.sub("\N{REPLACEMENT CHARACTER}", raw))
            if "&" in raw
            else raw
        )
        visible_chars = len(text.strip())
        if visible_chars or self._pieces:
            self._pieces.append(text)
        if visible_chars and start >= self._cover_end:
            self._cover = {}
        self._linked += visible_chars if self._in_link else 0

    def add_phrase(self, attributes: dict[str, str], end: int) -> None:
        """Record an inline element. A block inherits its attributes if it wraps all of the block's text."""
        if not self._pieces and end > self._cover_end:
            self._cover, self._cover_end = attributes, end

    def end_block(self) -> None:
        if self._pieces:
            text = " ".join("".join(self._pieces).split())
            self.open[-1].children.append(
                Node(TEXT, self._cover, text, min(self._linked, len(text)))
            )
            self._pieces, self._linked, self._cover, self._cover_end = [], 0, {}, 0

    def _start(self, tag: str, attributes: str) -> None:
        while self.open[-1].tag == "p" or self.open[-1].tag in _IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self.open.pop()
        if len(self.open) > _MAX_DEPTH:
            self._too_deep += 1
            return
        self.open[-1].children.append(node := Node(tag, _parse_attributes(attributes)))
        self.open.append(node)

    def _end(self, tag: str) -> None:
        self._in_link = False
        if self._too_deep:
            self._too_deep -= 1
            return
        matching_tags = _HEADING_TAGS if tag in _HEADING_TAGS else (tag,)
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag in matching_tags:
                del self.open[depth:]
                return

    def add_tag(self, is_closing: bool, tag: str, attributes: str) -> None:
        if tag == "a":
            self._in_link = not is_closing and "href" in attributes.lower()
        elif tag in _BREAK_TAGS:
            self.end_block()
        elif tag in _BLOCK_TAGS:
            self.end_block()
            if is_closing:
                self._end(tag)
            else:
                self._start(tag, attributes)


def parse(html: str) -> Node:
    """Parse a page and return its root node, decoding character references and collapsing whitespace in each block.

    Scripts, styles, embedded media and hidden inline elements are skipped. An unclosed script or style runs to the end
    of the page, as in a browser. An unclosed media or inline element is treated as empty so that no text is lost.
    """
    builder = _TreeBuilder()
    pos = int(html.startswith("\N{BYTE ORDER MARK}"))
    get_end_offsets = cache(partial(_find_element_ends, html))
    while match := _MARKUP_PATTERN.search(html, pos):
        if match.start() > pos:
            builder.add_text(html[pos : match.start()], pos)
        pos, (closing, tag, attributes) = match.end(), match.groups("")
        tag = tag.lower()
        if tag in _RAW_TEXT_END_PATTERNS:
            if not closing and not _SELF_CLOSING_PATTERN.search(attributes):
                end_match = _RAW_TEXT_END_PATTERNS[tag].search(html, pos)
                pos = end_match.end() if end_match else len(html)
            continue
        inline_attrs = (
            _parse_attributes(attributes)
            if tag in _INLINE_TAGS and _RELEVANT_ATTRIBUTE_PATTERN.search(attributes)
            else {}
        )
        if tag in _EMBEDDED_TAGS or (inline_attrs and is_hidden(inline_attrs)):
            pos = max(pos, get_end_offsets(tag).get(match.start(), pos))
            continue
        if inline_attrs:
            builder.add_phrase(
                inline_attrs, get_end_offsets(tag).get(match.start(), pos)
            )
        builder.add_tag(bool(closing), tag, attributes)
    builder.add_text(html[pos:], pos)
    builder.end_block()
    return builder.open[0]
