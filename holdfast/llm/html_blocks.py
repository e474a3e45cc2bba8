"""Lenient HTML parser that splits a page into text blocks annotated with their tag paths."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from typing import NamedTuple

# Standard HTML elements, grouped by how the parser handles them.
_RAW_TEXT_TAGS = frozenset(
    "script style title textarea iframe noembed noframes noscript xmp".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark nobr picture q rp rt ruby s samp small"
    " span strike strong sub sup time tt u var".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | frozenset(
    "blockquote caption dd dl dt figcaption figure hgroup li ol p pre table tbody td tfoot th thead tr ul".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer label menu nav object select svg template video".split()
)

# Maps each start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead", "tbody"},
    "a": {"a"},
}

# Keywords in a class, id or role that indicate boilerplate or content. "comment" and "search" do not exclude inline
# elements, where they denote source code comments and search hits.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent"
    " contentinfo cookie cookies copyright dialog disqus foot footer gdpr login masthead menu modal nav navbar"
    " navigation newsletter notice pager pagination popup promo recommended related replies reply search share sharing"
    " sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
_EXCLUSION_WORDS = _BOILERPLATE_WORDS - {"comment", "search"} | {"hidden"}
_CONTENT_WORDS = frozenset("article content entry main post story".split())

# Blocks with a link density above this threshold get an `a` element appended to their path.
_LINK_DENSITY_THRESHOLD = 0.6

_MARKUP = re.compile(
    r"""<(?:(/?)([A-Za-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?|!--(?:-?>|.*?(?:-->|\Z))|[!?/][^>]*>?)""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_STATE_CLASS = re.compile(r"\b(?:has|with|no|is|tag|category)[-_]\S*")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_OVERLONG_REFERENCE = re.compile(r"&#([0-9]{9,})")


@dataclass(eq=False)
class TagPath:
    """The tags and class keywords from the root to an element containing blocks. Equivalent elements share a path.

    `box` is the nearest container (non-prose) path. `is_furniture` flags boilerplate identified by an element's tag,
    and `suspect` is the nearest path whose class, id or role suggests boilerplate.
    """

    tag: str = ""
    parent: TagPath | None = None
    is_furniture: bool = False
    in_form: bool = False
    in_content: bool = False
    article: TagPath | None = None
    suspect: TagPath | None = None
    children: dict = field(default_factory=dict)

    def __post_init__(self):
        self.box = (
            self.parent.box if self.tag in _PROSE_TAGS or self.tag == "a" else self
        )

    def child(
        self, tag: str, words: frozenset[str] = frozenset(), number: int = 0
    ) -> TagPath:
        """Get or create a child path. `number` distinguishes otherwise identical siblings."""
        if (tag, words, number) not in self.children:
            is_content = tag in ("article", "main") or not _CONTENT_WORDS.isdisjoint(
                words
            )
            in_content = self.in_content or is_content
            is_header = tag == "header" or "header" in words
            is_boilerplate = (
                self.is_furniture
                or tag in _BOILERPLATE_TAGS
                or "hidden" in words
                or (is_header and not in_content)
            )
            path = TagPath(
                tag, self, is_boilerplate, self.in_form or tag == "form", in_content
            )
            path.article = path if tag == "article" else self.article
            path.suspect = (
                path
                if tag not in _HEADING_TAGS and not _BOILERPLATE_WORDS.isdisjoint(words)
                else self.suspect
            )
            self.children[tag, words, number] = path
        return self.children[tag, words, number]


class Block(NamedTuple):
    """Text between block-level tags, with character references decoded and whitespace collapsed."""

    path: TagPath
    text: str
    linked_chars: int


def parse_blocks(page: str) -> list[Block]:
    """Return a page's non-empty blocks in order, skipping scripts, styles and comments. Runs in linear time."""
    parser, pos = _BlockParser(), 0
    while match := _MARKUP.search(page, pos):
        if match.start() > pos:
            parser.add_text(page[pos : match.start()])
        pos = match.end()
        closing_slash, name, attributes = match.groups()
        if not name:
            continue
        tag = name.lower()
        if closing_slash:
            parser.close(tag)
        elif tag in _RAW_TEXT_TAGS:
            pos = (
                pos
                if attributes.endswith("/")
                else _RAW_TEXT_ENDS[tag].search(page, pos).start()
            )
        elif tag not in ("html", "head", "body"):
            parser.open(tag, attributes)
    parser.add_text(page[pos:])
    parser.end_block()
    return parser.blocks


@dataclass(slots=True)
class _OpenElement:
    """An open element. `block` is the stack index of the nearest block-level element."""

    tag: str
    path: TagPath
    block: int
    is_link: bool = False
    is_mute: bool = False
    may_be_region: bool = False
    has_prose: bool = False


class _BlockParser:
    def __init__(self):
        self.blocks: list[Block] = []
        self._stack = [_OpenElement("", TagPath(), 0)]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._linked_chars = 0

    def add_text(self, raw_text: str) -> None:
        top = self._stack[-1]
        if not top.is_mute:
            self._pieces.append(
                _unescape_html(raw_text) if "&" in raw_text else raw_text
            )
            self._linked_chars += top.is_link and len(self._pieces[-1].strip())

    def end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                path = self._block().path
                linked_chars = min(self._linked_chars, len(text))
                self.blocks.append(
                    Block(
                        (
                            path.child("a")
                            if linked_chars > _LINK_DENSITY_THRESHOLD * len(text)
                            else path
                        ),
                        text,
                        linked_chars,
                    )
                )
            self._pieces, self._linked_chars = [], 0

    def open(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self.add_text(" ")
        elif tag == "hr":
            self.end_block()
        elif tag in _INLINE_TAGS or tag in ("button", "label", "select", "svg"):
            self._open_inline(tag, attributes)
        elif tag not in _VOID_TAGS:
            self._open_block(tag, attributes)

    def close(self, tag: str) -> None:
        if tag == "br":
            self.add_text(" ")
        elif self._open_tags[tag]:
            while self._pop() != tag:
                pass
        elif tag == "p":
            self.end_block()

    def _open_inline(self, tag: str, attributes: str) -> None:
        if tag == "svg" and attributes.endswith("/"):
            return
        if self._stack[-1].tag in _IMPLIED_END_TAGS.get(tag, ()):
            self._pop()
        top = self._stack[-1]
        is_link = top.is_link or (tag == "a" and "href" in attributes.lower())
        skip_text = (
            top.is_mute
            or tag in _BOILERPLATE_TAGS
            or not _EXCLUSION_WORDS.isdisjoint(_extract_attribute_words(attributes))
        )
        self._push(_OpenElement(tag, top.path, top.block, is_link, skip_text))

    def _open_block(self, tag: str, attributes: str) -> None:
        self.end_block()
        while (
            enclosing_tag := self._block().tag
        ) == "p" or enclosing_tag in _IMPLIED_END_TAGS.get(tag, ()):
            self.close(enclosing_tag)
        top = self._stack[-1]
        parent = self._block()
        words = _extract_attribute_words(attributes)
        if parent.may_be_region:
            # Number anonymous layout containers, which would otherwise all share one path.
            grandparent = parent.path.parent
            parent.path, parent.may_be_region = (
                grandparent.child("div", number=1 + len(grandparent.children)),
                False,
            )
        parent.has_prose |= tag == "p" or tag in _HEADING_TAGS
        may_be_region = tag in ("div", "td") and not (
            words or parent.has_prose or parent.path.in_content
        )
        self._push(
            _OpenElement(
                tag,
                parent.path.child(tag, words),
                len(self._stack),
                top.is_link,
                top.is_mute,
                may_be_region,
            )
        )

    def _block(self) -> _OpenElement:
        return self._stack[self._stack[-1].block]

    def _push(self, element: _OpenElement) -> None:
        self._stack.append(element)
        self._open_tags[element.tag] += 1

    def _pop(self) -> str:
        if self._stack[-1].block == len(self._stack) - 1:
            self.end_block()
        tag = self._stack.pop().tag
        self._open_tags[tag] -= 1
        return tag


def _extract_attribute_words(attributes: str) -> frozenset[str]:
    """Return an element's class names, the words in its class, id and role, and `hidden` if it is not visible."""
    words = []
    for name, value in _ATTRIBUTE.findall(attributes):
        name = name.lower()
        if name in ("class", "id", "role"):
            words += _NAME_WORD.findall(
                _STATE_CLASS.sub("", value).replace("-hidden", "")
            )
            words += value.strip("\"'").split() if name == "class" else []
        elif name == "hidden" or (name == "style" and _INVISIBLE.search(value)):
            words.append("hidden")
    return frozenset(map(str.lower, words))


def _unescape_html(raw_text: str) -> str:
    """Decode character references, first shortening overlong numeric ones to stay within Python's int digit limit."""
    return html.unescape(
        _OVERLONG_REFERENCE.sub(
            lambda match: f"&#0{match[1].lstrip('0')[:8]}", raw_text
        )
    )
