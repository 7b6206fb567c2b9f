"""Tokenize a web page into a flat sequence of block element starts, block element ends and text blocks."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

# Matches comments, raw-text elements, tags and declarations. Any of them may be truncated at the end of the page.
_MARKUP = re.compile(
    r"<(?:!--(?:-?>|.*?(?:--!?>|\Z))"
    r"|(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\b[^>]*+>|\Z)"
    r"""|(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)"""
    r"|[!?/][^>]*+(?:>|\Z))",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)

# HTML void elements, elements that structure body text, and the remaining block-level elements.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
TEXT_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 hgroup pre blockquote address ul ol li dl dt dd figure figcaption details summary "
    "table caption thead tbody tfoot tr th".split()
)
_BLOCK_TAGS = TEXT_TAGS | frozenset(
    "body main article section div center td header footer nav aside menu dialog form fieldset".split()
)
# Maps an open element's tag to the start tags that implicitly close it.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS,
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

# Tags, and keywords in a class, id or role attribute, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "nav aside header footer menu dialog form button select label svg template".split()
)
_BOILERPLATE_WORDS = re.compile(
    r"\b(?:ads?|adsbygoogle|advert\w*|banner|sponsor\w*|promo\w*|nav|navbar|navigation|menu\w*|breadcrumbs?|pagination"
    r"|pager|toolbar|topbar|header|masthead|footer|contentinfo|copyright|sidebar|aside|complementary|widgets?|related"
    r"|share|sharing|social|cookies?|consent|gdpr|notices?|alert|modal|popup|dialog|newsletter|subscribe|signup|login"
    r"|search|comments?|reply|replies|discussion)\b"
)
# Class name modifiers that describe an element's state or topic rather than its purpose: "has-comments", "tag-search".
_QUALIFIERS = re.compile(
    r"(?i)(?<![a-z])(?:has|with|without|no|tag|category)[-_]\S*+|(?<!\S)\S+-(?:open|enabled)\b"
)
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


@dataclass(eq=False, slots=True)
class Element:
    """A block element. ``role`` is the id of its path of tags and labels; ``start`` and ``end`` are token positions."""

    tag: str
    label: str
    role: int
    parent: Element | None
    is_furniture: bool
    start: int
    end: int = 0


class Block(NamedTuple):
    """A text block with its token position and the number of characters inside links."""

    position: int
    element: Element
    text: str
    link_chars: int

    @property
    def is_link(self) -> bool:
        return 2 * self.link_chars > len(self.text)

    @property
    def is_heading(self) -> bool:
        return self.element.tag in ("h1", "h2", "h3", "h4", "h5", "h6")


@dataclass
class Page:
    """A tokenized page. Pages from the same reader share token ids. Elements and blocks are in document order."""

    tokens: list[int] = field(default_factory=list)
    elements: list[Element] = field(default_factory=list)
    blocks: list[Block] = field(default_factory=list)


class _OpenElement(NamedTuple):
    tag: str
    block: Element
    is_muted: bool


def is_text_token(token: int) -> bool:
    """Check for a text token, which is negative. Elements start with ``2 * role`` and end with ``2 * role + 1``."""
    return token < 0


class PageReader:
    """A tokenizer that tolerates malformed HTML. Identical markup at different paths gets distinct roles and tokens."""

    def __init__(self) -> None:
        self._numbers: dict[tuple, int] = {}
        self._descriptions: dict[tuple[str, str], tuple[str, bool, bool]] = {}

    def read(self, html: str) -> Page:
        """Tokenize a page, decoding HTML entities and collapsing whitespace within each block."""
        page = Page([0], [Element("html", "", 0, None, False, 0)])
        stack = [_OpenElement("", page.elements[0], False)]
        open_tags = Counter()
        text_parts: list[str] = []
        link_parts: list[str] = []

        def flush_block() -> None:
            if text := " ".join("".join(text_parts).split()):
                link_chars = len(" ".join("".join(link_parts).split()))
                page.blocks.append(
                    Block(len(page.tokens), stack[-1].block, text, link_chars)
                )
                page.tokens.append(-self._number(stack[-1].block.role, text))
            text_parts.clear()
            link_parts.clear()

        def close_element(tag: str) -> None:
            closed_tag = None
            while closed_tag != tag:
                closed_tag, element, _ = stack[-1]
                if closed_tag in _BLOCK_TAGS or not closed_tag:
                    flush_block()
                    element.end = len(page.tokens)
                    page.tokens.append(2 * element.role + 1)
                open_tags[stack.pop().tag] -= 1

        def open_element(tag: str, attributes: str) -> None:
            while tag in _IMPLICITLY_CLOSED_BY.get(stack[-1].block.tag, ()):
                close_element(stack[-1].block.tag)
            label, is_boilerplate, is_hidden = self._describe(tag, attributes)
            # In a code block, a class such as "comment" is only syntax highlighting.
            is_boilerplate &= not (
                tag == "span" and (open_tags["pre"] or open_tags["code"])
            )
            _, block, skip_text = stack[-1]
            if tag in _BLOCK_TAGS:
                flush_block()
                block = Element(
                    tag,
                    label,
                    self._number(block.role, tag, label),
                    block,
                    is_boilerplate,
                    len(page.tokens),
                )
                page.elements.append(block)
                page.tokens.append(2 * block.role)
            stack.append(
                _OpenElement(
                    tag,
                    block,
                    skip_text
                    or is_hidden
                    or (is_boilerplate and tag not in _BLOCK_TAGS),
                )
            )
            open_tags[tag] += 1

        pieces = iter([*_MARKUP.split(html), None, None, None, None])
        for text, _, slash, tag, attributes in zip(*[pieces] * 5):
            if text and not stack[-1].is_muted:
                text_parts.append(_decode_entities(text))
                if open_tags["a"]:
                    link_parts.append(text_parts[-1])
            tag = tag and tag.lower()
            if not tag:
                continue
            if slash and open_tags[tag]:
                close_element(tag)
            elif tag in ("br", "hr") or (slash and tag == "p"):
                flush_block()
            elif (
                not slash
                and tag not in _VOID_TAGS
                and (tag in _BLOCK_TAGS or tag == "a" or attributes[-1:] != "/")
            ):
                open_element(tag, attributes)
        close_element("")
        return page

    def _number(self, *key) -> int:
        return self._numbers.setdefault(key, len(self._numbers) + 1)

    def _describe(self, tag: str, attributes: str) -> tuple[str, bool, bool]:
        """Return an element's label, whether its label or tag marks it as boilerplate, and whether it is hidden."""
        if (tag, attributes) not in self._descriptions:
            values = {
                name.lower(): "".join(value)
                for name, *value in _ATTRIBUTE.findall(attributes)
            }
            names = " ".join(values.get(name, "") for name in ("class", "id", "role"))
            label = _normalize_names(names)
            base_label = _normalize_names(_QUALIFIERS.sub(" ", names))
            # A heading's id usually repeats its text and says nothing about its purpose.
            has_keyword = not re.fullmatch(
                r"h\d|body|main|html", tag
            ) and _BOILERPLATE_WORDS.search(base_label)
            is_hidden = "hidden" in values or _HIDING_STYLE.search(
                values.get("style", "").lower()
            )
            self._descriptions[tag, attributes] = (
                label,
                bool(tag in _BOILERPLATE_TAGS or has_keyword),
                bool(is_hidden),
            )
        return self._descriptions[tag, attributes]


def _normalize_names(names: str) -> str:
    return " ".join(re.findall(r"[A-Z]?[a-z]+|[A-Z]+", names)).lower()


def _decode_entities(text: str) -> str:
    """Decode HTML entities. Numeric references too long to be a code point become the replacement character."""
    return unescape(re.sub(r"&#\d{100,};?", "�", text)) if "&" in text else text
