"""Tokenize HTML, including malformed markup, into a balanced stream of block tags and text slots.

Inline tags are stripped and their text is kept. Comments, scripts, icons, buttons and similar elements are dropped.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

TEXT_LABEL = "#text"

# Tags are matched at any depth. To keep shapes shallow enough for recursive traversal, a container between the outer
# and inner levels is flattened into its parent, unless it adds a new boilerplate or article marker.
_OUTER_LEVELS, _INNER_LEVELS = 60, 16

# Tags, and words in class, id and role attributes, that commonly mark the boilerplate around an article.
BOILERPLATE_TAGS = frozenset(
    "aside dialog fieldset footer form header menu nav".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies copyright disclaimer discussion disqus foot footer gdpr header hidden login masthead "
    "menu modal nav navbar navigation newsletter notice pager pagination popup promo recommended related replies "
    "reply respond search share sharing side sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)

# Words that only describe a position or container, as in "ad-slot". Any other word can change the meaning of a name,
# as in "binary-search" or "has-sidebar".
_LAYOUT_WORDS = frozenset(
    "area article bar block body bottom box button buttons container entry form icons inline inner item items left "
    "links list main page panel post posts primary right section site slot thread top unit user wrap wrapper".split()
)

# Section ids are usually derived from the heading, and any of these can be a legitimate section topic.
_TOPIC_WORDS = frozenset(
    "consent cookies copyright discussion login menu navigation search sharing social".split()
)

# Added to a label if the element is hidden or one of its names, taken as a whole, identifies it as boilerplate.
_BOILERPLATE_MARKER = "!"

# An element containing one of these may wrap the whole article, even if it is marked as boilerplate.
LANDMARK_TAGS = frozenset({"h1", "main"})
_MARKERS = (
    BOILERPLATE_TAGS
    | BOILERPLATE_WORDS
    | LANDMARK_TAGS
    | {"article", _BOILERPLATE_MARKER}
)

# HTML elements that contain prose, followed by the remaining block-level elements.
PROSE_TAGS = frozenset(
    "blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre ul".split()
)
_BLOCK_TAGS = PROSE_TAGS | frozenset(
    "address article aside center details dialog div fieldset footer form header hgroup main menu nav section summary "
    "table tbody td tfoot th thead tr".split()
)
_BREAK_TAGS = frozenset({"body", "br", "head", "hr", "html"})
HEADING_TAGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})

# These are titles within the content, so a name such as "header" does not make them boilerplate.
TITLE_TAGS = HEADING_TAGS | {"caption", "th", "thead"}

# Inline elements whose content is not part of the page text.
_EMBEDDED_TAGS = frozenset(
    "audio button canvas object select svg template video".split()
)

# Maps a start tag to the elements it implicitly closes when they are innermost, just as it closes an open <p>.
_IMPLIED_END_TAGS = {
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "li": {"li"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_MARKUP_PATTERN = re.compile(
    r"""(<(?: !--(?:-?>|.*?(?:-->|\Z))
            | (script|style|title|textarea|noscript|iframe)(?=[\s/>])(?:[^>]*+(?<=/)>|.*?(?:</\2[^>]*+>?|\Z))
            | /?[a-z](?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+>?
            | [!?/][^>]*+>? ))""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_TAG_NAME_PATTERN = re.compile(r"<(/?)([a-z][^\s/>]*)", re.IGNORECASE)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/>]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|[^\s>]*+))?"""
)
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERSIZED_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,};?")


class ParsedPage(NamedTuple):
    """``shape`` is nested ``[label, children, repeated]`` JSON; identical adjacent siblings become one repeated child.

    ``slots`` lists the indices into ``blocks`` for each text slot of the shape, in order. ``linked`` is the number of
    link text characters in each block.
    """

    shape: str
    slots: list[list[int]]
    blocks: list[str]
    linked: list[int]


@dataclass
class _Element:
    """``start`` is its first child's index among the closed nodes; ``marks`` are markers seen below the outer levels.

    An embedded element saves the enclosing text block in ``interrupted`` as (text, link character count, block index).
    """

    tag: str
    label: str
    start: int = 0
    marks: frozenset[str] = frozenset()
    height: int = 0
    has_landmark: bool = False
    first_tag: str = ""
    interrupted: tuple[str, int, int] | None = None
    children: list[str] = field(default_factory=list)
    repeats: list[int] = field(default_factory=list)
    slots: list[list[int]] = field(default_factory=list)

    def add(self, tag: str, child: str, slots: list[list[int]]) -> None:
        if self.children and self.children[-1] == child:
            self.repeats[-1] = 1
            for existing_slot, new_slot in zip(reversed(self.slots), reversed(slots)):
                existing_slot += new_slot
        else:
            self.first_tag = self.first_tag or tag
            self.children.append(child)
            self.repeats.append(0)
            self.slots += slots

    def shape(self) -> str:
        """Serialize the label and children. An unnamed div is distinguished from siblings by its first child's tag."""
        label = f"div >{self.first_tag}" if self.label == "div" else self.label
        return f'"{label}",[{",".join([f"[{child},{repeat}]" for child, repeat in zip(self.children, self.repeats)])}]'


def is_boilerplate(words: Sequence[str]) -> bool:
    """Return whether a label's words explicitly mark the element as boilerplate."""
    return words[0] in BOILERPLATE_TAGS or _BOILERPLATE_MARKER in words


def has_boilerplate_hint(words: Sequence[str]) -> bool:
    """Return whether any part of the element's names suggests boilerplate. This alone is not conclusive."""
    return words[0] not in (
        "article",
        "main",
        *TITLE_TAGS,
    ) and not BOILERPLATE_WORDS.isdisjoint(words)


def read_page(markup: str) -> ParsedPage:
    """Tokenize a whole page. In each block, character references are decoded and whitespace is collapsed and trimmed."""
    stack, blocks, link_chars = [_Element("", "body")], [], []
    text_buffer, buffered_link_chars, in_link, token_cache = [], 0, False, {}
    children, open_tags = [], Counter()

    def add_text_slot(block_indices: list[int]) -> None:
        children.append((TEXT_LABEL, f'"{TEXT_LABEL}",[]', [block_indices]))

    def flush_block() -> None:
        nonlocal buffered_link_chars
        if block := " ".join("".join(text_buffer).split()):
            add_text_slot([len(blocks)])
            blocks.append(block)
            link_chars.append(min(buffered_link_chars, len(block)))
        text_buffer.clear()
        buffered_link_chars = 0

    def open_element(tag: str, label: str) -> None:
        markers = stack[-1].marks
        if len(stack) >= _OUTER_LEVELS:
            markers |= _MARKERS.intersection(label.split())
        stack.append(
            _Element(
                tag, label, len(children), markers, has_landmark=tag in LANDMARK_TAGS
            )
        )
        open_tags[tag] += 1

    def attach_children(element: _Element) -> None:
        for child in children[element.start :]:
            element.add(*child)
        del children[element.start :]

    def close_element() -> str:
        nonlocal buffered_link_chars
        if text_buffer:
            flush_block()
        element = stack.pop()
        open_tags[element.tag] -= 1
        if element.interrupted:
            saved_text, buffered_link_chars, block_index = element.interrupted
            text_buffer.append(saved_text)
            del (
                children[element.start :],
                blocks[block_index:],
                link_chars[block_index:],
            )
        if len(children) == element.start:
            return element.tag
        parent, is_middle_level = (
            stack[-1],
            len(stack) >= _OUTER_LEVELS and element.height >= _INNER_LEVELS,
        )
        keep_element = not is_middle_level or element.marks != parent.marks
        if (
            is_middle_level
            and not element.has_landmark
            and is_boilerplate(element.label.split())
        ):
            # The whole subtree is boilerplate, so collapse its text into a single slot.
            attach_children(element)
            add_text_slot(
                [block_index for slot in element.slots for block_index in slot]
            )
            element, keep_element = (
                _Element(element.tag, element.label, element.start),
                True,
            )
        if keep_element:
            attach_children(element)
            children.append((element.tag, element.shape(), element.slots))
        parent.height = max(parent.height, element.height + keep_element)
        parent.has_landmark |= element.has_landmark
        return element.tag

    parts = _MARKUP_PATTERN.split(
        _OVERSIZED_CHAR_REF_PATTERN.sub("\ufffd", markup.lstrip("\ufeff"))
    )
    for text, token in zip(parts[::3], [*parts[1::3], "<br>"]):
        if text:
            text_buffer.append(html.unescape(text))
            buffered_link_chars += len(text_buffer[-1].strip()) if in_link else 0
        tag, label = token_cache.get(token) or token_cache.setdefault(
            token, _parse_tag_and_label(token)
        )
        if tag == "a":
            in_link = bool(label)
        elif tag in _BREAK_TAGS:
            flush_block()
        elif tag in _EMBEDDED_TAGS:
            if token.startswith("</"):
                while open_tags[tag] and close_element() != tag:
                    pass
            elif not token.endswith("/>"):
                open_element(tag, tag)
                stack[-1].interrupted = (
                    "".join(text_buffer),
                    buffered_link_chars,
                    len(blocks),
                )
                text_buffer.clear()
        elif tag in _BLOCK_TAGS:
            flush_block()
            if label:
                while stack[-1].tag == "p" or stack[-1].tag in _IMPLIED_END_TAGS.get(
                    tag, ()
                ):
                    close_element()
                if not token.endswith("/>"):
                    open_element(tag, label)
            else:
                in_link, matching_tags = False, (
                    HEADING_TAGS if tag in HEADING_TAGS else (tag,)
                )
                if any(open_tags[name] for name in matching_tags):
                    while close_element() not in matching_tags:
                        pass
    while len(stack) > 1:
        close_element()
    flush_block()
    attach_children(stack[0])
    return ParsedPage(f"[{stack[0].shape()},0]", stack[0].slots, blocks, link_chars)


def _parse_tag_and_label(token: str) -> tuple[str, str]:
    """Return a token's tag and, for an opening block or link tag, its label: the tag plus the words in its names."""
    match = _TAG_NAME_PATTERN.match(token)
    tag = match[2].lower() if match else ""
    if not match or match[1] or tag not in _BLOCK_TAGS:
        return tag, tag if tag == "a" and "href" in token.lower() else ""
    attributes = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(token, match.end())
    }
    name_attributes = (
        ("class", "role", "itemprop")
        if tag in PROSE_TAGS
        else ("class", "role", "itemprop", "id")
    )
    names = [
        {word.lower() for word in _NAME_PART_PATTERN.findall(name)}
        for attribute in name_attributes
        for name in attributes.get(attribute, "").split()
    ]
    exempt = (
        BOILERPLATE_WORDS
        if tag in TITLE_TAGS
        else {"section": _TOPIC_WORDS, "tr": {"header"}}.get(tag, set())
    )
    has_boilerplate_name = any(
        name & BOILERPLATE_WORDS - exempt and name - BOILERPLATE_WORDS <= _LAYOUT_WORDS
        for name in names
    )
    is_hidden = (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or {"hidden"} in names
    )
    needs_marker = (
        has_boilerplate_name
        or is_hidden
        or _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )
    return tag, " ".join(
        [tag, *sorted(set().union(*names)), *[_BOILERPLATE_MARKER] * bool(needs_marker)]
    )
