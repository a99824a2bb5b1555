"""Wrapper induction: union-free regular expressions over a site's pages (RoadRunner: Crescenzi et al., 2001).

Each page starts as a wrapper that matches only itself. Aligning two wrappers gives one that matches the pages of both:
differing text becomes a slot, tags present on only one side become optional, and if such tags also occur nearby, the
span containing them becomes a repeated group. Slot statistics across all pages separate the article from boilerplate.

Extraction first selects the article's *region*. All text in it is kept, except for elements marked up as boilerplate
and standalone containers that hold only links or constant text.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterable, Iterator, Sequence
from difflib import SequenceMatcher
from functools import reduce
from itertools import repeat
from typing import NamedTuple

from tillcast.llm.html_tokens import (
    HEADING_TAGS,
    LANDMARK_TAGS,
    PROSE_TAGS,
    TEXT_LABEL,
    TITLE_TAGS,
    ParsedPage,
    is_boilerplate,
    has_boilerplate_hint,
)

GROUP_TAG = ""

# A slot is template text if its value is constant across at least this many distinct articles, and it appears in at
# least this fraction of the articles that use the same container.
CONSTANT_ARTICLES, CONSTANT_SHARE = 3, 0.2

# Link density above which a container is a menu, and the lower threshold for one with a boilerplate hint in its name.
_MENU_LINK_SHARE, _SUSPECT_LINK_SHARE = 0.9, 0.5

# Container tags, tags that rule out a menu or notice, and page-level tags that mean the article has no container.
_CONTAINER_TAGS = frozenset({"address", "center", "div", "section"})
_ARTICLE_TAGS = TITLE_TAGS | {"blockquote", "dt", "figcaption", "pre", "table"}
_PAGE_TAGS = frozenset({"body", "table", "tbody", "tr"})

# A header with one of these in its name is an article header rather than a site header.
_ARTICLE_WORDS = frozenset({"article", "entry", "post", "story"})

# Down-weighting factors for template text and record lists, such as comments, when locating the article.
_CONSTANT_WEIGHT, _RECORD_WEIGHT = 0.1, 0.3

# Minimum fraction of its parent's text for a container to be selected as the article, without and with article markup.
_DOMINANT_SHARE, _MARKED_SHARE = 0.6, 0.15

# Below this fraction of a page's text, even an element with article markup may be only a teaser.
_TEASER_SHARE = 0.02


class SlotStats(NamedTuple):
    """Statistics for a text slot: page count, character count, link character count, and min and max text hash.

    ``articles`` excludes duplicates and near-duplicates. ``witnesses`` holds a few distinct article hashes, because a
    single article can fill a repeated slot many times.
    """

    pages: int
    characters: int
    linked: int
    least_hash: int
    most_hash: int
    articles: int = 0
    witnesses: Sequence[int] = ()

    def plus(self, other: SlotStats) -> SlotStats:
        """Merge these statistics with ``other``."""
        sums = (
            self.pages + other.pages,
            self.characters + other.characters,
            self.linked + other.linked,
        )
        hashes = min(self.least_hash, other.least_hash), max(
            self.most_hash, other.most_hash
        )
        article_hashes = sorted({*self.witnesses, *other.witnesses})[:CONSTANT_ARTICLES]
        return SlotStats(*sums, *hashes, self.articles + other.articles, article_hashes)

    @property
    def is_constant(self) -> bool:
        """Whether enough distinct articles have filled the slot, always with the same text."""
        return (
            len(self.witnesses) >= CONSTANT_ARTICLES
            and self.least_hash == self.most_hash
        )


_EMPTY_SLOT_STATS = SlotStats(0, 0, 0, 1 << 32, -1)


class WrapperNode(NamedTuple):
    """An element, text slot or group. ``own`` holds the indices of the current page's slots in this subtree.

    ``articles`` counts an element's occurrences, excluding duplicates and near-duplicates.
    """

    label: str
    parts: tuple[WrapperNode, ...] = ()
    repeated: bool = False
    optional: bool = False
    filling: SlotStats | None = None
    own: tuple[int, ...] = ()
    articles: int = 0

    @property
    def tag(self) -> str:
        """The tag name, which is the first token of the label."""
        return self.label.partition(" ")[0]

    @property
    def members(self) -> tuple[WrapperNode, ...]:
        """The children of a group, or just this node if it is not a group."""
        return self.parts if self.label == GROUP_TAG else (self,)

    def __str__(self) -> str:
        inner = "".join(map(str, self.parts))
        body = {TEXT_LABEL: TEXT_LABEL, GROUP_TAG: inner}.get(
            self.label, f"<{self.label}>{inner}</{self.tag}>"
        )
        suffix = ["", "+", "?", "*"][self.repeated + 2 * self.optional]
        return f"({body}){suffix}" if suffix else body


class ArticleDraft(NamedTuple):
    """The headline, plain paragraphs and article text inferred from a single page's structure."""

    headline: str
    paragraphs: str
    text: str


def compute_slot_stats(page: ParsedPage) -> list[SlotStats]:
    """Compute per-slot statistics for one page, counting it as a distinct article."""
    slot_stats = []
    article_hash = zlib.crc32("\n".join(page.blocks).encode())
    for block_indices in page.slots:
        text = "\n".join([page.blocks[index] for index in block_indices])
        digest = zlib.crc32(text.encode())
        link_chars = sum([page.linked[index] for index in block_indices])
        slot_stats.append(
            SlotStats(1, len(text), link_chars, digest, digest, 1, (article_hash,))
        )
    return slot_stats


def as_duplicate_stats(slot_stats: Iterable[SlotStats]) -> list[SlotStats]:
    """Clear the article counts and article hashes, so that the page does not count as a new article."""
    return [stats._replace(articles=0, witnesses=()) for stats in slot_stats]


def wrapper_from_shape(
    shape: str, slot_stats: Iterable[SlotStats], *, mark_own: bool = False
) -> WrapperNode:
    """Build the wrapper for pages with the given shape."""
    slots = enumerate(slot_stats)

    def build(label: str, children: list, repeated: int) -> WrapperNode:
        if label == TEXT_LABEL:
            index, stats = next(slots)
            return WrapperNode(
                TEXT_LABEL,
                (),
                bool(repeated),
                False,
                stats,
                (index,) if mark_own else (),
            )
        parts = tuple(build(*child) for child in children)
        articles = (parts[0].filling or parts[0]).articles if parts else 0
        return WrapperNode(
            label,
            parts,
            bool(repeated),
            own=_collect_page_slots(parts),
            articles=articles,
        )

    return build(*json.loads(shape))


def wrapper_from_json(text: str) -> WrapperNode:
    """Deserialise a wrapper written with ``json.dumps``."""

    def build(
        label: str,
        parts: list,
        repeated: bool,
        optional: bool,
        stats: list,
        page_slots: list,
        articles: int,
    ) -> WrapperNode:
        children = tuple(build(*part) for part in parts)
        return WrapperNode(
            label,
            children,
            repeated,
            optional,
            stats and SlotStats(*stats),
            tuple(page_slots),
            articles,
        )

    return build(*json.loads(text))


def generalise(ours: WrapperNode, theirs: WrapperNode) -> WrapperNode:
    """Merge two nodes into one that matches whatever either does. They must share a label unless one is a group."""
    flags = ours.repeated or theirs.repeated, ours.optional or theirs.optional
    if ours.label == theirs.label == TEXT_LABEL:
        return WrapperNode(
            TEXT_LABEL,
            (),
            *flags,
            ours.filling.plus(theirs.filling),
            ours.own + theirs.own,
        )
    if GROUP_TAG in (ours.label, theirs.label):
        return _build_repeated_node([ours, theirs])._replace(optional=flags[1])
    children = _collapse_repeats(_align_nodes(ours.parts, theirs.parts))
    return WrapperNode(
        ours.label,
        children,
        *flags,
        None,
        ours.own + theirs.own,
        ours.articles + theirs.articles,
    )


def fitted(wrapper: WrapperNode | None, shape: str) -> WrapperNode:
    """Fit a wrapper to one page shape, keeping only the nodes that shape fills, with their site-wide statistics."""
    shape_wrapper = wrapper_from_shape(shape, repeat(_EMPTY_SLOT_STATS), mark_own=True)
    return _prune_to_page(
        generalise(wrapper, shape_wrapper) if wrapper else shape_wrapper
    )


def find_article_slots(wrapper: WrapperNode | None, page: ParsedPage) -> set[int]:
    """Return the indices of a page's article slots. The site wrapper may already be ``fitted`` to the page's shape."""
    page_wrapper = wrapper if wrapper and wrapper.own else fitted(wrapper, page.shape)
    page_stats = [
        stats._replace(pages=0)
        for stats in as_duplicate_stats(compute_slot_stats(page))
    ]
    root = _add_page_stats(page_wrapper, page_stats)
    region, headline, body = _locate_article(_find_search_region(root))
    region = next(
        node
        for node in _descendants(root)
        if node.label == region.label and node.own == region.own
    )
    slots = _collect_content_slots(region, region, _text_weight(region))
    return {index for slot in headline + (slots or body) for index in slot.own}


def extract_draft(page: ParsedPage) -> ArticleDraft:
    """Extract the texts used for duplicate detection before a site wrapper is available."""

    def join_text(
        slots: Iterable[WrapperNode], exclude: Sequence[WrapperNode] = ()
    ) -> str:
        slot_indices = sorted(
            set(_collect_page_slots(slots)).difference(_collect_page_slots(exclude))
        )
        return "\n".join(
            [
                page.blocks[block]
                for index in slot_indices
                for block in page.slots[index]
            ]
        )

    content = _find_search_region(
        wrapper_from_shape(page.shape, compute_slot_stats(page), mark_own=True)
    )
    region, headline, body = _locate_article(content, by_marks=True)
    paragraphs = [
        slot
        for node in _descendants(region)
        if node.label == "p"
        for slot in _slots(node)
    ]
    return ArticleDraft(
        join_text(headline),
        join_text(paragraphs or body, headline),
        join_text(_locate_article(content)[2], headline),
    )


def _locate_article(
    region: WrapperNode, by_marks: bool = False
) -> tuple[WrapperNode, list[WrapperNode], list[WrapperNode]]:
    """Return the article's smallest container, its headline slots, and its slots that are not link-heavy."""
    headlines = []
    while article_child := _find_article_child(region, by_marks):
        headlines = [
            child
            for child in region.parts[: region.parts.index(article_child)]
            if child.tag == "h1"
        ] or headlines
        region = article_child
    headlines = [node for node in _descendants(region) if node.tag == "h1"] or headlines
    body = [
        slot
        for slot in _slots(region)
        if not _is_link_heavy([slot], _SUSPECT_LINK_SHARE)
    ]
    return region, [slot for headline in headlines for slot in _slots(headline)], body


def _align_nodes(
    ours: Sequence[WrapperNode], theirs: Sequence[WrapperNode]
) -> list[WrapperNode]:
    """Generalise matching nodes, longest runs first, and mark unmatched nodes as optional."""
    alias = {
        member.label: node.members[0].label
        for node in (*theirs, *ours)
        for member in node.members
    }
    our_keys, their_keys = (
        [alias[node.members[0].label] for node in side] for side in (ours, theirs)
    )
    if our_keys == their_keys:
        return list(map(generalise, ours, theirs))
    aligned = []
    for opcode, *bounds in SequenceMatcher(None, our_keys, their_keys).get_opcodes():
        left, right = ours[bounds[0] : bounds[1]], theirs[bounds[2] : bounds[3]]
        if opcode == "equal":
            aligned += map(generalise, left, right)
        else:
            aligned += [node._replace(optional=True) for node in (*left, *right)]
    return aligned


def _collapse_repeats(nodes: list[WrapperNode]) -> tuple[WrapperNode, ...]:
    """Where a label's occurrence count varies between pages, collapse the span containing it into one repeated node."""
    if len(nodes) < 2:
        return tuple(nodes)
    varying_labels = {
        member.label
        for node in nodes
        if node.optional or node.repeated
        for member in node.members
    }
    last_index = {
        member.label: index
        for index, node in enumerate(nodes)
        for member in node.members
    }
    collapsed, start, end = [], 0, 0
    for index, node in enumerate(nodes):
        end = max(
            end,
            index,
            *(
                last_index[member.label]
                for member in node.members
                if member.label in varying_labels
            ),
        )
        if index == end:
            collapsed.append(
                node if index == start else _build_repeated_node(nodes[start : end + 1])
            )
            start = index + 1
    return tuple(collapsed)


def _build_repeated_node(span: Sequence[WrapperNode]) -> WrapperNode:
    """Build a repeated node from a span of nodes. Its children are optional unless the span repeats an exact pattern."""
    members = [
        member for node in span for member in node._replace(optional=False).members
    ]
    by_label = {}
    for member in members:
        by_label.setdefault(member.label, []).append(member)
    children = [reduce(generalise, group) for group in by_label.values()]
    optional = all(node.optional for node in span)
    if len(children) == 1:
        return children[0]._replace(repeated=True, optional=optional)
    pattern = [
        (member.label, node.optional) for node in span for member in node.members
    ]
    if pattern != [
        (label, is_optional)
        for _, is_optional in pattern[:: len(children)]
        for label in by_label
    ]:
        children = [child._replace(optional=True) for child in children]
    return WrapperNode(
        GROUP_TAG, tuple(children), True, optional, own=_collect_page_slots(children)
    )


def _collect_page_slots(nodes: Iterable[WrapperNode]) -> tuple[int, ...]:
    return tuple(index for node in nodes for index in node.own)


def _slots(term: WrapperNode) -> Iterator[WrapperNode]:
    return (node for node in _descendants(term) if node.label == TEXT_LABEL)


def _descendants(term: WrapperNode) -> list[WrapperNode]:
    nodes = [term]
    for node in nodes:
        nodes += node.parts
    return nodes


def _prune_to_page(term: WrapperNode) -> WrapperNode:
    """Keep only the nodes that the page fills, flattening groups into their members."""
    return term._replace(
        parts=tuple(
            _prune_to_page(member)
            for child in term.parts
            for member in child.members
            if member.own
        )
    )


def _add_page_stats(term: WrapperNode, page_stats: Sequence[SlotStats]) -> WrapperNode:
    """Merge one page's slot statistics into a fitted subtree."""
    if term.filling:
        return term._replace(
            filling=reduce(
                SlotStats.plus, [page_stats[index] for index in term.own], term.filling
            )
        )
    return term._replace(
        parts=tuple(_add_page_stats(child, page_stats) for child in term.parts)
    )


def _find_search_region(page: WrapperNode) -> WrapperNode:
    """Return the page without suspected boilerplate, falling back to lenient removal if no article would remain."""
    weight = _text_weight(page)
    pruned = _remove_boilerplate(page, weight, is_lenient=False)
    has_structure = _has_title_and_paragraph(pruned) or any(
        map(_has_article_markup, _descendants(pruned))
    )
    has_article = (
        _text_weight(pruned)
        >= (_TEASER_SHARE if has_structure else 1 - _DOMINANT_SHARE) * weight
    )
    return pruned if has_article else _remove_boilerplate(page, weight, is_lenient=True)


def _remove_boilerplate(
    term: WrapperNode, page_weight: float, is_lenient: bool, in_article: bool = False
) -> WrapperNode:
    """Drop suspected boilerplate unless it wraps the whole article. Keep the headline of an article header."""
    in_article = in_article or _has_article_markup(term)
    children = []
    for child in term.parts:
        tokens = child.label.split()
        is_article_section = term.tag == "article" or (
            in_article and child.tag == "section"
        )
        maybe_boilerplate = is_boilerplate(tokens) or (
            has_boilerplate_hint(tokens) and not is_article_section
        )
        if not maybe_boilerplate or _wraps_article(child, page_weight, is_lenient):
            children.append(
                _remove_boilerplate(child, page_weight, is_lenient, in_article)
                if child.parts
                else child
            )
        elif "header" in tokens and (
            in_article or not _ARTICLE_WORDS.isdisjoint(tokens)
        ):
            children += [
                node for node in _descendants(child) if node.tag in LANDMARK_TAGS
            ]
    return term._replace(parts=tuple(children))


def _wraps_article(term: WrapperNode, total_weight: float, is_lenient: bool) -> bool:
    """Check whether suspected boilerplate has a landmark tag and enough text. Lenient mode accepts weaker markup."""
    nodes = _descendants(term)
    has_markup = any(map(_has_article_markup, nodes))
    is_explicit_boilerplate = is_boilerplate(term.label.split()) and term.tag != "form"
    is_lenient_match = is_lenient and (
        has_markup
        or (
            not is_explicit_boilerplate
            and any(node.tag in PROSE_TAGS for node in nodes)
        )
    )
    if not is_lenient_match and not any(node.tag in LANDMARK_TAGS for node in nodes):
        return False
    return (
        _text_weight(term)
        >= (_MARKED_SHARE if has_markup else _DOMINANT_SHARE) * total_weight
    )


def _collect_content_slots(
    term: WrapperNode, region: WrapperNode, region_weight: float
) -> list[WrapperNode]:
    """Collect the non-boilerplate slots under a node of the article region, including headings in article headers."""
    slots = []
    for child in term.parts:
        tokens = child.label.split()
        is_container = child.tag in _CONTAINER_TAGS or (
            term is region and region.tag in _PAGE_TAGS
        )
        if is_boilerplate(tokens) and (
            "header" in tokens
            or not _wraps_article(child, region_weight, is_lenient=False)
        ):
            is_article_header = "header" in tokens and region.tag not in _PAGE_TAGS
            slots += [
                slot
                for node in _descendants(child)
                if is_article_header and node.tag in HEADING_TAGS
                for slot in _slots(node)
            ]
        elif not (is_container or has_boilerplate_hint(tokens)) or not _is_template(
            child, CONSTANT_SHARE * region.articles
        ):
            slots += (
                _collect_content_slots(child, region, region_weight)
                if child.parts
                else [child]
            )
    return slots


def _is_template(container: WrapperNode, min_articles: float) -> bool:
    """Check whether a container is just links or constant text site-wide, or a record list with a boilerplate hint."""
    nodes = _descendants(container)
    slots = [node for node in nodes if node.filling]
    is_constant = all(
        slot.filling.is_constant and slot.filling.articles >= min_articles
        for slot in slots
    )
    is_title = set(
        _collect_page_slots(node for node in nodes if node.tag in TITLE_TAGS)
    ).issuperset(container.own)
    if has_boilerplate_hint(container.label.split()) and not is_title:
        records = [
            node
            for node in nodes
            if node.repeated and len(node.parts) > 1 and node.tag in ("article", "div")
        ]
        return (
            is_constant or bool(records) or _is_link_heavy(slots, _SUSPECT_LINK_SHARE)
        )
    return (
        is_constant or _is_link_heavy(slots, _MENU_LINK_SHARE)
    ) and _ARTICLE_TAGS.isdisjoint(node.tag for node in nodes)


def _is_link_heavy(slots: Sequence[WrapperNode], threshold: float) -> bool:
    return (
        sum(slot.filling.linked - threshold * slot.filling.characters for slot in slots)
        > 0
    )


def _find_article_child(term: WrapperNode, by_marks: bool) -> WrapperNode | None:
    """Return the child containing the whole article, or None if this node is its smallest container.

    With ``by_marks``, a child is selected by its tags and names, with no minimum share of the text.
    """
    has_headline = term.tag != "body" and any(child.tag == "h1" for child in term.parts)
    containers = [
        child for child in term.parts if child.parts and child.tag not in PROSE_TAGS
    ]
    if term.tag == "article" or not containers:
        return None
    with_markup = [
        child
        for child in containers
        if any(map(_has_article_markup, _descendants(child)))
    ]
    with_title = [child for child in containers if _has_title_and_paragraph(child)]
    total_weight = sum(map(_text_weight, term.parts))
    min_share, fallback = (0, []) if by_marks else (_MARKED_SHARE, containers)
    tiers = [(with_markup, min_share)] + [
        (with_title, min_share),
        (fallback, _DOMINANT_SHARE),
    ] * (not has_headline)
    for candidates, share in tiers:
        if (
            candidates
            and _text_weight(best := max(candidates, key=_text_weight))
            >= share * total_weight
        ):
            return best
    return None


def _has_article_markup(term: WrapperNode) -> bool:
    return not term.repeated and (term.tag == "article" or "main" in term.label.split())


def _has_title_and_paragraph(term: WrapperNode) -> bool:
    return {"h1", "p"} <= {node.tag for node in _descendants(term)}


def _text_weight(term: WrapperNode) -> float:
    """Return the subtree's mean non-link characters per page, down-weighting constant text and record lists."""
    if stats := term.filling:
        mean = (stats.characters - stats.linked) / (stats.pages + 1)
        return mean * (_CONSTANT_WEIGHT if stats.is_constant else 1)
    is_record = term.repeated and len(term.parts) > 1 and term.tag != "section"
    return sum(map(_text_weight, term.parts)) * (_RECORD_WEIGHT if is_record else 1)
