"""Wrapper induction: learn a host's template from aligned pages and use it to extract a page's main content.

A wrapper maps keys to counts. For a label path, it counts the aligned page pairs in which both pages have the path.
For a text block, it counts the pairs in which the block was constant. For a *slot*, a block element at an exact DOM
position, it counts the pages that have the slot and the characters in it that varied.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import partial
from itertools import takewhile
from typing import NamedTuple, TypeVar

from genoledger.llm.dom import (
    CONTAINER_TAGS,
    LANDMARK_TAGS,
    PROSE_TAGS,
    TEXT,
    Node,
    all_nodes,
    child_key,
    match_trees,
)

ROOT_SLOT = 1

TEMPLATE_FRACTION = 0.8
# Two articles can share a paragraph by chance, so dropping one requires evidence from more pages.
MIN_PAGES_TO_DROP_PROSE = 5
# Pages that differ by less than this are near-duplicates and carry no information about the template.
_MIN_PAGE_DIFFERENCE = 0.1
# A container with this fraction of the weight is the article body. Its lead-in and continuation are also kept.
_MAIN_CONTENT_FRACTION = 0.6
# Ignore a container's boilerplate mark if its varying text outweighs the unmarked rest of the page by this factor.
_OVERRIDE_WEIGHT_RATIO = 4
# A container with any of these as siblings is only part of the article.
_BODY_TEXT_TAGS = (TEXT, "p", "pre", "blockquote")
_SLOTLESS_TAGS = PROSE_TAGS - CONTAINER_TAGS | {TEXT}
_HEADING_TAGS = frozenset("h2 h3 h4 h5 h6 th dt caption".split())

# Text block roles: content, a heading shared by many pages, or any other template text.
_CONTENT, _HEADING, _TEMPLATE = range(3)

Wrapper = Mapping[int, tuple[int, int]]
_Block = tuple[str, int]
_Result = TypeVar("_Result")


def unmark_page_containers(page: Node) -> Node:
    """Unmark elements that contain the headline and at least half of the text, such as a form wrapping the page."""
    candidates = [
        child
        for node in _collect_unmarked_nodes(page)
        for child in node.children
        if child.marked
    ]
    candidates = [node for node in candidates if node.tag not in LANDMARK_TAGS]
    if not any(
        descendant.tag in ("h1", "main")
        for node in candidates
        for descendant in all_nodes(node)
    ):
        return page
    nodes = all_nodes(page)
    chars = {}
    has_headline = set()
    for node in reversed(nodes):
        chars[id(node)] = node.chars + sum(
            chars[id(child)]
            for child in node.children
            if child.tag not in LANDMARK_TAGS
        )
        if (
            node.tag in ("h1", "main")
            or node.tag not in LANDMARK_TAGS
            and not has_headline.isdisjoint(map(id, node.children))
        ):
            has_headline.add(id(node))
    for node in nodes:
        for index, child in enumerate(node.children):
            if (
                child.marked
                and id(child) in has_headline
                and 2 * chars[id(child)] >= chars[id(page)]
            ):
                node.children[index] = child._replace(marked=False)
    return page


def _collect_unmarked_nodes(page: Node) -> list[Node]:
    nodes = [page]
    for node in nodes:
        if node.children:
            nodes += [child for child in node.children if not child.marked]
    return nodes


def _iter_child_slots(
    element: Node, slot: int | None
) -> Iterator[tuple[Node, int | None]]:
    """Yield each child of an element with its slot. Text blocks, paragraphs and their descendants have no slot."""
    name_counts: dict[str, int] = {}
    for child in element.children:
        if (
            slot is None
            or child.label in _SLOTLESS_TAGS
            or "." in child.label
            and child.tag in _SLOTLESS_TAGS
        ):
            yield child, None
        else:
            name = _slot_name(child)
            name_counts[name] = name_counts.get(name, 0) + 1
            yield child, child_key(slot, f"{name}[{name_counts[name]}]")


def _slot_name(element: Node) -> str:
    """Return the slot name. Plain divs include their first unmarked child, so optional divs do not shift others."""
    if element.label != "div":
        return element.label + "!" * element.marked
    return next(
        (f"div>{child.label}" for child in element.children if not child.marked), "div"
    )


def _fold_bottom_up(
    page: Node, combine: Callable[[Node, Node, int | None, list[_Result]], _Result]
) -> list[_Result]:
    """Apply ``combine(node, parent, slot, child_results)`` bottom-up and return every node's result, root first."""
    entries = [(page, page, ROOT_SLOT)]
    child_offsets = []
    for node, _, slot in entries:
        child_offsets.append(len(entries))
        if node.children:
            entries += [
                (child, node, child_slot)
                for child, child_slot in _iter_child_slots(node, slot)
            ]
    results = [None] * len(entries)
    for index in reversed(range(len(entries))):
        start = child_offsets[index]
        results[index] = combine(
            *entries[index], results[start : start + len(entries[index][0].children)]
        )
    return results


def compute_layout_signature(page: Node) -> int:
    """Hash the distinct kinds of layout containers in a page, ignoring how often each is repeated.

    Excludes the contents of articles, marked containers (whose presence varies between pages), and the lists,
    tables and figures next to paragraphs.
    """
    layout_nodes = [page]
    for element in layout_nodes:
        if element.tag != "article":
            in_text = element is not page and any(
                child.tag == "p" for child in element.children
            )
            containers = (
                child
                for child, slot in _iter_child_slots(element, ROOT_SLOT)
                if slot is not None and not child.marked
            )
            layout_nodes += [
                node
                for node in containers
                if not in_text or node.tag in ("div", "main", "article")
            ]
    return child_key(
        0, str(sorted({(element.key, _slot_name(element)) for element in layout_nodes}))
    )


def extract_anchors(page: Node) -> list[int]:
    """Return a page's paths, then its slots, outermost first. These anchor every wrapper key that it looks up."""
    slots = [(page, ROOT_SLOT)]
    for element, slot in slots:
        slots += [
            (child, child_slot)
            for child, child_slot in _iter_child_slots(element, slot)
            if child_slot is not None
        ]
    paths = dict.fromkeys(node.key for node in all_nodes(page) if node.label != TEXT)
    return [*paths, *(slot for _, slot in slots)]


def _is_record(node: Node) -> bool:
    return len(node.children) > 1 and node.tag in ("div", "li", "article")


def _combine_child_weights(children: Iterable[tuple[Node, float]]) -> float:
    """Sum the weights of unmarked children. For repeated records, such as comments, only the heaviest counts."""
    total, record_weights = 0, {}
    for child, weight in children:
        if weight and not child.marked:
            if _is_record(child):
                record_weights[child.label] = max(
                    record_weights.get(child.label, 0), weight
                )
            else:
                total += weight
    return total + sum(record_weights.values())


def count_pair_differences(page: Node, other: Node) -> list[tuple[int, int, int]]:
    """Align two pages and return (anchor, key, varying characters) rows for ``page``, or none for near-duplicates.

    The anchor of a text block is its parent's path. Paths and slots are their own anchors.
    """
    constant_keys = set(match_trees(page, other)[1])
    nodes = all_nodes(page)
    unmarked = _collect_unmarked_nodes(page)

    def differs(subset: list[Node], threshold: float) -> bool:
        return sum(
            node.chars for node in subset if node.key not in constant_keys
        ) > threshold * sum(node.chars for node in subset)

    # Near-duplicates may have different ads, but most of their text is the same.
    if not differs(unmarked, _MIN_PAGE_DIFFERENCE) and not differs(
        nodes, _MAIN_CONTENT_FRACTION
    ):
        return []
    paths = {node.key for node in nodes if node.label != TEXT} & {
        node.key for node in all_nodes(other)
    }
    blocks = {
        (node.key, child.key, 0)
        for node in nodes
        for child in node.children
        if child.key in constant_keys
    }
    counts = [*blocks, *((path, path, 0) for path in paths)]

    def count_varying_chars(
        node: Node, _: Node, slot: int | None, weights: list[int]
    ) -> int:
        if slot is None:
            return sum(weights) + node.chars * (node.key not in constant_keys)
        counts.append((slot, slot, _combine_child_weights(zip(node.children, weights))))
        return counts[-1][2]

    _fold_bottom_up(page, count_varying_chars)
    return counts


class _Section(NamedTuple):
    """An element scored by a wrapper: its text blocks, expected amount of varying text, and unmarked subsections.

    ``own_blocks`` excludes nested articles. ``induced`` is true when the weight comes from the wrapper rather than
    from this page alone.
    """

    node: Node
    blocks: list[_Block]
    own_blocks: list[_Block]
    weight: float
    parts: list[_Section]
    headlines: list[_Block]
    induced: bool = False

    @property
    def is_story(self) -> bool:
        """Whether the section has both a headline and other content."""
        return 0 < len(self.headlines) < _count_content(self.blocks)


def main_text(page: Node, wrapper: Wrapper) -> str:
    """Extract the text of the slot with most of the varying content, from the headline on, excluding template text."""
    section = _find_content_root(
        _fold_bottom_up(page, partial(_build_section, wrapper)), wrapper
    )
    leading = []
    trailing = []
    while (index := _find_main_section(section)) is not None:
        leading = _collect_leading_blocks(section, index, leading)
        trailing = _collect_trailing_blocks(section.parts[index + 1 :]) + trailing
        section = section.parts[index]
        if section.node.tag == "article" or section.headlines:
            leading, trailing = [], []
    texts, headings = [], []
    for text, role in leading + section.blocks + trailing:
        # Keep a recurring heading, such as "Ingredients", if it appears between the article's paragraphs.
        if role == _CONTENT:
            texts += [*headings, text] if texts else [text]
        headings = [*headings, text] if role == _HEADING else []
    return "\n".join(texts)


def _count_content(blocks: list[_Block]) -> int:
    return sum(role == _CONTENT for _, role in blocks)


def _build_section(
    wrapper: Wrapper, node: Node, parent: Node, slot: int | None, parts: list[_Section]
) -> _Section:
    if node.label == TEXT:
        match_count = wrapper[node.key][0] if node.key in wrapper else 0
        is_constant = (
            match_count and match_count >= TEMPLATE_FRACTION * wrapper[parent.key][0]
        )
        is_content = (
            not is_constant
            or parent.label in PROSE_TAGS
            and match_count < MIN_PAGES_TO_DROP_PROSE
        )
        blocks = [
            (
                node.text,
                (
                    _CONTENT
                    if is_content
                    else _HEADING if parent.tag in _HEADING_TAGS else _TEMPLATE
                ),
            )
        ]
        return _Section(node, blocks, blocks, 0 if is_constant else node.chars, [], [])
    if (
        slot is None
        and len(parts) == 1
        and parts[0].node.label == TEXT
        and node.tag != "h1"
    ):
        return _Section(
            node, parts[0].blocks, parts[0].blocks, parts[0].weight, parts, []
        )
    # Drop marked sections, except for headlines in a page header that the wrapper has seen vary.
    parts = [
        (
            part._replace(blocks=part.headlines, own_blocks=part.headlines)
            if part.node.marked
            else part
        )
        for part in parts
        if not part.node.marked
        or part.node.tag == "header"
        and part.induced
        and part.headlines
    ]
    blocks, (pages, chars) = [
        block for part in parts for block in part.blocks
    ], wrapper.get(slot, (0, 0))
    if (
        not chars
        and pages >= MIN_PAGES_TO_DROP_PROSE
        and pages >= TEMPLATE_FRACTION * wrapper[ROOT_SLOT][0]
    ):
        blocks = [
            (text, _HEADING if role == _HEADING else _TEMPLATE) for text, role in blocks
        ]
        return _Section(node, blocks, blocks, 0, [], [])
    weight = _combine_child_weights((part.node, part.weight) for part in parts)
    headlines = (
        blocks
        if node.tag == "h1" and weight
        else [block for part in parts for block in part.headlines]
    )
    own_blocks = [
        block
        for part in parts
        if part.node.tag != "article"
        for block in part.own_blocks
    ]
    # If an article has text of its own, treat its nested articles as reader comments.
    if node.tag == "article" and _count_content(
        [block for block in own_blocks if block not in headlines]
    ):
        blocks = own_blocks
    return _Section(
        node,
        blocks,
        own_blocks,
        chars / pages if pages and weight else weight,
        parts,
        headlines,
        pages > 0,
    )


def _find_content_root(parts: list[_Section], wrapper: Wrapper) -> _Section:
    """Return the page or, if it has no headline, a marked section that holds nearly all of the varying text."""
    page = parts[0]
    marked = (part for part in parts if part.node.marked and part.induced)
    heaviest = max(marked, key=lambda part: part.weight, default=page)
    pages, chars = wrapper.get(ROOT_SLOT, (1, 0))
    return (
        heaviest
        if heaviest.weight > _OVERRIDE_WEIGHT_RATIO * chars / pages
        and not page.headlines
        else page
    )


def _collect_leading_blocks(
    section: _Section, index: int, outer_blocks: list[_Block]
) -> list[_Block]:
    """Collect the blocks before the part at ``index``: from the last headline on, or else from varying siblings."""
    preceding = [
        part
        for part in section.parts[:index]
        if part.weight or not _count_content(part.blocks)
    ]
    blocks = [block for part in preceding for block in part.blocks]
    if headlines := [part.headlines[0] for part in preceding if part.headlines]:
        return blocks[blocks.index(headlines[-1]) :]
    if _count_content(outer_blocks) or section.node.tag == "main":
        return outer_blocks + blocks
    leading_parts = takewhile(
        lambda part: _is_heading(part) or part.induced and part.weight,
        reversed(preceding),
    )
    return [block for part in reversed(list(leading_parts)) for block in part.blocks]


def _collect_trailing_blocks(siblings: list[_Section]) -> list[_Block]:
    """Collect the blocks of siblings that continue the body: headings, and varying slots that contain paragraphs."""

    def is_continuation(part: _Section) -> bool:
        child_nodes = [child.node for child in part.parts]
        is_prose = any(node.tag == "p" for node in child_nodes) and not any(
            map(_is_record, child_nodes)
        )
        return _is_heading(part) or part.induced and part.weight > 0 and is_prose

    return [
        block for part in takewhile(is_continuation, siblings) for block in part.blocks
    ]


def _is_heading(part: _Section) -> bool:
    return part.node.tag in _HEADING_TAGS


def _find_main_section(section: _Section) -> int | None:
    """Return the index of the child container that holds the article, or None if the article spans several parts.

    Prefer the container selected by the wrapper's weights, then one tagged ``article`` or ``main``, and finally the
    heaviest on this page.
    """
    if section.node.tag == "article":
        return None
    heaviest = _find_heaviest_section(section)
    if heaviest is not None and section.parts[heaviest].induced:
        return heaviest
    tagged = (
        index
        for index, part in enumerate(section.parts)
        if part.node.tag in ("article", "main")
    )
    candidates = [
        index for index in tagged if _count_content(section.parts[index].blocks)
    ]
    weights = [part.weight for part in section.parts]
    if len(candidates) == 1 and (
        section.parts[candidates[0]].headlines or weights[candidates[0]] == max(weights)
    ):
        return candidates[0]
    return heaviest


def _find_heaviest_section(section: _Section) -> int | None:
    """Return the heaviest part's index if it is a container with a headline and body, or with most of the weight."""
    weights = [part.weight for part in section.parts]
    if not any(weights):
        return None
    index = weights.index(max(weights))
    heaviest = section.parts[index]
    sibling_labels = {
        part.node.label
        for part in section.parts
        if part.weight and part is not heaviest
    }
    if heaviest.node.tag not in CONTAINER_TAGS:
        return None
    if heaviest.node.tag != "section" and heaviest.is_story:
        return index
    # Plain layout containers all share a label, so a matching label only matters if they contain nothing but text.
    is_layout = heaviest.node.label in ("div", "td", "tr") and any(
        part.node.label != TEXT for part in heaviest.parts
    )
    spans_siblings = (
        not sibling_labels.isdisjoint(_BODY_TEXT_TAGS)
        or heaviest.node.label in sibling_labels
        and not is_layout
    )
    return (
        index
        if not spans_siblings
        and heaviest.weight >= _MAIN_CONTENT_FRACTION * sum(weights)
        else None
    )
