"""Parse HTML pages into trees of block elements and text blocks, and align pairs of trees."""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Container, Generator, Iterable
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import xxhash

TEXT = "#text"

# Tags grouped by their effect on text flow.
CONTAINER_TAGS = frozenset(
    "html body main article section div center form table tbody tr td".split()
)
PROSE_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote td th caption figcaption".split()
)
LANDMARK_TAGS = frozenset("nav header footer aside menu dialog".split())
_SKIPPED_TAGS = frozenset("head button select label svg object video audio".split())
_GROUPING_TAGS = frozenset(
    "address details dl fieldset figure hgroup ol summary tfoot thead ul".split()
)
_BLOCK_TAGS = CONTAINER_TAGS | PROSE_TAGS | LANDMARK_TAGS | _GROUPING_TAGS | {"head"}
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Open blocks that are implicitly closed when a new block starts.
_AUTO_CLOSED_TAGS = {"p", "head"}
_IMPLIED_END_TAGS = {
    tag: _AUTO_CLOSED_TAGS | peers
    for peers in ({"li"}, {"dt", "dd"}, {"td", "th"})
    for tag in peers
}
_IMPLIED_END_TAGS["tr"] = _IMPLIED_END_TAGS["td"] | {"tr"}

# Words in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies footer masthead menu nav navbar navigation newsletter notice pagination popup promo
    related replies share sidebar social sponsor sponsored subscribe widget""".split()
)
_ARTICLE_WORDS = frozenset("article body content entry main post story".split())
# Words that only describe position or structure, so they do not imply that a name refers to a topic.
_LAYOUT_WORDS = _ARTICLE_WORDS | frozenset(
    """area articles bar block bottom box button buttons container form inline item left links list posts right section
    signup site slot text title top wrap wrapper""".split()
)

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(script|style|title|textarea|noscript|template|iframe)(?=[\s/>]) .*? (?:</\1\s*>|\Z)
    | <(/?)([a-z][^\s/>]*) ((?:[^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | =)*+) (?:>|\Z)
    | <[!?/][^>]*(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/"']+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_SERIAL_NUMBER = re.compile(r"[-_][0-9]+|[0-9]{3,}")
_OVERLONG_CHAR_REF = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

# Up to this many sibling pairs, a pure Python DP table is faster than NumPy. Both find an optimal alignment.
_MAX_DP_CELLS = 48 * 48


class Node(NamedTuple):
    """An element or text block. ``key`` hashes the label path from the root and, for a text block, its text.

    ``chars`` counts a text block's non-link characters. ``marked`` is true when the markup suggests boilerplate.
    """

    label: str
    key: int
    children: list[Node]
    chars: int = 0
    marked: bool = False
    text: str = ""

    @property
    def tag(self) -> str:
        return self.label.partition(".")[0]


def child_key(parent_key: int, name: str) -> int:
    return xxhash.xxh3_64_intdigest(name.encode(), parent_key) >> 1


def all_nodes(root: Node) -> list[Node]:
    """Return nodes in breadth-first order. Like every traversal here, it is iterative to allow any nesting depth."""
    nodes = [root]
    for node in nodes:
        nodes += node.children
    return nodes


def flatten_tree(root: Node, with_texts: bool = True) -> list[tuple]:
    """Serialize a tree to tuples in :func:`all_nodes` order, replacing each node's children with their count."""
    return [
        (label, key, len(children), chars, marked, text if with_texts else "")
        for label, key, children, chars, marked, text in all_nodes(root)
    ]


def unflatten_tree(records: list) -> Node:
    """Rebuild a tree from the output of :func:`flatten_tree`."""
    nodes, end = [None] * len(records), len(records)
    for idx in reversed(range(len(records))):
        label, key, num_children, chars, marked, text = records[idx]
        nodes[idx] = Node(
            label, key, nodes[end - num_children : end], chars, marked, text
        )
        end -= num_children
    return nodes[0]


class _OpenElement:
    """An unclosed element and the innermost block that encloses its content."""

    __slots__ = ("tag", "block", "hidden", "linked", "block_tag")

    def __init__(
        self, tag: str, block: Node, hidden: bool, linked: bool, block_tag: str
    ):
        self.tag = tag
        self.block = block
        self.block_tag = block_tag
        self.hidden, self.linked = hidden, linked


class PageParser:
    """An HTML parser with browser-like error recovery that skips scripts, styles, controls and hidden elements."""

    def __init__(self) -> None:
        self._describe = lru_cache(4096)(_describe)

    def parse(self, page: str) -> Node:
        root = Node("html", 0, [])
        self._open, self._counts = [
            _OpenElement("", root, False, False, "html")
        ], defaultdict(int)
        self._texts, self._link_chars = [], 0
        leading_text, *parts = _MARKUP.split(page.removeprefix("\ufeff"))
        self._add_text(leading_text)
        for _, closing, tag, attributes, text in zip(*[iter(parts)] * 5):
            if closing:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text:
                self._add_text(text)
        self._end_text_block()
        return root

    def _add_text(self, text: str) -> None:
        if not self._open[-1].hidden:
            self._texts.append(
                html.unescape(_OVERLONG_CHAR_REF.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            self._link_chars += len(text) * self._open[-1].linked

    def _end_text_block(self) -> None:
        if self._texts:
            block = self._open[-1].block
            text = " ".join("".join(self._texts).split())
            if text:
                chars = max(len(text) - self._link_chars, 0)
                block.children.append(
                    Node(TEXT, child_key(block.key, f">{text}"), [], chars, False, text)
                )
            self._texts, self._link_chars = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        if tag in ("br", "hr"):
            self._end_text_block()
        if (
            tag in _VOID_TAGS
            or attributes.endswith("/")
            and tag not in _BLOCK_TAGS
            and tag != "a"
        ):
            return
        label, is_hidden, is_boilerplate = self._describe(
            tag, attributes, bool(self._counts["article"] or self._counts["main"])
        )
        if tag in _BLOCK_TAGS:
            self._end_text_block()
            while (open_tag := self._open[-1].block_tag) in _IMPLIED_END_TAGS.get(
                tag, _AUTO_CLOSED_TAGS
            ) and self._counts[open_tag]:
                self._end(open_tag)
            if tag in ("html", "body"):
                return
        parent = self._open[-1]
        is_hidden |= parent.hidden or tag in _SKIPPED_TAGS
        if tag not in _BLOCK_TAGS:
            block, block_tag = parent.block, parent.block_tag
            is_hidden |= is_boilerplate and not (
                self._counts["pre"] or self._counts["code"]
            )
        else:
            block = Node(
                label, child_key(parent.block.key, label), [], 0, is_boilerplate
            )
            block_tag = tag
            if not is_hidden:
                parent.block.children.append(block)
        self._open.append(
            _OpenElement(tag, block, is_hidden, parent.linked or tag == "a", block_tag)
        )
        self._counts[tag] += 1

    def _end(self, tag: str) -> None:
        while self._counts[tag]:
            if self._open[-1].tag in _BLOCK_TAGS:
                self._end_text_block()
            closed_tag = self._open.pop().tag
            self._counts[closed_tag] -= 1
            if closed_tag == tag:
                break


def _describe(tag: str, attributes: str, in_article: bool) -> tuple[str, bool, bool]:
    """Return an element's label, whether it is hidden and whether it looks like boilerplate.

    The label is the tag plus the first class, id or role name, with serial numbers removed.
    """
    attrs = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes.lower())
    }
    names = " ".join(attrs.get(name, "") for name in ("class", "id", "role"))
    is_hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    words_by_name = {
        name: words
        for name in names.split()
        if (words := set(re.findall("[a-z]+", name)))
    }
    is_article = tag == "main" or any(
        words <= _ARTICLE_WORDS for words in words_by_name.values()
    )

    def is_boilerplate_name(name: str, words: set[str]) -> bool:
        # A name made only of article words overrides partial boilerplate matches, as in ``post has-comments``.
        if is_article or words.isdisjoint(_BOILERPLATE_WORDS):
            return words <= _BOILERPLATE_WORDS
        # Content elements are often named after their topic, such as ``market-share``, so require a stricter match.
        is_content = (
            tag == "section"
            or tag in PROSE_TAGS
            or tag not in _BLOCK_TAGS
            or in_article
            and name == attrs.get("id")
        )
        return not is_content or words <= _BOILERPLATE_WORDS | _LAYOUT_WORDS

    is_landmark = (
        tag == "form" or tag in LANDMARK_TAGS and not (tag == "header" and in_article)
    )
    is_boilerplate = is_landmark or any(
        is_boilerplate_name(*item) for item in words_by_name.items()
    )
    return (
        ".".join([tag, *_SERIAL_NUMBER.sub("", names).split()[:1]]),
        is_hidden,
        is_boilerplate,
    )


# _Match is an alignment score with the keys of identical text blocks. _Siblings is a pair of sibling lists to align.
_Match = tuple[int, tuple[int, ...]]
_Siblings = tuple[list[Node], list[Node]]


def match_trees(left: Node, right: Node) -> _Match:
    """Return the optimal alignment's score and identical text block keys, using simple tree matching (Yang, 1991).

    Nodes match if their labels are equal and their parents match, preserving sibling order. A match scores 1, or 2 for
    identical text blocks.
    """
    stack = [_match_siblings([left], [right])]
    match = None
    while stack:
        try:
            stack.append(_match_siblings(*stack[-1].send(match)))
            match = None
        except StopIteration as stop:
            stack.pop()
            match = stop.value
    return match


def _match_siblings(
    left: list[Node], right: list[Node]
) -> Generator[_Siblings, _Match, _Match]:
    """Align two sibling lists, yielding subproblems to the caller instead of recursing."""
    if len(left) > 1 and len(left) * len(right) > _MAX_DP_CELLS:
        matches = []
        for subproblem in _split_alignment(left, right):
            matches.append((yield subproblem))
        return sum(score for score, _ in matches), tuple(
            key for _, matched_keys in matches for key in matched_keys
        )
    prev_row = [(0, ())] * (len(right) + 1)
    for left_node in left:
        row = [(0, ())]
        for right_node, diagonal, above in zip(right, prev_row, prev_row[1:]):
            row.append(above if above[0] >= row[-1][0] else row[-1])
            if left_node.label == right_node.label:
                score, matched_keys, pending_children = _match_chains(
                    left_node, right_node
                )
                if pending_children:
                    children_score, matched_keys = yield pending_children
                    score += children_score
                if diagonal[0] + score > row[-1][0]:
                    row[-1] = diagonal[0] + score, diagonal[1] + matched_keys
        prev_row = row
    return prev_row[-1]


def _match_chains(
    left: Node, right: Node
) -> tuple[int, tuple[int, ...], _Siblings | None]:
    """Match two single-child chains, returning the score, identical text keys and any children left to align."""
    score = 0
    while left.label == right.label:
        if left.label == TEXT:
            return (
                (score + 2, (left.key,), None)
                if left.key == right.key
                else (score + 1, (), None)
            )
        if not len(left.children) == len(right.children) == 1:
            return score + 1, (), (left.children, right.children)
        score = score + 1
        left = left.children[0]
        right = right.children[0]
    return score, (), None


def _split_alignment(left: list[Node], right: list[Node]) -> list[_Siblings]:
    """Split two lists along an optimal alignment: at their common prefix and suffix, or in half (Hirschberg, 1975)."""

    def differs_at(idx: int) -> bool:
        return flatten_tree(left[idx]) != flatten_tree(right[idx])

    min_len = min(len(left), len(right))
    prefix_len = next((idx for idx in range(min_len) if differs_at(idx)), min_len)
    suffix_len = next(
        (idx for idx in range(min_len - prefix_len) if differs_at(~idx)),
        min_len - prefix_len,
    )
    if prefix_len or suffix_len:
        prefix_pairs, suffix_pairs = (
            [([node], [node]) for node in nodes]
            for nodes in (left[:prefix_len], left[len(left) - suffix_len :])
        )
        return [
            *prefix_pairs,
            (
                left[prefix_len : len(left) - suffix_len],
                right[prefix_len : len(right) - suffix_len],
            ),
            *suffix_pairs,
        ]
    mid = len(left) // 2
    forward_scores = _compute_prefix_scores(left[:mid], right)
    backward_scores = _compute_prefix_scores(left[mid:][::-1], right[::-1])
    totals = forward_scores + backward_scores[::-1]
    best_splits = np.flatnonzero(totals == totals.max())
    split_idx = int(best_splits[len(best_splits) // 2])
    return [(left[:mid], right[:split_idx]), (left[mid:], right[split_idx:])]


def _compute_prefix_scores(left: list[Node], right: list[Node]) -> np.ndarray:
    """Return the best alignment score of ``left`` against each prefix of ``right``.

    Text found on only one side cannot match exactly, so nodes that differ only in such text are scored once.
    Pairs of nodes with no text in common are scored by structure alone.
    """

    def intern_subtree(
        node: Node, preserved_keys: Container[int], mask_key: int
    ) -> int:
        masked = _mask_text_keys(node, preserved_keys, mask_key)
        return subtrees.setdefault(masked.key, masked).key

    shared_keys = _collect_text_keys(left) & _collect_text_keys(right)
    subtrees = {}
    candidates = {}
    structures = {}
    inverted_index = defaultdict(list)
    candidate_indices = np.array(
        [
            candidates.setdefault(
                intern_subtree(node, shared_keys, -1), len(candidates)
            )
            for node in right
        ]
    )
    structure_indices = np.array(
        [
            structures.setdefault(
                intern_subtree(subtrees[subtree_key], (), -1), len(structures)
            )
            for subtree_key in candidates
        ]
    )
    for candidate_key, idx in candidates.items():
        for text_key in _collect_text_keys([subtrees[candidate_key]]):
            inverted_index[text_key].append((idx, candidate_key))

    @lru_cache(64)
    def score_structures(left_key: int) -> np.ndarray:
        return np.array(
            [
                match_trees(subtrees[left_key], subtrees[structure_key])[0]
                for structure_key in structures
            ]
        )

    @lru_cache(64)
    def score_candidates(left_key: int) -> np.ndarray:
        row = score_structures(intern_subtree(subtrees[left_key], (), -2))[
            structure_indices
        ]
        for idx, candidate_key in dict(
            entry
            for text_key in _collect_text_keys([subtrees[left_key]])
            for entry in inverted_index[text_key]
        ).items():
            row[idx] = match_trees(subtrees[left_key], subtrees[candidate_key])[0]
        return row[candidate_indices]

    best_scores = np.zeros(len(right) + 1, np.int64)
    for left_node in left:
        best_scores[1:] = np.maximum.accumulate(
            np.maximum(
                best_scores[1:],
                best_scores[:-1]
                + score_candidates(intern_subtree(left_node, shared_keys, -2)),
            )
        )
    return best_scores


def _collect_text_keys(nodes: Iterable[Node]) -> set[int]:
    return {
        descendant.key
        for node in nodes
        for descendant in all_nodes(node)
        if descendant.label == TEXT
    }


def _mask_text_keys(root: Node, preserved_keys: Container[int], mask_key: int) -> Node:
    """Copy a tree, setting text keys not in ``preserved_keys`` to ``mask_key`` and element keys to subtree hashes."""
    copies = {}
    for node in reversed(all_nodes(root)):
        if node.label == TEXT:
            copies[id(node)] = Node(
                TEXT, node.key if node.key in preserved_keys else mask_key, []
            )
        else:
            children = [copies[id(child)] for child in node.children]
            copies[id(node)] = Node(
                node.label,
                child_key(
                    0, f"{node.label}{[child_copy.key for child_copy in children]}"
                ),
                children,
            )
    return copies[id(root)]
