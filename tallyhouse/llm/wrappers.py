"""Wrapper induction: align a host's pages with one template tree, whose nodes are called *slots*.

Trees are aligned by the simple tree matching of Yang, "Identifying Syntactic Differences Between
Two Programs" (1991).
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple, Self

import xxhash

from tallyhouse.llm.html_tree import PROSE_TAGS, ROOT, Tree, get_tag

# Cap the wrapper's size to bound the cost of aligning a page. Further nodes get slot ids derived
# from their paths, and these slots are aggregated and classified like any other.
MAX_SLOTS = 2_000
MAX_SIBLING_SLOTS = 100

# A text counts as constant if it appears on this fraction of the pages that use a slot.
SHARE_OF_SLOT = 0.8

# Link density above which a slot is treated as a menu.
_MENU_SHARE = 0.75
# Minimum fraction of the varying text for a main container, with and without a markup hint.
_MARKED_SHARE = 0.2
_DOMINANT_SHARE = 0.6
# Pages whose main content overlaps this much are versions of one article, not a template.
_VERSIONS_SHARE = 2 / 3
# Text shorter than a sentence may be just a date or counter that differs between near-duplicates.
_SENTENCE_CHARS = 120


class Slot(NamedTuple):
    """Statistics for one slot across a host's pages: characters per page and constant texts.

    ``copies`` describes the slot's non-constant texts within one layout. Each pair holds a page
    count and the character count of the texts that appear on that many of the host's pages.
    """

    chars: float = 0.0
    linked_chars: float = 0.0
    constant_chars: float = 0.0
    constants: Sequence[int] = ()
    pages: int = 0
    is_rare: bool = False
    copies: Sequence[Sequence[int]] = ()


@dataclass(eq=False)
class _Node:
    label: str
    children: list["_Node"] = field(default_factory=list)

    @classmethod
    def of(cls, tree: Tree) -> Self:
        return cls(tree[0], [cls.of(child) for child in tree[1]])

    @property
    def tag(self) -> str:
        return get_tag(self.label)

    def tree(self) -> Tree:
        return self.label, tuple(child.tree() for child in self.children)

    def preorder(self) -> Iterator["_Node"]:
        yield self
        for child in self.children:
            yield from child.preorder()


def induce_wrapper(trees: Iterable[Tree], max_slots: int = MAX_SLOTS) -> Tree:
    """Build a wrapper by aligning the trees in turn and adding slots for unmatched nodes."""
    wrapper, slots_left = _Node(ROOT), max_slots - 1
    for tree in trees:
        page = _Node.of(tree)
        slots = dict(_match_trees(page, wrapper))
        for node in (node for node in page.preorder() if node in slots):
            siblings, position = slots[node].children, 0
            for child in node.children:
                if (
                    child not in slots
                    and slots_left
                    and len(siblings) < MAX_SIBLING_SLOTS
                ):
                    slots[child], slots_left = _Node(child.label), slots_left - 1
                    siblings.insert(position, slots[child])
                if child in slots:
                    position = siblings.index(slots[child], position) + 1
        if not slots_left:
            break
    return wrapper.tree()


def align(tree: Tree, wrapper: Tree) -> list[int]:
    """Return the slot id of each node in the tree, with nodes and slots numbered in preorder.

    A node missing from the wrapper gets a negative id, which is the same on every page that has
    the same path down from an aligned node.
    """
    page = _Node.of(tree)
    wrapper_root = _Node.of(wrapper)
    slot_ids = {slot: index for index, slot in enumerate(wrapper_root.preorder())}
    slots = {node: slot_ids[slot] for node, slot in _match_trees(page, wrapper_root)}
    for node in page.preorder():
        label_counts: Counter[str] = Counter()
        for child in (child for child in node.children if child not in slots):
            label_counts[child.label] += 1
            path = f"{slots[node]}/{child.label}[{label_counts[child.label]}]"
            slots[child] = ~(xxhash.xxh64_intdigest(path.encode()) >> 1)
    return [slots[node] for node in page.preorder()]


def find_content_nodes(tree: Tree, slots: Sequence[Slot]) -> dict[int, Sequence[int]]:
    """Map the index of each article node to the hashes of its boilerplate texts.

    Text that varies between pages is content, unless it is a menu or, like adverts and teasers,
    lies outside the subtree that holds most of the varying text. A headline may appear anywhere.

    Pages with rare slots that differ by less than a sentence may be very short articles or
    near-duplicates of a long one. For these, the content from both interpretations is kept.
    """
    content = _find_article_nodes(tree, slots)
    kept_chars = sum(
        slots[n].chars - (slots[n].constant_chars if content[n] else 0) for n in content
    )
    rare_chars = sum(slot.constant_chars for slot in slots if slot.is_rare)
    if kept_chars < _SENTENCE_CHARS and rare_chars >= _VERSIONS_SHARE * (
        rare_chars + kept_chars
    ):
        relaxed_slots = [
            s._replace(constant_chars=0, constants=()) if s.is_rare else s
            for s in slots
        ]
        content |= _find_article_nodes(tree, relaxed_slots)
    return content


def _find_article_nodes(tree: Tree, slots: Sequence[Slot]) -> dict[int, Sequence[int]]:
    root = _Node.of(tree)
    node_slots = {
        node: slot
        for node, slot in zip(root.preorder(), slots)
        if node.tag == "h1" or slot.linked_chars <= _MENU_SHARE * slot.chars
    }
    varying = {
        node: slot.chars - slot.constant_chars for node, slot in node_slots.items()
    }
    for article in (node for node in root.preorder() if node.tag == "article"):
        varying |= {
            node: node_slots[node].chars
            for node in article.preorder()
            if node in node_slots
        }
    if not any(varying.values()):
        varying = {node: slot.chars for node, slot in node_slots.items()}

    region = root
    while region.tag != "article" and (
        container := _find_main_container(region, varying)
    ):
        region = container
    region_slots = {
        node: node_slots[node] for node in region.preorder() if node in node_slots
    }
    constant_chars = sum(slot.constant_chars for slot in region_slots.values())
    total_chars = sum(slot.chars for slot in region_slots.values())
    is_same_article = (
        region is not root and constant_chars >= _VERSIONS_SHARE * total_chars
    )
    copies: Counter[int] = Counter()
    for slot in region_slots.values():
        copies.update(dict(slot.copies))
    content = {
        node: (
            ()
            if is_same_article or _is_slot_exclusive_to_article(slot, copies)
            else slot.constants
        )
        for node, slot in region_slots.items()
    }
    if not any(node.tag == "h1" for node in region_slots):
        content |= {
            node: () if _is_slot_exclusive_to_article(slot, copies) else slot.constants
            for node, slot in node_slots.items()
            if node.tag == "h1"
        }
    return {
        index: content[node]
        for index, node in enumerate(root.preorder())
        if node in content
    }


def _is_slot_exclusive_to_article(slot: Slot, copies: Counter[int]) -> bool:
    """Return whether the article appears on about as many pages as use the slot.

    If so, the slot's text belongs to the article. ``copies`` maps a page count to the number of
    article characters that appear on that many pages.
    """
    shared_chars = sum(
        chars for pages, chars in copies.items() if pages >= SHARE_OF_SLOT * slot.pages
    )
    return shared_chars > 0 and shared_chars >= _VERSIONS_SHARE * copies.total()


def _find_main_container(parent: _Node, varying: dict[_Node, float]) -> _Node | None:
    """Return the child container of ``parent`` that holds the whole article, if any."""
    weights = {
        child: sum(varying.get(node, 0) for node in child.preorder())
        for child in parent.children
    }
    total_chars = sum(weights.values()) + varying.get(parent, 0)
    containers = [
        child
        for child, weight in weights.items()
        if weight and child.tag not in PROSE_TAGS
    ]
    content_tags = {
        child: {
            node.tag
            for node in child.preorder()
            if any(varying.get(descendant) for descendant in node.preorder())
        }
        for child in containers
    }
    has_prose = varying.get(parent) or any(
        weights[c] for c in weights if c.tag in PROSE_TAGS
    )
    for hints in ({"main", "article"}, {"h1"}, None):
        candidates = [
            c
            for c in containers
            if (content_tags[c] & hints if hints else not has_prose)
        ]
        if not candidates:
            continue
        best = max(candidates, key=weights.get)
        body_chars = weights[best] - sum(
            varying.get(n, 0) for n in best.preorder() if n.tag == "h1"
        )
        # Named siblings with the same label are sections of one article.
        is_named = best.tag == "section" or best.label != best.tag
        is_section = (
            is_named and sum(child.label == best.label for child in containers) > 1
        )
        if (
            not is_section
            and body_chars
            >= (_MARKED_SHARE if hints else _DOMINANT_SHARE) * total_chars
        ):
            return best
    return None


def _match_trees(left: _Node, right: _Node) -> list[tuple[_Node, _Node]]:
    """Return a maximum matching of same-label nodes that preserves parents and sibling order."""
    if left.label != right.label:
        return []
    child_matches = [
        [_match_trees(a, b) for b in right.children] for a in left.children
    ]
    max_sizes = [[0] * (len(right.children) + 1)]
    for row in child_matches:
        prev_sizes, sizes = max_sizes[-1], [0]
        for column, pairs in enumerate(row):
            sizes.append(
                max(
                    sizes[column],
                    prev_sizes[column + 1],
                    prev_sizes[column] + len(pairs),
                )
            )
        max_sizes.append(sizes)

    pairs = [(left, right)]
    row = len(left.children)
    column = len(right.children)
    while row and column:
        if max_sizes[row][column] == max_sizes[row][column - 1]:
            column -= 1
        elif max_sizes[row][column] == max_sizes[row - 1][column]:
            row -= 1
        else:
            row, column = row - 1, column - 1
            pairs += child_matches[row][column]
    return pairs
