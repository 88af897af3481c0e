"""Prefix-tree similarity join between two blocks of sets, run within a single task of the Jaccard join.

Each set is an ascending list of token IDs. A token represents ``weights[token]`` elements. A set may also have
elements that occur in no other set, which count only towards its size.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field
from fractions import Fraction
from itertools import groupby

import numpy as np

from gatesift.llm.batches import lengths_to_offsets, offsets_to_parent_indices

# Maximum tokens per edge, so that pruning bounds are also checked along paths that never branch.
_EDGE_TOKENS = 128
# Maximum cells in the token-by-probe membership matrix. Probes are processed in batches to stay within this limit.
_TABLE_CELLS = 32_000_000


@dataclass(frozen=True)
class Sets:
    tokens: np.ndarray
    bounds: np.ndarray
    sizes: np.ndarray

    def __len__(self) -> int:
        return len(self.sizes)

    def part(self, start: int, stop: int) -> "Sets":
        offsets = self.bounds[start : stop + 1]
        return Sets(
            self.tokens[offsets[0] : offsets[-1]],
            offsets - offsets[0],
            self.sizes[start:stop],
        )


@dataclass
class Node:
    """A tree node with the tokens on its incoming ``edge``, the sets that end at it, and subtree pruning bounds."""

    edge: np.ndarray
    ending: list[int]
    smallest_size: int
    longest_rest: int
    children: list["Node"] = field(default_factory=list)


def build_tree(sets: Sets, weights: np.ndarray) -> Node:
    """Build a prefix tree in which sets with a common token prefix share a path."""
    paths = np.split(sets.tokens, sets.bounds[1:-1])
    path_weights = np.diff(lengths_to_offsets(weights[sets.tokens])[sets.bounds])
    roots: list[Node] = []
    stack = [
        (roots, sorted(range(len(sets)), key=lambda row: paths[row].tolist()), 0, 0)
    ]
    while stack:
        siblings, rows, depth, prefix_weight = stack.pop()
        edge = _common_prefix(
            *(paths[row][depth : depth + _EDGE_TOKENS] for row in (rows[0], rows[-1]))
        )
        depth, prefix_weight = depth + len(edge), prefix_weight + weights[edge].sum()
        terminal_rows = [row for row in rows if len(paths[row]) == depth]
        node = Node(
            edge,
            terminal_rows,
            sets.sizes[rows].min(),
            path_weights[rows].max() - prefix_weight,
        )
        siblings.append(node)
        for _, child_rows in groupby(
            rows[len(terminal_rows) :], key=lambda row: paths[row][depth]
        ):
            stack.append((node.children, list(child_rows), depth, prefix_weight))
    return roots[0]


def _common_prefix(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    length = min(len(first), len(second))
    return first[: np.append(first[:length] != second[:length], True).argmax()]


def find_similar_sets(
    indexed_sets: Sets,
    probes: Sets,
    weights: np.ndarray,
    owned_token_mask: np.ndarray,
    threshold: Fraction,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield rows of ``indexed_sets`` with the indices of probes whose Jaccard similarity is at least ``threshold``.

    A pair is reported only if its first common token is set in ``owned_token_mask``; other tasks handle the rest.
    """
    tree = build_tree(indexed_sets, weights)
    batch_size = max(1, _TABLE_CELLS // max(1, len(weights)))
    for start in range(0, len(probes), batch_size):
        for row, matches in _traverse_tree(
            tree,
            indexed_sets.sizes,
            probes.part(start, start + batch_size),
            weights,
            owned_token_mask,
            threshold,
        ):
            yield row, matches + start


def _traverse_tree(
    tree: Node,
    sizes: np.ndarray,
    probes: Sets,
    weights: np.ndarray,
    owned_token_mask: np.ndarray,
    threshold: Fraction,
) -> Iterator[tuple[int, np.ndarray]]:
    """Traverse the tree with all probes at once, computing each edge's overlap once for all sets in its subtree."""
    probe_ids = offsets_to_parent_indices(probes.bounds)
    membership = np.zeros((len(weights), len(probes)), bool)
    membership[probes.tokens, probe_ids] = True
    probe_token_keys = probe_ids * len(weights) + probes.tokens
    prefix_sums = lengths_to_offsets(weights[probes.tokens])

    def meets_threshold(
        overlap: np.ndarray, candidates: np.ndarray, size: int
    ) -> np.ndarray:
        return threshold.denominator * overlap >= threshold.numerator * (
            probes.sizes[candidates] + size - overlap
        )

    stack = [(tree, np.arange(len(probes)), np.zeros(len(probes), np.int64))]
    while stack:
        node, candidates, overlap = stack.pop()
        if len(node.edge):
            edge_matches = membership[node.edge].take(candidates, axis=1)
            edge_overlap = np.einsum("t,tp->p", weights[node.edge], edge_matches)
            is_owned = np.ones(len(candidates), bool)
            newly_matched = np.flatnonzero((overlap == 0) & (edge_overlap > 0))
            is_owned[newly_matched] = owned_token_mask[
                node.edge[edge_matches[:, newly_matched].argmax(axis=0)]
            ]

            overlap = overlap + edge_overlap
            suffix_starts = np.searchsorted(
                probe_token_keys, candidates * len(weights) + node.edge[-1], "right"
            )
            max_remaining = np.minimum(
                prefix_sums[probes.bounds[candidates + 1]] - prefix_sums[suffix_starts],
                node.longest_rest,
            )
            can_match = is_owned & meets_threshold(
                overlap + max_remaining, candidates, node.smallest_size
            )
            candidates, overlap = candidates[can_match], overlap[can_match]
        if len(candidates):
            for row in node.ending:
                yield row, candidates[meets_threshold(overlap, candidates, sizes[row])]
            stack.extend((child, candidates, overlap) for child in node.children)
