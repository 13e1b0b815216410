"""Byte-pair merging driven by a segment tree.

Leaf ``i`` of a piece's tree holds ``rank * width + i`` for the pair of tokens that starts at byte
``i``, and each internal node holds the minimum of its children. The root is therefore the leftmost
pair of lowest rank. A merge updates three leaves, those of the two tokens and of the active token
before them, and each update propagates up at most ``log2(width)`` nodes.

A token's id is its rank. The ``sentinel`` id, greater than all ranks, marks padding, positions
vacated by a merge and unmergeable pairs. The last position is always padding and serves as both
the predecessor of the first token and the successor of the last.
"""

from array import array
from collections.abc import Callable, Sequence

import numpy as np


def merge_piece(
    tokens: Sequence[int], get_rank: Callable[[int, int], int], sentinel: int
) -> list[int]:
    """Apply BPE merges to a piece of any length, given as byte token ids, in O(n log n) steps."""
    width = 1 << len(tokens).bit_length()
    tokens = [*tokens, *[sentinel] * (width - len(tokens))]
    next_pos = array("q", range(1, width + 1))
    prev_pos = array("q", [width - 1, *range(width - 1)])
    tree = array("q", [sentinel * width]) * (2 * width)
    for position in range(width - 1):
        tree[width + position] = (
            get_rank(tokens[position], tokens[position + 1]) * width + position
        )
    for node in range(width - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])

    def update(position: int, rank: int) -> None:
        node = width + position
        min_key = rank * width + position
        while node and tree[node] != min_key:
            tree[node] = min_key
            if tree[node ^ 1] < min_key:
                min_key = tree[node ^ 1]
            node >>= 1

    while tree[1] < sentinel * width:
        rank, left = divmod(tree[1], width)
        before, right = prev_pos[left], next_pos[left]
        after = next_pos[right]
        tokens[left], tokens[right] = rank, sentinel
        next_pos[left], prev_pos[after] = after, left
        update(right, sentinel)
        update(before, get_rank(tokens[before], rank))
        update(left, get_rank(rank, tokens[after]))
    return [token for token in tokens if token != sentinel]


def merge_piece_batch(
    tokens: np.ndarray,
    initial_ranks: np.ndarray,
    get_ranks: Callable[[np.ndarray, np.ndarray], np.ndarray],
    sentinel: int,
) -> np.ndarray:
    """Vectorized `merge_piece` for many short pieces, applying one merge per piece in each step.

    ``tokens`` has one padded row per piece and a power-of-two width; ``initial_ranks`` holds the
    ranks of its adjacent pairs. The result has the same shape as ``tokens``.
    """
    n_pieces, width = tokens.shape
    depth = width.bit_length() - 1
    trees = np.full((n_pieces, 2 * width), sentinel * width, np.int64)
    trees[:, width:-1] = initial_ranks * width + np.arange(width - 1)
    for level in (1 << shift for shift in reversed(range(depth))):
        children = trees[:, 2 * level : 4 * level]
        trees[:, level : 2 * level] = np.minimum(children[:, ::2], children[:, 1::2])

    # Flatten the arrays: a piece's tokens begin at `start` and its tree at `2 * start`.
    trees, tokens = trees.ravel(), tokens.flatten()
    next_pos = np.arange(1, tokens.size + 1)
    prev_pos = np.arange(-1, tokens.size - 1)
    prev_pos[::width] += width
    start = np.arange(0, tokens.size, width)

    def update(token_index: np.ndarray, rank: np.ndarray | int) -> None:
        position = token_index - start
        tree_offset = 2 * start
        node = width + position
        min_key = rank * width + position
        for _ in range(depth):
            node_index = tree_offset + node
            trees[node_index] = min_key
            min_key = np.minimum(min_key, trees[node_index ^ 1])
            node >>= 1
        trees[tree_offset + 1] = min_key

    while len(start := start[trees[2 * start + 1] < sentinel * width]):
        root = trees[2 * start + 1]
        rank, left = root >> depth, start + (root & (width - 1))
        before, right = prev_pos[left], next_pos[left]
        after = next_pos[right]
        tokens[left], tokens[right] = rank, sentinel
        next_pos[left], prev_pos[after] = after, left
        update(right, sentinel)
        update(before, get_ranks(tokens[before], rank))
        update(left, get_ranks(rank, tokens[after]))
    return tokens.reshape(n_pieces, width)
