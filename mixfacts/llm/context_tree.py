"""Prediction by partial matching (PPM) with static counts.

A byte is predicted from the longest context seen in training. If that context never preceded the
byte, the coder emits an escape and backs off to a context one byte shorter, ending at a uniform
distribution. Escapes use Moffat's method C, where the escape count is the number of distinct
candidate bytes, and bytes ruled out by a longer context are excluded. Counts are never updated, so
a byte's code length depends only on the bytes immediately before it.

An n-gram is a context plus the next byte, encoded as a big-endian integer. A key is an n-gram or
context prefixed with a 1 bit, which lets all lengths share one sorted array; ``key >> 8`` gives an
n-gram's context.
"""

import numpy as np


def suffix_keys(ngrams, length):
    """Return the key for the last ``length`` bytes of each n-gram."""
    marker = 256**length
    return ngrams % marker + marker


class ContextTree:
    """Next-byte counts for one language's contexts of up to ``order`` bytes.

    ``keys`` must include every suffix of each n-gram it contains.
    """

    def __init__(self, keys: np.ndarray, counts: np.ndarray, order: int) -> None:
        self._order = order
        sort_indices = np.argsort(keys)
        self._keys = keys[sort_indices]
        self._counts = counts[sort_indices]
        self._contexts, starts, self._distinct = np.unique(
            self._keys >> 8, return_index=True, return_counts=True
        )
        self._totals = np.add.reduceat(self._counts, starts)
        # Precompute the total count that escaping each context excludes from the next lower order.
        context_length = np.searchsorted(
            256 ** np.arange(2, order + 2), self._keys, "right"
        )
        suffix_indices, _ = _search_sorted(
            self._keys, suffix_keys(self._keys, context_length)
        )
        self._ruled_out = np.add.reduceat(self._counts[suffix_indices], starts)

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the bits needed to encode the last byte of each n-gram of ``order + 1`` bytes."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        excluded_count = excluded_distinct = np.zeros(len(ngrams), np.int64)
        for length in range(self._order + 1, 0, -1):
            keys = suffix_keys(ngrams[pending], length)
            node, has_context = _search_sorted(self._contexts, keys >> 8)
            entry, seen = _search_sorted(self._keys, keys)
            escape_count = self._distinct[node] - excluded_distinct
            total = self._totals[node] - excluded_count + escape_count
            weight = np.where(seen, self._counts[entry], escape_count)
            # Unseen contexts and contexts whose bytes are all excluded add no bits.
            has_cost = has_context & (escape_count > 0)
            bits[pending[has_cost]] += np.log2(total[has_cost] / weight[has_cost])
            pending = pending[~seen]
            node = node[~seen]
            has_context = has_context[~seen]
            excluded_count = self._ruled_out[node] * has_context
            excluded_distinct = self._distinct[node] * has_context
        bits[pending] += np.log2(256 - excluded_distinct)
        return bits


def _search_sorted(
    sorted_values: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each target's index in ``sorted_values`` and a mask of which targets were found."""
    indices = np.minimum(
        np.searchsorted(sorted_values, targets), len(sorted_values) - 1
    )
    return indices, sorted_values[indices] == targets
