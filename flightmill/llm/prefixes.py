"""Signatures from combinations of prefix tokens (Wang et al., 2016, partitioned k-wise filtering).

Tokens are sorted by ascending frequency and bucketed into frequency classes. A rare token is a
signature on its own; in class k, a signature combines k tokens, which is far more selective. To
limit the number of combinations in a long prefix, each class is hash-partitioned into *groups*, and
tokens are combined only within a group.

Two sets with no common signature share at most k - 1 tokens per group, so each additional token in
a group is a guaranteed mismatch. The prefix is extended until it has more mismatches than the
similarity threshold allows. Similar sets therefore always share a signature.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from flightmill.llm import arrays

# Combinations may leave at most (minimum overlap / _SLACK_DIVISOR) tokens unmatched.
_SLACK_DIVISOR = 3


def min_overlap(size: int, percent: int) -> int:
    """Return the minimum overlap with a similar set, which is also that set's minimum size."""
    return -(-size * percent // 100)


def compute_signatures(
    tokens: np.ndarray,
    frequencies: np.ndarray,
    percent: int,
    class_limits: Sequence[int],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the signatures of a non-empty set and an overlap upper bound for each.

    The bound applies to any other set for which this is the first common signature.
    A token belongs to class k if its frequency exceeds k - 1 of the ascending ``class_limits``.

    The number of groups must grow with set size but be equal for both sets of a pair. Sizes are
    therefore bucketed into power-of-two tiers, and a set emits signatures for every tier that a
    smaller similar set could fall into.
    """
    order = np.lexsort((tokens, frequencies))
    tokens = tokens[order]
    classes = 1 + np.searchsorted(class_limits, frequencies[order])
    required_overlap = min_overlap(len(tokens), percent)
    slack_per_group = max(sum(range(len(class_limits) + 1)), 1)
    tier_signatures = []
    for tier in range(required_overlap.bit_length() - 1, len(tokens).bit_length()):
        num_groups = min_overlap(1 << tier, percent) // (
            _SLACK_DIVISOR * slack_per_group
        )
        arities = classes if num_groups else np.ones_like(classes)
        sums, mismatches = _prefix_combinations(
            tokens, arities, max(num_groups, 1), len(tokens) - required_overlap
        )
        tier_signatures.append((sums + np.uint64(tier), len(tokens) - mismatches))
    signatures, overlap_bounds = map(np.concatenate, zip(*tier_signatures))
    return signatures, overlap_bounds


def _prefix_combinations(
    tokens: np.ndarray, arities: np.ndarray, num_groups: int, max_mismatches: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each prefix combination's sum and the guaranteed mismatches before its last token."""
    group_ids = arities * num_groups + (tokens % np.uint64(num_groups)).view(np.int64)
    group_order = np.argsort(group_ids, kind="stable")
    rank_in_group = np.empty(len(tokens), np.int64)
    group_starts = arrays.find_run_starts(group_ids[group_order])
    rank_in_group[group_order] = arrays.get_positions_in_runs(
        np.diff(group_starts, append=len(tokens))
    )
    completes_combination = rank_in_group >= arities - 1
    mismatches = np.cumsum(completes_combination) - completes_combination

    tokens, arities, rank_in_group, mismatches = (
        column[group_order] for column in (tokens, arities, rank_in_group, mismatches)
    )
    # Build each combination backwards from its last token, adding earlier tokens from its group.
    first = np.flatnonzero(mismatches <= max_mismatches)
    last = first
    sums = tokens[first]
    combinations = []
    for size in range(1, arities.max() + 1):
        is_complete = arities[last] == size
        combinations.append((sums[is_complete], mismatches[last[is_complete]]))
        num_choices = np.where(is_complete, 0, rank_in_group[first])
        first = (
            np.repeat(first, num_choices)
            - 1
            - arrays.get_positions_in_runs(num_choices)
        )
        last = np.repeat(last, num_choices)
        sums = np.repeat(sums, num_choices) + tokens[first]
    sums, mismatches = map(np.concatenate, zip(*combinations))
    return sums, mismatches
