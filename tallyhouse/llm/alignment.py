"""Banded pairwise sequence alignment using only insertions and deletions."""

from collections.abc import Hashable, Sequence
from math import ceil

import numpy as np

STRIP = 2048

# Prevents floating-point error from rejecting a pair that is exactly at the threshold.
TOLERANCE = 1e-9


def meets_alignment_threshold(
    left: Sequence[int], right: Sequence[int], threshold: float
) -> bool:
    """Check whether the fraction of matching columns in the best alignment reaches ``threshold``.

    This fraction equals the multiset Jaccard similarity when the shared items appear in the same
    order, and is lower otherwise. Two empty sequences are considered identical.

    Items unique to one sequence never match, and a common prefix or suffix always does, so both
    are stripped first. This keeps the best alignment of near duplicates close to the diagonal
    regardless of their length.
    """
    min_matches = ceil(
        (len(left) + len(right)) * threshold / (1 + threshold) - TOLERANCE
    )
    items, codes = np.unique(np.concatenate([left, right]), return_inverse=True)
    seqs = codes[: len(left)], codes[len(left) :]
    shared_counts = np.minimum(
        *(np.bincount(seq, minlength=len(items)) for seq in seqs)
    )
    if shared_counts.sum() < min_matches:
        return False
    seqs = [seq[shared_counts[seq] > 0] for seq in seqs]
    for _ in range(2):
        prefix_len = _common_prefix_length(*seqs)
        seqs, min_matches = [
            seq[prefix_len:][::-1] for seq in seqs
        ], min_matches - prefix_len
    return min_matches <= 0 or _has_min_matches(
        *(seq.tolist() for seq in seqs), min_matches
    )


def matches_in_band(
    left: Sequence[Hashable], right: Sequence[Hashable], behind: int, ahead: int
) -> int:
    """Return the length of the longest common subsequence (LCS) within a diagonal band.

    The result is exact if the LCS matches each ``i`` within ``[i - behind, i + ahead]``, and may be
    lower otherwise. The bit-parallel algorithm (Hyyrö 2004) stores each column of a strip of the DP
    table in one integer, and visits only the columns that intersect the band.
    """
    carries = bytearray(len(right))
    for start in range(0, len(left), STRIP):
        strip = left[start : start + STRIP]
        match_masks: dict[Hashable, int] = {}
        for row, item in enumerate(strip):
            match_masks[item] = match_masks.get(item, 0) | 1 << row
        unmatched = full_mask = (1 << len(strip)) - 1
        for column in range(
            max(start - behind, 0), min(start + len(strip) + ahead, len(right))
        ):
            matches = unmatched & match_masks.get(right[column], 0)
            total = unmatched + matches + carries[column]
            carries[column] = total > full_mask
            unmatched = (total | (unmatched - matches)) & full_mask
    return sum(carries)


def _has_min_matches(left: list[int], right: list[int], min_matches: int) -> bool:
    """Widen the band (Ukkonen 1985) until it yields enough matches or covers all feasible paths."""
    behind = len(left) - min_matches
    ahead = len(right) - min_matches
    width = STRIP
    while (
        matches_in_band(left, right, min(behind, width), min(ahead, width))
        < min_matches
    ):
        if width >= max(behind, ahead):
            return False
        width *= 4
    return True


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    """Return the length of the longest common prefix of two sequences."""
    length = min(len(left), len(right))
    return int(np.append(left[:length] != right[:length], True).argmax())
