"""Patience diff: align two sequences on the items that occur exactly once in each."""

from bisect import bisect_left
from collections.abc import Hashable, Sequence


def align(
    source: Sequence[Hashable], target: Sequence[Hashable]
) -> list[tuple[int, int]]:
    """Return the index pairs (i, j) of matching items, increasing in both i and j.

    The anchors are the longest common subsequence of the items that are unique on both sides.
    Segments between anchors are aligned the same way. If a segment has no anchor, its common
    prefix and suffix are matched.
    """
    matches = []
    segments = [(range(len(source)), range(len(target)))]
    while segments:
        left, right = segments.pop()
        if not left or not right:
            continue
        target_positions = _unique_positions(target, right)
        source_positions = _unique_positions(source, left).items()
        anchors = _longest_increasing_subsequence(
            [
                (i, target_positions[item])
                for item, i in source_positions
                if item in target_positions
            ]
        )
        if anchors:
            matches += anchors
            boundaries = [
                (left.start - 1, right.start - 1),
                *anchors,
                (left.stop, right.stop),
            ]
            for (i, j), (next_i, next_j) in zip(boundaries, boundaries[1:]):
                segments.append((range(i + 1, next_i), range(j + 1, next_j)))
            continue
        while left and right and source[left[0]] == target[right[0]]:
            matches.append((left[0], right[0]))
            left, right = left[1:], right[1:]
        while left and right and source[left[-1]] == target[right[-1]]:
            matches.append((left[-1], right[-1]))
            left, right = left[:-1], right[:-1]
    return sorted(matches)


def align_with_moves(
    source: Sequence[Hashable], target: Sequence[Hashable]
) -> list[tuple[int, int]]:
    """Return the matches from ``align`` plus those in moved blocks, sorted by j.

    A moved block is detected by an anchor that was skipped for being out of order. The match is
    extended from that anchor in both directions while the items are equal. Each index in
    ``target`` is matched at most once.
    """
    target_to_source = {j: i for i, j in align(source, target)}
    source_positions = _unique_positions(source, range(len(source)))
    for item, anchor in _unique_positions(target, range(len(target))).items():
        if anchor in target_to_source or item not in source_positions:
            continue
        forward = zip(
            range(source_positions[item], len(source)), range(anchor, len(target))
        )
        backward = zip(reversed(range(source_positions[item])), reversed(range(anchor)))
        for index_pairs in (forward, backward):
            for i, j in index_pairs:
                if j in target_to_source or source[i] != target[j]:
                    break
                target_to_source[j] = i
    return [(target_to_source[j], j) for j in sorted(target_to_source)]


def _unique_positions(items: Sequence[Hashable], indices: range) -> dict[Hashable, int]:
    positions: dict[Hashable, int | None] = {}
    for index in indices:
        positions[items[index]] = None if items[index] in positions else index
    return {item: index for item, index in positions.items() if index is not None}


def _longest_increasing_subsequence(
    pairs: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Find the longest subsequence with increasing second elements, using patience sorting."""
    pile_tops: list[int] = []
    piles: list[tuple] = []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        node = pair, piles[pile - 1] if pile else None
        pile_tops[pile : pile + 1], piles[pile : pile + 1] = [pair[1]], [node]
    subsequence = []
    node = piles[-1] if piles else None
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]
