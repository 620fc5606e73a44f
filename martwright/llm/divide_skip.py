"""T-occurrence search over an inverted index of the sets within a single task.

Based on Li, Lu and Lu, "Efficient Merging and Filtering Algorithms for Approximate String Searches"
(ICDE 2008). Near-duplicates produce many identical posting lists, so the lists are deduplicated and
weighted by their count.
"""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heappush
from math import log2
from typing import NamedTuple

import numpy as np

from martwright.llm.arrays import unflatten_bytes, sizes_to_group_ids, find_run_starts

# Cost of a binary search probe relative to a merge step. Determines how many lists count as long.
_PROBE_COST = 0.0085


class PostingList(NamedTuple):
    """Sorted ids of the sets containing an element. ``weight`` elements share this same list."""

    members: list[int]
    weight: int


def merge_similar(
    sets: Sequence[np.ndarray], labels: np.ndarray, threshold_pct: int
) -> np.ndarray:
    """Merge the group ``labels`` of sets with at least ``threshold_pct`` percent Jaccard similarity.

    ``sets`` must be sorted by ascending size. Merged groups take the smaller label. Sets already in
    the same group are not compared, so a near-duplicate cluster costs about one comparison per set.
    """
    sizes = np.array([len(elements) for elements in sets])
    lists_by_set = _build_inverted_index(sets, sizes)
    shared_counts = np.array(
        [sum(postings.weight for postings in lists) for lists in lists_by_set]
    )
    labels = labels.copy()
    for query, lists in enumerate(lists_by_set):
        min_overlaps = -(
            -threshold_pct * (sizes[:query] + sizes[query]) // (100 + threshold_pct)
        )
        can_match = (
            np.minimum(shared_counts[:query], shared_counts[query]) >= min_overlaps
        )
        candidates = np.flatnonzero(
            can_match & (labels[:query] != labels[query])
        ).tolist()
        if not candidates:
            continue
        for candidate, overlap in divide_skip(
            lists, int(min_overlaps[candidates[0]]), candidates
        ):
            if overlap >= min_overlaps[candidate]:
                min_label, max_label = sorted(labels[[query, candidate]])
                labels[labels == max_label] = min_label
                candidates[:] = np.flatnonzero(
                    can_match & (labels[:query] != labels[query])
                ).tolist()
    return labels


def divide_skip(
    lists: Sequence[PostingList], threshold: int, candidates: list[int]
) -> Iterator[tuple[int, int]]:
    """Yield (set id, weight) for candidates whose total posting list weight reaches ``threshold``.

    ``lists`` must be sorted longest first. Long lists are excluded from the merge while their total
    weight stays below the threshold, so every match must appear in a short list and is only then
    probed in the long ones. ``candidates`` must be ascending and may be shrunk between yields.
    """
    max_long_weight = threshold / (_PROBE_COST * log2(len(lists[0].members) + 1) + 1)
    split = long_weight = 0
    while split < len(lists) and long_weight + lists[split].weight <= max_long_weight:
        split, long_weight = split + 1, long_weight + lists[split].weight
    long_lists = lists[:split][::-1]
    for member, weight in _merge_skip(
        lists[split:], threshold - long_weight, candidates
    ):
        weight += long_weight
        for members, list_weight in long_lists:
            index = bisect_left(members, member)
            if index == len(members) or members[index] != member:
                weight -= list_weight
                if weight < threshold:
                    break
        else:
            yield member, weight


def _merge_skip(
    lists: Sequence[PostingList], threshold: int, candidates: list[int]
) -> Iterator[tuple[int, int]]:
    """Merge posting lists using a heap, skipping members that cannot reach ``threshold``."""
    heap = [
        (postings.members[0], list_index) for list_index, postings in enumerate(lists)
    ]
    heapify(heap)
    while heap:
        member, popped, weight = heap[0][0], [], 0
        while heap and heap[0][0] == member:
            popped.append(heappop(heap)[1])
            weight += lists[popped[-1]].weight
        target = member + 1
        if weight < threshold:
            while heap and weight + lists[heap[0][1]].weight < threshold:
                popped.append(heappop(heap)[1])
                weight += lists[popped[-1]].weight
            if not heap:
                return
            target = heap[0][0]
        elif _first_at_least(candidates, member) == member:
            yield member, weight
        if (target := _first_at_least(candidates, target)) is None:
            return
        for list_index in popped:
            if (head := _first_at_least(lists[list_index].members, target)) is not None:
                heappush(heap, (head, list_index))


def _first_at_least(members: list[int], target: int) -> int | None:
    index = bisect_left(members, target)
    return members[index] if index < len(members) else None


def _build_inverted_index(
    sets: Sequence[np.ndarray], sizes: np.ndarray
) -> list[list[PostingList]]:
    """Return, for each set, the posting lists it shares with other sets, longest first."""
    elements = np.concatenate(sets)
    order = np.argsort(elements, kind="stable")
    set_ids = sizes_to_group_ids(sizes)[order]
    offsets = np.append(find_run_starts(elements[order]), len(order))
    encoded_lists = unflatten_bytes(set_ids.view(np.uint8), offsets * set_ids.itemsize)
    distinct_lists, weights = (
        encoded_lists.filter(np.diff(offsets) > 1).value_counts().flatten()
    )
    lists = [
        PostingList(np.frombuffer(members, set_ids.dtype).tolist(), weight)
        for members, weight in zip(distinct_lists.to_pylist(), weights.to_pylist())
    ]
    lists_by_set: list[list[PostingList]] = [[] for _ in sets]
    for postings in sorted(lists, key=lambda postings: -len(postings.members)):
        for member in postings.members:
            lists_by_set[member].append(postings)
    return lists_by_set
