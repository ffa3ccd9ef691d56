"""Brute-force reference implementations of the algorithms that cannot be expressed in SQL."""

from collections import Counter, defaultdict
from itertools import combinations


def settle(intervals):
    """Resolve (id, key, start, end) overlaps in id order; return (id, key, kept, displaced_by)."""
    accepted, results = defaultdict(list), []
    for interval_id, key, start, end in sorted(intervals):
        conflicts = [
            other_id
            for other_id, other_start, other_end in accepted[key]
            if other_start < end and start < other_end
        ]
        if not conflicts:
            accepted[key].append((interval_id, start, end))
        results.append((interval_id, key, not conflicts, min(conflicts, default=None)))
    return results


def replay_balances(opening_balance, deltas):
    """Return (applied, balance) after each delta, skipping debits that exceed the balance."""
    balance, steps = opening_balance, []
    for delta in deltas:
        applied = delta >= 0 or balance >= -delta
        balance += delta * applied
        steps.append((applied, balance))
    return steps


def count_frequent_itemsets(baskets, min_count):
    """Compute the support count of each frequent itemset of two or more items, level by level."""
    baskets_by_item = defaultdict(set)
    for basket_id, basket in enumerate(baskets):
        for item in basket:
            baskets_by_item[item].add(basket_id)
    level = {
        (item,): basket_ids
        for item, basket_ids in baskets_by_item.items()
        if len(basket_ids) >= min_count
    }
    support_counts = {}
    while level:
        level = {
            first + second[-1:]: shared_baskets
            for first, second in combinations(sorted(level), 2)
            if first[:-1] == second[:-1]
            and len(shared_baskets := level[first] & level[second]) >= min_count
        }
        support_counts |= {
            itemset: len(basket_ids) for itemset, basket_ids in level.items()
        }
    return support_counts


def component_roots(edges):
    """Map each node to the smallest node in its connected component."""
    neighbours = defaultdict(set)
    for left, right in edges:
        neighbours[left].add(right)
        neighbours[right].add(left)
    roots = {}
    for root in sorted(neighbours):
        frontier = [root]
        while frontier:
            if (node := frontier.pop()) not in roots:
                roots[node] = root
                frontier += neighbours[node]
    return roots


def check_packing(intervals, assignments):
    """Assert that `assignments`, mapping id to (slots needed, slot), is a valid minimal packing."""
    assert set(assignments) == {interval_id for interval_id, *_ in intervals}
    events = [(start, 1, key) for _, key, start, _ in intervals]
    events += [(end, -1, key) for _, key, _, end in intervals]
    active, peak = Counter(), Counter()
    for _, delta, key in sorted(events):
        active[key] += delta
        peak[key] = max(peak[key], active[key])
    available_from = {}
    for interval_id, key, start, end in sorted(
        intervals, key=lambda interval: interval[2]
    ):
        slots_needed, slot = assignments[interval_id]
        assert 1 <= slot <= slots_needed == peak[key]
        assert available_from.get((key, slot), start) <= start
        available_from[key, slot] = end
