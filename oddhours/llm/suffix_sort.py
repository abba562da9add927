"""Linear-time, non-recursive suffix array construction (GSACA; Baier, 2016)."""

from collections import defaultdict


def _group_by_lyndon_prefix(symbols: list[int]) -> tuple[list[int], list[int]]:
    """Return each suffix's group, identified by its start index in the suffix array, and previous smaller suffix.

    Suffixes are initially grouped by first symbol, and groups are processed in descending order. Each member
    extends the prefix of its previous smaller suffix, which then moves to a new group directly above its old
    one. Each final group contains the suffixes that share the same longest Lyndon prefix.
    """
    by_symbol = defaultdict(list)
    for position, symbol in enumerate(symbols):
        by_symbol[symbol].append(position)
    group = [0] * len(symbols)
    size = [0] * len(symbols)
    prev_smaller = [-1] * len(symbols)
    members = {}

    def create_group(start: int, suffixes: list[int]) -> None:
        members[start], size[start] = suffixes, len(suffixes)
        for suffix in suffixes:
            group[suffix] = start

    group_start = 0
    for symbol in sorted(by_symbol):
        create_group(group_start, by_symbol[symbol])
        group_start += size[group_start]

    for current in range(len(symbols) - 1, -1, -1):
        child_counts = {}
        for suffix in members.pop(current, ()):
            if group[suffix] == current:
                smaller = suffix - 1
                while smaller >= 0 and group[smaller] >= current:
                    smaller = prev_smaller[smaller]
                if smaller >= 0:
                    prev_smaller[suffix] = smaller
                    child_counts[smaller] = child_counts.get(smaller, 0) + 1
        new_groups = {}
        for parent, count in child_counts.items():
            new_groups.setdefault((count, group[parent]), []).append(parent)
        # Parents extended by more copies of the current prefix rank higher, so split them off first.
        for (_, old_group), parents in sorted(new_groups.items(), reverse=True):
            size[old_group] -= len(parents)
            create_group(old_group + size[old_group], parents)
    return group, prev_smaller


def suffix_array(symbols: list[int]) -> list[int]:
    """Return the start index of every suffix, in lexicographic order.

    Suffixes in a group differ only after their common Lyndon prefix. The array is scanned as it is filled, and
    each suffix inserts those whose prefix ends just before it into the first free slots of their groups.
    """
    group, prev_smaller = _group_by_lyndon_prefix(symbols)
    order = [0] * len(symbols)
    next_free = list(range(len(symbols)))
    is_placed = [False] * len(symbols)
    for rank in range(-1, len(symbols)):
        suffix = (order[rank] if rank >= 0 else len(symbols)) - 1
        while suffix >= 0 and not is_placed[suffix]:
            order[next_free[group[suffix]]] = suffix
            next_free[group[suffix]] += 1
            is_placed[suffix] = True
            suffix = prev_smaller[suffix]
    return order
