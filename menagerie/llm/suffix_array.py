"""Non-recursive, linear-time suffix array construction by Lyndon prefix grouping (Baier, 2016).

The first phase sorts suffixes into groups that start with the same longest Lyndon word. The second
orders each group by the suffixes that follow that word. Both are sequential within a text, so
they are vectorized across texts: each array operation advances every text by one step.
"""

from __future__ import annotations

import numpy as np

from menagerie.llm.batches import sizes_to_offsets, concat_ranges, find_run_starts


def suffix_arrays(data: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return each text's sorted suffix positions, given the concatenated texts and their sizes."""
    # Texts are delimited by sentinels, which sort before all bytes.
    sentinels = sizes_to_offsets(sizes + 1)
    symbols = np.insert(data.astype(np.uint16) + 1, sizes_to_offsets(sizes), 0)
    order = np.zeros(len(symbols), np.int32)
    for first, last in zip((sentinels[:-1] + 1).tolist(), sentinels[1:].tolist()):
        order[first : last + 1] = first + symbols[first : last + 1].argsort(
            kind="stable"
        )

    group, prefix_end = _group_by_lyndon_prefix(order, symbols[order], sentinels)
    order = _order_within_groups(group, prefix_end, sentinels)
    return np.delete(order[1:], sentinels[:-1]) - np.arange(1, len(sizes) + 1).repeat(
        sizes
    )


def _group_by_lyndon_prefix(
    order: np.ndarray, first_symbols: np.ndarray, sentinels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's group id (the group's first rank) and the end of its Lyndon prefix.

    Suffixes are initially grouped by first symbol, and groups are finalized in descending order.
    Unprocessed suffixes form a doubly linked list in text order, so the predecessor of a run of
    the current group's members is their previous smaller suffix. That suffix's prefix is extended
    by the run, which moves it to a new group ranked just above its old one.
    """
    size = len(order)
    is_first = np.ones(size, bool)
    is_first[1:] = (first_symbols[1:] != first_symbols[:-1]) | (first_symbols[1:] == 0)
    group_starts = np.flatnonzero(is_first)
    pred, succ = np.arange(-1, size - 1, dtype=np.int32), np.arange(
        1, size + 1, dtype=np.int32
    )
    group, group_size, group_by_end, member_offset, initial_size = np.zeros(
        (5, size), np.int32
    )
    # Each group's initial members, in text order. Some later move to other groups.
    member_buffer, write_pos = np.empty(2 * size, np.int32), 0

    def create_groups(
        group_ids: np.ndarray, members: np.ndarray, starts: np.ndarray
    ) -> None:
        nonlocal write_pos
        sizes = _run_sizes(starts, len(members))
        group[members] = group_ids.repeat(sizes)
        group_size[group_ids] = initial_size[group_ids] = sizes
        group_by_end[group_ids + sizes - 1] = group_ids
        member_offset[group_ids] = write_pos + starts
        member_buffer[write_pos : write_pos + len(members)] = members
        write_pos += len(members)

    create_groups(group_starts, order, group_starts)
    max_ranks, min_ranks = sentinels[1:], sentinels[:-1] + 1
    while (active := max_ranks > min_ranks).any():
        current_groups, min_ranks = (
            group_by_end.take(max_ranks[active]),
            min_ranks[active],
        )
        max_ranks = current_groups - 1
        n_members = initial_size.take(current_groups)
        members = member_buffer.take(
            concat_ranges(member_offset.take(current_groups), n_members)
        )
        members = members.compress(
            group.take(members) == current_groups.repeat(n_members)
        )

        predecessors = pred.take(members)
        is_run_start = np.ones(len(members), bool)
        np.not_equal(predecessors[1:], members[:-1], out=is_run_start[1:])
        starts = is_run_start.nonzero()[0]
        run_sizes = _run_sizes(starts, len(members))
        prev_smaller, successors = predecessors.take(starts), succ.take(
            members.take(starts + run_sizes - 1)
        )
        succ.put(prev_smaller, successors)
        pred.put(successors, prev_smaller)

        keys = group.take(prev_smaller).astype(np.int64) << 32 | run_sizes
        key_order = keys.argsort(kind="stable")
        keys, prev_smaller = keys.take(key_order), prev_smaller.take(key_order)
        old_starts = find_run_starts(keys >> 32)
        old_ids, n_moved = keys.take(old_starts) >> 32, _run_sizes(
            old_starts, len(keys)
        )
        group_size[old_ids] = n_remaining = group_size.take(old_ids) - n_moved
        group_by_end[old_ids + np.maximum(n_remaining - 1, 0)] = old_ids
        new_starts = find_run_starts(keys)
        new_ids = (old_ids + n_remaining - old_starts).repeat(n_moved).take(
            new_starts
        ) + new_starts
        create_groups(new_ids, prev_smaller, new_starts)
    return group, succ


def _order_within_groups(
    group: np.ndarray, prefix_end: np.ndarray, sentinels: np.ndarray
) -> np.ndarray:
    """Sort the suffixes within each group by induced sorting.

    Visits suffixes in ascending rank. Every suffix whose Lyndon prefix ends at the visited one
    is assigned the next free rank in its group.
    """
    size = len(group)
    order = np.empty(size, np.int32)
    order[group] = np.arange(size)
    tied = np.flatnonzero(np.bincount(group).take(group) > 1)
    ends = prefix_end.take(tied)
    tied = np.sort(ends.astype(np.int64) << 32 | tied).astype(np.int32)
    offsets = sizes_to_offsets(np.bincount(ends, minlength=size)).astype(np.int32)

    next_rank = np.arange(size, dtype=np.int32)
    ranks = sentinels[:-1] + 1
    max_ranks = sentinels[1:]
    while (active := ranks < max_ranks).any():
        ranks = ranks[active]
        max_ranks = max_ranks[active]
        suffixes = order.take(ranks)
        starts = offsets.take(suffixes)
        induced = tied.take(concat_ranges(starts, offsets.take(suffixes + 1) - starts))
        group_ids = group.take(induced)
        target_ranks = next_rank.take(group_ids)
        order.put(target_ranks, induced)
        next_rank.put(group_ids, target_ranks + 1)
        ranks += 1
    return order


def _run_sizes(starts: np.ndarray, total: int) -> np.ndarray:
    return np.concatenate([starts[1:], [total]]) - starts
