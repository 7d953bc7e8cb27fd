"""Sliding-window distinct counts over an array, using only DataFrame functions and without materializing the windows.

An element counts towards a window if it is the first occurrence of its value there. This holds for one contiguous
range of window starts, so each count is the number of ranges started so far minus the number ended. The cost does not
depend on the window size.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    concat,
    flatten,
    get,
    greatest,
    isnotnull,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from riskloom.llm.frames import bind


def positions_by_value(items: Column) -> Column:
    """Return an ascending array of 0-based positions for each distinct value in ``items``."""

    def group_positions(sorted_items: Column) -> Column:
        def is_group_end(item: Column, index: Column) -> Column:
            return (index == size(sorted_items) - 1) | ~item.value.eqNullSafe(
                get(sorted_items, index + 1).value
            )

        return group_consecutive(
            transform(sorted_items, is_group_end),
            lambda index: sorted_items[index].place,
        )

    indexed_items = transform(
        items,
        lambda item, position: struct(item.alias("value"), position.alias("place")),
    )
    return bind(sort_array(indexed_items), group_positions)


def count_distinct_per_window(
    position_lists: Column, window_size: Column, num_windows: Column
) -> Column:
    """Count how many ``position_lists`` intersect each of the first ``num_windows`` windows of ``window_size``."""

    def range_starts(positions: Column) -> Column:
        return transform(
            positions,
            lambda position, index: greatest(
                get(positions, index - 1), position - window_size, lit(-1)
            )
            + 1,
        )

    started_counts = _cumulative_count(
        flatten(transform(position_lists, range_starts)), num_windows
    )
    ended_counts = _cumulative_count(
        transform(flatten(position_lists), lambda position: position + 1), num_windows
    )
    return zip_with(
        started_counts, ended_counts, lambda started, ended: started - ended
    )


def group_consecutive(
    is_group_end: Column, get_element: Callable[[Column], Column]
) -> Column:
    """Apply ``get_element`` to each position and split the results after every true flag in ``is_group_end``."""

    def split_groups(end_offsets: Column) -> Column:
        def build_group(end: Column, group_index: Column) -> Column:
            return transform(
                sequence(_previous_boundary(end_offsets, group_index), end - 1),
                get_element,
            )

        return transform(end_offsets, build_group)

    return bind(
        F.filter(
            transform(
                is_group_end, lambda is_end, position: when(is_end, position + 1)
            ),
            isnotnull,
        ),
        split_groups,
    )


def _cumulative_count(positions: Column, length: Column) -> Column:
    """For each index below ``length``, count the ``positions`` less than or equal to it."""

    def expand_counts(boundaries: Column) -> Column:
        return flatten(
            transform(
                boundaries,
                lambda boundary, count: array_repeat(
                    count, boundary - _previous_boundary(boundaries, count)
                ),
            )
        )

    return bind(
        sort_array(
            concat(
                F.filter(positions, lambda position: position < length), array(length)
            )
        ),
        expand_counts,
    )


def _previous_boundary(boundaries: Column, index: Column) -> Column:
    return coalesce(get(boundaries, index - 1), lit(0))
