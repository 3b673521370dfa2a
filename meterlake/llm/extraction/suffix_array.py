"""Suffix array construction over token streams and detection of substrings repeated across pages."""

import numpy as np

from meterlake.llm.support.ragged import RaggedArray


def build_suffix_array(tokens: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only the suffixes that are still tied."""
    size = len(tokens)
    suffix_array = np.arange(size)
    ranks = np.zeros(size + 1, np.int64)
    tied = np.arange(size)
    keys = tokens
    prefix_length = 1
    while len(tied):
        key_order = np.argsort(keys)
        suffixes = suffix_array[tied[key_order]]
        keys = keys[key_order]
        suffix_array[tied] = suffixes
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        ranks[suffixes] = 1 + np.maximum.accumulate(tied * is_group_start[:-1])
        still_tied = ~(is_group_start[:-1] & is_group_start[1:])
        tied = tied[still_tied]
        suffixes = suffixes[still_tied]
        keys = (
            ranks[suffixes] * (size + 1)
            + ranks[np.minimum(suffixes + prefix_length, size)]
        )
        prefix_length *= 2
    return suffix_array


def window_starts(pages: RaggedArray, width: int) -> np.ndarray:
    """Return a mask of the positions that start a window of ``width`` tokens within a single page."""
    return pages.places() + width <= np.repeat(pages.lengths, pages.lengths)


def count_pages_per_substring(
    substring_ids: np.ndarray, page_ids: np.ndarray, count: int
) -> np.ndarray:
    """Count the distinct pages for each of ``count`` substrings, given each occurrence's substring and page id."""
    return np.bincount(
        np.unique(page_ids * count + substring_ids) % max(count, 1), minlength=count
    )


def find_repeated_substrings(
    pages: RaggedArray, width: int, min_pages: int
) -> np.ndarray:
    """Return one start offset for each substring of ``width`` tokens that occurs in at least ``min_pages`` pages.

    ``min_pages`` must be at least 2. Suffixes with a common prefix are adjacent in the suffix array, so each
    repeated substring maps to one interval. A longer repeat is reported as all of its substrings of this width.
    """
    suffixes = build_suffix_array(pages.values)
    suffixes = suffixes[window_starts(pages, width)[suffixes]]
    matches = np.arange(1, len(suffixes))
    for offset in range(width):
        matches = matches[
            pages.values[suffixes[matches] + offset]
            == pages.values[suffixes[matches - 1] + offset]
        ]
    is_interval_start = np.diff(matches, prepend=-1) > 1
    intervals = np.cumsum(is_interval_start) - 1
    starts = suffixes[matches[is_interval_start] - 1]
    occurrences = (
        np.concatenate([np.arange(len(starts)), intervals]),
        pages.owners()[np.append(starts, suffixes[matches])],
    )
    return starts[count_pages_per_substring(*occurrences, len(starts)) >= min_pages]
