"""Suffix sorting in two stages, in numpy: sort the suffixes that are smaller than their successors, induce the others."""

from __future__ import annotations

import numpy as np


def _eights(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each position as one number that sorts like them; zeros follow the end."""
    padded = np.concatenate((text, np.zeros(8, np.uint8)))
    return np.ndarray(len(text), ">u8", padded, strides=(1,)).astype(np.uint64)


def smaller_than_next(text: np.ndarray) -> np.ndarray:
    """True for each suffix that is smaller than the one after it; a suffix at the end is larger than the empty one."""
    rises = np.zeros(len(text), bool)
    change = np.flatnonzero(text[1:] != text[:-1])  # the last position of each run of equal bytes but the final run
    lengths = np.diff(np.concatenate(([-1], change)))
    rises[: lengths.sum()] = np.repeat(text[change] < text[change + 1], lengths)
    return rises


def _sorted_directly(at: np.ndarray, eights: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes in order of their first ``depth`` bytes: by eight bytes first, then eight more only where there are ties."""
    order = at[np.argsort(eights[at], kind="stable")]
    keys = eights[order]
    tied = np.zeros(len(order) + 1, bool)
    tied[1:-1] = keys[1:] == keys[:-1]
    places = np.flatnonzero(tied[:-1] | tied[1:])
    group = np.cumsum(~tied[:-1])[places]
    for deep in range(8, depth, 8):
        if not len(places):
            break
        rows = order[places]
        keys = eights[np.minimum(rows + deep, len(eights) - 1)]
        keys[rows + deep >= len(eights)] = 0
        by = np.argsort(keys, kind="stable")
        by = by[np.argsort(group[by], kind="stable")]
        order[places] = rows[by]
        keys = keys[by]  # groups lie one after another, so their places and numbers stay
        same = np.zeros(len(by) + 1, bool)
        same[1:-1] = (keys[1:] == keys[:-1]) & (group[1:] == group[:-1])
        open_ = same[:-1] | same[1:]
        places, group = places[open_], np.cumsum(~same[:-1])[open_]
    return order


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """All suffixes of a byte array in order of at least their first ``depth`` bytes.

    Suffixes smaller than their successors are sorted directly. The others follow from a scan over the buckets of first
    bytes, least first: each sorted suffix puts the one before it, if that is larger, next into its own bucket.
    """
    rises, eights = smaller_than_next(text), _eights(text)
    direct = _sorted_directly(np.flatnonzero(rises), eights, depth)
    bounds = np.searchsorted(text[direct], np.arange(257))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    if len(text):
        induced[text[-1]].append(np.array([len(text) - 1]))  # the last suffix follows from the empty one
    out = []

    def induce(found: np.ndarray) -> None:
        before = found[found > 0] - 1
        before = before[~rises[before]]
        heads = text[before]
        by = np.argsort(heads, kind="stable")
        before, heads = before[by], heads[by]
        starts = np.flatnonzero(np.concatenate(([True], heads[1:] != heads[:-1]))) if len(heads) else []
        for part in np.split(before, starts[1:]) if len(before) else []:
            induced[text[part[0]]].append(part)

    for head in range(256):
        done = 0
        while done < len(induced[head]):  # runs of one byte put suffixes into the bucket that is being scanned
            found = np.concatenate(induced[head][done:])
            done = len(induced[head])
            out.append(found)
            induce(found)
        if len(found := direct[bounds[head] : bounds[head + 1]]):
            out.append(found)
            induce(found)
    return np.concatenate(out) if out else np.zeros(0, np.int64)


def long_common_prefix(text: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """For neighbours in a suffix order: whether they share at least ``length`` bytes."""
    eights, alive = _eights(text), np.arange(len(order) - 1)
    for deep in [*range(0, length - 8, 8), length - 8]:
        alive = alive[eights[np.minimum(order[alive] + deep, len(text) - 1)] == eights[np.minimum(order[alive + 1] + deep, len(text) - 1)]]
    shared = np.zeros(max(len(order) - 1, 0), bool)
    shared[alive[np.maximum(order[alive], order[alive + 1]) + length <= len(text)]] = True
    return shared


def repeated_strings(text: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """For each given start: whether its next ``length`` bytes (at least 8) also begin at another given start."""
    asked = np.zeros(len(text), bool)
    asked[starts] = True
    order = suffix_order(text, length)
    order = order[asked[order]]
    shared = long_common_prefix(text, order, length)
    found = np.zeros(len(text), bool)
    found[order[1:][shared]] = True
    found[order[:-1][shared]] = True
    return found[starts]
