"""Align two tokenisations of the same bytes by skipping matching runs along diagonals.

Token i on one side maps one-to-one to token i + shift on the other while their end offsets are equal. These runs
are skipped by comparing exponentially growing windows of the two offset arrays. Tokens are visited individually
only where the offsets diverge, until they realign at a new shift.
"""

from typing import NamedTuple

import numpy as np

# Alignment can start at any token, so it is vectorised over short lanes and a long text does not become a straggler.
LANE_TOKENS = 64


class Overlaps(NamedTuple):
    """Per token, the number of tokens it overlaps on the other side, and whether one shares its end offset."""

    links: np.ndarray
    closes: np.ndarray


def overlaps(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[Overlaps, Overlaps]:
    """Align two strictly increasing arrays of end offsets that have the same final offset."""
    a, b = (
        Overlaps(np.ones(len(ends), np.int32), np.ones(len(ends), bool))
        for ends in (a_ends, b_ends)
    )
    pos = np.arange(0, len(a_ends), LANE_TOKENS)
    stop = np.minimum(pos + LANE_TOKENS, len(a_ends))
    shift = np.searchsorted(b_ends, a_ends[pos - 1] * (pos > 0), "right") - pos
    while len(pos):
        pos = _find_run_ends(a_ends, b_ends, pos, shift, stop)
        active = pos < stop
        pos = pos[active]
        shift = shift[active]
        stop = stop[active]

        # In a misaligned group, advance past the token that ends first; its successor also overlaps the other token.
        lanes = np.arange(len(pos))
        while len(lanes):
            i = pos[lanes]
            j = i + shift[lanes]
            sign = np.sign(a_ends[i] - b_ends[j])
            a_first = np.flatnonzero(sign < 0)
            b_first = np.flatnonzero(sign > 0)
            a.closes[i[a_first]] = b.closes[j[b_first]] = False
            np.add.at(b.links, j[a_first], np.int32(1))
            np.add.at(a.links, i[b_first], np.int32(1))
            pos[lanes] += sign <= 0
            shift[lanes] += sign
            lanes = lanes[(sign != 0) & (pos[lanes] < stop[lanes])]
    return a, b


def _find_run_ends(
    a_ends: np.ndarray,
    b_ends: np.ndarray,
    pos: np.ndarray,
    shift: np.ndarray,
    stop: np.ndarray,
) -> np.ndarray:
    """Return each lane's first end offset mismatch at or after ``pos``, or an index at or past its ``stop``.

    The whole window is compared, because two misaligned groups can cancel out and leave the last offsets equal.
    """
    pos, lanes, width = pos.copy(), np.arange(len(pos)), 2
    while len(lanes):
        window = pos[lanes] + np.arange(width)[:, None]
        equal = a_ends.take(window, mode="clip") == b_ends.take(
            window + shift[lanes], mode="clip"
        )
        run_lengths = np.logical_and.accumulate(equal).sum(axis=0)
        pos[lanes] += run_lengths
        lanes = lanes[(run_lengths == width) & (pos[lanes] < stop[lanes])]
        width = 2 * width
    return pos
