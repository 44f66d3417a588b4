"""Align two tokenisations of a block of texts with a two-pointer merge, vectorised across texts."""

from typing import NamedTuple

import numpy as np

LANE_TOKENS = 256


class EncodedBlock(NamedTuple):
    """A tokenised block of texts: token `ids`, token end positions in bytes (`ends`), and per-text token `offsets`."""

    ids: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


class TokenLinks(NamedTuple):
    """Ordered index pairs of overlapping tokens. `closes` marks group ends, where both tokens end at the same byte."""

    a: np.ndarray
    b: np.ndarray
    closes: np.ndarray


def _init_lanes(a: EncodedBlock, b: EncodedBlock, lane_tokens: int) -> np.ndarray:
    """Return the initial merge state: each lane's start index in A, start index in B, and stop index in A.

    Each text starts a lane. To keep one long text from dominating the iteration count, a lane also starts at every
    `lane_tokens`-th A token, provided that a B token starts at the same byte.
    """
    a_starts = np.append(0, a.ends)
    b_starts = np.append(0, b.ends)
    a_idx = np.union1d(a.offsets, np.arange(0, len(a.ids), lane_tokens))
    b_idx = np.searchsorted(b_starts, a_starts[a_idx])
    is_aligned = b_starts[b_idx] == a_starts[a_idx]
    a_idx = a_idx[is_aligned]
    b_idx = b_idx[is_aligned]
    return np.stack([a_idx[:-1], b_idx[:-1], a_idx[1:]])


def merge(
    a: EncodedBlock, b: EncodedBlock, lane_tokens: int = LANE_TOKENS
) -> TokenLinks:
    """Align two tokenisations of the same bytes.

    Each iteration links the two current tokens in every lane and advances past the one that ends first, or past both
    at a shared boundary. Finished lanes are dropped from the state. The sum of the two pointers strictly increases,
    so it serves as each link's output slot and no sort is needed.
    """
    a_idx_by_slot = np.full(len(a.ids) + len(b.ids), -1)
    is_boundary = np.zeros(len(a.ids) + len(b.ids), bool)
    state = _init_lanes(a, b, lane_tokens)
    while state.size:
        a_idx, b_idx, stop = state
        slot = a_idx + b_idx
        end_diff = a.ends[a_idx] - b.ends[b_idx]
        a_idx_by_slot[slot], is_boundary[slot] = a_idx, end_diff == 0
        a_idx += end_diff <= 0
        b_idx += end_diff >= 0
        if (finished := a_idx == stop).any():
            state = state.compress(~finished, axis=1)
    filled_slots = np.flatnonzero(a_idx_by_slot >= 0)
    return TokenLinks(
        a_idx_by_slot[filled_slots],
        filled_slots - a_idx_by_slot[filled_slots],
        is_boundary[filled_slots],
    )
