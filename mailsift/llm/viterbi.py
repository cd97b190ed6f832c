"""Batched Viterbi decoding with a uniform penalty for state changes."""

from __future__ import annotations

import numpy as np

_BLOCK_SIZE = 128


def viterbi_decode(scores: np.ndarray, bounds: np.ndarray, penalty: int) -> np.ndarray:
    """Return each sequence's highest-scoring state path, subtracting `penalty` per state change.

    `scores` holds small integers, with one row per position and one column per state. Ties are
    broken in favor of staying in the same state.
    """
    if not len(scores):
        return np.zeros(0, np.intp)
    non_empty = np.diff(bounds) > 0
    seq_start = bounds[:-1][non_empty]
    end = bounds[1:][non_empty]
    relative_scores = _forward_pass(scores, seq_start, penalty)

    # An optimal path enters a state at the start of a sequence, or where switching beats staying.
    is_entry = np.ones(relative_scores.shape, bool)
    is_entry[:, 1:] = relative_scores[:, :-1] < -penalty
    is_entry[:, seq_start] = True
    entry_positions = np.maximum.accumulate(
        is_entry * np.arange(len(scores), dtype=np.int32), axis=1
    )

    segment_states = np.full(len(scores), -1)
    while len(end):
        state = relative_scores[:, end - 1].argmax(axis=0)
        start = entry_positions[state, end - 1]
        segment_states[start] = state
        seq_start, end = seq_start[start > seq_start], start[start > seq_start]
    segment_starts = np.flatnonzero(segment_states >= 0)
    return np.repeat(
        segment_states[segment_starts], np.diff(segment_starts, append=len(scores))
    )


def _forward_pass(
    scores: np.ndarray, seq_starts: np.ndarray, penalty: int
) -> np.ndarray:
    """Return the best path score per state and position, relative to that position's maximum.

    A word-by-word loop over a long text would not vectorize. Instead, blocks of positions are
    processed in parallel from guessed entry scores, and a block is recomputed until its entry
    scores match the previous block's exit scores. Paths quickly become independent of their entry
    scores, so two passes usually give the exact result (Maleki et al., "Parallelizing Dynamic
    Programming through Rank Convergence", 2014).
    """
    n_positions, n_states = scores.shape
    padded = np.pad(
        scores.astype(np.int16, copy=False), ((0, -n_positions % _BLOCK_SIZE), (0, 0))
    )
    score_floors = np.full(len(padded), -penalty, np.int16)
    score_floors[seq_starts] = 0
    score_floors = score_floors.reshape(-1, _BLOCK_SIZE).T
    emissions = np.ascontiguousarray(
        padded.reshape(-1, _BLOCK_SIZE, n_states).transpose(1, 2, 0)
    )

    relative_scores = np.empty_like(emissions)
    entry_scores = np.zeros_like(emissions[0])
    stale_blocks = np.arange(entry_scores.shape[1])
    while len(stale_blocks):
        rows = emissions.take(stale_blocks, axis=2)
        previous = entry_scores[:, stale_blocks]
        for row, floor in zip(rows, score_floors.take(stale_blocks, axis=1)):
            row += np.maximum(previous, floor)
            row -= row.max(axis=0)
            previous = row
        relative_scores[:, :, stale_blocks] = rows
        stale_blocks = 1 + np.flatnonzero(
            (entry_scores[:, 1:] != relative_scores[-1, :, :-1]).any(axis=0)
        )
        entry_scores[:, 1:] = relative_scores[-1, :, :-1]
    return relative_scores.transpose(1, 2, 0).reshape(n_states, -1)[:, :n_positions]
