"""Linear-chain conditional random fields over many sequences at once, in numpy.

All sequences of a batch lie behind one another.  The stream is cut into
blocks of equal length.  Products of step matrices carry the
messages from block to block, and inside the blocks all of them advance together.
The marginals are exact, and the work is in proportion to the stream, however
long one sequence is.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Chain(NamedTuple):
    """Marginals per position (T x K) and the expected transitions (K x K)."""

    marginals: np.ndarray
    transitions: np.ndarray


def _messages(scores: np.ndarray, first: np.ndarray, step: np.ndarray) -> np.ndarray:
    """Normalised messages m[t] = (m[t-1] @ step) * scores[t]; where ``first``, m[t] = scores[t]."""
    size, labels = scores.shape
    steps = max(1, int(np.sqrt(size) / 4))
    blocks = -(-size // steps)
    padded = np.ones((blocks * steps, labels))
    padded[:size] = scores
    fresh = np.zeros(blocks * steps, bool)
    fresh[:size] = first
    padded = np.ascontiguousarray(padded.reshape(blocks, steps, labels).transpose(1, 2, 0))
    fresh = np.ascontiguousarray(fresh.reshape(blocks, steps).T)
    restarts = fresh.any(axis=1)
    across = np.ascontiguousarray(step.T)
    # carried[j, i, b]: what reaches label j in block b from label i before it
    carried = np.repeat(np.eye(labels)[:, :, None], blocks, axis=2)
    for t in range(steps):
        carried = (across @ carried.reshape(labels, -1)).reshape(carried.shape)
        if restarts[t]:
            carried[:, :, fresh[t]] = 1.0
        carried *= padded[t][:, None]
        if t % 8 == 7:
            carried /= carried.max(axis=(0, 1))
    carried /= carried.max(axis=(0, 1))
    now = np.empty((labels, blocks))
    last = np.full(labels, 1.0 / labels)
    for block, product in enumerate(np.ascontiguousarray(carried.transpose(2, 0, 1))):
        now[:, block] = last
        last = product @ last
        last /= last.sum()
    out = np.empty_like(padded)
    for t in range(steps):
        now = across @ now
        if restarts[t]:
            now[:, fresh[t]] = 1.0
        now *= padded[t]
        now /= now.sum(axis=0)
        out[t] = now
    return out.transpose(2, 0, 1).reshape(-1, labels)[:size]


def forward_backward(scores: np.ndarray, first: np.ndarray, transition: np.ndarray) -> Chain:
    """Marginals for log scores (T x K) and log transitions (K x K); ``first`` marks where each sequence starts."""
    if not len(scores):
        return Chain(np.zeros((0, transition.shape[0])), np.zeros_like(transition))
    weights = np.exp(np.maximum(scores - scores.max(axis=1, keepdims=True), -30.0))
    step = np.exp(transition - transition.max())
    ahead = _messages(weights, first, step)
    last = np.append(first[1:], True)
    back = _messages(weights[::-1], last[::-1], step.T)[::-1]
    marginals = ahead * back / weights
    marginals /= marginals.sum(axis=1, keepdims=True)
    inner = np.flatnonzero(~first)
    reach = ahead[inner - 1] @ step
    pairs = ahead[inner - 1].T @ (back[inner] / (reach * back[inner]).sum(axis=1, keepdims=True))
    return Chain(marginals, pairs * step)
