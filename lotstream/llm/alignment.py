"""Alignments of many pairs of word sequences at once.

Each row of the dynamic programme is computed for all pairs of a batch together; what depends on the cell
to the left becomes a running maximum or minimum.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from lotstream.llm.words import mix

#: Cells of one row over all pairs of a batch.
CELLS = 1 << 20


def _batches(left: list[np.ndarray], right: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Pairs of similar length together: their numbers, and both sides padded with words that never match."""
    order = np.lexsort(([len(x) for x in left], [len(x) for x in right]))
    at = 0
    while at < len(order):
        width = len(right[order[at]]) + 1
        chosen = order[at : at + max(1, CELLS // max(64, 2 * width))]
        chosen = chosen[[len(right[i]) <= 2 * width for i in chosen]]
        a = np.full((len(chosen), max(len(left[i]) for i in chosen)), 1, np.uint64)
        b = np.full((len(chosen), max(len(right[i]) for i in chosen)), 2, np.uint64)
        for row, i in enumerate(chosen):
            a[row, : len(left[i])] = left[i]
            b[row, : len(right[i])] = right[i]
        yield chosen, a, b
        at += len(chosen)


def local_scores(items: list[np.ndarray], passages: list[np.ndarray]) -> np.ndarray:
    """Smith-Waterman score of each item in its passage, as a share of a perfect copy's.

    An equal word adds 2, an exchanged, missing or additional one takes 1.
    """
    best = np.zeros(len(items))
    for chosen, a, b in _batches(items, passages):
        steps = np.arange(b.shape[1] + 1, dtype=np.int32)
        above = np.zeros((len(chosen), b.shape[1] + 1), np.int32)
        top = np.zeros(len(chosen), np.int32)
        for word in range(a.shape[1]):
            row = np.maximum(above - 1, 0)
            np.maximum(row[:, 1:], above[:, :-1] + np.where(a[:, word, None] == b, 2, -1), out=row[:, 1:])
            above = np.maximum.accumulate(row + steps, axis=1) - steps
            np.maximum(top, above.max(axis=1), out=top)
        best[chosen] = top
    return best / np.maximum(2 * np.array([len(x) for x in items]), 1)


def _shared_words(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many words of each left side occur in the right side."""
    sizes = [np.array([len(x) for x in side], np.int64) for side in (left, right)]
    pair = [np.repeat(np.arange(len(n), dtype=np.uint64), n) for n in sizes]
    words = [np.concatenate([*side, np.empty(0, np.uint64)]) + mix(of + np.uint64(1)) for side, of in zip((left, right), pair)]
    return np.bincount(pair[0][np.isin(*words)].astype(np.int64), minlength=len(left))


def _changes_with_one_gap(left: np.ndarray, right: np.ndarray) -> int:
    """Fewest changed and missing words if the words that only the longer side has stand together: at least as many as needed."""
    shorter, longer = sorted((left, right), key=len)
    n, gap = len(shorter), len(longer) - len(shorter)
    before = np.append(0, np.cumsum(shorter != longer[:n]))
    after = np.append(0, np.cumsum(shorter != longer[gap:]))
    return int((before + after[-1] - after).min()) + gap


def nearly_equal(left: list[np.ndarray], right: list[np.ndarray], least: float) -> np.ndarray:
    """Whether the edit similarity of each pair is at least ``least``.

    That is 1 less the number of changed, missing or additional words over the length of the longer side. Only pairs that
    share enough words, and aren't found similar by comparing them word for word, are aligned.
    """
    longer = np.maximum([len(x) for x in left], [len(x) for x in right])
    shared = np.minimum(_shared_words(left, right), _shared_words(right, left))
    hopeful = np.flatnonzero(shared >= longer * least - 1e-6)
    changes = np.array([_changes_with_one_gap(left[i], right[i]) for i in hopeful], np.int64)
    out = np.zeros(len(left), bool)
    found = 1 - changes / np.maximum(longer[hopeful], 1) >= least
    out[hopeful[found]] = True
    rest = hopeful[~found]
    out[rest] = _edit_similarity([left[i] for i in rest], [right[i] for i in rest]) >= least
    return out


def _edit_similarity(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    distance = np.zeros(len(left))
    size = lambda side, chosen: np.array([len(side[i]) for i in chosen])
    for chosen, a, b in _batches(left, right):
        steps = np.arange(b.shape[1] + 1, dtype=np.int32)
        above = np.repeat(steps[None], len(chosen), axis=0)
        rows, columns = size(left, chosen), size(right, chosen)
        distance[chosen] = np.where(rows == 0, columns, 0)
        for word in range(a.shape[1]):
            row = above + 1
            np.minimum(row[:, 1:], above[:, :-1] + (a[:, word, None] != b), out=row[:, 1:])
            above = np.minimum.accumulate(row - steps, axis=1) + steps
            done = rows == word + 1
            distance[chosen[done]] = above[done, columns[done]]
    longer = np.maximum([len(x) for x in left], [len(x) for x in right])
    return 1 - distance / np.maximum(longer, 1)
