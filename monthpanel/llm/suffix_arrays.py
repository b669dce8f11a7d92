"""Suffix arrays of a task's share of text."""

from __future__ import annotations

import numpy as np


def doubled_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by doubling prefixes."""
    n, width = len(symbols), 1
    rank = np.unique(symbols, return_inverse=True)[1].astype(np.int64)
    while True:
        following = np.zeros(n, np.int64)
        following[:-width] = rank[width:] + 1
        key = rank * (n + 1) + following
        order = np.argsort(key)
        in_order = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
        rank[order] = in_order
        if in_order[-1] == n - 1:
            return order
        width *= 2


class _Queues:
    """One queue of suffixes per first symbol; a batch sends on the suffixes before its own."""

    def __init__(self, symbols: np.ndarray, kinds: int):
        self.symbols, self.waiting = symbols, [[] for _ in range(kinds)]

    def send(self, batch: np.ndarray, wanted: np.ndarray, own: int) -> np.ndarray:
        """Queue the predecessors that are ``wanted``; those of the ``own`` queue come back at once."""
        before = batch[batch > 0] - 1
        before = before[wanted[before]]
        first = self.symbols[before]
        order = np.argsort(first, kind="stable")
        before, first = before[order], first[order]
        starts = np.flatnonzero(np.diff(first, prepend=-1))
        back = before[:0]
        for kind, part in zip(first[starts].tolist(), np.split(before, starts[1:])):
            if kind == own:
                back = part
            elif len(part):
                self.waiting[kind].append(part)
        return back

    def drain(self, kind: int, wanted: np.ndarray) -> np.ndarray:
        """All suffixes of a queue, with those that they send to it themselves."""
        batch = np.concatenate([np.zeros(0, np.int64), *self.waiting[kind]])
        done = [batch]
        while len(batch):
            batch = self.send(batch, wanted, kind)
            done.append(batch)
        return np.concatenate(done)


def _induce(symbols: np.ndarray, rising: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Order all suffixes from the order of the ``seeds``: falling ones upwards, then rising ones downwards."""
    kinds = int(symbols.max()) + 1
    bounds = np.searchsorted(symbols[seeds], np.arange(kinds + 1))
    queues, falling = _Queues(symbols, kinds), []
    for kind in range(kinds):
        falling.append(queues.drain(kind, ~rising))
        queues.send(seeds[bounds[kind] : bounds[kind + 1]], ~rising, -1)
    queues, order = _Queues(symbols, kinds), []
    queues.waiting[0].append(np.array([len(symbols) - 1]))
    for kind in reversed(range(kinds)):
        order.append(queues.drain(kind, rising))
        queues.send(falling[kind][::-1], rising, -1)
        order.append(falling[kind][::-1])
    return np.concatenate(order)[::-1]


def induced_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by induced sorting.

    ``symbols`` come from a small alphabet and end with the only 0. Suffixes at
    local minima are ordered first: induction orders the pieces between minima, the
    pieces get names, and the text of names, at most half as long, is ordered in turn.
    """
    n = len(symbols)
    step = np.sign(np.diff(symbols))
    change = np.flatnonzero(step)
    rising = np.append(step[change[np.searchsorted(change, np.arange(n - 1))]] > 0, True) if n > 1 else np.array([True])
    minima = np.flatnonzero(rising & ~np.append(True, rising[:-1]))
    if len(minima) < 2:
        return _induce(symbols, rising, minima if len(minima) else np.array([n - 1]))
    rough = _induce(symbols, rising, minima[np.argsort(symbols[minima], kind="stable")])
    place = np.full(n, -1)
    place[minima] = np.arange(len(minima))
    pieces = place[rough]
    pieces = pieces[pieces >= 0]
    ends = np.append(minima[1:], n - 1)
    same = _equal_pieces(symbols, minima[pieces[:-1]], minima[pieces[1:]], (ends - minima)[pieces[:-1]] + 1, (ends - minima)[pieces[1:]] + 1)
    names = np.empty(len(minima), np.int64)
    names[pieces] = np.concatenate([[0], np.cumsum(~same)])
    return _induce(symbols, rising, minima[doubled_order(names)])


def _equal_pieces(symbols, a, b, size_a, size_b) -> np.ndarray:
    same = size_a == size_b
    left, at = np.flatnonzero(same), 0
    while len(left):
        left = left[size_a[left] > at]
        differ = symbols[a[left] + at] != symbols[b[left] + at]
        same[left[differ]] = False
        left, at = left[~differ], at + 1
    return same
