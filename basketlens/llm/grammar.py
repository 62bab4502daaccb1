"""Re-Pair: a sequence of ids as a short sequence over a grammar in which each rule stands for two symbols.

Frequent pairs of neighbours are replaced by new symbols, again and again, until no pair is frequent.  Pairs
are replaced many at a time; where two overlap, the more frequent one wins.  The number of ids behind each rule
is stored with it, so any stretch can be expanded without what lies before it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Pairs that occur less often stay, for a rule takes the room of two symbols and its length.
FEWEST = 4
#: Rules made in one pass, and passes; passes end when one shortens the sequence by less than this share.
RULES, PASSES, WORTH = 16_384, 24, 0.01


@dataclass(frozen=True)
class Grammar:
    """``body`` over ids below ``first`` and rules from ``first`` on; ``pairs`` and ``lengths`` are the rules in order."""

    first: int
    pairs: np.ndarray
    lengths: np.ndarray
    body: np.ndarray

    def expand(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """The ids from ``start`` up to ``stop``."""
        ends = np.cumsum(self._lengths_of(self.body))
        stop = int(ends[-1]) if stop is None and len(ends) else stop or 0
        if stop <= start:
            return np.zeros(0, np.uint32)
        low, high = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left") + 1
        part, skipped = self.body[low:high], int(ends[low - 1]) if low else 0
        wanted = np.zeros(len(self.pairs), bool)
        wanted[part[part >= self.first] - self.first] = True
        rules = np.flatnonzero(wanted)
        starts = np.zeros(len(self.pairs), np.int64)
        starts[rules] = np.cumsum(self.lengths[rules]) - self.lengths[rules]
        behind = self._unfolded(rules + self.first)
        lengths = self._lengths_of(part)
        out = np.repeat(part, lengths)
        within = np.arange(len(out)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        at = np.flatnonzero(out >= self.first)
        out[at] = behind[starts[out[at] - self.first] + within[at]]
        return out[start - skipped : stop - skipped]

    def _unfolded(self, symbols: np.ndarray) -> np.ndarray:
        """The ids behind each symbol, one after the other."""
        while (rules := symbols >= self.first).any():
            longer = np.repeat(symbols, 1 + rules)
            at = np.flatnonzero(rules) + np.arange(np.count_nonzero(rules))
            both = self.pairs[symbols[rules] - self.first]
            longer[at], longer[at + 1] = both[:, 0], both[:, 1]
            symbols = longer
        return symbols

    def _lengths_of(self, symbols: np.ndarray) -> np.ndarray:
        out = np.ones(len(symbols), np.int64)
        rules = symbols >= self.first
        out[rules] = self.lengths[symbols[rules] - self.first]
        return out


def _frequent(codes: np.ndarray) -> np.ndarray:
    """The most frequent pairs in order; of pairs that share a slot the most frequent one."""
    codes = np.sort(codes)
    starts = np.flatnonzero(np.r_[True, codes[1:] != codes[:-1]])
    counts = np.diff(np.r_[starts, len(codes)])
    often = np.flatnonzero(counts >= FEWEST)
    often = codes[starts[often[np.argsort(-counts[often], kind="stable")][:RULES]]]
    return often[np.sort(np.unique(_slots(often), return_index=True)[1])]


def _slots(codes: np.ndarray) -> np.ndarray:
    """Places of pairs in a table of 2**18."""
    return (codes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(46)


def _chosen(places: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Which of the pairs at ``places`` are replaced: no two overlap, and of overlapping ones the lower rank wins."""
    touches = places[1:] == places[:-1] + 1
    same = np.r_[False, touches & (ranks[1:] == ranks[:-1])]
    number = np.arange(len(places))
    offset = number - np.maximum.accumulate(np.where(same, 0, number))  # in a run of one id, every other pair
    wins = offset % 2 == 0
    wins[1:] &= ~touches | (ranks[1:] <= ranks[:-1])
    wins[:-1] &= ~touches | (ranks[:-1] <= ranks[1:])
    return np.flatnonzero(wins)


def compress(ids: np.ndarray) -> Grammar:
    """Grammar of ``ids``, which lie below 2**31."""
    body = ids.astype(np.uint32)
    first = int(body.max(initial=0)) + 1
    pairs, lengths = [np.zeros((0, 2), np.uint32)], np.zeros(0, np.int64)
    for _ in range(PASSES):
        if len(body) < 2 * FEWEST:
            break
        codes = body[:-1].astype(np.uint64) << np.uint64(32) | body[1:]
        often = _frequent(codes)
        if not len(often):
            break
        table, pair_in = np.full(1 << 18, RULES, np.int32), np.zeros(1 << 18, np.uint64)
        slots = _slots(often)
        table[slots], pair_in[slots] = np.arange(len(often)), often
        slots = _slots(codes)
        places = np.flatnonzero((pair_in[slots] == codes) & (table[slots] < RULES))
        ranks = table[slots[places]]
        chosen = _chosen(places, ranks)
        places, ranks = places[chosen], ranks[chosen]
        used = np.bincount(ranks, minlength=len(often)) >= FEWEST - 1
        stays = used[ranks]
        places, ranks = places[stays], ranks[stays]
        if not len(places):
            break
        numbers = first + len(lengths) + np.cumsum(used) - 1
        new = np.stack([often[used] >> np.uint64(32), often[used] & np.uint64(0xFFFFFFFF)], 1).astype(np.uint32)
        size = Grammar(first, new, lengths, new.ravel())._lengths_of(new.ravel()).reshape(-1, 2).sum(1)
        worth = len(places) > WORTH * len(body)
        body[places] = numbers[ranks]
        body = np.delete(body, places + 1)
        pairs.append(new)
        lengths = np.r_[lengths, size]
        if not worth:
            break
    return Grammar(first, np.concatenate(pairs), lengths, body)
