"""The ratios of :mod:`catalink.functions.ratios` for many pairs at once.

Texts are coded once; pairs are positions in the lists of texts. Subsequences are
measured as bits of 64-bit words, all pairs advancing by one character at a time.
Texts that do not fit a word, and those with rare characters, are scored one by one.
"""

from __future__ import annotations

import numpy as np

from catalink.functions.ratios import partial_ratio, process, token_set_ratio

BITS = 64
LETTERS = 1_000     # different characters that are coded, the most frequent ones
LONGEST = 256       # characters of the longer street
PAIRS = 2_048       # worked on at once, so that they stay in the cache
ONES = np.uint64(2 ** 64 - 1)


class Coded:
    """Texts as letter numbers from 1 on, with the places of each letter as bits; ``fits`` tells which ones are coded."""

    def __init__(self, texts: list[str], longest: int):
        length = np.fromiter(map(len, texts), np.int64, len(texts))
        letters = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        text = np.repeat(np.arange(len(texts)), length)
        at = np.arange(len(letters)) - (np.cumsum(length) - length)[text]
        counts = np.bincount(letters, minlength=1)
        common = np.argsort(-counts, kind="stable")[:min(LETTERS, np.count_nonzero(counts))]
        number = np.zeros(len(counts), np.int32)
        number[common] = np.arange(1, len(common) + 1)
        self.fits = length <= longest
        self.fits[text[number[letters] == 0]] = False
        self.length = np.where(self.fits, length, 0)
        self.codes = np.zeros((len(texts), max(int(self.length.max(initial=0)), 1)), np.int32)
        coded = self.fits[text]
        self.codes[text[coded], at[coded]] = number[letters[coded]]
        self.places = np.zeros((len(texts), len(common) + 1), np.uint64)
        rows = np.arange(len(texts))
        for at in range(min(BITS, self.codes.shape[1])):
            self.places[rows, self.codes[:, at]] |= np.uint64(1 << at)
        self.places[:, 0] = 0


def _in_parts(work, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    parts = [work(i[at:at + PAIRS], j[at:at + PAIRS]) for at in range(0, len(i), PAIRS)]
    return np.concatenate(parts) if parts else np.zeros(0, np.int64)


class Names:
    """Token-set ratios of pairs of names."""

    def __init__(self, names: list[str]):
        self.names = names
        words = [sorted(set(process(n).split())) for n in names]
        # Every word stands behind its blank, so that words can be left out.
        self.coded = Coded(["".join(f" {w}" for w in ws) for ws in words], BITS)
        number: dict[str, int] = {}
        most = max((len(ws) for ws, fit in zip(words, self.coded.fits) if fit), default=0)
        self.words = np.full((len(names), most), -1, np.int64)
        self.sizes = np.zeros((len(names), most), np.int64)     # with the blank
        self.spans = np.zeros((len(names), most), np.uint64)
        for i in np.flatnonzero(self.coded.fits):
            start = 0
            for k, word in enumerate(words[i]):
                size = len(word) + 1
                self.words[i, k], self.sizes[i, k] = number.setdefault(word, len(number)), size
                self.spans[i, k] = ((1 << size) - 1) << start
                start += size

    def ratios(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """The ratio of names i and j, pair by pair."""
        return _in_parts(self._ratios, i, j)

    def _ratios(self, i, j):
        a, b = self.words[i], self.words[j]
        in_a, in_b = np.zeros(a.shape, bool), np.zeros(b.shape, bool)
        for k in range(a.shape[1]):
            same = (b == a[:, k:k + 1]) & (b >= 0)
            in_a[:, k] = same.any(axis=1)
            in_b |= same
        shared = (self.sizes[i] * in_a).sum(axis=1)
        rest_a, rest_b = self.coded.length[i] - shared, self.coded.length[j] - shared
        keep_a = np.bitwise_or.reduce(np.where(in_a, np.uint64(0), self.spans[i]), axis=1, initial=np.uint64(0))
        keep_b = np.bitwise_or.reduce(np.where(in_b, np.uint64(0), self.spans[j]), axis=1, initial=np.uint64(0))
        codes, state = self.coded.codes[j], np.full(len(i), ONES)
        for at in range(int(self.coded.length[j].max(initial=0))):
            match = self.coded.places[i, codes[:, at]] & keep_a
            match *= (keep_b >> np.uint64(at)) & np.uint64(1)
            match &= state
            state = (state + match) | (state - match)
        common = np.bitwise_count(~state).astype(np.int64) - 1      # both start with a blank
        # Lengths of the joined words: shared ones, and those of either name alone.
        n, la, lb = np.maximum(shared - 1, 0), np.maximum(rest_a - 1, 0), np.maximum(rest_b - 1, 0)
        g = (n > 0).astype(np.int64)
        with np.errstate(divide="ignore", invalid="ignore"):
            best = 100.0 * (1.0 - (la + lb - 2 * common) / ((n + g + la) + (n + g + lb)))
            by_a = 100.0 * (1.0 - (g + la) / (2 * n + g + la))
            by_b = 100.0 * (1.0 - (g + lb) / (2 * n + g + lb))
            best = np.where(n > 0, np.maximum(best, np.maximum(by_a, by_b)), best)
        best = np.where((n > 0) & ((rest_a == 0) | (rest_b == 0)), 100.0, best)
        best = np.where((self.coded.length[i] == 0) | (self.coded.length[j] == 0), 0.0, best)
        out = np.rint(best).astype(np.int64)
        for k in np.flatnonzero(~(self.coded.fits[i] & self.coded.fits[j])):
            out[k] = token_set_ratio(self.names[i[k]], self.names[j[k]])
        return out


class Streets:
    """Partial ratios of pairs of streets."""

    def __init__(self, streets: list[str]):
        self.streets = streets
        self.coded = Coded(streets, LONGEST)

    def ratios(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """The ratio of streets i and j, pair by pair."""
        return _in_parts(self._ratios, i, j)

    def _ratios(self, i, j):
        length = self.coded.length
        swap = length[i] > length[j]
        short, long = np.where(swap, j, i), np.where(swap, i, j)
        best = np.zeros(len(i))
        ready = self.coded.fits[i] & self.coded.fits[j] & (length[short] > 0) & (length[short] <= BITS)
        best[ready] = self._one_way(short[ready], long[ready])
        both = np.flatnonzero(ready & (length[i] == length[j]))
        best[both] = np.maximum(best[both], self._one_way(long[both], short[both]))
        out = np.rint(best).astype(np.int64)
        for k in np.flatnonzero(~ready):
            out[k] = partial_ratio(self.streets[i[k]], self.streets[j[k]])
        return out

    def _one_way(self, short, long):
        """The best ratio of a short street and a window of a long one; all windows of a pair advance together."""
        order = np.argsort(-self.coded.length[short], kind="stable")
        short, long = short[order], long[order]
        m, n = self.coded.length[short], self.coded.length[long]
        width = int(n.max(initial=0))
        match = self.coded.places[short[:, None], self.coded.codes[long, :width]]
        state = np.full(match.shape, ONES)
        best = np.zeros(len(short))
        for k in range(int(m.max(initial=0))):
            live = int(np.searchsorted(-m, -k))     # pairs whose short street is longer than k
            now = state[:live, :width - k]
            hit = now & match[:live, k:]
            state[:live, :width - k] = (now + hit) | (now - hit)
            # Windows cut off at the start of the long street.
            cut = int(np.searchsorted(-m, -(k + 1)))
            common = np.bitwise_count(~state[:cut, 0]).astype(np.int64)
            total = m[:cut] + k + 1
            best[:cut] = np.maximum(best[:cut], 100.0 * (1.0 - (total - 2 * common) / total))
        # All others, cut off at the end or not.
        size = np.minimum(m[:, None], n[:, None] - np.arange(width))
        total = m[:, None] + np.maximum(size, 0)
        ratio = 100.0 * (1.0 - (total - 2 * np.bitwise_count(~state).astype(np.int64)) / total)
        best = np.maximum(best, np.where(size > 0, ratio, 0.0).max(axis=1, initial=0.0))
        out = np.empty(len(best))
        out[order] = best
        return out


def _texts(values) -> list[str]:
    return [v if isinstance(v, str) else "" for v in values]


def _distinct(left, right) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The different texts of both sides, and where each side's texts stand among them."""
    number: dict[str, int] = {}
    sides = [np.fromiter((number.setdefault(t, len(number)) for t in side), np.int64, len(side)) for side in (left, right)]
    return list(number), *sides


def _once(table, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Ratios of pairs, each different pair measured once."""
    pairs, where = np.unique(i * len(table.coded.length) + j, return_inverse=True)
    return table.ratios(pairs // max(len(table.coded.length), 1), pairs % max(len(table.coded.length), 1))[where]


def token_set_ratios(a, b) -> np.ndarray:
    """:func:`token_set_ratio` of each pair; null counts as empty."""
    texts, i, j = _distinct(_texts(a), _texts(b))
    return _once(Names(texts), i, j)


def partial_ratios(a, b) -> np.ndarray:
    """:func:`partial_ratio` of each pair; null counts as empty."""
    texts, i, j = _distinct(_texts(a), _texts(b))
    return _once(Streets(texts), i, j)


def _numbered(texts) -> tuple[list[str], np.ndarray]:
    """The different texts in lower case, and the place of each text among them."""
    number: dict[str, int] = {}
    where = np.fromiter((number.setdefault(t.lower(), len(number)) for t in _texts(texts)), np.int64, len(texts))
    return list(number), where


def _most_common(streets: list[str], i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """What the partial ratio of each pair cannot exceed, by the characters that both streets hold in any order."""
    length = np.array([len(s) for s in streets], np.int64)
    letters = np.frombuffer("".join(streets).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64) % 32
    held = np.bincount(np.repeat(np.arange(len(streets)), length) * 32 + letters, minlength=32 * len(streets))
    held = held.reshape(-1, 32).astype(np.uint32)
    out = np.zeros(len(i))
    for at in range(0, len(i), PAIRS):
        a, b = i[at:at + PAIRS], j[at:at + PAIRS]
        common = np.minimum(held[a], held[b]).sum(axis=1, dtype=np.int64)
        out[at:at + PAIRS] = 200.0 * common / np.maximum(np.minimum(length[a], length[b]) + common, 1)
    return out


def match_scores(names, streets, i: np.ndarray, j: np.ndarray, name_weight: float, street_weight: float, least: float) -> np.ndarray:
    """Weighted name and street scores of the pairs (i, j) of rows; exact from ``least`` on, lower ones may be too low.

    Streets cost most, so only those are compared that can still lift a pair to ``least``.
    """
    names, name = _numbered(names)
    streets, street = _numbered(streets)
    by_name = _once(Names(names), name[i], name[j])
    s, t = street[i], street[j]
    filled = np.array([bool(x) for x in streets], bool)
    by_street = by_name.copy()
    both = np.flatnonzero(filled[s] & filled[t]) if streets else np.zeros(0, np.int64)
    by_street[both] = 0
    # Ratios are rounded, so a bound may be half a point short.
    need = (least - name_weight * by_name[both]) / street_weight - 0.5 - 1e-6 if street_weight else np.zeros(len(both))
    both, need = both[need <= 100], need[need <= 100]
    both = both[_most_common(streets, s[both], t[both]) >= need]
    by_street[both] = _once(Streets(streets), s[both], t[both])
    return name_weight * by_name + street_weight * by_street
