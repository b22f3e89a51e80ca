"""Words of whole texts, as columns and as numpy fingerprints.

A word is a longest run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\x0c\r"
BREAK = r"[\x20\x09-\x0D]+"

#: Texts are fingerprinted in slices of about so many bytes, to bound memory.
SLICE_BYTES = 1 << 20

_U = np.uint64
_BLANK = np.zeros(256, bool)
_BLANK[[ord(c) for c in BLANKS]] = True


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """The words of a text as an array; empty for null."""
    spaced = F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x09-\x0D]", " ")
    return F.array_remove(F.split(spaced, " ", -1), "")


def word_count(text: Column) -> Column:
    """The number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_LETTER = mix(np.arange(1, 257, dtype=np.uint64) * _U(0x9E3779B97F4A7C15))
_LOWER = _LETTER.copy()
_LOWER[65:91] = _LETTER[97:123]
_POWERS = _powers(0x2545F4914F6CDD1D, 256)


@dataclass
class Words:
    """Word fingerprints of a slice of texts, one text after the other."""

    first: int          # row of the slice's first text in its batch
    hashes: np.ndarray  # one 64-bit fingerprint per word
    text: np.ndarray    # per word: its text, counted from the slice's first
    bounds: np.ndarray  # per text: index of its first word; one more at the end
    chunk: np.ndarray   # the slice's bytes
    starts: np.ndarray  # per word: where it begins in them

    def spelled(self, which: np.ndarray) -> list[bytes]:
        """The bytes of the words with these indices."""
        blanks = np.append(np.flatnonzero(_BLANK[self.chunk]), len(self.chunk))
        begins = self.starts[which]
        ends = np.minimum(blanks[np.searchsorted(blanks, begins)], np.append(self.starts, len(self.chunk))[which + 1])
        raw = self.chunk.tobytes()
        return [raw[a:b] for a, b in zip(begins.tolist(), ends.tolist())]


def fingerprints(texts: pa.Array, lower: bool = False) -> Iterator[Words]:
    """Fingerprint every word of a string array, slice by slice; null texts have no words.

    ``lower`` treats A-Z as a-z.
    """
    global _POWERS
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + SLICE_BYTES, "right")) - 1)
        chunk, cuts = raw[ends[first]:ends[last]], ends[first:last + 1] - ends[first]
        solid = ~_BLANK[chunk]
        opens = solid.copy()
        opens[1:] &= ~solid[:-1]
        inner = cuts[:-1][cuts[:-1] < len(chunk)]
        opens[inner] = solid[inner]
        starts = np.flatnonzero(opens)
        if len(starts):
            at = np.arange(len(chunk)) - np.repeat(starts, np.diff(np.append(starts, len(chunk)))) if starts[0] == 0 \
                else np.arange(starts[0], len(chunk)) - np.repeat(starts, np.diff(np.append(starts, len(chunk))))
            if (longest := int(at.max()) + 1) > len(_POWERS):
                _POWERS = _powers(0x2545F4914F6CDD1D, 2 * longest)
            values = (_LOWER if lower else _LETTER)[chunk[starts[0]:]] * _POWERS[at]
            values[~solid[starts[0]:]] = 0
            hashes = mix(np.add.reduceat(values, starts - starts[0]))
        else:
            hashes = np.zeros(0, np.uint64)
        bounds = np.searchsorted(starts, cuts, "left")
        yield Words(first, hashes, np.repeat(np.arange(last - first), np.diff(bounds)), bounds, chunk, starts)
        first = last


def runs(hashes: np.ndarray, k: int, seed: int) -> np.ndarray:
    """Fingerprint of the ``k`` words from each word on; shorter by ``k - 1`` than the input."""
    n = len(hashes) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for j, p in enumerate(_powers(seed | 1, k)):
        out += hashes[j:j + n] * p
    return mix(out)
