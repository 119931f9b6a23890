"""Words and lines of many texts at once, as numpy arrays over their bytes.

A word is a run of anything but ASCII white space. Equal words, lines and word windows
get equal 64-bit hashes. Unequal ones of ordinary text meet with a chance of about 1 in 10^19 a
pair; very long words can be made up so that they meet.
"""

from __future__ import annotations

from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are worked on in runs of about this many bytes; the arrays need some 50 bytes each.
SLICE_BYTES = 4_000_000

_ODD = np.uint64(0x9E3779B97F4A7C15)


def byte_set(characters: str) -> np.ndarray:
    """A table that says of each byte whether it is one of these ASCII characters."""
    table = np.zeros(256, dtype=bool)
    table[list(characters.encode())] = True
    return table


SPACE = byte_set(" \t\n\v\f\r")


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values so that every input bit moves every output bit (the splitmix finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2^64, and their inverses."""
    base = 0xD1342543DE82EF95
    both = []
    for factor in (base, pow(base, -1, 2**64)):
        out = np.full(n, factor, dtype=np.uint64)
        out[0] = 1
        both.append(np.multiply.accumulate(out))
    return both[0], both[1]


@lru_cache(maxsize=2)
def _byte_values(fold_case: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)
    if fold_case:
        values[65:91] = values[97:123]
    return values


class Texts:
    """The words and lines of some texts; null counts as empty."""

    def __init__(self, texts: pa.Array, fold_case: bool = False):
        texts = pc.fill_null(texts.cast(pa.string()), "")
        offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
        data = texts.buffers()[2]
        self.fold_case = fold_case
        self.data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.zeros(0, np.uint8)
        self.offsets = offsets - offsets[0]
        self.space = SPACE[self.data]
        before = np.ones(len(self.data) + 1, dtype=bool)
        before[1:] = self.space
        before[self.offsets] = True
        word = ~self.space
        self.starts = np.flatnonzero(word & before[:-1])
        after = np.ones(len(self.data) + 1, dtype=bool)
        after[:-1] = self.space
        after[self.offsets] = True
        self.ends = np.flatnonzero(word & after[1:]) + 1
        #: The first word of each text, and the number of words at the end.
        self.first_word = np.searchsorted(self.starts, self.offsets)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def per_text(self, of_bytes: np.ndarray) -> np.ndarray:
        """How many bytes of each text are marked."""
        return self._between(of_bytes, self.offsets[:-1], self.offsets[1:])

    @staticmethod
    def _between(of_bytes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(of_bytes, dtype=np.int32)])
        return (total[ends] - total[starts]).astype(np.int64)

    @cached_property
    def n_words(self) -> np.ndarray:
        return np.diff(self.first_word)

    @cached_property
    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self)), self.n_words)

    @cached_property
    def _sums(self) -> np.ndarray:
        powers, _ = _powers(1 << max(22, (len(self.data) + 1).bit_length()))
        return np.concatenate([np.zeros(1, np.uint64), np.cumsum(_byte_values(self.fold_case)[self.data] * powers[: len(self.data)])])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A hash of the bytes of each span."""
        _, inverse = _powers(1 << max(22, (len(self.data) + 1).bit_length()))
        return mix((self._sums[ends] - self._sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))

    @cached_property
    def word_hashes(self) -> np.ndarray:
        return self.hashes(self.starts, self.ends)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash and first word of every run of ``size`` words that lies in one text."""
        n = len(self.starts) - size + 1
        if n <= 0:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        total = np.zeros(n, np.uint64)
        for k in range(size):
            total = total * _ODD + self.word_hashes[k : k + n]
        at = np.flatnonzero(self.text_of_word[:n] == self.text_of_word[size - 1 :])
        return mix(total[at]), at

    @cached_property
    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and first word of every line (parted by line feeds) that has a word."""
        feeds = np.flatnonzero(self.data == 10)
        line = np.searchsorted(feeds, self.starts)  # line feeds before each word
        new = np.ones(len(self.starts), dtype=bool)
        new[1:] = (line[1:] != line[:-1]) | (self.text_of_word[1:] != self.text_of_word[:-1])
        first = np.flatnonzero(new)
        text, line = self.text_of_word[first], line[first]
        bounds = np.concatenate([[-1], feeds, [len(self.data)]])
        return np.maximum(bounds[line] + 1, self.offsets[text]), np.minimum(bounds[line + 1], self.offsets[text + 1]), first


def repeated(keys: np.ndarray) -> np.ndarray:
    """Marks every key that occurs at least twice."""
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(keys), dtype=bool)
    return twice[np.searchsorted(twice, keys).clip(max=len(twice) - 1)] == keys
