"""Token ids of whole texts, in Arrow batches.

A byte-pair encoder never merges across white space, so a text's ids are its words' ids
in order. Each task therefore encodes every distinct word once and assembles the texts
from those ids. The result equals ``Tokenizer.encode(text, add_special_tokens=False)``.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: A task forgets its words when it has met this many, so its memory stays bounded.
CACHED_WORDS = 1_000_000

#: Texts are encoded in runs of about this many bytes.
SLICE_BYTES = 16_000_000

#: A place where a text may be cut for a byte-level encoder: before a single space or line
#: break between two words, which then belongs to the second one.
CUT = re.compile(r"(?<=\S)(?=[ \n]\S)")

#: Western letters: encoders split a word of these from punctuation and never inside.
LETTERS = "".join(map(chr, [*range(65, 91), *range(97, 123), *range(0xC0, 0xD7), *range(0xD8, 0xF7), *range(0xF8, 0x100)]))

#: A plain word: perhaps a space, letters, perhaps a stop or comma.
PLAIN = re.compile(f"( ?)([{LETTERS}]+)([.,]?)")


def slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Runs of neighbouring texts of about ``slice_bytes`` together (one text at least), with their first row."""
    if not len(texts):
        return
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    first = 0
    while first < len(texts):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + slice_bytes, side="right")))
        yield first, texts.slice(first, last - first)
        first = last


class TextEncoder:
    """Encodes texts with one tokenizer file of the ``tokenizers`` library."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        # Encoders that drop white space see words alone; byte-level ones keep the space before a word.
        self.spaced = self._ids("a b") != self._ids("a") + self._ids("b")
        from tokenizers.pre_tokenizers import ByteLevel

        symbols = ByteLevel(add_prefix_space=False, use_regex=False)
        same_case = self._ids("A") == self._ids("a")
        self.symbols = {ord(c): symbols.pre_tokenize_str(c.lower() if same_case else c)[0][0] for c in LETTERS + " "}
        self.stops = {"": [], ".": self._ids("."), ",": self._ids(",")}
        self._forget()

    def _forget(self) -> None:
        """No words known. Their ids lie one after the other, which spares the garbage collector a list per word."""
        self.known: dict[str, int] = {}
        self.flat, self.starts = array("I"), array("q", [0])

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _learn(self, word: str, ids: list[int]) -> None:
        self.known[word] = len(self.known)
        self.flat.extend(ids)
        self.starts.append(len(self.flat))

    def _word_ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The known ids, and where each word's ids begin and end there."""
        if len(self.known) > CACHED_WORDS:
            self._forget()
        known, symbols, stops, merge, others = self.known, self.symbols, self.stops, self.tokenizer.model.tokenize, []
        for word in words:
            if word not in known:
                plain = PLAIN.fullmatch(word)
                if plain:  # straight to the merges, which is several times faster
                    found = merge((plain[1] + plain[2]).translate(symbols))
                    self._learn(word, [t.id for t in found] + stops[plain[3]])
                else:
                    others.append(word)
        for i in range(0, len(others), 20_000):
            part = others[i : i + 20_000]
            for word, found in zip(part, self.tokenizer.encode_batch_fast(part, add_special_tokens=False)):
                self._learn(word, found.ids)
        at = np.fromiter(map(known.__getitem__, words), np.int64, len(words))
        starts = np.array(self.starts)
        return np.array(self.flat), starts[at], starts[at + 1]

    def _pieces(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[str]]:
        """Per piece of the texts its code, per text its first piece's place, and per code the string to encode."""
        if not self.spaced:
            split = pc.ascii_split_whitespace(texts)
            coded = split.flatten().dictionary_encode()
            return coded.indices.to_numpy(), split.offsets.to_numpy() - split.offsets[0].as_py(), coded.dictionary.to_pylist()
        split = pc.split_pattern(pc.replace_substring(texts, "\n", " \n"), " ")
        coded = split.flatten().dictionary_encode()
        codes, words = coded.indices.to_numpy().astype(np.int64), coded.dictionary.to_pylist()
        offsets = split.offsets.to_numpy() - split.offsets[0].as_py()
        inner = [w[1:] if w[:1] == "\n" else w for w in words]
        odd = np.array([not w or w[0].isspace() or w[-1].isspace() for w in inner], dtype=bool)
        strings = [w if w[:1] == "\n" else " " + w for w in words]
        if len(codes):
            # A text's first piece has no space before it.
            firsts = offsets[:-1][offsets[1:] > offsets[:-1]]
            unique, at = np.unique(codes[firsts], return_inverse=True)
            was_odd = odd[codes]
            codes[firsts] = len(strings) + at
            strings += [words[u] for u in unique]
            bad = np.add.reduceat(was_odd, offsets[:-1].clip(max=len(codes) - 1)) > 0
            bad &= offsets[1:] > offsets[:-1]
            if bad.any():  # runs of white space: cut these texts with the exact rule
                parts, lengths, place = [], np.diff(offsets), {}
                for i in range(len(texts)):
                    if bad[i]:
                        cut = CUT.split(texts[i].as_py())
                        new = [place.setdefault(s, len(strings) + len(place)) for s in cut]
                        parts.append(np.array(new, dtype=np.int64))
                        lengths[i] = len(new)
                    else:
                        parts.append(codes[offsets[i] : offsets[i + 1]])
                codes, strings = np.concatenate(parts), strings + list(place)
                offsets = np.concatenate([[0], np.cumsum(lengths)])
        return codes, offsets, strings

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and where each text's ids begin (one entry more than texts).

        Null texts count as empty.
        """
        codes, offsets, strings = self._pieces(pc.fill_null(texts, ""))
        if not len(codes):
            return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        seen = np.bincount(codes, minlength=len(strings)) > 0
        flat, starts, stops = self._word_ids([s for s, use in zip(strings, seen.tolist()) if use])
        codes = (np.cumsum(seen) - 1)[codes]
        per_piece = (stops - starts)[codes]
        ends = np.concatenate([[0], np.cumsum(per_piece)])
        at = np.repeat(starts[codes] - ends[:-1], per_piece) + np.arange(ends[-1])
        return flat[at], ends[offsets]


@lru_cache(maxsize=4)
def encoder(path: str) -> TextEncoder:
    """One encoder per tokenizer file and Python worker."""
    return TextEncoder(path)
