"""SentencePiece ids of whole texts and back, merged in vectorised rounds.

A byte-pair model joins the two neighbouring symbols that make its best-ranked piece, again and
again, the leftmost first. Here every distinct word of a batch is one segment of a flat symbol array, and each
round joins the best pair of every segment at once, until no segment has a pair left. The
ids equal those of the ``sentencepiece`` library, which reads the model and normalises texts.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from farebox.llm.token_ids import slices
from farebox.session import ship_package

#: Marks a space in pieces.
BLANK = "▁"
#: A task forgets its words when it knows so many, or so many ids of theirs.
CACHED_WORDS, CACHED_IDS = 150_000, 3_000_000
#: Texts, or ids, are worked on in runs of about so many bytes; the arrays need some 50 bytes for each.
SLICE_BYTES = 1_000_000
#: New words are merged so many at a time, which keeps the arrays in the processor's cache.
WORDS_AT_ONCE = 10_000

NONE = np.iinfo(np.int32).max


def _joined_strings(flat: np.ndarray, starts: np.ndarray, take: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs ``starts[i]:starts[i + 1]`` of ``flat`` for every i in ``take``, one after the other, and their bounds."""
    lengths = starts[take + 1] - starts[take]
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    return flat[np.repeat(starts[take] - bounds[:-1], lengths) + np.arange(bounds[-1])], bounds


class PieceModel:
    """Encodes and decodes with one byte-pair model that falls back to bytes."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.library = model = SentencePieceProcessor(model_file=path)
        every = range(model.get_piece_size())
        special = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i) for i in every]
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int64)
        if not all(map(model.is_byte, self.byte_ids.tolist())) or any(map(model.is_unused, every)):
            raise ValueError(f"{path} isn't a byte-pair model with byte fallback and no unused pieces")
        self._surfaces(special)
        self.pieces = {model.id_to_piece(i): i for i in every if not special[i]}
        self.characters = None

    def _prepare_merges(self) -> None:
        """Only encoding needs the tables of :meth:`_merges`."""
        self._merges(self.pieces)
        self._forget()
        self.run = 0
        longest = max((len(p) for p in self.pieces if not p.strip(BLANK)), default=0)
        # A long run of spaces falls apart into pieces of one length; then it may be cut there at once.
        if self._merge([" " * 4 * longest])[0].tolist() == [self.pieces.get(BLANK * longest)] * 4:
            self.run = longest

    def _surfaces(self, special: list[bool]) -> None:
        """What each id stands for in a text, as bytes."""
        model, out = self.library, []
        byte_of = {int(i): bytes([b]) for b, i in enumerate(self.byte_ids)}
        for i, odd in enumerate(special):
            unknown = b"" if model.is_control(i) else byte_of.get(i) or model.decode([i]).encode()
            out.append(unknown if odd else model.id_to_piece(i).replace(BLANK, " ").encode())
        self.surface = np.frombuffer(b"".join(out), np.uint8)
        self.surface_starts = np.concatenate([[0], np.cumsum([len(s) for s in out])])
        self.is_byte = np.zeros(len(out), dtype=bool)
        self.is_byte[self.byte_ids] = True
        self.starts_blank = np.array([not odd and model.id_to_piece(i).startswith(BLANK) for i, odd in enumerate(special)])
        # Models that put a space before each text take it off again.
        self.prefixed = model.normalize("a") != "a"

    def _merges(self, pieces: dict[str, int]) -> None:
        """Tables of the characters, of the pairs that make a piece, and of the characters that may meet in one."""
        scores = {p: self.library.get_score(i) for p, i in pieces.items()}
        rank_of = {s: r for r, s in enumerate(sorted(set(scores.values()), reverse=True))}
        symbols = dict(pieces)
        for c in sorted({c for p in pieces for c in p} - set(pieces)):
            symbols[c] = len(self.is_byte) + len(symbols) - len(pieces)
        self.unknown = len(self.is_byte) + len(symbols) - len(pieces)
        pairs, meeting, early = {}, set(), set()
        for piece, made in pieces.items():
            for i in range(1, len(piece)):
                left, right = piece[:i], piece[i:]
                meeting.add((ord(left[-1]) << 21) + ord(right[0]))
                if left in symbols and right in symbols:
                    pairs[symbols[left] * (self.unknown + 1) + symbols[right]] = made
                early |= {part for part in (left, right) if scores.get(part, np.inf) <= scores[piece]}
        self.pair_keys = np.array(sorted(pairs), np.int64)
        self.pair_made = np.array([pairs[k] for k in self.pair_keys.tolist()], np.int64)
        self.rank = np.full(self.unknown + 1, NONE, np.int32)
        for piece, i in pieces.items():
            self.rank[i] = rank_of[scores[piece]]
        # Pieces that can at once be part of one that ranks no worse: it goes before other places of the same pair.
        self.early = np.zeros(self.unknown + 1, dtype=bool)
        self.early[[pieces[p] for p in early]] = True
        self.meeting = np.array(sorted(meeting), np.int64)
        characters = {ord(c): i for c, i in symbols.items() if len(c) == 1}
        self.characters = np.array(sorted(characters), np.int64)
        self.character_symbols = np.array([characters[c] for c in self.characters.tolist()], np.int64)
        self.words_part = not any(BLANK in p.lstrip(BLANK) for p in pieces)

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.flat, self.starts = array("I"), array("q", [0])

    def _segments(self, points: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Marks the characters that begin a segment: words, and places that no piece bridges."""
        new = np.ones(len(points), dtype=bool)
        met = (points[:-1] << 21) + points[1:]
        at = np.searchsorted(self.meeting, met).clip(max=len(self.meeting) - 1)
        new[1:] = self.meeting[at] != met
        new[first] = True
        if self.run:
            blank = points == ord(BLANK)
            edge = np.flatnonzero(np.diff(blank, prepend=False, append=False) | np.append(new & blank, False))
            starts = edge[blank[edge.clip(max=len(points) - 1)] & (edge < len(points))]
            lengths = np.append(edge, len(points))[np.searchsorted(edge, starts, side="right")] - starts
            cuts = (lengths - 1) // self.run  # the last space may belong to the next word
            where = np.repeat(starts, cuts) + self.run * (np.arange(cuts.sum()) - np.repeat(np.cumsum(cuts) - cuts, cuts) + 1)
            new[where] = True
        return new

    def _merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, and where each word's ids begin (one entry more than words)."""
        points = np.frombuffer("".join(words).replace(" ", BLANK).encode("utf-32-le"), np.uint32).astype(np.int64)
        first = np.concatenate([[0], np.cumsum([len(w) for w in words])]).astype(np.int64)
        if not len(points):
            return np.zeros(0, np.int64), np.zeros(len(words) + 1, np.int64)
        at = np.searchsorted(self.characters, points).clip(max=len(self.characters) - 1)
        symbol = np.where(self.characters[at] == points, self.character_symbols[at], self.unknown)
        segment = np.cumsum(self._segments(points, first[:-1][first[:-1] < len(points)])) - 1
        place, final = np.arange(len(points)), np.full(len(points), -1, np.int64)
        while len(symbol):
            key = symbol[:-1] * (self.unknown + 1) + symbol[1:]
            at = np.searchsorted(self.pair_keys, key).clip(max=len(self.pair_keys) - 1)
            joins = (self.pair_keys[at] == key) & (segment[:-1] == segment[1:])
            made = np.append(self.pair_made[at], 0)
            rank = np.append(np.where(joins, self.rank[made[:-1]], NONE), NONE)
            starts = np.flatnonzero(np.diff(segment, prepend=-1))
            sizes = np.diff(np.append(starts, len(symbol)))
            best = np.repeat(np.minimum.reduceat(rank, starts), sizes)
            chosen = (rank == best) & (best < NONE)
            # Overlapping pairs: every other one, from the left.
            index = np.arange(len(symbol))
            run_start = np.maximum.accumulate(np.where(chosen & ~np.append(False, chosen[:-1]), index, 0))
            chosen &= (index - run_start) % 2 == 0
            before = np.cumsum(chosen) - chosen
            chosen &= ~self.early[made] | (before == np.repeat(before[starts], sizes))
            symbol = np.where(chosen, made, symbol)
            finished = best == NONE
            final[place[finished]] = symbol[finished]
            keep = ~finished & ~np.append(False, chosen[:-1])
            symbol, segment, place = symbol[keep], segment[keep], place[keep]
        # Characters without a piece of their own become their bytes.
        place = np.flatnonzero(final >= 0)
        symbol = final[place]
        odd = symbol >= len(self.is_byte)
        size = np.ones(len(place), np.int64)
        size[odd] += np.searchsorted([0x80, 0x800, 0x10000], points[place[odd]], side="right")
        bounds = np.concatenate([[0], np.cumsum(size)])
        raw = points[place[odd]].astype("<u4").tobytes().decode("utf-32-le").encode()
        ids = np.empty(bounds[-1], np.int64)
        ids[np.repeat(odd, size)] = self.byte_ids[np.frombuffer(raw, np.uint8)]
        ids[bounds[:-1][~odd]] = symbol[~odd]
        return ids, bounds[np.searchsorted(place, first)]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and where each text's ids begin (one entry more than texts).

        Null texts count as empty. No begin or end ids.
        """
        if self.characters is None:
            self._prepare_merges()
        normal = pa.array(self.library.normalize(pc.fill_null(texts, "").to_pylist()), pa.string())
        normal = pc.replace_substring(normal, BLANK, " ")
        offsets = np.frombuffer(normal.buffers()[1], np.int32)[: len(normal) + 1]
        if not offsets[-1]:
            return np.zeros(0, np.int64), np.zeros(len(texts) + 1, np.int64)
        new = np.zeros(offsets[-1] + 1, dtype=bool)
        if self.words_part:
            blank = np.frombuffer(normal.buffers()[2], np.uint8)[: offsets[-1]] == 32
            new[:-1] = blank & ~np.append(False, blank[:-1])
        new[offsets] = True
        starts = np.flatnonzero(new).astype(np.int32)
        pieces = pa.Array.from_buffers(pa.string(), len(starts) - 1, [None, pa.py_buffer(starts), normal.buffers()[2]])
        coded = pieces.dictionary_encode()
        words = coded.dictionary.to_pylist()
        if len(self.known) > CACHED_WORDS or len(self.flat) > CACHED_IDS:
            self._forget()
        fresh = [w for w in words if w not in self.known]
        for i in range(0, len(fresh), WORDS_AT_ONCE):
            ids, bounds = self._merge(fresh[i : i + WORDS_AT_ONCE])
            self.starts.frombytes((bounds[1:] + len(self.flat)).astype(np.int64).tobytes())
            self.flat.frombytes(ids.astype(np.uint32).tobytes())
        self.known.update(zip(fresh, range(len(self.known), len(self.known) + len(fresh))))
        of_word = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        flat, at = _joined_strings(np.array(self.flat), np.array(self.starts), of_word[coded.indices.to_numpy()])
        return flat, at[np.searchsorted(starts, offsets)]

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """The texts of the ids between each two bounds; bytes that are no UTF-8 become replacement characters."""
        data, at = _joined_strings(self.surface, self.surface_starts, ids)
        ends = at[bounds]
        if self.prefixed:
            # The first piece with a surface loses the space that encoding put before the text.
            shown = np.append(np.flatnonzero(np.diff(at) > 0), len(ids))
            head = shown[np.searchsorted(shown, bounds[:-1])]
            head = head[head < bounds[1:]]
            cut = at[head[self.starts_blank[ids[head]]]]
            data = np.delete(data, cut)
            ends = ends - np.searchsorted(cut, ends)
        texts = pa.Array.from_buffers(pa.string(), len(ends) - 1, [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data)])
        try:
            texts.validate(full=True)
            return texts
        except pa.ArrowInvalid:
            return pa.array([self._repaired(data[a:b].tobytes()) for a, b in zip(ends[:-1], ends[1:])], pa.string())

    @staticmethod
    def _repaired(raw: bytes) -> str:
        """Text with one replacement character for every byte that is part of no character."""
        out = []
        while raw:
            try:
                out.append(raw.decode())
                break
            except UnicodeDecodeError as error:
                out.append(raw[: error.start].decode() + "�")
                raw = raw[error.start + 1 :]
        return "".join(out)


@lru_cache(maxsize=2)
def piece_model(path: str) -> PieceModel:
    """One model per file and Python worker."""
    return PieceModel(path)


def encode_texts(docs: DataFrame, model: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, ids)``: each text's ids between the begin and the end id, as little-endian unsigned 32-bit integers.

    A null or empty text has these two ids only. Other columns are left out, rows that share a key or have none stay, and an empty table
    gives an empty one. One pass without a shuffle; a task works on some MB of text at a
    time, or on one longer text. Very long words cost memory in proportion to their length.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = piece_model(model)
        begin, end = pieces.library.bos_id(), pieces.library.eos_id()
        for batch in batches:
            for first, texts in slices(batch.column(1), SLICE_BYTES):
                ids, bounds = pieces.encode(texts)
                framed = np.insert(np.insert(ids, bounds[1:], end), bounds[:-1] + np.arange(len(texts)), begin).astype("<u4")
                ends = (bounds + 2 * np.arange(len(bounds))) * 4
                raw = pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(framed)])
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(texts)), raw], names=[key, "ids"])

    ship_package(docs.sparkSession)
    return docs.select(key, text).mapInArrow(encode, f"`{key}` {docs.schema[key].dataType.simpleString()}, ids binary")


def decode_ids(encoded: DataFrame, model: str, key: str = "doc_id", ids: str = "ids") -> DataFrame:
    """``(key, ids, text)``: the text of each row's ids. Begin and end ids add nothing; null ids count as none."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = piece_model(model)
        for batch in batches:
            for first, raw in slices(batch.column(1), SLICE_BYTES):
                filled = pc.fill_null(raw, b"")
                bounds = np.concatenate([[0], np.cumsum(pc.binary_length(filled).to_numpy() // 4)])
                flat = np.frombuffer(b"".join(filled.to_pylist()), "<u4").astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(raw)), raw, pieces.decode(flat, bounds)], names=[key, "ids", "text"])

    ship_package(encoded.sparkSession)
    schema = f"`{key}` {encoded.schema[key].dataType.simpleString()}, ids binary, text string"
    return encoded.select(key, ids).mapInArrow(decode, schema)
