"""Quality rules that look at the lines first.

Every line is held against rules for punctuation, navigation and boilerplate; failing
lines are taken out, and a document that loses too much of its text is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from farebox.llm.token_ids import slices
from farebox.llm.words import Texts, byte_set, mix, repeated
from farebox.session import ship_package

#: Texts are judged in runs of about this many bytes, which need some 50 MB of arrays.
RUN_BYTES = 1_000_000

SYMBOLS = byte_set("#*$%&|<>")
LOUD = byte_set("!?")
STOPS = byte_set(".!?,;:\"')")
#: Marks that open a heading, a list item or a quote when they stand alone before a line's text.
HASH, BULLETS = byte_set("#"), byte_set("*>")

#: Lines of web pages that say nothing of their own, in lower case.
BOILERPLATE = (
    "accept all cookies", "all rights reserved", "back to top", "click here to", "enable javascript",
    "privacy policy", "sign up for our newsletter", "skip to content", "terms of use", "we use cookies",
)


@dataclass(frozen=True)
class LineRules:
    """When a line fails, and when a document has lost too much.

    ``symbols_per_word``: more markup and table symbols than this are navigation. The mark that opens
    a heading, a list item or a quote doesn't count.
    ``loud_per_word``: more exclamation and question marks than this are shouting.
    ``unstopped_words``: a line of at least so many words needs some punctuation, of whatever script.
    ``short_words``: a line with a boilerplate phrase fails if it has at most so many words.
    ``lost_share``: a document is rejected when more than this share of its words was in failing lines.
    """

    symbols_per_word: float = 0.2
    loud_per_word: float = 0.5
    unstopped_words: int = 40
    short_words: int = 25
    lost_share: float = 0.5
    boilerplate: tuple[str, ...] = BOILERPLATE


ADDED = T.StructType([
    T.StructField("n_words", T.LongType()), T.StructField("word_chars", T.LongType()),
    T.StructField("n_symbols", T.LongType()), T.StructField("n_dup_lines", T.LongType()),
    T.StructField("n_repeat_words", T.LongType()), T.StructField("n_lost_words", T.LongType()),
    T.StructField("base_failed", T.BooleanType()), T.StructField("kept", T.BooleanType()),
])


def _lines_of(texts: Texts, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    data = texts.data.tobytes()
    return pa.array([data[start:end] for start, end in zip(starts.tolist(), ends.tolist())], pa.binary()).cast(pa.string())


def _stopped(lines: pa.Array) -> np.ndarray:
    """Which lines have punctuation of a script other than Latin, as in Hindi, Arabic or Chinese."""
    beyond_ascii = pc.replace_substring_regex(lines, r"[\x00-\x7F]+", "")
    return pc.match_substring_regex(beyond_ascii, r"\p{Po}|\p{Pe}|\p{Pf}").to_numpy(zero_copy_only=False)


def _opening_marks(texts: Texts, first: np.ndarray, words: np.ndarray) -> np.ndarray:
    """How many symbols of each line only mark it as a heading, a list item or a quote."""
    starts, ends = texts.starts[first], texts.ends[first]
    size, count = ends - starts, lambda table: texts._between(table[texts.data], starts, ends)
    marks = ((size <= 6) & (count(HASH) == size)) | ((size == 1) & (count(BULLETS) == 1))
    return np.where(marks & (words > 1), size, 0)


def _failing(texts: Texts, rules: LineRules) -> np.ndarray:
    starts, ends, first = texts.lines
    words = np.diff(np.append(first, len(texts.starts)))
    count = lambda table: texts._between(table[texts.data], starts, ends)
    symbols = count(SYMBOLS) - _opening_marks(texts, first, words)
    failing = (symbols > rules.symbols_per_word * words) | (count(LOUD) > rules.loud_per_word * words)
    unstopped = np.flatnonzero(~failing & (words >= rules.unstopped_words) & (count(STOPS) == 0))
    if len(unstopped):
        failing[unstopped[~_stopped(_lines_of(texts, starts[unstopped], ends[unstopped]))]] = True
    short = np.flatnonzero(~failing & (words <= rules.short_words))
    if len(short) and rules.boilerplate:
        lower, phrase = pc.ascii_lower(_lines_of(texts, starts[short], ends[short])), np.zeros(len(short), dtype=bool)
        for words_of in rules.boilerplate:
            phrase |= pc.match_substring(lower, words_of).to_numpy(zero_copy_only=False)
        failing[short[phrase]] = True
    return failing


def _judge(texts: pa.Array, rules: LineRules) -> tuple[pa.Array, list[np.ndarray]]:
    """The cleaned texts, and the columns of ``ADDED``."""
    t = Texts(texts)
    n, salt = len(t), mix(np.arange(1, len(t) + 1, dtype=np.uint64))
    starts, ends, first = t.lines
    line_text = t.text_of_word[first]
    keys = t.hashes(starts, ends) ^ salt[line_text]
    firsts = np.unique(keys, return_index=True)[1]
    dup_lines = np.bincount(line_text, minlength=n) - np.bincount(line_text[firsts], minlength=n)

    windows, at = t.windows(3)
    twice = at[repeated(windows ^ salt[t.text_of_word[at]])]
    covered = np.zeros(len(t.starts) + 2, dtype=bool)
    for k in range(3):
        covered[twice + k] = True
    repeat_words = np.bincount(t.text_of_word[covered[: len(t.starts)]], minlength=n)

    failing = _failing(t, rules)
    line_words = np.diff(np.append(first, len(t.starts)))
    lost = np.bincount(line_text[failing], weights=line_words[failing], minlength=n).astype(np.int64)
    cleaned = pc.fill_null(texts.cast(pa.string()), "").to_pylist() if failing.any() else None
    if cleaned is not None:
        data = t.data.tobytes()
        for i in np.unique(line_text[failing]).tolist():
            parts, at = [], int(t.offsets[i])
            lo, hi = np.searchsorted(line_text, [i, i + 1])
            for k in range(lo, hi):
                if failing[k]:  # the line goes with its line feed
                    parts.append(data[at : int(starts[k])])
                    at = min(int(ends[k]) + 1, int(t.offsets[i + 1]))
            cleaned[i] = b"".join([*parts, data[at : int(t.offsets[i + 1])]]).decode().rstrip("\n")
        texts = pc.if_else(pc.is_null(texts), pa.scalar(None, pa.string()), pa.array(cleaned, pa.string()))
    leads = (t.data & 0xC0) != 0x80
    base_failed = (t.n_words < 50) | (100 * repeat_words > 50 * t.n_words)
    kept = ~base_failed & (lost <= rules.lost_share * t.n_words)
    return texts.cast(pa.string()), [t.n_words, t.per_text(leads & ~t.space), t.per_text(SYMBOLS[t.data]), dup_lines, repeat_words, lost, base_failed, kept]


def clean_documents(docs: DataFrame, rules: LineRules = LineRules(), text: str = "text") -> DataFrame:
    """Each document with its failing lines taken out, and its counts and verdict.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``
    (all of the text as it came), ``n_lost_words``, ``base_failed`` (under 50 words, or over
    half of the words in repeated three-word windows) and ``kept``. A column of the input with
    one of these names is replaced. Other columns and repeated rows pass through. A null or
    empty text has no words, stays as it is and isn't kept; so does a text of white space only.
    One pass over the rows, without a shuffle.
    """
    docs = docs.drop(*ADDED.names)
    names, place = [*docs.columns, *ADDED.names], docs.columns.index(text)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in slices(batch.column(place), RUN_BYTES):
                cleaned, added = _judge(texts, rules)
                columns = [c.slice(first, len(texts)) for c in batch.columns]
                columns[place] = cleaned
                yield pa.RecordBatch.from_arrays([*columns, *map(pa.array, added)], names=names)

    ship_package(docs.sparkSession)
    return docs.mapInArrow(judge, T.StructType([*docs.schema.fields, *ADDED.fields]))
