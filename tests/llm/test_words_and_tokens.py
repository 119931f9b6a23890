"""Words, hashes and token ids against plain Python."""

from __future__ import annotations

import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from farebox.llm.token_ids import TextEncoder
from farebox.llm.words import Texts, repeated

# Invented texts with odd white space, letters and special strings.
ODD = [None, "", " ", "a", "  a  b ", "a\n\nb \n c", "\n", "x y ", "\nq", "<|endoftext|> hi", "é é́ don't we'll",
       "a\tb\r\nc\x1c d \x1c e", "日本語 12 34 ١٢", "a \n b", "Ein Haus, ein Garten. Ein Haus, ein Garten."]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_equal_the_tokenizers_own(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    whole = Tokenizer.from_file(path)
    ids, bounds = TextEncoder(path).encode(pa.array(ODD, pa.string()))
    for i, text in enumerate(ODD):
        assert ids[bounds[i] : bounds[i + 1]].tolist() == whole.encode(text or "", add_special_tokens=False).ids, text


def test_words_and_windows_equal_a_plain_split():
    t = Texts(pa.array(ODD, pa.string()).slice(2))
    for i, text in enumerate(ODD[2:]):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        found = range(t.first_word[i], t.first_word[i + 1])
        assert [bytes(t.data[t.starts[w] : t.ends[w]]).decode() for w in found] == words
    hashes, at = t.windows(2)
    texts = [tuple(bytes(t.data[t.starts[a + k] : t.ends[a + k]]) for k in (0, 1)) for a in at]
    assert len(set(texts)) == len(set(hashes.tolist())) and len(dict(zip(texts, hashes.tolist()))) == len(set(texts))
    twice = Counter(texts)
    assert repeated(hashes).tolist() == [twice[x] > 1 for x in texts]


def test_case_folding_touches_ascii_letters_only():
    t = Texts(pa.array(["AbC abc É é"]), fold_case=True)
    assert t.word_hashes[0] == t.word_hashes[1] and t.word_hashes[2] != t.word_hashes[3]
    assert len(np.unique(t.word_hashes)) == 3
