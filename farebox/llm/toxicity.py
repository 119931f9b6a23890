"""Toxic spans and document scores from a linear-chain conditional random field.

Documents are labelled, words aren't. So the training sample's words are labelled first: a word
of a toxic document is toxic if it, or its stem, is found in toxic documents far more often than
in clean ones. A two-tag chain then learns weights for words, stems and transitions, and its
forward-backward marginals say how likely each word of any text is toxic in its place. A document's
score comes from the sum and the largest of its marginals.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.token_ids import slices
from farebox.llm.words import SLICE_BYTES, Texts, byte_set
from farebox.session import ship_package

#: Labelled documents of each class that the model is fitted on, at most.
SAMPLE = 4000
WEIGHT_BITS, STEM_BYTES = 18, 5
#: A word or stem is toxic from so many toxic documents, at so many times the clean documents' rate.
SEEN, RATE = 4, 20
PASSES, STEP, DECAY = 30, 0.5, 1e-6

PUNCTUATION = byte_set("!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~")


@dataclass
class ToxicModel:
    """Weights of hashed features, the chain's bias and transitions, and the score's weights."""

    weights: np.ndarray
    bias: float
    transitions: np.ndarray
    score: np.ndarray


def word_features(t: Texts) -> np.ndarray:
    """Two hashed features for each word without the punctuation around it: all of it, and its first bytes."""
    starts, ends = t.starts.copy(), t.ends.copy()
    for _ in range(3):
        starts += (starts < ends - 1) & PUNCTUATION[t.data[starts]]
        ends -= (starts < ends - 1) & PUNCTUATION[t.data[ends - 1]]
    stems = np.minimum(ends, starts + STEM_BYTES)
    shift = np.uint64(65 - WEIGHT_BITS)
    half = 1 << (WEIGHT_BITS - 1)
    return np.stack([(t.hashes(starts, ends) >> shift).astype(np.int64), (t.hashes(starts, stems) >> shift).astype(np.int64) + half])


def marginals(odds: np.ndarray, first_word: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Each word's chance to be toxic. ``odds``: exp of its own score; ``transitions[a, b]``: score of tag b after a.

    With two tags the messages are ratios, and all texts take each step together.
    """
    (t00, t01), (t10, t11) = np.exp(transitions)
    lengths = np.diff(first_word)
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = first_word[:-1][order], lengths[order]
    longest = int(lengths[0]) if len(lengths) else 0
    alive = len(lengths) - np.searchsorted(lengths[::-1], np.arange(longest), side="right")
    ahead, back = odds.copy(), np.ones(len(odds))
    for i in range(1, longest):
        at = starts[: alive[i]] + i
        last = ahead[at - 1]
        ahead[at] = np.minimum(odds[at] * (t01 + t11 * last) / (t00 + t10 * last), 1e30)
    for i in range(longest - 2, -1, -1):
        at = starts[: alive[i + 1]] + i
        later = odds[at + 1] * back[at + 1]
        back[at] = (t10 + t11 * later) / (t00 + t01 * later)
    both = ahead * back
    return both / (1 + both)


def word_chances(t: Texts, model: ToxicModel, features: np.ndarray | None = None) -> np.ndarray:
    features = word_features(t) if features is None else features
    odds = np.exp(np.clip(model.weights[features].sum(axis=0) + model.bias, -30, 30))
    return marginals(odds, t.first_word, model.transitions)


def _summary(t: Texts, chances: np.ndarray) -> np.ndarray:
    """Per text: one, the log of the expected number of toxic words, and the largest chance."""
    total = np.bincount(t.text_of_word, weights=chances, minlength=len(t))
    most = np.zeros(len(t))
    filled = np.flatnonzero(t.n_words)
    if len(filled):
        most[filled] = np.maximum.reduceat(chances, t.first_word[filled])
    return np.stack([np.ones(len(t)), np.log(total + 0.01), most], axis=1)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_model(texts: pa.Array, toxic: np.ndarray, weight: np.ndarray) -> ToxicModel:
    """Fits the chain and then the score. ``weight``: how many labelled documents each one stands for."""
    parts = [(first, Texts(run, fold_case=True)) for first, run in slices(texts, SLICE_BYTES)]
    features = [word_features(t) for _, t in parts]
    size = 1 << WEIGHT_BITS
    seen = np.zeros((2, size))
    for (first, t), both in zip(parts, features):
        for one in both:  # documents that have a feature, by class
            pair = np.unique(t.text_of_word * size + one)
            np.add.at(seen, (toxic[first + pair // size].astype(int), pair % size), 1)
    clean_docs, toxic_docs = max(1, (toxic == 0).sum()), max(1, (toxic == 1).sum())
    telling = (seen[1] >= SEEN) & (seen[1] / toxic_docs > RATE * (seen[0] + 0.5) / clean_docs)
    tags = [telling[both].any(axis=0) & (toxic[first + t.text_of_word] == 1) for (first, t), both in zip(parts, features)]

    model = ToxicModel(np.zeros(size), -3.0, np.zeros((2, 2)), np.zeros(3))
    words, squares = max(1, sum(map(len, tags))), np.full(size, 1e-3)
    for _ in range(PASSES):
        slope, bias, moves = np.zeros(size), 0.0, np.zeros((2, 2))
        for (first, t), both, tag in zip(parts, features, tags):
            chance = word_chances(t, model, both)
            miss = tag - chance
            for one in both:
                slope += np.bincount(one, weights=miss, minlength=size)
            bias += miss.sum()
            inner = np.flatnonzero(t.text_of_word[1:] == t.text_of_word[:-1])
            for a in (0, 1):  # transitions against what independent neighbours would give
                for b in (0, 1):
                    is_a, is_b = (tag[inner] == a), (tag[inner + 1] == b)
                    p_a, p_b = (chance[inner] if a else 1 - chance[inner]), (chance[inner + 1] if b else 1 - chance[inner + 1])
                    moves[a, b] += (is_a & is_b).sum() - (p_a * p_b).sum()
        slope -= DECAY * words * model.weights
        squares += slope**2
        model.weights += STEP * slope / np.sqrt(squares)
        model.bias += STEP * np.clip(bias / (1 + sum(tag.sum() for tag in tags)), -1, 1)
        model.transitions += 0.1 * np.clip(moves / (1 + np.abs(moves).max()), -1, 1)
        model.transitions = np.clip(model.transitions, -2, 2)

    rows = np.concatenate([_summary(t, word_chances(t, model, both)) for (_, t), both in zip(parts, features)]) if parts else np.zeros((0, 3))
    for _ in range(25):  # Newton steps with a little shrinkage
        p = _sigmoid(rows @ model.score)
        curve = (rows * (weight * p * (1 - p))[:, None]).T @ rows + np.eye(3)
        model.score = model.score + np.clip(np.linalg.solve(curve, rows.T @ (weight * (toxic - p)) - model.score), -2, 2)
    return model


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicModel:
    """Fits a model on at most ``sample`` toxic and as many clean documents of ``labels`` (``doc_id``, ``toxic``).

    The sample is the same in every run: those whose ids have the smallest hashes. Rows without
    a label or an id are left out. Without any toxic or clean document every score is near the
    share of toxic ones.
    """
    known = labels.where("doc_id is not null and toxic is not null").select("doc_id", (F.col("toxic") > 0).cast("int").alias("toxic"))
    counts = dict(known.groupBy("toxic").count().collect())
    chosen = [known.where(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample) for c in (0, 1)]
    taken = docs.select("doc_id", "text").join(F.broadcast(chosen[0].unionAll(chosen[1])), "doc_id")
    rows = taken.select("doc_id", "text", "toxic").toArrow().sort_by("doc_id")
    toxic = rows["toxic"].to_numpy()
    share = np.array([counts.get(c, 0) / max(1, (toxic == c).sum()) for c in (0, 1)])
    texts = rows["text"].combine_chunks()
    return fit_model(texts.chunk(0) if isinstance(texts, pa.ChunkedArray) else texts, toxic, share[toxic] / max(1, share.max()))


def score_documents(docs: DataFrame, model: ToxicModel) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``spans``: start and end, in characters, of words that are more likely toxic than not.

    Other columns are ignored and repeated rows stay. A null or empty text gets the score of a text
    without toxic words. One pass over whole texts, without a shuffle.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, run in slices(batch.column(1), SLICE_BYTES):
                t = Texts(run, fold_case=True)
                chances = word_chances(t, model)
                likely = np.flatnonzero(chances > 0.5)
                letters = np.concatenate([[0], np.cumsum((t.data & 0xC0) != 0x80)])
                begin = letters[t.offsets[:-1]][t.text_of_word[likely]]
                spans = pa.StructArray.from_arrays([pa.array(letters[at[likely]] - begin) for at in (t.starts, t.ends)], ["start", "end"])
                bounds = np.searchsorted(likely, t.first_word).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(run)), pa.array(_sigmoid(_summary(t, chances) @ model.score)), pa.ListArray.from_arrays(pa.array(bounds), spans)],
                    names=["doc_id", "score", "spans"])

    ship_package(docs.sparkSession)
    return docs.select("doc_id", "text").mapInArrow(score, "doc_id bigint, score double, spans array<struct<start: bigint, end: bigint>>")
