"""Language identification with error-correcting output codes.

Every language has a codeword of signs. For each bit, a binary classifier over hashed
letter n-grams tells the languages with +1 from those with -1. A text's bits are
compared with all codewords; each bit counts by how well it separates its two sides,
and the codeword with the least loss wins. Two codewords about equally near flag the
text as ambiguous.

The classifiers come from n-gram counts per language over all training texts, summed
by Spark; only those sums (languages x ``FEATURES``) reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmix.llm.words import text_chunks

GRAMS = (2, 3, 4)
FEATURE_BITS = 16
FEATURES = len(GRAMS) << FEATURE_BITS
# Beyond this many languages the code is drawn at random instead of holding every split.
EXHAUSTIVE = 6
RANDOM_BITS = 64
BLOCK_SLOTS = 1 << 15
# Text whose n-grams are worked out at once; they take up to 60 times its size in every task.
PIECE_BYTES = 1 << 18
UNKNOWN = "und"

_LETTERS = np.full(256, 32, np.uint8)
_LETTERS[97:123] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


def _features(data: np.ndarray) -> list[np.ndarray]:
    """Hashed n-gram from each byte on, one array for each gram length; 0 where it is blank."""
    letters = np.append(_LETTERS[data], np.full(max(GRAMS) - 1, 32, np.uint8)).astype(np.uint64)
    out, code = [], letters
    for n in range(2, max(GRAMS) + 1):
        code = (code[:-1] << np.uint64(8)) | letters[n - 1:]
        if n in GRAMS:
            blank = int.from_bytes(b" " * 2, "big")
            slot = (code * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - FEATURE_BITS)
            slot = np.maximum(slot, np.uint64(1)).astype(np.int32)
            slot[(code & np.uint64(0xFFFF)) == blank] = 0
            out.append(slot[:len(data)] + (GRAMS.index(n) << FEATURE_BITS))
    return out


def _own_features(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """:func:`_features`, blank where an n-gram would reach into the next text."""
    out = _features(data)
    for k, slots in enumerate(out):
        for back in range(1, GRAMS[k]):
            at = offsets[1:] - back
            slots[at[at >= offsets[:-1]]] = k << FEATURE_BITS
    return out


def _pieces(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, list[np.ndarray]]]:
    """First row, row after the last, byte offsets and n-grams of ``PIECE_BYTES`` of text at a time, whole texts each."""
    for first, last, data, offsets in text_chunks(texts, PIECE_BYTES):
        yield first, last, offsets, _own_features(data, offsets)


def code_words(languages: int) -> np.ndarray:
    """Signs, one row for each language: every split in two for few languages, else random ones."""
    if languages <= EXHAUSTIVE:
        splits = [s for s in product((1, -1), repeat=languages) if s[0] == 1 and -1 in s]
        return np.array(splits, np.float32).reshape(-1, languages).T
    draw = np.random.default_rng(7)
    while True:
        code = np.where(draw.random((languages, RANDOM_BITS)) < 0.5, -1, 1).astype(np.float32)
        if len(np.unique(code, axis=0)) == languages and (np.abs(code.sum(axis=0)) < languages).all():
            return code


def _row_sums(weights: np.ndarray, slots: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of the slots' weights for every text, taken in blocks so that a long text needs no more memory."""
    out = np.zeros((len(offsets) - 1, weights.shape[1]))
    for low in range(0, len(slots), BLOCK_SLOTS):
        part = slots[low:low + BLOCK_SLOTS]
        first, last = np.searchsorted(offsets, low, "right") - 1, np.searchsorted(offsets, low + len(part), "left")
        starts = np.maximum(offsets[first:last] - low, 0)
        filled = np.flatnonzero(np.diff(np.append(starts, len(part))))
        out[first + filled] += np.add.reduceat(weights[part], starts[filled], axis=0)
    return out


@dataclass
class LanguageModel:
    """Languages, their codewords, each bit's n-gram weights and each bit's own weight."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    bit_weights: np.ndarray


def train_languages(docs: DataFrame) -> LanguageModel:
    """Learn from ``text`` and ``lang``; rows where either is NULL teach nothing."""

    def run(batches):
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            names = batch.column(1).to_pylist()
            for first, last, offsets, grams in _pieces(batch.column(0)):
                for i in range(first, last):
                    total = sums.setdefault(names[i], np.zeros(FEATURES, np.int64))
                    for k, slots in enumerate(grams):
                        own = slots[offsets[i - first]:offsets[i - first + 1]]
                        base = k << FEATURE_BITS
                        total[base:base + (1 << FEATURE_BITS)] += np.bincount(own - base, minlength=1 << FEATURE_BITS)
        for name, total in sums.items():
            at = np.flatnonzero(total)
            yield pa.record_batch([pa.array([name] * len(at), pa.string()), pa.array(at), pa.array(total[at])], ["lang", "slot", "n"])

    known = docs.where("text is not null and lang is not null").select("text", "lang")
    counts = known.mapInArrow(run, "lang string, slot long, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counts["lang"].unique())
    seen = np.zeros((len(languages), FEATURES))
    seen[np.searchsorted(languages, counts["lang"]), counts["slot"]] = counts["n"]
    blank = np.arange(len(GRAMS)) << FEATURE_BITS
    seen[:, blank] = 0
    share = (seen + 0.5) / (seen.sum(axis=1, keepdims=True) + 0.5 * FEATURES)
    code = code_words(len(languages)) if languages else np.zeros((0, 0), np.float32)
    weights = np.zeros((FEATURES, code.shape[1]), np.float32)
    apart = np.zeros(code.shape[1])
    for b in range(code.shape[1]):
        plus, minus = share[code[:, b] > 0].mean(axis=0), share[code[:, b] < 0].mean(axis=0)
        weights[:, b] = np.log(plus / minus)
        apart[b] = ((plus - minus) * weights[:, b]).sum()
    weights[blank] = 0
    return LanguageModel(languages, code, weights, (apart / max(apart.sum(), 1e-9)).astype(np.float32))


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` to ``doc_id``, ``text``.

    A NULL text or one without a letter is ``und`` with score 0, as is every text when
    the model knows no language. Whole texts count, however long.
    """

    def run(batches):
        for batch in batches:
            names, scores, close = [], [], []
            letters = batch.column(2).to_numpy(zero_copy_only=False)
            for first, last, offsets, features in _pieces(batch.column(1)):
                sums, grams = np.zeros((last - first, model.code.shape[1])), np.zeros(last - first)
                for slots in features:
                    filled = np.flatnonzero(np.diff(offsets))
                    sums += _row_sums(model.weights, slots, offsets)
                    grams[filled] += np.add.reduceat(slots & ((1 << FEATURE_BITS) - 1) > 0, offsets[filled], dtype=np.int64)
                bits = sums / np.sqrt(np.maximum(grams, 1))[:, None]
                loss = np.logaddexp(0, -bits[:, None, :] * model.code[None]) @ (model.bit_weights * model.code.shape[1])
                near = np.exp(loss.min(axis=1, keepdims=True) - loss) if len(model.languages) else np.zeros((last - first, 0))
                for i in range(last - first):
                    if not letters[first + i] or not len(model.languages):
                        names.append(UNKNOWN), scores.append(0.0), close.append(False)
                        continue
                    names.append(model.languages[int(near[i].argmax())])
                    scores.append(float(near[i].max() / near[i].sum()))
                    close.append(len(near[i]) > 1 and float(np.partition(near[i], -2)[-2]) > 0.5)
            yield pa.record_batch([batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(close, pa.bool_())],
                                  ["doc_id", "lang_pred", "score", "ambiguous"])

    letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", letter.alias("letter")).mapInArrow(
        run, "doc_id long, lang_pred string, score double, ambiguous boolean")
