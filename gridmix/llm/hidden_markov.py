"""A language model with hidden states, trained by Baum-Welch over the whole corpus.

Words are emitted in two steps: a state emits a symbol, the symbol a word. Each of the
most frequent words is a symbol of its own; the others share symbols by their last
letters and follow their counts within the symbol. So the tables that tasks need have
a fixed size, while the counts of all words stay distributed.

Training reads all texts whole. They are stored as symbols once; in every pass, each task
adds up expected starts, transitions and emissions over its texts and Spark sums them. Scoring
runs the scaled forward recursion over each whole text, which gives its exact probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmix.llm.stored import stored
from gridmix.llm.words import mixed, run_bounds, run_hashes, text_chunks

STATES = 6
OWN_SYMBOLS = 8192
ENDINGS = 1024
PASSES = 4
# Texts scored side by side: a step costs about the same for one text as for thousands.
SCORED_BYTES = 4 << 20
# Words whose counts every task holds; the rarer ones are looked up by a join.
HELD_WORDS = 1 << 18
# Symbols that a training step works on at once; a longer text is a step of its own.
TRAINED_SYMBOLS = 1 << 20


@dataclass
class MarkovModel:
    """Word counts that tasks hold, and the tables of states and symbols.

    Symbol 0 ends a text, symbols up to ``OWN_SYMBOLS`` are frequent words, the rest endings.
    """

    words: np.ndarray
    counts: np.ndarray
    symbols: np.ndarray
    texts: int
    tokens: int
    distinct: int
    spread: np.ndarray
    start: np.ndarray
    moves: np.ndarray
    emits: np.ndarray


def _endings(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Symbol of each run by its last two bytes."""
    starts, ends = run_bounds(data, offsets)
    last = data[ends - 1].astype(np.uint64)
    before = np.where(ends - starts > 1, data[np.maximum(ends - 2, 0)], 0).astype(np.uint64)
    return (mixed(last << np.uint64(8) | before) % np.uint64(ENDINGS)).astype(np.int64) + OWN_SYMBOLS + 1


def count_words(texts: DataFrame) -> DataFrame:
    """How often each word (as a hash) stands in ``text``: ``word``, ``symbol`` of its ending, ``n``."""

    def run(batches):
        for batch in batches:
            for _, _, data, offsets in text_chunks(batch.column(0)):
                words, first, n = np.unique(run_hashes(data, offsets)[0], return_index=True, return_counts=True)
                if len(words):
                    yield pa.record_batch([pa.array(words.view(np.int64)), pa.array(_endings(data, offsets)[first]), pa.array(n)], ["word", "symbol", "n"])

    return texts.select("text").mapInArrow(run, "word long, symbol long, n long").groupBy("word", "symbol").agg(F.sum("n").alias("n"))


def _known(model: MarkovModel, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each word among the held ones, and whether it is one."""
    at = np.minimum(np.searchsorted(model.words, hashes), max(0, len(model.words) - 1))
    return at, (model.words[at] == hashes if len(model.words) else np.zeros(len(hashes), bool))


def _symbols(model: MarkovModel, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of all texts, each closed by the end, and the texts' offsets into them."""
    hashes, bounds = run_hashes(data, offsets)
    at, held = _known(model, hashes)
    own = np.where(held, model.symbols[at] if len(model.words) else 0, 0)
    symbols = np.where(own > 0, own, _endings(data, offsets) if len(hashes) else 0)
    return np.insert(symbols, bounds[1:], 0), bounds + np.arange(len(bounds))


def _coded(texts: DataFrame, model: MarkovModel) -> DataFrame:
    """The symbols of every text, its end included, as 16-bit numbers in one binary value."""
    shared = texts.sparkSession.sparkContext.broadcast(vars(model))

    def run(batches):
        known = MarkovModel(**shared.value)
        for batch in batches:
            for first, last, data, offsets in text_chunks(batch.column(0)):
                symbols, bounds = _symbols(known, data, offsets)
                buffers = [None, pa.py_buffer((2 * bounds).astype(np.int32)), pa.py_buffer(symbols.astype("<u2"))]
                yield pa.record_batch([pa.Array.from_buffers(pa.binary(), last - first, buffers)], ["symbols"])

    return texts.select("text").mapInArrow(run, "symbols binary")


def _symbol_chunks(coded: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Symbols of about ``TRAINED_SYMBOLS`` at a time, whole texts each, and the texts' offsets into them."""
    coded = coded.cast(pa.large_binary())
    offsets = np.frombuffer(coded.buffers()[1], np.int64)[coded.offset:coded.offset + len(coded) + 1] // 2
    symbols, first = np.frombuffer(coded.buffers()[2] or b"", "<u2"), 0
    while first < len(coded):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + TRAINED_SYMBOLS, "right")) - 1)
        yield symbols[offsets[first]:offsets[last]].astype(np.int64), offsets[first:last + 1] - offsets[first]
        first = last


def _side_by_side(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order all texts' symbols by their place in the text, within a place the longest text first.

    Returns the symbols' indexes in that order and where each place begins.
    """
    sizes = np.diff(bounds)
    texts = np.argsort(-sizes, kind="stable")
    active = len(sizes) - np.searchsorted(np.sort(sizes), np.arange(sizes.max(initial=0)), "right")
    steps = np.concatenate([[0], np.cumsum(active)])
    place = np.repeat(np.arange(len(active)), active)
    return bounds[:-1][texts][np.arange(steps[-1]) - steps[place]] + place, steps


def _expected(model: MarkovModel, symbols: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expected starts, moves and emissions over whole texts (scaled forward and backward pass)."""
    at, steps = _side_by_side(bounds)
    shown = symbols[at]
    seen = model.emits.astype(np.float32)[shown]
    moves = model.moves.astype(np.float32)
    ahead, scale = np.empty_like(seen), np.empty((len(seen), 1), np.float32)
    now = np.tile(model.start.astype(np.float32), (len(bounds) - 1, 1))
    ones = np.ones((len(moves), 1), np.float32)
    for t in range(len(steps) - 1):
        here = slice(steps[t], steps[t + 1])
        now = (now[:steps[t + 1] - steps[t]] @ moves if t else now) * seen[here]
        np.matmul(now, ones, out=scale[here])
        now /= scale[here]
        ahead[here] = now
    # From here on ``seen`` holds what each symbol and all later ones say about its state.
    seen /= scale
    back = np.ones_like(seen)
    for t in range(len(steps) - 2, 0, -1):
        here = slice(steps[t], steps[t + 1])
        seen[here] *= back[here]
        np.matmul(seen[here], moves.T, out=back[steps[t - 1]:steps[t - 1] + steps[t + 1] - steps[t]])
    later = np.arange(steps[1] if len(steps) > 1 else 0, len(seen))
    place = np.repeat(np.arange(len(steps) - 1), np.diff(steps))[len(seen) - len(later):]
    moved = moves * (ahead[later - steps[place] + steps[place - 1]].T @ seen[later])
    ahead *= back
    emits = np.stack([np.bincount(shown, ahead[:, k], len(model.emits)) for k in range(len(moves))], axis=1)
    return ahead[:len(bounds) - 1].sum(axis=0), moved.astype(np.float64), emits


def _updated(model: MarkovModel, start: np.ndarray, moves: np.ndarray, emits: np.ndarray, usual: np.ndarray) -> MarkovModel:
    """Tables from expected counts; each state leans on the usual share of symbols where it saw few."""
    emits = emits + 50 * usual[:, None]
    return replace(model, start=(start + 1) / (start + 1).sum(), moves=(moves + 1) / (moves + 1).sum(axis=1, keepdims=True), emits=emits / emits.sum(axis=0))


def train_markov(texts: DataFrame, counts: DataFrame, states: int = STATES, passes: int = PASSES) -> MarkovModel:
    """Learn from ``text`` of all rows; ``counts`` is the stored result of ``count_words`` on them."""
    n_texts = texts.count()
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    often, room = 0, HELD_WORDS
    for row in counts.groupBy("n").agg(F.count("*").alias("words")).orderBy(F.desc("n")).limit(HELD_WORDS).toLocalIterator():
        room -= row.words
        if room < 0:
            often = row.n
            break
    held = counts.where(F.col("n") > often).toPandas().sort_values(["n", "word"], ascending=False)
    held["own"] = np.where(np.arange(len(held)) < OWN_SYMBOLS, np.arange(len(held)) + 1, 0)
    size = OWN_SYMBOLS + ENDINGS + 1
    usual, kinds = np.zeros(size), np.ones(size)
    by_ending = counts.groupBy("symbol").agg(F.sum("n").alias("n"), F.count("*").alias("words")).toPandas()
    usual[by_ending["symbol"]], kinds[by_ending["symbol"]] = by_ending["n"], by_ending["words"] + 1
    own = held[held["own"] > 0]
    np.subtract.at(usual, own["symbol"], own["n"])
    np.subtract.at(kinds, own["symbol"], 1)
    usual[own["own"]], usual[0] = own["n"], n_texts
    spread = usual + kinds
    usual = (usual + 0.1) / (usual + 0.1).sum()
    held = held.assign(key=held["word"].to_numpy(np.int64).view(np.uint64)).sort_values("key")
    noise = np.random.default_rng(3).gamma(2.0, 0.5, (size, states)) + 0.05
    emits = usual[:, None] * noise
    model = MarkovModel(held["key"].to_numpy(np.uint64), held["n"].to_numpy(np.int64), held["own"].to_numpy(np.int64), n_texts, int(total[0]) + n_texts,
                        total[1] + (n_texts > 0), spread, np.full(states, 1 / states), np.full((states, states), 0.1 / states) + 0.9 * np.eye(states), emits / emits.sum(axis=0))

    coded = stored(_coded(texts, model), "text-symbols")
    context = texts.sparkSession.sparkContext
    for _ in range(passes):
        # Plain arrays: a class would be sent by name, and workers may lack this package.
        shared = context.broadcast(vars(replace(model, words=None, counts=None, symbols=None)))

        def run(batches):
            sums, known = None, MarkovModel(**shared.value)
            for batch in batches:
                for symbols, bounds in _symbol_chunks(batch.column(0)):
                    found = _expected(known, symbols, bounds)
                    sums = found if sums is None else tuple(a + b for a, b in zip(sums, found))
            if sums is not None:
                flat = np.concatenate([x.ravel() for x in sums])
                at = np.flatnonzero(flat > 1e-9)
                yield pa.record_batch([pa.array(at), pa.array(flat[at].astype(np.float64))], ["cell", "n"])

        cells = coded.mapInArrow(run, "cell long, n double").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
        flat = np.zeros(states + states * states + size * states)
        flat[cells["cell"]] = cells["n"]
        start, moves, emits = np.split(flat, [states, states + states * states])
        model = _updated(model, start, moves.reshape(states, states), emits.reshape(size, states), usual)
    return model


def _forward(model: MarkovModel, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """log10 probability of each text's symbols, all texts side by side, the longest first."""
    sizes = np.diff(bounds)
    order = np.argsort(-sizes, kind="stable")
    first, left = bounds[:-1][order], -np.sort(-sizes)
    out, now = np.zeros(len(sizes)), np.tile(model.start, (len(sizes), 1))
    for t, n in enumerate(np.searchsorted(-left, -np.arange(left[0] if len(left) else 0), "left")):
        now = (now[:n] @ model.moves if t else now[:n]) * model.emits[symbols[first[:n] + t]]
        scale = now.sum(axis=1)
        out[:n] += np.log10(scale)
        now /= scale[:, None]
    return out[np.argsort(order)]


def score_texts(docs: DataFrame, model: MarkovModel, counts: DataFrame) -> DataFrame:
    """log10 probability of each whole text under the model and under plain word counts.

    Returns ``doc_id, n_tokens, n_known, train_tokens, base_score, score``. A text's end is
    a token; NULL and empty texts consist of it alone. ``doc_id`` must be unique.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))

    def run(batches):
        m = MarkovModel(**shared.value)
        for batch in batches:
            ids = batch.column(0)
            for begin, last, data, offsets in text_chunks(batch.column(1), SCORED_BYTES):
                score = _forward(m, *_symbols(m, data, offsets))
                hashes, bounds = run_hashes(data, offsets)
                row = np.repeat(np.arange(last - begin), np.diff(bounds))
                at, held = _known(m, hashes)
                own = np.where(held, m.symbols[at] if len(m.words) else 0, 0)
                seen = np.log10(np.where(held, m.counts[at] if len(m.words) else 0, 0) + 1.0)
                endings = _endings(data, offsets) if len(hashes) else own
                inside = np.where(own > 0, 0, seen - np.log10(m.spread[endings]))
                n = last - begin
                yield pa.record_batch([ids.slice(begin, n), pa.nulls(n, pa.int64()), pa.array(np.diff(bounds) + 1), pa.array(np.bincount(row, held, n).astype(np.int64) + (m.texts > 0)),
                                       pa.array(np.bincount(row, seen, n) + np.log10(m.texts + 1)), pa.array(score + np.bincount(row, inside, n))],
                                      ["doc_id", "word", "n", "known", "base", "score"])
                rare = np.flatnonzero(~held)
                if len(rare):
                    k = len(rare)
                    yield pa.record_batch([ids.take(pa.array(row[rare] + begin)), pa.array(hashes[rare].view(np.int64)), pa.array(np.ones(k, np.int64)),
                                           *(pa.nulls(k, t) for t in (pa.int64(), pa.float64(), pa.float64()))], ["doc_id", "word", "n", "known", "base", "score"])

    parts = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, word long, n long, known long, base double, score double"), "text-scores")
    rare = parts.where("word is not null").groupBy("doc_id", "word").agg(F.sum("n").alias("times"))
    rare = rare.join(counts.select("word", "n"), "word").groupBy("doc_id").agg(
        F.sum("times").alias("more"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("gain"))
    gain = F.coalesce("gain", F.lit(0.0))
    return parts.where("word is null").join(rare, "doc_id", "left").select(
        "doc_id", F.col("n").alias("n_tokens"), (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_known"), F.lit(model.tokens).cast("long").alias("train_tokens"),
        (F.col("base") + gain - F.col("n") * float(np.log10(model.tokens + model.distinct + 1))).alias("base_score"), (F.col("score") + gain).alias("score"))
