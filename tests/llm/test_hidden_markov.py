"""The Markov model's expected counts and probabilities against a sum over all state paths."""

import itertools
import math

import numpy as np
import pytest

from gridmix.llm.hidden_markov import MarkovModel, _expected, _forward, _symbol_chunks, _coded, _symbols, count_words, score_texts, train_markov
from gridmix.llm.words import text_chunks


def _paths(model, symbols):
    """Every state path of a text with its probability."""
    for path in itertools.product(range(len(model.start)), repeat=len(symbols)):
        p = model.start[path[0]] * model.emits[symbols[0], path[0]]
        for i in range(1, len(path)):
            p *= model.moves[path[i - 1], path[i]] * model.emits[symbols[i], path[i]]
        yield path, p


@pytest.mark.parametrize("sizes", [[4, 1, 3, 6], [1], [1, 1], [7], []])
def test_counts_and_probabilities_equal_all_paths(sizes):
    draw = np.random.default_rng(len(sizes))
    model = MarkovModel(None, None, None, 0, 0, 0, None, draw.dirichlet(np.ones(3)), draw.dirichlet(np.ones(3), 3), draw.dirichlet(np.ones(5), 3).T)
    bounds = np.concatenate([[0], np.cumsum(sizes)]).astype(int)
    symbols = draw.integers(0, 5, bounds[-1])
    start, moves, emits, logs = np.zeros(3), np.zeros((3, 3)), np.zeros((5, 3)), []
    for a, b in zip(bounds, bounds[1:]):
        total = sum(p for _, p in _paths(model, symbols[a:b]))
        logs.append(math.log10(total))
        for path, p in _paths(model, symbols[a:b]):
            start[path[0]] += p / total
            for i, state in enumerate(path):
                emits[symbols[a + i], state] += p / total
                if i:
                    moves[path[i - 1], state] += p / total
    for got, want in zip(_expected(model, symbols, bounds), (start, moves, emits)):
        assert np.allclose(got, want, atol=1e-5)
    assert np.allclose(_forward(model, symbols, bounds), logs)


def test_training_finds_states_and_beats_plain_counts(spark):
    """Made-up texts in two vocabularies: one text keeps to one, so states must tell them apart."""
    draw = np.random.default_rng(5)
    words = [[f"{kind}{i}" for i in range(30)] for kind in ("left", "right")]
    texts = [" ".join(draw.choice(words[i % 2], draw.integers(1, 200))) for i in range(300)] + ["", " \t"]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(900, None)], "doc_id long, text string").repartition(5)
    training = docs.selectExpr("coalesce(text, '') as text")
    counts = count_words(training).persist()
    model = train_markov(training, counts, states=2, passes=8)
    rows = score_texts(docs, model, counts).collect()
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows) + 0.25 * sum(r.n_known for r in rows)

    coded = {bytes(r.symbols) for r in _coded(training, model).collect()}
    for _, _, data, offsets in text_chunks(training.toArrow()["text"]):
        symbols, bounds = _symbols(model, data, offsets)
        assert coded == {symbols[a:b].astype("<u2").tobytes() for a, b in zip(bounds, bounds[1:])}
    total = sum(len(s) for s, _ in _symbol_chunks(_coded(training, model).toArrow()["symbols"].combine_chunks()))
    assert total == sum(r.n_tokens for r in rows)


def test_no_training_texts(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    none = docs.where("false").select("text")
    counts = count_words(none)
    got = {r.doc_id: r for r in score_texts(docs, train_markov(none, counts), counts).collect()}
    assert got[1].n_known == got[2].n_known == 0 and got[1].score < got[2].score <= 0
