"""Alignment of two tokenizers against comparing every pair of their tokens."""

import collections
import hashlib
import itertools
import os
import random

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from gridmix.llm.token_alignment import ByteTokens, align_tokenizers, byte_characters, common_cuts

HOME = os.environ["TOKENIZER_DIR"]
BYTES, PIECES = os.path.join(HOME, "byte_bpe_50k.json"), os.path.join(HOME, "piece_bpe_32k.model")
CHARACTERS = [chr(c) for c in [*range(0x180), *range(0x370, 0x400), *range(0x3040, 0x3080), 0x200B, 0x2028, 0x3000, 0x2581, 0x1F600]]


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(8)
    odd = ["".join(draw.choices(CHARACTERS + [" "] * 60 + list("the ing") * 20, k=draw.randint(1, 60))) for _ in range(400)]
    plain = ["a plain line of text", "a plain line of text", "<|endoftext|> <s> </s> <0x41>", " ", "  two", "é" * 900 + "x" * 900]
    return [None, "", *plain, *odd]


@pytest.fixture(scope="module")
def byte_tokenizer():
    out = Tokenizer.from_file(BYTES)
    out.encode_special_tokens = True
    return out


def _ranges(tokens):
    ends = np.cumsum([len(t) for t in tokens]).tolist()
    return list(zip([0, *ends], ends))


def _expected(texts, byte_tokenizer):
    pieces, names = sentencepiece.SentencePieceProcessor(model_file=PIECES), {i: t for t, i in byte_tokenizer.get_vocab().items()}
    byte, out, seen = byte_characters(), [], collections.Counter()
    for text in texts:
        a = byte_tokenizer.encode(" " + text, add_special_tokens=False).ids if text else []
        b = pieces.encode(text) if text else []
        spelt = [bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or b"".join(spelt) != b" " + text.encode():
            out.append((0, 0, [], []))
            continue
        left, right = _ranges([bytes(byte[c] for c in names[i]) for i in a]), _ranges(spelt)
        cuts = sorted({e for _, e in left} & {e for _, e in right})
        groups = [tuple(",".join(str(i) for i, (s, e) in zip(ids, places) if low <= s and e <= high) for ids, places in ((a, left), (b, right)))
                  for low, high in zip([0, *cuts], cuts)]
        links = []
        for i, (s, e) in zip(a, left):
            first = next(j for j, (_, f) in enumerate(right) if f > s)
            links += [(i, j) for j, (t, _) in zip(b[first:], itertools.takewhile(lambda place: place[0] < e, right[first:]))]
        seen.update(links)
        out.append((len(a), len(b), groups, links))
    top = {}
    for (_, j), n in seen.items():
        top[j] = max(n, top.get(j, 0))
    return [(n_a, n_b, len(groups), len(links), sum(seen[p] == top[p[1]] for p in links), sum(seen[p] for p in links),
             hashlib.sha256(";".join(map("|".join, groups)).encode()).hexdigest() if groups else "") for n_a, n_b, groups, links in out]


def test_alignment_equals_comparing_all_tokens(spark, texts, byte_tokenizer):
    docs = spark.createDataFrame([(i, t, 5, 6) for i, t in enumerate(texts)], "doc_id long, text string, row int, n_a int").repartition(3)
    got = {r.doc_id: tuple(r[1:]) for r in align_tokenizers(docs, BYTES, PIECES).collect()}
    assert got == dict(enumerate(_expected(texts, byte_tokenizer)))


def test_repeated_and_missing_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "one text"), (1, "one text"), (None, "one text")], "doc_id long, text string")
    rows = align_tokenizers(docs, BYTES, PIECES).collect()
    assert len(rows) == 3 and len({tuple(r[1:]) for r in rows}) == 1
    assert align_tokenizers(docs.limit(0), BYTES, PIECES).count() == 0


def test_byte_tokens_equal_the_vocabularys_own_tokenizer(texts, byte_tokenizer):
    own = ByteTokens(BYTES)
    for text in filter(None, texts):
        assert own.encode([text])[0] == byte_tokenizer.encode(text, add_special_tokens=False).ids


def test_common_cuts_are_all_found():
    draw = np.random.default_rng(2)
    for share in (0.01, 0.3, 0.9):
        a, b = (np.append(np.flatnonzero(draw.random(5000) < p), 5000) for p in (0.5, share))
        assert common_cuts(a, b, np.array([0]), np.array([len(a)])).tolist() == np.isin(a, b).tolist()
