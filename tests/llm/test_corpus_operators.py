"""Corpus operators on small tables against plain Python; all texts and credentials are made up for the tests."""

import collections
import hashlib
import itertools
import json
import math
import os
import random
import re
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gridmix.llm import languages, near_duplicates
from gridmix.llm.boosting import fit_trees
from gridmix.llm.components import connected_components
from gridmix.llm.credentials import credential_report
from gridmix.llm.decontamination import contamination
from gridmix.llm.fingerprints import edited_fingerprints
from gridmix.llm.hidden_markov import count_words, score_texts, train_markov
from gridmix.llm.languages import code_words, predict_languages, train_languages
from gridmix.llm.licences import licence_labels
from gridmix.llm.main_text import PageTree, extract_main_text, train_main_text
from gridmix.llm.mixing import mix_sources, mixed_documents
from gridmix.llm.near_duplicates import _apart, _sketch, near_duplicate_groups
from gridmix.llm.token_files import TokenFile, read_token_files, write_token_files

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, id long, n long, key string"
SYLLABLES = {"aa": "ba be bo da de do ga ge go ma me mo".split(), "bb": "kri kru kro tri tru tro pri pru pro sti stu sto".split()}


def _text(draw, words, lang="aa"):
    return " ".join("".join(draw.choices(SYLLABLES[lang], k=draw.randint(1, 3))) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(11)
    base = [_text(draw, draw.randint(3, 120), draw.choice(["aa", "bb"])) for _ in range(40)]
    words = base[0].split() + _text(draw, 60).split()
    near = [" ".join(words[:i] + ["changed"] + words[i + 1:]) for i in range(5, 40, 7)]
    long = _text(draw, 20_000)
    odd = [None, "", "  \n\t ", "one", "One", "two words", "ÉCOLE École école", "!!! ??? 123", base[3], base[3], base[3].upper(), long]
    return base + [" ".join(words)] + near + odd


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "aa", None if i % 9 == 0 else f"s{i % 4}", len(t or ""), 7, 8, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, COLUMNS).repartition(3)


def _low(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def _runs(text):
    return re.findall(r"[^\x20\x09-\x0D]+", _low(text))


def _terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _low(text))


def test_near_duplicate_groups_equal_all_pairs(docs, texts):
    sets = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if (w := _runs(t)) else set() for t in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            common = len(sets[a] & sets[b])
            if common and 100 * common >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    got = {r.id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(docs).collect()}
    assert got == {i: (len(s), group[i]) for i, s in enumerate(sets)}
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_heavily_edited_copies_keep_their_links(spark):
    """Made-up copies of one text, each with its own edits: many link only with some of the others."""
    rng = random.Random(5)
    base = [f"w{i}" for i in range(120)]
    rows = []
    for i in range(150):
        words = list(base)
        for at in rng.sample(range(120), rng.randint(0, 7)):
            words[at] = f"x{rng.randint(0, 40)}"
        rows.append((i, " ".join(words)))
    found = {r["id"]: r["component_id"] for r in near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    sets = [{tuple(t.split()[i:i + 5]) for i in range(116)} for _, t in rows]
    group = list(range(150))
    for a, b in itertools.combinations(range(150), 2):
        if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    assert found == dict(enumerate(group))
    assert len(set(group)) > 1


def test_pages_alone_in_their_part_of_a_frequent_shingle_keep_their_links(spark, monkeypatch):
    """Made-up notices, each on two short pages with different dates and within longer pages that resemble none."""
    monkeypatch.setattr(near_duplicates, "PIVOT_GROUP", 4)
    draw, rows, want, first = random.Random(8), [], {}, 1 << 60
    for _ in range(12):
        notice = " ".join(f"n{draw.randrange(10**9)}" for _ in range(40))
        short = draw.sample(range(first, first + 1000), 2)
        rows += [(i, f"{notice} {i}") for i in short]
        want |= dict.fromkeys(short, min(short))
        for i in range(first + 1000, first + 1008):
            rows.append((i, notice + "".join(f" l{draw.randrange(10**9)}" for _ in range(300))))
            want[i] = i
        first += 2000
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["id"]: r["component_id"] for r in found} == want


def test_sketches_never_overstate_a_difference():
    rng = np.random.default_rng(3)
    for n, m in ((0, 3), (40, 45), (900, 1000), (3000, 700)):
        a, b = (np.unique(rng.integers(0, 4000, k).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) for k in (n, m))
        assert 0 < _apart(_sketch(a).tobytes(), _sketch(b).tobytes()) <= len(np.setxor1d(a, b))
        assert _apart(_sketch(a).tobytes(), _sketch(a).tobytes()) == 0


def test_components_of_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(31)} | {i: 100 for i in range(100, 140)}


def test_contamination_equals_sliding_windows(spark, docs, texts):
    items = [(1, " ".join(texts[2].split()[:3])), (2, texts[40].upper()), (3, "two words"), (4, None), (5, "..."), (6, "two words"), (7, "never seen here")]
    windows = collections.defaultdict(set)
    for item, text in items:
        words = _terms(text)
        for i in range(max(1, len(words) - 9) if words else 0):
            windows[tuple(words[i:i + 10])].add(str(item))
    want = {}
    for doc, text in enumerate(texts):
        words, hit, found = _terms(text), set(), set()
        for n in {len(w) for w in windows}:
            for i in range(len(words) - n + 1):
                if (w := tuple(words[i:i + n])) in windows:
                    hit.update(range(i, i + n))
                    found |= windows[w]
        want[doc] = (len(words), len(hit), sorted(found))
    got = contamination(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in got.collect()} == want


def test_mix_meets_budgets_and_repeats(docs, texts):
    rows = mix_sources(docs).collect()
    assert {r.doc_id: r["size"] for r in rows} == {i: len(_runs(t)) for i, t in enumerate(texts)}
    taken, targets = collections.Counter(), {}
    for r in rows:
        taken[r.source] += r.taken
        targets[r.source] = r.target
        assert 0 <= r.taken <= 3 * r["size"] and r.target <= 3 * r.source_size + 1e-6
    assert all(abs(taken[s] - t) <= 1 for s, t in targets.items())
    assert sum(targets.values()) == pytest.approx(sum(r["size"] for r in rows))
    assert {r.doc_id: r.taken for r in mix_sources(docs.repartition(5)).collect()} == {r.doc_id: r.taken for r in rows}
    mixed = mixed_documents(docs, mix_sources(docs))
    assert mixed.columns == docs.columns
    assert sum(len(_runs(r.text)) for r in mixed.select("text").collect()) == sum(taken.values())


def test_token_files_hold_every_document(spark, docs, texts, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = list(texts) + ["a <|endoftext|> b"]
    docs = docs.select("doc_id", "text").union(spark.createDataFrame([(len(texts) - 1, texts[-1])], "doc_id long, text string"))
    files = write_token_files(docs, f"file://{tmp_path}/out", path, end_id=2, length=64, by_word=True).collect()
    encoder, start, want, stream = Tokenizer.from_file(path), 0, {}, []
    for i, text in enumerate(texts):
        ids = encoder.encode(text or "", add_special_tokens=False).ids + [2]
        want[i] = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start, stream = start + len(ids), stream + ids
    assert {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in read_token_files(spark, f"file://{tmp_path}/out").collect()} == want
    read = []
    for row in sorted(files):
        one = TokenFile(f"{tmp_path}/out/{row.file}")
        for i in range(len(one)):
            ids, mask = one[i]
            assert len(ids) == 64 and not ids.flags.owndata
            read += ids[np.array(mask)].tolist()
    assert read == stream


def test_languages_on_held_out_texts(spark):
    draw = random.Random(2)
    rows = [(i, _text(draw, 20, lang), lang) for i in range(80) for lang in [draw.choice(["aa", "bb"])]]
    df = spark.createDataFrame(rows + [(900, None, "aa"), (901, "12 !?", "bb"), (902, "", None)], "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in predict_languages(df, train_languages(df.where("doc_id < 40"))).collect()}
    assert [got[i].lang_pred for i, _, _ in rows] == [lang for _, _, lang in rows]
    assert [got[i].lang_pred for i in (900, 901, 902)] == ["und"] * 3
    assert all(0 <= r.score <= 1 for r in got.values())
    assert predict_languages(df, train_languages(df.limit(0))).where("lang_pred <> 'und'").count() == 0
    assert all(len(np.unique(code_words(k), axis=0)) == k for k in (2, 4, 9, 40))


def test_word_counts_and_likelihoods(docs, texts):
    training = docs.where("doc_id % 2 = 0")
    counts = count_words(training).cache()
    model = train_markov(training, counts, states=2, passes=1)
    seen = collections.Counter()
    for i in range(0, len(texts), 2):
        seen.update(_runs(texts[i]) + [None])
    n, v = sum(seen.values()), len(seen)
    for r in score_texts(docs, model, counts).collect():
        tokens = _runs(texts[r.doc_id]) + [None]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(t in seen for t in tokens), n)
        assert r.base_score == pytest.approx(sum(math.log10((seen[t] + 1) / (n + v + 1)) for t in tokens))
        assert r.score <= 0
    assert np.allclose(model.emits.sum(axis=0), 1) and np.allclose(model.moves.sum(axis=1), 1)


def test_credentials_and_their_parts(spark):
    rows = [
        (1, "é token = \"abc123\" and AKIA" + "Q" * 16 + ' end'),
        (2, "password: longer"), (3, "password: abc"), (4, None), (5, ""),
        (6, "login: maria"), (7, "login: maria passphrase=hunter2hunter2 ftp://host/x"),
        (8, "login: maria " + "x" * 2000 + " secret=abcdefgh"), (9, "0" * 23 + " " + "a" * 24),
    ]
    got = {r.doc_id: r for r in credential_report(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1].base == "assign:2:17,access:23:43"
    assert (got[2].n_assign, got[3].n_assign, got[4].n_assign, got[5].base) == (1, 0, 0, "")
    assert got[6].spans == "" and got[7].base == "" and [s.split(":")[0] for s in got[7].spans.split(",")] == ["user", "key", "endpoint"]
    assert [s.split(":")[0] for s in got[8].spans.split(",")] == ["assign"]
    assert got[9].base == "hex:24:48"


def test_licence_phrases_and_notices(spark):
    rows = [(1, "All rights reserved. x All Rights, Reserved"), (2, "Licensed under the Apache License, Version 2.0."), (3, None), (4, "all rights"),
            (5, "Permission is hereby granted, without free of charge, to any person obtaining a copy of this software"), (6, "use CC-BY")]
    got = {r.doc_id: r for r in licence_labels(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (got[1].n_base, got[1].first_word, got[1].last_word, got[1].base_labels) == (2, 0, 4, "reserved")
    assert (got[2].labels, got[2].n_base, got[2].first_word) == ("apache-2.0", 0, None)
    assert (got[3].n_words, got[3].labels, got[4].labels, got[5].labels, got[6].base_labels) == (0, "", "", "mit", "cc-by")


def test_fingerprints_follow_edits(docs, texts):
    got = {r.doc_id: r for r in edited_fingerprints(docs).collect()}
    for i, text in enumerate(texts):
        text, after = text or "", texts[i - 1] or ""
        half = len(text) // 2
        assert got[i].edited_sha256 == hashlib.sha256((text[:len(text) - half] + after[:half]).encode()).hexdigest()
        assert 0 <= got[i].near_next <= 1 and 0 <= got[i].near_edited <= 1
    same = collections.defaultdict(set)
    for i, text in enumerate(texts):
        same[text].add(got[i].fingerprint)
    assert all(len(x) == 1 for x in same.values())
    assert got[49 + 6].near_next == 1.0


def test_trees_learn_a_corner():
    x = np.random.default_rng(0).random((2000, 3))
    y = ((x[:, 0] > 0.5) & (x[:, 1] > 0.3)).astype(float)
    assert ((fit_trees(x, y).log_odds(x) > 0) == y).mean() > 0.97


def test_ngrams_of_many_texts_take_little_memory():
    texts = pa.array(["the quick brown fox jumps over the lazy dog " * 50] * 1000)
    tracemalloc.start()
    rows = sum(last - first for first, last, _, _ in languages._pieces(texts))
    _, most = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert rows == 1000 and most < 20e6


def test_a_texts_language_does_not_depend_on_its_neighbours(spark):
    draw = random.Random(17)
    teach = spark.createDataFrame([(_text(draw, 40, lang), lang) for lang in ["aa", "bb"] * 20], "text string, lang string")
    model = train_languages(teach)
    texts = ["a d", "b", "kri", "ba", "", "ma tru", "é"] + [_text(draw, 3, lang) for lang in ["aa", "bb"] * 5]

    def scores(order, parts):
        docs = spark.createDataFrame([(i, texts[i]) for i in order], "doc_id long, text string").coalesce(parts)
        return {r.doc_id: (r.lang_pred, round(r.score, 9)) for r in predict_languages(docs, model).collect()}

    order = list(range(len(texts)))
    alone = {i: scores([i], 1)[i] for i in order[:4]}
    assert scores(order, 1) == scores(order[::-1], 1) == scores(order, 8)
    assert alone == {i: scores(order, 1)[i] for i in alone}


INLINE = ["<svg viewBox='0 0 1 1'><title>x</title><path d='M0'/></svg>", "<input name='x'>", "<button>x</button>", "<script>x</script>",
          "<noscript>x</noscript>", "<picture><source srcset='x'><img src='x'></picture>", "<math></math>", "<nobr></nobr>", "<ruby></ruby>", "<own-tag></own-tag>"]


@pytest.mark.parametrize("element", INLINE)
def test_inline_elements_do_not_split_a_paragraph(element):
    tree = PageTree(f"<body><p>one {element} two</p><div>three {element} four</div><p>five")
    lines = collections.defaultdict(str)
    for _, block, text in tree.texts:
        lines[block] += text
    assert [" ".join(t.split()) for t in lines.values()] == ["one two", "three four", "five"]


def test_main_text_of_an_unseen_layout(spark):
    draw = random.Random(4)
    body = [_text(draw, 30) + "." for _ in range(3)]
    page = (f'<div class="topbar"><a href="/">Start</a> <a href="/a">More</a></div><div class="cookie-notice"><p>We keep cookies.</p></div>'
            f'<div class="post-content"><h1>A &amp; B</h1><p>{body[0]}<p>{body[1]}\n <b>{body[2]}</b></div>'
            f'<div id="comments"><p>{_text(draw, 12)}</p></div><div class="footer">(c) somebody</div><script>var x = "<p>no</p>";</script>')
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "v", ""), (4, "w", "<<<>< &#x; <p")], "page_id long, url string, html string")
    got = {r.page_id: (r.text, r.n_chars) for r in extract_main_text(pages, train_main_text(pages)).collect()}
    want = f"A & B\n{body[0]}\n{body[1]} {body[2]}"
    assert got[1] == (want, len(want)) and got[2] == got[3] == ("", 0)


def test_weights_of_long_and_empty_texts_add_up_over_blocks():
    draw, block = np.random.default_rng(1), languages.BLOCK_SLOTS
    offsets = np.array([0, 0, 7, block, block, 3 * block + 5, 3 * block + 9, 3 * block + 9])
    weights, slots = draw.random((50, 3)).astype(np.float32), draw.integers(0, 50, offsets[-1])
    want = [weights[slots[a:b]].astype(float).sum(axis=0) for a, b in zip(offsets, offsets[1:])]
    assert np.allclose(languages._row_sums(weights, slots, offsets), want, rtol=1e-4)


def test_main_text_of_pages_that_leave_out_the_end_of_the_head(spark):
    draw = random.Random(6)
    body = "".join(f"<p>{_text(draw, 30)}.</p>" for _ in range(3))
    head, article = '<html><head><meta charset="utf-8"><title>A title</title><style>p {}</style>', f'<div class="post-content">{body}</div>'
    rows = [f"{head}</head><body>{article}", f"{head}<body>{article}", f"{head}</head>{article}", f"{head}{article}",
            f"{head}</head>Some words<title>Late</title>{article}", f"{head}Some words<title>Late</title>{article}"]
    pages = spark.createDataFrame([(i, "u", page) for i, page in enumerate(rows)], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in extract_main_text(pages, train_main_text(pages)).collect()}
    want = "\n".join(re.findall("<p>(.*?)</p>", body))
    assert got[0] == got[1] == got[2] == got[3] == want
    assert got[4] == got[5] and want in got[5] and "Late" not in got[5]


def test_related_licences_are_told_apart(spark):
    notices = {
        "licensed under the GNU General Public License, version 2": "gpl,gpl-2.0",
        "is licensed under the GNU General Public License (GPL), version 3.": "gpl,gpl-3.0",
        "licensed under the GNU General Public License, version 9": "gpl",
        "licensed under the GNU Affero General Public License, version 3": "agpl-3.0,gpl",
        "licensed under the GNU Lesser General Public License, version 2.1": "gpl,lgpl-2.1",
        "under the terms of the GNU General Public License": "gpl",
        "under the terms of the GNU Lesser General Public License": "gpl,lgpl",
        "Licensed under the Apache License, Version 1.1": "apache-1.1",
        "Licensed under CC BY-NC 4.0": "cc-by,cc-by-nc-4.0",
        "Licensed under CC BY-NC-SA 4.0": "cc-by,cc-by-nc-sa-4.0",
        "Licensed under CC BY-SA 3.0": "cc-by,cc-by-sa-3.0",
        "subject to the terms of the Mozilla Public License, v. 1.1": "mpl-1.1",
    }
    found = licence_labels(spark.createDataFrame(list(enumerate(notices)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.labels for r in found} == dict(enumerate(notices.values()))


def test_copies_of_a_text_are_compared_once(spark, monkeypatch):
    tables = {}

    store = near_duplicates.stored

    def keep(df, name):
        tables[name] = store(df, name)
        return tables[name]

    monkeypatch.setattr(near_duplicates, "stored", keep)
    first, other = (" ".join(f"{x}{i}" for i in range(40)) for x in "ab")
    rows = [(i, other if i % 3 == 0 else first) for i in range(1, 61)]
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.id, r.component_id) for r in found} == {(i, 3 if i % 3 == 0 else 1) for i in range(1, 61)}
    assert tables["shared-shingles"].count() == 0


def test_near_passages_may_lack_any_of_their_words(spark):
    passage = [f"p{i}" for i in range(10)]

    def lacking(places):
        return " ".join(["before"] * 12 + [f"other{i}" if i in places else w for i, w in enumerate(passage)] + ["after"] * 12)

    cases = [((), 10, 0), *((x, 0, 1) for n in (1, 2) for x in itertools.combinations(range(10), n)), *((x, 0, 0) for x in itertools.combinations(range(10), 3))]
    rows = [(i, lacking(places)) for i, (places, _, _) in enumerate(cases)]
    rows += [(900, " ".join([*passage[:5], "added", "words", *passage[5:]])), (901, "q0 q1 q2 q3 q4 other q6 q7 q8 q9")]
    items = [(1, " ".join(passage)), (2, "q0 q1 q2 q3 q4 unseen q6 q7 q8 q9")]
    found = contamination(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {r.doc_id: (r.n_hit, r.n_near) for r in found} == {i: (hit, near) for i, (_, hit, near) in enumerate(cases)} | {900: (0, 1), 901: (0, 1)}
