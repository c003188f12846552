"""Filter audit against applying the filters one after the other to every document."""

import itertools
import random
import re

from gridmix.llm.filter_audit import FailureDiagram, failure_counts, filter_audit, neighbour_swaps, text_checks

DOCS = "doc_id long, text string, lang string, n long, good string, part string, fails string"


def _fails(rows):
    first = {}
    for i, text, _ in rows:
        if i is not None:
            first[text or ""] = min(i, first.get(text or "", i))
    out = []
    for i, text, part in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                  "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search("[#$%&*|]", text)),
                  "E": i is not None and i > first[text]}
        out.append((i, part or "", {f for f, bad in failed.items() if bad}))
    return out


def test_audit_equals_filtering_in_every_order(spark):
    draw = random.Random(5)
    texts = [" ".join(draw.choices([f"w{i}" for i in range(draw.choice([20, 400]))] + ["SHOUT"] * draw.choice([0, 40]) + ["a|b"] * draw.choice([0, 1]),
                                   k=draw.choice([30, 220]))) for _ in range(60)]
    rows = [(i, draw.choice(texts), draw.choice(["aa", "bb", None])) for i in range(150)]
    rows += [(200, None, "aa"), (201, "", "aa"), (202, "\t ", ""), (None, texts[0], "bb"), (3, texts[1], "bb"), (3, texts[1], "bb"), (204, texts[2] + " ", "cc")]
    labels = {i: (draw.choice([0, 1, None]), draw.choice([0, 1])) for i in range(0, 150, 2)}
    docs = spark.createDataFrame([(*r, 1, "x", "y", "z") for r in rows], DOCS).repartition(3)
    table = spark.createDataFrame([(i, *v) for i, v in labels.items()] + [(None, 1, 1)], "doc_id long, quality int, toxic int")
    checked, checks = text_checks(docs)
    got = {tuple(r[:3]): tuple(r[3:]) for r in filter_audit(failure_counts(checked, table, checks), "ABCDE").collect()}

    want, total = {}, {}
    documents = _fails(rows)
    for part in {p for _, p, _ in documents}:
        own = [(i, f) for i, p, f in documents if p == part]
        for order in map("".join, itertools.permutations("ABCDE")):
            left = own
            for step, name in enumerate(order, 1):
                gone, left = [d for d in left if name in d[1]], [d for d in left if name not in d[1]]
                marks = [labels.get(i, (0, 0)) for i, _ in gone]
                total[part, name] = total.get((part, name), 0) + len(gone)
                want[part, order, step] = (len(left), len(gone), sum(name in f for _, f in own) - len(gone), sum(f == {name} for _, f in own),
                                           sum(m[0] == 1 for m in marks), sum(m[1] == 1 for m in marks))
    assert got == {k: (*v, total[k[0], k[1][k[2] - 1]]) for k, v in want.items()}


def test_empty_table_has_no_parts(spark):
    checked, checks = text_checks(spark.createDataFrame([], DOCS))
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit(failure_counts(checked, labels, checks), "ABCDE").count() == 0


def test_swaps_visit_every_order_once():
    for n in range(1, 6):
        order = list(range(n))
        seen = [tuple(order)]
        for level in neighbour_swaps(n):
            order[level], order[level + 1] = order[level + 1], order[level]
            seen.append(tuple(order))
        assert sorted(seen) == list(itertools.permutations(range(n)))


def test_equal_subgraphs_are_one_node():
    diagram = FailureDiagram("ABC", {fails: (1, 0, 0) for fails in range(8)})
    assert len(diagram.nodes) == 4
    diagram.swap(1)
    assert diagram.order == ["A", "C", "B"] and len(diagram.nodes) == 4
