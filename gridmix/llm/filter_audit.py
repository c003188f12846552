"""What each of several filters removes, in every order in which they could be applied.

Spark counts the documents of each part by the set of filters that they fail. These few
counts make up a decision diagram: a node asks one filter, its two children hold the
documents that pass and fail it, and equal subgraphs are one node. Walking down the
passing children gives the steps of one order: what each filter still removes, and what
is left. Swapping two neighbouring levels turns the diagram into that of the next order,
so all orders come from one diagram without counting any document again.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import factorial

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmix.llm.stored import stored

SPACES = r"[\x20\x09-\x0D]+"

AUDIT = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
         "good_lost long, toxic_lost long, shapley long")


def text_checks(docs: DataFrame) -> tuple[DataFrame, dict[str, Column]]:
    """``docs`` with the words of each text, and the failure conditions of four filters on it.

    A: under 200 words. B: under half of the words are distinct. C: over 3% of the characters
    are A-Z. D: holds any of ``#$%&*|``. A NULL text is empty.
    """
    text = F.coalesce("text", F.lit(""))
    words, n = F.col("_words"), F.size("_words")
    return docs.withColumn("_words", F.array_remove(F.split(text, SPACES), "")), {
        "A": n < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * n,
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 3 * F.length(text),
        "D": F.rlike(text, F.lit("[#$%&*|]")),
    }


def failure_counts(docs: DataFrame, labels: DataFrame, checks: dict[str, Column]) -> DataFrame:
    """Documents by part and set of failed filters: ``part, fails, n, good, toxic``.

    Bit i of ``fails`` stands for the i-th of ``checks``, conditions on rows of ``docs``; the bit
    after them fails texts that a document with a smaller id has too. Parts are values of ``lang``,
    NULL as empty text. ``good`` and ``toxic`` count documents that ``labels`` names so; if it
    has several rows for an id, one is enough. A document without an id has no smaller one and
    no label.
    """
    text = F.coalesce("text", F.lit(""))
    bits = sum((F.when(c, F.lit(1 << i)).otherwise(0) for i, c in enumerate(checks.values())), F.lit(0))
    rows = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("lang", F.lit("")).alias("part"),
                              bits.alias("fails"), F.unhex(F.md5(text)).alias("text_key")), "failed-filters")
    first = rows.groupBy("text_key").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    marked = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    # A text's first document is found by its id, not by its text: no task gathers the copies of one text.
    found = rows.join(first, ["doc_id", "text_key"], "left").join(marked, "doc_id", "left")
    repeat = F.when(F.col("doc_id").isNull() | F.col("first").isNotNull(), 0).otherwise(1 << len(checks))
    return found.groupBy("part", (F.col("fails") + repeat).alias("fails")).agg(
        F.count("*").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"))


@dataclass(frozen=True)
class Node:
    """One filter's question: the documents that pass it, those that fail it, and the counts of both."""

    passing: Node | None
    failing: Node | None
    counts: tuple[int, ...]


class FailureDiagram:
    """Decision diagram of failure counts with one level for each filter, in an order that can change."""

    def __init__(self, filters: str, counts: dict[int, tuple[int, ...]], width: int = 3):
        self.order = list(filters)
        self.nodes: dict[tuple, Node] = {}
        level = [self._leaf(counts.get(fails, (0,) * width)) for fails in range(1 << len(filters))]
        while len(level) > 1:
            half = len(level) // 2
            level = [self._node(level[i], level[i + half]) for i in range(half)]
        self.root = level[0]

    def _leaf(self, counts: tuple[int, ...]) -> Node:
        return self.nodes.setdefault(counts, Node(None, None, counts))

    def _node(self, passing: Node, failing: Node) -> Node:
        key = (id(passing), id(failing))
        if key not in self.nodes:
            self.nodes[key] = Node(passing, failing, tuple(map(sum, zip(passing.counts, failing.counts))))
        return self.nodes[key]

    def swap(self, level: int) -> None:
        """Exchange the filters of ``level`` and the one below it; all other levels stay."""
        done: dict[int, Node] = {}

        def changed(node: Node, depth: int) -> Node:
            if id(node) not in done:
                a, b = node.passing, node.failing
                if depth:
                    done[id(node)] = self._node(changed(a, depth - 1), changed(b, depth - 1))
                else:
                    done[id(node)] = self._node(self._node(a.passing, b.passing), self._node(a.failing, b.failing))
            return done[id(node)]

        self.root = changed(self.root, level)
        self.order[level], self.order[level + 1] = self.order[level + 1], self.order[level]

    def steps(self) -> Iterator[tuple[str, tuple[int, ...], tuple[int, ...]]]:
        """Each filter in order, with the counts that it removes and leaves."""
        node = self.root
        for name in self.order:
            yield name, node.failing.counts, node.passing.counts
            node = node.passing


def neighbour_swaps(n: int) -> Iterator[int]:
    """Levels to swap with the next one, in turn, so that every order of ``n`` occurs once."""
    if n < 2:
        return
    inner = neighbour_swaps(n - 1)
    down = True
    for _ in range(factorial(n - 1)):
        yield from range(n - 2, -1, -1) if down else range(n - 1)
        step = next(inner, None)
        if step is not None:
            yield step + 1 if down else step
        down = not down


def audit_part(part: str, filters: str, counts: dict[int, tuple[int, ...]]) -> list[tuple]:
    """Rows of :func:`filter_audit` for one part from its counts by failed filters."""
    diagram = FailureDiagram(filters, counts)
    fails = {f: sum(c[0] for m, c in counts.items() if m >> i & 1) for i, f in enumerate(filters)}
    alone = {f: counts.get(1 << i, (0,))[0] for i, f in enumerate(filters)}
    rows, total = [], dict.fromkeys(filters, 0)
    for swap in [None, *neighbour_swaps(len(filters))]:
        if swap is not None:
            diagram.swap(swap)
        order = "".join(diagram.order)
        for step, (name, removed, kept) in enumerate(diagram.steps(), 1):
            total[name] += removed[0]
            rows.append((part, order, step, kept[0], removed[0], fails[name] - removed[0], alone[name], removed[1], removed[2]))
    return [(*row, total[row[1][row[2] - 1]]) for row in rows]


def filter_audit(counts: DataFrame, filters: str) -> DataFrame:
    """Every step of every order of the filters for each part.

    ``counts`` is as from :func:`failure_counts`; ``filters`` has one letter for each bit. For
    each part, ``filter_order`` and ``step`` (from 1) there is one row on the filter of that
    step: ``kept`` documents after it, ``removed`` by it, ``redundant`` ones that fail it but
    went earlier, ``unique_fails`` that fail nothing else, ``good_lost`` and ``toxic_lost``
    among the removed, and ``shapley``, what it removes in all orders together. An empty table
    has no parts and so no rows.
    """

    def audit(rows: pd.DataFrame) -> pd.DataFrame:
        found = {int(r.fails): (int(r.n), int(r.good), int(r.toxic)) for r in rows.itertuples()}
        return pd.DataFrame(audit_part(rows["part"].iloc[0], filters, found), columns=[c.split()[0] for c in AUDIT.split(", ")])

    return counts.groupBy("part").applyInPandas(audit, AUDIT)
