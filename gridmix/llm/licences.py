"""Licence notices in texts, found by diagonal voting.

Hashes of all word pairs of a text are joined with those of known notices. A match at
text position p and notice position q votes for diagonal p - q: a notice that stands
in the text word for word puts all its votes on one diagonal, one with a word added
or left out on neighbouring diagonals, which are merged. Spans with enough votes are
compared with the notice's words. The words that tell a licence from its relatives,
such as its version, must stand there exactly.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridmix.functions.joins import small_dimension
from gridmix.llm.stored import stored
from gridmix.llm.terms import terms

# Phrases that name a licence by themselves; they count only word for word.
PHRASES = {
    "cc-by": "cc by",
    "gpl": "general public license",
    "reserved": "all rights reserved",
}
# Usual notices. Copies may differ in some words, but not in those in square brackets.
NOTICES = [
    ("mit", "released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    *((f"apache-{v}", f"Licensed under the [Apache License], [Version {v}]") for v in ("1.0", "1.1", "2.0")),
    *((f"gpl-{v}.0", f"licensed under the [GNU General Public License], [version {v}]") for v in (1, 2, 3)),
    ("agpl-3.0", "licensed under the [GNU Affero General Public License], [version 3]"),
    ("agpl", "under the terms of the [GNU Affero General Public License]"),
    ("lgpl-2.1", "licensed under the [GNU Lesser General Public License], [version 2.1]"),
    ("lgpl-3.0", "licensed under the [GNU Lesser General Public License], [version 3]"),
    ("lgpl", "under the terms of the [GNU Lesser General Public License]"),
    ("lgpl", "under the terms of the [GNU Library General Public License]"),
    *((f"mpl-{v}", f"subject to the terms of the [Mozilla Public License], v. [{v}]") for v in ("1.0", "1.1", "2.0")),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    *((f"cc-{kind.lower()}-{v}", f"Licensed under [CC {kind} {v}]")
      for kind in ("BY", "BY-NC", "BY-SA", "BY-ND", "BY-NC-SA", "BY-NC-ND") for v in ("1.0", "2.0", "2.5", "3.0", "4.0")),
    ("cc0", "dedicated to the public domain under [CC0 1.0] Universal"),
]
MERGE_WORDS = 2
LEAST_SHARE = 0.88


def _line(words):
    """Words as one string with a space around each, to find phrases in."""
    return F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))


def _templates(spark: SparkSession) -> DataFrame:
    rows = [(i, label, text, exact, re.findall(r"\[(.+?)\]", text)) for i, (label, text, exact) in enumerate(
        [(k, v, True) for k, v in PHRASES.items()] + [(k, v, False) for k, v in NOTICES])]
    known = spark.createDataFrame(rows, "template int, label string, text string, exact boolean, fixed array<string>")
    return known.withColumn("words", terms(F.col("text"))).withColumn("fixed", F.transform("fixed", lambda x: _line(terms(x)))).drop("text")


def _pairs(words):
    """Hash of each word with the next one."""
    return F.zip_with(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))), F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0))),
                      lambda a, b: F.xxhash64(a, b))


def licence_spans(docs: DataFrame) -> DataFrame:
    """Where notices stand in ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``label``, ``exact`` (a phrase found word for word), ``start``
    (word position from 0) and ``share`` of the notice's words found there.
    """
    templates = _templates(docs.sparkSession)
    grams = templates.select("template", F.size("words").alias("length"), "exact", F.posexplode(_pairs(F.col("words"))).alias("offset", "gram"))
    placed = docs.select("doc_id", F.posexplode_outer(_pairs(terms(F.col("text")))).alias("pos", "gram"))
    votes = (placed.join(F.broadcast(grams), "gram").groupBy("doc_id", "template", "length", "exact", (F.col("pos") - F.col("offset")).alias("diagonal"))
             .agg(F.count("*").alias("votes")))
    line = Window.partitionBy("doc_id", "template").orderBy("diagonal")
    apart = F.col("exact") | (F.col("diagonal") - F.lag("diagonal", 1, -MERGE_WORDS - 1).over(line) > MERGE_WORDS)
    merged = (votes.withColumn("span", F.sum(apart.cast("int")).over(line)).groupBy("doc_id", "template", "length", "exact", "span")
              .agg(F.min("diagonal").alias("start"), F.max("diagonal").alias("last"), F.sum("votes").alias("votes")))
    enough = F.when(F.col("exact"), F.col("votes") == F.col("length") - 1).otherwise(F.col("votes") >= LEAST_SHARE * (F.col("length") - 1) - 1)
    likely = stored(merged.where(enough).select("doc_id", "template", "start", "last"), "licence-votes")

    texts = docs.join(small_dimension(likely.select("doc_id").distinct(), 2_000_000), "doc_id", "left_semi")
    texts = texts.select("doc_id", terms(F.col("text")).alias("all"))
    first = F.greatest("start", F.lit(0))
    span = F.slice("all", first + 1, F.size("words") + F.col("last") - first)
    share = F.size(F.array_intersect("words", "span")) / F.size(F.array_distinct("words"))
    return (likely.join(texts, "doc_id").join(F.broadcast(templates), "template").withColumn("span", span)
            .withColumn("share", F.when(F.col("exact"), (F.col("span") == F.col("words")).cast("double")).otherwise(share))
            .where(F.col("share") >= LEAST_SHARE).withColumn("line", _line(F.col("span"))).where(F.forall("fixed", lambda x: F.col("line").contains(x)))
            .select("doc_id", "label", "exact", "start", "share"))


def licence_labels(docs: DataFrame) -> DataFrame:
    """Licences of each document: word count, phrase places, and labels of phrases and notices.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` tell of the phrases
    alone. ``score`` is the best span's share of matching words. NULL and empty texts
    have no words and no labels. ``docs`` needs unique ``doc_id`` and ``text``.
    """
    docs = docs.select("doc_id", "text")
    base = F.col("exact")
    found = licence_spans(docs).groupBy("doc_id").agg(
        F.count_if(base).alias("n_base"), F.min(F.when(base, F.col("start"))).alias("first_word"), F.max(F.when(base, F.col("start"))).alias("last_word"),
        F.array_join(F.array_sort(F.collect_set(F.when(base, F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.collect_set("label")), ",").alias("labels"), F.max("share").alias("score"))
    return docs.select("doc_id", F.size(terms(F.col("text"))).cast("long").alias("n_words")).join(stored(found, "licence-labels"), "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"), F.col("first_word").cast("long"), F.col("last_word").cast("long"),
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"), F.coalesce("score", F.lit(0.0)).alias("score"))
