"""Benchmark decontamination with a positional inverted index.

The corpus is indexed by the terms that identify benchmark passages: the rarest terms
of each window of consecutive benchmark words, one more than a near match may lack. A
posting holds a term's document and position with the words around it, so the window's
other terms are looked for at the posting itself. Everything is SQL
expressions; the corpus is read, split into words and joined with the small
benchmark side in one stage without a shuffle of texts.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmix.functions.joins import small_dimension
from gridmix.llm.stored import stored
from gridmix.llm.terms import terms

WINDOW_WORDS = 10
# A place is a near match when at least this share of a window's words stand around it.
NEAR_SHARE = 0.8


def benchmark_windows(items: DataFrame, window: int = WINDOW_WORDS, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """Every run of ``window`` words of each item: ``item_id``, ``words``. A shorter item is one window."""
    split = items.select(F.col(id_col).alias("item_id"), terms(F.col(text_col)).alias("all")).where(F.size("all") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("all") - window + 1, F.lit(1)))
    return (split.select("item_id", "all", F.explode(starts).alias("start"))
            .select("item_id", F.slice("all", F.col("start"), window).alias("words")).distinct())


def _sketch(words: str, places: Iterable[int | Column]) -> Column:
    """The words at some places of an array as a sketch: each sets one of 64 bits."""
    found = (F.get(words, F.lit(place) if isinstance(place, int) else place) for place in places)
    return reduce(Column.bitwiseOR, (
        F.when(word.isNotNull(), F.call_function("shiftleft", F.lit(1).cast("long"), F.xxhash64(word).bitwiseAND(63).cast("int")))
        .otherwise(F.lit(0).cast("long")) for word in found))


def _anchored(docs: DataFrame, windows: DataFrame, window: int, near_share: float) -> DataFrame:
    """Each window with its rarest terms in the corpus (``rank`` from 0) and their offsets in the window.

    A near match may lack ``spare`` of the window's terms. One term more than that is
    ranked, so at least one of them stands in every near match. Terms that the corpus
    lacks are the rarest and use up ranks, but have no row.
    """
    vocabulary = small_dimension(windows.select(F.explode("words").alias("term")).distinct())
    counts = (docs.select(F.explode_outer(terms(F.col("text"))).alias("term")).join(vocabulary, "term")
              .groupBy("term").agg(F.count("*").alias("n")))
    placed = windows.select("item_id", "words", F.explode(F.array_distinct("words")).alias("term"))
    offset = (F.array_position("words", F.col("term")) - 1).cast("int")
    ranked = (placed.join(counts, "term", "left").groupBy("item_id", "words")
              .agg(F.sort_array(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), offset.alias("offset"), "term"))).alias("ranked")))
    spare = F.greatest(F.size("ranked") - F.ceil(near_share * F.size("ranked")), F.lit(0)).cast("int")
    ranked = ranked.select("item_id", "words", "ranked", spare.alias("spare"), _sketch("words", range(window)).alias("sketch"),
                           F.monotonically_increasing_id().alias("window"))
    return (ranked.select("item_id", "words", "spare", "sketch", "window", F.posexplode(F.slice("ranked", F.lit(1), F.col("spare") + 1)).alias("rank", "anchor"))
            .where("anchor.n > 0").select("item_id", "words", "spare", "sketch", "window", "rank", "anchor.offset", "anchor.term"))


def passage_matches(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS, near_share: float = NEAR_SHARE) -> DataFrame:
    """Places in ``docs`` (``doc_id``, ``text``) where benchmark windows occur.

    Returns ``doc_id``, ``item_id``, ``start`` (word position from 0), ``length`` and
    ``exact``: true for the phrase itself, false for a place with at least
    ``near_share`` of its words around one of the rarest in any order. A place found
    from several of them counts once. Texts or items that are NULL or have no words
    match nothing.
    """
    anchored = stored(_anchored(docs, benchmark_windows(items, window), window, near_share), "benchmark-anchors")
    wanted = small_dimension(anchored.select("term").distinct())
    split = docs.select("doc_id", terms(F.col("text")).alias("all"))
    first = F.greatest(F.col("pos") - window + 2, F.lit(1))
    postings = (split.select("doc_id", "all", F.posexplode_outer("all").alias("pos", "term")).join(wanted, "term")
                .select("term", "doc_id", "pos", (F.col("pos") + 1 - first).alias("left"),
                        F.slice("all", first, 2 * window - 1).alias("around"),
                        _sketch("all", (F.col("pos") + i for i in range(1 - window, window))).alias("sketch_around")))
    found = postings.join(small_dimension(anchored), "term")
    length = F.size("words")
    # Every bit that only the window's sketch has stands for a missing term.
    likely = F.bit_count(F.col("sketch").bitwiseAND(F.bitwise_not("sketch_around"))) <= F.col("spare")
    phrase = (F.col("rank") == 0) & (F.col("left") >= F.col("offset")) & (
        F.slice("around", F.greatest(F.col("left") - F.col("offset") + 1, F.lit(1)), length) == F.col("words"))
    near = F.size(F.array_intersect("words", "around")) >= near_share * F.size(F.array_distinct("words"))
    places = found.where(likely & (phrase | near)).select(
        "doc_id", "item_id", "window", "rank", (F.col("pos") - F.col("offset")).alias("start"), length.alias("length"), phrase.alias("exact"))
    # Words added or left out between two anchors shift the start that each of them gives.
    same = Window.partitionBy("doc_id", "window").orderBy("start").rangeBetween(-(window // 2), window // 2)
    return places.withColumn("first", F.min("rank").over(same)).where("rank = first").select("doc_id", "item_id", "start", "length", "exact")


def contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Per document: words, words inside exact benchmark windows, and the items found.

    ``n_words``, ``n_hit``, ``n_near`` (places close to a window without the phrase),
    ``items`` (distinct item ids as sorted strings). A document without words or
    matches has zeros and an empty list. ``docs`` needs ``doc_id`` and ``text``;
    further columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    matches = stored(passage_matches(docs, items, window), "benchmark-matches")
    spans = matches.where("exact").select("doc_id", "start", (F.col("start") + F.col("length")).alias("end")).distinct()
    order = Window.partitionBy("doc_id").orderBy("start", "end")
    covered = spans.withColumn("from", F.greatest("start", F.coalesce(F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))))
    hits = covered.groupBy("doc_id").agg(F.sum(F.greatest(F.col("end") - F.col("from"), F.lit(0))).alias("n_hit"))
    of_doc = matches.groupBy("doc_id").agg(
        F.sort_array(F.collect_set(F.when(F.col("exact"), F.col("item_id").cast("string")))).alias("items"),
        F.count_if(~F.col("exact")).alias("n_near"))
    found = stored(of_doc.join(hits, "doc_id", "left"), "benchmark-hits")
    words = docs.select("doc_id", F.size(terms(F.col("text"))).cast("long").alias("n_words"))
    return words.join(found, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))
