"""Document fingerprints from terms of middling frequency (I-Match).

Only terms within a band of inverse document frequency count: very common ones say
little, rare ones change with every edit. The band's terms are the lexicon. Each of
several random subsets of the lexicon gives one hash of the document's sorted distinct
terms in it. Equal texts agree in all hashes; an edited text keeps those whose subset
the edit doesn't touch, so the share of equal hashes tells how alike two texts are.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmix.llm.stored import stored
from gridmix.llm.terms import terms

# Terms of 1 in 200 to 1 in 5 documents. No more than 200 times the mean number of
# distinct terms in a document can be so frequent, so the lexicon stays small.
IDF_BAND = (math.log(5), math.log(200))
# Each subset keeps one term in 2**halvings; the first keeps all.
HALVINGS = (0, *(h for h in (3, 4, 5, 6, 7, 8) for _ in range(5)))


def _hashes(text: Column) -> Column:
    return F.array_distinct(F.transform(terms(text), lambda w: F.xxhash64(w)))


def term_lexicon(docs: DataFrame, idf_band: tuple[float, float] = IDF_BAND) -> list[int]:
    """Hashes of the terms of ``docs`` whose inverse document frequency lies within the band."""
    n = docs.count()
    counts = docs.select(F.explode_outer(_hashes(F.col("text"))).alias("term")).where("term is not null").groupBy("term").agg(F.count("*").alias("n"))
    idf = F.log(F.lit(float(n)) / F.col("n"))
    return [row.term for row in counts.where((idf >= idf_band[0]) & (idf <= idf_band[1])).select("term").collect()]


def fingerprint(text: Column, lexicon: list[int]) -> Column:
    """One hash for each lexicon subset, joined by colons; a subset without terms leaves its place empty.

    A text without terms of the lexicon uses all its terms.
    """
    slots = 1 << max(1, len(lexicon)).bit_length()
    table = defaultdict(list)
    for term in lexicon:
        table[term % slots].append(term)
    known = F.from_json(F.lit(json.dumps([table[i] for i in range(slots)])), "array<array<bigint>>")
    every = _hashes(text)
    kept = F.filter(every, lambda t: F.array_contains(F.element_at(known, (t.bitwiseAND(slots - 1) + 1).cast("int")), t))
    chosen = F.array_sort(F.when(F.size(kept) > 0, kept).otherwise(every))
    subsets = F.array(*(F.struct(F.lit((i * 11) % 53).alias("shift"), F.lit((1 << h) - 1).cast("long").alias("mask")) for i, h in enumerate(HALVINGS)))

    def signature(terms_: Column, subset: Column) -> Column:
        own = F.filter(terms_, lambda t: F.call_function("shiftrightunsigned", t, subset["shift"]).bitwiseAND(subset["mask"]) == 0)
        return F.when(F.size(own) > 0, F.hex(F.hash(own).cast("long").bitwiseAND(0xFFFFFFFF))).otherwise("")

    # The terms are sorted once and then seen by all subsets.
    return F.array_join(F.flatten(F.transform(F.array(chosen), lambda ts: F.transform(subsets, lambda s: signature(ts, s)))), ":")


def likeness(a: Column, b: Column) -> Column:
    """Share of equal hashes among the subsets where either fingerprint has one; 1 for two without any."""
    pairs = F.arrays_zip(F.split(a, ":").alias("a"), F.split(b, ":").alias("b"))
    used = F.filter(pairs, lambda p: (p["a"] != "") | (p["b"] != ""))
    return F.when(F.size(used) == 0, F.lit(1.0)).otherwise(F.size(F.filter(used, lambda p: p["a"] == p["b"])) / F.size(used))


def previous_ids(docs: DataFrame) -> DataFrame:
    """Each ``doc_id`` with the next smaller one as ``next_id``; the smallest gets the largest.

    Ids are range-partitioned and ordered within their partitions; a table with one row
    for each partition links the ends.
    """
    ids = stored(docs.select("doc_id", F.length(F.coalesce("text", F.lit(""))).alias("n_chars")).repartitionByRange("doc_id")
                 .withColumn("part", F.spark_partition_id()), "document-order")
    ends = ids.groupBy("part").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    ends = ends.select("part", F.coalesce(F.lag("last").over(Window.orderBy("part")), F.max("last").over(Window.partitionBy())).alias("before"))
    inside = F.lag("doc_id").over(Window.partitionBy("part").orderBy("doc_id"))
    return ids.withColumn("inside", inside).join(F.broadcast(ends), "part").select("doc_id", "n_chars", F.coalesce("inside", "before").alias("next_id"))


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint each text and an edited copy whose second half comes from the next document.

    The next document is the one with the next smaller id. The last ``n_chars // 2``
    characters are replaced by as many from its start, or by all it has. Returns
    ``doc_id``, ``n_chars``, ``edited_sha256``, both fingerprints, and the likeness of
    the text to its edited copy and to the next document. NULL texts are empty;
    ``doc_id`` must be unique.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    lexicon = term_lexicon(docs)
    order = stored(previous_ids(docs), "next-documents")
    own = docs.join(order.select("doc_id", "n_chars", "next_id"), "doc_id")
    heads = docs.join(order.select(F.col("next_id").alias("doc_id"), F.col("doc_id").alias("for_id"), F.floor(F.col("n_chars") / 2).cast("int").alias("half")), "doc_id")
    heads = heads.select(F.col("for_id").alias("doc_id"), F.expr("left(text, half)").alias("head"))
    edited = F.concat(F.expr("left(text, n_chars - floor(n_chars / 2))"), F.col("head"))
    prints = own.join(heads, "doc_id").withColumn("edited", edited).select(
        "doc_id", "next_id", F.col("n_chars").cast("long").alias("n_chars"), F.sha2(F.col("edited"), 256).alias("edited_sha256"),
        fingerprint(F.col("text"), lexicon).alias("fingerprint"), fingerprint(F.col("edited"), lexicon).alias("edited_fingerprint"))
    prints = stored(prints, "fingerprints")
    following = prints.select(F.col("doc_id").alias("next_id"), F.col("fingerprint").alias("next_fingerprint"))
    return prints.join(following, "next_id").select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"), likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))
