"""Secrets in texts, with weak candidates confirmed by the parts that complete them.

A credential often comes in parts: an identifier, a secret and an endpoint. Strong
patterns are reported wherever they stand. Weak ones (a user name, a short key, an
address) are common in harmless text and are reported only if a complementary part
stands within ``SCOPE`` characters, found by an interval join within the document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridmix.llm.stored import stored

ASSIGNED = r"""["']?\x20*[:=]\x20*["']?"""
# kind, part, strong, pattern, length that the value (or the whole match) needs
KINDS = [
    ("assign", "secret", True, rf"(?i:password|passwd|secret|token|api_?key){ASSIGNED}([A-Za-z0-9+/_.=-]+)", 6),
    ("access", "identifier", True, r"(AKIA[A-Z0-9]+)", 20),
    ("hex", "secret", True, r"([0-9a-f]{24,})", 24),
    ("user", "identifier", False, rf"(?i:user_?name|user_?id|login|client_?id){ASSIGNED}([A-Za-z0-9@+/_.-]+)", 3),
    ("key", "secret", False, rf"(?i:private_?key|credentials?|passphrase|pwd){ASSIGNED}([!-~]+)", 6),
    ("endpoint", "endpoint", False, r"""([a-z][a-z0-9+]{1,15}://[^\x00-\x20"'<>]+)""", 8),
]
SCOPE = 300


def credential_parts(docs: DataFrame) -> DataFrame:
    """Every match of every kind: ``doc_id, kind, rank, part, strong, start, end`` in code points, end exclusive.

    Splitting a text at a pattern gives what lies between its matches, so running
    lengths of gaps and matches give their places.
    """
    texts = stored(docs.select("doc_id", "text").where(F.col("text").rlike("|".join(kind[3] for kind in KINDS))), "credential-texts")
    parts = None
    for rank, (kind, part, strong, pattern, least) in enumerate(KINDS):
        found = F.arrays_zip(F.split("text", pattern, -1).alias("gap"), F.regexp_extract_all("text", F.lit(pattern), F.lit(0)).alias("match"),
                             F.regexp_extract_all("text", F.lit(pattern), F.lit(1)).alias("value"))
        rows = texts.where(F.col("text").rlike(pattern)).select("doc_id", F.posexplode(found).alias("i", "hit")).where("hit.match is not null").select(
            "doc_id", "i", F.lit(kind).alias("kind"), F.lit(rank).alias("rank"), F.lit(part).alias("part"), F.lit(strong).alias("strong"),
            F.length("hit.gap").alias("gap"), F.length("hit.match").alias("length"), (F.length("hit.value") >= least).alias("valid"))
        parts = rows if parts is None else parts.union(rows)
    order = Window.partitionBy("doc_id", "kind").orderBy("i")
    end = F.sum(F.col("gap") + F.col("length")).over(order)
    return parts.withColumn("end", end).where("valid").select("doc_id", "kind", "rank", "part", "strong", (F.col("end") - F.col("length")).alias("start"), "end")


def credential_spans(docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """Strong matches, and weak ones within ``scope`` characters of a complementary part.

    A weak identifier or endpoint needs a secret nearby, a weak secret an identifier or
    endpoint. NULL and empty texts have none.
    """
    parts = stored(credential_parts(docs), "credential-parts")
    weak = parts.where("not strong").withColumn("cell", F.explode(F.sequence(F.floor(F.col("start") / scope) - 1, F.floor(F.col("end") / scope) + 1)))
    other = parts.select(F.col("doc_id").alias("other_doc"), F.col("part").alias("other_part"), F.col("start").alias("from"), F.col("end").alias("to"),
                         F.explode(F.sequence(F.floor(F.col("start") / scope), F.floor(F.col("end") / scope))).alias("other_cell"))
    near = (F.col("from") <= F.col("end") + scope) & (F.col("to") >= F.col("start") - scope)
    completes = (F.col("part") == "secret") != (F.col("other_part") == "secret")
    linked = weak.join(other, (F.col("doc_id") == F.col("other_doc")) & (F.col("cell") == F.col("other_cell")) & near & completes, "left_semi").drop("cell").distinct()
    return parts.where("strong").union(linked)


def credential_report(docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """Per document: counts of the strong kinds, and span lists ``kind:start:end`` in text order.

    ``base`` lists strong spans, ``spans`` all. Documents without any have zeros and
    empty lists. ``docs`` needs unique ``doc_id`` and ``text``.
    """
    def listed(condition):
        spans = F.array_sort(F.collect_list(F.when(condition, F.struct("start", "rank", "end", "kind"))))
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    strong = F.col("strong")
    found = stored(credential_spans(docs, scope).groupBy("doc_id").agg(
        *(F.count_if(F.col("kind") == k).alias(f"n_{k}") for k in ("assign", "access", "hex")), listed(strong).alias("base"), listed(F.lit(True)).alias("spans")), "credential-spans")
    counts = [F.coalesce(f"n_{k}", F.lit(0)).cast("long").alias(f"n_{k}") for k in ("assign", "access", "hex")]
    return docs.select("doc_id").join(found, "doc_id", "left").select("doc_id", *counts, F.coalesce("base", F.lit("")).alias("base"), F.coalesce("spans", F.lit("")).alias("spans"))
