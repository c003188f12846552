"""Mixing sources to target weights with exact word budgets.

Every document gets a random but repeatable key from a hash of its id. Within its
source the documents stand in key order, and a distributed prefix sum of their sizes
tells which of them fit the source's budget. A budget above the source's size
repeats the whole source and then takes the rest from the front of the order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmix.llm.stored import stored
from gridmix.llm.words import RUN_PATTERN

# The first bits of the random key give its range. Prefix sums run within a range and over
# the sums of the ranges, so no task orders a whole source.
RANGE_BITS = 12
MAX_EPOCHS = 3


def _size() -> Column:
    """Number of white-space-separated words of ``text``."""
    return F.coalesce(F.regexp_count("text", F.lit(RUN_PATTERN)), F.lit(0)).cast("long")


def weighted_targets(sizes: DataFrame, weight: Column, total: Column | None = None, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Share out words over sources by weight, none above ``max_epochs`` times its size.

    ``sizes`` has one row per source: ``source``, ``source_size``. What a full source
    can't take goes to the others by weight. In order of size per weight, the sources
    that fill up come first, so running sums give the share of those that don't.
    Adds ``target``.
    """
    whole = Window.partitionBy()
    rows = sizes.withColumn("w", weight.cast("double")).withColumn("full", F.col("source_size") * float(max_epochs))
    rows = rows.withColumn("total", total if total is not None else F.sum("source_size").over(whole))
    order = Window.orderBy(F.col("full") / F.col("w"), F.col("source").asc_nulls_last())
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("total") - F.coalesce(F.sum("full").over(earlier), F.lit(0.0))
    rate = left / F.sum("w").over(order.rowsBetween(0, Window.unboundedFollowing))
    rows = rows.withColumn("rate", rate)
    open_ended = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = F.first(F.when(F.col("rate") * F.col("w") <= F.col("full"), F.col("rate")), ignorenulls=True).over(open_ended)
    return (rows.withColumn("target", F.least("full", F.coalesce(level * F.col("w"), F.col("full"))))
            .drop("w", "full", "total", "rate"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (1.0, 2.0, 3.0), max_epochs: int = MAX_EPOCHS,
                seed: int = 0) -> DataFrame:
    """How many words of each document a mix takes: ``doc_id, source, size, source_size, target, taken``.

    Size is the number of white-space-separated words; NULL and empty texts have
    none. Sources in code-point order, NULL last, get ``weights`` in turn. ``taken``
    counts repeats; the document at which a budget ends is taken in part. The same
    input and seed give the same mix, however the rows are stored.
    """
    key = F.xxhash64(F.lit(seed), F.col("doc_id"))
    rows = stored(docs.select("doc_id", "source", _size().alias("size"), key.alias("key"),
                              F.shiftrightunsigned(key, 64 - RANGE_BITS).alias("range")), "document-sizes")

    ranges = rows.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    sizes = ranges.groupBy("source").agg(F.sum("range_size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int"))
    plan = weighted_targets(sizes, weight, max_epochs=max_epochs)

    before = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("before", F.coalesce(F.sum("range_size").over(before), F.lit(0))).alias("r").join(
        plan.alias("p"), F.expr("r.source <=> p.source")).select("r.source", "range", "before", "source_size", "target")
    ranges = stored(ranges, "source-ranges")

    inside = Window.partitionBy("source", "range").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    placed = placed.alias("d").join(ranges.alias("r"), F.expr("d.source <=> r.source and d.range = r.range")).select(
        "doc_id", "d.source", "size", "source_size", "target", (F.col("before") + F.col("inside")).alias("start"))
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    last = F.least(F.greatest(budget - epochs * F.col("source_size") - F.col("start"), F.lit(0)), F.col("size"))
    return placed.select("doc_id", "source", "size", "source_size", "target",
                         (epochs * F.col("size") + last).cast("long").alias("taken"))


def mixed_documents(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """The documents of a mix, one row for each time a document is taken.

    The last copy of a document that a budget cuts holds its first words only.
    Documents that the mix doesn't take are left out. Columns stay as in ``docs``, whatever
    their names; ``n_chars``, if present, is counted anew for cut texts. Documents of one source and
    size that share an id, or have none, get equal parts of what the mix takes of them.
    """
    part = F.expr("sum(taken) div count(*)").alias("taken")
    shares = mix.groupBy("doc_id", "source", "size").agg(part).where("taken > 0")
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), _size().alias("words"))
    same = F.col("doc.doc_id").eqNullSafe(F.col("doc_id")) & F.col("doc.source").eqNullSafe(F.col("source")) & (F.col("words") == F.col("size"))
    copies = whole.join(shares, same).withColumn("copy", F.explode(F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")).cast("int"))))
    left = F.least(F.col("taken") - (F.col("copy") - 1) * F.col("size"), F.col("size"))
    pieces = F.regexp_extract_all("doc.text", F.lit(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"), F.lit(0))
    text = F.when(left < F.col("size"), F.array_join(F.slice(pieces, F.lit(1), left.cast("int")), "")).otherwise(F.col("doc.text"))
    out = copies.withColumn("text", text)
    changed = {"text": F.col("text"), "n_chars": F.when(left < F.col("size"), F.length("text").cast("long")).otherwise(F.col("doc").getField("n_chars"))
               if "n_chars" in docs.columns else None}
    return out.select(*[changed.get(c, F.col("doc").getField(c)).alias(c) for c in docs.columns])
