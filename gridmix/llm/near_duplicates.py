"""Near-duplicate groups: an exact Jaccard self-join on word shingles.

Two texts link when the sets of their five-word shingles have a Jaccard similarity
of at least 75/100. The join is a prefix-filtered set join: every set is ordered
with frequent shingles last, and two sets can only be similar if the first quarter
of each (its prefix) shares a shingle.

Large groups of copies do not turn into all pairs. Texts that share a prefix shingle
are first compared with one of them, the pivot; what links joins that component.
Only pairs whose components still differ are then compared one by one, after
length, positional and suffix filters. The suffix filter is a parity sketch: every
shingle flips one bit, so two sketches differ in at most as many bits as the sets
differ in shingles. No bucket is capped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmix.functions.joins import small_dimension
from gridmix.llm.components import connected_components
from gridmix.llm.stored import stored
from gridmix.llm.words import run_hashes, set_hash, shingle_hashes, text_chunks

SHINGLE_WORDS = 5
SIMILAR, OF = 75, 100

# A shingle counts as frequent from this share of documents. At most (mean set size
# / share) shingles can reach it, so their table stays small at any corpus size.
FREQUENT_SHARE = 0.001
# Documents of one frequent shingle that are compared with the same pivot.
PIVOT_GROUP = 5000
# Bytes of the parity sketch that is compared while pairs are joined; it bounds sets of up to about 900 shingles.
SHORT_SKETCH = 64
# Up to so many ids of documents (16 MB) are sent to every task to pick texts; more are joined by shuffle.
ID_LIMIT = 2_000_000


def _sets(texts: pa.Array, words: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and sorted distinct shingle hashes of every text."""
    for first, last, data, offsets in text_chunks(texts):
        hashes, bounds = run_hashes(data, offsets)
        for i in range(last - first):
            yield first + i, np.unique(shingle_hashes(hashes[bounds[i]:bounds[i + 1]], words))


def _sketch(own: np.ndarray) -> np.ndarray:
    """Parity sketch of a set: two to four bits for each shingle, and at least ``SHORT_SKETCH`` bytes."""
    size = max(SHORT_SKETCH, 1 << (len(own) // 4).bit_length())
    flips = np.bincount((own & np.uint64(8 * size - 1)).astype(np.int64), minlength=8 * size) & 1
    return np.packbits(flips.astype(np.uint8), bitorder="little")


def _folded(sketch: np.ndarray, size: int) -> np.ndarray:
    """The same set's sketch in fewer bytes."""
    return np.bitwise_xor.reduce(sketch.reshape(-1, size), axis=0)


def _apart(a: bytes, b: bytes) -> int:
    """A lower bound for the number of shingles that only one of two sets has."""
    size = min(len(a), len(b))
    return int(np.bitwise_count(_folded(np.frombuffer(a, np.uint8), size) ^ _folded(np.frombuffer(b, np.uint8), size)).sum())


def _profile(frame: DataFrame, words: int, share: float) -> DataFrame:
    """Rows of two kinds: a document's set (id, size, identity, sketches), and shingles frequent in a batch."""
    names = ["id", "size", "key", "sketch", "short"]

    def run(batches):
        for batch in batches:
            ids, sizes, keys, sketches, short, sets = batch.column(0), [], [], [], [], []
            for _, own in _sets(batch.column(1), words):
                sizes.append(len(own))
                keys.append(int(set_hash(own)) if len(own) else 0)
                sketch = _sketch(own)
                sketches.append(sketch.tobytes())
                short.append(_folded(sketch, SHORT_SKETCH).view(np.int64))
                sets.append(own)
            n = len(sizes)
            if not n:
                continue
            yield pa.record_batch([ids, pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()), pa.array(sketches, pa.binary()),
                                   pa.array(short, pa.list_(pa.int64()))], names)
            shingles, counts = np.unique(np.concatenate(sets), return_counts=True)
            often = counts >= max(2, share * n)
            if often.any():
                n = int(often.sum())
                yield pa.record_batch([pa.nulls(n, pa.int64()), pa.array(counts[often].astype(np.int64)), pa.array(shingles[often].view(np.int64)),
                                       pa.nulls(n, pa.binary()), pa.nulls(n, pa.list_(pa.int64()))], names)

    return frame.mapInArrow(run, "id long, size long, key long, sketch binary, short array<long>")


def _postings(frame: DataFrame, words: int, frequent: np.ndarray, counts: np.ndarray, similar: int, of: int) -> DataFrame:
    """One row for each shingle of each document's prefix, frequent shingles last in order.

    ``at`` holds the number of shingles before it in the document's order (upper half)
    and after it (lower half). The documents of a very frequent shingle are dealt over
    ``salt`` 1, 2 and so on; every other shingle has salt 0 alone.
    """
    salts = np.maximum(1, counts // PIVOT_GROUP).astype(np.uint64)

    def run(batches):
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            chance = ids.astype(np.int64).view(np.uint64) * np.uint64(2654435761) >> np.uint64(7)
            out = []
            for row, own in _sets(batch.column(1), words):
                if not len(own):
                    continue
                at = np.minimum(np.searchsorted(frequent, own), max(0, len(frequent) - 1))
                known = frequent[at] == own if len(frequent) else np.zeros(len(own), bool)
                rank = np.where(known, counts[at] if len(frequent) else 0, 0)
                keep = np.argsort(rank, kind="stable")[:len(own) - -(-similar * len(own) // of) + 1]
                groups = np.where(known[keep], salts[at[keep]] if len(frequent) else 1, 1).astype(np.uint64)
                salt = np.where(groups > 1, chance[row] % groups + np.uint64(1), 0)
                place = np.arange(len(keep))
                out.append((own[keep].view(np.int64), np.full(len(keep), ids[row]), salt, place << 32 | len(own) - 1 - place))
            if out:
                yield pa.record_batch([pa.array(np.concatenate([x[i] for x in out]).astype(np.int64)) for i in range(4)],
                                      ["shingle", "id", "salt", "at"])

    return frame.mapInArrow(run, "shingle long, id long, salt long, at long")


def _may_match(a: str, b: str, similar: int, of: int) -> Column:
    """Length and positional filter for two sets that share a shingle at a known place of each."""
    (place_a, rest_a), (place_b, rest_b) = ((F.shiftright(x, 32), F.col(x).bitwiseAND(0xFFFFFFFF)) for x in (a, b))
    size_a, size_b = place_a + rest_a + 1, place_b + rest_b + 1
    common = F.least(place_a, place_b) + 1 + F.least(rest_a, rest_b)
    return (of * F.least(size_a, size_b) >= similar * F.greatest(size_a, size_b)) & ((of + similar) * common >= similar * (size_a + size_b))


def _may_be_near(a: str, b: str, size_a: str, size_b: str, similar: int, of: int) -> Column:
    """The suffix filter on short sketches, for use in a join."""
    apart = sum((F.bit_count(F.col(a)[i].bitwiseXOR(F.col(b)[i])) for i in range(SHORT_SKETCH // 8)), F.lit(0))
    return apart * (of + similar) <= (of - similar) * (F.col(size_a) + F.col(size_b))


def _suffix_filter(pairs: DataFrame, sets: DataFrame, similar: int, of: int) -> DataFrame:
    """Drop pairs whose sketches differ in more bits than similar sets can differ in shingles."""

    def run(batches):
        for batch in batches:
            apart = np.array([_apart(a, b) for a, b in zip(batch.column(3).to_pylist(), batch.column(5).to_pylist())], np.int64)
            near = apart * (of + similar) <= (of - similar) * (batch.column(2).to_numpy() + batch.column(4).to_numpy())
            yield pa.record_batch([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(near, pa.bool_()))

    for x in "ab":
        pairs = pairs.join(sets.select(F.col("node").alias(x), F.col("size").alias(f"size_{x}"), F.col("sketch").alias(f"sketch_{x}")), x)
    return pairs.select("a", "b", "size_a", "sketch_a", "size_b", "sketch_b").mapInArrow(run, "a long, b long")


def _verified(pairs: DataFrame, frame: DataFrame, words: int, similar: int, of: int) -> DataFrame:
    """Those of the pairs ``a``, ``b`` whose texts are similar, compared on their whole sets."""

    def run(batches):
        for batch in batches:
            left = (x for _, x in _sets(batch.column(2), words))
            right = (x for _, x in _sets(batch.column(3), words))
            same = []
            for x, y in zip(left, right):
                common = len(np.intersect1d(x, y, assume_unique=True))
                same.append(common > 0 and of * common >= similar * (len(x) + len(y) - common))
            yield pa.record_batch([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(same, pa.bool_()))

    wanted = small_dimension(stored(pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct(), "paired"), ID_LIMIT)
    texts = stored(frame.join(wanted, "id", "left_semi").dropDuplicates(["id"]), "paired-texts")
    for x in "ab":
        pairs = pairs.join(texts.select(F.col("id").alias(x), F.col("text").alias(f"text_{x}")), x)
    return pairs.select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = SHINGLE_WORDS,
                          similar: int = SIMILAR, of: int = OF) -> DataFrame:
    """Each document's shingle count and group: ``id``, ``n_shingles``, ``component_id``.

    ``component_id`` is the smallest id that a document reaches over links, itself
    included. A text with fewer than ``words`` words is one shingle; a NULL text or
    one without words has none and links with nothing. Ids are integers; rows that
    repeat an id with the same text give one row each, NULL ids keep a NULL component.
    Other columns are ignored.
    """
    frame = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    profile = stored(_profile(frame, words, FREQUENT_SHARE), "shingle-sets")
    every = profile.where("sketch is not null")

    least = FREQUENT_SHARE * every.count()
    often = (profile.where("sketch is null").groupBy("key").agg(F.sum("size").alias("n")).where(F.col("n") >= least)
             .toPandas())
    order = np.argsort(often["key"].to_numpy(np.int64).view(np.uint64))
    frequent, counts = often["key"].to_numpy(np.int64).view(np.uint64)[order], often["n"].to_numpy(np.int64)[order]

    # Texts with the same set are one node: the smallest of their ids.
    sets = every.where("size > 0 and id is not null").select("id", "key", "size")
    nodes = stored(sets.join(sets.groupBy("key", "size").agg(F.min("id").alias("node")), ["key", "size"]).select("id", "node"), "set-nodes")
    about = every.select(F.col("id").alias("node"), "size", "sketch").dropDuplicates(["node"])

    # Only nodes are compared, so other copies need no postings.
    copies = nodes.groupBy("id").agg(F.max(F.col("id") == F.col("node")).alias("first")).where("not first").select("id")
    single = frame.where("id is not null").join(small_dimension(stored(copies, "copies"), ID_LIMIT), "id", "left_anti")

    # A document alone with a shingle has no partner; one alone in its salt may have some in the others.
    bucket = Window.partitionBy("shingle", "salt").orderBy("id").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    shared = (_postings(single, words, frequent, counts, similar, of)
              .select("shingle", "id", "salt", "at", F.first("id").over(bucket).alias("pivot"), F.first("at").over(bucket).alias("pivot_at"),
                      F.last("id").over(bucket).alias("last"))
              .where("pivot < last or salt > 0"))
    members = stored(shared.select("shingle", F.col("id").alias("a"), "at", F.col("pivot").alias("b"), "pivot_at", (F.col("salt") > 0).alias("dealt")),
                     "shared-shingles")

    # Members of a bucket against its pivot, and a frequent shingle's pivots against the lowest.
    star = members.where("a <> b").where(_may_match("at", "pivot_at", similar, of)).select("a", "b")
    tops = members.groupBy("shingle").agg(F.min("b").alias("top"))
    star = star.union(members.select("shingle", "b").distinct().join(tops, "shingle").where("b <> top").select("b", "top")).distinct()
    star = stored(_suffix_filter(star, about, similar, of), "pivot-pairs")
    links = stored(_verified(star, frame, words, similar, of), "pivot-links")

    # What still lies in different components is compared pair by pair, save a bucket's only pivot, which has met all others.
    found = small_dimension(stored(connected_components(links).withColumnRenamed("node", "a"), "pivot-components"), ID_LIMIT)
    apart = members.where("a <> b or dealt").select("shingle", "a", "at").join(found, "a", "left").withColumn("component", F.coalesce("component", "a"))
    split = apart.groupBy("shingle").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y").select("shingle")
    short = every.select(F.col("id").alias("a"), "size", "short").dropDuplicates(["a"])
    apart = stored(apart.join(split, "shingle", "left_semi").join(short, "a"), "split-shingles")
    x, y = (apart.select("shingle", *(F.col(c).alias(f"{c}_{side}") for c in ("a", "at", "component", "size", "short"))) for side in "xy")
    rest = (x.join(y, "shingle").where("a_x > a_y and component_x <> component_y")
            .where(_may_match("at_x", "at_y", similar, of) & _may_be_near("short_x", "short_y", "size_x", "size_y", similar, of))
            .select(F.col("a_x").alias("a"), F.col("a_y").alias("b")).distinct().join(star, ["a", "b"], "left_anti"))
    rest = stored(_suffix_filter(rest, about, similar, of), "single-pairs")
    links = links.union(_verified(rest, frame, words, similar, of))

    groups = connected_components(links)
    group = nodes.join(groups, "node", "left").select("id", F.coalesce("component", "node").alias("component")).distinct()
    return (every.select("id", F.col("size").alias("n_shingles")).join(group, "id", "left")
            .select("id", "n_shingles", F.coalesce("component", "id").alias("component_id")))
