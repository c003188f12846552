"""Alignment of two tokenizers over the same texts.

Both tokenizers cut a text into byte ranges. Where tokens of both end at the same byte,
the text falls into groups that can be compared on their own. The groups are found by
divide and conquer: an interval is split at a common end near its middle, found by
bisection in the other tokenizer's ends, and both halves go on; an interval without a
common end inside is a group. All intervals of a batch of texts are split at once.

Overlapping tokens are linked. How often two ids are linked in the whole corpus tells
which ids stand for the same piece of text.
"""

from __future__ import annotations

import hashlib
import json

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmix.functions.joins import small_dimension
from gridmix.llm.stored import stored

# Texts are aligned together until they have this many characters; a longer text stands alone.
BATCH_CHARS = 500_000
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Linked id pairs up to which their counts are sent to all executors; more are joined by shuffle.
SENT_PAIRS = 1_000_000


def byte_characters() -> dict[str, int]:
    """Byte for each character of byte-level vocabularies, which write unprintable bytes as U+0100 and up."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteTokens:
    """Ids and bytes of a byte-level vocabulary in a ``tokenizers`` file whose ids follow its merges."""

    def __init__(self, path: str):
        import tiktoken

        byte = byte_characters()
        with open(path, encoding="utf-8") as source:
            stored_model = json.load(source)
        added = {t["id"] for t in stored_model["added_tokens"]}
        ranks = {bytes(byte[c] for c in token): i for token, i in stored_model["model"]["vocab"].items() if i not in added}
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.bytes[i] = token

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.encoding.encode_ordinary(t) for t in texts]


class PieceTokens:
    """Ids and bytes of a ``sentencepiece`` model, which puts a space before each text."""

    def __init__(self, path: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.bytes = [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode()
                      for i, p in enumerate(pieces)]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


def common_cuts(a: np.ndarray, b: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Which ends in ``a`` close a group, for intervals of ``a`` whose last ends are common.

    ``a`` and ``b`` hold ascending byte positions; an interval is ``a[start:stop]``.
    """
    cut = np.zeros(len(a), bool)
    cut[stops - 1] = True
    while len(starts):
        longer = stops - starts > 1
        starts, stops = starts[longer], stops[longer]
        middle = (starts + stops - 2) // 2
        found = np.full(len(starts), -1)
        open_, reach = np.arange(len(starts)), 0
        while len(open_):
            # Further from the middle, twice as far each time: 0, then 1, then 2 to 3, 4 to 7 ...
            away = np.arange(reach, max(2 * reach, reach + 1))
            places = middle[open_, None] + np.concatenate([away, -away])
            inside = (places >= starts[open_, None]) & (places < stops[open_, None] - 1)
            ends = a[np.where(inside, places, 0)]
            common = inside & (b[np.minimum(np.searchsorted(b, ends), len(b) - 1)] == ends)
            hit = common.any(axis=1)
            found[open_[hit]] = places[hit, common[hit].argmax(axis=1)]
            open_ = open_[~hit & inside.any(axis=1)]
            reach = max(2 * reach, 1)
        split = found >= 0
        starts, stops, found = starts[split], stops[split], found[split]
        cut[found] = True
        starts, stops = np.concatenate([starts, found + 1]), np.concatenate([found + 1, stops])
    return cut


def _flat(lists: list[list[int]], sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All ids, their ends in bytes and the offsets of the lists."""
    offsets = np.concatenate([[0], np.cumsum([len(x) for x in lists])]).astype(np.int64)
    ids = np.concatenate([np.array(x, np.int64) for x in lists])
    return ids, np.cumsum(sizes[ids]), offsets


class Aligner:
    """Groups and links of two tokenizers."""

    def __init__(self, left: ByteTokens, right: PieceTokens):
        self.left, self.right = left, right
        self.left_sizes, self.right_sizes = (np.array([len(b) for b in t.bytes]) for t in (left, right))
        ids = max(len(left.bytes), len(right.bytes))
        # An id with the character after it: none, next of its side, other side, next group.
        self.written = [f"{i}{c}" for i in range(ids) for c in ("", ",", "|", ";")]

    def align(self, texts: list[str]) -> list[tuple]:
        """For each text: tokens left and right, groups, links, the groups as text and the links' id pairs with counts.

        A text that is empty, or that the right tokenizer doesn't spell byte for byte, has no tokens.
        """
        right = [ids if t and b"".join(map(self.right.bytes.__getitem__, ids)) == b" " + t.encode() else []
                 for t, ids in zip(texts, self.right.encode(texts))]
        left = [ids if r else [] for ids, r in zip(self.left.encode([f" {t}" if r else "" for t, r in zip(texts, right)]), right)]
        a, a_ends, a_docs = _flat(left, self.left_sizes)
        b, b_ends, b_docs = _flat(right, self.right_sizes)
        if not len(a):
            return [(0, 0, 0, 0, "", [], [])] * len(texts)
        filled = np.diff(a_docs) > 0
        cut = common_cuts(a_ends, b_ends, a_docs[:-1][filled], a_docs[1:][filled])
        b_cut = np.zeros(len(b), bool)
        b_cut[np.searchsorted(b_ends, a_ends[cut])] = True

        # Tokens of a group stand left ones first; each token's place counts the other side's before it.
        a_groups, b_groups = np.flatnonzero(cut) + 1, np.flatnonzero(b_cut) + 1
        group = np.cumsum(cut) - cut
        a_place = np.arange(len(a)) + np.concatenate([[0], b_groups])[group]
        b_place = np.arange(len(b)) + a_groups[np.cumsum(b_cut) - b_cut]
        written = np.zeros(len(a) + len(b), np.int64)
        written[a_place] = a * 4 + 1 + cut
        written[b_place] = b * 4 + 1 + 2 * b_cut
        docs = a_docs + b_docs
        written[docs[1:][filled] - 1] -= 3

        first = np.searchsorted(b_ends, np.concatenate([[0], a_ends[:-1]]), "right")
        n = np.searchsorted(b_ends, a_ends, "left") - first + 1
        links = np.cumsum(n)
        other = np.arange(links[-1]) - np.repeat(links - n - first, n)
        pair = (np.repeat(a, n) << 32) | b[other]
        links = np.concatenate([[0], links])[a_docs]

        groups, written = np.concatenate([[0], np.cumsum(cut)])[a_docs], written.tolist()
        out = []
        for i in range(len(texts)):
            pairs, counts = np.unique(pair[links[i]:links[i + 1]], return_counts=True)
            out.append((int(a_docs[i + 1] - a_docs[i]), int(b_docs[i + 1] - b_docs[i]), int(groups[i + 1] - groups[i]),
                        int(links[i + 1] - links[i]), "".join(map(self.written.__getitem__, written[docs[i]:docs[i + 1]])),
                        pairs, counts))
        return out


ALIGNED = ("row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
           "pairs array<long>, counts array<int>")


def aligned_texts(docs: DataFrame, byte_vocabulary: str, piece_model: str) -> DataFrame:
    """Tokens, groups and linked id pairs of every text, with a ``row`` number that no two rows share.

    ``pairs`` holds a left id times 2**32 plus a right id, ``counts`` how often the text links them.
    """

    def run(batches):
        aligner = Aligner(ByteTokens(byte_vocabulary), PieceTokens(piece_model))
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            low, sizes = 0, np.cumsum(batch.column(2).to_numpy())
            while low < len(sizes):
                high = max(low + 1, int(np.searchsorted(sizes, (sizes[low - 1] if low else 0) + BATCH_CHARS, "right")))
                part = batch.slice(low, high - low)
                n_a, n_b, groups, links, written, pairs, counts = zip(*aligner.align(part.column(1).to_pylist()))
                offsets = np.concatenate([[0], np.cumsum([len(p) for p in pairs])]).astype(np.int32)
                yield pa.record_batch([
                    pa.array(range(row, row + len(n_a)), pa.int64()), part.column(0), *(pa.array(x, pa.int64()) for x in (n_a, n_b, groups, links)),
                    pa.array([hashlib.sha256(w.encode()).hexdigest() if w else "" for w in written]),
                    pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(pairs).astype(np.int64))),
                    pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(counts).astype(np.int32)))],
                    ["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "counts"])
                low, row = high, row + len(n_a)

    text = F.coalesce("text", F.lit(""))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), F.length(text).cast("long").alias("size")).mapInArrow(run, ALIGNED)


def align_tokenizers(docs: DataFrame, byte_vocabulary: str, piece_model: str) -> DataFrame:
    """How two tokenizers' tokens of every text correspond, judged by links in the whole corpus.

    Returns per row of ``docs``: ``doc_id``, tokens ``n_a`` and ``n_b``, ``n_groups``, ``n_links``,
    ``n_best`` (links to a right id's most frequent partner, ties included), ``count_sum`` (corpus
    counts of all links added up) and ``groups_sha256``. Texts that are NULL, empty or not spelt
    byte for byte have zeros and an empty digest.
    """
    texts = stored(aligned_texts(docs, byte_vocabulary, piece_model), "aligned-texts")
    linked = texts.select("row", F.inline(F.arrays_zip("pairs", "counts")))
    counts = stored(linked.groupBy("pairs").agg(F.sum("counts").alias("total")), "linked-ids")
    right = F.col("pairs").bitwiseAND((1 << 32) - 1)
    highest = counts.groupBy(right.alias("right")).agg(F.max("total").alias("highest"))
    judged = counts.withColumn("right", right).join(highest, "right").select("pairs", "total", (F.col("total") == F.col("highest")).alias("best"))
    sums = linked.join(small_dimension(judged, SENT_PAIRS), "pairs").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("counts")).otherwise(0)).alias("n_best"), F.sum(F.col("counts") * F.col("total")).alias("count_sum"))
    return texts.drop("pairs", "counts").join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).cast("long").alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).cast("long").alias("count_sum"), "groups_sha256")
