"""Exact top-k search by inner product, pruned while dimensions are added up.

Vectors are scaled to integers and packed into cells that keep one dimension after the
other in memory. A search adds up the products of a block of dimensions at a time. What
the dimensions left can still add is at most the product of both vectors' lengths over
them; a candidate that can't reach the query's k-th best score any more is dropped, and
once few are left, only those are carried on.

Queries come in blocks too. Each query first learns a lower bound for its k-th best score
from the other queries of its block, which are rows of the same table. Then each block
meets each cell once, all pairs of block and cell spread over the cluster.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmix.llm.stored import stored

CELL_ROWS = 8192
BLOCK_QUERIES = 1024
# Candidates that a query block is compared with at once, and dimensions added at once.
STRIP = 1024
DIMENSIONS = 16
# Share of candidates left from which only those are carried on.
FEW = 0.125
NONE = -(1 << 62)

PACKED = "part long, n_rows long, ids binary, kind string, data binary, least binary"


def scaled_vectors(vectors: DataFrame, vector_id: str, vector: str, scale: int) -> DataFrame:
    """``id`` and ``v``, the components times ``scale``, rounded down.

    Left out are rows without an id or vector, vectors with a NULL or non-finite component,
    and those so long that a product might not fit into 64 bits. Rows with the same id count
    once, with the smallest vector in array order.
    """
    x = F.col(vector).cast("array<double>")
    finite = F.forall(x, lambda c: c.isNotNull() & (F.abs(c) < float("inf")))
    size = F.aggregate(x, F.lit(0.0), lambda total, c: total + c * c) * float(scale * scale)
    rows = vectors.where(F.col(vector_id).isNotNull() & F.col(vector).isNotNull()).where(finite).where(size < 2.0**61)
    whole = F.transform(F.min(x), lambda c: F.floor(c * float(scale)))
    return rows.groupBy(F.col(vector_id).cast("long").alias("id")).agg(whole.alias("v"))


def _unpack(ids: bytes, kind: str, data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Ids, and components with one row for each dimension."""
    ids = np.frombuffer(ids, np.int64)
    return ids, np.frombuffer(data, kind).reshape(-1, len(ids))


def _lengths(x: np.ndarray) -> np.ndarray:
    """Length of every vector over the dimensions from each block's start on."""
    squares = np.square(x, dtype=np.float64)
    return np.sqrt(np.array([squares[d:].sum(axis=0) for d in range(0, len(x) + DIMENSIONS, DIMENSIONS)]))


def search_cell(queries: tuple[np.ndarray, np.ndarray], cell: tuple[np.ndarray, np.ndarray], k: int,
                least: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids of the ``k`` best vectors of ``cell`` for each query, best first.

    Scores below ``least`` may be missing, and missing places hold ``NONE``. A query never
    finds its own id. The cell's ids ascend, so of equal scores those found first stay.
    """
    (query_ids, q), (ids, x) = queries, cell
    dims = max(len(q), len(x))
    q, x = (np.pad(m, ((0, dims - len(m)), (0, 0))) for m in (q, x))
    rest_q, rest_x = _lengths(q), _lengths(x)
    exact = dims == 0 or rest_q[0].max(initial=0) * rest_x[0].max(initial=0) < 2.0**52
    q, x = (m.astype(np.float64 if exact else np.int64) for m in (q, x))
    best, found = np.full((2, len(query_ids), k), NONE, np.int64)
    for low in range(0, len(ids), STRIP):
        strip, own_ids, rest = x[:, low:low + STRIP], ids[low:low + STRIP], rest_x[:, low:low + STRIP]
        need = best[:, -1] + 1 if least is None else np.maximum(least, best[:, -1] + 1)
        slack = 1 + 1e-12 * rest_q[0][:, None] * rest[0]
        score = np.zeros((len(query_ids), len(own_ids)), q.dtype)
        alive = query_ids[:, None] != own_ids
        at, step = 0, 0
        while at < dims and (step == 0 or np.count_nonzero(alive) > FEW * alive.size):
            score += q[at:at + DIMENSIONS].T @ strip[at:at + DIMENSIONS]
            at, step = at + DIMENSIONS, step + 1
            alive &= score + rest_q[step][:, None] * rest[step] + slack >= need[:, None]
        row, col = np.nonzero(alive)
        score = score[row, col]
        while at < dims and len(row):
            for d in range(at, min(at + DIMENSIONS, dims)):
                score += q[d][row] * strip[d][col]
            at, step = at + DIMENSIONS, step + 1
            left = score + rest_q[step][row] * rest[step][col] + slack[row, col] >= need[row]
            row, col, score = row[left], col[left], score[left]
        score = score.astype(np.int64)
        left = score >= need[row]
        row, col, score = row[left], col[left], score[left]
        order = np.lexsort((col, -score, row))
        row, col, score = row[order], col[order], score[order]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        row, col, score, place = (a[place < k] for a in (row, col, score, place))
        new, new_ids = np.full((2, len(query_ids), k), NONE, np.int64)
        new[row, place], new_ids[row, place] = score, own_ids[col]
        changed = np.unique(row)
        both = np.concatenate([best[changed], new[changed]], axis=1)
        order = np.argsort(-both, axis=1, kind="stable")[:, :k]
        best[changed] = np.take_along_axis(both, order, axis=1)
        found[changed] = np.take_along_axis(np.concatenate([found[changed], new_ids[changed]], axis=1), order, axis=1)
    return best, found


def _packed(vectors: DataFrame, rows: int, k: int = 0) -> tuple[DataFrame, int]:
    """Vectors dealt into parts of about ``rows``, one row each, and the number of parts.

    With ``k``, ``least`` holds each vector's k-th best score within its own part.
    """
    parts = max(1, ceil(vectors.count() / rows))

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by("id").combine_chunks()
        ids, lists = table["id"].to_numpy(), table["v"].combine_chunks()
        sizes = lists.value_lengths().to_numpy()
        x = np.zeros((int(sizes.max()), len(ids)), np.int64)
        place = np.arange(int(sizes.sum())) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        x[place, np.repeat(np.arange(len(ids)), sizes)] = lists.flatten().to_numpy()
        kind = next(t for t in ("<i2", "<i4", "<i8") if t == "<i8" or np.abs(x).max(initial=0) < np.iinfo(t).max)
        least = search_cell((ids, x), (ids, x), k)[0][:, -1].tobytes() if k else b""
        return pa.table({"part": table["part"][:1], "n_rows": [len(ids)], "ids": [ids.tobytes()], "kind": [kind],
                         "data": [x.astype(kind).tobytes()], "least": [least]})

    part = F.pmod(F.xxhash64("id"), F.lit(parts)).alias("part")
    return vectors.select(part, "id", "v").groupBy("part").applyInArrow(pack, PACKED), parts


def top_products(vectors: DataFrame, queries: Column, k: int, vector_id: str = "vec_id", vector: str = "embedding",
                 scale: int = 256, cell_rows: int = CELL_ROWS, block_queries: int = BLOCK_QUERIES) -> DataFrame:
    """The ``k`` vectors with the largest integer inner product for each query.

    ``queries`` is a condition on ``id``; the vectors for which it holds are searched for
    among all others. Returns ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``; of equal
    scores the smaller id ranks first. A query has fewer than ``k`` rows only if there are
    fewer other vectors. Shorter vectors count as filled up with zeros; for rows that take no
    part, and for repeated ids, see :func:`scaled_vectors`.
    """
    rows = stored(scaled_vectors(vectors, vector_id, vector, scale), "scaled-vectors")
    cells, n_cells = _packed(rows, cell_rows)
    blocks, n_blocks = _packed(rows.where(queries), block_queries, k)

    def search(batches):
        for batch in batches:
            for row in batch.to_pylist():
                query_ids, q = _unpack(row["query_ids"], row["query_kind"], row["query_data"])
                least = np.frombuffer(row["least"], np.int64)
                score, found = search_cell((query_ids, q), _unpack(row["ids"], row["kind"], row["data"]), k, least)
                at, place = np.nonzero(score > NONE)
                yield pa.record_batch([pa.array(query_ids[at]), pa.array(found[at, place]), pa.array(score[at, place])],
                                      ["query_id", "vec_id", "score"])

    tasks = min(n_cells * n_blocks, 8 * int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    met = cells.select(F.col("part").alias("cell"), "ids", "kind", "data", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("block"))
    asked = blocks.select(F.col("part").alias("block"), F.explode(F.sequence(F.lit(0), F.lit(n_cells - 1))).alias("cell"),
                          F.col("ids").alias("query_ids"), F.col("kind").alias("query_kind"), F.col("data").alias("query_data"), "least")
    pairs = met.repartition(tasks, "block", "cell").join(asked, ["block", "cell"]).drop("block", "cell")
    best = pairs.mapInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
