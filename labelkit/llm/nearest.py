"""Exact nearest neighbours by inner product with vector-approximation files.

Vectors are stored in blocks with a small approximation beside them: each component falls in one of
2^bits equal cells of its dimension. A query first scans the cells, which bounds every inner product
from both sides, and then reads exact vectors in the order of their upper bounds until no unread one
can enter the k best. The result is exact, whatever the cells.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labelkit.session import run_folder

_BLOCK = 4096
_FILE = "ids binary, vectors binary, dims long, low binary, width binary, cells binary"


def scaled_vector(vector: Column, scale: int = 64) -> Column:
    """floor(scale * x) of every component x; null for a vector that is null or has a null or non-finite component."""
    wide = F.transform(vector, lambda x: x.cast("double"))
    bad = F.exists(wide, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~bad, F.transform(wide, lambda x: F.floor(x * scale).cast("long")))


def _matrix(vectors: pa.ListArray) -> np.ndarray:
    """Rows of equal width; shorter vectors are filled with zeros, which add nothing to a product."""
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(sizes), int(sizes.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def approximate(vectors: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(lowest value, cell width, cell numbers) per dimension of a block."""
    low = vectors.min(axis=0)
    width = np.maximum(1, (vectors.max(axis=0) - low >> bits) + 1)
    return low, width, ((vectors - low) // width).astype(np.uint8)


def write_vector_file(vectors: DataFrame, path: str, bits: int) -> None:
    """Write (id, vector) rows as blocks of ids, exact vectors and cells."""

    def pack(batches):
        for batch in batches:
            for at in range(0, len(batch), _BLOCK):
                part = batch.slice(at, _BLOCK)
                exact = _matrix(part.column(1))
                low, width, cells = approximate(exact, bits)
                yield pa.RecordBatch.from_pylist([{
                    "ids": part.column(0).to_numpy(zero_copy_only=False).tobytes(), "vectors": exact.tobytes(), "dims": exact.shape[1],
                    "low": low.tobytes(), "width": width.tobytes(), "cells": cells.tobytes()}])

    vectors.mapInArrow(pack, _FILE).write.parquet(path)


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """a @ b.T, exact: through floating point while every sum fits its whole-number range."""
    most = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * max(a.shape[1], 1)
    kind = np.float32 if most < 1 << 24 else np.float64 if most < 1 << 53 else np.int64
    return a.astype(kind) @ b.astype(kind).T


def search_block(queries: np.ndarray, query_ids: np.ndarray, best: list, block: dict, k: int) -> None:
    """Update ``best``, a (scores, ids) pair per query in result order, with the vectors of one block."""
    dims = min(queries.shape[1], block["exact"].shape[1])
    query, low, width = queries[:, :dims], block["low"][:dims], block["width"][:dims]
    at_cell = _product(query * width, block["cells"][:, :dims].astype(np.int64))
    floor = query @ low
    upper = at_cell + (floor + np.maximum(query, 0) @ (width - 1))[:, None]
    slack = np.abs(query) @ (width - 1)
    for q, bounds in enumerate(upper):
        scores, ids = best[q]
        needed = scores[-1] if len(scores) == k else -np.inf
        if len(bounds) > k + 1:  # k others have at least the (k+1)th upper bound less the slack
            needed = max(needed, np.partition(bounds, -k - 1)[-k - 1] - slack[q])
        left = np.flatnonzero(bounds >= needed)
        left = left[np.argsort(-bounds[left], kind="stable")]
        at, step = 0, 2 * k
        while at < len(left) and (len(scores) < k or bounds[left[at]] >= scores[-1]):
            rows = left[at:at + step]
            rows = rows[block["ids"][rows] != query_ids[q]]
            new = _product(block["exact"][rows, :dims], query[q:q + 1])[:, 0].astype(np.int64)
            scores, ids = np.concatenate([scores, new]), np.concatenate([ids, block["ids"][rows]])
            order = np.lexsort((ids, -scores))[:k]
            scores, ids = scores[order], ids[order]
            at, step = at + step, 2 * step
        best[q] = (scores, ids)


def nearest_vectors(queries: DataFrame, vectors: DataFrame, k: int = 20, bits: int = 5, query_rows: int = 1024,
                    id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """The k vectors with the largest inner product for each query: query_id, rank (from 1), the id, score.

    Both inputs have an id and an array of longs. Ties go to the smaller id; a vector is never its own
    answer; with fewer vectors than k, all are returned. Rows with a null id or vector take no part; a query row that
    repeats is answered once.
    Vectors of unequal length are compared as if the shorter ended in zeros. Scores must fit 64 bits.

    The query set meets all vectors in blocks: every block of vectors goes once to each group of
    ``query_rows`` queries, and each task returns at most k rows for a query.
    """
    spark = vectors.sparkSession
    usable = F.col(id_col).isNotNull() & F.col(vector_col).isNotNull()
    path = run_folder(spark, "vector-file")
    write_vector_file(vectors.where(usable).select(F.col(id_col).cast("long"), vector_col), path, bits)
    blocks = spark.read.parquet(path)
    asked = queries.where(usable).select(F.col(id_col).cast("long").alias("query_id"), F.col(vector_col).alias("query")).dropDuplicates()
    groups = max(1, math.ceil(asked.count() / query_rows))
    slices = max(1, math.ceil(blocks.count() / 4))
    grouped = (asked.groupBy(F.pmod(F.xxhash64("query_id"), F.lit(groups)).cast("int").alias("query_group"))
               .agg(F.collect_list(F.struct("query_id", "query")).alias("queries"))
               .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(slices - 1)))))
    dealt = (blocks.withColumn("part", F.pmod(F.xxhash64("ids"), F.lit(slices)).cast("int"))
             .withColumn("query_group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))))
    pairs = dealt.join(grouped, ["query_group", "part"]).select("query_group", "queries", "ids", "vectors", "dims", "low", "width", "cells")

    def search(batches):
        group, ids, matrix, best = None, None, None, []

        def found():
            sizes = [len(scores) for scores, _ in best]
            return pa.RecordBatch.from_arrays([
                pa.array(np.repeat(ids, sizes), pa.int64()),
                pa.array(np.concatenate([b[1] for b in best]), pa.int64()),
                pa.array(np.concatenate([b[0] for b in best]), pa.int64())], names=["query_id", "found_id", "score"])

        for batch in batches:
            for i in range(len(batch)):
                row = {n: batch.column(n)[i] for n in batch.schema.names if n != "queries"}
                if row["query_group"].as_py() != group:
                    if best:
                        yield found()
                    group, asked = row["query_group"].as_py(), batch.column("queries")[i].values
                    ids, matrix = asked.field(0).to_numpy(zero_copy_only=False), _matrix(asked.field(1))
                    best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(ids)
                dims = row["dims"].as_py()
                read = lambda name, kind: np.frombuffer(row[name].as_py(), kind)
                search_block(matrix, ids, best, {
                    "ids": read("ids", np.int64), "exact": read("vectors", np.int64).reshape(len(row["ids"].as_py()) // 8, dims), "low": read("low", np.int64),
                    "width": read("width", np.int64), "cells": read("cells", np.uint8).reshape(len(row["ids"].as_py()) // 8, dims)}, k)
        if best:
            yield found()

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "found_id")
    return (pairs.mapInArrow(search, "query_id long, found_id long, score long")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("found_id").alias(id_col), "score"))


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)::BIGINT) AS v
    FROM embeddings
    WHERE embedding IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
)
SELECT query_id, rank, vec_id, score
FROM (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v::DOUBLE[], c.v::DOUBLE[])::BIGINT AS score,
           row_number() OVER (PARTITION BY q.vec_id ORDER BY list_inner_product(q.v::DOUBLE[], c.v::DOUBLE[]) DESC, c.vec_id) AS rank
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 20 = 0
)
WHERE rank <= 20
"""
