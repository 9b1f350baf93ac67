"""Exact search for the vectors with the largest inner products.

The distances of all rows to a few pivots are known beforehand. By the triangle inequality, a row can't be nearer to
a query than the largest difference between their distances to a pivot, and with both norms that
bounds their inner product from above. Rows are scored in the order of that bound, until no bound
reaches the k-th best score any more: what is left out can't be among the best, ties included.

Rows and queries are dealt into blocks of bounded size; each block of queries meets each block of rows
in a task of its own, which passes on k rows for each query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geofuse.llm.frames import stored

PIVOTS, ROW_BLOCK, QUERY_BLOCK = 24, 16_384, 1024


def quantised(vector: str, scale: int) -> Column:
    """Each component times scale, rounded down, as a double without a fraction; null if one is null or not finite."""
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    return F.when(F.forall(vector, _finite), whole)


def _finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))


def _blocks(rows: DataFrame, size: int) -> DataFrame:
    """Rows of (id, vector) as one row for each block: block, ids and vectors as bytes, width."""

    def run(table: pa.Table) -> pa.Table:
        width = len(table["vector"][0])
        values = table["vector"].combine_chunks().flatten().to_numpy()
        return pa.table({"block": [table["block"][0].as_py()], "ids": [table["id"].to_numpy().tobytes()], "vectors": [values.tobytes()], "width": [width]})

    blocks = rows.count() // size + 1
    dealt = rows.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)))
    return dealt.groupBy("width", "block").applyInArrow(run, "block long, ids binary, vectors binary, width long")


def best_rows(
    ids: np.ndarray, rows: np.ndarray, norms: np.ndarray, far: np.ndarray, near: np.ndarray, query_id: int, query: np.ndarray, k: int
) -> list[tuple[int, float]]:
    """The k best (id, score) among rows, without the query's own.

    norms: squared, of rows; far and near: distances of the rows (pivots x rows) and the query to the pivots.
    """
    apart = np.abs(far - near[:, None]).max(axis=0)
    most = (norms + query @ query - apart**2) / 2
    most += 1e-6 * (norms + query @ query) + 1e-3  # distances are rounded
    order, at, step = np.argsort(-most), 0, 256
    best_ids, best = np.empty(0, np.int64), np.empty(0)
    while at < len(order) and (len(best) < k or most[order[at]] >= best[k - 1]):
        part = order[at : at + step]
        part = part[ids[part] != query_id]
        best_ids, best = np.append(best_ids, ids[part]), np.append(best, rows[part] @ query)
        first = np.lexsort((best_ids, -best))[:k]
        best_ids, best = best_ids[first], best[first]
        at, step = at + step, step * 2
    return list(zip(best_ids.tolist(), best.tolist(), strict=True))


def largest_inner_products(rows: DataFrame, queries: Column, k: int) -> DataFrame:
    """query_id, rank (from 1), vec_id, score: the k best rows for each query; ties go to the smaller id.

    rows: id (long) and vector (array of double without fractions whose products stay under 2**53). queries: the
    condition that makes a row a query. Rows with a null id, a null vector, or a null or non-finite component take
    no part. An id that repeats counts once, with its smallest vector. Only vectors of one length meet.
    """
    valid = rows.filter(F.col("id").isNotNull() & F.col("vector").isNotNull() & F.forall("vector", _finite))
    valid = valid.groupBy("id").agg(F.min("vector").alias("vector"))
    valid = stored(valid.filter(F.size("vector") > 0).withColumn("width", F.size("vector").cast("long")), "vectors")
    pivots = [np.array(r[0]) for r in valid.select("vector").orderBy(F.xxhash64("id"), "id").limit(PIVOTS).collect()]
    row_blocks = stored(_blocks(valid, ROW_BLOCK), "vector-blocks")
    query_blocks = stored(_blocks(valid.filter(queries), QUERY_BLOCK), "query-blocks").select("width", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in (batch.slice(i, 1).to_pylist()[0] for i in range(len(batch))):
                width, ids = pair["width"], np.frombuffer(pair["ids"], np.int64)
                vectors = np.frombuffer(pair["vectors"]).reshape(-1, width)
                own = np.array([p for p in pivots if len(p) == width] or [np.zeros(width)])
                norms, found = (vectors**2).sum(axis=1), []
                far = np.array([np.linalg.norm(vectors - p, axis=1) for p in own])
                for query_id, query in zip(np.frombuffer(pair["query_ids"], np.int64).tolist(), np.frombuffer(pair["queries"]).reshape(-1, width), strict=True):
                    near = np.linalg.norm(own - query, axis=1)
                    found += [(query_id, i, int(s)) for i, s in best_rows(ids, vectors, norms, far, near, query_id, query, k)]
                columns = list(zip(*found, strict=True)) or [[]] * 3
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["query_id", "vec_id", "score"])

    met = row_blocks.join(query_blocks, "width").repartition(F.xxhash64("ids", "query_ids"))
    best = met.mapInArrow(run, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
