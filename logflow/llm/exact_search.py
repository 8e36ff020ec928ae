"""Exact search for the largest inner products.

Candidates come longest first. By the Cauchy-Schwarz inequality no product exceeds the product of the
lengths, so once that falls below a query's current k-th score, the query is finished. Before that,
vectors are rotated onto the corpus's principal directions: a few leading components give most of a
product and the lengths of the rest bound what is missing, which rules out most pairs cheaply. The
scores themselves are whole numbers computed without rounding.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logflow.llm.common import stored


def whole_numbers(vectors: DataFrame, scale: int = 64, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(id, values, size): each component x as floor(scale * x), and the squared length.

    Null or empty vectors and vectors with null or non-finite components are left out. Of rows that
    repeat an id, the one with the smallest vector takes part.
    """
    value = F.col(vector_col).cast("array<double>")
    bad = F.exists(value, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), value.alias("v")).filter(
        F.col(id_col).isNotNull() & (F.size(vector_col) > 0) & ~bad
    )
    one = rows.groupBy("id").agg(F.min("v").alias("v"))
    whole = one.select("id", F.transform("v", lambda x: F.floor(x * scale)).alias("values"))
    return whole.withColumn("size", F.aggregate("values", F.lit(0.0), lambda s, x: s + x.cast("double") * x))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of doubles, shorter ones filled with zeros."""
    lengths = np.asarray(column.value_lengths())
    flat = np.asarray(column.flatten()).astype(np.float64)
    if (lengths == width).all():
        return flat.reshape(-1, width)
    out = np.zeros((len(lengths), width))
    out[np.repeat(np.arange(len(lengths)), lengths), np.concatenate([np.arange(n) for n in lengths])] = flat
    return out


def principal_directions(vectors: DataFrame, width: int) -> np.ndarray:
    """Rotation onto the principal directions of all vectors, largest first (width x width)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            if batch.num_rows:
                own = _matrix(batch.column("values"), width)
                total += own.T @ own
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width * width)), pa.array(total.ravel())], ["cell", "x"])

    cells = vectors.select("values").mapInArrow(run, "cell long, x double").groupBy("cell").agg(F.sum("x").alias("x"))
    table = cells.toPandas().sort_values("cell")["x"].to_numpy().reshape(width, width)
    return np.linalg.eigh(table)[1][:, ::-1].copy()


class QueryBlock:
    """Queries with their best candidates so far."""

    def __init__(self, ids: np.ndarray, values: np.ndarray, rotation: np.ndarray, k: int):
        self.ids, self.values, self.k = ids, values, k
        self.head = max(1, values.shape[1] // 4)
        turned = values @ rotation
        self.leading, self.rest = turned[:, : self.head], np.linalg.norm(turned[:, self.head :], axis=1)
        self.length = np.linalg.norm(values, axis=1)
        self.rotation = rotation
        self.found = np.zeros((0, 3), np.int64)  # query, score, candidate
        self.least = np.full(len(ids), -np.inf)

    def offer(self, ids: np.ndarray, values: np.ndarray) -> None:
        """Take in candidates, which come longest first."""
        lengths = np.linalg.norm(values, axis=1)
        slack = 1e-6 * (1 + self.length * lengths.max())
        open_ = np.flatnonzero(self.length * lengths.max() + slack >= self.least)
        if not len(open_):
            return
        turned = values @ self.rotation
        rest = np.linalg.norm(turned[:, self.head :], axis=1)
        bound = self.leading[open_] @ turned[:, : self.head].T + self.rest[open_][:, None] * rest
        likely = bound + slack[open_][:, None] >= self.least[open_][:, None]
        rows, columns = np.nonzero(likely)
        if len(rows) * 8 > likely.size:
            scores = (self.values[open_] @ values.T)[rows, columns]
        else:
            scores = np.einsum("ij,ij->i", self.values[open_][rows], values[columns])
        rows = open_[rows]
        good = (scores >= self.least[rows]) & (self.ids[rows] != ids[columns])
        new = np.column_stack([rows[good], scores[good].astype(np.int64), ids[columns[good]]])
        found = np.concatenate([self.found, new])
        found = found[np.lexsort((found[:, 2], -found[:, 1], found[:, 0]))]
        starts = np.searchsorted(found[:, 0], np.arange(len(self.ids)))
        rank = np.arange(len(found)) - starts[found[:, 0]]
        self.found = found[rank < self.k]
        full = found[rank == self.k - 1]
        self.least[full[:, 0]] = full[:, 1]


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 20, lanes: int = 8, block: int = 4096) -> DataFrame:
    """(query_id, rank, vec_id, score): the k largest inner products of each query with all other vectors.

    Both tables have the columns of ``whole_numbers``. Ties go to the smaller id; a query never finds its
    own id. Shorter vectors count as filled with zeros. Queries are taken in blocks of ``block``, each
    sent to all tasks; ``lanes`` tasks share the candidates, each seeing its longest first. Scores are
    exact while the product of two lengths stays below 2^53.
    """
    vectors = stored(vectors, "vectors")
    empty = vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    width = vectors.agg(F.max(F.size("values"))).first()[0]
    total = queries.count()
    if not width or not total:
        return empty
    rotation = principal_directions(vectors, width)
    laned = vectors.repartition(lanes, F.xxhash64("id")).sortWithinPartitions(F.desc("size"), "id")
    blocks = -(-total // block)

    def search(number: int) -> DataFrame:
        # Blocks are cut by hash, so their sizes vary a little around the parameter.
        own = queries.filter(F.pmod(F.xxhash64("id"), F.lit(blocks)) == number).select("id", "values").toArrow()
        ids = np.asarray(own.column("id").combine_chunks(), np.int64)
        values = _matrix(own.column("values").combine_chunks(), width) if len(ids) else np.zeros((0, width))
        shared = vectors.sparkSession.sparkContext.broadcast((ids, values, rotation))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            best = QueryBlock(*shared.value, k)
            for batch in batches:
                for at in range(0, batch.num_rows, 1024):
                    part = batch.slice(at, 1024)
                    best.offer(np.asarray(part.column("id")), _matrix(part.column("values"), width))
            yield pa.RecordBatch.from_arrays(
                [pa.array(best.ids[best.found[:, 0]]), pa.array(best.found[:, 2]), pa.array(best.found[:, 1])],
                ["query_id", "vec_id", "score"],
            )

        return laned.select("id", "values").mapInArrow(run, "query_id long, vec_id long, score long")

    found = reduce(DataFrame.union, [search(number) for number in range(blocks)])
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
