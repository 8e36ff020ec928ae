"""Whitening of embeddings: their leading principal components, each scaled to unit variance.

The covariance V is never formed. Each pass over the vectors sums XᵀXQ of the centred vectors X for a
narrow block Q, which multiplies V by Q. A Chebyshev polynomial of V, built from such passes by its
recurrence, damps the unwanted part of the spectrum; QR and a Rayleigh-Ritz step then turn the block
onto the eigenvectors, until the residuals certify them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logflow.llm.common import schema_with, stored, with_columns

SCALE = 64
SHIFT = 1_000_000
LARGEST = 2**31


def usable(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows whose vector has only finite entries, and those vectors as whole numbers (rows x width).

    Entry c becomes floor(64 c) + 1000000; shorter vectors count as filled with zeros.
    """
    lengths = np.asarray(column.value_lengths().fill_null(0))
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    owners = np.repeat(np.arange(len(lengths)), lengths)
    known = np.asarray(column.is_valid())
    known[owners[~np.isfinite(flat)]] = False
    kept = known[owners]
    places = np.arange(len(flat)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    whole = np.floor(SCALE * flat[kept])
    if len(whole) and np.abs(whole).max() >= LARGEST:
        raise ValueError(f"vector entries must stay below {LARGEST // SCALE} in size")
    out = np.full((len(lengths), width), SHIFT, np.int64)
    out[owners[kept], places[kept]] += whole.astype(np.int64)
    rows = np.flatnonzero(known)
    return rows, out[rows]


@dataclass(frozen=True)
class Whitening:
    """What ``fit`` learned: n vectors with sums per dimension, eigenvalues and directions (dimension x component)."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    directions: np.ndarray
    variance: float
    identity_error: float

    @property
    def explained(self) -> np.ndarray:
        """Share of the total variance that each component holds."""
        return self.values / self.variance


def _pack(width: int):
    """Vectors as blocks of up to 4096 rows, each with its column sums."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 4096):
                values = usable(batch.column(0).slice(at, 4096), width)[1]
                if len(values):
                    columns = [[len(values)], [values.tobytes()], [values.sum(axis=0)]]
                    yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], ["n", "block", "sums"])

    return run


def covariance_times(blocks: DataFrame, n: int, sums: np.ndarray, q: np.ndarray) -> tuple[np.ndarray, float]:
    """V q and the trace of V by one pass; only sums of the size of ``q`` leave a task."""
    width, columns = q.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, squares = np.zeros((width, columns)), 0.0
        for batch in batches:
            for block in batch.column("block"):
                x = np.frombuffer(block.as_buffer(), np.int64).reshape(-1, width)
                centred = (n * x - sums) / n
                total += centred.T @ (centred @ q)
                squares += np.vdot(centred, centred)
        if squares:
            cells = np.append(total.ravel(), squares)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(cells))), pa.array(cells)], ["cell", "x"])

    cells = blocks.select("block").mapInArrow(run, "cell long, x double").groupBy("cell").agg(F.sum("x").alias("x")).toPandas()
    out = np.zeros(width * columns + 1)
    out[cells["cell"]] = cells["x"] / n
    return out[:-1].reshape(width, columns), out[-1]


def leading_eigenvectors(multiply, width: int, k: int, tolerance: float = 1e-12, rounds: int = 60) -> tuple[np.ndarray, np.ndarray]:
    """The k largest eigenvalues and their unit eigenvectors of the matrix behind ``multiply``.

    Half as many guard columns widen the gap to the unwanted spectrum. A pair is certified once its
    residual is below ``tolerance`` times the largest eigenvalue.
    """
    size = min(width, k + max(4, k // 2))
    q = np.linalg.qr(np.random.default_rng(0).standard_normal((width, size)))[0]
    before = low = np.inf
    for _ in range(rounds):
        vq = multiply(q)
        small = q.T @ vq
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        q, vq = q @ turn, vq @ turn
        residuals = np.linalg.norm(vq - q * values, axis=0)
        worst = residuals[:k].max()
        # Rounding may end the progress a little above the tolerance.
        stuck = worst > before / 2 and worst <= 1000 * tolerance * values[0]
        if size == width or worst <= tolerance * values[0] or stuck:
            return values[:k], q[:, :k]
        before = worst
        # The first block is random, so its smallest value tells best where the spectrum begins.
        low = min(low, max(0.0, values[-1] - residuals.max()))
        q = np.linalg.qr(_damp(multiply, q, vq, values, low))[0]
    raise RuntimeError(f"eigenvectors not found in {rounds} rounds: residual {worst}")


def _damp(multiply, q: np.ndarray, vq: np.ndarray, values: np.ndarray, low: float) -> np.ndarray:
    """A Chebyshev polynomial of the matrix applied to q: small from ``low`` to the block's eigenvalues, steep above."""
    high = max(values[-1], 1e-3 * values[0])
    low = min(low, 0.99 * high)
    centre, half = (high + low) / 2, (high - low) / 2
    top = (values[0] - centre) / half
    if top <= 1:
        return vq
    # The degree keeps the growth of the largest component within double precision.
    degree = int(np.clip(np.log(2e8) / np.arccosh(top), 2, 30))
    first = scale = 1 / top
    older, newer = q, (vq - centre * q) * (scale / half)
    for _ in range(degree - 1):
        following = 1 / (2 / first - scale)
        older, newer = newer, (multiply(newer) - centre * newer) * (2 * following / half) - older * (scale * following)
        scale = following
    return newer


def fit(vectors: DataFrame, k: int = 32, vector_col: str = "embedding") -> Whitening | None:
    """Learn the whitening of all usable vectors; None if there is none or none differs.

    Null vectors and vectors with null or non-finite entries are left out; repeated rows count each
    time. Components without variance are left out, so there may be fewer than ``k``.
    """
    width = vectors.agg(F.max(F.size(vector_col))).first()[0]
    if not width or width < 0:
        return None
    blocks = stored(vectors.select(vector_col).mapInArrow(_pack(width), "n long, block binary, sums array<long>"), "vectors")
    totals = blocks.select("n", F.posexplode("sums")).groupBy("pos").agg(F.sum("n").alias("n"), F.sum("col").alias("sum")).orderBy("pos").toPandas()
    if totals.empty:
        return None
    n, sums = int(totals["n"][0]), totals["sum"].to_numpy(np.int64)
    variance = covariance_times(blocks, n, sums, np.zeros((width, 1)))[1]
    if not variance:
        return None
    values, directions = leading_eigenvectors(lambda q: covariance_times(blocks, n, sums, q)[0], width, min(k, width))
    varied = values > 1e-12 * values[0]
    values, directions = values[varied], directions[:, varied]
    scaled = directions / np.sqrt(values)
    error = np.abs(scaled.T @ covariance_times(blocks, n, sums, scaled)[0] - np.eye(len(values))).max()
    return Whitening(n, sums, values, directions, variance, float(error))


def _square_sums(centred: np.ndarray) -> pa.Array:
    """Exact sums of squares of each row, whatever their size."""
    if np.square(centred.astype(np.float64)).sum(axis=1).max(initial=0) < 2**62:
        return pa.array(np.square(centred).sum(axis=1)).cast(pa.decimal128(38, 0))
    return pa.array([Decimal(sum(x * x for x in row)) for row in centred.tolist()], pa.decimal128(38, 0))


def whiten(vectors: DataFrame, model: Whitening, vector_col: str = "embedding") -> DataFrame:
    """Each usable vector with ``whitened``, its components, and ``deviation``.

    ``deviation`` is the exact sum over dimensions of (n x - S)², for n vectors with sums S. All other
    columns stay; columns that have these names already are replaced. Rows without a usable vector go.
    """
    scaled = model.directions / np.sqrt(model.values)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 4096):
                part = batch.slice(at, 4096)
                rows, x = usable(part.column(vector_col), len(model.sums))
                centred = model.n * x - model.sums
                whitened = (centred / model.n) @ scaled
                lists = pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * scaled.shape[1], whitened.ravel())
                yield with_columns(part.take(pa.array(rows)), whitened=lists, deviation=_square_sums(centred))

    return vectors.mapInArrow(run, schema_with(vectors, "whitened array<double>, deviation decimal(38,0)"))
