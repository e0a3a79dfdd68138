"""Whiten embeddings by exact, bit-sliced scatter sums.

Entries become whole numbers, so all sums over rows can be exact. A task shifts every dimension
to start at 0 and packs each of its bits, across rows, into 64-bit words (bit planes). What two
dimensions' products add up to is then the sum over their planes of ``2**(a + b)`` times the
number of rows with both bits set: an AND and a population count per 64 rows. The sums are
centred as whole numbers too; only the finished covariance becomes floating point.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: An entry counts in steps of one part in so many.
SCALE = 256
#: Rows whose bits are packed together.
_BLOCK = 8192
#: Directions with less than this share of the variance are rounding noise.
_LEAST_SHARE = 1e-12


class Whitening(NamedTuple):
    """``rows`` distinct vectors were fitted; ``sums`` are theirs by dimension. Column ``k`` of
    ``axes`` is the unit direction of the ``k``-th largest variance ``variances[k]``."""

    rows: int
    sums: list[int]
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float


def scatter(x: np.ndarray) -> np.ndarray:
    """``x.T @ x`` of a matrix of 64-bit whole numbers, as exact Python numbers."""
    low = x.min(axis=0)
    shifted = (x - low).view(np.uint64)  # right as unsigned even where the difference wraps
    depth = [int(top).bit_length() for top in shifted.max(axis=0)]
    packed = np.zeros((max(depth, default=0), x.shape[1], -(-len(x) // 64) * 8), np.uint8)
    for bit, plane in enumerate(packed):
        ones = (shifted >> np.uint64(bit)).astype(np.uint8) & 1
        plane[:, : -(-len(x) // 8)] = np.packbits(ones.T, axis=1)
    # The planes of one dimension side by side; dimensions without any have only their shift.
    varied = [d for d, bits in enumerate(depth) if bits]
    planes = np.concatenate([packed[: depth[d], d] for d in varied] or [packed[:0, 0]]).view(np.uint64)
    both = np.zeros((len(planes), len(planes)), np.int64)
    for i, plane in enumerate(planes):
        both[i, i:] = both[i:, i] = np.bitwise_count(planes[i:] & plane).sum(axis=1, dtype=np.int64)
    exact = np.int64 if 2 * max(depth, default=0) + len(x).bit_length() + 2 * len(depth).bit_length() < 63 else object
    weight = np.array([1 << bit for d in varied for bit in range(depth[d])], exact)
    starts = np.cumsum([0, *(depth[d] for d in varied)])[:-1].astype(int)

    products, sums = np.zeros((x.shape[1],) * 2, object), np.zeros(x.shape[1], object)
    if varied:
        weighted = both.astype(exact) * weight[:, None] * weight
        products[np.ix_(varied, varied)] = np.add.reduceat(np.add.reduceat(weighted, starts, axis=0), starts, axis=1).astype(object)
        sums[varied] = np.add.reduceat(np.diag(both).astype(exact) * weight, starts).astype(object)
    shift = low.astype(object)
    return products + np.outer(shift, sums) + np.outer(sums, shift) + len(x) * np.outer(shift, shift)


def whole_numbers(vector: Column) -> Column:
    """``floor(SCALE * entry)`` of every entry of an array of numbers."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * SCALE))


def usable(rows: DataFrame, vector: str) -> DataFrame:
    """``rows`` whose vector has no null or non-finite entry. Of vectors of several lengths only
    those of the most frequent one stay (of equally frequent ones the longest); empty ones go."""
    infinite = F.lit(float("inf"))
    fit = rows.where(F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != infinite)) & (F.size(vector) > 0))
    lengths = fit.groupBy(F.size(vector).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return fit.where(F.size(vector) == (lengths["length"] if lengths else 0))


def _matrix(column: pa.Array) -> np.ndarray:
    """Rows of equally long lists as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def fit(rows: DataFrame, vector: str) -> Whitening | None:
    """The whitening of the distinct vectors of ``rows`` (see ``usable``), each counted once;
    None if they don't vary. The driver gets one number per pair of dimensions."""
    distinct = rows.select(whole_numbers(F.col(vector)).alias("x")).distinct()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            for at in range(0, batch.num_rows, _BLOCK):
                x = _matrix(batch.column(0).slice(at, _BLOCK))
                # A dimension that is always 1 adds the sums and the number of rows.
                total = total + scatter(np.column_stack([x, np.ones(len(x), np.int64)]))
        if isinstance(total, np.ndarray):
            i, j = np.triu_indices(len(total))
            sums = pa.array([Decimal(int(v)) for v in total[i, j]], pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), sums], names=["i", "j", "v"])

    found = distinct.mapInArrow(run, "i int, j int, v decimal(38,0)").groupBy("i", "j").agg(F.sum("v").alias("v")).collect()
    if not found:
        return None
    size = max(r.i for r in found)
    sums = np.zeros((size + 1, size + 1), object)
    for i, j, v in found:
        sums[i, j] = sums[j, i] = int(v)
    n, by_dimension = sums[size, size], sums[:size, size]
    centred = n * sums[:size, :size] - np.outer(by_dimension, by_dimension)
    covariance = np.array([[v / (n * n) for v in row] for row in centred], float)
    variances, axes = np.linalg.eigh(covariance)
    total = float(np.trace(covariance))
    kept = [k for k in np.argsort(-variances, kind="stable") if variances[k] > _LEAST_SHARE * total]
    if not kept:
        return None
    axes, variances = axes[:, kept], variances[kept]
    scaled = axes / np.sqrt(variances)
    error = float(np.abs(scaled.T @ covariance @ scaled - np.eye(len(kept))).max())
    return Whitening(n, [int(s) for s in by_dimension], axes, variances, total, error)


def whiten(rows: DataFrame, id: str, vector: str, components: int = 4) -> DataFrame:
    """``(id, component, n, deviation, whitened, explained, identity_error)``: for every usable row
    (see ``usable``) its first ``components`` whitened coordinates, or as many as vary.

    ``n`` distinct vectors were fitted. ``deviation`` is the exact sum over dimensions of
    ``(n * x - sum)**2``, null where it passes 64 bits. ``explained`` is the component's share of
    all variance. Repeated rows and ids come back as often as they came; if no vector differs
    from the others there are no components and so no rows.
    """
    measures = {"component": T.IntegerType(), "n": T.LongType(), "deviation": T.LongType(),
                "whitened": T.DoubleType(), "explained": T.DoubleType(), "identity_error": T.DoubleType()}
    schema = T.StructType([rows.schema[id], *(T.StructField(name, kind) for name, kind in measures.items())])
    rows = usable(rows, vector)
    model = fit(rows, vector)
    if model is None:
        return rows.sparkSession.createDataFrame([], schema)
    count = min(components, len(model.variances))
    project = (model.axes / np.sqrt(model.variances))[:, :count]
    share = model.variances[:count] / model.total_variance
    limit = (1 << 63) - 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch.column(1))
            widest = model.rows * (int(np.abs(x).max()) + 1) + max(map(abs, model.sums))
            exact = np.int64 if widest**2 * x.shape[1] <= limit else object
            away = x.astype(exact) * model.rows - np.array(model.sums, exact)
            deviation = (away * away).sum(axis=1)
            if exact is object:
                deviation = [d if d <= limit else None for d in deviation]
            whitened = (away.astype(float) / model.rows) @ project
            rows_out = np.repeat(np.arange(len(x)), count)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(rows_out)),
                pa.array(np.tile(np.arange(1, count + 1), len(x)), pa.int32()),
                pa.array(np.full(len(rows_out), model.rows), pa.int64()),
                pa.array(deviation, pa.int64()).take(pa.array(rows_out)),
                pa.array(whitened.ravel()),
                pa.array(np.tile(share, len(x))),
                pa.array(np.full(len(rows_out), model.identity_error)),
            ], names=schema.names)

    return rows.select(id, whole_numbers(F.col(vector)).alias("x")).mapInArrow(run, schema)
