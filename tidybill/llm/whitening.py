"""Whitens embeddings on the principal components of their exact integer scatter."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidybill.llm.exact_spectrum import principal_axes
from tidybill.session import checkpoint_root

#: Vectors multiplied at once; with entries below EXACT their products are exact in doubles.
BLOCK, EXACT = 4096, 2**20
WHITENED = "component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"


def _vectors(column: pa.ListArray) -> Iterator[np.ndarray]:
    """The vectors of a column by length, in blocks."""
    values, sizes = column.flatten().to_numpy(), np.diff(column.offsets.to_numpy())
    starts = np.cumsum(sizes) - sizes
    for size in np.unique(sizes).tolist():
        rows = starts[sizes == size]
        for i in range(0, len(rows), BLOCK):
            yield values[rows[i:i + BLOCK, None] + np.arange(size)]


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts, sums and products of one task's vectors, in limbs of 32 bits whose sums fit in a long."""
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for x in _vectors(batch["x"]):
            x = np.c_[np.ones(len(x), np.int64), x]
            fits = np.abs(x.astype(float)).max() < EXACT
            block = x.astype(float) if fits else x.astype(object)
            product = block.T @ block
            size = x.shape[1] - 1
            totals[size] = totals.get(size, 0) + (product.astype(np.int64) if fits else product).astype(object)
    for size, total in totals.items():
        rest, limb = total[np.triu_indices(size + 1)], 0
        while rest.any():
            low = rest & 0xFFFFFFFF
            last = rest == (low ^ 0x80000000) - 0x80000000
            low = np.where(last, rest, low)
            yield pa.record_batch({"size": np.full(len(low), size, np.int32), "cell": np.arange(len(low), dtype=np.int32),
                                   "limb": np.full(len(low), limb, np.int32), "value": low.astype(np.int64)})
            rest, limb = np.where(last, 0, rest >> 32), limb + 1


def _scatter(vectors: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """Number, sums and products of the vectors of the most frequent length (of equals the longest), as Python integers."""
    sums = vectors.mapInArrow(_cells, "size int, cell int, limb int, value bigint").groupBy("size", "cell", "limb").agg(F.sum("value").alias("value")).checkpoint()
    counts = sums.where("cell = 0").collect()
    if not counts:
        return 0, np.zeros(0, object), np.zeros((0, 0), object)
    number: dict[int, int] = {}
    for r in counts:
        number[r["size"]] = number.get(r["size"], 0) + (r["value"] << 32 * r["limb"])
    size = max(number, key=lambda s: (number[s], s))
    # One row for each pair of dimensions and limb, whatever the number of vectors.
    upper = np.zeros((size + 1) * (size + 2) // 2, object)
    for r in sums.where(F.col("size") == size).collect():
        upper[r["cell"]] += r["value"] << 32 * r["limb"]
    whole = np.zeros((size + 1, size + 1), object)
    whole[np.triu_indices(size + 1)] = upper
    whole = np.triu(whole) + np.triu(whole, 1).T
    return int(whole[0, 0]), whole[0, 1:], whole[1:, 1:]


def whiten(rows: DataFrame, components: int = 16, scale: int = 64, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``rows``' id and, for each principal component of positive variance up to ``components``, the whitened coordinate.

    Entries are rounded down to multiples of 1 / ``scale``, which makes the scatter of the vectors exact. Mean and covariance are those of the
    distinct vectors, so copies do not weigh more. Columns: the id, ``component`` from 1 by falling variance, ``n`` distinct vectors,
    ``deviation`` (sum over dimensions of (n x - sum)^2 in steps of 1 / ``scale``; null if beyond a long), ``whitened``,
    ``explained`` share of the variance, and ``identity_error``, the largest entry of the whitened covariance minus the identity.

    Rows whose vector is null, empty or has a null, infinite or NaN entry are left out, and so are vectors of another length than most.
    Repeated rows and null ids come out as they are; other columns are ignored. Vectors that are all equal have no components, and an empty table
    gives an empty one. Made for up to some hundred dimensions.
    """
    entry = lambda c: c.cast("double")
    good = F.forall(vector_col, lambda c: F.coalesce(F.abs(entry(c)) < float("inf"), F.lit(False))) & (F.size(vector_col) > 0)
    exact = rows.where(good).select(F.col(id_col).alias(id_col), F.transform(vector_col, lambda c: F.floor(entry(c) * scale)).alias("x"))
    checkpoint_root(rows.sparkSession)
    n, sums, products = _scatter(exact.select("x").distinct())
    scatter = n * products - np.outer(sums, sums)
    values, axes = principal_axes(scatter, components)
    scaled, trace = axes / np.sqrt(values), float(np.trace(scatter)) if n else 0.0
    count = len(values)
    error = float(np.abs(scaled.T @ scatter.astype(float) @ scaled - np.eye(count)).max()) if count else 0.0

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(np.diff(batch["x"].offsets.to_numpy()) == len(sums)))
            for start in range(0, len(batch) if count else 0, BLOCK):
                part = batch.slice(start, BLOCK)
                x = part["x"].flatten().to_numpy().reshape(-1, len(sums))
                small = n * max(1.0, float(np.abs(x.astype(float)).max())) < 2**62 and max(map(abs, sums)) < 2**62
                centred = n * x - sums.astype(np.int64) if small else n * x.astype(object) - sums
                fits = np.abs(centred.astype(float)).max() < 2**31 / len(sums) ** 0.5
                deviation = (centred ** 2 if fits else centred.astype(object) ** 2).sum(axis=1).tolist()
                rows_, each = len(part), np.repeat(np.arange(len(part)), count)
                yield pa.record_batch({
                    id_col: part[id_col].take(pa.array(each)), "component": np.tile(np.arange(1, count + 1, dtype=np.int32), rows_), "n": np.full(len(each), n),
                    "deviation": pa.array([d if d < 2**63 else None for d in deviation], pa.int64()).take(pa.array(each)),
                    "whitened": (centred.astype(float) @ scaled).ravel(), "explained": np.tile(values / trace, rows_), "identity_error": np.full(len(each), error)})

    kind = rows.schema[id_col].dataType.simpleString()
    return exact.mapInArrow(project, f"`{id_col}` {kind}, {WHITENED}")
