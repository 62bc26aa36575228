"""Whiten embeddings: rotate them onto their principal components and scale
each to unit variance.

Three passes over the vectors gather their sums, their covariance and, as a
check, the covariance of the whitened values; a fourth writes these. A pass
leaves one matrix per task, whose rows are added up in Spark, so the driver
only ever sees one matrix of the vectors' width.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plazas.llm.spectral import leading_eigenvectors
from plazas.sources.tables import TableFolder

SCALE, SHIFT = 64, 1_000_000
# Vectors taken at once.
ROWS = 4096
WHITENED = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
            "identity_error double")


def usable(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` of rows whose vector is there and holds
    finite numbers only."""
    broken = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return embeddings.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).filter(
        F.col("embedding").isNotNull() & ~F.exists("embedding", broken))


def whole_numbers(vectors: pa.Array) -> np.ndarray:
    """Each entry in steps of 1/64, shifted to be positive; a row per vector."""
    flat = pc.list_flatten(vectors).to_numpy()
    return (np.floor(SCALE * flat).astype(np.int64) + SHIFT).reshape(len(vectors), -1)


def covariance(vectors: DataFrame, width: int, count: int, values: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Mean outer product of ``values`` (``width`` per vector, already centred)."""
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            for a in range(0, batch.num_rows, ROWS):
                own = values(whole_numbers(batch["embedding"].slice(a, ROWS)))
                total += own.T @ own
        yield from rows_of(total)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            np.add.at(total, batch["i"].to_numpy(), pc.list_flatten(batch["values"]).to_numpy().reshape(-1, width))
        yield from rows_of(total)

    def rows_of(matrix: np.ndarray) -> Iterator[pa.RecordBatch]:
        own = np.flatnonzero(matrix.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(own, pa.int32()), pa.array(list(matrix[own]), pa.list_(pa.float64()))],
                                         ["i", "values"])

    schema = "i int, values array<double>"
    rows = vectors.mapInArrow(products, schema).repartition("i").mapInArrow(add, schema).toArrow()
    found = np.zeros((width, width))
    if rows.num_rows:
        found[rows["i"].to_numpy()] = np.array(rows["values"].to_pylist())
    return found / count


@dataclass
class Whitening:
    """``count`` vectors with the exact ``sums`` of their whole numbers;
    ``rotation`` maps centred ones to components of unit variance, each of
    which explains a share of all variance."""

    count: int
    sums: np.ndarray
    rotation: np.ndarray
    explained: np.ndarray

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (self.count * x - self.sums) / self.count

    def deviation(self, x: np.ndarray) -> pa.Array:
        """Sums of squares of ``count * x - sums``, exact; NULL beyond 63 bits."""
        away = self.count * x - self.sums
        fits = np.square(away.astype(float)).sum(axis=1) < 2.0 ** 63 * (1 - 1e-9)
        return pa.array(np.square(np.where(fits[:, None], away, 0)).sum(axis=1), mask=~fits)


def fit_whitening(vectors: DataFrame, components: int) -> Whitening | None:
    """Learn from all ``vectors``; None if there are none. Components without
    any variance are left out, as nothing can scale them."""
    whole = F.transform("embedding", lambda x: F.floor(SCALE * x) + SHIFT)
    sums = (vectors.select(F.posexplode(whole).alias("i", "x")).groupBy("i")
            .agg(F.count("*").alias("n"), F.sum("x").alias("s")).orderBy("i").toArrow())
    if not sums.num_rows:
        return None
    counts = sums["n"].to_numpy()
    if counts.min() < counts.max():
        raise ValueError(f"embeddings differ in width: {counts.max()} have a first entry, {counts.min()} the last")
    fitted = Whitening(int(counts[0]), sums["s"].to_numpy(), np.zeros((0, 0)), np.zeros(0))
    spread = covariance(vectors, len(counts), fitted.count, fitted.centred)
    values, axes = leading_eigenvectors(spread, components)
    kept = values > 1e-12 * np.trace(spread)
    fitted.rotation = axes[:, kept] / np.sqrt(values[kept])
    fitted.explained = values[kept] / np.trace(spread)
    return fitted


def whiten(embeddings: DataFrame, components: int = 32) -> DataFrame:
    """One row per vector and component, from 1 by falling variance: ``vec_id``,
    ``component``, ``n`` (vectors learned from), ``deviation`` (exact squared
    distance from the mean, times ``n`` squared; NULL beyond 63 bits),
    ``whitened``, ``explained`` (the component's share of all variance) and
    ``identity_error`` (how far the covariance of all whitened values is from the
    identity).

    ``embeddings`` has ``vec_id`` and ``embedding``; rows whose vector is NULL or
    holds a NULL or non-finite entry are left out, repeated rows count and are
    returned each, other columns are ignored. Vectors of unequal width stop the
    job. Without any variance, or without vectors, there are no rows."""
    vectors = usable(embeddings)
    fitted = fit_whitening(vectors, components)
    if fitted is None or not len(fitted.explained):
        return embeddings.sparkSession.createDataFrame([], WHITENED)
    number = len(fitted.explained)
    white = covariance(vectors, number, fitted.count, lambda x: fitted.centred(x) @ fitted.rotation)
    error = float(np.abs(white - np.eye(number)).max())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, batch.num_rows, ROWS):
                part = batch.slice(a, ROWS)
                x, each = whole_numbers(part["embedding"]), np.repeat(np.arange(part.num_rows), number)
                yield pa.RecordBatch.from_arrays([
                    part["vec_id"].take(pa.array(each)), pa.array(np.tile(np.arange(1, number + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(len(each), fitted.count)), fitted.deviation(x).take(pa.array(each)),
                    pa.array((fitted.centred(x) @ fitted.rotation).ravel()), pa.array(np.tile(fitted.explained, len(x))),
                    pa.array(np.full(len(each), error))],
                    ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.mapInArrow(run, WHITENED)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings on their 32 leading components."""
    return whiten(TableFolder(spark, folder)["embeddings"])
