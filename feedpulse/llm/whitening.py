"""Whitened embeddings: components without correlation, each with variance one.

Entries are rounded down to whole steps first, which makes equal vectors easy to find.
Each distinct vector is whitened once, however many rows hold it, and enters the fit once
(or as often as it occurs). The covariance is summed in numpy from centred blocks; only
sums for each pair of dimensions reach Spark's driver.

Rows whose vector is null, empty or holds a null, NaN or infinite entry are left out. Repeated rows
stay repeated. All other vectors must have one length, else a ``ValueError`` says so. A
component along which the vectors don't differ has the variance 0 and whitened values of
null. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.llm.tables import join_uneven, map_rows, stored

#: Steps for each unit of an entry.
STEPS = 256
#: Vectors held by more than this share of all rows are spread over several tasks.
HEAVY_SHARE = 0.001


@dataclass(frozen=True)
class Whitening:
    """A fit: what a vector of steps is centred by, and the components it is projected on."""

    weight: int
    totals: list[int]
    axes: np.ndarray
    variances: np.ndarray
    trace: float

    def centred(self, steps: np.ndarray) -> np.ndarray:
        """Vectors minus the mean; whole steps go first, so large offsets cost no digits."""
        near = [round(total / self.weight) for total in self.totals]
        rest = [(total - self.weight * whole) / self.weight for total, whole in zip(self.totals, near)]
        return (steps - np.array(near, np.int64)).astype(float) - rest

    def whiten(self, steps: np.ndarray) -> np.ndarray:
        """Coordinates along the components; NaN where the vectors don't differ."""
        scale = np.where(self.variances > 0, np.sqrt(self.variances), np.nan)
        return self.centred(steps) @ self.axes / scale

    def deviations(self, steps: np.ndarray) -> pa.Array:
        """Squared distance from the mean times weight**2, exactly; null beyond 64 bits."""
        size = np.square(self.centred(steps) * self.weight).sum(axis=1)
        totals = np.array([total % (1 << 64) for total in self.totals], np.uint64)
        apart = steps.astype(np.uint64) * np.uint64(self.weight) - totals
        return pa.array(np.square(apart).sum(axis=1).astype(np.int64), mask=size >= 2.0**63)


def in_steps(vector: str, steps: int = STEPS) -> Column:
    """Entries as whole steps, rounded down; null if there are none or one is no finite number."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(finite & (F.size(vector) > 0), F.transform(vector, lambda c: F.floor(c.cast("double") * steps)))


def vectors_of(column: pa.Array) -> np.ndarray:
    """An Arrow column of lists of one length as a matrix."""
    return column.flatten().to_numpy().reshape(len(column), -1)


def summed(rows: DataFrame, cells: Callable[[np.ndarray, np.ndarray], np.ndarray], kind: str) -> list:
    """Sum over all batches of ``cells(vectors, weights)``, an array of numbers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                part = cells(vectors_of(batch.column("steps")), batch.column("weight").to_numpy())
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(total)], ["cell", "part"])

    parts = rows.select("steps", "weight").mapInArrow(run, f"cell int, part {kind}")
    return [row.total for row in parts.groupBy("cell").agg(F.sum("part").alias("total")).orderBy("cell").collect()]


def fit_whitening(distinct: DataFrame, components: int) -> Whitening | None:
    """Fit on a table of distinct ``steps``, each with a ``weight``; None if it is empty."""
    about = distinct.agg(
        F.sum("weight").alias("weight"), F.min(F.size("steps")).alias("low"), F.max(F.size("steps")).alias("size")
    ).first()
    if not about.weight:
        return None
    if about.low != about.size:
        raise ValueError(f"vectors have between {about.low} and {about.size} entries")

    def halves(steps: np.ndarray, weights: np.ndarray) -> np.ndarray:
        split = np.hstack([steps >> 31, steps & ((1 << 31) - 1)])  # their sums fit 64 bits
        return (split * weights[:, None]).sum(axis=0)

    high_low = summed(distinct, halves, "long")
    totals = [(high << 31) + low for high, low in zip(high_low[: about.size], high_low[about.size :])]
    centre = Whitening(about.weight, totals, np.zeros((about.size, 0)), np.zeros(0), 0.0)
    above = np.triu_indices(about.size)

    def products(steps: np.ndarray, weights: np.ndarray) -> np.ndarray:
        apart = centre.centred(steps)
        return (apart.T @ (apart * weights[:, None]))[above]

    covariance = np.zeros((about.size, about.size))
    covariance[above] = np.array(summed(distinct, products, "double")) / about.weight
    covariance = covariance + np.triu(covariance, 1).T
    variances, axes = np.linalg.eigh(covariance)
    variances, axes = variances[::-1][:components], axes[:, ::-1][:, :components]
    noise = np.finfo(float).eps * about.size * max(variances[0], 0)
    return Whitening(about.weight, totals, axes, np.where(variances > noise, variances, 0), float(np.trace(covariance)))


def whiten_vectors(
    rows: DataFrame, vector: str, key: str, components: int = 4, steps: int = STEPS, by_count: bool = False
) -> tuple[DataFrame, DataFrame, Whitening | None]:
    """Whiten the column ``vector``; returns rows, the table of distinct vectors, and the fit.

    Rows keep their columns but ``vector`` and get ``whitened`` (array of doubles) and
    ``deviation``; columns of these names are replaced. ``key`` is a column that tells rows
    apart: copies of a frequent vector are spread by it. With ``by_count`` a vector counts
    in the fit as often as it occurs.
    """
    made = {"steps", "whitened", "deviation", "vector_key", vector.lower()}
    kept = [name for name in rows.columns if name.lower() not in made]
    points = rows.select(*kept, in_steps(vector, steps).alias("steps")).where("steps IS NOT NULL")
    weight = F.count("*") if by_count else F.lit(1).cast("long")
    distinct = stored(points.groupBy("steps").agg(F.count("*").alias("rows"), weight.alias("weight")))
    fit = fit_whitening(distinct, components)

    def whiten(batch: pa.RecordBatch) -> Iterator[list]:
        found = vectors_of(batch.column("steps")) if fit else np.zeros((len(batch), 0), np.int64)
        white = fit.whiten(found) if fit else found.astype(float)
        values = pa.array(white.reshape(-1), from_pandas=True)
        bounds = pa.array(np.arange(len(batch) + 1) * white.shape[1], pa.int32())
        exact = fit.deviations(found) if fit else pa.array([0] * len(batch), pa.int64())
        yield [pa.ListArray.from_arrays(bounds, values), exact]

    vector_key = F.md5(F.array_join("steps", ","))
    named = distinct.withColumn("vector_key", vector_key)
    white = stored(map_rows(named, whiten, "whitened array<double>, deviation long", reads=["steps"]))
    total = white.agg(F.sum("rows")).first()[0] or 0
    wanted = white.select("vector_key", "whitened", "deviation", (F.col("rows") > total * HEAVY_SHARE).alias("heavy"))
    narrow = points.withColumn("vector_key", vector_key).drop("steps")
    return join_uneven(narrow, wanted, "vector_key", "heavy", key).drop("vector_key"), white, fit


def identity_error(white: DataFrame, components: int) -> float:
    """Largest difference between the covariance of whitened vectors and the identity."""
    axes = [F.col("whitened")[k] for k in range(components)]
    weight = F.sum("weight")
    means = white.agg(weight, *[F.sum(axis * F.col("weight")) / weight for axis in axes]).first()[1:]
    apart = [axis - mean for axis, mean in zip(axes, means)]
    pairs = [(i, j) for i in range(components) for j in range(i + 1)]
    found = white.agg(weight, *[F.sum(apart[i] * apart[j] * F.col("weight")) / weight for i, j in pairs]).first()[1:]
    return max((abs(value - (i == j)) for value, (i, j) in zip(found, pairs)), default=0.0)


def whitened_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The first four whitened components of every embedding, one row for each.

    ``explained`` is a component's share of the variance of all dimensions.
    """
    rows = spark.read.parquet(f"{tables}/embeddings.parquet").select("vec_id", "embedding")
    whitened, white, fit = whiten_vectors(rows, "embedding", "vec_id")
    variances = fit.variances if fit else np.zeros(0)
    shares = [float(e / fit.trace) if fit.trace else 0.0 for e in variances]
    return whitened.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "value")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(fit.weight if fit else 0).cast("long").alias("n"),
        "deviation",
        F.col("value").alias("whitened"),
        F.get(F.lit(shares).cast("array<double>"), "at").alias("explained"),
        F.lit(identity_error(white, int((variances > 0).sum()))).alias("identity_error"),
    )
