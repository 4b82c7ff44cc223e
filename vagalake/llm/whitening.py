"""PCA whitening of embeddings, with the covariance matrix derived from variances.

By the polarisation identity, ``2 cov(a, b) = var(a + b) - var(a) - var(b)``, so tasks only compute sums of squares:
for each centred dimension and for each pairwise sum of dimensions. Quantizing to integers makes these sums exact and
avoids the catastrophic cancellation of subtracting floating-point variances. Partial sums are merged in a shuffle,
and only one value per pair of dimensions is collected to the driver for the eigendecomposition.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vagalake.llm.corpus import read_table
from vagalake.llm.vectors import QuantizationGrid, is_finite
from vagalake.llm.workers import (
    Batches,
    map_batches,
    prepare_workers,
    sum_over_batches,
    to_lists,
    to_matrix,
)
from vagalake.sources.files import Folder

COMPONENTS = 32
COARSE_GRID = QuantizationGrid(scale=64, offset=1_000_000)
# Approximate number of values per block when summing squares, sized to fit in the CPU cache.
BLOCK_VALUES = 2**15
LIMB_BITS = 32
LIMB_SCHEMA = "place long, high long, low long"
MODEL_FILE = "whitening.json"


@dataclass(frozen=True)
class WhiteningModel:
    """A whitening transform fitted to ``count`` quantized vectors, with their exact per-dimension ``sums``.

    The columns of ``axes`` are unit eigenvectors of the covariance matrix, sorted by descending ``variances`` and
    signed so that the largest-magnitude entry is positive. ``total_variance`` is the trace of the covariance matrix.
    """

    grid: QuantizationGrid
    count: int
    sums: tuple[int, ...]
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> WhiteningModel:
        """Load a model written by :meth:`save`. The round trip is lossless."""
        payload = json.loads(Folder(spark, model_dir).read_text(MODEL_FILE))
        sums = tuple(payload["sums"])
        variances = np.array(payload["variances"])
        axes = np.array(payload["axes"]).reshape(len(sums), len(variances))
        return cls(
            QuantizationGrid(**payload["grid"]),
            payload["count"],
            sums,
            axes,
            variances,
            payload["total_variance"],
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the model so that new vectors and search queries can be projected into the same space."""
        Folder(spark, model_dir).write_text(
            MODEL_FILE, json.dumps(asdict(self), default=np.ndarray.tolist)
        )

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def apply(self, vectors: pa.Array) -> np.ndarray:
        """Whiten the vectors. The mean is subtracted in two steps to avoid losing precision with a large offset."""
        mean_floor, remainder = _mean_with_remainder(self.sums, self.count)
        centred = (
            self.grid.matrix(vectors, len(self.sums)) - mean_floor
        ) - remainder / max(self.count, 1)
        # Fix the memory layout: it determines the product's summation order, and hence its floating-point rounding.
        return centred @ np.asfortranarray(self.axes / np.sqrt(self.variances))


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Project each finite embedding onto the top 32 principal components, scaled to unit variance."""
    embeddings_df = read_table(spark, source_dir, "embeddings")
    model = fit_whitening(embeddings_df, COARSE_GRID)
    position = F.col("place")
    exploded = F.posexplode("whitened").alias("place", "whitened")
    whitened_df = whiten(embeddings_df, model).select(
        "vec_id", _scaled_squared_distance(model).alias("deviation"), "whitened"
    )
    return whitened_df.select("vec_id", "deviation", exploded).select(
        "vec_id",
        (position + 1).alias("component"),
        F.lit(model.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.lit(model.explained.tolist())
        .cast("array<double>")[position]
        .alias("explained"),
        F.lit(identity_error(embeddings_df, model)).alias("identity_error"),
    )


def fit_whitening(
    embeddings_df: DataFrame,
    grid: QuantizationGrid = QuantizationGrid(),
    num_components: int = COMPONENTS,
) -> WhiteningModel:
    """Fit the top principal components of the finite vectors in the ``embedding`` column, in two passes.

    Vectors that are null or contain null, NaN or infinity are skipped. Shorter vectors are zero-padded to the maximum
    length. Rows are not deduplicated, and ids are ignored. Zero-variance directions can't be scaled to unit variance
    and are dropped, so rank-deficient input yields fewer components and an empty table yields none. Components with
    equal variance form an arbitrary orthogonal basis of their eigenspace.
    """
    count, sums, covariance = exact_covariance(embeddings_df, grid)
    variances, axes = np.linalg.eigh(covariance)
    tolerance = len(variances) * np.finfo(float).eps * variances.max(initial=0)
    top_indices = np.flatnonzero(variances > tolerance)[::-1][:num_components]
    axes = np.array(
        [axis * np.sign(axis[np.abs(axis).argmax()]) for axis in axes.T[top_indices]]
    )
    axes = axes.reshape(len(top_indices), len(sums)).T
    return WhiteningModel(
        grid, count, sums, axes, variances[top_indices], float(covariance.trace())
    )


def whiten(embeddings_df: DataFrame, model: WhiteningModel) -> DataFrame:
    """Return ``vec_id``, ``embedding`` and ``whitened`` (one value per component) for rows with a finite vector.

    Requires no shuffle. Null and duplicate ids are preserved, and entries beyond the fitted dimensions are ignored.
    """

    def whiten_batch(vectors: pa.Array) -> pa.Array:
        return to_lists(model.apply(vectors))

    prepare_workers(embeddings_df.sparkSession)
    whitened = F.arrow_udf(whiten_batch, "array<double>")("embedding")
    return _filter_finite(embeddings_df).select(
        "vec_id", "embedding", whitened.alias("whitened")
    )


def identity_error(embeddings_df: DataFrame, model: WhiteningModel) -> float:
    """Return the maximum absolute difference between the whitened covariance and the identity, or 0 for no vectors."""
    num_components = len(model.variances)

    def compute_moments(batch: pa.RecordBatch) -> np.ndarray:
        augmented = np.column_stack(
            [to_matrix(batch["whitened"], num_components), np.ones(len(batch))]
        )
        return augmented.T @ augmented

    sums = sum_over_batches(
        whiten(embeddings_df, model).select("whitened"),
        compute_moments,
        (num_components + 1, num_components + 1),
    )
    if not sums[-1, -1]:
        return 0.0
    means = sums / sums[-1, -1]
    covariance = means[:-1, :-1] - np.outer(means[-1, :-1], means[-1, :-1])
    return float(np.abs(covariance - np.eye(num_components)).max(initial=0))


def exact_covariance(
    embeddings_df: DataFrame, grid: QuantizationGrid
) -> tuple[int, tuple[int, ...], np.ndarray]:
    """Return the count, per-dimension sums and population covariance of the quantized finite vectors.

    Each entry is computed as an exact fraction and rounded once. Values are centred on the floor of their mean before
    squaring, and the remainder is corrected for in integer arithmetic.
    """
    vectors_df = _filter_finite(embeddings_df).select("embedding")
    count, *shifted_sums = _exact_sums(
        vectors_df, partial(_task_sums, grid)
    ).tolist() or [0]
    sums = tuple(total + count * grid.offset for total in shifted_sums)
    num_dims = len(shifted_sums)
    if not num_dims:
        return count, (), np.zeros((0, 0))
    mean_floor, remainder = _mean_with_remainder(sums, count)
    i, j = np.triu_indices(num_dims)
    sums_of_squares = _exact_sums(
        vectors_df, partial(_task_sums_of_squares, grid, mean_floor)
    )

    # These variances are all scaled by count**2. Diagonal entries hold var(a), not var(a + a).
    is_diagonal = i == j
    remainder = remainder.astype(object)
    pair_variances = (
        count * sums_of_squares
        - np.where(is_diagonal, remainder[i], remainder[i] + remainder[j]) ** 2
    )
    dim_variances = pair_variances[is_diagonal]
    twice_covariance = np.where(
        is_diagonal,
        2 * pair_variances,
        pair_variances - dim_variances[i] - dim_variances[j],
    )
    covariance = np.zeros((num_dims, num_dims))
    covariance[i, j] = covariance[j, i] = twice_covariance / (2 * count**2)
    return count, sums, covariance


def _filter_finite(embeddings_df: DataFrame) -> DataFrame:
    return embeddings_df.filter(is_finite(F.col("embedding")))


def _mean_with_remainder(
    sums: tuple[int, ...], count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean of each dimension as an integer quotient and remainder."""
    return tuple(
        np.array([divmod(total, count) for total in sums], np.int64).reshape(-1, 2).T
    )


def _scaled_squared_distance(model: WhiteningModel) -> Column:
    """Return a vector's squared distance from the mean, scaled by ``count**2``, or null if it overflows a long."""

    def squared_deviation(total: Column, dim: Column) -> Column:
        value = F.coalesce(F.get("embedding", dim).cast("double"), F.lit(0.0))
        quantized = F.floor(value * model.grid.scale) + model.grid.offset
        deviation = F.try_subtract(F.try_multiply(quantized, F.lit(model.count)), total)
        return F.try_multiply(deviation, deviation)

    sums = F.lit([str(total) for total in model.sums]).try_cast("array<long>")
    return F.aggregate(
        F.transform(sums, squared_deviation),
        F.lit(0).cast("long"),
        lambda acc, x: F.try_add(acc, x),
    )


class _ExactAccumulator:
    """Element-wise int64 accumulator that avoids overflow by summing the high and low 32-bit limbs separately.

    It grows to the length of the longest array added.
    """

    def __init__(self) -> None:
        self.high = np.zeros(0, np.int64)
        self.low = np.zeros(0, np.int64)

    def add(self, values: np.ndarray) -> None:
        if (padding := len(values) - len(self.low)) > 0:
            self.high, self.low = np.pad(self.high, (0, padding)), np.pad(
                self.low, (0, padding)
            )
        self.high[: len(values)] += values >> LIMB_BITS
        self.low[: len(values)] += values & (2**LIMB_BITS - 1)

    def as_batch(self) -> pa.RecordBatch:
        return pa.record_batch(
            [np.arange(len(self.low)), self.high, self.low], ["place", "high", "low"]
        )


def _exact_sums(vectors_df: DataFrame, partition_fn: partial) -> np.ndarray:
    """Merge the partial sums from all partitions into arbitrary-precision Python integers."""
    limb_sums = (F.sum(F.col(name).cast("decimal(28,0)")) for name in ("high", "low"))
    table = (
        map_batches(vectors_df, partition_fn, LIMB_SCHEMA)
        .groupBy("place")
        .agg(*limb_sums)
        .toArrow()
    )
    sums = np.zeros(len(table), object)
    for index, high, low in zip(*(column.to_pylist() for column in table.columns)):
        sums[index] = (int(high) << LIMB_BITS) + int(low)
    return sums


def _task_sums(grid: QuantizationGrid, batches: Batches) -> Batches:
    """Yield the vector count followed by per-dimension sums, excluding the grid offset so missing entries add 0."""
    accumulator = _ExactAccumulator()
    for batch in batches:
        num_dims = pc.max(pc.list_value_length(batch["embedding"])).as_py() or 0
        accumulator.add(
            np.append(
                len(batch),
                (grid.matrix(batch["embedding"], num_dims) - grid.offset).sum(axis=0),
            )
        )
    yield accumulator.as_batch()


def _task_sums_of_squares(
    grid: QuantizationGrid, centre: np.ndarray, batches: Batches
) -> Batches:
    """Yield the sums of squares of each dimension and each pairwise sum, as a row-major upper triangle."""
    num_dims = len(centre)
    accumulator = _ExactAccumulator()
    for batch in batches:
        centred = (grid.matrix(batch["embedding"], num_dims) - centre).T.copy()
        max_square = (2 * int(np.abs(centred).max(initial=1))) ** 2
        rows_per_block = max(min(BLOCK_VALUES // num_dims, 2**62 // max_square), 1)
        for start in range(0, len(batch), rows_per_block):
            block = centred[:, start : start + rows_per_block]
            sums_of_squares = []
            for dim in range(num_dims):
                pair_sums = block[dim:] + block[dim]
                pair_sums[0] = block[dim]
                sums_of_squares.append(np.einsum("pr,pr->p", pair_sums, pair_sums))
            accumulator.add(np.concatenate(sums_of_squares))
    yield accumulator.as_batch()
