"""An exact Hamming-distance self-join of 64-bit fingerprints using the generalised pigeonhole principle.

Split the bits into m partitions and give each a threshold of -1 or more. If the thresholds sum to
``distance - m + 1``, two fingerprints within the distance are within the threshold in at least one partition
(Qin et al., "GPH: Similarity Search in Hamming Space", 2018). Every such choice finds all matching pairs, so the
partitions and thresholds are chosen to minimise the estimated cost on the input fingerprints.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vagalake.llm.buckets import map_buckets, split_oversized_buckets
from vagalake.llm.workers import Batches, sum_over_batches

BITS = 64
HISTOGRAM_BITS = 8
# Shuffling one probe takes about as long as verifying this many candidates.
PROBE_COST = 100
MAX_BUCKET = 1024


@dataclass(frozen=True)
class Partition:
    """A set of bit positions and how many may differ in a candidate. A threshold of -1 disables probing."""

    bits: tuple[int, ...]
    threshold: int


def hamming_links(
    fingerprints: DataFrame,
    partitions: Sequence[Partition],
    distance: int,
    max_bucket_size: int = MAX_BUCKET,
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connected components as all pairs within ``distance``.

    Each distinct ``fingerprint`` is indexed under its own value in every partition and probes the values within the
    threshold. A bucket with more than ``max_bucket_size`` entries is split by applying the pigeonhole principle again
    to the bits that vary within it. Tasks verify their buckets and return a spanning forest instead of every pair.
    """
    entries = fingerprints.select("fingerprint", F.inline(_probes(partitions)))
    index_key = F.col("fingerprint").bitwiseAND(F.col("mask"))
    probe_key = index_key.bitwiseXOR(F.col("flips"))
    # Matches are symmetric, so only the fingerprint with the greater key needs to probe.
    entries = entries.filter(probe_key <= index_key).select(
        F.xxhash64("mask", probe_key).alias("bucket"),
        "fingerprint",
        (F.col("flips") != 0).alias("is_probe"),
    )
    entries = split_oversized_buckets(
        entries,
        max(max_bucket_size, 2**distance),
        _split_bucket,
        [_varying_masks(distance + 1)],
    )
    return map_buckets(
        entries, partial(_verified_links, distance=distance), "a long, b long"
    )


def plan_partitions(fingerprints: DataFrame, distance: int) -> list[Partition]:
    """Choose the partitions and thresholds with the lowest estimated cost, in two passes over the distinct fingerprints.

    Small inputs get many narrow partitions and exact probes. Large inputs get fewer, wider partitions, where the
    extra probes are offset by far fewer false-positive candidates.
    """
    moments = sum_over_batches(fingerprints, _bit_moments, (BITS + 1, BITS + 1))
    count = moments[BITS, BITS]
    correlation = _correlation(moments)
    layouts = [
        group_correlated_bits(correlation, num_groups)
        for num_groups in range(1, distance + 2)
    ]
    pieces = sorted(
        {piece for layout in layouts for bits in layout for piece in _chunk_bits(bits)}
    )
    histograms = sum_over_batches(
        fingerprints,
        partial(_histograms, pieces=pieces),
        (len(pieces), 2**HISTOGRAM_BITS),
    )
    distributions = {
        piece: _distance_distribution(histogram)
        for piece, histogram in zip(pieces, histograms)
    }

    def estimate_costs(bits: tuple[int, ...]) -> np.ndarray:
        """Estimate the per-fingerprint cost of each threshold from 0 up, assuming independent bit chunks."""
        distance_probs = np.pad(
            reduce(np.convolve, (distributions[piece] for piece in _chunk_bits(bits))),
            (0, distance),
        )
        probes = np.array(
            [math.comb(len(bits), flips) for flips in range(distance + 1)], float
        )
        return np.cumsum(PROBE_COST * probes + count * distance_probs[: distance + 1])

    plans = [
        (
            *allocate_thresholds([estimate_costs(bits) for bits in layout], distance),
            layout,
        )
        for layout in layouts
    ]
    _, thresholds, layout = min(plans)
    return [Partition(bits, threshold) for bits, threshold in zip(layout, thresholds)]


def group_correlated_bits(
    correlation: np.ndarray, num_groups: int
) -> list[tuple[int, ...]]:
    """Build groups of nearly equal width by greedily adding the unassigned bit most correlated with each group."""
    abs_correlation = np.abs(correlation) * (1 - np.eye(BITS))
    unassigned, groups = list(range(BITS)), []
    for remaining_groups in range(num_groups, 0, -1):
        group: list[int] = []
        for _ in range(len(unassigned) // remaining_groups):
            group.append(
                unassigned.pop(
                    abs_correlation[np.ix_(unassigned, group or unassigned)]
                    .sum(axis=1)
                    .argmax()
                )
            )
        groups.append(tuple(group))
    return groups


def allocate_thresholds(
    costs: Sequence[Sequence[float]], distance: int
) -> tuple[float, tuple[int, ...]]:
    """Return the minimum total cost and its thresholds, given the cost ``costs[i][t]`` of threshold t in partition i.

    A threshold t consumes t + 1 units from a budget of ``distance + 1``. After each partition, the dynamic
    programming table holds the cheapest allocation for each number of units used.
    """
    best: dict[int, tuple[float, tuple[int, ...]]] = {0: (0.0, ())}
    for partition_costs in costs:
        cost_by_units = [0.0, *partition_costs]
        best = {
            units: min(
                (total + cost_by_units[units - used], (*thresholds, units - used - 1))
                for used, (total, thresholds) in best.items()
                if used <= units
            )
            for units in range(distance + 2)
        }
    return best[distance + 1]


def _bit_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return (batch["fingerprint"].to_numpy()[:, None] >> np.arange(BITS)) & 1


def _bit_moments(batch: pa.RecordBatch) -> np.ndarray:
    with_ones = np.column_stack([_bit_matrix(batch), np.ones(len(batch))])
    return with_ones.T @ with_ones


def _correlation(moments: np.ndarray) -> np.ndarray:
    means = moments / max(moments[BITS, BITS], 1)
    covariance = means[:BITS, :BITS] - np.outer(means[BITS, :BITS], means[BITS, :BITS])
    stddev = np.sqrt(np.maximum(covariance.diagonal(), 1e-12))
    return covariance / np.outer(stddev, stddev)


def _chunk_bits(bits: tuple[int, ...]) -> list[tuple[int, ...]]:
    return [
        bits[start : start + HISTOGRAM_BITS]
        for start in range(0, len(bits), HISTOGRAM_BITS)
    ]


def _histograms(batch: pa.RecordBatch, pieces: Sequence[tuple[int, ...]]) -> np.ndarray:
    bits = _bit_matrix(batch)
    values = (bits[:, piece] @ (1 << np.arange(len(piece))) for piece in pieces)
    return np.array(
        [np.bincount(value, minlength=2**HISTOGRAM_BITS) for value in values]
    )


def _distance_distribution(histogram: np.ndarray) -> np.ndarray:
    """Return the fraction of all fingerprint pairs at each Hamming distance (0, 1, ...) within a bit chunk."""
    values = np.arange(len(histogram))
    probs = histogram / max(histogram.sum(), 1)
    return np.bincount(
        np.bitwise_count(values[:, None] ^ values).ravel(),
        np.outer(probs, probs).ravel(),
    )


def _mask(bits: Sequence[int]) -> int:
    return sum(-(1 << bit) if bit == BITS - 1 else 1 << bit for bit in bits)


def _probes(partitions: Sequence[Partition]) -> Column:
    probes = (
        f"named_struct('mask', {_mask(partition.bits)}L, 'flips', {_mask(flipped_bits)}L)"
        for partition in partitions
        for flips in range(partition.threshold + 1)
        for flipped_bits in combinations(partition.bits, flips)
    )
    return F.expr(f"array({', '.join(probes)})")


def _varying_masks(num_masks: int) -> Column:
    """Distribute the bits that vary within a bucket round-robin across ``num_masks`` masks."""
    varying_mask = F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))
    single_bits = F.array(*(F.lit(_mask([bit])).cast("long") for bit in range(BITS)))
    varying_bits = F.filter(single_bits, lambda bit: varying_mask.bitwiseAND(bit) != 0)

    def build_mask(mask_index: int) -> Column:
        assigned_bits = F.filter(varying_bits, lambda _, i: i % num_masks == mask_index)
        return F.aggregate(
            assigned_bits, F.lit(0).cast("long"), lambda mask, bit: mask.bitwiseOR(bit)
        )

    return F.array(*map(build_mask, range(num_masks))).alias("masks")


def _split_bucket(entries: DataFrame, _depth: int) -> DataFrame:
    sub_bucket = F.xxhash64(
        "bucket", "mask", F.col("fingerprint").bitwiseAND(F.col("mask"))
    )
    return entries.withColumn("mask", F.explode("masks")).select(
        sub_bucket.alias("bucket"), "fingerprint", "is_probe"
    )


def _verified_links(entries: pa.RecordBatch, distance: int) -> Batches:
    entries = entries.sort_by([("bucket", "ascending"), ("is_probe", "ascending")])
    buckets = entries["bucket"].to_numpy()
    fingerprints = entries["fingerprint"].to_numpy()
    nodes, node_ids = np.unique(fingerprints, return_inverse=True)
    unsigned = fingerprints.view(np.uint64)
    roots = np.arange(len(nodes))
    bucket_ends = np.searchsorted(buckets, buckets, "right")
    indexed_rows = np.flatnonzero(~entries["is_probe"].to_numpy(zero_copy_only=False))
    step = 1
    while len(
        indexed_rows := indexed_rows[indexed_rows + step < bucket_ends[indexed_rows]]
    ):
        matches = indexed_rows[
            np.bitwise_count(unsigned[indexed_rows] ^ unsigned[indexed_rows + step])
            <= distance
        ]
        _union_roots(roots, node_ids[matches], node_ids[matches + step])
        step += 1
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    yield pa.record_batch([nodes[non_roots], nodes[roots[non_roots]]], ["a", "b"])


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the union-find trees of each pair of nodes, compressing paths so every node points at its root."""
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]
