"""Scalable spectral clustering of items by basket co-occurrence (Ng, Jordan and Weiss, 2001).

Each basket of n items adds 1/n to the affinity of every pair in it, so very large baskets contribute little to any
one pair. The affinity matrix is never materialized: multiplying by it is a sum per basket followed by a sum per item.
Only matrices whose size depends on the number of groups are collected to the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vagalake.operators.affinities import make_affinity_multiplier
from vagalake.operators.joins import lookup_join
from vagalake.session import ScratchSpace, write_scratch

# Fraction of the typical degree added to every item's degree, so rare items can't get a high certainty score.
SMOOTHING = 0.1
# Shifts all eigenvalues up, so that the iteration does not converge to negative ones.
SHIFT = 0.1
ITERATIONS = 8
OVERSAMPLING_VECTORS = 12
CLUSTERS_PER_GROUP = 4


def spectral_groups(basket_items: DataFrame, num_groups: int, seed: int) -> DataFrame:
    """Assign every ``item`` that shares a ``basket`` with another item to one of at most ``num_groups`` groups.

    ``loyalty`` ranges from 0, when an item's affinity to its own ``group`` is no higher than chance, up to 1.
    ``certainty`` is the same score, discounted for rare items.
    """
    basket_items = basket_items.select("basket", "item").distinct()
    with_size = lookup_join(
        basket_items,
        basket_items.groupBy("basket").agg(F.count("*").alias("size")),
        ["basket"],
        "inner",
    )
    basket_items = write_scratch(with_size.filter(F.col("size") > 1), "baskets")
    items = basket_items.groupBy("item").agg(
        F.sum(1 - 1 / F.col("size")).alias("company"), F.count("*").alias("baskets")
    )
    typical_degree = items.agg(
        F.exp(F.sum(F.col("company") * F.log("company")) / F.sum("company"))
    ).first()[0]
    if typical_degree is None:
        return items.select(
            "item",
            F.lit(0).alias("group"),
            F.lit(0.0).alias("loyalty"),
            F.lit(0.0).alias("certainty"),
        )
    items = write_scratch(
        items.withColumn("degree", F.col("company") + SMOOTHING * typical_degree),
        "items",
    )
    embeddings = _spectral_embedding(basket_items, items, num_groups, seed)
    return _with_loyalty(
        basket_items,
        write_scratch(_cluster_points(embeddings, num_groups, seed), "groups"),
    )


def _spectral_embedding(
    basket_items: DataFrame, items: DataFrame, num_components: int, seed: int
) -> DataFrame:
    """Embed each item as a ``point`` by subspace iteration on the degree-normalized affinity matrix."""
    # A singleton basket per item cancels its self-affinity and adds the eigenvalue shift.
    self_weight = SHIFT * F.col("degree") - (F.col("baskets") - F.col("company"))
    with_item_stats = lookup_join(basket_items, items, ["item"], "inner")
    basket_edges = with_item_stats.select(
        "item", F.xxhash64("basket"), 1 / F.col("size") / F.col("degree")
    )
    self_edges = items.select(
        "item", F.xxhash64(F.lit("alone"), "item"), self_weight / F.col("degree")
    )
    edges = write_scratch(
        basket_edges.union(self_edges).toDF("item", "basket", "gain"), "links"
    )

    vector_columns = [f"x{i}" for i in range(num_components + OVERSAMPLING_VECTORS)]
    vectors = items.select(
        "item",
        *(
            (F.hash("item", F.lit(f"{seed}{name}")) / 2**31).alias(name)
            for name in vector_columns
        ),
    )
    with ScratchSpace() as scratch:
        multiply = make_affinity_multiplier(edges, vector_columns, scratch)
        for _ in range(ITERATIONS):
            previous_vectors, vectors = vectors, write_scratch(
                multiply(vectors), "vectors"
            )
    subspace = items.join(
        previous_vectors.select("item", F.array(*vector_columns).alias("before")),
        "item",
    )
    subspace = write_scratch(
        subspace.join(
            vectors.select("item", F.array(*vector_columns).alias("after")), "item"
        ),
        "subspace",
    )

    rotation, mean = _rayleigh_ritz_step(subspace, len(vector_columns), num_components)
    point = F.array(
        *(
            _dot_product(F.col("after"), axis) - float(mean @ axis)
            for axis in rotation.T
        )
    )
    return subspace.select(*items.columns, array_to_vector(point).alias("point"))


def _rayleigh_ritz_step(
    subspace: DataFrame, num_vectors: int, num_components: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the rotation onto the leading Ritz vectors and the degree-weighted mean of ``after``.

    ``before`` and ``after`` hold the vectors before and after one multiplication by the affinity matrix.
    """
    entries = subspace.select(
        "*", F.posexplode(F.array_append("before", 1.0)).alias("row", "value")
    )
    weighted = F.col("degree") * F.col("value")
    products = (
        F.sum(weighted * F.col(name)[i])
        for name in ("before", "after")
        for i in range(num_vectors)
    )
    sums = np.array(
        sorted(entries.groupBy("row").agg(F.sum("degree"), *products).collect())
    )
    gram, projected = np.split(sums[:num_vectors, 2:], 2, axis=1)
    eigenvalues, basis = np.linalg.eigh(gram)
    is_independent = eigenvalues > 1e-13 * eigenvalues[-1]
    basis = basis[:, is_independent] / np.sqrt(eigenvalues[is_independent])
    return (
        basis @ np.linalg.eigh(basis.T @ projected @ basis)[1][:, -num_components:],
        sums[num_vectors, 2 + num_vectors :] / sums[num_vectors, 1],
    )


def _dot_product(vector: Column, other: np.ndarray) -> Column:
    coefficients = F.from_json(F.lit(str(other.tolist())), "array<double>")
    return F.aggregate(
        F.zip_with(vector, coefficients, lambda a, b: a * b),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )


def _cluster_points(points: DataFrame, num_groups: int, seed: int) -> DataFrame:
    """Cluster the normalized points. Over-cluster with k-means and merge, so a poor initialization misses no group."""
    weighted = points.withColumn("weight", F.sqrt("company"))
    normalized = Normalizer(inputCol="point", outputCol="features").transform(weighted)
    model = KMeans(
        k=CLUSTERS_PER_GROUP * num_groups, seed=seed, weightCol="weight"
    ).fit(normalized)
    predictions = model.transform(normalized)
    weights = dict(predictions.groupBy("prediction").sum("weight").collect())
    centroids = np.array(model.clusterCenters())
    group_ids = _merge_clusters(
        centroids,
        np.array([weights.get(cluster, 1e-9) for cluster in range(len(centroids))]),
        num_groups,
    )
    return predictions.select(
        "item",
        "company",
        "degree",
        F.lit(group_ids)[F.col("prediction")].alias("group"),
    )


def _merge_clusters(
    centroids: np.ndarray, weights: np.ndarray, num_groups: int
) -> list[int]:
    """Merge clusters by Ward linkage until at most ``num_groups`` remain, and return each cluster's group id."""
    group_ids = np.arange(len(centroids))
    while group_ids.max() >= num_groups:
        group_weights = np.bincount(group_ids, weights)
        means = (
            np.eye(len(group_weights))[group_ids].T
            @ (centroids * weights[:, None])
            / group_weights[:, None]
        )
        merge_costs = ((means[:, None] - means) ** 2).sum(axis=2) / (
            1 / group_weights[:, None] + 1 / group_weights
        )
        target, source = np.unravel_index(
            (merge_costs + np.diag(np.full(len(group_weights), np.inf))).argmin(),
            merge_costs.shape,
        )
        group_ids = np.unique(
            np.where(group_ids == source, target, group_ids), return_inverse=True
        )[1]
    return group_ids.tolist()


def _with_loyalty(basket_items: DataFrame, items: DataFrame) -> DataFrame:
    with_group = lookup_join(
        basket_items, items.select("item", "group"), ["item"], "inner"
    )
    with_counts = lookup_join(
        with_group,
        with_group.groupBy("basket", "group").count(),
        ["basket", "group"],
        "inner",
    )
    in_group_affinity = with_counts.groupBy("item").agg(
        F.sum((F.col("count") - 1) / F.col("size")).alias("with_own")
    )
    group_totals = dict(items.groupBy("group").sum("company").collect())
    shares = F.lit(
        [
            group_totals.get(group, 0.0) / sum(group_totals.values())
            for group in range(max(group_totals) + 1)
        ]
    )
    expected_affinity = F.col("company") * shares[F.col("group")]

    def adjust_for_chance(total_column: str) -> Column:
        return F.zeroifnull(
            F.try_divide(
                F.col("with_own") - expected_affinity,
                F.col(total_column) - expected_affinity,
            )
        )

    scores = adjust_for_chance("company").alias("loyalty"), adjust_for_chance(
        "degree"
    ).alias("certainty")
    return items.join(in_group_affinity, "item").select("item", "group", *scores)
