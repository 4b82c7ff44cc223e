"""Exact similarity joins that avoid an all-pairs comparison."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vagalake.operators.joins import lookup_join
from vagalake.session import materialize, write_scratch

# Prevents floating-point error from rounding an integer bound up, which would drop valid pairs.
ROUNDING_TOLERANCE = 1e-9

# An element in more sets than this is common. Rare elements are joined on directly, as their fan-out is small.
RARE_SETS = 32

# Sets that share a pair of common elements are compared in blocks of about this size, one block per task.
SETS_PER_BLOCK = 1000

# Number of 64-bit words in a set's signature. Each element flips one bit.
SIGNATURE_WORDS = 8

SUMMARY_COLUMNS = ["id", "size", "commons", "signature"]
PAIR_COLUMNS = ["id", "size", "other_id", "other_size"]


def similar_sets(
    members: DataFrame,
    set_id_col: str,
    element_col: str,
    threshold: float,
    min_size: int = 1,
) -> DataFrame:
    """Find all pairs of sets whose exact Jaccard similarity is at least ``threshold``.

    Returns ``low_id``, ``high_id``, ``shared`` and ``similarity``. Nulls and sets with fewer than ``min_size``
    elements are dropped, and rows are deduplicated. Sets are never collected into arrays, so they can be of any
    size. An element can be in any number of sets: a common one yields a pair alone only if it alone makes them similar.
    """
    annotated = rank_by_frequency(
        members.select(
            F.col(set_id_col).alias("id"), F.col(element_col).alias("element")
        ),
        min_size,
    )
    pairs = materialize(candidate_pairs(annotated, threshold, min_size))
    common_members = annotated.filter(F.col("common")).select("id", "element")
    probes = lookup_join(pairs.select(*PAIR_COLUMNS), common_members, ["id"], "inner")
    matches = lookup_join(
        probes,
        common_members.toDF("other_id", "element"),
        ["other_id", "element"],
        "left_semi",
    )
    overlaps = (
        pairs.union(matches.select(*PAIR_COLUMNS, F.lit(1)))
        .groupBy(*PAIR_COLUMNS)
        .agg(F.sum("rare_shared").alias("shared"))
    )
    return overlaps.select(
        F.least("id", "other_id").alias("low_id"),
        F.greatest("id", "other_id").alias("high_id"),
        "shared",
        (
            F.col("shared") / (F.col("size") + F.col("other_size") - F.col("shared"))
        ).alias("similarity"),
    ).filter(F.col("similarity") >= threshold)


def rank_by_frequency(members: DataFrame, min_size: int) -> DataFrame:
    """Return the members whose element appears in more than one set, flagging frequent elements as ``common``.

    Each row includes its set's ``size``, number of common elements (``commons``) and ``signature``.
    """
    members = members.dropna().distinct()
    frequencies = members.groupBy("element").agg(F.count("*").alias("frequency"))
    with_frequency = lookup_join(members, frequencies, ["element"], "inner")
    with_frequency = materialize(
        with_frequency.withColumn("common", F.col("frequency") > RARE_SETS)
    )

    bit_index = F.pmod(F.xxhash64("element"), F.lit(64 * SIGNATURE_WORDS)).cast("int")
    mask = _power_of_two(bit_index % 64)
    words = (
        F.bit_xor(F.when(F.shiftright(bit_index, 6) == word, mask).otherwise(0))
        for word in range(SIGNATURE_WORDS)
    )
    set_summaries = with_frequency.groupBy("id").agg(
        F.count("*").alias("size"),
        F.count_if("common").alias("commons"),
        F.array(*words).alias("signature"),
    )
    shared_members = with_frequency.filter(F.col("frequency") > 1).drop("frequency")
    return write_scratch(
        lookup_join(
            shared_members,
            set_summaries.filter(F.col("size") >= min_size),
            ["id"],
            "inner",
        ),
        "members",
    )


def candidate_pairs(
    members: DataFrame, threshold: float, min_size: int = 1
) -> DataFrame:
    """Generate candidate pairs, smaller set first, with their exact count of shared rare elements (``rare_shared``).

    Similar sets share either a rare element or enough common ones to share a key from :func:`common_element_keys`.
    A pair is kept if its shared rare elements plus the upper bound on shared common ones reach the minimum overlap.
    """
    rare_members = members.filter(~F.col("common"))
    rare_pairs = rare_members.join(
        _with_other_prefix(rare_members, "element"), "element"
    ).filter(_may_be_similar(threshold))
    min_overlap = _min_overlap(F.col("size") + F.col("other_size"), threshold)
    max_common = F.least("commons", "other_commons")
    common_pairs = _self_join_on_key(
        common_element_keys(members, threshold, min_size), threshold
    ).filter(max_common >= min_overlap)
    candidates = rare_pairs.select(
        *PAIR_COLUMNS, max_common.alias("most_common"), F.lit(1).alias("rare")
    ).union(common_pairs.select(*PAIR_COLUMNS, max_common, F.lit(0)))
    overlaps = candidates.groupBy(*PAIR_COLUMNS, "most_common").agg(
        F.sum("rare").alias("rare_shared")
    )
    return overlaps.filter(
        F.col("rare_shared") + F.col("most_common") >= min_overlap
    ).select(*PAIR_COLUMNS, "rare_shared")


def common_element_keys(
    members: DataFrame, threshold: float, min_size: int = 1
) -> DataFrame:
    """Generate join keys (``key``) that match sets which are similar through their common elements alone.

    A key is the hash of two elements, so sets that share only one are not joined. Each set's common elements are
    hashed into fewer groups than its minimum overlap with a similar set. Two shared elements must then fall in one
    group, so only pairs within a group become keys (Wang, Xiao, Qin, Wang, Zhang and Ishikawa, 2016). The group count
    is a power of two, so a smaller set's groups are unions of a larger set's. A group has at most about ``2 / threshold``
    elements, regardless of set size. Only sets small enough to match on one shared element get single-element keys.
    """
    size = F.col("size")
    min_overlap = F.ceil(threshold * F.col("size") - ROUNDING_TOLERANCE)
    num_groups = _power_of_two(
        F.length(F.bin(F.greatest(min_overlap - 1, F.lit(1)))) - 1
    )
    common_members = members.filter(F.col("common") & (F.col("commons") >= min_overlap))
    grouped = common_members.withColumn(
        "group", F.pmod(F.xxhash64("element"), num_groups)
    )
    first, second = F.col("element"), F.col("second")
    allow_single_element = _min_overlap(size + min_size, threshold) <= 1
    element_pairs = grouped.join(
        grouped.select("id", "group", first.alias("second")), ["id", "group"]
    )
    key_pairs = element_pairs.filter(
        (first < second) | ((first == second) & allow_single_element)
    )
    return key_pairs.select(*SUMMARY_COLUMNS, F.xxhash64(first, second).alias("key"))


def _self_join_on_key(keyed_sets: DataFrame, threshold: float) -> DataFrame:
    """Return pairs of sets that share a key and may be similar. Hot keys are salted across tasks."""
    keyed_sets = materialize(keyed_sets)
    counts = keyed_sets.groupBy("key").count().filter(F.col("count") > 1)
    keyed_sets = lookup_join(keyed_sets, counts, ["key"], "inner")
    num_blocks = F.ceil(F.col("count") / SETS_PER_BLOCK)
    smaller = keyed_sets.filter(
        F.col("commons") >= _min_overlap(2 * F.col("size"), threshold)
    )
    smaller = smaller.withColumn(
        "block", F.explode(F.sequence(F.lit(0), num_blocks - 1))
    )
    larger = _with_other_prefix(
        keyed_sets.withColumn("block", F.pmod(F.xxhash64("id"), num_blocks)),
        "key",
        "block",
    )
    return smaller.join(larger, ["key", "block"]).filter(_may_be_similar(threshold))


def _with_other_prefix(sets: DataFrame, *keys: str) -> DataFrame:
    return sets.select(
        *keys, *(F.col(name).alias(f"other_{name}") for name in SUMMARY_COLUMNS)
    )


def _may_be_similar(threshold: float) -> Column:
    """Return whether the smaller set comes first and the sizes and signatures allow the minimum overlap.

    The Hamming distance between two signatures is a lower bound on the size of the sets' symmetric difference
    (Sandes, Teodoro and Melo, 2020), which prunes most false positives inside the join.
    """
    size, other_size, signature, other_signature = map(
        F.col, ("size", "other_size", "signature", "other_signature")
    )
    hamming_distance = sum(
        F.bit_count(signature[word].bitwiseXOR(other_signature[word]))
        for word in range(SIGNATURE_WORDS)
    )
    min_overlap = _min_overlap(size + other_size, threshold)
    is_ordered = (size < other_size) | (
        (size == other_size) & (F.col("id") < F.col("other_id"))
    )
    return (
        is_ordered
        & (size >= min_overlap)
        & (hamming_distance <= size + other_size - 2 * min_overlap)
    )


def _min_overlap(combined_size: Column, threshold: float) -> Column:
    return F.ceil(combined_size * (threshold / (1 + threshold)) - ROUNDING_TOLERANCE)


def _power_of_two(exponent: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), exponent)


def one_edit_links(texts: DataFrame, column: str) -> DataFrame:
    """Return edges (``a``, ``b``) between distinct texts with the same connectivity as all pairs at edit distance 1.

    Each text is exploded into its single-character deletion variants. A variant that matches another text indicates
    an insertion. Texts with the same variant at the same position differ by a substitution; such a group has at
    most one text per letter of the alphabet, and each is linked only to the group's minimum.
    """
    text, position = F.col("a"), F.col("_place")
    texts = texts.select(F.col(column).alias("a"))
    deletion_variants = (
        texts.filter(text != "")
        .withColumn("_place", F.explode(F.sequence(F.lit(1), F.length(text))))
        .withColumn("_rest", F.overlay(text, F.lit(""), position, F.lit(1)))
    )
    insertions = lookup_join(
        deletion_variants, texts.toDF("_rest"), ["_rest"], "left_semi"
    ).select("a", "_rest")
    substitutions = deletion_variants.select(
        "a", F.min(text).over(Window.partitionBy("_rest", "_place"))
    )
    return (
        insertions.union(substitutions).toDF("a", "b").filter(F.col("a") != F.col("b"))
    )
