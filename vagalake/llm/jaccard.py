"""Exact self-join of documents on the Jaccard similarity of their word shingles, using signature trees.

A single tree over the whole corpus would prune nothing near its root, where every bit is set. Texts are therefore
partitioned into cells such that similar texts always share a cell, and each cell gets its own tree
(:mod:`vagalake.llm.signature_forest`). Partitioning makes no pairwise comparisons: every link between distinct texts
is found by tree traversal.

1. Deduplicate identical texts into a single shingle set.
2. Filter out texts with too many exclusive shingles to be similar to any other text.
3. Apply prefix filtering: with each set's shingles sorted by ascending frequency, two similar sets must share a
   shingle in their prefixes (Bayardo, Ma and Srikant, 2007). All sets with a given prefix shingle go to one cell, keyed
   by their minimum set ID, so a group of near duplicates lands in a few cells rather than one per shingle.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vagalake.llm.corpus import read_table
from vagalake.llm.shingles import shingle_sets
from vagalake.llm.signature_forest import BLOCK_WEIGHT, SET_WEIGHT, link_cells
from vagalake.llm.signature_tree import JaccardThreshold
from vagalake.llm.words import run_starts
from vagalake.llm.workers import Batches, map_batches, per_text, text_blocks
from vagalake.operators.bloom import KeyFilter
from vagalake.operators.graphs import connected_components
from vagalake.operators.joins import lookup_join
from vagalake.operators.ordered import first_per_key
from vagalake.session import ScratchSpace, write_scratch

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 80
# Approximate bytes of source text per task in the candidate filtering stage.
PARTITION_BYTES = 2**24
# Sentinel set ID for a shingle already known to occur in multiple sets.
MULTIPLE_SETS_MARKER = 0
# A packet holds one batch's or task's data for one partition: ``sets`` and their ``counts``. Each count is the number
# of ``tokens`` in that set or, in a row without tokens, its total (if ``sizes``) or exclusive shingle count.
PACKET_SCHEMA = (
    "part int, sizes boolean, sets array<long>, counts array<int>, tokens array<int>"
)


def jaccard_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's 5-word shingle count, near-duplicate component and link count."""
    return cluster_by_jaccard(read_table(spark, source_dir, "documents"))


def cluster_by_jaccard(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_similarity_percent: int = MIN_SIMILARITY_PERCENT,
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each input row.

    Two rows are linked if the Jaccard similarity of their shingle sets is at least ``min_similarity_percent``
    (inclusive). The component ID is the minimum document ID in the connected component. Texts and shingles are
    identified by 64-bit hashes.

    Texts are never truncated, and a text shorter than ``shingle_words`` yields one shingle. A null or wordless text
    has no shingles and no links. Duplicate rows link to each other and get the same result. A row with a null ID can
    be linked but never supplies the component ID. Other columns are ignored, and empty input returns no rows.
    """
    if shingle_words < 1 or not 0 < min_similarity_percent <= 100:
        raise ValueError(
            "A shingle needs a word, and the similarity must be from 1 to 100 percent."
        )
    threshold = JaccardThreshold(min_similarity_percent)
    texts = docs.select(
        "doc_id", F.xxhash64("text").alias("set_id"), F.col("text").cast("binary")
    )
    with ScratchSpace() as scratch:
        doc_index = scratch.store(
            texts.select("doc_id", "set_id", F.length("text").alias("bytes")),
            "documents",
        )
        sets = scratch.store(
            _flag_candidate_sets(texts, doc_index, shingle_words, threshold), "sets"
        )
        candidates = sets.filter(F.col("suspect")).select("set_id", "size", "copies")
        members = _assign_cells(
            scratch.store(_with_tokens(candidates, texts, shingle_words), "tokens"),
            threshold,
            scratch,
        )
        links = scratch.store(
            link_cells(members, threshold, block_weight, scratch), "links"
        )
        clustered = lookup_join(
            doc_index,
            scratch.store(_assign_components(sets, links), "classes"),
            ["set_id"],
            "inner",
        )
        component = (
            F.when(F.col("size") > 0, F.col("component_id"))
            .otherwise(F.col("doc_id"))
            .alias("component_id")
        )
        result = clustered.select(
            "doc_id", F.col("size").alias("n_shingles"), component, "n_links"
        )
        return write_scratch(result, "jaccard")


def _flag_candidate_sets(
    texts: DataFrame,
    doc_index: DataFrame,
    shingle_words: int,
    threshold: JaccardThreshold,
) -> DataFrame:
    """Return each set's ``size``, ``copies`` and ``first_id``, with a ``suspect`` flag marking link candidates.

    Half of the hash space is sampled for shingles exclusive to one text. Hashes are truncated to 32 bits for the
    shuffle, so a collision can make an exclusive shingle look shared, but never the reverse. Both hashes and counts
    are packed into one row per batch and partition.
    """
    min_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = max(
        math.ceil((doc_index.agg(F.sum("bytes")).first()[0] or 0) / PARTITION_BYTES),
        min_partitions,
    )
    packets = map_batches(
        texts.drop("doc_id"),
        partial(_build_shingle_packets, shingle_words, parts),
        PACKET_SCHEMA,
    )
    packets = map_batches(
        packets.repartitionById(parts, "part"),
        partial(_count_exclusive_shingles, parts),
        PACKET_SCHEMA,
    )
    counts = map_batches(
        packets.repartitionById(parts, "part"),
        _sum_set_counts,
        "set_id long, size long, own long",
    )
    combined = counts.unionByName(
        doc_index.select("set_id", "doc_id", F.lit(1).alias("row")),
        allowMissingColumns=True,
    )
    size = F.max("size")
    is_candidate = (size > 0) & threshold.allows_missing(
        F.zeroifnull(F.sum("own")), size
    )
    return combined.groupBy("set_id").agg(
        size.alias("size"),
        F.count("row").alias("copies"),
        F.min("doc_id").alias("first_id"),
        is_candidate.alias("suspect"),
    )


def _build_shingle_packets(shingle_words: int, parts: int, batches: Batches) -> Batches:
    """Yield set sizes and sampled shingles, deduplicated per batch so common passages do not skew partitions."""
    for batch in filter(len, batches):
        batch = batch.take(np.unique(batch["set_id"].to_numpy(), return_index=True)[1])
        shingled = [
            shingle_sets(batch["text"][block], shingle_words)
            for block in text_blocks(batch["text"])
        ]
        (shingles, sizes), ids = (
            map(np.concatenate, zip(*shingled)),
            batch["set_id"].to_numpy(),
        )
        yield _partition_counts_by_set(ids, sizes, parts, are_sizes=True)

        shingles, set_indices = (
            shingles[shingles >= 0],
            np.repeat(np.arange(len(ids)), sizes)[shingles >= 0],
        )
        order = np.argsort(shingles)
        shingle_starts = run_starts(shingles[order])
        set_indices = np.where(
            np.diff(shingle_starts, append=len(order)) > 1,
            len(ids),
            set_indices[order[shingle_starts]],
        )
        shingles = shingles[order[shingle_starts]]
        sort_keys = (shingles >> 32) % parts * (len(ids) + 1) + set_indices
        order = np.argsort(sort_keys)
        key_starts = run_starts(sort_keys[order])
        part_ids, set_indices = np.divmod(sort_keys[order[key_starts]], len(ids) + 1)
        part_starts = run_starts(part_ids)
        counts = np.diff(key_starts, append=len(order))
        tokens = _to_list_array(
            shingles[order].astype(np.int32), key_starts[part_starts]
        )
        yield _build_packet_batch(
            part_ids,
            part_starts,
            np.r_[ids, MULTIPLE_SETS_MARKER][set_indices],
            counts,
            tokens,
            sizes=False,
        )


def _count_exclusive_shingles(parts: int, batches: Batches) -> Batches:
    """Count the shingles in this partition that are exclusive to each set, passing size packets through."""
    token_batches = []
    for batch in batches:
        yield batch.filter(batch["sizes"])
        token_batches.append(batch.filter(pc.invert(batch["sizes"])))
    if any(map(len, token_batches)):
        sets, counts, tokens = (
            _flatten_column(token_batches, name)
            for name in ("sets", "counts", "tokens")
        )
        ids, set_indices = np.unique(sets, return_inverse=True)
        pairs = np.sort(tokens.astype(np.int64) << 32 | np.repeat(set_indices, counts))
        token_starts = run_starts(pairs >> 32)
        exclusive_starts = token_starts[
            pairs[token_starts] == pairs[np.r_[token_starts[1:], len(pairs)] - 1]
        ]
        n_exclusive = np.bincount(
            pairs[exclusive_starts] & (2**32 - 1), minlength=len(ids)
        ) * (ids != MULTIPLE_SETS_MARKER)
        yield _partition_counts_by_set(
            ids[n_exclusive > 0], n_exclusive[n_exclusive > 0], parts, are_sizes=False
        )


def _sum_set_counts(batches: Batches) -> Batches:
    """Yield each set's size and its exclusive shingle count summed across partitions."""
    if batches := list(batches):
        ids, set_indices = np.unique(
            _flatten_column(batches, "sets"), return_inverse=True
        )
        is_size = np.concatenate(
            [
                batch["sizes"].take(pc.list_parent_indices(batch["sets"]))
                for batch in batches
            ]
        )
        counts = _flatten_column(batches, "counts")
        sizes = np.zeros(len(ids), np.int64)
        sizes[set_indices[is_size]] = counts[is_size]
        n_exclusive = np.bincount(set_indices, counts * ~is_size, len(ids)).astype(
            np.int64
        )
        yield pa.record_batch([ids, sizes, n_exclusive], ["set_id", "size", "own"])


def _partition_counts_by_set(
    ids: np.ndarray, counts: np.ndarray, parts: int, are_sizes: bool
) -> pa.RecordBatch:
    """Build packets that route all counts for a set to the same partition."""
    order = np.argsort(ids % parts, kind="stable")
    part_ids = ids[order] % parts
    return _build_packet_batch(
        part_ids, run_starts(part_ids), ids[order], counts[order], None, are_sizes
    )


def _build_packet_batch(
    part_ids: np.ndarray,
    starts: np.ndarray,
    sets: np.ndarray,
    counts: np.ndarray,
    tokens: pa.Array | None,
    sizes: bool,
) -> pa.RecordBatch:
    count_lists = _to_list_array(counts.astype(np.int32), starts)
    tokens = pa.nulls(len(starts), count_lists.type) if tokens is None else tokens
    columns = [
        part_ids[starts].astype(np.int32),
        np.full(len(starts), sizes),
        _to_list_array(sets, starts),
        count_lists,
        tokens,
    ]
    return pa.record_batch(columns, ["part", "sizes", "sets", "counts", "tokens"])


def _to_list_array(values: np.ndarray, starts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.r_[starts, len(values)].astype(np.int32), values)


def _flatten_column(batches: list[pa.RecordBatch], name: str) -> np.ndarray:
    return np.concatenate([batch[name].flatten().to_numpy() for batch in batches])


def _with_tokens(
    candidates: DataFrame, texts: DataFrame, shingle_words: int
) -> DataFrame:
    """Add shingles as ``tokens``. Texts are Bloom-filtered to reduce the shuffle and deduplicated before shingling."""

    def tokenize(texts: pa.Array) -> pa.Array:
        shingles, sizes = shingle_sets(texts, shingle_words)
        return _to_list_array(shingles, np.cumsum(sizes) - sizes)

    unique_texts = first_per_key(
        KeyFilter.of(candidates, ["set_id"]).passing(texts.drop("doc_id")),
        ["set_id"],
        ["set_id"],
    )
    tokens_col = per_text(
        texts.sparkSession, tokenize, "array<long>", F.col("text")
    ).alias("tokens")
    return unique_texts.join(candidates, "set_id").select(
        *candidates.columns, tokens_col
    )


def _assign_cells(
    sets: DataFrame, threshold: JaccardThreshold, scratch: ScratchSpace
) -> DataFrame:
    """Return the cell memberships for :func:`link_cells`, ordering each set's cells by descending weight."""
    set_tokens = sets.select("set_id", F.explode("tokens").alias("token"))
    shared = lookup_join(
        set_tokens,
        set_tokens.groupBy("token").count().filter(F.col("count") > 1),
        ["token"],
        "inner",
    )
    tokens_by_frequency = F.sort_array(F.collect_list(F.struct("count", "token")))[
        "token"
    ]
    ranked_tokens = shared.groupBy("set_id").agg(tokens_by_frequency.alias("rare"))
    # Exclusive shingles have the lowest frequency, so they occupy the start of the prefix.
    n_exclusive = F.col("size") - F.size("rare")
    prefix = F.filter(
        "rare", lambda _, i: threshold.allows_missing(n_exclusive + i, F.col("size"))
    ).alias("prefix")
    sets = (
        sets.drop("tokens")
        .join(ranked_tokens, "set_id")
        .filter(threshold.allows_missing(n_exclusive, F.col("size")))
    )
    tokens = F.sort_array("rare").alias("tokens")
    sets = scratch.store(
        sets.select("set_id", "size", "copies", tokens, prefix), "shared"
    )

    weight = (F.size("tokens") + SET_WEIGHT).alias("weight")
    postings = sets.select("set_id", weight, F.explode("prefix").alias("token"))
    cells = (
        postings.groupBy("token")
        .agg(F.min("set_id").alias("cell"), F.count("*").alias("sets"))
        .filter("sets > 1")
    )
    assigned = (
        lookup_join(postings, cells, ["token"], "inner")
        .select("set_id", "weight", "cell")
        .distinct()
    )
    weighted = lookup_join(
        assigned,
        assigned.groupBy("cell").agg(F.sum("weight").alias("cell_weight")),
        ["cell"],
        "inner",
    )
    weight_window = Window.partitionBy("set_id").orderBy(F.desc("cell_weight"), "cell")
    preceding = weight_window.rowsBetween(Window.unboundedPreceding, -1)
    members = weighted.select(
        "set_id",
        "cell",
        "cell_weight",
        F.collect_list("cell").over(preceding).alias("earlier"),
    )
    return scratch.store(members.join(sets.drop("prefix"), "set_id"), "members")


def _assign_components(sets: DataFrame, links: DataFrame) -> DataFrame:
    """Return each set's ``size``, ``component_id`` and ``n_links``, including links between exact duplicates."""
    edges = (
        links.filter(F.col("set_id") != F.col("linked_to"))
        .select("set_id", "linked_to")
        .toDF("a", "b")
    )
    components = connected_components(edges).withColumnRenamed("node", "set_id")
    link_counts = links.groupBy("set_id").agg(F.sum("links").alias("links"))
    linked = components.join(link_counts, "set_id").join(
        sets.select("set_id", "first_id"), "set_id"
    )
    min_doc_ids = linked.groupBy("component").agg(F.min("first_id").alias("least_id"))
    labelled = lookup_join(linked.drop("first_id"), min_doc_ids, ["component"], "inner")
    return sets.join(labelled, "set_id", "left").select(
        "set_id",
        "size",
        F.coalesce("least_id", "first_id").alias("component_id"),
        _total_link_count().alias("n_links"),
    )


def _total_link_count() -> Column:
    return F.when(
        F.col("size") > 0, F.col("copies") - 1 + F.zeroifnull("links")
    ).otherwise(0)
