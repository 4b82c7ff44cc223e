"""Mine hard negatives: rows with a different label that score almost as high for an anchor as one of its positives.

Anchors are sent to the executors in bounded-size blocks, as spanning trees (:mod:`vagalake.llm.anchor_tree`).
Candidates are not shuffled and are scanned twice per block, first for positives and then for negatives. Each task
returns only its local top k per anchor, so frequent labels and heavily duplicated vectors do not create hot keys.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vagalake.llm.anchor_tree import AnchorTree, TopKWindow
from vagalake.llm.corpus import read_table
from vagalake.llm.vectors import QuantizationGrid, is_finite
from vagalake.llm.workers import Batches, map_batches
from vagalake.operators.ordered import first_per_key, top_per_key, with_running_totals
from vagalake.session import ScratchSpace, new_scratch_path
from vagalake.sources.files import create_empty_df

ANCHORS_PER_BLOCK = 4096
# Candidates are scanned in chunks of about this many values, so that each chunk fits in a CPU core's cache.
CHUNK_VALUES = 2**17
SORT_SIGN_BITS = 16
ANCHOR_STRIDE = 100
CANDIDATE_SCHEMA = (
    "anchor_id long, positive_id long, positive_score long, vec_id long, score long"
)
TRIPLET_SCHEMA = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


@dataclass(frozen=True)
class Mining:
    """Number of ``positives`` per anchor and ``negatives`` per positive, with bounds in percent of the positive score."""

    positives: int = 5
    negatives: int = 10
    least_percent: int = 30
    most_percent: int = 90
    grid: QuantizationGrid = QuantizationGrid(scale=256)

    def window(self, positive_score: int) -> TopKWindow:
        min_score = -(-self.least_percent * positive_score // 100)
        max_score = self.most_percent * positive_score // 100
        return TopKWindow(self.negatives, min_score, max_score)


def hard_negatives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mine triplets using every hundredth embedding as an anchor and all embeddings as candidates."""
    embeddings = read_table(spark, source_dir, "embeddings")
    return mine_negatives(
        embeddings.filter(F.col("vec_id") % ANCHOR_STRIDE == 0), embeddings
    )


def mine_negatives(
    anchors: DataFrame,
    candidates: DataFrame,
    config: Mining = Mining(),
    anchors_per_block: int = ANCHORS_PER_BLOCK,
) -> DataFrame:
    """Return (anchor, positive, negative) triplets with scores and the negative's 1-based ``rank``, by exact search.

    Both inputs need ``vec_id``, ``embedding`` and ``label``; other columns are ignored. Scores are inner products of
    quantized vectors, ranked descending with ties broken by the smaller id. Positives are the top candidates with the
    anchor's label and a different id. Negatives are the top ones with another label in a positive's score window.

    Rows with a null id, label or vector, or a vector containing null, NaN or infinity, are dropped. Shorter vectors
    are zero-padded. Duplicate candidate ids are returned once, with their best eligible score. Anchors are
    deduplicated by id, keeping the first row ordered by label and vector. Anchors without positives, positives that
    score below zero and empty inputs produce no rows.
    """
    if min(config.positives, config.negatives, anchors_per_block) < 1:
        raise ValueError(
            "Mining needs at least one positive, one negative and one anchor per block."
        )
    spark = candidates.sparkSession
    candidates = _filter_valid_rows(candidates)
    output_dir = new_scratch_path(spark, "triplets")
    output_paths = []
    for block_id, anchor_table in enumerate(
        _iter_anchor_blocks(_filter_valid_rows(anchors), anchors_per_block)
    ):
        block = _AnchorBlock(anchor_table, config)
        positives = _merge_top_k(
            candidates,
            partial(block.positives, block.trees_by_label()),
            config.positives,
        )
        search_negatives = partial(
            block.negatives, AnchorTree(block.vectors), positives.toArrow()
        )
        triplets = _merge_top_k(
            candidates, search_negatives, config.negatives
        ).withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"})
        output_paths.append(f"{output_dir}/{block_id}")
        triplets.write.parquet(output_paths[-1])
    return (
        spark.read.schema(TRIPLET_SCHEMA).parquet(*output_paths)
        if output_paths
        else create_empty_df(spark, TRIPLET_SCHEMA)
    )


class _AnchorBlock:
    """Per-task positive and negative searches for a block of anchors. Labels are indexed; -1 means not in the block."""

    def __init__(self, anchors: pa.Table, config: Mining) -> None:
        self.mining = config
        self.ids = anchors["vec_id"].to_numpy()
        self.names = anchors["label"].unique()
        self.width = max(pc.max(pc.list_value_length(anchors["embedding"])).as_py(), 1)
        self.labels, self.vectors = self._numbered(anchors), config.grid.matrix(
            anchors["embedding"], self.width
        )

    def trees_by_label(self) -> list[tuple[np.ndarray, AnchorTree]]:
        groups = (
            np.flatnonzero(self.labels == label) for label in range(len(self.names))
        )
        return [(members, AnchorTree(self.vectors[members])) for members in groups]

    def positives(
        self, trees: Sequence[tuple[np.ndarray, AnchorTree]], batches: Batches
    ) -> Batches:
        windows = [TopKWindow(self.mining.positives) for _ in self.ids]
        for ids, labels, vectors in self._chunks(batches):
            for label in np.unique(labels[labels >= 0]):
                (members, tree), same_label_ids = trees[label], ids[labels == label]
                for i, rows, scores in tree.scan(
                    vectors[labels == label], [[windows[member]] for member in members]
                ):
                    is_not_anchor = same_label_ids[rows] != self.ids[members[i]]
                    windows[members[i]].offer(
                        same_label_ids[rows[is_not_anchor]], scores[is_not_anchor]
                    )
        placeholder = np.zeros_like(self.ids)
        yield _to_candidate_batch([self.ids, placeholder, placeholder], windows)

    def negatives(
        self, tree: AnchorTree, positives: pa.Table, batches: Batches
    ) -> Batches:
        keys = [positives[name].to_numpy() for name in ("anchor_id", "vec_id", "score")]
        windows = [self.mining.window(score) for score in keys[2].tolist()]
        windows_by_id: dict[int, list[TopKWindow]] = {
            anchor: [] for anchor in self.ids.tolist()
        }
        for anchor, window in zip(keys[0].tolist(), windows):
            windows_by_id[anchor] += [window] * (window.low <= window.high)
        anchor_windows = list(windows_by_id.values())
        for ids, labels, vectors in self._chunks(batches):
            for anchor, rows, scores in tree.scan(vectors, anchor_windows):
                eligible_indices = np.flatnonzero(
                    scores >= min(window.low for window in anchor_windows[anchor])
                )
                negative_indices = eligible_indices[
                    labels[rows[eligible_indices]] != self.labels[anchor]
                ]
                for window in anchor_windows[anchor]:
                    window.offer(ids[rows[negative_indices]], scores[negative_indices])
        yield _to_candidate_batch(keys, windows)

    def _chunks(
        self, batches: Batches
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        chunk_size = max(CHUNK_VALUES // self.width, 1)
        for chunk in (
            batch[start : start + chunk_size]
            for batch in batches
            for start in range(0, len(batch), chunk_size)
        ):
            vectors = self.mining.grid.matrix(chunk["embedding"], self.width)
            yield chunk["vec_id"].to_numpy(), self._numbered(chunk), vectors

    def _numbered(self, batch: pa.Table | pa.RecordBatch) -> np.ndarray:
        return pc.index_in(batch["label"], self.names).fill_null(-1).to_numpy()


def _filter_valid_rows(df: DataFrame) -> DataFrame:
    projected_df = df.select(
        F.col("vec_id").cast("long"), F.col("label").cast("string"), "embedding"
    )
    return projected_df.dropna().filter(is_finite(F.col("embedding")))


def _iter_anchor_blocks(anchors: DataFrame, block_size: int) -> Iterator[pa.Table]:
    """Collect anchors one block at a time, grouped by label and leading sign bits to keep tree edges short."""
    signs = F.transform(F.slice("embedding", 1, SORT_SIGN_BITS), lambda x: x >= 0)
    deduplicated_df = first_per_key(
        anchors, ["vec_id"], ["label", "embedding"]
    ).withColumns({"all": F.lit(0), "signs": signs})
    numbered_df = with_running_totals(
        deduplicated_df, ["all"], ["label", "signs", "vec_id"], {"anchors": F.lit(1)}
    )
    blocks_df = numbered_df.select(
        *anchors.columns, F.ceil(F.col("running_anchors") / block_size).alias("block")
    )
    with ScratchSpace() as scratch:
        materialized_df = scratch.store(blocks_df, "anchors")
        for block_id in range(math.ceil(materialized_df.count() / block_size)):
            yield materialized_df.filter(F.col("block") == block_id + 1).toArrow()


def _to_candidate_batch(
    keys: Sequence[np.ndarray], windows: Sequence[TopKWindow]
) -> pa.RecordBatch:
    counts = np.array([len(window.ids) for window in windows], int)
    ids = np.concatenate([np.zeros(0, np.int64), *(window.ids for window in windows)])
    scores = np.concatenate(
        [np.zeros(0), *(window.scores for window in windows)]
    ).astype(np.int64)
    column_names = [field.split()[0] for field in CANDIDATE_SCHEMA.split(", ")]
    return pa.record_batch(
        [*(np.repeat(key, counts) for key in keys), ids, scores], column_names
    )


def _merge_top_k(candidates: DataFrame, search_fn: partial, k: int) -> DataFrame:
    """Merge the per-task results into the global top ``k`` for each score window, adding ``rank``."""
    key_cols = ["anchor_id", "positive_id", "positive_score"]
    local_top_k = map_batches(candidates, search_fn, CANDIDATE_SCHEMA).repartition(
        *key_cols
    )
    deduplicated_df = local_top_k.groupBy(*key_cols, "vec_id").agg(
        F.max("score").alias("score")
    )
    return top_per_key(
        deduplicated_df, key_cols, [F.desc("score"), "vec_id"], k, "rank"
    )
