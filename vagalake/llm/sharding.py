"""Size-balanced sharding in Spark SQL, where each shard is a leaf of a k-d tree over document metadata.

Each node is split along its widest dimension at the byte-weighted median, so a shard holds documents with similar
metadata, and a reader filtering by language or length opens few shards. All nodes of a level are split in one
range-partitioned sort of the metadata, so no node or hot key is confined to one task, and no text is shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from vagalake.llm.corpus import read_table, uniform_hash
from vagalake.operators.joins import lookup_join
from vagalake.operators.ordered import first_per_key, with_running_totals
from vagalake.session import ScratchSpace

DIMENSIONS = ("lang", "source", "n_chars")
SHARDS = 16
TARGET_BYTES = 2**30
# How far a split may deviate from the median to keep duplicate texts together, as a fraction of the shard size.
TOLERANCE = 0.02
TEXT_KEYS = ["size", "text_crc32"]
ROW_KEYS = ("doc_id", "row_hash")
# The serial number only breaks ties between identical rows, so results do not depend on how it is assigned.
ROW_ORDER = (*ROW_KEYS, "serial")


def balanced_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign each document to one of sixteen size-balanced shards and to a slot within that shard."""
    assignments = assign_shards(
        read_table(spark, source_dir, "documents"), shards=SHARDS
    )
    balance_metric = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return assignments.select(
        "doc_id",
        "size",
        "text_crc32",
        balance_metric,
        "shard",
        "slot",
        grown_shard,
        "split_group",
    )


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str] = DIMENSIONS,
    target_bytes: int = TARGET_BYTES,
    shards: int | None = None,
    least_shards: int = 1,
) -> DataFrame:
    """Return each row's ``doc_id``, ``row_hash``, ``size``, ``text_crc32``, ``shard``, ``slot`` and ``split_group``.

    Slots are contiguous from 0 in id order. The hash covers all columns and is a join key for :func:`with_shards`.

    Nodes are split until there are at least ``least_shards`` leaves averaging at most ``target_bytes``, or into
    ``shards`` leaves if specified. A dimension's width is its range in the node divided by its range in the corpus;
    non-numeric values are hashed to coordinates.

    Duplicate texts use the metadata of their first occurrence and are assigned together, regardless of id. A large
    group that straddles a median goes to one side, and small groups restore the balance. It is split only if it fits
    on neither side, in which case ``split_group`` is set on all its rows.

    Size is the text's UTF-8 byte length plus 1, and null text is treated as empty. Null metadata sorts first. Ties at
    a median are broken by checksum, so heavily skewed values are also split evenly. Duplicate rows and null ids get
    their own slots. A text is never split, so a few texts or very large ones can leave shards uneven or empty. An
    empty table returns no rows.
    """
    if (
        not dimensions
        or min(target_bytes, least_shards, 1 if shards is None else shards) < 1
    ):
        raise ValueError(
            "Sharding needs a dimension, and a positive target size or number of shards."
        )
    point = F.array(*(_coordinate(docs, name) for name in dimensions))
    content = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    size = (F.length(content).cast("long") + 1).alias("size")
    checksum = F.crc32(content).alias("text_crc32")
    serial = F.monotonically_increasing_id().alias("serial")
    metadata = docs.select(
        "doc_id", _row_hash(), serial, size, checksum, point.alias("point")
    )
    with ScratchSpace() as scratch:
        rows = scratch.store(metadata, "metadata")
        total_bytes, corpus_widths = rows.agg(
            F.sum("size"), _widths(len(dimensions))
        ).first()
        shards = shards or max(
            math.ceil((total_bytes or 1) / target_bytes), least_shards
        )
        shard_bytes = (total_bytes or 1) / shards

        first_point = F.min(F.struct("doc_id", "point"))["point"].alias("point")
        groups = rows.groupBy(*TEXT_KEYS).agg(first_point, F.count("*").alias("copies"))
        root_columns = {
            "first": F.lit(0).cast("long"),
            "shard": F.lit(0),
            "leaves": F.lit(shards),
        }
        groups = scratch.store(groups.withColumns(root_columns), "tree")
        for _ in range(math.ceil(math.log2(shards))):
            previous, groups = groups, scratch.store(
                _split_nodes(groups, corpus_widths, TOLERANCE * shard_bytes), "tree"
            )
            scratch.release(previous)

        numbered = with_running_totals(
            _assign_copies_to_shards(rows, groups, shard_bytes),
            ["shard"],
            ROW_ORDER,
            {"rows": F.lit(1)},
        )
        slot = (F.col("running_rows") - 1).alias("slot")
        return numbered.select(*ROW_KEYS, *TEXT_KEYS, "shard", slot, "split_group")


def with_shards(docs: DataFrame, assignments: DataFrame) -> DataFrame:
    """Join the documents to the output of :func:`assign_shards`, adding its columns from ``size`` onward.

    An input column with a conflicting name is kept with an ``_input`` suffix. Every row keeps its values and gets
    its own slot, even if its id is null or the entire row is a duplicate.
    """
    added_cols = [name for name in assignments.columns if name not in ROW_KEYS]
    doc_cols = list(docs.columns)
    for i, name in enumerate(docs.columns):
        if name.lower() in added_cols:
            while name.lower() in (*added_cols, *map(str.lower, doc_cols)):
                name += "_input"
            doc_cols[i] = name
    rows = docs.select(
        F.struct("doc_id", _row_hash()).alias("identity"), F.struct("*").alias("row")
    )
    distinct_rows = first_per_key(rows, ["identity"], ["identity"])
    joined = lookup_join(
        assignments.withColumn("identity", F.struct(*ROW_KEYS)),
        distinct_rows,
        ["identity"],
        "inner",
    )
    return joined.select("row.*", *added_cols).toDF(*doc_cols, *added_cols)


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write the output of :func:`with_shards` to a new directory as Parquet, partitioned by ``shard=<n>``.

    Rows are range-partitioned, so many tasks can write one large shard. Its files are numbered in slot order.
    """
    sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(output_dir)


def _row_hash() -> Column:
    """Hash the row after casting it to a string, because Spark cannot hash map columns."""
    return F.xxhash64(F.struct("*").cast("string")).alias("row_hash")


def _coordinate(docs: DataFrame, col_name: str) -> Column:
    if isinstance(docs.schema[col_name].dataType, NumericType):
        return F.nanvl(F.col(col_name).cast("double"), F.lit(None))
    return F.when(F.isnull(col_name), 0.0).otherwise(
        uniform_hash("coordinate", col_name)
    )


def _widths(num_dimensions: int) -> Column:
    point = F.col("point")
    return F.array(
        *(
            F.zeroifnull(F.max(point[axis]) - F.min(point[axis]))
            for axis in range(num_dimensions)
        )
    )


def _assign_copies_to_shards(
    rows: DataFrame, groups: DataFrame, shard_bytes: float
) -> DataFrame:
    """Number the copies of each text and assign each the ``shard`` of the group whose range contains its index.

    The range join uses shard-sized bins, so copies of a text spanning many shards are not joined to all of them.
    """

    def to_bin(copy_index: Column) -> Column:
        return F.floor(copy_index * F.col("size") / shard_bytes)

    copy_index = F.col("running_copies") - 1
    start = F.col("first")
    stop = F.col("first") + F.col("copies")
    numbered = with_running_totals(
        rows.drop("point"), TEXT_KEYS, ROW_ORDER, {"copies": F.lit(1)}
    )
    binned_groups = groups.withColumn(
        "stretch", F.explode(F.sequence(to_bin(start), to_bin(stop - 1)))
    )
    join_keys = [*TEXT_KEYS, "stretch"]
    in_range = (start <= copy_index) & (copy_index < stop)
    assignments = lookup_join(
        numbered.withColumn("stretch", to_bin(copy_index)),
        binned_groups.drop("point"),
        join_keys,
        "inner",
        in_range,
    )
    is_split = F.col("copies") < F.col("total_copies")
    return assignments.select(
        *ROW_ORDER, *TEXT_KEYS, "shard", is_split.alias("split_group")
    )


def _split_nodes(
    groups: DataFrame, corpus_widths: Sequence[float], tolerance: float
) -> DataFrame:
    """Split the non-leaf nodes of one tree level. A node is defined by its first ``shard`` and number of ``leaves``.

    A group holds ``copies`` duplicates of a text, starting at index ``first``. Large groups, which could shift a split
    by more than the tolerance, are assigned first. Small groups then fill the left child up to its target size.
    """
    scales = F.lit([width or 1.0 for width in corpus_widths])
    widths = F.zip_with(
        _widths(len(corpus_widths)), scales, lambda width, scale: width / scale
    )
    split_axes = groups.groupBy("shard").agg(
        (F.array_position(widths, F.array_max(widths)) - 1).alias("axis")
    )
    projected = lookup_join(groups, split_axes, ["shard"]).withColumn(
        "coordinate", F.col("point")[F.col("axis")]
    )
    copies = F.col("copies")
    group_bytes = F.col("copies") * F.col("size")
    is_large = group_bytes > tolerance
    amounts = {
        "bytes": group_bytes,
        "light": F.when(is_large, 0).otherwise(group_bytes),
    }
    ranked = with_running_totals(
        projected, ["shard"], ["coordinate", "text_crc32", "size", "first"], amounts
    )

    leaves = F.col("leaves")
    left_leaves = F.shiftright("leaves", 1)
    left_target = F.col("total_bytes") * (left_leaves / leaves)
    bytes_before = F.col("running_bytes") - group_bytes
    left_capacity = left_target - (bytes_before - F.col("running_light"))
    prefers_left = bytes_before + group_bytes / 2 <= left_target
    fits_left = group_bytes <= left_capacity + tolerance
    fits_right = left_capacity <= F.col("total_light") + tolerance
    large_left_copies = (
        F.when(
            (bytes_before + group_bytes <= left_target) | (bytes_before >= left_target),
            F.when(prefers_left, copies).otherwise(0),
        )
        .when(fits_left & (prefers_left | ~fits_right), copies)
        .when(fits_right, 0)
        .otherwise(F.floor((left_target - bytes_before) / F.col("size") + 0.5))
    )
    large_left_totals = (
        ranked.filter(is_large)
        .groupBy("shard")
        .agg(F.sum(large_left_copies * F.col("size")).alias("taken"))
    )
    small_left_copies = F.when(
        F.col("running_light") - group_bytes / 2 <= left_target - F.zeroifnull("taken"),
        copies,
    ).otherwise(0)
    left_copies = (
        F.when(left_leaves == 0, 0)
        .when(is_large, large_left_copies)
        .otherwise(small_left_copies)
    )

    first = F.col("first")
    shard = F.col("shard")
    to_left = F.col("to_left")
    right_child = (
        first + to_left,
        copies - to_left,
        shard + left_leaves,
        leaves - left_leaves,
    )
    children = F.stack(F.lit(2), first, to_left, shard, left_leaves, *right_child)
    splits = lookup_join(ranked, large_left_totals, ["shard"]).withColumn(
        "to_left", left_copies
    )
    return splits.select(
        *TEXT_KEYS, "point", children.alias("first", "copies", "shard", "leaves")
    ).filter(copies > 0)
